"""DataFrame-to-DataFrame operators: cleaning, marts, changes, history, quality, analytics."""
