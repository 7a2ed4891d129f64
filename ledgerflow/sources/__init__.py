"""Readers and writers: raw tables, landing CSV files, versioned and append-only tables."""
