"""Named jobs: each takes a session and a data folder and returns a DataFrame.

These are the entry points a scheduler runs. They read the raw tables, call the operators
and, where the job's purpose is to store a table, write it and return what was written.
"""
