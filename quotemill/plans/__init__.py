"""Predefined queries over a directory of input tables.

Each takes `(spark, data_dir)` and returns a DataFrame. The input directory is never modified.
Queries that run a job use a new warehouse in the session's shared directory, replay recorded
responses instead of making network requests, and send no messages.
"""
