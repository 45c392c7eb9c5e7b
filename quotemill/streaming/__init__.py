"""Structured Streaming jobs.

Each function takes a stream and a warehouse and returns a writer, or a chain of writers, to run
with `batches.catch_up` or `batches.keep_running`. Quotes can arrive weeks late and must never be
dropped. Unbounded state is therefore kept in tables, where reads are pruned by week and a skewed
instrument can be split across tasks. In jobs that use a watermark and the state store, late rows
bypass both.
"""
