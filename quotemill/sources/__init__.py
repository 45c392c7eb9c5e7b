"""Readers for Parquet tables, feed payloads, CSV logs, web pages and databases."""
