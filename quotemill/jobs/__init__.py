"""Batch jobs. Each writes its output to a warehouse directory and is safe to rerun."""
