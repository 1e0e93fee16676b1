"""Batch data quality checks for the schema's integrity constraints.

Unlike a database, which fails on the first invalid row, these jobs return every violation. They validate delivered CSV
lines before loading, and stored tables whose parent tables have changed since they were loaded.
"""
