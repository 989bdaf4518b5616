"""Batch jobs and reports.

Each module provides functions that take DataFrames or explicit paths, and named queries that take
`(spark, data_dir)` and apply those functions to the standard tables in a data directory.
"""
