"""Structured Streaming jobs.

Each `start_*` function starts a restartable job with explicit source and sink locations. The named
queries take `(spark, data_dir)`, replay a recorded table through such a job and return its output.
"""
