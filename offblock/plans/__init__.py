"""Batch jobs that read a data directory and write tables, models and ledgers under a root directory.

If `root` is omitted, a job writes to a new directory under the session's `spark.checkpoint.dir`.
"""
