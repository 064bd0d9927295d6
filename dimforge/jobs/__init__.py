"""Runnable jobs: each takes a session and the folder holding the input tables.

Input tables are Parquet files named ``<folder>/<table>.parquet``.  Jobs that
write choose their output below the session's shared folder
(``spark.checkpoint.dir``) unless a location is passed.
"""
