"""End-to-end jobs.  Each takes a SparkSession and the folder holding the source
tables (``<folder>/<table>.parquet``) plus keyword parameters, and returns a
DataFrame.  Tables a job writes live below the session's work directory
(see :mod:`logloom.session`).
"""
