"""Rental reports, routines and maintenance jobs.

Each public job is a function ``(spark, base_dir, **params) -> DataFrame`` that
reads the rental tables from ``base_dir`` and returns a lazy result. Reference
SQL for a job, where its result can be stated in SQL, sits beside it as a
module constant ending in ``_SQL``; tests run that SQL in DuckDB over the same
Parquet files and compare.
"""
