"""relspark: relational analytics for a rental business, built on Spark DataFrames.

Sub-packages:

* ``sources``   – declared table schemas and readers (batch and stream).
* ``functions`` – column expressions (text, dates, enums, sets, collation).
* ``operators`` – generic DataFrame-in/DataFrame-out operators (joins, ordered
  lookups, aggregates, integrity checks, id assignment, change feeds, search).
* ``plans``     – the rental reports, routines and maintenance jobs, each a
  function ``(spark, base_dir, **params) -> DataFrame``.
* ``streaming`` – Structured Streaming jobs that keep results current.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
