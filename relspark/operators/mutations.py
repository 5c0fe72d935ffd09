"""Row mutations on immutable snapshots: each returns the next state of a table.

Tables are never changed in place; a caller writes the returned DataFrame to a new
snapshot (see ``relspark.plans.maintenance.write_snapshot``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_rows(target: DataFrame, rows: list[tuple], columns: list[str] | None = None) -> DataFrame:
    """Append literal rows, by column name when ``columns`` is given, else by position.

    Columns not named take NULL; values are cast to the target's types.
    """
    spark = target.sparkSession
    names = columns or target.columns[:len(rows[0]) if rows else 0]
    schema = ", ".join(f"`{n}` {target.schema[n].dataType.simpleString()}" for n in names)
    new = spark.createDataFrame(rows, schema)
    filled = new.select(*[F.col(c) if c in names else F.lit(None).cast(target.schema[c].dataType).alias(c)
                          for c in target.columns])
    return target.unionByName(filled)


def update_where(df: DataFrame, assignments: dict[str, Column], cond: Column | None = None) -> DataFrame:
    """Set columns where ``cond`` is TRUE (every row when omitted); NULL conditions keep the row as is."""
    hit = F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(True)
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
                       if c in assignments else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, cond: Column | None = None) -> DataFrame:
    """Drop rows where ``cond`` is TRUE (NULL keeps the row); every row when omitted."""
    if cond is None:
        return df.limit(0)
    return df.filter(~F.coalesce(cond, F.lit(False)))


def create_table(df: DataFrame, schema, name: str, mode: str = "errorifexists") -> None:
    """Create (or replace, with ``mode='overwrite'``) a typed catalog table from ``df``."""
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode(mode).saveAsTable(name)
