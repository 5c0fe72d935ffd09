"""Analyses of a catalog export: ``tables(table_schema, table_name, table_type)`` and
``statistics(table_schema, table_name, index_name, column_name, seq_in_index)``, one
statistics row per index column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _base_tables(tables: DataFrame, schema: str) -> DataFrame:
    return tables.filter((F.col("table_schema") == schema) & (F.col("table_type") == "BASE TABLE"))


def index_counts(tables: DataFrame, statistics: DataFrame, schema: str, distinct: bool = False) -> DataFrame:
    """Per base table of ``schema``: its index columns (or, with ``distinct``, its indexes); 0 if none."""
    stats = statistics.filter(F.col("table_schema") == schema)
    agg = F.count_distinct("index_name") if distinct else F.count(F.lit(1))
    counts = stats.groupBy("table_name").agg(agg.alias("num_indexes"))
    return _base_tables(tables, schema).select("table_name").join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col("num_indexes"), F.lit(0)).cast("long").alias("num_indexes"))


def index_listing(tables: DataFrame, statistics: DataFrame, schema: str, same_schema: bool = False) -> DataFrame:
    """(table_name, index_name) per index column of each base table, matched on table name
    (and schema when ``same_schema``); an unindexed table gives one all-NULL row."""
    t = _base_tables(tables, schema).select(F.col("table_name").alias("__t"), F.col("table_schema").alias("__s"))
    cond = t["__t"] == statistics["table_name"]
    if same_schema:
        cond = cond & (t["__s"] == statistics["table_schema"])
    return t.join(statistics, cond, "left").select(statistics["table_name"], statistics["index_name"])


def index_ddl(statistics: DataFrame, schema: str, table: str) -> DataFrame:
    """Text fragments recreating one table's indexes, one per index column, with positions.

    The first column of an index opens 'ALTER TABLE t ADD INDEX i (col', later ones
    add ', col', and the last one closes with ');'. The rows are one table's index
    columns, so the ordering window runs over a handful of rows.
    """
    s = statistics.filter((F.col("table_schema") == schema) & (F.col("table_name") == table))
    last = F.max("seq_in_index").over(Window.partitionBy("index_name"))
    head = F.concat(F.lit("ALTER TABLE "), F.col("table_name"), F.lit(" ADD INDEX "), F.col("index_name"),
                    F.lit(" ("), F.col("column_name"))
    body = F.when(F.col("seq_in_index") == 1, head).otherwise(F.concat(F.lit(", "), F.col("column_name")))
    text = F.when(F.col("seq_in_index") == last, F.concat(body, F.lit(");"))).otherwise(body)
    pos = F.row_number().over(Window.orderBy("index_name", "seq_in_index"))
    return s.select(pos.cast("int").alias("position"), text.alias("index_creation_statement"))
