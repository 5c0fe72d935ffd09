"""Counts of who refers to which key, kept up to date by each delivery of rows.

A stored table, in buckets by key value, holds for every key of a parent table how many of its rows have
it, and for every referring column how many rows name it. A delivery is checked against it by
reading only the delivery and the buckets of the keys it names, however large the tables have grown.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.operators import integrity
from relspark.operators.relational import union_all
from relspark.plans.maintenance import row_key, write_snapshot
from relspark.session import fresh_path
from relspark.sources.tables import FOREIGN_KEYS, RENTAL_TABLES, RentalTables
from relspark.streaming.state import BUCKETS, BucketedTable

#: ``holder`` is the parent table itself, or the referring ``table.column``.
COUNTS = "value bigint, parent string, holder string, row_count bigint"
KEY = ["value", "parent", "holder"]


def held_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How often rows of some tables have each parent key, and how often they refer to one."""
    keys = {(parent, column, parent, parent) for _, _, parent, column in FOREIGN_KEYS}
    named = {(table, column, parent, f"{table}.{column}") for table, column, parent, _ in FOREIGN_KEYS}
    return union_all(*[
        tables[table].filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("bigint").alias("value")).agg(
            F.count("*").alias("row_count")).select("value", F.lit(parent).alias("parent"), F.lit(holder).alias("holder"), "row_count")
        for table, column, parent, holder in sorted(keys | named) if table in tables])


class ReferenceCounts:
    """The stored counts below a folder. Tables are given as a mapping from their names to their rows."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.counts = BucketedTable(spark, root, "references", COUNTS, KEY, buckets)

    def apply(self, version: int, added: Mapping[str, DataFrame], removed: Mapping[str, DataFrame] | None = None) -> None:
        """Count rows that were added to the tables and those that were removed; ``version`` grows with each call.

        A call that was cut short may be made again with the same version. An update is a removed row and an added one.
        """
        changes = held_keys(added)
        if removed:
            changes = changes.unionByName(held_keys(removed).withColumn("row_count", -F.col("row_count")))
        changes = write_snapshot(changes.groupBy(*KEY).agg(F.sum("row_count").alias("row_count")), fresh_path(self.spark, "reference-changes"))
        before = self.counts.read_latest(version, self.counts.touched(changes)).join(changes, KEY, "left_semi")
        now = before.unionByName(changes).groupBy(*KEY).agg(F.sum("row_count").alias("row_count"))
        self.counts.replace(version, now.filter(F.col("row_count") != 0), changes)

    def orphans(self, rows: Mapping[str, DataFrame]) -> DataFrame:
        """The given rows' references to keys that no parent row has: table_name, column_name, row_key and missing_value."""
        checks = [(t, c, p) for t, c, p, _ in FOREIGN_KEYS if t in rows]
        named = union_all(*[rows[t].select(F.col(c).cast("bigint").alias("value")).distinct() for t, c, _ in checks])
        known = self.counts.read_latest(buckets=self.counts.touched(named))
        return union_all(*[
            integrity.check_foreign_key(rows[t], t, c, row_key(t), known.filter(F.col("holder") == p), "value", distinct=False)
            for t, c, p in checks]).distinct()

    def dangling(self, removed: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """References to keys that no parent row has, one row per referring column and key: parent, value, holder and row_count.

        With ``removed`` parent rows, only their keys are looked up: what still refers to them after they were taken out.
        """
        counts = self.counts.read_latest()
        if removed is not None:
            own = held_keys(removed).filter("parent = holder").select("value", "parent")
            counts = self.counts.read_latest(buckets=self.counts.touched(own)).join(own, ["value", "parent"], "left_semi")
        there = counts.filter("parent = holder").select("value", "parent")
        return counts.filter("parent <> holder").join(there, ["value", "parent"], "left_anti").select("parent", "value", "holder", "row_count")


def check_new_references(spark: SparkSession, base_dir: str, since: str = "2024-12-01 00:00:00", root: str | None = None) -> DataFrame:
    """Check the rentals and payments dated from ``since`` on as one delivery, against counts of all earlier rows and other tables.

    Returns the same rows as a check of the whole tables does for these rentals and payments.
    """
    db = RentalTables(spark, base_dir)
    start = F.lit(dt.datetime.fromisoformat(since)).cast("timestamp_ntz")
    dated = {"rental": "rental_date", "payment": "payment_date"}
    earlier = {t: db[t].filter(F.col(dated[t]) < start) if t in dated else db[t] for t in RENTAL_TABLES}
    delivery = {t: db[t].filter(F.col(c) >= start) for t, c in dated.items()}
    counts = ReferenceCounts(spark, root or fresh_path(spark, "references"))
    counts.apply(0, earlier)
    counts.apply(1, delivery)
    return counts.orphans(delivery)


CHECK_NEW_REFERENCES_SQL = "\nUNION\n".join(
    f"SELECT '{t}', '{c}', CAST({t}_id AS VARCHAR), {c} FROM {t} "
    f"WHERE {t}_date >= TIMESTAMP '2024-12-01' AND {c} NOT IN (SELECT {key} FROM {p})"
    for t, c, p, key in FOREIGN_KEYS if t in ("rental", "payment"))
