"""Tables that ``foreachBatch`` jobs keep: versioned by batch as a whole, or in buckets.

Each micro-batch ``N`` writes its outputs to ``<root>/<table>/v=N``. A replayed batch
(after a failure or restart) recomputes from version ``N-1`` and overwrites ``v=N``,
so a replay is idempotent; readers take the newest complete version. A table may keep
only its newest versions: older ones are deleted by the run that wrote them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.session import list_children, path_exists, remove_folder

#: Versions kept of a table whose newest one is all that is needed; a reader may still hold the one before.
KEPT_VERSIONS = 3
#: Buckets of a new table; a change to a few rows rewrites as many buckets at most.
BUCKETS = 32


class VersionedTable:
    """One logical table stored as one folder per batch id."""

    def __init__(self, spark: SparkSession, root: str, name: str, keep: int | None = None):
        self.spark, self.keep = spark, keep
        self.path = f"{root.rstrip('/')}/{name}"
        self.made: list[int] = []

    def version_path(self, batch_id: int) -> str:
        return f"{self.path}/v={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        new = not path_exists(self.spark, self.version_path(batch_id))
        df.write.mode("overwrite").parquet(self.version_path(batch_id))
        if new and self.keep:
            self.made.append(batch_id)
            while len(self.made) > self.keep:
                remove_folder(self.spark, self.version_path(self.made.pop(0)))

    def versions(self) -> list[int]:
        """Batch ids with a complete version, ascending."""
        found = [int(n[2:]) for n in list_children(self.spark, self.path) if n.startswith("v=")]
        return sorted(v for v in found if path_exists(self.spark, f"{self.version_path(v)}/_SUCCESS"))

    def latest_before(self, batch_id: int) -> int | None:
        earlier = [v for v in self.versions() if v < batch_id]
        return earlier[-1] if earlier else None

    def read_version(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.version_path(batch_id))

    def read_latest(self, below: int = 1 << 30) -> DataFrame | None:
        v = self.latest_before(below)
        return None if v is None else self.read_version(v)


class BucketedTable:
    """A table in buckets by the hash of its first key column, of which a change rewrites only those it touches.

    A change writes its buckets to a folder of its own and then a record of which version holds each bucket.
    The record takes effect as a whole, and a change that is made again after a stop starts from the one
    before it. What no recent record names is deleted by the run that wrote it.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str, key: list[str], buckets: int = BUCKETS):
        self.spark, self.schema, self.key = spark, schema, key
        path = f"{root.rstrip('/')}/{name}"
        found = [int(n[3:]) for n in list_children(spark, path) if n.startswith("by=")]
        self.buckets = found[0] if found else buckets  # as when the table was made
        self.path = f"{path}/by={self.buckets}"
        self.records: dict[int, dict[int, int]] = {}
        self.made: set[tuple[int, int]] = set()

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(self.buckets)).cast("int")

    def touched(self, *rows: DataFrame) -> list[int]:
        """The buckets to which rows with a key belong."""
        every = reduce(DataFrame.union, [r.select(self.bucket().alias("bucket")) for r in rows])
        return [r.bucket for r in every.distinct().collect()]

    def record(self, below: int = 1 << 30) -> dict[int, int] | None:
        """The version that holds each bucket after the newest change before ``below``; None for a table not made yet."""
        names = [n for n in list_children(self.spark, f"{self.path}/records") if n.startswith("v=")]
        for version in sorted((int(n[2:]) for n in names), reverse=True):
            path = f"{self.path}/records/v={version}"
            if version < below and path_exists(self.spark, f"{path}/_SUCCESS"):
                if version not in self.records:
                    self.records[version] = {r.bucket: r.version for r in self.spark.read.parquet(path).collect()}
                return self.records[version]
        return None

    def read_latest(self, below: int = 1 << 30, buckets: list[int] | None = None) -> DataFrame:
        """The table after the newest change before ``below``, or only some buckets of it."""
        held = self.record(below) or {}
        paths = [f"{self.path}/data/v={v}/bucket={b}" for b, v in sorted(held.items()) if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, version: int, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Put ``rows`` in the place of those that have one of the ``keys``."""
        before = self.record(version)
        touched = self.touched(rows, *([] if keys is None else [keys])) if before else []
        old = self.read_latest(version, touched)
        new = (old if keys is None else old.join(keys.select(*self.key), self.key, "left_anti")).unionByName(rows)
        path = f"{self.path}/data/v={version}"
        # Few files a bucket, but a bucket that one key fills is split.
        new.withColumn("bucket", self.bucket()).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        filled = [int(n[7:]) for n in list_children(self.spark, path) if n.startswith("bucket=")]
        held = {b: v for b, v in (before or {}).items() if b not in touched} | dict.fromkeys(filled, version)
        self.spark.createDataFrame(sorted(held.items()), "bucket int, version bigint").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/records/v={version}")
        self.records[version] = held
        self.made |= {(version, b) for b in filled}
        self._forget()

    def _forget(self) -> None:
        recent = sorted(self.records)[-KEPT_VERSIONS:]
        named = {(v, b) for r in recent for b, v in self.records[r].items()}
        for version, bucket in self.made - named:
            remove_folder(self.spark, f"{self.path}/data/v={version}/bucket={bucket}")
        self.made &= named
        for version in [v for v in self.records if v not in recent]:
            del self.records[version]
