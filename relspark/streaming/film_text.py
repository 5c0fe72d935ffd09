"""Keep the film_text mirror in step with the film change feed read as a stream.

Changes take effect in seq order whatever order or batches they arrive in. Every change is kept under the
ids that it names, next to the row that the mirror started with. A batch is applied by going through the
whole history of the ids that it names, and of those that films moved from or to, so a late change falls
into its place. Only the buckets that hold those ids are read and rewritten. Repeated seqs take effect
once; malformed rows are set aside.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.operators.changes import apply_mirror_changes, split_changes
from relspark.session import checkpoint_root, fresh_path
from relspark.sources.tables import RentalTables, read_stream
from relspark.streaming.state import BUCKETS, BucketedTable, VersionedTable

TEXTS = "film_id bigint, title string, description string"
HISTORY = f"film_id bigint, seq bigint, op string, before struct<{TEXTS}>, after struct<{TEXTS}>, changed_at timestamp_ntz"


def at_once(*jobs: Callable[[], None]) -> None:
    """Run independent jobs side by side."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        list(pool.map(lambda job: job(), jobs))


def under_ids(changes: DataFrame) -> DataFrame:
    """Each change once for each id that it names."""
    ids = F.array_distinct(F.array_compact(F.array("before.film_id", "after.film_id")))
    return changes.select(F.explode(ids).alias("film_id"), "seq", "op", "before", "after", "changed_at")


class FilmMirror:
    """The mirror and the history of its ids, in buckets below a folder."""

    def __init__(self, spark: SparkSession, root: str, films: DataFrame, exact: bool = False, buckets: int = BUCKETS):
        checkpoint_root(spark)
        self.exact = exact
        self.texts = BucketedTable(spark, root, "film_text", TEXTS, ["film_id"], buckets)
        self.history = BucketedTable(spark, root, "history", HISTORY, ["film_id"], buckets)
        films = films.select("film_id", "title", "description")
        none = F.lit(None)
        history = films.select("film_id", none.cast("bigint").alias("seq"), F.lit("start").alias("op"), none.cast(f"struct<{TEXTS}>").alias("before"),
                               F.struct(*films.columns).alias("after"), none.cast("timestamp_ntz").alias("changed_at"))
        at_once(*[partial(table.replace, -1, rows) for table, rows in ((self.texts, films), (self.history, history)) if table.record() is None])

    def related(self, changes: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
        """The ids that the changes name or that films moved from or to, and their history before ``version``."""
        ids = last = changes.select("film_id").distinct().checkpoint()
        found = []
        while not last.isEmpty():
            past = self.history.read_latest(version, self.history.touched(last)).join(last, "film_id", "left_semi").checkpoint()
            found.append(past)
            last = under_ids(past).select("film_id").distinct().join(ids, "film_id", "left_anti").checkpoint()
            ids = ids.union(last)
        past = found[0] if found else self.history.read_latest(version, [])
        for more in found[1:]:
            past = past.union(more)
        return ids, past

    def apply(self, changes: DataFrame, version: int) -> DataFrame:
        """Bring the mirror up to date with valid changes; returns the ids whose rows may have changed."""
        fresh = under_ids(changes).checkpoint()
        ids, past = self.related(fresh, version)
        start = past.filter("op = 'start'").select("after.*")
        rows = apply_mirror_changes(start, past.filter("op <> 'start'").union(fresh).drop("film_id"), self.exact)
        at_once(partial(self.texts.replace, version, rows, ids), partial(self.history.replace, version, fresh))
        return ids

    def read_latest(self) -> DataFrame:
        return self.texts.read_latest()


def film_text_job(spark: SparkSession, source_dir: str, tables_dir: str, root: str, exact: bool = False,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None, buckets: int = BUCKETS):
    """Start the mirror stream; returns (query, mirror)."""
    mirror = FilmMirror(spark, root, RentalTables(spark, tables_dir).film, exact, buckets)
    rejected = VersionedTable(spark, root, "rejected_changes")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good, bad = split_changes(batch)
            rejected.write(bad, batch_id)
            mirror.apply(good, batch_id)
        finally:
            batch.unpersist()

    stream = read_stream(spark, source_dir, "film_changes", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint") \
        .trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if (trigger or {"availableNow": True}).get("availableNow"):
        query.awaitTermination()
    return query, mirror


def film_text_sync_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The film_text mirror after the whole change feed has streamed in."""
    root = root or fresh_path(spark, "film-text-stream")
    _, mirror = film_text_job(spark, base_dir, base_dir, root)
    return mirror.read_latest()
