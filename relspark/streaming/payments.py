"""Payment totals kept current while payments stream in, with late rows and corrections.

Structured Streaming keeps, per payment id in its state store, the set of versions
delivered so far, each tagged with the processing time of the micro-batch that
brought it (constant within a batch, and restored on replay). What doesn't carry the
batch's own tag was there before, whichever way the clock went in between. So each
micro-batch sees, for every payment it touched, the version credited so far and the
current one: the totals subtract the first and add the second.
A correction replaces what it corrects, an exact repeat changes nothing, and
lateness never drops a row. Only the touched ids are processed per batch; the
totals are small per-key tables versioned by batch id, so a replayed batch
overwrites its own output.

The state holds every delivered version of every payment, because a correction may
arrive however late; on a cluster, run it with the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.plans.payments import CURRENT_PAYMENTS_SQL, PAYMENT_VERSION_ORDER, payments_with_store
from relspark.plans.views import _store_labels
from relspark.session import fresh_path
from relspark.sources.tables import RentalTables, read_stream
from relspark.streaming.state import KEPT_VERSIONS, VersionedTable


def payment_versions(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per payment_id, every distinct delivered version with its tag, and the batch's own tag."""
    tagged = stream.withColumn("arrived", F.current_timestamp())
    return tagged.groupBy("payment_id").agg(
        F.collect_set(F.struct(*PAYMENT_VERSION_ORDER, "arrived")).alias("versions")) \
        .withColumn("now", F.current_timestamp())


def _best(versions) -> F.Column:
    """The current version among ``versions``: greatest by the version order, NULL lowest."""
    return F.array_max(F.transform(versions, lambda v: F.struct(*[v[c].alias(c) for c in PAYMENT_VERSION_ORDER])))


def revisions(updated: DataFrame) -> DataFrame:
    """What a micro-batch changes: payment rows with n = 1 for a new current version, -1 for the one credited so far.

    Payments whose current version stays the same give no rows.
    """
    credited = _best(F.filter("versions", lambda v: v["arrived"] != F.col("now")))
    both = updated.select("payment_id", _best(F.col("versions")).alias("after"), credited.alias("before"))
    signed = F.array(F.struct(F.lit(1).cast("long").alias("n"), F.col("after").alias("row")),
                     F.struct(F.lit(-1).cast("long").alias("n"), F.col("before").alias("row")))
    changed = both.filter(~F.col("after").eqNullSafe(F.col("before"))).select("payment_id", F.explode(signed).alias("x"))
    return changed.filter(F.col("x.row").isNotNull()).select("payment_id", "x.n", "x.row.*")


def make_totals_batch(spark: SparkSession, root: str, keys: list[str],
                      keyed: Callable[[DataFrame], DataFrame],
                      present: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function over updated payment versions maintaining (keys, n, amount).

    ``keyed`` maps payment rows to rows carrying ``keys``, ``n`` and ``amount`` (it may drop
    payments that have no key, such as payments of no rental). ``present`` turns the
    totals into the output table, which is written after each batch as ``result``.
    """
    totals = VersionedTable(spark, root, "totals", keep=KEPT_VERSIONS)
    result = VersionedTable(spark, root, "result", keep=KEPT_VERSIONS)

    def apply(updated: DataFrame, batch_id: int) -> None:
        changes = revisions(updated).persist()
        try:
            delta = keyed(changes).select(*keys, "n", (F.col("amount") * F.col("n")).cast("decimal(18,2)").alias("amount"))
            prev = totals.read_latest(batch_id)
            if prev is not None:
                delta = delta.unionByName(prev.select(*keys, "n", "amount"))
            new = delta.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("amount").cast("decimal(18,2)").alias("amount"))
            totals.write(new.filter(F.col("n") != 0), batch_id)
        finally:
            changes.unpersist()
        if present is not None:
            result.write(present(totals.read_version(batch_id)), batch_id)

    return apply, result


def run_on_versions(stream: DataFrame, apply, checkpoint: str, trigger: dict | None):
    """Start a stream that hands each micro-batch's updated payment versions to ``apply``."""
    writer = payment_versions(stream).writeStream.outputMode("update").foreachBatch(apply) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if (trigger or {"availableNow": True}).get("availableNow") or (trigger or {}).get("once"):
        query.awaitTermination()
    return query


def _daily_present(totals: DataFrame) -> DataFrame:
    return totals.select("day", F.col("n").alias("payments"), F.col("amount").alias("revenue"))


def daily_revenue_job(spark: SparkSession, source_dir: str, root: str, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None):
    """Start the daily revenue stream over ``source_dir``; returns (query, output table)."""
    def keyed(df):
        return df.select(F.to_date("payment_date").alias("day"), "n", "amount")
    apply, result = make_totals_batch(spark, root, ["day"], keyed, _daily_present)
    stream = read_stream(spark, source_dir, "payment", max_files_per_trigger)
    return run_on_versions(stream, apply, f"{root}/checkpoint", trigger), result


def daily_revenue_result(result: VersionedTable) -> DataFrame:
    return result.read_latest()


def daily_revenue_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Daily payment count and revenue, maintained as payments stream in; returns the current table."""
    root = root or fresh_path(spark, "daily-revenue")
    _, result = daily_revenue_job(spark, base_dir, root)
    return daily_revenue_result(result)


def sales_by_store_job(spark: SparkSession, source_dir: str, tables_dir: str, root: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the store sales stream: payments from ``source_dir``, the rest from ``tables_dir``."""
    db = RentalTables(spark, tables_dir)

    def keyed(df):
        return payments_with_store(db, payments=df).select("store_id", "n", "amount")

    def present(totals):
        per_store = totals.select("store_id", F.col("amount").alias("total_sales"))
        return _store_labels(db, per_store).select("store_id", "store", "manager", "total_sales")
    apply, result = make_totals_batch(spark, root, ["store_id"], keyed, present)
    stream = read_stream(spark, source_dir, "payment", max_files_per_trigger)
    return run_on_versions(stream, apply, f"{root}/checkpoint", trigger), result


def sales_by_store_result(spark: SparkSession, tables_dir: str, result: VersionedTable) -> DataFrame:
    return result.read_latest()


def sales_by_store_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store sales totals kept current as payments stream in; returns the current table."""
    root = root or fresh_path(spark, "sales-by-store")
    _, result = sales_by_store_job(spark, base_dir, base_dir, root)
    return sales_by_store_result(spark, base_dir, result)


DAILY_REVENUE_STREAM_SQL = f"""WITH {CURRENT_PAYMENTS_SQL}
SELECT CAST(payment_date AS DATE) AS day, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM cur GROUP BY 1"""

SALES_BY_STORE_STREAM_SQL = f"""WITH {CURRENT_PAYMENTS_SQL},
r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
t AS (SELECT i.store_id, CAST(sum(c.amount) AS DECIMAL(18,2)) AS total_sales
      FROM cur c JOIN r ON c.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
      GROUP BY i.store_id)
SELECT t.store_id, a.city || ',' || a.country AS store, m.first_name || ' ' || m.last_name AS manager, t.total_sales
FROM t JOIN store s ON t.store_id = s.store_id JOIN address a ON s.address_id = a.address_id
JOIN staff m ON s.manager_staff_id = m.staff_id"""
