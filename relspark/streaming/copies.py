"""The set of copies currently rented out, and by whom, maintained as rental rows stream in.

The open-rental choice per copy (latest rental_date, then largest rental_id) is a
``max`` aggregate that Structured Streaming keeps in its state store, so it does
not depend on arrival order. Each micro-batch's updated copies, joined to inventory for film
and store, replace their rows in the output table, of which only their buckets are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.session import fresh_path
from relspark.sources.tables import RentalTables, read_stream
from relspark.streaming.state import BucketedTable

COPIES_OUT = "inventory_id bigint, film_id bigint, store_id bigint, customer_id bigint, rental_date timestamp_ntz"


def copies_out_job(spark: SparkSession, source_dir: str, tables_dir: str, root: str,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the stream; returns (query, output table)."""
    inventory = RentalTables(spark, tables_dir).inventory.select("inventory_id", "film_id", "store_id")
    out = BucketedTable(spark, root, "copies_out", COPIES_OUT, ["inventory_id"])
    rentals = read_stream(spark, source_dir, "rental", max_files_per_trigger)
    holders = rentals.filter(F.col("return_date").isNull()).groupBy("inventory_id").agg(
        F.max(F.struct("rental_date", "rental_id", "customer_id")).alias("h"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        held = batch.select("inventory_id", "h.customer_id", "h.rental_date").join(inventory, "inventory_id")
        out.replace(batch_id, held.select("inventory_id", "film_id", "store_id", "customer_id", "rental_date"), batch.select("inventory_id"))

    writer = holders.writeStream.outputMode("update").foreachBatch(apply) \
        .option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if (trigger or {"availableNow": True}).get("availableNow"):
        query.awaitTermination()
    return query, out


def copies_out_result(out: BucketedTable) -> DataFrame:
    return out.read_latest()


def copies_out_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Copies currently rented out with the holder and rental date; returns the current table."""
    root = root or fresh_path(spark, "copies-out")
    _, out = copies_out_job(spark, base_dir, base_dir, root)
    return copies_out_result(out)


COPIES_OUT_STREAM_SQL = """
WITH o AS (SELECT inventory_id, arg_max(customer_id, (rental_date, rental_id)) AS customer_id,
             max(rental_date) AS rental_date FROM rental WHERE return_date IS NULL GROUP BY 1)
SELECT i.inventory_id, i.film_id, i.store_id, o.customer_id, o.rental_date
FROM o JOIN inventory i ON o.inventory_id = i.inventory_id"""
