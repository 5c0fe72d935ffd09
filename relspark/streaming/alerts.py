"""Customers who spend more than a limit within some weeks, kept day by day while payments stream in.

What a customer spent is kept per day. From it follow the stretches of days on which the sum of the last
weeks is above the limit; they are stored instead of single days. A batch goes through the days of its own
customers only, so a late payment or a correction changes their past alerts as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relspark.plans.payments import CURRENT_PAYMENTS_SQL
from relspark.session import checkpoint_root, fresh_path
from relspark.sources.tables import read_stream
from relspark.streaming.payments import revisions, run_on_versions
from relspark.streaming.state import BucketedTable

#: ``midnight`` tells payments made at 0:00 from others of the day, which the day's own midnight doesn't cover.
SPENT = "customer_id bigint, day date, midnight boolean, n bigint, amount decimal(18,2)"
ALERTS = "customer_id bigint, first_day date, last_day date, total decimal(18,2)"

#: The first midnight that covers a day's payments.
COVERED_FROM = "date_add(day, if(midnight, 0, 1))"


def alert_stretches(spent: DataFrame, weeks: int, threshold: str) -> DataFrame:
    """The days on which each customer's sum of the last weeks is above the threshold, as first and last day.

    A day's payments join the sum at their first midnight and leave it ``weeks`` weeks later.
    """
    begin = F.expr(COVERED_FROM)
    moves = F.array(F.struct(begin.alias("at"), "n", "amount"),
                    F.struct(F.date_add(begin, 7 * weeks).alias("at"), (-F.col("n")).alias("n"), (-F.col("amount")).cast("decimal(18,2)").alias("amount")))
    moved = spent.select("customer_id", F.inline(moves)).groupBy("customer_id", "at").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    by_day = Window.partitionBy("customer_id").orderBy("at")  # at most two rows for each day there is
    sums = moved.select("customer_id", F.col("at").alias("first_day"), F.date_sub(F.lead("at").over(by_day), 1).alias("last_day"),
                        F.sum("n").over(by_day).alias("n"), F.sum("amount").over(by_day).cast("decimal(18,2)").alias("total"))
    return sums.filter((F.col("n") > 0) & (F.col("total") > F.lit(threshold).cast("decimal(18,2)"))).drop("n")


class SpendingAlerts:
    """What customers spent and the alerts that follow, in buckets by customer below a folder."""

    def __init__(self, spark: SparkSession, root: str, weeks: int = 4, threshold: str = "20.00"):
        checkpoint_root(spark)
        self.weeks, self.threshold = weeks, threshold
        self.spent = BucketedTable(spark, root, "spent", SPENT, ["customer_id"])
        self.alerts = BucketedTable(spark, root, "alerts", ALERTS, ["customer_id"])

    def apply(self, updated: DataFrame, batch_id: int) -> None:
        """Take over what a batch changes; a batch that comes again starts from the one before it."""
        day = F.to_date("payment_date")
        changes = revisions(updated).select(
            "customer_id", day.alias("day"), (day.cast("timestamp_ntz") == F.col("payment_date")).alias("midnight"), "n",
            (F.col("amount") * F.col("n")).cast("decimal(18,2)").alias("amount")).checkpoint()
        customers = changes.select("customer_id").distinct()
        before = self.spent.read_latest(batch_id, self.spent.touched(customers)).join(customers, "customer_id", "left_semi")
        after = before.unionByName(changes).groupBy("customer_id", "day", "midnight").agg(
            F.sum("n").alias("n"), F.sum("amount").cast("decimal(18,2)").alias("amount")).filter("n <> 0").checkpoint()
        self.spent.replace(batch_id, after, customers)
        self.alerts.replace(batch_id, alert_stretches(after, self.weeks, self.threshold), customers)

    def read_latest(self) -> DataFrame:
        """as_of, customer_id and total for every midnight from the earliest to the latest payment."""
        first, last = self.spent.read_latest().agg(F.min(F.expr(COVERED_FROM)), F.max("day")).first()
        within = self.alerts.read_latest().filter((F.col("last_day") >= F.lit(first)) & (F.col("first_day") <= F.lit(last)))
        days = F.sequence(F.greatest("first_day", F.lit(first)), F.least("last_day", F.lit(last)))
        return within.select(F.explode(days).alias("day"), "customer_id", "total").select(
            F.col("day").cast("timestamp_ntz").alias("as_of"), "customer_id", "total")


def spending_alerts_job(spark: SparkSession, source_dir: str, root: str, weeks: int = 4, threshold: str = "20.00",
                        trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the stream over ``source_dir``; returns (query, alerts)."""
    alerts = SpendingAlerts(spark, root, weeks, threshold)
    stream = read_stream(spark, source_dir, "payment", max_files_per_trigger)
    return run_on_versions(stream, alerts.apply, f"{root}/checkpoint", trigger), alerts


def spending_alerts_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Who spent more than the limit in the four weeks before each midnight, after all payments have streamed in."""
    return spending_alerts_job(spark, base_dir, root or fresh_path(spark, "spending-alerts"))[1].read_latest()


SPENDING_ALERTS_STREAM_SQL = f"""WITH {CURRENT_PAYMENTS_SQL},
d AS (SELECT unnest(generate_series(date_trunc('day', min(payment_date)), max(payment_date), INTERVAL 1 DAY)) AS as_of, min(payment_date) AS earliest FROM cur)
SELECT as_of, customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM d JOIN cur ON payment_date > as_of - INTERVAL 28 DAY AND payment_date <= as_of
WHERE as_of >= earliest GROUP BY 1, 2 HAVING sum(amount) > 20.00"""
