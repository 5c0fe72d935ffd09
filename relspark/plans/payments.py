"""Payment reports over the current payment rows.

Payments arrive repeatedly: exact repeats and corrections share a ``payment_id``.
``current_payments`` keeps one row per id; every payment report builds on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.functions.columns import month_name, year_month
from relspark.operators.aggregates import latest_per_key, share_of_total, with_group_values
from relspark.session import checkpoint_root, fresh_path
from relspark.sources.tables import RentalTables

# Which delivery of a payment is current: latest last_update, then the tie-breakers.
PAYMENT_VERSION_ORDER = ["last_update", "amount", "payment_date", "customer_id", "staff_id", "rental_id"]


def current_payments(payment: DataFrame) -> DataFrame:
    """One current row per payment_id: the greatest last_update (NULL lowest), then the tie-breakers.

    Idempotent: merging its own output, or a delivery appended twice, gives the same rows.
    """
    return latest_per_key(payment, "payment_id", PAYMENT_VERSION_ORDER)


def merge_payment_deliveries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge repeated and corrected deliveries into one current row per payment id and write the table.

    The merged table is clustered by ``payment_id`` (range partitions, sorted within),
    so later merges and joins on the id read sorted, skippable row groups. Merging the
    written table again, or with a delivery appended twice, gives the same rows.
    """
    merged = current_payments(RentalTables(spark, base_dir).payment)
    path = out_dir.rstrip("/") if out_dir else fresh_path(spark, "payment")
    merged.repartitionByRange("payment_id").sortWithinPartitions("payment_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def payments_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and total of current payments per calendar year."""
    cur = current_payments(RentalTables(spark, base_dir).payment)
    return cur.groupBy(F.year("payment_date").alias("year")).agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast("decimal(18,2)").alias("total"))


def monthly_payment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment totals per month name across years, with each month's percentage of the whole."""
    cur = current_payments(RentalTables(spark, base_dir).payment)
    named = cur.select(month_name("payment_date").alias("payment_month"), "amount")
    return share_of_total(named, "payment_month", "amount", "month_total", "pct_of_total")


def payment_stats_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest, smallest, mean and total payment and the count per customer, largest total first."""
    cur = current_payments(RentalTables(spark, base_dir).payment)
    stats = cur.groupBy("customer_id").agg(
        F.max("amount").alias("max_amount"), F.min("amount").alias("min_amount"),
        F.round(F.avg("amount"), 6).cast("decimal(9,6)").alias("avg_amount"),
        F.sum("amount").cast("decimal(18,2)").alias("tot_amt"),
        F.count("amount").alias("count_amount"))
    return stats.orderBy(F.desc("tot_amt"))


def recent_totals_above(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31 00:00:00",
                        weeks: int = 4, threshold: str = "20.00") -> DataFrame:
    """Customers whose payments in ``(as_of - weeks, as_of]`` sum to more than ``threshold``.

    The window is on the raw timestamp, so the range reaches the Parquet scan.
    """
    end = dt.datetime.fromisoformat(as_of)
    start = end - dt.timedelta(days=7 * weeks)
    pay = RentalTables(spark, base_dir).payment.filter(
        (F.col("payment_date") > F.lit(start).cast("timestamp_ntz"))
        & (F.col("payment_date") <= F.lit(end).cast("timestamp_ntz")))
    # Current versions are chosen among all deliveries of the ids seen in the window:
    # a correction may move a payment out of the window, so merge before filtering again.
    ids = pay.select("payment_id").distinct()
    all_versions = RentalTables(spark, base_dir).payment.join(ids, "payment_id", "left_semi")
    cur = current_payments(all_versions).filter(
        (F.col("payment_date") > F.lit(start).cast("timestamp_ntz"))
        & (F.col("payment_date") <= F.lit(end).cast("timestamp_ntz")))
    totals = cur.groupBy("customer_id").agg(F.sum("amount").cast("decimal(18,2)").alias("total"))
    return totals.filter(F.col("total") > F.lit(threshold).cast("decimal(18,2)"))


def rental_copies(db: RentalTables, named: DataFrame | None = None) -> DataFrame:
    """One row per rental_id with its copy (repeated deliveries of a rental are copies).

    Aggregated by rental_id, so the result is already hash-partitioned on the key the
    payments join on: only the payment side moves for that join. ``named`` limits the
    rentals to those that its rental_id names.
    """
    rentals = db.rental if named is None else db.rental.join(named.select("rental_id"), "rental_id", "left_semi")
    return rentals.groupBy("rental_id").agg(F.min("inventory_id").alias("inventory_id"))


def payments_with_copy(db: RentalTables, payments: DataFrame | None = None) -> DataFrame:
    """Current payments with the rented copy's inventory_id; NULL or dangling rental_ids drop out.

    Given ``payments``, a small part of the table, only their own rentals are grouped.
    """
    cur = payments if payments is not None else current_payments(db.payment)
    return cur.filter(F.col("rental_id").isNotNull()).join(rental_copies(db, payments), "rental_id")


def payments_with_store(db: RentalTables, payments: DataFrame | None = None) -> DataFrame:
    """Current payments credited to the store owning the rented copy.

    Payments with a NULL or dangling rental_id, and rentals of missing copies, drop out.
    """
    return payments_with_copy(db, payments).join(db.inventory.select("inventory_id", "store_id"), "inventory_id")


def store_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment count and revenue per store and calendar month (yyyy-MM)."""
    db = RentalTables(spark, base_dir)
    return payments_with_store(db).groupBy("store_id", year_month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("revenue"))


def unusual_payments(spark: SparkSession, base_dir: str, factor: int = 5) -> DataFrame:
    """Payments of more than ``factor`` times the customer's mean, with the customer's figures and largest payment."""
    checkpoint_root(spark)
    cur = current_payments(RentalTables(spark, base_dir).payment).select("payment_id", "customer_id", "amount").checkpoint()
    amount = F.col("amount")
    figures = {"payments": F.count("*"), "total": F.sum(amount).cast("decimal(18,2)"), "largest": F.max(amount)}
    above = (amount > 0) & (amount * F.col("payments") > F.lit(factor) * F.col("total"))
    return with_group_values(cur, "customer_id", figures).filter(above)


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and revenue by year, store and film category, with all subtotals; NULL stands for all.

    Sales are summed per year, store and film first. Only levels with a category meet the categories, so a film in
    several counts once in the others.
    """
    db = RentalTables(spark, base_dir)
    films = payments_with_copy(db).join(db.inventory.select("inventory_id", "store_id", "film_id"), "inventory_id").groupBy(
        F.year("payment_date").alias("year"), "store_id", "film_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
    categories = db.film_category.select("film_id", F.col("name").alias("category")).distinct()
    sums = F.sum("payments").alias("payments"), F.sum("revenue").cast("decimal(18,2)").alias("revenue")
    whole = films.cube("year", "store_id").agg(*sums).withColumn("category", F.lit(None).cast("string")).filter("payments > 0")
    columns = [F.col(c) for c in ("year", "store_id", "category")]
    levels = [columns, [columns[0], columns[2]], columns[1:], columns[2:]]
    return films.join(categories, "film_id").groupingSets(levels, *columns).agg(*sums).unionByName(whole)


# DuckDB reference SQL: one current row per payment id.
CURRENT_PAYMENTS_SQL = """
cur AS (
  SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC NULLS LAST,
      amount DESC NULLS LAST, payment_date DESC NULLS LAST, customer_id DESC NULLS LAST,
      staff_id DESC NULLS LAST, rental_id DESC NULLS LAST) AS rn
    FROM payment) WHERE rn = 1)"""

MERGE_PAYMENT_DELIVERIES_SQL = f"WITH {CURRENT_PAYMENTS_SQL} SELECT * FROM cur"

PAYMENTS_BY_YEAR_SQL = f"""WITH {CURRENT_PAYMENTS_SQL}
SELECT CAST(year(payment_date) AS INTEGER) AS year, count(*) AS payment_count,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM cur GROUP BY 1"""

MONTHLY_PAYMENT_SHARE_SQL = f"""WITH {CURRENT_PAYMENTS_SQL},
m AS (SELECT monthname(payment_date) AS payment_month, CAST(sum(amount) AS DECIMAL(18,2)) AS month_total
      FROM cur GROUP BY 1)
SELECT payment_month, month_total,
  CAST(CASE WHEN sum(month_total) OVER () = 0 THEN NULL
       ELSE round(CAST(month_total AS DECIMAL(38,10)) * 100 / sum(month_total) OVER (), 2) END
       AS DECIMAL(10,2)) AS pct_of_total
FROM m"""

PAYMENT_STATS_BY_CUSTOMER_SQL = f"""WITH {CURRENT_PAYMENTS_SQL}
SELECT customer_id, max(amount) AS max_amount, min(amount) AS min_amount,
  CAST(round(avg(CAST(amount AS DECIMAL(18,6))), 6) AS DECIMAL(9,6)) AS avg_amount,
  CAST(sum(amount) AS DECIMAL(18,2)) AS tot_amt, count(amount) AS count_amount
FROM cur GROUP BY customer_id"""

RECENT_TOTALS_ABOVE_SQL = f"""WITH {CURRENT_PAYMENTS_SQL}
SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM cur
WHERE payment_date > TIMESTAMP '2024-12-03 00:00:00' AND payment_date <= TIMESTAMP '2024-12-31 00:00:00'
GROUP BY customer_id HAVING sum(amount) > 20.00"""

STORE_MONTHLY_REVENUE_SQL = f"""WITH {CURRENT_PAYMENTS_SQL},
r AS (SELECT DISTINCT rental_id, inventory_id FROM rental)
SELECT i.store_id, strftime(c.payment_date, '%Y-%m') AS month, count(*) AS payments,
       CAST(sum(c.amount) AS DECIMAL(18,2)) AS revenue
FROM cur c JOIN r ON c.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1, 2"""


UNUSUAL_PAYMENTS_SQL = f"""WITH {CURRENT_PAYMENTS_SQL},
c AS (SELECT customer_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS total, max(amount) AS largest FROM cur GROUP BY 1)
SELECT payment_id, cur.customer_id, amount, payments, total, largest FROM cur JOIN c ON c.customer_id = cur.customer_id
WHERE amount > 0 AND CAST(amount AS DECIMAL(38,2)) * payments > 5 * total"""

SALES_CUBE_SQL = f"""WITH {CURRENT_PAYMENTS_SQL},
r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
s AS (SELECT CAST(year(payment_date) AS INTEGER) AS year, i.store_id, i.film_id, amount
      FROM cur JOIN r ON cur.rental_id = r.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id),
c AS (SELECT DISTINCT film_id, name AS category FROM film_category)
SELECT year, store_id, NULL AS category, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM s GROUP BY CUBE (year, store_id) HAVING count(*) > 0
UNION ALL
SELECT year, store_id, category, count(*), CAST(sum(amount) AS DECIMAL(18,2)) FROM s JOIN c ON c.film_id = s.film_id
GROUP BY GROUPING SETS ((year, store_id, category), (year, category), (store_id, category), (category))"""


def current_payments_between(db: RentalTables, start, end) -> DataFrame:
    """Current payment rows with ``start <= payment_date < end``.

    The raw range filter reaches the Parquet scan and selects the candidate ids;
    all deliveries of those ids are then merged, so a correction that moved a
    payment out of the range is honoured, and the range is applied again.
    """
    def in_range(df):
        return df.filter((F.col("payment_date") >= F.lit(start).cast("timestamp_ntz"))
                         & (F.col("payment_date") < F.lit(end).cast("timestamp_ntz")))
    ids = in_range(db.payment).select("payment_id").distinct()
    versions = db.payment.join(ids, "payment_id", "left_semi")
    return in_range(current_payments(versions))
