"""Routines of the rental business, each run for all ids at once.

A routine that a database would call once per id (a balance, a stock check) is
expressed here as one set-based query over every id; asking about one id is a
filter on that result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relspark.functions.columns import days_between, year_month
from relspark.plans.payments import CURRENT_PAYMENTS_SQL, current_payments, current_payments_between
from relspark.session import checkpoint_root
from relspark.sources.tables import RENTAL_TABLES, RentalTables


def _ts(value: str):
    return F.lit(dt.datetime.fromisoformat(value)).cast("timestamp_ntz")


def _check_thresholds(min_purchases, min_amount):
    if min_purchases == 0 or float(min_amount) == 0:
        raise ValueError("rewards thresholds must be non-zero: pass min_purchases and min_amount")


def rewards_report_outputs(spark: SparkSession, base_dir: str, min_purchases: int = 1,
                           min_amount: str = "5.00", as_of: str = "2024-07-15 00:00:00"):
    """Customers whose previous-calendar-month payments exceed both thresholds, and their count.

    Returns ``(rows, count)``: the renter rows of qualifying customers, and a lazy
    one-row DataFrame counting every qualifying customer_id (with or without a renter row).
    """
    _check_thresholds(min_purchases, min_amount)
    db = RentalTables(spark, base_dir)
    day = dt.datetime.fromisoformat(as_of).date()
    this_month = day.replace(day=1)
    prev_month = (this_month - dt.timedelta(days=1)).replace(day=1)
    pays = current_payments_between(db, dt.datetime.combine(prev_month, dt.time()),
                                    dt.datetime.combine(this_month, dt.time()))
    qualifying = pays.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount")).filter(
        (F.col("purchases") > min_purchases) & (F.col("amount") > F.lit(min_amount).cast("decimal(18,2)")))
    rows = db.renter.join(qualifying.select("customer_id"), "customer_id", "left_semi")
    count = qualifying.agg(F.count(F.lit(1)).alias("qualifying_customers"))
    return rows, count


def rewards_report(spark: SparkSession, base_dir: str, min_purchases: int = 1, min_amount: str = "5.00",
                   as_of: str = "2024-07-15 00:00:00") -> DataFrame:
    """Renter rows of customers who qualify for the rewards mailing (see ``rewards_report_outputs``)."""
    return rewards_report_outputs(spark, base_dir, min_purchases, min_amount, as_of)[0]


def monthly_rewardees(spark: SparkSession, base_dir: str, min_purchases: int = 1,
                      min_amount: str = "5.00") -> DataFrame:
    """The rewards rule applied to every calendar month in one aggregate."""
    _check_thresholds(min_purchases, min_amount)
    db = RentalTables(spark, base_dir)
    per_month = current_payments(db.payment).groupBy(
        year_month("payment_date").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("decimal(18,2)").alias("amount"))
    qualifying = per_month.filter((F.col("purchases") > min_purchases)
                                  & (F.col("amount") > F.lit(min_amount).cast("decimal(18,2)")))
    return qualifying.join(db.renter.select("customer_id"), "customer_id", "left_semi").select(
        "month", "customer_id", "purchases", "amount")


def rental_charges(db: RentalTables) -> DataFrame:
    """What each rental costs: rental_id, customer_id, rental_date and charge.

    The charge is the film's rate and the fee for days over its rental duration. Rentals of unknown copies cost nothing and are left out.
    """
    rentals = db.rental.select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date").distinct()
    priced = rentals.join(db.inventory.select("inventory_id", "film_id"), "inventory_id") \
        .join(db.film.select("film_id", "rental_rate", "rental_duration"), "film_id")
    late = F.greatest(days_between("rental_date", "return_date") - F.col("rental_duration"), F.lit(0))  # 0 while it is out
    return priced.select("rental_id", "customer_id", "rental_date", (F.col("rental_rate") + late).cast("decimal(18,2)").alias("charge"))


def account_entries(db: RentalTables) -> DataFrame:
    """What customers owe and pay: customer_id, at and amount, one row a rental or payment.

    A rental is charged on its own date; a payment counts as a negative amount on its date.
    """
    charges = rental_charges(db).select("customer_id", F.col("rental_date").alias("at"), F.col("charge").alias("amount"))
    paid = current_payments(db.payment).select("customer_id", F.col("payment_date").alias("at"),
                                               (-F.col("amount")).cast("decimal(18,2)").alias("amount"))
    return charges.unionByName(paid)


def customer_balance(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Each renter's balance as of a date: rental fees plus late fees minus payments.

    All entries are summed per customer before the renter table is joined.
    """
    db = RentalTables(spark, base_dir)
    sums = account_entries(db).filter(F.col("at") <= _ts(as_of)).groupBy("customer_id").agg(F.sum("amount").alias("balance"))
    return db.renter.select("customer_id").join(sums, "customer_id", "left").select(
        "customer_id", F.coalesce("balance", F.lit(0)).cast("decimal(18,2)").alias("balance"))


def open_rental_copies(db: RentalTables) -> DataFrame:
    """Distinct inventory ids named by a rental row with a NULL return_date."""
    return db.rental.filter(F.col("return_date").isNull()).select("inventory_id").distinct()


def open_renters(db: RentalTables) -> DataFrame:
    """Distinct customers who have a copy out."""
    return db.rental.filter(F.col("return_date").isNull()).select("customer_id").distinct()


def _selected_copies(db: RentalTables, film_id=None, store_id=None) -> DataFrame:
    inv = db.inventory.select("inventory_id", "film_id", "store_id")
    if film_id is not None:
        inv = inv.filter(F.col("film_id") == film_id)
    if store_id is not None:
        inv = inv.filter(F.col("store_id") == store_id)
    return inv


def film_in_stock_outputs(spark: SparkSession, base_dir: str, film_id=None, store_id=None):
    """Copies available to rent (no open rental), and their number as a lazy one-row DataFrame."""
    db = RentalTables(spark, base_dir)
    rows = _selected_copies(db, film_id, store_id).join(open_rental_copies(db), "inventory_id", "left_anti")
    return rows, rows.agg(F.count(F.lit(1)).alias("copies"))


def film_not_in_stock_outputs(spark: SparkSession, base_dir: str, film_id=None, store_id=None):
    """Copies currently rented out, and their number as a lazy one-row DataFrame."""
    db = RentalTables(spark, base_dir)
    rows = _selected_copies(db, film_id, store_id).join(open_rental_copies(db), "inventory_id", "left_semi")
    return rows, rows.agg(F.count(F.lit(1)).alias("copies"))


def film_in_stock(spark: SparkSession, base_dir: str, film_id=None, store_id=None) -> DataFrame:
    """The copies of a film at a store that are available; every film and store by default."""
    return film_in_stock_outputs(spark, base_dir, film_id, store_id)[0]


def film_not_in_stock(spark: SparkSession, base_dir: str, film_id=None, store_id=None) -> DataFrame:
    """The copies of a film at a store that are rented out; every film and store by default."""
    return film_not_in_stock_outputs(spark, base_dir, film_id, store_id)[0]


def _asked_ids(spark: SparkSession, db: RentalTables, items) -> DataFrame:
    if items is None:
        return db.inventory.select("inventory_id").distinct()
    schema = T.StructType([T.StructField("inventory_id", T.LongType())])
    return spark.createDataFrame([(int(i),) for i in sorted(set(items))], schema)


def inventory_in_stock(spark: SparkSession, base_dir: str, items=None) -> DataFrame:
    """Per asked copy, whether it is available: true unless an open rental names it."""
    db = RentalTables(spark, base_dir)
    out = open_rental_copies(db).withColumn("__out", F.lit(True))
    return _asked_ids(spark, db, items).join(out, "inventory_id", "left").select(
        "inventory_id", F.col("__out").isNull().alias("in_stock"))


def copy_holders(db: RentalTables) -> DataFrame:
    """Each copy with an open rental: inventory_id, customer_id and how many different open rentals it has."""
    open_rentals = db.rental.filter(F.col("return_date").isNull()).select("rental_date", "inventory_id", "customer_id").distinct()
    return open_rentals.groupBy("inventory_id").agg(F.count("*").alias("open_rentals"), F.max("customer_id").alias("customer_id"))


def inventory_held_by_customer(spark: SparkSession, base_dir: str, items=None) -> DataFrame:
    """Per asked copy, the customer of its open rental, or NULL; two open rentals fail the job."""
    db = RentalTables(spark, base_dir)
    checkpoint_root(spark)
    # Written before it is checked, so that the join runs once and counting the rows fails as well.
    held = _asked_ids(spark, db, items).join(copy_holders(db), "inventory_id", "left").checkpoint()
    if not held.filter("open_rentals > 1").isEmpty():
        raise ValueError("a copy has more than one open rental")
    return held.select("inventory_id", "customer_id")


def overdue_rentals(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Open rentals kept longer than the film's rental duration as of a date, with days overdue."""
    db = RentalTables(spark, base_dir)
    open_rentals = db.rental.filter(F.col("return_date").isNull() & (F.col("rental_date") <= _ts(as_of))) \
        .groupBy("rental_date", "inventory_id", "customer_id").agg(F.min("rental_id").alias("rental_id"))
    joined = open_rentals.join(db.inventory.select("inventory_id", "film_id"), "inventory_id") \
        .join(db.film.select("film_id", "rental_duration"), "film_id")
    days_out = F.datediff(F.to_date(_ts(as_of)), F.to_date("rental_date"))
    return joined.filter(days_out > F.col("rental_duration")).select(
        "rental_id", "customer_id", "inventory_id", "film_id", "rental_date",
        (days_out - F.col("rental_duration")).cast("int").alias("days_overdue"))


def film_availability_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film and store with copies: copies, copies out and copies on the shelf."""
    db = RentalTables(spark, base_dir)
    flagged = db.inventory.select("inventory_id", "film_id", "store_id").join(
        open_rental_copies(db).withColumn("__out", F.lit(1)), "inventory_id", "left")
    agg = flagged.groupBy("film_id", "store_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count("__out").alias("copies_out"))
    return agg.withColumn("copies_in", F.col("copies") - F.col("copies_out"))


def register_tables(spark: SparkSession, base_dir: str, names=RENTAL_TABLES) -> None:
    """Register the rental tables of ``base_dir`` as temporary views under their names."""
    db = RentalTables(spark, base_dir)
    for name in names:
        db[name].createOrReplaceTempView(name)


def run_query(spark: SparkSession, base_dir: str,
              text: str = "select customer_id, first_name, last_name from renter;",
              args: dict | None = None) -> DataFrame:
    """Run query text supplied at run time, with named parameters (``:name``) bound by Spark.

    One trailing semicolon is accepted. The text must be a single query: it is
    wrapped as a subquery, so statements that are not queries fail to parse.
    """
    register_tables(spark, base_dir)
    body = text.strip()
    if body.endswith(";"):
        body = body[:-1]
    return spark.sql(f"SELECT * FROM ({body}\n)", args or {})


REWARDS_REPORT_SQL = f"""WITH {CURRENT_PAYMENTS_SQL},
q AS (SELECT customer_id FROM cur
      WHERE CAST(payment_date AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
      GROUP BY customer_id HAVING count(*) > 1 AND sum(amount) > 5.00)
SELECT r.* FROM renter r WHERE r.customer_id IN (SELECT customer_id FROM q)"""

MONTHLY_REWARDEES_SQL = f"""WITH {CURRENT_PAYMENTS_SQL}
SELECT strftime(payment_date, '%Y-%m') AS month, customer_id, count(*) AS purchases,
  CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM cur WHERE customer_id IN (SELECT customer_id FROM renter)
GROUP BY 1, 2 HAVING count(*) > 1 AND sum(amount) > 5.00"""

CUSTOMER_BALANCE_SQL = f"""WITH {CURRENT_PAYMENTS_SQL},
r AS (SELECT DISTINCT rental_id, customer_id, inventory_id, rental_date, return_date FROM rental
      WHERE rental_date <= TIMESTAMP '2025-01-01 00:00:00'),
f AS (SELECT r.customer_id, sum(fm.rental_rate) AS fees,
        sum(CASE WHEN date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) > fm.rental_duration
                 THEN date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) - fm.rental_duration
                 ELSE 0 END) AS late
      FROM r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film fm ON i.film_id = fm.film_id
      GROUP BY r.customer_id),
p AS (SELECT customer_id, sum(amount) AS paid FROM cur WHERE payment_date <= TIMESTAMP '2025-01-01 00:00:00'
      GROUP BY customer_id)
SELECT c.customer_id, CAST(coalesce(f.fees, 0) + coalesce(f.late, 0) - coalesce(p.paid, 0) AS DECIMAL(18,2)) AS balance
FROM renter c LEFT JOIN f ON c.customer_id = f.customer_id LEFT JOIN p ON c.customer_id = p.customer_id"""

FILM_IN_STOCK_SQL = """
SELECT inventory_id, film_id, store_id FROM inventory
WHERE inventory_id NOT IN (SELECT inventory_id FROM rental WHERE return_date IS NULL)"""

FILM_NOT_IN_STOCK_SQL = """
SELECT inventory_id, film_id, store_id FROM inventory
WHERE inventory_id IN (SELECT inventory_id FROM rental WHERE return_date IS NULL)"""

INVENTORY_IN_STOCK_SQL = """
SELECT DISTINCT inventory_id,
  NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS in_stock
FROM inventory i"""

INVENTORY_HELD_BY_CUSTOMER_SQL = """
SELECT DISTINCT i.inventory_id, o.customer_id FROM inventory i
LEFT JOIN (SELECT DISTINCT rental_date, inventory_id, customer_id FROM rental WHERE return_date IS NULL) o
  ON o.inventory_id = i.inventory_id"""

OVERDUE_RENTALS_SQL = """
WITH o AS (SELECT rental_date, inventory_id, customer_id, min(rental_id) AS rental_id FROM rental
           WHERE return_date IS NULL AND rental_date <= TIMESTAMP '2025-01-01 00:00:00' GROUP BY 1, 2, 3)
SELECT o.rental_id, o.customer_id, o.inventory_id, i.film_id, o.rental_date,
  CAST(date_diff('day', CAST(o.rental_date AS DATE), DATE '2025-01-01') - f.rental_duration AS INTEGER) AS days_overdue
FROM o JOIN inventory i ON o.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
WHERE date_diff('day', CAST(o.rental_date AS DATE), DATE '2025-01-01') > f.rental_duration"""

FILM_AVAILABILITY_BY_STORE_SQL = """
WITH o AS (SELECT DISTINCT inventory_id FROM rental WHERE return_date IS NULL)
SELECT i.film_id, i.store_id, count(*) AS copies, count(o.inventory_id) AS copies_out,
  count(*) - count(o.inventory_id) AS copies_in
FROM inventory i LEFT JOIN o ON i.inventory_id = o.inventory_id GROUP BY 1, 2"""

RUN_QUERY_SQL = "SELECT customer_id, first_name, last_name FROM renter"
