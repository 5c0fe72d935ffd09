"""Customer accounts: what each rental still owes, people who signed up more than once, and those who have left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relspark.functions.columns import days_between
from relspark.plans.maintenance import write_snapshot
from relspark.plans.payments import CURRENT_PAYMENTS_SQL, current_payments
from relspark.plans.routines import open_renters, rental_charges
from relspark.session import fresh_path
from relspark.sources.tables import RentalTables


def reconcile_rental_payments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each rental's fee, late fee, payments and what is due, with 'settled', 'owing' or 'overpaid'.

    Payments that name no known rental are written to ``<out>/unmatched_payments``, so
    that paid amounts and unmatched ones add up to all current payments. Payments are
    summed per rental before the join.
    """
    db = RentalTables(spark, base_dir)
    out = out_dir.rstrip("/") if out_dir else fresh_path(spark, "reconciled")
    current = current_payments(db.payment)
    rentals = db.rental.groupBy("rental_id").agg(
        F.min(F.struct("customer_id", "inventory_id", "rental_date", "return_date")).alias("r")).select("rental_id", "r.*")
    # Payments without a rental stay out of the join: as one key, they would fill one task.
    named = current.filter(F.col("rental_id").isNotNull())
    unmatched = named.join(db.rental.select("rental_id"), "rental_id", "left_anti").select(*current.columns) \
        .unionByName(current.filter(F.col("rental_id").isNull()))
    write_snapshot(unmatched, f"{out}/unmatched_payments")

    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(18,2)")
    paid = named.groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    copies = db.inventory.select("inventory_id", "film_id").join(
        db.film.select("film_id", "rental_rate", "rental_duration"), "film_id")
    late = F.greatest(days_between("rental_date", "return_date") - F.col("rental_duration"), F.lit(0))
    priced = rentals.join(copies, "inventory_id", "left").join(paid, "rental_id", "left").select(
        "rental_id", "customer_id", money(F.col("rental_rate")).alias("fee"), money(late).alias("late_fee"),
        money(F.col("paid")).alias("paid"))
    due = priced.withColumn("due", (F.col("fee") + F.col("late_fee") - F.col("paid")).cast("decimal(18,2)"))
    return due.withColumn("status", F.when(F.col("due") == 0, "settled").when(F.col("due") > 0, "owing").otherwise("overpaid"))


def merge_duplicate_renters(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge renters with the same name and email into the earliest of them; one row per merged renter.

    Names and emails are compared without surrounding spaces and letter case; renters
    without an email are never merged. The new renter, rental and payment tables are
    written below ``out_dir`` under their usual file names, so the folder can be read
    by the other jobs. The result counts the rentals and payments that moved.
    """
    db = RentalTables(spark, base_dir)
    out = out_dir.rstrip("/") if out_dir else fresh_path(spark, "merged-renters")
    person = ["__first", "__last", "__email"]
    people = db.renter.filter(F.col("email").isNotNull()).select("customer_id", "create_date", *[
        F.lower(F.trim(c)).alias(p) for c, p in zip(("first_name", "last_name", "email"), person)])
    kept = people.groupBy(*person).agg(F.min(F.struct("create_date", "customer_id")).alias("__kept"), F.count(F.lit(1)).alias("__n")) \
        .filter(F.col("__n") > 1).select(*person, F.col("__kept.customer_id").alias("kept_customer_id"))
    merged = write_snapshot(people.join(kept, person).filter(F.col("customer_id") != F.col("kept_customer_id"))
                            .select("customer_id", "kept_customer_id").distinct(), f"{out}/merged")

    write_snapshot(db.renter.join(merged, "customer_id", "left_anti").select(*db.renter.columns), f"{out}/renter.parquet")
    result = merged
    for table, key in (("rental", "rental_id"), ("payment", "payment_id")):
        rows = db[table]
        moved = rows.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id"))
        write_snapshot(moved.select(*rows.columns), f"{out}/{table}.parquet")
        counts = rows.join(merged, "customer_id", "left_semi").select("customer_id", key).distinct() \
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias(f"{table}s"))
        result = result.join(counts, "customer_id", "left")
    return result.select("customer_id", "kept_customer_id", F.coalesce("rentals", F.lit(0)).alias("rentals"),
                         F.coalesce("payments", F.lit(0)).alias("payments"))


def aged_debts(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """The rentals that customers still owe for at ``as_of``, when their payments settle the oldest charges first.

    Charges are first summed by customer and day. Running totals over a customer's days tell which days
    are paid for, and only the rentals of the other days are put in order, each day by itself. So a
    customer with very many rentals is not one task.
    """
    db = RentalTables(spark, base_dir)
    moment = F.lit(dt.datetime.fromisoformat(as_of)).cast("timestamp_ntz")
    charges = rental_charges(db).filter(F.col("rental_date") <= moment).withColumn("day", F.to_date("rental_date"))
    paid = current_payments(db.payment).filter(F.col("payment_date") <= moment).groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    days = charges.groupBy("customer_id", "day").agg(F.sum("charge").alias("due"))
    until = F.sum("due").over(Window.partitionBy("customer_id").orderBy("day"))
    owing = days.withColumn("until", until).join(paid, "customer_id", "left") \
        .withColumn("credit", F.greatest(F.coalesce("paid", F.lit(0)), F.lit(0)) - (F.col("until") - F.col("due"))) \
        .filter(F.col("credit") < F.col("due")).select("customer_id", "day", "credit")
    # A day's credit is what is left for it; below 0, earlier days already took more than was paid.
    so_far = F.sum("charge").over(Window.partitionBy("customer_id", "day").orderBy("rental_date", "rental_id"))
    left = F.least(F.col("charge"), so_far - F.col("credit")).cast("decimal(18,2)")
    return charges.join(owing, ["customer_id", "day"]).withColumn("unpaid", left).filter(F.col("unpaid") > 0).select(
        "rental_id", "customer_id", "rental_date", "charge", "unpaid", F.date_diff(F.to_date(moment), "day").alias("days_old"))


def erase_former_renters(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blank the names, emails, addresses and phones of inactive renters who hold no copy.

    An address goes only if nobody else uses it: no other renter, staff member or store. City and
    country stay, so that reports by place keep their figures. The new renter and address tables are
    written below ``out_dir`` under their usual file names; the tables read are left as they are.
    Returns the erased renters, and whether their address was erased with them.
    """
    db = RentalTables(spark, base_dir)
    out = out_dir.rstrip("/") if out_dir else fresh_path(spark, "erased-renters")
    blank = lambda flag, texts, optional: lambda c: (
        F.when(flag, F.lit("")).otherwise(F.col(c)).alias(c) if c in texts else
        F.when(~flag, F.col(c)).alias(c) if c in optional else F.col(c))

    renters = db.renter.join(open_renters(db).withColumn("__renting", F.lit(True)), "customer_id", "left") \
        .withColumn("__gone", ~F.col("active") & F.col("__renting").isNull())
    people = blank(F.col("__gone"), ("first_name", "last_name"), ("email",))
    write_snapshot(renters.select(*map(people, db.renter.columns)), f"{out}/renter.parquet")

    # Only ids are kept of who was erased.
    users = write_snapshot(renters.select("customer_id", "address_id", F.col("__gone").alias("gone")), f"{out}/users")
    in_use = users.filter(~F.col("gone")).select("address_id").union(db.staff.select("address_id")).union(db.store.select("address_id"))
    unused = users.filter("gone").select("address_id").distinct().join(in_use, "address_id", "left_anti")
    unused = write_snapshot(unused.join(db.address, "address_id", "left_semi").withColumn("__unused", F.lit(True)), f"{out}/unused")
    places = blank(F.col("__unused").isNotNull(), ("address", "district", "phone"), ("address2", "postal_code"))
    write_snapshot(db.address.join(unused, "address_id", "left").select(*map(places, db.address.columns)), f"{out}/address.parquet")
    return users.filter("gone").join(unused, "address_id", "left").select(
        "customer_id", "address_id", F.col("__unused").isNotNull().alias("address_erased"))


RECONCILE_RENTAL_PAYMENTS_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
r AS (SELECT DISTINCT rental_id, customer_id, inventory_id, rental_date, return_date FROM rental),
p AS (SELECT rental_id, sum(amount) AS paid FROM cur GROUP BY 1),
f AS (SELECT r.rental_id, r.customer_id, coalesce(film.rental_rate, 0) AS fee, coalesce(p.paid, 0) AS paid,
        coalesce(greatest(date_diff('day', CAST(rental_date AS DATE), CAST(return_date AS DATE)) - rental_duration, 0), 0) AS late_fee
      FROM r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film ON film.film_id = i.film_id
      LEFT JOIN p ON p.rental_id = r.rental_id)
SELECT rental_id, customer_id, CAST(fee AS DECIMAL(18,2)), CAST(late_fee AS DECIMAL(18,2)),
  CAST(paid AS DECIMAL(18,2)), CAST(fee + late_fee - paid AS DECIMAL(18,2)) AS due,
  CASE WHEN due = 0 THEN 'settled' WHEN due > 0 THEN 'owing' ELSE 'overpaid' END
FROM f"""

MERGE_DUPLICATE_RENTERS_SQL = """
WITH k AS (SELECT customer_id, first_value(customer_id) OVER (PARTITION BY lower(trim(first_name)), lower(trim(last_name)),
             lower(trim(email)) ORDER BY create_date, customer_id) AS kept FROM renter WHERE email IS NOT NULL)
SELECT DISTINCT customer_id, kept, (SELECT count(DISTINCT rental_id) FROM rental r WHERE r.customer_id = k.customer_id),
  (SELECT count(DISTINCT payment_id) FROM payment p WHERE p.customer_id = k.customer_id)
FROM k WHERE customer_id <> kept"""

AGED_DEBTS_SQL = f"""
WITH {CURRENT_PAYMENTS_SQL},
p AS (SELECT customer_id, greatest(sum(amount), 0) AS paid FROM cur WHERE payment_date <= TIMESTAMP '2025-01-01' GROUP BY 1),
r AS (SELECT DISTINCT rental_id, customer_id, inventory_id, rental_date, return_date FROM rental WHERE rental_date <= TIMESTAMP '2025-01-01'),
c AS (SELECT rental_id, customer_id, rental_date, rental_rate + coalesce(greatest(
        date_diff('day', CAST(rental_date AS DATE), CAST(return_date AS DATE)) - rental_duration, 0), 0) AS charge
      FROM r JOIN inventory USING (inventory_id) JOIN film USING (film_id)),
u AS (SELECT c.*, least(charge, sum(charge) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) - coalesce(paid, 0)) AS unpaid
      FROM c LEFT JOIN p USING (customer_id))
SELECT rental_id, customer_id, rental_date, CAST(charge AS DECIMAL(18,2)), CAST(unpaid AS DECIMAL(18,2)),
  date_diff('day', CAST(rental_date AS DATE), DATE '2025-01-01') AS days_old
FROM u WHERE unpaid > 0"""

ERASE_FORMER_RENTERS_SQL = """
WITH g AS (SELECT customer_id, address_id, NOT active AND customer_id NOT IN (SELECT customer_id FROM rental WHERE return_date IS NULL) AS gone
           FROM renter),
kept AS (SELECT address_id FROM g WHERE NOT gone UNION SELECT address_id FROM staff UNION SELECT address_id FROM store)
SELECT customer_id, address_id, address_id NOT IN (FROM kept) AND address_id IN (SELECT address_id FROM address) FROM g WHERE gone"""
