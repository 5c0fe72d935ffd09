"""Further questions about the rental business, answered from the same tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relspark.functions.columns import days_between
from relspark.operators.intervals import overlapping
from relspark.sources.tables import RentalTables


def top_within_groups(df: DataFrame, group: str, item: str, score: str, top: int, buckets: int = 64) -> DataFrame:
    """Rows whose ``rank`` by ``score`` (descending, ties share a rank) within ``group`` is at most ``top``.

    Exact and safe for a hot group: rows are first ranked within (group, hash bucket of
    the item), keeping each bucket's top; a row in the group's top has fewer than
    ``top`` rows above it in the whole group, so it survives its bucket with the same
    rank among survivors. The final window sees at most ``top * buckets`` rows per group.
    """
    bucket = F.pmod(F.xxhash64(item), F.lit(buckets))
    order = F.desc(score)
    local = df.withColumn("__b", bucket).withColumn(
        "__r", F.rank().over(Window.partitionBy(group, "__b").orderBy(order)))
    candidates = local.filter(F.col("__r") <= top).drop("__b", "__r")
    ranked = candidates.withColumn("rank", F.rank().over(Window.partitionBy(group).orderBy(order)).cast("int"))
    return ranked.filter(F.col("rank") <= top)


def top_films_by_store(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most rented films of each store, with their rank (ties share a rank).

    Rentals are counted per (store, film) first; the ranking then runs as an exact
    two-stage top-k, so a store holding most films never lands in one task.
    """
    db = RentalTables(spark, base_dir)
    rentals = db.rental.select("rental_id", "inventory_id").distinct()
    counts = rentals.join(db.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id") \
        .groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("rentals"))
    ranked = top_within_groups(counts, "store_id", "film_id", "rentals", top)
    return ranked.join(db.film.select("film_id", "title"), "film_id", "left") \
        .select("store_id", "rank", "film_id", "title", "rentals")


def late_returns_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: returned rentals, how many came back after the film's allowed days, and the share.

    Days kept count calendar midnights, as the balance routine counts late fees.
    Rentals returned before they started are left out.
    """
    db = RentalTables(spark, base_dir)
    rentals = db.rental.filter(F.col("return_date") >= F.col("rental_date")).select(
        "rental_id", "inventory_id", "rental_date", "return_date").distinct()
    late = (days_between("rental_date", "return_date") > F.col("rental_duration")).cast("int")
    per_film = rentals.join(db.inventory.select("inventory_id", "film_id"), "inventory_id") \
        .join(db.film.select("film_id", "rental_duration"), "film_id") \
        .groupBy("film_id").agg(F.count(F.lit(1)).alias("returned"), F.sum(late).alias("late"))
    cats = db.film_category.select("film_id", F.col("name").alias("category")).distinct()
    out = per_film.join(cats, "film_id").groupBy("category").agg(
        F.sum("returned").alias("returned"), F.sum("late").cast("long").alias("late"))
    return out.withColumn("late_share", F.round(F.col("late") / F.col("returned"), 4))


def customer_retention_by_cohort(spark: SparkSession, base_dir: str, horizons=(3, 6, 12)) -> DataFrame:
    """Per signup month: renters, and the share still renting 3, 6 and 12 months after signing up.

    A renter is retained at ``h`` months if some rental of theirs is dated on or after
    create_date plus ``h`` months. A share is NULL until all of the month's renters have
    reached the horizon. The latest rental per customer is one partial
    aggregate, so a customer with a large share of all rentals stays cheap.
    """
    db = RentalTables(spark, base_dir)
    last = db.rental.groupBy("customer_id").agg(F.max("rental_date").alias("__last"))
    renters = db.renter.select("customer_id", "create_date").join(last, "customer_id", "left")
    # Interval arithmetic keeps the signup's time of day (add_months would drop it).
    renters = renters.withColumn("__until", db.rental.agg(F.max("rental_date")).scalar())
    later = {h: F.col("create_date") + F.expr(f"INTERVAL {int(h)} MONTH") for h in horizons}
    kept = [F.when(F.max(later[h]) <= F.max("__until"), F.avg(F.coalesce(F.col("__last") >= later[h], F.lit(False)).cast("int")))
            .alias(f"retained_{h}m") for h in horizons]
    out = renters.groupBy(F.date_format("create_date", "yyyy-MM").alias("cohort")).agg(
        F.count(F.lit(1)).alias("renters"), *kept)
    return out.select("cohort", "renters", *[F.round(f"retained_{h}m", 4).alias(f"retained_{h}m") for h in horizons])


def store_rental_utilisation(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Per store and day: copies out at the end of the day, the store's copies, and the share out.

    A copy is out on day d if one of its rentals started on or before d and was not
    returned by the end of d (open rentals count up to ``as_of``). Each rental expands
    to its days out (a narrow explode); copies are counted per (store, day) with partial
    aggregation, so a large store never gathers its rentals in one task.
    """
    db = RentalTables(spark, base_dir)
    end = F.to_date(F.lit(as_of))
    rentals = db.rental.filter(F.col("return_date").isNull() | (F.col("return_date") >= F.col("rental_date"))) \
        .select("inventory_id", F.to_date("rental_date").alias("__from"),
                F.coalesce(F.date_sub(F.to_date("return_date"), 1), end).alias("__to")).distinct()
    days = rentals.filter(F.col("__from") <= F.least(F.col("__to"), end)).select(
        "inventory_id", F.explode(F.sequence("__from", F.least(F.col("__to"), end))).alias("day"))
    inventory = db.inventory.select("inventory_id", "store_id")
    out = days.join(inventory, "inventory_id").select("store_id", "day", "inventory_id").distinct() \
        .groupBy("store_id", "day").agg(F.count(F.lit(1)).alias("copies_out"))
    stock = inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    span = rentals.agg(F.min("__from").alias("first"))
    every_day = stock.withColumn("day", F.explode(F.sequence(span.scalar(), end)))
    return every_day.join(out, ["store_id", "day"], "left").select(
        "store_id", "day", F.coalesce("copies_out", F.lit(0)).alias("copies_out"), "copies", F.round(F.coalesce("copies_out", F.lit(0)) / F.col("copies"), 4).alias("share_out"))


def film_stockouts(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Per film and store: its copies, how often all of them were out at once, and for how many days in all.

    Overlapping rentals of a copy are merged first. What remains are moments at which
    the number of copies out changes; a running sum per film and store finds the
    stretches in which it equals the number of copies. Open rentals last until ``as_of``.
    """
    db = RentalTables(spark, base_dir)
    until = F.to_timestamp_ntz(F.lit(as_of))
    out = db.rental.select("inventory_id", F.col("rental_date").alias("start"),
                           F.least(F.coalesce("return_date", until), until).alias("end")).filter("start < end").distinct()
    copy = Window.partitionBy("inventory_id").orderBy("start", "end")
    reached = F.max("end").over(copy.rowsBetween(Window.unboundedPreceding, -1))
    out = out.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")) \
        .withColumn("stretch", F.sum("new").over(copy)) \
        .groupBy("inventory_id", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    inventory = db.inventory.select("inventory_id", "film_id", "store_id")
    stock = inventory.groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("copies"))
    changes = out.join(inventory, "inventory_id").select("film_id", "store_id", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))) \
        .groupBy("film_id", "store_id", "at").agg(F.sum("change").alias("change")).filter("change != 0")
    shelf = Window.partitionBy("film_id", "store_id").orderBy("at")
    levels = changes.select("film_id", "store_id", F.sum("change").over(shelf).alias("copies"),
                            F.timestamp_diff("MICROSECOND", F.col("at"), F.lead("at").over(shelf)).alias("lasted"))
    empty = levels.join(stock, ["film_id", "store_id", "copies"], "left_semi").groupBy("film_id", "store_id").agg(
        F.count(F.lit(1)).alias("stockouts"), (F.sum("lasted") / 86400e6).alias("stockout_days"))
    return stock.join(empty, ["film_id", "store_id"], "left").select(
        "film_id", "store_id", "copies", F.coalesce("stockouts", F.lit(0)).alias("stockouts"),
        F.coalesce("stockout_days", F.lit(0.0)).alias("stockout_days"))


STORE_RENTAL_UTILISATION_SQL = """
WITH r AS (SELECT DISTINCT inventory_id, CAST(rental_date AS DATE) AS d_from,
             coalesce(CAST(return_date AS DATE) - 1, DATE '2024-12-31') AS d_to
           FROM rental WHERE return_date IS NULL OR return_date >= rental_date),
d AS (SELECT inventory_id, unnest(generate_series(d_from, least(d_to, DATE '2024-12-31'), INTERVAL 1 DAY)) AS day
      FROM r WHERE d_from <= least(d_to, DATE '2024-12-31')),
o AS (SELECT i.store_id, CAST(d.day AS DATE) AS day, count(DISTINCT d.inventory_id) AS copies_out
      FROM d JOIN inventory i ON d.inventory_id = i.inventory_id GROUP BY 1, 2),
s AS (SELECT store_id, count(*) AS copies FROM inventory GROUP BY 1)
SELECT s.store_id, CAST(g.day AS DATE) AS day, coalesce(o.copies_out, 0) AS copies_out, s.copies,
  round(coalesce(o.copies_out, 0) / s.copies, 4) AS share_out
FROM s CROSS JOIN (SELECT unnest(generate_series(min(d_from), DATE '2024-12-31', INTERVAL 1 DAY)) AS day FROM r) g
LEFT JOIN o ON o.store_id = s.store_id AND o.day = CAST(g.day AS DATE)"""

CUSTOMER_RETENTION_BY_COHORT_SQL = """
WITH l AS (SELECT customer_id, max(rental_date) AS last FROM rental GROUP BY 1),
r AS (SELECT c.customer_id, c.create_date, l.last FROM renter c LEFT JOIN l ON c.customer_id = l.customer_id)
SELECT strftime(create_date, '%Y-%m') AS cohort, count(*) AS renters,
  CASE WHEN max(create_date + INTERVAL 3 MONTH) <= (SELECT max(rental_date) FROM rental) THEN
    round(avg(CASE WHEN coalesce(last >= create_date + INTERVAL 3 MONTH, false) THEN 1 ELSE 0 END), 4) END AS retained_3m,
  CASE WHEN max(create_date + INTERVAL 6 MONTH) <= (SELECT max(rental_date) FROM rental) THEN
    round(avg(CASE WHEN coalesce(last >= create_date + INTERVAL 6 MONTH, false) THEN 1 ELSE 0 END), 4) END AS retained_6m,
  CASE WHEN max(create_date + INTERVAL 12 MONTH) <= (SELECT max(rental_date) FROM rental) THEN
    round(avg(CASE WHEN coalesce(last >= create_date + INTERVAL 12 MONTH, false) THEN 1 ELSE 0 END), 4) END AS retained_12m
FROM r GROUP BY 1"""


def overlapping_rentals(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01 00:00:00", bin_days: int = 7) -> DataFrame:
    """Pairs of rentals of one copy that overlap in time, which can't both be right.

    A rental that is still out lasts until ``as_of``. Rentals meet within ``bin_days`` days of the same copy, so a copy
    with very many rentals is spread over time.
    """
    until = F.lit(as_of).cast("timestamp_ntz")
    rentals = RentalTables(spark, base_dir).rental.select(
        "inventory_id", "rental_id", "rental_date", F.least(F.coalesce("return_date", until), until).alias("until")).distinct()
    rentals = rentals.filter("rental_date < until")
    day = lambda c: F.floor(F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")) / bin_days)
    first = F.struct("a.rental_date", "a.rental_id") < F.struct("b.rental_date", "b.rental_id")
    pairs = overlapping(rentals, rentals, ["inventory_id"], F.col("rental_date"), F.col("until"), day("rental_date"), day("until"),
                        first & (F.col("a.rental_id") != F.col("b.rental_id")))
    return pairs.select("a.inventory_id", F.col("a.rental_id").alias("first_rental_id"), F.col("b.rental_id").alias("second_rental_id"),
                        F.col("b.rental_date").alias("overlap_start"), F.least("a.until", "b.until").alias("overlap_end"))


TOP_FILMS_BY_STORE_SQL = """
WITH c AS (SELECT i.store_id, i.film_id, count(*) AS rentals
           FROM (SELECT DISTINCT rental_id, inventory_id FROM rental) r
           JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1, 2),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY store_id ORDER BY rentals DESC) AS INTEGER) AS rank FROM c)
SELECT k.store_id, k.rank, k.film_id, f.title, k.rentals FROM k LEFT JOIN film f ON k.film_id = f.film_id
WHERE k.rank <= 10"""

LATE_RETURNS_BY_CATEGORY_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental
           WHERE return_date >= rental_date),
f AS (SELECT i.film_id, count(*) AS returned,
        sum(CASE WHEN date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) > fm.rental_duration
            THEN 1 ELSE 0 END) AS late
      FROM r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film fm ON i.film_id = fm.film_id
      GROUP BY 1),
c AS (SELECT fc.name AS category, sum(f.returned) AS returned, CAST(sum(f.late) AS BIGINT) AS late
      FROM f JOIN (SELECT DISTINCT film_id, name FROM film_category) fc ON f.film_id = fc.film_id GROUP BY 1)
SELECT category, returned, late, round(late / returned, 4) AS late_share FROM c"""

FILM_STOCKOUTS_SQL = """
WITH r AS (SELECT DISTINCT i.film_id, i.store_id, i.inventory_id, rental_date AS s,
             least(coalesce(return_date, TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS e
           FROM rental JOIN inventory i ON i.inventory_id = rental.inventory_id WHERE s < e),
c AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY 1, 2),
b AS (SELECT film_id, store_id, s AS t FROM r UNION SELECT film_id, store_id, e FROM r),
n AS (SELECT *, lead(t) OVER (PARTITION BY film_id, store_id ORDER BY t) AS u FROM b),
o AS (SELECT n.film_id, n.store_id, t, u, count(DISTINCT inventory_id) AS away
      FROM n LEFT JOIN r ON r.film_id = n.film_id AND r.store_id = n.store_id AND s <= t AND e >= u GROUP BY 1, 2, 3, 4),
f AS (SELECT o.*, away = copies AS none_left, lag(away = copies, 1, false) OVER (PARTITION BY o.film_id, o.store_id ORDER BY t) AS before
      FROM o JOIN c ON c.film_id = o.film_id AND c.store_id = o.store_id)
SELECT c.film_id, c.store_id, c.copies, count(*) FILTER (none_left AND NOT before) AS stockouts,
  coalesce(sum(epoch_us(u) - epoch_us(t)) FILTER (none_left), 0) / 86400e6 AS stockout_days
FROM c LEFT JOIN f ON f.film_id = c.film_id AND f.store_id = c.store_id GROUP BY 1, 2, 3"""

OVERLAPPING_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT inventory_id, rental_id, rental_date AS s,
             least(coalesce(return_date, TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS e FROM rental WHERE s < e)
SELECT a.inventory_id, a.rental_id AS first_rental_id, b.rental_id AS second_rental_id, b.s AS overlap_start, least(a.e, b.e) AS overlap_end
FROM r a JOIN r b ON a.inventory_id = b.inventory_id AND a.rental_id <> b.rental_id AND (a.s, a.rental_id) < (b.s, b.rental_id)
  AND b.s < a.e"""
