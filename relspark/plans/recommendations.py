"""What renters are likely to want next: related films, suggestions, and who will rent again."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relspark.operators.aggregates import gather
from relspark.plans.maintenance import write_snapshot
from relspark.plans.routines import film_in_stock
from relspark.session import fresh_path
from relspark.sources.tables import RentalTables

#: How many of the customers with very many films are counted apart; see ``related_films``.
BIG_CUSTOMERS = 8
#: Pairs of films that one task counts.
PAIRS_PER_TASK = 2_000_000


def rented_films(db: RentalTables) -> DataFrame:
    """Each (customer_id, film_id) that was rented at least once."""
    return db.rental.select("customer_id", "inventory_id").distinct().join(
        db.inventory.select("inventory_id", "film_id"), "inventory_id").select("customer_id", "film_id").distinct()


def best_films(pairs: DataFrame, k: int) -> DataFrame:
    """Each film's ``k`` most similar films with their rank; ties go to the smaller id."""
    best = Window.partitionBy("film_id").orderBy(F.desc("similarity"), "related_film_id")
    return pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def related_films(spark: SparkSession, base_dir: str, k: int = 10, many: int = 500) -> DataFrame:
    """For each film, the ``k`` films whose renters overlap most with its own (shared renters / all renters)."""
    rented = write_snapshot(rented_films(RentalTables(spark, base_dir)), fresh_path(spark, "rented-films"))
    return films_by_shared_renters(rented, k, many)


def films_by_shared_renters(rented: DataFrame, k: int = 10, many: int = 500) -> DataFrame:
    """``related_films`` from the distinct (customer_id, film_id) that were rented.

    Each film gets, from everyone who rented it, the list of their films with greater ids, and shared renters are counted
    where these lists meet: a list travels in less space than its pairs. A house account that rented half the catalogue would give a pair
    for almost any two films, so the few largest customers with more than ``many`` films are left out of the lists.
    Instead, each film's mark tells who of them rented it, and what two marks share is added to the pair's count.
    Two films that share only such customers are the more similar the fewer renters they have, so of all films with
    the same large customers only the first ``k + 1`` can be among another film's best, and these are added as
    candidates. The result is exact.
    """
    spark = rented.sparkSession
    known = rented.filter("customer_id IS NOT NULL AND film_id IS NOT NULL")
    sizes = known.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    big = [r.customer_id for r in sizes.filter(F.col("n") > many).orderBy(F.desc("n"), "customer_id").limit(BIG_CUSTOMERS).collect()]
    paired = ~F.col("customer_id").isin(big)
    pairs = sizes.filter(paired).agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0

    # A film's mark is its number of renters, followed by one bit for each large customer.
    bit = functools.reduce(lambda rest, c: F.when(F.col("customer_id") == c[1], 1 << c[0]).otherwise(rest), enumerate(big), F.lit(0))
    films = rented.filter("film_id IS NOT NULL").groupBy("film_id").agg((F.count(F.lit(1)) * (1 << BIG_CUSTOMERS) + F.sum(bit)).alias("mark"))
    films = write_snapshot(films, fresh_path(spark, "film-renters"))

    def compared(found: DataFrame) -> DataFrame:
        a, b = F.col("mark"), F.col("other_mark")
        common = F.col("n") + F.bit_count(a.bitwiseAND(b).bitwiseAND(F.lit((1 << BIG_CUSTOMERS) - 1)))
        renters = F.shiftright(a, BIG_CUSTOMERS) + F.shiftright(b, BIG_CUSTOMERS)
        return found.select("film_id", "related_film_id", common.alias("common_renters"),
                            (common / (renters - common)).alias("similarity")).filter("common_renters > 0 AND film_id != related_film_id")

    lists = known.filter(paired).join(films, "film_id").groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("film_id", "mark"))).alias("films"))
    # Two plain lists take a third of the space of one list of structs.
    later = lambda c: F.slice(F.col(f"films.{c}"), F.col("place") + 2, F.size("films"))
    sent = lists.select("films", F.posexplode("films").alias("place", "film")).select("film.*", later("film_id").alias("ids"), later("mark").alias("marks"))
    met = gather(sent, pairs, "film_id", per_task=PAIRS_PER_TASK)
    counted = met.select("film_id", "mark", F.inline(F.arrays_zip(F.col("ids").alias("related_film_id"), F.col("marks").alias("other_mark")))) \
        .groupBy("film_id", "mark", "related_film_id", "other_mark").agg(F.count(F.lit(1)).alias("n"))
    sides = [("film_id", "mark"), ("related_film_id", "other_mark")]
    ways = [F.struct(*[F.col(c).alias(name) for c, name in zip(a + b, sides[0] + sides[1])]) for a, b in (sides, sides[::-1])]
    best = best_films(compared(counted.select("n", F.inline(F.array(*ways)))), k)
    if not big:
        return best.select("film_id", "rank", "related_film_id", "common_renters", "similarity")

    by_big = films.withColumn("big", F.col("mark").bitwiseAND(F.lit((1 << BIG_CUSTOMERS) - 1))).filter("big > 0")
    smallest = by_big.withColumn("place", F.row_number().over(Window.partitionBy("big").orderBy("mark", "film_id"))) \
        .filter(F.col("place") <= k + 1).select(F.col("film_id").alias("related_film_id"), F.col("mark").alias("other_mark"))
    extra = best_films(compared(by_big.crossJoin(F.broadcast(smallest)).withColumn("n", F.lit(0))), k)
    # A candidate may also have been counted in full, which is never less.
    both = best.unionByName(extra).groupBy("film_id", "related_film_id").agg(
        F.max("common_renters").alias("common_renters"), F.max("similarity").alias("similarity"))
    return best_films(both, k).select("film_id", "rank", "related_film_id", "common_renters", "similarity")


def recommend_films(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """For each renter, the ``n`` films that most of their films list as related.

    Only films they have not rented count, and only those with a copy on the shelf of
    their home store; others are left out before votes are counted. Ties go to the smaller film_id.
    """
    db = RentalTables(spark, base_dir)
    renters = db.renter.select("customer_id", "store_id")
    rented = write_snapshot(rented_films(db), fresh_path(spark, "rented-films"))
    related = films_by_shared_renters(rented).select("film_id", "related_film_id")
    shelf = film_in_stock(spark, base_dir).select(F.col("film_id").alias("related_film_id"), "store_id").distinct()
    stocked = related.join(shelf, "related_film_id")
    votes = rented.join(renters.distinct(), "customer_id").join(stocked, ["film_id", "store_id"]).groupBy(
        "customer_id", "store_id", F.col("related_film_id").alias("film_id")).agg(F.count(F.lit(1)).alias("votes"))
    offers = votes.join(rented, ["customer_id", "film_id"], "left_anti").join(renters, ["customer_id", "store_id"])
    best = Window.partitionBy("customer_id").orderBy(F.desc("votes"), "film_id")
    return offers.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n).select(
        "customer_id", "rank", "film_id", "votes")


RECENT_DAYS = (30, 90, 180, 365)
HABITS = ["since_last", "age", "total", *[f"last_{d}" for d in RECENT_DAYS]]


def renter_habits(renter: DataFrame, rental: DataFrame, moments: list[dt.datetime], days: int) -> DataFrame:
    """How each renter of a moment had rented until then, and whether they did in the ``days`` after it.

    One row per moment and renter signed up before it. Numbers are on a log scale;
    renters without rentals count as last seen when they signed up.
    """
    at = F.explode(F.array(*[F.lit(m).cast("timestamp_ntz") for m in moments])).alias("at")
    ago = F.timestamp_diff("SECOND", F.col("rental_date"), F.col("at")) / 86400
    rentals = rental.select("rental_id", "customer_id", "rental_date").distinct().select("customer_id", "rental_date", at)
    past = F.col("ago") > 0
    counts = rentals.withColumn("ago", ago).filter(F.col("ago") > -days).groupBy("customer_id", "at").agg(
        F.min(F.when(past, F.col("ago"))).alias("since_last"), F.count(F.when(past, 1)).alias("total"),
        *[F.count(F.when(past & (F.col("ago") <= d), 1)).alias(f"last_{d}") for d in RECENT_DAYS],
        F.max((~past).cast("double")).alias("active"))
    renters = renter.select("customer_id", "create_date", at).filter(F.col("create_date") < F.col("at")) \
        .withColumn("age", F.timestamp_diff("SECOND", F.col("create_date"), F.col("at")) / 86400)
    known = renters.join(counts, ["customer_id", "at"], "left").withColumn("since_last", F.coalesce("since_last", "age"))
    return known.select("customer_id", "at", F.coalesce("active", F.lit(0.0)).alias("active"),
                        *[F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in HABITS])


def predict_renter_activity(spark: SparkSession, base_dir: str, cutoff: str = "2024-10-01 00:00:00", days: int = 90,
                            periods: int = 4) -> DataFrame:
    """The probability that each renter rents again within ``days`` of ``cutoff``.

    A logistic regression learns from the ``periods`` stretches of ``days`` that end at
    the cutoff: what renters had done before each, and whether they rented in it. No
    rental from the cutoff on is read. Without any renter to learn from it is 0.5.
    """
    end = dt.datetime.fromisoformat(cutoff)
    db = RentalTables(spark, base_dir)
    rental = db.rental.filter(F.col("rental_date") < F.lit(end).cast("timestamp_ntz"))
    vectors = VectorAssembler(inputCols=HABITS, outputCol="features")
    past = write_snapshot(renter_habits(db.renter, rental, [end - dt.timedelta(days=days * i) for i in range(1, periods + 1)], days),
                          fresh_path(spark, "renter-habits"))
    now = renter_habits(db.renter, rental, [end], days)
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("probability"))
    model = LogisticRegression(labelCol="active", regParam=0.001).fit(vectors.transform(past))
    return model.transform(vectors.transform(now)).select(
        "customer_id", vector_to_array("probability")[1].alias("probability"))


_RELATED_CTE = """
u AS (SELECT DISTINCT r.customer_id, i.film_id FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id),
s AS (SELECT film_id, count(*) AS renters FROM u GROUP BY 1),
p AS (SELECT a.film_id, b.film_id AS related_film_id, count(*) AS common_renters
      FROM u a JOIN u b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY 1, 2),
q AS (SELECT p.*, common_renters / (x.renters + y.renters - common_renters) AS similarity
      FROM p JOIN s x ON x.film_id = p.film_id JOIN s y ON y.film_id = p.related_film_id),
related AS (SELECT film_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, related_film_id) AS INTEGER)
              AS rank, related_film_id, common_renters, similarity FROM q QUALIFY rank <= 10)"""

RELATED_FILMS_SQL = f"WITH {_RELATED_CTE} SELECT * FROM related"

RECOMMEND_FILMS_SQL = f"""
WITH {_RELATED_CTE},
v AS (SELECT c.customer_id, c.store_id, t.related_film_id AS film_id, count(*) AS votes
      FROM renter c JOIN u ON u.customer_id = c.customer_id JOIN related t ON t.film_id = u.film_id GROUP BY 1, 2, 3),
shelf AS (SELECT DISTINCT film_id, store_id FROM inventory
          WHERE inventory_id NOT IN (SELECT inventory_id FROM rental WHERE return_date IS NULL))
SELECT v.customer_id, CAST(row_number() OVER (PARTITION BY v.customer_id ORDER BY votes DESC, v.film_id) AS INTEGER) AS rank,
  v.film_id, v.votes
FROM v JOIN shelf USING (film_id, store_id)
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.customer_id = v.customer_id AND u.film_id = v.film_id)
QUALIFY rank <= 5"""
