"""How much each film will be rented, to decide how many copies to keep."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.plans.maintenance import write_snapshot
from relspark.session import fresh_path
from relspark.sources.tables import RentalTables

#: How far back rentals are counted, in multiples of the forecast's days: the latest stretch, a year and three years for 90 days.
STRETCHES = (1, 4, 12)
SIGNS = ["copies", *[f"past_{n}" for n in STRETCHES]]


def film_demand(db: RentalTables, rental: DataFrame, moments: list[dt.datetime], days: int) -> DataFrame:
    """Each film's copies, its rentals per ``days`` in the stretches before each moment, and its rentals in the ``days`` after it.

    Rentals are counted per copy before they meet the copies' films. Each film has a row for each moment.
    """
    at = F.explode(F.array(*[F.lit(m).cast("timestamp_ntz") for m in moments])).alias("at")
    ago = F.timestamp_diff("SECOND", F.col("rental_date"), F.col("at")) / (86400 * days)
    past = [F.count(F.when((F.col("ago") > 0) & (F.col("ago") <= n), 1)).alias(f"past_{n}") for n in STRETCHES]
    counts = rental.select("rental_id", "inventory_id", "rental_date").distinct().select("inventory_id", "rental_date", at) \
        .withColumn("ago", ago).filter((F.col("ago") > -1) & (F.col("ago") <= max(STRETCHES))) \
        .groupBy("inventory_id", "at").agg(F.count(F.when(F.col("ago") <= 0, 1)).alias("next"), *past)
    copies = db.inventory.select("inventory_id", "film_id").distinct()
    rented = counts.join(copies, "inventory_id").groupBy("film_id", "at").agg(
        F.sum("next").alias("next"), *[(F.sum(f"past_{n}") / n).alias(f"past_{n}") for n in STRETCHES])
    held = copies.groupBy("film_id").agg(F.count("*").alias("copies"))
    films = db.film.select("film_id", at).join(held, "film_id", "left").join(rented, ["film_id", "at"], "left")
    return films.select("film_id", "at", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("next", *SIGNS)])


def forecast_film_demand(spark: SparkSession, base_dir: str, cutoff: str = "2024-10-01 00:00:00", days: int = 90,
                         periods: int = 4) -> DataFrame:
    """The expected number of rentals of each film in the ``days`` from ``cutoff`` on.

    A linear regression learns from the ``periods`` stretches of ``days`` that end at the cutoff how
    films' earlier rentals and their copies foretell the next ones. No rental from the cutoff on is
    read. Films without copies or rentals get a forecast like the others of their kind, never below 0.
    """
    end = dt.datetime.fromisoformat(cutoff)
    db = RentalTables(spark, base_dir)
    rental = db.rental.filter(F.col("rental_date") < F.lit(end).cast("timestamp_ntz"))
    vectors = VectorAssembler(inputCols=SIGNS, outputCol="features")
    past = write_snapshot(film_demand(db, rental, [end - dt.timedelta(days=days * i) for i in range(1, periods + 1)], days),
                          fresh_path(spark, "film-demand"))
    now = film_demand(db, rental, [end], days)
    if past.filter("next > 0").isEmpty():  # nothing was rented, so there is nothing to learn from
        return now.select("film_id", F.lit(0.0).alias("rentals"))
    model = LinearRegression(labelCol="next", regParam=0.001).fit(vectors.transform(past))
    return model.transform(vectors.transform(now)).select("film_id", F.greatest("prediction", F.lit(0.0)).alias("rentals"))
