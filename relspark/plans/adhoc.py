"""Ad hoc questions asked of the rental tables: lookups, subquery patterns, bands and text tests."""

from __future__ import annotations

import unicodedata
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.functions.columns import (
    RATINGS,
    collated,
    decode_latin1,
    enum_ordinal,
    lower_bytes,
    normalize_term,
    set_members,
    set_unknown,
    starts_with_ci,
    tokens,
)
from relspark.operators.intervals import band_join
from relspark.operators.relational import (
    except_distinct_collated,
    filter_by_child_count,
    groups_above_cohort_max,
    lookup_in_order,
    order_by_csv_position,
    order_by_value_list,
    other_ids,
    semi_join_in,
    value_if_member,
)
from relspark.sources.tables import RentalTables

# Career bands by number of roles: (level, lowest count, highest count), both ends inclusive.
CAREER_BANDS = [("hollywood star", 30, 99999), ("prolific actor", 20, 29), ("newcomer", 0, 19)]


def actor_names_not_customers(spark: SparkSession, base_dir: str, first_prefix: str = "J",
                              last_prefix: str = "D") -> DataFrame:
    """Actor names with the given initials that no renter shares, compared ignoring case and accents."""
    db = RentalTables(spark, base_dir)

    def names(df):
        return df.filter(starts_with_ci("first_name", first_prefix) & starts_with_ci("last_name", last_prefix)) \
            .select("first_name", "last_name")
    return except_distinct_collated(names(db.actor), names(db.renter), ["first_name", "last_name"])


def other_staff_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staff member, the comma-separated ids of every other staff member (a fixed-size table)."""
    return other_ids(RentalTables(spark, base_dir).staff, "staff_id")


def name_if_member(spark: SparkSession, base_dir: str, probe: int = 1) -> DataFrame:
    """A renter's first name where ``probe`` is present and equals its id; '0' elsewhere."""
    return value_if_member(RentalTables(spark, base_dir).renter, "customer_id", "first_name", probe)


def renters_by_id_list(spark: SparkSession, base_dir: str, ids: str = "3,1,2") -> DataFrame:
    """Renters named in a comma-separated id list, ordered by first position (``orderby``)."""
    return order_by_csv_position(RentalTables(spark, base_dir).renter, "customer_id", ids, "orderby")


def renters_by_value_list(spark: SparkSession, base_dir: str, values=(3, 1, 2, 2)) -> DataFrame:
    """Renters whose ids are in a list, each once, ordered by first position (``position``)."""
    return order_by_value_list(RentalTables(spark, base_dir).renter, "customer_id", list(values), "position")


def renters_lookup_with_repeats(spark: SparkSession, base_dir: str,
                                keys=((1, 1), (2, 2), (1, 3))) -> DataFrame:
    """Renters for a list of (id, sortby) requests, repeated per request, in sortby order."""
    return lookup_in_order(spark, RentalTables(spark, base_dir).renter, "customer_id", list(keys), "sortby")


def films_by_rating_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films ranked by the declared order of ratings; 0 for ratings off the list, NULL for NULL."""
    film = RentalTables(spark, base_dir).film
    return film.select("film_id", "rating", enum_ordinal("rating", RATINGS).alias("rating_rank")) \
        .orderBy(F.col("rating_rank").asc_nulls_first(), "film_id")


def normalize_special_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Special features as a de-duplicated list in declared order, plus the values not allowed."""
    film = RentalTables(spark, base_dir).film
    return film.select("film_id", set_members("special_features").alias("features"),
                       set_unknown("special_features").alias("unknown"))


def fold_case(byte_rows: DataFrame, id_col: str, bytes_col: str) -> DataFrame:
    """Lower-case bytes as bytes (unchanged) and as decoded 8-bit text (case folds)."""
    return byte_rows.select(F.col(id_col), lower_bytes(bytes_col).alias("lowered_bytes"),
                            F.lower(decode_latin1(bytes_col)).alias("lowered_text"))


def actor_levels(spark: SparkSession, base_dir: str, bands=CAREER_BANDS) -> DataFrame:
    """Actors placed in career bands by their number of distinct roles (a band join)."""
    db = RentalTables(spark, base_dir)
    roles = db.film_actor.select("actor_id", "film_id").distinct().groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("cnt"))
    actors = db.actor.select("actor_id", "first_name", "last_name").join(roles, "actor_id")
    band_df = spark.createDataFrame(list(bands), "level string, lo long, hi long")
    return band_join(actors, "cnt", band_df).select("actor_id", "first_name", "last_name", "level", "cnt")


def customers_above_cohort_max(spark: SparkSession, base_dir: str, cohort=(1, 2, 3)) -> DataFrame:
    """Customers with strictly more rentals than every customer in a cohort of countries."""
    db = RentalTables(spark, base_dir)
    counts = db.rental.select("customer_id", "rental_id").distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rental_count"))
    members = db.renter.select("customer_id", "address_id").join(
        db.address.filter(F.col("country_id").isin(list(cohort))).select("address_id"), "address_id")
    return groups_above_cohort_max(counts, "customer_id", "rental_count", members)


def customers_with_n_rentals(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Renter rows with exactly ``n`` distinct rentals; ``n = 0`` selects renters without any."""
    db = RentalTables(spark, base_dir)
    return filter_by_child_count(db.renter, db.rental, "customer_id", n, distinct_col="rental_id")


def films_in_category(spark: SparkSession, base_dir: str, name: str = "Action", strict: bool = False) -> DataFrame:
    """Film rows whose category matches ``name`` (ignoring case and accents).

    A film matches if any of its categories does. With ``strict``, each film must have
    one category at most, as a scalar subquery demands: the job fails if any has more.
    """
    db = RentalTables(spark, base_dir)
    cats = db.film_category.select("film_id", "name").distinct()
    matches = cats.filter(collated("name") == F.collate(F.lit(name), "UNICODE_CI_AI")).select("film_id")
    if strict:
        # Checked before the result is built, so the job fails whichever of its rows or counts are asked for.
        if not cats.groupBy("film_id").count().filter("count > 1").isEmpty():
            raise ValueError("a film has more than one category; the category lookup must return one row")
    return db.film.join(matches, "film_id", "left_semi")


def film_copies_in_range(spark: SparkSession, base_dir: str, lo: int = 13, hi: int = 15) -> DataFrame:
    """Copies of the films whose ids lie in ``[lo, hi]``, with the film's title."""
    db = RentalTables(spark, base_dir)
    films = db.film.filter(F.col("film_id").between(lo, hi)).select("film_id", "title")
    copies = db.inventory.filter(F.col("film_id").between(lo, hi)).select("film_id", "inventory_id")
    return films.join(copies, "film_id").select("film_id", "title", "inventory_id")


def films_sharing_rating(spark: SparkSession, base_dir: str, pattern: str = "%PET%") -> DataFrame:
    """Films whose rating is one of the ratings of films with a title matching ``pattern``."""
    film = RentalTables(spark, base_dir).film
    ratings = film.filter(F.col("title").ilike(pattern)).select("rating")
    return semi_join_in(film, "rating", ratings, "rating").select("film_id", "title", "rating")


def keyword_search(spark: SparkSession, base_dir: str, terms=("dragon", "cafe")) -> DataFrame:
    """Films whose title or description holds any of the terms, with the number of terms matched.

    Each row is tokenised and compared in place (a narrow projection and filter);
    nothing is exploded or shuffled.
    """
    film = RentalTables(spark, base_dir).film
    wanted = {normalize_term(t) for t in terms}
    toks = F.array_union(F.coalesce(tokens("title"), F.array().cast("array<string>")),
                         F.coalesce(tokens("description"), F.array().cast("array<string>")))
    # Scripts such as Hangul may be stored composed or decomposed; either spelling is the same term.
    spelt = [F.array(F.lit(t), F.lit(unicodedata.normalize("NFC", t))) for t in sorted(wanted)]
    hits = sum((F.arrays_overlap(toks, s).cast("int") for s in spelt), F.lit(0))
    return film.select("film_id", "title", hits.cast("int").alias("matched_terms")) \
        .filter(F.col("matched_terms") > 0)


def approx_active_renters_by_month(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct renters per store and month (HyperLogLog++, merged map-side)."""
    db = RentalTables(spark, base_dir)
    rentals = db.rental.select("inventory_id", "customer_id", F.date_format("rental_date", "yyyy-MM").alias("month"))
    return rentals.join(db.inventory.select("inventory_id", "store_id"), "inventory_id") \
        .groupBy("store_id", "month").agg(
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_renters"))


def approx_rental_days_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 100000) -> DataFrame:
    """Approximate median and 90th percentile of days out per store (mergeable quantile sketches)."""
    db = RentalTables(spark, base_dir)
    rentals = db.rental.filter(F.col("return_date") >= F.col("rental_date")).select(
        "rental_id", "inventory_id", "rental_date", "return_date").distinct()
    days = F.expr("timestampdiff(MICROSECOND, rental_date, return_date)") / F.lit(86400e6)
    per_store = rentals.join(db.inventory.select("inventory_id", "store_id"), "inventory_id") \
        .select("store_id", days.alias("days")).groupBy("store_id").agg(
            F.count(F.lit(1)).alias("rentals"),
            F.percentile_approx("days", [0.5, 0.9], accuracy).alias("__p"))
    return per_store.select("store_id", "rentals", F.col("__p")[0].alias("p50_days"),
                            F.col("__p")[1].alias("p90_days"))


OTHER_STAFF_IDS_SQL = """
SELECT s.staff_id AS id,
  (SELECT string_agg(CAST(o.staff_id AS VARCHAR), ',' ORDER BY o.staff_id) FROM staff o
   WHERE o.staff_id <> s.staff_id) AS other_ids
FROM staff s"""

NAME_IF_MEMBER_SQL = """
SELECT customer_id, CASE WHEN (SELECT count(*) FROM renter WHERE customer_id = 1) > 0 AND customer_id = 1
  THEN first_name ELSE '0' END AS value FROM renter"""

RENTERS_BY_ID_LIST_SQL = """
SELECT *, CAST(CASE customer_id WHEN 3 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN 3 END AS INTEGER) AS orderby
FROM renter WHERE customer_id IN (3, 1, 2)"""

RENTERS_BY_VALUE_LIST_SQL = """
SELECT *, CAST(CASE customer_id WHEN 3 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN 3 END AS INTEGER) AS position
FROM renter WHERE customer_id IN (3, 1, 2, 2)"""

RENTERS_LOOKUP_WITH_REPEATS_SQL = """
SELECT k.sortby, r.* FROM (VALUES (1, 1), (2, 2), (1, 3)) k(id, sortby) JOIN renter r ON r.customer_id = k.id"""

FILMS_BY_RATING_ORDER_SQL = """
SELECT film_id, rating, CAST(CASE WHEN rating IS NULL THEN NULL
  ELSE coalesce(list_position(['G','PG','PG-13','R','NC-17'], upper(rating)), 0) END AS INTEGER) AS rating_rank
FROM film"""

ACTOR_LEVELS_SQL = """
WITH c AS (SELECT actor_id, count(*) AS cnt FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) GROUP BY 1),
b AS (SELECT * FROM (VALUES ('hollywood star', 30, 99999), ('prolific actor', 20, 29), ('newcomer', 0, 19)) b(level, lo, hi))
SELECT a.actor_id, a.first_name, a.last_name, b.level, c.cnt
FROM actor a JOIN c ON a.actor_id = c.actor_id JOIN b ON c.cnt BETWEEN b.lo AND b.hi"""

CUSTOMERS_ABOVE_COHORT_MAX_SQL = """
WITH c AS (SELECT customer_id, count(DISTINCT rental_id) AS rental_count FROM rental GROUP BY 1),
m AS (SELECT max(c.rental_count) AS m FROM c JOIN renter r ON c.customer_id = r.customer_id
      JOIN address a ON r.address_id = a.address_id WHERE a.country_id IN (1, 2, 3))
SELECT customer_id, rental_count FROM c WHERE rental_count > (SELECT m FROM m)"""

CUSTOMERS_WITH_N_RENTALS_SQL = """
SELECT * FROM renter r
WHERE (SELECT count(DISTINCT rental_id) FROM rental x WHERE x.customer_id = r.customer_id) = 20"""

FILM_COPIES_IN_RANGE_SQL = """
SELECT f.film_id, f.title, i.inventory_id FROM film f JOIN inventory i ON f.film_id = i.film_id
WHERE f.film_id BETWEEN 13 AND 15"""

FILMS_SHARING_RATING_SQL = """
SELECT film_id, title, rating FROM film
WHERE rating IN (SELECT rating FROM film WHERE title ILIKE '%PET%' AND rating IS NOT NULL)"""

APPROX_RENTAL_DAYS_COUNTS_SQL = """
SELECT i.store_id, count(*) AS rentals FROM
 (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental WHERE return_date >= rental_date) r
JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1"""

FILMS_IN_CATEGORY_SQL = """
SELECT * FROM film WHERE film_id IN (SELECT film_id FROM film_category WHERE lower(strip_accents(name)) = 'action')"""
