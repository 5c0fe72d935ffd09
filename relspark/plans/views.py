"""Report views of the rental business: directories, catalogue lists and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.functions.columns import CI_AI, full_name, sentence_case
from relspark.operators.aggregates import ordered_concat
from relspark.plans.payments import CURRENT_PAYMENTS_SQL, payments_with_copy, payments_with_store
from relspark.sources.tables import RentalTables

def _address_columns():
    return [F.col("address"), F.col("postal_code").alias("zip_code"), F.col("phone"),
            F.col("city"), F.col("country")]


def customer_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer directory: renter with full name, address, postal code, phone, city, country, note and store."""
    db = RentalTables(spark, base_dir)
    joined = db.renter.join(db.address, "address_id")
    return joined.select(
        F.col("customer_id").alias("ID"), full_name().alias("name"), *_address_columns(),
        F.when(F.col("active"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("SID"))


def staff_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff directory, inactive staff included."""
    db = RentalTables(spark, base_dir)
    joined = db.staff.drop("last_update").join(db.address, "address_id")
    return joined.select(F.col("staff_id").alias("ID"), full_name().alias("name"), *_address_columns(),
                         F.col("store_id").alias("SID"))


def _film_casts(db: RentalTables, sentence: bool) -> DataFrame:
    """Per film, its distinct actors' names joined by ', ' in actor_id order (aggregated before any join)."""
    actor = db.actor
    if sentence:
        actor = actor.select("actor_id", sentence_case("first_name").alias("first_name"),
                             sentence_case("last_name").alias("last_name"))
    pairs = db.film_actor.select("film_id", "actor_id").distinct()
    named = pairs.join(actor.select("actor_id", full_name().alias("__name")), "actor_id")
    return named.groupBy("film_id").agg(ordered_concat("__name", "actor_id", ", ").alias("actors"))


def _film_list(db: RentalTables, sentence: bool) -> DataFrame:
    cats = db.film_category.select("film_id", F.col("name").alias("category")).distinct()
    films = db.film.select("film_id", "title", "description", "rental_rate", "length", "rating")
    out = films.join(cats, "film_id", "left").join(_film_casts(db, sentence), "film_id", "left")
    return out.select(F.col("film_id").alias("FID"), "title", "description", "category",
                      F.col("rental_rate").alias("price"), "length", "rating", "actors")


def film_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue report: one row per film and category, with the comma-separated cast."""
    return _film_list(RentalTables(spark, base_dir), sentence=False)


def nicer_but_slower_film_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue report with actors' first and last names in sentence case.

    The names are formatted once on the actor table, before the cast is aggregated,
    so the extra cost over ``film_list`` is one projection of a small table.
    """
    return _film_list(RentalTables(spark, base_dir), sentence=True)


def sales_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total payments per store owning the rented copy, with the store's city, country and manager.

    Payments are summed per store before the store dimension is joined, so the
    dimension joins see one row per store.
    """
    db = RentalTables(spark, base_dir)
    totals = payments_with_store(db).groupBy("store_id").agg(
        F.sum("amount").cast("decimal(18,2)").alias("total_sales"))
    return _store_labels(db, totals).orderBy("country", "city").select("store", "manager", "total_sales")


def _store_labels(db: RentalTables, per_store: DataFrame) -> DataFrame:
    """Attach ``store`` ('city,country') and ``manager`` (full name) to per-store rows."""
    stores = db.store.select("store_id", "manager_staff_id", "address_id") \
        .join(db.address.select("address_id", "city", "country"), "address_id") \
        .join(db.staff.select(F.col("staff_id").alias("manager_staff_id"), "first_name", "last_name"),
              "manager_staff_id")
    return per_store.join(stores, "store_id").select(
        "store_id", F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
        full_name().alias("manager"), "total_sales", "city", "country")


def sales_by_film_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total payments per category name; a film in two categories counts in full in both.

    Payments are summed per film first, so the category bridge joins one row per film.
    """
    db = RentalTables(spark, base_dir)
    per_film = payments_with_copy(db).join(db.inventory.select("inventory_id", "film_id"), "inventory_id") \
        .groupBy("film_id").agg(F.sum("amount").alias("amount"))
    cats = db.film_category.select("film_id", F.col("name").alias("category")).distinct()
    out = per_film.join(cats, "film_id").groupBy("category").agg(
        F.sum("amount").cast("decimal(18,2)").alias("total_sales"))
    return out.orderBy(F.desc("total_sales"))


def actor_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per actor, their films grouped by category as 'Action: A, B; Drama: C'.

    Two-level aggregate: titles per (actor, category), ordered ignoring case and
    accents with code point ties; then entries per actor in category-name order.
    """
    db = RentalTables(spark, base_dir)
    roles = db.film_actor.select("actor_id", "film_id").distinct()
    cats = db.film_category.select("film_id", "name").distinct()
    films = roles.join(db.film.select("film_id", "title"), "film_id").join(cats, "film_id")
    films = films.withColumn("__title_key", F.collate("title", CI_AI))
    entries = films.groupBy("actor_id", "name").agg(
        ordered_concat("title", ["__title_key", "title"], ", ").alias("__titles"))
    entries = entries.withColumn("__entry", F.concat(F.col("name"), F.lit(": "), F.col("__titles")))
    per_actor = entries.groupBy("actor_id").agg(ordered_concat("__entry", "name", "; ").alias("film_info"))
    return db.actor.select("actor_id", "first_name", "last_name").join(per_actor, "actor_id", "left")


CUSTOMER_LIST_SQL = """
SELECT r.customer_id AS "ID", r.first_name || ' ' || r.last_name AS name, a.address,
  a.postal_code AS zip_code, a.phone, a.city, a.country,
  CASE WHEN r.active THEN 'active' ELSE '' END AS notes, r.store_id AS "SID"
FROM renter r JOIN address a ON r.address_id = a.address_id"""

STAFF_LIST_SQL = """
SELECT s.staff_id AS "ID", s.first_name || ' ' || s.last_name AS name, a.address,
  a.postal_code AS zip_code, a.phone, a.city, a.country, s.store_id AS "SID"
FROM staff s JOIN address a ON s.address_id = a.address_id"""

FILM_LIST_SQL = """
WITH casts AS (
  SELECT p.film_id, string_agg(a.first_name || ' ' || a.last_name, ', ' ORDER BY a.actor_id) AS actors
  FROM (SELECT DISTINCT film_id, actor_id FROM film_actor) p JOIN actor a ON p.actor_id = a.actor_id
  GROUP BY p.film_id),
cats AS (SELECT DISTINCT film_id, name FROM film_category)
SELECT f.film_id AS "FID", f.title, f.description, c.name AS category, f.rental_rate AS price,
  f.length, f.rating, casts.actors
FROM film f LEFT JOIN cats c ON f.film_id = c.film_id LEFT JOIN casts ON f.film_id = casts.film_id"""

SALES_BY_STORE_SQL = f"""WITH {CURRENT_PAYMENTS_SQL},
r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
t AS (SELECT i.store_id, CAST(sum(c.amount) AS DECIMAL(18,2)) AS total_sales
      FROM cur c JOIN r ON c.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
      GROUP BY i.store_id)
SELECT a.city || ',' || a.country AS store, m.first_name || ' ' || m.last_name AS manager, t.total_sales
FROM t JOIN store s ON t.store_id = s.store_id JOIN address a ON s.address_id = a.address_id
JOIN staff m ON s.manager_staff_id = m.staff_id"""

SALES_BY_FILM_CATEGORY_SQL = f"""WITH {CURRENT_PAYMENTS_SQL},
r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
pf AS (SELECT i.film_id, sum(c.amount) AS amount FROM cur c JOIN r ON c.rental_id = r.rental_id
       JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY i.film_id)
SELECT fc.name AS category, CAST(sum(pf.amount) AS DECIMAL(18,2)) AS total_sales
FROM pf JOIN (SELECT DISTINCT film_id, name FROM film_category) fc ON pf.film_id = fc.film_id
GROUP BY fc.name"""

NICER_BUT_SLOWER_FILM_LIST_SQL = FILM_LIST_SQL.replace(
    "a.first_name || ' ' || a.last_name",
    "upper(substr(a.first_name, 1, 1)) || lower(substr(a.first_name, 2)) || ' ' || "
    "upper(substr(a.last_name, 1, 1)) || lower(substr(a.last_name, 2))")
