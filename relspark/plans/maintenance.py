"""Maintenance jobs over the rental tables: integrity reports, deletes and updates that
write new table snapshots, key assignment, change stamps and the film change feed.

Tables are immutable Parquet snapshots: a job computes the next state of a table and
writes it to a new folder (below the session's shared checkpoint root unless a path
is given); it never overwrites the folder it reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.functions.columns import RATINGS, SPECIAL_FEATURES
from relspark.operators import integrity as I
from relspark.operators.changes import apply_mirror_changes, mirror_history, resolve_id_moves, split_changes
from relspark.operators.ids import assign_dense_ids
from relspark.operators.relational import union_all
from relspark.session import fresh_path
from relspark.sources.tables import FOREIGN_KEYS, RENTAL_TABLES, TABLE_SPECS, RentalTables


def _ts(value: str) -> Column:
    return F.lit(dt.datetime.fromisoformat(value)).cast("timestamp_ntz")


def write_snapshot(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write a table snapshot and return it read back (which also cuts the lineage)."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_path(spark, label)


# ---------------------------------------------------------------- integrity reports

def row_key(table: str) -> Column:
    """The first column as text, or both key columns joined by '|' for the bridge tables."""
    spec = TABLE_SPECS[table]
    if table in ("film_actor", "film_category"):
        a, b = spec.primary_key
        return F.concat_ws("|", F.col(a).cast("string"), F.col(b).cast("string"))
    return F.col(spec.columns[0][0]).cast("string")


# Numeric ranges of the declared unsigned and YEAR columns: column -> (lowest, highest).
RANGES = {"rental_duration": (0, 255), "length": (0, 65535), "release_year": (1901, 2155)}


def domain_rules(table: str) -> list:
    spec = TABLE_SPECS[table]
    rules = [I.not_null(c) for c in spec.not_null]
    rules += [I.max_length(c, n) for c, n in spec.max_length.items()]
    names = spec.column_names
    rules += [I.in_range(c, lo, hi) for c, (lo, hi) in RANGES.items() if c in names]
    if table == "film":
        rules += [I.one_of("rating", RATINGS), I.set_of("special_features", SPECIAL_FEATURES)]
    return rules


def domain_violations(db: RentalTables) -> DataFrame:
    return union_all(*[I.check_domains(db[t], t, row_key(t), domain_rules(t), distinct=False)
                       for t in RENTAL_TABLES]).distinct()


def check_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value that breaks a declared column domain, over the eleven rental tables."""
    return domain_violations(RentalTables(spark, base_dir))


def declared_keys() -> list[tuple[str, list[str]]]:
    keys = []
    for t in RENTAL_TABLES:
        spec = TABLE_SPECS[t]
        keys.append((t, list(spec.primary_key)))
        keys += [(t, list(k)) for k in spec.unique_keys]
    return keys


def key_violations(db: RentalTables) -> DataFrame:
    rows = dict(union_all(*[db[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("n")) for t in RENTAL_TABLES]).collect())
    return union_all(*[I.check_unique(db[t], t, cols, rows[t]) for t, cols in declared_keys()])


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every primary or unique key value that two or more rows hold."""
    return key_violations(RentalTables(spark, base_dir))


def reference_violations(db: RentalTables) -> DataFrame:
    return union_all(*[I.check_foreign_key(db[c], c, col, row_key(c), db[p], pcol, distinct=False)
                       for c, col, p, pcol in FOREIGN_KEYS]).distinct()


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every child row whose non-NULL reference names no parent row."""
    return reference_violations(RentalTables(spark, base_dir))


# ---------------------------------------------------------------- deletes and updates

def deactivate_idle_renters(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31 00:00:00",
                            out_dir: str | None = None) -> DataFrame:
    """Mark active renters with no rental in ``(as_of - 365 days, as_of]`` inactive and write the snapshot."""
    db = RentalTables(spark, base_dir)
    start = dt.datetime.fromisoformat(as_of) - dt.timedelta(days=365)
    recent = db.rental.filter((F.col("rental_date") > F.lit(start).cast("timestamp_ntz"))
                              & (F.col("rental_date") <= _ts(as_of))).select("customer_id").distinct() \
        .withColumn("__recent", F.lit(True))
    flagged = db.renter.join(recent, "customer_id", "left")
    idle_active = F.col("__recent").isNull() & F.col("active")
    out = flagged.select(*[
        F.when(idle_active, F.lit(False)).otherwise(F.col("active")).alias("active") if c == "active" else
        F.when(idle_active, _ts(as_of)).otherwise(F.col("last_update")).alias("last_update")
        if c == "last_update" else F.col(c) for c in db.renter.columns])
    return write_snapshot(out, _out(spark, out_dir, "renter"), ["customer_id"])


def purge_returned_rentals(spark: SparkSession, base_dir: str, cutoff: str = "2022-01-01 00:00:00",
                           out_dir: str | None = None) -> DataFrame:
    """Delete rentals returned before ``cutoff`` and null their payments' rental reference.

    Writes ``rental`` and ``payment`` snapshots under the output folder; returns the
    remaining rentals.
    """
    db = RentalTables(spark, base_dir)
    doomed_cond = F.coalesce(F.col("return_date") < _ts(cutoff), F.lit(False))
    base = _out(spark, out_dir, "purge")
    kept = write_snapshot(db.rental.filter(~doomed_cond), f"{base}/rental", ["rental_id"])
    doomed = db.rental.filter(doomed_cond).select("rental_id")
    write_snapshot(I.set_null_on_delete(db.payment, "rental_id", doomed, "rental_id"), f"{base}/payment")
    return kept


def delete_rentals_set_null(spark: SparkSession, base_dir: str, cutoff: str = "2020-01-01 00:00:00",
                            out_dir: str | None = None) -> DataFrame:
    """Delete rentals dated before ``cutoff``; their payments stay with rental_id NULL.

    Writes ``rental`` and ``payment`` snapshots; returns the updated payments.
    """
    db = RentalTables(spark, base_dir)
    doomed_cond = F.col("rental_date") < _ts(cutoff)
    base = _out(spark, out_dir, "delete-rentals")
    write_snapshot(db.rental.filter(~F.coalesce(doomed_cond, F.lit(False))), f"{base}/rental", ["rental_id"])
    doomed = db.rental.filter(doomed_cond).select("rental_id")
    return write_snapshot(I.set_null_on_delete(db.payment, "rental_id", doomed, "rental_id"), f"{base}/payment")


def delete_store_copies_restrict(spark: SparkSession, base_dir: str, store_id: int = 25,
                                 out_dir: str | None = None) -> DataFrame:
    """Delete a store's copies unless a rental refers to one; returns the blocking (copy, rental) pairs.

    Any blocker refuses the whole delete and inventory is left unchanged; with none,
    the inventory snapshot without the store's copies is written.
    """
    db = RentalTables(spark, base_dir)
    targeted = db.inventory.filter(F.col("store_id") == store_id)
    blockers = I.restrict_blockers(targeted, "inventory_id", db.rental, "inventory_id", "rental_id")
    base = _out(spark, out_dir, "delete-copies")
    blockers = write_snapshot(blockers, f"{base}/blockers")
    if blockers.isEmpty():
        write_snapshot(db.inventory.filter(F.col("store_id") != store_id), f"{base}/inventory", ["inventory_id"])
    return blockers


# ---------------------------------------------------------------- keys and stamps

def assign_ids_above_max(existing: DataFrame, new: DataFrame, key: str, order: list[str],
                         source_col: str) -> DataFrame:
    """Give ``new`` rows dense ids above the current maximum of ``existing[key]`` (0 if empty).

    The discarded ids are kept as ``source_col``; ``order`` (which should end in the
    discarded id) fixes the numbering.
    """
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()
    renamed = new.withColumnRenamed(key, source_col)
    order = [source_col if c == key else c for c in order]
    return assign_dense_ids(renamed, order, top, key)


def touch_changed_rows(old: DataFrame, new: DataFrame, key: str, now: str = "2025-02-01 00:00:00",
                       stamp: str = "last_update") -> DataFrame:
    """New snapshot rows with ``stamp`` refreshed only where a value really changed."""
    return I.touch_on_update(old, new, key, stamp, dt.datetime.fromisoformat(now))


# ---------------------------------------------------------------- the film change feed

# Declared defaults of film columns an insert may omit.
FILM_DEFAULTS = {"rental_duration": 3, "rental_rate": "4.99", "replacement_cost": "19.99", "rating": "G"}


def append_new_films(spark: SparkSession, base_dir: str, language_id: int = 1,
                     out_dir: str | None = None) -> DataFrame:
    """Films inserted through the change feed, completed with declared defaults, appended to film.

    Writes the film table with the new rows appended; returns the new rows.
    """
    db = RentalTables(spark, base_dir)
    valid, _ = split_changes(db.film_changes)
    inserts = valid.filter(F.col("op") == "insert").select("seq", "after", "changed_at")
    latest = inserts.groupBy(F.col("after.film_id").alias("film_id")).agg(
        F.max(F.struct("seq", "after", "changed_at")).alias("__i"))
    fresh = latest.join(db.film.select("film_id"), "film_id", "left_anti").select(
        "film_id", F.col("__i.after.title").alias("title"), F.col("__i.after.description").alias("description"),
        F.col("__i.changed_at").alias("last_update"))
    defaults = dict(FILM_DEFAULTS, language_id=language_id)
    rows = I.apply_defaults(fresh, TABLE_SPECS["film"].schema, defaults)
    base = _out(spark, out_dir, "film")
    written = write_snapshot(rows, f"{base}/new_films", ["film_id"])
    write_snapshot(db.film.unionByName(written), f"{base}/film", ["film_id"])
    return written


def film_id_remap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalogue film's final id after every id change and delete in the feed, with hops."""
    db = RentalTables(spark, base_dir)
    out = resolve_id_moves(db.film, "film_id", db.film_changes)
    return out.select("film_id", F.col("final_id").alias("final_film_id"), "hops")


# Tables that refer to film, with the column that identifies each row in the report.
FILM_CHILDREN = [("inventory", "inventory_id"), ("film_actor", "actor_id"), ("film_category", "category_id")]


def cascade_film_id_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Carry final film ids into inventory, film_actor and film_category; report each moved row.

    Writes the three child tables with the new ids; returns (table_name, row_id,
    old_film_id, new_film_id) for every distinct child row that moved.
    """
    db = RentalTables(spark, base_dir)
    remap = film_id_remap(spark, base_dir)
    moved = remap.filter(F.col("final_film_id").isNotNull() & (F.col("final_film_id") != F.col("film_id"))) \
        .select(F.col("film_id").alias("old_id"), F.col("final_film_id").alias("new_id"))
    base = _out(spark, out_dir, "cascade")
    moved = write_snapshot(moved, f"{base}/moves")
    reports = []
    for table, row_col in FILM_CHILDREN:
        child = db[table].distinct()
        write_snapshot(I.cascade_key(child, "film_id", moved), f"{base}/{table}")
        hit = child.join(moved, F.col("film_id") == F.col("old_id"))
        reports.append(hit.select(F.lit(table).alias("table_name"), F.col(row_col).alias("row_id"),
                                  F.col("film_id").alias("old_film_id"), F.col("new_id").alias("new_film_id")))
    return union_all(*reports).distinct()


def film_text_sync_batch(spark: SparkSession, base_dir: str, exact: bool = False,
                         out_dir: str | None = None) -> DataFrame:
    """Apply the whole film change feed to the film_text mirror in one run.

    The mirror starts as film's (film_id, title, description). Malformed change rows
    are written aside with a reason; the new mirror is written as a snapshot. Running
    it twice on the same inputs gives the same rows.
    """
    db = RentalTables(spark, base_dir)
    base = _out(spark, out_dir, "film-text")
    _, rejected = split_changes(db.film_changes)
    rejected.write.mode("overwrite").parquet(f"{base}/rejected_changes")
    mirror = db.film.select("film_id", "title", "description")
    return write_snapshot(apply_mirror_changes(mirror, db.film_changes, exact), f"{base}/film_text", ["film_id"])


def film_text_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each film's title and description, with the changes that began and ended it.

    The versions that still hold are the rows that ``film_text_sync_batch`` gives with
    ``exact=True``. Malformed change rows are written aside; the history is written as a table.
    """
    db = RentalTables(spark, base_dir)
    base = _out(spark, out_dir, "film-text-history")
    _, rejected = split_changes(db.film_changes)
    write_snapshot(rejected, f"{base}/rejected_changes")
    mirror = db.film.select("film_id", "title", "description")
    return write_snapshot(mirror_history(mirror, db.film_changes), f"{base}/film_text_history", ["film_id", "from_seq"])


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_name, "
    f"concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS key_value, count(*) AS row_count "
    f"FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t, cols in declared_keys())


def _row_key_sql(table: str) -> str:
    if table in ("film_actor", "film_category"):
        a, b = TABLE_SPECS[table].primary_key
        return f"CAST({a} AS VARCHAR) || '|' || CAST({b} AS VARCHAR)"
    return f"CAST({TABLE_SPECS[table].columns[0][0]} AS VARCHAR)"


CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, {_row_key_sql(c)} AS row_key, {col} AS missing_value "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)"
    for c, col, p, pcol in FOREIGN_KEYS)

DEACTIVATE_IDLE_RENTERS_SQL = """
WITH recent AS (SELECT DISTINCT customer_id FROM rental
  WHERE rental_date > TIMESTAMP '2024-01-01 00:00:00' AND rental_date <= TIMESTAMP '2024-12-31 00:00:00')
SELECT customer_id, store_id, first_name, last_name, email, address_id,
  CASE WHEN active AND customer_id NOT IN (SELECT customer_id FROM recent) THEN false ELSE active END AS active,
  create_date,
  CASE WHEN active AND customer_id NOT IN (SELECT customer_id FROM recent)
       THEN TIMESTAMP '2024-12-31 00:00:00' ELSE last_update END AS last_update
FROM renter"""

PURGE_RETURNED_RENTALS_SQL = """
SELECT * FROM rental WHERE NOT coalesce(return_date < TIMESTAMP '2022-01-01 00:00:00', false)"""

DELETE_RENTALS_SET_NULL_SQL = """
SELECT payment_id, customer_id, staff_id,
  CASE WHEN rental_id IN (SELECT rental_id FROM rental WHERE rental_date < TIMESTAMP '2020-01-01 00:00:00')
       THEN NULL ELSE rental_id END AS rental_id, amount, payment_date, last_update
FROM payment"""

DELETE_STORE_COPIES_RESTRICT_SQL = """
SELECT DISTINCT r.inventory_id, r.rental_id FROM rental r
WHERE r.inventory_id IN (SELECT inventory_id FROM inventory WHERE store_id = 25)"""

APPEND_NEW_FILMS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM film_changes),
i AS (SELECT after.film_id AS film_id, after.title AS title, after.description AS description,
        changed_at, row_number() OVER (PARTITION BY after.film_id ORDER BY seq DESC) AS rn
      FROM c WHERE op = 'insert' AND after IS NOT NULL AND after.film_id IS NOT NULL)
SELECT film_id, title, description, CAST(NULL AS INTEGER) AS release_year, CAST(1 AS BIGINT) AS language_id,
  CAST(NULL AS BIGINT) AS original_language_id, 3 AS rental_duration, CAST(4.99 AS DECIMAL(4,2)) AS rental_rate,
  CAST(NULL AS INTEGER) AS length, CAST(19.99 AS DECIMAL(5,2)) AS replacement_cost, 'G' AS rating,
  CAST(NULL AS VARCHAR) AS special_features, changed_at AS last_update
FROM i WHERE rn = 1 AND film_id NOT IN (SELECT film_id FROM film)"""


def _domain_sql(table: str) -> list[str]:
    spec = TABLE_SPECS[table]
    key = _row_key_sql(table)
    parts = []
    def rule(column, name, broken):
        parts.append(f"SELECT '{table}' AS table_name, {key} AS row_key, '{column}' AS column_name, "
                     f"'{name}' AS rule FROM {table} WHERE {broken}")
    for c in spec.not_null:
        rule(c, "not_null", f"{c} IS NULL")
    for c, n in spec.max_length.items():
        rule(c, "max_length", f"length({c}) > {n}")
    for c, (lo, hi) in RANGES.items():
        if c in spec.column_names:
            rule(c, "range", f"NOT ({c} BETWEEN {lo} AND {hi})")
    if table == "film":
        ratings = ", ".join(f"'{r}'" for r in RATINGS)
        rule("rating", "enum", f"upper(rating) NOT IN ({ratings.upper()})")
        feats = ", ".join(f"'{m.lower()}'" for m in SPECIAL_FEATURES)
        rule("special_features", "set",
             f"len(list_filter(string_split(special_features, ','), lambda x: lower(x) NOT IN ({feats}))) > 0")
    return parts


CHECK_DOMAINS_SQL = "\nUNION\n".join(part for t in RENTAL_TABLES for part in _domain_sql(t))
