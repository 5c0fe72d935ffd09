"""Integrity jobs, deletes and guards on small hand-made tables (all rows made up for the test)."""

import datetime as dt
import decimal
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from relspark.operators.ids import assign_dense_ids
from relspark.plans import adhoc, maintenance, routines
from tests.conftest import assert_same_rows

TS = dt.datetime(2024, 5, 1, 10, 0, 0)


def copy_tables(overrides: dict) -> str:
    """A private folder holding the sf0.001 tables, with some tables replaced by given rows."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(src):
        shutil.copyfile(os.path.join(src, name), os.path.join(folder, name))
    for name, rows in overrides.items():
        schema = pq.read_schema(os.path.join(src, f"{name}.parquet"))
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def film(fid, title="T", rating="G", features="Trailers", length=90, duration=3, year=2006):
    return dict(film_id=fid, title=title, description=None, release_year=year, language_id=1,
                original_language_id=None, rental_duration=duration, rental_rate=decimal.Decimal("4.99"),
                length=length, replacement_cost=decimal.Decimal("19.99"), rating=rating,
                special_features=features, last_update=TS)


def test_check_domains_finds_each_rule(spark):
    films = [film(1), film(2, title="X" * 129), film(3, rating="pg-13"), film(4, rating="PG13"),
             film(5, features="Trailers,trailers,Bloopers"), film(6, length=70000), film(7, duration=-1),
             film(8, year=1800), film(9, rating=None, features=None, length=None), film(10, title=None)]
    folder = copy_tables({"film": films})
    got = {tuple(r) for r in maintenance.check_domains(spark, folder).filter("table_name = 'film'").collect()}
    assert got == {("film", "2", "title", "max_length"), ("film", "4", "rating", "enum"),
                   ("film", "5", "special_features", "set"), ("film", "6", "length", "range"),
                   ("film", "7", "rental_duration", "range"), ("film", "8", "release_year", "range"),
                   ("film", "10", "title", "not_null")}


def test_clean_tables_give_no_unique_or_reference_violations(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    keys = maintenance.check_unique_keys(spark, folder)
    assert keys.filter("table_name NOT IN ('rental', 'payment', 'film_actor', 'film_category')").count() == 0


def test_delete_restrict_refuses_or_writes(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    blocked = maintenance.delete_store_copies_restrict(spark, folder, 1, str(tmp_path / "a"))
    assert blocked.count() > 0 and not os.path.exists(tmp_path / "a" / "inventory")
    free = maintenance.delete_store_copies_restrict(spark, folder, 999, str(tmp_path / "b"))
    assert free.count() == 0
    left = spark.read.parquet(str(tmp_path / "b" / "inventory"))
    assert left.count() == spark.read.parquet(os.path.join(folder, "inventory.parquet")).count()


@pytest.mark.parametrize("n,buckets", [(0, 4), (1, 4), (57, 3), (1000, 8)])
def test_dense_ids(spark, n, buckets):
    rows = spark.createDataFrame([(i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=(i * 7) % 13)) for i in range(n)],
                                 "src bigint, created timestamp_ntz")
    got = assign_dense_ids(rows, ["created", "src"], F.lit(100).cast("long"), "id", buckets).collect()
    want = sorted((r.created, r.src) for r in rows.collect())
    got = sorted(got, key=lambda r: r.id)
    assert [r.id for r in got] == list(range(101, 101 + n))
    assert [(r.created, r.src) for r in got] == want


def test_guards_raise(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with pytest.raises(ValueError):
        routines.rewards_report(spark, folder, 0, "5.00")
    with pytest.raises(ValueError):
        routines.monthly_rewardees(spark, folder, 1, "0")
    with pytest.raises(ValueError):
        adhoc.films_in_category(spark, folder, name="NoSuchCategory", strict=True).count()
    relaxed = adhoc.films_in_category(spark, folder, strict=False)
    assert_same_rows(relaxed, folder, """SELECT * FROM film WHERE film_id IN
        (SELECT film_id FROM film_category WHERE lower(name) = 'action')""")
    with pytest.raises(PySparkException):
        routines.run_query(spark, folder, "select 1 from renter; select 2 from renter;").collect()
    with pytest.raises(PySparkException):
        routines.run_query(spark, folder, "select * from no_such_table").collect()
    named = routines.run_query(spark, folder, "select customer_id from IDENTIFIER(:t)", {"t": "renter"})
    assert named.count() == spark.read.parquet(os.path.join(folder, "renter.parquet")).count()


def test_two_open_rentals_fail_the_holder_lookup(spark):
    rentals = [dict(rental_id=1, rental_date=TS, inventory_id=1, customer_id=5, return_date=None, staff_id=1,
                    last_update=TS),
               dict(rental_id=2, rental_date=TS, inventory_id=1, customer_id=5, return_date=None, staff_id=1,
                    last_update=TS),
               dict(rental_id=3, rental_date=TS + dt.timedelta(days=1), inventory_id=2, customer_id=6,
                    return_date=None, staff_id=1, last_update=TS),
               dict(rental_id=4, rental_date=TS + dt.timedelta(days=2), inventory_id=2, customer_id=7,
                    return_date=None, staff_id=1, last_update=TS)]
    folder = copy_tables({"rental": rentals})
    one = routines.inventory_held_by_customer(spark, folder, items=[1, 3])
    assert sorted(tuple(r) for r in one.collect()) == [(1, 5), (3, None)]
    with pytest.raises(ValueError):
        routines.inventory_held_by_customer(spark, folder, items=[2]).count()
    stock = sorted(tuple(r) for r in routines.inventory_in_stock(spark, folder, items=[1, 2, 3, 10**9]).collect())
    assert stock == [(1, False), (2, False), (3, True), (10**9, True)]


def test_check_domains_matches_sql_on_bad_rows(spark):
    films = [film(1), film(2, title="X" * 129), film(3, rating="pg-13"), film(4, rating="PG13"),
             film(5, features="Trailers,,Bloopers"), film(6, length=70000), film(7, duration=-1),
             film(8, year=1800), film(9, rating=None, features=None, length=None), film(10, title=None)]
    folder = copy_tables({"film": films})
    assert_same_rows(maintenance.check_domains(spark, folder), folder, maintenance.CHECK_DOMAINS_SQL)
