"""The tables that jobs write beside their result hold the right rows."""

import os

import pyarrow.parquet as pq

from relspark.operators.mutations import create_table
from relspark.plans import maintenance, routines
from relspark.plans.payments import CURRENT_PAYMENTS_SQL
from relspark.sources.tables import TABLE_SPECS
from tests.conftest import assert_same_rows, duck_rows


def test_purge_keeps_payments_without_their_rental(spark, sf_small, tmp_path):
    maintenance.purge_returned_rentals(spark, sf_small, out_dir=str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path / "payment")), sf_small, """
        SELECT * REPLACE (CASE WHEN rental_id IN (SELECT rental_id FROM rental WHERE return_date < TIMESTAMP '2022-01-01')
                          THEN NULL ELSE rental_id END AS rental_id) FROM payment""")


def test_new_films_join_the_old_ones(spark, sf_small, tmp_path):
    new = maintenance.append_new_films(spark, sf_small, out_dir=str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "film"))
    ids = {r.film_id for r in new.collect()}
    assert ids and written.filter(written.film_id.isin(*ids)).count() == len(ids)
    assert_same_rows(written.filter(~written.film_id.isin(*ids)), sf_small, "SELECT * FROM film")


def test_rewards_count_includes_customers_without_a_renter_row(spark, sf_small):
    _, count = routines.rewards_report_outputs(spark, sf_small)
    want = duck_rows(sf_small, f"""WITH {CURRENT_PAYMENTS_SQL} SELECT count(*) FROM (
        SELECT customer_id FROM cur WHERE payment_date >= TIMESTAMP '2024-06-01' AND payment_date < TIMESTAMP '2024-07-01'
        GROUP BY customer_id HAVING count(*) > 1 AND sum(amount) > 5)""")
    assert count.first()[0] == want[0][0] > 0


def test_create_table_gives_the_declared_types(spark, tmp_path):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}'")
    schema = TABLE_SPECS["actor"].schema
    rows = spark.sql("SELECT '7' AS actor_id, 'ANN' AS first_name, 'LEE' AS last_name, '2024-01-02 03:04:05' AS last_update")
    create_table(rows, schema, "shop.actor")
    assert [f.dataType for f in spark.table("shop.actor").schema] == [f.dataType for f in schema]
    assert spark.table("shop.actor").first().actor_id == 7
