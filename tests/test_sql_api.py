"""The SQL surface gives the same answers as the DataFrame routines."""

import os

import pytest

from relspark.plans import routines, sql_api


def test_sql_functions_match_routines(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = sql_api.register_sql_api(spark, base)
    balances = {r.customer_id: r.balance for r in routines.customer_balance(spark, base).collect()}
    got = {r.customer_id: r.balance for r in out.collect()}
    assert got == {k: balances[k] for k in got}
    stock = {r.inventory_id: r.in_stock for r in routines.inventory_in_stock(spark, base).collect()}
    via_sql = {r[0]: r[1] for r in spark.sql(
        "SELECT inventory_id, inventory_in_stock(inventory_id) FROM inventory").collect()}
    assert via_sql == stock
    some = spark.sql("SELECT film_id, store_id FROM inventory ORDER BY inventory_id LIMIT 1").first()
    table_fn = {r[0] for r in spark.sql(
        f"SELECT inventory_id FROM film_in_stock({some.film_id}, {some.store_id})").collect()}
    direct = {r[0] for r in routines.film_in_stock(spark, base, some.film_id, some.store_id).collect()}
    assert table_fn == direct
    lateral = spark.sql("""SELECT i.film_id, i.store_id, s.inventory_id
        FROM (SELECT DISTINCT film_id, store_id FROM inventory) i,
             LATERAL film_not_in_stock(i.film_id, i.store_id) s""")
    out_direct = {r.inventory_id for r in routines.film_not_in_stock(spark, base).collect()}
    assert {r.inventory_id for r in lateral.collect()} == out_direct
    for day in ("2021-03-01", "2023-07-15"):
        then = {r.customer_id: r.balance for r in routines.customer_balance(spark, base, f"{day} 00:00:00").collect()}
        asked = spark.sql(f"SELECT customer_id, get_customer_balance(customer_id, DATE'{day}') AS balance FROM renter")
        assert {r.customer_id: r.balance for r in asked.collect()} == then
    assert spark.sql("SELECT count(*) FROM sales_by_film_category").first()[0] > 0


def test_only_a_doubly_rented_copy_fails(spark, odd_dir):
    rows = sql_api.register_sql_api(spark, odd_dir).collect()
    assert len(rows) == spark.table("customer_list").count()
    holders = spark.table("copy_holders")
    bad = holders.filter("open_rentals > 1").first().inventory_id
    sound = holders.filter("open_rentals = 1").join(spark.table("inventory"), "inventory_id").first()
    assert spark.sql(f"SELECT inventory_held_by_customer({sound.inventory_id})").first()[0] == sound.customer_id
    others = spark.sql("""SELECT inventory_id, inventory_held_by_customer(inventory_id) AS held FROM inventory
                          WHERE inventory_id NOT IN (SELECT inventory_id FROM copy_holders WHERE open_rentals > 1)""")
    assert others.count() > 0 and others.filter("held IS NOT NULL").count() > 0
    for question in (f"SELECT inventory_held_by_customer({bad})", f"SELECT inventory_held_by_customer(CAST(id AS BIGINT)) FROM VALUES ({bad}) AS t (id)"):
        with pytest.raises(Exception, match="more than one open rental"):
            spark.sql(question).collect()
