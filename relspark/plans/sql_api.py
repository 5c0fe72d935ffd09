"""A SQL surface over the rental tables: report views and routines callable by name.

``register_sql_api`` registers the tables and report views as temporary views and
defines SQL functions, so SQL users can write, for example::

    SELECT ID, name, get_customer_balance(ID, DATE'2024-07-01') FROM customer_list WHERE notes = 'active';
    SELECT * FROM film_in_stock(42, 1);

The functions are SQL (not Python) functions: Spark inlines them and decorrelates
their subqueries into joins, so calling one per row of a large table stays a join.
A copy with two open rentals has no single holder: asking who holds it fails, and only
queries that ask for it do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relspark.plans import routines, views
from relspark.plans.routines import register_tables
from relspark.sources.tables import RentalTables

REPORT_VIEWS = {
    "customer_list": views.customer_list,
    "film_list": views.film_list,
    "nicer_but_slower_film_list": views.nicer_but_slower_film_list,
    "staff_list": views.staff_list,
    "sales_by_store": views.sales_by_store,
    "sales_by_film_category": views.sales_by_film_category,
    "actor_info": views.actor_info,
}

FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION inventory_in_stock(p_inventory_id BIGINT) RETURNS BOOLEAN
       RETURN NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = p_inventory_id AND r.return_date IS NULL)""",
    # The error is raised outside the subquery, which Spark evaluates for all copies at once.
    """CREATE OR REPLACE TEMPORARY FUNCTION single_holder(p_open_rentals BIGINT, p_customer_id BIGINT) RETURNS BIGINT
       RETURN CASE WHEN p_open_rentals > 1 THEN raise_error('a copy has more than one open rental') ELSE p_customer_id END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION inventory_held_by_customer(p_inventory_id BIGINT) RETURNS BIGINT
       RETURN single_holder((SELECT max(h.open_rentals) FROM copy_holders h WHERE h.inventory_id = p_inventory_id),
                            (SELECT max(h.customer_id) FROM copy_holders h WHERE h.inventory_id = p_inventory_id))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION get_customer_balance(p_customer_id BIGINT, p_effective_date TIMESTAMP_NTZ)
       RETURNS DECIMAL(18,2)
       RETURN (SELECT coalesce(sum(e.amount), 0) FROM account_entries e
               WHERE e.customer_id = p_customer_id AND e.at <= p_effective_date)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION film_in_stock(p_film_id BIGINT, p_store_id BIGINT)
       RETURNS TABLE (inventory_id BIGINT)
       RETURN SELECT c.inventory_id FROM available_copies c WHERE c.film_id = p_film_id AND c.store_id = p_store_id""",
    """CREATE OR REPLACE TEMPORARY FUNCTION film_not_in_stock(p_film_id BIGINT, p_store_id BIGINT)
       RETURNS TABLE (inventory_id BIGINT)
       RETURN SELECT c.inventory_id FROM rented_copies c WHERE c.film_id = p_film_id AND c.store_id = p_store_id""",
]


def register_sql_api(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Register tables, report views and routine functions; return a query that uses them.

    The returned query lists each customer of the directory with their balance as of
    ``as_of`` and the number of copies that they alone hold.
    """
    register_tables(spark, base_dir)
    for name, build in REPORT_VIEWS.items():
        build(spark, base_dir).createOrReplaceTempView(name)
    routines.account_entries(RentalTables(spark, base_dir)).createOrReplaceTempView("account_entries")
    routines.copy_holders(RentalTables(spark, base_dir)).createOrReplaceTempView("copy_holders")
    routines.film_in_stock(spark, base_dir).createOrReplaceTempView("available_copies")
    routines.film_not_in_stock(spark, base_dir).createOrReplaceTempView("rented_copies")
    for statement in FUNCTIONS:
        spark.sql(statement)
    return spark.sql("""
        SELECT c.ID AS customer_id, c.name, get_customer_balance(c.ID, CAST(:as_of AS TIMESTAMP_NTZ)) AS balance,
               (SELECT count(*) FROM copy_holders h WHERE h.customer_id = c.ID AND h.open_rentals = 1) AS copies_held
        FROM customer_list c""", {"as_of": as_of})
