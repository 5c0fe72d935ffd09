"""Stored reference counts against checks of the whole tables."""

import os

import pytest

from relspark.plans.maintenance import check_foreign_keys
from relspark.session import list_children
from relspark.sources.tables import RENTAL_TABLES, RentalTables
from relspark.streaming import references
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_delivery_gets_the_report_of_the_full_check(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(references.check_new_references(spark, base), base, references.CHECK_NEW_REFERENCES_SQL)


def test_all_tables_at_once_equal_the_full_check(spark, odd_dir, tmp_path):
    db = RentalTables(spark, odd_dir)
    tables = {t: db[t] for t in RENTAL_TABLES}
    counts = references.ReferenceCounts(spark, str(tmp_path))
    counts.apply(0, tables)
    want = set(map(tuple, check_foreign_keys(spark, odd_dir).collect()))
    assert want and set(map(tuple, counts.orphans(tables).collect())) == want
    assert {(r.holder, r.value) for r in counts.dangling().collect()} == {(f"{t}.{c}", v) for t, c, _, v in want}


def test_small_changes_touch_few_buckets_and_may_be_repeated(spark, tmp_path):
    stores = spark.createDataFrame([(i, None, None) for i in range(200)], "store_id bigint, address_id bigint, manager_staff_id bigint")
    copies = spark.createDataFrame([(1, 7, 7), (2, 7, 7), (3, 7, 8), (4, 7, None), (5, 7, 900)], "inventory_id bigint, film_id bigint, store_id bigint")
    counts = references.ReferenceCounts(spark, str(tmp_path))
    counts.apply(0, {"store": stores, "inventory": copies.filter("inventory_id <> 2")})
    gone = {"store": stores.filter("store_id IN (7, 9)")}
    for _ in range(2):
        counts.apply(1, {"inventory": copies.filter("inventory_id = 2")}, gone)
    assert len([n for n in list_children(spark, f"{counts.counts.path}/data/v=1") if n.startswith("bucket=")]) <= 3  # of the keys 2, 7 and 9
    assert [tuple(r) for r in counts.dangling(gone).collect()] == [("store", 7, "inventory.store_id", 2)]
    left = {(r.parent, r.value): r.row_count for r in counts.dangling().collect()}
    assert left == {("store", 7): 2, ("store", 900): 1, ("film", 7): 5}
    assert {(r.column_name, r.row_key) for r in counts.orphans({"inventory": copies}).collect()} == {
        ("store_id", "1"), ("store_id", "2"), ("store_id", "5"), *(("film_id", str(i)) for i in range(1, 6))}
