"""Properties that must hold whatever the data: partitions, no orphans, shares that add up."""

import decimal
import os

import pytest
from pyspark.sql import functions as F

from relspark.plans import maintenance, payments, routines

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("film_id,store_id", [(None, None), (1, None), (None, 1), (3, 2)])
def test_stock_lists_split_the_copies(spark, folder, film_id, store_id):
    inn, n_in = routines.film_in_stock_outputs(spark, base(folder), film_id, store_id)
    out, n_out = routines.film_not_in_stock_outputs(spark, base(folder), film_id, store_id)
    a = {r[0] for r in inn.collect()}
    b = {r[0] for r in out.collect()}
    inv = spark.read.parquet(os.path.join(base(folder), "inventory.parquet"))
    if film_id is not None:
        inv = inv.filter(F.col("film_id") == film_id)
    if store_id is not None:
        inv = inv.filter(F.col("store_id") == store_id)
    assert not (a & b)
    assert a | b == {r[0] for r in inv.select("inventory_id").collect()}
    assert n_in.first()[0] == len(a) and n_out.first()[0] == len(b)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cascade_leaves_no_old_ids(spark, folder, tmp_path):
    report = maintenance.cascade_film_id_changes(spark, base(folder), str(tmp_path))
    moves = maintenance.film_id_remap(spark, base(folder)).filter(
        F.col("final_film_id").isNotNull() & (F.col("final_film_id") != F.col("film_id")))
    old = {r.film_id for r in moves.collect()}
    for table in ("inventory", "film_actor", "film_category"):
        written = spark.read.parquet(str(tmp_path / table))
        assert written.filter(F.col("film_id").isin(list(old) or [-1])).count() == 0
        assert written.count() == spark.read.parquet(os.path.join(base(folder), f"{table}.parquet")).distinct().count()
    assert {r.old_film_id for r in report.collect()} <= old


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_shares_add_up(spark, folder):
    rows = payments.monthly_payment_share(spark, base(folder)).collect()
    total = sum(r.pct_of_total for r in rows)
    assert abs(total - decimal.Decimal(100)) <= decimal.Decimal("0.01") * len(rows)


@pytest.mark.parametrize("top,buckets", [(1, 1), (3, 2), (10, 64), (5, 7)])
def test_two_stage_top_k_is_exact(spark, top, buckets):
    from pyspark.sql.window import Window
    from relspark.plans.insights import top_within_groups
    # Scores made up for the test: one hot group, many ties.
    rows = [(1 if i % 3 else 2, i, (i * 7919) % 13) for i in range(600)]
    df = spark.createDataFrame(rows, "g long, item long, score long")
    got = sorted(tuple(r) for r in top_within_groups(df, "g", "item", "score", top, buckets)
                 .select("g", "item", "score", "rank").collect())
    want_df = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.desc("score"))).cast("int"))
    want = sorted(tuple(r) for r in want_df.filter(F.col("rank") <= top).collect())
    assert got == want
