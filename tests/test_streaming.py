"""Streams fed in several deliveries, stopped and restarted, must equal the batch results."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from relspark.plans import routines, views
from relspark.sources.tables import read_stream
from relspark.streaming import alerts, copies, film_text
from relspark.streaming import payments as streams
from relspark.streaming.state import BucketedTable, VersionedTable
from relspark.plans.maintenance import film_text_sync_batch
from tests.conftest import assert_same_rows, norm


def stage_deliveries(src_dir: str, name: str, parts: int, seed: int = 7) -> list[str]:
    """Split a table into shuffled delivery files ``<name>-NNNN.parquet`` in a private folder."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    import numpy as np
    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    folder = tempfile.mkdtemp(prefix=f"deliveries-{name}-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def two_phase(paths):
    """Move the second half of the delivery files aside; return a function that brings them back."""
    folder = os.path.dirname(paths[0])
    aside = tempfile.mkdtemp(prefix="aside-")
    later = paths[len(paths) // 2:]
    for p in later:
        shutil.move(p, os.path.join(aside, os.path.basename(p)))

    def restore():
        for p in later:
            shutil.move(os.path.join(aside, os.path.basename(p)), p)
    return folder, restore


def rows(df):
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_daily_revenue_survives_restart(spark, tables_dir):
    folder, restore = two_phase(stage_deliveries(tables_dir, "payment", 4))
    root = tempfile.mkdtemp(prefix="daily-")
    streams.daily_revenue_job(spark, folder, root, max_files_per_trigger=1)
    restore()
    _, totals = streams.daily_revenue_job(spark, folder, root, max_files_per_trigger=1)
    got = streams.daily_revenue_result(totals)
    sql = """WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY
      last_update DESC NULLS LAST, amount DESC, payment_date DESC, customer_id DESC, staff_id DESC,
      rental_id DESC NULLS LAST) rn FROM payment) WHERE rn = 1)
      SELECT CAST(payment_date AS DATE) AS day, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
      FROM cur GROUP BY 1"""
    assert_same_rows(got, tables_dir, sql)


def test_spending_alerts_survive_restart(spark, tables_dir):
    folder, restore = two_phase(stage_deliveries(tables_dir, "payment", 4))
    root = tempfile.mkdtemp(prefix="alerts-")
    alerts.spending_alerts_job(spark, folder, root, max_files_per_trigger=1)
    restore()
    _, found = alerts.spending_alerts_job(spark, folder, root, max_files_per_trigger=1)
    assert_same_rows(found.read_latest(), tables_dir, alerts.SPENDING_ALERTS_STREAM_SQL)


def test_sales_by_store_stream_equals_batch(spark, tables_dir):
    folder, restore = two_phase(stage_deliveries(tables_dir, "payment", 4))
    root = tempfile.mkdtemp(prefix="store-sales-")
    streams.sales_by_store_job(spark, folder, tables_dir, root, max_files_per_trigger=1)
    restore()
    _, totals = streams.sales_by_store_job(spark, folder, tables_dir, root, max_files_per_trigger=1)
    got = streams.sales_by_store_result(spark, tables_dir, totals).drop("store_id")
    assert rows(got) == rows(views.sales_by_store(spark, tables_dir))


def test_copies_out_equals_not_in_stock(spark, tables_dir):
    folder, restore = two_phase(stage_deliveries(tables_dir, "rental", 4))
    root = tempfile.mkdtemp(prefix="copies-")
    copies.copies_out_job(spark, folder, tables_dir, root, max_files_per_trigger=1)
    restore()
    _, out = copies.copies_out_job(spark, folder, tables_dir, root, max_files_per_trigger=1)
    got = copies.copies_out_result(out)
    want = routines.film_not_in_stock(spark, tables_dir)
    assert sorted(r[0] for r in got.select("inventory_id").collect()) == \
        sorted(r[0] for r in want.select("inventory_id").collect())
    sql = """WITH o AS (SELECT inventory_id, arg_max(customer_id, (rental_date, rental_id)) AS customer_id,
        max(rental_date) AS rental_date FROM rental WHERE return_date IS NULL GROUP BY 1)
      SELECT i.inventory_id, i.film_id, i.store_id, o.customer_id, o.rental_date
      FROM o JOIN inventory i ON o.inventory_id = i.inventory_id"""
    assert_same_rows(got, tables_dir, sql)


def test_film_text_stream_equals_batch(spark, tables_dir):
    folder, restore = two_phase(stage_deliveries(tables_dir, "film_changes", 4))
    root = tempfile.mkdtemp(prefix="film-text-")
    film_text.film_text_job(spark, folder, tables_dir, root, max_files_per_trigger=1)
    restore()
    _, mirror = film_text.film_text_job(spark, folder, tables_dir, root, max_files_per_trigger=1)
    assert rows(mirror.read_latest()) == rows(film_text_sync_batch(spark, tables_dir))


def test_film_text_stream_late_rows_many_batches(spark):
    """Eight deliveries in shuffled order, two restarts: late seqs must still land in order."""
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    paths = stage_deliveries(base_dir, "film_changes", 8, seed=3)
    folder = os.path.dirname(paths[0])
    aside = tempfile.mkdtemp(prefix="aside-")
    for p in paths[3:]:
        shutil.move(p, os.path.join(aside, os.path.basename(p)))
    root = tempfile.mkdtemp(prefix="film-text-late-")
    film_text.film_text_job(spark, folder, base_dir, root, max_files_per_trigger=1)
    for batch in (paths[3:6], paths[6:]):
        for p in batch:
            shutil.move(os.path.join(aside, os.path.basename(p)), p)
        _, mirror = film_text.film_text_job(spark, folder, base_dir, root, max_files_per_trigger=1)
    assert rows(mirror.read_latest()) == rows(film_text_sync_batch(spark, base_dir))


def test_stream_reads_a_folder_of_part_files(spark):
    """A payment table stored as a folder gives the batch query's rows, also for part files added between two runs."""
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = tempfile.mkdtemp(prefix="folder-table-")
    parts, state = os.path.join(folder, "payment.parquet"), tempfile.mkdtemp(prefix="folder-state-")
    payment = pq.read_table(os.path.join(base_dir, "payment.parquet"))
    os.mkdir(parts)
    for i, piece in enumerate((payment.slice(0, len(payment) // 2), payment.slice(len(payment) // 2))):
        pq.write_table(piece, os.path.join(parts, f"part-{i}.parquet"))
        stream = read_stream(spark, folder, "payment").writeStream.format("parquet").option(
            "checkpointLocation", f"{state}/log").trigger(availableNow=True).start(f"{state}/out")
        stream.awaitTermination()
    assert spark.read.parquet(f"{state}/out").count() == len(payment)


def test_a_correction_replaces_what_was_credited_though_the_clock_stepped_back(spark):
    first, second = "TIMESTAMP'2024-05-01 12:00:05'", "TIMESTAMP'2024-05-01 12:00:04'"
    version = ("named_struct('last_update', TIMESTAMP_NTZ'2024-05-0{day} 00:00:00', 'amount', CAST({amount} AS DECIMAL(5,2)), 'payment_date', "
               "TIMESTAMP_NTZ'2024-05-01 00:00:00', 'customer_id', 1L, 'staff_id', 1L, 'rental_id', 1L, 'arrived', {arrived})")
    old, new = version.format(day=1, amount=5, arrived=first), version.format(day=2, amount=7, arrived=second)
    updated = spark.sql(f"SELECT 1L AS payment_id, array({old}, {new}) AS versions, {second} AS now "
                        f"UNION ALL SELECT 2L, array({new}), {second}")
    got = sorted((r.payment_id, r.n, int(r.amount)) for r in streams.revisions(updated).collect())
    assert got == [(1, -1, 5), (1, 1, 7), (2, 1, 7)]


def test_old_versions_are_removed_by_the_run_that_wrote_them(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "t", keep=2)
    for v in range(5):
        table.write(spark.range(v), v)
    VersionedTable(spark, str(tmp_path), "t", keep=1).write(spark.range(9), 5)
    assert table.versions() == [3, 4, 5] and table.read_latest().count() == 9


def test_a_bucketed_table_starts_again_from_the_change_before(spark, tmp_path):
    table = lambda: BucketedTable(spark, str(tmp_path), "t", "id bigint, n int", ["id"], buckets=4)
    numbered = lambda n, *ids: spark.createDataFrame([(i, n) for i in ids], "id bigint, n int")
    assert table().read_latest().isEmpty()
    table().replace(0, numbered(0, *range(20)))
    for _ in range(2):  # the second time as after a stop in which the change was written, but not acknowledged
        table().replace(1, numbered(1, 3, 4), numbered(0, 3, 4, 5))
    assert sorted(tuple(r) for r in table().read_latest().collect()) == sorted([(i, 0) for i in range(20) if i not in (3, 4, 5)] + [(3, 1), (4, 1)])
    one = table()
    for version in range(2, 9):
        one.replace(version, numbered(version, 3), numbered(0, 3))
    assert {r.n for r in table().read_latest().filter("id = 3").collect()} == {8}
    assert len(list(tmp_path.glob("t/by=4/data/v=*/bucket=*/"))) < 4 + 2 + 4
