"""Reports and payment summaries against independently written DuckDB SQL."""

import os

import pytest

from relspark.plans import insights, payments, views
from tests.conftest import assert_same_rows

CASES = [
    (views.sales_by_film_category, views.SALES_BY_FILM_CATEGORY_SQL),
    (views.sales_by_store, views.SALES_BY_STORE_SQL),
    (views.customer_list, views.CUSTOMER_LIST_SQL),
    (views.staff_list, views.STAFF_LIST_SQL),
    (views.film_list, views.FILM_LIST_SQL),
    (views.nicer_but_slower_film_list, views.NICER_BUT_SLOWER_FILM_LIST_SQL),
    (payments.merge_payment_deliveries, payments.MERGE_PAYMENT_DELIVERIES_SQL),
    (payments.payments_by_year, payments.PAYMENTS_BY_YEAR_SQL),
    (payments.monthly_payment_share, payments.MONTHLY_PAYMENT_SHARE_SQL),
    (payments.payment_stats_by_customer, payments.PAYMENT_STATS_BY_CUSTOMER_SQL),
    (payments.recent_totals_above, payments.RECENT_TOTALS_ABOVE_SQL),
    (payments.store_monthly_revenue, payments.STORE_MONTHLY_REVENUE_SQL),
    (insights.top_films_by_store, insights.TOP_FILMS_BY_STORE_SQL),
    (insights.late_returns_by_category, insights.LATE_RETURNS_BY_CATEGORY_SQL),
    (insights.customer_retention_by_cohort, insights.CUSTOMER_RETENTION_BY_COHORT_SQL),
    (insights.store_rental_utilisation, insights.STORE_RENTAL_UTILISATION_SQL),
    (insights.overlapping_rentals, insights.OVERLAPPING_RENTALS_SQL),
    (payments.unusual_payments, payments.UNUSUAL_PAYMENTS_SQL),
    (payments.sales_cube, payments.SALES_CUBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, base), base, sql)


def test_merge_is_idempotent(spark, tmp_path):
    import shutil
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    once = payments.merge_payment_deliveries(spark, folder, str(tmp_path / "once"))
    again_dir = tmp_path / "again"
    again_dir.mkdir()
    once.unionByName(once).write.parquet(str(again_dir / "payment.parquet"))
    twice = payments.merge_payment_deliveries(spark, str(again_dir), str(tmp_path / "twice"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    doubled = tmp_path / "doubled"
    doubled.mkdir()
    shutil.copy(os.path.join(folder, "payment.parquet"), doubled / "payment-a.parquet")
    raw = spark.read.parquet(os.path.join(folder, "payment.parquet"))
    raw.unionByName(raw).write.parquet(str(doubled / "payment.parquet"))
    thrice = payments.merge_payment_deliveries(spark, str(doubled), str(tmp_path / "thrice"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, thrice.collect()))


def test_monthly_rewardees_agree_with_rewards_report(spark):
    from relspark.plans import routines
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    monthly = routines.monthly_rewardees(spark, folder)
    for month, as_of in [("2024-06", "2024-07-15 00:00:00"), ("2020-02", "2020-03-01 00:00:00"),
                         ("2019-12", "2020-01-31 23:59:59")]:
        want = {r.customer_id for r in routines.rewards_report(spark, folder, as_of=as_of).collect()}
        got = {r.customer_id for r in monthly.filter(f"month = '{month}'").collect()}
        assert got == want
