"""Related films, suggestions, activity forecasts, account clean-up and stockouts."""

import os

import pytest

from relspark.plans import accounts, insights, recommendations
from tests.conftest import assert_same_rows

CASES = [
    (recommendations.related_films, recommendations.RELATED_FILMS_SQL),
    (recommendations.recommend_films, recommendations.RECOMMEND_FILMS_SQL),
    (accounts.reconcile_rental_payments, accounts.RECONCILE_RENTAL_PAYMENTS_SQL),
    (accounts.merge_duplicate_renters, accounts.MERGE_DUPLICATE_RENTERS_SQL),
    (insights.film_stockouts, insights.FILM_STOCKOUTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, base), base, sql)


def test_customers_counted_apart_change_nothing(spark, sf_mid):
    assert_same_rows(recommendations.related_films(spark, sf_mid, many=40), sf_mid, recommendations.RELATED_FILMS_SQL)


def test_related_films_of_rows_without_ids_and_many_large_customers(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PAIRS_PER_TASK", 50)
    rows = {(c, f) for c in range(12) for f in range(25) if c < 10 and (f * 7 + c) % 3 or (f + c) % 11 == 0}
    renters = {f: {c for c, g in rows if g == f} for f in range(25)}
    want = set()
    for a, own in renters.items():
        scored = sorted((-len(own & other) / len(own | other), b, len(own & other)) for b, other in renters.items() if b != a and own & other)
        want |= {(a, i, b, n) for i, (_, b, n) in enumerate(scored[:4], 1)}
    rented = spark.createDataFrame([*rows, (None, None), (5, None)], "customer_id long, film_id long")
    for many in (5, 500):
        found = recommendations.films_by_shared_renters(rented, k=4, many=many)
        assert {(r.film_id, r.rank, r.related_film_id, r.common_renters) for r in found.collect()} == want


def test_rented_films_are_found_once(spark, sf_mid, monkeypatch):
    calls, found = [], recommendations.rented_films
    monkeypatch.setattr(recommendations, "rented_films", lambda db: calls.append(db) or found(db))
    recommendations.recommend_films(spark, sf_mid)
    assert len(calls) == 1


def test_merging_the_merged_tables_finds_nothing(spark, sf_mid, tmp_path):
    assert accounts.merge_duplicate_renters(spark, sf_mid, str(tmp_path / "once")).count() > 0
    assert accounts.merge_duplicate_renters(spark, str(tmp_path / "once"), str(tmp_path / "twice")).count() == 0
    for table in ("rental", "payment"):
        before, after = (spark.read.parquet(os.path.join(base, f"{table}.parquet")) for base in (sf_mid, str(tmp_path / "once")))
        assert sorted(before.drop("customer_id").collect(), key=str) == sorted(after.drop("customer_id").collect(), key=str)


def test_every_payment_is_matched_or_set_aside(spark, sf_mid, tmp_path):
    from relspark.plans.payments import current_payments
    paid = accounts.reconcile_rental_payments(spark, sf_mid, str(tmp_path)).agg({"paid": "sum"}).first()[0]
    aside = spark.read.parquet(str(tmp_path / "unmatched_payments")).agg({"amount": "sum"}).first()[0]
    payment = spark.read.parquet(os.path.join(sf_mid, "payment.parquet"))
    assert paid + aside == current_payments(payment).agg({"amount": "sum"}).first()[0]


def test_forecast_ranks_active_renters_first_and_ignores_the_future(spark, sf_mid, tmp_path):
    rental = spark.read.parquet(os.path.join(sf_mid, "rental.parquet"))
    active = {r.customer_id for r in rental.filter("rental_date >= '2024-10-01' AND rental_date < '2024-12-30'").collect()}
    found = {r.customer_id: r.probability for r in recommendations.predict_renter_activity(spark, sf_mid).collect()}
    yes, no = [p for c, p in found.items() if c in active], [p for c, p in found.items() if c not in active]
    wins = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert wins / (len(yes) * len(no)) >= 0.75
    assert abs(sum(found.values()) / len(found) - len(yes) / len(found)) <= 0.1
    rental.filter("rental_date < '2024-10-01'").write.parquet(str(tmp_path / "rental.parquet"))
    spark.read.parquet(os.path.join(sf_mid, "renter.parquet")).write.parquet(str(tmp_path / "renter.parquet"))
    again = {r.customer_id: r.probability for r in recommendations.predict_renter_activity(spark, str(tmp_path)).collect()}
    assert again == pytest.approx(found, abs=1e-6)
