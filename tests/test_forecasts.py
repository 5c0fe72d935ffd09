"""The forecast of each film's rentals, held against what was rented afterwards."""

import os

import pytest

from relspark.plans.forecasts import forecast_film_demand


def test_forecast_is_close_and_ignores_the_future(spark, sf_mid, tmp_path):
    read = lambda table: spark.read.parquet(os.path.join(sf_mid, f"{table}.parquet"))
    rental = read("rental")
    later = rental.filter("rental_date >= '2024-10-01' AND rental_date < '2024-12-30'").select("rental_id", "inventory_id").distinct()
    rented = dict(later.join(read("inventory"), "inventory_id").groupBy("film_id").count().collect())
    found = dict(forecast_film_demand(spark, sf_mid).collect())
    assert set(found) == {r.film_id for r in read("film").collect()} and min(found.values()) >= 0
    mean = sum(rented.values()) / len(found)
    missed = sum(abs(found[f] - rented.get(f, 0)) for f in found)
    assert missed <= 0.5 * sum(abs(mean - rented.get(f, 0)) for f in found)
    assert sum(found.values()) == pytest.approx(sum(rented.values()), rel=0.2)

    rental.filter("rental_date < '2024-10-01'").write.parquet(str(tmp_path / "rental.parquet"))
    for table in ("film", "inventory"):
        read(table).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert dict(forecast_film_demand(spark, str(tmp_path)).collect()) == pytest.approx(found, abs=1e-6)


def test_films_that_nobody_rented(spark, sf_small):
    assert {r.rentals for r in forecast_film_demand(spark, sf_small, cutoff="2010-01-01 00:00:00").collect()} == {0.0}
