"""Debts by age, and the erasure of renters who have left."""

import os
from decimal import Decimal

import pytest

from relspark.plans import accounts, routines
from relspark.sources.tables import RentalTables
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(accounts.aged_debts, accounts.AGED_DEBTS_SQL),
                                     (accounts.erase_former_renters, accounts.ERASE_FORMER_RENTERS_SQL)])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, base), base, sql)


def test_debts_add_up_to_balances(spark, sf_mid):
    owed = dict(accounts.aged_debts(spark, sf_mid).groupBy("customer_id").agg({"unpaid": "sum"}).collect())
    balances = {r.customer_id: r.balance for r in routines.customer_balance(spark, sf_mid).collect() if r.balance > 0}
    assert {c: b for c, b in owed.items() if c in balances} == balances
    assert all(b > Decimal(0) for b in owed.values())


def test_erasing_keeps_all_else_and_a_second_run_changes_nothing(spark, sf_mid, tmp_path):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    gone = {r.customer_id: r for r in accounts.erase_former_renters(spark, sf_mid, once).collect()}
    erased = {r.address_id for r in gone.values() if r.address_erased}
    assert gone and erased
    before, after = RentalTables(spark, sf_mid), RentalTables(spark, once)
    want = {r.asDict().__repr__() for r in before.renter.collect() if r.customer_id not in gone}
    rows = after.renter.collect()
    assert {r.asDict().__repr__() for r in rows if r.customer_id not in gone} == want
    assert {(r.first_name, r.last_name, r.email) for r in rows if r.customer_id in gone} == {("", "", None)}
    places = {r.address_id: r.asDict() for r in after.address.collect()}
    blank = {"address": "", "district": "", "phone": "", "address2": None, "postal_code": None}
    assert places == {r.address_id: r.asDict() | (blank if r.address_id in erased else {}) for r in before.address.collect()}

    for table in ("staff", "store", "rental"):
        before[table].write.parquet(f"{once}/{table}.parquet")
    again = {r.customer_id: r for r in accounts.erase_former_renters(spark, once, twice).collect()}
    assert again == gone
    second = RentalTables(spark, twice)
    assert sorted(second.renter.collect()) == sorted(rows)
    assert {r.address_id: r.asDict() for r in second.address.collect()} == places
