"""Text deliveries with broken lines, all made up for the tests."""

import datetime as dt
from decimal import Decimal

from relspark.plans.deliveries import apply_signups, load_payment_files
from relspark.sources.tables import RentalTables


def test_each_unusable_line_is_set_aside_with_its_reason(spark, sf_small, tmp_path):
    db = RentalTables(spark, sf_small)
    customer, staff, rental = (db[t].first()[0] for t in ("renter", "staff", "rental"))
    good = f"1,{customer},{staff},{rental},4.50,2020-2-1,"
    lines = {
        good: None,
        f'{{"payment_id": 2, "customer_id": {customer}, "staff_id": {staff}, "amount": 5, "payment_date": "2020-12-1 9:05:07.25"}}': None,
        good[:12]: "malformed", '{"payment_id": 2, "cust': "malformed", "": "malformed", good + ",9": "malformed",
        good.replace("4.50", "4.505"): "value", good.replace("4.50", "12345"): "value", good.replace("2020-2-1", "2020-2-30"): "value",
        good.replace("2020-2-1", "2020"): "value", good.replace("1,", "x,", 1): "value",
        good.replace("4.50", ""): "missing", '{"payment_id": 5}': "missing",
        f"1,-5,{staff},{rental},4.50,2020-2-1,": "reference", f"1,{customer},{staff},-5,4.50,2020-2-1,": "reference",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day1.txt").write_text("\n".join(lines) + "\n")
    out = str(tmp_path / "out")
    rows = load_payment_files(spark, str(tmp_path / "in"), sf_small, out)
    assert sorted(str(r.reason) for r in rows.collect()) == sorted(map(str, lines.values()))
    aside = {r.line: r.reason for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert aside == {line: reason for line, reason in lines.items() if reason}
    sound = sorted(tuple(r) for r in spark.read.parquet(f"{out}/payment").collect())
    assert sound == [(1, customer, staff, rental, Decimal("4.50"), dt.datetime(2020, 2, 1), None),
                     (2, customer, staff, None, Decimal("5.00"), dt.datetime(2020, 12, 1, 9, 5, 7, 250000), None)]


def test_signups_take_defaults_only_for_what_they_leave_out(spark, sf_small, tmp_path):
    person = '"store_id": 1, "first_name": " Zoë ", "last_name": "A", "address_id": 1, "create_date": "2025-01-05 10:00:00"'
    lines = [f'{{"customer_id": -1, {person}}}', f'{{"customer_id": -2, {person}, "email": null, "active": false, "last_update": null, "shoe": 4}}',
             "no json", f'{{{person}}}']
    (tmp_path / "in.txt").write_text("\n".join(lines * 2))
    renters = RentalTables(spark, sf_small).renter
    once = apply_signups(spark, str(tmp_path / "in.txt"), renters, out_dir=str(tmp_path / "once"))
    twice = apply_signups(spark, str(tmp_path / "in.txt"), once, out_dir=str(tmp_path / "twice"))
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str) and once.count() == renters.count() + 2
    new = {r.customer_id: (r.first_name, r.email, r.active, r.last_update) for r in once.filter("customer_id < 0").collect()}
    assert new == {-1: (" Zoë ", None, True, dt.datetime(2025, 2, 1)), -2: (" Zoë ", None, False, None)}
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "once" / "rejected")).collect()) == sorted(lines[2:] * 2)
