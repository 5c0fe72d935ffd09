"""Scalar functions and row mutations on small made-up rows."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from relspark.functions import columns as C
from relspark.operators import mutations as M


def test_scalar_functions(spark):
    df = spark.createDataFrame([("ÉLODIE", "2020-2-1", dt.datetime(2020, 3, 31, 23, 0), 3),
                                (None, "2020-13-1", dt.datetime(2021, 1, 1), 0)],
                               "n string, s string, t timestamp_ntz, k int")
    r = df.select(C.byte_length("n"), C.substr_1("n", 0), C.substr_1("n", 2, 3), C.str_to_date("s"),
                  C.subtract_months("t", 1), C.to_days("t"), C.month_name("t"), C.year_month("t"),
                  C.find_in_set("k", "3,1,2"), C.field_position("k", [1, 3]),
                  C.if_else(F.col("k") > 1, "big", F.col("k"))).collect()
    assert tuple(r[0]) == (7, "", "LOD", dt.date(2020, 2, 1), dt.date(2020, 2, 29), 737880, "March", "2020-03",
                           1, 2, "big")
    assert tuple(r[1]) == (None, None, None, None, dt.date(2020, 12, 1), 738156, "January", "2021-01", 0, 0, "0")


def test_previous_month_bounds_and_ratio(spark):
    first, last = C.previous_month_bounds("2024-03-15")
    row = spark.range(1).select(first, last, C.exact_ratio(F.lit(decimal.Decimal("1.00")),
                                                           F.lit(decimal.Decimal("0.00")))).first()
    assert row[0] == dt.date(2024, 2, 1) and row[1] == dt.date(2024, 2, 29) and row[2] is None


def test_collation_ignores_case_and_accents(spark):
    df = spark.createDataFrame([("Élodie",), ("ELODIE",), ("elodie ",)], "n string")
    groups = df.groupBy(C.collated("n").alias("k")).count().collect()
    assert sorted(r[1] for r in groups) == [1, 2]


def test_mutations(spark):
    people = spark.createDataFrame([("k7", "Noor", 23)], "id string, name string, age int")
    people = M.insert_rows(people, [("k8", "Ada")], ["id", "name"])
    people = M.insert_rows(people, [("k9", "Alan", 41)])
    people = M.update_where(people, {"age": F.col("age") + 1}, F.col("name").startswith("A"))
    people = M.delete_where(people, F.col("age") > 40)
    assert sorted(tuple(r) for r in people.collect()) == [("k7", "Noor", 23), ("k8", "Ada", None)]
    assert M.delete_where(people).count() == 0
