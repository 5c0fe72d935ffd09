"""Joins and aggregates that spread large groups give the plain results."""

import random

from pyspark.sql import functions as F

from relspark.operators.aggregates import with_group_values
from relspark.operators.intervals import band_join


def test_many_bands_equal_every_comparison(spark):
    """Bands of very different width, too many to send to all tasks, with some that are empty or turned round."""
    rng = random.Random(4)
    bands = [(i, lo := rng.randrange(1000), lo + rng.choice([-5, 0, 1, 7, 400])) for i in range(300)] + [(300, None, 5), (301, -9000, 9000)]
    values = [rng.randrange(-20, 1100) for _ in range(400)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    want = sorted((v, i) for v in values[:-1] for i, lo, hi in bands if lo is not None and lo <= v <= hi)
    for few in (10, 1000):
        got = band_join(df, "v", spark.createDataFrame(bands, "i int, lo int, hi int"), few=few)
        assert sorted((r.v, r.i) for r in got.collect()) == want
    plan = band_join(df, "v", spark.createDataFrame(bands, "i int, lo int, hi int"), few=10)._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan
    assert band_join(df, "v", spark.createDataFrame(bands[:0], "i int, lo int, hi int"), few=-1).isEmpty()


def test_group_values_reach_every_row(spark):
    """One group holds a third of all rows, and thousands of others hold one or two."""
    rows = [(0 if i % 3 == 0 else i // 2, i) for i in range(6000)] + [(None, 7)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = with_group_values(df, "k", {"n": F.count("*"), "most": F.max("v")}).collect()
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    groups[None] = []
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((k, v, len(groups[k]) or None, max(groups[k], default=None))) for k, v in rows)
