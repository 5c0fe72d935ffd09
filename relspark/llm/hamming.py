"""Fingerprints within a Hamming radius of each other, found through tables of masked bits.

A table keeps some bits of every fingerprint; fingerprints that agree there share a
bucket and are compared. A family of masks is complete when every pair within the
radius agrees on the kept bits of at least one mask. Buckets too large to compare in
one piece are dealt out again by further masks, on top of the bits that they agree on
already, so no bucket is ever capped, and the bits run out before one can stay large.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relspark.llm.corpus import ship_library
from relspark.session import checkpoint_root

#: Distinct fingerprints that one task compares at once.
BUCKET = 4096

#: A complete family of masks for fingerprints whose bits come in the given order, and a radius.
Masks = Callable[[list[int], int], list[int]]


def signed(bits: int) -> int:
    """The 64 bits as Spark's bigint holds them."""
    return bits - (1 << 64) if bits >> 63 else bits


def bit_order(level: int) -> list[int]:
    """The 64 bit positions, in another order for each level."""
    order = list(range(64))
    if level:
        random.Random(level).shuffle(order)
    return order


def hex_digits(fingerprint: Column) -> Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def neighbours(found: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect each fingerprint of a bucket to the others within reach: (fingerprint, smallest reached)."""
    rest, links = np.sort(found.view(np.int64)), []
    while len(rest) > 1:
        root, frontier, rest = rest[0], [rest[0]], rest[1:]
        while frontier and len(rest):
            near = np.bitwise_count((rest ^ frontier.pop()).view(np.uint64)) <= radius
            reached, rest = rest[near], rest[~near]
            frontier.extend(reached)
            links.extend((int(x), int(root)) for x in reached)
    return links


def links_within(fingerprints: DataFrame, radius: int, masks: Masks, column: str = "fingerprint",
                 bucket: int = BUCKET) -> DataFrame:
    """Links (a, b), b < a, whose connected components are those of all pairs within the radius.

    Within a bucket only links to the component's smallest member are returned, not all pairs.
    """
    checkpoint_root(fingerprints.sparkSession)
    ship_library(fingerprints.sparkSession)

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def connect(buckets: pd.Series) -> pd.Series:
        return buckets.map(lambda x: neighbours(np.asarray(x, np.int64), radius))

    rows = fingerprints.select(F.col(column).alias("x")).dropna().distinct().withColumn("kept", F.lit(0).cast("bigint"))
    found, level = [], 0
    while level == 0 or not rows.isEmpty():
        # Any complete family serves at any level: some mask of it hides the bits in which a pair differs.
        family = F.array(*[F.lit(signed(m)) for m in masks(bit_order(level), radius)])
        dealt = rows.select("x", "kept", F.explode(family).alias("mask"))
        dealt = dealt.select("x", F.col("kept").bitwiseOR(F.col("mask")).alias("kept")).distinct() if level else dealt.select(
            "x", F.col("mask").alias("kept"))
        dealt = dealt.withColumn("key", F.col("x").bitwiseAND(F.col("kept")))
        sizes = dealt.groupBy("kept", "key").count().filter("count > 1")
        shared = dealt.join(sizes, ["kept", "key"]).checkpoint()
        small = shared.filter(F.col("count") <= bucket).groupBy("kept", "key").agg(F.collect_list("x").alias("xs"))
        found.append(small.select(F.explode(connect("xs")).alias("link")).select("link.a", "link.b"))
        rows, level = shared.filter(F.col("count") > bucket).select("x", "kept"), level + 1
    return reduce(DataFrame.union, found).distinct()
