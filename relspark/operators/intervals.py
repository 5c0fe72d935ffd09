"""Joins of stretches of time or of numbers, without comparing every row with every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Band tables of up to this many rows are sent to all tasks.
FEW_BANDS = 1000


def overlapping(left: DataFrame, right: DataFrame, on: list[str], start: Column, end: Column, first_bin: Column, last_bin: Column,
                condition: Column | bool = True) -> DataFrame:
    """Pairs (a, b) of rows that are equal in ``on`` and have a time in common.

    ``start`` (included), ``end`` (excluded) and the first and last bin that a row reaches are given as columns of either
    side; bins are numbers that never fall as time goes on. Each row is filed under all its bins, so a key that
    very many rows share is spread over its bins, and a pair is found in the first bin that both reach.
    ``condition`` may name columns as a.x and b.x.
    """
    filed = [df.withColumns({"_start": start, "_end": end, "_first": first_bin}).withColumn("_bin", F.explode(F.sequence("_first", last_bin)))
             for df in (left, right)]
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*on, "_bin")]
    meet = (F.col("a._start") < F.col("b._end")) & (F.col("b._start") < F.col("a._end"))
    once = F.col("a._bin") == F.greatest("a._first", "b._first")
    rows = filed[0].alias("a").join(filed[1].alias("b"), [*same, meet & once & condition])
    return rows.select(*[F.struct(*[F.col(f"{side}.{c}") for c in df.columns]).alias(side) for side, df in (("a", left), ("b", right))])


def band_join(df: DataFrame, value: str, bands: DataFrame, lo: str = "lo", hi: str = "hi", few: int = FEW_BANDS) -> DataFrame:
    """Each row with every band for which ``lo <= value <= hi``, both ends included.

    Overlapping bands repeat rows, and values in no band vanish. A few bands are sent to all tasks. More are filed
    under bins as wide as a band is on average, so that there are about twice as many entries as bands, and
    rows meet those of their own bin.
    """
    within = F.col(value).between(F.col(lo), F.col(hi))
    if bands.limit(few + 1).count() <= few:
        return df.join(F.broadcast(bands), within)
    sound = bands.filter(F.col(lo) <= F.col(hi))
    least, width = sound.agg(F.min(lo), F.avg(F.col(hi) - F.col(lo)).cast("double")).first()
    if least is None:
        return df.join(F.broadcast(bands.limit(0)), within)
    place = lambda x: F.floor((F.col(x) - F.lit(least)).cast("double") / F.lit(width or 1.0))
    filed = sound.withColumn("_bin", F.explode(F.sequence(place(lo), place(hi))))
    return df.withColumn("_bin", place(value)).join(filed, "_bin").filter(within).drop("_bin")
