"""Aggregates: latest row per key, group statistics, shares of a total, ordered text lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relspark.session import checkpoint_root


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest, compared left to right.

    NULL ranks below any value. Implemented as ``max`` of a struct, which aggregates
    partially on the map side before the shuffle on the key, so repeated deliveries
    shrink before they travel. If the order columns and key cover every column, exact
    repeats collapse and the result is deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("__best"))
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in order + rest]).select(*df.columns)


def share_of_total(df: DataFrame, key: str, value: str, total_col: str = "total",
                   pct_col: str = "pct_of_total", sum_type: str = "decimal(18,2)",
                   pct_type: str = "decimal(10,2)") -> DataFrame:
    """Sum per group and each group's percentage of the grand total, rounded half away from zero.

    The grand total is a scalar subquery over the already-aggregated groups, so only the
    group rows (not the facts) meet in one place. A zero total gives a NULL percentage.
    """
    grouped = df.groupBy(key).agg(F.sum(value).cast(sum_type).alias(total_col))
    grand = grouped.agg(F.sum(total_col)).scalar()
    pct = F.when(grand == 0, F.lit(None)).otherwise(
        F.round(F.col(total_col) * F.lit(100) / grand, 2))
    return grouped.withColumn(pct_col, pct.cast(pct_type))


def ordered_concat(value: str, order: list[str] | str, sep: str) -> Column:
    """Aggregate that joins a group's non-NULL values in a given order; NULL if there are none."""
    order = [order] if isinstance(order, str) else order
    order_sql = ", ".join(f"`{o}`" for o in order)
    return F.expr(f"listagg(`{value}`, '{sep}') WITHIN GROUP (ORDER BY {order_sql})")


#: Groups that one task holds at once; about 100 bytes each.
GROUPS_PER_TASK = 500_000


def gather(df: DataFrame, groups: int, *keys: str, per_task: int = GROUPS_PER_TASK) -> DataFrame:
    """Bring rows with equal ``keys`` together, in more parts the more ``groups`` there may be.

    A following aggregate by these keys needs no other shuffle. The memory that it takes in a task stays the same
    however large the table is, which isn't so with a fixed number of partitions or with splits of files.
    """
    return df.repartition(max(1, -(-groups // per_task)), *keys)


#: A group with more than one in this many of all rows is large; there are never more large groups than this.
LARGE_GROUPS = 1000


def with_group_values(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """Add aggregates of each row's group to the row; rows with a NULL key get NULL."""
    groups = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"), *[v.alias(n) for n, v in values.items()])
    return join_groups(df, key, groups, "_rows").drop("_rows")


def join_groups(df: DataFrame, key: str, groups: DataFrame, size: str) -> DataFrame:
    """Join rows with one row for each value of their key, whose column ``size`` tells how many rows have it.

    The few large groups go to all tasks, where their rows are, so that no group's rows have to meet in one task. The
    others are joined by their key. Rows without a group get NULL.
    """
    checkpoint_root(df.sparkSession)
    groups = groups.checkpoint()
    every = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.filter(F.col(size) * LARGE_GROUPS > every))
    others = df.join(large.select(key), key, "left_anti").join(groups.filter(F.col(size) * LARGE_GROUPS <= every), key, "left")
    columns = [*df.columns, *[c for c in groups.columns if c != key]]
    return df.join(large, key).unionByName(others).select(*columns)
