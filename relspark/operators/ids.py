"""Dense id assignment without a global sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def assign_dense_ids(rows: DataFrame, order: list[str], start: Column, id_col: str,
                     num_buckets: int | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` with no gaps, like an auto-increment key.

    The rows are range-partitioned on the order columns, so each partition holds a
    contiguous slice in ascending order; each row's index within its partition comes
    from ``monotonically_increasing_id`` after a per-partition sort. Partition sizes
    (one small row per partition) give each partition's offset. No step puts all rows
    in one task. ``order`` must identify rows uniquely so the numbering is repeatable;
    the numbered rows are checkpointed so a lost executor cannot renumber them.
    """
    spark = rows.sparkSession
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    numbered = numbered.checkpoint()
    sizes = numbered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select("__pid", (F.sum("__size").over(Window.orderBy("__pid")) - F.col("__size"))
                           .alias("__offset"))
    out = numbered.join(F.broadcast(offsets), "__pid")
    return out.withColumn(id_col, start + F.col("__offset") + F.col("__pos") + F.lit(1)).drop(
        "__pid", "__pos", "__offset")
