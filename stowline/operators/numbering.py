"""Consecutive numbering of a whole table in a given order.

A global ``row_number()`` runs in one task.  Here the rows are range-sorted
(Spark samples the keys, so partitions are even when the key is unique), the
sorted partitions are checkpointed so their contents are fixed, each
partition's row count is taken, and the running total of those counts (one
small row per partition, a proven bound) gives every partition its first
number.  Every row is then numbered inside its partition, in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.session import checkpoint_root


def number_rows(df: DataFrame, order: list[Column | str], first: int, name: str = "id") -> DataFrame:
    """``df`` with ``name`` = first, first + 1, ... following ``order``
    (which should be unique, or ties are numbered arbitrarily), without
    gaps."""
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_base"))
    starts = sizes.select(
        "_part",
        "_base",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    numbered = ordered.join(F.broadcast(starts), "_part")
    return numbered.withColumn(
        name, (F.lit(first) + F.col("_start") + F.col("_pos") - F.col("_base")).cast("bigint")
    ).drop("_part", "_pos", "_base", "_start")


def running_sum(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """``df`` with ``name``, the sum of ``value`` over all rows up to this one in
    the order of the unique column ``order``; summed per range of it, then carried on."""
    checkpoint_root(df.sparkSession)
    dealt = df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    parts = dealt.groupBy("_part").agg(F.sum(value).alias("_sum"))  # one row per partition
    before = F.sum("_sum").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    carried = parts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.join(F.broadcast(carried), "_part").withColumn(name, F.col("_before") + F.sum(value).over(so_far))
    return summed.drop("_part", "_before")
