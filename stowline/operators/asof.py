"""For each key, what the last mark at or before it says."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowline.session import checkpoint_root


def value_at_or_before(keys: DataFrame, marks: DataFrame, default: int = 0) -> DataFrame:
    """``key`` and ``value`` for every row of ``keys``, a table of that one column.

    ``marks`` has a unique ``key`` and the ``value`` that holds from there up to the
    next mark; ``default`` holds before the first.  Keys and marks are range-sorted
    together.  Each partition is filled forward by itself, then from the last mark of
    the partitions before it, so neither side is broadcast and no task sees them all."""
    checkpoint_root(keys.sparkSession)
    asked = keys.select("key", F.lit(None).cast(marks.schema["value"].dataType).alias("value"), F.lit(True).alias("asks"))
    ordered = (
        marks.select("key", "value", F.lit(False).alias("asks"))
        .union(asked)
        .repartitionByRange("key")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    last = ordered.where(~F.col("asks")).groupBy("part").agg(F.max_by("value", "key").alias("value"))
    parts = ordered.select("part").distinct().join(last, "part", "left")  # one row per partition
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", F.last("value", ignorenulls=True).over(earlier).alias("carried"))
    before = Window.partitionBy("part").orderBy("key", "asks").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ordered.withColumn("value", F.last("value", ignorenulls=True).over(before))
        .where("asks")
        .join(F.broadcast(carried), "part")
        .select("key", F.coalesce("value", "carried", F.lit(default)).alias("value"))
    )
