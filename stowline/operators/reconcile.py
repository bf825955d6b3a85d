"""Comparing two large tables that should be equal.

Each side is summed up per range of ids, in any order of its rows.  Only ranges
whose sums differ are compared row by row, so two tables that nearly agree cost
two scans and a small join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BITS = 12  # ids to a range, as a power of two


def _range_sums(rows: DataFrame, key: str, columns: list[str], bits: int) -> DataFrame:
    """Per range: its number of rows and two checksums of their values, nulls told apart."""
    values = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return rows.groupBy(F.shiftright(key, bits).alias("range")).agg(
        F.struct(
            F.count("*"),
            F.bit_xor(F.xxhash64(key, *values)),
            F.sum(F.xxhash64(F.lit(1), key, *values).cast("decimal(20, 0)")),
        ).alias("sums")
    )


def rows_to_compare(
    left: DataFrame, right: DataFrame, key: str, columns: list[str], bits: int = RANGE_BITS
) -> tuple[DataFrame, DataFrame]:
    """The rows of both sides that lie in ranges where the sides differ; all
    others are equal.  ``key`` is an integer, and ``columns`` have equal types."""
    sums = _range_sums(left, key, columns, bits).join(
        _range_sums(right, key, columns, bits).withColumnRenamed("sums", "others"), "range", "full_outer"
    )
    unequal = sums.where(~F.col("sums").eqNullSafe(F.col("others"))).select("range")

    def within(rows: DataFrame) -> DataFrame:
        return rows.withColumn("range", F.shiftright(key, bits)).join(unequal, "range", "left_semi").drop("range")

    return within(left), within(right)
