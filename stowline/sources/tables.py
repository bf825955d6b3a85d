"""Input tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCAN_PARTITIONS = "stowline.scanPartitions"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan round-robin over as many partitions as the session setting
    ``stowline.scanPartitions`` names; unset, as by default, nothing is
    shuffled.  The setting helps where inputs are single unsplittable files,
    which one task would read and parse alone."""
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = True) -> DataFrame:
    """One input table; column pruning and filters reach the Parquet scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    return spread_scan(df) if spread else df
