"""The flat typed lake table and the quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.dates import format_date
from stowline.operators.validate import missing_required
from stowline.schemas import LAKE_REQUIRED, LAKE_TABLE
from stowline.sinks.files import create_table_if_absent


def flatten_records(records: DataFrame) -> DataFrame:
    """Records to the lake table's columns, dates as ``yyyy-MM-dd`` text; the
    due date comes from ``due``, never from ``start``."""
    return records.select(
        F.col("id").cast("bigint").alias("id"),
        "title",
        "description",
        "done",
        format_date(F.col("start")).alias("start_date"),
        format_date(F.col("due")).alias("due_date"),
    )


def append_to_lake_table(
    spark: SparkSession, records: DataFrame, name: str, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Create the typed table if absent and append the flattened records that
    carry every required column, in one commit.  Returns the rows that were
    not written because a required column is null."""
    create_table_if_absent(spark, name, LAKE_TABLE, path, fmt)
    flat = flatten_records(records).withColumn("_missing", missing_required(records, LAKE_REQUIRED))
    flat.filter(~F.col("_missing")).drop("_missing").write.insertInto(name)
    return flat.filter(F.col("_missing")).drop("_missing")


def write_quarantine(rejected_rows: DataFrame, path: str) -> None:
    rejected_rows.write.mode("append").parquet(path)
