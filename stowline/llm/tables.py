"""Reading inputs and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.session import work_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: its
    lineage ends there, and a lost executor loses none of it."""
    path = work_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def columns_as(df: DataFrame, **parts: str) -> DataFrame:
    """Only the named columns, under the operator's own names, so that other
    columns of the input can clash with none of them."""
    return df.select(*(df[source].alias(name) for name, source in parts.items()))
