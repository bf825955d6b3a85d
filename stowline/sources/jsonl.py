"""The JSON-lines record store: a folder of UTF-8 files, one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowline.operators.decode import decode_lines

LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def read_store_lines(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    """Every physical line of every file under ``path``, with its file name and
    a unique line id.  A missing folder gives no rows when ``missing_ok``."""
    try:
        text = spark.read.text(path)
    except Exception as err:  # the folder does not exist
        if missing_ok and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], LINES)
        raise
    return text.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file_name"),
        F.col("value"),
    )


def read_store(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    """The store's lines decoded into records, one row per line, each tagged
    with its error reason."""
    return decode_lines(read_store_lines(spark, path, missing_ok))
