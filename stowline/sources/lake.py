"""Reading the flat typed lake table back as records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.dates import parse_strict_date
from stowline.functions.records import derive_done


def read_lake_records(table: DataFrame) -> DataFrame:
    """Rebuild records: dates parse from their text (null text gives a null
    date) and done follows the dates when both are present."""
    start = parse_strict_date(F.col("start_date"))
    due = parse_strict_date(F.col("due_date"))
    return table.select(
        F.col("id").cast("bigint").alias("id"),
        "title",
        "description",
        derive_done(start, due, F.col("done")).alias("done"),
        start.alias("start"),
        due.alias("due"),
    )
