"""Transforms of record tables: derived flags, dates, wire encodings and bag
comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.dates import format_date
from stowline.functions.keys import encode_key
from stowline.functions.records import derive_done, encode_record


def with_derived_done(rows: DataFrame) -> DataFrame:
    """``done`` recomputed from the dates where both are present."""
    return rows.withColumn("done", derive_done(F.col("start"), F.col("due"), F.col("done")))


def record_json(rows: DataFrame) -> DataFrame:
    """(id, json): each row in the record's wire shape."""
    return rows.select(
        "id",
        encode_record(
            F.col("title"), F.col("description"), F.col("done"), F.col("start"), F.col("due"), F.col("id")
        ).alias("json"),
    )


def keyed_events(rows: DataFrame) -> DataFrame:
    """(key, value): the id as an 8-byte key and the record as JSON."""
    return rows.select(
        encode_key(F.col("id")).alias("key"),
        encode_record(
            F.col("title"), F.col("description"), F.col("done"), F.col("start"), F.col("due"), F.col("id")
        ).alias("value"),
    )


def date_texts(rows: DataFrame) -> DataFrame:
    return rows.select(
        "id", format_date(F.col("start")).alias("start_text"), format_date(F.col("due")).alias("due_text")
    )


def to_text_table(rows: DataFrame) -> DataFrame:
    """Operational rows in the text table's columns: done as 't'/'f' text,
    start as startdate."""
    return rows.select(
        "id",
        "description",
        F.when(F.col("done"), F.lit("t")).when(~F.col("done"), F.lit("f")).alias("done"),
        "due",
        F.col("start").alias("startdate"),
        "title",
    )


def ids_by_date(rows: DataFrame, date_col: str = "due") -> DataFrame:
    """(due_date text, ascending ids) over rows with a non-null date.  Ids are
    unique per row here, so the partial aggregate already holds no repeats."""
    return (
        rows.filter(F.col(date_col).isNotNull())
        .groupBy(format_date(F.col(date_col)).alias("due_date"))
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )


def bag_difference(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Rows that occur more often on one side, with that side's name and the
    surplus count.  Nulls equal nulls; one shuffle of both sides, counted
    per distinct row."""
    cols = left.columns
    counted = (
        left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
        .unionByName(right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r")))
        .groupBy(*cols)
        .agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
        .filter(F.col("_l") != F.col("_r"))
    )
    return counted.select(
        F.when(F.col("_l") > F.col("_r"), F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"),
        *cols,
        F.abs(F.col("_l") - F.col("_r")).cast("bigint").alias("surplus"),
    )
