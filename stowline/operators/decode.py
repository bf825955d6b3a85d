"""Decoding JSON text into typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.records import field, json_fields, record_struct

RECORD_COLUMNS = ("id", "title", "description", "done", "start", "due")
DETAIL_COLUMNS = ("has_due_date", "start_text", "due_text")


def decode_json(df: DataFrame, text_col: str, keep: tuple[str, ...] | list[str]) -> DataFrame:
    """The ``keep`` columns plus the decoded record columns, its details and
    ``error``.  The text is parsed in its own projection, then its dueDate
    value, so each JSON text is parsed once however many fields use it."""
    keep = list(keep)
    # The parse runs inside a one-row generator: filters on the record cannot
    # be pushed below a generator, so they never re-evaluate the parse.
    parsed = df.select(*keep, F.inline(F.array(F.struct(json_fields(F.col(text_col)).alias("_fields")))))
    parsed = parsed.select(
        *keep,
        "_fields",
        F.inline(F.array(F.struct(json_fields(field(F.col("_fields"), "dueDate")).alias("_due_date")))),
    )
    rec = parsed.select(*keep, record_struct(F.col("_fields"), F.col("_due_date")).alias("_rec"))
    return rec.select(
        *keep,
        *[F.col(f"_rec.{c}").alias(c) for c in RECORD_COLUMNS + DETAIL_COLUMNS],
        F.col("_rec.error").alias("error"),
    )


def decode_lines(lines: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line: the ``keep`` columns, the record columns, the decode
    details (pruned when unused) and ``error``."""
    return decode_json(lines, text_col, keep)


def decoded_records(lines: DataFrame) -> DataFrame:
    """The decode result in its published shape."""
    return decode_lines(lines).select("line_id", *RECORD_COLUMNS, "error")
