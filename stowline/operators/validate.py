"""Validation: split rows into accepted rows and a quarantine that lists
every reason a row was rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.records import MALFORMED
from stowline.functions.text import is_blank


def reasons(*checks: tuple[str, Column]) -> Column:
    """The names of the failed checks, in the order given, each at most once.
    Built from conditional one-element arrays so it stays in generated code."""
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(failed, F.array(F.lit(name))).otherwise(empty) for name, failed in checks])


def not_blank_checks(title: str = "title", description: str = "description") -> list[tuple[str, Column]]:
    return [
        ("blank_title", is_blank(F.col(title))),
        ("blank_description", is_blank(F.col(description))),
    ]


def record_reasons(decoded_error: Column, extra: list[tuple[str, Column]] | None = None) -> Column:
    """``malformed`` alone for a text that did not decode; otherwise the
    not-blank checks and any ``extra`` checks."""
    checks = not_blank_checks() + (extra or [])
    return F.when(decoded_error == MALFORMED, F.array(F.lit(MALFORMED))).otherwise(reasons(*checks))


def with_reasons(df: DataFrame, rule: Column) -> DataFrame:
    return df.withColumn("reasons", rule)


def rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.size("reasons") > 0)


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.size("reasons") == 0)


def line_reasons(decoded: DataFrame) -> DataFrame:
    """Decoded JSON lines with their rejection reasons: ``malformed``, or any
    of ``blank_title``, ``blank_description`` and ``missing_done``.  A missing
    due date is not a rejection."""
    rule = record_reasons(F.col("error"), [("missing_done", F.col("done").isNull())])
    return with_reasons(decoded, rule)


def row_reasons(rows: DataFrame) -> DataFrame:
    """Operational rows with their not-blank reasons."""
    return with_reasons(rows, reasons(*not_blank_checks()))


def missing_required(df: DataFrame, required: list[str]) -> Column:
    """True when any required column is null."""
    out = F.lit(False)
    for name in required:
        out = out | F.col(name).isNull()
    return out
