"""Exact duplicates: texts that are equal once white space is removed.

Rows are grouped by a 128-bit hash of the normalised text together with the
text itself, so Spark compares bytes wherever hashes agree and texts that only
collide stay apart.  The grouping combines copies before the shuffle: a text
with millions of copies sends one row per task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.tables import columns_as


def without_white_space(text: Column) -> Column:
    """The text without blanks, tabs and line breaks; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", "")


def _preference(text: Column, row_id: Column) -> Column:
    """Smallest for the row that stays: longest original text, then smallest id, null ids last."""
    length = F.char_length(F.coalesce(text, F.lit("")))
    return F.struct((-length).alias("n"), row_id.isNull().alias("no_id"), row_id.alias("id"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id`` (the row of its group
    that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text).

    Null and blank texts form one group.  Rows that repeat an id and a text are
    one document, so they are kept or dropped together.  An empty table gives
    no rows."""
    keyed = columns_as(docs, id=id_col, text=text_col).withColumn("norm", without_white_space(F.col("text")))
    groups = (
        keyed.groupBy(F.md5("norm").alias("hash"), "norm")
        .agg(F.min(_preference(F.col("text"), F.col("id"))).alias("best"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("norm", 256).alias("sha"), F.col("best.id").alias("keep_id"), "group_size")
    )
    rows = keyed.select("id", F.md5("norm").alias("hash"), F.sha2("norm", 256).alias("sha"))
    return rows.join(groups, ["hash", "sha"]).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row of each group of equal texts, all columns
    kept.  Repeated rows leave one row."""
    norm = without_white_space(docs[text_col])
    best = F.min_by(F.struct(*(docs[c] for c in docs.columns)), _preference(docs[text_col], docs[id_col]))
    return docs.groupBy(F.md5(norm), norm).agg(best.alias("row")).select("row.*")
