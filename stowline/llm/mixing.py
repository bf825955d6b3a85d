"""Mixing sources to target weights.

The mix's size is shared out by weight.  No source is repeated more often than
``max_epochs``: a source whose share would exceed that is clamped, and its
excess is shared again by weight until none is above (capped water-filling).

A source whose target is 1.3 times its size takes every document once, and
three tenths of its words once more.  Which documents those are follows a
seeded hash of the id, so reruns agree; the document at the edge is taken in
part, so each target is met to the word.

Words are summed per source and hash slice first.  Running totals over the slices
show in which one a source's target ends.  Only that slice's documents are put in
order; all others are taken or left as they are read, without a shuffle unless
there are too many sources to broadcast.  The sources themselves may be many, such
as web domains: they are numbered and summed up in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.tables import staged
from stowline.operators.numbering import number_rows

SLICES = 4096


def count_words(text: Column) -> Column:
    """Runs of characters other than blanks, tabs and line breaks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("bigint")


def water_level(sources: DataFrame, total_share: float, max_epochs: float) -> float:
    """How many words the mix takes per unit of weight, from ``sources`` (one
    row each, with ``source_size`` and ``weight``).

    Sources that the level would fill are clamped, and the others share the rest
    of the budget, which raises the level until it fills no more of them."""
    level = 0.0
    while True:
        full = F.col("source_size") * F.lit(float(max_epochs)) <= F.lit(level) * F.col("weight")
        words, clamped, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        higher = (words * total_share - (clamped or 0) * max_epochs) / weight if weight else level
        if higher <= level:
            return level
        level = higher


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    total_share: float,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    carry: Column | None = None,
) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (its source's) and ``taken``, the words that
    the mix takes from it, repeats counted; ``carry`` adds one more column.

    Sources in order of their names, null last, get ``weights`` in turn,
    starting over after the last.  The mix holds ``total_share`` times all
    words.  Null and blank texts have size 0 and are never taken; repeated rows
    count as documents of their own; an empty table gives no rows."""
    order = F.xxhash64(F.lit(seed), docs[id_col])
    keyed = docs.select(
        docs[id_col].alias("doc_id"),
        docs[source_col].alias("source"),
        docs[text_col].alias("text"),
        order.alias("order"),
        F.pmod(order, F.lit(SLICES)).alias("slice"),
        *([carry.alias("carried")] if carry is not None else []),
    )
    slices = staged(keyed.groupBy("source", "slice").agg(F.sum(count_words(F.col("text"))).alias("slice_size")), "mixing")
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    sources = number_rows(sizes, [F.col("source").asc_nulls_last()], 0, "turn").withColumn("weight", weight)
    level = water_level(sources, total_share, max_epochs)

    target = F.least(F.col("source_size") * F.lit(float(max_epochs)), F.lit(level) * F.col("weight"))
    words = F.round("target").cast("bigint")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    targets = (
        sources.select(F.col("source").alias("of"), "source_size", target.alias("target"))
        .withColumn("whole", whole)
        .withColumn("rest", words - F.col("whole") * F.col("source_size"))
    )
    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    # The edge is the first slice that the rest doesn't take whole; a source without words has none.
    past = F.when(F.col("end") > F.col("rest"), F.struct("slice", (F.col("end") - F.col("slice_size")).alias("start")))
    edges = (
        slices.withColumn("end", F.sum("slice_size").over(so_far))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("of", "source_size", "target", "whole", "rest")
        .agg(F.min(past).alias("edge"))
    )
    placed = (
        keyed.join(staged(edges, "mixing"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("size", count_words(F.col("text")))
        .withColumn("at_edge", F.col("slice").eqNullSafe(F.col("edge.slice")))
        .drop("text", "of")
    )
    inside = Window.partitionBy("source").orderBy("order", "doc_id", "size")
    before = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    left = F.greatest(F.lit(0), F.col("rest") - F.col("edge.start") - before)
    whole_slices = placed.where("not at_edge").withColumn(
        "more", F.when(F.col("slice") < F.col("edge.slice"), F.col("size")).otherwise(0)
    )
    return (
        whole_slices.unionByName(placed.where("at_edge").withColumn("more", F.least(F.col("size"), left)))
        .withColumn("taken", F.col("whole") * F.col("size") + F.col("more"))
        .drop("order", "slice", "whole", "rest", "edge", "at_edge", "more")
    )


def repeat_documents(docs: DataFrame, weights: list[float], total_share: float, **options) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it,
    whole, with all columns of ``docs``.  The document at the edge of its
    source's target is taken once more if at least half of it belongs there."""
    row = F.struct(*(docs[c] for c in docs.columns))
    mixed = mix_sources(docs, weights, total_share, carry=row, **options).where("taken > 0")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), times))).select("carried.*")
