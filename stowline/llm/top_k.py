"""Exact search for the largest inner products.

Candidates are visited by falling length.  An inner product is at most the
product of the lengths, so a query is done once that bound falls below its k-th
best score.  The table is cut into blocks by length: the block of the longest
vectors is searched first, then twice as many blocks in each round, and only
queries that are not done go on to the next round.  Before that, vectors are compared in a rotated space whose leading
axes hold most of their weight (the right singular vectors of a sample): the
partial sum over those axes, plus the Cauchy-Schwarz bound on the rest, rules
out most candidates before their scores are computed in integers.

Each pair of a block of queries and one of candidates is a group of bounded size
that hands on k rows per query at most."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.tables import columns_as, staged

SAMPLE = 4096  # vectors from which the rotation is learned; it affects speed, never results
STRIDE = 1024


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vector.isNotNull() & ~bad


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = column.combine_chunks()
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def search_block(
    queries: np.ndarray,
    query_ids: np.ndarray,
    least: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    axes: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector id, score) of the ``k`` best vectors for each query, its
    own id left out.  Scores below ``least``, one per query, may be missing."""
    leading = max(1, axes.shape[1] // 4)
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    turned, asked = vectors @ axes, queries @ axes
    tails = np.sqrt((turned[:, leading:] ** 2).sum(axis=1))
    asked_tails = np.sqrt((asked[:, leading:] ** 2).sum(axis=1))
    asked_lengths = np.sqrt((asked**2).sum(axis=1))
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    least = least.copy()  # the k-th best score so far
    for at in range(0, len(vectors), STRIDE):
        part = slice(at, at + STRIDE)
        slack = 1e-9 * (1 + asked_lengths * lengths[at])  # rounding in the rotated sums
        open_ = np.flatnonzero(asked_lengths * lengths[at] + slack >= least)
        if not len(open_):
            break
        bound = asked[open_, :leading] @ turned[part, :leading].T + np.outer(asked_tails[open_], tails[part])
        maybe = bound + slack[open_, None] >= least[open_, None]
        for row, hits in zip(open_, maybe):
            near = at + np.flatnonzero(hits)
            near = near[ids[near] != query_ids[row]]
            if not len(near):
                continue
            scores = np.concatenate([found[row][0], vectors[near] @ queries[row]])
            names = np.concatenate([found[row][1], ids[near]])
            best = np.lexsort((names, -scores))[:k]
            found[row] = scores[best], names[best]
            if len(best) == k:
                least[row] = max(least[row], scores[best[-1]])
    rows = np.repeat(np.arange(len(queries)), [len(scores) for scores, _ in found])
    scores, names = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(2))
    return rows, names, scores


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    rows with the largest inner product for every row that ``is_query`` (a
    condition on ``vec_id``) selects, the row itself left out.

    Components count as ``floor(scale * x)``, so scores are exact integers,
    which must fit in 64 bits.  Ties go to the smaller id.  Vectors that are
    null or hold a null or non-finite component take no part, nor do rows
    without an id; short vectors count as ending in zeros.  With no vectors
    there are no rows."""
    spark = vectors.sparkSession
    numbers = F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    usable = columns_as(vectors, vec_id=id_col, v=vector_col).where(F.col("vec_id").isNotNull() & _usable(F.col("v")))
    fixed = usable.select(F.col("vec_id").cast("bigint"), numbers.alias("v"), is_query.alias("asks"))
    rows, width = fixed.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(width, 1)
    blocks = -(-rows // block_rows) or 1
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    by_length = (
        fixed.withColumn("length", F.sqrt(squares))
        .repartitionByRange(blocks, F.desc("length"), F.xxhash64("vec_id"))
        .withColumn("block", F.spark_partition_id())
    )
    ranked = staged(by_length, "top_k")
    sample = ranked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toArrow()
    axes = np.linalg.svd(_matrix(sample["v"], width).astype(float), full_matrices=True)[2].T if rows else np.eye(width)

    def search(asked: pa.Table, against: pa.Table) -> pa.Table:
        query_ids, least = asked["vec_id"].to_numpy(), asked["least"].to_numpy()
        vectors, ids = _matrix(against["v"], width), against["vec_id"].to_numpy()
        at, names, scores = search_block(_matrix(asked["v"], width), query_ids, least, vectors, ids, axes, k)
        return pa.table({"query_id": query_ids[at], "vec_id": names, "score": scores})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint, rank int")
    first, last = 0, 0  # the blocks of a round
    while first < blocks:
        part = ranked.where(F.col("block").between(first, last))
        longest = part.agg(F.coalesce(F.max("length"), F.lit(0.0))).first()[0]
        kth = found.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("kth"))
        asking = (
            columns_as(ranked.where("asks"), vec_id="vec_id", v="v", length="length")
            .join(kth, F.col("vec_id") == F.col("query_id"), "left")
            .withColumn("least", F.coalesce("kth", F.lit(float("-inf"))))
            .where(F.col("length") * longest * (1 + 1e-9) >= F.col("least"))
        )
        queries = asking.count()
        if not queries and longest:  # a round may have no vectors, as blocks are even only by and large
            break
        groups = -(-queries // block_rows) or 1
        candidates = part.select(
            F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "block", "vec_id", "v"
        )
        asked = asking.select(
            F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int").alias("group"),
            F.explode(F.sequence(F.lit(first), F.lit(min(last, blocks - 1)))).alias("block"),
            "vec_id",
            "v",
            "least",
        )
        new = (
            asked.groupBy("group", "block")
            .cogroup(candidates.groupBy("group", "block"))
            .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        )
        merged = found.drop("rank").unionByName(new).withColumn("rank", F.row_number().over(best))
        found = staged(merged.where(F.col("rank") <= k), "top_k")
        first, last = last + 1, 2 * last + 2
    return found.select("query_id", "rank", "vec_id", "score")
