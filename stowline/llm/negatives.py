"""Hard negatives for training on pairs.

An anchor's positives are the rows of its own label that are most like it.  A
hard negative of a positive has another label and scores nearly as high, but not
higher.  Scores are inner products of integer vectors, so they are exact.

Scores are computed by Kronecker packing.  With their least value taken off,
components are never negative, so a dot product fits a field of known width.
Several candidates' components share one wide integer, a field each; one
multiplication by an anchor's component then serves them all, and the sums are
read from the fields.

Anchors and candidates are cut into blocks.  Each pair of blocks is a task of
bounded size that hands on a few rows per anchor."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.tables import columns_as, staged
from stowline.llm.top_k import _matrix, _usable

EXACT_BITS = 53  # doubles hold every integer of this width, and so do their products and sums
TILE = 1 << 22  # scores held at once
LEAST = np.iinfo(np.int64).min


def packed_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products of two sets of integer rows, exactly.

    Values too large for a double are packed into Python's unbounded integers."""
    low_a, low_v = int(anchors.min(initial=0)), int(vectors.min(initial=0))
    a, v = anchors - low_a, vectors - low_v
    width = anchors.shape[1]
    bits = max(1, (width * int(a.max(initial=0)) * int(v.max(initial=0))).bit_length())
    kind, fields = (np.float64, EXACT_BITS // bits) if bits <= EXACT_BITS else (object, 8)
    padded = np.zeros((-(-len(v) // fields) * fields, width), dtype=np.int64)
    padded[: len(v)] = v
    parts = padded.reshape(-1, fields, width).astype(kind)
    wide = sum(parts[:, i] * 2 ** (bits * i) for i in range(fields))
    sums = a.astype(kind) @ wide.T
    if kind is np.float64:
        sums = sums.astype(np.int64)
    scores = np.stack([(sums >> bits * i) & ((1 << bits) - 1) for i in range(fields)], axis=2)
    scores = scores.reshape(len(a), len(padded))[:, : len(v)]
    taken_off = low_v * a.sum(axis=1)[:, None] + low_a * v.sum(axis=1)[None, :] + width * low_a * low_v
    return (scores + taken_off).astype(np.int64)


def _first(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` entries of each row with the highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    rows, scores, ids = rows[order], scores[order], ids[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], scores[place < k], ids[place < k]


def best_allowed(
    scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, score, id) of the ``k`` highest allowed scores in each row of ``scores``."""
    open_ = np.where(allowed, scores, LEAST)
    if open_.shape[1] > k:
        allowed = allowed & (open_ >= np.partition(open_, -k, axis=1)[:, -k:].min(axis=1)[:, None])
    rows, at = np.nonzero(allowed)
    return _first(rows, scores[rows, at], ids[at], k)


def _in_blocks(anchors: DataFrame, candidates: DataFrame, groups: int, shards: int, search, schema: str) -> DataFrame:
    """``search`` applied to each block of anchors with each block of candidates."""
    spread = F.xxhash64("vec_id")

    def deal(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        rows = rows.select(*(F.col(c).alias(c) for c in rows.columns))  # both sides come from one table
        return rows.withColumn(own, F.pmod(spread, F.lit(count)).cast("int")).withColumn(other, every)

    asked = deal(anchors, "group", groups, "shard", shards).groupBy("group", "shard")
    return asked.cogroup(deal(candidates, "shard", shards, "group", groups).groupBy("group", "shard")).applyInArrow(
        search, schema
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    anchor_block: int = 65536,
    candidate_block: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Anchors are the rows that ``is_anchor`` (a condition on ``vec_id``) selects.
    Each has up to ``positives`` other rows of its label with the highest scores,
    and for each of those up to ``negatives`` rows of other labels whose score is
    at least ``least_percent`` of the positive's and not above it.  Ties go to the
    smaller id.  A positive with a negative score has no hard negatives.

    Components count as ``floor(scale * x)``; scores must fit in 56 bits.  Rows
    without id, label or vector take no part, nor do vectors with a null or
    non-finite component; short vectors count as ending in zeros.  Of rows that
    share an id, the least by label and vector counts.  With no anchors there
    are no rows."""
    numbers = F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    known = columns_as(vectors, vec_id=id_col, v=vector_col, label=label_col).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("v"))
    )
    one_each = (
        known.select(
            F.col("vec_id").cast("bigint"), F.struct(F.col("label").cast("string").alias("label"), numbers.alias("v")).alias("row")
        )
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*", is_anchor.alias("asks"))
    )
    fixed = staged(one_each, "hard_negatives")
    rows, asking, width = fixed.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    width = width or 1
    blocks = -(-asking // anchor_block) or 1, -(-rows // candidate_block) or 1

    def scored(asked: pa.Table, against: pa.Table):
        """Tiles of anchors: their slice, scores, candidate ids, and which candidates share the label."""
        ids = against["vec_id"].to_numpy()
        own, others = _matrix(asked["v"], width), _matrix(against["v"], width)
        labels = np.unique([*asked["label"].to_pylist(), *against["label"].to_pylist()], return_inverse=True)[1]
        step = max(1, TILE // max(1, len(ids)))
        for at in range(0, len(own), step):
            part = slice(at, min(at + step, len(own)))
            same = labels[: len(own)][part, None] == labels[None, len(own) :]
            yield part, packed_products(own[part], others), ids, same

    def find_positives(asked: pa.Table, against: pa.Table) -> pa.Table:
        anchors, found = asked["vec_id"].to_numpy(), []
        for part, scores, ids, same in scored(asked, against):
            at, score, near = best_allowed(scores, same & (ids != anchors[part, None]), ids, positives)
            found.append(pa.table({"anchor_id": anchors[part][at], "positive_id": near, "positive_score": score}))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in POSITIVE_COLUMNS})

    def find_negatives(asked: pa.Table, against: pa.Table) -> pa.Table:
        anchors, found = asked["vec_id"].to_numpy(), []
        limits = asked["limits"].to_pylist()
        for part, scores, ids, same in scored(asked, against):
            for turn in range(positives):
                pairs = [row[turn] if turn < len(row) else None for row in limits[part]]
                has = np.array([pair is not None for pair in pairs])
                limit = np.array([pair["positive_score"] if pair else 0 for pair in pairs])[:, None]
                positive = np.array([pair["positive_id"] if pair else 0 for pair in pairs])
                near = ~same & has[:, None] & (scores <= limit) & (100 * scores >= least_percent * limit)
                at, score, other = best_allowed(scores, near, ids, negatives)
                columns = [anchors[part][at], positive[at], limit[at, 0], other, score]
                found.append(pa.table(dict(zip(NEGATIVE_COLUMNS, columns))))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in NEGATIVE_COLUMNS})

    anchors = fixed.where("asks").select("vec_id", "label", "v")
    candidates = fixed.select("vec_id", "label", "v")
    near = _in_blocks(anchors, candidates, *blocks, find_positives, ", ".join(f"{c} bigint" for c in POSITIVE_COLUMNS))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    limits = (
        near.withColumn("turn", F.row_number().over(best))
        .where(F.col("turn") <= positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.sort_array(F.collect_list(F.struct("turn", "positive_id", "positive_score"))).alias("limits"))
    )
    found = _in_blocks(
        anchors.join(limits, "vec_id"),
        candidates,
        *blocks,
        find_negatives,
        ", ".join(f"{c} bigint" for c in NEGATIVE_COLUMNS),
    )
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(hardest))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
NEGATIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
