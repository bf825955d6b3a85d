"""Near duplicates by SimHash fingerprints.

A fingerprint has 64 bits; each is set if more than half of the hashes of the
document's shingles have it set.  Documents are linked when their fingerprints
differ in few bits, and links join them into groups.

Links are found by multi-index hashing.  A fingerprint is two segments of 32
bits.  Two fingerprints that differ in at most three bits differ in at most one
bit of one segment.  So every fingerprint is filed under both its segments and
looked up under all values within one bit of them (a Hamming ball of 33); what
meets is verified over all 64 bits.

Only distinct fingerprints take part, and a table entry hands on no more links
than keep its fingerprints connected, so neither exact nor near copies in large
numbers multiply into pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.components import connect
from stowline.llm.tables import columns_as, staged

SEGMENT_BITS = 32
BALL = [0] + [1 << bit for bit in range(SEGMENT_BITS)]
MOST_BITS = 3
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The signed 64-bit SimHash of a text.  Words are runs of characters other
    than ASCII white space, with A-Z in lower case.  Fewer words than a shingle
    has are hashed as one; no words give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    starts = [0, *ends[:-1]]
    last = ends[shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a : b - 1], seed) for a, b in zip(starts, last)), np.uint64, len(last))
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at : at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every document."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return columns_as(docs, doc_id=id_col, text=text_col).select("doc_id", hashed("text").alias("fingerprint"))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (an index per element) after joining ``a[i]`` with ``b[i]`` for all i."""
    while True:
        left, right = root[a], root[b]
        if (left == right).all():
            return root
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]


def _join_entry(prints: np.ndarray, home: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked inside one large table entry, at most one per fingerprint."""
    root = np.arange(len(prints))
    filed = np.flatnonzero(home)
    for at in range(0, len(filed), max(1, (1 << 22) // len(prints))):
        some = filed[at : at + max(1, (1 << 22) // len(prints))]
        a, b = np.nonzero(np.bitwise_count(prints[some, None] ^ prints[None, :]) <= most)
        root = _merge(root, some[a], b)
    moved = np.flatnonzero(root != np.arange(len(root)))
    return prints[moved], prints[root[moved]]


def _match_entries(most: int):
    """Links inside table entries, which arrive sorted by key; an entry may span batches."""

    def links(keys: np.ndarray, prints: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[first, len(keys)])
        for entry in np.flatnonzero(sizes > 64):
            rows = slice(first[entry], first[entry] + sizes[entry])
            yield _join_entry(prints[rows], home[rows], most)
        small = np.repeat(sizes <= 64, sizes)
        for gap in range(1, int(sizes[sizes <= 64].max(initial=1))):
            same = (keys[gap:] == keys[:-gap]) & small[gap:] & (home[gap:] | home[:-gap])
            at = np.flatnonzero(same)
            at = at[np.bitwise_count(prints[at] ^ prints[at + gap]) <= most]
            yield prints[at], prints[at + gap]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)]
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            new[1] = new[1].view(np.uint64)
            held = [np.concatenate(pair) for pair in zip(held, new)]
            if not len(held[0]):
                continue
            done = int(np.searchsorted(held[0], held[0][-1]))  # the last entry may go on
            yield from _batches(links(*(x[:done] for x in held)) if done else ())
            held = [x[done:] for x in held]
        if len(held[0]):
            yield from _batches(links(*held))

    return match


def _batches(pairs) -> Iterator[pa.RecordBatch]:
    for a, b in pairs:
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def find_links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """``a`` and ``b``: links between distinct values of ``fingerprint`` that
    join all that differ in at most ``most`` (up to 3) bits, directly or
    through others."""
    segment = F.when(F.col("side") == 0, F.col("fingerprint").bitwiseAND(F.lit((1 << 32) - 1))).otherwise(
        F.shiftrightunsigned("fingerprint", 32)
    )
    entries = (
        prints.select("fingerprint")
        .withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("flip", F.explode(F.array(*(F.lit(flip).cast("bigint") for flip in BALL))))
        .select(
            segment.bitwiseXOR(F.col("flip")).bitwiseOR(F.shiftleft(F.col("side").cast("bigint"), 32)).alias("key"),
            "fingerprint",
            (F.col("flip") == 0).alias("home"),
        )
    )
    return entries.repartition("key").sortWithinPartitions("key").mapInArrow(_match_entries(most), "a bigint, b bigint")


def group_near_copies(
    docs: DataFrame, shingle: int = 3, most: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id among
    all documents that links reach, itself included.

    Null and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows get the same result each; an empty table gives no rows."""
    hashed = staged(with_fingerprints(docs, shingle, id_col, text_col), "simhash")
    prints = staged(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = connect(find_links(prints, most)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(rooted.join(smallest, "root").select("fingerprint", "component_id"), "simhash")
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame, shingle: int = 3, most: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with the smallest id of each group, all columns kept."""
    groups = group_near_copies(docs, shingle, most, id_col, text_col)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = first.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi")
