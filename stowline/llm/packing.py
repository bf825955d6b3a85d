"""Packing token sequences by exact complements.

Documents are cut into pieces of at most ``capacity`` tokens.  What matters for
packing is only how many pieces there are of each length, at most ``capacity``
numbers however large the corpus.  On these counts the plan looks, from the
longest piece down, for one piece, a pair or a triple whose lengths add up to
exactly the gap, and uses that combination as often as all its lengths last.
Pieces without a complement are packed best-fit.

The plan is a short list of runs: "the next n pieces of length L go to sequences
s, s+1, ... at offset o".  Pieces are numbered by length in parallel, and each
finds its run by its number."""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.tables import columns_as, staged
from stowline.operators.numbering import number_rows

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Callable[[str], list[int]]:
    """A function from text to the ids of the byte-level BPE vocabulary stored
    as ranks in ``path``; the id after the last rank stands for END_OF_TEXT.

    SPLIT looks ahead, so it may backtrack over white space; runs too long for
    that are encoded apart, cut where SPLIT would cut them."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    specials = {END_OF_TEXT: len(ranks)}
    words = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=specials)
    blanks = tiktoken.Encoding(path, pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last blank goes with the word after it
            ids += words.encode(text[at : run.start()], allowed_special="all")
            ids += blanks.encode(text[run.start() : end])
            at = end
        return ids + words.encode(text[at:], allowed_special="all")

    return encode


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece; the first takes the remainder."""
    first = length % capacity or capacity
    bounds = [0, *range(first, length + 1, capacity)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def tokenize_pieces(
    docs: DataFrame,
    ranks_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``
    (little-endian unsigned 32-bit) of every piece of every document.

    A document is its tokens and ``end_id``, so null and empty texts give one
    piece of one token.  ``ranks_path`` defaults to the 50k byte-level
    vocabulary in the folder that TOKENIZER_DIR names."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(path)
        for batch in batches:
            rows, number, start, length, packed = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                for piece, (first, size) in enumerate(cut(len(ids), capacity)):
                    rows.append(row)
                    number.append(piece)
                    start.append(first)
                    length.append(size)
                    packed.append(ids[first : first + size].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(number, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(packed, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "token_ids"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return columns_as(docs, doc_id=id_col, text=text_col).mapInArrow(
        pieces, f"doc_id {kind}, piece int, start bigint, length bigint, token_ids binary"
    )


def plan_packing(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """Runs (length, pieces, first sequence, offset) that place ``counts[L]``
    pieces of every length L, in the order in which pieces of a length are used.

    Every sequence opens with the longest piece left.  Pairs that fill its gap
    are looked up before triples."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    runs: list[tuple[int, int, int, int]] = []
    sequences = 0
    rest: list[tuple[int, int]] = []  # lengths without an exact complement

    def enough(*lengths: int) -> int:
        """How many times the combination can be taken."""
        return min(int(left[n]) // lengths.count(n) for n in lengths)

    def complement(longest: int) -> tuple[int, ...] | None:
        gap = capacity - longest
        if gap == 0:
            return ()
        if gap <= longest and enough(longest, gap):
            return (gap,)
        most = min(gap - 1, longest)
        singles = np.flatnonzero(left[: most + 1])[::-1]
        for a in singles:  # one more piece in the hash of single lengths makes a pair sum
            if 2 * a < gap:
                break
            if left[gap - a] and enough(longest, int(a), int(gap - a)):
                return int(a), int(gap - a)
        for a in singles:
            remaining = gap - a
            others = singles[(singles <= a) & (2 * singles >= remaining) & (singles < remaining)]
            for b in others[left[remaining - others] > 0]:
                if enough(longest, int(a), int(b), int(remaining - b)):
                    return int(a), int(b), int(remaining - b)
        return None

    for longest in range(capacity, 0, -1):
        while left[longest]:
            filling = complement(longest)
            if filling is None:
                rest.append((longest, int(left[longest])))
                left[longest] = 0
                break
            group = (longest, *filling)
            times, offset = enough(*group), 0
            for length in group:
                runs.append((length, times, sequences, offset))
                left[length] -= times
                offset += length
            sequences += times
    return runs + _best_fit(rest, capacity, sequences)


def _best_fit(rest: list[tuple[int, int]], capacity: int, sequences: int) -> list[tuple[int, int, int, int]]:
    """Place lengths, longest first, each into the fullest open sequences that
    still have room; sequences that look alike are handled together."""
    runs: list[tuple[int, int, int, int]] = []
    rooms: list[tuple[int, int, int]] = []  # (room left, first sequence, how many), sorted
    for length, count in rest:
        while count:
            at = bisect_left(rooms, (length, -1, -1))
            if at < len(rooms):
                room, first, many = rooms.pop(at)
                used = min(many, count)
                if used < many:
                    insort(rooms, (room, first + used, many - used))
                runs.append((length, used, first, capacity - room))
                insort(rooms, (room - length, first, used))
                count -= used
                continue
            each = capacity // length  # new sequences hold as many of this length as fit
            many = count // each
            if many:
                for place in range(each):
                    runs.append((length, many, sequences, place * length))
                insort(rooms, (capacity - each * length, sequences, many))
                sequences += many
                count -= many * each
            else:
                for place in range(count):
                    runs.append((length, 1, sequences, place * length))
                insort(rooms, (capacity - count * length, sequences, 1))
                sequences += 1
                count = 0
    return runs


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every sequence is filled
    from offset 0 without gaps and holds at most ``capacity`` tokens.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    other columns are carried along.  Repeated rows are packed as often as they
    occur; an empty table gives no rows."""
    fixed = staged(pieces, "pack")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in fixed.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = count
    runs = sorted(plan_packing(counts, capacity), key=lambda run: run[0])  # keeps the order inside a length
    times, first, offsets = np.array(runs or [(0, 0, 0, 0)], dtype=np.int64).T[1:]
    starts = np.cumsum(times) - times

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": first[run] + number - starts[run], "offset": offsets[run]})

    numbered = number_rows(fixed, ["length", "doc_id", "piece"], 0, "number")
    return numbered.withColumn("at", place("number")).select(
        *pieces.columns, F.col("at.sequence_id").alias("sequence_id"), F.col("at.offset").alias("offset")
    )
