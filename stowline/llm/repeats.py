"""Removing passages that repeat across documents.

A byte goes if it lies in a stretch of ``length`` bytes that also starts in a
document with a smaller id.  Equal stretches are found by sorting suffixes, but
only where a repeat is possible:

1. Every stretch is filed under the least hash among the short grams in it.
   Equal stretches have equal keys, and neighbours mostly share theirs, so a text
   falls into a few segments per hundred bytes, each with one key.
2. Keys that occur in one document only are done with.
3. Segments under the other keys are sent to the key's bucket, equal ones once
   per group of documents, with the smallest id.  There their suffixes are
   sorted, and each stretch learns the smallest id that has it.
4. Documents compare those ids with their own and drop what came earlier.

Documents are dealt into parts and keys into buckets of a few megabytes, whose
number follows the size of the corpus.  A passage in a million documents reaches
its bucket once per part, not once per document."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.suffixes import SPAN, PrefixHashes, mix, sort_suffixes
from stowline.llm.tables import columns_as

GRAM = 20
LONGEST = 64  # stretches in a segment
PART_BYTES = 4 << 20


class Texts(NamedTuple):
    """Documents as one run of bytes; ``bounds`` has each one's start, then the end."""

    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def read_texts(table: pa.Table) -> Texts:
    """Null texts are empty; documents without an id come after all others."""
    ids = pc.fill_null(table["id"], np.iinfo(np.int64).max).to_numpy()
    parts = [pc.fill_null(chunk, "").cast(pa.large_binary()) for chunk in table["text"].chunks]
    data, lengths = [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)]
    for part in parts:
        ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        if len(part) and part.buffers()[2] is not None:
            data.append(np.frombuffer(part.buffers()[2], np.uint8)[ends[0] : ends[-1]])
        lengths.append(np.diff(ends))
    return Texts(ids, np.concatenate(data), np.cumsum(np.concatenate(lengths)))


class Segments(NamedTuple):
    """Runs of stretches under one key: ``count`` stretches from byte ``at`` on."""

    key: np.ndarray
    at: np.ndarray
    count: np.ndarray
    doc: np.ndarray  # place in Texts.ids
    name: np.ndarray  # hash of the bytes that the segment's stretches cover


def cut_segments(texts: Texts, length: int, names: bool = True) -> Segments:
    """All segments of all documents.  Where they are cut has no effect on what is found."""
    gram = min(GRAM, length)
    none, hashless = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    found: list[tuple[np.ndarray, ...]] = [(hashless, none, none, none, hashless)]
    whole = np.diff(texts.bounds) >= length
    opens = np.zeros(len(texts.data) + 1, dtype=np.int8)  # 1 where stretches begin to fit, -1 where they end
    np.add.at(opens, texts.bounds[:-1][whole], 1)
    np.add.at(opens, texts.bounds[1:][whole] - length + 1, -1)
    state = 0
    for start in range(0, len(texts.data) - length + 1, SPAN):
        hashes = PrefixHashes(texts.data[start : start + SPAN + length - 1])
        least, width = hashes.of_all(gram), 1
        while width < length - gram + 1:
            more = min(width, length - gram + 1 - width)
            least = np.minimum(least[:-more], least[more:])
            width += more
        change = opens[start : start + len(least)]
        fits = (state + np.cumsum(change, dtype=np.int64)) > 0
        state += int(change.sum(dtype=np.int64))
        edge = np.ones(len(least) + 1, dtype=bool)
        edge[1:-1] = (least[1:] != least[:-1]) | (fits[1:] != fits[:-1]) | (change[1:] > 0)
        at = np.flatnonzero(edge)
        at, count = at[:-1], np.diff(at)
        at, count = at[fits[at]], count[fits[at]]
        pieces = -(-count // LONGEST)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = np.repeat(at, pieces) + nth * LONGEST
        count = np.minimum(LONGEST, np.repeat(count, pieces) - nth * LONGEST)
        size = count + length - 1
        name = mix(hashes.of(at, size) + size.astype(np.uint64)) if names else np.zeros(len(at), np.uint64)
        doc = np.searchsorted(texts.bounds, at + start, side="right") - 1
        found.append((least[at], at + start, count, doc, name))
    return Segments(*(np.concatenate(column) for column in zip(*found)))


def _starts(values: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted ``values``."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for size[0] numbers, then the next range."""
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


def _split(number: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, list]:
    """One row per distinct number, with the columns' values packed as bytes."""
    order = np.argsort(number, kind="stable")
    number = number[order]
    first = _starts(number)
    ends = np.append(first[1:], len(number))
    out: dict[str, list] = {"to": number[first].tolist()}
    for name, values in columns.items():
        values = values[order]
        out[name] = [values[a:b].tobytes() for a, b in zip(first, ends)]
    return out


def _column(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def key_summary(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a part, and which of them several documents have."""
    found = cut_segments(texts, length, names=False)
    order = np.argsort(found.key, kind="stable")
    keys, ids = found.key[order], texts.ids[found.doc[order]]
    first = _starts(keys)
    if not len(first):
        return keys, np.zeros(0, bool)
    return keys[first], np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first)


def earliest_ids(
    keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray, data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For segments (key, smallest id, bytes in ``data``), the smallest id that
    has each of their stretches, as runs: (segments' run counts, run starts, ids)."""
    offset = np.cumsum(sizes) - sizes
    count = sizes - length + 1
    least = np.repeat(ids, count)
    order = np.argsort(keys, kind="stable")
    first = _starts(keys[order])
    alone = np.repeat(np.diff(np.append(first, len(keys))) == 1, np.diff(np.append(first, len(keys))))
    shared = np.ones(len(keys), dtype=bool)
    shared[order] = ~alone
    rows = np.flatnonzero(np.repeat(shared, count))  # stretches under keys with several segments
    at = _ranges(offset, count)[rows]
    sorted_rows, classes = sort_suffixes(data, at, np.repeat(keys, count)[rows], length)
    if len(rows):
        ordered = rows[sorted_rows]
        least[ordered] = np.minimum.reduceat(least[ordered], _starts(classes))[classes]
    segment = np.repeat(np.arange(len(keys)), count)
    edge = np.ones(len(least), dtype=bool)
    edge[1:] = (least[1:] != least[:-1]) | (segment[1:] != segment[:-1])
    runs = np.flatnonzero(edge)
    begin = runs - (np.cumsum(count) - count)[segment[runs]]
    return np.bincount(segment[runs], minlength=len(keys)), begin, least[runs]


def find_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``removed`` (the repeated byte spans of the text, joined where
    they touch) and ``kept`` (the other bytes).

    Ids are whole numbers.  Null texts are empty; texts shorter than ``length``
    bytes stay whole; rows that share an id do not remove each other's text; a
    row without an id yields to all others.  An empty table gives no rows."""
    texts = columns_as(docs, id=id_col, text=text_col).withColumn("id", F.col("id").cast("bigint"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // PART_BYTES + 1
    spread = F.xxhash64("id", F.crc32(F.col("text").cast("binary")))
    dealt = texts.select(F.pmod(spread, F.lit(parts)).cast("int").alias("part"), "id", "text")

    def bucket(keys: np.ndarray) -> np.ndarray:
        return (mix(keys) % np.uint64(parts)).astype(np.int32)

    def list_keys(key: tuple, table: pa.Table) -> pa.Table:
        keys, several = key_summary(read_texts(table), length)
        rows = _split(bucket(keys), {"keys": keys, "several": several})
        columns = {"bucket": pa.array(rows.pop("to"), pa.int32())}
        columns["part"] = pa.array([key[0].as_py()] * len(columns["bucket"]), pa.int32())
        return pa.table(columns | {name: pa.array(values, pa.binary()) for name, values in rows.items()})

    def share_keys(table: pa.Table) -> pa.Table:
        keys, several = _column(table, "keys", np.uint64), _column(table, "several", bool)
        sizes = [len(x) // 8 for x in table["keys"].to_pylist()]
        part = np.repeat(table["part"].to_numpy(), sizes)
        order = np.argsort(keys, kind="stable")
        first = _starts(keys[order])
        many = np.diff(np.append(first, len(keys)))
        wanted = np.zeros(len(keys), dtype=bool)
        wanted[order] = np.repeat((many > 1) | np.logical_or.reduceat(several[order], first), many)
        rows = _split(part[wanted], {"keys": keys[wanted]})
        return pa.table({"part": pa.array(rows["to"], pa.int32()), "keys": pa.array(rows["keys"], pa.binary())})

    def send_segments(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        held = read_texts(table)
        found = cut_segments(held, length)
        wanted = np.isin(found.key, _column(shared, "keys", np.uint64))
        keys, at, count, doc, name = (column[wanted] for column in found)
        order = np.argsort(name, kind="stable")
        first = _starts(name[order])
        ids = held.ids[doc[order]]
        low, high = (f.reduceat(ids, first) if len(first) else ids for f in (np.minimum, np.maximum))
        one = order[first]
        to = bucket(keys[one])
        rows = _split(to, {"keys": keys[one], "names": name[one], "low": low, "more": high - low, "counts": count[one]})
        by_bucket = one[np.argsort(to, kind="stable")]
        size = count[by_bucket] + length - 1
        text = held.data[_ranges(at[by_bucket], size)].tobytes()
        ends = np.cumsum(size)[np.append(_starts(np.sort(to))[1:], len(to)) - 1] if len(to) else []
        cuts = [0, *map(int, ends)]
        rows["data"] = [zstandard.compress(text[a:b]) for a, b in zip(cuts, cuts[1:])]
        columns = {"bucket": pa.array(rows.pop("to"), pa.int32())}
        columns["part"] = pa.array([key[0].as_py()] * len(columns["bucket"]), pa.int32())
        return pa.table(columns | {name: pa.array(values, pa.binary()) for name, values in rows.items()})

    def compare_segments(table: pa.Table) -> pa.Table:
        keys, names = _column(table, "keys", np.uint64), _column(table, "names", np.uint64)
        low, more, counts = (_column(table, name, np.int64) for name in ("low", "more", "counts"))
        part = np.repeat(table["part"].to_numpy(), [len(x) // 8 for x in table["keys"].to_pylist()])
        data = np.frombuffer(b"".join(map(zstandard.decompress, table["data"].to_pylist())), np.uint8)
        size = counts + length - 1
        order = np.argsort(names, kind="stable")
        first = _starts(names[order])
        one = order[first]
        same = np.empty(len(names), dtype=np.int64)  # from each row to its distinct segment
        same[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(names))))
        text = data[_ranges((np.cumsum(size) - size)[one], size[one])]
        runs, begin, least = earliest_ids(keys[one], np.minimum.reduceat(low[order], first), size[one], text, length)
        run_first = np.cumsum(runs) - runs
        run = _ranges(run_first[same], runs[same])
        row = np.repeat(np.arange(len(names)), runs[same])
        ends = np.append(begin[1:], 0)
        last = run_first + runs - 1
        ends[last] = size[one] - length + 1
        useful = least[run] < low[row] + more[row]
        row, run = row[useful], run[useful]
        rows = _split(part[row], {"names": names[row], "begin": begin[run], "end": ends[run], "least": least[run]})
        part_column = pa.array(rows.pop("to"), pa.int32())
        return pa.table({"part": part_column} | {name: pa.array(values, pa.binary()) for name, values in rows.items()})

    def remove(key: tuple, table: pa.Table, results: pa.Table) -> pa.Table:
        held = read_texts(table)
        found = cut_segments(held, length)
        names = _column(results, "names", np.uint64)
        order = np.argsort(names, kind="stable")
        begin, end, least = (_column(results, name, np.int64)[order] for name in ("begin", "end", "least"))
        low = np.searchsorted(names[order], found.name, side="left")
        many = np.searchsorted(names[order], found.name, side="right") - low
        run, row = _ranges(low, many), np.repeat(np.arange(len(many)), many)
        earlier = least[run] < held.ids[found.doc[row]]
        run, row = run[earlier], row[earlier]
        change = np.zeros(len(held.data) + 1, dtype=np.int32)
        np.add.at(change, found.at[row] + begin[run], 1)
        np.add.at(change, found.at[row] + end[run] + length - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        spans, kept = [], []
        for a, b in zip(held.bounds, held.bounds[1:]):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
            spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
            kept.append(held.data[a:b][~gone[a:b]].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": table["id"], "removed": pa.array(spans, kind), "kept": pa.array(kept, pa.binary())})

    by_part = dealt.groupBy("part")
    keys = by_part.applyInArrow(list_keys, "bucket int, part int, keys binary, several binary")
    shared = keys.groupBy("bucket").applyInArrow(share_keys, "part int, keys binary")
    segments = by_part.cogroup(shared.groupBy("part")).applyInArrow(
        send_segments,
        "bucket int, part int, keys binary, names binary, low binary, more binary, counts binary, data binary",
    )
    results = segments.groupBy("bucket").applyInArrow(
        compare_segments, "part int, names binary, begin binary, end binary, least binary"
    )
    return by_part.cogroup(results.groupBy("part")).applyInArrow(
        remove, "doc_id bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    )
