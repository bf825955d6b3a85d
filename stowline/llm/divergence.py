"""How far the sources of a language differ in their choice of words.

The terms of a language are numbered, frequent ones first.  A source's terms are
kept as bitsets, one for each number of times that a term occurs there.  Two
sources then need no comparison term by term: the AND of two of their bitsets,
counted with popcount, says how many terms occur ``a`` times in one and ``b``
times in the other, and all of those add the same amount.  Terms that a source
lacks have no bitset; their numbers follow from the totals.

Bitsets are stored in words of 64 terms.  As neighbours are about equally
frequent, a source has few different counts in a word.  Words are dealt over
tasks, and so are pairs of blocks of sources; each task hands on one sum for each
pair of sources."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.tables import columns_as, staged
from stowline.operators.numbering import number_rows

ONE = 1_000_000_000  # probabilities are integers: parts of this
#: For each byte of a text: letters in lower case, bytes of characters outside ASCII as they are, else a blank.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
HELD = 500_000  # counts that a task holds before it hands them on
PARTS = 64  # tasks that share a language's terms
BLOCK = 512  # sources that a task compares with as many others
BITS = 64


def _share(count: str, total: str, terms: str) -> Column:
    """Smoothed probability, in whole parts of ONE; exact for counts of any size."""
    return F.expr(f"1 + cast({ONE} as decimal(10, 0)) * ({count} + 2) div ({total} + 2 * {terms})")


def _gap(p: Column, q: Column) -> Column:
    """What a term with probabilities ``p`` and ``q`` adds to the divergence."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in a group of documents, and in how many of them."""
    counts: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in counts.items():
            columns = {
                "lang": pa.array([lang] * len(times), pa.string()),
                "source": pa.array([source] * len(times), pa.string()),
                "term": pa.array(times.keys(), pa.binary()).cast(pa.string()),
                "n": pa.array(times.values(), pa.int64()),
                "docs": pa.array(docs[term] for term in times),
            }
            if times:
                yield pa.RecordBatch.from_pydict(columns)
        counts.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            times, docs = counts[lang, source]
            terms = text.translate(LETTERS).split()
            held -= len(times)
            times.update(terms)
            docs.update(set(terms))
            held += len(times)
            if held > HELD:
                yield from hand_on()
                held = 0
    yield from hand_on()


def count_terms(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Counts of the kept terms by (lang, source, term), and all groups with
    ``total`` (occurrences of kept terms), ``lang_total`` and ``terms`` (kept in
    the language)."""
    of_term = Window.partitionBy("lang", "term")
    kept = staged(
        docs.select("lang", "source", F.col("text").cast("binary"))
        .mapInArrow(_tally, "lang string, source string, term string, n bigint, docs bigint")
        .repartition("lang", "term")  # serves both the sums per source and those of the language
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("count"), F.sum("docs").alias("docs"))
        .select("*", F.sum("count").over(of_term).alias("lang_count"), F.sum("docs").over(of_term).alias("lang_docs"))
        .where(F.col("lang_docs") >= min_docs)
        .drop("docs", "lang_docs"),
        "divergence/kept",
    )
    terms = kept.select("lang", "term", "lang_count").distinct()
    numbered = staged(number_rows(terms, ["lang", F.desc("lang_count"), "term"], 0, "term_id"), "divergence/terms")
    counts = staged(kept.join(numbered.drop("lang_count").hint("shuffle_hash"), ["lang", "term"]), "divergence/counts")
    langs = numbered.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    return counts, groups.na.fill(0, ["total", "lang_total", "terms"])


def _pair_sums(own: pa.Table, others: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of both sides' sources, and for each pair its terms' summed gaps.

    Rows with ``word`` -1 stand for a source itself: ``p`` is the probability of a
    term that it lacks, and ``bits`` the number of terms in this part."""

    def side(table: pa.Table):
        names, sources = np.unique(np.array(table["source"].to_pylist(), dtype=object), return_inverse=True)
        word, bits, p = (table[c].to_numpy() for c in ("word", "bits", "p"))
        absent, base = np.zeros(len(names), np.int64), 0
        own_row = word < 0
        absent[sources[own_row]] = p[own_row]
        if own_row.any():
            base = int(bits[own_row][0])
        order = np.flatnonzero(~own_row)
        order = order[np.lexsort((sources[order], word[order]))]
        return names, absent, base, word[order], sources[order], bits[order].view(np.uint64), p[order]

    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    names, absent, terms, *mine = side(own)
    other_names, other_absent, _, *theirs = side(others)
    both_absent = gap(absent[:, None], other_absent[None, :])
    sums = both_absent * terms
    spans = []
    for word, *_ in (mine, theirs):
        values, first = np.unique(word, return_index=True)
        spans.append(dict(zip(values.tolist(), zip(first.tolist(), [*first[1:].tolist(), len(word)]))))
    for word in spans[0].keys() | spans[1].keys():
        (a, b), (c, d) = (span.get(word, (0, 0)) for span in spans)
        s, bits, p = (column[a:b] for column in mine[1:])
        t, other_bits, q = (column[c:d] for column in theirs[1:])
        cells = np.bitwise_count(bits[:, None] & other_bits[None, :]).astype(np.int64)
        # Terms that one side has and the other lacks: all that it has, less those that both have.
        only = np.bitwise_count(bits).astype(np.int64)[:, None] - _by_source(cells, t, len(other_names), 1)
        other_only = np.bitwise_count(other_bits).astype(np.int64)[None, :] - _by_source(cells, s, len(names), 0)
        shared = _by_source(cells * gap(p[:, None], q[None, :]), t, len(other_names), 1)
        rows = shared + only * gap(p[:, None], other_absent[None, :])
        sums += _by_source(rows, s, len(names), 0)
        sums += _by_source(other_only * gap(absent[:, None], q[None, :]), t, len(other_names), 1)
        # Neither side has the rest.
        has = _by_source(only + _by_source(cells, t, len(other_names), 1), s, len(names), 0)
        sums -= both_absent * (has + _by_source(other_only, t, len(other_names), 1))
    return names, other_names, sums


def _by_source(values: np.ndarray, sources: np.ndarray, count: int, axis: int) -> np.ndarray:
    """``values`` summed along ``axis`` over the rows of each source; ``sources`` is sorted."""
    shape = list(values.shape)
    shape[axis] = count
    out = np.zeros(shape, np.int64)
    if len(sources):
        present, first = np.unique(sources, return_index=True)
        index = (present, slice(None)) if axis == 0 else (slice(None), present)
        out[index] = np.add.reduceat(values, first, axis=axis)
    return out


def compare_sources(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``, their divergence."""
    part = F.pmod(F.xxhash64("word"), F.lit(PARTS)).cast("int").alias("part")
    counts = counts.withColumn("word", F.expr(f"term_id div {BITS}"))
    bitsets = (
        counts.groupBy("lang", "source", "count", "word")
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(term_id % {BITS} as int))")).alias("bits"))
        .join(groups, ["lang", "source"])
        .select("lang", "source", part, "word", "bits", _share("count", "total", "terms").alias("p"))
    )
    # Each part counts its own terms, so that those which neither source has can be told by complement.
    sizes = counts.select("lang", "term_id", part).distinct().groupBy("lang", "part").agg(F.count("*").alias("bits"))
    selves = groups.join(sizes, "lang").select(
        "lang", "source", "part", F.lit(-1).cast("bigint").alias("word"), "bits", _share("0", "total", "terms").alias("p")
    )
    place = number_rows(groups.select("lang", "source"), ["lang", "source"], 0, "place")
    first = place.groupBy("lang").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    blocks = staged(
        place.join(first, "lang").select(
            "lang",
            "source",
            F.floor((F.col("place") - F.col("first")) / BLOCK).alias("block"),
            F.floor((F.col("last") - F.col("first")) / BLOCK).alias("last"),
        ),
        "divergence/blocks",
    )
    cells = staged(bitsets.unionByName(selves).join(blocks, ["lang", "source"]), "divergence/bitsets")

    def deal(own: str, other: str):
        rows = cells.select(*(F.col(c).alias(c) for c in cells.columns))
        return rows.withColumn(own, F.col("block")).withColumn(other, F.explode(F.sequence(F.lit(0), "last"))).groupBy(
            "lang", "part", "left", "right"
        )

    def compare(own: pa.Table, others: pa.Table) -> pa.Table:
        names, other_names, sums = _pair_sums(own, others)
        return pa.table(
            {
                "lang": pa.array([own["lang"][0].as_py()] * sums.size, pa.string()),
                "source": pa.array(np.repeat(names, len(other_names)), pa.string()),
                "item": pa.array(np.tile(other_names, len(names)), pa.string()),
                "value": sums.ravel(),
            }
        )

    found = deal("left", "right").cogroup(deal("right", "left")).applyInArrow(
        compare, "lang string, source string, item string, value bigint"
    )
    # Languages without kept terms have no bitsets; their sources differ by 0.
    bare = groups.where("terms = 0").select("lang", "source")
    same = bare.join(bare.select("lang", F.col("source").alias("item")), "lang").withColumn("value", F.lit(0).cast("bigint"))
    return found.union(same).where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame,
    min_docs: int = 10,
    top_terms: int = 10,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1).

    Part ``pair`` ranks a source's distance to every other source of its
    language.  Part ``term`` names the ``top_terms`` terms that the source uses
    more than its language does, by how far.

    Terms are runs of letters and of characters outside ASCII, A-Z lower-cased;
    a language keeps those in at least ``min_docs`` of its documents.  A term's
    probability is ``1 + floor(10^9 * (count + 2) / (total + 2 * terms))``, and
    two of them add ``floor((p - q)^2 / (p + q))`` to a distance.  Null texts,
    languages and sources count as empty ones; repeated rows count as documents
    of their own; an empty table gives no rows."""
    known = columns_as(docs, text=text_col, lang=lang_col, source=source_col).na.fill("")
    counts, groups = count_terms(known, min_docs)
    groups = staged(groups, "divergence/groups")
    pairs = compare_sources(counts, groups).withColumn("part", F.lit("pair"))
    telling = (
        counts.join(groups, ["lang", "source"])
        .withColumn("p", _share("count", "total", "terms"))
        .withColumn("q", _share("lang_count", "lang_total", "terms"))
        .where("p > q")
        .select("lang", "source", F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"), F.lit("term").alias("part"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return (
        pairs.withColumn("rank", rank)
        .unionByName(telling.withColumn("rank", rank).where(F.col("rank") <= top_terms))
        .select("lang", "source", "part", "item", "value", "rank")
    )
