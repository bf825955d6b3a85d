"""Operators on documents against plain-Python versions.

All texts are made up for the tests.  The rows hold nulls, blank and very long
texts, ties, and columns that share names with what the operators add."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from stowline.llm import repeats, sharding
from stowline.llm.components import connect
from stowline.llm.exact_dedup import drop_copies, find_copies
from stowline.llm.mixing import mix_sources, repeat_documents
from stowline.llm.packing import load_tokenizer, pack, plan_packing, tokenize_pieces
from stowline.llm.quality import BUCKETS, QualityModel, features, fit_quality, held_out, read_words, score_quality
from stowline.llm.repeats import find_repeats
from stowline.llm.simhash import drop_near_copies, find_links, fingerprint, group_near_copies
from stowline.llm.suffixes import PrefixHashes, sort_suffixes

SCHEMA = "doc_id bigint, text string, source string, target string, size int, hash string"
WHITE = " \t\n\x0b\x0c\r"


def make_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(80)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 150]))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=30))
    texts += [f"{text[:70]} {passage} {text[70:150]}" for text in texts[:12]]
    texts += [texts[2], texts[2] + " \n", texts[2].replace(" ", "\t"), texts[3].upper()]
    texts += [text.replace(" a", " b", 1) for text in texts[40:50]]
    return [*texts, None, "", " \n", "a", " ".join(["again"] * 3000), "😀 ünï <|endoftext|>  x", "x" * 5000]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = make_texts()
    sources = ["big", "big", "small", None, "é"]
    return [(i * 7 % len(texts) * 3, text, sources[i % 5], "t", 1, "h") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        norm = "".join(c for c in text or "" if c not in WHITE)
        groups[norm].append((-len(text or ""), doc_id))
    want = {
        i: (min(members)[1], len(members), i == min(members)[1], sha256(norm.encode()).hexdigest())
        for norm, members in groups.items()
        for _, i in members
    }
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in find_copies(docs).collect()}
    assert got == want
    kept = drop_copies(docs.union(docs))  # every row twice
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({keep for keep, *_ in want.values()})
    assert find_copies(empty).count() == drop_copies(empty).count() == 0


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in WHITE:
        lower = lower.replace(c, " ")
    words = [word for word in lower.split(" ") if word]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    roots = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if roots[b] < roots[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    roots[a], changed = roots[b], True
    return roots


def test_near_copies(docs, rows, empty):
    prints = {doc_id: plain_fingerprint(text) for doc_id, text, *_ in rows}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in group_near_copies(docs).collect()}
    roots = plain_components(prints)
    assert got == {i: (prints[i], roots[i]) for i in prints}
    assert len(set(roots.values())) < len(roots)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots.values()))
    assert group_near_copies(empty).count() == 0


def test_links_inside_large_table_entries(spark):
    """Hundreds of fingerprints that share one half, in chains of few-bit steps."""
    rng = random.Random(5)
    prints = {0}
    while len(prints) < 400:
        near = rng.choice(sorted(prints))
        for _ in range(rng.choice([1, 3, 3, 5])):
            near ^= 1 << rng.randrange(32)
        prints.add(near)
    order = sorted(prints)
    links = find_links(spark.createDataFrame([(p,) for p in order], "fingerprint bigint"))
    root = {r.node: r.root for r in connect(links).collect()}
    want = plain_components(dict(enumerate(order)))
    groups = defaultdict(set)
    for i, p in enumerate(order):
        groups[root.get(p, p)].add(want[i])
    assert all(len(group) == 1 for group in groups.values())
    assert len(groups) == len(set(want.values()))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, i) for i in range(1001, 1100)]
    roots = {r.node: r.root for r in connect(spark.createDataFrame(chain + star + [(5, 5)], "a bigint, b bigint")).collect()}
    assert len({roots[i] for i in range(201)}) == len({roots[i] for i in range(1000, 1100)}) == 1
    assert roots[0] != roots[1000]


def test_fingerprint_of_long_texts():
    text = " ".join(str(i % 977) for i in range(40_000))
    assert fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_repeats(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 3000)  # many parts and buckets
    seen: set[bytes] = set()
    want = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        stretches = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {j for i, stretch in enumerate(stretches) if stretch in seen for j in range(i, i + 50)}
        seen.update(stretches)
        want[doc_id] = bytes(c for i, c in enumerate(data) if i not in gone), len(gone)
    found = {r.doc_id: (bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in find_repeats(docs).collect()}
    assert found == want
    assert any(gone for _, gone in want.values())
    assert find_repeats(empty).count() == 0


def test_suffix_sort():
    rng = np.random.default_rng(0)
    for _ in range(20):
        data = rng.integers(97, 97 + rng.integers(1, 4), rng.integers(60, 900)).astype(np.uint8)
        at = rng.permutation(len(data) - 29)
        groups = rng.integers(0, 3, len(at))
        order, classes = sort_suffixes(data, at, groups, 30)
        keys = [(groups[i], data[at[i] : at[i] + 30].tobytes()) for i in order]
        assert keys == sorted(keys)
        assert [a == b for a, b in zip(keys, keys[1:])] == (np.diff(classes) == 0).tolist()


def test_suffix_sort_survives_colliding_hashes(monkeypatch):
    monkeypatch.setattr(PrefixHashes, "of", lambda self, start, length: np.zeros(len(start), np.uint64))
    data = np.frombuffer(b"abcdefghZ...abcdefghA...abcdefghM...abcdefghA...", np.uint8)
    order, classes = sort_suffixes(data, np.array([0, 12, 24, 36]), np.zeros(4, int), 10)
    assert data[np.array([0, 12, 24, 36])[order] + 8].tobytes() == b"AAMZ"
    assert classes.tolist() == [0, 0, 1, 2]


def test_packing(docs, rows, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack(tokenize_pieces(docs, capacity=64), capacity=64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in packed:
        assert r.length == len(r.token_ids) // 4 <= 64
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.piece, r.start, np.frombuffer(r.token_ids, "<u4").tolist()))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    for doc_id, text, *_ in rows:
        pieces = sorted(texts[doc_id])
        ids = [token for _, _, part in pieces for token in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(len(part) == 64 for _, _, part in pieces[1:])
        assert [start for _, start, _ in pieces] == [sum(len(p[2]) for p in pieces[:i]) for i in range(len(pieces))]
    total = sum(r.length for r in packed)
    assert len(sequences) <= -(-total // 64) + 2
    assert pack(tokenize_pieces(empty)).count() == 0


def test_tokens_of_very_long_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = load_tokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for blank in (" ", "\n", "\t \u3000"):
        run = blank * 12_000
        for text in (run, f"a{run}", f"{run}b", f"a {run}\nb{run}{run}1 {run}.", f"\x1c{run}\x1c"):
            assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
    assert encode(" " * 1_500_000 + "x")


def test_packing_plan_uses_exact_triples():
    counts = np.zeros(101, dtype=np.int64)
    counts[[50, 30, 15, 5]] = 7
    runs = plan_packing(counts, 100)
    assert max(first + times for _, times, first, _ in runs) == 7


def test_sharding(docs, rows, empty, spark, tmp_path):
    slotted = sharding.with_slots(docs, slots=64)
    sizes = sharding.slot_sizes(slotted, slots=64)
    first = sharding.plan_slots(sizes, 4)
    placed = sharding.assign_shards(slotted, first).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in placed} == {
        i: (len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t, *_ in rows
    }
    for shard in range(4):
        places = sorted(r.slot for r in placed if r.shard == shard)
        assert places == list(range(len(places)))
    second = sharding.rebalance(first, sizes, 5)
    load = np.bincount(second.shards, weights=sizes, minlength=5)
    assert second.version == 2 and load.max() - sizes.max() <= sizes.sum() / 5
    moved = [new for old, new in zip(first.shards, second.shards) if old != new]
    assert 0 < len(moved) < 40
    second.save(spark, str(tmp_path))
    assert sharding.SlotMap.load(spark, str(tmp_path), 2) == second
    assert sharding.assign_shards(sharding.with_slots(empty), first).count() == 0


def plain_targets(sizes: dict, weights: dict, total: float, cap: float) -> dict:
    full: set = set()
    while True:
        rest = total - sum(cap * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in sizes if s not in full)
        share = {s: cap * sizes[s] if s in full else rest * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and share[s] > cap * sizes[s]}
        if not above:
            return share
        full |= above


def test_mixing(docs, rows, empty):
    sizes: dict = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").encode().split())
    order = [*sorted(s for s in sizes if s is not None), None]
    want = plain_targets(sizes, dict(zip(order, [5, 2, 1, 5])), 1.5 * sum(sizes.values()), 2.0)
    mixed = mix_sources(docs, [5, 2, 1], 1.5).collect()
    taken: dict = defaultdict(int)
    for r in mixed:
        assert 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(3), [5, 2, 1], 1.5).collect()}
    assert again == {r.doc_id: r.taken for r in mixed}
    copies = repeat_documents(docs, [5, 2, 1], 1.5)
    assert copies.columns == docs.columns
    assert copies.count() == sum(int(r.taken / r.size + 0.5) for r in mixed if r.taken)
    assert mix_sources(empty, [1], 1.5).count() == 0


def test_mixing_many_sources(spark):
    """Hundreds of sources, some filled only once others are, and one with most of the words."""
    rng = random.Random(8)
    rows = [(i, "w " * int(rng.paretovariate(0.7)), f"site{rng.randint(1, 300)}", None) for i in range(2000)]
    rows += [(i, "w " * 40, "hot", None) for i in range(2000, 4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, start string")
    sizes: dict = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(text) // 2
    weights = dict(zip(sorted(sizes), [5, 2, 1] * 101))
    want = plain_targets(sizes, weights, 1.5 * sum(sizes.values()), 2.0)
    taken: dict = defaultdict(int)
    for r in mix_sources(docs, [5, 2, 1], 1.5).collect():
        assert r.target == pytest.approx(want[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_quality(spark):
    """Held-out accuracy on made-up good texts and shouting or stuttering ones."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    texts = []
    for i in range(240):
        chosen = rng.choices(words, k=30)
        bad = [" ".join(w.upper() + "!!" for w in chosen), " ".join([chosen[0]] * 30)]
        texts.append((i, bad[i % 2] if i % 4 < 2 else " ".join(chosen)))
    docs = spark.createDataFrame([*texts, (240, None), (241, ""), (242, "x" * 200_000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 >= 2)) for i in range(240)] + [(240, None)], "doc_id bigint, quality int")
    model = fit_quality(docs, labels)
    score = score_quality(docs["text"], model).alias("score")
    rows = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), score).collect()
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 243
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 240]
    right = sum((r.score >= 0.5) == (r.doc_id % 4 >= 2) for r in unseen)
    assert right >= 0.95 * len(unseen)
    untrained = fit_quality(docs, labels.limit(0))
    assert docs.select(score_quality(docs["text"], untrained).alias("s")).first().s == pytest.approx(0.5, abs=0.01)


def test_a_score_is_the_mean_over_words_of_the_mean_over_buckets():
    """Exactly, for words of one bucket, of many, repeated ones and texts without any."""
    weights = np.random.default_rng(3).normal(size=BUCKETS)
    score = QualityModel(weights, 0.25).scorer()
    long_word = "".join(map(chr, range(97, 1500)))
    for text in (None, "", " \n", "a", "a a a", "the quick brown fox the the", f"é \ud800 {long_word} a", "x" * 5000):
        words = [float(weights[features(word)].mean()) for word in read_words(text)]
        odds = 0.25 + (sum(words) / len(words) if words else 0.0)
        assert score(text) == float(1 / (1 + np.exp(-odds)))
