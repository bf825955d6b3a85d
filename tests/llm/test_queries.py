"""The jobs over stored tables, against plain-Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash

from stowline.llm import queries
from stowline.session import work_folder


@pytest.fixture(scope="module")
def texts(spark, sf_small) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}


def test_sharding_keeps_its_map(spark, sf_small, sf_mid, texts):
    maps, before = work_folder(spark, "maps"), {}
    for version, folder in enumerate((sf_small, sf_small, sf_mid), 1):
        rows = queries.shard_documents(spark, folder, maps).collect()
        sizes, slots = Counter(), defaultdict(list)
        for r in rows:
            sizes[r.shard] += r.size
            slots[r.shard].append(r.slot)
            if folder == sf_small:
                data = texts[r.doc_id].encode()
                assert (r.size, r.text_crc32) == (len(data) + 1, crc32(data))
        assert all(sorted(own) == list(range(len(own))) for own in slots.values())
        assert max(sizes.values()) - min(sizes.values()) <= max(r.size for r in rows)
        assert {r.map_version for r in rows} == {version}
        now = {r.virtual_slot: r.shard for r in rows}
        moved = sum(before[s] != now[s] for s in before.keys() & now.keys())
        assert moved == 0 if version == 2 else moved < len(now) / 4
        before = now


def test_exact_copies(spark, sf_small, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append(i)
    want = {}
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i]), i))
        want |= {i: (keep, len(ids), i == keep, sha256(text.encode()).hexdigest()) for i in ids}
    got = queries.exact_copies(spark, sf_small).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_near_copies(spark, sf_small, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
        shingles = [" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for i in sorted(prints):  # reach everything that is linked, smallest ids first
        todo = [i] if root[i] == i else []
        while todo:
            at = todo.pop()
            near = [j for j in prints if j > i and root[j] == j and (prints[at] ^ prints[j]).bit_count() <= 3]
            root.update(dict.fromkeys(near, i))
            todo += near
    got = queries.near_copies(spark, sf_small).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}


def test_mix_meets_its_targets(spark, sf_small, texts):
    rows = queries.mix_corpus(spark, sf_small).collect()
    taken, targets = Counter(), {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.target <= 2 * r.source_size
    assert all(abs(taken[source] - target) <= 1 for source, target in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in rows))


def test_personal_data_digests(spark, sf_small, texts):
    found = {r.doc_id: r for r in queries.personal_data(spark, sf_small).collect()}
    assert found.keys() == texts.keys()
    forms = "email", "ip", "card", "phone"
    for row in found.values():
        spans = [span for span in row.spans.split(",") if span]
        base = [span for span in spans if span.split(":")[0] in forms]
        assert row.base_sha256 == sha256(",".join(base).encode()).hexdigest()
        assert Counter(span.split(":")[0] for span in base) == Counter({kind: row[f"n_{kind}"] for kind in forms})
    assert sum(r.n_email for r in found.values()) == sum(
        len(re.findall(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)) for text in texts.values()
    )


def test_nearest_vectors(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()
    whole = {r.vec_id: np.floor(1024 * np.array(r.embedding, dtype=float)).astype(int) for r in rows if r.embedding}
    want = []
    for query in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, sf_small).collect())) == sorted(want)
