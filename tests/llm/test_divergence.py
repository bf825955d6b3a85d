"""The audit of sources against a plain version.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import product

from stowline.llm import divergence
from stowline.llm.divergence import audit_sources


def plain_audit(rows: list[tuple], min_docs: int) -> list[tuple]:
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= min_docs}
        sources = {s: {t: c[t] for t in kept} for (of, s), c in groups.items() if of == lang}
        whole = {t: sum(c[t] for c in sources.values()) for t in kept}

        def shares(counts):
            total = sum(counts.values()) + 2 * len(kept)
            return {t: 1 + 10**9 * (n + 2) // total for t, n in counts.items()}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(c) for s, c in sources.items()}, shares(whole)
        pairs = {(a, b): sum(gap(p[a][t], p[b][t]) for t in kept) for a, b in product(p, p) if a != b}
        for s in sources:
            near = sorted((-v, b.encode()) for (a, b), v in pairs.items() if a == s)
            terms = sorted((-gap(p[s][t], q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t])[:10]
            for part, items in ("pair", near), ("term", terms):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(items)]
    return sorted(out)


def test_audit(spark, monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeéßA", k=rng.randint(1, 4))) for _ in range(260)] + ["😀", "ﬁ", "Éa"]
    rows = []
    for i in range(300):
        source = rng.choice(["big"] * 4 + ["a", "b", None, "é", "😀", "ﬁ"])
        liked = words[len(source or "") % 3 :: 3] if i % 2 else words
        rows.append((" ".join(rng.choices(liked, k=rng.choice([0, 3, 80])) + ["the"] * (i % 9)), ["en", None][i % 7 == 0], source))
    rows += [(None, "en", "silent"), ("alone 1", "xx", "a"), ("", "xx", "b"), rows[1], rows[1]]
    frame = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, source string, rank int, p int")
    want = plain_audit(rows, 10)
    assert {r[2] for r in want} == {"pair", "term"} and len(want) > 150
    assert sorted(map(tuple, audit_sources(frame.repartition(5)).collect())) == want
    monkeypatch.setattr(divergence, "BLOCK", 3)
    monkeypatch.setattr(divergence, "HELD", 20)
    assert sorted(map(tuple, audit_sources(frame).collect())) == want
    assert audit_sources(frame.limit(0)).count() == 0
