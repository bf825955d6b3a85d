"""Hard negatives and packed products against plain versions.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowline.llm.negatives import mine_hard_negatives, packed_products


@pytest.mark.parametrize("size", [0, 1, 9, 300, 10**6, 10**8])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    anchors, vectors = (rng.integers(-size, size + 1, (n, 12)) for n in (7, 23))
    assert (packed_products(anchors, vectors) == anchors @ vectors.T).all()
    assert packed_products(anchors, vectors[:0]).shape == (7, 0)


def plain_hard_negatives(rows: list[tuple]) -> list[tuple]:
    whole = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, v, label, _ in rows}
    out = []
    for anchor in (i for i in whole if i % 10 == 0):
        label, own = whole[anchor]
        scores = sorted((-int(own @ v), i, other == label) for i, (other, v) in whole.items() if i != anchor)
        for high, positive, _ in [s for s in scores if s[2]][:5]:
            near = [(-s, i) for s, i, same in scores if not same and -80 * high <= -100 * s <= -100 * high][:5]
            out += [(anchor, positive, rank + 1, i, -high, s) for rank, (s, i) in enumerate(near)]
    return sorted(out)


def test_hard_negatives(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(240, 6)) + 0.7).astype("float32").astype(float)
    vectors[20:60] = vectors[3]  # ties across labels
    vectors[70] = 0
    rows = [(i, v.tolist(), i % 3, "x") for i, v in enumerate(vectors)]
    odd = [
        (250, None, 1, "x"), (260, [None] * 6, 1, "x"), (270, [float("nan")] * 6, 1, "x"),
        (280, [1.0] * 6, None, "x"), (None, [1.0] * 6, 1, "x"), rows[5], rows[10],
    ]
    schema = "vec_id int, embedding array<float>, label int, rank string"
    frame = spark.createDataFrame(rows + odd, schema)
    want = plain_hard_negatives(rows)
    assert len(want) > 100
    is_anchor = F.col("vec_id") % 10 == 0
    for blocks in ({}, {"anchor_block": 7, "candidate_block": 50}):
        assert sorted(map(tuple, mine_hard_negatives(frame, is_anchor, **blocks).collect())) == want
    assert mine_hard_negatives(frame.limit(0), is_anchor).count() == 0
    assert mine_hard_negatives(frame, F.col("vec_id") < 0).count() == 0
    assert mine_hard_negatives(frame.where("vec_id = 10"), is_anchor).count() == 0
