"""Message jobs: keys, splits, and streams equal to batch results."""

from __future__ import annotations

import os
import struct
from collections import Counter

import pytest
from stowline.plans import capture, cdc, messages


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _key_text(k):
    if k is None:
        return None
    k = bytes(k)
    if len(k) == 8:
        return str(struct.unpack(">q", k)[0])
    return k.decode("utf-8", "replace")


def test_decode_keys(spark, base):
    src = spark.read.parquet(os.path.join(base, "todo_messages.parquet")).collect()
    got = {(r.partition, r.offset): (r.id, r.key_status) for r in messages.decode_message_keys(spark, base).collect()}
    for r in src:
        k = None if r.key is None else bytes(r.key)
        want = (None, "null") if k is None else ((struct.unpack(">q", k)[0], "ok") if len(k) == 8 else (None, "bad_length"))
        assert got[(r.partition, r.offset)] == want


def test_raw_stream_equals_batch_and_resume_adds_nothing(spark, base):
    src = spark.read.parquet(os.path.join(base, "todo_messages.parquet")).collect()
    want = Counter((_key_text(r.key), None if r.value is None else bytes(r.value).decode("utf-8", "replace")) for r in src)
    raw = Counter(tuple(r) for r in messages.stream_messages_to_raw_table(spark, base).collect())
    assert raw == want
    resumed = Counter(tuple(r) for r in messages.stream_resume_after_stop(spark, base).collect())
    assert resumed == want


def test_split_fragments(spark, base):
    src = spark.read.parquet(os.path.join(base, "todo_messages.parquet")).collect()
    want = Counter()
    for r in src:
        pieces = [] if r.value is None else bytes(r.value).decode("utf-8", "replace").split(",")
        want[(_key_text(r.key), *[pieces[i] if i < len(pieces) else None for i in range(5)])] += 1
    got = Counter(tuple(r) for r in messages.split_message_fragments(spark, base).collect())
    assert got == want


def test_stream_mirror_equals_batch_mirror(spark, base):
    batch = Counter(tuple(r) for r in cdc.cdc_mirror(spark, base).collect())
    streamed = Counter(tuple(r) for r in capture.cdc_stream_upsert(spark, base).collect())
    assert streamed == batch
