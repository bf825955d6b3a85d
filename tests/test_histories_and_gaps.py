"""Record versions, publishing gaps, purged messages and a topic of several
files, against plain-Python versions over the stored tables."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from stowline.plans import cdc, messages
from stowline.schemas import TOPIC
from stowline.session import work_folder
from stowline.streaming.lake_table import StreamedTable


@pytest.fixture(scope="module")
def changes(spark, sf_mid) -> list[dict]:
    """Payloads of the distinct public events, in log order."""
    found = {}
    for r in spark.read.parquet(os.path.join(sf_mid, "todo_changes.parquet")).collect():
        if r.value is not None:
            payload = json.loads(r.value)["payload"]
            if payload["source"]["schema"] == "public":
                found[r.topic, r.partition, r.offset] = payload
    return sorted(found.values(), key=lambda p: (p["source"]["ts_ms"], p["source"]["lsn"]))


@pytest.fixture(scope="module")
def topic(spark, sf_mid) -> list[tuple]:
    """(key bytes, value text) of every message."""
    rows = spark.read.parquet(os.path.join(sf_mid, "todo_messages.parquet")).collect()
    return [(None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value).decode()) for r in rows]


def record_id(payload: dict) -> int:
    return (payload["before"] if payload["op"] == "d" else payload["after"])["id"]


def key_id(key: bytes | None) -> int | None:
    return int.from_bytes(key, "big", signed=True) if key is not None and len(key) == 8 else None


def test_record_versions(spark, sf_mid, changes):
    by_id = defaultdict(list)
    for payload in changes:
        by_id[record_id(payload)].append(payload)
    want = set()
    for own in by_id.values():
        for payload, later in zip(own, [*own[1:], None]):
            if payload["op"] != "d":
                end = later and later["source"]["ts_ms"]
                want.add((record_id(payload), payload["after"]["title"], payload["source"]["ts_ms"], end, payload["source"]["lsn"]))
    got = cdc.cdc_record_versions(spark, sf_mid).collect()
    assert {(r.id, r.title, r.valid_from_ms, r.valid_to_ms, r["__lsn"]) for r in got} == want
    assert len(got) == len(want)
    live = {r.id for r in cdc.cdc_live_rows(spark, sf_mid).collect()}
    assert {r.id for r in got if r.valid_to_ms is None} == live


def test_created_event_gaps(spark, sf_mid, changes, topic):
    created = {record_id(p) for p in changes if p["op"] == "c"}
    captured = {record_id(p) for p in changes}
    published = {key_id(key) for key, _ in topic} - {None}
    want = {(i, "not_published") for i in created - published} | {(i, "not_captured") for i in published - captured}
    assert {tuple(r) for r in messages.created_event_gaps(spark, sf_mid).collect()} == want


def test_purged_messages(spark, sf_mid, changes, topic):
    last = {record_id(p): p["op"] for p in changes}
    gone = {i for i, op in last.items() if op == "d"}

    def value_id(value: str | None) -> int | None:
        try:
            return int(json.loads(value)["id"])
        except (TypeError, ValueError, KeyError):
            return None

    def named(key: bytes | None) -> int | None:
        return key_id(key) if key is None or len(key) == 8 else int(key) if key.isdigit() else None

    want = Counter(value for key, value in topic if named(key) not in gone and value_id(value) not in gone)
    assert Counter(r.value for r in messages.purge_deleted_records(spark, sf_mid).collect()) == want


def test_topic_of_several_files(spark, sf_mid):
    names = ("several_raw", "several_parsed")
    raw = messages.stream_topic_multi_file(spark, sf_mid, *names)
    stored = spark.read.parquet(os.path.join(sf_mid, "todo_topic_*.parquet"))
    want = Counter(None if r.value is None else bytes(r.value).decode() for r in stored.collect())
    assert Counter(r.value for r in raw.collect()) == want
    assert spark.table("several_parsed").count() == stored.count()
    for name in names:
        spark.sql(f"DROP TABLE {name}")


@pytest.fixture(scope="module")
def small_files(spark) -> str:
    """A topic in 20 files, made up for the tests; each table repeats the first one's messages."""
    folder = work_folder(spark, "small_files")
    for table in range(1, 5):
        rows = [(b"%08d" % i, b"%d" % i, "t", table, i, None, 0) for i in range(10)]
        spark.createDataFrame(rows, TOPIC).repartition(5).write.parquet(f"{folder}/todo_topic_{table}.parquet")
    return folder


def test_many_small_files_share_a_batch(spark, small_files):
    names = ("small_files_raw", "small_files_parsed")
    raw = messages.stream_topic_multi_file(spark, small_files, *names)
    assert Counter(r.value for r in raw.collect()) == {str(i): 4 for i in range(10)}
    assert [4 <= StreamedTable(spark, name).last_batch() + 1 < 8 for name in names] == [True, True]
    for name in names:
        spark.sql(f"DROP TABLE {name}")


def test_repeats_in_many_small_files(spark, small_files):
    once = messages.stream_records_once(spark, small_files, "small_files_once")
    assert once.count() == once.distinct().count() == 10
    assert 4 <= StreamedTable(spark, "small_files_once").last_batch() + 1 < 8
    spark.sql("DROP TABLE small_files_once")


def test_each_table_of_small_files_is_a_batch(spark, small_files):
    names = ("small_files_merged_raw", "small_files_merged")
    parsed = messages.compact_message_tables(spark, small_files, names)
    assert parsed.count() == spark.table(names[0]).count() == 40
    assert [StreamedTable(spark, name).last_batch() for name in names] == [3, 3]
    for name in names:
        spark.sql(f"DROP TABLE {name}")
