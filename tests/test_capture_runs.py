"""Mirrors continued over capture runs, their repair, and daily counts, against
plain-Python versions over the stored tables."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from stowline.functions.keys import key_text
from stowline.operators.asof import value_at_or_before
from stowline.operators.messages import parsed_messages, with_value_id
from stowline.plans import capture, cdc, messages
from stowline.session import work_folder
from stowline.streaming import jobs
from stowline.streaming.capture import CapturedTable, read_upserts, upsert_changes
from stowline.streaming.lake_table import StreamedTable
from stowline.streaming.versioned import VersionedTable

ROW = ("title", "description", "done", "due", "start", "priority")
EPOCH = date(1970, 1, 1)


def changes_in(spark, path: str) -> list[dict]:
    """The change rows of a stored table, in the order of its rows."""
    rows = []
    for r in spark.read.parquet(path).collect():
        payload = json.loads(r.value)["payload"] if r.value else None
        if payload and payload["source"]["schema"] == "public":
            source, image = payload["source"], payload["before" if payload["op"] == "d" else "after"]
            days = {c: None if image[c] is None else EPOCH + timedelta(image[c]) for c in ("due", "start")}
            rows.append(
                {c: image.get(c) for c in ("id", *ROW)} | days
                | {"__op": payload["op"], "__source_ts_ms": source["ts_ms"], "__deleted": payload["op"] == "d", "__lsn": source["lsn"]}
            )
    return rows


def order(row: dict) -> tuple:
    return row["__source_ts_ms"], row["__lsn"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def runs(spark, folder) -> list[list[dict]]:
    return [changes_in(spark, os.path.join(folder, f"{name}.parquet")) for name in capture.CAPTURE_RUNS]


def test_rows_changed_by_each_run(spark, folder, runs):
    mirror, want = {}, {}
    for run, rows in enumerate(runs, 1):
        before = dict(mirror)
        for row in rows:
            if row["id"] not in mirror or order(row) > order(mirror[row["id"]]):
                mirror[row["id"]] = row
        for i, row in mirror.items():
            if before.get(i) is not row:
                want[run, i] = (*(row[c] for c in ROW), row["__lsn"], before[i]["__lsn"] if i in before else None)
    root = work_folder(spark, "runs")
    for _ in range(2):  # the second time, every run is a repeated one
        got = capture.mirror_changes_per_run(spark, folder, root)
        found = {(r.run, r.id): (*(r[c] for c in ROW), r["__lsn"], r.previous_lsn) for r in got.collect()}
        assert found == want
    history = CapturedTable(spark, root).history.read_all()
    assert history.count() == len({row["__lsn"] for rows in runs for row in rows})


def test_repair_after_a_gap(spark, folder, runs):
    mirror = {}
    for row in sorted((row for rows in runs for row in rows), key=order):
        mirror[row["id"]] = row
    reread = {r.id: r for r in spark.read.parquet(f"{folder}/todo_reread.parquet").collect()}
    marks = sorted((r.first_id, r.low_lsn) for r in spark.read.parquet(f"{folder}/todo_reread_ranges.parquet").collect())
    want = {}
    for i in mirror.keys() | reread.keys():
        mark = max((m for m in marks if m[0] <= i), default=(0, 0))[1]
        row = mirror.get(i)
        if row and (row["__lsn"] > mark or (i not in reread and row["__deleted"])):
            want[i] = (*(row[c] for c in ROW), row["__op"], row["__deleted"], row["__lsn"])
        elif i in reread:
            want[i] = (*(reread[i][c] for c in ROW), "r", False, None)
        else:
            want[i] = (*[None] * len(ROW), "d", True, None)
    root = work_folder(spark, "repair")
    for _ in range(2):  # a second repair changes nothing
        got = capture.repair_mirror_after_gap(spark, folder, root).collect()
        assert {r.id: (*(r[c] for c in ROW), r["__op"], r["__deleted"], r["__lsn"]) for r in got} == want
    table = CapturedTable(spark, root)
    table.apply(99, spark.read.parquet(f"{folder}/todo_capture_2.parquet"))  # delivered again, after the repair
    assert table.changed_by(99).count() == 0


def test_daily_backlog(spark, folder):
    events = {row["__lsn"]: row for row in changes_in(spark, f"{folder}/todo_changes.parquet")}
    events = sorted(events.values(), key=order)
    got = {r.day: (r.live, r.due_today, r.past_due) for r in capture.daily_backlog(spark, folder).collect()}
    days = [EPOCH + timedelta(row["__source_ts_ms"] // 86_400_000) for row in events]
    assert sorted(got) == [days[0] + timedelta(n) for n in range((days[-1] - days[0]).days + 1)]
    live, at = {}, 0
    for day in sorted(got):
        while at < len(events) and days[at] <= day:
            live[events[at]["id"]] = events[at]
            at += 1
        due = [row["due"] for row in live.values() if not row["__deleted"]]
        late = sum(d is not None and d < day for d in due)
        assert got[day] == (len(due), due.count(day), late), day


def test_stream_writes_changed_keys_only(spark, folder, runs):
    """Each capture is a file of its own and a micro-batch."""
    source, root = work_folder(spark, "captures"), work_folder(spark, "upserts")
    written, mirror = {}, {}
    for run, name in enumerate(capture.CAPTURE_RUNS):
        stored = spark.read.parquet(f"{folder}/{name}.parquet")
        stored.coalesce(1).write.mode("append").parquet(source)
        upsert_changes(jobs.topic_stream(spark, source, stored.schema), root, f"{root}/checkpoint", jobs.AVAILABLE_NOW).awaitTermination()
        before = dict(mirror)
        for row in runs[run]:
            if row["id"] not in mirror or order(row) > order(mirror[row["id"]]):
                mirror[row["id"]] = row
        written[run] = {i for i in mirror if before.get(i) is not mirror[i]}
    versions = VersionedTable(spark, f"{root}/mirror")
    assert {n: {r.id for r in versions.read(n).collect()} for n in written} == written
    got = {r.id: (*(r[c] for c in ROW), r["__lsn"]) for r in read_upserts(spark, root).collect()}
    assert got == {i: (*(row[c] for c in ROW), row["__lsn"]) for i, row in mirror.items()}


def test_last_mark(spark):
    keys = [-5, 0, 3, 3, 9, 10, 99]
    frame = spark.createDataFrame([(k,) for k in keys], "key bigint")
    for marks in ([(0, 7), (4, 8), (10, 9)], [(1, 1)], []):
        got = value_at_or_before(frame, spark.createDataFrame(marks, "key bigint, value bigint"))
        want = [(k, max((m for m in marks if m[0] <= k), default=(0, 0))[1]) for k in keys]
        assert sorted(map(tuple, got.collect())) == want


def test_records_once(spark, folder):
    stored = spark.read.parquet(os.path.join(folder, "todo_topic_*.parquet"))
    rows = stored.select("key", F.col("value").alias("v")).collect()
    seen = {(bytes(r.key), r.v and bytes(r.v)) for r in rows if r.key is not None}
    names = ("once_1", work_folder(spark, "once"))
    for _ in range(2):  # the second run finds nothing new
        once = messages.stream_records_once(spark, folder, *names)
        assert once.count() == len(seen) + sum(r.key is None for r in rows)
    ids = Counter(str(int.from_bytes(key, "big", signed=True)) for key, _ in seen if len(key) == 8)
    assert Counter(r.id for r in once.collect() if r.id is not None) == ids
    spark.sql("DROP TABLE once_1")


def test_missing_records_are_published_once(spark, folder):
    gaps = {r.id for r in messages.created_event_gaps(spark, folder).collect() if r.status == "not_published"}
    live = {r.id: r for r in cdc.cdc_live_rows(spark, folder).collect()}
    topic = work_folder(spark, "topic")
    sent = messages.republish_missing_records(spark, folder, topic).collect()
    values = {int.from_bytes(r.key, "big", signed=True): json.loads(r.value) for r in sent}
    assert values.keys() == gaps & live.keys() and len(sent) == len(values)
    for i, value in values.items():
        dates = {c: str(live[i][c]) for c in ("start", "due") if live[i][c]}
        want = {c: live[i][c] for c in ("title", "description", "done", "id")} | {"dueDate": dates or None}
        assert value == {c: v for c, v in want.items() if v is not None}
    assert messages.republish_missing_records(spark, folder, topic).count() == 0


def test_purged_tables_keep_their_names(spark, sf_mid):
    names = ("purged_raw", "purged_parsed")
    source = jobs.stored_table_stream(spark, sf_mid, "todo_messages")
    root = work_folder(spark, "tables")
    messages.stream_to_tables(source, root, *names)
    gone = {r.id for r in cdc.cdc_deleted_rows(spark, sf_mid).collect()}
    topic = with_value_id(spark.read.parquet(f"{sf_mid}/todo_messages.parquet"))
    named = F.col("value_id").isin(*gone) | key_text(F.col("key")).isin(*map(str, gone))
    kept = topic.where(~F.coalesce(named, F.lit(False)))
    want = Counter(map(tuple, parsed_messages(kept).collect()))
    assert 0 < want.total() < topic.count()
    for _ in range(2):  # a second run removes nothing
        assert messages.purge_deleted_records(spark, sf_mid, *names).count() == want.total()
        assert Counter(map(tuple, spark.table(names[1]).collect())) == want
    messages.stream_to_tables(source, root, *names)  # the streams find nothing new
    assert [spark.table(name).count() for name in names] == [want.total()] * 2
    for name in names:
        spark.sql(f"DROP TABLE {name}")


def test_compacted_tables(spark, folder):
    names = ("compacted_raw", "compacted_parsed")
    parsed = messages.compact_message_tables(spark, folder, names)
    topic = spark.read.parquet(os.path.join(folder, "todo_topic_*.parquet"))
    assert Counter(map(tuple, parsed.collect())) == Counter(map(tuple, parsed_messages(topic).collect()))
    assert spark.table(names[0]).count() == topic.count()
    table = StreamedTable(spark, names[1])
    assert len(spark.table(names[1]).inputFiles()) == 1 and table.last_batch() == 3
    table.append(parsed, 3)  # a batch that the merged files hold
    table.compact(target_bytes=1000)
    assert len(spark.table(names[1]).inputFiles()) > 1
    assert spark.table(names[1]).count() == topic.count()
    for name in names:
        spark.sql(f"DROP TABLE {name}")
