"""Round trips through the stores keep every row, blanks, newlines, backslashes
and Unicode included."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from stowline.plans import messages, rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _input(spark, base):
    return spark.read.parquet(os.path.join(base, "todo_rows.parquet")).collect()


def _done(r):
    return r.start < r.due if r.start is not None and r.due is not None else r.done


def test_jsonl_store_round_trip(spark, base):
    want = Counter((r.id, r.title, r.description, _done(r), r.start, r.due) for r in _input(spark, base))
    got = Counter(tuple(r) for r in rows.jsonl_store_round_trip(spark, base).collect())
    assert got == want


def test_lake_table_round_trip_reports_missing_required(spark, base):
    src = _input(spark, base)
    want = Counter(
        (r.id, r.title, r.description, _done(r), r.start, r.due) for r in src if r.title is not None and r.done is not None
    )
    got = Counter(tuple(r) for r in rows.lake_table_round_trip(spark, base).collect())
    assert got == want


def test_dump_round_trip_changes_nothing(spark, base):
    assert rows.dump_round_trip_diff(spark, base).count() == 0


def test_clear_text_table_keeps_an_empty_table(spark, base):
    df = rows.clear_text_table(spark, base)
    assert df.count() == 0
    assert df.columns == ["id", "description", "done", "due", "startdate", "title"]


def test_published_values_decode_back(spark, base):
    src = {r.id: r for r in _input(spark, base)}
    for r in rows.publish_record_table(spark, base).collect():
        rid = int.from_bytes(bytes(r.key), "big", signed=True)
        obj = json.loads(r.value)
        assert list(obj) == [k for k in ("title", "description", "done", "dueDate", "id") if k in obj]
        assert obj["id"] == rid and obj.get("title") == src[rid].title and obj.get("description") == src[rid].description


def test_registered_tables_count_stored_rows(spark, base):
    counts = {r.table_name: r.row_count for r in messages.register_lake_tables(spark, base).collect()}
    n = spark.read.parquet(os.path.join(base, "todo_messages.parquet")).count()
    assert counts["spark_messages"] == n and counts["spark_todos"] == n
    assert counts["debezium_todos"] > 0


def test_missing_store_reads_as_no_rows(spark):
    from stowline.session import work_folder
    from stowline.sources.jsonl import read_store

    missing = work_folder(spark, "never_written")
    df = read_store(spark, missing)
    assert df.count() == 0
    assert "error" in df.columns
