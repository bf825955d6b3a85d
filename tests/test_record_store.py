"""The record store run from its request stream, against a step-by-step version."""

from __future__ import annotations

import os
import re

import brute
import pytest
from pyspark.sql import functions as F

from stowline.plans.requests import answer_request_stream
from stowline.schemas import OPERATIONAL
from stowline.session import work_folder
from stowline.streaming.record_store import RecordStore


def answer_one_by_one(requests: list, rows: list) -> tuple[dict, dict]:
    """Status and id of each request, and the records that are left."""
    records = {r.id: (r.title, r.description, r.done, r.start, r.due) for r in rows}
    last, answers = max(records, default=0), {}
    for r in sorted(requests, key=lambda r: r.request_id):
        item = re.fullmatch(r"/todo/([0-9]+)", r.path)
        at = int(item[1]) if item else None
        _, title, description, done, start, due, error = brute.decode(r.body)
        status = 404
        if r.path == "/todo" and r.method == "POST":
            status = 406 if error == "malformed" else 201
            if status == 201:
                last += 1
                at = last
                records[at] = title, description, done, start, due
        elif r.path == "/todo" and r.method == "GET":
            status = 200 if records else 204
        elif at in records and r.method in ("GET", "PUT", "DELETE"):
            status = 200 if r.method == "GET" else 204
            if r.method == "DELETE":
                del records[at]
            elif r.method == "PUT" and error == "malformed":
                status = 406
            elif r.method == "PUT":
                dates = (start, due) if '"dueDate"' in r.body else records[at][3:]
                records[at] = title, description, done, *dates
        answers[r.request_id] = status, at
    return answers, records


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_answers(spark, data_root, name):
    folder, moved = os.path.join(data_root, name), work_folder(spark, "requests")
    requests = spark.read.parquet(f"{folder}/todo_requests.parquet")
    rows = spark.read.parquet(f"{folder}/todo_rows.parquet")
    rows.write.parquet(f"{moved}/todo_rows.parquet")
    want, left = answer_one_by_one(requests.collect(), rows.collect())
    cuts = [-1, *requests.approxQuantile("request_id", [0.3, 0.5], 0), float("inf")]
    root = work_folder(spark, "store")
    for low, high in zip(cuts, cuts[1:]):  # three runs, each with new requests
        part = requests.where((F.col("request_id") > low) & (F.col("request_id") <= high))
        part.coalesce(1).write.mode("append").parquet(f"{moved}/todo_requests.parquet")
        answers = answer_request_stream(spark, moved, root).collect()
    assert {r.request_id: (r.status, r.id) for r in answers} == want and len(answers) == len(want)
    store = RecordStore(spark, root, rows)
    got = {r.id: (r.title, r.description, r.done, r.start, r.due) for r in store.records.read().collect()}
    assert got == left
    store.apply(part, 2)  # a replayed batch changes nothing
    assert store.answers().count() == len(want)
    created = sorted(i for status, i in want.values() if status == 201)
    sent = spark.read.parquet(f"{root}/topic").select("key").collect()
    assert sorted(int.from_bytes(r.key, "big", signed=True) for r in sent) == created


def test_an_empty_store(spark):
    store = RecordStore(spark, work_folder(spark, "store"), spark.createDataFrame([], "id bigint, title string, description string, done boolean, start date, due date"))
    body = '{"title": "a"}'
    log = [("GET", "/todo", None), ("POST", "/todo", body), ("GET", "/todo", None), ("DELETE", "/todo/1", None), ("GET", "/todo", None), ("GET", "/todo/1", None)]
    rows = [(i, None, *request) for i, request in enumerate(log)]
    store.apply(spark.createDataFrame(rows, "request_id bigint, received_at timestamp, method string, path string, body string"), 0)
    assert [r.status for r in store.answers().orderBy("request_id").collect()] == [204, 201, 200, 204, 204, 404]


def test_waiting_requests_are_one_batch(spark):
    """Made-up requests in a file each, the last one's file first."""
    folder, root = work_folder(spark, "requests"), work_folder(spark, "store")
    spark.createDataFrame([], OPERATIONAL).write.parquet(f"{folder}/todo_rows.parquet")
    for i in reversed(range(4)):
        rows = [(i, None, "POST", "/todo", '{"title": "a"}')]
        frame = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, method string, path string, body string")
        frame.coalesce(1).write.mode("append").parquet(f"{folder}/todo_requests.parquet")
    answers = answer_request_stream(spark, folder, root).collect()
    assert {r.request_id: (r.status, r.id) for r in answers} == {i: (201, i + 1) for i in range(4)}
    assert RecordStore(spark, root, spark.createDataFrame([], OPERATIONAL)).answered.current_version() == 0
