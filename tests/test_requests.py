"""Request-log jobs against plain-Python replays of the request rules."""

from __future__ import annotations

import os
import re

import pytest

import brute
from stowline.plans import requests

ITEM = re.compile(r"^/todo/([0-9]+)$")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    reqs = spark.read.parquet(os.path.join(base, "todo_requests.parquet")).collect()
    rows = {r.id: r.asDict() for r in spark.read.parquet(os.path.join(base, "todo_rows.parquet")).collect()}
    return base, reqs, rows


def _ordered(reqs):
    return sorted(reqs, key=lambda r: (r.received_at, r.request_id))


def test_create_ids_are_consecutive(spark, case):
    base, reqs, rows = case
    last = max(rows) if rows else 0
    creates = [r for r in _ordered(reqs) if r.method == "POST" and r.path == "/todo" and brute.decode(r.body)[-1] != "malformed"]
    want = {r.request_id: last + i + 1 for i, r in enumerate(creates)}
    got = {r.request_id: r.id for r in requests.create_records_with_ids(spark, base).collect()}
    assert got == want


def _patches(reqs):
    out = []
    for r in _ordered(reqs):
        m = ITEM.match(r.path or "")
        if r.method == "PUT" and m:
            rec = brute.decode(r.body)
            if rec[-1] != "malformed":
                out.append((int(m.group(1)), r, rec))
    return out


def test_updates_follow_patch_rules(spark, case):
    base, reqs, rows = case
    want = {k: dict(v) for k, v in rows.items()}
    for rid, r, rec in _patches(reqs):
        if rid not in want:
            continue
        row = want[rid]
        row["title"], row["description"], row["done"] = rec[1], rec[2], rec[3]
        if _has_due_date(r.body):
            row["start"], row["due"] = rec[4], rec[5]
    got = {r.id: r.asDict() for r in requests.update_records_by_key(spark, base).collect()}
    assert got == want
    unmatched = {(r.request_id, r.id) for r in requests.unmatched_update_keys(spark, base).collect()}
    assert unmatched == {(r.request_id, rid) for rid, r, _ in _patches(reqs) if rid not in rows}


def _has_due_date(body):
    import json

    try:
        obj, _ = json.JSONDecoder().raw_decode(body.lstrip(" \t\r\n"))
    except (ValueError, AttributeError):
        return False
    return isinstance(obj, dict) and isinstance(obj.get("dueDate"), dict)


def test_create_validation(spark, case):
    base, reqs, _ = case
    want = {}
    for r in reqs:
        if r.method != "POST" or r.path != "/todo":
            continue
        rec = brute.decode(r.body)
        if rec[-1] == "malformed":
            want[r.request_id] = ["malformed"]
            continue
        reasons = [n for n, t in (("blank_title", rec[1]), ("blank_description", rec[2])) if brute.blank(t)]
        if reasons:
            want[r.request_id] = reasons
    got = {r.request_id: list(r.reasons) for r in requests.validate_create_requests(spark, base).collect()}
    assert got == want


def test_replay_without_deletes_or_late_updates_matches_updates(spark, case):
    base, reqs, rows = case
    replayed = {r.id: r.asDict() for r in requests.request_log_replay(spark, base).collect()}
    deleted = {int(ITEM.match(r.path).group(1)) for r in reqs if r.method == "DELETE" and ITEM.match(r.path or "")}
    created = {r.id for r in requests.create_records_with_ids(spark, base).collect()}
    assert set(replayed) == (set(rows) | created) - deleted


def test_replay_matches_step_by_step_replay(spark, case):
    base, reqs, rows = case
    state = {k: dict(v) for k, v in rows.items()}
    next_id = (max(rows) if rows else 0) + 1
    for r in _ordered(reqs):
        m = ITEM.match(r.path or "")
        if r.method == "POST" and r.path == "/todo":
            rec = brute.decode(r.body)
            if rec[-1] == "malformed":
                continue
            state[next_id] = {"id": next_id, "title": rec[1], "description": rec[2], "done": rec[3], "start": rec[4], "due": rec[5]}
            next_id += 1
        elif r.method == "PUT" and m and int(m.group(1)) in state:
            rec = brute.decode(r.body)
            if rec[-1] == "malformed":
                continue
            row = state[int(m.group(1))]
            row["title"], row["description"], row["done"] = rec[1], rec[2], rec[3]
            if _has_due_date(r.body):
                row["start"], row["due"] = rec[4], rec[5]
        elif r.method == "DELETE" and m:
            state.pop(int(m.group(1)), None)
    got = {r.id: r.asDict() for r in requests.request_log_replay(spark, base).collect()}
    assert got == state
