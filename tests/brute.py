"""Plain-Python statements of the record rules, used to check the Spark jobs
line by line on small inputs."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re

WIRE = ("title", "description", "done", "dueDate", "id")
DATE_RE = re.compile(r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])$")


def wire_date(text):
    if text is None:
        return None, False
    if not isinstance(text, str) or not DATE_RE.fullmatch(text):
        return None, True
    y, m, d = int(text[:4]), int(text[5:7]), int(text[8:10])
    if y == 0:
        return None, True
    last = calendar.monthrange(y, m)[1]
    return dt.date(y, m, min(d, last)), False


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def decode(text):
    """(id, title, description, done, start, due, error) for one line."""
    bad = (None,) * 6 + ("malformed",)
    if text is None:
        return bad
    s = text.lstrip(" \t\r\n")
    try:
        obj, _ = json.JSONDecoder().raw_decode(s)
    except ValueError:
        return bad
    if not isinstance(obj, dict) or set(obj) - set(WIRE):
        return bad
    rid = obj.get("id")
    if rid is None:
        rid = 0
    elif isinstance(rid, bool):
        return bad
    elif isinstance(rid, str):
        if not re.fullmatch(r"-?[0-9]+", rid):
            return bad
        rid = int(rid)
    elif not isinstance(rid, int):
        return bad
    if not -(2**63) <= rid < 2**63:
        return bad
    done = obj.get("done")
    if isinstance(done, str):
        if done not in ("true", "false"):
            return bad
        done = done == "true"
    elif done is not None and not isinstance(done, bool):
        return bad
    start = due = None
    has_due = False
    if "dueDate" in obj:
        dd = obj["dueDate"]
        if not isinstance(dd, dict) or set(dd) - {"start", "due"}:
            return bad
        start, sbad = wire_date(_as_text(dd.get("start")))
        due, dbad = wire_date(_as_text(dd.get("due")))
        if sbad or dbad:
            return bad
        has_due = dd.get("due") is not None
    if start is not None and due is not None:
        done = start < due
    error = None if has_due else "missing_due"
    return (rid, _as_text(obj.get("title")), _as_text(obj.get("description")), done, start, due, error)


def blank(text):
    return text is None or all(ord(c) <= 0x20 for c in text)
