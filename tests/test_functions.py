"""Column functions on small made-up rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stowline.functions.dates import parse_wire_date
from stowline.functions.keys import decode_key, encode_key, key_status
from stowline.functions.text import escape_dump_field, is_blank, unescape_dump_field


def test_keys_round_trip(spark):
    ids = [0, 1, 49, 200, -1, 2147483647, -2147483648, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    rows = df.select("id", encode_key(F.col("id")).alias("k")).select("id", "k", decode_key(F.col("k")).alias("back")).collect()
    assert all(r.id == r.back and len(r.k) == 8 for r in rows)
    assert bytes(rows[4].k) == b"\xff" * 8


def test_key_status(spark):
    df = spark.createDataFrame([(None,), (bytearray(b"123"),), (bytearray(8),)], "k binary")
    assert [r.s for r in df.select(key_status(F.col("k")).alias("s")).collect()] == ["null", "bad_length", "ok"]


def test_wire_dates_clamp_and_reject(spark):
    texts = ["2025-02-30", "2024-02-30", "2025-04-31", "2025-13-01", "2025-5-7", "2025-01-32", None, "2025-06-30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_wire_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2025, 2, 28), dt.date(2024, 2, 29), dt.date(2025, 4, 30), None, None, None, None, dt.date(2025, 6, 30)]


def test_dump_escapes_round_trip(spark):
    # Made-up awkward text: backslashes, escapes written literally, controls.
    texts = ["a\tb\nc\rd", "\\N", "back\\slash\\t", "\\\\n", "", "  ", "tab\\\there", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", unescape_dump_field(escape_dump_field(F.col("t"))).alias("back")).collect()
    assert all(r.t == r.back for r in rows)
    escaped = df.select(escape_dump_field(F.col("t")).alias("e")).collect()
    assert all(e.e is None or ("\t" not in e.e and "\n" not in e.e) for e in escaped)


def test_blank(spark):
    texts = [None, "", " \t\n", " ", "x", " "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.b for r in df.select(is_blank(F.col("t")).alias("b")).collect()] == [True, True, True, False, False, False]
