"""Plan checks and generated-input properties."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowline.functions.records import encode_record
from stowline.operators.decode import decode_json


# Made-up records: arbitrary Unicode text with controls, quotes and
# backslashes, dates on both sides of each other, any 64-bit id.
texts = st.one_of(st.none(), st.text(max_size=40))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)))
records = st.lists(
    st.tuples(st.integers(min_value=-(2**63), max_value=2**63 - 1), texts, texts, st.one_of(st.none(), st.booleans()), dates, dates),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None)
@given(records)
def test_decoding_undoes_encoding(spark, batch):
    df = spark.createDataFrame(batch, "id bigint, title string, description string, done boolean, start date, due date")
    encoded = df.select(
        "id",
        "title",
        "description",
        "done",
        "start",
        "due",
        encode_record(F.col("title"), F.col("description"), F.col("done"), F.col("start"), F.col("due"), F.col("id")).alias("json"),
    )
    source = ["id", "title", "description", "done", "start", "due"]
    renamed = encoded.select(*[F.col(c).alias(f"src_{c}") for c in source], "json")
    decoded = decode_json(renamed, "json", [f"src_{c}" for c in source])
    for r in decoded.collect():
        assert r.error in (None, "missing_due")
        assert (r.id, r.title, r.description, r.start, r.due) == (r.src_id, r.src_title, r.src_description, r.src_start, r.src_due)
        want_done = r.src_start < r.src_due if r.src_start is not None and r.src_due is not None else r.src_done
        assert r.done == want_done
