"""Loading new store files, the text table across sessions, and comparing ranges.
All rows are made up for the tests, or stored ones."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from stowline.operators.reconcile import rows_to_compare
from stowline.schemas import TEXT_TABLE
from stowline.session import work_folder
from stowline.sinks.text_table import TextTable
from stowline.streaming.jobs import AVAILABLE_NOW
from stowline.streaming.line_store import load_new_files, quarantined_lines


def test_each_store_file_is_loaded_once(spark):
    good, bad = '{"id":%d,"title":"a","description":"b","done":true}', '{"id":'
    store, root = work_folder(spark, "store"), work_folder(spark, "load")
    for run in range(3):
        lines = [good % run, bad, good % run]  # a repeated line is a record of its own
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").text(store)
        load_new_files(spark, store, "loaded_lines", root, AVAILABLE_NOW).awaitTermination()
        assert Counter(r.id for r in spark.table("loaded_lines").collect()) == {n: 2 for n in range(run + 1)}
    rejected = quarantined_lines(spark, root).collect()
    assert [(r.value, r.reasons) for r in rejected] == [(bad, ["malformed"])] * 3
    assert len({r.file_name for r in rejected}) == 3
    spark.sql("DROP TABLE loaded_lines")


def test_other_sessions_see_the_text_table(spark):
    texts = [None, "", "\\N", "N", "tab\there", "line\nbreak\r", "\\t \\\\n \\", " é😀 ", "'quote' \"two\""]
    rows = [(i, text, "t", None, None, text) for i, text in enumerate(texts)]
    table = TextTable(spark, "shared_todos", work_folder(spark, "text_table"), TEXT_TABLE)
    table.create()
    other = spark.newSession()
    assert other.table("shared_todos").count() == 0
    table.append(spark.createDataFrame(rows, TEXT_TABLE))
    got = other.sql("SELECT * FROM shared_todos ORDER BY id")
    assert got.schema == TEXT_TABLE and [tuple(r) for r in got.collect()] == rows
    assert sorted(map(tuple, table.read().collect())) == rows
    table.clear()
    assert other.table("shared_todos").count() == 0
    spark.sql("DROP VIEW shared_todos")


def test_only_unequal_ranges_are_compared(spark):
    left = spark.range(-5000, 50_000).select("id", F.lit(None).cast("string").alias("a"), F.col("id").cast("string").alias("b"))
    swapped = left.select("id", F.when(F.col("id") == 9000, F.col("b")).alias("a"), F.when(F.col("id") != 9000, F.col("b")).alias("b"))
    right = swapped.where("id != -3").union(left.where("id = 40000"))
    ids = [{r.id >> 12 for r in side.collect()} for side in rows_to_compare(left, right, "id", ["a", "b"])]
    assert ids == [{-1, 9000 >> 12, 40_000 >> 12}] * 2
    assert not any(side.count() for side in rows_to_compare(left, left.repartition(7), "id", ["a", "b"]))
