"""Table operations on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from stowline.operators.requests import find_by_key, find_by_keys
from stowline.schemas import TEXT_TABLE
from stowline.session import work_folder
from stowline.sinks.text_table import TextTable


def test_text_table_insert_values_and_clear(spark):
    table = TextTable(spark, "t", work_folder(spark, "test_text_table"), TEXT_TABLE)
    table.create()
    # Made-up rows with awkward text: tab, newline, a literal \N and blanks.
    table.insert_values(
        ["id", "description", "done", "due", "startdate", "title"],
        [(7, "a\tb\nc", "f", dt.date(2023, 1, 1), dt.date(2023, 1, 1), "\\N"), (8, None, None, None, None, " ")],
    )
    table.insert_values(["id", "title"], [(9, "only title")])
    got = sorted(table.read().collect())
    assert [tuple(r) for r in got] == [
        (7, "a\tb\nc", "f", dt.date(2023, 1, 1), dt.date(2023, 1, 1), "\\N"),
        (8, None, None, None, None, " "),
        (9, None, None, None, None, "only title"),
    ]
    table.clear()
    assert table.read().count() == 0
    table.insert_values(["id"], [(10,)])
    assert [r.id for r in table.read().collect()] == [10]


def test_find_by_key_pushes_the_filter(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "todo_rows.parquet"))
    some = rows.select("id").first().id
    assert [r.id for r in find_by_key(rows, some).collect()] == [some]
    assert find_by_key(rows, -5).count() == 0
    plan = find_by_key(rows, some)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), EqualTo(id," in plan
    keys = spark.createDataFrame([(some,), (some,), (-5,)], "id bigint")
    assert [r.id for r in find_by_keys(rows, keys).collect()] == [some]
