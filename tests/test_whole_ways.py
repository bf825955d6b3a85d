"""Jobs that carry records through several tables, against plain-Python
versions over the stored tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from stowline.operators import cdc as ops
from stowline.plans import cdc, messages, requests, rows
from stowline.schemas import OPERATIONAL, OPERATIONAL_COLUMNS
from stowline.session import work_folder
from stowline.sinks.files import recreate_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_requests_reach_the_parsed_table(spark, base):
    def text(value):
        return None if value is None else str(value).lower() if isinstance(value, bool) else str(value)

    created = requests.create_records_with_ids(spark, base).collect()
    want = Counter(
        (str(r.id), r.description, text(r.done), text(r.due), text(r.start), r.title) for r in created
    )
    got = messages.requests_to_lake_tables(spark, base)
    assert got.columns == ["id", "description", "done", "due", "startdate", "title"]
    assert bag(got) == want and want


def test_created_records_join_the_operational_table(spark, base):
    table = work_folder(spark, "operational")
    stored = spark.read.parquet(os.path.join(base, "todo_rows.parquet")).select(*OPERATIONAL_COLUMNS)
    stored.write.parquet(table)
    events = requests.create_and_publish_records(spark, base, table).count()
    assert spark.read.parquet(table).count() == stored.count() + events


def test_every_table_of_a_database_has_its_mirror(spark, base):
    got = {r.destination.rsplit("_", 1)[1]: r for r in cdc.mirror_whole_database(spark, base).collect()}
    assert sorted(got) == ["customer", "orders", "todos"]
    for name in ("customer", "orders"):
        table = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
        assert (got[name].columns, got[name].key_columns) == (sorted(table.columns), table.columns[:1])
        assert (got[name].live_rows, got[name].deleted_rows) == (table.count(), 0)
    flags = Counter(r["__deleted"] for r in cdc.cdc_mirror(spark, base).collect())
    assert (got["todos"].live_rows, got["todos"].deleted_rows) == (flags[False], flags[True])
    assert got["todos"].key_columns == ["id"] and "priority" in got["todos"].columns


def test_a_snapshot_keeps_values_and_types(spark):
    rows = [
        (1, 'a "b" \\ \n é', 0.1, dt.date(1969, 12, 31), dt.datetime(1969, 12, 31, 23, 59, 59, 999999), True),
        (2, None, None, None, None, None),
        (3, "", -1e300, dt.date(2024, 2, 29), dt.datetime(2024, 3, 31, 2, 30, 0, 1), False),
    ]  # the last time does not exist in parts of Europe
    table = spark.createDataFrame(rows, "k int, s string, d double, day date, at timestamp_ntz, b boolean")
    root = work_folder(spark, "snapshot")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        (mirror,) = cdc.write_mirrors(ops.snapshot_events(table, "things", "srv"), root).values()
        got = mirror.read().select(*table.columns)
        assert [f.dataType for f in got.schema] == [f.dataType for f in table.schema]
        assert sorted(map(tuple, got.collect())) == rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_text_table_is_filled_and_queried_by_name(spark, base):
    day = dt.date(2023, 1, 1)
    want = Counter([(-3, "string", "f", day, day, "string")])
    for r in rows.load_dump_files(spark, base).collect():
        want[r.id, r.description, {True: "t", False: "f", None: None}[r.done], r.due, r.start, r.title] += 1
    want += bag(cdc.mirror_copy_to_text_table(spark, base))
    for _ in range(2):
        assert bag(cdc.fill_text_table(spark, base, new_id=-3)) == want
    assert spark.sql("SELECT count(*) FROM hive_todos").first()[0] == want.total()


def test_file_store_is_replaced_not_added_to(spark, base):
    want = bag(spark.read.parquet(os.path.join(base, "todo_rows.parquet")).select(*OPERATIONAL_COLUMNS))
    for _ in range(2):
        assert bag(rows.reload_file_store(spark, base, "test_record_store")) == want
    recreate_table(spark, "test_record_store", OPERATIONAL, work_folder(spark, "record_store"))
    assert spark.table("test_record_store").count() == 0
