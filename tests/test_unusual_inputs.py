"""Jobs on inputs that stored tables rarely hold: several captured tables,
missing columns, failed neighbours, retried batches.  All events and lines are
made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from stowline.operators import cdc
from stowline.plans.capture import cdc_stream_upsert
from stowline.plans.cdc import cdc_change_log, cdc_live_rows, cdc_mirror, cdc_routed_tables, write_mirrors
from stowline.session import work_folder
from stowline.streaming import jobs
from stowline.streaming.versioned import VersionedTable

EVENT = "key string, value string, topic string, partition int, offset bigint"
TODO = {"id": "int64", "title": "string", "done": "boolean"}


def event(offset: int, row: dict, columns: dict = TODO, table: str = "todos", op: str = "c") -> tuple:
    fields = [{"field": name, "type": kind} for name, kind in columns.items()]
    schema = {"fields": [{"field": "before", "fields": fields}, {"field": "after", "fields": fields}]}
    source = {"name": "srv", "db": "d", "schema": "public", "table": table, "ts_ms": offset, "lsn": offset}
    payload = {"before": row if op == "d" else None, "after": None if op == "d" else row, "source": source, "op": op}
    key = {"schema": {"fields": [{"field": "id", "type": "int64"}]}, "payload": {"id": row["id"]}}
    return json.dumps(key), json.dumps({"schema": schema, "payload": payload}), "t", 0, offset


def store(spark, events: list[tuple]) -> str:
    folder = work_folder(spark, "unusual")
    spark.createDataFrame(events, EVENT).write.parquet(f"{folder}/todo_changes.parquet")
    return folder


def test_declared_columns_exist_before_any_event_has_them(spark):
    folder = store(spark, [event(1, {"id": 1, "title": "a", "done": True})])
    (row,) = cdc_live_rows(spark, folder).collect()
    assert (row.id, row.title, row.done, row.due, row.priority) == (1, "a", True, None, None)


def test_no_events(spark):
    folder = store(spark, [])
    assert cdc_mirror(spark, folder).columns == cdc_routed_tables(spark, folder).columns[1:]
    assert cdc_mirror(spark, folder).count() == cdc_routed_tables(spark, folder).count() == 0


def test_tables_may_share_a_column_name_with_different_types(spark):
    users = {"id": "int64", "done": "string", "mail": "string"}
    events = [
        event(1, {"id": 1, "title": "a", "done": True}),
        event(2, {"id": 1, "done": "yes", "mail": "m"}, users, "users"),
    ]
    folder = store(spark, events)
    assert [r.title for r in cdc_mirror(spark, folder).collect()] == ["a"]
    root = work_folder(spark, "mirrors")
    mirrors = write_mirrors(spark.read.parquet(f"{folder}/todo_changes.parquet"), root)
    assert sorted(mirrors) == ["debezium.debeziumcdc_srv_public_todos", "debezium.debeziumcdc_srv_public_users"]
    later = spark.createDataFrame([event(3, {"id": 2, "title": "b", "done": False})], EVENT)
    write_mirrors(later, root)  # users got no events and keeps its state
    (user,) = mirrors["debezium.debeziumcdc_srv_public_users"].read().collect()
    assert (user.done, user.mail) == ("yes", "m")


def test_mirrors_keep_keys_without_new_events(spark):
    root = work_folder(spark, "mirrors")
    rich = TODO | {"mail": "string"}
    first = [event(n, {"id": n, "title": "old", "done": True, "mail": "m"}, rich) for n in (1, 2, 3)]
    later = [event(4, {"id": 2, "title": "new", "done": True}), event(0, {"id": 3, "title": "late", "done": True})]
    for events in (first, later, later):
        (mirror,) = write_mirrors(spark.createDataFrame(events, EVENT), root).values()
        rows = {r.id: (r.title, r.mail) for r in mirror.read().collect()}
    assert rows == {1: ("old", "m"), 2: ("new", None), 3: ("old", "m")}
    for name in ("before", "after"):  # a snapshot taken again
        snapshot = spark.createDataFrame([(1, name)], "id bigint, name string")
        (mirror,) = write_mirrors(cdc.snapshot_events(snapshot, "things", "srv"), root).values()
        assert [r.name for r in mirror.read().collect()] == [name]


def test_history_holds_every_captured_table(spark):
    users = {"id": "int32", "done": "string", "topic": "string"}
    user = event(2, {"id": 7, "done": "yes", "topic": "m"}, users, "users")
    folder = store(spark, [event(1, {"id": 1, "title": "a", "done": True}), user, user])
    todo, user = cdc_change_log(spark, folder).orderBy("__lsn").collect()
    assert (todo.id, todo.title, todo.done, todo["__table"], todo.topic) == (1, "a", True, "todos", None)
    assert (user.id, user.done, user.public_users_done, user["__table"], user.topic) == (7, None, "yes", "users", "m")


def test_a_type_change_within_a_table_is_refused(spark):
    events = [event(1, {"id": 1}, TODO), event(2, {"id": 1}, TODO | {"done": "string"})]
    with pytest.raises(ValueError, match="done"):
        cdc.derive_layouts(spark.createDataFrame(events, EVENT))


def test_stream_whose_first_batch_has_only_tombstones(spark):
    folder, root = work_folder(spark, "unusual"), work_folder(spark, "mirror")
    for batch in ([("{}", None, "t", 0, 1)], [event(2, {"id": 5, "title": "x", "done": None})]):
        spark.createDataFrame(batch, EVENT).coalesce(1).write.mode("append").parquet(f"{folder}/todo_changes.parquet")
        mirror = cdc_stream_upsert(spark, folder, root=root)
        assert [(r.id, r.title) for r in mirror.collect()] == ([(5, "x")] if batch[0][1] else [])


def test_readers_keep_their_version_when_a_batch_is_retried(spark):
    table = VersionedTable(spark, work_folder(spark, "versions"))
    table.commit(spark.range(3), 0)
    opened = table.read()
    table.commit(spark.range(7), 0)  # the retry of a committed batch
    assert opened.count() == table.read().count() == 3


def message_stream(spark, count: int):
    folder = work_folder(spark, "topic")
    rows = spark.range(count).selectExpr("CAST(id AS STRING) AS key", "concat('value ', id) AS value")
    rows.coalesce(1).write.parquet(folder)
    return jobs.topic_stream(spark, folder, rows.schema)


def test_another_failed_stream_has_no_effect(spark):
    def fail(batch, batch_id):
        raise RuntimeError("made to fail")

    root = work_folder(spark, "streams")
    bad = message_stream(spark, 1).writeStream.foreachBatch(fail).option("checkpointLocation", f"{root}/bad").start()
    with pytest.raises(Exception, match="made to fail"):
        bad.awaitTermination()
    good = jobs.append_to_files(message_stream(spark, 2), f"{root}/out", f"{root}/good", jobs.AVAILABLE_NOW)
    jobs.await_fan_out([good])
    assert spark.read.parquet(f"{root}/out").count() == 2


def test_every_row_of_a_batch_is_printed(spark, capfd):
    root = work_folder(spark, "console")
    jobs.print_batches(message_stream(spark, 57), f"{root}/rows", f"{root}/log", jobs.AVAILABLE_NOW).awaitTermination()
    printed = capfd.readouterr().out
    assert all(f"{i}\tvalue {i}\n" in printed for i in range(57))


def test_long_values_are_printed_short_and_kept_whole(spark, capfd):
    root, long = work_folder(spark, "console"), "é" * 61
    rows = spark.createDataFrame([(1, long), (2, None), (3, long[1:])], "id int, text string")
    rows.withColumn("raw", F.unhex(F.lit("41FF"))).write.parquet(f"{root}/topic")
    stream = jobs.topic_stream(spark, f"{root}/topic", spark.read.parquet(f"{root}/topic").schema)
    jobs.print_batches(stream, f"{root}/rows", f"{root}/log", jobs.AVAILABLE_NOW).awaitTermination()
    printed = capfd.readouterr().out
    assert all(f"{line}\tA\ufffd\n" in printed for line in (f"1\t{long[:57]}...", "2\tNone", f"3\t{long[1:]}"))
    assert {r.text for r in spark.read.parquet(f"{root}/rows").collect()} == {long, None, long[1:]}
