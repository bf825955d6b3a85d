"""Jobs over captured database changes (``todo_changes``)."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.operators import cdc
from stowline.operators.numbering import number_rows
from stowline.operators.reconcile import rows_to_compare
from stowline.operators.records import ids_by_date, to_text_table
from stowline.schemas import TEXT_TABLE
from stowline.session import run_suffix, work_folder
from stowline.sinks.text_table import TextTable
from stowline.sources.delimited import load_dump_lines
from stowline.sources.tables import read_table
from stowline.streaming.versioned import VersionedTable

LIVE_COLUMNS = ("id", "title", "description", "done", "due", "start", "priority")
COMPARED_COLUMNS = ("description", "done", "due", "start", "title")


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "todo_changes")


def _rows_and_layout(spark: SparkSession, base_dir: str, keep=()):
    changes = _changes(spark, base_dir)
    layout = cdc.derive_layout(changes)
    return cdc.change_rows(changes, layout, keep=keep), layout


def _mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, layout = _rows_and_layout(spark, base_dir)
    return cdc.mirror(rows, layout)


def cdc_change_log(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Append-only history: one flattened row per distinct change event of
    every table in the listed source schemas.  A later run with the same ``root``
    adds the events that the history lacks."""
    root = root or work_folder(spark, "cdc_change_log")
    history = VersionedTable(spark, f"{root}/history")
    version = next_version(history)
    changes = _changes(spark, base_dir).withColumn("__event", F.struct(*cdc.EVENT_IDENTITY))
    if version:
        changes = changes.join(history.read_all().select("__event"), "__event", "left_anti")
    events = cdc.stage_by_source(changes, f"{root}/events/{run_suffix()}")
    history.commit(cdc.history_rows(events, keep=("__event",)).dropDuplicates(["__event"]), version)
    return history.read_all().drop("__event")


def cdc_mirror(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """One current row per key, deleted keys kept as flagged rows; written
    as the mirror table.  A later run with the same ``root`` goes on with it."""
    mirror = VersionedTable(spark, root or work_folder(spark, "cdc_mirror"))
    continue_mirror(mirror, *_rows_and_layout(spark, base_dir))
    return mirror.read()


def next_version(table: VersionedTable) -> int:
    last = table.current_version()
    return 0 if last is None else last + 1


def continue_mirror(mirror: VersionedTable, rows: DataFrame, layout: cdc.RowLayout) -> None:
    """Apply change rows to the last version of ``mirror``, as its next one."""
    version = next_version(mirror)
    mirror.commit(cdc.merge_mirror(mirror.read(), rows, layout), version)


def cdc_mirror_from_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mirror seeded with the operational table's rows as snapshot reads,
    with every captured change applied on top."""
    rows, layout = _rows_and_layout(spark, base_dir)
    seed = cdc.snapshot_seed(read_table(spark, base_dir, "todo_rows"), layout)
    changes = rows.select(*cdc.mirror_columns(layout))
    return cdc.mirror(seed.unionByName(changes), layout)


def cdc_live_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mirror's rows that are not deleted, as plain records."""
    return _mirror(spark, base_dir).filter(~F.col("__deleted")).select(*LIVE_COLUMNS)


def cdc_deleted_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys the mirror holds as deleted, with the time and position of the
    delete."""
    return _mirror(spark, base_dir).filter(F.col("__deleted")).select("id", "__source_ts_ms", "__lsn")


def due_date_groups_from_mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the mirror's live rows grouped by due date."""
    return ids_by_date(cdc_live_rows(spark, base_dir))


class CapturedTable(NamedTuple):
    server: str
    schema: str
    table: str
    layout: cdc.RowLayout


def captured_tables(
    events: DataFrame, schemas: tuple[str, ...] | None = None, namespace: str = "debezium", prefix: str = "debeziumcdc_"
) -> dict[str, CapturedTable]:
    """Every table that has ``events``, dealt by source (in ``schemas``, default: in
    any), by the name of its mirror, '<namespace>.<prefix><server>_<schema>_<table>'."""
    captured = events.select(*cdc.SOURCE_COLUMNS).distinct()
    layouts = cdc.derive_layouts(events.drop(*cdc.SOURCE_COLUMNS))
    return {
        f"{namespace}.{prefix}{server}_{schema}_{table}": CapturedTable(server, schema, table, layouts[schema, table])
        for server, schema, table in sorted(map(tuple, captured.collect()))  # one row per captured table
        if schemas is None or schema in schemas
    }


def write_mirrors(
    changes: DataFrame, root: str, tables: dict[str, CapturedTable] | None = None
) -> dict[str, VersionedTable]:
    """Mirror ``tables`` (default: every captured table), each as the next
    version of a table of its own under ``root``; returns these by name.
    Events that aren't dealt by source yet are dealt first.

    Each mirror has its own table's columns.  Keys without events, and mirrors
    without any, keep their last state."""
    dealt = set(cdc.SOURCE_COLUMNS) <= set(changes.columns)
    events = changes if dealt else cdc.stage_by_source(changes, f"{root}/events/{run_suffix()}")
    mirrors = {}
    for name, (server, schema, table, layout) in (tables or captured_tables(events)).items():
        if table == cdc.DEFAULT_TABLE:
            layout = cdc.with_declared(layout)
        rows = cdc.change_rows(cdc.events_of(events, schema, table, server), layout, (schema,), table=table)
        mirrors[name] = VersionedTable(events.sparkSession, f"{root}/{name}")
        continue_mirror(mirrors[name], rows, layout)
    return mirrors


def mirror_whole_database(
    spark: SparkSession, base_dir: str, snapshots: tuple[str, ...] = ("customer", "orders"), root: str | None = None
) -> DataFrame:
    """Capture a database in one run: tables in ``snapshots`` by their initial
    snapshot, the others by their change events.  Each gets its own mirror under
    ``root``; returns one row per mirror with its columns, key and row counts."""
    changes = _changes(spark, base_dir).select("key", "value")
    for table in snapshots:
        changes = changes.unionByName(cdc.snapshot_events(read_table(spark, base_dir, table), table, "opsdb"))
    root = root or work_folder(spark, "mirror_whole_database")
    events = cdc.stage_by_source(changes, f"{root}/events/{run_suffix()}")
    tables = captured_tables(events, cdc.DEFAULT_SCHEMAS)
    mirrors = write_mirrors(events, root, tables) if tables else {}
    kinds = "destination string, columns array<string>, key_columns array<string>"
    out = spark.createDataFrame([], f"{kinds}, live_rows bigint, deleted_rows bigint")
    for name, mirror in mirrors.items():
        layout = tables[name].layout
        counts = mirror.read().agg(
            F.count_if(~F.col("__deleted")).alias("live_rows"), F.count_if("__deleted").alias("deleted_rows")
        )
        columns = F.array(*map(F.lit, sorted(column for column, _, _ in layout.fields)))
        key = F.array(*map(F.lit, layout.key))
        out = out.union(counts.select(F.lit(name), columns, key, "live_rows", "deleted_rows"))
    return out


def cdc_routed_tables(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each source table's changes mirrored into its own destination table
    under ``root``; returns the rows of all that this run wrote."""
    changes = _changes(spark, base_dir)
    mirrors = write_mirrors(changes, root or work_folder(spark, "cdc_routed_tables"))
    layout = cdc.with_declared(None)
    columns = cdc.mirror_columns(layout)
    out = cdc.mirror(cdc.change_rows(changes.limit(0), layout), layout).select(F.lit("").alias("destination"), *columns)
    for name, mirror in mirrors.items():
        rows = mirror.read().withColumn("destination", F.lit(name))
        out = out.unionByName(rows, allowMissingColumns=True)
    return out


def cdc_schema_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each captured table's column lists and keys as its events carry them,
    with when each version was first and last seen.  A changed column type
    is refused."""
    changes = _changes(spark, base_dir)
    cdc.derive_layouts(changes)
    return cdc.schema_history(changes)


def cdc_out_of_order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes that arrived after a newer change of their key, which the
    mirror therefore ignores."""
    rows, _ = _rows_and_layout(spark, base_dir, keep=cdc.EVENT_IDENTITY)
    columns = ("id", "__lsn", "__op", "__source_ts_ms")
    events = cdc.distinct_events(rows.select(*cdc.EVENT_IDENTITY, *columns))
    return cdc.late_changes(events).select(
        "id", "__lsn", "__op", "__source_ts_ms", "partition", "offset", "newer_lsn"
    )


def cdc_record_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version that a record has had, with the time span in which it was
    current; a delete ends a version and starts none.

    Changes are numbered in order of (id, time, position) over all tasks, and
    each finds its successor by number, so no task orders a whole hot record."""
    rows, layout = _rows_and_layout(spark, base_dir, keep=cdc.EVENT_IDENTITY)
    events = cdc.distinct_events(rows).drop(*cdc.EVENT_IDENTITY)
    numbered = number_rows(events, ["id", *cdc.ORDER_COLUMNS], 0, "number")
    following = numbered.select(
        (F.col("number") - 1).alias("number"),
        F.col("id").alias("next_id"),
        F.col("__source_ts_ms").alias("next_ms"),
    )
    return (
        numbered.join(following, "number", "left")
        .filter(~F.col("__deleted"))
        .select(
            *layout.columns(),
            F.col("__source_ts_ms").alias("valid_from_ms"),
            F.when(F.col("next_id") == F.col("id"), F.col("next_ms")).alias("valid_to_ms"),
            "__lsn",
        )
    )


def _mirror_for_text_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mirror's columns that are copied to the text table, deleted rows included."""
    return _mirror(spark, base_dir).select("id", "description", F.col("done").cast("string").alias("done"), "title")


def mirror_copy_to_text_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every mirror row, deleted ones too, inserted into the tab-separated
    text table by the column list (id, description, done, title); the
    other columns are null.  Returns the inserted rows."""
    table = TextTable(spark, f"hive_todos_{run_suffix()}", work_folder(spark, "mirror_copy"), TEXT_TABLE)
    table.create()
    table.append(_mirror_for_text_table(spark, base_dir))
    return table.read()


def fill_text_table(spark: SparkSession, base_dir: str, new_id: int = 0, name: str = "hive_todos") -> DataFrame:
    """The text table ``name`` filled afresh: all dump rows, all mirror rows
    by column list and one literal row.  Returns a query on it by name."""
    table = TextTable(spark, name, work_folder(spark, "fill_text_table"), TEXT_TABLE)
    table.create()
    table.clear()
    table.append(to_text_table(load_dump_lines(read_table(spark, base_dir, "todo_dump_lines"))))
    table.append(_mirror_for_text_table(spark, base_dir))
    day = date(2023, 1, 1)
    table.insert_values(
        ["id", "description", "done", "due", "startdate", "title"], [(new_id, "string", "f", day, day, "string")]
    )
    return spark.sql(f"SELECT * FROM {name}")


def reconcile_mirror_with_operational(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every id where the mirror's live rows and the operational table
    differ: only in the mirror, only in the table, or in both with unequal
    columns (listed; nulls equal nulls).  Ranges of ids with equal checksums on
    both sides are left out before any row is joined."""
    sides = (cdc_live_rows(spark, base_dir), read_table(spark, base_dir, "todo_rows"))
    sides = rows_to_compare(*(side.select("id", *COMPARED_COLUMNS) for side in sides), "id", list(COMPARED_COLUMNS))
    live, table = (
        side.select("id", *[F.col(c).alias(f"{mark}_{c}") for c in COMPARED_COLUMNS]) for side, mark in zip(sides, "mt")
    )
    joined = live.withColumn("_m", F.lit(True)).join(table.withColumn("_t", F.lit(True)), "id", "full_outer")
    empty = F.array().cast("array<string>")
    diffs = F.concat(
        *[
            F.when(~F.col(f"m_{c}").eqNullSafe(F.col(f"t_{c}")), F.array(F.lit(c))).otherwise(empty)
            for c in COMPARED_COLUMNS
        ]
    )
    status = (
        F.when(F.col("_t").isNull(), F.lit("only_mirror"))
        .when(F.col("_m").isNull(), F.lit("only_table"))
        .when(F.size(diffs) > 0, F.lit("differs"))
    )
    return (
        joined.select("id", status.alias("status"), F.when(status == "differs", diffs).alias("diff_columns"))
        .filter(F.col("status").isNotNull())
    )
