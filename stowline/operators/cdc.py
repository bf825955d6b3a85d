"""Change data capture: captured row changes to history and mirror tables.

An event is a JSON key and value, each carrying its schema.  The value's
payload holds the row images ``before`` and ``after``, the ``source``
position (``ts_ms``, ``lsn``, ``db``, ``schema``, ``table``, ``name``) and
``op``: ``r`` (snapshot read), ``c``, ``u`` or ``d``.  A null value is the
tombstone that follows a delete.

The mirror keeps one row per key: the change with the greatest source time,
ties broken by log position.  It is computed as one ``max`` over a struct
ordered by (time, position), so arrival order, batch boundaries and replayed
batches cannot change it, and partial aggregation absorbs hot keys.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowline.session import session_setting

# Primitive types of the change events' schemas and their Spark types.
CONNECT_TYPES = {
    "int8": T.ByteType(),
    "int16": T.ShortType(),
    "int32": T.IntegerType(),
    "int64": T.LongType(),
    "float32": T.FloatType(),
    "float64": T.DoubleType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
    "bytes": T.BinaryType(),
}
INTEGERS = (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType())  # narrow to wide
# Logical type name of a date carried as days since 1970.
DAYS_SINCE_EPOCH = "io.debezium.time.Date"
# The same for a timestamp without time zone, as microseconds since 1970.
MICROS_SINCE_EPOCH = "io.debezium.time.MicroTimestamp"
DAY_MICROS = 86_400_000_000
# Columns that lead the mirror, in this order; other row columns follow in
# the order the events list them.
LEADING_COLUMNS = ("id", "title", "description", "done", "due", "start")
METADATA_COLUMNS = ("__op", "__table", "__source_ts_ms", "__db", "__deleted", "__lsn")
ORDER_COLUMNS = ("__source_ts_ms", "__lsn")
DEFAULT_SCHEMAS = ("public",)
DEFAULT_TABLE = "todos"
# Columns that the default table's mirror always has, events or not.
DECLARED_FIELDS = (
    ("id", "int64", None),
    ("title", "string", None),
    ("description", "string", None),
    ("done", "boolean", None),
    ("due", "int32", DAYS_SINCE_EPOCH),
    ("start", "int32", DAYS_SINCE_EPOCH),
    ("priority", "int32", None),
)
EVENT_IDENTITY = ("topic", "partition", "offset")

_FIELD = "STRUCT<field: STRING, type: STRING, optional: BOOLEAN, name: STRING>"
_SCHEMA_ONLY = (
    f"schema STRUCT<fields: ARRAY<STRUCT<field: STRING, fields: ARRAY<{_FIELD}>>>>"
)
_KEY_SCHEMA_ONLY = f"schema STRUCT<fields: ARRAY<{_FIELD}>>"
_SOURCE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("txId", T.LongType()),
        T.StructField("snapshot", T.StringType()),
    ]
)


@dataclass(frozen=True)
class RowLayout:
    """Columns of the captured table as its events describe them."""

    fields: tuple[tuple[str, str, str | None], ...]  # (name, connect type, logical name)
    key: tuple[str, ...]

    def image_type(self) -> T.StructType:
        return T.StructType([T.StructField(n, CONNECT_TYPES.get(t, T.StringType())) for n, t, _ in self.fields])

    def columns(self) -> list[str]:
        names = [n for n, _, _ in self.fields]
        return [c for c in LEADING_COLUMNS if c in names] + [c for c in names if c not in LEADING_COLUMNS]

    def column(self, image: Column, name: str) -> Column:
        _, _, logical = next(f for f in self.fields if f[0] == name)
        value = image[name]
        if logical == DAYS_SINCE_EPOCH:
            return F.date_from_unix_date(value)
        if logical == MICROS_SINCE_EPOCH:
            day = F.date_from_unix_date(F.floor(value / DAY_MICROS).cast("int")).cast("timestamp_ntz")
            seconds = F.pmod(value, F.lit(DAY_MICROS)).cast("decimal(18,0)") / F.lit(1_000_000)
            return day + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
        return value


def without_tombstones(changes: DataFrame) -> DataFrame:
    """Drop the null-valued messages that follow deletes, before parsing."""
    return changes.filter(F.col("value").isNotNull())


def distinct_events(changes: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered batches count once."""
    return changes.dropDuplicates(list(EVENT_IDENTITY))


SOURCE_COLUMNS = ("source_server", "source_schema", "source_table")
# A task keeps the files of so many source tables open at once.  Each buffers one row
# group, so together they hold no more than one file with Parquet's usual 128 MB.
OPEN_FILES = 8
ROW_GROUP_BYTES = (128 << 20) // OPEN_FILES


def stage_by_source(changes: DataFrame, path: str) -> DataFrame:
    """The events written to ``path``, tombstones left out, in a partition for each
    source table.  Each table's job then reads and parses its own events only.

    Events go straight to their table's file, as sorting them by table would hold
    all of a task's events with their schemas.  Only a task that meets more than
    ``OPEN_FILES`` tables sorts what is left."""
    source = F.from_json("value", "payload STRUCT<source: STRUCT<name: STRING, schema: STRING, table: STRING>>")
    named = [source["payload"]["source"][part].alias(c) for part, c in zip(("name", "schema", "table"), SOURCE_COLUMNS)]
    dealt = without_tombstones(changes).select(*changes.columns, *named)
    with session_setting(changes.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
        dealt.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(*SOURCE_COLUMNS).parquet(path)
    return changes.sparkSession.read.schema(dealt.schema).parquet(path)


def events_of(events: DataFrame, schema: str, table: str, server: str | None = None) -> DataFrame:
    """One source table's events out of those that ``stage_by_source`` has dealt."""
    own = events.where((F.col("source_schema") == schema) & (F.col("source_table") == table))
    return (own if server is None else own.where(F.col("source_server") == server)).drop(*SOURCE_COLUMNS)


def event_schemas(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per event: the columns in ``keep``, source schema and table, source time, the row columns (as
    listed by the value schema's row struct) with their types, and the key
    columns."""
    value_schema = F.from_json(F.col("value"), _SCHEMA_ONLY)["schema"]["fields"]
    key_schema = F.from_json(F.col("key"), _KEY_SCHEMA_ONLY)["schema"]["fields"]
    source = F.from_json(F.col("value"), f"payload STRUCT<source: {_SOURCE.simpleString()}>")["payload"]["source"]
    row_struct = F.filter(value_schema, lambda f: f["field"].isin("after", "before"))
    return changes.select(
        *keep,
        source["schema"].alias("source_schema"),
        source["table"].alias("source_table"),
        source["ts_ms"].alias("ts_ms"),
        F.get(row_struct, 0)["fields"].alias("row_fields"),
        F.transform(key_schema, lambda f: f["field"]).alias("key_columns"),
    )


def schema_history(changes: DataFrame) -> DataFrame:
    """One row per (source schema, table, column list): key columns, first
    and last source time, and the number of events with that schema."""
    events = distinct_events(event_schemas(without_tombstones(changes), EVENT_IDENTITY))
    return (
        events.withColumn("columns", F.transform("row_fields", lambda f: f["field"]))
        .groupBy("source_schema", "source_table", "columns")
        .agg(
            F.min("key_columns").alias("key_columns"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def derive_layouts(changes: DataFrame) -> dict[tuple[str, str], RowLayout]:
    """The layout of every captured table, by (schema, table): the union of the
    row columns in its events, and its key columns.

    Only the distinct column definitions reach the driver (a handful per
    table).  Columns may be added over time (they are nullable for older rows);
    a column whose type changes within one table is refused."""
    events = event_schemas(without_tombstones(changes))
    table = ("source_schema", "source_table")
    # A table's events repeat a few schemas: told apart first, only those are unfolded into columns.
    schemas = events.select(*table, "row_fields", "key_columns").distinct()
    defs = (
        schemas.select(*table, F.posexplode("row_fields").alias("pos", "f"), "key_columns")
        .groupBy(*table, F.col("f.field").alias("name"), F.col("f.type").alias("type"), F.col("f.name").alias("logical"))
        .agg(F.min("pos").alias("pos"), F.min("key_columns").alias("key_columns"))
        .orderBy(*table, "pos", "name")
        .collect()
    )
    fields: dict[tuple[str, str], dict[str, tuple[str, str | None]]] = {}
    keys: dict[tuple[str, str], tuple[str, ...]] = {}
    for d in defs:
        own = fields.setdefault((d["source_schema"], d["source_table"]), {})
        kind = (d["type"], d["logical"])
        if own.setdefault(d["name"], kind) != kind:
            raise ValueError(f"column {d['name']} of {d['source_table']} changed type: {own[d['name']]} and {kind}")
        keys.setdefault((d["source_schema"], d["source_table"]), tuple(d["key_columns"] or ("id",)))
    return {
        of: RowLayout(tuple((name, *kind) for name, kind in own.items()), keys[of]) for of, own in fields.items()
    }


def with_declared(layout: RowLayout | None, declared=DECLARED_FIELDS) -> RowLayout:
    """``layout`` with the declared columns that no event has carried yet."""
    found = layout.fields if layout else ()
    known = {name for name, _, _ in found}
    return RowLayout(found + tuple(f for f in declared if f[0] not in known), layout.key if layout else ("id",))


def merge_layouts(old: RowLayout | None, new: RowLayout) -> RowLayout:
    """``old`` with the columns that only ``new`` has; a column whose type changed is refused."""
    if old is None:
        return new
    known = {name: kind for name, *kind in old.fields}
    for name, *kind in new.fields:
        if known.setdefault(name, kind) != kind:
            raise ValueError(f"column {name} changed type: {known[name]} and {kind}")
    return RowLayout(tuple((name, *kind) for name, kind in known.items()), old.key)


def derive_layout(
    changes: DataFrame, schemas: tuple[str, ...] = DEFAULT_SCHEMAS, table: str = DEFAULT_TABLE
) -> RowLayout:
    """The layout of one table: its declared columns and all that its events add."""
    layouts = derive_layouts(changes)
    found = [layouts[schema, table] for schema in schemas if (schema, table) in layouts]
    return with_declared(found[0] if found else None)


def change_rows(
    changes: DataFrame,
    layout: RowLayout,
    schemas: tuple[str, ...] = DEFAULT_SCHEMAS,
    keep: tuple[str, ...] = (),
    table: str = DEFAULT_TABLE,
) -> DataFrame:
    """Flatten one table's events into row images with change metadata: the old image for
    a delete, else the new one; ``__deleted`` is true exactly for deletes.
    ``schemas`` lists the source schemas to keep."""
    image = layout.image_type()
    payload_type = T.StructType(
        [
            T.StructField("before", image),
            T.StructField("after", image),
            T.StructField("source", _SOURCE),
            T.StructField("op", T.StringType()),
        ]
    )
    envelope = T.StructType([T.StructField("payload", payload_type)])
    parsed = without_tombstones(changes).select(
        *keep, F.inline(F.array(F.struct(F.from_json(F.col("value"), envelope)["payload"].alias("p"))))
    )
    parsed = parsed.filter(F.col("p.source.schema").isin(*schemas) & (F.col("p.source.table") == table))
    deleted = F.col("p.op") == "d"
    row = F.when(deleted, F.col("p.before")).otherwise(F.col("p.after"))
    return parsed.select(
        *keep,
        *[layout.column(row, c).alias(c) for c in layout.columns()],
        F.col("p.op").alias("__op"),
        F.col("p.source.table").alias("__table"),
        F.col("p.source.ts_ms").alias("__source_ts_ms"),
        F.col("p.source.db").alias("__db"),
        deleted.alias("__deleted"),
        F.col("p.source.lsn").alias("__lsn"),
        F.col("p.source.name").alias("__server"),
        F.col("p.source.schema").alias("__schema"),
    )


def history_rows(
    events: DataFrame, schemas: tuple[str, ...] = DEFAULT_SCHEMAS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The change rows of every captured table in ``schemas``, out of events dealt
    by ``stage_by_source``, each read by its own layout, with the columns of all.  The default table's come first; a
    column whose type does not fit that of an earlier table is named
    '<schema>_<table>_<column>'."""
    layouts = {(schema, DEFAULT_TABLE): with_declared(None) for schema in schemas}
    for (schema, table), layout in derive_layouts(events.drop(*SOURCE_COLUMNS)).items():
        if schema in schemas:
            layouts[schema, table] = with_declared(layout) if table == DEFAULT_TABLE else layout
    history, types = None, {}
    for (schema, table), layout in layouts.items():
        rows = change_rows(events_of(events, schema, table), layout, (schema,), keep, table).select(*keep, *mirror_columns(layout))
        for field in rows.schema:
            kind = types.setdefault(field.name.lower(), field.dataType)
            if {kind, field.dataType} <= set(INTEGERS) and INTEGERS.index(field.dataType) <= INTEGERS.index(kind):
                rows = rows.withColumn(field.name, F.col(f"`{field.name}`").cast(kind))
            elif kind != field.dataType:
                rows = rows.withColumnRenamed(field.name, f"{schema}_{table}_{field.name}")
        history = rows if history is None else history.unionByName(rows, allowMissingColumns=True)
    return history


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the one with the greatest (__source_ts_ms, __lsn).
    Rows with null time and position (snapshot seeds) sort before all
    changes."""
    others = [c for c in rows.columns if c not in keys and c not in ORDER_COLUMNS]
    winner = F.max(F.struct(*[F.col(c) for c in ORDER_COLUMNS], *[F.col(c) for c in others])).alias("_w")
    return rows.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in ORDER_COLUMNS + tuple(others)])


def mirror_columns(layout: RowLayout) -> list[str]:
    return layout.columns() + list(METADATA_COLUMNS)


def mirror(rows: DataFrame, layout: RowLayout) -> DataFrame:
    """The mirror: the latest change row per key, deleted keys kept flagged."""
    return latest_per_key(rows.select(*mirror_columns(layout)), list(layout.key)).select(*mirror_columns(layout))


def merge_mirror(old: DataFrame | None, rows: DataFrame, layout: RowLayout) -> DataFrame:
    """The mirror ``old`` with newer change rows applied.  Columns that only
    ``old`` has stay; at equal time and position, as repeated snapshots have,
    the new row counts."""
    if old is None:
        return mirror(rows, layout)
    columns = layout.columns() + [c for c in old.columns if c not in mirror_columns(layout)] + list(METADATA_COLUMNS)
    new = rows.select(F.lit(True).alias("__new"), *mirror_columns(layout))
    both = new.unionByName(old.withColumn("__new", F.lit(False)), allowMissingColumns=True)
    return latest_per_key(both, list(layout.key)).select(*columns)


def snapshot_seed(table_rows: DataFrame, layout: RowLayout, table: str = "todos", db: str = "postgres") -> DataFrame:
    """Rows of the operational table as snapshot reads that sort before every
    change: op 'r', not deleted, no source time or log position."""
    cols = []
    for name in layout.columns():
        dtype = layout.image_type()[name].dataType
        if any(f[0] == name and f[2] == DAYS_SINCE_EPOCH for f in layout.fields):
            dtype = T.DateType()
        cols.append(F.col(name).cast(dtype).alias(name) if name in table_rows.columns else F.lit(None).cast(dtype).alias(name))
    return table_rows.select(
        *cols,
        F.lit("r").alias("__op"),
        F.lit(table).alias("__table"),
        F.lit(None).cast("bigint").alias("__source_ts_ms"),
        F.lit(db).alias("__db"),
        F.lit(False).alias("__deleted"),
        F.lit(None).cast("bigint").alias("__lsn"),
    )


def snapshot_events(rows: DataFrame, table: str, server: str, schema: str = "public", db: str = "postgres") -> DataFrame:
    """The rows of a database table as the events (``key``, ``value``) of its
    initial snapshot; the first column is the key.  They carry no source time or
    log position, so they sort before every change.

    Dates and timestamps travel as numbers; types without a counterpart travel
    as text."""
    connect_types = {spark_type: name for name, spark_type in CONNECT_TYPES.items()}
    fields, image = [], []
    for f in rows.schema.fields:
        value, kind, logical = F.col(f"`{f.name}`"), connect_types.get(f.dataType), None
        if isinstance(f.dataType, T.DateType):
            value, kind, logical = F.unix_date(value), "int32", DAYS_SINCE_EPOCH
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            local = value.cast("timestamp_ntz")
            seconds = F.hour(local) * 3600 + F.minute(local) * 60 + F.extract(F.lit("SECOND"), local)
            micros = F.unix_date(F.to_date(local)).cast("bigint") * DAY_MICROS + (seconds * 1_000_000).cast("bigint")
            value, kind, logical = micros, "int64", MICROS_SINCE_EPOCH
        elif kind is None:
            value, kind = value.cast("string"), "string"
        fields.append({"type": kind, "optional": True, "field": f.name} | ({"name": logical} if logical else {}))
        image.append(value.alias(f.name))
    images = [{"type": "struct", "fields": fields, "optional": True, "field": name} for name in ("before", "after")]
    source = {"name": server, "db": db, "schema": schema, "table": table, "snapshot": "true"}
    payload = F.struct(
        F.struct(*image).alias("after"),
        F.struct(*(F.lit(value).alias(name) for name, value in source.items())).alias("source"),
        F.lit("r").alias("op"),
    )

    def message(described: list[dict], payload: Column) -> Column:
        head = json.dumps({"type": "struct", "fields": described})
        return F.concat(F.lit(f'{{"schema":{head},"payload":'), F.to_json(payload), F.lit("}"))

    return rows.select(
        message(fields[:1], F.struct(image[0])).alias("key"), message(images, payload).alias("value")
    )


# Offsets fall into blocks of 2**16 per topic partition: the newest change
# seen before each arrival is a running maximum over blocks, then within one,
# so no task holds every change of a hot key.
_OFFSET_BLOCK_SHIFT = 16


def late_changes(rows: DataFrame, key: str = "id") -> DataFrame:
    """Changes that arrived (in offset order within their topic partition)
    after a newer change of the same key.  ``rows`` must carry topic,
    partition and offset; ``newer_lsn`` is the greatest log position among
    the earlier arrivals of that key.

    The running maximum is taken in two levels: per (key, offset block) the
    block's maximum, a running maximum over the blocks of a key, and a
    window inside one block.  Each window holds at most one block of one
    key."""
    position = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    series = ["topic", "partition", key]
    blocked = rows.select(
        *series,
        "offset",
        "__lsn",
        "__op",
        "__source_ts_ms",
        F.shiftright(F.col("offset"), _OFFSET_BLOCK_SHIFT).alias("_block"),
        position.alias("_pos"),
    )
    earlier_blocks = Window.partitionBy(*series).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_max = (
        blocked.groupBy(*series, "_block")
        .agg(F.max("_pos").alias("_bpos"), F.max("__lsn").alias("_blsn"))
        .select(
            *series,
            "_block",
            F.max("_bpos").over(earlier_blocks).alias("_prev_pos"),
            F.max("_blsn").over(earlier_blocks).alias("_prev_lsn"),
        )
    )
    earlier = Window.partitionBy(*series, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    marked = blocked.join(block_max, [*series, "_block"]).select(
        key,
        "__lsn",
        "__op",
        "__source_ts_ms",
        "partition",
        "offset",
        "_pos",
        F.greatest(F.col("_prev_pos"), F.max("_pos").over(earlier)).alias("_newest_before"),
        F.greatest(F.col("_prev_lsn"), F.max("__lsn").over(earlier)).alias("newer_lsn"),
    )
    return marked.filter(F.col("_newest_before") > F.col("_pos")).drop("_pos", "_newest_before")
