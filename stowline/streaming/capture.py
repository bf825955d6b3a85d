"""A captured table's mirror and history, continued from run to run.

``CapturedTable`` keeps three things under one folder: the history of all change
events, the mirror with one current row per key, and the column layout that the
events have shown so far.  A run reads its own events only.  What it adds to each
is committed under the run's number, so a repeated run changes nothing.

``upsert_changes`` does the same for a stream.  Each key's latest event lives in
Spark's state store, so a micro-batch reads no mirror and writes only the keys
that it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.operators import cdc
from stowline.streaming.versioned import VersionedTable

LAYOUT_ROWS = "position int, name string, type string, logical string, is_key boolean"


class StoredLayout:
    """The columns of a captured table, as all events so far have described them."""

    def __init__(self, spark: SparkSession, root: str):
        self.versions = VersionedTable(spark, root)

    def read(self, version: int | None = None) -> cdc.RowLayout | None:
        stored = self.versions.read(version)
        if stored is None:
            return None
        rows = stored.orderBy("position").collect()  # one row per column
        return cdc.RowLayout(tuple((r.name, r.type, r.logical) for r in rows), tuple(r.name for r in rows if r.is_key))

    def extend(self, changes: DataFrame, version: int, schemas: tuple[str, ...], table: str) -> cdc.RowLayout:
        """The layout after ``changes``: new columns are added, a changed type is refused."""
        before = self.versions.latest_before(version)
        old = self.read(before) if before is not None else None
        layout = cdc.merge_layouts(old, cdc.derive_layout(changes, schemas, table))
        if layout != old:
            rows = [(i, *field, field[0] in layout.key) for i, field in enumerate(layout.fields)]
            self.versions.commit(self.versions.spark.createDataFrame(rows, LAYOUT_ROWS), version)
        return layout


class CapturedTable:
    """Mirror and history of one source table under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: tuple[str, ...] = cdc.DEFAULT_SCHEMAS,
        table: str = cdc.DEFAULT_TABLE,
    ):
        self.schemas, self.table = schemas, table
        self.layout = StoredLayout(spark, f"{root}/layout")
        self.history = VersionedTable(spark, f"{root}/history")
        self.mirror = VersionedTable(spark, f"{root}/mirror")

    def apply(self, run: int, changes: DataFrame) -> None:
        """Add one run's events.  Those delivered before, in this run or an
        earlier one, are not added again; runs must come in order."""
        if self.mirror.current_version() is not None and run <= self.mirror.current_version():
            return
        layout = self.layout.extend(changes, run, self.schemas, self.table)
        rows = cdc.distinct_events(cdc.change_rows(changes, layout, self.schemas, cdc.EVENT_IDENTITY, self.table))
        seen = self.history.latest_before(run)
        if seen is not None:
            rows = rows.join(self.history.read_all().select(*cdc.EVENT_IDENTITY), list(cdc.EVENT_IDENTITY), "left_anti")
        self.history.commit(rows.select(*cdc.EVENT_IDENTITY, *cdc.mirror_columns(layout)), run)
        before = self.mirror.latest_before(run)
        old = None if before is None else self.mirror.read(before)
        self.mirror.commit(merge_run(old, self.history.read(run), layout, run), run)

    def changed_by(self, run: int) -> DataFrame:
        """The mirror rows that ``run`` added or replaced, with ``previous_lsn``,
        the log position of the row that was there before."""
        return self.mirror.read(run).where(F.col("__run") == run)


def merge_run(old: DataFrame | None, new: DataFrame, layout: cdc.RowLayout, run: int) -> DataFrame:
    """The mirror ``old`` with one run's change rows applied, in one aggregation.

    Each row keeps the number of the run that wrote it (``__run``), the position
    that it replaced (``previous_lsn``), and ``__read_at``: where the log stood when
    the row was read from the source table.  Changes up to there are in it already.
    At equal time and position the old row stays."""
    keys, columns = list(layout.key), cdc.mirror_columns(layout)
    added = new.select(
        *columns,
        F.lit(False).alias("__old"),
        F.lit(run).alias("__run"),
        *(F.lit(None).cast("bigint").alias(c) for c in ("previous_lsn", "__read_at")),
    )
    if old is None:
        both = added
    else:
        read = old.where("__read_at is not null").select(*keys, F.col("__read_at").alias("__known"))
        added = added.join(read, keys, "left").where("__known is null or __lsn > __known").drop("__known")
        both = added.unionByName(old.withColumn("__old", F.lit(True)), allowMissingColumns=True)
    rest = [c for c in both.columns if c not in (*keys, *cdc.ORDER_COLUMNS, "__old")]
    winner = F.max(F.struct(*cdc.ORDER_COLUMNS, "__old", *rest)).alias("w")
    replaced = F.max(F.when(F.col("__old"), F.col("__lsn"))).alias("replaced")
    previous = F.when(F.col("w.__old"), F.col("w.previous_lsn")).otherwise(F.col("replaced"))
    return (
        both.groupBy(*keys)
        .agg(winner, replaced)
        .select(
            *(F.col(c) if c in keys else F.col(f"w.{c}") for c in columns),
            "w.__run",
            "w.__read_at",
            previous.alias("previous_lsn"),
        )
    )


def repair_from_reread(
    mirror: DataFrame, reread: DataFrame, marks: DataFrame, layout: cdc.RowLayout, run: int
) -> DataFrame:
    """``mirror`` after its source table was read again because changes were lost.

    The table was read range by range while it went on changing; ``marks`` has,
    for every key on either side, the log position ``mark`` from before its range
    was read.  A mirror row changed after that stays, as the new reading may not
    show it yet.  Other keys take what was read; keys that are gone from the table
    are flagged as deleted.  Repeating a repair changes no row."""
    keys = list(layout.key)
    values = [c for c in layout.columns() if c not in keys and c in reread.columns]
    table = reread.select(*keys, F.struct(*values).alias("r"))
    rows = mirror.select(*keys, F.struct(*(c for c in mirror.columns if c not in keys)).alias("m"))
    both = rows.join(table, keys, "full_outer").join(marks, keys)
    known, read = F.col("m").isNotNull(), F.col("r").isNotNull()
    stays = known & (
        F.coalesce(F.col("m.__lsn") > F.col("mark"), F.lit(False)) | (~read & F.col("m.__deleted"))
    )
    new = {
        **{c: F.when(read, F.col(f"r.{c}")) for c in values},
        "__op": F.when(read, "r").otherwise("d"),
        "__deleted": ~read,
        "__run": F.lit(run),
        "__read_at": F.col("mark"),
        "previous_lsn": F.col("m.__lsn"),
    }
    same = F.col("m.__lsn").isNull() & known & F.col("m.__read_at").eqNullSafe(F.col("mark"))
    return both.select(
        *keys,
        *(
            F.when(stays | same, F.col(f"m.{c}")).otherwise(new.get(c, F.lit(None))).alias(c)
            for c in mirror.columns
            if c not in keys
        ),
    )


def upsert_changes(
    changes: DataFrame,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    schemas: tuple[str, ...] = cdc.DEFAULT_SCHEMAS,
    table: str = cdc.DEFAULT_TABLE,
) -> StreamingQuery:
    """Keep the mirror of a change stream; ``read_upserts`` reads it.

    The state holds each key's latest event as it came, so columns can be added
    while the stream lives.  An event also carries when it was first seen.  A key's
    latest event is handed on only if that is now, so late and repeated events
    write nothing."""
    spark = changes.sparkSession
    layout, mirror = StoredLayout(spark, f"{root}/layout"), VersionedTable(spark, f"{root}/mirror")
    now = F.unix_micros(F.current_timestamp())
    source = "source STRUCT<schema: STRING, table: STRING, ts_ms: BIGINT, lsn: BIGINT>"
    events = (
        cdc.without_tombstones(changes)
        .select("key", "value", F.from_json("value", f"payload STRUCT<{source}>")["payload"]["source"].alias("s"))
        .where(F.col("s.schema").isin(*schemas) & (F.col("s.table") == table))
        .withColumn("seen", -now)  # at one position, the event that came first is the greatest
        .groupBy(F.get_json_object("key", "$.payload").alias("of"))
        .agg(F.max(F.struct("s.ts_ms", "s.lsn", "seen", "key", "value")).alias("latest"))
        .where(F.col("latest.seen") == -now)
        .select("latest.key", "latest.value")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        columns = layout.extend(batch, batch_id, schemas, table)
        rows = cdc.change_rows(batch, columns, schemas, table=table)
        mirror.commit(rows.select(*cdc.mirror_columns(columns)), batch_id)

    writer = events.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_upserts(spark: SparkSession, root: str) -> DataFrame:
    """The mirror that ``upsert_changes`` keeps: of the rows written so far, each key's latest."""
    layout = StoredLayout(spark, f"{root}/layout").read() or cdc.with_declared(None)
    rows = VersionedTable(spark, f"{root}/mirror").read_all()
    if rows is None:
        empty = spark.createDataFrame([], "key string, value string")
        rows = cdc.change_rows(empty, layout)
    return cdc.mirror(rows, layout)
