"""Streaming jobs: a topic to raw and parsed tables, console, relay, and
stateful groupings carried across micro-batches.

Sources are message topics: with a broker connector, ``fmt="kafka"`` and its
subscribe options; otherwise a folder of Parquet files with the broker's
columns, read file by file.  Every writer needs its own checkpoint location:
a restart resumes from the last committed batch and adds no duplicates."""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stowline.streaming.lake_table import StreamedTable
from stowline.streaming.versioned import VersionedTable

EVERY_MINUTE = {"processingTime": "1 minute"}
AVAILABLE_NOW = {"availableNow": True}


def topic_stream(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """An unbounded table of the topic's messages.  ``location`` is a folder,
    or a glob naming one stored file (give its folder as ``basePath``)."""
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(location)
    return reader.load()


def stored_table_stream(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None, batches: int | None = None
) -> DataFrame:
    """A stored ``<base_dir>/<name>.parquet`` table (file or folder) read as a
    stream.

    With ``batches``, it comes in at least so many micro-batches, if it has as many
    files, and in less than twice as many.  A batch takes its share of the files:
    each batch has a fixed cost, which a table of many small files would pay for
    every file."""
    base = base_dir.rstrip("/")
    stored = spark.read.parquet(f"{base}/{name}.parquet")
    if batches:
        max_files_per_trigger = max(1, len(stored.inputFiles()) // batches)
    return topic_stream(
        spark, f"{base}/{name}.parque[t]", stored.schema, max_files_per_trigger=max_files_per_trigger, basePath=base
    )


def _require_checkpoint(checkpoint: str | None) -> str:
    if not checkpoint:
        raise ValueError("a streaming writer needs a checkpoint location to resume without duplicates")
    return checkpoint


def append_to_files(
    stream: DataFrame, path: str, checkpoint: str, trigger: dict = EVERY_MINUTE, fmt: str = "parquet", name: str | None = None
) -> StreamingQuery:
    """Append every micro-batch to a file table.  The file sink's commit log
    gives exactly-once output across restarts from the same checkpoint."""
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", _require_checkpoint(checkpoint))
        .trigger(**trigger)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def append_to_table(
    stream: DataFrame, table: str, path: str, checkpoint: str, trigger: dict = EVERY_MINUTE
) -> StreamingQuery:
    """Append every micro-batch once to a catalog table, created under ``path`` if absent."""
    target = StreamedTable(stream.sparkSession, table, path, stream.schema)
    writer = stream.writeStream.foreachBatch(target.append).option("checkpointLocation", _require_checkpoint(checkpoint))
    return writer.trigger(**trigger).start()


def relay_to_topic(
    stream: DataFrame, topic: str, location: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None, **options: str
) -> StreamingQuery:
    """Forward (key, value) to ``topic``: a broker topic with ``fmt="kafka"``
    (at least once), else a file topic (exactly once)."""
    out = stream.select("key", "value", F.lit(topic).alias("topic"))
    writer = out.writeStream.option("checkpointLocation", _require_checkpoint(checkpoint)).options(**options)
    if trigger:
        writer = writer.trigger(**trigger)
    if fmt == "kafka":
        return writer.format("kafka").option("topic", topic).start()
    return writer.format(fmt).option("path", location).start()


def await_fan_out(queries: list[StreamingQuery], poll_seconds: float = 0.1) -> None:
    """Wait until any of ``queries`` stops, then for the others, then raise the
    first error among them.  Other streams of the session have no effect."""
    while any(q.isActive for q in queries):
        time.sleep(poll_seconds)
    for q in queries:
        if q.exception():
            raise q.exception()


def _printed(rows: DataFrame, width: int) -> DataFrame:
    """``line``: a row's values as text between tabs, long ones shortened."""

    def shown(name: str) -> Column:
        text = F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("None"))
        return F.when(F.length(text) > width, F.concat(F.left(text, F.lit(width - 3)), F.lit("..."))).otherwise(text)

    return rows.select(F.make_valid_utf8(F.concat_ws("\t", *map(shown, rows.columns))).alias("line"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each Arrow batch as one compressed text."""
    for batch in batches:
        if batch.num_rows:
            text = "\n".join(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_pydict({"lines": [zlib.compress(text.encode())]})


def print_batches(
    stream: DataFrame,
    capture: str,
    checkpoint: str,
    trigger: dict | None = None,
    show_schema: bool = True,
    width: int = 60,
) -> StreamingQuery:
    """Console inspection: print the stream's schema once (unless the caller
    printed its source's), then every row of each micro-batch, and keep the rows
    in ``capture`` for reading back.  A batch replayed after a restart overwrites
    its own capture.

    Printed values end after ``width`` characters; the kept ones are whole.  The
    driver gets the lines compressed and holds one partition's at a time."""
    if show_schema:
        stream.printSchema()

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-------- batch {batch_id} --------")
        batch.write.mode("overwrite").parquet(f"{capture}/batch={batch_id}")
        kept = batch.sparkSession.read.parquet(f"{capture}/batch={batch_id}")
        for part in _printed(kept, width).mapInArrow(_packed, "lines binary").toLocalIterator():
            print(zlib.decompress(part.lines).decode())

    writer = stream.writeStream.foreachBatch(show).option("checkpointLocation", _require_checkpoint(checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_with_restarts(start: Callable[[], StreamingQuery], stops: int, poll_seconds: float = 0.2) -> None:
    """Start a bounded query, stop it after its first batch (or at once if
    none completes quickly) ``stops`` times, then run it to the end.  Each
    start resumes from the query's checkpoint."""
    for _ in range(stops):
        q = start()
        deadline = time.time() + 60
        while q.isActive and q.lastProgress is None and time.time() < deadline:
            time.sleep(poll_seconds)
        q.stop()
    q = start()
    q.awaitTermination()


def merge_batches(
    stream: DataFrame,
    table: VersionedTable,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Carry a table across micro-batches: version ``n`` =
    ``merge(previous version, batch n)``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        previous = table.latest_before(batch_id)
        old = table.read(previous) if previous is not None else None
        table.commit(merge(old, batch), batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", _require_checkpoint(checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def add_counts(keys: list[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge rule: per key, the old count plus the batch's count (``k``)."""

    def merge(old: DataFrame | None, batch_counts: DataFrame) -> DataFrame:
        both = batch_counts if old is None else old.unionByName(batch_counts)
        return both.groupBy(*keys).agg(F.sum("k").alias("k"))

    return merge
