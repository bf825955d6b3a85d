"""Jobs over the created-records topic (``todo_messages`` holds its messages
in the broker's columns) and over the change stream, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.keys import decode_key
from stowline.operators import messages
from stowline.operators.records import keyed_events
from stowline.plans.cdc import _mirror, _rows_and_layout
from stowline.plans.requests import store_and_publish
from stowline.session import path_exists, run_suffix, work_folder
from stowline.sinks.files import register_location
from stowline.sinks.topics import publish
from stowline.sources.tables import read_table
from stowline.streaming import jobs
from stowline.streaming.lake_table import TARGET_BYTES, StreamedTable
from stowline.streaming.versioned import VersionedTable

TOPIC = "todo_messages"
RELAY_TOPIC = "todo_streamed"


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TOPIC)


def _stream(spark: SparkSession, base_dir: str, name: str = TOPIC, batches: int | None = None) -> DataFrame:
    return jobs.stored_table_stream(spark, base_dir, name, batches=batches)


def decode_message_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids recovered from the 8-byte keys, with a status for the others."""
    return messages.key_statuses(_topic(spark, base_dir))


def message_key_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose key id disagrees with the id inside their value."""
    return messages.key_mismatches(_topic(spark, base_dir))


def split_message_fragments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The original positional comma split of the values, fragments and all."""
    return messages.split_fragments(_topic(spark, base_dir))


def stream_to_tables(
    source: DataFrame,
    root: str,
    raw_table: str | None = None,
    parsed_table: str | None = None,
    trigger: dict = jobs.AVAILABLE_NOW,
) -> tuple[str, str]:
    """One source definition feeding two catalog tables, the raw one (key and
    value as text) and the parsed one (six text columns); runs until either
    stream stops, then waits for the other.  Returns the tables' names.

    The tables are created under ``root`` if absent; without names they get
    fresh ones.  Each has its own checkpoint there, so a run with the same
    ``root`` goes on where the last one ended."""
    suffix = run_suffix()
    raw_table, parsed_table = raw_table or f"spark_messages_{suffix}", parsed_table or f"spark_todos_{suffix}"
    raw = jobs.append_to_table(
        messages.raw_messages(source), raw_table, f"{root}/raw", f"{root}/raw_checkpoint", trigger
    )
    parsed = jobs.append_to_table(
        messages.parsed_messages(source), parsed_table, f"{root}/parsed", f"{root}/parsed_checkpoint", trigger
    )
    jobs.await_fan_out([raw, parsed])
    return raw_table, parsed_table


def stream_messages_to_raw_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table after the whole topic has been consumed (the parsed
    table is fed from the same source definition)."""
    raw, _ = stream_to_tables(_stream(spark, base_dir), work_folder(spark, "stream_to_tables"))
    return spark.table(raw)


def stream_messages_to_parsed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed table after the whole topic has been consumed."""
    _, parsed = stream_to_tables(_stream(spark, base_dir), work_folder(spark, "stream_to_tables"))
    return spark.table(parsed)


def stream_topic_multi_file(
    spark: SparkSession, base_dir: str, raw_table: str | None = None, parsed_table: str | None = None
) -> DataFrame:
    """A topic stored as several files, consumed over several micro-batches into
    the raw and the parsed table; returns the raw one."""
    source = _stream(spark, base_dir, "todo_topic_*", batches=4)
    raw, _ = stream_to_tables(source, work_folder(spark, "stream_topic_multi_file"), raw_table, parsed_table)
    return spark.table(raw)


def compact_message_tables(
    spark: SparkSession, base_dir: str, names: tuple[str, str] | None = None, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """The topic streamed into the raw and the parsed table, whose small files are
    merged halfway and at the end; returns the parsed one.  The second half of the
    stream goes on in the merged tables from the same checkpoints.  Each input table
    is a micro-batch, however many files it has."""
    root = work_folder(spark, "compact_message_tables")
    names = names or (f"spark_messages_{run_suffix()}", f"spark_todos_{run_suffix()}")
    for part in (("todo_topic_1", "todo_topic_2"), ("todo_topic_3", "todo_topic_4")):
        for source in part:
            stream_to_tables(_stream(spark, base_dir, source), root, *names)
        for name in names:
            StreamedTable(spark, name).compact(target_bytes)
    return spark.table(names[1])


def requests_to_lake_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create requests carried the whole way: records stored, events published
    and streamed into the raw and the parsed table; returns the parsed one."""
    root = work_folder(spark, "requests_to_lake_tables")
    topic = store_and_publish(spark, base_dir, root)
    source = jobs.topic_stream(spark, topic, spark.read.parquet(topic).schema)
    _, parsed = stream_to_tables(source, f"{root}/streams")
    return spark.table(parsed)


def created_event_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids that were created in the database but never published, and ids that
    were published but never captured.  Both sides are reduced to one row of
    flags per id before they meet."""
    published = messages.key_statuses(_topic(spark, base_dir)).filter(F.col("id").isNotNull())
    flags = _rows_and_layout(spark, base_dir)[0].select(
        "id", (F.col("__op") == "c").alias("created"), F.lit(True).alias("captured"), F.lit(False).alias("published")
    )
    flags = flags.union(published.select("id", F.lit(False), F.lit(False), F.lit(True)))
    by_id = flags.groupBy("id").agg(*(F.bool_or(name).alias(name) for name in ("created", "captured", "published")))
    status = F.when(F.col("created") & ~F.col("published"), "not_published").when(
        F.col("published") & ~F.col("captured"), "not_captured"
    )
    return by_id.select("id", status.alias("status")).filter(F.col("status").isNotNull())


def republish_missing_records(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    """Messages for live records that the database has and the topic lacks,
    appended to the ``topic`` folder; returns what this run published.  What an
    earlier run with the same folder published isn't missing any more."""
    topic = topic or work_folder(spark, "republish_missing_records")
    missing = created_event_gaps(spark, base_dir).where("status = 'not_published'").select("id")
    if path_exists(spark, topic):
        sent = spark.read.parquet(topic).select(decode_key(F.col("key")).alias("id"))
        missing = missing.join(sent, "id", "left_anti")
    live = _mirror(spark, base_dir).where(~F.col("__deleted")).join(missing, "id", "left_semi")
    run = f"{topic}/run={run_suffix()}"
    publish(keyed_events(live), "todo_created", run)
    return spark.read.parquet(run).select("key", "value")


def purge_deleted_records(
    spark: SparkSession, base_dir: str, raw_table: str | None = None, parsed_table: str | None = None
) -> DataFrame:
    """Take the messages of records that the mirror holds as deleted out of the
    raw and the parsed message table, which keep their names; returns the raw one.
    Without names, the tables are first filled from the topic."""
    root = work_folder(spark, "purge_deleted_records")
    if not (raw_table and parsed_table):
        raw_table, parsed_table = stream_to_tables(_stream(spark, base_dir), root, raw_table, parsed_table)
    deleted = _mirror(spark, base_dir).filter(F.col("__deleted")).select(F.col("id").alias("gone"))
    raw, parsed = messages.without_records(spark.table(raw_table), spark.table(parsed_table), deleted)
    StreamedTable(spark, parsed_table).replace(parsed)  # first, as it is told from the raw one's old contents
    StreamedTable(spark, raw_table).replace(raw)
    return spark.table(raw_table)


def stream_records_once(
    spark: SparkSession, base_dir: str, parsed_table: str | None = None, root: str | None = None
) -> DataFrame:
    """The parsed table filled from the topic with every created record once,
    however late a producer repeats its message."""
    root = root or work_folder(spark, "stream_records_once")
    table = parsed_table or f"spark_todos_{run_suffix()}"
    once = messages.without_repeats(_stream(spark, base_dir, "todo_topic_*", batches=4))
    jobs.append_to_table(
        messages.parsed_messages(once), table, f"{root}/parsed", f"{root}/checkpoint", jobs.AVAILABLE_NOW
    ).awaitTermination()
    return spark.table(table)


def stream_messages_to_console(spark: SparkSession, base_dir: str) -> DataFrame:
    """Print the topic's schema and each micro-batch of key and value text;
    returns every printed batch's rows."""
    root = work_folder(spark, "stream_to_console")
    source = _stream(spark, base_dir)
    source.printSchema()
    q = jobs.print_batches(
        messages.raw_messages(source), f"{root}/capture", f"{root}/checkpoint", trigger=jobs.AVAILABLE_NOW, show_schema=False
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/capture").drop("batch")


def stream_relay_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message's key and value, as text, forwarded to the second topic."""
    root = work_folder(spark, "stream_relay")
    q = jobs.relay_to_topic(
        messages.raw_messages(_stream(spark, base_dir)),
        RELAY_TOPIC,
        f"{root}/topic",
        f"{root}/checkpoint",
        trigger=jobs.AVAILABLE_NOW,
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/topic")


def stream_resume_after_stop(spark: SparkSession, base_dir: str, stops: int = 2) -> DataFrame:
    """The topic-to-raw-table stream stopped and restarted from its
    checkpoint ``stops`` times, then run to the end; each message lands
    exactly once."""
    root = work_folder(spark, "stream_resume")

    def start():
        source = _stream(spark, base_dir, batches=stops + 2)
        return jobs.append_to_files(
            messages.raw_messages(source), f"{root}/raw", f"{root}/checkpoint", jobs.AVAILABLE_NOW
        )

    jobs.run_with_restarts(start, stops)
    return spark.read.parquet(f"{root}/raw")


def stream_due_date_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of created records grouped by due date, carried across
    micro-batches as (date, id, count) in a versioned table."""
    root = work_folder(spark, "stream_due_date_groups")
    table = VersionedTable(spark, f"{root}/state")
    pairs = messages.due_date_pairs(_stream(spark, base_dir))

    def merge(old, batch):
        counts = batch.groupBy("due_date", "id").agg(F.count(F.lit(1)).alias("k"))
        return jobs.add_counts(["due_date", "id"])(old, counts)

    jobs.merge_batches(pairs, table, merge, f"{root}/checkpoint", jobs.AVAILABLE_NOW).awaitTermination()
    state = table.read()
    if state is None:
        return spark.createDataFrame([], "due_date string, ids array<bigint>")
    return state.groupBy("due_date").agg(
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct("id", "k"))), lambda p: F.array_repeat(p["id"], p["k"].cast("int")))
        ).alias("ids")
    )


def stream_message_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages counted by their first problem, carried across micro-batches."""
    root = work_folder(spark, "stream_message_errors")
    table = VersionedTable(spark, f"{root}/state")
    statuses = messages.message_status(_stream(spark, base_dir))

    def merge(old, batch):
        counts = batch.groupBy("status").agg(F.count(F.lit(1)).alias("k"))
        return jobs.add_counts(["status"])(old, counts)

    jobs.merge_batches(statuses, table, merge, f"{root}/checkpoint", jobs.AVAILABLE_NOW).awaitTermination()
    state = table.read()
    counted = (
        state.select("status", F.col("k"))
        if state is not None
        else spark.createDataFrame([], "status string, k bigint")
    )
    return _status_table(spark, counted)


def _status_table(spark: SparkSession, counted: DataFrame) -> DataFrame:
    all_statuses = spark.createDataFrame([(s,) for s in messages.STATUSES], "status string")
    return all_statuses.join(counted, "status", "left").select(
        "status", F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("messages")
    )


def register_lake_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw and parsed message tables and the change mirror, each stored
    at a location, registered by location (schema read from the data) as
    spark_messages, spark_todos and debezium_todos, then counted by name."""
    root = work_folder(spark, "register_lake_tables")
    raw, parsed = stream_to_tables(_stream(spark, base_dir), f"{root}/streams")
    _mirror(spark, base_dir).write.parquet(f"{root}/mirror")
    namespace = f"lake_{run_suffix()}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    locations = {
        "spark_messages": StreamedTable(spark, raw).location(),
        "spark_todos": StreamedTable(spark, parsed).location(),
        "debezium_todos": f"{root}/mirror",
    }
    for name, location in locations.items():
        register_location(spark, f"{namespace}.{name}", location)
    return _counts_by_name(spark, namespace, list(locations))


def _counts_by_name(spark: SparkSession, namespace: str, names: list[str]) -> DataFrame:
    parts = [
        spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
