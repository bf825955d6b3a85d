"""Jobs that apply the record-store request log (``todo_requests``) to the
operational table (``todo_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.operators import requests as req
from stowline.operators import validate
from stowline.operators.records import keyed_events
from stowline.schemas import OPERATIONAL_COLUMNS
from stowline.session import work_folder
from stowline.sinks.topics import publish
from stowline.sources.tables import read_table
from stowline.streaming import jobs
from stowline.streaming.record_store import RecordStore, serve


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "todo_requests")


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "todo_rows")


def last_used_id(rows: DataFrame) -> int:
    """The greatest id in the table (0 for an empty table): one scalar."""
    value = rows.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def _created(spark: SparkSession, base_dir: str, last_id: int | None = None) -> DataFrame:
    if last_id is None:
        last_id = last_used_id(_rows(spark, base_dir))
    return req.number_creates(req.valid_creates(_requests(spark, base_dir)), last_id)


def create_records_with_ids(spark: SparkSession, base_dir: str, last_id: int | None = None) -> DataFrame:
    """Valid create requests numbered with fresh consecutive ids after
    ``last_id`` (default: the greatest id in the table), in request order."""
    return _created(spark, base_dir, last_id).select(
        "request_id", "id", "title", "description", "done", "start", "due"
    )


def store_and_publish(spark: SparkSession, base_dir: str, root: str, table: str | None = None) -> str:
    """Create records, append them to the operational table stored at
    ``table`` (default: a new one), and only after that write succeeds publish
    one keyed event per stored record.  Ids are assigned once, before either
    write; returns the topic's location."""
    _created(spark, base_dir).select(*OPERATIONAL_COLUMNS).write.parquet(f"{root}/created")
    stored = spark.read.parquet(f"{root}/created")
    stored.write.mode("append").parquet(table or f"{root}/todos")
    publish(keyed_events(stored), "todo_created", f"{root}/topic")
    return f"{root}/topic"


def create_and_publish_records(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Records made from create requests, stored and then published; returns
    the published events."""
    topic = store_and_publish(spark, base_dir, work_folder(spark, "create_and_publish_records"), table)
    return spark.read.parquet(topic).select("key", "value")


def update_records_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table after applying every valid patch by key, written as a new
    table version; patches naming unknown ids are reported beside it."""
    rows = _rows(spark, base_dir)
    patch_rows = req.patches(_requests(spark, base_dir))
    root = work_folder(spark, "update_records_by_key")
    req.apply_patches(rows, patch_rows).write.parquet(f"{root}/todos")
    patch_rows.join(rows.select("id"), "id", "left_anti").select("request_id", "id").write.parquet(
        f"{root}/unmatched"
    )
    return spark.read.parquet(f"{root}/todos")


def unmatched_update_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid patches whose id names no row of the table."""
    rows = _rows(spark, base_dir).select("id")
    return req.patches(_requests(spark, base_dir)).join(rows, "id", "left_anti").select("request_id", "id")


def delete_records_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table without the rows named by delete requests, written as a new
    version; deletes of unknown ids are reported beside it."""
    rows = _rows(spark, base_dir)
    deletes = req.item_requests(_requests(spark, base_dir), "DELETE")
    root = work_folder(spark, "delete_records_by_key")
    rows.join(deletes.select("id"), "id", "left_anti").write.parquet(f"{root}/todos")
    deletes.join(rows.select("id"), "id", "left_anti").write.parquet(f"{root}/unknown_deletes")
    return spark.read.parquet(f"{root}/todos")


def find_records_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every GET /todo/<id> request answered from the table, with a found
    flag."""
    reads = req.item_requests(_requests(spark, base_dir), "GET")
    rows = _rows(spark, base_dir).withColumn("_found", F.lit(True))
    return reads.join(rows, "id", "left").select(
        "request_id",
        "id",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "title",
        "description",
        "done",
        "start",
        "due",
    )


def validate_create_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create requests failing the record model's rules, with reasons, written
    to a quarantine table."""
    creates = req.create_requests(_requests(spark, base_dir))
    checked = validate.with_reasons(creates, validate.record_reasons(F.col("error")))
    out = work_folder(spark, "validate_create_requests")
    validate.rejected(checked).select("request_id", "reasons").write.parquet(out)
    return spark.read.parquet(out)


def request_log_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table's final state after replaying creates, updates and deletes
    in request order.

    A row lives from its creation (existing rows: from the start) until the
    first delete of its id after that.  Updates apply only while the row
    lives; creates take fresh ids, so a delete is final.  Every step is a
    keyed join or aggregate, so the log is never replayed row by row."""
    rows = _rows(spark, base_dir).select(*OPERATIONAL_COLUMNS)
    log = _requests(spark, base_dir)
    order = F.struct(*[F.col(c) for c in req.REQUEST_ORDER])
    created = _created(spark, base_dir)
    born = created.select(order.alias("born"))
    births = rows.select("id", F.lit(None).cast(born.schema["born"].dataType).alias("born")).unionByName(
        created.select("id", order.alias("born"))
    )
    deletes = req.item_requests(log, "DELETE").select("id", order.alias("at"))
    deaths = (
        deletes.join(births, "id")
        .filter(F.col("born").isNull() | (F.col("at") > F.col("born")))
        .select("id")
        .distinct()
    )
    patch_rows = (
        req.patches(log)
        .join(births, "id")
        .filter(F.col("born").isNull() | (order > F.col("born")))
        .drop("born")
    )
    alive = rows.unionByName(created.select(*OPERATIONAL_COLUMNS)).join(deaths, "id", "left_anti")
    return req.apply_patches(alive, patch_rows).select(*OPERATIONAL_COLUMNS)


def answer_request_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The record store run from the stream of requests: records are created,
    updated and deleted, created ones published, and every request answered.  A
    run with the same ``root`` goes on with the requests that came since.

    All requests that wait are one batch: a batch rewrites the records, and its
    requests act in the order of their numbers, in whichever files they lie."""
    root = root or work_folder(spark, "answer_request_stream")
    store = RecordStore(spark, root, _rows(spark, base_dir))
    requests = jobs.stored_table_stream(spark, base_dir, "todo_requests")
    serve(store, requests, f"{root}/checkpoint", jobs.AVAILABLE_NOW).awaitTermination()
    return store.answers()
