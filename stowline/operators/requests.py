"""The record-store request log as table jobs: creates, patches, deletes and
reads by id, applied in bulk to the operational table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.records import MALFORMED
from stowline.operators.decode import decode_json
from stowline.operators.numbering import number_rows

COLLECTION_PATH = "/todo"
ITEM_PATH = r"^/todo/([0-9]+)\z"
REQUEST_ORDER = ("received_at", "request_id")
_REQUEST_KEEP = ("request_id", "received_at", "method", "path_id")


def with_path_id(requests: DataFrame) -> DataFrame:
    """``path_id``: the id of a ``/todo/<digits>`` path, else null."""
    digits = F.regexp_extract(F.col("path"), ITEM_PATH, 1)
    return requests.withColumn(
        "path_id", F.when(F.col("path").rlike(ITEM_PATH), digits.try_cast("bigint"))
    )


def _decoded_bodies(requests: DataFrame) -> DataFrame:
    return decode_json(requests, "body", _REQUEST_KEEP)


def create_requests(requests: DataFrame) -> DataFrame:
    """POST /todo requests with their decoded body (error may be
    ``malformed``); a null body decodes as malformed."""
    posts = with_path_id(requests).filter(
        (F.col("method") == "POST") & (F.col("path") == COLLECTION_PATH)
    )
    return _decoded_bodies(posts)


def valid_creates(requests: DataFrame) -> DataFrame:
    return create_requests(requests).filter(F.coalesce(F.col("error") != MALFORMED, F.lit(True)))


def patches(requests: DataFrame) -> DataFrame:
    """PUT /todo/<id> requests whose body decodes (not malformed), as
    (request_id, received_at, id, title, description, done, has_due_date,
    start, due)."""
    puts = with_path_id(requests).filter((F.col("method") == "PUT") & F.col("path_id").isNotNull())
    decoded = _decoded_bodies(puts).filter(F.coalesce(F.col("error") != MALFORMED, F.lit(True)))
    return decoded.select(
        "request_id",
        "received_at",
        F.col("path_id").alias("id"),
        "title",
        "description",
        "done",
        "has_due_date",
        "start",
        "due",
    )


def item_requests(requests: DataFrame, method: str) -> DataFrame:
    """(request_id, received_at, id) of ``method`` requests on /todo/<id>."""
    return (
        with_path_id(requests)
        .filter((F.col("method") == method) & F.col("path_id").isNotNull())
        .select("request_id", "received_at", F.col("path_id").alias("id"))
    )


def number_creates(creates: DataFrame, last_id: int) -> DataFrame:
    """Valid create requests numbered last_id + 1, ... in request order; the
    id inside a body is ignored."""
    return number_rows(creates.drop("id"), [F.col(c) for c in REQUEST_ORDER], last_id + 1)


def _order_key(*fields: str) -> Column:
    return F.struct(*[F.col(c) for c in REQUEST_ORDER], *[F.col(c) for c in fields])


def latest_patches(patch_rows: DataFrame) -> DataFrame:
    """Per id: the last patch's fields and the dates of the last patch that
    had a dueDate.  One aggregation; partial aggregates absorb hot ids."""
    last = F.max(_order_key("title", "description", "done", "has_due_date")).alias("last")
    last_dates = F.max(F.when(F.col("has_due_date"), _order_key("start", "due"))).alias("last_dates")
    return patch_rows.groupBy("id").agg(last, last_dates)


def apply_patches(rows: DataFrame, patch_rows: DataFrame) -> DataFrame:
    """Rows with their patches applied: title, description and done from the
    last patch, even when null; start and due from the last patch that had a
    dueDate, nulls included, else unchanged.  A last patch with both dates
    already carries done = start < due.  Rows without patches are
    unchanged."""
    latest = latest_patches(patch_rows)
    joined = rows.join(latest, "id", "left")
    patched = F.col("last").isNotNull()
    dated = F.col("last_dates").isNotNull()
    return joined.select(
        "id",
        F.when(patched, F.col("last.description")).otherwise(F.col("description")).alias("description"),
        F.when(patched, F.col("last.done")).otherwise(F.col("done")).alias("done"),
        F.when(dated, F.col("last_dates.due")).otherwise(F.col("due")).alias("due"),
        F.when(dated, F.col("last_dates.start")).otherwise(F.col("start")).alias("start"),
        F.when(patched, F.col("last.title")).otherwise(F.col("title")).alias("title"),
    )


def find_by_key(rows: DataFrame, record_id: int) -> DataFrame:
    """The row with ``record_id``, or no row.  The equality filter reaches the
    scan (and row-group statistics) of a Parquet table."""
    return rows.filter(F.col("id") == F.lit(record_id)).limit(1)


def find_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose id is among ``keys.id``."""
    return rows.join(keys.select("id").distinct(), "id", "left_semi")
