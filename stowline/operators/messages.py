"""Messages of the created-records topic: keys, values and their checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.dates import format_date
from stowline.functions.keys import KEY_BYTES, decode_key, key_status, key_text, utf8_text
from stowline.functions.records import MALFORMED, MISSING_DUE, field, json_fields
from stowline.operators.decode import decode_json

# Positional columns of the original comma split of a message value.
SPLIT_COLUMNS = ("title", "description", "done", "due", "startdate")
# Message statuses, in the order they are checked.
STATUSES = ("null_key", "bad_key", "null_value", MALFORMED, MISSING_DUE, "ok")


def raw_messages(topic: DataFrame) -> DataFrame:
    """(key, value) as text; broker columns are dropped."""
    return topic.select(key_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"))


def _decoded(topic: DataFrame, keep: list[str]) -> DataFrame:
    return decode_json(topic.withColumn("_text", utf8_text(F.col("value"))), "_text", keep)


def parsed_messages(topic: DataFrame, record_id: Column | None = None) -> DataFrame:
    """The six text columns of the parsed table: id from the key (or
    ``record_id``); the record fields from the decoded value when it decodes
    (missing due allowed), else null.  The id inside the value is ignored."""
    own_id = decode_key(F.col("key")).cast("string") if record_id is None else record_id
    keyed = topic.withColumn("_key_id", own_id)
    decoded = _decoded(keyed, ["_key_id"])
    usable = F.col("error").isNull() | (F.col("error") == MISSING_DUE)

    def keep(c: Column) -> Column:
        return F.when(usable, c)

    return decoded.select(
        F.col("_key_id").alias("id"),
        keep(F.col("description")).alias("description"),
        keep(F.col("done").cast("string")).alias("done"),
        keep(format_date(F.col("due"))).alias("due"),
        keep(format_date(F.col("start"))).alias("startdate"),
        keep(F.col("title")).alias("title"),
    )


def without_repeats(topic: DataFrame) -> DataFrame:
    """One message of each key and value.  Messages without a key stay, as they
    cannot be told to be repeats.  In a stream, what was seen is kept for good, as
    hashes, so a repeat is known in any later batch."""
    own = F.when(F.col("key").isNull(), F.struct("topic", "partition", "offset"))
    marked = topic.select("*", own.alias("_own"), F.sha2("key", 256).alias("_key"), F.sha2("value", 256).alias("_value"))
    return marked.dropDuplicates(["_own", "_key", "_value"]).drop("_own", "_key", "_value")


def without_records(raw: DataFrame, parsed: DataFrame, gone: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The raw and the parsed message table without the messages of the records
    in ``gone``, found by their key or by the id in their value.

    A parsed row doesn't show which message it came from, so as many equal rows
    are taken out as there are messages gone.  It has its message's key as id, or
    none if the key wasn't an id."""
    marked = (
        with_value_id(raw)
        .join(gone.select(F.col("gone").cast("string").alias("key"), F.lit(True).alias("by_key")), "key", "left")
        .join(gone.select(F.col("gone").alias("value_id"), F.lit(True).alias("by_value")), "value_id", "left")
    )
    goes = F.col("by_key").isNotNull() | F.col("by_value").isNotNull()
    taken = parsed_messages(marked.where(goes).select("key", "value"), F.col("key"))
    without_id = taken.exceptAll(parsed).withColumn("id", F.lit(None).cast("string"))
    return marked.where(~goes).select("key", "value"), parsed.exceptAll(taken).exceptAll(without_id)


def split_fragments(topic: DataFrame) -> DataFrame:
    """The value split at every comma, pieces 0-4 kept verbatim as title,
    description, done, due and startdate; missing pieces are null."""
    pieces = F.split(utf8_text(F.col("value")), ",", -1)
    return topic.select(
        key_text(F.col("key")).alias("id"),
        *[F.get(pieces, i).alias(name) for i, name in enumerate(SPLIT_COLUMNS)],
    )


def key_statuses(topic: DataFrame) -> DataFrame:
    return topic.select(
        "partition", "offset", decode_key(F.col("key")).alias("id"), key_status(F.col("key")).alias("key_status")
    )


def with_value_id(topic: DataFrame) -> DataFrame:
    """``topic`` with ``value_id``, the integer ``id`` inside a value that is a
    JSON object, else null."""
    fields = json_fields(utf8_text(F.col("value")))
    parsed = topic.select(*topic.columns, F.inline(F.array(F.struct(field(fields, "id").alias("_id")))))
    value_id = F.when(F.col("_id").rlike(r"^-?[0-9]+\z"), F.col("_id").try_cast("bigint"))
    return parsed.withColumn("value_id", value_id).drop("_id")


def key_mismatches(topic: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object and whose key id differs from the
    value's integer ``id`` (null when absent or not an integer; two nulls are
    equal)."""
    parsed = topic.select(
        "partition",
        "offset",
        decode_key(F.col("key")).alias("key_id"),
        F.inline(F.array(F.struct(json_fields(utf8_text(F.col("value"))).alias("_fields")))),
    ).filter(F.col("_fields").isNotNull())
    id_text = field(F.col("_fields"), "id")
    value_id = F.when(id_text.rlike(r"^-?[0-9]+\z"), id_text.try_cast("bigint"))
    return (
        parsed.select("partition", "offset", "key_id", value_id.alias("value_id"))
        .filter(~F.col("key_id").eqNullSafe(F.col("value_id")))
    )


def message_status(topic: DataFrame) -> DataFrame:
    """Each message with ``status``, the first problem found: null key, key
    not 8 bytes, null value, then the value's decode error, else 'ok'."""
    decoded = _decoded(topic.withColumn("_key", F.col("key")).withColumn("_value", F.col("value")), ["_key", "_value"])
    status = (
        F.when(F.col("_key").isNull(), F.lit("null_key"))
        .when(F.octet_length("_key") != KEY_BYTES, F.lit("bad_key"))
        .when(F.col("_value").isNull(), F.lit("null_value"))
        .otherwise(F.coalesce(F.col("error"), F.lit("ok")))
    )
    return decoded.select(status.alias("status"))


def due_date_pairs(topic: DataFrame) -> DataFrame:
    """(due_date text, id) of messages whose value decodes without error and
    whose key decodes to an id; the value's own id is ignored."""
    keyed = topic.withColumn("_key_id", decode_key(F.col("key")))
    decoded = _decoded(keyed, ["_key_id"])
    return decoded.filter(F.col("error").isNull() & F.col("_key_id").isNotNull()).select(
        format_date(F.col("due")).alias("due_date"), F.col("_key_id").alias("id")
    )


def status_counts(statuses: DataFrame) -> DataFrame:
    """Counts per status, every status present (0 where none has it)."""
    counts = statuses.groupBy("status").agg(F.count(F.lit(1)).alias("messages"))
    all_statuses = counts.sparkSession.createDataFrame([(s,) for s in STATUSES], "status string")
    return all_statuses.join(counts, "status", "left").select(
        "status", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages")
    )
