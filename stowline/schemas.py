"""Schemas of the record and of the tables and streams that carry it."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a record on the wire, in the order the services write them.
WIRE_FIELDS = ("title", "description", "done", "dueDate", "id")
# Fields of the embedded due-date object.
DUE_DATE_FIELDS = ("start", "due")

# The operational table `todos` (one row per record, dates as columns).
OPERATIONAL = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("description", T.StringType()),
        T.StructField("done", T.BooleanType()),
        T.StructField("due", T.DateType()),
        T.StructField("start", T.DateType()),
        T.StructField("title", T.StringType()),
    ]
)
OPERATIONAL_COLUMNS = [f.name for f in OPERATIONAL.fields]

# The typed lake table: id, title and done are required, dates are text.
LAKE_TABLE = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("description", T.StringType()),
        T.StructField("done", T.BooleanType(), False),
        T.StructField("start_date", T.StringType()),
        T.StructField("due_date", T.StringType()),
    ]
)
LAKE_REQUIRED = [f.name for f in LAKE_TABLE.fields if not f.nullable]

# The tab-separated text table fed from dumps and from the mirror.
TEXT_TABLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("done", T.StringType()),
        T.StructField("due", T.DateType()),
        T.StructField("startdate", T.DateType()),
        T.StructField("title", T.StringType()),
    ]
)

# Columns of a message topic as the message source delivers them.
TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The raw message table and the parsed message table (all text).
RAW_MESSAGES = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)
PARSED_MESSAGES = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("id", "description", "done", "due", "startdate", "title")
    ]
)

# Change events as read from the change topics: JSON key and value.
CHANGE_TOPIC = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Change metadata added to every mirrored row, in output order.
CHANGE_METADATA = ("__op", "__table", "__source_ts_ms", "__db", "__deleted", "__lsn")
