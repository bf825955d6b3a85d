"""Jobs over the operational table (``todo_rows`` holds its snapshot) and
its text dumps (``todo_dump_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.keys import encode_key
from stowline.operators import records, validate
from stowline.operators.decode import RECORD_COLUMNS
from stowline.schemas import OPERATIONAL, OPERATIONAL_COLUMNS, TEXT_TABLE
from stowline.session import run_suffix, work_folder
from stowline.sinks.delimited import write_delimited
from stowline.sinks.files import append_json_lines, recreate_table
from stowline.sinks.lake import append_to_lake_table
from stowline.sinks.text_table import TextTable
from stowline.sinks.topics import publish
from stowline.sources.delimited import load_dump_lines, parse_delimited
from stowline.sources.jsonl import read_store
from stowline.sources.lake import read_lake_records
from stowline.sources.store import is_empty, read_store_table
from stowline.sources.tables import read_table, table_path


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "todo_rows")


def list_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole operational table, every column as stored."""
    return read_store_table(spark, "parquet", table_path(base_dir, "todo_rows")).select(*OPERATIONAL_COLUMNS)


def is_store_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: whether the store holds no row (reads at most one row)."""
    return is_empty(read_store_table(spark, "parquet", table_path(base_dir, "todo_rows")))


def derive_done_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, done) with done recomputed from the dates where both exist."""
    return records.with_derived_done(_rows(spark, base_dir)).select("id", "done")


def validate_operational_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a blank title or description, with the reasons, written to
    a quarantine table."""
    rejected = validate.rejected(validate.row_reasons(_rows(spark, base_dir))).select("id", "reasons")
    out = work_folder(spark, "validate_operational_rows")
    rejected.write.parquet(out)
    return spark.read.parquet(out)


def format_date_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record dates as yyyy-MM-dd text."""
    return records.date_texts(_rows(spark, base_dir))


def encode_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row as one line of JSON in the record's wire shape."""
    return records.record_json(_rows(spark, base_dir))


def encode_message_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, key): the id as an 8-byte signed big-endian key."""
    return _rows(spark, base_dir).select("id", encode_key(F.col("id")).alias("key"))


def due_date_groups_from_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the operational rows grouped by their stored due date."""
    return records.ids_by_date(_rows(spark, base_dir))


def publish_record_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row published as a keyed event on ``todo_created``; returns the
    topic's contents as a reader sees them."""
    out = work_folder(spark, "publish_record_table")
    publish(records.keyed_events(_rows(spark, base_dir)), "todo_created", out)
    return spark.read.parquet(out).select("key", "value")


def export_delimited_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table dumped as tab-separated lines into a folder of text files."""
    out = work_folder(spark, "export_delimited_dump")
    write_delimited(_rows(spark, base_dir).select(*OPERATIONAL_COLUMNS), out, mode="overwrite")
    return spark.read.text(out).withColumnRenamed("value", "line")


def load_dump_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump data lines as typed rows; the rows are also loaded into the
    tab-separated text table."""
    rows = load_dump_lines(read_table(spark, base_dir, "todo_dump_lines"))
    out = work_folder(spark, "load_dump_files")
    rows.write.parquet(f"{out}/rows")
    loaded = spark.read.parquet(f"{out}/rows")
    table = TextTable(spark, f"text_todos_{run_suffix()}", f"{out}/text_table", TEXT_TABLE)
    table.create()
    table.append(records.to_text_table(loaded))
    return loaded


def dump_round_trip_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that a dump and reload would change, as a bag difference; empty
    when the round trip is lossless."""
    exported = _rows(spark, base_dir).select(*OPERATIONAL_COLUMNS)
    out = work_folder(spark, "dump_round_trip_diff")
    write_delimited(exported, out, mode="overwrite")
    loaded = parse_delimited(spark.read.text(out), OPERATIONAL)
    return records.bag_difference(exported, loaded, "exported", "loaded")


def clear_text_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the dump rows into the text table, then delete all its rows while
    keeping the table; returns the (empty) table."""
    table = TextTable(spark, f"text_todos_{run_suffix()}", work_folder(spark, "clear_text_table"), TEXT_TABLE)
    table.create()
    table.append(records.to_text_table(load_dump_lines(read_table(spark, base_dir, "todo_dump_lines"))))
    table.clear()
    return table.read()


def jsonl_store_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the rows to a JSON-lines store, one line each, and read the
    store back as records."""
    out = work_folder(spark, "jsonl_store_round_trip")
    append_json_lines(_rows(spark, base_dir), out)
    return read_store(spark, out).select(*RECORD_COLUMNS)


def lake_table_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rows to the typed lake table (rows lacking a required column
    are reported, not written) and read them back as records."""
    root = work_folder(spark, "lake_table_round_trip")
    name = f"todos_{run_suffix()}"
    missing = append_to_lake_table(spark, _rows(spark, base_dir), name, f"{root}/todos")
    missing.write.parquet(f"{root}/missing_required")
    return read_lake_records(spark.table(name))


def reload_file_store(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """The record store, kept as files under the table name ``name``, created
    anew from its schema and bulk-loaded with all rows; returns its contents."""
    name = name or f"record_store_{run_suffix()}"
    recreate_table(spark, name, OPERATIONAL, work_folder(spark, "record_store"))
    _rows(spark, base_dir).select(*OPERATIONAL_COLUMNS).write.insertInto(name)
    return spark.table(name)
