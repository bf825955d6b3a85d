"""New files of the JSON-lines store, loaded once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.operators import validate
from stowline.operators.decode import decode_lines
from stowline.sinks.lake import flatten_records
from stowline.streaming.lake_table import StreamedTable
from stowline.streaming.versioned import VersionedTable

QUARANTINED = "file_name string, value string, reasons array<string>"


def load_new_files(
    spark: SparkSession, store: str, table: str, root: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the accepted records of files that no earlier run has read to the
    catalog table ``table``, and their rejected lines, with file and reasons, to the
    quarantine under ``root``.  The checkpoint there remembers the files."""
    lines = (
        spark.readStream.format("text")
        .schema("value string")
        .option("lineSep", "\n")
        .load(store)
        .select(F.col("_metadata.file_path").alias("file_name"), "value")
    )
    checked = VersionedTable(spark, f"{root}/checked")
    schema = flatten_records(decode_lines(spark.createDataFrame([], "line_id int, value string"))).schema
    target = StreamedTable(spark, table, f"{root}/table", schema)

    def load(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_lines(batch.withColumn("text", F.col("value")), "text", ("file_name", "value"))
        checked.commit(validate.line_reasons(decoded), batch_id)  # each line is decoded once for both
        target.append(flatten_records(validate.accepted(checked.read(batch_id))), batch_id)

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines that ``load_new_files`` has rejected so far."""
    checked = VersionedTable(spark, f"{root}/checked").read_all()
    if checked is None:
        return spark.createDataFrame([], QUARANTINED)
    return validate.rejected(checked).select("file_name", "value", "reasons")
