"""File and table writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowline.functions.records import encode_record


def append_json_lines(records: DataFrame, path: str) -> None:
    """Append records to a JSON-lines store, one UTF-8 line per record.
    The store is a bag: appending a record twice stores it twice."""
    records.select(
        encode_record(
            F.col("title"), F.col("description"), F.col("done"), F.col("start"), F.col("due"), F.col("id")
        ).alias("value")
    ).write.mode("append").text(path)


def ddl(schema: T.StructType) -> str:
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in schema.fields
    )


def create_table_if_absent(
    spark: SparkSession, name: str, schema: T.StructType, path: str, fmt: str = "parquet"
) -> None:
    """Create an unpartitioned table at ``path`` unless it exists.  Required
    columns are declared NOT NULL; writers must still check them, as Parquet
    tables accept the declaration without enforcing it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING {fmt} LOCATION '{path}'")


def recreate_table(spark: SparkSession, name: str, schema: T.StructType, path: str, fmt: str = "parquet") -> None:
    """Replace the table ``name``, if there is one, by an empty one at the new
    location ``path``.

    The old table's files stay where they are, for readers that still use
    them.  A managed table is refused, as dropping it would delete its files."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table")
        spark.sql(f"DROP TABLE {name}")
    create_table_if_absent(spark, name, schema, path, fmt)


def register_location(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Name existing lake data by location, files in inner folders included, its
    schema read from the data.  Registering again changes nothing; ``REFRESH``
    makes new files visible."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'"
    )
    spark.sql(f"REFRESH TABLE {name}")


def move_table(spark: SparkSession, name: str, path: str) -> None:
    """Point the table ``name`` at new contents, already written to ``path``.  Its
    old files stay for readers that still use them."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")
