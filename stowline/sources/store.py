"""The operational record store, read from a database over JDBC or from a
lake copy, and questions asked of a whole store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_store_table(spark: SparkSession, fmt: str, location: str, **options: str) -> DataFrame:
    """The whole store table.  ``fmt="jdbc"`` reads ``options["dbtable"]``
    from the database at ``location`` (a JDBC URL); give
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` to read it with parallel range queries.  Any other
    format reads a lake copy at ``location``."""
    if fmt == "jdbc":
        return spark.read.format("jdbc").option("url", location).options(**options).load()
    return spark.read.format(fmt).options(**options).load(location)


def is_empty(store: DataFrame) -> DataFrame:
    """One row, ``empty``: true when the store holds no row.  Reads at most
    one row of the store."""
    return store.limit(1).agg((F.count(F.lit(1)) == 0).alias("empty"))


def recreate_jdbc_table(
    spark: SparkSession, url: str, table: str, schema: T.StructType, properties: dict[str, str]
) -> None:
    """Drop the database table and create it again, empty, from ``schema``."""
    spark.createDataFrame([], schema).write.jdbc(url, table, mode="overwrite", properties=properties)


def jdbc_append(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Bulk-append rows over JDBC, one batch insert per task.  At least once:
    a retried task may insert its rows again."""
    rows.write.jdbc(url, table, mode="append", properties=properties)
