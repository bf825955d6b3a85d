"""The tab-separated text table: a folder of delimited lines (see
:mod:`stowline.sinks.delimited`) with a fixed schema, which SQL can query by name.

Spark's own delimited format can't tell null, empty text and ``\\N`` apart, so the
name is a view in the catalog that splits and unescapes the lines.  It lists the
files anew for every query, in any session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowline.session import path_exists
from stowline.sinks.delimited import write_delimited
from stowline.sources.delimited import read_delimited


def _field_sql(at: int, field: T.StructField) -> str:
    """SQL for one field of a line ``f``: the null marker is null, escapes are undone."""
    unescaped = "p"
    for escape in "tnr":
        unescaped = f"replace({unescaped}, r'\\{escape}', '\\{escape}')"
    text = f"array_join(transform(split(f[{at}], r'\\\\\\\\', -1), p -> {unescaped}), r'\\')"
    return f"try_cast(if(f[{at}] = r'\\N', null, {text}) AS {field.dataType.simpleString()})"


class TextTable:
    """Create, append to, read and clear a tab-separated text table."""

    def __init__(self, spark: SparkSession, name: str, path: str, schema: T.StructType):
        self.spark = spark
        self.name = name
        self.path = path
        self.schema = schema

    def create(self) -> None:
        """Create the table's folder with no rows, unless it exists, and name it."""
        if not path_exists(self.spark, self.path):
            self.spark.createDataFrame([], "value string").write.text(self.path)
        fields = ", ".join(f"{_field_sql(i, f)} AS `{f.name}`" for i, f in enumerate(self.schema.fields))
        lines = f"SELECT split(value, '\\t', -1) AS f FROM text.`{self.path}`"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {fields} FROM ({lines}) WHERE size(f) = {len(self.schema)}"
        )

    def append(self, rows: DataFrame) -> None:
        """Insert rows by column list: columns the rows lack are null."""
        cols = [
            F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType)
            for f in self.schema.fields
        ]
        write_delimited(rows.select(*[c.alias(f.name) for c, f in zip(cols, self.schema.fields)]), self.path)

    def insert_values(self, columns: list[str], values: list[tuple]) -> None:
        """Insert literal rows by column list, as ``INSERT INTO t (...) VALUES
        (...)`` does; the caller supplies ids."""
        types = {f.name: f.dataType for f in self.schema.fields}
        schema = ", ".join(f"`{c}` {types[c].simpleString()}" for c in columns)
        self.append(self.spark.createDataFrame(values, schema))

    def clear(self) -> None:
        """Delete every row, keeping the table, its location and its schema."""
        self.spark.createDataFrame([], "value string").write.mode("overwrite").text(self.path)

    def read(self) -> DataFrame:
        return read_delimited(self.spark, self.path, self.schema)
