"""Reading tab-separated dumps and the text table back into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowline.functions.dates import parse_strict_date
from stowline.functions.text import parse_flag, read_dump_field
from stowline.schemas import OPERATIONAL

# Data lines of a dump start with a digit; SQL around them does not.
DATA_LINE = r"^[0-9]"


def _typed(field: Column, dtype: T.DataType) -> Column:
    text = read_dump_field(field)
    if isinstance(dtype, T.BooleanType):
        return parse_flag(text)
    if isinstance(dtype, T.DateType):
        return parse_strict_date(text)
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def parse_delimited(
    lines: DataFrame, schema: T.StructType = OPERATIONAL, text_col: str = "value", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Split lines at tabs into ``schema``'s columns.  Lines with another
    number of fields are dropped; ``\\N`` is null; escapes are undone."""
    width = len(schema.fields)
    parts = lines.select(*keep, F.split(F.col(text_col), "\t", -1).alias("f")).filter(
        F.size("f") == width
    )
    return parts.select(
        *keep,
        *[
            _typed(F.get(F.col("f"), i), f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)
        ],
    )


def data_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Only the dump's data lines: comments, statements, the end marker and
    empty lines are dropped."""
    return lines.filter(F.col(text_col).rlike(DATA_LINE))


def load_dump_lines(lines: DataFrame, schema: T.StructType = OPERATIONAL) -> DataFrame:
    """Dump lines (``line_id``, ``value``) to typed rows with their line id."""
    return parse_delimited(data_lines(lines), schema, keep=("line_id",))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A folder of tab-separated lines (the text table) as typed rows."""
    return parse_delimited(spark.read.text(path), schema)
