"""Tab-separated text: dumps of the operational table and the text table.

Fields are joined by single tabs; null is written ``\\N``; backslash, tab,
newline and carriage return in text are escaped as ``\\\\``, ``\\t``, ``\\n``
and ``\\r``.  Every row is one physical line, and a text that is literally
``\\N`` is written ``\\\\N`` and stays apart from null.  The CSV writer is not
used: it quotes and trims values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowline.functions.dates import format_date
from stowline.functions.text import dump_field


def _field(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return dump_field(F.when(col, F.lit("t")).when(~col, F.lit("f")))
    if isinstance(dtype, T.DateType):
        return dump_field(format_date(col))
    return dump_field(col.cast("string"))


def delimited_lines(df: DataFrame) -> DataFrame:
    """One text line per row, fields in column order."""
    fields = [_field(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def write_delimited(df: DataFrame, path: str, mode: str = "append") -> None:
    delimited_lines(df).write.mode(mode).text(path)
