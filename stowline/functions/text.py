"""Text rules: blank checks and the escapes of tab-separated dumps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The null marker of tab-separated dumps.
NULL_MARKER = "\\N"
# Escapes of tab-separated dumps, backslash first: (character, escaped form).
DUMP_ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def is_blank(text: Column) -> Column:
    """True for null, empty, or text made only of U+0000 to U+0020.  Other
    Unicode spaces count as text."""
    return ~F.coalesce(text.rlike("[^\\x00-\\x20]"), F.lit(False))


def escape_dump_field(text: Column) -> Column:
    """Escape backslash, tab, newline and carriage return, backslash first, so
    the value fits on one physical line."""
    out = text
    for raw, escaped in DUMP_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def unescape_dump_field(text: Column) -> Column:
    """Undo :func:`escape_dump_field`, reading left to right: split at doubled
    backslashes, unescape tab, newline and carriage return in each piece, and
    join the pieces with single backslashes."""
    pieces = F.split(text, r"\\\\", -1)

    def unescape(piece: Column) -> Column:
        out = piece
        for raw, escaped in DUMP_ESCAPES[1:]:
            out = F.replace(out, F.lit(escaped), F.lit(raw))
        return out

    return F.array_join(F.transform(pieces, unescape), "\\")


def dump_field(value: Column) -> Column:
    """A typed value as one dump field: null as the marker, text escaped."""
    return F.coalesce(escape_dump_field(value.cast("string")), F.lit(NULL_MARKER))


def read_dump_field(field: Column) -> Column:
    """One dump field back to text: the bare marker is null."""
    return F.when(field != F.lit(NULL_MARKER), unescape_dump_field(field))


def parse_flag(text: Column) -> Column:
    """``t``/``true`` to true and ``f``/``false`` to false; anything else null."""
    return (
        F.when(text.isin("t", "true"), F.lit(True))
        .when(text.isin("f", "false"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
