"""The to-do record on the wire: JSON decoding and encoding and the derived
``done`` flag.

Decoding rules.  A text is a record when, apart from surrounding white space
and any text after its closing brace, it is one JSON object with
double-quoted names.  ``title`` and ``description`` are text (another JSON
value is kept as its JSON text); ``done`` is a boolean or the strings
``"true"``/``"false"``; ``id`` is an integer or digits in quotes, and an
absent or null id reads as 0; ``dueDate`` is an object holding ``start`` and
``due`` as wire dates.  The error is ``malformed`` for anything else: text
that does not parse, empty text, arrays, ``null``, single quotes, unknown
fields, a non-integer id, an explicit ``"dueDate": null`` or a date of the
wrong form.  Otherwise it is ``missing_due`` when the due date is absent, and
null for a complete record.  Malformed texts have no record fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.functions.dates import format_date, parse_wire_date
from stowline.schemas import DUE_DATE_FIELDS, WIRE_FIELDS

MALFORMED = "malformed"
MISSING_DUE = "missing_due"

# Strict JSON: names and strings in double quotes only.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
# Every JSON value read as text keeps all names, so unknown fields and
# explicit nulls stay visible.
_FIELD_MAP = "MAP<STRING, STRING>"
_INTEGER = r"^-?[0-9]+\z"


def derive_done(start: Column, due: Column, done: Column) -> Column:
    """``start < due`` (strictly) when both dates are present, else ``done``."""
    return F.when(start.isNotNull() & due.isNotNull(), start < due).otherwise(done)


def _has_only(names: Column, allowed: tuple[str, ...]) -> Column:
    return F.size(F.array_except(names, F.array(*[F.lit(a) for a in allowed]))) == 0


def json_fields(text: Column) -> Column:
    """The names and values of a JSON object as a text map (non-text values
    as their JSON text); null when the text is not one JSON object."""
    return F.from_json(text, _FIELD_MAP, JSON_OPTIONS)


def field(fields: Column, name: str) -> Column:
    """One value of a :func:`json_fields` map; null when absent."""
    return F.try_element_at(fields, F.lit(name))


def record_struct(fields: Column, due_date: Column) -> Column:
    """The record decoded from a :func:`json_fields` map of the text and one
    of its ``dueDate`` value.

    Both maps should be columns computed in an earlier projection, so the
    JSON is parsed once per text however often its fields are used.

    Fields: ``id`` (bigint), ``title``, ``description``, ``done`` (with the
    date rule applied), ``start`` and ``due`` (dates), ``has_due_date`` (the
    text carries a ``dueDate`` object), ``start_text`` and ``due_text`` (the
    date texts as given) and ``error`` (null, ``malformed`` or
    ``missing_due``)."""
    names = F.map_keys(fields)
    id_text = field(fields, "id")
    done_text = field(fields, "done")
    has_due_date_name = F.array_contains(names, "dueDate")
    start_text = field(due_date, "start")
    due_text = field(due_date, "due")
    start = parse_wire_date(start_text)
    due = parse_wire_date(due_text)

    bad_id = id_text.isNotNull() & (~id_text.rlike(_INTEGER) | id_text.try_cast("bigint").isNull())
    bad_done = done_text.isNotNull() & ~done_text.isin("true", "false")
    bad_due_date = has_due_date_name & (
        due_date.isNull() | ~_has_only(F.map_keys(due_date), DUE_DATE_FIELDS)
    )
    bad_dates = (start_text.isNotNull() & start.isNull()) | (due_text.isNotNull() & due.isNull())
    malformed = (
        fields.isNull()
        | ~_has_only(names, WIRE_FIELDS)
        | bad_id
        | bad_done
        | F.coalesce(bad_due_date | bad_dates, F.lit(False))
    )
    missing_due = ~has_due_date_name | due_text.isNull()
    error = (
        F.when(malformed, F.lit(MALFORMED))
        .when(missing_due, F.lit(MISSING_DUE))
        .otherwise(F.lit(None).cast("string"))
    )
    supplied_done = (done_text == "true").cast("boolean")
    ok = ~malformed

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return F.struct(
        keep(F.coalesce(id_text.try_cast("bigint"), F.lit(0).cast("bigint"))).alias("id"),
        keep(field(fields, "title")).alias("title"),
        keep(field(fields, "description")).alias("description"),
        keep(derive_done(start, due, supplied_done)).alias("done"),
        keep(start).alias("start"),
        keep(due).alias("due"),
        keep(has_due_date_name).alias("has_due_date"),
        keep(start_text).alias("start_text"),
        keep(due_text).alias("due_text"),
        error.alias("error"),
    )


def encode_record(
    title: Column, description: Column, done: Column, start: Column, due: Column, record_id: Column
) -> Column:
    """A record as JSON text in wire order (title, description, done, dueDate,
    id).  Null fields are left out; text is escaped, so the JSON holds no raw
    line break."""
    due_date = F.when(
        start.isNotNull() | due.isNotNull(),
        F.struct(format_date(start).alias("start"), format_date(due).alias("due")),
    )
    return F.to_json(
        F.struct(
            title.alias("title"),
            description.alias("description"),
            done.alias("done"),
            due_date.alias("dueDate"),
            record_id.alias("id"),
        )
    )
