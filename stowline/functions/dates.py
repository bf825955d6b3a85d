"""Parsing and rendering of ``yyyy-MM-dd`` dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wire date: 4-digit year, month 01-12, day 01-31.
WIRE_DATE_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\z"
# Strict ISO date text, as found in dumps.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_wire_date(text: Column) -> Column:
    """Wire date text to a date, moving a day past the month's end to its last
    day (``2025-02-30`` gives 2025-02-28).  Text of any other form gives null."""
    month_start = F.make_date(
        F.substring(text, 1, 4).cast("int"), F.substring(text, 6, 2).cast("int"), F.lit(1)
    )
    day = F.substring(text, 9, 2).cast("int")
    clamped = F.least(F.date_add(month_start, day - 1), F.last_day(month_start))
    return F.when(text.rlike(WIRE_DATE_PATTERN), clamped)


def parse_strict_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else, invalid days included,
    gives null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def format_date(date: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text; null stays null."""
    return F.date_format(date, "yyyy-MM-dd")
