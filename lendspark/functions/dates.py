"""Strict date parsing of the transaction day text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; any other text (day-first, blanks, null) gives NULL."""
    return F.when(text.rlike(ISO_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def month_start(day: Column) -> Column:
    """First day of the month of ``day`` (NULL stays NULL)."""
    return F.trunc(day, "month")


def as_date(value) -> Column:
    """A date from ``datetime.date``, ISO text or a column."""
    return value.cast("date") if isinstance(value, Column) else F.lit(str(value)).cast("date")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))
