"""Order dates written as text, and calendar days of timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export writes order dates as two-digit month, day and year.
REPORT_DATE_FORMAT = "MM-dd-yy"
_STRICT = r"^[0-9]{2}-[0-9]{2}-[0-9]{2}$"
_LOOSE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_date(c: Column | str) -> Column:
    """Date of 'MM-dd-yy' text (year 20yy); NULL for unpadded, impossible or junk text."""
    c = _col(c)
    return F.when(c.rlike(_STRICT), F.try_to_date(c, REPORT_DATE_FORMAT))


def parse_loose_date(c: Column | str) -> Column:
    """Date of month-day-year text with one- or two-digit month and day ('4-7-22')."""
    c = _col(c)
    return F.when(c.rlike(_LOOSE), F.try_to_date(c, "M-d-yy"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
