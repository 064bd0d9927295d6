"""Time and date column expressions.

Every function returns a native ``Column`` so the work stays inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimforge.functions.text import as_column

# Day zero of SAS date numbers.
SAS_EPOCH = _dt.date(1960, 1, 1)

# Weekday numbering styles: Monday = 0, Sunday = 0, or the three-letter English name.
WEEKDAY_STYLES = ("monday0", "sunday0", "abbrev")


def from_epoch_millis(c) -> Column:
    """Epoch milliseconds to a UTC timestamp, keeping the milliseconds."""
    return F.timestamp_millis(as_column(c).cast("long"))


def from_epoch_whole_seconds(c) -> Column:
    """Epoch milliseconds to a timestamp at whole seconds (``ts div 1000``)."""
    ms = as_column(c).cast("long")
    return F.timestamp_seconds(((ms - (ms % F.lit(1000))) / F.lit(1000)).cast("long"))


def truncate_to_second(c) -> Column:
    """Drop the fraction of a second from a timestamp."""
    return F.date_trunc("second", as_column(c))


def weekday(c, style: str = "monday0") -> Column:
    """Day of the week in one of three numbering styles."""
    c = as_column(c)
    if style == "monday0":
        return F.weekday(c)
    if style == "sunday0":
        return F.dayofweek(c) - F.lit(1)
    if style == "abbrev":
        return F.date_format(c, "E")
    raise ValueError(f"unknown weekday style {style!r}; expected one of {WEEKDAY_STYLES}")


def calendar_parts(c, weekday_style: str = "monday0") -> list[Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday of a timestamp."""
    c = as_column(c)
    return [
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        weekday(c, weekday_style).alias("weekday"),
    ]


def from_sas_days(c) -> Column:
    """Days since 1960-01-01 (a SAS date number) to a date; null stays null."""
    days = as_column(c).try_cast("int")
    return F.date_add(F.lit(SAS_EPOCH), days)


def replace_sentinel(c, sentinel: str, value: str) -> Column:
    """Replace one exact sentinel text (such as ``D/S``) by another before parsing."""
    c = as_column(c)
    return F.when(c == F.lit(sentinel), F.lit(value)).otherwise(c)


def parse_date(c, fmt: str) -> Column:
    """Parse an eight-digit date text such as ``yyyyMMdd`` or ``MMddyyyy``.

    Text that is not exactly eight digits, or that names no real day, gives null.
    """
    c = as_column(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, fmt))


def year_month_from_text(c) -> tuple[Column, Column]:
    """Integer year and month cut from an ISO date text ``yyyy-MM-dd``."""
    c = as_column(c)
    return (F.substring(c, 1, 4).try_cast("int"), F.substring(c, 6, 2).try_cast("int"))
