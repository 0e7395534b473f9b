"""Date expressions: calendar weeks, seasons and workbook date cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadlens.config import WEEKDAYS_ES
from loadlens.functions.text import strip_edges

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_MIDNIGHT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00$"
_DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_SERIAL = r"^[0-9]+(\.0)?$"
#: Days from 1970 on that a timestamp can hold; later serial numbers are no dates.
_LAST_DAY = 106_751_990


def week_start(day: Column) -> Column:
    """The Monday on or before a date (weeks run Monday to Sunday)."""
    return F.trunc(day, "week")


def session_day(ts: Column) -> Column:
    """Calendar date of a session timestamp, time of day dropped."""
    return F.to_date(ts)


def weekday_es(day: Column) -> Column:
    """Spanish weekday name of a date."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS_ES])
    return F.element_at(names, F.weekday(day) + 1)


def parse_sheet_date(text: Column, date_system: Column) -> Column:
    """Date from a workbook cell, or NULL when it cannot be read.

    Accepted: ``yyyy-MM-dd``, ``yyyy-MM-dd 00:00:00``, day-first
    ``dd/MM/yyyy`` (each must be an existing date) and whole serial day
    numbers (optionally ``n.0``) counted from 1899-12-30, or from 1904-01-01
    when the workbook uses the 1904 date system.
    """
    t = strip_edges(text)
    iso = F.try_to_timestamp(F.substring(t, 1, 10), F.lit("yyyy-MM-dd")).cast("date")
    day_first = F.try_to_timestamp(t, F.lit("dd/MM/yyyy")).cast("date")
    serial = F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("int")
    base = F.when(date_system == "1904", F.lit("1904-01-01").cast("date")).otherwise(
        F.lit("1899-12-30").cast("date")
    )
    counted = F.date_add(base, serial)
    return (
        F.when(t.rlike(_ISO_DATE) | t.rlike(_ISO_MIDNIGHT), iso)
        .when(t.rlike(_DAY_FIRST), day_first)
        .when(t.rlike(_SERIAL) & (F.unix_date(counted) <= _LAST_DAY), counted)
    )
