"""Literal helpers for analysis parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A naive (zone-less) timestamp literal, independent of the session zone."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def as_of(sessions: DataFrame, cutoff: dt.datetime | dt.date | str | None) -> DataFrame:
    """Rows at or before an optional cutoff (``session_ts <= cutoff``)."""
    if cutoff is None:
        return sessions
    return sessions.filter(F.col("session_ts") <= ntz_literal(cutoff))
