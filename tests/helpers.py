"""Building small export tables for tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

from loadlens.config import METRICS

GPS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("session_ts", T.TimestampNTZType()),
        T.StructField("athlete", T.StringType()),
        T.StructField("squad", T.StringType()),
        T.StructField("shift", T.StringType()),
        T.StructField("match_day", T.StringType()),
        T.StructField("drill", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in METRICS],
        T.StructField("device_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("notes", T.StringType()),
    ]
)


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text) if " " in text or "T" in text else dt.datetime.fromisoformat(text + " 00:00:00")


def gps_row(row_id, athlete, session_ts, distance_total=None, shift="T", squad="S", match_day=None, **metrics):
    values = {m: metrics.get(m) for m in METRICS}
    values["distance_total"] = distance_total
    values = {m: None if v is None else float(v) for m, v in values.items()}
    return (
        row_id, 1, ts(session_ts), athlete, squad, shift, match_day, None,
        *[values[m] for m in METRICS],
        "GV-1", dt.datetime(2026, 1, 1), None,
    )


def write_tables(spark, folder: str, **tables) -> str:
    """Write each (rows, schema) pair as ``<name>.parquet`` under ``folder``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
