"""Typed ingest of landed workbook cells.

Staff workbooks land as text cells, one row per sheet row (``sheet_rows``),
with file metadata in ``uploads``. ``type_sheet_rows`` parses dates and
numbers with fixed rules and returns both the typed session rows and the
rows set aside because their date cannot be read; together they cover every
sheet row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.config import METRICS, SHEET_METRIC_COLUMNS
from loadlens.functions.dates import parse_sheet_date
from loadlens.functions.numbers import parse_decimal
from loadlens.functions.text import normalize_shift, strip_edges

TYPED_COLUMNS: tuple[str, ...] = (
    "row_id", "upload_id", "sheet_row", "session_ts", "session_day", "season", "athlete",
    "squad", "shift", "shift_norm", "match_day", "drill", *METRICS,
)


def with_upload_info(sheet_rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Sheet rows with their workbook's squad and date system (NULL if unknown)."""
    meta = uploads.select("upload_id", F.col("squad").alias("squad"), "date_system")
    return sheet_rows.join(meta, "upload_id", "left")


def parsed_day(rows: DataFrame) -> Column:
    return parse_sheet_date(F.col("fecha"), F.col("date_system"))


def typed_rows(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Typed session rows of sheet rows (with upload info) whose date parses.

    With ``strict`` an unreadable date fails the job, naming the row,
    instead of leaving the row to the quarantine. Metric and match-day
    columns that the sheets lack are NULL.
    """
    day = parsed_day(rows)
    cell = lambda name: F.col(name) if name in rows.columns else F.lit(None).cast("string")
    if strict:
        message = F.concat(F.lit("unreadable session date in sheet row_id "), F.col("row_id").cast("string"))
        day = F.when(day.isNull(), F.raise_error(message)).otherwise(day)
    staged = rows.withColumn("session_day", day).filter(F.col("session_day").isNotNull())
    return staged.select(
        "row_id",
        "upload_id",
        "sheet_row",
        F.col("session_day").cast("timestamp_ntz").alias("session_ts"),
        "session_day",
        F.year("session_day").alias("season"),
        F.col("atleta").alias("athlete"),
        "squad",
        F.col("turno").alias("shift"),
        normalize_shift(F.col("turno")).alias("shift_norm"),
        cell("md").alias("match_day"),
        F.lit(None).cast("string").alias("drill"),
        *[parse_decimal(cell(name)).alias(metric) for name, metric in SHEET_METRIC_COLUMNS.items()],
    )


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Sheet rows (with upload info) whose date cannot be read: every raw cell as text, and the reason."""
    blank = F.col("fecha").isNull() | (strip_edges(F.col("fecha")) == "")
    bad = rows.withColumn("_day", parsed_day(rows)).filter(F.col("_day").isNull())
    cells = ["fecha", "atleta", "turno", "md", *SHEET_METRIC_COLUMNS]
    return bad.select(
        "row_id", "upload_id", "sheet_row", *cells,
        F.when(blank, F.lit("empty")).otherwise(F.lit("unparsable")).alias("reason"),
    )


def write_ingest(rows: DataFrame, typed_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write typed rows (partitioned by season) and the quarantine with raw cells."""
    typed_rows(rows).write.mode(mode).partitionBy("season").parquet(typed_path)
    quarantine_rows(rows).write.mode(mode).parquet(quarantine_path)
