"""Workbook ingest and delivery audits.

Jobs over the landed workbook cells (``sheet_rows``), the file metadata
(``uploads``) and the device export (``gps_rows``). Each takes a Spark
session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.config import (
    DEVICE_REQUIRED,
    SHEET_KEY_HEADERS,
    SHEET_METRIC_COLUMNS,
    SHEET_METRIC_HEADERS,
    WORKBOOK_REQUIRED,
)
from loadlens.functions.numbers import parse_decimal
from loadlens.functions.text import strip_edges
from loadlens.sources import workbooks as wb
from loadlens.sources.sessions import dated_rows, unique_rows
from loadlens.sources.tables import read_table

def _sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    return wb.with_upload_info(read_table(spark, base_dir, "sheet_rows"), read_table(spark, base_dir, "uploads"))


def ingest_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed session rows of every workbook row whose date parses."""
    return wb.typed_rows(_sheet(spark, base_dir))


def quarantined_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbook rows set aside because their date cannot be read."""
    return wb.quarantine_rows(_sheet(spark, base_dir))


def _workbook_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "uploads").filter(F.col("channel") == "workbook")


def _null_profile(sheet_rows: DataFrame, cells: list[str]) -> DataFrame:
    """Per upload: row count and NULL count of each cell column."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in cells]
    return sheet_rows.groupBy("upload_id").agg(*aggs)


def upload_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and entirely empty required columns of every workbook upload."""
    cells = [SHEET_KEY_HEADERS[h] for h in WORKBOOK_REQUIRED]
    profile = _null_profile(read_table(spark, base_dir, "sheet_rows"), cells)
    ups = _workbook_uploads(spark, base_dir).select("upload_id", "file_name", "headers")
    joined = ups.join(profile, "upload_id", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    checks = [
        F.struct(
            F.lit(header).alias("column_name"),
            F.array_contains(F.col("headers"), header).alias("present"),
            F.coalesce(F.col(f"{SHEET_KEY_HEADERS[header]}__nulls"), F.lit(0)).alias("nulls"),
        )
        for header in WORKBOOK_REQUIRED
    ]
    exploded = joined.select("upload_id", "file_name", "n_rows", F.inline(F.array(*checks)))
    missing = ~F.col("present")
    all_null = F.col("present") & (F.col("nulls") == F.col("n_rows"))
    findings = exploded.filter(missing | all_null)
    return findings.select(
        "upload_id",
        "file_name",
        F.when(missing, F.lit("missing")).otherwise(F.lit("all_null")).alias("kind"),
        "column_name",
        F.when(missing, F.lit(None)).otherwise(F.col("nulls")).cast("bigint").alias("null_count"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def log_findings(findings: DataFrame) -> None:
    """Log every validation finding as a warning, on the executors, without failing."""

    def emit(rows):
        logger = logging.getLogger("loadlens.validation")
        for r in rows:
            logger.warning(
                "upload %s (%s): %s column %s", r["upload_id"], r["file_name"], r["kind"], r["column_name"]
            )

    findings.foreachPartition(emit)


def missing_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required header names each upload lacks, with their place in the required list."""
    ups = read_table(spark, base_dir, "uploads").select("upload_id", "channel", "headers")
    required = F.when(
        F.col("channel") == "workbook", F.array(*[F.lit(h) for h in WORKBOOK_REQUIRED])
    ).when(F.col("channel") == "device", F.array(*[F.lit(h) for h in DEVICE_REQUIRED]))
    listed = ups.select("upload_id", "channel", "headers", F.posexplode(required).alias("pos", "column_name"))
    absent = listed.filter(~F.array_contains(F.col("headers"), F.col("column_name")))
    return absent.select("upload_id", "channel", "column_name", (F.col("pos") + 1).cast("int").alias("position"))


def _cell_headers(spark: SparkSession, base_dir: str) -> dict[str, str]:
    """Sheet cell column -> original header, from the metric catalog (a small config table).

    Columns the catalog does not describe keep their standard header.
    """
    cat = read_table(spark, base_dir, "metric_catalog").filter(F.col("sheet_column").isNotNull())
    headers = {cell: header for header, cell in {**SHEET_KEY_HEADERS, **SHEET_METRIC_HEADERS}.items()}
    for r in cat.select("sheet_column", "source_header").collect():
        headers[r["sheet_column"]] = r["source_header"]
    return headers


def all_null_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet columns present in a workbook's headers whose cells are all NULL."""
    headers = _cell_headers(spark, base_dir)
    cells = ["fecha", "atleta", "turno", "md", *SHEET_METRIC_COLUMNS]
    profile = _null_profile(read_table(spark, base_dir, "sheet_rows"), cells)
    ups = _workbook_uploads(spark, base_dir).select("upload_id", "headers")
    joined = ups.join(profile, "upload_id", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    checks = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.array_contains(F.col("headers"), headers[c]).alias("present"),
            F.coalesce(F.col(f"{c}__nulls"), F.lit(0)).alias("nulls"),
        )
        for c in cells
    ]
    exploded = joined.select("upload_id", "n_rows", F.inline(F.array(*checks)))
    return exploded.filter(F.col("present") & (F.col("nulls") == F.col("n_rows"))).select(
        "upload_id", "column_name", F.col("nulls").cast("bigint").alias("null_count")
    )


def cell_parse_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workbook and column, cells the typed ingest cannot read, with an example."""
    rows = _sheet(spark, base_dir)
    checks = [
        F.struct(
            F.lit("fecha").alias("column_name"),
            F.col("fecha").alias("cell"),
            wb.parsed_day(rows).isNull().alias("bad"),
        )
    ]
    for c in SHEET_METRIC_COLUMNS:
        checks.append(
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell"), parse_decimal(F.col(c)).isNull().alias("bad"))
        )
    cells = rows.select("upload_id", F.inline(F.array(*checks))).filter(F.col("cell").isNotNull())
    bad = F.col("bad") | (strip_edges(F.col("cell")) == "")
    report = cells.groupBy("upload_id", "column_name").agg(
        F.count_if(bad).alias("n_bad"),
        F.count(F.lit(1)).alias("n_cells"),
        F.min(F.when(bad, F.col("cell"))).alias("example"),
    )
    return report.filter(F.col("n_bad") > 0)


def upload_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per received file: rows, session dates covered and unusable rows."""
    ups = read_table(spark, base_dir, "uploads").select("upload_id", "channel", "squad")
    gps = read_table(spark, base_dir, "gps_rows")
    device = gps.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.to_date("session_ts")).alias("first_day"),
        F.max(F.to_date("session_ts")).alias("last_day"),
        F.count_if(F.col("session_ts").isNull()).alias("n_undated"),
    ).withColumn("channel", F.lit("device"))
    sheet = _sheet(spark, base_dir)
    sheet = sheet.withColumn("_day", wb.parsed_day(sheet))
    workbook = sheet.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
        F.count_if(F.col("_day").isNull()).alias("n_undated"),
    ).withColumn("channel", F.lit("workbook"))
    per_file = device.unionByName(workbook)
    out = ups.join(per_file, ["upload_id", "channel"], "left")
    return out.select(
        "upload_id", "channel", "squad",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "first_day", "last_day",
        F.coalesce("n_undated", F.lit(0)).cast("bigint").alias("n_undated"),
    )


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose upload_id has no metadata row, counted per upload and source."""
    known = read_table(spark, base_dir, "uploads").select("upload_id")
    device = read_table(spark, base_dir, "gps_rows").select("upload_id", F.lit("device").alias("source"))
    sheet = read_table(spark, base_dir, "sheet_rows").select("upload_id", F.lit("workbook").alias("source"))
    counts = device.unionByName(sheet).groupBy("upload_id", "source").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(known, "upload_id", "left_anti")


def source_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total distance per athlete, day and shift from the device export and the workbooks."""
    keys = ["athlete", "session_day", "shift_norm"]
    named = F.col("athlete").isNotNull() & (F.col("athlete") != "")
    gps = read_table(spark, base_dir, "gps_rows")
    device = unique_rows(dated_rows(gps), (*keys, "distance_total")).filter(named).groupBy(*keys).agg(
        F.sum("distance_total").alias("device_total"), F.count(F.lit(1)).alias("n_device")
    )
    sheet = ingest_workbooks(spark, base_dir).filter(named).groupBy(*keys).agg(
        F.sum("distance_total").alias("sheet_total"), F.count(F.lit(1)).alias("n_sheet")
    )
    both = device.join(sheet, keys)
    return both.select(
        *keys, "device_total", "sheet_total",
        (F.col("sheet_total") - F.col("device_total")).alias("difference"),
        "n_device", "n_sheet",
    )
