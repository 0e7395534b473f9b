"""Risk list and session comparison over staff workbooks, and one session table of both sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.config import METRICS, AcrParams, ComparisonParams
from loadlens.operators import latest, risk, weekly
from loadlens.plans.session import LatestSession
from loadlens.plans.workbooks import ingest_workbooks
from loadlens.sources.sessions import SESSION_COLUMNS, dated_rows, load_sessions
from loadlens.sources.tables import read_table

NAMED = "athlete IS NOT NULL AND athlete <> ''"


def risk_list(sessions: DataFrame, params: AcrParams = AcrParams()) -> DataFrame:
    """Athletes of any session table whose latest ratio lies outside the band, with rank and colour."""
    wk = weekly.weekly_load(sessions.where(NAMED), ("athlete",), METRICS)
    out = risk.critical_list(weekly.latest_from_weekly(wk, ("athlete",), params))
    return out.select("metric", "athlete", "ratio", "zone", "color", "week_close", F.col("rank").cast("int"))


def recorded_metrics(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """``squad, metric`` for every metric whose header stands in a workbook of the squad."""
    headers = uploads.where("channel = 'workbook'").select("squad", F.explode("headers").alias("source_header")).distinct()
    return headers.join(catalog.select("metric", "source_header"), "source_header").select("squad", "metric").distinct()


def workbook_session_comparison(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Each squad's latest workbook session against its athletes' history, for the metrics the squad records.

    Rows of unknown files have no squad and are left out; rows without a
    name take part in choosing the session only.
    """
    rows = ingest_workbooks(spark, base_dir).where("squad IS NOT NULL").withColumn("athlete", F.nullif("athlete", F.lit("")))
    found = LatestSession(latest.analysed_history(rows, read_table(spark, base_dir, "exclusions"), params), params)
    recorded = recorded_metrics(read_table(spark, base_dir, "uploads"), read_table(spark, base_dir, "metric_catalog"))
    compared = found.comparison().join(recorded, ["squad", "metric"], "left_semi")
    return compared.join(found.info.select("squad", "session_day"), "squad").select(
        "squad", "metric", "athlete", "session_day", "value", "hist_mean", "hist_std", "z", "z_class",
        "recent_mean", "recent_std", "n_recent",
    )


def merge_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device and workbook sessions in one table.

    A workbook row goes when the export holds the same athlete, day and
    shift. Rows without a name match nothing and stay.
    """
    gps = read_table(spark, base_dir, "gps_rows")
    key = ["athlete", "session_day", "shift_norm"]
    exported = dated_rows(gps).where(NAMED).select(*key).distinct()
    sheets = ingest_workbooks(spark, base_dir).join(exported, key, "left_anti")
    rows = lambda source, df: df.select(F.lit(source).alias("source"), *SESSION_COLUMNS)
    return rows("device", load_sessions(gps)).unionByName(rows("workbook", sheets))


def newest_workbooks(sessions: DataFrame, uploads: DataFrame) -> DataFrame:
    """``sessions`` without the rows that a later workbook of the squad corrects.

    For each squad, day and shift only the rows of the workbook that arrived
    last stay (on a tie, of the greater ``upload_id``). Rows without a squad
    come from unknown files; they all stay and correct nothing.
    """
    session = ["squad", "session_day", "shift_norm"]
    sources = sessions.where("squad IS NOT NULL").select(*session, "upload_id").distinct()
    arrived = sources.join(uploads.select("upload_id", "uploaded_at"), "upload_id")
    newest = arrived.groupBy(*session).agg(F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("newest"))
    return sessions.join(newest, session, "left").where("squad IS NULL OR upload_id = newest").select(*sessions.columns)
