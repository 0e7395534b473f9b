"""Landing jobs: write the tables and files that other analyses and readers use.

The ``land_`` functions write to a new folder that the caller names. The jobs
after them write to a new folder under the shared checkpoint folder and return
the stored result, so a lost executor never causes the analysis to run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loadlens.config import METRICS, AcrParams, ComparisonParams
from loadlens.plans import risk, session, workbook_sessions, workbooks
from loadlens.sources import exports
from loadlens.sources import workbooks as wb
from loadlens.sources.sessions import load_sessions as _load_sessions
from loadlens.sources.sessions import write_sessions
from loadlens.sources.tables import read_table
from loadlens.streaming.changelog import new_job_dir


def land_sessions(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Write the clean session table to ``out_path`` partitioned by season and return it."""
    sessions = _load_sessions(read_table(spark, base_dir, "gps_rows"))
    write_sessions(sessions, out_path)
    return _stored(sessions, out_path)


def land_acr_series(spark: SparkSession, base_dir: str, out_path: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Write the weekly series partitioned by metric, sorted by athlete and week within files, and return it."""
    series = risk.acr_series(spark, base_dir, params)
    ordered = series.repartition("metric", "athlete").sortWithinPartitions("metric", "athlete", "week_start")
    ordered.write.partitionBy("metric").parquet(out_path)
    return _stored(series, out_path)


def land_comparison(spark: SparkSession, base_dir: str, out_path: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Write the latest-session comparison and return it."""
    return _keep(session.latest_session_comparison(spark, base_dir, params), out_path)


def land_workbooks(spark: SparkSession, base_dir: str, typed_path: str, quarantine_path: str) -> DataFrame:
    """Write typed workbook rows (by season) and the quarantine with every raw cell; return the typed rows."""
    rows = wb.with_upload_info(read_table(spark, base_dir, "sheet_rows"), read_table(spark, base_dir, "uploads"))
    wb.write_ingest(rows, typed_path, quarantine_path)
    return _stored(wb.typed_rows(rows), typed_path)


def _stored(written: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` with the columns of ``written`` in their order."""
    return written.sparkSession.read.schema(written.schema).parquet(path).select(*written.columns)


def _keep(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return _stored(df, path)


def load_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean session row per export row_id, dated to the day, landed by season."""
    return land_sessions(spark, base_dir, new_job_dir(spark, "sessions"))


def merged_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of exports and workbooks in one landed table, none counted twice."""
    merged, path = workbook_sessions.merge_sources(spark, base_dir), new_job_dir(spark, "merged-sessions")
    write_sessions(merged, path)
    return _stored(merged, path)


def corrected_workbook_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbook sessions in one landed table, each as its newest workbook has it."""
    path = new_job_dir(spark, "corrected-sessions")
    kept = workbook_sessions.newest_workbooks(workbooks.ingest_workbooks(spark, base_dir), read_table(spark, base_dir, "uploads"))
    write_sessions(kept, path)
    return _stored(kept, path)


def acr_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed weekly series of every eligible athlete, with averages and ratio."""
    return land_acr_series(spark, base_dir, new_job_dir(spark, "weekly"))


def latest_session_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed comparison of each squad's latest session with its history."""
    return land_comparison(spark, base_dir, new_job_dir(spark, "comparison"))


def ingest_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed typed workbook rows; rows without a readable date go to a quarantine beside them."""
    out = new_job_dir(spark, "workbooks")
    return land_workbooks(spark, base_dir, os.path.join(out, "typed"), os.path.join(out, "quarantine"))


def _with_risk_csv(found: DataFrame, name: str) -> DataFrame:
    out = new_job_dir(found.sparkSession, name)
    critical = _keep(found, os.path.join(out, "table"))
    exports.write_risk_csv(critical, os.path.join(out, "csv"), METRICS)
    return critical


def squad_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk list, also written as one CSV per metric."""
    return _with_risk_csv(risk.squad_risk_report(spark, base_dir), "risk-list")


def workbook_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk list of staff workbooks, also written as one CSV per metric."""
    found = workbook_sessions.risk_list(workbooks.ingest_workbooks(spark, base_dir))
    return _with_risk_csv(found, "workbook-risk-list").drop("color")


def recent_weeks_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last twelve weeks of every series, also written as one CSV per athlete and metric."""
    out = new_job_dir(spark, "recent-weeks")
    recent = _keep(risk.recent_weeks_export(spark, base_dir), os.path.join(out, "table"))
    exports.write_recent_weeks_csv(recent, os.path.join(out, "csv"))
    return recent


def upload_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation findings of every workbook, each also logged as a warning; never fails."""
    findings = _keep(workbooks.upload_validation(spark, base_dir), new_job_dir(spark, "upload-findings"))
    workbooks.log_findings(findings)
    return findings
