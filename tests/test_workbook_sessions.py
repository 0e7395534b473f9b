"""Workbook rows give the same analyses as exports, and both sources merge without double counting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadlens.plans import landing, session, workbook_sessions
from tests.helpers import GPS_SCHEMA, gps_row, write_tables


def folder(spark, path, cells, gps=(), excluded=()):
    """Tables of one squad whose workbook has neither a match-day column nor other metrics than distance."""
    rows = [(i, 1, i + 2, *cell) for i, cell in enumerate(cells)]
    uploads = [(1, "workbook", "S", None, ["Fecha", "Atleta", "Turno", "Distancia Total"])]
    return write_tables(
        spark, path,
        sheet_rows=(rows, "row_id long, upload_id long, sheet_row int, fecha string, atleta string, turno string, distancia_total string"),
        uploads=(uploads, "upload_id long, channel string, squad string, date_system string, headers array<string>"),
        metric_catalog=([("distance_total", "Distancia Total"), ("distance_over_16", "Tot +16")], "metric string, source_header string"),
        exclusions=([(name, "", None) for name in excluded], "athlete string, reason string, listed_on date"),
        gps_rows=(list(gps), GPS_SCHEMA),
    )


def test_risk_list_from_a_workbook(spark, scratch_dir):
    cells = [(f"2025-03-{day:02d}", "Ana", "T", load) for day, load in ((3, "100"), (10, "100"), (17, "400,0"))]
    found = landing.workbook_risk_report(spark, folder(spark, scratch_dir, [*cells, ("2025-03-17", "", "T", "9")])).collect()
    assert [(r["metric"], r["athlete"], r["ratio"], r["zone"], r["rank"]) for r in found] == [("distance_total", "Ana", 1.6, "high_risk", 1)]
    assert found[0]["week_close"] == dt.date(2025, 3, 17)


def test_comparison_from_a_workbook_has_recorded_metrics_only(spark, scratch_dir):
    cells = [("2025-03-03", "Ana", "T", "100"), ("2025-03-04", "Ana", "T", "200"), ("2025-03-05", "Ana", "T", "300"), ("2025-03-05", "Bo", "T", "5")]
    found = workbook_sessions.workbook_session_comparison(spark, folder(spark, scratch_dir, cells, excluded=["Bo"])).collect()
    assert [(r["metric"], r["athlete"], r["value"], r["hist_mean"], r["z"], r["recent_mean"], r["n_recent"]) for r in found] == [
        ("distance_total", "Ana", 300.0, 200.0, 1.0, 150.0, 2)]


def test_merged_sources_count_a_session_once(spark, scratch_dir):
    cells = [("2025-03-03", "Ana", "PM", "100"), ("2025-03-03", "Ana", "M", "50"), ("2025-03-03", None, "T", "1"), ("2025-03-03", "", "T", "1")]
    gps = [gps_row(0, "Ana", "2025-03-03", 99), gps_row(1, None, "2025-03-03", 1), gps_row(2, "", "2025-03-03", 1)]
    merged = landing.merged_sessions(spark, folder(spark, scratch_dir, cells, gps))
    assert sorted((r["source"], r["row_id"]) for r in merged.collect()) == [
        ("device", 0), ("device", 1), ("device", 2), ("workbook", 1), ("workbook", 2), ("workbook", 3)]


def test_export_without_a_metric_is_compared_by_the_others(spark, sf001, scratch_dir):
    gps = spark.read.parquet(f"{sf001}/gps_rows.parquet")
    gps.drop("power_over_55", "match_day").write.parquet(f"{scratch_dir}/gps_rows.parquet")
    spark.read.parquet(f"{sf001}/exclusions.parquet").write.parquet(f"{scratch_dir}/exclusions.parquet")
    found = session.latest_session_comparison(spark, scratch_dir)
    whole = session.latest_session_comparison(spark, sf001).where("metric <> 'power_over_55'")
    assert found.count() == whole.count() and found.where("metric = 'power_over_55'").count() == 0
    assert landing.squad_risk_report(spark, scratch_dir).where("metric = 'power_over_55'").count() == 0


def test_empty_exclusion_list_changes_nothing(spark, sf001, scratch_dir):
    spark.read.parquet(f"{sf001}/gps_rows.parquet").write.parquet(f"{scratch_dir}/gps_rows.parquet")
    spark.read.parquet(f"{sf001}/exclusions.parquet").limit(0).write.parquet(f"{scratch_dir}/exclusions.parquet")
    assert session.exclusion_effect(spark, scratch_dir).where(F.col("changed")).count() == 0
    assert session.exclusion_effect(spark, sf001).where("changed IS NULL").count() == 0
