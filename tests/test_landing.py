"""Landed tables round-trip through a fresh folder."""

from __future__ import annotations

import os

from loadlens.plans import landing, risk, session, workbooks


def _same(a, b, cols):
    def key(r):
        return repr(tuple(r[c] for c in cols))

    return sorted(a.select(*cols).collect(), key=key) == sorted(b.select(*cols).collect(), key=key)


def test_sessions_by_season(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "sessions")
    landing.land_sessions(spark, sf001, out)
    assert any(d.startswith("season=") for d in os.listdir(out))
    back = spark.read.parquet(out)
    expected = landing.load_sessions(spark, sf001)
    assert _same(back, expected, expected.columns)


def test_weekly_series_by_metric(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "weekly")
    landing.land_acr_series(spark, sf001, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("metric="))
    expected = risk.acr_series(spark, sf001)
    assert _same(spark.read.parquet(out), expected, ["athlete", "metric", "week_start", "load"])


def test_comparison_table(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "comparison")
    landing.land_comparison(spark, sf001, out)
    expected = session.latest_session_comparison(spark, sf001)
    assert _same(spark.read.parquet(out), expected, ["squad", "metric", "athlete", "rank"])


def test_workbooks_and_quarantine(spark, sf001, scratch_dir):
    typed, quarantine = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "quarantine")
    landing.land_workbooks(spark, sf001, typed, quarantine)
    assert spark.read.parquet(typed).count() == workbooks.ingest_workbooks(spark, sf001).count()
    q = spark.read.parquet(quarantine)
    assert "turno" in q.columns and q.count() == workbooks.quarantined_rows(spark, sf001).count()
    total = spark.read.parquet(os.path.join(sf001, "sheet_rows.parquet")).count()
    assert spark.read.parquet(typed).count() + q.count() == total


def test_validation_logs_and_returns_findings(spark, sf001):
    findings = landing.upload_validation(spark, sf001)
    assert set(findings.columns) == {"upload_id", "file_name", "kind", "column_name", "null_count", "n_rows"}
