"""Properties of the weekly and comparison jobs.

Results do not depend on row order or partitioning, scaling every load
leaves ratios and z-scores unchanged, a constant load gives ratio 1, and
rows after a cutoff change nothing. Generated rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from loadlens.config import METRICS, AcrParams
from loadlens.operators import weekly
from loadlens.plans import risk, session
from tests.helpers import GPS_SCHEMA, gps_row, write_tables

OTHER_TABLES = ("exclusions", "metric_catalog", "param_sets")


def _copy_with(spark, src, dst, gps):
    gps.write.parquet(os.path.join(dst, "gps_rows.parquet"))
    for t in OTHER_TABLES:
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).write.parquet(os.path.join(dst, f"{t}.parquet"))
    return dst


def _rows(df, digits=9):
    return sorted(
        (tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr
    )


def test_row_order_and_partitioning_do_not_matter(spark, sf001, scratch_dir):
    gps = spark.read.parquet(os.path.join(sf001, "gps_rows.parquet"))
    shuffled = gps.orderBy(F.rand(7)).repartition(5)
    other = _copy_with(spark, sf001, scratch_dir, shuffled)
    for job in (risk.squad_risk_report, session.latest_session_comparison, risk.recent_weeks_export):
        assert _rows(job(spark, sf001), 6) == _rows(job(spark, other), 6)


def test_scaling_loads_keeps_ratios_and_z(spark, sf001, scratch_dir):
    gps = spark.read.parquet(os.path.join(sf001, "gps_rows.parquet"))
    scaled = gps.select(*[(F.col(c) * 4.0).alias(c) if c in METRICS else F.col(c) for c in gps.columns])
    other = _copy_with(spark, sf001, scratch_dir, scaled)
    a = {(r["athlete"], r["metric"]): r["ratio"] for r in risk.latest_week(spark, sf001).collect()}
    b = {(r["athlete"], r["metric"]): r["ratio"] for r in risk.latest_week(spark, other).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None) == (b[k] is None) and (a[k] is None or math.isclose(a[k], b[k], rel_tol=1e-9))
    za = {(r["squad"], r["metric"], r["athlete"]): r["z"] for r in session.latest_session_comparison(spark, sf001).collect()}
    zb = {(r["squad"], r["metric"], r["athlete"]): r["z"] for r in session.latest_session_comparison(spark, other).collect()}
    assert za.keys() == zb.keys()
    for k in za:
        assert (za[k] is None) == (zb[k] is None) and (za[k] is None or math.isclose(za[k], zb[k], rel_tol=1e-9, abs_tol=1e-12))


def test_rows_after_cutoff_change_nothing(spark, sf001, scratch_dir):
    cutoff = dt.datetime(2025, 6, 1)
    gps = spark.read.parquet(os.path.join(sf001, "gps_rows.parquet"))
    # Extra rows later on the cutoff day and after it, with made-up loads.
    later = gps.filter(F.col("session_ts") <= F.lit("2025-05-31").cast("timestamp_ntz")).limit(50).select(
        *[
            (F.col("row_id") + 10_000_000).alias(c) if c == "row_id"
            else F.lit(dt.datetime(2025, 6, 1, 17, 30)).cast("timestamp_ntz").alias(c) if c == "session_ts"
            else (F.col(c) * 9.0).alias(c) if c in METRICS
            else F.col(c)
            for c in gps.columns
        ]
    )
    other = _copy_with(spark, sf001, scratch_dir, gps.unionByName(later))
    assert _rows(risk.risk_report_as_of(spark, sf001, cutoff)) == _rows(risk.risk_report_as_of(spark, other, cutoff))


def test_constant_load_gives_ratio_one(spark, tmp_path):
    start = dt.date(2025, 1, 6)
    rows = [gps_row(i, "steady", (start + dt.timedelta(days=7 * i)).isoformat(), 500.0) for i in range(6)]
    base = write_tables(spark, str(tmp_path), gps_rows=(rows, GPS_SCHEMA))
    series = risk.acr_series(spark, base).filter("metric = 'distance_total'").collect()
    assert len(series) == 6 and all(math.isclose(r["ratio"], 1.0) for r in series)


@pytest.mark.parametrize("acute_days,chronic_days", [(7, 21), (14, 28), (28, 21), (7, 56)])
def test_fold_matches_the_recurrence(spark, acute_days, chronic_days):
    rng = random.Random(acute_days * 100 + chronic_days)
    rows = []
    expected = {}
    for s in range(25):
        n = rng.randint(1, 40)
        week = dt.date(2024, 1, 1)
        loads = []
        for _ in range(n):
            week += dt.timedelta(days=7 * rng.randint(1, 3))
            load = rng.choice([0.0, rng.uniform(0, 5000)])
            loads.append(load)
            rows.append((f"a{s}", "m", week, week, load, 1))
        params = AcrParams(acute_days=acute_days, chronic_days=chronic_days)
        if n >= params.min_weeks:
            aa, ca = 2 / (params.acute_span + 1), 2 / (params.chronic_span + 1)
            a = c = loads[0]
            out = [(a, c)]
            for x in loads[1:]:
                a = (1 - aa) * a + aa * x
                c = (1 - ca) * c + ca * x
                out.append((a, c))
            expected[f"a{s}"] = out
    wk = spark.createDataFrame(rows, "athlete string, metric string, week_start date, week_close date, load double, n_rows long")
    params = AcrParams(acute_days=acute_days, chronic_days=chronic_days)
    got = {}
    for r in weekly.acr_from_weekly(wk, ("athlete",), params).orderBy("athlete", "week_start").collect():
        got.setdefault(r["athlete"], []).append((r["acute"], r["chronic"]))
    assert got.keys() == expected.keys()
    for k in got:
        for (ga, gc), (ea, ec) in zip(got[k], expected[k]):
            assert math.isclose(ga, ea, rel_tol=1e-12, abs_tol=1e-9) and math.isclose(gc, ec, rel_tol=1e-12, abs_tol=1e-9)
