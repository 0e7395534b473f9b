"""Weekly acute:chronic ratios on a hand-derived fixture.

All athletes and loads are made up for the test. Text cells are typed with
the library's own parsers first, as the workbook ingest does.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loadlens.config import AcrParams, span_weeks
from loadlens.functions.numbers import parse_decimal
from loadlens.operators import risk, weekly
from loadlens.sources.sessions import shape_sessions
from tests.helpers import GPS_SCHEMA

FIXTURE = """\
spike,2025-01-06,100
spike,2025-01-12,100
spike,2025-01-13,200
spike,2025-01-22,600
spike,not a date,9999
gap,2025-01-06,400
gap,2025-01-13,400
gap,2025-02-10,100
edge_hi,2025-01-06,700
edge_hi,2025-01-13,700
edge_hi,2025-01-20,1300
edge_lo,2024-12-31,300
edge_lo,2025-01-02,300
edge_lo,2025-01-06,600
edge_lo,2025-01-13,400
zero,2025-01-06,0
zero,2025-01-13,0
zero,2025-01-20,0
nine_days,2025-01-12,100
nine_days,2025-01-13,100
nine_days,2025-01-20,100
short,2025-01-06,100
short,2025-01-13,100
short,2025-01-20,-5
short,2025-01-27,5d
short,2025-02-03,
short,2025-02-10,NaN
,2025-01-06,100
,2025-01-13,100
,2025-01-20,900
"""

EXPECTED = {
    "edge_hi": ("2025-01-20", "2025-01-20", 1300, 1300, 1000, 1.3, "normal"),
    "edge_lo": ("2025-01-13", "2025-01-13", 400, 400, 500, 0.8, "normal"),
    "gap": ("2025-02-10", "2025-02-10", 100, 100, 250, 0.4, "low_load"),
    "nine_days": ("2025-01-20", "2025-01-20", 100, 100, 100, 1.0, "normal"),
    "spike": ("2025-01-20", "2025-01-22", 600, 600, 400, 1.5, "high_risk"),
    "zero": ("2025-01-20", "2025-01-20", 0, 0, 0, None, "normal"),
}


@pytest.fixture()
def sessions(spark):
    rows = []
    for i, line in enumerate(FIXTURE.splitlines()):
        athlete, day, load = line.split(",")
        rows.append((i, athlete or None, day, load))
    raw = spark.createDataFrame(rows, "row_id long, athlete string, day string, load string")
    typed = raw.select(
        "row_id",
        F.lit(1).cast("long").alias("upload_id"),
        F.col("day").try_cast("timestamp_ntz").alias("session_ts"),
        "athlete",
        *[F.lit(None).cast(f.dataType) .alias(f.name) for f in GPS_SCHEMA.fields if f.name in ("squad", "shift", "match_day", "drill")],
        parse_decimal(F.col("load")).alias("distance_total"),
        *[F.lit(None).cast("double").alias(f.name) for f in GPS_SCHEMA.fields[9:15]],
    ).filter(F.col("session_ts").isNotNull())
    return shape_sessions(typed)


def test_latest_week_per_athlete(spark, sessions):
    wk = weekly.weekly_load(sessions, ("athlete",), ("distance_total",))
    latest = {r["athlete"]: r for r in weekly.latest_from_weekly(wk).collect()}
    assert set(latest) == set(EXPECTED)
    for athlete, (start, close, load, acute, chronic, ratio, zone) in EXPECTED.items():
        r = latest[athlete]
        assert str(r["week_start"]) == start and str(r["week_close"]) == close
        assert math.isclose(r["load"], load) and math.isclose(r["acute"], acute)
        assert math.isclose(r["chronic"], chronic)
        assert (r["ratio"] is None) if ratio is None else math.isclose(r["ratio"], ratio)
        assert r["zone"] == zone


def test_critical_list_and_summary(spark, sessions):
    wk = weekly.weekly_load(sessions, ("athlete",), ("distance_total",))
    latest = weekly.latest_from_weekly(wk)
    crit = risk.critical_list(latest).orderBy("rank").collect()
    assert [r["athlete"] for r in crit] == ["spike", "gap"]
    assert [r["color"] for r in crit] == ["red", "orange"]
    metrics = spark.createDataFrame([("distance_total",)], "metric string")
    (summary,) = risk.squad_summary(latest, metrics).collect()
    assert (summary["n_analysable"], summary["n_critical"]) == (6, 2)
    assert math.isclose(summary["pct_critical"], 100 * 2 / 6)


def test_no_critical_athlete_gives_empty_typed_list(spark, sessions):
    calm = sessions.filter(~F.col("athlete").isin("spike", "gap"))
    latest = weekly.latest_from_weekly(weekly.weekly_load(calm, ("athlete",), ("distance_total",)))
    out = risk.critical_list(latest)
    assert out.count() == 0
    assert {"athlete", "ratio", "zone", "color", "rank"} <= set(out.columns)


def test_longer_spans(spark):
    rows = [("a", f"2025-01-{6 + 7 * i:02d}", float(100 * (i + 1))) for i in range(4)]
    wk = spark.createDataFrame(rows, "athlete string, d string, load double").select(
        "athlete", F.lit("distance_total").alias("metric"), F.to_date("d").alias("week_start"),
        F.to_date("d").alias("week_close"), "load", F.lit(1).cast("long").alias("n_rows"),
    )
    series = weekly.acr_from_weekly(wk, ("athlete",), AcrParams(acute_days=14, chronic_days=28)).orderBy("week_start").collect()
    expected = [(100, 100, 1), (166.6667, 140, 1.1905), (255.5556, 204, 1.2527), (351.8519, 282.4, 1.2459)]
    for r, (a, c, ratio) in zip(series, expected):
        assert round(r["acute"], 4) == a and round(r["chronic"], 4) == c and round(r["ratio"], 4) == ratio


@pytest.mark.parametrize("days,weeks", [(1, 1), (7, 1), (10, 1), (11, 2), (21, 3), (56, 8)])
def test_span_weeks(days, weeks):
    assert span_weeks(days) == weeks
