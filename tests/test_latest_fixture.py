"""Latest-session comparison on a hand-derived fixture.

Athletes, dates and loads are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from loadlens.config import ComparisonParams
from loadlens.plans import session
from tests.helpers import GPS_SCHEMA, gps_row, write_tables

ROWS = [
    (1, "a", "2023-12-01", "T", None, 9999),
    (2, "a", "2025-03-03", "T", None, 100),
    (3, "a", "2025-03-04", "tarde", None, 100),
    (4, "a", "2025-03-05", "PM", None, 200),
    (5, "a", "2025-03-06", "T", None, None),
    (6, "a", "2025-03-07", " t ", None, 300),
    (7, "a", "2025-03-10", "Mañana", "MD-2", 100),
    (8, "a", "2025-03-10", "Tarde", "MD-2", 600),
    (9, "b", "2024-11-05", "T", None, 500),
    (10, "b", "2025-03-06", "T", None, 500),
    (11, "b", "2025-03-07", "T", None, 500),
    (12, "b", "2025-03-10", "T", "MD-1", 100),
    (13, "c", "2025-03-07", "T", None, 100),
    (14, "c", "2025-03-10", "T", None, 200),
    (15, "c", "2025-03-10", "T", None, 300),
    (16, "d", "2025-03-10", "T", None, 150),
    (17, "e", "2025-03-10", "AM", None, 100),
    (18, "x", "2025-03-11", "T", None, 100),
]

EXPECTED = [
    ("a", 600, 233.3333, 196.6384, 1.8647, "overload", 1, 200, 100),
    ("c", 250, 200, 100, 0.5, "normal", 1, 100, None),
    ("b", 100, 400, 200, -1.5, "underload", 0.625, 500, 0),
    ("d", 150, 150, None, None, "no_history", 0.5, None, None),
]

EXCLUSIONS = T.StructType(
    [T.StructField("athlete", T.StringType()), T.StructField("reason", T.StringType()), T.StructField("listed_on", T.DateType())]
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [gps_row(i, a, d, load, shift=s, match_day=md) for i, a, d, s, md, load in ROWS]
    # An exact copy of row 14: copies must not change any figure.
    rows.append(rows[13])
    base = str(tmp_path_factory.mktemp("latest"))
    return write_tables(
        spark,
        base,
        gps_rows=(rows, GPS_SCHEMA),
        exclusions=([("x", "made up", dt.date(2025, 1, 1))], EXCLUSIONS),
    )


def _close(x, y):
    return (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, abs_tol=1e-4))


def test_session_info(spark, folder):
    (info,) = session.session_info(spark, folder).collect()
    assert str(info["session_day"]) == "2025-03-10"
    assert (info["weekday"], info["shift_norm"], info["shift_label"], info["match_day"]) == ("Lunes", "T", "Tarde", "MD-2")
    assert info["first_row_id"] == 8


def test_comparison_report(spark, folder):
    rows = (
        session.latest_session_comparison(spark, folder)
        .filter("metric = 'distance_total'")
        .orderBy("rank")
        .collect()
    )
    assert [r["athlete"] for r in rows] == [e[0] for e in EXPECTED]
    for r, e in zip(rows, EXPECTED):
        got = (r["value"], r["hist_mean"], r["hist_std"], r["z"], r["z_class"], r["severity"], r["recent_mean"], r["recent_std"])
        for g, want in zip(got, e[1:]):
            assert g == want if isinstance(want, str) else _close(g, want), (r, e)


def test_envelope(spark, folder):
    (env,) = session.comparison_envelope(spark, folder).filter("metric = 'distance_total'").collect()
    assert math.isclose(env["peak"], 600) and math.isclose(env["axis_max"], 690)


def test_current_season_with_cutoff(spark, folder):
    params = ComparisonParams(cutoff=dt.datetime(2024, 12, 31))
    (row,) = session.current_season(spark, folder, params).collect()
    assert row["season"] == 2024


def test_labels(spark, folder):
    labels = {r["athlete"]: r for r in session.report_labels(spark, folder).filter("metric = 'distance_total'").collect()}
    assert labels["d"]["z_label"] == "NA" and labels["a"]["z_label"] == "1.86"
    assert labels["c"]["value_label"] == "250" and labels["b"]["mean_label"] == "400"


def test_other_shifts_only_keep_every_row(spark, tmp_path):
    rows = [
        gps_row(1, "p", "2025-03-10", 100, shift="Noche"),
        gps_row(2, "q", "2025-03-10", 100, shift="Gym"),
        gps_row(3, "q", "2025-03-09", 100, shift="T"),
    ]
    base = write_tables(spark, str(tmp_path), gps_rows=(rows, GPS_SCHEMA), exclusions=([], EXCLUSIONS))
    kept = sorted(r["row_id"] for r in session.latest_session(spark, base).collect())
    assert kept == [1, 2]


def test_union_of_season_tables_keeps_every_row(spark, folder):
    from pyspark.sql import functions as F

    from loadlens.operators import latest
    from loadlens.sources.sessions import dated_rows

    rows = dated_rows(spark.read.parquet(f"{folder}/gps_rows.parquet"))
    slices = [rows.filter(F.col("season") == y) for y in (2023, 2024, 2025)]
    merged = latest.union_seasons([slices[0].drop("drill"), *slices[1:]])
    assert merged.count() == rows.count()
    assert merged.filter(F.col("season") == 2023).select("drill").distinct().collect()[0][0] is None
