"""CSV downloads round-trip through a fresh folder."""

from __future__ import annotations

import glob
import os

import pytest

from loadlens.plans import risk
from loadlens.sources import exports
from loadlens.config import METRICS


def test_risk_csv_round_trip(spark, sf001, scratch_dir):
    critical = risk.squad_risk_report(spark, sf001)
    paths = exports.write_risk_csv(critical, os.path.join(scratch_dir, "csv"), METRICS)
    for metric in METRICS:
        back = spark.read.options(**exports.CSV_OPTIONS).csv(paths[metric])
        assert back.columns == list(exports.RISK_CSV_COLUMNS)
        expected = critical.filter(f"metric = '{metric}'").orderBy("rank").select("athlete").collect()
        assert [r["athlete"] for r in back.collect()] == [r["athlete"] for r in expected]


def test_empty_risk_list_still_writes_headers(spark, sf001, scratch_dir):
    critical = risk.squad_risk_report(spark, sf001).limit(0)
    paths = exports.write_risk_csv(critical, os.path.join(scratch_dir, "csv"), ["distance_total"])
    files = glob.glob(os.path.join(paths["distance_total"], "part-*.csv"))
    assert files and open(files[0]).read().strip() == "athlete,ratio,status,colour"


def test_recent_weeks_csv_one_file_per_series(spark, sf001, scratch_dir):
    recent = risk.recent_weeks_export(spark, sf001)
    out = os.path.join(scratch_dir, "csv")
    exports.write_recent_weeks_csv(recent, out)
    series = recent.select("athlete", "metric").distinct().collect()
    one = series[0]
    folder = os.path.join(out, f"athlete_file={one['athlete'].replace(' ', '_')}", f"metric={one['metric']}")
    files = glob.glob(os.path.join(folder, "part-*.csv"))
    assert len(files) == 1
    back = spark.read.options(**exports.CSV_OPTIONS).csv(folder)
    n = recent.filter((recent.athlete == one["athlete"]) & (recent.metric == one["metric"])).count()
    assert back.count() == n
    assert back.columns == list(exports.RECENT_CSV_COLUMNS)


def test_names_that_differ_in_spaces_get_files_of_their_own(spark):
    names = spark.createDataFrame([("A B",), ("A_B",), ("A B",), ("C",)], "athlete string")
    assert sorted(map(tuple, exports.file_names(names).collect())) == [("A B", "A_B"), ("A_B", "A_B_2"), ("C", "C")]


def test_recent_weeks_csv_equals_sparks_own(spark, scratch_dir):
    rows = [(name, "m", week, f"0{week}/01/2025", 1.5e8 * week, 0.1, 2.0, None) for name in ("Ana: 50% / é", " Bo ", "") for week in (2, 1)]
    recent = spark.createDataFrame(rows, "athlete string, metric string, week_no int, week_close_text string, load double, acute double, chronic double, ratio double")
    ours, sparks = os.path.join(scratch_dir, "ours"), os.path.join(scratch_dir, "sparks")
    exports.write_recent_weeks_csv(recent, ours)
    named = recent.join(exports.file_names(recent), "athlete").coalesce(1).sortWithinPartitions("athlete_file", "week_no")
    named.select("athlete_file", "metric", *exports.RECENT_CSV_COLUMNS).write.options(**exports.CSV_OPTIONS).partitionBy("athlete_file", "metric").csv(sparks)

    def texts(folder):
        return {os.path.relpath(os.path.dirname(f), folder): open(f).read() for f in glob.glob(f"{folder}/*/*/part-*.csv")}

    assert len(texts(ours)) == 3 and texts(ours) == texts(sparks)


def test_many_series_are_not_left_to_sparks_writer(spark, scratch_dir, monkeypatch):
    recent = spark.createDataFrame([("A", "m", 1, "01/01/2025", 1.0, 1.0, 1.0, 1.0)], "athlete string, metric string, week_no int, week_close_text string, load double, acute double, chronic double, ratio double")
    monkeypatch.setattr(type(recent), "write", property(lambda df: pytest.fail("one slow file per series")))
    exports.write_recent_weeks_csv(recent, os.path.join(scratch_dir, "csv"))
