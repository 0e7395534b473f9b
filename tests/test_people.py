"""Persons behind typed names, medians of large groups, and corrected workbooks, against plain recomputation."""

from __future__ import annotations

import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from loadlens.operators.spikes import far_above, positive_medians
from loadlens.plans import landing, people
from tests.conftest import data_root
from tests.helpers import GPS_SCHEMA, gps_row, write_tables

MONDAYS = ("2025-01-06", "2025-01-13", "2025-01-20", "2025-01-27")


def test_medians_are_exact(spark):
    draw = random.Random(5)
    groups = {name: [draw.choice([0.0, 1e-300, 7.0, 7.001, 7.002, draw.lognormvariate(5, 3)]) for _ in range(size)]
              for name, size in ((None, 400), ("a", 1), ("b", 2), ("c", 333), ("d", 1000))}
    groups["none above 0"] = [0.0, 0.0]
    rows = [(name, value) for name, values in groups.items() for value in values]
    found = positive_medians(spark.createDataFrame(rows, "name string, value double"), ["name"]).collect()
    above = {name: [v for v in values if v > 0] for name, values in groups.items()}
    assert {r["name"]: r["typical"] for r in found} == {name: statistics.median(v) for name, v in above.items() if v}


def test_spellings_and_resent_rows_change_no_ratio(spark, scratch_dir):
    loads = (100, 100, 100, 400)
    rows = [gps_row(i, "Zoë Ruiz", day, load) for i, (day, load) in enumerate(zip(MONDAYS, loads))]
    respelt = [gps_row(i, name, day, load) for i, (name, day, load) in enumerate(zip(("Zoë Ruiz", "ZOE RUIZ", "zoe  ruiz ", "Zoë Ruiz"), MONDAYS, loads))]
    resent = [(row[0] + 10, 2, *row[2:]) for row in respelt]
    plain = people.person_risk_review(spark, write_tables(spark, f"{scratch_dir}/a", gps_rows=(rows, GPS_SCHEMA))).collect()
    mixed = people.person_risk_review(spark, write_tables(spark, f"{scratch_dir}/b", gps_rows=(respelt + resent, GPS_SCHEMA))).collect()
    assert [(r["person"], r["ratio"], r["zone"], r["listed_as"]) for r in plain] == [("ZOE RUIZ", 1.6, "high_risk", ["Zoë Ruiz"])]
    assert [(r["person"], r["ratio"], r["zone"], r["listed_as"]) for r in mixed] == [("ZOE RUIZ", 1.6, "high_risk", [])]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_newest_workbook_of_a_session_counts(spark, folder):
    base = os.path.join(data_root(), folder)
    typed = [r.asDict() for r in landing.ingest_workbooks(spark, base).collect()]
    arrived = {r["upload_id"]: r["uploaded_at"] for r in spark.read.parquet(f"{base}/uploads.parquet").collect()}
    session = lambda r: (r["squad"], r["session_day"], r["shift_norm"])
    newest = {}
    for r in typed:
        if r["squad"] is not None:
            newest[session(r)] = max(newest.get(session(r), (arrived[r["upload_id"]], 0)), (arrived[r["upload_id"]], r["upload_id"]))
    expected = sorted(r["row_id"] for r in typed if r["squad"] is None or newest[session(r)][1] == r["upload_id"])
    kept = landing.corrected_workbook_sessions(spark, base)
    assert sorted(r["row_id"] for r in kept.select("row_id").collect()) == expected
    assert kept.where(F.col("squad").isNotNull()).groupBy("squad", "session_day", "shift_norm").agg(F.count_distinct("upload_id").alias("n")).where("n > 1").count() == 0


def test_later_workbook_drops_athletes_it_does_not_list(spark, scratch_dir):
    cells = [(1, 1, "Ana", "M"), (2, 1, "Bo", "M"), (3, 1, "Bo", "T"), (4, 2, "Ana", "AM"), (5, 2, "Ana", "AM"), (6, 9, "Ana", "M")]
    uploads = [(1, "S", None, "2025-03-04"), (2, "S", None, "2025-03-05")]
    base = write_tables(
        spark, scratch_dir,
        sheet_rows=([(i, u, i + 1, "2025-03-03", name, shift, "1") for i, u, name, shift in cells],
                    "row_id long, upload_id long, sheet_row int, fecha string, atleta string, turno string, distancia_total string"),
        uploads=(uploads, "upload_id long, squad string, date_system string, uploaded_at string"),
    )
    assert sorted(r["row_id"] for r in landing.corrected_workbook_sessions(spark, base).collect()) == [3, 4, 5, 6]


def test_median_and_spikes_do_not_shuffle_every_value(spark):
    """Only the session rows may be shuffled whole; medians are sent to them."""
    loads = spark.range(1000).selectExpr("id AS row_id", "string(id % 3) AS drill", "double(id) AS value")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = far_above(loads, positive_medians(loads, ["drill"]), ["drill"], 1.5)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2
        assert found.count() == sum(k > 1.5 * statistics.median(range(k % 3 or 3, 1000, 3)) for k in range(1000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
