"""Values and files beyond the usual range: nothing is dropped for being large, late or repeated."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadlens.functions.dates import parse_sheet_date
from loadlens.functions.numbers import parse_decimal
from loadlens.functions.scores import two_decimals_label
from loadlens.plans import session
from loadlens.streaming import export
from tests.helpers import GPS_SCHEMA, gps_row, write_tables


def one(spark, column):
    return spark.range(1).select(column).first()[0]


def test_serial_dates_of_any_length(spark):
    date = lambda text: parse_sheet_date(F.lit(text), F.lit("1900"))
    assert one(spark, date("00045356")) == dt.date(2024, 3, 5)
    assert one(spark, F.year(date("2958466"))) == 10000


def test_infinite_cells_are_null(spark):
    assert one(spark, parse_decimal(F.lit("1e999"))) is None
    assert one(spark, parse_decimal(F.lit("-1,5e3"))) == -1500


@pytest.mark.parametrize("value, text", [(1.015, "1.02"), (1.145, "1.14"), (-0.001, "-0.00"), (-2.5, "-2.50"), (0.0, "0.00")])
def test_two_decimals(spark, value, text):
    assert one(spark, two_decimals_label(F.lit(value))) == text


def test_constant_history_has_no_spread_in_both_comparisons(spark, scratch_dir):
    days = [f"2025-03-{d:02d}" for d in range(1, 9)]
    rows = [gps_row(k, "A", day, 0.1 + 0.2) for k, day in enumerate(days)]
    rows += [gps_row(100 + k, "B", day, 100.1 * k) for k, day in enumerate(days)]
    exclusions = spark.createDataFrame([], "athlete string, reason string, listed_on date").schema
    folder = write_tables(spark, scratch_dir, gps_rows=(rows, GPS_SCHEMA), exclusions=([], exclusions))
    latest = session.latest_session_comparison(spark, folder).where("metric = 'distance_total'").collect()
    replay = session.comparison_backtest(spark, folder).where("metric = 'distance_total' AND as_of_day = '2025-03-08'").collect()
    classes = {r.athlete: r.z_class for r in latest}
    assert classes["A"] == "no_history"
    assert {r.athlete: r.z_class for r in replay} == classes


def test_late_file_still_changes_its_week(spark, scratch_dir):
    landing, job = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "job")
    received = GPS_SCHEMA.fieldNames().index("received_at")
    for k, (day, load) in enumerate([(30, 100), (1, 900)]):
        row = list(gps_row(k, "A", "2025-03-04", load))
        row[received] = dt.datetime(2025, 4, day)
        spark.createDataFrame([tuple(row)], GPS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        export.start_weekly_load(spark, landing, GPS_SCHEMA, job).awaitTermination()
    weeks = export.weekly_table(spark, job).where("metric = 'distance_total'").collect()
    assert [r.load for r in weeks] == [1000]


def test_replayed_batch_without_success_marker(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    batch = spark.createDataFrame([gps_row(k, "A", "2025-03-04", 100) for k in range(2)], GPS_SCHEMA)
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        export.append_batch(spark, batch, store)
        export.append_batch(spark, batch, store)
    finally:
        hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert export.session_store(spark, store).count() == 2


def test_new_rows_are_shuffled_once(spark):
    """Removing copies and stored rows takes one shuffle of the rows and one of the stored ids."""
    batch = spark.createDataFrame([gps_row(k, "A", "2025-03-04", 100) for k in (1, 2, 2, 3)], GPS_SCHEMA)
    stored = spark.createDataFrame([(3,), (9,)], "row_id bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = export.new_rows(batch, stored)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.row_id for r in found.collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2
