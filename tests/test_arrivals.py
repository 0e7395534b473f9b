"""Jobs that follow rows as they arrive, on small made-up exports."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from loadlens.operators.names import one_letter_apart
from loadlens.operators.restatements import restated_weeks
from loadlens.plans import refresh, session
from loadlens.sources.sessions import load_sessions
from loadlens.streaming import baseline
from tests.helpers import GPS_SCHEMA, gps_row, write_tables


def export(spark, rows):
    """Export rows from (row_id, athlete, day, load, day received)."""
    made = []
    for row_id, athlete, day, load, received in rows:
        row = list(gps_row(row_id, athlete, day, load))
        row[-2] = dt.datetime.fromisoformat(received)
        made.append(tuple(row))
    return spark.createDataFrame(made, GPS_SCHEMA)


def restated(spark, rows):
    found = restated_weeks(load_sessions(export(spark, rows), keep=("received_at",)))
    return {(r.athlete, str(r.week_start)): (r.zone_then, r.zone_now, r.ratio_then, r.ratio_now) for r in found.where("metric = 'distance_total'").collect()}


WEEKS = ["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-22"]


def test_rows_in_time_restate_nothing(spark):
    rows = [(k, "Ana", day, 100.0 * (k + 1), str(dt.date.fromisoformat(day) + dt.timedelta(7))) for k, day in enumerate(WEEKS)]
    assert restated(spark, rows) == {}


def test_a_late_row_restates_the_weeks_it_was_missing_from(spark):
    on_time = [(k, "Ana", day, 100.0, day) for k, day in enumerate(WEEKS)]
    # Reported on 29 January without the late row, on 5 February with it.
    late = (9, "Ana", "2024-01-15", 300.0, "2024-01-29")
    assert restated(spark, [*on_time, late]) == {("Ana", "2024-01-15"): ("normal", "high_risk", 1.0, 400 / 250)}
    just_in_time = (9, "Ana", "2024-01-15", 300.0, "2024-01-28 23:59:59")
    assert restated(spark, [*on_time, just_in_time]) == {}


def test_a_week_without_rows_at_the_time(spark):
    rows = [(0, "Ana", WEEKS[0], 100.0, WEEKS[0]), (1, "Ana", WEEKS[1], 100.0, WEEKS[1]), (2, "Ana", WEEKS[2], 100.0, "2024-06-01")]
    assert restated(spark, rows) == {("Ana", WEEKS[2]): ("none", "normal", None, 1.0)}


@pytest.mark.parametrize("seed", [1, 2])
def test_baseline_from_batches(spark, scratch_dir, seed):
    draw = random.Random(seed)
    rows = [(k, draw.choice(["Ana", "Eva", None]), f"{draw.choice([2023, 2024, 2025])}-03-0{draw.randint(1, 9)}", draw.choice([None, -5.0, 0.0, 1e9, 12.3]), "2025-06-01") for k in range(60)]
    rows += [(100 + k, "Constant", "2024-05-01", 0.1, "2025-06-01") for k in range(7)]
    draw.shuffle(rows)
    batches = [rows[:5], rows[5:40], rows[30:40], [], rows[40:], rows[:20]]
    for k, part in enumerate(batches):
        baseline.add_batch(spark, export(spark, part), k, scratch_dir)
        if k == 2:
            baseline.add_batch(spark, export(spark, part), k, scratch_dir)
    base = write_tables(spark, os.path.join(scratch_dir, "tables"), exclusions=([("Nobody",)], "athlete string"))
    export(spark, rows).write.parquet(os.path.join(base, "gps_rows.parquet"))
    found = baseline.baseline_table(baseline.stored_summaries(spark, scratch_dir), spark.read.parquet(os.path.join(base, "exclusions.parquet")))
    figures = lambda df: {(r.squad, r.athlete, r.metric): (r.n, r.hist_mean, r.hist_std) for r in df.collect()}
    ours, whole = figures(found), figures(session.historical_baseline(spark, base))
    assert set(ours) == set(whole)
    for key, expected in whole.items():
        assert all(a == b or a == pytest.approx(b, rel=1e-9) for a, b in zip(ours[key], expected)), key
    assert ours["S", "Constant", "distance_total"] == (7, 0.1, 0.0)


def test_batch_ids_are_stored_without_a_shuffle(spark, scratch_dir):
    """They are stored as they come, copies and known ids too, and each still counts once."""
    for k, ids in enumerate([[1, 2, 2], [2, 3]]):
        baseline.add_batch(spark, export(spark, [(i, "Ana", "2024-05-01", 10.0, "2024-05-02") for i in ids]), k, scratch_dir)
    stored = spark.read.parquet(os.path.join(scratch_dir, "ids"))
    assert sorted((r.batch_id, r.row_id) for r in stored.collect()) == [(0, 1), (0, 2), (0, 2), (1, 2), (1, 3)]
    counted = baseline.merge_summaries(baseline.stored_summaries(spark, scratch_dir)).where("metric = 'distance_total'")
    assert [r.n for r in counted.collect()] == [3]


def test_refreshing_twice_changes_nothing(spark, scratch_dir):
    rows = load_sessions(export(spark, [
        (1, "Ana", "2023-05-01", 10.0, "2023-05-02"), (2, "Ana", "2024-05-01", 20.0, "2024-05-02"),
        (3, "Ana", "2024-05-02", 5.0, "2025-01-01"), (4, "Eva", "2025-01-06", 7.0, "2025-01-07")]), keep=("received_at",))
    path, new_year = os.path.join(scratch_dir, "weekly"), dt.datetime(2025, 1, 1)
    refresh.write_weekly(rows, path, new_year)
    files = lambda season: sorted(os.listdir(os.path.join(path, f"season={season}")))
    before = files(2023)
    loads = lambda df, *columns: {(r.athlete, str(r.week_start)): tuple(r[c] for c in columns) for r in df.where("metric = 'distance_total'").collect()}
    changed = refresh.refresh_weekly(rows, path, dt.datetime(2026, 1, 1), os.path.join(scratch_dir, "first"))
    assert loads(changed, "load_before", "load_after", "n_new") == {("Ana", "2024-04-29"): (20.0, 25.0, 1), ("Eva", "2025-01-06"): (None, 7.0, 1)}
    stored = {("Ana", "2023-05-01"): (10.0,), ("Ana", "2024-04-29"): (25.0,), ("Eva", "2025-01-06"): (7.0,)}
    assert loads(refresh.read_weekly(spark, path), "load") == stored and files(2023) == before
    again = refresh.refresh_weekly(rows, path, dt.datetime(2026, 1, 1), os.path.join(scratch_dir, "second"))
    assert again.count() == 0 and loads(refresh.read_weekly(spark, path), "load") == stored


def test_names_one_letter_apart(spark):
    names = ["", "A", "B", "AB", "BA", "AAB", "AB ", "ÁB", "ABC", "ACB", "A1", "A2", "A2", None, "LONG NAME", "LONG  NAME"]

    def apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    known = sorted({n for n in names if n is not None}, key=str.encode)
    found = [tuple(r) for r in one_letter_apart(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    assert sorted(found) == sorted((a, b) for a, b in itertools.combinations(known, 2) if apart(a, b))


def test_oversized_serial_dates_are_set_aside(spark):
    from loadlens.functions.dates import parse_sheet_date

    cells = spark.createDataFrame([("45356",), ("200000000",), ("99999999999",)], "fecha string")
    found = cells.select(parse_sheet_date(F.col("fecha"), F.lit("1900")).cast("timestamp_ntz").cast("string").alias("day")).collect()
    assert [r.day for r in found] == ["2024-03-05 00:00:00", None, None]
