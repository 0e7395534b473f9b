"""Column functions on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadlens.functions.dates import parse_sheet_date, week_start, weekday_es
from loadlens.functions.numbers import parse_decimal
from loadlens.functions.params import as_of
from loadlens.functions.scores import deviation_severity, integer_label, two_decimals_label, zscore_class
from loadlens.functions.text import fold_text, normalize_shift


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_shift_codes(spark):
    values = ["m", "AM", "Mañana", "manana", "mañana", "t", "pm", "\tTarde ", None, "Recuperación", "a.m.", " T　", ""]
    assert _one(spark, normalize_shift(F.col("v")), values) == [
        "M", "M", "M", "M", "M", "T", "T", "T", "", "RECUPERACION", "A.M.", "T", "",
    ]


def test_name_folding(spark):
    got = _one(spark, fold_text(F.col("v"), collapse_inner=True), ["  Tomás  Solran ", "TOMAS SOLRAN", "tomás\tsolran"])
    assert got == ["TOMAS SOLRAN"] * 3


@pytest.mark.parametrize(
    "text,system,expected",
    [
        ("2024-03-05", None, "2024-03-05"),
        (" 2024-03-05 00:00:00 ", None, "2024-03-05"),
        ("05/03/2024", None, "2024-03-05"),
        ("45356", "1900", "2024-03-05"),
        ("45356.0", "1900", "2024-03-05"),
        ("43894", "1904", "2024-03-05"),
        ("2024-02-30", None, None),
        ("32/13/2024", None, None),
        ("2024-03-05 13:00:00", None, None),
        ("45356.5", "1900", None),
        ("TOTAL", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_sheet_dates(spark, text, system, expected):
    df = spark.createDataFrame([(text, system)], "t string, s string")
    (got,) = df.select(parse_sheet_date(F.col("t"), F.col("s"))).first()
    assert (str(got) if got else None) == expected


def test_decimal_cells(spark):
    values = ["6319.3", " 275,9 ", "3.935131e+02", "-4.5", "1,234.5", "NaN", "inf", "5d", "#DIV/0!", "n/d", "—", "", None, "1e3"]
    assert _one(spark, parse_decimal(F.col("v")), values) == [
        6319.3, 275.9, 393.5131, -4.5, None, None, None, None, None, None, None, None, None, 1000.0,
    ]


def test_weeks_and_weekdays(spark):
    days = [dt.date(2025, 1, 5), dt.date(2025, 1, 6), dt.date(2024, 12, 31), dt.date(2025, 3, 12)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select(week_start(F.col("d")).alias("w"), weekday_es(F.col("d")).alias("n")).collect()
    assert [str(r["w"]) for r in out] == ["2024-12-30", "2025-01-06", "2024-12-30", "2025-03-10"]
    assert [r["n"] for r in out] == ["Domingo", "Lunes", "Martes", "Miércoles"]


def test_cutoff_excludes_later_clock_times(spark):
    rows = [(1, dt.datetime(2025, 3, 10)), (2, dt.datetime(2025, 3, 10, 17, 30))]
    df = spark.createDataFrame(rows, "row_id long, session_ts timestamp_ntz")
    assert [r["row_id"] for r in as_of(df, dt.datetime(2025, 3, 10)).collect()] == [1]


def test_labels_and_classes(spark):
    df = spark.createDataFrame(
        [(2.5, None, None), (3.5, 1.015, -0.004), (-0.4, 2.0, 1.0), (2.0, 1.0, -1.0000001)],
        "value double, mean double, z double",
    )
    out = df.select(
        integer_label(F.col("value")).alias("v"),
        F.coalesce(integer_label(F.col("mean")), F.lit("0")).alias("m"),
        F.coalesce(two_decimals_label(F.col("z")), F.lit("NA")).alias("z"),
        zscore_class(F.col("value"), F.col("mean"), F.lit(1.0), F.col("z")).alias("c"),
    ).collect()
    assert [(r["v"], r["m"], r["z"]) for r in out] == [("2", "0", "NA"), ("4", "1", "-0.00"), ("0", "2", "1.00"), ("2", "1", "-1.00")]
    assert [r["c"] for r in out] == ["no_history", "normal", "normal", "underload"]


def test_severity_formula(spark):
    df = spark.createDataFrame(
        [(600.0, 233.3333, 1.8647, "overload"), (250.0, 200.0, 0.5, "normal"), (100.0, 400.0, -1.5, "underload"),
         (150.0, 150.0, None, "no_history"), (90.0, 100.0, -0.2, "normal"), (5.0, 0.0, 0.1, "normal")],
        "value double, mean double, z double, c string",
    )
    got = [round(r[0], 4) for r in df.select(deviation_severity(F.col("value"), F.col("mean"), F.col("z"), F.col("c"))).collect()]
    assert got == [1.0, 1.0, 0.625, 0.5, 0.25, 0.65]
