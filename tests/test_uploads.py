"""Upload audits on made-up workbook metadata and cells."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from loadlens.plans import workbooks
from tests.helpers import write_tables

UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()), T.StructField("channel", T.StringType()),
        T.StructField("squad", T.StringType()), T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_by", T.StringType()), T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("date_system", T.StringType()), T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("sheet_names", T.ArrayType(T.StringType())), T.StructField("file_bytes", T.LongType()),
    ]
)
CELLS = ["fecha", "atleta", "turno", "md", "distancia_total", "tot_16", "dis_25", "mts_acc_3", "mts_dcc_3", "pot_met_20_mts", "pot_met_55_mts"]
SHEET = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("upload_id", T.LongType()), T.StructField("sheet_row", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in CELLS]
)
CATALOG = T.StructType(
    [T.StructField(n, T.IntegerType() if n == "default_order" else T.StringType())
     for n in ("metric", "sheet_column", "source_header", "unit", "default_order", "description")]
)
FULL = ["Fecha", "Atleta", "Turno", "MD", "Distancia Total"]
WHEN = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    uploads = [
        (1, "workbook", "S", "ok.xlsx", None, WHEN, "1900", FULL, ["Datos"], 10),
        (2, "workbook", "S", "no_md.xlsx", None, WHEN, "1900", FULL[:3] + FULL[4:], ["Datos"], 10),
        (3, "workbook", "S", "empty.xlsx", None, WHEN, "1904", FULL, ["Datos"], 10),
        (4, "workbook", "S", "null_turno.xlsx", None, WHEN, "1900", FULL, ["Datos"], 10),
        (5, "device", "S", "export.csv", None, WHEN, None, ["timestamp", "player", "session", "md_label"], [], 10),
    ]

    def cells(row_id, upload, fecha, turno, md, dist):
        return (row_id, upload, row_id + 1, fecha, "Ana", turno, md, dist, *[None] * 6)

    sheet = [
        cells(10, 1, "2025-01-06", "T", "MD-1", "100"),
        cells(11, 1, "bad date", "T", "MD-1", "5d"),
        cells(20, 2, "06/01/2025", "M", None, "200"),
        *[cells(40 + i, 4, "2025-01-07", None, "MD", "1,5") for i in range(5)],
        cells(90, 99, "45663", "T", None, "7"),
    ]
    catalog = [("distance_total", "distancia_total", "Distancia Total", "m", 1, "d")]
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("uploads")),
        uploads=(uploads, UPLOADS),
        sheet_rows=(sheet, SHEET),
        metric_catalog=(catalog, CATALOG),
    )


def test_missing_columns(spark, folder):
    got = sorted((r["upload_id"], r["column_name"], r["position"]) for r in workbooks.missing_columns(spark, folder).collect())
    assert got == [(2, "MD", 4), (5, "period", 4)]


def test_all_null_columns(spark, folder):
    got = sorted((r["upload_id"], r["column_name"], r["null_count"]) for r in workbooks.all_null_columns(spark, folder).collect())
    empty = [(3, c, 0) for c in ("atleta", "distancia_total", "fecha", "md", "turno")]
    assert got == sorted(empty + [(4, "turno", 5)])


def test_upload_validation(spark, folder):
    got = sorted(
        (r["upload_id"], r["kind"], r["column_name"], r["null_count"], r["n_rows"])
        for r in workbooks.upload_validation(spark, folder).collect()
    )
    assert got == sorted(
        [(2, "missing", "MD", None, 1)]
        + [(3, "all_null", c, 0, 0) for c in ("Fecha", "Atleta", "Turno", "MD")]
        + [(4, "all_null", "Turno", 5, 5)]
    )


def test_ingest_and_quarantine_cover_every_row(spark, folder):
    typed = {r["row_id"]: r for r in workbooks.ingest_workbooks(spark, folder).collect()}
    quarantined = {r["row_id"]: r for r in workbooks.quarantined_rows(spark, folder).collect()}
    assert set(typed) | set(quarantined) == {10, 11, 20, 40, 41, 42, 43, 44, 90}
    assert not set(typed) & set(quarantined)
    assert quarantined[11]["reason"] == "unparsable"
    assert typed[40]["distance_total"] == 1.5 and typed[40]["shift_norm"] == ""
    assert typed[90]["squad"] is None and str(typed[90]["session_day"]) == "2025-01-06"
    assert str(typed[20]["session_day"]) == "2025-01-06"


def test_strict_typing_fails_on_unreadable_dates(spark, folder):
    from pyspark.sql import functions as F

    from loadlens.sources import workbooks as wb
    from loadlens.sources.tables import read_table

    rows = wb.with_upload_info(read_table(spark, folder, "sheet_rows"), read_table(spark, folder, "uploads"))
    with pytest.raises(Exception, match="unreadable session date in sheet row_id 11"):
        wb.typed_rows(rows, strict=True).collect()
    clean = rows.filter(F.col("row_id") != 11)
    assert wb.typed_rows(clean, strict=True).count() == clean.count()
