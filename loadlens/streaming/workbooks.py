"""Streaming ingest of staff workbooks.

Workbook cells and workbook metadata (``uploads``) land as two feeds. The
cells job stores raw cells, types each batch with the metadata known at
that moment and sets aside rows whose date cannot be read. The metadata
job stores upload rows and re-types the stored cells of workbooks whose
metadata arrived after their cells, so their squad and date system are
filled in. Typed rows carry ``upload_known``; the current typed table
prefers, per row, a version typed with its metadata.

Both jobs keep streaming checkpoints and write each micro-batch to its own
folder, replaced on replay, so restarts neither duplicate nor lose rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.sources import workbooks as wb
from loadlens.streaming import storage

CELLS = "cells"
UPLOADS = "uploads"
TYPED = "typed"
RETYPED = "retyped"
QUARANTINE = "quarantine"
INGESTED = "ingested"


def _known_uploads(spark: SparkSession, job_dir: str, uploads_schema: T.StructType) -> DataFrame:
    path = os.path.join(job_dir, UPLOADS)
    if not storage.has_folders(spark, path, "batch_id="):
        return spark.createDataFrame([], uploads_schema)
    return spark.read.schema(uploads_schema).parquet(path).dropDuplicates(["upload_id"])


def _typed_with_flag(cells: DataFrame, uploads: DataFrame) -> DataFrame:
    known = uploads.select("upload_id", F.lit(True).alias("upload_known"))
    rows = wb.with_upload_info(cells, uploads).join(known, "upload_id", "left")
    typed = wb.typed_rows(rows.withColumn("upload_known", F.coalesce("upload_known", F.lit(False))))
    flags = rows.select("row_id", F.coalesce("upload_known", F.lit(False)).alias("upload_known"))
    return typed.join(flags, "row_id")


def _not_ingested(spark: SparkSession, batch: DataFrame, batch_id: int, job_dir: str) -> DataFrame:
    """Cells of ``batch`` that no earlier batch has stored.

    Only workbooks in the register of ingested ones can have stored cells, so those of new workbooks
    are not looked up. The rest of a workbook that comes in several files is still taken.
    """
    register, fresh = os.path.join(job_dir, INGESTED), batch.dropDuplicates(["row_id"])
    if not storage.has_folders(spark, register, "batch_id="):
        return fresh
    earlier = F.col("batch_id") < batch_id
    again = spark.read.parquet(register).where(earlier).join(batch.select("upload_id").distinct(), "upload_id", "left_semi")
    stored = spark.read.parquet(os.path.join(job_dir, CELLS)).where(earlier).select("upload_id", "row_id")
    return fresh.join(stored.join(again.select("upload_id").distinct(), "upload_id", "left_semi").select("row_id"), "row_id", "left_anti")


def start_cells_job(
    spark: SparkSession,
    cells_landing: str,
    cells_schema: T.StructType,
    uploads_schema: T.StructType,
    job_dir: str,
    once: bool = True,
):
    """Start the job storing, typing and quarantining arriving workbook cells."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}"
        _not_ingested(spark, batch, batch_id, job_dir).write.mode("overwrite").parquet(os.path.join(job_dir, CELLS, part))
        cells = spark.read.parquet(os.path.join(job_dir, CELLS, part))
        uploads = _known_uploads(spark, job_dir, uploads_schema)
        _typed_with_flag(cells, uploads).write.mode("overwrite").parquet(os.path.join(job_dir, TYPED, part))
        wb.quarantine_rows(wb.with_upload_info(cells, uploads)).write.mode("overwrite").parquet(
            os.path.join(job_dir, QUARANTINE, part)
        )
        cells.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows")).write.mode("overwrite").parquet(
            os.path.join(job_dir, INGESTED, part)
        )

    stream = storage.landed_files(spark, cells_landing, cells_schema)
    writer = stream.writeStream.option("checkpointLocation", os.path.join(job_dir, "cells_checkpoint")).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if once else writer).start()


def start_uploads_job(
    spark: SparkSession,
    uploads_landing: str,
    uploads_schema: T.StructType,
    job_dir: str,
    once: bool = True,
):
    """Start the job storing arriving upload rows and re-typing cells that waited for them."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(os.path.join(job_dir, UPLOADS, part))
        cells_path = os.path.join(job_dir, CELLS)
        if not storage.has_folders(spark, cells_path, "batch_id="):
            return
        arrived = spark.read.parquet(os.path.join(job_dir, UPLOADS, part)).select("upload_id")
        waiting = spark.read.parquet(cells_path).join(arrived, "upload_id", "left_semi")
        uploads = _known_uploads(spark, job_dir, uploads_schema)
        _typed_with_flag(waiting, uploads).write.mode("overwrite").parquet(os.path.join(job_dir, RETYPED, part))

    stream = storage.landed_files(spark, uploads_landing, uploads_schema)
    writer = stream.writeStream.option("checkpointLocation", os.path.join(job_dir, "uploads_checkpoint")).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if once else writer).start()


def typed_table(spark: SparkSession, job_dir: str) -> DataFrame:
    """Current typed rows: per row_id a version typed with its metadata when one exists."""
    parts = []
    for name, rank in ((TYPED, 0), (RETYPED, 1)):
        path = os.path.join(job_dir, name)
        if storage.has_folders(spark, path, "batch_id="):
            parts.append(spark.read.parquet(path).withColumn("_src", F.lit(rank)))
    rows = parts[0]
    for other in parts[1:]:
        rows = rows.unionByName(other)
    best = Window.partitionBy("row_id").orderBy(F.desc("upload_known"), F.desc("_src"), F.desc("batch_id"))
    current = rows.withColumn("_rn", F.row_number().over(best)).filter(F.col("_rn") == 1)
    return current.select(*wb.TYPED_COLUMNS)


def quarantine_table(spark: SparkSession, job_dir: str) -> DataFrame:
    """Rows set aside because their date cannot be read, one per row_id."""
    rows = spark.read.parquet(os.path.join(job_dir, QUARANTINE))
    return rows.dropDuplicates(["row_id"]).drop("batch_id")
