"""Idempotent micro-batch sinks and shared storage locations.

A streaming job writes each micro-batch's changed rows to its own folder,
``<table>/batch_id=<n>``, replacing that folder if the batch is replayed
after a failure. The current table is, per key, the row of the greatest
batch id. Replays therefore change nothing, and the streaming checkpoint
decides where a restarted job resumes.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.streaming import storage


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming jobs need a shared folder")
    return root


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's state under the shared checkpoint folder."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def batch_writer(path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``path/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(path, f"batch_id={batch_id}")
        writer = batch.write.mode("overwrite").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)

    return write


def read_changelog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches of a changelog with their ``batch_id`` column."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])
    if not storage.has_folders(spark, path, "batch_id="):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def current_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the greatest batch."""
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return changes.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1).drop("_rn", "batch_id")



def compact(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], out_path: str) -> DataFrame:
    """Write the current rows of a changelog to ``out_path`` and return them read back.

    Readers of a long-running job can then read one table instead of
    listing every micro-batch folder; the changelog itself is left as it
    is, since the job keeps appending to it.
    """
    current_rows(read_changelog(spark, path, schema), keys).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
