"""Streaming jobs over the device export feed.

The feed is a folder where export files land in arrival order (the order of
``received_at``). Rows repeated with the same ``row_id`` are exact copies and
count once. There is no watermark: a row may arrive hundreds of days after its
session, and a file long after the feed has moved on, and both must still update
their week. So the ids of all rows seen are kept as state.

Each job keeps its progress in a streaming checkpoint and writes every
micro-batch idempotently (see ``changelog``), so a stopped job resumes
where it left off without losing or double counting rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.config import METRICS, AcrParams
from loadlens.operators import weekly
from loadlens.sources.sessions import SESSION_COLUMNS, shape_sessions
from loadlens.streaming import changelog, storage

WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("athlete", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("week_close", T.DateType()),
        T.StructField("load", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("athlete", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("week_close", T.DateType()),
        T.StructField("load", T.DoubleType()),
        T.StructField("acute", T.DoubleType()),
        T.StructField("chronic", T.DoubleType()),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("zone", T.StringType()),
    ]
)


def read_feed(spark: SparkSession, landing_dir: str, schema: T.StructType) -> DataFrame:
    """Stream of export rows from files landing in ``landing_dir`` or in folders below it."""
    return storage.landed_files(spark, landing_dir, schema)


def unique_sessions(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dated session rows of the feed, one per row_id.

    A file may land long after the feed has moved on, so every id seen is kept as state and no row
    is too late.
    """
    return shape_sessions(feed.filter(F.col("session_ts").isNotNull()).dropDuplicates(["row_id"]), keep)


def weekly_updates(feed: DataFrame) -> DataFrame:
    """Weekly load per athlete, metric and week, re-emitted whenever the week changes.

    All metrics are summed at once before rows are shuffled, so an athlete with very many rows costs
    one row per week and task.
    """
    return weekly.weekly_load(unique_sessions(feed), ("athlete",), METRICS).select(*WEEKLY_SCHEMA.fieldNames())


def start_weekly_load(spark: SparkSession, landing_dir: str, schema: T.StructType, job_dir: str, once: bool = True):
    """Start the streaming weekly-load job; returns the running query."""
    writer = (
        weekly_updates(read_feed(spark, landing_dir, schema))
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(job_dir, "checkpoint"))
        .foreachBatch(changelog.batch_writer(os.path.join(job_dir, "weekly")))
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def weekly_table(spark: SparkSession, job_dir: str) -> DataFrame:
    """Current weekly loads maintained by the streaming job."""
    changes = changelog.read_changelog(spark, os.path.join(job_dir, "weekly"), WEEKLY_SCHEMA)
    return changelog.current_rows(changes, ("athlete", "metric", "week_start"))


def fold_touched(spark: SparkSession, changed: DataFrame, batch_id: int, job_dir: str, params: AcrParams = AcrParams()) -> None:
    """Store a batch's changed weeks, then judge the series they belong to again.

    A late row changes its own week, and with it all later averages; so a touched series is folded
    over all its weeks, which are few. Other series are left alone.
    """
    changelog.batch_writer(os.path.join(job_dir, "weekly"))(changed, batch_id)
    weeks = changelog.read_changelog(spark, os.path.join(job_dir, "weekly"), WEEKLY_SCHEMA)
    touched = weeks.where(F.col("batch_id") == batch_id).select("athlete", "metric").distinct()
    series = changelog.current_rows(weeks.join(touched, ["athlete", "metric"], "left_semi"), ("athlete", "metric", "week_start"))
    latest = weekly.latest_from_weekly(series, ("athlete",), params).select(*MONITOR_SCHEMA.fieldNames())
    changelog.batch_writer(os.path.join(job_dir, "latest"))(latest, batch_id)


def start_risk_monitor(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    job_dir: str,
    params: AcrParams = AcrParams(),
    once: bool = True,
):
    """Start the streaming risk monitor; returns the running query."""
    writer = (
        weekly_updates(read_feed(spark, landing_dir, schema))
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(job_dir, "checkpoint"))
        .foreachBatch(lambda changed, batch_id: fold_touched(spark, changed, batch_id, job_dir, params))
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def monitor_table(spark: SparkSession, job_dir: str) -> DataFrame:
    """Current latest-week rows maintained by the risk monitor."""
    changes = changelog.read_changelog(spark, os.path.join(job_dir, "latest"), MONITOR_SCHEMA)
    return changelog.current_rows(changes, ("athlete", "metric"))


def new_rows(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Dated export rows of ``batch`` whose row_id isn't in ``stored``, one per row_id.

    Copies share every column, so the row_id alone decides, and both steps use the same shuffle of the rows.
    """
    rows = batch.where("session_ts IS NOT NULL")
    if stored is not None:
        rows = rows.join(stored.select("row_id"), "row_id", "left_anti")
    return rows.dropDuplicates(["row_id"])


def append_batch(spark: SparkSession, rows: DataFrame, store_dir: str) -> None:
    """Merge one batch of export rows into the session store by row_id.

    Rows already stored (same row_id) are skipped, so a replayed or
    repeated batch changes nothing.
    """
    stored = spark.read.parquet(store_dir) if storage.has_folders(spark, store_dir, "season=") else None
    shape_sessions(new_rows(rows, stored)).select(*SESSION_COLUMNS).write.mode("append").partitionBy("season").parquet(store_dir)


def start_session_store(spark: SparkSession, landing_dir: str, schema: T.StructType, store_dir: str, job_dir: str, once: bool = True):
    """Start the job appending arriving export batches to the session store."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(spark, batch, store_dir)

    writer = (
        read_feed(spark, landing_dir, schema)
        .writeStream.option("checkpointLocation", os.path.join(job_dir, "checkpoint"))
        .foreachBatch(merge)
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def session_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored session table, columns in their usual order."""
    return spark.read.parquet(store_dir).select(*SESSION_COLUMNS)
