"""Bringing the stored weekly load table up to date with newly received rows.

The table is partitioned by season. Every row carries ``loaded_until``: rows received
before that time are in its partition. A refresh adds what came since, in the touched
seasons only, and replaces these partitions together with their new times. Repeating
it after a success or a failure therefore finds nothing that is counted already.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.config import METRICS
from loadlens.functions.params import ntz_literal
from loadlens.operators import weekly
from loadlens.sources.sessions import dated_rows, unique_rows
from loadlens.sources.tables import read_table
from loadlens.streaming.changelog import new_job_dir

DEFAULT_SINCE = dt.datetime(2025, 12, 1)
KEY = ("athlete", "metric", "week_start")
STORED = "athlete string, metric string, week_start date, week_close date, load double, n_rows bigint, loaded_until timestamp_ntz, season int"


def _received(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = dated_rows(read_table(spark, base_dir, "gps_rows"), keep=("received_at",)).where("athlete IS NOT NULL")
    return unique_rows(rows, ("row_id", "athlete", "session_day", "received_at", *METRICS))


def _season() -> Column:
    return F.year("week_start").alias("season")


def write_weekly(rows: DataFrame, path: str, until: dt.datetime) -> None:
    """Write the weekly loads of ``rows`` received before ``until``."""
    loads = weekly.weekly_load(rows.where(F.col("received_at") < ntz_literal(until)), ("athlete",), METRICS)
    loads.select("*", ntz_literal(until).alias("loaded_until"), _season()).write.partitionBy("season").parquet(path)


def read_weekly(spark: SparkSession, path: str) -> DataFrame:
    """The stored table."""
    return spark.read.schema(STORED).parquet(path)


def refresh_weekly(rows: DataFrame, path: str, until: dt.datetime, staging: str) -> DataFrame:
    """Add ``rows`` received before ``until`` to the table at ``path``; return the weeks they touch.

    The touched seasons are written to ``staging``, a new folder, first, as a table can't be replaced
    while it is read. The result has each week's load before and after, and the number of values added.
    """
    spark = rows.sparkSession
    stored = read_weekly(spark, path)
    loaded = stored.groupBy("season").agg(F.max("loaded_until").alias("loaded_until"))
    arriving = rows.where(F.col("received_at") < ntz_literal(until)).withColumn("season", F.year(F.trunc("session_day", "week")))
    new = arriving.join(F.broadcast(loaded), "season", "left").where("loaded_until IS NULL OR received_at >= loaded_until")
    added = weekly.weekly_load(new.drop("season", "loaded_until"), ("athlete",), METRICS).select(
        *KEY, F.col("week_close").alias("new_close"), F.col("load").alias("new_load"), F.col("n_rows").alias("n_new"), _season())
    added.write.partitionBy("season").parquet(os.path.join(staging, "added"))
    added = spark.read.schema(added.schema).parquet(os.path.join(staging, "added"))

    # One row per season; the stored table's other partitions are not read.
    touched = [r["season"] for r in added.select("season").distinct().collect()]
    both = stored.where(F.col("season").isin(touched)).drop("loaded_until").join(added, [*KEY, "season"], "full")
    merged = both.select(
        *KEY, F.greatest("week_close", "new_close").alias("week_close"),
        F.when(F.col("load").isNull(), F.col("new_load")).otherwise(F.col("load") + F.coalesce("new_load", F.lit(0.0))).alias("load"),
        (F.coalesce("n_rows", F.lit(0)) + F.coalesce("n_new", F.lit(0))).alias("n_rows"),
        ntz_literal(until).alias("loaded_until"), F.col("load").alias("load_before"), F.coalesce("n_new", F.lit(0)).alias("n_new"), "season")
    merged.write.partitionBy("season").parquet(os.path.join(staging, "merged"))
    merged = spark.read.schema(merged.schema).parquet(os.path.join(staging, "merged"))
    if touched:
        current = merged.drop("load_before", "n_new")
        current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(path)
    return merged.where("n_new > 0").select(*KEY, "week_close", "load_before", F.col("load").alias("load_after"), "n_new")


def weekly_load_refresh(spark: SparkSession, base_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Weeks that rows received from ``since`` on change in the stored weekly table, which is brought up to date."""
    job, rows = new_job_dir(spark, "weekly-refresh"), _received(spark, base_dir)
    write_weekly(rows, os.path.join(job, "weekly"), since)
    return refresh_weekly(rows, os.path.join(job, "weekly"), dt.datetime(9999, 1, 1), os.path.join(job, "refresh"))
