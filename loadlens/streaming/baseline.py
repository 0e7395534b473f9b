"""Historical baselines kept current from arriving export rows alone.

Every micro-batch adds one summary per squad, athlete, season and metric: count,
mean, sum of squared deviations and extremes. Summaries of one series merge into
that of all its rows, so old rows are never read again. A batch's summaries have a
folder of their own, replaced if the batch is replayed. The ids of counted rows are
stored by season, so that a row that is delivered again counts once.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.config import METRICS, ComparisonParams
from loadlens.operators import latest
from loadlens.sources.sessions import shape_sessions
from loadlens.streaming import storage
from loadlens.streaming.export import new_rows, read_feed

SERIES = ("squad", "athlete", "season", "metric")
SUMMARY = "n bigint, mean double, squares double, low double, high double"


def summaries(rows: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """One summary per squad, named athlete, season and metric of session rows without copies."""
    aggs = []
    for m in metrics:
        aggs += [F.count(m).alias(f"{m}__n"), F.avg(m).alias(f"{m}__mean"), (F.var_pop(m) * F.count(m)).alias(f"{m}__squares"),
                 F.min(m).alias(f"{m}__low"), F.max(m).alias(f"{m}__high")]
    wide = rows.where("athlete IS NOT NULL").groupBy("squad", "athlete", "season").agg(*aggs)
    return latest.unpivot_metrics(wide, SERIES[:3], {name: name for name in ("n", "mean", "squares", "low", "high")}, metrics)


def _merged(parts: Column) -> Column:
    """The summary of all rows that ``parts`` summarise."""
    def add(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        both = F.struct(
            n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"), (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n).alias("squares"),
            F.least(a["low"], b["low"]).alias("low"), F.greatest(a["high"], b["high"]).alias("high"))
        return F.when(a["n"] == 0, b).when(b["n"] == 0, a).otherwise(both)

    names = [part.split()[0] for part in SUMMARY.split(", ")]
    empty = F.struct(F.lit(0).cast("bigint").alias("n"), *[F.lit(None).cast("double").alias(name) for name in names[1:]])
    return F.aggregate(parts, empty, add)


def merge_summaries(parts: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One summary for each value of ``keys``."""
    summary = F.struct("n", "mean", "squares", "low", "high")
    return parts.groupBy(*keys).agg(_merged(F.array_sort(F.collect_list(summary))).alias("s")).select(*keys, "s.*")


def add_batch(spark: SparkSession, batch: DataFrame, batch_id: int, job_dir: str) -> None:
    """Summarise the rows of ``batch`` that no earlier batch has counted."""
    part = f"batch_id={batch_id}"
    ids, counted = os.path.join(job_dir, "ids"), None
    if storage.has_folders(spark, ids, "batch_id="):
        # A replayed batch finds its own earlier attempt here, which doesn't count.
        counted = spark.read.schema("row_id bigint, batch_id int").parquet(ids).where(F.col("batch_id") < batch_id)
    rows = shape_sessions(new_rows(batch, counted))
    summaries(rows).write.mode("overwrite").parquet(os.path.join(job_dir, "summaries", part))
    # Ids may be stored more than once, so they are written as they come, without looking for new rows again.
    seen = shape_sessions(batch.where("session_ts IS NOT NULL")).select("row_id", "season")
    seen.write.mode("overwrite").partitionBy("season").parquet(os.path.join(ids, part))


def start_baseline(spark: SparkSession, landing_dir: str, schema: T.StructType, job_dir: str, once: bool = True):
    """Start the job that summarises arriving export rows; returns the running query."""
    writer = (
        read_feed(spark, landing_dir, schema).writeStream.option("checkpointLocation", os.path.join(job_dir, "checkpoint"))
        .foreachBatch(lambda batch, batch_id: add_batch(spark, batch, batch_id, job_dir))
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def compact(spark: SparkSession, job_dir: str, out_path: str) -> DataFrame:
    """Write one summary per series to ``out_path``, for readers of a long-running job, and return it."""
    merge_summaries(stored_summaries(spark, job_dir)).write.parquet(out_path)
    return spark.read.parquet(out_path)


def stored_summaries(spark: SparkSession, job_dir: str) -> DataFrame:
    """The summaries of all batches so far."""
    schema = f"squad string, athlete string, season int, metric string, {SUMMARY}"
    path = os.path.join(job_dir, "summaries")
    if not storage.has_folders(spark, path, "batch_id="):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def baseline_table(stored: DataFrame, exclusions: DataFrame | None = None, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """``squad, athlete, metric, n, hist_mean, hist_std`` over the analysed seasons, from stored summaries.

    Equal to the historical baseline over all rows. Seasons and exclusions are applied here, so they can
    change without a new summary.
    """
    if params.cutoff is not None:
        raise ValueError("summaries cover whole seasons, so a cutoff can't be applied to them")
    total = merge_summaries(latest.analysed_history(stored, exclusions, params), ("squad", "athlete", "metric"))
    constant = F.col("low") == F.col("high")
    return total.select(
        "squad", "athlete", "metric", "n", F.when(constant, F.col("low")).otherwise(F.col("mean")).alias("hist_mean"),
        F.when(F.col("n") > 1, F.when(constant, 0.0).otherwise(F.sqrt(F.col("squares") / (F.col("n") - 1)))).alias("hist_std"))
