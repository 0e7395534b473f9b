"""One refresh of every dashboard product for a cutoff and parameter choice.

The session table is landed once (partitioned by season) and read back, so
every product starts from the same stored rows rather than re-deriving them
from the export; the weekly series are likewise written once and the risk
list, summary and export all read that table. Writing to the shared folder
also cuts the lineage, so a lost executor recomputes from the stored tables.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.config import METRICS, AcrParams, ComparisonParams
from loadlens.functions.params import as_of
from loadlens.functions.scores import ratio_zone
from loadlens.operators import latest, risk, weekly
from loadlens.plans.session import LatestSession
from loadlens.sources.sessions import load_sessions, write_sessions
from loadlens.sources.tables import read_table
from loadlens.streaming.changelog import new_job_dir


@dataclass(frozen=True)
class RefreshChoice:
    """``cutoff`` holds for every product, in place of those of ``acr`` and ``comparison``."""

    cutoff: dt.datetime | None = None
    acr: AcrParams = AcrParams()
    comparison: ComparisonParams = ComparisonParams()


def refresh(spark: SparkSession, base_dir: str, out_dir: str, choice: RefreshChoice = RefreshChoice()) -> dict[str, str]:
    """Write every dashboard product under ``out_dir``; returns product -> path."""
    paths = {name: os.path.join(out_dir, name) for name in (
        "sessions", "weekly", "latest_week", "risk_list", "summary", "recent_weeks", "comparison",
    )}
    write_sessions(load_sessions(read_table(spark, base_dir, "gps_rows")), paths["sessions"])
    sessions = spark.read.parquet(paths["sessions"])

    acr_rows = as_of(sessions, choice.cutoff)
    wk = weekly.weekly_load(acr_rows, ("athlete",), METRICS)
    series = weekly.acr_from_weekly(wk, ("athlete",), choice.acr)
    series.write.partitionBy("metric").parquet(paths["weekly"])
    stored = spark.read.parquet(paths["weekly"])

    fields = [c for c in stored.columns if c not in ("athlete", "metric")]
    last = stored.groupBy("athlete", "metric").agg(F.max_by(F.struct(*fields), "week_start").alias("w"))
    last = last.select("athlete", "metric", "w.*").withColumn(
        "zone", ratio_zone(F.col("ratio"), choice.acr.low, choice.acr.high)
    )
    last.write.parquet(paths["latest_week"])
    latest_week = spark.read.parquet(paths["latest_week"])
    risk.critical_list(latest_week).write.parquet(paths["risk_list"])
    catalog = read_table(spark, base_dir, "metric_catalog").filter(F.col("default_order").isNotNull())
    risk.squad_summary(latest_week, catalog, choice.acr).write.parquet(paths["summary"])
    risk.recent_weeks(stored, ("athlete",), 12).write.parquet(paths["recent_weeks"])

    compared = replace(choice.comparison, cutoff=choice.cutoff)
    hist = latest.analysed_history(sessions, read_table(spark, base_dir, "exclusions"), compared)
    result = LatestSession(hist, compared).comparison()
    result.write.parquet(paths["comparison"])
    return paths


def dashboard_refresh(spark: SparkSession, base_dir: str, choice: RefreshChoice = RefreshChoice()) -> DataFrame:
    """Refresh every product into a new folder under the shared checkpoint folder.

    Returns one row per product with its row count.
    """
    out_dir = new_job_dir(spark, "dashboard")
    paths = refresh(spark, base_dir, out_dir, choice)
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("product"), "n_rows"
        )
        for name, path in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
