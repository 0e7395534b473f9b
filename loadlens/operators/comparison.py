"""Latest-session comparison against each athlete's own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.config import ComparisonParams
from loadlens.functions.scores import (
    band_high,
    band_low,
    deviation_severity,
    integer_label,
    two_decimals_label,
    zscore,
    zscore_class,
)

KEY = ("squad", "metric", "athlete")


def compare(
    means: DataFrame,
    baseline: DataFrame,
    recent: DataFrame,
    params: ComparisonParams = ComparisonParams(),
) -> DataFrame:
    """One row per session athlete and metric with z-score, class, severity and rank.

    ``means`` is the long session means, ``baseline`` the long historical
    baseline and ``recent`` the long recent same-shift statistics; missing
    baselines stay NULL.
    """
    joined = (
        means.select("squad", "athlete", "metric", "value")
        .join(baseline.select("squad", "athlete", "metric", "hist_mean", "hist_std"), ["squad", "athlete", "metric"], "left")
        .join(recent.select("squad", "athlete", "metric", "recent_mean", "recent_std", "n_recent"), ["squad", "athlete", "metric"], "left")
    )
    v, m, s = F.col("value"), F.col("hist_mean"), F.col("hist_std")
    z = zscore(v, m, s)
    scored = joined.withColumn("z", z).withColumn("z_class", zscore_class(v, m, s, F.col("z"), params.z_threshold))
    scored = scored.withColumn("severity", deviation_severity(v, m, F.col("z"), F.col("z_class")))
    order = Window.partitionBy("squad", "metric").orderBy(F.desc_nulls_last("z"), F.asc("athlete"))
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select(
        "squad", "metric", "athlete", "value", "hist_mean", "hist_std", "z", "z_class",
        "severity", "recent_mean", "recent_std",
        F.coalesce(F.col("n_recent"), F.lit(0)).cast("int").alias("n_recent"),
        "rank",
    )


def reference_bands(comparison: DataFrame) -> DataFrame:
    """Historical and recent bands, mean -/+ one deviation floored at zero."""
    return comparison.select(
        *KEY,
        band_low(F.col("hist_mean"), F.col("hist_std")).alias("hist_low"),
        band_high(F.col("hist_mean"), F.col("hist_std")).alias("hist_high"),
        band_low(F.col("recent_mean"), F.col("recent_std")).alias("recent_low"),
        band_high(F.col("recent_mean"), F.col("recent_std")).alias("recent_high"),
    )


def envelope(comparison: DataFrame) -> DataFrame:
    """Per squad and metric the largest figure shown, padded by 15 %."""

    def upper(mean, std):
        return F.when(mean.isNotNull() & std.isNotNull(), mean + std)

    figure = F.greatest(
        F.lit(0.0),
        F.coalesce(F.col("value"), F.lit(0.0)),
        F.coalesce(upper(F.col("hist_mean"), F.col("hist_std")), F.lit(0.0)),
        F.coalesce(upper(F.col("recent_mean"), F.col("recent_std")), F.lit(0.0)),
    )
    peaks = comparison.groupBy("squad", "metric").agg(F.max(figure).alias("peak"))
    return peaks.withColumn(
        "axis_max", F.when(F.col("peak") > 0, F.col("peak") * 1.15).otherwise(F.lit(1.0))
    )


def labels(comparison: DataFrame) -> DataFrame:
    """Printed labels: rounded value, rounded mean ('0' if none) and z ('NA' if none)."""
    rows = comparison.filter(F.col("value").isNotNull())
    return rows.select(
        *KEY,
        integer_label(F.col("value")).alias("value_label"),
        F.coalesce(integer_label(F.col("hist_mean")), F.lit("0")).alias("mean_label"),
        F.coalesce(two_decimals_label(F.col("z")), F.lit("NA")).alias("z_label"),
    )
