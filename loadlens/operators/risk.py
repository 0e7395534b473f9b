"""Risk views over weekly acute:chronic series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.config import AcrParams
from loadlens.functions.numbers import round_half_even
from loadlens.functions.scores import (
    HIGH_RISK,
    LOW_LOAD,
    NORMAL,
    ratio_zone,
    zone_advice,
    zone_color,
)


def critical_list(
    latest: DataFrame, partition: Sequence[str] = ("metric",), entity: str = "athlete"
) -> DataFrame:
    """Latest weeks outside the band, ranked by ratio descending then name.

    ``latest`` needs ``ratio`` and ``zone``; NULL ratios are never listed.
    """
    crit = latest.filter(
        F.col("ratio").isNotNull() & F.col("zone").isin(HIGH_RISK, LOW_LOAD)
    ).withColumn("color", zone_color(F.col("zone")))
    order = Window.partitionBy(*partition).orderBy(F.desc("ratio"), F.asc(entity))
    return crit.withColumn("rank", F.row_number().over(order))


def squad_summary(latest: DataFrame, metrics: DataFrame, params: AcrParams = AcrParams()) -> DataFrame:
    """Analysable and critical athletes per metric; every listed metric appears.

    ``metrics`` is a frame with a ``metric`` column (for example the metric
    catalog), so metrics without data give zero counts.
    """
    crit = F.col("ratio").isNotNull() & (
        (F.col("ratio") > params.high) | (F.col("ratio") < params.low)
    )
    counts = latest.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_analysable"),
        F.count_if(crit).alias("n_critical"),
    )
    out = metrics.select("metric").join(counts, "metric", "left")
    n = F.coalesce(F.col("n_analysable"), F.lit(0)).cast("bigint")
    c = F.coalesce(F.col("n_critical"), F.lit(0)).cast("bigint")
    return out.select(
        "metric",
        n.alias("n_analysable"),
        c.alias("n_critical"),
        F.when(n > 0, 100.0 * c / n).otherwise(F.lit(0.0)).alias("pct_critical"),
    )


def drilldown(latest: DataFrame) -> DataFrame:
    """Latest values of one athlete's series with zone and advice."""
    return latest.select(
        "metric", "week_start", "week_close", "load", "acute", "chronic", "ratio", "zone",
        zone_advice(F.col("zone")).alias("advice"),
    )


def recent_weeks(series: DataFrame, keys: Sequence[str] = ("athlete",), n_weeks: int = 12) -> DataFrame:
    """The last ``n_weeks`` observed weeks of each series, rounded, dated day-first.

    Selection happens after the averages were computed over the whole
    series. ``week_no`` counts kept weeks from 1 (oldest).
    """
    latest_first = Window.partitionBy(*keys, "metric").orderBy(F.desc("week_start"))
    kept = series.withColumn("_rn", F.row_number().over(latest_first)).filter(
        F.col("_rn") <= n_weeks
    )
    oldest_first = Window.partitionBy(*keys, "metric").orderBy("week_start")
    return kept.select(
        *keys,
        "metric",
        F.row_number().over(oldest_first).cast("int").alias("week_no"),
        F.date_format("week_close", "dd/MM/yyyy").alias("week_close_text"),
        round_half_even(F.col("load"), 2).alias("load"),
        round_half_even(F.col("acute"), 2).alias("acute"),
        round_half_even(F.col("chronic"), 2).alias("chronic"),
        round_half_even(F.col("ratio"), 2).alias("ratio"),
    )


def zone_transitions(series: DataFrame, params: AcrParams = AcrParams(), keys: Sequence[str] = ("athlete",)) -> DataFrame:
    """Weeks per zone, zone changes between consecutive weeks, last zone.

    ``series`` holds every week with ``week_no`` (position in its series).
    """
    zone = ratio_zone(F.col("ratio"), params.low, params.high)
    w = Window.partitionBy(*keys, "metric").orderBy("week_start")
    zoned = series.withColumn("zone", zone).withColumn("_prev", F.lag("zone").over(w))
    return zoned.groupBy(*keys, "metric").agg(
        F.count_if(F.col("zone") == HIGH_RISK).alias("weeks_high"),
        F.count_if(F.col("zone") == LOW_LOAD).alias("weeks_low"),
        F.count_if(F.col("zone") == NORMAL).alias("weeks_normal"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("zone"))).alias("n_changes"),
        F.max_by("zone", "week_start").alias("last_zone"),
    )


def risk_history(series: DataFrame, params: AcrParams = AcrParams(), keys: Sequence[str] = ("athlete",)) -> DataFrame:
    """Weeks whose ratio left the band, with the length of the current streak.

    Only weeks at or after the history gate are listed (a cutoff at their
    end would have shown them). Normal weeks break a streak, skipped
    calendar weeks do not.
    """
    zone = ratio_zone(F.col("ratio"), params.low, params.high)
    w = Window.partitionBy(*keys, "metric").orderBy("week_start")
    zoned = series.withColumn("zone", zone)
    # A new run starts whenever the zone differs from the previous week's.
    runs = zoned.withColumn(
        "_start", F.when(F.lag("zone").over(w).eqNullSafe(F.col("zone")), 0).otherwise(1)
    ).withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    streak = F.row_number().over(Window.partitionBy(*keys, "metric", "_run").orderBy("week_start"))
    out = runs.withColumn("streak", streak.cast("int"))
    return out.filter(
        F.col("ratio").isNotNull()
        & F.col("zone").isin(HIGH_RISK, LOW_LOAD)
        & (F.col("week_no") >= params.min_weeks)
    ).select(*keys, "metric", "week_start", "ratio", "zone", "streak")
