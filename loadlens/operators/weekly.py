"""Weekly load series and their exponentially weighted averages.

A series is one entity (an athlete, an athlete within a squad, a whole
squad, ...) and one metric. Loads are summed per Monday-to-Sunday week;
weeks without a usable load are skipped rather than zero-filled, so the
averages decay once per *observed* week.

Plan shape: the session rows are aggregated wide (all metrics at once) per
entity and week, which Spark pre-aggregates on the map side before the
shuffle, so a hot entity costs one row per week and partition rather than
one per session row. The weekly rows are then unpivoted and gathered into
one sorted array per series (bounded by the number of observed weeks, not
by the number of rows) and folded with the ``aggregate`` higher-order
function, which runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.config import METRICS, AcrParams, alpha_for_span
from loadlens.functions.dates import week_start
from loadlens.functions.numbers import valid_load
from loadlens.functions.scores import acute_chronic_ratio, ratio_zone

WEEK_FIELDS = "week_start date, week_close date, load double, n_rows bigint"
FOLDED_FIELDS = (
    "week_start date, week_close date, load double, n_rows bigint, "
    "acute double, chronic double, week_no int"
)


def weekly_load(
    sessions: DataFrame,
    keys: Sequence[str] = ("athlete",),
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Weekly sum of usable loads per entity, metric and week.

    Rows with a NULL in any key column are left out. Output columns: keys,
    metric, week_start, week_close (last observed session day), load and
    n_rows (rows summed).
    """
    rows = sessions
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    day = F.col("session_day")
    aggs = []
    for m in metrics:
        ok = valid_load(F.col(m))
        aggs += [
            F.sum(F.when(ok, F.col(m))).alias(f"{m}__load"),
            F.max(F.when(ok, day)).alias(f"{m}__close"),
            F.count(F.when(ok, F.lit(1))).alias(f"{m}__n"),
        ]
    wide = rows.groupBy(*keys, week_start(day).alias("week_start")).agg(*aggs)
    entries = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"{m}__close").alias("week_close"),
            F.col(f"{m}__load").alias("load"),
            F.col(f"{m}__n").alias("n_rows"),
        )
        for m in metrics
    ]
    long = wide.select(*keys, "week_start", F.inline(F.array(*entries)))
    return long.filter(F.col("n_rows") > 0).select(
        *keys, "metric", "week_start", "week_close", "load", "n_rows"
    )


def history_gate(weekly: DataFrame, keys: Sequence[str], min_weeks: int) -> DataFrame:
    """Observed weeks per series and whether the series is long enough."""
    return weekly.groupBy(*keys, "metric").agg(F.count(F.lit(1)).alias("n_weeks")).withColumn(
        "eligible", F.col("n_weeks") >= F.lit(min_weeks)
    )


def gather_series(weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series with its weeks as an array sorted by week_start."""
    week = F.struct(
        F.col("week_start"), F.col("week_close"), F.col("load"), F.col("n_rows").cast("bigint").alias("n_rows")
    )
    return weekly.groupBy(*keys, "metric").agg(F.array_sort(F.collect_list(week)).alias("weeks"))


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def fold_all_weeks(weeks: Column, acute_alpha, chronic_alpha) -> Column:
    """Array of every week with its acute and chronic averages.

    y0 = x0, then y = (1 - alpha) * y_prev + alpha * x along observed weeks.
    """
    aa, ca = _as_col(acute_alpha), _as_col(chronic_alpha)
    init = F.struct(
        F.lit(None).cast("double").alias("a"),
        F.lit(None).cast("double").alias("c"),
        F.array().cast(f"array<struct<{FOLDED_FIELDS}>>").alias("out"),
    )

    def step(acc: Column, w: Column) -> Column:
        a = F.when(acc["a"].isNull(), w["load"]).otherwise((1.0 - aa) * acc["a"] + aa * w["load"])
        c = F.when(acc["c"].isNull(), w["load"]).otherwise((1.0 - ca) * acc["c"] + ca * w["load"])
        row = F.struct(
            w["week_start"].alias("week_start"),
            w["week_close"].alias("week_close"),
            w["load"].alias("load"),
            w["n_rows"].alias("n_rows"),
            a.alias("acute"),
            c.alias("chronic"),
            (F.size(acc["out"]) + 1).alias("week_no"),
        )
        return F.struct(a.alias("a"), c.alias("c"), F.concat(acc["out"], F.array(row)).alias("out"))

    return F.aggregate(weeks, init, step, lambda acc: acc["out"])


def fold_last_week(weeks: Column, acute_alpha, chronic_alpha) -> Column:
    """The last week of a series with its averages, folded in linear time."""
    aa, ca = _as_col(acute_alpha), _as_col(chronic_alpha)
    init = F.struct(
        F.lit(None).cast("double").alias("a"),
        F.lit(None).cast("double").alias("c"),
        F.lit(None).cast(f"struct<{WEEK_FIELDS}>").alias("w"),
    )

    def step(acc: Column, w: Column) -> Column:
        a = F.when(acc["a"].isNull(), w["load"]).otherwise((1.0 - aa) * acc["a"] + aa * w["load"])
        c = F.when(acc["c"].isNull(), w["load"]).otherwise((1.0 - ca) * acc["c"] + ca * w["load"])
        return F.struct(a.alias("a"), c.alias("c"), w.alias("w"))

    def finish(acc: Column) -> Column:
        return F.struct(
            acc["w"]["week_start"].alias("week_start"),
            acc["w"]["week_close"].alias("week_close"),
            acc["w"]["load"].alias("load"),
            acc["w"]["n_rows"].alias("n_rows"),
            acc["a"].alias("acute"),
            acc["c"].alias("chronic"),
            F.size(weeks).alias("week_no"),
        )

    return F.aggregate(weeks, init, step, finish)


def eligible_series(weekly: DataFrame, keys: Sequence[str], min_weeks) -> DataFrame:
    """Gathered series with at least ``min_weeks`` observed weeks."""
    series = gather_series(weekly, keys)
    return series.filter(F.size("weeks") >= (min_weeks if isinstance(min_weeks, Column) else F.lit(min_weeks)))


def acr_from_weekly(
    weekly: DataFrame,
    keys: Sequence[str] = ("athlete",),
    params: AcrParams = AcrParams(),
) -> DataFrame:
    """Every week of every eligible series with acute, chronic and ratio."""
    series = eligible_series(weekly, keys, params.min_weeks)
    folded = fold_all_weeks(
        F.col("weeks"), alpha_for_span(params.acute_span), alpha_for_span(params.chronic_span)
    )
    out = series.select(*keys, "metric", F.inline(folded))
    return out.withColumn("ratio", acute_chronic_ratio(F.col("acute"), F.col("chronic")))


def latest_from_weekly(
    weekly: DataFrame,
    keys: Sequence[str] = ("athlete",),
    params: AcrParams = AcrParams(),
) -> DataFrame:
    """The last observed week of every eligible series, with ratio and zone."""
    series = eligible_series(weekly, keys, params.min_weeks)
    last = fold_last_week(
        F.col("weeks"), alpha_for_span(params.acute_span), alpha_for_span(params.chronic_span)
    )
    out = series.select(*keys, "metric", last.alias("w")).select(*keys, "metric", "w.*")
    out = out.withColumn("ratio", acute_chronic_ratio(F.col("acute"), F.col("chronic")))
    return out.withColumn("zone", ratio_zone(F.col("ratio"), params.low, params.high))
