"""Weekly load and acute:chronic risk jobs over the device export.

Each job takes a Spark session and the folder holding the landed tables and
returns a DataFrame; writers that land a result are separate functions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.config import METRICS, AcrParams, alpha_for_span
from loadlens.functions.dates import week_start
from loadlens.functions.params import as_of
from loadlens.functions.scores import acute_chronic_ratio, ratio_zone
from loadlens.operators import observations, restatements, risk, weekly
from loadlens.sources.sessions import SESSION_COLUMNS, dated_rows, unique_rows
from loadlens.sources.tables import read_table

# Default cutoff of the as-of risk report.
DEFAULT_AS_OF = dt.datetime(2025, 11, 1)


def _catalog_metrics(spark: SparkSession, base_dir: str) -> list[tuple[str, int]]:
    return observations.configured_metrics(read_table(spark, base_dir, "metric_catalog"), SESSION_COLUMNS)


def select_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per session row and configured metric, NULL values kept."""
    used = _catalog_metrics(spark, base_dir)
    cols = ("row_id", "athlete", "squad", "session_day", "shift_norm", *[m for m, _ in used])
    obs = observations.select_metrics(session_columns(spark, base_dir, cols), used)
    return obs.select("row_id", "metric", "metric_order", "athlete", "squad", "session_day", "shift_norm", "value")


def clean_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations usable in weekly sums."""
    used = _catalog_metrics(spark, base_dir)
    cols = ("row_id", "athlete", "session_day", *[m for m, _ in used])
    obs = observations.select_metrics(session_columns(spark, base_dir, cols), used, ids=("row_id", "athlete", "session_day"))
    return observations.clean_loads(obs).select("row_id", "metric", "athlete", "session_day", "value")


def session_columns(spark: SparkSession, base_dir: str, columns) -> DataFrame:
    """The session table restricted to ``columns`` (plus row_id), copies removed."""
    return unique_rows(dated_rows(read_table(spark, base_dir, "gps_rows")), columns)


# Columns the weekly series read.
WEEKLY_INPUT = ("row_id", "athlete", "squad", "session_ts", "session_day", *METRICS)


def _athlete_weekly(spark: SparkSession, base_dir: str, cutoff=None) -> DataFrame:
    rows = as_of(dated_rows(read_table(spark, base_dir, "gps_rows")), cutoff)
    return weekly.weekly_load(unique_rows(rows, WEEKLY_INPUT), ("athlete",), METRICS)


def weekly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly clean load per athlete, metric and Monday week."""
    return _athlete_weekly(spark, base_dir)


def min_history_gate(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Observed weeks per athlete series and whether it passes the gate."""
    return weekly.history_gate(_athlete_weekly(spark, base_dir), ("athlete",), params.min_weeks)


def acr_series(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Every observed week of every eligible athlete series with both averages and the ratio."""
    wk = _athlete_weekly(spark, base_dir, params.cutoff)
    out = weekly.acr_from_weekly(wk, ("athlete",), params)
    return out.select("athlete", "metric", "week_start", "week_close", "load", "acute", "chronic", "ratio")


def latest_week(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Last observed week of every eligible athlete series, with zone."""
    wk = _athlete_weekly(spark, base_dir, params.cutoff)
    out = weekly.latest_from_weekly(wk, ("athlete",), params)
    return out.select("athlete", "metric", "week_start", "week_close", "load", "acute", "chronic", "ratio", "zone")


def squad_risk_report(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Athletes whose latest ratio lies outside the band, per metric, highest first."""
    wk = _athlete_weekly(spark, base_dir, params.cutoff)
    latest = weekly.latest_from_weekly(wk, ("athlete",), params)
    out = risk.critical_list(latest)
    return out.select(
        "metric", "athlete", "ratio", "zone", "color", "week_close", F.col("rank").cast("int")
    )


def risk_report_as_of(spark: SparkSession, base_dir: str, cutoff: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The squad risk list using only rows at or before ``cutoff``."""
    return squad_risk_report(spark, base_dir, AcrParams(cutoff=cutoff))


def squad_summary(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Analysable and critical athlete counts per catalogued default metric."""
    catalog = read_table(spark, base_dir, "metric_catalog").filter(F.col("default_order").isNotNull())
    wk = _athlete_weekly(spark, base_dir, params.cutoff)
    latest = weekly.latest_from_weekly(wk, ("athlete",), params)
    return risk.squad_summary(latest, catalog, params)


def _default_athlete(sess: DataFrame) -> DataFrame:
    """One-row frame naming the athlete with the most session rows."""
    counts = sess.filter(F.col("athlete").isNotNull()).groupBy("athlete").count()
    return counts.agg(F.max_by("athlete", F.struct(F.col("count"), F.col("athlete"))).alias("athlete"))


def athlete_drilldown(
    spark: SparkSession,
    base_dir: str,
    athlete: str | None = None,
    params: AcrParams = AcrParams(),
) -> DataFrame:
    """Latest week, averages, ratio, zone and advice of one athlete for every metric.

    Without ``athlete`` the athlete with the most session rows is shown.
    """
    sess = as_of(session_columns(spark, base_dir, WEEKLY_INPUT), params.cutoff)
    if athlete is None:
        chosen = sess.join(_default_athlete(sess), "athlete", "left_semi")
    else:
        chosen = sess.filter(F.col("athlete") == F.lit(athlete))
    wk = weekly.weekly_load(chosen, ("athlete",), METRICS)
    latest = weekly.latest_from_weekly(wk, ("athlete",), params)
    return risk.drilldown(latest)


def athlete_weekly_chart_data(
    spark: SparkSession,
    base_dir: str,
    athlete: str | None = None,
    params: AcrParams = AcrParams(),
) -> DataFrame:
    """Every observed week of one athlete's series, with averages, ratio and zone, for the drill-down chart.

    Without ``athlete`` it is the one with the most session rows, the first by name among equals.
    """
    sess = as_of(session_columns(spark, base_dir, WEEKLY_INPUT), params.cutoff)
    if athlete is None:
        counts = sess.filter(F.col("athlete").isNotNull()).groupBy("athlete").count()
        most = counts.agg(F.min_by("athlete", F.struct(-F.col("count"), F.col("athlete"))).alias("athlete"))
        chosen = sess.join(most, "athlete", "left_semi")
    else:
        chosen = sess.filter(F.col("athlete") == F.lit(athlete))
    series = weekly.acr_from_weekly(weekly.weekly_load(chosen, ("athlete",), METRICS), ("athlete",), params)
    return series.select(
        "metric", "week_start", "week_close", "load", "acute", "chronic", "ratio",
        ratio_zone(F.col("ratio"), params.low, params.high).alias("zone"),
    )


def recent_weeks_export(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Last twelve observed weeks of every athlete series, rounded, dated day-first."""
    series = weekly.acr_from_weekly(_athlete_weekly(spark, base_dir, params.cutoff), ("athlete",), params)
    return risk.recent_weeks(series, ("athlete",), 12)


def squad_scoped_risk(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Risk list with series keyed by squad and athlete."""
    keys = ("squad", "athlete")
    wk = weekly.weekly_load(as_of(session_columns(spark, base_dir, WEEKLY_INPUT), params.cutoff), keys, METRICS)
    latest = weekly.latest_from_weekly(wk, keys, params)
    out = risk.critical_list(latest, partition=("squad", "metric"))
    return out.select("squad", "metric", "athlete", "ratio", "zone", "week_close", F.col("rank").cast("int"))


def squad_risk_trend(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Per squad, metric and week: athletes with enough history, and the share outside the safe band.

    A NULL ratio counts as inside the band.
    """
    keys = ("squad", "athlete")
    wk = weekly.weekly_load(as_of(session_columns(spark, base_dir, WEEKLY_INPUT), params.cutoff), keys, METRICS)
    judged = weekly.acr_from_weekly(wk, keys, params).filter(F.col("week_no") >= params.min_weeks)
    counts = judged.groupBy("squad", "metric", "week_start").agg(
        F.count(F.lit(1)).alias("n_athletes"),
        F.count_if(F.col("ratio") > params.high).alias("n_high"),
        F.count_if(F.col("ratio") < params.low).alias("n_low"),
    )
    return counts.withColumn("share_outside", (F.col("n_high") + F.col("n_low")) / F.col("n_athletes"))


def next_week_load_range(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """The loads of one more week that put each athlete's ratio exactly on either limit of the safe band."""
    last = weekly.latest_from_weekly(_athlete_weekly(spark, base_dir, params.cutoff), ("athlete",), params)
    a, c = alpha_for_span(params.acute_span), alpha_for_span(params.chronic_span)

    def load_at(ratio: float):
        # (1 - a) acute + a x = ratio ((1 - c) chronic + c x), solved for x
        x = (ratio * (1 - c) * F.col("chronic") - (1 - a) * F.col("acute")) / F.lit(a - ratio * c)
        return F.when(F.col("chronic") > 0, x)

    return last.select(
        "athlete", "metric", "week_start", "load", "chronic",
        load_at(params.low).alias("min_load"), load_at(params.high).alias("max_load"),
    )


def zone_transitions(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Weeks per zone and zone changes of every athlete series."""
    series = weekly.acr_from_weekly(_athlete_weekly(spark, base_dir, params.cutoff), ("athlete",), params)
    return risk.zone_transitions(series, params)


def risk_history(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Every week an athlete's ratio left the band, with its streak."""
    series = weekly.acr_from_weekly(_athlete_weekly(spark, base_dir, params.cutoff), ("athlete",), params)
    return risk.risk_history(series, params)


def squad_weekly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total clean load per squad, metric and week with contributing athletes."""
    obs = observations.select_metrics(
        session_columns(spark, base_dir, WEEKLY_INPUT), METRICS, ids=("row_id", "athlete", "squad", "session_day")
    )
    clean = observations.clean_loads(obs)
    return clean.groupBy("squad", "metric", week_start(F.col("session_day")).alias("week_start")).agg(
        F.sum("value").alias("load"),
        F.count_distinct("athlete").alias("n_athletes"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def squad_acr(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Acute:chronic ratio of whole-squad weekly load."""
    wk = squad_weekly_load(spark, base_dir).withColumn("week_close", F.lit(None).cast("date"))
    series = weekly.acr_from_weekly(wk, ("squad",), params)
    return series.select(
        "squad", "metric", "week_start", "load", "acute", "chronic", "ratio",
        ratio_zone(F.col("ratio"), params.low, params.high).alias("zone"),
    )


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last session day and the row count of the session table."""
    return session_columns(spark, base_dir, ("row_id", "session_day")).agg(
        F.min("session_day").alias("first_day"),
        F.max("session_day").alias("last_day"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def athlete_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct athlete names with their date range and squads."""
    sess = session_columns(spark, base_dir, ("row_id", "athlete", "squad", "session_day")).filter(
        F.col("athlete").isNotNull()
    )
    return sess.groupBy("athlete").agg(
        F.min("session_day").alias("first_day"),
        F.max("session_day").alias("last_day"),
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("squad")).alias("squads"),
    )


# ---------------------------------------------------------------- parameter sets


def _weekly_per_cutoff(sess: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Athlete weekly loads as they stood at each distinct cutoff.

    Weeks that end before a cutoff's week are shared by every cutoff and
    computed once; only the week holding a cutoff is re-aggregated from the
    rows of that week at or before it. A NULL cutoff means all rows.
    """
    full = weekly.weekly_load(sess, ("athlete",), METRICS)
    cut = cutoffs.select(
        F.col("cutoff"), week_start(F.to_date("cutoff")).alias("cut_week")
    )
    whole_weeks = full.join(
        cut, F.col("cut_week").isNull() | (F.col("week_start") < F.col("cut_week")), "inner"
    ).select("cutoff", "athlete", "metric", "week_start", "week_close", "load", "n_rows")
    in_cut_week = sess.join(
        cut.filter(F.col("cutoff").isNotNull()),
        (week_start(F.col("session_day")) == F.col("cut_week")) & (F.col("session_ts") <= F.col("cutoff")),
        "inner",
    )
    partial = weekly.weekly_load(in_cut_week, ("cutoff", "athlete"), METRICS)
    return whole_weeks.unionByName(partial)


def _sets_with_spans(param_sets: DataFrame) -> DataFrame:
    def span(days):
        return F.greatest(F.round(days / 7.0), F.lit(1.0))

    a, c = span(F.col("acute_days")), span(F.col("chronic_days"))
    return param_sets.select(
        "set_id", "cutoff", "low", "high",
        (2.0 / (a + 1.0)).alias("acute_alpha"),
        (2.0 / (c + 1.0)).alias("chronic_alpha"),
        F.greatest(a, c).cast("int").alias("min_weeks"),
    )


def _series_per_set(spark: SparkSession, base_dir: str) -> DataFrame:
    sets = _sets_with_spans(read_table(spark, base_dir, "param_sets"))
    wk = _weekly_per_cutoff(session_columns(spark, base_dir, WEEKLY_INPUT), sets.select("cutoff").distinct())
    series = weekly.gather_series(wk, ("cutoff", "athlete"))
    joined = series.join(sets, series["cutoff"].eqNullSafe(sets["cutoff"]), "inner").drop(sets["cutoff"])
    return joined.filter(F.size("weeks") >= F.col("min_weeks"))


def weekly_ewma(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every observed week of every eligible athlete series, for each parameter set."""
    per_set = _series_per_set(spark, base_dir)
    folded = weekly.fold_all_weeks(F.col("weeks"), F.col("acute_alpha"), F.col("chronic_alpha"))
    out = per_set.select("set_id", "athlete", "metric", F.inline(folded))
    return out.select(
        "set_id", "athlete", "metric", "week_start", "load", "acute", "chronic",
        acute_chronic_ratio(F.col("acute"), F.col("chronic")).alias("ratio"),
    )


def acr_parameter_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest ratio and zone of every athlete series under every parameter set."""
    per_set = _series_per_set(spark, base_dir)
    last = weekly.fold_last_week(F.col("weeks"), F.col("acute_alpha"), F.col("chronic_alpha"))
    out = per_set.select("set_id", "athlete", "metric", "low", "high", last.alias("w"))
    ratio = acute_chronic_ratio(F.col("w.acute"), F.col("w.chronic"))
    out = out.select("set_id", "athlete", "metric", F.col("w.week_start").alias("week_start"), ratio.alias("ratio"), "low", "high")
    return out.select(
        "set_id", "athlete", "metric", "week_start", "ratio",
        ratio_zone(F.col("ratio"), F.col("low"), F.col("high")).alias("zone"),
    )


def risk_restatements(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Weeks whose risk zone is another one now than when staff first saw it, because rows came late."""
    rows = dated_rows(read_table(spark, base_dir, "gps_rows"), keep=("received_at",))
    named = unique_rows(rows.where("athlete IS NOT NULL"), ("row_id", "athlete", "session_day", "received_at", *METRICS))
    return restatements.restated_weeks(named, params=params)
