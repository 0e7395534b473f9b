"""Weeks whose risk zone has changed since staff first saw it.

Each week is judged twice: by all rows, and by those that had arrived when the week
was first reported. A late row takes part in the second judgement only of weeks that
were reported after it came. Loads are summed per week and per first report that
shows them, so a series stays as short as its weeks and their few late parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.config import METRICS, AcrParams, alpha_for_span
from loadlens.functions.dates import week_start
from loadlens.functions.scores import acute_chronic_ratio, ratio_zone
from loadlens.operators import weekly

#: A week is first reported so many days after its Monday, at midnight.
REPORT_DAYS = 14
NOT_SEEN = "none"


def first_report(received_at: Column) -> Column:
    """Monday of the first week that is reported after a row's arrival."""
    return week_start(F.date_sub(F.to_date(received_at), REPORT_DAYS - 7))


def _judged(parts: Column, params: AcrParams) -> Column:
    """Both averages after the last week of ``parts``, which week that is, and how many there are.

    Parts are in order of their weeks; those of one week are added up first.
    """
    aa, ca = alpha_for_span(params.acute_span), alpha_for_span(params.chronic_span)
    none = lambda kind: F.lit(None).cast(kind)
    start = F.struct(
        none("date").alias("week"), none("double").alias("load"), none("double").alias("a"), none("double").alias("c"), F.lit(0).alias("weeks"))

    def averaged(state: Column, alpha: float, name: str) -> Column:
        return F.when(state[name].isNull(), state["load"]).otherwise((1.0 - alpha) * state[name] + alpha * state["load"])

    def step(state: Column, part: Column) -> Column:
        same = state["week"].eqNullSafe(part["week_start"])
        begun = F.coalesce(state["week"].isNotNull(), F.lit(False))
        return F.struct(
            part["week_start"].alias("week"),
            F.when(same, state["load"] + part["load"]).otherwise(part["load"]).alias("load"),
            F.when(same | ~begun, state["a"]).otherwise(averaged(state, aa, "a")).alias("a"),
            F.when(same | ~begun, state["c"]).otherwise(averaged(state, ca, "c")).alias("c"),
            (state["weeks"] + F.when(same, 0).otherwise(1)).alias("weeks"))

    def finish(state: Column) -> Column:
        return F.struct(
            state["week"].alias("week"), state["weeks"].alias("weeks"),
            acute_chronic_ratio(averaged(state, aa, "a"), averaged(state, ca, "c")).alias("ratio"))

    return F.aggregate(parts, start, step, finish)


def restated_weeks(
    sessions: DataFrame, keys: Sequence[str] = ("athlete",), metrics: Sequence[str] = METRICS, params: AcrParams = AcrParams()
) -> DataFrame:
    """Keys, metric, week_start, ``ratio_then``, ``ratio_now``, ``zone_then`` and ``zone_now`` of weeks whose zone has changed.

    ``sessions`` needs ``session_day``, ``received_at`` and the metrics, without copies. Only weeks that
    come after enough observed weeks for a risk list are judged; ``zone_then`` is 'none' if the rows of
    the time did not suffice for that.
    """
    seen = F.greatest(week_start(F.col("session_day")), first_report(F.col("received_at")))
    loads = weekly.weekly_load(sessions.withColumn("seen_from", seen), (*keys, "seen_from"), metrics)
    part = F.struct("week_start", "seen_from", "load")
    series = loads.groupBy(*keys, "metric").agg(F.array_sort(F.collect_list(part)).alias("parts"))

    late = F.filter("parts", lambda p: p["seen_from"] > p["week_start"])
    weeks = F.array_distinct(F.transform("parts", lambda p: p["week_start"]))
    # Without a late part the two judgements are the same.
    open_weeks = F.filter(weeks, lambda w: F.exists("late", lambda p: (p["week_start"] <= w) & (p["seen_from"] > w)))

    def judge(week: Column) -> Column:
        upto = F.filter("parts", lambda p: p["week_start"] <= week)
        return F.struct(
            week.alias("week_start"), _judged(upto, params).alias("now"), _judged(F.filter(upto, lambda p: p["seen_from"] <= week), params).alias("then"))

    judged = series.withColumn("late", late).where(F.size("late") > 0).select(*keys, "metric", F.inline(F.transform(open_weeks, judge)))
    known = (F.col("then.week") == F.col("week_start")) & (F.col("then.weeks") >= params.min_weeks)
    zone = lambda ratio: ratio_zone(F.col(ratio), params.low, params.high)
    rows = judged.where(F.col("now.weeks") >= params.min_weeks).select(
        *keys, "metric", "week_start", F.when(known, F.col("then.ratio")).alias("ratio_then"), F.col("now.ratio").alias("ratio_now"), F.coalesce(known, F.lit(False)).alias("known"))
    return rows.select(
        *keys, "metric", "week_start", "ratio_then", "ratio_now",
        F.when(F.col("known"), zone("ratio_then")).otherwise(NOT_SEEN).alias("zone_then"), zone("ratio_now").alias("zone_now"),
    ).where("zone_then <> zone_now")
