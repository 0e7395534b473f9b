"""Each session's values against the athlete's last rows in the same shift, for every session day.

Of one day, only an athlete's latest few rows in a shift can be among the last ones of a
later day. So days are cut down to these rows first, and each day then carries on the
latest rows so far, in one ordered pass over the days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.config import METRICS
from loadlens.functions.text import shift_priority
from loadlens.operators.latest import unpivot_metrics
from loadlens.sources.sessions import unique_rows

ABOVE, BELOW, INSIDE = "above", "below", "inside"


def day_sessions(rows: DataFrame) -> DataFrame:
    """``squad, session_day, chosen, shift_norm``: priority of each day's session, and the shift of its lowest row_id."""
    first = F.max(F.struct(shift_priority(F.col("shift_norm")).alias("chosen"), (-F.col("row_id")).alias("first"), "shift_norm"))
    return rows.groupBy("squad", "session_day").agg(first.alias("s")).select("squad", "session_day", "s.chosen", "s.shift_norm")


def _spread(rows: Column, metric: str) -> tuple[Column, Column]:
    """Mean and sample deviation of a metric over a few rows; NULLs don't count.

    Both are taken from the first value on, so equal values have no deviation.
    """
    values = F.filter(F.transform(rows, lambda r: r[metric]), lambda v: v.isNotNull())
    first, n = F.get(values, F.lit(0)), F.size(values)
    total = lambda part: F.aggregate(values, F.lit(0.0), lambda acc, v: acc + part(v - first))
    apart = total(lambda d: d)
    variance = F.greatest(total(lambda d: d * d) - apart * apart / n, F.lit(0.0)) / (n - 1)
    return F.when(n > 0, first + apart / n), F.when(n > 1, F.sqrt(variance))


def position(value: Column, mean: Column, std: Column) -> Column:
    """'above', 'below' or 'inside' the recent range; NULL if a figure is missing. A negative value is below."""
    known = value.isNotNull() & mean.isNotNull() & std.isNotNull()
    return F.when(known & (value > mean + std), ABOVE).when(known & ((value < mean - std) | (value < 0)), BELOW).when(known, INSIDE)


def recent_form(history: DataFrame, metrics: Sequence[str] = METRICS, n_recent: int = 4) -> DataFrame:
    """``squad, as_of_day, metric, athlete, value, recent_mean, recent_std, n_recent, position`` for every session day.

    ``history`` is the analysed history; copies of rows may still be in it. A NULL value uses up one of
    the ``n_recent`` rows. Athletes without a name take part in choosing a day's session only.
    """
    rows = unique_rows(history, ("row_id", "squad", "athlete", "session_day", "shift_norm", *metrics))
    sessions, named = day_sessions(rows), rows.where("athlete IS NOT NULL")
    own = named.withColumn("priority", shift_priority(F.col("shift_norm"))).drop("shift_norm").join(sessions, ["squad", "session_day"]).where("priority = chosen")
    values = own.groupBy("squad", "athlete", "shift_norm", "session_day").agg(*[F.avg(m).alias(f"{m}__value") for m in metrics])

    shift = ("squad", "athlete", "shift_norm")
    newest = Window.partitionBy(*shift, "session_day").orderBy(F.desc("row_id"))
    last = named.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= n_recent)
    latest_first = F.array_sort(F.collect_list(F.struct("place", *metrics)))
    days = last.groupBy(*shift, "session_day").agg(latest_first.alias("rows"))
    upto = Window.partitionBy(*shift).orderBy(F.desc("session_day")).rowsBetween(0, n_recent - 1)
    carried = days.select(*shift, "session_day", F.slice(F.flatten(F.collect_list("rows").over(upto)), 1, n_recent).alias("carried"))

    # A day's question comes before its own rows, so it finds those of earlier days.
    asked = values.withColumn("answer", F.lit(0)).unionByName(carried.withColumn("answer", F.lit(1)), allowMissingColumns=True)
    before = Window.partitionBy(*shift).orderBy("session_day", "answer").rowsBetween(Window.unboundedPreceding, -1)
    found = asked.withColumn("recent", F.last("carried", ignorenulls=True).over(before)).where("answer = 0")
    spreads = [c.alias(f"{m}__{name}") for m in metrics for c, name in zip(_spread(F.col("recent"), m), ("mean", "std"))]
    wide = found.select(
        "squad", "athlete", F.col("session_day").alias("as_of_day"), F.coalesce(F.size("recent"), F.lit(0)).alias("n"), *[f"{m}__value" for m in metrics], *spreads)
    long = unpivot_metrics(wide, ("squad", "as_of_day", "athlete", "n"), {"value": "value", "recent_mean": "mean", "recent_std": "std"}, metrics)
    return long.select(
        "squad", "as_of_day", "metric", "athlete", "value", "recent_mean", "recent_std", F.greatest("n", F.lit(0)).cast("int").alias("n_recent"),
        position(F.col("value"), F.col("recent_mean"), F.col("recent_std")).alias("position"))
