"""Latest session of each squad and the athlete history it is compared with.

The analysed history H of a squad is its session rows up to an optional
cutoff, within the analysed seasons and without excluded athletes (NULL
athletes stay: they can still decide the latest day and shift, but get no
per-athlete result). The latest session is chosen on the squad's latest day
in H: its afternoon rows if any, otherwise its morning rows, otherwise all.

Every step is keyed by squad or by (squad, athlete), so the whole squad
list is handled in one plan; the per-squad tables (latest day, session
metadata) hold one row per squad.

The history may still hold copies of export rows (same row_id, identical
content). Filters and idempotent aggregates run on it as it is, and copies
are removed only from the rows each step keeps, so the full history is
shuffled for de-duplication at most once, with only the columns that step
needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.config import METRICS, ComparisonParams
from loadlens.functions.dates import weekday_es
from loadlens.functions.params import as_of
from loadlens.functions.text import shift_label, shift_priority
from loadlens.sources.sessions import unique_rows


def analysed_history(
    sessions: DataFrame, exclusions: DataFrame | None, params: ComparisonParams = ComparisonParams()
) -> DataFrame:
    """Session rows within cutoff and seasons, minus excluded athletes (exact text)."""
    rows = as_of(sessions, params.cutoff).filter(F.col("season").isin(*params.seasons))
    names = []
    if exclusions is not None:
        names.append(exclusions.select("athlete").filter(F.col("athlete").isNotNull()))
    if params.excluded:
        spark = sessions.sparkSession
        names.append(spark.createDataFrame([(n,) for n in params.excluded], "athlete string"))
    if not names:
        return rows
    excluded = names[0]
    for other in names[1:]:
        excluded = excluded.unionByName(other)
    # Anti join: a NULL athlete never matches, so it stays.
    return rows.join(excluded, "athlete", "left_anti")


def union_seasons(slices: Sequence[DataFrame]) -> DataFrame:
    """One history from separately stored season tables, keeping every row.

    Columns are matched by name; a column missing from one slice is NULL
    in its rows.
    """
    if not slices:
        raise ValueError("at least one season table is needed")
    out = slices[0]
    for other in slices[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def unpivot_metrics(
    wide: DataFrame,
    keys: Sequence[str],
    fields: dict[str, str],
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Long form of per-metric aggregate columns named ``{metric}__{suffix}``.

    ``fields`` maps output field name to column suffix.
    """
    entries = [
        F.struct(
            F.lit(m).alias("metric"),
            *[F.col(f"{m}__{suffix}").alias(name) for name, suffix in fields.items()],
        )
        for m in metrics
    ]
    return wide.select(*keys, F.inline(F.array(*entries)))


def current_season(history: DataFrame) -> DataFrame:
    """Greatest season per squad and its row count, in one scan."""
    rows = unique_rows(history, ("row_id", "squad", "season"))
    per_season = rows.groupBy("squad", "season").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_season.groupBy("squad").agg(
        F.max("season").alias("season"),
        F.max_by("n_rows", "season").alias("n_rows"),
    )


def latest_days(history: DataFrame) -> DataFrame:
    """Latest session day per squad (it lies in the squad's greatest season)."""
    return history.groupBy("squad").agg(F.max("session_day").alias("latest_day"))


def latest_day_rows(history: DataFrame, days: DataFrame | None = None, broadcast_days: bool = False) -> DataFrame:
    """History rows on their squad's latest day.

    ``days`` is the result of :func:`latest_days` if it is stored already. With
    ``broadcast_days`` it goes to every task, so only rows of the latest day are shuffled.
    """
    days = (latest_days(history) if days is None else days).select("squad", F.col("latest_day").alias("session_day"))
    if broadcast_days:
        days = F.broadcast(days)
    on_day = history.join(days, ["squad", "session_day"], "left_semi")
    return unique_rows(on_day)


def latest_session_rows(day_rows: DataFrame) -> DataFrame:
    """Afternoon rows of the latest day if any, else morning rows, else all."""
    prio = shift_priority(F.col("shift_norm"))
    best = F.max(prio).over(Window.partitionBy("squad"))
    return day_rows.withColumn("_prio", prio).withColumn("_best", best).filter(
        F.col("_prio") == F.col("_best")
    ).drop("_prio", "_best")


def session_info(session_rows: DataFrame) -> DataFrame:
    """One metadata row per squad, taken from the session's lowest row_id."""
    first = F.min_by(
        F.struct("row_id", "session_day", "shift_norm", "shift", "match_day"), F.col("row_id")
    )
    info = session_rows.groupBy("squad").agg(first.alias("f")).select("squad", "f.*")
    return info.select(
        "squad",
        "session_day",
        weekday_es(F.col("session_day")).alias("weekday"),
        "shift_norm",
        shift_label(F.col("shift_norm"), F.col("shift")).alias("shift_label"),
        "match_day",
        F.col("row_id").alias("first_row_id"),
    )


def roster(session_rows: DataFrame) -> DataFrame:
    """Distinct non-NULL athletes of each squad's latest session."""
    return session_rows.filter(F.col("athlete").isNotNull()).select("squad", "athlete").distinct()


def session_means_wide(session_rows: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per squad and athlete of the session: mean and count of each metric."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in metrics:
        aggs += [F.avg(m).alias(f"{m}__value"), F.count(m).alias(f"{m}__n")]
    return session_rows.filter(F.col("athlete").isNotNull()).groupBy("squad", "athlete").agg(*aggs)


def session_means(session_rows: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Long form: squad, athlete, metric, value, n_values, n_rows."""
    wide = session_means_wide(session_rows, metrics)
    long = unpivot_metrics(wide, ("squad", "athlete", "n_rows"), {"value": "value", "n_values": "n"}, metrics)
    return long.select("squad", "athlete", "metric", "value", "n_values", "n_rows")


def snapshot(session_rows: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Session metadata beside each athlete's per-metric session means."""
    info = session_info(session_rows)
    wide = session_means_wide(session_rows, metrics)
    joined = wide.join(info, "squad")
    return joined.select(
        "squad", "athlete", "session_day", "weekday", "shift_norm", "shift_label", "match_day",
        *[F.col(f"{m}__value").alias(m) for m in metrics],
    )


def baseline_stats(
    rows: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Long per-metric count, mean and sample deviation over ``rows`` grouped by ``keys``."""
    aggs = []
    for m in metrics:
        aggs += [
            F.count(m).alias(f"{m}__n"),
            F.avg(m).alias(f"{m}__mean"),
            F.stddev_samp(m).alias(f"{m}__std"),
        ]
    named = unique_rows(rows.filter(F.col("athlete").isNotNull()), ("row_id", *keys, *metrics))
    wide = named.groupBy(*keys).agg(*aggs)
    return unpivot_metrics(wide, keys, {"n": "n", "mean": "mean", "std": "std"}, metrics)


def historical_baseline(history: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per squad, athlete and metric: n, hist_mean and hist_std over the whole history."""
    long = baseline_stats(history, ("squad", "athlete"), metrics)
    return long.select(
        "squad", "athlete", "metric", "n",
        F.col("mean").alias("hist_mean"), F.col("std").alias("hist_std"),
    )


def roster_sessions(info: DataFrame, session_roster: DataFrame) -> DataFrame:
    """Roster athletes with their squad's session day and shift code."""
    s = info.select("squad", F.col("session_day").alias("_day"), F.col("shift_norm").alias("_shift"))
    return session_roster.join(s, "squad")


def prior_rows(history: DataFrame, info: DataFrame, session_roster: DataFrame, broadcast_roster: bool = False) -> DataFrame:
    """Roster athletes' history rows in the session's shift, dated before the session, copies included.

    The history is joined to the roster on (squad, athlete), which spreads
    the work over athletes rather than over the few squads; with
    ``broadcast_roster`` the roster (one row per session athlete) is sent
    to every task instead of shuffling the history.
    """
    roster = roster_sessions(info, session_roster)
    if broadcast_roster:
        roster = F.broadcast(roster)
    before = history.join(roster, ["squad", "athlete"]).filter(
        (F.col("shift_norm") == F.col("_shift")) & (F.col("session_day") < F.col("_day"))
    )
    return before.drop("_day", "_shift")


def prior_same_shift(history: DataFrame, info: DataFrame, session_roster: DataFrame, broadcast_roster: bool = False) -> DataFrame:
    """:func:`prior_rows` without copies."""
    return unique_rows(prior_rows(history, info, session_roster, broadcast_roster))


def recent_shift_stats(
    prior: DataFrame,
    session_roster: DataFrame,
    metrics: Sequence[str] = METRICS,
    n_recent: int = 4,
) -> DataFrame:
    """Mean and sample deviation of each roster athlete's ``n_recent`` latest prior rows.

    Rows are ordered by session_day then row_id, both descending; a NULL
    value still takes a slot. ``prior`` may hold copies of rows: they share a
    rank, so Spark limits each group to its first ``n_recent`` ranks before the
    shuffle, and copies are removed from what is left.
    """
    order = Window.partitionBy("squad", "athlete").orderBy(F.desc("session_day"), F.desc("row_id"))
    ranked = prior.select("squad", "athlete", "session_day", "row_id", *metrics).withColumn("_rank", F.dense_rank().over(order))
    recent = unique_rows(ranked.filter(F.col("_rank") <= n_recent))
    aggs = [F.count(F.lit(1)).alias("n_recent")]
    for m in metrics:
        aggs += [F.avg(m).alias(f"{m}__mean"), F.stddev_samp(m).alias(f"{m}__std")]
    wide = recent.groupBy("squad", "athlete").agg(*aggs)
    wide = session_roster.join(wide, ["squad", "athlete"], "left")
    long = unpivot_metrics(wide, ("squad", "athlete", "n_recent"), {"recent_mean": "mean", "recent_std": "std"}, metrics)
    return long.select(
        "squad", "athlete", "metric", "recent_mean", "recent_std",
        F.coalesce(F.col("n_recent"), F.lit(0)).cast("int").alias("n_recent"),
    )

