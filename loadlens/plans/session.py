"""Latest-session jobs: each squad's latest session compared with history.

Each job takes a Spark session and the folder holding the landed tables
(``gps_rows`` and ``exclusions``) and returns a DataFrame.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.config import METRICS, ComparisonParams
from loadlens.functions.scores import zscore, zscore_class
from loadlens.functions.text import shift_priority
from loadlens.operators import comparison as cmp
from loadlens.operators import latest
from loadlens.operators.recent_form import recent_form
from loadlens.sources.sessions import dated_rows, unique_rows
from loadlens.sources.tables import read_table


# Latest-session rows up to which the roster is broadcast rather than shuffled.
BROADCAST_ROWS = 1_000_000


class LatestSession:
    """The pieces of the latest-session analysis, built from one history.

    The latest session's rows (one day per squad) feed the metadata, the
    roster and the session means, and through them the prior-row join, so
    they are computed once and checkpointed to the shared checkpoint folder;
    every later step reads that small stored table instead of re-deriving
    it from the export.
    """

    def __init__(
        self, history: DataFrame, params: ComparisonParams, broadcast_rows: int = BROADCAST_ROWS, metrics: Sequence[str] = METRICS
    ):
        self.history = history
        self.params = params
        self.broadcast_rows = broadcast_rows
        self.metrics = metrics

    @property
    def day_rows(self) -> DataFrame:
        days = latest.latest_days(self.history)
        if not _checkpoint_dir(days.sparkSession):
            return latest.latest_day_rows(self.history, days)
        # One row per squad: stored, then sent to every task if it is small.
        days = days.checkpoint(eager=True)
        return latest.latest_day_rows(self.history, days, days.count() <= self.broadcast_rows)

    @functools.cached_property
    def session_rows(self) -> DataFrame:
        rows = latest.latest_session_rows(self.day_rows)
        if _checkpoint_dir(rows.sparkSession):
            return rows.checkpoint(eager=True)
        # Without a shared checkpoint folder the small table is recomputed where used.
        return rows

    @property
    def info(self) -> DataFrame:
        return latest.session_info(self.session_rows)

    @property
    def roster(self) -> DataFrame:
        return latest.roster(self.session_rows)

    @functools.cached_property
    def roster_is_small(self) -> bool:
        """Whether the session roster may be broadcast (counted on the stored session rows)."""
        return self.session_rows.count() <= self.broadcast_rows

    def prior(self) -> DataFrame:
        return latest.prior_same_shift(self.history, self.info, self.roster, self.roster_is_small)

    def recent(self) -> DataFrame:
        prior = latest.prior_rows(self.history, self.info, self.roster, self.roster_is_small)
        return latest.recent_shift_stats(prior, self.roster, self.metrics, self.params.recent_rows)

    def comparison(self) -> DataFrame:
        means = latest.session_means(self.session_rows, self.metrics)
        roster = F.broadcast(self.roster) if self.roster_is_small else self.roster
        baseline = latest.historical_baseline(self.history.join(roster, ["squad", "athlete"], "left_semi"), self.metrics)
        return cmp.compare(means, baseline, self.recent(), self.params)


def _checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def history(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Analysed history: sessions within cutoff and seasons, exclusions removed.

    Copies of export rows are still present; each step removes them from
    the rows it keeps.
    """
    sess = dated_rows(read_table(spark, base_dir, "gps_rows"))
    return latest.analysed_history(sess, read_table(spark, base_dir, "exclusions"), params)


def _latest(spark: SparkSession, base_dir: str, params: ComparisonParams) -> LatestSession:
    recorded = read_table(spark, base_dir, "gps_rows").columns
    return LatestSession(history(spark, base_dir, params), params, metrics=[m for m in METRICS if m in recorded])


def current_season(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Per squad the greatest analysed season with rows, and its row count."""
    return latest.current_season(history(spark, base_dir, params))


def latest_day(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """All history rows on each squad's latest day, before the shift is chosen."""
    rows = _latest(spark, base_dir, params).day_rows
    return rows.select("squad", "row_id", "session_day", "athlete", "shift", "shift_norm")


def latest_session(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """The rows forming each squad's latest session."""
    rows = _latest(spark, base_dir, params).session_rows
    return rows.select("squad", "row_id", "athlete", "shift_norm")


def session_info(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """One metadata row per squad for its latest session."""
    return _latest(spark, base_dir, params).info


def session_means(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Per squad, session athlete and metric: mean value, value count, row count."""
    return latest.session_means(_latest(spark, base_dir, params).session_rows)


def session_snapshot(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Every athlete of each squad's latest session with metadata and metric means."""
    return latest.snapshot(_latest(spark, base_dir, params).session_rows)


def historical_baseline(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Per squad, athlete and metric: count, mean and sample deviation over the history."""
    return latest.historical_baseline(history(spark, base_dir, params))


def season_baseline(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Per squad, athlete, metric and season: count, mean and sample deviation.

    No cutoff applies to the season slices.
    """
    sliced = ComparisonParams(seasons=params.seasons, excluded=params.excluded)
    rows = history(spark, base_dir, sliced)
    long = latest.baseline_stats(rows, ("squad", "athlete", "season"), METRICS)
    return long.select("squad", "athlete", "metric", "season", "n", "mean", "std")


def prior_same_shift(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Earlier history rows of roster athletes in the latest session's shift."""
    rows = _latest(spark, base_dir, params).prior()
    return rows.select("squad", "athlete", "row_id", "session_day", *METRICS)


def recent_shift_stats(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Statistics of the four latest prior same-shift rows per roster athlete and metric."""
    return _latest(spark, base_dir, params).recent()


def latest_session_comparison(
    spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()
) -> DataFrame:
    """Latest-session values against history and recent same-shift sessions."""
    return _latest(spark, base_dir, params).comparison()


def exclusion_effect(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """z-score and class of every comparison row with the exclusion list and without it."""
    sess = dated_rows(read_table(spark, base_dir, "gps_rows"))
    everyone = LatestSession(latest.analysed_history(sess, None, params), params).comparison()
    listed = latest_session_comparison(spark, base_dir, params)
    version = lambda rows, name: rows.select(*cmp.KEY, F.col("z").alias(f"z_{name}"), F.col("z_class").alias(f"class_{name}"))
    both = version(listed, "with").join(version(everyone, "without"), list(cmp.KEY), "full")
    return both.select(
        *cmp.KEY, "z_with", "z_without", "class_with", "class_without",
        (~F.col("class_with").eqNullSafe(F.col("class_without"))).alias("changed"),
    )


def deviation_severity(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Severity score of every comparison row."""
    return latest_session_comparison(spark, base_dir, params).select(*cmp.KEY, "z_class", "severity")


def reference_bands(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Historical and recent reference bands of every comparison row."""
    return cmp.reference_bands(latest_session_comparison(spark, base_dir, params))


def comparison_envelope(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Padded largest figure per squad and metric of the comparison."""
    return cmp.envelope(latest_session_comparison(spark, base_dir, params))


def report_labels(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Text labels of every comparison row that has a value."""
    return cmp.labels(latest_session_comparison(spark, base_dir, params))


def comparison_backtest(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """The comparison (value, baseline, z) replayed as of every session day of each squad."""
    return backtest(history(spark, base_dir, params), params)


def recent_form_backtest(spark: SparkSession, base_dir: str, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Each session's values against the athlete's last four rows in that shift, as of every session day."""
    return recent_form(history(spark, base_dir, params), n_recent=params.recent_rows)


def backtest(hist: DataFrame, params: ComparisonParams = ComparisonParams()) -> DataFrame:
    """Comparison as of every session day d, using only history up to d.

    The history is de-duplicated once and aggregated once per squad,
    athlete, day and shift priority (count, mean and spread of every
    metric). The session of day d is the squad's highest priority that day;
    its groups give the values. The baseline as of d is a running sum over
    all groups on or before d (a RANGE frame on the day), so each day costs
    one window step rather than a rescan of the history. Sums are taken
    about the athlete's first daily mean, which keeps the running variance
    numerically stable.
    """
    cols = ("row_id", "squad", "athlete", "session_day", "shift_norm", *METRICS)
    rows = unique_rows(hist, cols).withColumn("_prio", shift_priority(F.col("shift_norm")))
    aggs = []
    for m in METRICS:
        aggs += [F.count(m).alias(f"{m}__n"), F.avg(m).alias(f"{m}__avg"), F.var_pop(m).alias(f"{m}__var"),
                 F.min(m).alias(f"{m}__min"), F.max(m).alias(f"{m}__max")]
    groups = rows.groupBy("squad", "athlete", "session_day", "_prio").agg(*aggs)
    # NULL athletes take part in choosing the day's shift but get no result.
    groups = groups.withColumn("_best", F.max("_prio").over(Window.partitionBy("squad", "session_day")))
    named = groups.filter(F.col("athlete").isNotNull())

    by_athlete = Window.partitionBy("squad", "athlete")
    ordered = by_athlete.orderBy("session_day", "_prio")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = by_athlete.orderBy("session_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    shifts = [F.coalesce(F.first(f"{m}__avg", ignorenulls=True).over(whole), F.lit(0.0)).alias(f"{m}__k") for m in METRICS]
    named = named.select("*", *shifts)
    cum = []
    for m in METRICS:
        n, avg, var, k = (F.col(f"{m}__{x}") for x in ("n", "avg", "var", "k"))
        dev = F.coalesce(avg - k, F.lit(0.0))
        cum += [
            F.sum(n).over(upto).alias(f"{m}__cn"),
            F.sum(n * dev).over(upto).alias(f"{m}__cs"),
            F.sum(F.coalesce(var * n, F.lit(0.0)) + n * dev * dev).over(upto).alias(f"{m}__cq"),
            F.min(f"{m}__min").over(upto).alias(f"{m}__cmin"),
            F.max(f"{m}__max").over(upto).alias(f"{m}__cmax"),
        ]
    stats = named.select("squad", "athlete", "session_day", "_prio", "_best",
                         *[f"{m}__{x}" for m in METRICS for x in ("avg", "k")], *cum)
    session_groups = stats.filter(F.col("_prio") == F.col("_best"))
    for m in METRICS:
        n, s, q, k = (F.col(f"{m}__cn"), F.col(f"{m}__cs"), F.col(f"{m}__cq"), F.col(f"{m}__k"))
        # Sums of equal values are rounded, so a history without any spread is told by its extremes.
        constant = F.col(f"{m}__cmin") == F.col(f"{m}__cmax")
        mean = F.when(n > 0, F.when(constant, F.col(f"{m}__cmin")).otherwise(k + s / n))
        var = F.when(n > 1, F.when(constant, 0.0).otherwise(F.greatest((q - s * s / n) / (n - 1), F.lit(0.0))))
        session_groups = session_groups.withColumn(f"{m}__mean", mean).withColumn(f"{m}__std", F.sqrt(var))
    long = latest.unpivot_metrics(
        session_groups,
        ("squad", "session_day", "athlete"),
        {"value": "avg", "hist_mean": "mean", "hist_std": "std"},
        METRICS,
    )
    v, mn, sd = F.col("value"), F.col("hist_mean"), F.col("hist_std")
    z = zscore(v, mn, sd)
    return long.select(
        "squad", F.col("session_day").alias("as_of_day"), "metric", "athlete", "value",
        "hist_mean", "hist_std", z.alias("z"),
        zscore_class(v, mn, sd, z, params.z_threshold).alias("z_class"),
    )
