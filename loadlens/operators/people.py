"""Series and daily loads per person, whatever spelling of the name was typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.config import METRICS, AcrParams
from loadlens.functions.numbers import valid_load
from loadlens.functions.text import WHITE_SPACE, fold_text
from loadlens.operators import weekly

# The label of the match itself, which other days are compared with.
MATCH = "MD"


def with_person(rows: DataFrame) -> DataFrame:
    """``rows`` with the folded ``athlete`` name as ``person``; rows without a name are left out."""
    return rows.withColumn("person", fold_text(F.col("athlete"), collapse_inner=True)).filter(F.col("person") != "")


def person_weeks(athlete_weeks: DataFrame) -> DataFrame:
    """Weekly loads of typed names added up per person, so that names are folded once a week, not once a row."""
    return with_person(athlete_weeks).groupBy("person", "metric", "week_start").agg(
        F.max("week_close").alias("week_close"), F.sum("load").alias("load"), F.sum("n_rows").alias("n_rows")
    )


def absences(weeks: DataFrame, params: AcrParams = AcrParams()) -> DataFrame:
    """Gaps of at least the chronic span between two observed weeks of a person's series.

    Compares the load of the first week back with the chronic average of the
    last week before the gap.
    """
    series = weekly.acr_from_weekly(weeks, ("person",), params)
    ordered = Window.partitionBy("person", "metric").orderBy("week_start")
    steps = series.select(
        "person", "metric", F.col("week_start").alias("return_week"), F.lag("week_start").over(ordered).alias("last_week"),
        F.lag("chronic").over(ordered).alias("usual_load"), F.col("load").alias("return_load"),
    )
    away = (F.datediff("return_week", "last_week") / 7 - 1).cast("int")
    return steps.withColumn("weeks_away", away).filter(F.col("weeks_away") >= params.chronic_span).withColumn(
        "jump", F.when(F.col("usual_load") > 0, F.col("return_load") / F.col("usual_load"))
    )


def match_day_label(rows: DataFrame) -> DataFrame:
    """``rows`` with ``match_day`` in upper case and without white space."""
    return rows.withColumn("match_day", F.translate(F.upper("match_day"), WHITE_SPACE, ""))


def microcycle(sessions: DataFrame) -> DataFrame:
    """Count, mean and deviation of daily loads per squad, metric and day relative to the match.

    A squad's day has the label that most of its named rows carry, the first
    in byte order on a tie. Rows are summed per typed name and label before
    anything else, so that later steps see one row per athlete and day.
    """
    day = ["squad", "session_day"]
    sums = [F.sum(F.when(valid_load(F.col(m)), F.col(m))).alias(m) for m in METRICS]
    typed = sessions.groupBy(*day, "athlete", "match_day").agg(F.count(F.lit(1)).alias("n"), *sums)
    named = match_day_label(with_person(typed))
    votes = named.filter(F.col("match_day") != "").groupBy(*day, "match_day").agg(F.sum("n").alias("n"))
    labels = votes.groupBy(*day).agg(F.min(F.struct(-F.col("n"), F.col("match_day").alias("label")))["label"].alias("match_day"))
    daily = named.groupBy(*day, "person").agg(*[F.sum(m).alias(m) for m in METRICS]).join(labels, day)
    stats = lambda m: F.struct(F.lit(m).alias("metric"), F.count(m).alias("n"), F.avg(m).alias("mean_load"), F.stddev_samp(m).alias("std_load"))
    profile = daily.groupBy("squad", "match_day").agg(F.array(*[stats(m) for m in METRICS]).alias("metrics"))
    profile = profile.select("squad", "match_day", F.inline("metrics")).filter(F.col("n") > 0)
    match = F.max(F.when(F.col("match_day") == MATCH, F.col("mean_load"))).over(Window.partitionBy("squad", "metric"))
    return profile.withColumn("match_share", F.when(match > 0, F.col("mean_load") / match))
