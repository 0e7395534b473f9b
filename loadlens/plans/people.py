"""Jobs that review athletes as persons, and the loads recorded for them.

Each job takes a Spark session and the folder holding the tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.config import METRICS, AcrParams
from loadlens.functions.dates import week_start
from loadlens.functions.scores import NORMAL
from loadlens.operators import observations, people, spikes, weekly
from loadlens.plans import risk
from loadlens.sources.sessions import SESSION_COLUMNS, content_digest, dated_rows
from loadlens.sources.tables import read_table

# A load is suspicious when it exceeds the median of its drill this many times.
SPIKE_FACTOR = 10.0


def person_risk_review(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """Latest ratio per person, re-sent rows counted once, beside the spellings that the plain risk list names.

    Shows persons outside the band whom the plain list misses, and entries
    of that list which vanish once a person's rows are put together.
    """
    gps = read_table(spark, base_dir, "gps_rows")
    content = [c for c in gps.columns if c not in ("row_id", "upload_id", "received_at", "athlete")]
    rows = people.with_person(dated_rows(gps.withColumn("content", content_digest(gps, content)), keep=("content",)))
    single = rows.select("person", "content", "session_day", *METRICS).distinct()
    found = weekly.latest_from_weekly(weekly.weekly_load(single, ("person",)), ("person",), params)
    listed = people.with_person(risk.squad_risk_report(spark, base_dir, params)).groupBy("person", "metric").agg(
        F.array_sort(F.collect_list("athlete")).alias("listed_as")
    )
    review = found.join(listed, ["person", "metric"], "left").filter((F.col("zone") != NORMAL) | F.col("listed_as").isNotNull())
    names = F.coalesce("listed_as", F.array().cast("array<string>"))
    return review.select("person", "metric", "ratio", "zone", "week_close", names.alias("listed_as"))


def return_from_absence(spark: SparkSession, base_dir: str, params: AcrParams = AcrParams()) -> DataFrame:
    """First weeks back after an absence, against the load the person was used to."""
    found = people.absences(people.person_weeks(risk.weekly_load(spark, base_dir)), params)
    return found.select("person", "metric", "return_week", "last_week", "weeks_away", "usual_load", "return_load", "jump")


def microcycle_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical daily load per squad, metric and day relative to the match, and its share of match-day load."""
    columns = ("row_id", "squad", "session_day", "athlete", "match_day", *METRICS)
    found = people.microcycle(risk.session_columns(spark, base_dir, columns))
    return found.select("squad", "metric", "match_day", "n", "mean_load", "std_load", "match_share")


def load_spikes(spark: SparkSession, base_dir: str, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Loads of more than ``factor`` times the median of their drill, with their share of the athlete's week."""
    used = observations.configured_metrics(read_table(spark, base_dir, "metric_catalog"), SESSION_COLUMNS)
    ids = ("row_id", "athlete", "squad", "session_day", "drill")
    rows = risk.session_columns(spark, base_dir, (*ids, *[m for m, _ in used]))
    loads = observations.clean_loads(observations.select_metrics(rows, used, ids)).drop("metric_order")
    group = ["metric", "drill"]
    found = spikes.far_above(loads, spikes.positive_medians(loads, group), group, factor)
    weeks = weekly.weekly_load(rows, ("athlete",), [m for m, _ in used]).select("athlete", "metric", "week_start", "load")
    found = found.withColumn("week_start", week_start(F.col("session_day"))).join(weeks, ["athlete", "metric", "week_start"], "left")
    share = (F.col("value") / F.col("load")).alias("week_share")
    return found.select("row_id", "metric", "athlete", "squad", "session_day", "drill", "value", "typical", share)
