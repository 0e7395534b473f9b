"""Data-quality audits of the device export and the workbooks.

Each job takes a Spark session and the folder holding the tables and
returns a DataFrame. Counts are pre-aggregated per distinct value before
any regrouping, so a value that holds a large share of the rows (a pooled
vest, a common shift spelling) costs one row per partition in the shuffle.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.config import METRICS
from loadlens.functions.dates import week_start
from loadlens.functions.text import fold_text, normalize_shift, strip_edges
from loadlens.operators import observations, weekly
from loadlens.operators.names import one_letter_apart
from loadlens.sources.sessions import SESSION_COLUMNS, content_digest, dated_rows, unique_rows
from loadlens.sources.tables import read_table

# Earliest plausible session date and the tolerance after arrival.
PLAUSIBLE_FROM = dt.date(2000, 1, 1)
PLAUSIBLE_DAYS_AFTER_ARRIVAL = 30
# A row is late when it arrives more than this many days after its session.
LATE_AFTER_DAYS = 7


def athlete_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded athlete names that come in at least two raw spellings."""
    gps = read_table(spark, base_dir, "gps_rows").select(F.col("athlete").alias("name"))
    sheet = read_table(spark, base_dir, "sheet_rows").select(F.col("atleta").alias("name"))
    names = gps.unionByName(sheet).filter(
        F.col("name").isNotNull() & (strip_edges(F.col("name")) != "")
    )
    per_spelling = names.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    folded = per_spelling.withColumn("folded", fold_text(F.col("name"), collapse_inner=True))
    groups = folded.groupBy("folded").agg(
        F.array_sort(F.collect_list("name")).alias("spellings"),
        F.sum("n").alias("n_rows"),
    )
    return groups.filter(F.size("spellings") >= 2)


def misspelt_athletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of folded athlete names that differ by one letter, with their rows and common squads."""
    squads = read_table(spark, base_dir, "uploads").select("upload_id", "squad")
    gps = read_table(spark, base_dir, "gps_rows").select(F.col("athlete").alias("spelling"), "squad")
    sheet = read_table(spark, base_dir, "sheet_rows").join(squads, "upload_id", "left").select(F.col("atleta").alias("spelling"), "squad")
    spelt = gps.unionByName(sheet).where("spelling IS NOT NULL").groupBy("spelling", "squad").agg(F.count(F.lit(1)).alias("n"))
    folded = spelt.withColumn("name", fold_text(F.col("spelling"), collapse_inner=True)).where("name <> ''")
    people = folded.groupBy("name").agg(F.sum("n").alias("n"), F.collect_set("squad").alias("squads"))
    side = lambda k: people.select(F.col("name").alias(f"name_{k}"), F.col("n").alias(f"n_{k}"), F.col("squads").alias(f"squads_{k}"))
    pairs = one_letter_apart(folded).join(side("a"), "name_a").join(side("b"), "name_b")
    return pairs.select("name_a", "name_b", "n_a", "n_b", F.array_sort(F.array_intersect("squads_a", "squads_b")).alias("common_squads"))


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of export rows with identical content (ids, upload and arrival aside).

    Content includes long staff notes, so rows are grouped by a digest of it
    and only digests and ids are shuffled.
    """
    gps = read_table(spark, base_dir, "gps_rows")
    content = [c for c in gps.columns if c not in ("row_id", "upload_id", "received_at")]
    groups = gps.select(content_digest(gps, content).alias("digest"), "row_id", "upload_id").groupBy("digest").agg(
        F.min("row_id").alias("first_row_id"),
        F.count_distinct("row_id").alias("n_ids"),
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("upload_id")).alias("uploads"),
    )
    return groups.filter(F.col("n_rows") > 1).select("first_row_id", "n_ids", "n_rows", "uploads")


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per squad and arrival month, how many arrived late, and the longest delay."""
    gps = read_table(spark, base_dir, "gps_rows")
    sess = unique_rows(dated_rows(gps, keep=("received_at",)), ("row_id", "squad", "session_day", "received_at"))
    midnight = F.col("session_day").cast("timestamp_ntz")
    late = F.col("received_at") > midnight + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    delay = F.datediff(F.to_date("received_at"), F.col("session_day"))
    return sess.groupBy("squad", F.trunc("received_at", "month").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, delay)).cast("int").alias("max_delay_days"),
    )


def stray_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session rows dated before 2000 or more than 30 days after their arrival."""
    gps = read_table(spark, base_dir, "gps_rows")
    sess = unique_rows(
        dated_rows(gps, keep=("received_at",)), ("row_id", "athlete", "squad", "session_day", "received_at")
    )
    latest_ok = F.date_add(F.to_date("received_at"), PLAUSIBLE_DAYS_AFTER_ARRIVAL)
    outside = (F.col("session_day") < F.lit(PLAUSIBLE_FROM)) | (F.col("session_day") > latest_ok)
    return sess.filter(outside).select("row_id", "athlete", "squad", "session_day", "received_at")


def shift_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw shift spelling with its normalised code and row counts per source."""
    gps = read_table(spark, base_dir, "gps_rows").select(
        "shift", F.lit(1).alias("d"), F.lit(0).alias("s")
    )
    sheet = read_table(spark, base_dir, "sheet_rows").select(
        F.col("turno").alias("shift"), F.lit(0).alias("d"), F.lit(1).alias("s")
    )
    counts = gps.unionByName(sheet).groupBy("shift").agg(
        F.sum("d").cast("bigint").alias("n_device"), F.sum("s").cast("bigint").alias("n_sheet")
    )
    return counts.select("shift", normalize_shift(F.col("shift")).alias("shift_norm"), "n_device", "n_sheet")


def metric_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of usable loads per squad, season and metric, with missing, negative and zero counts."""
    used = observations.configured_metrics(read_table(spark, base_dir, "metric_catalog"), SESSION_COLUMNS)
    cols = ("row_id", "squad", "season", *[m for m, _ in used])
    sess = unique_rows(dated_rows(read_table(spark, base_dir, "gps_rows")), cols)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m, _ in used:
        aggs += [
            F.count_if(F.col(m).isNull()).alias(f"{m}__null"),
            F.count_if(F.col(m) < 0).alias(f"{m}__neg"),
            F.count_if(F.col(m) == 0).alias(f"{m}__zero"),
        ]
    wide = sess.groupBy("squad", "season").agg(*aggs)
    entries = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"{m}__null").alias("n_null"),
            F.col(f"{m}__neg").alias("n_negative"),
            F.col(f"{m}__zero").alias("n_zero"),
        )
        for m, _ in used
    ]
    long = wide.select("squad", "season", "n_rows", F.inline(F.array(*entries)))
    share = (F.col("n_rows") - F.col("n_null") - F.col("n_negative")) / F.col("n_rows")
    return long.select(
        "squad", "season", "metric", "n_rows", "n_null", "n_negative", "n_zero", share.alias("valid_share")
    )


def exclusion_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each listed exclusion name removes exactly, and near spellings it misses."""
    names = read_table(spark, base_dir, "exclusions").select("athlete").distinct()
    sess = unique_rows(dated_rows(read_table(spark, base_dir, "gps_rows")), ("row_id", "athlete"))
    sess = sess.filter(F.col("athlete").isNotNull())
    per_name = sess.groupBy(F.col("athlete").alias("seen")).agg(F.count(F.lit(1)).alias("n"))
    per_name = per_name.withColumn("key", fold_text(F.col("seen")))
    listed = names.withColumn("key", fold_text(F.col("athlete")))
    joined = listed.join(per_name, "key", "left")
    return joined.groupBy("athlete").agg(
        F.coalesce(F.sum(F.when(F.col("seen") == F.col("athlete"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_exact"),
        F.coalesce(F.sum(F.when(F.col("seen") != F.col("athlete"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_variant"),
    )


def approx_weekly_load_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of athlete weekly loads per squad, metric and season."""
    cols = ("row_id", "athlete", "squad", "session_day", *METRICS)
    sess = unique_rows(dated_rows(read_table(spark, base_dir, "gps_rows")), cols).filter(F.col("athlete").isNotNull())
    wk = weekly.weekly_load(sess, ("athlete",), METRICS)
    squads = sess.select("athlete", week_start(F.col("session_day")).alias("week_start"), "squad").distinct()
    rows = wk.join(squads, ["athlete", "week_start"])
    q = F.percentile_approx("load", [0.1, 0.5, 0.9], accuracy)
    out = rows.groupBy("squad", "metric", F.year("week_start").alias("season")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return out.select(
        "squad", "metric", "season", "n",
        F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"),
    )


def approx_active_athletes(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct athletes per squad and week.

    ``rsd`` is the greatest relative standard deviation of ``n_athletes``. A sketch grows with
    the athletes it has seen, so that many squads and weeks with few athletes each take little memory.
    """
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    cols = ("row_id", "athlete", "squad", "session_day")
    sess = unique_rows(dated_rows(read_table(spark, base_dir, "gps_rows")), cols).filter(F.col("athlete").isNotNull())
    return sess.groupBy("squad", week_start(F.col("session_day")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("athlete", size)).alias("n_athletes"),
    )
