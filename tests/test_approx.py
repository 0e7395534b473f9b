"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F

from loadlens.config import METRICS
from loadlens.functions.dates import week_start
from loadlens.operators import weekly
from loadlens.plans import quality
from loadlens.sources.sessions import load_sessions
from loadlens.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


def test_weekly_load_quantiles_within_rank_error(spark, folder):
    approx = {(r["squad"], r["metric"], r["season"]): r for r in quality.approx_weekly_load_quantiles(spark, folder).collect()}
    sess = load_sessions(read_table(spark, folder, "gps_rows")).filter(F.col("athlete").isNotNull())
    wk = weekly.weekly_load(sess, ("athlete",), METRICS)
    squads = sess.select("athlete", week_start(F.col("session_day")).alias("week_start"), "squad").distinct()
    rows = wk.join(squads, ["athlete", "week_start"])
    exact = rows.groupBy("squad", "metric", F.year("week_start").alias("season")).agg(
        F.sort_array(F.collect_list("load")).alias("loads")
    )
    seen = 0
    for r in exact.collect():
        key = (r["squad"], r["metric"], r["season"])
        loads = r["loads"]
        n = len(loads)
        got = approx[key]
        assert got["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            # Sums of doubles may differ in the last bits between plans.
            tol = 1e-9 * max(1.0, abs(got[col]))
            lo, hi = bisect.bisect_left(loads, got[col] - tol) + 1, bisect.bisect_right(loads, got[col] + tol)
            assert lo <= hi, (key, col, got[col])
            target = math.ceil(q * n)
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= 0.01 * n + 1e-9, (key, col, value, target, lo, hi)
        seen += 1
    assert seen == len(approx)


def test_active_athletes_within_five_percent(spark, folder):
    approx = {(r["squad"], r["week_start"]): r for r in quality.approx_active_athletes(spark, folder).collect()}
    sess = load_sessions(read_table(spark, folder, "gps_rows")).filter(F.col("athlete").isNotNull())
    exact = sess.groupBy("squad", week_start(F.col("session_day")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("athlete").alias("n_athletes")
    )
    rows = exact.collect()
    assert len(rows) == len(approx)
    for r in rows:
        got = approx[(r["squad"], r["week_start"])]
        assert got["n_rows"] == r["n_rows"]
        assert abs(got["n_athletes"] - r["n_athletes"]) <= round(0.05 * r["n_athletes"])


def test_active_athletes_keep_small_sketches(spark, sf001):
    """A fixed 13 kB for every squad and week would fill a task's memory when there are many."""
    plan = quality.approx_active_athletes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
