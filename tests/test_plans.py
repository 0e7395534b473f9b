"""Physical plan checks: batch jobs stay in the JVM and keep work distributed."""

from __future__ import annotations

import pytest

from loadlens.plans import landing, quality, risk, session, workbooks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
# One-row global results whose final step merges partial aggregates.
GLOBAL_RESULTS = {"date_bounds", "athlete_drilldown", "athlete_weekly_chart_data"}
# Jobs fanning weekly rows out over the handful of distinct parameter cutoffs.
PARAMETER_FANOUT = {"weekly_ewma", "acr_parameter_sweep"}

JOBS = {}
for module in (landing, risk, session, workbooks, quality):
    for name in getattr(module, "__dict__"):
        fn = getattr(module, name)
        if callable(fn) and hasattr(fn, "__code__") and not name.startswith("_") and fn.__module__ == module.__name__:
            required = fn.__code__.co_argcount - len(fn.__defaults__ or ())
            if fn.__code__.co_varnames[:2] == ("spark", "base_dir") and required == 2:
                JOBS[name] = fn
for helper in ("history",):
    JOBS.pop(helper, None)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf001, name):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "CartesianProduct" not in plan
    if name not in GLOBAL_RESULTS:
        assert "SinglePartition" not in plan, name
    if name not in PARAMETER_FANOUT:
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_filters_reach_the_scan(spark, sf001):
    plan = risk.risk_report_as_of(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(session_ts), LessThanOrEqual(session_ts" in plan
    scan = session.latest_session_comparison(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<row_id:bigint,session_ts:timestamp_ntz,athlete:string,squad:string" in scan
    assert "notes" not in scan


def test_recent_rows_are_limited_before_the_shuffle(spark, sf001):
    plan = session.recent_shift_stats(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    # A partial group limit sits below (after, in the printed tree) the exchange feeding the window.
    assert len(limits) >= 2 and any(e < limits[-1] for e in exchanges)
