"""Every job with a DuckDB statement matches it on the small data folders."""

from __future__ import annotations

import pytest

from loadlens.plans import dashboard, landing, people, quality, refresh, risk, session, workbooks
from loadlens.plans.oracles import oracle_queries
from tests.oracle_check import check_job

JOBS = {}
for module in (landing, risk, session, workbooks, quality, dashboard, refresh, people):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and not name.startswith("_"):
            JOBS.setdefault(name, fn)

CASES = sorted(n for n in oracle_queries() if n in JOBS)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_oracle(spark, sf001, name):
    check_job(spark, JOBS[name], oracle_queries()[name], sf001)


@pytest.mark.parametrize("name", ["squad_risk_report", "latest_session_comparison", "ingest_workbooks", "acr_series"])
def test_job_matches_oracle_sf001(spark, sf01, name):
    check_job(spark, JOBS[name], oracle_queries()[name], sf01)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_oracle_on_odd_rows(spark, name):
    import os

    from tests.conftest import data_root

    check_job(spark, JOBS[name], oracle_queries()[name], os.path.join(data_root(), "odd"))
