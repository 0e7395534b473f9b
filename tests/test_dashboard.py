"""A dashboard refresh writes the same figures the individual jobs compute."""

from __future__ import annotations

import math
import os

from loadlens.plans import dashboard, risk, session


def _rows(df, cols):
    """Rows sorted by their non-float columns; floats compared with a tolerance (sums of doubles
    may differ in the last bits between plans)."""

    def key(r):
        return repr(tuple(r[c] for c in cols if not isinstance(r[c], float)))

    return sorted(df.select(*cols).collect(), key=key)


class Close(list):
    def __eq__(self, other):
        if len(self) != len(other):
            return False
        for a, b in zip(self, other):
            for x, y in zip(a, b):
                if isinstance(x, float) or isinstance(y, float):
                    if x is None or y is None:
                        if x is not y:
                            return False
                    elif not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                        return False
                elif x != y:
                    return False
        return True


def test_refresh_matches_jobs(spark, sf001, scratch_dir):
    paths = dashboard.refresh(spark, sf001, os.path.join(scratch_dir, "dash"))
    read = {k: spark.read.parquet(v) for k, v in paths.items()}
    risk_cols = ["metric", "athlete", "ratio", "zone", "color", "week_close", "rank"]
    assert Close(_rows(read["risk_list"], risk_cols)) == _rows(risk.squad_risk_report(spark, sf001), risk_cols)
    summary_cols = ["metric", "n_analysable", "n_critical", "pct_critical"]
    assert Close(_rows(read["summary"], summary_cols)) == _rows(risk.squad_summary(spark, sf001), summary_cols)
    weekly_cols = ["athlete", "metric", "week_start", "load", "acute", "chronic", "ratio"]
    assert Close(_rows(read["weekly"], weekly_cols)) == _rows(risk.acr_series(spark, sf001), weekly_cols)
    cmp = session.latest_session_comparison(spark, sf001)
    assert Close(_rows(read["comparison"], cmp.columns)) == _rows(cmp, cmp.columns)
    recent = risk.recent_weeks_export(spark, sf001)
    assert Close(_rows(read["recent_weeks"], recent.columns)) == _rows(recent, recent.columns)


def test_refresh_summary_counts(spark, sf001):
    counts = {r["product"]: r["n_rows"] for r in dashboard.dashboard_refresh(spark, sf001).collect()}
    assert counts["risk_list"] == risk.squad_risk_report(spark, sf001).count()
    assert counts["summary"] == 7 and not math.isnan(counts["sessions"])
