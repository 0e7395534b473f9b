"""Long observation tables: one row per session row and metric."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.config import METRICS
from loadlens.functions.numbers import valid_load


def configured_metrics(catalog: DataFrame, session_columns: Sequence[str]) -> list[tuple[str, int]]:
    """Catalogued metrics with a default order that exist as session columns.

    The catalog is a small configuration table; the list is needed on the
    driver because it decides which columns the plan reads. Raises when no
    configured metric exists.
    """
    rows = (
        catalog.filter(F.col("default_order").isNotNull())
        .select("metric", "default_order")
        .orderBy("default_order", "metric")
        .collect()
    )
    present = set(session_columns)
    used = [(r["metric"], int(r["default_order"])) for r in rows if r["metric"] in present]
    if not used:
        raise ValueError("none of the configured metrics is a column of the session table")
    return used


def select_metrics(
    sessions: DataFrame,
    metrics: Sequence[tuple[str, int]] | Sequence[str] = METRICS,
    ids: Sequence[str] = ("row_id", "athlete", "squad", "session_day", "shift_norm"),
) -> DataFrame:
    """Unpivot metric columns into (metric, metric_order, value); NULLs kept."""
    pairs = [(m, i + 1) if isinstance(m, str) else m for i, m in enumerate(metrics)]
    entries = [
        F.struct(
            F.lit(name).alias("metric"),
            F.lit(order).alias("metric_order"),
            F.col(name).cast("double").alias("value"),
        )
        for name, order in pairs
    ]
    return sessions.select(*ids, F.inline(F.array(*entries)))


def clean_loads(observations: DataFrame) -> DataFrame:
    """Loads usable in weekly sums: present, not NaN, not negative."""
    return observations.filter(valid_load(F.col("value")))
