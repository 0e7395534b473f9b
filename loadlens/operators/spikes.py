"""Exact medians of any number of values, and loads far above them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values within about 0.1 % of each other share a cell; all positive doubles together fill at most 1.5 million.
CELLS_PER_LOG = 1000


def _matched(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` in which NULL equals NULL."""
    other = right.withColumnsRenamed({key: f"other_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys]
    return left.join(other, same).drop(*[f"other_{key}" for key in keys])


def positive_medians(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, typical``: the exact median of each group's ``value`` above 0; NULL keys are a group too.

    The middle two values are averaged if their number is even. Values are
    first counted in narrow cells; only those in the cells that hold the
    middle are then counted one by one. So no task holds a group, and a
    group's size changes nothing but its counts. The middle cells, two per
    group at most, are sent to all tasks, so that other values aren't shuffled.
    """
    cell = F.floor(F.ln("value") * CELLS_PER_LOG)
    positive = values.filter(F.col("value") > 0).select(*keys, "value", cell.alias("cell"))
    group = Window.partitionBy(*keys)
    upto = lambda column: F.sum("n").over(group.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")

    cells = positive.groupBy(*keys, "cell").agg(F.count(F.lit(1)).alias("n"))
    cells = cells.withColumns({"last": upto("cell"), "total": F.sum("n").over(group)})
    middle = cells.filter((F.col("last") >= low) & (F.col("last") - F.col("n") < high))
    middle = middle.select(*keys, "cell", "total", (F.col("last") - F.col("n")).alias("before"))

    inside = _matched(positive, F.broadcast(middle), [*keys, "cell"])
    inside = inside.groupBy(*keys, "cell", "value", "total", "before").agg(F.count(F.lit(1)).alias("n"))
    ranked = inside.withColumn("last", F.min("before").over(group) + upto("value"))
    at = lambda rank: F.min(F.when(F.col("last") >= rank, F.col("value")))
    return ranked.groupBy(*keys).agg(((at(low) + at(high)) / 2).alias("typical"))


def far_above(loads: DataFrame, typical: DataFrame, keys: Sequence[str], factor: float) -> DataFrame:
    """Rows of ``loads`` whose ``value`` exceeds ``factor`` times the ``typical`` one of their group.

    ``typical`` has one row per group and is sent to all tasks; ``loads`` stay where they are.
    """
    return _matched(loads, F.broadcast(typical), keys).filter(F.col("value") > factor * F.col("typical"))
