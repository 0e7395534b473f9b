"""Names that differ by a single character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_letter_apart(names: DataFrame, column: str = "name") -> DataFrame:
    """``name_a, name_b`` for all different names that one added, missing or other character tells apart.

    Each name is written without each of its characters in turn. Two names differ in the character at
    one place if they are equal without it there, and one name has an extra character if it equals the
    other without it. So names meet only in the pairs that are wanted, and no distance is computed.
    ``name_a`` comes first in byte order.
    """
    names = names.select(F.col(column).alias("name")).where("name IS NOT NULL").distinct()
    at = F.sequence(F.lit(1), F.length("name"))
    without = F.transform(at, lambda k: F.struct(
        k.alias("place"), F.concat(F.substr("name", F.lit(1), k - 1), F.substr("name", k + 1)).alias("rest")))
    shorter = names.where("name <> ''").select("name", F.inline(without))
    other = shorter.select(F.col("name").alias("other"), "place", "rest")
    replaced = shorter.join(other, ["place", "rest"]).where("name < other").select(F.col("name").alias("name_a"), F.col("other").alias("name_b"))
    extra = shorter.join(names.select(F.col("name").alias("rest")), "rest").select(F.least("name", "rest").alias("name_a"), F.greatest("name", "rest").alias("name_b"))
    return replaced.union(extra.distinct())
