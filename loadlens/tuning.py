"""Session settings for running the jobs on a cluster.

The jobs rely on adaptive query execution to coalesce small shuffle
partitions, split skewed ones and switch joins to broadcast once a side's
real size is known. ``shuffle_partitions`` sizes the initial shuffle so
each partition holds about ``target_bytes`` of the largest input.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

ADAPTIVE_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions(input_bytes: int, target_bytes: int = 256 * 1024 * 1024, minimum: int = 200) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``."""
    return max(minimum, math.ceil(input_bytes / target_bytes))


def apply(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Set the adaptive settings, and the shuffle width when the input size is known."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    if input_bytes is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions(input_bytes)))
