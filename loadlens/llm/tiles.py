"""Comparing the rows of large groups in bounded tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each tile; tiles come one after another and may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(k).to_numpy() for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(key)]
        if held and any(held[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(start, end - start))
            if end < len(key):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def in_order(tiles: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each tile together, for :func:`runs`."""
    width = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(width, *keys).sortWithinPartitions(*keys)


def pair_up(rows: DataFrame, keys: list[str], row: str, size: int) -> DataFrame:
    """Each row once for every tile of its group: blocks of about ``size`` rows, each two of them a tile ``low, high``.

    ``side`` is 1 for the second block of a tile of two.
    """
    count = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).cast("long").alias("blocks"))
    placed = rows.join(count, keys).withColumn("block", F.pmod(F.xxhash64(row), F.col("blocks")))
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return other.select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).cast("int").alias("side")
    ).drop("blocks", "block", "other")
