"""Mixing sources to target weights by balanced sampling with the cube method.

A source that is to give 1.3 times its words gives every document once and draws
documents for the other 0.3. The draw starts with 0.3 as each document's
inclusion probability and moves the probabilities, a few documents at a time,
along directions that change neither the expected words nor the expected number
of documents, until they are 0 or 1. What stays between, two documents a block,
goes on to the next level, and the last two of a source are rounded to the
closest words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.staging import Workspace

WORDS = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixParams:
    """``weights`` repeat over the sources by name; the mix has ``total`` times all words, a source at most ``most`` times its own.

    ``block`` bounds the documents that one step balances.
    """

    weights: Sequence[float] = (5, 2, 1)
    total: float = 1.5
    most: float = 2.0
    block: int = 5_000


def targets(sizes: Sequence[int], params: MixParams) -> list[float]:
    """Words that each source gives; what one cannot give is shared by weight among the others."""
    weights = np.resize(np.asarray(params.weights, float), len(sizes))
    limit = params.most * np.asarray(sizes, float)
    out, left = np.zeros(len(sizes)), params.total * float(sum(sizes))
    free = limit > 0
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share >= limit)
        if not over.any():
            out[free] = share[free]
            break
        out[over] = limit[over]
        left -= limit[over].sum()
        free &= ~over
    return out.tolist()


def flight(chance: np.ndarray, size: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move probabilities to 0 or 1, three documents at a time, keeping their sum and their words; two stay between at most."""
    p, close = chance.astype(float).tolist(), 1e-9
    x, out = size.astype(float).tolist(), chance.astype(float).copy()
    waiting = [i for i in range(len(p)) if close < p[i] < 1 - close]
    held: list[int] = []
    for i, draw in zip(waiting, draws[waiting].tolist()):
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        way = (x[b] - x[c], x[c] - x[a], x[a] - x[b])
        if not any(way):
            way = (1.0, -1.0, 0.0)
        up = min(((1 - p[k]) / w if w > 0 else p[k] / -w) for k, w in zip(held, way) if w)
        down = min((p[k] / w if w > 0 else (1 - p[k]) / -w) for k, w in zip(held, way) if w)
        step = up if draw * (up + down) < down else -down
        for k, w in zip(held, way):
            p[k] = min(1.0, max(0.0, p[k] + step * w))
        held = [k for k in held if close < p[k] < 1 - close]
    out[waiting] = [p[i] for i in waiting]
    return np.where(out <= close, 0.0, np.where(out >= 1 - close, 1.0, out))


def _land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last probabilities, then change the one document that brings the words closest to what was expected."""
    rest = np.flatnonzero((chance > 0) & (chance < 1))
    choices = [[k >> n & 1 for n in range(len(rest))] for k in range(1 << len(rest))]
    goal = (chance[rest] * size[rest]).sum()
    out = chance.copy()
    if len(rest):
        out[rest] = min(choices, key=lambda take: (abs(float(np.dot(take, size[rest])) - goal), take))
        short = goal - (out[rest] * size[rest]).sum()
        after = np.abs(short - np.where(out == 0, size, -size))
        if after.min() < abs(short):
            out[after.argmin()] = 1 - out[after.argmin()]
    return out


def _balance(last: bool):
    def step(block: pd.DataFrame) -> pd.DataFrame:
        # The longest documents go first, so that those left between at the end are short.
        block = block.sort_values(["size", "draw", "doc_id", "row"], ascending=[False, True, True, True]).reset_index(drop=True)
        size = block["size"].to_numpy(np.int64)
        draws = (block["draw"].to_numpy(np.int64).view(np.uint64) >> np.uint64(11)) / 2.0**53
        chance = flight(block["chance"].to_numpy(), size, draws)
        whole_source = last or block["blocks"].iloc[0] <= 1
        return block.assign(chance=_land(chance, size) if whole_source else chance)

    return step


def mix_sources(spark: SparkSession, docs: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """``doc_id, row, source, size, source_size, target, copies`` for every row of ``docs`` (``doc_id, text, source``).

    ``copies`` (0, 1 or more) is how often the mix takes the document; ``size`` counts its words,
    0 for a NULL text. Sources are ordered by code point, NULL last, and each is balanced on its
    own. The draw depends on ``doc_id`` and text only, so reruns agree. ``row`` tells rows of
    equal ``doc_id`` and text apart.
    """
    work = Workspace(spark, "mix")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("row"), "source", F.regexp_count(text, F.lit(WORDS)).cast("long").alias("size"))
    sized = work.save(sized, "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")).collect()
    sources = sorted(sources, key=lambda r: (r.source is None, (r.source or "").encode()))
    plan = [
        (r.source, r.source_size, goal, goal / r.source_size if r.source_size else 0.0, -(-r.rows // params.block))
        for r, goal in zip(sources, targets([r.source_size for r in sources], params))
    ]
    plan = spark.createDataFrame(plan, "source string, source_size long, target double, ratio double, blocks long")
    drawn = (
        sized.join(F.broadcast(plan) if len(sources) < 10_000 else plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
        .withColumn("whole", F.floor(F.col("ratio") + 1e-12)).withColumn("chance", F.greatest(F.lit(0.0), F.col("ratio") - F.col("whole")))
        .withColumn("draw", F.xxhash64("doc_id", "row", F.lit(1)))
    )
    level, blocks, final = 0, max([1, *(-(-r.rows // params.block) for r in sources)]), []
    current = drawn.withColumn("block", F.pmod("draw", F.greatest("blocks", F.lit(1))))
    while True:
        last = blocks == 1
        done = work.save(current.groupBy("source", "block").applyInPandas(_balance(last), current.schema), f"level-{level}")
        if last:
            final.append(done)
            break
        final.append(done.where("chance IN (0, 1)"))
        # Two documents of each block at most go on.
        level, blocks = level + 1, -(-2 * blocks // params.block)
        current = done.where("chance NOT IN (0, 1)").withColumn("block", F.pmod("draw", F.lit(blocks)))
    out = final[0]
    for more in final[1:]:
        out = out.union(more)
    return out.select("doc_id", "row", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, docs: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """``docs`` with every row as often as the mix takes it; rows of equal ``doc_id`` and text equally often."""
    mix = mix_sources(spark, docs, params).groupBy(F.col("doc_id").alias("mix_id"), F.col("row").alias("mix_row")).agg(F.max("copies").alias("mix_copies"))
    same = docs["doc_id"].eqNullSafe(F.col("mix_id")) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("mix_row"))
    taken = docs.join(mix.where("mix_copies > 0"), same).withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies")))
    return taken.select(*[docs[c] for c in docs.columns])
