"""Near-duplicate vectors by a forest of random-projection trees.

Each tree cuts the vectors again and again at the median of a random projection.
Vectors near a cut go to both sides, so that close ones rarely part, and never in
all trees. Vectors are compared within the leaves; links are then united.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import tiles
from loadlens.llm.components import components
from loadlens.llm.staging import Workspace


@dataclass(frozen=True)
class ForestParams:
    """``cosine``: least similarity of a link.

    The cuts are fitted on ``sampled_rows`` vectors at most, for leaves of about ``leaf_rows``;
    ``overlap`` is how far a cut spills, as a multiple of the standard deviation between linked
    vectors. Leaves that stay large are compared in tiles.
    """

    cosine: float = 0.98
    trees: int = 4
    leaf_rows: int = 1_000
    overlap: float = 1.5
    sampled_rows: int = 20_000
    seed: int = 5


@dataclass
class Cut:
    way: np.ndarray
    middle: float
    low: object
    high: object


def _units(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _grow(rows: np.ndarray, least: float, spill: float, draw: np.random.Generator, names: list[int]):
    """A tree of cuts over sampled unit vectors; its leaves are numbers."""
    if len(rows) > least:
        for _ in range(3):
            way = draw.normal(size=rows.shape[1])
            way /= np.linalg.norm(way)
            at = rows @ way
            middle = float(np.median(at))
            low, high = rows[at <= middle + spill], rows[at >= middle - spill]
            if len(low) + len(high) < 1.35 * len(rows):
                return Cut(way, middle, _grow(low, least, spill, draw, names), _grow(high, least, spill, draw, names))
    names.append(len(names))
    return names[-1]


def _leaves(tree, rows: np.ndarray, which: np.ndarray, spill: float):
    """``leaf, rows in it`` of every leaf that a row reaches."""
    if not len(which):
        return
    if isinstance(tree, Cut):
        at = rows[which] @ tree.way
        yield from _leaves(tree.low, rows, which[at <= tree.middle + spill], spill)
        yield from _leaves(tree.high, rows, which[at >= tree.middle - spill], spill)
    else:
        yield tree, which


def _place(forests: dict[int, tuple[list, float]]):
    """Each vector once for every leaf it is in, with the list of all its leaves.

    ``forests`` has the trees and their spill by the length of vectors; a length without trees is one leaf.
    """
    def rows(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch.column(3)).to_numpy()
            for size in np.unique(lengths).tolist():
                own = batch.take(pa.array(np.flatnonzero(lengths == size)))
                units = _units(own.column(3))
                forest, spill = forests.get(size, ([-size], 0.0))
                found = [(leaf, which) for tree in forest for leaf, which in _leaves(tree, units, np.arange(len(units)), spill)]
                reached: list[list[int]] = [[] for _ in units]
                for leaf, which in found:
                    for k in which.tolist():
                        reached[k].append(leaf)
                all_leaves = pa.array([np.array(sorted(x), "<i8").tobytes() for x in reached], pa.binary())
                vectors = pa.array([u.astype("<f8").tobytes() for u in units], pa.binary())
                for leaf, which in found:
                    at = pa.array(which)
                    yield pa.RecordBatch.from_arrays(
                        [*(own.column(k).take(at) for k in range(3)), pa.array(np.full(len(which), leaf)), all_leaves.take(at), vectors.take(at)],
                        ["vec_id", "copies", "label", "leaf", "leaves", "unit"])

    return rows


def _compare(tile: pa.Table, cosine: float) -> pa.RecordBatch:
    """For each linked vector of a tile: links that no earlier leaf has counted, and the group's smallest vector."""
    ids, copies, side = (tile[c].to_numpy() for c in ("vec_id", "copies", "side"))
    units = np.frombuffer(b"".join(tile["unit"].to_pylist()), "<f8").reshape(len(ids), -1)
    leaves = [np.frombuffer(x, "<i8") for x in tile["leaves"].to_pylist()]
    leaf = tile["leaf"][0].as_py()
    left, right = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if side.any() else (np.arange(len(ids)),) * 2
    a, b = [], []
    for start in range(0, len(left), 512):
        x, y = np.nonzero(units[left[start:start + 512]] @ units[right].T >= cosine)
        a.append(left[start + x])
        b.append(right[y])
    a, b = np.concatenate([np.zeros(0, int), *a]), np.concatenate([np.zeros(0, int), *b])
    keep = a != b if side.any() else a < b
    a, b = a[keep], b[keep]
    width = max(map(len, leaves))
    table = np.array([np.pad(x, (0, width - len(x)), constant_values=-1) for x in leaves])
    new = np.ones(len(a), bool)
    for k in range(width):
        earlier = (table[a, k] >= 0) & (table[a, k] < leaf)
        new &= ~(earlier & (table[b] == table[a, k][:, None]).any(axis=1))
    links = np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(b[new], copies[a[new]], len(ids))
    group = ids.copy()
    while True:
        before = group.copy()
        np.minimum.at(group, a, before[b])
        np.minimum.at(group, b, before[a])
        if (group == before).all():
            break
    used = np.unique(np.concatenate([a, b]))
    return pa.RecordBatch.from_arrays([pa.array(ids[used]), pa.array(links[used].astype(np.int64)), pa.array(group[used])], ["vec_id", "links", "near"])


def link_vectors(spark: SparkSession, vectors: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors are compared if their labels are equal and not NULL. A vector that is NULL, zero,
    empty or has a NULL or non-finite component is linked with nothing. ``n_links`` counts other
    vectors, equal ones included; ``component_id`` is the smallest vector reachable by links.
    Vectors of different lengths are never linked.
    """
    work = Workspace(spark, "vector-forest")
    values = F.transform("embedding", lambda v: v.cast("double"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), values.alias("embedding"))
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    valid = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound)
    valid = valid.withColumn("digest", F.struct(F.xxhash64("embedding"), F.hash("embedding")))
    same = ["label", "digest"]
    heads = work.save(
        valid.groupBy(*same).agg(F.min("vec_id").alias("head"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "heads")
    total = heads.count()
    share = min(1.0, params.sampled_rows / max(1, total))
    sample = heads.where(F.pmod(F.xxhash64("head"), F.lit(1_000_000)) < int(1_000_000 * share)).orderBy("head").select("embedding").toPandas()
    names: list[int] = []
    forests, draw = {}, np.random.Generator(np.random.PCG64(params.seed))
    for size, own in sorted(sample.groupby(sample["embedding"].map(len))):
        units = _units(pa.array(own["embedding"]))
        spill = params.overlap / 2 * float(np.sqrt((2 - 2 * params.cosine) / size))
        forests[size] = [_grow(units, params.leaf_rows * share, spill, draw, names) for _ in range(params.trees)], spill

    placed = heads.select(F.col("head").alias("vec_id"), "copies", "label", "embedding").mapInArrow(
        _place(forests), "vec_id long, copies long, label long, leaf long, leaves binary, unit binary")
    tile = ["label", "leaf", "low", "high"]

    def compare(batches):
        for part in tiles.runs(batches, tile):
            yield _compare(part, params.cosine)

    pairs = tiles.in_order(tiles.pair_up(work.save(placed, "placed"), ["label", "leaf"], "vec_id", 2_048), tile)
    found = work.save(pairs.mapInArrow(compare, "vec_id long, links long, near long"), "links")
    work.release("placed")
    joined = components(work, found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")), "vectors")
    linked = (
        heads.select("head", "copies", *same).join(found.groupBy(F.col("vec_id").alias("head")).agg(F.sum("links").alias("links")), "head", "left")
        .join(joined.withColumnRenamed("node", "head"), "head", "left")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "head").alias("component_id"))
    )
    named = valid.select("vec_id", *same).join(linked, same).select("vec_id", "n_links", "component_id")
    rest = rows.select("vec_id").join(named, "vec_id", "left")
    return rest.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
