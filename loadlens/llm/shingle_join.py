"""Self-join of documents on the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets are one class from the start. Two sets of a given
similarity must share one of their first few n-grams in any common order, so
classes that share none are never compared. Those that share one meet in tiles
of similar set sizes, where the differing bits of their hashed bitmaps bound the
overlap from above; pairs within the bound are decided by intersecting the
sorted n-gram arrays.

The result needs connected groups, not every pair. So the tiles of each
set's smallest hashes are compared first, and the comparison of all others skips pairs that
are connected by then. No pair is skipped otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm import tiles, words
from loadlens.llm.components import components
from loadlens.llm.staging import Workspace

U = np.uint64
BITS = 2048


@dataclass(frozen=True)
class JoinParams:
    """``percent``: least similarity; ``n``: words in an n-gram.

    ``sampled_rows`` documents at most are read to find common n-grams, which
    are then compared last; the tiles of the ``early``
    smallest hashes of each set are compared first. Both change the speed only. ``tile_rows`` bounds the rows of a tile.
    """

    percent: int = 80
    n: int = 5
    sampled_rows: int = 20_000
    tile_rows: int = 2_048
    early: int = 2


def ngram_hashes(found: words.Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of each text and their bounds; a text of fewer words is one n-gram."""
    h, bounds = found.hashes, found.bounds
    count = np.diff(bounds)
    grams = np.where(count >= n, count - n + 1, (count > 0).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(grams)])
    first = np.repeat(bounds[:-1] - ends[:-1], grams) + np.arange(ends[-1])
    size = np.repeat(np.minimum(count, n), grams)
    padded = np.concatenate([h, np.zeros(n, U)])
    out = size.astype(U)
    for k in range(n):
        word = padded[first + k]
        out = words.mix(out * U(0x9E3779B97F4A7C15) + np.where(size > k, word, U(0)))
    return out, ends


def ngram_sets(column: pa.Array, n: int):
    """``row, sorted distinct n-gram hashes`` of every text."""
    for first, data, offsets in words.slices(column):
        hashes, ends = ngram_hashes(words.split(data, offsets, words.SPACED), n)
        for i in range(len(ends) - 1):
            own = np.sort(hashes[ends[i]:ends[i + 1]])
            if len(own) > 1:
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            yield first + i, own


def _common(docs: DataFrame, params: JoinParams) -> tuple[np.ndarray, np.ndarray]:
    """N-grams in several of a bounded sample of documents, with their counts."""
    rows = docs.count()
    every = max(1, -(-rows // params.sampled_rows))

    def counts(batches):
        seen: list[np.ndarray] = []
        for batch in batches:
            seen += [own for _, own in ngram_sets(batch.column(0), params.n)]
        if seen:
            key, count = np.unique(np.concatenate(seen), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(count)], ["gram", "texts"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text")
    top = (
        sample.mapInArrow(counts, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
        .where("texts >= 4").orderBy(F.desc("texts"), "gram").limit(100_000).toPandas().sort_values("gram")
    )
    keys = top["gram"].to_numpy(np.int64).view(U)
    order = np.argsort(keys)
    return keys[order], top["texts"].to_numpy(np.int64)[order]


def _describe(params: JoinParams, keys: np.ndarray, counts: np.ndarray):
    """Size, set hash, leading n-grams and bitmap of every document."""

    def leading(own: np.ndarray) -> np.ndarray:
        take = len(own) - -(-params.percent * len(own) // 100) + 1 if len(own) else 0
        if not len(keys) or not take:
            return own[:take]
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        often = np.where(keys[at] == own, counts[at], 0)
        rare = own[often == 0]
        return rare[:take] if len(rare) >= take else own[np.argsort(often, kind="stable")[:take]]

    def lists(parts: list[np.ndarray]) -> pa.ListArray:
        ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *parts])))

    def rows(batches):
        for batch in batches:
            size, digest, second, lead, least, bitmap = [], [], [], [], [], []
            for _, own in ngram_sets(batch.column(1), params.n):
                size.append(len(own))
                digest.append(int(own.sum(dtype=U).view(np.int64)))
                second.append(int(words.mix(own).sum(dtype=U).view(np.int64)))
                lead.append(leading(own).view(np.int64))
                least.append(own[:params.early].view(np.int64))
                bitmap.append(_bitmap(own, BITS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(digest, pa.int64()), pa.array(second, pa.int64()),
                 lists(lead), lists(least), pa.array(bitmap, pa.binary())],
                ["doc_id", "size", "digest", "second", "lead", "least", "bitmap"])

    return rows


def _arrays(work: Workspace, docs: DataFrame, wanted: DataFrame, name: str, n: int) -> DataFrame:
    """``doc_id, size, grams, wide`` of the documents in ``wanted`` alone, as they take more room than the texts.

    ``grams`` are the sorted n-grams; ``wide`` is a bitmap with several bits for each, which tells long texts apart.
    """
    def rows(batches):
        for batch in batches:
            sets = [own for _, own in ngram_sets(batch.column(1), n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary()), pa.array([_bitmap(x, 4 * len(x)) for x in sets], pa.binary())],
                ["doc_id", "size", "grams", "wide"])

    ids = work.lookup(wanted.select("doc_id").distinct(), name)
    return docs.join(ids, "doc_id", "left_semi").mapInArrow(rows, "doc_id long, size long, grams binary, wide binary")


def _bitmap(grams: np.ndarray, least: int) -> bytes:
    """A bit for each n-gram's hash, in a power of two of :data:`BITS` and ``least`` bits or more."""
    bits = np.zeros(1 << (max(BITS, least) - 1).bit_length(), bool)
    bits[grams & U(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def _links(work: Workspace, docs: DataFrame, pairs: DataFrame, params: JoinParams) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough: by wide bitmaps first, then by exact intersection."""

    def decided(pairs: DataFrame, column: str, similar) -> DataFrame:
        def rows(batches):
            for batch in batches:
                sides = ([np.frombuffer(x.as_buffer(), U) for x in batch.column(k)] for k in (2, 3))
                keep = [similar(x, y, total) for x, y, total in zip(*sides, batch.column(4).to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

        side = lambda key, name: arrays.select(F.col("doc_id").alias(key), F.col(column).alias(name), F.col("size").alias(f"{name}_size"))
        both = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y", F.col("x_size") + F.col("y_size"))
        return both.mapInArrow(rows, "a long, b long")

    def possible(x: np.ndarray, y: np.ndarray, total: int) -> bool:
        while len(x) != len(y):
            x, y = (x, y) if len(x) > len(y) else (y, x)
            x = x[:len(x) // 2] | x[len(x) // 2:]
        differ = int(np.bitwise_count(x ^ y).sum())
        return 100 * (total - differ) >= percent * (total + differ)

    percent = params.percent
    pairs = work.lookup(pairs, "late-pairs")
    arrays = work.save(_arrays(work, docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "late-documents", params.n), "late-arrays")
    work.release()
    near = work.lookup(decided(pairs, "wide", possible), "near-pairs")
    work.release()
    return decided(near, "grams", lambda x, y, _: _similar(x, y, percent))


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate([x, y]))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def _compare(tile: pa.Table, percent: int, exact: bool) -> tuple[list[int], list[int]]:
    """Pairs of a tile that are not connected and may be similar; with ``exact``, links that connect all similar ones."""
    size, ids, group, side = (tile[c].to_numpy() for c in ("size", "doc_id", "component", "side"))
    bits = np.frombuffer(b"".join(tile["bitmap"].to_pylist()), U).reshape(len(ids), -1)
    group, two_sided = group.copy(), side.any()
    labels, counts = np.unique(group, return_counts=True)
    largest = labels[counts.argmax()]
    grams = [np.frombuffer(x.as_buffer(), U) for x in tile["grams"].combine_chunks()] if exact else []
    left, right = [], []
    for i in np.flatnonzero(group != largest) if not exact else range(len(ids)):
        other = group != group[i]
        if two_sided:
            other &= side != side[i]
        near = np.flatnonzero(other & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])))
        differ = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
        total = size[near] + size[i]
        near = near[100 * (total - differ) >= percent * (total + differ)]
        for j in near:
            if not exact:
                left.append(int(min(ids[i], ids[j])))
                right.append(int(max(ids[i], ids[j])))
            elif group[i] != group[j] and _similar(grams[i], grams[j], percent):
                left.append(int(ids[i]))
                right.append(int(ids[j]))
                group[group == group[j]] = group[i]
    return left, right


TILE = ["gram", "low", "mine", "high", "other"]


def _meet(rows: DataFrame, percent: int, exact: bool) -> DataFrame:
    def links(batches):
        for tile in tiles.runs(batches, TILE):
            a, b = _compare(tile, percent, exact)
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return tiles.in_order(rows, TILE).mapInArrow(links, "a long, b long").distinct()


def _tiles(shared: DataFrame, params: JoinParams) -> DataFrame:
    """Each row of ``shared`` once for every tile it is in.

    The rows with one common n-gram are a tile. If they are many, they are banded by set size so
    that similar sets are in the same or in neighbouring bands; a large band is cut into blocks,
    and each two blocks are a tile.
    """
    zeros = [F.lit(0).alias("side"), *[F.lit(0).cast("long").alias(c) for c in TILE[1:]]]
    small = shared.where(F.col("n") <= params.tile_rows).select("gram", "doc_id", "size", "component", *zeros)
    shared = shared.where(F.col("n") > params.tile_rows)
    band = F.floor(F.log("size") / F.log(F.lit(100 / params.percent)))
    blocks = shared.withColumn("band", band)
    count = blocks.groupBy("gram", "band").agg(F.ceil(F.count("*") / params.tile_rows).alias("blocks"))
    blocks = blocks.join(count, ["gram", "band"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    above = count.select("gram", (F.col("band") - 1).alias("band"), F.col("blocks").alias("above"))
    below = count.select("gram", (F.col("band") + 1).alias("band"), F.col("blocks").alias("below"))
    spread = blocks.join(above, ["gram", "band"], "left").join(below, ["gram", "band"], "left")
    tile = lambda side, low, mine, high, other: F.struct(
        F.lit(side).alias("side"), low.alias("low"), mine.cast("long").alias("mine"), high.alias("high"), other.cast("long").alias("other"))
    span = lambda start, n: F.when(n > start, F.sequence(start.cast("long"), n.cast("long") - 1)).otherwise(F.array().cast("array<long>"))
    b, k, zero = F.col("band"), F.col("block"), F.lit(0)
    own = F.concat(
        F.transform(span(k, F.col("blocks")), lambda o: tile(0, b, k, b, o)),
        F.transform(span(zero, k), lambda o: tile(1, b, o, b, k)),
        F.transform(span(zero, F.coalesce("above", zero)), lambda o: tile(0, b, k, b + 1, o)),
        F.transform(span(zero, F.coalesce("below", zero)), lambda o: tile(1, b - 1, o, b, k)),
    )
    cut = spread.select("gram", "doc_id", "size", "component", F.explode(own).alias("tile"))
    return small.union(cut.select("gram", "doc_id", "size", "component", "tile.*"))


def similar_documents(spark: SparkSession, docs: DataFrame, params: JoinParams = JoinParams(), work: Workspace | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``, other columns ignored).

    ``component_id`` is the smallest ``doc_id`` reachable by similar pairs, the document itself
    included. A NULL text or one without words has no n-grams and is linked with nothing. Rows
    that repeat a ``doc_id`` each give a row; a NULL ``doc_id`` is never linked. The result is
    read from tables in ``work``, which a caller may close after using it.
    """
    work = work or Workspace(spark, "shingle-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keys, counts = _common(docs, params)
    sets = work.save(docs.mapInArrow(
        _describe(params, keys, counts), "doc_id long, size long, digest long, second long, lead array<long>, least array<long>, bitmap binary"), "sets")

    same = ["digest", "second", "size"]
    filled = sets.where("size > 0 AND doc_id IS NOT NULL")
    classes = work.save(filled.groupBy(*same).agg(F.min("doc_id").alias("class")), "classes")
    heads = filled.join(classes.select(F.col("class").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", *same])

    def crowded(column: str) -> DataFrame:
        grams = heads.select(F.explode(column).alias("gram"), "doc_id", "size")
        return grams.withColumn("n", F.count("*").over(Window.partitionBy("gram"))).where("n > 1")

    shared = work.save(crowded("lead"), "shared")
    work.release()
    bitmaps = heads.select("doc_id", "bitmap")

    # Similar sets mostly agree in their smallest hashes, so these connect nearly all there is to connect.
    early = work.lookup(_tiles(crowded("least").withColumn("component", F.col("doc_id")), params), "early-tiles")
    arrays = _arrays(work, docs, early, "early-documents", params.n).drop("size", "wide").join(bitmaps, "doc_id")
    first = work.save(_meet(arrays.join(early, "doc_id"), params.percent, True), "early-links")
    work.release()
    linked = components(work, first, "early")
    placed = (
        shared.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("gram")
    late = _tiles(placed.join(mixed, "gram", "left_semi"), params).join(bitmaps, "doc_id")
    second = work.save(_links(work, docs, _meet(late, params.percent, False), params), "late-links")
    work.release("late-arrays", "shared")
    joined = components(work, first.union(second), "classes-linked").withColumnRenamed("node", "class")
    named = work.save(
        classes.join(joined, "class", "left").select(*same, F.coalesce("component", "class").alias("component")), "named")
    return sets.join(named, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
