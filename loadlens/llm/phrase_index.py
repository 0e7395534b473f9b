"""A positional inverted index of a corpus, and phrase search in it.

The index is a table of segments. A segment covers some whole documents and
holds, for each of their terms, the sorted positions of that term. A phrase is
found by taking the positions of its rarest term and keeping those that agree,
shifted by the terms' distance, with the positions of the next rarer terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import words
from loadlens.llm.staging import Workspace

U = np.uint64
#: Positions left free after each document. Matches reach less than half of it, so none goes from one document into the next.
GAP = 1024
SEGMENT_BYTES = 1 << 20
#: Bytes of phrases that are searched for in one pass over the index.
PASS_BYTES = 16 << 20
INDEX = "docs binary, bounds binary, terms binary, ends binary, positions binary"
MATCH = "array<struct<item_id:long,start:int,length:int>>"


def build_index(docs: DataFrame) -> DataFrame:
    """Segments of the whole texts of ``docs`` (``doc_id, text``). Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased."""

    def rows(batches):
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in words.slices(batch.column(1), SEGMENT_BYTES):
                found = words.split(data, offsets, words.ALPHANUMERIC)
                count = np.diff(found.bounds)
                place = np.arange(len(found.hashes)) + GAP * np.repeat(np.arange(len(count)), count)
                order = np.argsort(found.hashes, kind="stable")
                terms, starts = np.unique(found.hashes[order], return_index=True)
                ends = np.append(starts[1:], len(order))
                own = pa.array(ids.slice(first, len(count)).to_pylist(), pa.int64())
                with_ids = np.stack([own.fill_null(0).to_numpy(), own.is_valid().to_numpy(zero_copy_only=False)])
                columns = [with_ids.astype("<i8"), found.bounds.astype("<i4"), terms.astype("<u8"), ends.astype("<i4"), place[order].astype("<i4")]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["docs", "bounds", "terms", "ends", "positions"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, INDEX)


@dataclass
class Phrases:
    """Different phrases as rows of term hashes, with their lengths and the items each occurs in."""

    terms: np.ndarray
    length: np.ndarray
    phrase: np.ndarray
    item: np.ndarray


def phrases(texts: pa.Array, items: np.ndarray, window: int) -> Phrases:
    """All runs of ``window`` words of each text; a shorter text is one phrase."""
    terms, length, item = [np.zeros((0, window), U)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, data, offsets in words.slices(texts):
        found = words.split(data, offsets, words.ALPHANUMERIC)
        for k, (start, end) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
            own = found.hashes[start:end]
            if 0 < len(own) < window:
                own = np.append(own, np.zeros(window - len(own), U))
            if len(own):
                rows = np.lib.stride_tricks.sliding_window_view(own, window)
                terms.append(rows)
                length.append(np.full(len(rows), min(window, end - start)))
                item.append(np.full(len(rows), items[first + k]))
    distinct, back = np.unique(np.concatenate(terms), axis=0, return_inverse=True)
    size = np.zeros(len(distinct), np.int64)
    size[back.reshape(-1)] = np.concatenate(length)
    pairs = np.unique(np.stack([back.reshape(-1), np.concatenate(item)], axis=1), axis=0)
    return Phrases(distinct, size, pairs[:, 0], pairs[:, 1])


def _search(terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, wanted: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases and the positions they start at in one segment."""
    if not len(terms) or not len(wanted.terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = ends.astype(np.int64)
    starts = np.append(0, ends[:-1])
    rank = np.minimum(np.searchsorted(terms, wanted.terms), len(terms) - 1)
    used = np.arange(wanted.terms.shape[1]) < wanted.length[:, None]
    count = np.where(used, np.where(terms[rank] == wanted.terms, (ends - starts)[rank], 0), np.iinfo(np.int64).max)
    able = np.flatnonzero(count.min(axis=1) > 0)
    order = np.argsort(count[able], axis=1, kind="stable")
    keys = np.repeat(np.arange(len(terms)), ends - starts) << 32 | positions
    rarest = order[:, 0]
    anchor = rank[able, rarest]
    times = (ends - starts)[anchor]
    phrase = np.repeat(np.arange(len(able)), times)
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    at = positions[np.repeat(starts[anchor], times) + within].astype(np.int64) - np.repeat(rarest, times)
    for k in range(1, order.shape[1]):
        offset = order[phrase, k]
        open_ = offset < wanted.length[able[phrase]]
        key = (rank[able[phrase], offset].astype(np.int64) << 32) + at + offset
        near = np.minimum(np.searchsorted(keys, key - slop), len(keys) - 1)
        keep = ~open_ | (np.abs(keys[near] - key) <= slop)
        phrase, at = phrase[keep], at[keep]
    return able[phrase], at


def _matches(wanted: Phrases, slop: int):
    """A row for each document of each segment, with the merged runs of matching words of every item."""
    first = np.searchsorted(wanted.phrase, np.arange(len(wanted.terms) + 1))

    def rows(batches):
        for batch in batches:
            for segment in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                docs = np.frombuffer(segment["docs"], "<i8").reshape(2, -1)
                bounds, ends, positions = (np.frombuffer(segment[c], "<i4") for c in ("bounds", "ends", "positions"))
                phrase, at = _search(np.frombuffer(segment["terms"], "<u8"), ends, positions, wanted, slop)
                many = first[phrase + 1] - first[phrase]
                item = wanted.item[np.repeat(first[phrase], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
                at, length = np.repeat(at, many), np.repeat(wanted.length[phrase], many)
                starts = bounds[:-1] + GAP * np.arange(len(bounds) - 1)
                # Words that are out of place can put a match's start just before the document.
                doc = np.searchsorted(starts - GAP // 2, at, "right") - 1
                end = np.minimum(at - starts[doc] + length, np.diff(bounds)[doc])
                at = np.maximum(at, starts[doc])
                length = end - (at - starts[doc])
                order = np.lexsort([at, item, doc])
                found: list[list[dict]] = [[] for _ in starts]
                for d, i, start, n in zip(doc[order].tolist(), item[order].tolist(), (at - starts[doc])[order].tolist(), length[order].tolist()):
                    runs = found[d]
                    if runs and runs[-1]["item_id"] == i and start <= runs[-1]["start"] + runs[-1]["length"]:
                        runs[-1]["length"] = max(runs[-1]["length"], start + n - runs[-1]["start"])
                    else:
                        runs.append({"item_id": i, "start": start, "length": n})
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(starts), segment["segment"])), pa.array(np.arange(len(starts))), pa.array(docs[0], mask=docs[1] == 0), pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32())]))),
                ], ["segment", "place", "doc_id", "n_words", "matches"])

    return rows


def find_phrases(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, pass_bytes: int = PASS_BYTES, work: Workspace | None = None) -> DataFrame:
    """``doc_id, n_words, matches`` for every row of ``docs``: where runs of ``window`` words of ``items`` occur in it.

    ``items`` has ``item_id`` and ``text``. An item of fewer words is one phrase; one without
    words, a NULL text or a NULL ``item_id`` matches nothing. A match is an item, the first
    matching word and the number of words, overlapping matches merged. With ``slop``,
    words may stand that far from their place beside the rarest one: a proximity search. Texts
    without words have no matches. Rows that repeat a ``doc_id`` each give a row. The index is
    in ``work``, which a caller may close after using the result.
    """
    if slop < 0 or window < 1 or window + slop >= GAP // 2:
        raise ValueError(f"window and slop must be below {GAP // 2} together")
    work = work or Workspace(spark, "phrase-index")
    index = work.save(build_index(docs).withColumn("segment", F.monotonically_increasing_id()), "segments")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    passes = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes))
    found = []
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toPandas()
        wanted = phrases(pa.array(own["text"], pa.string()), own["item_id"].to_numpy(np.int64), window)
        found.append(index.mapInArrow(_matches(wanted, slop), f"segment long, place long, doc_id long, n_words long, matches {MATCH}"))
    if passes == 1:
        return found[0].select("doc_id", "n_words", "matches")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("matches"))).alias("matches")
    ).select("doc_id", "n_words", "matches")


def covered(matches: Column) -> Column:
    """Words inside any match."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))

    def add(seen: Column, m: Column) -> Column:
        end = F.greatest(seen["end"], m["start"] + m["length"])
        return F.struct(end.alias("end"), (seen["words"] + end - F.greatest(seen["end"], F.least(m["start"], end))).alias("words"))

    by_start = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["length"].alias("length"))))
    return F.aggregate(by_start, start, add, lambda seen: seen["words"])


def matched_items(matches: Column) -> Column:
    """Different items among the matches, as strings in order."""
    return F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item_id"].cast("string"))))
