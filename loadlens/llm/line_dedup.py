"""Removing repeated lines, also those with a few words edited.

How many edits count as a repeat grows with the line. One edit changes at most two
of a line's two-word runs. So of two lines within k edits, the first 2k + 1 runs of
each, in any order that all lines share, have one in common, wherever it stands. The
order puts runs that are common in a sample of the documents last, and longer ones
first, so these runs are mostly rare. Lines are joined on them, the edit distance of
whole lines decides, and the earliest line stays.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm import words
from loadlens.llm.staging import Workspace

U = np.uint64

#: Places in a line that a run's number tells apart; later ones count as the last.
PLACES = 1 << 16
#: Entries of the table that tells how common a run is, by the last bits of its hash.
RANKS = 1 << 22
#: Ranks below this are for common runs, the others for the length of all other runs.
COMMON = 32
#: About so many documents are read to find common runs. Fewer make the job slower, not less exact.
SAMPLED_ROWS = 8_000


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with a word in them, by place; ``line_no`` starts at 0."""
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where("trim(line) <> ''").withColumn("key", F.unhex(F.md5("line")))


def _runs(hashes: np.ndarray, length: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """40-bit hashes and letters of the two-word runs from each word on; the ``last`` word of a line is one alone."""
    runs, total = hashes.copy(), length.copy()
    inside = np.ones(len(hashes), bool)
    inside[last] = False
    inside = np.flatnonzero(inside)
    runs[inside] += hashes[inside + 1] * words.CODES[1]
    total[inside] += length[inside + 1]
    return words.mix(runs) >> U(24), total


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, lengths and ends of the parts between single spaces or line breaks; the last byte is a line break."""
    stops = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate([[0], stops[:-1] + 1])
    powers = words.powers_to(len(data) + 1)
    sums = np.concatenate([np.zeros(1, U), np.cumsum(words.CODES[data] * powers.up[:len(data)], dtype=U)])
    return words.mix((sums[stops] - sums[starts]) * powers.down[starts]), stops - starts, stops


def _coded(data: np.ndarray, ends: np.ndarray, least_words: int, percent: int, ranks: np.ndarray) -> dict[str, np.ndarray]:
    """Size, parities and runs of the lines that end before the line breaks at ``ends``; the last byte is one.

    Words are the parts between single spaces. ``bits`` and ``more`` are 128 bits, of which every word flips one,
    so an edit changes two at most. ``runs`` are a line's first two-word runs by rank, of which two lines within
    the edits share one: rank, hash and place in one number. The run at the end is one word. A line with
    too few runs for that also has 0, which all such lines share. ``counts`` are the runs of each line.
    """
    hashes, length, stops = _words(data)
    last = np.searchsorted(stops, ends)
    first = np.concatenate([[0], last[:-1] + 1])
    size = last - first + 1
    flip, half = U(1) << (hashes & U(63)), hashes >> U(6) & U(1)
    bits, more = (np.bitwise_xor.reduceat(flip * (half == k), first) for k in (0, 1))

    # The longer line of a pair may have more edits than this one's own length allows.
    take = np.where(size >= least_words, 2 * np.maximum(1, size * percent // (100 - percent)) + 1, 0)
    line = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(line)) - first[line]
    runs, total = _runs(hashes, length, last)
    common = ranks[runs & U(RANKS - 1)]
    runs |= np.where(common > 0, common, np.minimum(COMMON + total, 127)).astype(U) << U(40)
    of_long = take[line] > 0
    line, place, runs = line[of_long], place[of_long], runs[of_long]
    order = np.lexsort((~runs, line))
    place, runs = place[order], runs[order]
    begin = np.cumsum(np.where(take > 0, size, 0)) - np.where(take > 0, size, 0)
    # Equal runs stay together, as each of their places counts.
    least = runs[np.minimum(begin + take - 1, begin + size - 1)[line]] if len(line) else runs
    chosen = runs >= least
    short = np.flatnonzero((take > size) & (size >= least_words))
    counts = np.bincount(line[chosen], minlength=len(size))
    packed = (runs[chosen] << U(16) | np.minimum(place[chosen], PLACES - 1).astype(U)).astype(np.int64)
    packed = np.insert(packed, np.cumsum(counts)[short], 0)
    counts[short] += 1
    return {"size": size, "bits": bits.view(np.int64), "more": more.view(np.int64), "runs": packed, "counts": counts}


def _broken(texts: pa.Array) -> pa.Array:
    """``texts`` with a line break after each."""
    nothing, line_break = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
    return pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), nothing, line_break)


def _common_runs(docs: DataFrame) -> np.ndarray:
    """For the last bits of a run's hash: 0, or a rank from 1, lower for runs that more of the sampled texts have."""
    every = max(1, -(-docs.count() // SAMPLED_ROWS))

    def counts(batches):
        for batch in batches:
            for _, data, offsets in words.slices(_broken(batch.column(0))):
                hashes, length, stops = _words(data)
                runs, _ = _runs(hashes, length, np.flatnonzero(data[stops] == 10))
                text = np.searchsorted(offsets, stops, "right").astype(U)
                # One count for each text, however often it has a run.
                slots, texts = np.unique(np.unique((runs & U(RANKS - 1)) | text << U(40)) & U(RANKS - 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(texts)], ["slot", "texts"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text")
    seen = sample.mapInArrow(counts, "slot int, texts long").groupBy("slot").agg(F.sum("texts").alias("texts"))
    top = seen.where("texts >= 4").orderBy(F.desc("texts"), "slot").limit(200_000).toPandas()
    ranks = np.zeros(RANKS, np.uint8)
    ranks[top["slot"]] = np.maximum(1, COMMON - 2 * np.log2(top["texts"].to_numpy(float))).astype(np.uint8)
    return ranks


def _code_lines(least_words: int, percent: int, ranks: np.ndarray):
    """Lines with a word in them: digest, place, and what :func:`_coded` finds."""

    def rows(batches):
        for batch in batches:
            for row, data, offsets in words.slices(_broken(batch.column(1))):
                ends = np.flatnonzero(data == 10)
                coded = _coded(data, ends, least_words, percent, ranks)
                starts = np.concatenate([[0], ends[:-1] + 1])
                doc = np.searchsorted(offsets, ends, "right") - 1
                number = np.arange(len(ends)) - np.searchsorted(ends, offsets[:-1])[doc]
                letters = np.concatenate([[0], np.cumsum((data != 32) & (data != 10))])
                full = letters[ends] > letters[starts]
                raw = data.tobytes()
                keys = [hashlib.md5(raw[a:b]).digest() for a, b in zip(starts[full].tolist(), ends[full].tolist())]
                runs = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(coded["counts"])]).astype(np.int32), coded["runs"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, pa.binary()), batch.column(0).take(pa.array(row + doc[full])), pa.array(number[full].astype(np.int32)),
                    pa.array(coded["size"][full].astype(np.int32)), pa.array(coded["bits"][full]), pa.array(coded["more"][full]), runs.filter(pa.array(full)),
                ], ["key", "doc_id", "line_no", "size", "bits", "more", "runs"])

    return rows


def _distance(a: Column, b: Column, most: Column) -> Column:
    """Words to change, add or leave out between two arrays of words; -1 if more than ``most``.

    Every different word becomes one character, beside the range that UTF-16 reserves.
    """
    def coded(words: Column, known: Column) -> Column:
        def code(word: Column) -> Column:
            at = F.array_position(known, word)
            return F.lpad(F.hex(at + F.when(at >= 0xD800, 0x800).otherwise(0)), 8, "0")

        return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-32")

    known = F.array(F.array_distinct(F.concat(a, b)))
    return F.transform(known, lambda k: F.call_function("levenshtein", coded(a, k), coded(b, k), most))[0]


def repeated_lines(spark: SparkSession, docs: DataFrame, least_words: int = 8, percent: int = 10) -> DataFrame:
    """``doc_id, line_no`` of every line of ``docs`` (``doc_id, text``) that an earlier one repeats.

    Earlier means a smaller ``doc_id``, then a smaller ``line_no``. Lines of ``least_words`` words
    or more (parts between single spaces) also count as repeated if at most ``percent`` % of the
    longer line's words, or one word, are changed, added or missing; shorter ones only if they are
    equal. Lines without text are never repeated.
    """
    if not 0 <= percent < 100:
        raise ValueError("percent must be from 0 to 99")
    work = Workspace(spark, "line-dedup")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = work.save(texts.mapInArrow(
        _code_lines(least_words, percent, _common_runs(texts)), "key binary, doc_id long, line_no int, size int, bits long, more long, runs array<long>"), "lines")
    distinct = work.save(lines.groupBy("key").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies"), *[F.min(c).alias(c) for c in ("size", "bits", "more")]), "distinct")

    # Only runs that different lines share go on, so most are shuffled once, as two numbers.
    at, run, line = F.col("run") % PLACES, Window.partitionBy("run"), F.xxhash64("key").alias("line")
    runs = lines.select(line, F.explode("runs").alias("run")).select("line", (F.col("run") - at).alias("run"), at.alias("at"))
    shared = runs.withColumn("low", F.min("line").over(run)).withColumn("high", F.max("line").over(run)).where("low <> high")
    shared = work.save(shared.groupBy("run", "line").agg(F.min("at").alias("low"), F.max("at").alias("high")), "shared")
    work.release()
    places = shared.join(distinct.select(line, "key", "first", "size", "bits", "more"), "line")
    places = work.save(places.select("run", "key", "first", "size", "bits", "more", "low", "high"), "places")
    work.release("shared")

    def most(a: Column | str, b: Column | str) -> Column:
        return F.greatest(F.lit(1), F.floor(F.greatest(a, b) * percent / 100)).cast("int")

    def partners(table: DataFrame) -> DataFrame:
        return table.select("run", *[F.col(name).alias(f"other_{name}") for name in table.columns if name != "run"])

    # Edits move a run by as many places at most.
    edits = most("size", "other_size")
    flipped = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) + F.bit_count(F.col("more").bitwiseXOR(F.col("other_more")))
    alike = (
        (F.abs(F.col("size") - F.col("other_size")) <= edits) & (flipped <= 2 * edits)
        & (F.col("low") - F.col("other_high") <= edits) & (F.col("other_low") - F.col("high") <= edits)
    )
    others = partners(places)
    same_run = places["run"] == others["run"]
    places = work.save(places.join(others, same_run & (F.col("key") != F.col("other_key")) & alike, "left_semi"), "alike")
    work.release("places")
    near = work.lookup(places.select("key", "first.*").distinct(), "near")
    texts = work.save(_lines(docs).join(near, ["key", "doc_id", "line_no"]).select("key", "line").dropDuplicates(["key"]), "texts")
    work.release()

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The later lines of those ``pairs`` that are within the edits."""
        sides = [texts.select(F.col("key").alias(key), F.col("line").alias(line)) for key, line in (("key", "a"), ("other_key", "b"))]
        both = pairs.distinct().join(sides[0], "key").join(sides[1], "other_key").select("key", F.split("a", " ").alias("a"), F.split("b", " ").alias("b"))
        return work.save(both.where(_distance(F.col("a"), F.col("b"), most(F.size("a"), F.size("b"))) >= 0).select("key").distinct(), name)

    # Most copies are close to the earliest line with one of their runs; only the others are compared with all earlier ones.
    others, close = partners(places), (F.col("other_first") < F.col("first")) & alike
    earliest = places.groupBy("run").agg(F.min(F.struct("first", "key", "size", "bits", "more", "low", "high")).alias("e")).select("run", "e.*")
    found = confirmed(places.join(work.lookup(partners(earliest), "earliest"), "run").where(close).select("key", "other_key"), "found")
    work.release()
    rest = places.join(found, "key", "left_anti").join(others, "run").where(close).select("key", "other_key")
    found = found.union(confirmed(rest, "rest")).withColumn("near", F.lit(True))
    gone = distinct.join(found, "key", "left").where("near OR copies > 1").select("key", "first", F.coalesce("near", F.lit(False)).alias("near"))
    return lines.join(gone, "key").where("near OR struct(doc_id, line_no) > first").select("doc_id", "line_no")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, least_words: int = 8, percent: int = 10) -> DataFrame:
    """``doc_id, n_lines, removed_lines`` for every document: how many lines it has and which of them go.

    A NULL text has no lines. Rows of equal ``doc_id`` are taken as one document's copies.
    """
    removed = repeated_lines(spark, docs, least_words, percent).groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("removed_lines"))
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.size(F.split("text", "\n")).cast("long"), F.lit(0)).alias("n_lines"))
    counted = counted.withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
    return counted.join(removed, "doc_id", "left").withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))


def without_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` with the ``removed_lines`` of :func:`deduplicate_lines` taken out of their texts."""
    kept = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains(F.coalesce("removed_lines", F.array().cast("array<int>")), k))
    lines = removed.select("doc_id", "removed_lines").dropDuplicates(["doc_id"])
    return docs.drop("removed_lines").join(lines, "doc_id", "left").withColumn("text", F.array_join(kept, "\n")).select(*docs.columns)
