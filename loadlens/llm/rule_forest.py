"""Quality rules whose limits nobody sets by hand: an isolation forest over rule statistics.

Each document gets the counts that hand-written quality rules look at. Random
splits of these figures part an unusual document from the others after few steps,
so a short path through the trees marks it. How short is too short comes from
labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import words
from loadlens.llm.staging import Workspace, expect_long_texts

U = np.uint64
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks"]
_LINES = words.byte_classes(b"\n")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
#: Figures that trees split on: a word's mean length, and the symbols and marks to a word.
RATES = 3


@dataclass(frozen=True)
class ForestParams:
    """``trees`` of ``tree_rows`` documents each, drawn from about ``sampled_rows``.

    ``least_words`` and ``most_repeated`` (percent of the words) are the base rules; ``spare`` is the
    share of good labelled documents that the limit may drop at most.
    """

    trees: int = 200
    tree_rows: int = 128
    sampled_rows: int = 20_000
    least_words: int = 50
    most_repeated: int = 50
    spare: float = 0.002
    seed: int = 3


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of :data:`COUNTS` for each text."""
    many = len(offsets) - 1
    found, lines = words.split(data, offsets, words.SPACED, lower=False), words.split(data, offsets, _LINES, lower=False)
    text, size = np.repeat(np.arange(many), np.diff(found.bounds)), np.diff(found.bounds)

    def within(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[offsets[1:]] - total[offsets[:-1]]

    first_of = words.mix(np.arange(many, dtype=U) + U(1))
    h = found.hashes
    three = words.mix(words.mix(h[:-2] * U(3) + U(1)) + words.mix(h[1:-1] * U(5) + U(2)) * U(7) + h[2:] * U(11)) if len(h) > 2 else h[:0]
    whole = text[2:] == text[:-2]
    at = np.flatnonzero(whole)
    _, back, times = np.unique(three[at] ^ first_of[text[at]], return_inverse=True, return_counts=True)
    again = at[times[back] > 1]
    repeated = np.zeros(len(h), bool)
    for step in range(3):
        repeated[again + step] = True

    own = np.repeat(np.arange(many), np.diff(lines.bounds))
    spoken = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    _, kept = np.unique(lines.hashes[spoken] ^ first_of[own[spoken]], return_index=True)
    n_lines = np.bincount(own[spoken], minlength=many)
    return np.stack([
        size, within((words.SPACED[data] != 0) & ((data & 0xC0) != 0x80)), within(_SYMBOL[data]), n_lines - np.bincount(own[spoken][kept], minlength=many),
        np.bincount(text[repeated], minlength=many), within(_MARK[data]),
    ], axis=1).astype(np.int64)


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and :data:`COUNTS` for every row of ``docs`` (``doc_id, text``); a NULL text counts as empty.

    Words are parts between ASCII white space, lines parts between line breaks; only lines with a word
    count. A line is a duplicate if an earlier one is equal, a word is repeated if it stands in a run of
    three words that the text has twice or more.
    """
    expect_long_texts(docs.sparkSession)

    def rows(batches):
        for batch in batches:
            parts = [_counts(data, offsets) for _, data, offsets in words.slices(batch.column(1))]
            if parts:
                table = np.concatenate(parts)
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(table[:, k]) for k in range(len(COUNTS)))], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)]))


def _rates(batch: pa.RecordBatch) -> np.ndarray:
    """The figures of each document; repeated words and lines are left to the base rules."""
    n = {c: batch.column(batch.schema.get_field_index(c)).to_numpy().astype(float) for c in COUNTS}
    return np.stack([n["word_chars"], n["n_symbols"], n["n_marks"]], axis=1) / np.maximum(n["n_words"], 1)[:, None]


def _mean_path(rows: int) -> float:
    """Steps that part one of ``rows`` from the others in a random tree, on average."""
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else float(rows == 2)


def _tree(rows: np.ndarray, depth: int, draw: np.random.Generator):
    """``figure, limit, tree up to it, tree above it``, or the length of the path that ends here."""
    open_ = np.flatnonzero(rows.max(axis=0) > rows.min(axis=0)) if len(rows) > 1 and depth < 12 else ()
    if not len(open_):
        return depth + _mean_path(len(rows))
    k = int(draw.choice(open_))
    limit = draw.uniform(rows[:, k].min(), rows[:, k].max())
    low = rows[:, k] <= limit
    return k, limit, _tree(rows[low], depth + 1, draw), _tree(rows[~low], depth + 1, draw)


def _paths(tree, rows: np.ndarray, which: np.ndarray, out: np.ndarray) -> None:
    if not isinstance(tree, tuple):
        out[which] += tree
    elif len(which):
        k, limit, low, high = tree
        up = rows[which, k] <= limit
        _paths(low, rows, which[up], out)
        _paths(high, rows, which[~up], out)


def with_anomaly(stats: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """``stats``, as :func:`rule_statistics` gives them, with ``anomaly``: near 1 for unusual documents, below 0.5 for usual ones.

    The trees are grown from documents that pass the base rules.
    """
    usable = stats.where(~base_failed(params))
    share = min(1.0, params.sampled_rows / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)).orderBy("doc_id", *COUNTS).toArrow()
    rates = np.concatenate([np.zeros((0, RATES)), *map(_rates, sample.to_batches())])
    draw = np.random.Generator(np.random.PCG64(params.seed))
    size = min(params.tree_rows, len(rates))
    forest = [_tree(rates[draw.choice(len(rates), size, replace=False)], 0, draw) for _ in range(params.trees if size > 1 else 0)]

    def rows(batches):
        for batch in batches:
            table, path = _rates(batch), np.zeros(batch.num_rows)
            for tree in forest:
                _paths(tree, table, np.arange(len(table)), path)
            score = 2 ** -(path / len(forest) / _mean_path(size)) if forest else np.zeros(len(path))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "anomaly"])

    return stats.mapInArrow(rows, stats.select("*", F.lit(0.0).alias("anomaly")).schema)


def base_failed(params: ForestParams = ForestParams()) -> Column:
    """Too few words, or too many of them repeated."""
    return (F.col("n_words") < params.least_words) | (100 * F.col("n_repeat_words") > params.most_repeated * F.col("n_words"))


def anomaly_limit(scored: DataFrame, labels: DataFrame, spare: float = 0.002) -> float:
    """The ``anomaly`` from which documents go, by all ``labels`` (``doc_id, quality``: 1 good, 0 bad).

    Of the limits that drop at most ``spare`` of the good documents, the one that tells both kinds
    apart best; over 1, so that all stay, if a kind has no labels or no limit helps.
    """
    steps = 2_000
    marked = scored.select("doc_id", F.ceil(F.col("anomaly") * steps).cast("int").alias("step")).join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
    counts = np.zeros((2, steps + 2))
    for r in marked.groupBy("quality", "step").count().collect():
        counts[int(r["quality"]), r["step"]] += r["count"]
    if not counts.sum(axis=1).all():
        return 2.0
    dropped = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] / counts.sum(axis=1, keepdims=True)
    gain = np.where(dropped[1] <= spare, dropped[0] - dropped[1], -1)
    best = np.flatnonzero(gain == gain.max())
    return (float(best[len(best) // 2]) - 1) / steps if gain.max() > 0 else 2.0


def judge_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """``doc_id``, :data:`COUNTS`, ``anomaly``, ``base_failed`` and ``kept`` for every row of ``docs`` (``doc_id, text``).

    A document is kept if it passes the base rules and is not too unusual. A NULL or empty text fails
    the base rules. Rows that repeat a ``doc_id`` are judged one by one.
    """
    stats = Workspace(spark, "rule-forest").save(rule_statistics(docs), "statistics")
    scored = with_anomaly(stats, params)
    failed = base_failed(params)
    limit = anomaly_limit(scored.where(~failed), labels, params.spare)
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))
