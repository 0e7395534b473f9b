"""Document quality from random-indexing word vectors and a small network.

Every word has a fixed sparse random vector; a word's context vector is the sum
of its neighbours' random vectors over the training texts. The mean context
vector of a document goes through a network of two layers, and one temperature,
fitted on rows kept apart from the network's training, calibrates its
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm import words
from loadlens.llm.staging import expect_long_texts

U = np.uint64
#: Words are runs of lower-case letters and non-ASCII characters, of capitals, of digits, or of symbols.
RUNS = words.byte_classes(
    b" \t\n\v\f\r", capitals=bytes(range(65, 91)), digits=bytes(range(48, 58)),
    symbols=bytes(b for b in range(33, 127) if not chr(b).isalnum()))


@dataclass(frozen=True)
class QualityParams:
    """``sampled_rows``: about how many labelled rows are read to fit the model.

    ``size``: length of a word's vector; ``words``: most words with a vector of their own;
    ``window``: neighbours on each side; ``hidden``: units of the first layer.
    """

    sampled_rows: int = 12_000
    size: int = 32
    words: int = 60_000
    window: int = 2
    hidden: int = 24
    epochs: int = 60
    seed: int = 11


@dataclass
class QualityModel:
    keys: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float


#: What a word becomes that repeats one of the two before it.
REPEATED = U(1)


def _split(data: np.ndarray, offsets: np.ndarray) -> words.Words:
    found = words.split(data, offsets, RUNS, lower=False)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(found.bounds))
    again = np.zeros(len(text), bool)
    for step in (1, 2):
        again[step:] |= (found.hashes[step:] == found.hashes[:-step]) & (text[step:] == text[:-step])
    found.hashes[again] = REPEATED
    return found


def _random_vectors(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sparse vectors of +1 and -1, a function of the word's hash alone."""
    out = np.zeros((len(hashes), size), np.float32)
    for k in range(4):
        draw = words.mix(hashes + U(k + 1))
        out[np.arange(len(hashes)), (draw % U(size)).astype(np.int64)] += np.where(draw >> U(63), 1, -1)
    return out


def _shapes(found: words.Words) -> np.ndarray:
    """What stands in for a word without a vector: the class of its first byte and its length, up to 8 bytes and over."""
    length = np.minimum(found.ends - found.starts, 9).astype(U)
    return words.mix(RUNS[found.data[found.starts]].astype(U) * U(16) + length)


def _rows_of(found: words.Words, keys: np.ndarray) -> np.ndarray:
    """Each word's row in the sorted ``keys``; its shape's where it has none; the last row where neither has."""
    def look(h):
        at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
        return at, keys[at] == h

    at, known = look(found.hashes)
    rest = np.flatnonzero(~known)
    shape, also = look(_shapes(found)[rest])
    at[rest] = np.where(also, shape, len(keys))
    return at


def _features(column: pa.Array, keys: np.ndarray, vectors: np.ndarray):
    """``first row, features``: the mean vector, its length, and the logarithm of the number of words."""
    for first, data, offsets in words.slices(column):
        found = _split(data, offsets)
        n = np.diff(found.bounds)[:, None]
        mean = np.zeros((len(n), vectors.shape[1]))
        filled = np.flatnonzero(n)
        if len(filled):
            mean[filled] = np.add.reduceat(vectors[_rows_of(found, keys)], found.bounds[filled], axis=0) / n[filled]
        yield first, np.concatenate([mean, np.linalg.norm(mean, axis=1, keepdims=True), np.log1p(n)], axis=1)


def _logits(model_layers: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    w, b, v, c = model_layers
    return np.tanh(x @ w + b) @ v + c


def _train(x: np.ndarray, y: np.ndarray, params: QualityParams) -> list[np.ndarray]:
    """Two layers fitted by Adam on the cross-entropy."""
    draw = np.random.Generator(np.random.PCG64(params.seed))
    layers = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], params.hidden)), np.zeros(params.hidden),
              draw.normal(0, params.hidden ** -0.5, params.hidden), np.zeros(())]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    step = 0
    for _ in range(params.epochs):
        for part in np.array_split(draw.permutation(len(x)), max(1, len(x) // 128)):
            own, hidden = x[part], np.tanh(x[part] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - y[part]) / len(part)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            slopes = [own.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                layers[k] = layers[k] - 0.004 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return layers


def _calibrate(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least cross-entropy."""
    grid = np.geomspace(0.25, 8, 60)
    loss = [np.mean(np.logaddexp(0, -np.where(y == 1, logits, -logits) / t)) for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit_quality(rows: DataFrame, params: QualityParams = QualityParams()) -> QualityModel | None:
    """A model of ``quality`` (0 or 1) from ``rows`` (``doc_id, text, quality``); None if no row is labelled.

    Rows are sampled by a hash of ``doc_id``; a fifth of them sets the temperature only.
    """
    expect_long_texts(rows.sparkSession)
    rows = rows.where("quality IN (0, 1)").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("quality").cast("int").alias("quality"))
    total = rows.count()
    if not total:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sample = rows.where(draw < int(1_000_000 * min(1.0, params.sampled_rows / total))).select("text", "quality", (draw % 5 == 0).alias("apart"))

    def count(batches):
        for batch in batches:
            for _, data, offsets in words.slices(batch.column(0)):
                found = _split(data, offsets)
                keys, n = np.unique(np.concatenate([found.hashes, _shapes(found)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["word", "n"])

    seen = (
        sample.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        .where("n >= 3").orderBy(F.desc("n"), "word").limit(params.words).toPandas()
    )
    keys = np.sort(np.append(seen["word"].to_numpy(np.int64).view(U), U(0)))
    index = np.concatenate([_random_vectors(keys, params.size), np.zeros((1, params.size), np.float32)])

    def contexts(batches):
        sums = np.zeros((len(keys) + 1, params.size), np.float64)
        for batch in batches:
            for _, data, offsets in words.slices(batch.column(0)):
                found = _split(data, offsets)
                at, text = _rows_of(found, keys), np.repeat(np.arange(len(offsets) - 1), np.diff(found.bounds))
                for step in range(1, params.window + 1):
                    near = text[step:] == text[:-step]
                    left, right = at[:-step][near], at[step:][near]
                    for word, other in ((left, right), (right, left)):
                        for k in range(params.size):
                            sums[:, k] += np.bincount(word, index[other, k], len(keys) + 1)
        used = np.flatnonzero(np.abs(sums).sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([row.tobytes() for row in sums[used].astype("<f4")], pa.binary())], ["at", "context"])

    vectors = np.zeros_like(index)
    parts = sample.select("text").coalesce(4).mapInArrow(contexts, "at long, context binary").toPandas()
    np.add.at(vectors, parts["at"].to_numpy(np.int64), np.frombuffer(b"".join(parts["context"]), "<f4").reshape(-1, params.size))
    del parts
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def pooled(batches):
        for batch in batches:
            for first, x in _features(batch.column(0), keys, vectors):
                here = batch.slice(first, len(x))
                yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64())), here.column(1), here.column(2)], ["x", "quality", "apart"])

    data = sample.mapInArrow(pooled, "x array<double>, quality int, apart boolean").toPandas()
    x, y, apart = np.array(data["x"].tolist()), data["quality"].to_numpy(float), data["apart"].to_numpy(bool)
    order = np.lexsort(np.c_[x, y].T)
    x, y, apart = x[order], y[order], apart[order]
    if apart.all() or not apart.any():
        apart = np.zeros(len(y), bool)
    centre, spread = x[~apart].mean(axis=0), x[~apart].std(axis=0) + 1e-6
    x = (x - centre) / spread
    layers = _train(x[~apart], y[~apart], params)
    hold = apart if apart.any() else ~apart
    return QualityModel(keys, vectors, centre, spread, layers, _calibrate(_logits(layers, x[hold]), y[hold]))


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, and ``predicted``, 1 if it reaches ``threshold``.

    Whole texts are read; a NULL text scores as an empty one. Without a model every score is
    0.5. Columns of these two names are replaced.
    """
    docs = docs.drop("score", "predicted")
    schema = docs.select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema

    def rows(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            score = np.full(len(texts), 0.5)
            for first, x in _features(texts, model.keys, model.vectors) if model else ():
                logits = _logits(model.layers, (x - model.centre) / model.spread) / model.temperature
                score[first:first + len(x)] = 1 / (1 + np.exp(-logits))
            columns = [*batch.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(rows, schema)
