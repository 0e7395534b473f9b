"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, found
by a forward pass; a text's is the product over its words. The probabilities are
fitted by expectation maximisation on a bounded sample of labelled texts.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm import words
from loadlens.llm.staging import expect_long_texts, kept

U = np.uint64
#: Runs of ASCII letters and non-ASCII characters.
LETTERS = words.byte_classes(bytes(b for b in range(128) if not chr(b).isalpha()))
#: Longer runs, as in languages written without spaces, are read in parts of so many bytes.
LONGEST = 40
UNKNOWN = "und"
#: Stands for a word's start, as the first byte of a piece that begins words.
START = b"\x01"


@dataclass(frozen=True)
class LanguageParams:
    """``vocabulary``: a sentencepiece model file, by default the 32k one in the folder of TOKENIZER_DIR.

    About ``sampled_rows`` labelled texts of each language are read to fit it,
    in ``rounds`` rounds.
    """

    vocabulary: str | None = None
    sampled_rows: int = 600
    rounds: int = 4


@dataclass
class LanguageModel:
    languages: list[str]
    keys: np.ndarray
    chances: np.ndarray
    longest: int


def _pieces(path: str | None) -> tuple[np.ndarray, int]:
    """Sorted hashes of the vocabulary's lower-case pieces and of all single bytes; the longest piece."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {bytes([b]) for b in range(1, 256)}
    for k in range(model.get_piece_size()):
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)):
            piece = model.id_to_piece(k).encode().replace("▁".encode(), START)
            if piece == piece.lower():
                texts.add(piece)
    hashes = {int(_prefixes(np.frombuffer(t, np.uint8)[None])[1](0, len(t))[0]) for t in texts}
    return np.array(sorted(hashes), U), max(map(len, texts))


def _prefixes(letters: np.ndarray):
    """For a matrix of one word a row: its width, and a function giving the hashes of columns ``i:j``."""
    width = letters.shape[1]
    powers = words.powers_to(width + 1)
    sums = np.zeros((letters.shape[0], width + 1), U)
    np.cumsum(words.CODES[letters] * powers.up[:width], axis=1, out=sums[:, 1:])
    return width, lambda i, j: words.mix((sums[:, j] - sums[:, i]) * powers.down[i])


def _matrices(found: words.Words, which: np.ndarray, cells: int = 1 << 18):
    """Words of like length as matrices with a start mark: positions in ``which``, letters, lengths."""
    length = found.ends[which] - found.starts[which]
    order = np.argsort(length, kind="stable")
    at = 0
    while at < len(order):
        size = max(1, cells // int(length[order[at]] + 8))
        part = order[at:at + size]
        part = part[: max(1, int(np.searchsorted(length[part], length[part[0]] + 4, "right")))]
        n = length[part]
        columns = np.arange(n.max())
        source = np.minimum(found.starts[which[part]][:, None] + columns, len(found.data) - 1)
        letters = np.where(columns < n[:, None], found.data[source], 0)
        yield part, np.concatenate([np.full((len(part), 1), START[0], np.uint8), letters.astype(np.uint8)], axis=1), n + 1
        at += len(part)


def _matches(letters: np.ndarray, keys: np.ndarray, longest: int):
    """``(i, j) -> piece index`` of the columns between each two ends, -1 where they are no piece."""
    width, hashed = _prefixes(letters)
    found = {}
    for i in range(width):
        for j in range(i + 1, min(width, i + longest) + 1):
            h = hashed(i, j)
            at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            at[keys[at] != h] = -1
            if (at >= 0).any():
                found[i, j] = at
    return found


def _forward(letters: np.ndarray, size: np.ndarray, keys: np.ndarray, chances: np.ndarray, longest: int) -> np.ndarray:
    """Log-probability of every word in every language, over all segmentations."""
    width, hashed = _prefixes(letters)
    table = np.concatenate([chances, np.zeros((1, chances.shape[1]))])
    reach = np.zeros((width + 1, len(letters), chances.shape[1]))
    reach[0] = 1
    scale = np.zeros(reach.shape[1:])
    out = np.zeros(reach.shape[1:])
    for j in range(1, width + 1):
        for i in range(max(0, j - longest), j):
            h = hashed(i, j)
            at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == h)
            reach[j, hit] += reach[i, hit] * table[at[hit]]
        done = size == j
        out[done] = np.log(reach[j, done]) + scale[done]
        if j % 16 == 0:
            low = np.maximum(reach[j], 1e-250)
            reach[max(0, j - longest):j + 1] /= low
            scale += np.log(low)
    return out


def _expected(matrices: list, keys: np.ndarray, chance: np.ndarray, longest: int) -> np.ndarray:
    """Expected uses of every piece in the weighted words of one language."""
    uses = np.zeros(len(keys))
    for found, size, weight in matrices:
        width = int(size.max())
        ahead, back = np.zeros((width + 1, len(size))), np.zeros((width + 1, len(size)))
        ahead[0] = 1
        back[size, np.arange(len(size))] = 1
        for (i, j), at in sorted(found.items(), key=lambda x: x[0][1]):
            ahead[j] += np.where((at >= 0) & (j <= size), ahead[i] * chance[at], 0)
        for (i, j), at in sorted(found.items(), key=lambda x: -x[0][0]):
            back[i] += np.where((at >= 0) & (j <= size), back[j] * chance[at], 0)
        for (i, j), at in found.items():
            use = np.where((at >= 0) & (j <= size), ahead[i] * chance[at] * back[j] / np.maximum(back[0], 1e-300) * weight, 0)
            uses += np.bincount(np.maximum(at, 0), use, len(keys))
    return uses


def fit_languages(docs: DataFrame, params: LanguageParams = LanguageParams()) -> LanguageModel:
    """A model of every ``lang`` in ``docs`` (``doc_id, text, lang``); rows without text or lang teach nothing.

    Rows are sampled by a hash of ``doc_id``.
    """
    expect_long_texts(docs.sparkSession)
    keys, longest = _pieces(params.vocabulary)
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    share = {r["lang"]: min(1.0, params.sampled_rows / r["count"]) for r in docs.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel([], keys, np.zeros((len(keys), 0)), longest)
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < wanted * 1_000_000).select("text", "lang")

    def counts(batches):
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, data, offsets in words.slices(batch.column(0)):
                found = words.split(data, offsets, LETTERS, longest=LONGEST)
                lang = np.repeat(langs[first:first + len(offsets) - 1], np.diff(found.bounds))
                for name in set(lang.tolist()):
                    own = np.flatnonzero(lang == name)
                    _, at, n = np.unique(found.hashes[own], return_index=True, return_counts=True)
                    texts = [found.text(k) for k in own[at]]
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(texts, pa.binary()), pa.array(n)], ["lang", "word", "n"])

    seen = sample.mapInArrow(counts, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(seen["lang"]))
    chances = np.zeros((len(keys), len(languages)))
    for k, lang in enumerate(languages):
        own = seen[seen["lang"] == lang].sort_values("word")
        texts = [bytes(w) for w in own["word"]]
        ends = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(b"".join(texts), np.uint8)
        whole = words.Words(np.zeros(len(texts), U), ends[:-1], ends[1:], ends[:1], data)
        weight = own["n"].to_numpy(float)
        matrices = [(_matches(letters, keys, longest), size, weight[part]) for part, letters, size in _matrices(whole, np.arange(len(texts)))]
        chance = np.full(len(keys), 1 / len(keys))
        for _ in range(params.rounds):
            uses = _expected(matrices, keys, chance, longest) + 0.05
            chance = uses / uses.sum()
        chances[:, k] = chance
    return LanguageModel(languages, keys, chances, longest)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language among the model's.

    Whole texts are read. A text that is NULL or has no letter is ``und`` with score 0; so is
    every text if the model knows no language. Ties go to the first language by name. Columns
    of these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    names = np.array([*model.languages, UNKNOWN], object)
    name = hashlib.sha256(model.chances.tobytes()).hexdigest()

    def rows(batches):
        cache = kept(("word languages", name), lambda: words.Slots(len(model.languages), bits=19, dtype=np.float64))
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
            for first, data, offsets in words.slices(texts) if model.languages else ():
                found = words.split(data, offsets, LETTERS, longest=LONGEST)

                def chance(which):
                    out = np.zeros((len(which), len(model.languages)))
                    for part, letters, size in _matrices(found, which):
                        out[part] = _forward(letters, size, model.keys, model.chances, model.longest)
                    return out

                sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(cache.gather(found.hashes, chance), axis=0)])
                total = sums[found.bounds[1:]] - sums[found.bounds[:-1]]
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                for i in np.flatnonzero(np.diff(found.bounds)):
                    own = found.data[offsets[i]:offsets[i + 1]]
                    if ((own >= 97) & (own <= 122)).any() or any(c.isalpha() for c in own.tobytes().decode("utf-8", "replace")):
                        best[first + i] = odds[i].argmax()
                        score[first + i] = odds[i].max() / odds[i].sum()
            columns = [*batch.columns, pa.array(names[best].tolist(), pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(rows, schema)
