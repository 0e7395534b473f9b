"""How the tokens of two vocabularies cover the same text.

Places where both vocabularies end a token cut a text into groups. A byte range
of a text gives a fragment: tokens up to its first such place, the closed groups
after it, and the tokens after the last one. Fragments join associatively, so
long texts are cut into pieces that tasks encode on their own, and a tree of
joins makes one alignment of them.
"""

from __future__ import annotations

import functools
import hashlib
import os
import pickle
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.staging import Workspace

#: Texts are encoded in portions of about so many bytes, which bounds a task's memory.
PORTION = 1 << 20
#: Fragments that one step of the tree joins.
FAN = 8


class Vocabularies:
    """Both tokenizers, with the bytes that each id stands for."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        # Byte-level vocabularies write printable bytes as they are and the others as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
        entries = [self.first.id_to_token(k) or "" for k in range(self.first.get_vocab_size())]
        self.bytes_a = [bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode() for entry in entries]
        self.bytes_b = [self._piece(k) for k in range(self.second.get_piece_size())]
        self.sizes_a, self.sizes_b = np.array([*map(len, self.bytes_a)]), np.array([*map(len, self.bytes_b)])
        self.code = np.min_scalar_type(len(self.bytes_a) * len(self.bytes_b))

    def _piece(self, k: int) -> bytes:
        if self.second.is_byte(k):
            return bytes([int(self.second.id_to_piece(k)[3:-1], 16)])
        return b"" if self.second.is_control(k) else self.second.id_to_piece(k).replace("▁", " ").encode()

    def coded(self, links: np.ndarray) -> np.ndarray:
        """Pairs of ids as one number each."""
        return (links[:, 0] * len(self.bytes_b) + links[:, 1]).astype(self.code)

    def encode(self, first: list[bytes], second: list[bytes]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Ids of two parts of each text, which start with a space or are empty; None if they don't stand for the same bytes."""
        a = self.first.encode_batch_fast([x.decode("utf-8", "replace") for x in first], add_special_tokens=False)
        b = self.second.encode([x[1:].decode("utf-8", "replace") for x in second], num_threads=1)
        for x, y, one, two in zip(first, second, (e.ids for e in a), b):
            same = b"".join(map(self.bytes_a.__getitem__, one)) == x and b"".join(map(self.bytes_b.__getitem__, two)) == y
            yield (one, two) if same else None


@functools.lru_cache(maxsize=1)
def vocabularies(byte_level: str, pieces: str) -> Vocabularies:
    """One for all tasks of a worker process."""
    return Vocabularies(byte_level, pieces)


@dataclass
class Tokens:
    """Ids of both vocabularies in a byte range, and where in the text each token ends."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate([x, y]) for x, y in zip(vars(self).values(), vars(other).values())))

    def split(self, place: int) -> tuple[Tokens, Tokens]:
        """The tokens that end at ``place`` or before, and the others."""
        i, j = np.searchsorted(self.a_ends, place, "right"), np.searchsorted(self.b_ends, place, "right")
        return (Tokens(self.a[:i], self.a_ends[:i], self.b[:j], self.b_ends[:j]), Tokens(self.a[i:], self.a_ends[i:], self.b[j:], self.b_ends[j:]))


@dataclass
class Groups:
    """Closed groups: how many tokens they have, their ids as text, and a pair of ids for every overlap of two tokens."""

    n_a: int
    n_b: int
    text: str
    links: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        return Groups(self.n_a + other.n_a, self.n_b + other.n_b, self.text + other.text, np.concatenate([self.links, other.links]))


NO_GROUPS = Groups(0, 0, "", np.zeros((0, 2), np.int64))


@functools.lru_cache(maxsize=2)
def _written(size: int) -> np.ndarray:
    """Ids as text, followed by a comma, by the bar between a group's vocabularies or by the semicolon that ends the group."""
    return np.array([f"{k}{end}" for end in ",|;" for k in range(size)], object)


def _laid_out(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For tokens that begin and end together: their ids as text in the order of the groups, the overlaps, and where these end."""
    a_ends, b_ends = tokens.a_ends, tokens.b_ends
    ends = np.union1d(a_ends, b_ends)
    # Between two ends, whichever vocabulary they belong to, just one token of each lies, and no other place shows the same two.
    links = np.stack([tokens.a[np.searchsorted(a_ends, ends)], tokens.b[np.searchsorted(b_ends, ends)]], axis=1)
    places = np.intersect1d(a_ends, b_ends, assume_unique=True)
    side = np.concatenate([2 * np.searchsorted(places, a_ends), 2 * np.searchsorted(places, b_ends) + 1])
    order = np.argsort(side, kind="stable")
    side, ids = side[order], np.concatenate([tokens.a, tokens.b])[order]
    size = 1 << max(17, int(ids.max(initial=0)).bit_length())
    last = np.append(side[1:] != side[:-1], True)[:len(side)]
    return _written(size)[ids + size * np.where(last, 1 + side % 2, 0)], links, ends


def closed(tokens: Tokens) -> Groups:
    """The groups of tokens that begin and end together."""
    text, links, _ = _laid_out(tokens)
    return Groups(len(tokens.a), len(tokens.b), "".join(text.tolist()), links)


@dataclass
class Fragment:
    """``head``: tokens up to the first place where both vocabularies end one; ``tail``: those after the last.

    Without such a place, all tokens are in ``head`` and ``tail`` is None.
    """

    head: Tokens
    inner: Groups
    tail: Tokens | None

    @classmethod
    def of(cls, tokens: Tokens) -> Fragment:
        places = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
        if not len(places):
            return cls(tokens, NO_GROUPS, None)
        head, rest = tokens.split(places[0])
        inner, tail = rest.split(places[-1])
        return cls(head, closed(inner), tail)

    def __add__(self, other: Fragment) -> Fragment:
        middle = Fragment.of((self.head if self.tail is None else self.tail) + other.head)
        tail = middle.tail if other.tail is None else other.tail
        if self.tail is None:
            return Fragment(middle.head, middle.inner + other.inner, tail)
        if middle.tail is None:
            return Fragment(self.head, self.inner, middle.head)
        return Fragment(self.head, self.inner + closed(middle.head) + middle.inner + other.inner, tail)

    def whole(self) -> Groups:
        """All groups of a whole text."""
        return closed(self.head) + self.inner


def pieces(spaced: bytes, size: int) -> Iterator[tuple[int, bytes, int, bytes]]:
    """Parts of about ``size`` bytes of a text that starts with a space: for each vocabulary, where its part starts and the part.

    Neither vocabulary joins text across its own cuts: the byte-level one not before a space between
    two visible ASCII characters, the other not before a space that follows another character.
    """
    data = np.frombuffer(spaced, np.uint8)
    middle, before, after = data[1:-1] == 32, data[:-2], data[2:]
    visible = (before > 32) & (before < 127) & (after > 32) & (after < 127)
    marks = np.arange(size, len(data), size)

    def cuts(able: np.ndarray) -> list[int]:
        places = np.append(np.flatnonzero(able) + 1, len(data))
        return [0, *places[np.minimum(np.searchsorted(places, marks), len(places) - 1)].tolist(), len(data)]

    first, second = cuts(middle & visible), cuts(middle & (before != 32))
    for a, a_end, b, b_end in zip(first[:-1], first[1:], second[:-1], second[1:]):
        yield a, spaced[a:a_end], b, spaced[b:b_end]


def _tokens(known: Vocabularies, parts: list[tuple[int, bytes, int, bytes]]) -> Iterator[Tokens | None]:
    for (at_a, _, at_b, _), ids in zip(parts, known.encode([p[1] for p in parts], [p[3] for p in parts])):
        if ids:
            a, b = (np.array(x, np.int64) for x in ids)
            yield Tokens(a, at_a + np.cumsum(known.sizes_a[a]), b, at_b + np.cumsum(known.sizes_b[b]))
        else:
            yield None


def _portions(rows: list[tuple]) -> Iterator[list[tuple]]:
    """Rows in groups of about :data:`PORTION` bytes; the last field has a row's bytes."""
    own, total = [], 0
    for row in rows:
        own.append(row)
        total += len(row[-1])
        if total > PORTION:
            yield own
            own, total = [], 0
    if own:
        yield own


class Runs:
    """Groups of whole texts, put together from those of their runs.

    A run ends before a space between two visible ASCII characters, where both vocabularies always end
    a token. The first ``limit`` different runs are kept.
    """

    CUT = re.compile(rb"(?<=[!-~]) (?=[!-~])")

    def __init__(self, known: Vocabularies, limit: int = 250_000):
        self.known, self.limit, self.kept = known, limit, {}

    def _aligned(self, runs: list[bytes]) -> Iterator[tuple[int, int, str, bytes] | None]:
        spaced = [b" " + run for run in runs]
        ids = list(self.known.encode(spaced, spaced))
        sides = []
        for side, sizes in ((0, self.known.sizes_a), (1, self.known.sizes_b)):
            own = np.array([i for x in ids if x for i in x[side]], np.int64)
            sides += [own, np.cumsum(sizes[own])]
        text, links, ends = _laid_out(Tokens(*sides))
        codes, text, at, first, end = self.known.coded(links), text.tolist(), 0, 0, 0
        stops = iter(np.searchsorted(ends, np.cumsum([len(x) for x, y in zip(spaced, ids) if y]), "right").tolist())
        for x in ids:
            if x is None:
                yield None
                continue
            n, stop = len(x[0]) + len(x[1]), next(stops)
            yield len(x[0]), len(x[1]), "".join(text[at:at + n]), codes[first:stop].tobytes()
            at, first = at + n, stop

    def groups(self, texts: list[bytes]) -> list[tuple[int, int, str, bytes]]:
        """Numbers of tokens, groups and coded overlaps of each text."""
        cut = [self.CUT.split(text) if text else [] for text in texts]
        new = list({run for runs in cut for run in runs if run not in self.kept})
        self.kept.update(zip(new, self._aligned(new)))
        found = []
        for runs in cut:
            parts = [self.kept[run] for run in runs]
            a, b, text, links = zip(*parts) if parts and None not in parts else ((), (), (), ())
            found.append((sum(a), sum(b), "".join(text), b"".join(links)))
        for run in new if len(self.kept) > self.limit else ():
            del self.kept[run]
        return found


@functools.lru_cache(maxsize=1)
def _runs(known: Vocabularies) -> Runs:
    return Runs(known)


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


def _rows(known: Vocabularies, ids: list, found: list[tuple[int, int, str, bytes]]) -> pa.RecordBatch:
    """A row of :data:`ALIGNED` for each text."""
    width = known.code.itemsize
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array([a for a, *_ in found], pa.int64()), pa.array([b for _, b, *_ in found], pa.int64()),
        pa.array([a + b - len(links) // width for a, b, _, links in found], pa.int64()),
        pa.array([hashlib.sha256(text[:-1].encode()).hexdigest() if text else "" for _, _, text, _ in found]), pa.array([x[3] for x in found], pa.binary())],
        ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])


def _short(files: tuple[str, str]):
    def rows(batches):
        known = vocabularies(*files)
        for batch in batches:
            for own in _portions([(i, x or b"") for i, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]):
                yield _rows(known, [i for i, _ in own], _runs(known).groups([text for _, text in own]))

    return rows


def _long(work: Workspace, docs: DataFrame, files: tuple[str, str], size: int) -> DataFrame:
    """Texts of many pieces: encoded piece by piece, then joined by a tree."""
    def cut(batches):
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                row = uuid.uuid4().hex
                for k, (at_a, a, at_b, b) in enumerate(pieces(b" " + text, size)):
                    yield pa.RecordBatch.from_pylist([{"row": row, "doc_id": doc_id, "part": k, "at_a": at_a, "a": a, "at_b": at_b, "b": b}], schema)

    def encode(batches):
        known = vocabularies(*files)
        for batch in batches:
            for own in _portions([tuple(r.values()) for r in batch.to_pylist()]):
                found = [pickle.dumps(Fragment.of(t) if t else None) for t in _tokens(known, [r[3:] for r in own])]
                yield pa.RecordBatch.from_arrays([*map(pa.array, list(zip(*own))[:3]), pa.array(found, pa.binary())], ["row", "doc_id", "part", "fragment"])

    def join(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        found = [pickle.loads(x) for x in group["fragment"].to_pylist()]
        whole = None if None in found else functools.reduce(Fragment.__add__, found)
        first = group.slice(0, 1)
        return pa.table({"row": first["row"], "doc_id": first["doc_id"], "part": pa.array([first["part"][0].as_py() // FAN]), "fragment": pa.array([pickle.dumps(whole)], pa.binary())})

    def finish(batches):
        known = vocabularies(*files)
        for batch in batches:
            found = [pickle.loads(x) for x in batch.column(1).to_pylist()]
            whole = [f.whole() if f else NO_GROUPS for f in found]
            yield _rows(known, batch.column(0).to_pylist(), [(g.n_a, g.n_b, g.text, known.coded(g.links).tobytes()) for g in whole])

    schema = pa.schema([("row", pa.string()), ("doc_id", pa.int64()), ("part", pa.int64()), ("at_a", pa.int64()), ("a", pa.binary()), ("at_b", pa.int64()), ("b", pa.binary())])
    parts = work.save(docs.mapInArrow(cut, "row string, doc_id long, part long, at_a long, a binary, at_b long, b binary"), "pieces")
    most = (parts.agg(F.max("part")).first()[0] or 0) + 1
    kind = "row string, doc_id long, part long, fragment binary"
    found, level = work.save(parts.repartition("row", "part").mapInArrow(encode, kind), "fragments-0"), 0
    while most > 1:
        most, level = -(-most // FAN), level + 1
        found = work.save(found.groupBy("row", F.floor(F.col("part") / FAN)).applyInArrow(join, kind), f"fragments-{level}")
    return found.select("doc_id", "fragment").mapInArrow(finish, ALIGNED)


def _pair_counts(links: DataFrame, known: Vocabularies) -> DataFrame:
    """``pair, n, best``: links of every pair of ids in all texts, and whether no pair with the same second id has more."""
    kind, second = known.code, len(known.bytes_b)

    def count(batches):
        held, size = [], 0
        for batch in batches:
            held += [np.frombuffer(x, kind) for x in batch.column(0).to_pylist()]
            size += batch.column(0).nbytes
            if size > 16 * PORTION:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    counts = links.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair") % second)
    return counts.join(counts.groupBy("b").agg(F.max("n").alias("most")), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokens(
    spark: SparkSession, docs: DataFrame, byte_level: str | None = None, pieces_model: str | None = None, piece_bytes: int = 1 << 16, lookup_pairs: int = 2_000_000
) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row of ``docs`` (``doc_id, text``).

    The vocabularies are a byte-level one (a ``tokenizers`` file) and one of pieces (``sentencepiece``), by
    default those in the folder of TOKENIZER_DIR; both read the text with a space before it, and special
    tokens in it as plain text. ``n_links`` counts overlaps of two tokens. The corpus-wide count of a
    link's pair of ids is summed in ``count_sum``; ``n_best`` counts links whose pair is the most frequent
    one of its second id, ties included. ``groups_sha256`` digests the ids of all groups, as in
    ``a1,a2|b1;a3|b2,b3``.

    Texts that are NULL or empty, or that a vocabulary doesn't give back byte for byte, have no tokens: zeros
    and an empty digest. Repeated rows each count. Texts of over ``piece_bytes`` are encoded in pieces, and
    counts of ``lookup_pairs`` pairs are looked up at once; neither changes the result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = byte_level or os.path.join(folder, "byte_bpe_50k.json"), pieces_model or os.path.join(folder, "piece_bpe_32k.model")
    work, known = Workspace(spark, "token-alignment"), vocabularies(*files)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("text"))
    long = F.coalesce(F.octet_length("text") > piece_bytes, F.lit(False))
    every = docs.where(~long).mapInArrow(_short(files), ALIGNED).union(_long(work, docs.where(long), files, piece_bytes))
    aligned = work.save(every.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = work.save(_pair_counts(aligned.select("links"), known), "counts")
    passes = max(1, -(-counts.count() // lookup_pairs))
    same = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def looked_up(own):
        pairs, n, best = (own[c].to_numpy() for c in ("pair", "n", "best"))

        def rows(batches):
            for batch in batches:
                links = [np.frombuffer(x, known_code).astype(np.int64) for x in batch.column("links").to_pylist()]
                ends = np.cumsum([0, *map(len, links)])
                links = np.concatenate(links)
                at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
                hit = pairs[at] == links if len(pairs) else np.zeros(0, bool)
                sums = [np.concatenate([[0], np.cumsum(np.where(hit, x[at], 0))]) for x in (best.astype(np.int64), n)] if len(pairs) else [np.zeros(len(links) + 1, np.int64)] * 2
                figures = {"n_links": np.diff(ends)} | {name: x[ends[1:]] - x[ends[:-1]] for name, x in zip(("n_best", "count_sum"), sums)}
                columns = [pa.array(figures[c]) if c in figures else batch.column(c) for c in [*same, "n_best", "count_sum"]]
                yield pa.RecordBatch.from_arrays(columns, [*same, "n_best", "count_sum"])

        return rows

    known_code = known.code
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    found = [
        aligned.mapInArrow(looked_up(counts.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == k).toPandas().sort_values("pair")), schema)
        for k in range(passes)
    ]
    if passes > 1:
        found = [functools.reduce(DataFrame.union, found).groupBy(*same).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))]
    return found[0].select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
