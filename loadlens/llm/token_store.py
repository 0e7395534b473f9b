"""Token ids of a corpus in files coded with an asymmetric numeral system (rANS).

A folder holds ``frequencies``, one table for all files, and a file for each
range of documents. A file is a row of blocks that decode independently; in a
block, interleaved lanes each code every n-th id, so numpy handles all lanes at
once. Checkpoints keep the lanes' states inside a block, so readers can also
start there. Every block has a checksum. Layout of a file:

    blocks: 32-bit words of the stream, then the checkpoints' 64-bit lane states
    index:  JSON with ``start`` (ids in the files before) and each block's place
    docs:   document ids and numbers of ids as 64-bit integers
    end:    lengths of index and docs as 64-bit integers, then ``RANS0001``

All numbers are little-endian.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import staging

U = np.uint64
MAGIC = b"RANS0001"
PRECISION = 20
LANES = 2048
BLOCK = 1 << 20
CHECKPOINT = 1 << 19
LOW = U(1 << 31)
NO_ID = -(2**63)


@dataclass
class Frequencies:
    """Each id's share of 2**20 slots, the slots before it, and each slot's id."""

    share: np.ndarray
    before: np.ndarray
    owner: np.ndarray

    @classmethod
    def of_shares(cls, share: np.ndarray) -> Frequencies:
        share = share.astype(U)
        return cls(share, np.cumsum(share, dtype=U) - share, np.repeat(np.arange(len(share), dtype=np.uint32), share.astype(np.int64)))


def shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2**20; an id that occurs keeps one slot at least."""
    whole = 1 << PRECISION
    out = np.where(counts > 0, np.maximum(1, counts * (whole / max(1, counts.sum()))), 0).astype(np.int64)
    left = whole - int(out.sum())
    if left > 0:
        out[out.argmax()] += left
    while left < 0:
        order = np.argsort(-out, kind="stable")[:-left]
        order = order[out[order] > 1]
        out[order] -= 1
        left += len(order)
    return out


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[bytes, list[tuple[int, int]]]:
    """The coded block and its checkpoints: the id each starts at and the words of the stream before it."""
    state = np.full(LANES, LOW, U)
    steps = -(-len(ids) // LANES)
    stream, states = [], []
    for step in range(steps - 1, -1, -1):
        own = ids[step * LANES:(step + 1) * LANES]
        share, x = table.share[own], state[:len(own)]
        full = x >= share << U(63 - PRECISION)
        stream.append(x[full].astype(np.uint32))
        x = np.where(full, x >> U(32), x)
        whole = x // share
        state[:len(own)] = (whole << U(PRECISION)) + (x - whole * share) + table.before[own]
        if step * LANES % CHECKPOINT == 0:
            states.append(state.copy())
    stream.reverse()
    before = np.concatenate([[0], np.cumsum([len(w) for w in stream])])
    marks = [(at, int(before[at // LANES])) for at in range(0, len(ids), CHECKPOINT)]
    return np.concatenate(stream).astype("<u4").tobytes() + b"".join(s.astype("<u8").tobytes() for s in states[::-1]), marks


def decode_block(coded: bytes, count: int, marks: list[tuple[int, int]], table: Frequencies, mark: int = 0) -> np.ndarray:
    """The block's ids from checkpoint ``mark`` on."""
    at, word = marks[mark]
    tail = len(marks) * LANES * 8
    words = np.frombuffer(coded, "<u4", (len(coded) - tail) // 4).astype(U)
    state = np.frombuffer(coded, "<u8", LANES, len(coded) - tail + mark * LANES * 8).astype(U)
    out = np.empty(count - at, np.uint32)
    for first in range(0, len(out), LANES):
        own = out[first:first + LANES]
        x = state[:len(own)]
        slot = x & U((1 << PRECISION) - 1)
        own[:] = table.owner[slot]
        x = table.share[own] * (x >> U(PRECISION)) + slot - table.before[own]
        low = np.flatnonzero(x < LOW)
        x[low] = x[low] << U(32) | words[word:word + len(low)]
        word += len(low)
        state[:len(own)] = x
    return out


class ChunkIds(dict):
    """Ids of the runs between ASCII white space, as bytes.

    If the tokenizer never joins text across white space, as a probe shows, a text's ids are those of
    its runs in a row; else whole texts are encoded. The first ``limit`` different runs are kept. Where the tokenizer lower-cases words and
    parts them from marks, as shown by a few probes, ASCII words go straight to its model.
    """

    PLAIN = re.compile(rb"([A-Za-z]+)([.,]?)")
    PROBES = (b"word", b"Word,", b"CAPITALS.", b"x", b"Unhyphenatedly,")
    SPACED = b"two words\n\tand  more "

    def __init__(self, path: str, limit: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.limit = limit
        self.marks = {mark: self._whole(mark) for mark in (b".", b",")}
        self.plain = True
        self.plain = all(self[run] == self._whole(run) for run in self.PROBES)
        self.clear()
        self.apart = self._whole(self.SPACED) == b"".join(map(self.__getitem__, self.SPACED.split()))

    def _whole(self, run: bytes) -> bytes:
        return np.array(self.tokenizer.encode(run.decode(), add_special_tokens=False).ids, self.kind).tobytes()

    def __missing__(self, run: bytes) -> bytes:
        parts = self.PLAIN.fullmatch(run) if self.plain else None
        if not parts:
            ids = self._whole(run)
        elif parts[2]:
            ids = self[parts[1].lower()] + self.marks[parts[2]]
        elif run.islower():
            ids = np.array([t.id for t in self.model.tokenize(run.decode())], self.kind).tobytes()
        else:
            ids = self[run.lower()]
        if len(self) < self.limit:
            self[run] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split())) if self.apart else self._whole(text)


def _tokenize(tokenizer: str, end_id: int, folder: str):
    """Writes each partition's ids and document index; gives a row for each partition."""

    def rows(batches):
        runs, part = staging.kept(("token ids", tokenizer), lambda: ChunkIds(tokenizer)), TaskContext.get().partitionId()
        end, docs, counts = np.array([end_id], runs.kind).tobytes(), [], []
        with staging.create(f"{folder}/{part:06d}.ids") as file, pa.CompressedOutputStream(file, "zstd") as out:
            for batch in batches:
                docs.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
                for text in batch.column(1).cast(pa.binary()):
                    ids = runs.encode(text.as_py() or b"") + end
                    counts.append(len(ids) // runs.kind.itemsize)
                    out.write(ids)
        if counts:
            with staging.create(f"{folder}/{part:06d}.docs") as out:
                out.write(np.concatenate([*docs, np.array(counts)]).astype("<i8").tobytes())
            yield pa.RecordBatch.from_pydict({"part": [part], "docs": [len(counts)], "ids": [int(sum(counts))], "bytes": [runs.kind.itemsize]})

    return rows


def _blocks(uri: str, width: int) -> Iterator[np.ndarray]:
    with pa.CompressedInputStream(staging.read(uri), "zstd") as source:
        while ids := source.read(BLOCK * width):
            yield np.frombuffer(ids, f"<u{width}")


def _each(spark: SparkSession, parts: list, work, schema: str) -> DataFrame:
    """``work`` on every part, one task each."""
    def rows(batches):
        for batch in batches:
            for k in batch.column(0).to_pylist():
                yield from work(parts[k])

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(rows, schema)


def write_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> str:
    """Encode whole texts of ``docs`` (``doc_id, text``) in ascending ``doc_id`` order into ``folder``.

    ``tokenizer`` is a file of the tokenizers library that every executor can open. ``end_id``
    ends each document. A NULL text is empty; rows with equal ``doc_id`` follow each other by
    text; a NULL ``doc_id`` comes first. Returns ``folder``.
    """
    work = staging.Workspace(spark, "token-ids")
    raw = work.folder("raw")
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    made = sorted(ordered.mapInArrow(_tokenize(tokenizer, end_id, raw), "part long, docs long, ids long, bytes long").collect())
    starts = np.concatenate([[0], np.cumsum([m.ids for m in made], dtype=np.int64)]).tolist()
    parts = [(m.part, start, m.docs, m.bytes) for m, start in zip(made, starts)]

    def count(part):
        total = np.zeros(1, np.int64)
        for ids in _blocks(f"{raw}/{part[0]:06d}.ids", part[3]):
            more = np.bincount(ids, minlength=len(total))
            more[:len(total)] += total
            total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    seen = _each(spark, parts, count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(seen["id"].max()) + 1 if len(seen) else 1, np.int64)
    counts[seen["id"]] = seen["n"]
    share = shares(counts)
    with staging.create(f"{folder}/frequencies") as out:
        out.write(share.astype("<u4").tobytes())

    def encode(part):
        name, start, documents, width = part
        table, at, blocks = Frequencies.of_shares(share), 0, []
        with staging.create(f"{folder}/{name:06d}.rans") as out:
            for ids in _blocks(f"{raw}/{name:06d}.ids", width):
                coded, marks = encode_block(ids, table)
                out.write(coded)
                blocks.append({"at": at, "bytes": len(coded), "ids": len(ids), "crc32": zlib.crc32(coded), "marks": marks})
                at += len(coded)
            index = json.dumps({"start": start, "blocks": blocks}).encode()
            source = staging.read(f"{raw}/{name:06d}.docs")
            out.write(index)
            out.write(source.read())
            out.write(np.array([len(index), source.size()], "<i8").tobytes() + MAGIC)
        yield pa.RecordBatch.from_pydict({"file": [f"{name:06d}.rans"]})

    files = sorted(r.file for r in _each(spark, parts, encode, "file string").collect())
    with staging.create(f"{folder}/files") as out:
        out.write("\n".join(files).encode())
    work.drop("raw")
    return folder


def read_file(uri: str, table: Frequencies) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """``doc_id, start, ids`` of every document of one file; fails on a wrong checksum."""
    source = staging.read(uri)
    end = source.read_at(24, source.size() - 24)
    if end[16:] != MAGIC:
        raise ValueError(f"{uri} is no token file")
    index_size, docs_size = np.frombuffer(end, "<i8", 2).tolist()
    index = json.loads(source.read_at(index_size, source.size() - 24 - docs_size - index_size))
    docs, counts = np.frombuffer(source.read_at(docs_size, source.size() - 24 - docs_size), "<i8").reshape(2, -1)
    start, held, k = index["start"], [], 0
    need = int(counts[0]) if len(counts) else 0
    for block in index["blocks"]:
        coded = source.read_at(block["bytes"], block["at"])
        if zlib.crc32(coded) != block["crc32"]:
            raise ValueError(f"{uri}: damaged block at {block['at']}")
        ids = decode_block(coded, block["ids"], block["marks"], table)
        while k < len(docs) and len(ids) >= need:
            held.append(ids[:need])
            yield (None if docs[k] == NO_ID else int(docs[k])), start, np.concatenate(held) if len(held) > 1 else held[0]
            ids, held, start, k = ids[need:], [], start + int(counts[k]), k + 1
            need = int(counts[k]) if k < len(docs) else 0
        if len(ids):
            held.append(ids)
            need -= len(ids)


def _read(spark: SparkSession, folder: str, columns, schema: str) -> DataFrame:
    table = Frequencies.of_shares(np.frombuffer(staging.read(f"{folder}/frequencies").read(), "<u4"))
    files = staging.read(f"{folder}/files").read().decode().split()
    share = table.share

    def rows(file):
        held = []
        for row in read_file(f"{folder}/{file}", Frequencies.of_shares(share)):
            held.append(columns(*row))
            if len(held) == 2_000:
                yield pa.RecordBatch.from_pylist(held)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held)

    return _each(spark, files, rows, schema)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in ``folder``; ``start`` counts the ids of all documents before it."""
    return _read(spark, folder, lambda doc, start, ids: {"doc_id": doc, "start": start, "ids": ids.tolist()}, "doc_id long, start long, ids array<long>")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens`` and ``ids_crc32``, the CRC-32 of a document's ids as 32-bit integers."""
    def columns(doc, start, ids):
        return {"doc_id": doc, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())}

    return _read(spark, folder, columns, "doc_id long, start long, n_tokens long, ids_crc32 long")
