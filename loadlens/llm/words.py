"""Words of Arrow text columns as 64-bit hashes, found and hashed in numpy.

A byte table gives each byte a class; a word is a longest run of one class
other than 0. Hashes depend on the word's bytes alone, so they agree between
tasks and runs. Bytes from 0x80 up belong to non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) | U(1)
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


def byte_classes(separators: bytes = b"", **runs: bytes) -> np.ndarray:
    """Class 1 for every byte but ``separators``; further classes for the bytes of each of ``runs``."""
    table = np.ones(256, np.uint8)
    for k, chars in enumerate(runs.values(), 2):
        table[list(chars)] = k
    table[list(separators)] = 0
    return table


#: Words between ASCII white space.
SPACED = byte_classes(b" \t\n\v\f\r")
#: Runs of ASCII letters and digits and non-ASCII characters.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


@dataclass
class Powers:
    up: np.ndarray
    down: np.ndarray


_powers = Powers(np.ones(1, U), np.ones(1, U))


def powers_to(n: int) -> Powers:
    if len(_powers.up) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, U)
            steps[0] = 1
            setattr(_powers, name, np.cumprod(steps, dtype=U))
    return _powers


@dataclass
class Words:
    """Words of consecutive texts; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def text(self, k: int) -> bytes:
        return self.data[self.starts[k]:self.ends[k]].tobytes()


def _shorter(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of over ``longest`` bytes cut into parts of that length or up to 3 bytes less, between characters."""
    parts = -(-(ends - starts) // (longest - 3))
    if (parts <= 1).all():
        return starts, ends
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    cuts = np.repeat(starts, parts) + within * (longest - 3)
    for _ in range(3):
        cuts -= ((data[cuts] & 0xC0) == 0x80) & (within > 0)
    last = np.append(within[1:] == 0, True)
    stops = np.append(cuts[1:], 0)
    stops[last] = ends
    return cuts, stops


def split(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, lower: bool = True, longest: int | None = None) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; ``lower`` turns A-Z into a-z first.

    With ``longest``, longer words are cut into parts of at most so many bytes.
    """
    kind = classes[data]
    if lower:
        data = _LOWER[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    inside = kind[cuts[:-1]] != 0 if len(data) else np.zeros(0, bool)
    starts, ends = cuts[:-1][inside], cuts[1:][inside]
    if longest:
        starts, ends = _shorter(data, starts, ends, longest)
    powers = powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(CODES[data] * powers.up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers.down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in groups of about ``limit`` bytes: first row, bytes and offsets of each group. NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, where, what = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(what or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Slots:
    """A bounded cache of one row of numbers for each word hash; a newer word takes an older one's slot."""

    def __init__(self, width: int, bits: int = 20, dtype=np.float32):
        self.mask = U((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, U)
        self.rows = np.zeros((1 << bits, width), dtype)

    def gather(self, hashes: np.ndarray, compute) -> np.ndarray:
        """Rows of ``hashes``; ``compute(positions)`` gives those of words that are not cached."""
        slot = (hashes & self.mask).astype(np.int64)
        known = self.keys[slot] == hashes
        out = self.rows[slot]
        if not known.all():
            missing = np.flatnonzero(~known)
            _, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            rows = compute(missing[first])
            out[missing] = rows[back]
            where = slot[missing[first]]
            self.keys[where], self.rows[where] = hashes[missing[first]], rows
            # Where two new words share a slot, numpy keeps the last key and the last row alike.
        return out
