"""Words of whole Arrow batches as numpy arrays: the shared first step of the text operators.

A word is a maximal run of bytes outside ``[\\x20\\x09-\\x0D]``, with A-Z in lower case. A null
text has no words. Everything here works on one batch of rows at a time, in memory that is
bounded by the batch, and hashes are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


@dataclass
class Words:
    """The words of some texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most`` bytes of text each; a longer text stands alone."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0).cast(pa.int64()))
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of the column in one byte array, and the offsets at which they start and end."""
    values = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[values.offset: values.offset + len(values) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def lowered(column: pa.Array) -> pa.Array:
    """The texts with all letters in lower case, not only A-Z."""
    return pc.utf8_lower(column)


def split_words(column: pa.Array, between: np.ndarray = SPACE) -> Words:
    """The words of each text of the column; ``between`` tells for each byte value whether it stands between words."""
    raw, offsets = text_bytes(column)
    data = LOWER[raw]
    solid = ~between[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    begins, stops = solid & cut[:-1], solid & cut[1:]
    begins[1:] |= solid[1:] & ~solid[:-1]
    stops[:-1] |= solid[:-1] & ~solid[1:]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0 to base ** (count - 1), modulo 2 ** 64."""
    out = np.full(count, base & (1 << 64) - 1, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, by prefix sums of a polynomial over slices of the text."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    at = 0
    up = down = np.zeros(0, np.uint64)
    while at < len(out):
        origin = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, origin + SLICE_BYTES, side="right")))
        part = words.data[origin: words.ends[to - 1]]
        if len(up) < len(part):
            up, down = powers(BASE, len(part)), powers(INVERSE, len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        starts, ends = words.starts[at:to] - origin, words.ends[at:to] - origin
        out[at:to] = mix((sums[ends] - sums[starts]) * down[starts])
        at = to
    return out


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``width`` words inside a text, and the texts' bounds among them.

    A text of fewer words is one shingle as a whole; a text without words has none.
    """
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first[:-1], sizes)
    ends = np.repeat(first[1:], sizes)
    out = np.zeros(len(starts), dtype=np.uint64)
    for k in range(width):
        inside = starts + k < ends
        word = hashes[np.minimum(starts + k, len(hashes) - 1)] if len(hashes) else hashes
        out = np.where(inside, mix(out + word + np.uint64(k + 1)), out)
    return out, bounds


class Lookup:
    """Where each of many 64-bit keys stands in a fixed set of distinct keys, by buckets of their hashes."""

    def __init__(self, keys: np.ndarray):
        hashes = mix(keys)
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(0))
        self.shift = np.uint64(64 - max(1, len(keys).bit_length()))
        buckets = (self.hashes[:-1] >> self.shift).astype(np.int64)
        self.starts = np.searchsorted(buckets, np.arange((1 << 64 - int(self.shift)) + 1)).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key in the set, or -1."""
        hashes = mix(keys)
        buckets = (hashes >> self.shift).astype(np.int64)
        at, found = self.starts[buckets], np.full(len(keys), -1, dtype=np.int64)
        hit = (self.hashes[at] == hashes) & (at < len(self.order))
        found[hit] = self.order[at[hit]]
        left = np.flatnonzero(~hit)
        at, end, hashes = at[left] + 1, self.starts[buckets[left] + 1], hashes[left]
        while len(left := left[inside := at < end]):
            at, end, hashes = at[inside], end[inside], hashes[inside]
            hit = self.hashes[at] == hashes
            found[left[hit]] = self.order[at[hit]]
            left, at, end, hashes = left[~hit], at[~hit] + 1, end[~hit], hashes[~hit]
        return found
