"""SuperMinHash signatures of many sets at once."""

from __future__ import annotations

import numpy as np

from cratedigger.llm.words import mix

RANK_BITS = 24
CHUNK = 1 << 16
STRIDE = 0x9E3779B97F4A7C15


def signatures(elements: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """The SuperMinHash signature, ``size`` values, of each set ``elements[bounds[i]:bounds[i + 1]]``.

    Every element visits the slots in a random order of its own and leaves a value that grows
    with the step: the step number, then random bits. A slot keeps its smallest value. A set is
    finished once its largest kept value is below what any later step could leave, which for
    sets of more than a few hundred elements takes two or three steps. Repeated elements change
    nothing. An empty set keeps the largest value everywhere.
    """
    sets = len(bounds) - 1
    kept = np.full((sets, size), np.iinfo(np.uint32).max, dtype=np.uint32)
    owners = np.repeat(np.arange(sets), np.diff(bounds))
    for start in range(0, len(elements), CHUNK):
        visit(elements[start: start + CHUNK], owners[start: start + CHUNK], kept)
    return kept


def visit(elements: np.ndarray, owners: np.ndarray, kept: np.ndarray) -> None:
    size = kept.shape[1]
    order = np.tile(np.arange(size, dtype=np.uint16), (len(elements), 1))
    rows = np.arange(len(elements))
    flat = kept.reshape(-1)
    for step in range(size):
        drawn = mix(elements[rows] + np.uint64((step + 1) * STRIDE & (1 << 64) - 1))
        other = step + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(size - step) >> np.uint64(32)).astype(np.int64)
        slot = order[rows, other]
        order[rows, other] = order[rows, step]
        value = (np.uint32(step) << np.uint32(RANK_BITS)) | (drawn >> np.uint64(64 - RANK_BITS)).astype(np.uint32)
        np.minimum.at(flat, owners[rows] * size + slot, value)
        low, high = owners[rows[0]], owners[rows[-1]] + 1
        open_sets = kept[low:high].max(axis=1) >> np.uint32(RANK_BITS) > step
        rows = rows[open_sets[owners[rows] - low]]
        if not len(rows):
            return
