"""Prediction by partial matching: a trie of byte contexts with escapes and symbol exclusion."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cratedigger.llm.words import SPACE, Lookup, Words

# Bytes of context; with the byte that follows they fill 56 bits, and a tag above them tells how many bytes count.
ORDER = 6
TAG = 56
# What each byte known in a context gives up of its count for unknown ones.
DISCOUNT = 0.3
END = 10


def suffix(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each gram, tagged with their number."""
    return grams & np.uint64((1 << 8 * size) - 1) | np.uint64(size << TAG)


def context(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes before the last byte of each gram, tagged with their number."""
    return suffix(grams >> np.uint64(8), size)


def text_grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte that the model codes, below the ORDER bytes before it; and each text's bounds among them.

    A text is coded as its words, each with a blank after it, and an END. Before the text, the context is all END.
    """
    sizes, counts = words.ends - words.starts, np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    solid = words.data[~SPACE[words.data]]
    places = np.arange(len(solid)) + np.repeat(np.arange(len(sizes)) + (ORDER + 1) * text + ORDER, sizes)
    lengths = np.concatenate([[0], np.cumsum(sizes)])[words.first]
    starts = lengths + words.first + (ORDER + 1) * np.arange(len(words.first))
    stream = np.full(starts[-1] + ORDER, 32, dtype=np.uint8)
    stream[places] = solid
    for i in range(ORDER + 1):
        stream[starts + i - 1 if i else starts[1:] - 1] = END
    grams = np.zeros(len(stream) - ORDER, dtype=np.uint64)
    for i in range(ORDER + 1):
        grams = grams << np.uint64(8) | stream[i: len(grams) + i]
    # Entry i codes stream[i + ORDER]; a text's own bytes follow its ORDER leading ENDs.
    coded = np.ones(len(grams), dtype=bool)
    for i in range(ORDER):
        coded[starts[1:] - ORDER + i] = False
    return grams[coded], starts - ORDER * np.arange(len(starts))


@dataclass
class Trie:
    """Log10 costs of the trie's nodes and contexts.

    ``counts`` are those of the nodes: a context and the byte after it. For each context,
    ``total`` is the weight that divides a count there and ``escape`` the log probability of a byte it lacks.
    ``next_total`` and ``next_escape`` are the same for the context that is shorter by one byte, once an escape has
    excluded the bytes known here.
    """

    nodes: Lookup
    counts: np.ndarray
    contexts: Lookup
    total: np.ndarray
    escape: np.ndarray
    next_total: np.ndarray
    next_escape: np.ndarray
    unseen: float

    def score(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each gram after the others."""
        out = np.zeros(len(grams))
        left, before = np.arange(len(grams)), np.full(len(grams), -1)
        for size in range(ORDER, -1, -1):
            node = self.nodes.find(suffix(grams, size + 1))
            here = np.full(len(grams), -1)
            open_ = np.flatnonzero((node < 0) | (before >= 0))
            hit = node >= 0
            straight = hit & (before < 0)
            out[left[straight]] += self.counts[node[straight]]
            here[open_] = self.contexts.find(context(grams[open_], size))
            after = hit & (before >= 0)
            out[left[after]] += self.counts[node[after]] + self.total[here[after]] - self.next_total[before[after]]
            missed = ~hit & (here >= 0)
            out[left[missed]] += np.where(before[missed] >= 0, self.next_escape[before[missed]], self.escape[here[missed]])
            keep = ~hit
            before = np.where(here >= 0, here, before)[keep]
            left, grams = left[keep], grams[keep]
            if not len(left):
                return out
        out[left] += self.unseen
        return out


def build_trie(nodes: np.ndarray, counts: np.ndarray, contexts: np.ndarray, totals: np.ndarray) -> Trie:
    """The trie of the given nodes with their counts, and contexts with the number of bytes that followed them.

    Escape estimation: a context gives its unknown bytes DISCOUNT of a count for each byte it
    knows, and the counts of nodes that were too rare to keep.
    """
    size = (nodes >> np.uint64(TAG)).astype(np.int64) - 1
    parent = nodes >> np.uint64(8) & np.uint64((1 << TAG - 8) - 1) | size.astype(np.uint64) << np.uint64(TAG)
    node_index, context_index = Lookup(nodes), Lookup(contexts)
    owner = context_index.find(parent)
    counts, totals = counts.astype(np.float64), totals.astype(np.float64)
    known = np.bincount(owner, minlength=len(contexts)).astype(np.float64)
    rare = totals - np.bincount(owner, counts, minlength=len(contexts))
    counts = counts - DISCOUNT
    kept = np.bincount(owner, counts, minlength=len(contexts))
    with np.errstate(divide="ignore", invalid="ignore"):
        total = np.log10(totals)
        escape = np.log10((DISCOUNT * known + rare) / totals)
        # The same byte after the context without its first byte: what an escape from here excludes there.
        longer = np.flatnonzero(size > 0)
        lower = np.empty(len(longer), dtype=np.int64)
        for k in range(1, ORDER + 1):
            own = size[longer] == k
            lower[own] = node_index.find(suffix(nodes[longer[own]], k))
        excluded = np.bincount(owner[longer], counts[lower], minlength=len(contexts))
        shorter = np.full(len(contexts), -1)
        depth = (contexts >> np.uint64(TAG)).astype(np.int64)
        for k in range(1, ORDER + 1):
            shorter[depth == k] = context_index.find(suffix(contexts[depth == k], k - 1))
        new = DISCOUNT * (known[shorter] - known) + rare[shorter]
        weight = kept[shorter] - excluded + new
        next_total = np.log10(weight)
        next_escape = np.where(new > 1e-9, np.log10(new / weight), 0.0)
    first = np.flatnonzero(depth == 0)
    unseen = -np.log10(256 - known[first[0]] if len(first) and known[first[0]] < 256 else 256)
    return Trie(node_index, np.log10(counts) - total[owner], context_index, total, escape, next_total, next_escape, float(unseen))
