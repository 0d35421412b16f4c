"""Packing token ids into rows of fixed length by best fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cratedigger.llm.tokenizer import Tokenizer
from cratedigger.llm.words import text_slices

ROW_TOKENS = 2048
POOL_TOKENS = 4 << 20


class OpenRows:
    """Rows with room left, found by capacity through a segment tree over all capacities."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self.change(capacity, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """The row with the least room of at least ``needed``, and its room."""
        node = needed + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self.change(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For each length, longest first: its row, its place in that row; and the number of rows."""
    rows, places, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    room = OpenRows(most)
    for i in np.argsort(-lengths, kind="stable").tolist():
        found = room.take(int(lengths[i]))
        if found is None:
            found, used = (used, most), used + 1
        rows[i], places[i] = found[0], most - found[1]
        room.put(found[0], found[1] - int(lengths[i]))
    return rows, places, used


def pack_documents(docs: DataFrame, tokenizer: Tokenizer, row_tokens: int = ROW_TOKENS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows of ``row_tokens`` token ids that together hold every document of ``docs`` once per row of it.

    A document is its ids and one end mark, the id after the vocabulary; a null text is empty
    and leaves only the end mark. Documents that are longer than a row are cut into pieces of a
    row's length, and all pieces are packed. Each output row has

    - ``input_ids``: little-endian uint16, or uint32 for a vocabulary above 65,535; free room holds the end mark,
    - ``position_ids``: as wide, starting at 0 for each piece; 0 in free room,
    - ``cu_seqlens``: where pieces start, and where the last one ends,
    - ``doc_ids`` and ``doc_offsets``: each piece's document, and the place of its first id in that document.

    Tasks pack the documents they read in pools of about POOL_TOKENS ids, so nothing is shuffled
    and memory is bounded; only the last row of a pool is likely to have much free room.
    """
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, pieces, tokens = [], [], 0
        for whole in batches:
            for batch in text_slices(whole, "text"):
                for name, text in zip(batch.column("id"), batch.column("text").to_pylist(), strict=True):
                    document = np.array([*tokenizer.encode_text(text or ""), tokenizer.size], dtype=np.uint32)
                    ids.append(name)
                    pieces.append(document)
                    tokens += len(document)
                    if tokens >= POOL_TOKENS:
                        yield packed(pa.array(ids, batch.schema.field("id").type), pieces, row_tokens, tokenizer.size)
                        ids, pieces, tokens = [], [], 0
                kept = batch.schema.field("id").type
        if ids:
            yield packed(pa.array(ids, kept), pieces, row_tokens, tokenizer.size)

    return texts.mapInArrow(pack, "input_ids binary, position_ids binary, cu_seqlens array<int>, "
                                  f"doc_ids array<{kind}>, doc_offsets array<long>")


def packed(ids: pa.Array, documents: list[np.ndarray], row_tokens: int, end: int) -> pa.RecordBatch:
    sizes = np.array([len(d) for d in documents])
    cuts = -(-sizes // row_tokens)
    owner = np.repeat(np.arange(len(sizes)), cuts)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * row_tokens
    length = np.minimum(sizes[owner] - offset, row_tokens)
    row, place, count = best_fit(length, row_tokens)
    width = np.uint16 if end < 1 << 16 and row_tokens <= 1 << 16 else np.uint32
    matrix = np.full((count, row_tokens), end, dtype=width)
    positions = np.zeros((count, row_tokens), dtype=width)
    steps = np.arange(row_tokens, dtype=width)
    for i, at, r, p, n in zip(owner.tolist(), offset.tolist(), row.tolist(), place.tolist(), length.tolist(), strict=True):
        matrix[r, p: p + n] = documents[i][at: at + n]
        positions[r, p: p + n] = steps[:n]
    order = np.lexsort((place, row))
    firsts = np.searchsorted(row[order], np.arange(count + 1))
    # Each row's starts, then the end of its last piece.
    ends = place[order] + length[order]
    bounds = np.insert(place[order], firsts[1:], ends[firsts[1:] - 1])
    return pa.record_batch([
        binary_rows(matrix), binary_rows(positions),
        pa.ListArray.from_arrays(pa.array(firsts + np.arange(count + 1), pa.int32()), pa.array(bounds, pa.int32())),
        pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), ids.take(pa.array(owner[order]))),
        pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(offset[order], pa.int64())),
    ], ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"])


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Each row of the matrix as one binary value, in little-endian order."""
    rows = np.ascontiguousarray(matrix, dtype=matrix.dtype.newbyteorder("<"))
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def document_packs(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` as packed rows of token ids."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), Tokenizer.from_file())
