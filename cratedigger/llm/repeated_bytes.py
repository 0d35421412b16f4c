"""Removal of passages that an earlier document has, by sorting the suffixes of all texts one bucket at a time.

Only equality of the first ``width`` bytes of two suffixes matters, so suffixes are sorted by a
hash of these bytes. A difference cover decides beforehand which suffixes can have an equal at all: of any two
equal strings of ``width`` bytes, two cover positions at the same distance from their starts begin
equal strings of ``width - PERIOD + 1`` bytes. Suffixes without such a tie are never sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.storage import stored
from cratedigger.llm.words import BASE, INVERSE, mix, powers, text_bytes, text_slices

WIDTH = 50
# Each distance modulo PERIOD lies between two of these positions.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)

BLOCK_BYTES = 2 << 20
# A bucket holds the suffixes of about this many bytes of text. PASSES parts of the buckets are sorted one after the other.
BUCKET_BYTES = 8 << 20
PASSES = 4
PIECE = 1 << 20
LAST_ID = np.iinfo(np.int64).max
# Cover strings are compared by this many bits of their hashes; equal hashes of different strings cost time, not results.
TIE_BITS = 48

TEXTS = "block long, ids array<long>, bounds array<int>, text binary"


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH) -> DataFrame:
    """(doc_id, n_bytes, starts, ends, kept) for each row of ``docs``: its removed spans and the bytes that are left.

    A byte goes if a string of ``width`` bytes over it also starts in a document with a smaller id.
    Strings are UTF-8 bytes, may overlap, never cross documents, and are judged on the whole input.
    Null texts are empty. Rows that repeat an id remove nothing from each other. Rows without an
    id come after all others. Ids are whole numbers; ``width`` is at least PERIOD + 8. Other columns are ignored.

    Texts are packed into blocks. A block sends each of its distinct strings once, so a string that
    fills a third of all documents brings one entry per block to its bucket, and gets one bit back.
    """
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].cast("string").alias("text"))
    with frugal_jobs(docs.sparkSession):
        blocks = stored(texts.mapInArrow(pack_texts, TEXTS), "blocks")
        size = blocks.agg(F.sum(F.length("text"))).first()[0] or 0
        # A power of two, so that a bucket is a range of hashes.
        bits = max(PASSES, int(size) // BUCKET_BYTES).bit_length()
        ties = answered(blocks.mapInArrow(cover_sender(width, bits), "block long, bucket int, keys binary, ids binary"))
        marked = stored(with_answers(blocks, stored(ties, "ties"), mark_suffixes, width, bits, f"{TEXTS}, marks binary"), "suffixes")
        step = (1 << bits) // PASSES
        parts = [stored(answered(marked.mapInArrow(suffix_sender(width, bits, range(first, first + step)),
                                                   "block long, bucket int, keys binary, ids binary")), "repeats")
                 for first in range(0, 1 << bits, step)]
    return with_answers(marked, reduce(DataFrame.unionAll, parts), remove_suffixes, width, bits,
                        "doc_id long, n_bytes long, starts array<int>, ends array<int>, kept binary")


@contextmanager
def frugal_jobs(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of each job once its table is written, so that passes don't add up on disk,
    and gives Python few blocks at once."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BLOCK_BYTES)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts in the order of their ids."""
    block = TaskContext.get().partitionId() << 32
    held, size = [], 0
    for whole in batches:
        for batch in text_slices(whole, "text", PIECE):
            held.append(batch)
            size += batch.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield pack_block(block, held)
                block, held, size = block + 1, [], 0
    if held:
        yield pack_block(block, held)


def pack_block(block: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(held).sort_by([("id", "ascending")]).combine_chunks()
    data, bounds = text_bytes(rows.column("text").combine_chunks())
    return pa.record_batch([pa.array([block]), one_list(rows.column("id").combine_chunks()), one_list(bounds.astype(np.int32)),
                            pa.array([data.tobytes()])], ["block", "ids", "bounds", "text"])


def one_list(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), values)


class Block:
    """A block of texts, the hashes of their strings, and which strings are sent to which bucket."""

    def __init__(self, row: dict, width: int, bits: int):
        self.row, self.width, self.bits = row, width, bits
        self.data = np.frombuffer(row["text"], np.uint8)
        self.bounds = np.array(row["bounds"])
        self.ids = np.array([LAST_ID if i is None else i for i in row["ids"]], np.int64)
        self.owners = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.bounds))

    def hashes(self, positions: np.ndarray, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each of the rising positions on."""
        out = np.empty(len(positions), np.uint64)
        up, down = powers(BASE, PIECE + width), powers(INVERSE, PIECE)
        for start in range(0, len(self.data), PIECE):
            low, high = np.searchsorted(positions, [start, start + PIECE])
            part = self.data[start: start + PIECE + width].astype(np.uint64) + np.uint64(1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[:len(part)], dtype=np.uint64)])
            at = positions[low:high] - start
            out[low:high] = mix((sums[at + width] - sums[at]) * down[at])
        return out

    def starts(self, width: int) -> np.ndarray:
        """For each position, whether a string of ``width`` bytes starts there inside a text."""
        fits = np.zeros(len(self.data), dtype=bool)
        last = max(0, len(self.data) - width + 1)
        fits[:last] = self.owners[:last] == self.owners[len(self.data) - last:]
        return fits

    def cover(self) -> tuple[np.ndarray, np.ndarray]:
        """The cover positions and what their strings are compared by."""
        width = self.width - PERIOD + 1
        chosen = np.isin(np.arange(PERIOD), COVER)
        positions = np.flatnonzero(self.starts(width) & np.resize(chosen, len(self.data)))
        return positions, self.hashes(positions, width) & ~np.uint64((1 << 64 - TIE_BITS) - 1)

    def suffixes(self) -> np.ndarray:
        """The positions whose strings may occur a second time."""
        return np.flatnonzero(np.unpackbits(np.frombuffer(self.row["marks"], np.uint8), count=len(self.data)))

    def edges(self, keys: np.ndarray) -> np.ndarray:
        """Where each bucket begins among the sorted keys."""
        buckets = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        return np.searchsorted(buckets, np.arange((1 << self.bits) + 1))

    def send(self, keys: np.ndarray, ids: np.ndarray, buckets: range) -> pa.RecordBatch:
        """One row for each bucket that some of the distinct, sorted keys belong to."""
        edges = self.edges(keys)
        used = [i for i in buckets if edges[i] < edges[i + 1]]
        return pa.record_batch([
            pa.repeat(pa.scalar(self.row["block"], pa.int64()), len(used)), pa.array(used, pa.int32()),
            pa.array([planes(np.diff(keys[edges[i]: edges[i + 1]], prepend=np.uint64(0))) for i in used], pa.binary()),
            pa.array([planes(ids[edges[i]: edges[i + 1]]) for i in used], pa.binary()),
        ], ["block", "bucket", "keys", "ids"])

    def answers(self, keys: np.ndarray) -> np.ndarray:
        """What the buckets say about each of the distinct, sorted keys."""
        edges, found = self.edges(keys), np.zeros(len(keys), dtype=bool)
        for answer in self.row["answers"]:
            low, high = edges[answer["bucket"]], edges[answer["bucket"] + 1]
            found[low:high] = np.unpackbits(np.frombuffer(answer["bits"], np.uint8), count=high - low)
        return found


def planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the second lowest and so on; bytes that are mostly zero then compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: pa.Buffer) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def each_block(work: Callable[[Block], pa.RecordBatch], width: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield work(Block(batch.slice(i, 1).to_pylist()[0], width, bits))
    return run


def with_answers(blocks: DataFrame, answers: DataFrame, work: Callable[[Block], pa.RecordBatch], width: int, bits: int, schema: str) -> DataFrame:
    """Apply ``work`` to each block together with what the buckets answered it."""
    def run(key: tuple, block: pa.Table, answer: pa.Table) -> pa.Table:
        row = block.to_pylist()[0] | {"answers": answer.select(["bucket", "bits"]).to_pylist()}
        return pa.Table.from_batches([work(Block(row, width, bits))])

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def cover_sender(width: int, bits: int) -> Callable:
    def send(block: Block) -> pa.RecordBatch:
        keys = np.unique(block.cover()[1])
        # Without ids, any second block with the string is a tie.
        return block.send(keys, np.zeros(0, np.int64), range(1 << bits))
    return each_block(send, width, bits)


def mark_suffixes(block: Block) -> pa.RecordBatch:
    positions, strings = block.cover()
    keys, places, times = np.unique(strings, return_inverse=True, return_counts=True)
    tied = np.zeros(len(block.data) + PERIOD + 1, dtype=np.int32)
    tied[positions[(block.answers(keys) | (times > 1))[places]] + 1] = 1
    before = np.cumsum(tied, dtype=np.int32)
    marks = block.starts(block.width) & (before[PERIOD:-1] > before[:-PERIOD - 1])
    row = {name: [block.row[name]] for name in ("block", "ids", "bounds", "text")}
    return pa.RecordBatch.from_pydict(row | {"marks": [np.packbits(marks).tobytes()]}, pa.schema([
        ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("bounds", pa.list_(pa.int32())), ("text", pa.binary()), ("marks", pa.binary())]))


def suffix_sender(width: int, bits: int, buckets: range) -> Callable:
    def send(block: Block) -> pa.RecordBatch:
        positions = block.suffixes()
        keys = block.hashes(positions, width)
        inside = keys >> np.uint64(64 - bits)
        chosen = (inside >= buckets.start) & (inside < buckets.stop)
        # Texts stand in the order of their ids, so the first place of a string is in the smallest one.
        keys, first = np.unique(keys[chosen], return_index=True)
        return block.send(keys, block.ids[block.owners[positions[chosen][first]]], buckets)
    return each_block(send, width, bits)


def answered(sent: DataFrame) -> DataFrame:
    """(block, bucket, bits): for each string that a block sent, whether a smaller id has it, or without ids any other block."""
    return sent.groupBy("bucket").applyInArrow(sort_bucket, "block long, bucket int, bits binary")


def sort_bucket(key: tuple, rows: pa.Table) -> pa.Table:
    keys, bounds = decoded(rows.column("keys"))
    ids = decoded(rows.column("ids"))[0].view(np.int64)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        np.cumsum(keys[start:end], out=keys[start:end])
    order = np.argsort(keys, kind="stable").astype(np.int32)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    sizes = np.diff(np.append(first, len(keys)))
    del keys
    found = np.empty(len(order), dtype=bool)
    if len(ids):
        ids = ids[order]
        found[order] = ids > np.repeat(np.minimum.reduceat(ids, first), sizes)
    else:
        found[order] = np.repeat(sizes > 1, sizes)
    bits = [np.packbits(found[start:end]).tobytes() if found[start:end].any() else None for start, end in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"), "bits": pa.array(bits, pa.binary())}).filter(
        pa.array([part is not None for part in bits]))


def decoded(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows in one array, and the rows' bounds among them."""
    bounds = np.cumsum([0, *(len(value.as_buffer()) // 8 for value in column)])
    out = np.empty(bounds[-1], np.uint64)
    for start, end, value in zip(bounds[:-1], bounds[1:], column, strict=True):
        out[start:end] = from_planes(value.as_buffer())
    return out, bounds


def remove_suffixes(block: Block) -> pa.RecordBatch:
    positions = block.suffixes()
    keys, first, places = np.unique(block.hashes(positions, block.width), return_index=True, return_inverse=True)
    own = block.ids[block.owners[positions]]
    gone = positions[block.answers(keys)[places] | (own > own[first][places])]
    change = np.zeros(len(block.data) + 1, dtype=np.int32)
    change[gone] = 1
    change[gone + block.width] -= 1
    covered = np.cumsum(change[:-1], dtype=np.int32) > 0
    # A span ends where the next byte stays or belongs to another text.
    cut = np.zeros(len(covered) + 1, dtype=bool)
    cut[block.bounds] = True
    before, after = np.append(False, covered[:-1]), np.append(covered[1:], False)
    starts = np.flatnonzero(covered & (~before | cut[:-1]))
    ends = np.flatnonzero(covered & (~after | cut[1:])) + 1
    spans = np.searchsorted(starts, block.bounds)
    origin = np.repeat(block.bounds[:-1], np.diff(spans))
    left = np.concatenate([[0], np.cumsum(~covered)])[block.bounds]
    kept = pa.Array.from_buffers(pa.large_binary(), len(block.ids), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(block.data[~covered])])
    offsets = pa.array(spans.astype(np.int32))
    return pa.record_batch([
        pa.array(block.row["ids"], pa.int64()), np.diff(block.bounds).astype(np.int64),
        pa.ListArray.from_arrays(offsets, (starts - origin).astype(np.int32)),
        pa.ListArray.from_arrays(offsets, (ends - origin).astype(np.int32)), kept.cast(pa.binary()),
    ], ["doc_id", "n_bytes", "starts", "ends", "kept"])


def document_remains(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents under ``root`` without the passages that an earlier document has."""
    found = remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
