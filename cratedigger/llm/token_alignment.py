"""Alignment of two tokenizers: which of their tokens cover the same bytes of a text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.llm.storage import stored
from cratedigger.llm.word_coder import TokenizerFile
from cratedigger.llm.words import text_slices

SLICE_BYTES = 1 << 19
BLOCK_LINKS = 1_500_000
ALIGNED = ("a_ids array<int>, b_ids array<int>, a_groups array<int>, b_groups array<int>, "
           "linked_a array<int>, linked_b array<int>")
DIGEST = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


@dataclass
class Alignment:
    """The tokens of some texts, one text after the other. ``*_first`` are the texts' bounds among tokens, links and groups.

    ``a_groups`` and ``b_groups`` give each token's group, ``link_a`` and ``link_b`` the tokens of each link.
    """

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    group_first: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    link_first: np.ndarray


def align(texts: pa.Array, a: TokenizerFile, b: TokenizerFile) -> Alignment:
    """Align the tokens of a blank and each text.

    Tokens of both kinds are sorted by their first byte. A group ends where a token starts at the
    largest end so far, and inside a group each token overlaps the latest one of the other kind.
    """
    plain = texts.cast(pa.binary()).to_pylist()
    named = [" " + text.decode(errors="replace") if text else "" for text in plain]
    (a_ids, a_first, a_good), (b_ids, b_first, b_good) = a.coder.encode_texts(named), b.coder.encode_texts(named)
    good = a_good & b_good
    (a_ids, a_first), (b_ids, b_first) = kept(a_ids, a_first, good), kept(b_ids, b_first, good)
    sizes = np.concatenate([a.coder.sizes[a_ids], b.coder.sizes[b_ids]])
    ends = np.concatenate([np.cumsum(sizes[:len(a_ids)]), np.cumsum(sizes[len(a_ids):])])
    order = np.lexsort((ends - sizes,))
    of_b = order >= len(a_ids)
    reached = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), dtype=bool)
    breaks[1:] = (ends - sizes)[order][1:] >= reached[:-1]
    groups = np.cumsum(breaks) - 1
    latest_a = np.maximum.accumulate(np.where(of_b, -1, order))
    latest_b = np.maximum.accumulate(np.where(of_b, order - len(a_ids), -1))
    a_groups = groups[~of_b]
    group_first = np.append(a_groups, groups[-1:] + 1)[a_first] if len(order) else np.zeros_like(a_first)
    # All tokens but the first of each group make one link.
    return Alignment(a_ids, b_ids, a_first, b_first, a_groups, groups[of_b], group_first,
                     latest_a[~breaks], latest_b[~breaks], a_first + b_first - group_first)


def kept(ids: np.ndarray, first: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids and bounds without the tokens of texts that aren't good."""
    counts = np.diff(first)
    return ids[np.repeat(good, counts)], np.concatenate([[0], np.cumsum(counts * good)])


def token_alignments(docs: DataFrame, a: TokenizerFile, b: TokenizerFile, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: the ids of both tokenizers for a blank and the text, and how they belong together.

    ``a_groups`` and ``b_groups`` number the group of each token: groups are cut where tokens of
    both kinds end at the same byte. Link i joins token ``linked_a[i]`` with token ``linked_b[i]``,
    whose bytes overlap. Null and empty texts have no tokens, nor have texts that one of the
    tokenizers doesn't give back byte by byte. Strings of special tokens are plain text. Other columns
    of ``docs`` are ignored; repeated and null ids are kept.
    """
    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text", SLICE_BYTES):
                found = align(batch.column("text"), a, b)

                def lists(values: np.ndarray, first: np.ndarray, origin: np.ndarray | None = None) -> pa.Array:
                    shifted = values if origin is None else values - np.repeat(origin[:-1], np.diff(first))
                    return pa.ListArray.from_arrays(first.astype(np.int32), shifted.astype(np.int32))

                yield pa.record_batch([
                    batch.column("doc_id"), lists(found.a, found.a_first), lists(found.b, found.b_first),
                    lists(found.a_groups, found.a_first, found.group_first), lists(found.b_groups, found.b_first, found.group_first),
                    lists(found.link_a, found.link_first, found.a_first), lists(found.link_b, found.link_first, found.b_first),
                ], ["doc_id", "a_ids", "b_ids", "a_groups", "b_groups", "linked_a", "linked_b"])

    return texts.mapInArrow(rows, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")


def alignment_statistics(docs: DataFrame, a: TokenizerFile, b: TokenizerFile, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: the sizes and a digest of its alignment, and how common its links are among all documents.

    The count of a pair of ids is the number of rows that link it. ``count_sum`` adds the counts of
    a document's links; ``n_best`` is how many of them have the highest count of their A id.
    Rows without tokens have zeros and an empty digest.

    Texts are aligned once. The links of a block of documents travel as one row, together with the
    counts of that block, so a pair is shuffled once per block instead of once per occurrence.
    """
    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for found in gathered(batches, a, b):
            yield pack_block(block, found)
            block += 1

    packed = stored(texts.mapInArrow(blocks, (
        f"block long, docs array<struct<doc_id: {kind}, {DIGEST.replace(' ', ': ').replace(',:', ',')}>>, "
        "pairs array<long>, held array<int>, links binary")), "links")
    pairs = packed.select("block", F.explode(F.arrays_zip("pairs", "held")).alias("pair")).select("block", "pair.*")
    counts = pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("held").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", "count", (F.col("count") == highest).alias("best"))
    known = pairs.select(F.col("block").alias("home"), F.col("pairs").alias("pair")).join(counts, "pair")
    return packed.select("block", "docs", "links").groupBy("block").cogroup(known.groupBy("home")).applyInArrow(
        add_counts, f"doc_id {kind}, {DIGEST}, n_best long, count_sum long")


def gathered(batches: Iterator[pa.RecordBatch], a: TokenizerFile, b: TokenizerFile) -> Iterator[list[tuple[pa.Table, np.ndarray]]]:
    """The digests and linked pairs of slices of texts, in blocks of about BLOCK_LINKS links."""
    block, size = [], 0
    for whole in batches:
        for batch in text_slices(whole, "text", SLICE_BYTES):
            found = align(batch.column("text"), a, b)
            links = found.a[found.link_a].astype(np.int64) << 32 | found.b[found.link_b]
            block.append((pa.table({
                "doc_id": batch.column("doc_id"), "n_a": np.diff(found.a_first), "n_b": np.diff(found.b_first),
                "n_groups": np.diff(found.group_first), "n_links": np.diff(found.link_first), "groups_sha256": digests(found)}), links))
            size += len(links)
            if size >= BLOCK_LINKS:
                yield block
                block, size = [], 0
    if block:
        yield block


def pack_block(block: int, found: list[tuple[pa.Table, np.ndarray]]) -> pa.RecordBatch:
    """One row with the digests of the documents, the distinct pairs, how many documents hold each, and all links as places among the pairs."""
    docs = pa.concat_tables([table for table, _ in found]).combine_chunks()
    pairs, places = np.unique(np.concatenate([links for _, links in found]), return_inverse=True)
    owners = np.repeat(np.arange(len(docs)), np.asarray(docs.column("n_links")))
    held = np.bincount(np.unique(owners * len(pairs) + places) % max(1, len(pairs)), minlength=len(pairs))
    rows = pa.StructArray.from_arrays([column.combine_chunks() for column in docs.columns], docs.column_names)

    def one(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), values)

    links = pa.compress(places.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)
    return pa.record_batch([pa.array([block]), one(rows), one(pairs), one(held.astype(np.int32)), pa.array([links])],
                           ["block", "docs", "pairs", "held", "links"])


def add_counts(key: tuple, block: pa.Table, known: pa.Table) -> pa.Table:
    """The digests of a block's documents with the sums over their links."""
    docs = block.column("docs").combine_chunks().flatten()
    sizes = np.asarray(docs.field("n_links"))
    order = np.argsort(np.asarray(known.column("pair")))
    planes = pa.decompress(block.column("links")[0].as_py(), int(sizes.sum()) * 4, "zstd", asbytes=True) if sizes.sum() else b""
    places = np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
    first = np.concatenate([[0], np.cumsum(sizes)])

    def summed(column: str) -> np.ndarray:
        values = np.asarray(known.column(column)).astype(np.int64)[order]
        return np.diff(np.concatenate([[0], np.cumsum(values[places])])[first])

    return pa.table([*docs.flatten(), summed("best"), summed("count")],
                    names=[*(field.name for field in docs.type), "n_best", "count_sum"])


def digests(found: Alignment) -> list[str]:
    """The SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
    a_last, b_last = (np.append(np.diff(groups) > 0, True) for groups in (found.a_groups, found.b_groups))
    total = len(found.a) + len(found.b)
    groups = int(found.group_first[-1])
    # Tokens of the other kind that stand before each token: those of earlier groups, or of its own group too.
    b_before = np.searchsorted(found.b_groups, np.arange(groups))
    a_before = np.searchsorted(found.a_groups, np.arange(groups), side="right")
    written = np.empty(total, dtype=object)
    written[np.arange(len(found.a)) + b_before[found.a_groups]] = numbers(found.a, a_last, "|")
    written[np.arange(len(found.b)) + a_before[found.b_groups]] = numbers(found.b, b_last, ";")
    first = found.a_first + found.b_first
    return [hashlib.sha256("".join(written[start:end])[:-1].encode()).hexdigest() if end > start else ""
            for start, end in zip(first[:-1], first[1:], strict=True)]


def numbers(ids: np.ndarray, last: np.ndarray, end: str) -> np.ndarray:
    """Each id in decimal, followed by ``end`` if it is the last of its group and by a comma if not."""
    distinct, places = np.unique(ids * 2 + last, return_inverse=True)
    names = np.array([f"{code >> 1}{end if code & 1 else ','}" for code in distinct.tolist()], dtype=object)
    return names[places] if len(names) else np.zeros(0, dtype=object)


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of all documents under ``root`` between a byte-level vocabulary and one of pieces."""
    a, b = TokenizerFile.read("byte_bpe_50k.json"), TokenizerFile.read("piece_bpe_32k.model")
    return alignment_statistics(spark.read.parquet(f"{root}/documents.parquet"), a, b)
