"""Scores of texts under language models learnt from the corpus: words alone, and prediction by partial matching."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.llm.ppm import ORDER, build_trie, context, suffix, text_grams
from cratedigger.llm.storage import stored_alone
from cratedigger.llm.words import Lookup, mix, split_words, text_bytes, text_slices, word_hashes

BLOCK_BYTES = 32 << 20
END_WORD = 0
# Both models need many numbers for each byte, so they take less text at once than other operators.
SLICE_BYTES = 1 << 20
LEAST_MERGED = 1 << 20
# Counts of grams are dealt into parts, beside these two with a row for each count: words, and short grams that every task can hold.
WORDS, SHORT = -2, -1
LEAST_PARTS = 64
# Bytes of a short gram. There are at most 256 ** 3 of them at any corpus size.
SHORT_SIZE = 3
# Groups of contexts for each block of texts.
BRANCHES = 4


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, learnt, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    Both models learn from all rows where ``learn`` holds and score all rows. Tokens are words in lower case
    (A-Z) and one end per text; a null text is empty. ``base_score`` is the log10 probability of the tokens by
    their counts, with half a count added to each. ``score`` is that of the text's bytes by prediction by partial
    matching over the last six bytes. Other columns are ignored; rows that repeat an id are scored one by one.

    Documents are dealt into blocks. Each block asks once for the count of each word and the probability of each
    gram it holds, so both models grow with the corpus and are joined, never sent whole.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learnt"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(math.ceil(size / BLOCK_BYTES), 2 * docs.sparkSession.sparkContext.defaultParallelism)
    texts = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int"))

    parts = max(blocks, LEAST_PARTS)

    def count(key: tuple, block: pa.Table) -> pa.Table:
        return count_block(key[0], block, parts)

    counts = stored_alone(texts.groupBy("block").applyInArrow(
        count, "block int, part int, key long, n long, grams binary, counts binary"), "text-counts")

    every = Window.partitionBy("key")
    words = stored_alone(counts.where(F.col("part") == WORDS).select(
        "block", "key", "n", F.sum("n").over(every).alias("count"),
        (F.row_number().over(every.orderBy("block")) == 1).alias("first")).where("count > 0"), "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if("first")).first()

    def score(key: tuple, block: pa.Table, known: pa.Table) -> pa.Table:
        return score_block(block, known, tokens, distinct)

    known = words.select("block", "key", "count").unionByName(gram_scores(counts, BRANCHES * blocks), allowMissingColumns=True)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def count_block(number: int, block: pa.Table, parts: int) -> pa.Table:
    """How often the learnt texts of a block have each word and each gram of the block (0 for those of other texts only)."""
    words, grams = Tally(), Tally()
    for whole in block.to_batches():
        for batch in text_slices(whole, "text", SLICE_BYTES):
            learnt = np.asarray(batch.column("learnt"))
            split = split_words(batch.column("text"))
            words.count(word_hashes(split), np.repeat(learnt, np.diff(split.first)))
            words.add(np.array([END_WORD], np.uint64), learnt.sum(keepdims=True))
            coded, bounds = text_grams(split)
            grams.count(coded, np.repeat(learnt, np.diff(bounds)))
    (words, word_counts), (grams, gram_counts) = words.total(), grams.total()
    short, short_counts = summed(grams[gram_counts > 0] & np.uint64((1 << 8 * SHORT_SIZE) - 1), gram_counts[gram_counts > 0])
    # Grams that begin alike share a part: their keys stand close together and take little room.
    numbers, grams, gram_counts = dealt(mix(grams >> np.uint64(24)) % np.uint64(parts), grams, gram_counts)
    single = pa.table({
        "part": np.repeat(np.array([WORDS, SHORT], np.int32), [len(words), len(short)]),
        "key": np.concatenate([words, short]).view(np.int64), "n": np.concatenate([word_counts, short_counts]).astype(np.int64)})
    table = pa.concat_tables([single, pa.table({"part": numbers, "grams": grams, "counts": gram_counts})], promote_options="default")
    return table.add_column(0, "block", pa.repeat(pa.scalar(number, pa.int32()), len(table)))


class Tally:
    """Sums of counts by key. Added keys are merged once they outnumber the distinct ones, so memory follows the latter."""

    def __init__(self):
        self.keys, self.counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
        self.waiting = 0

    def count(self, keys: np.ndarray, learnt: np.ndarray) -> None:
        """Add one for each learnt key, and nothing for the others, which are listed all the same."""
        self.add(*np.unique(keys[learnt], return_counts=True))
        others, times = np.unique(keys[~learnt], return_counts=True)
        self.add(others, 0 * times)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts.astype(np.int32))
        self.waiting += len(keys)
        if self.waiting > max(len(self.keys[0]), LEAST_MERGED):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys in order, and their counts."""
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        self.keys, self.counts = [], []
        keys, counts = summed(keys, counts)
        self.keys, self.counts, self.waiting = [keys], [counts], 0
        return keys, counts


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(counts[order], first, dtype=counts.dtype)


def dealt(places: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """The distinct places in order, and for each the keys and counts that belong there."""
    order = np.argsort(places.astype(np.int32), kind="stable")
    places = places[order].astype(np.int32)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    bounds = np.append(first, len(places))
    return places[first], packed(keys[order], bounds), packed(counts[order], bounds)


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The values between each two neighbouring bounds as the bytes of one entry."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all entries of a packed column, and the entries' bounds among them."""
    data, bounds = text_bytes(column.cast(pa.large_binary()).combine_chunks())
    return data.view(kind), bounds // np.dtype(kind).itemsize


def gram_scores(counts: DataFrame, branches: int) -> DataFrame:
    """(block, grams, scores): the log10 probability of the last byte of each gram that a block holds, by all counts.

    The probability of a gram follows from the grams that have the same last bytes of context, and from
    the short grams. So each gram is counted in its part, scored once in the branch of its context, and handed
    back to the blocks by its part.
    """
    short = counts.where(F.col("part") == SHORT).groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    base = counts.sparkSession.sparkContext.broadcast(
        levels(np.asarray(short.column("key")).view(np.uint64), np.asarray(short.column("n")), range(1, SHORT_SIZE + 1)))
    grams = counts.where("part >= 0")

    def add(key: tuple, part: pa.Table) -> pa.Table:
        keys, times = summed(unpacked(part.column("grams"), np.uint64)[0], unpacked(part.column("counts"), np.int32)[0].astype(np.int64))
        places, keys, times = dealt(mix(context(keys, SHORT_SIZE)) % np.uint64(branches), keys, times)
        return pa.table({"part": pa.repeat(key[0], len(places)), "branch": places, "grams": keys, "counts": times})

    def score(branch: pa.Table) -> pa.Table:
        (keys, bounds), (times, _) = unpacked(branch.column("grams"), np.uint64), unpacked(branch.column("counts"), np.int64)
        own = levels(keys[times > 0], times[times > 0], range(SHORT_SIZE + 1, ORDER + 2))
        trie = build_trie(*(np.concatenate(pair) for pair in zip(base.value, own)))
        return pa.table({"part": branch.column("part"), "grams": branch.column("grams"),
                         "scores": packed(trie.score(keys).astype(np.float32), bounds)})

    def hand_back(part: pa.Table, scored: pa.Table) -> pa.Table:
        index, scores = Lookup(unpacked(scored.column("grams"), np.uint64)[0]), unpacked(scored.column("scores"), np.float32)[0]
        keys, bounds = unpacked(part.column("grams"), np.uint64)
        return pa.table({"block": part.column("block"), "grams": part.column("grams"), "scores": packed(scores[index.find(keys)], bounds)})

    sums = grams.select("part", "grams", "counts").groupBy("part").applyInArrow(add, "part int, branch int, grams binary, counts binary")
    scored = stored_alone(sums.groupBy("branch").applyInArrow(score, "part int, grams binary, scores binary"), "gram-scores")
    return grams.select("block", "part", "grams").groupBy("part").cogroup(scored.groupBy("part")).applyInArrow(
        hand_back, "block int, grams binary, scores binary")


def levels(grams: np.ndarray, counts: np.ndarray, sizes: range) -> tuple[np.ndarray, ...]:
    """The last bytes of the grams in the given sizes with their counts, and the same for the contexts before the last byte."""
    nodes = [summed(suffix(grams, size), counts) for size in sizes]
    contexts = [summed(context(grams, size - 1), counts) for size in sizes]
    return tuple(np.concatenate(column) for level in (nodes, contexts) for column in zip(*level))


def score_block(block: pa.Table, known: pa.Table, tokens: int, distinct: int) -> pa.Table:
    index = Lookup(known.column("key").drop_null().to_numpy().view(np.uint64))
    counts = np.append(known.column("count").drop_null().to_numpy(), 0)
    gram_index, scores = Lookup(unpacked(known.column("grams"), np.uint64)[0]), unpacked(known.column("scores"), np.float32)[0]
    out = []
    for whole in block.to_batches():
        for batch in text_slices(whole, "text", SLICE_BYTES):
            split = split_words(batch.column("text"))
            found = counts[index.find(word_hashes(split))]
            end = counts[index.find(np.array([END_WORD], dtype=np.uint64))][0]
            total = math.log10(tokens + 0.5 * (distinct + 1))
            sizes = np.diff(split.first)
            grams, bounds = text_grams(split)
            out.append(pa.table({
                "doc_id": batch.column("doc_id"), "learnt": batch.column("learnt"), "n_tokens": sizes + 1,
                "n_known": run_sums(found > 0, split.first).astype(np.int64) + int(end > 0),
                "train_tokens": pa.repeat(pa.scalar(tokens, pa.int64()), len(sizes)),
                "base_score": run_sums(np.log10(found + 0.5), split.first) + math.log10(end + 0.5) - total * (sizes + 1),
                "score": run_sums(scores[gram_index.find(grams)], bounds)}))
    return pa.concat_tables(out)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two neighbouring bounds."""
    sums = np.add.reduceat(np.append(values, 0).astype(np.float64), bounds[:-1]) if len(bounds) > 1 else np.zeros(0)
    return np.where(np.diff(bounds) > 0, sums, 0.0)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents under ``root``, learnt from four fifths of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    found = score_texts(documents, ~held_out)
    return found.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
