"""Benchmark passages in training documents, found by spaced-seed hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.sieve import build_sieve, passing
from cratedigger.llm.storage import stored
from cratedigger.llm.words import BASE, lowered, powers, split_words, text_slices, word_hashes

# Each mask looks at the words under its ones and ignores those under its zeros, so a changed word hides
# a passage from some places only.
MASKS = ("111001011", "110110101", "101011011")
# Items of fewer words than this use shorter masks too. With them, no item is missed that has one word in five changed.
SHORT_ITEM_WORDS = 16
SHORT_MASKS = ("11111", "10110011", "110101001")
# Items of fewer words than this must stand in the text unchanged.
VERBATIM_WORDS = 9
# A passage counts from so many words on, or as a whole item if that is shorter, with this share of equal words.
PASSAGE_WORDS = 13
EQUAL_SHARE = 0.8


def seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """For each place at which the mask fits, a hash of the words it looks at."""
    places = max(0, len(hashes) - len(mask) + 1)
    seed = np.zeros(places, dtype=np.uint64)
    for i, (used, factor) in enumerate(zip(mask, powers(BASE, len(mask)))):
        if used == "1":
            seed += hashes[i: i + places] * factor
    return seed


def seeds(batches: Iterator[pa.RecordBatch], sieve: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """(id, seed, place) for the seeds of documents that the sieve lets pass or, without a sieve, for those of benchmark items."""
    for whole in batches:
        for batch in text_slices(whole, "text"):
            words = split_words(lowered(batch.column("text")))
            hashes, sizes = word_hashes(words), np.diff(words.first)
            for mask in MASKS + SHORT_MASKS:
                seed = seed_hashes(hashes, mask)
                at = np.arange(len(seed)) if sieve is None else passing(sieve, seed)
                text = np.searchsorted(words.first, at, side="right") - 1
                inside = at + len(mask) <= words.first[text + 1]
                if sieve is None and mask in SHORT_MASKS:
                    inside &= sizes[text] < SHORT_ITEM_WORDS
                at, text = at[inside], text[inside]
                yield pa.record_batch([batch.column("id").take(pa.array(text)), pa.array(seed[at].view(np.int64)),
                                       pa.array(at - words.first[text])], ["id", "seed", "place"])


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(doc_id, item_id, doc_word, item_word, words, equal_words): the longest passage of each item in each document that has one.

    A passage is a stretch of words that stands in both with at most one word in five changed: PASSAGE_WORDS or more,
    or the whole item if it is shorter. Items of five to eight words must stand there unchanged. Still shorter ones can't be
    told from common phrases and match nothing, like null and empty texts. Documents without a passage have no row. Repeated ids count as one
    document or item each; rows with a null id are ignored, and so are other columns.

    The seeds of the benchmark first sieve those of the documents, in a bitmap of fixed size. What
    passes is joined with them exactly, and only documents with a common seed are read again and compared word by word.
    """
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")).where("id IS NOT NULL")
    items = benchmark.select(benchmark[item_column].alias("id"), benchmark[item_text_column].cast("string").alias("text")).where(
        "id IS NOT NULL")
    kind, item_kind = (x.schema["id"].dataType.simpleString() for x in (texts, items))
    tests = stored(items.mapInArrow(seeds, f"id {item_kind}, seed long, place long"), "test-seeds")
    sieve = docs.sparkSession.sparkContext.broadcast(build_sieve(tests.select(F.col("seed").alias("key"))))
    hits = texts.mapInArrow(lambda batches: seeds(batches, sieve.value), f"id {kind}, seed long, place long")
    common = hits.join(tests.select("seed", F.col("id").alias("item_id"), F.col("place").alias("item_place")), "seed")
    shifts = common.groupBy("id", "item_id").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
    asked = stored(shifts.join(items.select(F.col("id").alias("item_id"), F.col("text").alias("item_text")), "item_id"), "shifts")
    found = texts.join(asked, "id").mapInArrow(
        compare, f"doc_id {kind}, item_id {item_kind}, doc_word long, item_word long, words long, equal_words long")
    longest = F.max_by(F.struct("doc_word", "item_word", "words", "equal_words"), F.struct("words", "equal_words", -F.col("doc_word")))
    return found.groupBy("doc_id", "item_id").agg(longest.alias("passage")).select("doc_id", "item_id", "passage.*")


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest passage of each row's item in its text along the shifts given, if it is long enough."""
    for whole in batches:
        for batch in text_slices(whole, "text"):
            texts, items = split_words(lowered(batch.column("text"))), split_words(lowered(batch.column("item_text")))
            text_hashes, item_hashes = word_hashes(texts), word_hashes(items)
            rows, found = [], []
            for i, shifts in enumerate(batch.column("shifts")):
                text = text_hashes[texts.first[i]: texts.first[i + 1]]
                item = item_hashes[items.first[i]: items.first[i + 1]]
                best = max((passage(text, item, shift) for shift in shifts.as_py()), key=lambda p: (p[2], p[3]))
                changed = best[2] - best[3]
                if best[2] >= min(PASSAGE_WORDS, len(item)) and not (changed and len(item) < VERBATIM_WORDS):
                    rows.append(i)
                    found.append(best)
            columns = np.array(found, dtype=np.int64).reshape(-1, 4).T
            yield pa.record_batch([batch.column("id").take(pa.array(rows, pa.int64())),
                                   batch.column("item_id").take(pa.array(rows, pa.int64())), *map(pa.array, columns)],
                                  ["doc_id", "item_id", "doc_word", "item_word", "words", "equal_words"])


def passage(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int, int]:
    """Start in the text, start in the item, length and equal words of the longest stretch with EQUAL_SHARE of equal words.

    ``shift`` is where the item would start in the text. The stretch begins and ends with equal words,
    except that it takes in a changed word at either end of the item.
    """
    start, end = max(0, -shift), min(len(item), len(text) - shift)
    equal = item[start:end] == text[start + shift: end + shift]
    # A stretch has the share if this running balance is no lower at its end than at its start.
    balance = np.concatenate([[0], np.cumsum(equal - EQUAL_SHARE)]) + 1e-9 * np.arange(len(equal) + 1)
    # The first place as low as each value, for each end.
    lowest = np.minimum.accumulate(balance)
    starts = np.searchsorted(-lowest, -balance, side="left")
    length = np.arange(len(balance)) - starts
    stop = int(length.argmax())
    first = int(starts[stop])
    return first + start + shift, first + start, stop - first, int(equal[first:stop].sum())


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark passages in all documents under ``root``."""
    return find_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
