"""Audit of sources: how far the vocabulary of each source is from that of the others and of its whole language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.llm.storage import stored
from cratedigger.llm.words import split_words, text_slices

LEAST_DOCS = 30
TOP_TERMS = 50
# Each kept term counts this often more in every group, so that no share is zero.
EXTRA = 5
# Terms are runs of letters A-Z and of bytes of other alphabets.
BETWEEN = np.ones(256, dtype=bool)
BETWEEN[97:123] = BETWEEN[128:] = False

SLICE_BYTES = 1 << 20
MOST_ENTRIES = 4_000_000
STRIPES = "lang string, term string, docs long, sources array<string>, counts array<long>"
STRIPE_ROWS = 50_000


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): distances between the term shares of sources, in billionths.

    A language keeps the terms that at least ``least_docs`` of its documents hold. Each source of a
    language gives each kept term a share: its count there plus EXTRA, over all such sums. Part
    ``pair`` compares a source with each other source of its language by the sum of absolute
    differences over all kept terms. Part ``term`` lists the ``top_terms`` terms that a source uses more than its
    whole language, by that difference. Ranks start at 1 in each source and part; ties are in order of the items.

    Null texts, languages and sources are read as empty; a source without terms still takes part
    in pairs. Repeated rows count each time. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(*(F.coalesce(docs[name].cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    stripes = stored(texts.mapInArrow(fold_documents, STRIPES), "stripes")
    common = stripes.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs")
    cells = stripes.join(common, ["lang", "term"]).select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("cell"))
    cells = stored(cells.groupBy("lang", "term", F.col("cell.sources").alias("source")).agg(F.sum("cell.counts").alias("n")), "cells")

    # One row for each source of a language, numbered, with the sum of its counts.
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place")), "groups")
    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).getField("total").alias("totals"))
    terms = cells.groupBy("lang").agg(F.countDistinct("term").alias("terms"))
    merged = cells.join(groups.select("lang", "source", "place"), ["lang", "source"]).groupBy("lang", "term").agg(
        F.collect_list(F.struct("place", "n")).alias("stripe"))
    found = stored(merged.join(langs.join(terms, "lang"), "lang").mapInArrow(
        emit_divergences, "lang string, place int, other int, term string, value long"), "divergences")

    sums = found.where("term IS NULL").groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("place <> other").join(sums, ["lang", "place", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    lifted = found.where("term IS NOT NULL").join(groups, ["lang", "place"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    return ranked(pairs).unionAll(ranked(lifted).where(F.col("rank") <= top_terms))


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def fold_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of whole documents: for a term of a language, the number of documents and the count in each source.

    Entries of a document and a term are gathered up to MOST_ENTRIES, folded into stripes and passed on.
    """
    groups: dict[tuple[str, str], int] = {}
    held: list[tuple[np.ndarray, pa.DictionaryArray, np.ndarray]] = []
    size = 0
    for whole in batches:
        for batch in text_slices(whole, "text", SLICE_BYTES):
            own = np.array([groups.setdefault(pair, len(groups)) for pair in
                            zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)], np.int64)
            words = split_words(batch.column("text"), BETWEEN)
            terms = term_strings(words.data, words.starts, words.ends).dictionary_encode()
            count = max(1, len(terms.dictionary))
            owners = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            keys, times = np.unique(owners * count + np.asarray(terms.indices), return_counts=True)
            held.append((own[keys // count], pa.DictionaryArray.from_arrays((keys % count).astype(np.int32), terms.dictionary), times))
            size += len(keys)
            if size >= MOST_ENTRIES:
                yield from fold(held, list(groups))
                held, size = [], 0
    if size:
        yield from fold(held, list(groups))


def term_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words that stand at these places of the text, as an array of strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    letters = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def fold(held: list[tuple[np.ndarray, pa.DictionaryArray, np.ndarray]], groups: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    terms = pa.chunked_array([part for _, part, _ in held]).unify_dictionaries()
    names = terms.chunk(0).dictionary.cast(pa.string())
    codes = np.concatenate([np.asarray(chunk.indices) for chunk in terms.chunks]).astype(np.int64)
    own, times = np.concatenate([part for part, _, _ in held]), np.concatenate([part for _, _, part in held])
    langs = {lang: i for i, lang in enumerate(dict.fromkeys(lang for lang, _ in groups))}
    lang_of = np.array([langs[lang] for lang, _ in groups])
    keys = (lang_of[own] * len(names) + codes) * len(groups) + own
    order = np.argsort(keys)
    keys = keys[order]
    cells = np.flatnonzero(np.diff(keys, prepend=-1))
    counts, docs = np.add.reduceat(times[order], cells), np.diff(np.append(cells, len(keys)))
    stripe_keys, source = np.divmod(keys[cells], len(groups))
    first = np.flatnonzero(np.diff(stripe_keys, prepend=-1))
    bounds = np.append(first, len(cells))
    docs = np.add.reduceat(docs, first)
    lang, term = np.divmod(stripe_keys[first], len(names))
    lang_names, source_names = pa.array(list(langs), pa.string()), pa.array([name for _, name in groups], pa.string())
    for start in range(0, len(first), STRIPE_ROWS):
        rows = slice(start, start + STRIPE_ROWS)
        offsets = bounds[start: start + STRIPE_ROWS + 1]
        inside, offsets = slice(offsets[0], offsets[-1]), pa.array((offsets - offsets[0]).astype(np.int32))
        yield pa.record_batch([
            lang_names.take(pa.array(lang[rows])), names.take(pa.array(term[rows])), pa.array(docs[rows]),
            pa.ListArray.from_arrays(offsets, source_names.take(pa.array(source[inside]))),
            pa.ListArray.from_arrays(offsets, pa.array(counts[inside])),
        ], ["lang", "term", "docs", "sources", "counts"])


def emit_divergences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per merged stripe: the terms that a source uses more than its language; per batch: the sums of differences of each two sources."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            part = batch.take(pa.array(np.flatnonzero(np.asarray(langs.indices) == code)))
            totals = np.array(part.column("totals")[0].as_py(), dtype=np.int64)
            stripes = part.column("stripe")
            cells = stripes.flatten()
            counts = np.zeros((part.num_rows, len(totals)), dtype=np.int64)
            rows = np.repeat(np.arange(part.num_rows), np.asarray(stripes.value_lengths()))
            counts[rows, np.asarray(cells.field("place"))] = np.asarray(cells.field("n"))
            extra = EXTRA * part.column("terms")[0].as_py()
            shares = billionths(counts + EXTRA, totals + extra)
            whole = billionths(counts.sum(axis=1) + EXTRA, totals.sum() + extra)
            lift = np.where(counts > 0, shares - whole[:, None], 0)
            row, place = np.nonzero(lift > 0)
            yield divergences(lang, place, pa.nulls(len(row), pa.int32()), part.column("term").take(pa.array(row)), lift[row, place])
            for place in range(len(totals)):
                sums = np.abs(shares - shares[:, place: place + 1]).sum(axis=0)
                yield divergences(lang, np.full(len(sums), place), pa.array(np.arange(len(sums), dtype=np.int32)),
                                  pa.nulls(len(sums), pa.string()), sums)


def divergences(lang: str, place: np.ndarray, other: pa.Array, term: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.repeat(pa.scalar(lang, pa.string()), len(place)), pa.array(place.astype(np.int32)), other, term, pa.array(value)],
                           ["lang", "place", "other", "term", "value"])


def billionths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(10 ** 9 * part / whole) without overflow for wholes below 9e15: three decimal digits at a time."""
    digits = np.zeros_like(part)
    for _ in range(3):
        more, part = np.divmod(part * 1000, whole)
        digits = digits * 1000 + more
    return digits + 1


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the sources of all documents under ``root``."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
