"""Language identification in two steps: the language family, then pairwise support vector machines within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.llm.storage import stored
from cratedigger.llm.words import LOWER, lowered, text_bytes, text_slices

UNKNOWN = "und"
# Families of languages by ISO 639-1 code; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}

FEATURES = 1 << 11
# Each byte has a score for every classifier, so texts are taken in small slices.
SLICE_BYTES = 1 << 20
# Texts per language that the classifiers are fitted on.
SAMPLE_TEXTS = 300

# The sample is a few MB, so more tasks would only add to the cost of each iteration.
FIT_TASKS = 4

# Letters of the Latin alphabet and all bytes above ASCII stay, everything else separates words.
LETTER = LOWER.copy()
LETTER[:128][~np.array([chr(i).isalpha() for i in range(128)])] = 32


@dataclass
class LanguageModel:
    """Linear scores over the shares of hashed byte trigrams.

    Columns of ``weights`` are first one per family, then one per pair of languages of a family;
    a positive pair score speaks for the first of the two.
    """

    weights: np.ndarray
    intercepts: np.ndarray
    families: list[list[str]]
    pairs: list[tuple[str, str]]


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts in order, and each text's bounds among them. Trigrams that only separate words are left out."""
    raw, offsets = text_bytes(lowered(texts))
    # A blank before and after each text marks the edges of its first and last word.
    shifted = offsets + 2 * np.arange(len(offsets))
    data = np.full(shifted[-1], 32, dtype=np.uint32)
    data[np.arange(len(raw)) + np.repeat(2 * np.arange(len(texts)) + 1, np.diff(offsets))] = LETTER[raw]
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    keep = (data[1:-1] != 32) | ((data[:-2] != 32) & (data[2:] != 32))
    ends = shifted[1:-1]
    keep[ends - 2] = keep[ends - 1] = False
    codes = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(2654435761)
    counts = np.concatenate([[0], np.cumsum(keep)])
    return (codes[keep] >> np.uint32(21)).astype(np.int64), counts[np.minimum(shifted, len(keep))]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of rows between neighbouring bounds."""
    total = np.zeros((len(values) + 1, values.shape[1]))
    np.cumsum(values, axis=0, dtype=np.float64, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, "text"):
            codes, bounds = trigrams(batch.column("text"))
            shares = np.array([np.bincount(codes[a:b], minlength=FEATURES) / max(b - a, 1)
                               for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
            offsets = np.arange(0, shares.size + 1, FEATURES, dtype=np.int32)
            yield pa.record_batch([batch.column("lang"), pa.ListArray.from_arrays(offsets, shares.ravel())], ["lang", "shares"])


def language_sample(labelled: DataFrame, sample_texts: int) -> DataFrame:
    """(text, lang): the ``sample_texts`` different texts of each language with the lowest hashes, once each."""
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.xxhash64("text").alias("hash"))
    lowest = known.select("lang", "hash").distinct().withColumn(
        "n", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))).where(F.col("n") <= sample_texts).drop("n")
    # Copies meet only after each task has reduced its own to one.
    return known.join(F.broadcast(lowest), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text")).select("text", "lang")


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit on rows (text, lang), with at most ``sample_texts`` different texts of each language, chosen by a hash of the text.

    Rows without text or language are ignored. Without any row, the model knows no language.
    """
    rows = stored(language_sample(labelled, sample_texts).mapInArrow(features, "lang string, shares array<double>"), "language-sample").select(
        "lang", array_to_vector("shares").alias("features")).coalesce(FIT_TASKS).cache()
    languages = sorted(row[0] for row in rows.select("lang").distinct().collect())
    by_family: dict[str, list[str]] = {}
    for language in languages:
        by_family.setdefault(FAMILY.get(language, language), []).append(language)
    families = list(by_family.values())
    pairs = [pair for family in families for pair in combinations(family, 2)]
    weights = np.zeros((FEATURES, len(families) + len(pairs)))
    intercepts = np.zeros(len(families) + len(pairs))
    if len(families) > 1:
        numbers = F.create_map(*(F.lit(x) for i, family in enumerate(families) for code in family for x in (code, float(i))))
        model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=10).fit(
            rows.withColumn("label", numbers[F.col("lang")]))
        weights[:, : len(families)] = model.coefficientMatrix.toArray().T
        intercepts[: len(families)] = model.interceptVector.toArray()
    for i, (first, second) in enumerate(pairs, len(families)):
        pair = rows.where(F.col("lang").isin(first, second)).withColumn("label", (F.col("lang") == first).cast("double"))
        machine = LinearSVC(regParam=1e-2, maxIter=10).fit(pair)
        weights[:, i], intercepts[i] = machine.coefficients.toArray(), machine.intercept
    rows.unpersist()
    return LanguageModel(weights.astype(np.float32), intercepts, families, pairs)


def identify(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The language of each text, and a score between 0 and 1: the family's probability times that of the closest vote."""
    codes, bounds = trigrams(texts)
    scores = sums(model.weights[codes], bounds) / np.maximum(np.diff(bounds), 1)[:, None] + model.intercepts
    odds = np.exp(scores[:, : len(model.families)] - scores[:, : len(model.families)].max(axis=1, keepdims=True))
    odds /= odds.sum(axis=1, keepdims=True)
    family = odds.argmax(axis=1)
    names, certain = np.full(len(texts), UNKNOWN, dtype=object), odds.max(axis=1)
    for number, languages in enumerate(model.families):
        own = np.flatnonzero(family == number)
        votes, least = np.zeros((len(own), len(languages))), np.ones((len(own), len(languages)))
        for i, pair in enumerate(model.pairs, len(model.families)):
            if pair[0] in languages:
                chance = 1 / (1 + np.exp(-np.clip(2 * scores[own, i], -50, 50)))
                for language, share in zip(pair, (chance, 1 - chance), strict=True):
                    column = languages.index(language)
                    votes[:, column] += (share > 0.5) + share / (len(languages) + 1)
                    least[:, column] = np.minimum(least[:, column], share)
        best = votes.argmax(axis=1)
        names[own] = np.array(languages, dtype=object)[best]
        certain[own] *= least[np.arange(len(own)), best]
    silent = ~np.asarray(pc.match_substring_regex(texts, r"\p{L}").fill_null(False))
    names[silent], certain[silent] = UNKNOWN, 0
    return names.tolist(), certain


def predict_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with the columns lang_pred and score in place of any of these names.

    Every text is read in full. A null text and one without letters is ``und`` with score 0, as is
    every text if the model knows no language.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, text_column, SLICE_BYTES):
                found, certain = (identify(batch.column(text_column), model) if model.families
                                  else ([UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)))
                yield pa.record_batch([*(batch.column(c) for c in names), pa.array(found, pa.string()), pa.array(certain)],
                                      [*names, "lang_pred", "score"])

    schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*names).mapInArrow(predict, schema)


def held_out(id_column: Column, folds: int, fold: int) -> Column:
    """Whether the document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_model(documents: DataFrame) -> LanguageModel:
    """A model of the languages that three quarters of the documents are labelled with."""
    return fit_languages(documents.where(~held_out(F.col("doc_id"), 4, 2)).select("text", "lang"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document under ``root``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    found = predict_languages(documents.select("doc_id", "text"), document_model(documents))
    return found.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
