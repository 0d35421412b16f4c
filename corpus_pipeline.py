"""From raw documents to packed token ids: the stages of the training corpus, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.decontamination import find_passages
from cratedigger.llm.language import UNKNOWN, document_model, predict_languages
from cratedigger.llm.near_duplicates import near_duplicates
from cratedigger.llm.packing import pack_documents
from cratedigger.llm.source_mix import mix_sources
from cratedigger.llm.storage import stored
from cratedigger.llm.tokenizer import Tokenizer

# Documents of a group are this similar at least, in percent of their shared five-word shingles.
NEAR_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; null texts and texts without letters go, and only these if no language is known."""
    model = document_model(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The prediction replaces columns of its own names, so the document travels inside a struct.
    found = predict_languages(docs.select("text", F.struct(*docs.columns).alias("document")), model)
    return found.where(F.col("lang_pred") != UNKNOWN).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, and all others."""
    return without(docs, near_duplicates(docs, percent=NEAR_PERCENT).where(~F.col("kept")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark under ``root``."""
    return without(docs, find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def mix_by_weight(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mix = mix_sources(docs).where("copies > 0").select("doc_id", "source", "copies").distinct().alias("mix")
    taken = docs.select("doc_id", "source", F.struct(*docs.columns).alias("document")).alias("docs").join(
        mix, F.expr("docs.doc_id <=> mix.doc_id AND docs.source <=> mix.source"))
    return taken.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "mix.copies"))).select("document.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as packed rows of token ids."""
    return pack_documents(docs, Tokenizer.from_file())


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for those whose id is among the dropped ones."""
    return docs.join(stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("source mix", mix_by_weight),
    ("packed tokens", pack_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
