"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
HEAD_CHARS = 64

# What document_groups returns, in DuckDB's SQL.
DOCUMENT_GROUPS_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""


def squeezed(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in WHITE_SPACE:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of ``docs``.

    Texts are equal if they are the same after deleting all white space; null is an empty text.
    Of equal texts the one with most characters, then the smallest id, stays. Rows that repeat
    both an id and a text are members of one group like any other rows, and stay or go together.
    A null id counts as larger than any other. Other columns are ignored.

    Lengths and beginnings are compared first, for all documents in one narrow table. Only texts
    that still have a possible partner then enter the grouping by the hash of the whole text.
    """
    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    tight = texts.withColumn("tight", squeezed(F.col("text"))).select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), F.length("tight").alias("length"),
        F.xxhash64(F.left("tight", F.lit(HEAD_CHARS))).alias("head"),
        F.sha2(F.encode("tight", "utf-8"), 256).alias("text_sha256"))
    facts = stored(tight, "text-facts")
    same_head = facts.groupBy("length", "head").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    groups = (facts.join(same_head, ["length", "head"], "left_semi").groupBy("text_sha256")
              .agg(F.count("*").alias("group_size"),
                   F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
                   .alias("best")).where("group_size > 1"))
    found = facts.join(groups, "text_sha256", "left")
    keep = F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts among all documents under ``root``."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
