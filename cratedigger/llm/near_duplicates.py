"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and union of the links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.components import components
from cratedigger.llm.sieve import build_sieve, passing
from cratedigger.llm.storage import stored
from cratedigger.llm.superminhash import signatures
from cratedigger.llm.words import mix, shingle_hashes, split_words, text_slices, word_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
# A pair at 85 % meets in none of 25 bands of 5 values once in two million times.
BANDS = 25
BAND_VALUES = 5
BLOCK_SETS = 1000
CHUNK_SHINGLES = 4096
# Sketching takes about forty times the memory of the text it looks at.
SLICE_BYTES = 1 << 20


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    A document is its set of distinct five-word shingles, or all its words as one shingle if it
    has fewer. Two documents are linked when ``100 * intersection >= percent * union``. The
    component is the smallest id reachable over links, and the document with that id is kept.

    Equal sets are first folded into one. Sets that meet in a band form a family; inside a
    family, blocks of sets are compared in full, and only the links that hold a component
    together leave the task. So a group of copies never becomes a list of its pairs.

    Null, empty and blank texts have no shingles and link with nothing. Rows that repeat an id
    count as one document for links. A row with a null id is kept and has no component.
    Columns of ``docs`` other than the two named are ignored.
    """
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = stored(texts.mapInArrow(
        sketch, f"id {kind}, n_shingles long, high long, low long, bands array<long>"), "sketches")
    same_set = ["n_shingles", "high", "low"]
    sets = stored(sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same_set)
                  .agg(F.min("id").alias("set_id"), F.first("bands").alias("bands")), "sets")
    links = verified_links(texts, stored(families(sets), "families"), percent, kind)
    # Rows that repeat an id with other words link the sets they belong to.
    named = sketches.where("n_shingles > 0 AND id IS NOT NULL").join(sets.drop("bands"), same_set)
    own = named.where("id <> set_id").groupBy("id").agg(F.min("set_id").alias("b"), F.max("set_id").alias("c"))
    repeats = own.where("b <> c").select(F.col("b").alias("a"), F.col("c").alias("b"))
    found = components(links.unionAll(repeats)).withColumnRenamed("node", "set_id")
    placed = sets.drop("bands").join(found, "set_id", "left").select(
        *same_set, F.coalesce("component", "set_id").alias("component"))
    component = F.coalesce("component", "id")
    return sketches.drop("bands").join(placed, same_set, "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the size and a 128-bit fingerprint of its set of shingles, and the hashes of its bands."""
    for whole in batches:
        for batch in text_slices(whole, "text", SLICE_BYTES):
            words = split_words(batch.column("text"))
            shingles, bounds = shingle_hashes(word_hashes(words), words.first, SHINGLE_WORDS)
            sizes = np.zeros(batch.num_rows, dtype=np.int64)
            marks = np.zeros((2, batch.num_rows), dtype=np.uint64)
            for i in range(batch.num_rows):
                own = np.unique(shingles[bounds[i]: bounds[i + 1]])
                sizes[i] = len(own)
                marks[:, i] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
            values = signatures(shingles, bounds, BANDS * BAND_VALUES).reshape(-1, BANDS, BAND_VALUES)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(values), 1))
            for k in range(BAND_VALUES):
                bands = mix(bands * np.uint64(31) + values[:, :, k])
            yield pa.record_batch([
                batch.column("id"), pa.array(sizes), *map(pa.array, marks.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
            ], ["id", "n_shingles", "high", "low", "bands"])


def families(sets: DataFrame) -> DataFrame:
    """(set_id, family) for the sets that meet another one in a band, directly or through others."""
    members = sets.select("set_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    edges = members.join(shared, "band").where("set_id <> hub")
    return components(edges.select(F.col("set_id").alias("a"), F.col("hub").alias("b"))).select(
        F.col("node").alias("set_id"), F.col("component").alias("family"))


def verified_links(texts: DataFrame, families: DataFrame, percent: int, kind: str) -> DataFrame:
    """Links (a, b) that connect exactly those sets of a family that links at ``percent`` connect.

    A family of more than BLOCK_SETS sets is dealt into blocks, and each pair of blocks is a task of its own.
    """
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    dealt = families.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        F.col("set_id").alias("id"), "family", "own",
        F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return linked(key, table.combine_chunks(), percent)

    # Most texts have no family and need not be shuffled to find that out.
    sieve = texts.sparkSession.sparkContext.broadcast(build_sieve(families.select(F.xxhash64("set_id").alias("key"))))

    def with_family(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = passing(sieve.value, np.asarray(batch.column("key")).view(np.uint64))
            yield batch.select(["id", "text"]).take(pa.array(rows))

    texts = texts.withColumn("key", F.xxhash64("id")).mapInArrow(with_family, texts.schema)
    return texts.join(pairs, "id").groupBy("family", "left", "right").applyInArrow(compare, f"a {kind}, b {kind}")


def linked(key: tuple, table: pa.Table, percent: int) -> pa.Table:
    """Edges of a spanning forest over the links between two blocks, or within one."""
    ids, own = table.column("id").combine_chunks(), np.asarray(table.column("own"))
    words = split_words(table.column("text").combine_chunks())
    shingles, bounds = shingle_hashes(word_hashes(words), words.first, SHINGLE_WORDS)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.array([len(s) for s in sets])
    left, right = (np.flatnonzero(own == k.as_py()) for k in key[1:])
    union = sizes[left][:, None] + sizes[right][None, :]
    common = intersections(sets, left, right)
    near = 100 * common >= percent * (union - common)
    links = np.zeros((len(ids), len(ids)), dtype=bool)
    links[np.ix_(left, right)] = near
    links |= links.T
    roots, waiting = np.arange(len(ids)), np.ones(len(ids), dtype=bool)
    for root in range(len(ids)):
        if waiting[root]:
            waiting[root] = False
            reach = [root]
            while reach:
                new = np.flatnonzero(links[reach.pop()] & waiting)
                waiting[new] = False
                roots[new] = root
                reach.extend(new)
    joined = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.table({"a": ids.take(joined), "b": ids.take(roots[joined])})


def intersections(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The size of the intersection of each set on the left with each on the right, by products of 0/1 matrices."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[codes] > 1
    codes, owners = (np.cumsum(counts > 1) - 1)[codes[shared]], owners[shared]
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, CHUNK_SHINGLES):
        low, high = np.searchsorted(codes, [start, start + CHUNK_SHINGLES])
        has = np.zeros((len(sets), CHUNK_SHINGLES), dtype=np.float32)
        has[owners[low:high], codes[low:high] - start] = 1
        common += has[left] @ has[right].T
    return common.astype(np.int64)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents under ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
