"""Main text of web pages: boosted trees judge each block element, and one consistent choice is made for the whole page."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.html_examples import example_page
from cratedigger.llm.html_nodes import Node, features, parse
from cratedigger.llm.storage import stored
from cratedigger.llm.words import text_slices

EXAMPLE_PAGES = 600
TREES = 12
DEPTH = 5


@dataclass
class Boosted:
    """Decision trees as arrays: node ``i`` goes on to ``below[i]`` if its feature is at most its threshold, else to the next; a leaf stays."""

    roots: list[int]
    weights: list[float]
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    value: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """For each row of features: above 0 for main text, below 0 for the rest."""
        out, each = np.zeros(len(rows)), np.arange(len(rows))
        for root, weight in zip(self.roots, self.weights, strict=True):
            at = np.full(len(rows), root)
            for _ in range(DEPTH):
                at = self.below[at] + (rows[each, self.feature[at]] > self.threshold[at])
            out += weight * self.value[at]
        return out


def learn_blocks(spark: SparkSession, pages: int = EXAMPLE_PAGES) -> Boosted:
    """Fit boosted trees on the block elements of ``pages`` example pages. An element is main text if it holds any."""
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for seed in batch.column("id").to_pylist():
                before, main, after = example_page(seed)
                nodes = parse(before + main + after)
                start = len(parse(before))
                stop = start + len(parse(main)) - 1
                for i, (node, row) in enumerate(zip(nodes, features(nodes), strict=True)):
                    if row[1]:
                        rows.append(list(map(float, row)))
                        labels.append(float(start <= i < stop or node.tag in ("html", "body")))
            yield pa.record_batch([pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.float64())], ["row", "label"])

    known = stored(spark.range(pages, numPartitions=4).mapInArrow(examples, "row array<double>, label double"), "html-examples")
    data = known.select(array_to_vector("row").alias("features"), "label").cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(data)
    data.unpersist()
    feature, threshold, below, value = [], [], [], []

    def add(node, at: int) -> None:
        value[at] = node.prediction()
        if node.getClass().getSimpleName() == "InternalNode":
            feature[at], threshold[at], below[at] = node.split().featureIndex(), node.split().threshold(), len(value)
            grow(2)
            add(node.leftChild(), below[at])
            add(node.rightChild(), below[at] + 1)

    def grow(count: int) -> None:
        for _ in range(count):
            below.append(len(value))
            feature.append(0)
            threshold.append(np.inf)
            value.append(0.0)

    roots = []
    for tree in model.trees:
        roots.append(len(value))
        grow(1)
        add(tree._java_obj.rootNode(), roots[-1])
    return Boosted(roots, list(model.treeWeights), *map(np.array, (feature, threshold, below, value)))


def chosen_blocks(parents: list[int], margins: np.ndarray) -> list[bool]:
    """The choice of elements with the highest sum of margins in which no element is kept inside one that is dropped."""
    gain = margins.tolist()
    for i in range(len(gain) - 1, 0, -1):
        gain[parents[i]] += max(gain[i], 0.0)
    kept = [True] * len(gain)
    for i in range(1, len(gain)):
        kept[i] = kept[parents[i]] and gain[i] > 0
    return kept


def joined(nodes: list[Node], kept: list[bool]) -> str:
    """The texts of the kept elements in page order, with an empty line between them."""
    return "\n\n".join(text for _, text in sorted(block for node, keep in zip(nodes, kept, strict=True) if keep for block in node.texts))


def parse_text(html: str) -> str:
    """All text of the page."""
    nodes = parse(html)
    return joined(nodes, [True] * len(nodes))


def extract_text(pages: DataFrame, model: Boosted, html_column: str = "html") -> DataFrame:
    """``pages`` without its HTML and with the columns text and n_chars, in place of any of these names.

    The text is that of all kept blocks in page order, an empty line between them, with character references
    decoded and white space made single. A null or empty page, and one without main text, gives an
    empty text. Pages are read whole, however long.
    """
    names = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, html_column):
                parsed = [parse(html or "") for html in batch.column(html_column).to_pylist()]
                margins = model.margins(np.array([row for nodes in parsed for row in features(nodes)], dtype=np.float64))
                texts, at = [], 0
                for nodes in parsed:
                    kept = chosen_blocks([n.parent for n in nodes], margins[at: at + len(nodes)])
                    at += len(nodes)
                    texts.append(joined(nodes, kept))
                yield pa.record_batch([*(batch.column(c) for c in names), pa.array(texts, pa.string()),
                                       pa.array([len(t) for t in texts], pa.int64())], [*names, "text", "n_chars"])

    schema = pages.select(*names).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*names, html_column).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page under ``root``."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", F.col("html").cast("string").alias("html"))
    return extract_text(pages, learn_blocks(spark))
