"""Main text of web pages, by boosted trees over the nodes of their trees.

Gradient-boosted trees give every element its probability of not belonging to
the article, from the text, links and elements below it, its attribute words,
its depth and its siblings. The page's tree is then decoded as a whole, so
that nothing below a dropped element is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.llm.dom import SENTENCE_END, Page, decode
from ledgerlens.llm.page_layouts import labelled_page
from ledgerlens.llm.texts import extended, stored
from ledgerlens.sources.tables import read_table

#: Training pages, and rounds and depth of boosting.
TRAINING_PAGES, ROUNDS, DEPTH = 3000, 30, 5


class Trees:
    """Boosted regression trees as arrays; rows descend all levels at once."""

    def __init__(self, model: GBTClassificationModel):
        self.trees = []
        for weight, tree in zip(model.treeWeights, model.trees):
            feature, threshold, below, value = [], [], [], []

            def add(node) -> int:
                place = len(feature)
                leaf = node.subtreeDepth() == 0
                feature.append(0 if leaf else node.split().featureIndex())
                threshold.append(np.inf if leaf else node.split().threshold())
                value.append(weight * node.prediction())
                below.append((place, place))
                if not leaf:
                    below[place] = (add(node.leftChild()), add(node.rightChild()))
                return place

            add(tree._call_java("rootNode"))
            self.trees.append((tree.depth, np.array(feature), np.array(threshold), np.array(below), np.array(value)))

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin, rows = np.zeros(len(x)), np.arange(len(x))
        for depth, feature, threshold, below, value in self.trees:
            at = np.zeros(len(x), np.int64)
            for _ in range(depth):
                at = below[at, (x[rows, feature[at]] > threshold[at]).astype(np.int64)]
            margin += value[at]
        return 1 / (1 + np.exp(-2 * margin))


class _LabelledPage(Page):
    """Knows for every node whether it lies in a part to drop."""

    def __init__(self, html: str):
        self.dropped = [False]
        super().__init__(html)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        super().handle_starttag(tag, attrs)
        if len(self.parent) > len(self.dropped):
            self.dropped.append(self.dropped[self.parent[-1]] or ("data-drop", None) in attrs)


def train(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Fit the trees on the nodes of ``pages`` labelled pages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                page = _LabelledPage(labelled_page(number))
                rows = pa.array(list(page.features()[1:]), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows, pa.array(page.dropped[1:]).cast(pa.float64())], names=["x", "label"])

    rows = stored(spark.range(0, pages, 1, 8).mapInArrow(run, "x array<double>, label double"), "nodes")
    gbt = GBTClassifier(maxIter=ROUNDS, maxDepth=DEPTH, stepSize=0.3, seed=7, maxBins=64)
    return Trees(gbt.fit(rows.select(array_to_vector("x").alias("features"), "label")))


def main_text(html: str, trees: Trees) -> str:
    """Blocks of the article, one per line; empty if there are none.

    Where the trees would drop every sentence of a page, the largest run of
    prose outside menus, notices and other named parts stays."""
    page = Page(html)
    if len(page.parent) == 1:
        return page.text(np.ones(1, bool))
    dropped = trees.probability(page.features())
    text = page.text(decode(page.parent, dropped))
    if not SENTENCE_END.search(text) and (prose := page.prose()):
        dropped[prose] = 0
        text = page.text(decode(page.parent, dropped))
    return text


def extract(pages: DataFrame, trees: Trees) -> DataFrame:
    """Per row: page_id, url, text of the whole html's article, and n_chars,
    its code points. Null or empty html gives an empty text. Other columns are
    ignored."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, shared.value) if html else "" for html in batch.column(2).to_pylist()]
            columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    source = pages.select("page_id", "url", "html")
    return source.mapInArrow(run, extended(source.drop("html"), text=T.StringType(), n_chars=T.LongType()))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main texts of all pages."""
    return extract(read_table(spark, tables_dir, "pages"), train(spark))
