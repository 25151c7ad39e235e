"""Quality classifier that co-trains a text view and a page-metadata view.

One classifier sees how a text is written, the other what is known about its
page: source, language, length and lines. Over a few rounds each labels the
unlabelled pages it is surest about, and the other learns from them. Both are
then calibrated on held-out labels and combined into one score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import text_values
from ledgerlens.sources.tables import read_table

#: Labelled and unlabelled rows that training uses, at most.
LABELLED_ROWS, UNLABELLED_ROWS = 8_000, 8_000
#: Rounds of co-training, and the share of the pool that each view labels in one.
ROUNDS, SHARE = 3, 0.1
#: Score from which a document is accepted.
ACCEPTED = 0.5
#: Hashed places for sources and languages.
SOURCES, LANGUAGES = 64, 16

_CLASSES = np.full(256, 15, np.uint8)  # not ASCII
for _number, _signs in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n\x0b\x0c", b".", b",;:", b"!?",
     b"'\"`", b"()[]{}<>", b"-_~", b"/\\|", b"#$%&*@^+=")
):
    _CLASSES[list(_signs)] = _number
_CLASSES[:32] = np.where(_CLASSES[:32] == 15, 13, _CLASSES[:32])


def text_features(text: str) -> np.ndarray:
    """Shares of pairs of neighbouring sign classes, and how varied the words are."""
    out = np.zeros(258, np.float32)
    data = text.encode()
    if len(data) > 1:
        kinds = _CLASSES[np.frombuffer(data, np.uint8)]
        out[:256] = np.sqrt(np.bincount(kinds[:-1] * np.uint8(16) + kinds[1:], minlength=256) / (len(data) - 1))
    words = data.split()
    out[256] = math.log1p(len(set(words))) / math.log1p(len(words)) if words else 1
    out[257] = not words
    return out


def page_features(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Source, language, length and lines of a page."""
    out = np.zeros(SOURCES + LANGUAGES + 3, np.float32)
    out[xxhash.xxh3_64_intdigest(source or "") % SOURCES] = 1
    out[SOURCES + xxhash.xxh3_64_intdigest(lang or "") % LANGUAGES] = 1
    lines = text.count("\n") + 1
    out[-3:] = math.log1p(len(text)), math.log(lines), math.log1p(len(text) / lines)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Logistic:
    """Logistic regression on standardised features."""

    weights: np.ndarray
    offset: float

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, steps: int = 300, penalty: float = 1e-3) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-2
        z = np.hstack([(x - mean) / scale, np.ones((len(x), 1))]).astype(np.float32)
        rate = 4 / max(1.0, float(np.linalg.norm(z.T @ z / len(z), 2)))
        w = ahead = np.zeros(z.shape[1], np.float32)
        for step in range(steps):  # gradient descent with momentum
            new = ahead - rate * (z.T @ (_sigmoid(z @ ahead) - y) / len(z) + penalty * ahead)
            ahead, w = new + step / (step + 3) * (new - w), new
        return Logistic(w[:-1] / scale, float(w[-1] - (w[:-1] * mean / scale).sum()))

    def margin(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.offset


@dataclass
class QualityModel:
    """Both views, and the logistic regression that calibrates and joins them."""

    text: Logistic
    page: Logistic
    joined: Logistic

    def scores(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Columns: joined score, text view, page view."""
        margins = np.stack([self.text.margin(text), self.page.margin(page)], axis=1)
        return np.column_stack([_sigmoid(self.joined.margin(np.clip(margins, -10, 10))), _sigmoid(margins)])


def co_train(text: np.ndarray, page: np.ndarray, labels: np.ndarray) -> QualityModel | None:
    """Train on rows of both views; a label is 0, 1 or -1 where unknown. Every
    fifth labelled row is held out for calibration. None without both labels."""
    known = np.flatnonzero(labels >= 0)
    if len(np.unique(labels[known])) < 2:
        return None
    held = known[::5] if len(known) >= 50 and len(np.unique(labels[known[::5]])) == 2 else known
    train = np.setdiff1d(known, held) if held is not known else known
    if len(np.unique(labels[train])) < 2:
        train = known
    views, own = (text, page), [labels.astype(np.float32).copy() for _ in range(2)]
    rows = [train, train]
    models = [Logistic.fit(v[r], y[r]) for v, r, y in zip(views, rows, own)]
    good = labels[train].mean()
    for _ in range(ROUNDS):
        for view, other in ((0, 1), (1, 0)):
            pool = np.setdiff1d(np.flatnonzero(labels < 0), rows[other])
            take = int(SHARE * len(pool))
            order = pool[np.argsort(models[view].margin(views[view][pool]))]
            bad_rows, good_rows = order[: int(take * (1 - good))], order[len(order) - int(take * good) :]
            margin = models[view].margin(views[view])
            bad_rows, good_rows = bad_rows[margin[bad_rows] < -2], good_rows[margin[good_rows] > 2]
            own[other][bad_rows], own[other][good_rows] = 0, 1
            rows[other] = np.concatenate([rows[other], bad_rows, good_rows])
        models = [Logistic.fit(v[r], y[r]) for v, r, y in zip(views, rows, own)]
    margins = np.stack([m.margin(v[held]) for m, v in zip(models, views)], axis=1)
    return QualityModel(*models, Logistic.fit(np.clip(margins, -10, 10), labels[held].astype(np.float32)))



def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = text_values(batch.column("text"))
    pages = zip(texts, batch.column("source").to_pylist(), batch.column("lang").to_pylist())
    text = np.array([text_features(t) for t in texts], np.float32).reshape(len(texts), -1)
    return text, np.array([page_features(*p) for p in pages], np.float32).reshape(len(texts), -1)


def train(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on bounded samples: documents with a label (doc_id, quality) and
    others, those of least hash. Of several labels the lowest counts. Null ids
    and labels are ignored; None without labels of both kinds."""
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(order).limit(LABELLED_ROWS)
    others = docs.select("doc_id").where("doc_id IS NOT NULL").join(labels.select("doc_id"), "doc_id", "left_anti").distinct()
    sample = known.union(others.orderBy(order).limit(UNLABELLED_ROWS).select("doc_id", F.lit(-1)))
    rows = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(sample), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = [pa.array([row.tobytes() for row in view], pa.binary()) for view in _views(batch)]
            columns = [batch.column("doc_id"), *views, batch.column("label")]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "page", "label"])

    found = rows.select(F.col("doc_id").cast("long"), "text", "source", "lang", "label").mapInArrow(run, "doc_id long, text binary, page binary, label int").toArrow()
    found = found.sort_by([("doc_id", "ascending")])  # the same model for any order of rows
    text, page = (np.array([np.frombuffer(v, np.float32) for v in found[c].to_pylist()]) for c in ("text", "page"))
    return co_train(text, page, found["label"].to_numpy()) if len(found) else None


def _scored(batch: pa.RecordBatch, model: QualityModel | None) -> np.ndarray:
    if model is None or not len(batch):
        return np.ones((len(batch), 3))
    return model.scores(*_views(batch))


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Per row: doc_id, score (0 to 1), text_score, page_score, accepted.

    Null and empty texts are scored like any other; without a model every
    document is accepted with score 1. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "score", "text_score", "page_score", "accepted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _scored(batch, shared.value)
            columns = [batch.column("doc_id"), *map(pa.array, np.ascontiguousarray(values.T, np.float64)), pa.array(values[:, 0] >= ACCEPTED)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    source = docs.select(F.col("doc_id").cast("long"), "text", "source", "lang")
    return source.mapInArrow(run, "doc_id long, score double, text_score double, page_score double, accepted boolean")


def keep_accepted(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows of ``docs`` that the model accepts, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scored(batch, shared.value)[:, 0] >= ACCEPTED))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model trained on the labels table."""
    docs = read_table(spark, tables_dir, "documents")
    return score(docs, train(docs, read_table(spark, tables_dir, "labels")))
