"""Chained classifiers for unwanted text.

Categories are predicted one after another.  Each has a sparse linear model over
the words and word beginnings that a text holds; from the second category on, the
model also sees the probabilities of the categories before.  While it is trained,
these come from models that haven't seen the text in question.

Models are fitted on up to ``MOST_ROWS`` labelled rows, chosen by a hash of their
id.  Null and word-less texts have no features and get what a text without any is
likely to be.  Without labelled rows every probability is 0.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hearth.llm.common import documents
from hearth.sources.tables import read_source

MOST_ROWS = 8_000
FOLDS = 3
#: Features that a model starts with: those most closely tied to its category.
MOST_FEATURES = 4_000
BEGINNINGS = (4, 5)
PENALTY = 5e-5
THRESHOLD = 0.5
REMEMBERED_WORDS = 400_000
#: Categories in the order in which they are predicted.
CATEGORIES = ("low_quality", "toxic")

TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its first letters."""
    found = [zlib.crc32(word.encode())]
    return found + [zlib.crc32(f"^{word[:n]}".encode()) for n in BEGINNINGS if len(word) > n]


def text_features(text: str | None) -> set[int]:
    """The features that occur in a text, however often."""
    words = set(TOKEN.findall(text.lower())) if text else ()
    return {feature for word in words for feature in word_features(word)}


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logit(p):
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


class Rows:
    """The features of some texts: numbered features, and the text of each."""

    def __init__(self, features: list[np.ndarray]):
        self.n = len(features)
        self.owner = np.repeat(np.arange(self.n), [len(x) for x in features])
        flat = np.concatenate(features) if features else np.zeros(0, np.uint32)
        self.names, self.feature = np.unique(flat, return_inverse=True)


def fit_linear(rows: Rows, dense: np.ndarray, y: np.ndarray, use: np.ndarray,
               steps: int = 300) -> tuple[dict[int, float], np.ndarray]:
    """Logistic regression with an L1 penalty on the rows marked in ``use``.

    Returns the weights of the features that have one, and those of the columns
    of ``dense`` with the intercept last.
    """
    mine = use[rows.owner]
    owner, feature = rows.owner[mine], rows.feature[mine]
    seen = np.bincount(feature, minlength=len(rows.names))
    wanted = np.bincount(feature, y[owner], len(rows.names))
    share = y[use].mean()
    tied = (wanted - seen * share) ** 2 / np.maximum(seen * share * (1 - share), 1e-9)
    kept = np.argsort(-tied, kind="stable")[:MOST_FEATURES]
    place = np.full(len(rows.names), -1)
    place[kept] = np.arange(len(kept))
    inside = place[feature] >= 0
    number = np.cumsum(use) - 1
    owner, column = number[owner[inside]], place[feature[inside]]
    target, n = y[use], int(use.sum())
    dense = np.column_stack([dense[use], np.ones(n)])
    # Each weight has its own step length, from how often its feature occurs.
    width = np.bincount(owner, minlength=n).max(initial=0) + dense.shape[1]
    speed = 4 * n / (np.maximum(np.bincount(column, minlength=len(kept)), 1) * min(width, 60))
    dense_speed = 4 / ((dense ** 2).mean(axis=0) * min(width, 60) + 1e-9)
    weights, ahead = np.zeros(len(kept)), np.zeros(len(kept))
    dense_weights, dense_ahead = np.zeros(dense.shape[1]), np.zeros(dense.shape[1])
    dense_weights[-1] = dense_ahead[-1] = _logit(share)
    for step in range(steps):
        score = np.bincount(owner, ahead[column], n) + dense @ dense_ahead
        error = (_sigmoid(score) - target) / n
        moved = ahead - speed * np.bincount(column, error[owner], len(kept))
        new = np.sign(moved) * np.maximum(np.abs(moved) - speed * PENALTY, 0)
        dense_new = dense_ahead - dense_speed * (error @ dense)
        momentum = step / (step + 3)
        ahead, weights = new + momentum * (new - weights), new
        dense_ahead = dense_new + momentum * (dense_new - dense_weights)
        dense_weights = dense_new
    found = np.flatnonzero(np.abs(weights) > 1e-3)
    return dict(zip(rows.names[kept[found]].tolist(), weights[found].tolist(), strict=True)
                ), dense_weights


def _scores(rows: Rows, dense: np.ndarray, model) -> np.ndarray:
    weights, dense_weights = model
    by_feature = np.array([weights.get(x, 0.0) for x in rows.names.tolist()])
    return _sigmoid(np.bincount(rows.owner, by_feature[rows.feature], rows.n)
                    + dense @ dense_weights[:-1] + dense_weights[-1])


def fit_chain(features: list[np.ndarray], labels: np.ndarray) -> list:
    """One model per column of ``labels``; each is given those before it, out of fold."""
    rows, n = Rows(features), len(features)
    fold = np.arange(n) % FOLDS
    dense, models = np.zeros((n, 0)), []
    for y in labels.T.astype(float):
        models.append(fit_linear(rows, dense, y, np.ones(n, bool)))
        unseen = np.zeros(n)
        for k in range(FOLDS if n >= FOLDS else 0):
            scores = _scores(rows, dense, fit_linear(rows, dense, y, fold != k))
            unseen[fold == k] = scores[fold == k]
        dense = np.column_stack([dense, _logit(unseen)])
    return models


class Chain:
    """Scores whole texts with the models of :func:`fit_chain`.

    ``shared`` is plain data (``models``), which a Python worker keeps from task
    to task, with the weighted features of the words it has met.
    """

    def __init__(self, shared: dict):
        self.models = shared["models"]
        self.weighted = set().union(*(weights for weights, _ in self.models))
        self.words: dict[str, tuple[int, ...]] = shared.setdefault("words", {})

    def score(self, text: str | None) -> list[float]:
        """The probability of each category."""
        tokens = set(TOKEN.findall(text.lower())) if text else set()
        words = self.words
        if len(words) > REMEMBERED_WORDS:
            words.clear()
        for word in tokens.difference(words):
            words[word] = tuple(x for x in word_features(word) if x in self.weighted)
        found = set().union(*map(words.__getitem__, tokens))
        scores: list[float] = []
        for weights, dense in self.models:
            total = sum(weights.get(x, 0.0) for x in found) + float(dense[-1])
            total += sum(float(d) * float(_logit(p)) for d, p in zip(dense, scores, strict=False))
            scores.append(float(_sigmoid(total)))
        return scores


def train_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...]) -> list:
    """Fit on ``labels`` (``doc_id`` and one column of 0 or 1 per category).

    Rows with a null label aren't used.
    """
    known = labels.select("doc_id", *categories).dropna()
    # At most MOST_ROWS rows of a few numbers each.
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_ROWS)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.fromiter(text_features(text.as_py()), np.uint32).tobytes()
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", *categories)), pa.array(found, pa.binary())],
                names=["doc_id", *categories, "features"])

    kinds = ", ".join(f"{c} {known.schema[c].dataType.simpleString()}"
                      for c in ("doc_id", *categories))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", *categories, "text")
            .mapInArrow(extract, f"{kinds}, features binary").toPandas()
            .sort_values("doc_id"))
    if not len(rows):
        return []
    features = [np.frombuffer(x, np.uint32) for x in rows["features"]]
    return fit_chain(features, rows[list(categories)].to_numpy())


def score_categories(docs: DataFrame, models: list, categories: tuple[str, ...]) -> DataFrame:
    """``docs`` with the probability of each category, in a column named for it.

    Columns of ``docs`` that have a category's name are replaced.
    """
    docs = docs.drop(*categories)
    if not models:
        return docs.withColumns({c: F.lit(0.0) for c in categories})
    shared = docs.sparkSession.sparkContext.broadcast({"models": models})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = Chain(shared.value)
        for batch in batches:
            found = [chain.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([x[i] for x in found], pa.float64())
                                   for i in range(len(categories)))],
                names=[*batch.schema.names, *categories])

    added = [StructField(category, DoubleType()) for category in categories]
    return docs.mapInArrow(score, StructType([*docs.schema.fields, *added]))


def drop_toxic(docs: DataFrame, models: list, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that the chain's last category doesn't apply to."""
    if not models:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast({"models": models})

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = Chain(shared.value)
        for batch in batches:
            keep = [chain.score(text.as_py())[-1] < threshold for text in batch.column("text")]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def trained_chain(spark: SparkSession, data_dir: str) -> list:
    """A chain for ``CATEGORIES``, trained on the labelled documents of ``data_dir``."""
    labels = read_source(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return train_chain(documents(spark, data_dir), labels, CATEGORIES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of low quality and toxic, and the verdict."""
    scored = score_categories(documents(spark, data_dir).select("doc_id", "text"),
                              trained_chain(spark, data_dir), CATEGORIES)
    return scored.select("doc_id", "low_quality", F.col("toxic").alias("toxic_score"),
                         (F.col("toxic") >= THRESHOLD).alias("toxic"))
