"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few measures, each cut into bins.  A lookup table per
measure, and one per pair of measures, gives what a bin adds to the score.  The
tables are learned by boosting: measure after measure, over and over, a shallow
tree of bins is fitted to what the model still gets wrong and added to the table
at a low rate.  Scoring looks up and adds.

The model is fitted on up to ``MOST_ROWS`` labelled rows, chosen by a hash of
their id.  Null and empty texts have measures of 0.  Without labelled rows every
score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import documents, remainder
from hearth.sources.tables import read_source

MOST_ROWS = 20_000
BINS, PAIR_BINS = 64, 12
ROUNDS, PAIR_ROUNDS = 150, 50
RATE = 0.1
LEAVES = 4
#: Pairs of measures that get a table: those that explain most of what is left.
PAIRS = 6
THRESHOLD = 0.3

#: Kinds of bytes: lower case, upper case, digit, space, line end, symbol, beyond ASCII.
KINDS = 7
KIND = np.full(256, 6, np.int64)
KIND[:128] = 5
KIND[:33] = 3
KIND[10] = 4
KIND[48:58] = 2
KIND[65:91] = 1
KIND[97:123] = 0
MEASURES = ("length", "upper", "digits", "spaces", "lines", "symbols", "foreign",
            "distinct_words", "symbol_words")


def measure(texts: list[str | None]) -> np.ndarray:
    """A row of ``MEASURES`` for every text."""
    found = np.zeros((len(texts), len(MEASURES)))
    for row, text in zip(found, texts, strict=True):
        if not text:
            continue
        content = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        counts = np.bincount(content, minlength=256)
        kinds = np.bincount(KIND, counts, KINDS) / len(content)
        words = text.split()
        distinct = set(words)
        row[0] = np.log1p(len(content))
        row[1:7] = kinds[1:]
        row[7] = len(distinct) / max(len(words), 1)
        row[8] = sum(not word[-1].isalnum() for word in distinct) / max(len(distinct), 1)
    return found


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """What each bin adds: a tree of up to ``LEAVES`` runs of bins, cut where it helps most."""
    value = lambda g, w: g * g / (w + 1.0)
    runs = [(0, len(gradient))]
    total_g, total_w = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    while len(runs) < LEAVES:
        best = (1e-9, None, None)
        for run in runs:
            first, last = run
            cuts = np.arange(first + 1, last)
            if not len(cuts):
                continue
            g, w = total_g[cuts] - total_g[first], total_w[cuts] - total_w[first]
            all_g, all_w = total_g[last] - total_g[first], total_w[last] - total_w[first]
            gain = value(g, w) + value(all_g - g, all_w - w) - value(all_g, all_w)
            if gain.max() > best[0]:
                best = (gain.max(), run, cuts[gain.argmax()])
        if best[1] is None:
            break
        runs.remove(best[1])
        runs += [(best[1][0], best[2]), (best[2], best[1][1])]
    added = np.zeros(len(gradient))
    for first, last in runs:
        added[first:last] = (total_g[last] - total_g[first]) / (total_w[last] - total_w[first] + 1.0)
    return added


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of both measures into two, its gain, and what each pair of bins adds."""
    corner = lambda x: np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1)
    g, w = corner(gradient), corner(weight)
    inner = slice(1, -1)
    quarters = []
    for low_a in (True, False):
        for low_b in (True, False):
            part = []
            for x in (g, w):
                both, a, b = x[inner, inner], x[inner, -1:], x[-1:, inner]
                part.append(both if low_a and low_b else a - both if low_a
                            else b - both if low_b else x[-1, -1] - a - b + both)
            quarters.append(part)
    gain = sum(a * a / (b + 1.0) for a, b in quarters)
    i, k = np.unravel_index(gain.argmax(), gain.shape)
    values = [a[i, k] / (b[i, k] + 1.0) for a, b in quarters]
    added = np.empty(gradient.shape)
    added[:i + 1, :k + 1], added[:i + 1, k + 1:] = values[0], values[1]
    added[i + 1:, :k + 1], added[i + 1:, k + 1:] = values[2], values[3]
    return gain[i, k], added


class AdditiveModel:
    """Lookup tables per measure and per pair of measures."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        cuts = lambda column, n: np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1]))
        self.cuts = [cuts(column, BINS) for column in x.T]
        self.pair_cuts = [cuts(column, PAIR_BINS) for column in x.T]
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        bins, coarse = self._bins(x, self.cuts), self._bins(x, self.pair_cuts)
        score = np.full(len(y), self.start)

        def left() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-score))
            return y - p, p * (1 - p)

        for _ in range(ROUNDS):
            for place, table in zip(bins, self.tables, strict=True):
                gradient, weight = (np.bincount(place, v, len(table)) for v in left())
                added = RATE * _tree(gradient, weight)
                table += added
                score += added[place]

        def pair_tree(a: int, b: int) -> tuple[float, np.ndarray, np.ndarray]:
            shape = len(self.pair_cuts[a]) + 1, len(self.pair_cuts[b]) + 1
            place = coarse[a] * shape[1] + coarse[b]
            gradient, weight = (np.bincount(place, v, shape[0] * shape[1]).reshape(shape)
                                for v in left())
            return (*_pair_tree(gradient, weight), place)

        wide = [i for i, c in enumerate(self.pair_cuts) if len(c)]
        ranked = sorted(combinations(wide, 2), key=lambda pair: -pair_tree(*pair)[0])[:PAIRS]
        for _ in range(PAIR_ROUNDS):
            for pair in ranked:
                _, added, place = pair_tree(*pair)
                self.pairs[pair] = self.pairs.get(pair, 0) + RATE * added
                score += RATE * added.ravel()[place]

    @staticmethod
    def _bins(x: np.ndarray, cuts: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(c, column, "right") for column, c in zip(x.T, cuts, strict=True)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of measures."""
        total = np.full(len(x), self.start)
        for place, table in zip(self._bins(x, self.cuts), self.tables, strict=True):
            total += table[place]
        coarse = self._bins(x, self.pair_cuts)
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _measured(docs: DataFrame, *keep: str) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = measure(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(list(rows), pa.list_(pa.float64()))],
                names=[*keep, "measures"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(extract, f"{kinds}, measures array<double>")


def train_quality(docs: DataFrame, labels: DataFrame) -> AdditiveModel | None:
    """Fit on ``labels`` (``doc_id``, ``quality`` 0 or 1); None without any."""
    known = labels.select("doc_id", "quality").dropna()
    # At most MOST_ROWS rows of two numbers.
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_ROWS)
    rows = _measured(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"),
                     "doc_id", "quality").toPandas().sort_values("doc_id")
    if not len(rows):
        return None
    return AdditiveModel(np.stack(rows["measures"]), rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel | None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id`` and ``score``."""
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(measure(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)],
                                             names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document.

    Four fifths of the labels, chosen by a checksum of the document's id, are
    learned from; ``held_out`` marks the rest, on which the score can be tested.
    """
    docs = documents(spark, data_dir)
    labels = read_source(spark, data_dir, "labels").where(remainder("doc_id", 5) > 0)
    return score_quality(docs, train_quality(docs, labels)).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
