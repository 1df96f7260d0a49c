"""Keep or drop texts by a decision list learned from labelled ones.

A text is described by a few counts.  Fixed base rules drop texts that are too short or
mostly repetition.  What they leave is judged by an ordered list of rules, each a few
thresholds that must all hold and a verdict; the first rule that applies decides.

The list is learned by sequential covering.  For either verdict, a rule is grown from
the threshold that separates the labelled texts best, then the next, until it has no
exceptions.  On texts kept aside for it, it is pruned again as long as that helps.  The
surer of the two rules joins the list, the texts that it covers go, and the rest are
learned from in turn.  The finished list is one conditional expression of Spark.

It is learned from up to ``MOST_ROWS`` labelled texts, chosen by a hash of their id.
Labels of null are not used; without any, all texts that pass the base rules are kept.
Null and empty texts have counts of 0 and fail them.  Texts are read whole, whatever
their length, and repeated rows each get their own verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import documents
from hearth.sources.tables import read_source

LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50

MOST_ROWS = 20_000
MOST_RULES, MOST_CONDITIONS = 12, 4
#: A rule must cover this many texts kept aside, and be right for this share of them.
LEAST_COVERED, LEAST_RIGHT = 5, 0.9

SPACE_BYTES = np.frombuffer(b" \t\n\x0b\f\r", np.uint8)
SYMBOL_BYTES = np.frombuffer(b"#*$%&|<>", np.uint8)
CAPITALS = slice(ord("A"), ord("Z") + 1)
#: Words of a sequence that counts as repeated when it occurs again.
REPEATED_WORDS = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a sequence of ``REPEATED_WORDS`` found more than once."""
    if len(words) <= REPEATED_WORDS:
        return 0
    numbers: dict[bytes, int] = {}
    found = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    windows = found
    for k in range(1, REPEATED_WORDS):
        windows = np.unique(windows[:len(found) - k] * len(numbers) + found[k:], return_inverse=True)[1]
    hit = np.flatnonzero(np.bincount(windows)[windows] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(REPEATED_WORDS):
        covered[hit + k] = True
    return int(covered.sum())


def count(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text."""
    if not text:
        return (0,) * len(COUNTS)
    content = text.encode()
    # Words and blank lines are told by ASCII's white space alone, as bytes are here.
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.strip()]
    kinds = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    return (len(words), len(text) - int(kinds[SPACE_BYTES].sum()), int(kinds[SYMBOL_BYTES].sum()),
            len(lines) - len(set(lines)), repeated_words(words), int(kinds[CAPITALS].sum()))


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (``text``) with ``COUNTS`` in place of ``text``, replacing columns of these names."""
    docs = docs.drop(*COUNTS)
    keep = [c for c in docs.columns if c != "text"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count(text.as_py()) for text in batch.column("text")]
            columns = np.array(found, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *map(pa.array, columns)],
                                             names=[*keep, *COUNTS])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*keep, "text").mapInArrow(counted, kinds + ", ".join(f"{c} bigint" for c in COUNTS))


def measures() -> dict[str, Column]:
    """What the rules set thresholds on."""
    per = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return {"n_words": F.col("n_words").cast("double"), "word_length": per("word_chars", "n_words"),
            "symbol_share": per("n_symbols", "word_chars"), "repeated_lines": per("n_dup_lines", "n_words"),
            "repeated_share": per("n_repeat_words", "n_words"), "capital_share": per("n_capitals", "word_chars")}


def base_failed() -> Column:
    return ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


class Condition(NamedTuple):
    """A threshold on a measure: above it, or up to it."""

    measure: int
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        return (x[:, self.measure] > self.threshold) == self.above


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]
    keep: bool

    def covers(self, x: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([c.holds(x) for c in self.conditions])


def _best_condition(x: np.ndarray, y: np.ndarray) -> Condition | None:
    """The threshold that gains most: covered hits times how much surer they get."""
    share = lambda hits, covered: np.log2((hits + 1e-9) / np.maximum(covered, 1))
    best, gain = None, 1e-6
    for measure in range(x.shape[1]):
        order = np.argsort(x[:, measure], kind="stable")
        values, hits = x[order, measure], np.cumsum(y[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if not len(cuts):
            continue
        low, covered = hits[cuts], cuts + 1
        for above, h, n in ((False, low, covered), (True, hits[-1] - low, len(y) - covered)):
            gains = h * (share(h, n) - share(hits[-1], len(y)))
            if gains.max() > gain:
                at = cuts[gains.argmax()]
                best, gain = Condition(measure, above, float(values[at] + values[at + 1]) / 2), gains.max()
    return best


def _grown(x: np.ndarray, y: np.ndarray) -> list[Condition]:
    """Conditions that leave only rows with ``y``, as far as they can."""
    conditions: list[Condition] = []
    while len(conditions) < MOST_CONDITIONS and y.any() and not y.all():
        found = _best_condition(x, y)
        if found is None:
            break
        conditions.append(found)
        inside = found.holds(x)
        x, y = x[inside], y[inside]
    return conditions


def _pruned(conditions: list[Condition], keep: bool, x: np.ndarray, y: np.ndarray
            ) -> tuple[float, int, Rule] | None:
    """The first conditions that do best on rows kept aside: share that is right, rows, rule."""
    found = []
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]), keep)
        covered = rule.covers(x)
        n, right = int(covered.sum()), int((covered & (y == keep)).sum())
        if n >= LEAST_COVERED and right >= LEAST_RIGHT * n:
            found.append(((right + 1) / (n + 2), n, rule))
    return max(found, key=lambda one: one[:2], default=None)


def learn_rules(x: np.ndarray, y: np.ndarray) -> tuple[list[Rule], bool]:
    """An ordered list of rules for rows ``x`` labelled ``y``, and the verdict on what is left."""
    rules, aside = [], np.arange(len(y)) % 3 == 0
    while len(rules) < MOST_RULES and y.any() and not y.all():
        found = [_pruned(_grown(x[~aside], y[~aside] == keep), keep, x[aside], y[aside])
                 for keep in (True, False)]
        best = max((one for one in found if one), key=lambda one: one[:2], default=None)
        if best is None:
            break
        rules.append(best[2])
        left = ~best[2].covers(x)
        x, y, aside = x[left], y[left], aside[left]
    return rules, bool(len(y) == 0 or 2 * y.sum() >= len(y))


def verdict(rules: list[Rule], otherwise: bool) -> Column:
    """The decision list as one expression over ``measures``."""
    columns = list(measures().values())

    def applies(rule: Rule) -> Column:
        return reduce(Column.__and__, (
            columns[c.measure] > c.threshold if c.above else columns[c.measure] <= c.threshold
            for c in rule.conditions))

    if not rules:
        return F.lit(otherwise)
    first, *others = rules
    listed = F.when(applies(first), F.lit(first.keep))
    for rule in others:
        listed = listed.when(applies(rule), F.lit(rule.keep))
    return listed.otherwise(F.lit(otherwise))


def train_rules(docs: DataFrame, labels: DataFrame) -> tuple[list[Rule], bool]:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of texts that pass the base rules."""
    known = labels.select("doc_id", "quality").dropna()
    # At most MOST_ROWS rows of two numbers.
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(MOST_ROWS)
    rows = (with_counts(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
            .where(~base_failed()).select("doc_id", "quality", F.array(*measures().values()).alias("x"))
            .toPandas().sort_values(["doc_id", "quality"]))
    if not len(rows):
        return [], True
    return learn_rules(np.stack(rows["x"]), rows["quality"].to_numpy() == 1)


def judged(docs: DataFrame, rules: list[Rule], otherwise: bool = True) -> DataFrame:
    """``docs`` with ``COUNTS``, ``base_failed`` and ``kept`` in place of ``text``."""
    return (with_counts(docs.drop("base_failed", "kept")).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & verdict(rules, otherwise)))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the learned rules keep it."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return judged(docs, *train_rules(docs, read_source(spark, data_dir, "labels")))
