"""Language identification by words, with character n-grams for unseen words.

A word that the training texts hold is scored by its log frequency in each
language.  A word they do not hold is scored by its character n-grams: the
longest length of which any is known decides.  The language with the highest
sum over a text's words wins.

The model keeps words and n-grams that make up at least ``MIN_SHARE`` of a
language's words, so it has at most ``1 / MIN_SHARE`` entries per language and
n-gram length, however large the corpus is.

A text that is null or has no letter gets ``und`` and score 0, as does every
text when there is nothing to learn from.  Equal scores go to the language
that comes first by code point.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import documents, remainder

MIN_SHARE = 1e-5
#: Character n-gram lengths, longest first.  ``^`` and ``$`` mark a word's ends.
GRAM_LENGTHS = (5, 4, 3, 2, 1)
#: Words whose scores a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
UNDETERMINED = "und"

LETTERS = re.compile(r"[^\W\d_]+")


def _grams(word: str, length: int) -> list[str]:
    marked = f"^{word}$" if length > 1 else word
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


def _counted(counts: dict[str, Counter], size: int, schema: pa.Schema) -> pa.RecordBatch:
    rows = [(lang, size, item, n) for lang, counter in counts.items()
            for item, n in counter.items()]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in
         zip(zip(*rows) if rows else [[]] * 4, schema, strict=True)], schema=schema)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts per language of each batch; Spark adds them up."""
    schema = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("item", pa.string()),
                        ("n", pa.int64())])
    counts: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            counts.setdefault(lang, Counter()).update(LETTERS.findall(text.lower()))
        if sum(map(len, counts.values())) > REMEMBERED_WORDS:
            yield _counted(counts, 0, schema)
            counts = {}
    yield _counted(counts, 0, schema)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the n-grams inside counted words."""
    schema = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("item", pa.string()),
                        ("n", pa.int64())])
    counts: dict[int, dict[str, Counter]] = {size: {} for size in GRAM_LENGTHS}
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("lang", "item", "n")]
        for size, by_lang in counts.items():
            for lang, word, n in zip(*columns, strict=True):
                counter = by_lang.setdefault(lang, Counter())
                for gram in _grams(word, size):
                    counter[gram] += n
            if sum(map(len, by_lang.values())) > REMEMBERED_WORDS:
                yield _counted(by_lang, size, schema)
                by_lang.clear()
    for size, by_lang in counts.items():
        yield _counted(by_lang, size, schema)


def learn_languages(labelled: DataFrame, min_share: float = MIN_SHARE) -> LanguageModel:
    """Learn from all rows of ``labelled`` (``text``, ``lang``) that have both."""
    schema = "lang string, size int, item string, n long"
    add_up = [F.sum("n").alias("n")]
    words = (labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
             .select("lang", "text").mapInArrow(_count_words, schema)
             .groupBy("lang", "size", "item").agg(*add_up).persist())
    grams = words.mapInArrow(_count_grams, schema).groupBy("lang", "size", "item").agg(*add_up)
    counted = words.unionByName(grams)
    totals = {row["lang"]: row["n"] for row in words.groupBy("lang").agg(*add_up).collect()}
    least = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, n * min_share)]) \
        if totals else F.create_map(F.lit(""), F.lit(0.0))
    # At most 1 / min_share words per language, and a few times that in n-grams.
    kept = counted.where(F.col("n") >= least[F.col("lang")]).toPandas()
    words.unpersist()
    rows = zip(kept["lang"], kept["size"], kept["item"], kept["n"], strict=True)
    return LanguageModel(_log_frequencies(totals, rows, min_share))


def _log_frequencies(totals: dict[str, int], counts, min_share: float) -> dict:
    """The tables of a :class:`LanguageModel` from counts of (language, length, item)."""
    languages = sorted(totals)
    floor = math.log(min_share / 10)
    place = {lang: i for i, lang in enumerate(languages)}
    tables: dict[int, dict[str, list[float]]] = {0: {}, **{n: {} for n in GRAM_LENGTHS}}
    for lang, size, item, n in counts:
        logs = tables[size].setdefault(item, [floor] * len(place))
        logs[place[lang]] = max(floor, math.log(n / totals[lang]))
    return {"languages": languages, "words": tables.pop(0), "grams": tables}


class LanguageModel:
    """Log frequencies per language of words and n-grams, and the scores they give.

    ``tables`` is plain data, which a Python worker loads once and keeps from
    task to task, with the scores of the words it has met.
    """

    def __init__(self, tables: dict):
        self.languages: list[str] = tables["languages"]
        self.words: dict[str, list[float]] = tables["words"]
        self.grams: dict[int, dict[str, list[float]]] = tables["grams"]
        self.tables = tables
        # Each word met has a row of scores; the first is for words that tell nothing.
        self.rows: dict[str, int] = tables.setdefault("rows", {})
        if "scores" not in tables:
            tables["scores"] = np.zeros((1024, len(self.languages)))

    def score_word(self, word: str) -> list[float] | None:
        """Log frequency of ``word`` per language; None if nothing of it is known."""
        if word in self.words:
            return self.words[word]
        for size in GRAM_LENGTHS:
            table = self.grams[size]
            known = [table[gram] for gram in _grams(word, size) if gram in table]
            if known:
                return [sum(column) / len(known) for column in zip(*known, strict=True)]
        return None

    def _remember(self, words: set[str]) -> None:
        scores = self.tables["scores"]
        if len(self.rows) + len(words) >= len(scores):
            self.tables["scores"] = scores = np.concatenate(
                [scores, np.zeros((len(scores) + len(words), scores.shape[1]))])
        for word in words:
            found = self.score_word(word)
            self.rows[word] = row = len(self.rows) + 1
            scores[row] = 0 if found is None else found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text and its probability among those learned."""
        words = LETTERS.findall(text.lower()) if text else []
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0
        if len(self.rows) > REMEMBERED_WORDS:
            self.rows.clear()
        self._remember(set(words).difference(self.rows))
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        sums = self.tables["scores"][rows].sum(axis=0)
        best = int(sums.argmax())
        return self.languages[best], float(1 / np.exp(np.maximum(sums - sums[best], -700)).sum())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``lang_pred`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(
        {name: model.tables[name] for name in ("languages", "words", "grams")})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = LanguageModel(shared.value)
        for batch in batches:
            found = [languages.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    Two thirds of the documents, chosen by a checksum of their id, are learned
    from; ``held_out`` marks the rest, on which accuracy can be measured.
    """
    docs = documents(spark, data_dir)
    part = remainder("doc_id", 3)
    model = learn_languages(docs.where((part != 1) & (part >= 0)))
    return identify_language(docs, model).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
