"""Rank documents for search texts by the words they share.

All words of the search texts form one Aho-Corasick automaton, in which each word has a
boundary on either side.  It is sent to every task and run over the whole documents, so
a single pass over a text finds how often each of these words occurs in it, without an
index of the documents.  What the automaton finds leads to the items that hold the word.

One pass counts in how many documents each word occurs and how long documents are.  A
second scores every document for every item; each task keeps only the best of each item.
Search texts whose words don't fit into one automaton of bounded size are searched for in
several blocks.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
The rarer a word, the more it counts; further occurrences count ever less, and less in
long documents.  Scores are whole numbers, so runs agree.

Null texts have no words; documents and items without shared words aren't listed.  Equal
scores are ranked by ``doc_id``, null last, and each repeated document has its own rank.
Repeated rows of an item count once; different texts with one id, or without an id, are
one item.  Texts may have any length and other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.common import documents, text_slices
from hearth.llm.contamination import words
from hearth.sources.tables import read_source

BEST = 10
#: Distinct words of items that are searched for at a time, each counted once per item.
MOST_POSTINGS = 200_000
#: Text that is searched, and numbers that are added up, at a time.
SLICE_BYTES, SLICE_SUMS = 4_000_000, 4_000_000

#: Share of a document's score, in percent, that depends on its length.
LENGTH_PERCENT = 75
NO_ID = np.iinfo(np.int64).max

#: Bytes of words stay, A-Z in lower case; all others become spaces.
BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Items(NamedTuple):
    """Search texts: the items that hold each word, and how often."""

    ids: pa.Array
    words: list[str]
    #: Where each word's items begin in ``item`` and ``times``, and the end.
    starts: np.ndarray
    item: np.ndarray
    times: np.ndarray


def _items(postings: pa.Table) -> Items:
    """``postings`` (``item_id``, ``word``, ``times``) by word."""
    postings = postings.sort_by("word")
    found = postings.column("item_id").combine_chunks()
    ids, word = found.unique(), postings.column("word").combine_chunks()
    distinct = word.unique()
    lengths = np.bincount(pc.index_in(word, distinct).to_numpy())
    return Items(ids, distinct.to_pylist(), np.append(0, np.cumsum(lengths)),
                 pc.index_in(found, ids).to_numpy().astype(np.int64),
                 postings.column("times").to_numpy().astype(np.int64))


class Scanner:
    """Finds the items' words in documents."""

    def __init__(self, wanted: list[str]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for number, word in enumerate(wanted):
            # One character per byte, as in the texts.
            self.automaton.add_word(f" {word.encode().decode('latin-1')} ", number)
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, Counter]:
        """How many words a text has, and how often each of the items' words occurs."""
        plain = (text or "").encode().translate(BYTES)
        found = self.automaton.iter(f" {plain.decode('latin-1')} ")
        return len(plain.split()), Counter(number for _, number in found)


def _frequencies(docs: DataFrame, wanted: list[str]) -> tuple[int, int, np.ndarray]:
    """Documents with words, all their words, and the documents that hold each wanted word."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(shared.value)
        held = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                length, found = scanner.scan(text.as_py())
                held[list(found)] += 1
                held[-2:] += length > 0, length
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["word", "held"])

    # At most one row per wanted word, and two.
    rows = (docs.select("text").mapInArrow(count, "word bigint, held bigint")
            .groupBy("word").agg(F.sum("held").alias("held")).collect())
    held = np.zeros(len(wanted) + 2, np.int64)
    for row in rows:
        held[row["word"]] = row["held"]
    return int(held[-2]), int(held[-1]), held[:-2]


def word_weight(held: int, documents: int) -> int:
    """What a word counts that ``held`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))


class Best:
    """The best documents of each item so far."""

    def __init__(self, items: int, most: int):
        self.most = most
        self.item = self.score = self.doc = np.empty(0, np.int64)
        self.least = np.ones(items, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in ``scores``, a row per document of ``docs`` and a column per item."""
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        item = np.append(self.item, item)
        score, doc = np.append(self.score, scores[row, item[len(self.item):]]), np.append(self.doc, docs[row])
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.item, self.score, self.doc = (x[rank < self.most] for x in (item, score, doc))
        full = rank == self.most - 1
        self.least[item[full]] = score[full]


def _best_documents(docs: DataFrame, items: Items, most: int) -> DataFrame:
    """The best documents of each task for each item: ``item_id``, ``doc_id``, ``score``."""
    n_docs, n_words, held = _frequencies(docs, items.words)
    weights = np.array([word_weight(int(h), n_docs) for h in held], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(items), weights))

    def scores(found: list[tuple[int, Counter]], items: Items, weights: np.ndarray) -> np.ndarray:
        total = np.zeros((len(found), len(items.ids)), np.int64)
        row = np.repeat(np.arange(len(found)), [len(words) for _, words in found])
        word = np.fromiter((x for _, words in found for x in words), np.int64, len(row))
        times = np.fromiter((x for _, words in found for x in words.values()), np.int64, len(row))
        length = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // n_words
                           for n, _ in found], np.int64)[row]
        worth = weights[word] * (1_000_000_000 * times // (1000 * times + 8 * length))
        # Every word's items, one after the other.
        lengths = items.starts[word + 1] - items.starts[word]
        ends = np.cumsum(lengths)
        at = np.arange(lengths.sum()) + np.repeat(items.starts[word] - ends + lengths, lengths)
        np.add.at(total, (np.repeat(row, lengths), items.item[at]), np.repeat(worth, lengths) * items.times[at])
        return total

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, weights = shared.value
        items = Items(*fields)
        scanner, best = Scanner(items.words), Best(len(items.ids), most)
        step = max(1, SLICE_SUMS // len(items.item))
        for batch in batches:
            for some in text_slices(batch, SLICE_BYTES):
                ids = pc.fill_null(some.column("doc_id"), NO_ID).to_numpy()
                for first in range(0, len(some), step):
                    texts = some.column("text")[first:first + step].to_pylist()
                    best.add(scores([scanner.scan(text) for text in texts], items, weights),
                             ids[first:first + step])
        yield pa.RecordBatch.from_arrays(
            [items.ids.take(pa.array(best.item)), pa.array(best.doc, mask=best.doc == NO_ID),
             pa.array(best.score)], names=["item_id", "doc_id", "score"])

    kind = {pa.int64(): "bigint", pa.int32(): "int"}.get(items.ids.type, "string")
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        search, f"item_id {kind}, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """The ``most`` documents that fit each item best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` an ``item_id`` and ``text``.
    """
    postings = (items.select("item_id", "text").distinct()
                .select("item_id", F.explode(words()).alias("word"))
                .groupBy("item_id", "word").agg(F.count("*").alias("times")))
    blocks = math.ceil(postings.count() / MOST_POSTINGS)
    found = [_best_documents(docs, _items(block), most) for block in (
        postings.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow()
        for number in range(blocks)) if len(block)]
    if not found:
        return docs.sparkSession.createDataFrame(
            [], f"item_id {items.schema['item_id'].dataType.simpleString()}, "
                "rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that fit each item of the benchmark best."""
    return best_documents(documents(spark, data_dir), read_source(spark, data_dir, "benchmark"))
