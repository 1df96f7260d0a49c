"""Ranked search against scores computed text by text."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearth.llm import lexical_search
from hearth.llm.common import documents
from hearth.llm.lexical_search import best_documents, documents_for_benchmark
from hearth.sources.tables import read_source

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def word_counts(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in WORD.findall(text or ""))


def ranked(docs, items):
    found = [(doc_id, counts) for doc_id, text in docs if (counts := word_counts(text))]
    n, total = len(found), sum(c.total() for _, c in found)
    held = Counter(word for _, counts in found for word in counts)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in found:
            length = 25 + 75 * counts.total() * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[word] + 1)))
                        * (10 ** 9 * counts[word] // (1000 * counts[word] + 8 * length))
                        for word, times in word_counts(text).items() if word in counts)
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)]
    return sorted(result)


@pytest.mark.parametrize("block", [200_000, 300])
def test_ranks_equal_brute_force(spark, data_root, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "MOST_POSTINGS", block)
    folder = os.path.join(data_root, "odd")
    docs = [tuple(r) for r in documents(spark, folder).select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_source(spark, folder, "benchmark").select("item_id", "text").collect()]
    assert sorted(map(tuple, documents_for_benchmark(spark, folder).collect())) == ranked(docs, items)


def test_odd_rows(spark):
    # Made-up texts: ties, boundaries, characters beyond ASCII, repeated rows.
    docs = [(3, "Red fox"), (1, "red FOX"), (2, "redfox red_fox"), (4, None), (5, ""), (6, "--"),
            (None, "red fox"), (7, "naïve Ünder ünder"), (8, "fox " * 100_000), (9, "other words"), (9, "other words")]
    items = [("a", "fox red"), ("a", "fox red"), ("b", "under ünder"), ("c", None), ("d", "!"), (None, "words")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("extra"))
    wanted = spark.createDataFrame(items, "item_id string, text string").withColumn("word", F.lit("extra"))
    found = best_documents(frame, wanted).orderBy("item_id", "rank").collect()
    by_item = {}
    for r in found:
        by_item.setdefault(r["item_id"], []).append(r["doc_id"])
    # All short texts are equally short next to the long one, so those with both words tie.
    assert by_item == {None: [9, 9], "a": [1, 2, 3, None, 8], "b": [7]}
    assert best_documents(frame.limit(0), wanted).count() == 0
    assert best_documents(frame, wanted.limit(0)).count() == 0
