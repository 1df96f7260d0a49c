"""The learned decision list: counts against a plain version, and held-out verdicts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hearth.llm.common import documents, remainder
from hearth.llm.quality_rules import base_failed, count, judged, learn_rules, train_rules
from hearth.sources.tables import read_source


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated),
            len(re.findall("[A-Z]", text)))


def test_counts_equal_a_plain_version():
    draw = random.Random(3)
    # Made-up texts with line ends, symbols and spaces that don't part words.
    for _ in range(300):
        text = "".join(draw.choice(["a", "B", "é", " ", " ", "\n", "\t", "#", "|", " ", "\x1c", "漢"])
                       for _ in range(draw.randint(0, 60)))
        assert count(text) == plain_counts(text)
    assert count("a " * 200_000)[4] == 200_000


def test_rules_separate_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = documents(spark, folder).select("doc_id", "text")
    labels = read_source(spark, folder, "labels")
    model = train_rules(docs, labels.where(remainder("doc_id", 5) > 0))
    found = judged(docs, *model).where("not base_failed").join(
        labels.where(remainder("doc_id", 5) == 0), "doc_id")
    right = found.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.97


def test_lists_are_ordered_and_pruned():
    x = np.random.default_rng(1).random((3000, 3))
    y = (x[:, 0] > 0.3) & ~((x[:, 1] > 0.5) & (x[:, 2] > 0.6))
    rules, otherwise = learn_rules(x, y)
    verdict = np.full(len(x), otherwise)
    for rule in reversed(rules):
        verdict[rule.covers(x)] = rule.keep
    assert (verdict == y).mean() > 0.98 and 2 <= len(rules) <= 8
    # Labels that nothing explains give no rules.
    assert len(learn_rules(x, np.arange(3000) % 2 == 0)[0]) == 0


def test_odd_documents(spark):
    # Made-up texts.
    rows = [(1, None), (2, ""), (3, "word " * 100_000), (None, " ".join(f"w{i}" for i in range(60))),
            (5, " ".join(f"w{i}" for i in range(60))), (5, " ".join(f"w{i}" for i in range(60)))]
    docs = (spark.createDataFrame(rows, "doc_id long, text string")
            .withColumn("n_words", F.lit("extra")).withColumn("kept", F.lit(3)).withColumn("a b", F.lit(1)))
    nothing = spark.createDataFrame([(5, None)], "doc_id long, quality int")
    assert train_rules(docs, nothing) == ([], True)
    found = judged(docs, *train_rules(docs, nothing)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["kept"], r["n_words"], r["a b"]) for r in found] == [
        (None, True, 60, 1), (1, False, 0, 1), (2, False, 0, 1), (3, False, 100_000, 1),
        (5, True, 60, 1), (5, True, 60, 1)]
    assert judged(docs.limit(0), []).count() == 0
    assert judged(docs, []).where(base_failed() != F.col("base_failed")).count() == 0
