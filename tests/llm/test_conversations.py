"""Repair of conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from hearth.llm import conversations
from hearth.llm.conversations import repaired_turns, structure_reports

SCHEMA = "conv_id long, turn long, role string, text string"
SPACES = " \t\n\x0b\f\r"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        said = text.strip(SPACES)
        found.append("blank" if not said else "duplicate" if (role, text) in seen
                     else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cost, letters and digest of the best edits, by a search in order of cost and letters."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    wrong, heap = faults(rows), [(0, "", 0, "", "")]
    while heap:
        cost, letters, done, roles, text = heapq.heappop(heap)
        if done == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, hashlib.sha256(text[1:].encode()).hexdigest()
        steps = [(cost + 2, letters + "I", done, roles + role[0], f"{text}\n{role}:")
                 for role in ("user", "assistant")]
        if done < len(rows):
            _, role, said = rows[done]
            steps.append((cost + 3, letters + "D", done + 1, roles, text))
            if wrong[done] not in ("blank", "duplicate"):
                stays = wrong[done] == "truncated"
                steps.append((cost + stays, letters + "K", done + 1, roles + (role[:1] or "?"),
                              f"{text}\n{role}:{said}"))
                steps += [(cost + 2 + stays, letters + "R", done + 1, roles + new[0], f"{text}\n{new}:{said}")
                          for new in ("user", "assistant")]
        for step in steps:
            if re.fullmatch("(s?(ua)*u?)?", step[3]):
                heapq.heappush(heap, step)


@pytest.mark.parametrize("block", [1, 64])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    # Made-up turns, with faults of every kind.
    draw = random.Random(block)
    rows = [(conv, draw.choice([None, 1, 2, 3, 4, 5]),
             draw.choice(["user", "user", "assistant", "assistant", "system", "", "tool"]),
             draw.choice(["a.", "b.", "c.", "d!", "e", "f ", " ", "", "g?\n"]))
            for conv in range(150) for _ in range(draw.randint(1, 7))]
    found = structure_reports(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 150
    for r in found:
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == cheapest(
            [row[1:] for row in rows if row[0] == r["conv_id"]])


def test_counts_of_faults(spark):
    # Made-up turns: one is missing, one repeated, one blank, one cut off.
    rows = [(7, None, "user", "hi."), (7, 1, "assistant", "yes."), (7, 1, "assistant", "yes."),
            (7, 4, "assistant", " \n"), (7, 5, "user", "and th")]
    (r,) = structure_reports(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"]) == (2, 1, 1, 1, 2)
    assert (r["audit"], r["cost"]) == ("KKDDD", 9)


def test_a_long_conversation_streams_through(spark):
    turns = spark.range(30_001).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    (r,) = structure_reports(turns).collect()
    assert (r["audit"], r["cost"]) == ("K" * 30_001 + "I", 2)


def test_odd_turns(spark):
    rows = [(None, None, None, None), (None, 1, "user", "x" * 300_000 + "."), (2, 1, None, "a.")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("extra")).withColumn("fault", F.lit(1))
    every = spark.createDataFrame([(2,), (2,), (3,), (None,)], "conv_id long")
    found = {r["conv_id"]: r for r in structure_reports(turns, every).collect()}
    assert found[None]["audit"] == "DKI" and found[None]["blank"] == 1
    assert found[2]["audit"] == "D" and found[2]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found[3]["audit"] == "" and found[3]["cost"] == 0 and len(found) == 3
    assert found[3]["repaired_sha256"] == found[2]["repaired_sha256"]
    assert structure_reports(turns.limit(0)).count() == 0
    edits = repaired_turns(turns.where("conv_id is null")).collect()
    assert [(e["edit"], e["repaired_role"]) for e in edits] == [("D", None), ("K", "user"), ("I", "assistant")]
