"""Stored reports brought up to date, and the databases that hold them."""

from __future__ import annotations

from pyspark.sql import functions as F
from hearth.sources.tables import read_source


def test_databases_are_created_once(spark, data_root, scratch):
    from hearth.sources import catalog

    manifest = read_source(spark, f"{data_root}/sf0.001", "source_manifest").withColumn(
        "namespace", F.lit("Landing"))
    first = catalog.create_databases(spark, manifest, f"{scratch}/databases", "summaries").collect()
    assert [(r["namespace"], r["created"]) for r in first] == [("landing", True), ("summaries", True)]
    assert first[0]["comment"] == "This holds all the dataset from landing"
    assert first[0]["location"].endswith("/databases/landing")
    again = catalog.create_databases(spark, manifest, f"{scratch}/other", "summaries").collect()
    assert [r[:3] for r in again] == [r[:3] for r in first]
    assert not any(r["created"] for r in again)
