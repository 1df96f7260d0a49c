"""Second runs: replaced inputs, killed writes, late rows and refreshed tables."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from hearth import jobs
from hearth.operators.forecast import assemble_features
from hearth.plans import revisions
from hearth.sources.catalog import scan_table, write_table
from hearth.sources.revised import add_revisions, current_cells

CELL = ["area"]


@pytest.fixture
def folder(scratch):
    return f"{scratch}/{uuid.uuid4().hex}"


def _cells(spark, *rows):
    return spark.createDataFrame(list(rows), "area long, value double, published_at string"
                                 ).withColumn("published_at", F.to_timestamp("published_at"))


def test_a_replaced_source_gives_new_figures(spark, data_root, folder):
    # Contents only: the given files may be read-only.
    os.makedirs(folder)
    for name in os.listdir(f"{data_root}/sf0.001"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}", f"{folder}/{name}")
    path = f"{folder}/population_change.parquet"
    first = {r["census_year"]: r["population"] for r in
             jobs.dwelling_mix(spark, folder, store=False).collect()}
    doubled = spark.read.parquet(path).withColumn("value", F.col("value") * 2).toPandas()
    os.remove(path)
    doubled.to_parquet(path)
    spark.catalog.refreshByPath(path)
    second = {r["census_year"]: r["population"] for r in
              jobs.dwelling_mix(spark, folder, store=False).collect()}
    assert second == {year: 2 * value for year, value in first.items()}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


@pytest.mark.parametrize("left", [0, 1])
def test_a_killed_write_is_done_again(spark, folder, left):
    name = f"t{uuid.uuid4().hex[:8]}"
    if left:
        spark.range(100).repartition(4).write.parquet(folder)
        os.remove(f"{folder}/_SUCCESS")
        for file in [f for f in sorted(os.listdir(folder)) if f.startswith("part")][left:]:
            os.remove(f"{folder}/{file}")
    os.makedirs(f"{folder}/_temporary/0")
    before = sorted(os.listdir(folder))
    assert write_table(spark.range(100), "second_runs", name, folder) == "created"
    assert scan_table(spark, f"second_runs.{name}", ["id"]).count() == 100
    assert write_table(spark.range(5), "second_runs", name, folder) == "skipped"
    assert sorted(os.listdir(folder)) == before


def test_a_stored_table_can_be_replaced(spark, folder):
    name = f"t{uuid.uuid4().hex[:8]}"
    write_table(spark.range(3), "second_runs", name, folder)
    assert write_table(spark.range(7), "second_runs", name, folder, if_exists="replace") == "replaced"
    assert spark.table(f"second_runs.{name}").count() == 7
    assert spark.read.parquet(folder).count() == 3
    with pytest.raises(ValueError):
        write_table(spark.range(7).withColumn("x", F.lit(1)), "second_runs", name, folder,
                    if_exists="replace")


def test_a_killed_write_of_revisions_leaves_no_rows(spark, folder):
    os.makedirs(f"{folder}/_temporary/0/batch_id=1")
    add_revisions(_cells(spark, (1, 1.0, "2024-01-01")), folder, CELL, 1)
    assert current_cells(spark, folder, CELL).count() == 1


def test_rows_that_land_late_are_kept(spark, folder):
    early = _cells(spark, (1, 1.0, "2023-01-01"), (2, 2.0, "2024-05-02"))
    revisions.upsert_revisions(early, folder, CELL)
    more = _cells(spark, (2, 0.0, "2023-01-07"), (3, 3.0, "2023-02-01"), (4, 4.0, "2024-05-09"))
    found = revisions.upsert_revisions(more, folder, CELL)
    assert {r["area"]: r["value"] for r in found.collect()} == {1: 1.0, 2: 2.0, 3: 3.0, 4: 4.0}


def test_a_null_feature_is_an_error(spark):
    rows = spark.createDataFrame([(1.0,), (None,)], "x double")
    with pytest.raises(Exception):
        assemble_features(rows, ["x"]).collect()
