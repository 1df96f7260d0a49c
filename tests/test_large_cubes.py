"""Steps over whole cubes: what they shuffle and how much they hold at once."""

from __future__ import annotations

import contextlib
import io
import re

import numpy as np
import pyarrow as pa
import pytest

from hearth import jobs
from hearth.operators.members import number_members, restore_members
from hearth.plans import area_types, households, missing, quality, revisions
from hearth.sources.tables import DECLARED
from hearth.streaming import streams


def shuffled_by(df) -> set[str]:
    """The columns by which the plan deals out rows."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    keys = " ".join(re.findall(r"Exchange hashpartitioning\((.*?)\), ENSURE", out.getvalue()))
    return set(re.findall(r"(\w+)#\d+", keys))


def cube(spark, name="hh_reference_person"):
    """An empty cube."""
    return spark.createDataFrame([], DECLARED[name])


def test_numbered_labels_come_back_with_nulls(spark):
    rows = [("a", None, 1), ("a", "b", 2), (None, None, 3), ("a", None, 4)]
    df = spark.createDataFrame(rows, "x string, y string, n int")
    numbered, members = number_members(df, pair=["x", "y"])
    assert numbered.columns == ["n", "pair"]
    assert numbered.select("pair").distinct().count() == 3
    assert sorted(restore_members(numbered, members).select("x", "y", "n").collect(), key=lambda r: r["n"]) == rows


def test_row_checks_shuffle_numbers(spark):
    keys = shuffled_by(quality.validate_rows(cube(spark)))
    assert "_labels" in keys and "statistic_label" not in keys


def test_quality_summary_shuffles_numbers(spark):
    keys = shuffled_by(quality.quality_summary({"hh_reference_person": cube(spark)}))
    assert "_labels" in keys and "statistic_label" not in keys


def test_age_subtotals_shuffle_numbers(spark):
    keys = shuffled_by(quality.age_subtotal_check(cube(spark)))
    assert "_line" in keys and "statistic_label" not in keys


def test_county_rollup_shuffles_numbers(spark):
    keys = shuffled_by(quality.rollup_to_county(cube(spark)))
    assert "_labels" in keys and "statistic_label" not in keys


def test_marital_headship_groups_numbered_cells(spark):
    assert "_cell" in shuffled_by(households.headship_rates_by_marital_status(cube(spark)))


def test_latest_cells_shuffle_numbers(spark):
    keys = shuffled_by(revisions.cube_latest_cells(cube(spark)))
    assert "_cell" in keys and "statistic_label" not in keys


def test_latest_cells_are_dealt_out_before_they_are_sorted(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        revisions.cube_latest_cells(cube(spark)).explain()
    above, *below = out.getvalue().split("Exchange hashpartitioning")
    assert len(below) == 1 and "Sort" in above and "Sort" not in below[0]


def test_upserts_shuffle_numbers(spark, data_root):
    keys = shuffled_by(jobs.upsert_cube_revisions(spark, f"{data_root}/sf0.001"))
    assert "_cell" in keys and "statistic_label" not in keys


def test_revision_audit_shuffles_numbers(spark, data_root, monkeypatch):
    keys, write = set(), streams.write_batches
    monkeypatch.setattr(streams, "write_batches",
                        lambda cells, path: (keys.update(shuffled_by(cells)), write(cells, path)))
    jobs.stream_late_revision_audit(spark, f"{data_root}/sf0.001")
    assert "_cell" in keys and "statistic_label" not in keys


def test_missing_cells_are_derived_in_small_parts():
    count = 2 * missing.TABLES_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({
        "statistic_label": ["s"] * count, "census_year": [2022] * count, "area_id": list(range(count)),
        "places": pa.array([[0, 1]] * count, pa.list_(pa.int64())),
        "known": pa.array([[3.0, 1.0]] * count, pa.list_(pa.float64()))})
    parts = list(missing._derived(iter([batch])))
    assert [len(set(p.column("area_id").to_pylist())) for p in parts] == [missing.TABLES_AT_ONCE] * 2 + [1]
    third = np.array(parts[0].column("place")) == 2
    assert set(parts[0].column("value").filter(pa.array(third)).to_pylist()) == {2.0}


def test_area_types_run_in_few_tasks(spark, monkeypatch):
    class Seen(Exception):
        pass

    kept = []

    def seen(profiles, *_):
        kept.append(profiles)
        raise Seen(profiles.rdd.getNumPartitions())

    monkeypatch.setattr(area_types, "_best_fits", seen)
    rows = [(i, *[float(i % 5)] * len(area_types.INDICATORS)) for i in range(80)]
    profile = spark.createDataFrame(rows, "area_id long, " + ", ".join(
        f"{c} double" for c in area_types.INDICATORS)).repartition(8)
    with pytest.raises(Seen, match="^1$"):
        area_types.housing_area_types(profile)
    # A step that fails leaves nothing cached.
    assert not kept[0].storageLevel.useMemory
