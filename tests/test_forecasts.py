"""Forecasts, area types, stored models and recovered cells against plain versions."""

from __future__ import annotations

import itertools
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth import jobs
from hearth.operators.forecast import fit_trend
from hearth.plans import area_types, cohorts, households, missing, scoring
from hearth.plans.forecast import SIZE
from hearth.sources.tables import read_source


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def test_reconciled_forecast_is_the_closest(spark, small):
    found = jobs.reconciled_household_forecast(spark, small).where("year = 2025").toPandas()
    levels = {level: rows.set_index("unit") for level, rows in found.groupby("level")}
    areas = levels["area"][levels["area"]["base"] > 0]
    labels = (read_source(spark, small, "hh_composition").groupBy(F.col("area_id").cast("string"))
              .agg(F.min("county_and_city")).collect())
    county = dict(map(tuple, labels))
    rows = [np.eye(len(areas)), *([county[a] == name for a in areas.index] for name in levels["county"].index),
            np.ones(len(areas))]
    sums = np.vstack(rows).astype(float)
    base = np.concatenate([areas["base"], levels["county"]["base"], levels["state"]["base"]])
    weight = 1 / np.sqrt(base)
    best = np.linalg.lstsq(sums * weight[:, None], base * weight, rcond=None)[0]
    assert np.allclose(areas["forecast"], best)
    assert np.allclose(levels["county"]["forecast"], sums[len(areas):-1] @ best)


def test_ages_meet_both_totals(spark, small):
    found = jobs.household_ages_by_area(spark, small).toPandas()
    table = found.pivot(index="area_id", columns=households.AGE, values="households")
    wanted = jobs.reconciled_household_forecast(spark, small).where(
        "level = 'area' and year = 2026").toPandas().set_index("unit")["forecast"]
    assert np.allclose(table.sum(axis=1), wanted[table.index.astype(str)])
    start = households.reference_person_cells(read_source(spark, small, "hh_reference_person")).where(
        "census_year = 2022 and statistic_label = 'Total private households'").toPandas()
    start = start.pivot(index="area_id", columns=households.AGE, values="value").fillna(0)
    growth = cohorts._band_growth(read_source(spark, small, "population_projection"), 2022, 2026)
    bands = start.loc[table.index, table.columns].sum() * [growth[band] for band in table.columns]
    assert np.allclose(table.sum() / table.sum().sum(), bands / bands.sum())
    # One factor per area and one per band: all cross ratios stay as they were.
    ratio = table / start.loc[table.index, table.columns].where(lambda x: x > 0)
    full = ratio.dropna(axis=1, thresh=3).dropna().to_numpy()
    assert np.allclose(full[0, 0] * full[1:, 1:], full[1:, :1] * full[:1, 1:])


def test_cohorts_move_on(spark):
    # Made-up households: the county 'new' has no earlier census of its own.
    bands, rows = cohorts.AGE_BANDS, []
    for area, county, years in ((1, "old", (2011, 2016, 2022)), (2, "new", (2022,))):
        rows += [(area, county, year, band, float(10 * (i + 1) * (2 if year > 2011 else 1)))
                 for year in years for i, band in enumerate(bands)]
    cube = spark.createDataFrame(rows, "area_id long, county_and_city string, census_year long, "
                                 f"{households.AGE} string, value double").withColumns({
        "statistic_label": F.lit("Total private households"), households.MARITAL: F.lit("All marital status"),
        households.SEX: F.lit("All reference persons"), "published_at": F.lit("2024-01-01").cast("timestamp")})
    found = {(r[0], r[1], r[2]): r[3] for r in cohorts.household_cohorts_by_county(cube).collect()}
    assert len(found) == 2 * len(bands) * 6
    assert found["old", bands[0], 2047] == 20.0
    # The second band has had 40 households for every 10 of the first.
    assert found["old", bands[1], 2027] == found["new", bands[1], 2027] == 20.0 * 40 / 10
    oldest = 2 * 10 * len(bands) / (10 * (len(bands) - 1) + 10 * len(bands))
    assert found["new", bands[-1], 2027] == pytest.approx(oldest * 20 * (2 * len(bands) - 1))


def test_a_stored_model_scores_later_censuses(spark, small, scratch):
    panel = households.household_size_by_area(read_source(spark, small, "hh_composition"))
    path = f"{scratch}/{uuid.uuid4().hex}"
    scoring.train_size_model(panel.where("census_year < 2022"), path)
    new = panel.where("census_year = 2022")
    found = {r["area_id"]: r["prediction"] for r in scoring.score_census(new, path).collect()}
    trend = fit_trend(panel.where("census_year < 2022"), "area_id", "census_year", SIZE).collect()
    expected = {r["area_id"]: r["my"] + r["slope"] * (2022 - r["mx"]) for r in trend if r["my"] is not None}
    for area, prediction in found.items():
        assert prediction == pytest.approx(expected.get(area))
    # The same stored model, for a census with other figures.
    again = scoring.score_census(new.withColumn(SIZE, F.lit(9.0)), path).collect()
    assert {r["area_id"]: r["prediction"] for r in again} == found
    # Without a second year there is no slope.
    scoring.train_size_model(panel.where("census_year = 2011"), f"{path}-flat")
    assert scoring.score_census(new, f"{path}-flat").where("prediction is not null").count() == 0


def test_area_types_find_clear_groups(spark, scratch):
    draw = np.random.default_rng(5)
    rows = [(i, *(float(10 * (i % 3 == k % 3) + draw.normal(0, 0.1)) for k in range(5)), 1.0) for i in range(90)]
    rows.append((90, *[None] * 6))
    profile = spark.createDataFrame(rows, "area_id long, " + ", ".join(f"{c} double" for c in area_types.INDICATORS))
    path = f"{scratch}/{uuid.uuid4().hex}"
    found = {r["area_id"]: r for r in area_types.housing_area_types(profile, path).collect()}
    assert len({(i % 3, found[i]["group_id"]) for i in range(90)}) == 3
    assert found[90]["group_id"] is None and found[90]["distance"] is None
    assert all(0 < found[i]["distance"] < 3 for i in range(90))
    assert spark.read.parquet(f"{path}/groups").count() == 3
    assert spark.read.parquet(f"{path}/silhouettes").count() == 9
    alike = area_types.housing_area_types(profile.where("area_id < 2")).collect()
    assert [r["group_id"] for r in alike] == [0, 0]


def slowly_derived(table):
    """Value and round of each cell, line by line."""
    known, found, number = {k: v for k, v in np.ndenumerate(table) if not np.isnan(v)}, {}, 0
    while True:
        number += 1
        proposed = {}
        for axis, size in enumerate(table.shape):
            for others in itertools.product(*(range(n) for k, n in enumerate(table.shape) if k != axis)):
                line = [(*others[:axis], i, *others[axis:]) for i in range(size)]
                unknown = [cell for cell in line if cell not in known]
                if len(unknown) == 1:
                    parts = sum(known[c] for c in line[1:] if c in known)
                    value = parts if unknown == line[:1] else known[line[0]] - parts
                    if value >= 0:
                        proposed[unknown[0]] = min(value, proposed.get(unknown[0], value))
        if not proposed:
            return found
        known |= proposed
        found |= {cell: (value, number) for cell, value in proposed.items()}


def test_cells_derived_from_subtotals():
    draw = np.random.default_rng(8)
    tables = np.zeros((12, 4, 3, 3))
    tables[:, 1:, 1:, 1:] = draw.integers(0, 9, (12, 3, 2, 2))
    for axis in (1, 2, 3):
        first = tuple(slice(0, 1) if k == axis else slice(None) for k in range(4))
        tables[first] = tables.sum(axis, keepdims=True)
    tables[3] += draw.integers(0, 2, tables[3].shape)
    tables[draw.random(tables.shape) < 0.45] = np.nan
    values, rounds = missing.derive(tables)
    assert rounds.max() > 1
    for table, value, number in zip(tables, values, rounds, strict=True):
        expected = slowly_derived(table)
        for cell in zip(*np.nonzero(np.isnan(table)), strict=True):
            got = (value[cell], number[cell]) if number[cell] else None
            assert got == expected.get(cell)
