"""Reports with further keys equal separate runs, one per group."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearth import jobs
from hearth.operators.cube import scale_measures
from hearth.plans import  forecast, households, national, regional
from hearth.sources.tables import read_source
from tests.conftest import same_rows

REGIONS = ("north", "south")


def regions(frame):
    """``frame`` once per region, the south's values being larger."""
    return (frame.withColumn("region", F.explode(F.array(*map(F.lit, REGIONS))))
            .withColumn("value", F.when(F.col("region") == "south", F.col("value") * 3 + 1)
                        .otherwise(F.col("value"))))


@pytest.fixture(scope="module")
def read(spark, data_root):
    return lambda name: read_source(spark, f"{data_root}/sf0.001", name)


def assert_equals_separate_runs(report, *inputs):
    grouped = report(*inputs, by=["region"]).collect()
    assert grouped
    for region in REGIONS:
        alone = report(*(x.where(F.col("region") == region) for x in inputs), by=[]).collect()
        ok, why = same_rows([tuple(v for k, v in r.asDict().items() if k != "region")
                             for r in grouped if r["region"] == region], [tuple(r) for r in alone])
        assert ok, why


@pytest.mark.parametrize("report, table", [
    (national.population_components, "population_change"),
    (national.migration_by_age, "migration_flows"),
    (national.projection_by_scenario, "population_projection"),
    (national.projection_by_age, "population_projection")])
def test_national_reports_by_region(read, report, table):
    assert_equals_separate_runs(report, regions(read(table)))


def test_household_size_by_region(read):
    inputs = regions(read("hh_composition")), regions(read("legacy_households"))
    assert_equals_separate_runs(households.household_size, *inputs)
    panel = households.household_size(*inputs, by=["region"])
    assert_equals_separate_runs(forecast.household_size_forecast, panel)


def test_a_county_gets_the_same_reports_alone(spark, data_root):
    cubes = [read_source(spark, f"{data_root}/sf0.01", name) for name in (
        "hh_reference_person", "hh_composition", "hh_accommodation", "housing_stock_areas")]
    together = regional.regional_reports(*cubes).collect()
    assert {r["report"] for r in together} == {"headship_rates", "dwelling_mix", "housing_stock_series",
                                               "household_size_forecast_by_area"}
    for county in ("Harbourmouth City", "Oakvale"):
        alone = regional.regional_reports(*(c.where(F.col("county_and_city") == county) for c in cubes))
        ok, why = same_rows([tuple(r) for r in together if r["county_and_city"] == county],
                            [tuple(r) for r in alone.collect()])
        assert ok, why


def test_all_measures_but_some_are_scaled(spark):
    rows = spark.createDataFrame([(2020, 1.5, 2.0, 3.0)], "year long, a double, b double, c double")
    assert tuple(scale_measures(rows, 1000, exclude=["b"]).first()) == (2020, 1500.0, 2.0, 3000.0)


def test_a_stored_report_is_read_back(spark, data_root):
    first = jobs.migration_by_age(spark, f"{data_root}/sf0.001")
    second = jobs.migration_by_age(spark, f"{data_root}/sf0.001", store=False)
    assert first.dtypes == second.dtypes
    ok, why = same_rows([tuple(r) for r in first.collect()], [tuple(r) for r in second.collect()])
    assert ok, why
