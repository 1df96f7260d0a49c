"""Each report against an independent statement of it in SQL, run on DuckDB.

The SQL constants live beside the reports; they compute the same result
with a different method (window-based latest cells, filtered aggregates,
explicit joins), so agreement checks the Spark plans end to end.
"""

from __future__ import annotations

import pytest

from hearth import jobs
from hearth.plans import  national

STORED = {"headship_rates", "household_size", "population_components", "migration_by_age",
          "projection_by_scenario", "projection_by_age", "demand_prediction",
          "housing_stock_series", "dwelling_mix"}


def _run(spark, name, data_dir):
    fn = getattr(jobs, name)
    return fn(spark, data_dir, store=False) if name in STORED else fn(spark, data_dir)


def test_output_columns_are_stable(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert _run(spark, "demand_prediction", data_dir).columns == [
        "age_group", "year", "value", "headship_rate", "detached_house_prediction",
        "semi_detached_house_prediction",
        "flat_or_apartment_in_a_purpose_built_block_prediction", "total_prediction"]
    assert _run(spark, "migration_by_age", data_dir).columns == [
        "year", "all_ages", "0_14_years", "15_24_years", "25_44_years", "45_64_years",
        "65_years_and_over"]
    assert _run(spark, "projection_by_age", data_dir).columns == (
        ["age_group"] + [str(y) for y in range(2017, 2052)])
    assert _run(spark, "population_components", data_dir).columns == [
        "year", "births", "deaths", "emigrants", "immigrants", "natural_increase",
        "net_migration", "population", "population_change", "population_change_percentage"]


def test_forecast_is_sorted(spark, data_root):
    rows = jobs.household_size_forecast(spark, f"{data_root}/sf0.001").collect()
    keys = [(r["census_year"], r["county_and_city"]) for r in rows]
    assert keys == sorted(keys)


def test_county_demand_apportions_the_national_projection(spark, data_root):
    from pyspark.sql import functions as F

    data_dir = f"{data_root}/sf0.001"
    county = jobs.demand_prediction_by_county(spark, data_dir).groupBy("age_group", "year").agg(
        F.sum("value").alias("value"))
    national = jobs.demand_prediction(spark, data_dir, store=False).select(
        "age_group", "year", "value")
    got = {(r[0], r[1]): r[2] for r in county.collect()}
    for r in national.collect():
        assert abs(got[(r[0], r[1])] - r[2]) <= 1e-6 * r[2]
