"""Hand-computable cases for each formula, on small frames built here.

All counts, labels and areas below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from hearth.operators import forecast as fc
from hearth.plans import  households, national

RELEASED = datetime(2023, 6, 29, 11, 0, tzinfo=timezone.utc)
REVISED = datetime(2024, 3, 1, 9, 0, tzinfo=timezone.utc)

RP_SCHEMA = ("statistic string, statistic_label string, census_year bigint, area_id bigint, "
             "area_code string, county_and_city string, age_group_of_reference_person string, "
             "marital_status_of_reference_person string, sex_of_reference_person string, "
             "unit string, value double, published_at timestamp")
ACC_SCHEMA = ("statistic string, statistic_label string, census_year bigint, area_id bigint, "
              "area_code string, county_and_city string, type_of_private_accommodation string, "
              "type_of_family_unit string, nature_of_occupancy string, unit string, "
              "value double, published_at timestamp")


def rp(label, year, area, age, value, at=RELEASED, marital="All marital status",
       sex="All reference persons", county="C1"):
    code = "HRP01C01" if label == "Total private households" else "HRP01C02"
    return (code, label, year, area, f"A{area}", county, age, marital, sex, "Number", value, at)


def acc(year, area, kind, value, at=RELEASED):
    return ("ACC03C01", "Private households", year, area, f"A{area}", "C1", kind,
            "All family units", "All types of occupancy", "Number", value, at)


@pytest.fixture
def population(spark):
    rows = [("Estimated population change", 2021, "Population", 4000.0),
            ("Estimated population change", 2022, "Population", 5000.0)]
    return spark.createDataFrame(rows, "statistic_label string, year bigint, component string, "
                                       "value double")


def test_population_change_against_previous_year(population):
    rows = {r["year"]: r for r in national.population_components(population).collect()}
    assert rows[2022]["population"] == 5_000_000
    assert rows[2022]["population_change"] == 1_000_000
    assert rows[2022]["population_change_percentage"] == 25.0
    assert rows[2021]["population_change"] is None
    assert rows[2021]["population_change_percentage"] is None


def _headship_cube(spark):
    rows = [rp("Total private households", 2022, 1, "25 - 29 years", 60_000.0),
            rp("Total private households", 2022, 2, "25 - 29 years", 40_000.0),
            rp("All persons in private households", 2022, 1, "25 - 29 years", 250_000.0),
            rp("Total private households", 2022, 1, "30 - 34 years", 150_000.0),
            rp("All persons in private households", 2022, 1, "30 - 34 years", 400_000.0)]
    return spark.createDataFrame(rows, RP_SCHEMA)


def test_headship_sums_areas_then_divides(spark):
    got = {r["age_group_of_reference_person"]: r["headship_rate"]
           for r in households.headship_rates(_headship_cube(spark)).collect()}
    assert got == {"25 - 29 years": 0.4, "30 - 34 years": 0.375}


def _dwelling_cube(spark):
    rows = [acc(2022, 1, "Detached house", 800_000.0),
            acc(2022, 1, "Semi- detached house", 500_000.0),
            acc(2022, 1, "Flat or apartment in a purpose- built block", 200_000.0),
            acc(2022, 1, "All households", 1_500_000.0)]
    return spark.createDataFrame(rows, ACC_SCHEMA)


def test_forecast_shares_one_slope(spark):
    years = [2002, 2006, 2011, 2016, 2022]
    a = [3.00, 2.92, 2.82, 2.72, 2.60]
    panel = spark.createDataFrame(
        [("A", y, v) for y, v in zip(years, a)] + [("B", y, 2.50) for y in years],
        "county_and_city string, census_year bigint, average_persons_per_household double")
    split = fc.split_train_test(panel, "county_and_city", "census_year", fraction=1.0)
    coeffs = fc.trend_coefficients(panel, split, "county_and_city", "census_year",
                                   "average_persons_per_household")
    got = {(r["county_and_city"], r["census_year"]): r["prediction"] for r in
           fc.predict_periods(coeffs, "county_and_city", [2023, 2024, 2025, 2026]).collect()}
    expected = {"A": [2.696, 2.686, 2.676, 2.666], "B": [2.384, 2.374, 2.364, 2.354]}
    for area, values in expected.items():
        for year, value in zip([2023, 2024, 2025, 2026], values):
            assert got[(area, year)] == pytest.approx(value, abs=5e-4)


def test_forecast_matches_mllib_on_the_same_features(spark):
    years = [2002, 2006, 2011, 2016, 2022]
    rows = ([("A", y, 3.0 - 0.02 * i) for i, y in enumerate(years)]
            + [("B", y, 2.5 + 0.01 * (i % 2)) for i, y in enumerate(years)]
            + [("C", y, 2.8 - 0.015 * i) for i, y in enumerate(years)])
    panel = spark.createDataFrame(rows, "county_and_city string, census_year bigint, "
                                        "average_persons_per_household double")
    split = fc.split_train_test(panel, "county_and_city", "census_year", fraction=1.0)
    coeffs = fc.trend_coefficients(panel, split, "county_and_city", "census_year",
                                   "average_persons_per_household")
    ours = {r["county_and_city"]: r["prediction"] for r in
            fc.predict_periods(coeffs, "county_and_city", [2025]).collect()}
    model = fc.trend_pipeline("county_and_city", "year_x", "average_persons_per_household").fit(
        panel.withColumn("year_x", F.col("census_year").cast("double")))
    future = panel.select("county_and_city").distinct().withColumn("year_x", F.lit(2025.0))
    mllib = {r["county_and_city"]: r["prediction"] for r in fc.score_rows(model, future).collect()}
    for area in "ABC":
        assert ours[area] == pytest.approx(mllib[area], abs=1e-6)
