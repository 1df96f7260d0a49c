"""Edge cases: conflicting cells, unit scaling, name collisions, gaps,
unmatched joins, scalar lookups, rounding ties, CSV quirks, create-if-absent.

The rows built here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.names import fold_label_text, normalize_name, normalize_names
from hearth.operators import forecast as fc
from hearth.operators.cube import append_rows, attach_scalars, pivot_wide
from hearth.plans import forecast, households, national
from hearth.sources.catalog import write_table
from tests.test_golden import RELEASED, REVISED, rp, RP_SCHEMA

MIGRATION = ("statistic_label string, year bigint, age_group string, sex string, "
             "inward_or_outward_flow string, value double")


def test_two_values_in_one_pivot_cell_raise(spark):
    rows = [("m", 2020, "All ages", "Both sexes", "Immigrants: All origins", 1.0),
            ("m", 2020, "All ages", "Both sexes", "Immigrants: All origins", 2.0)]
    with pytest.raises(PySparkException):
        national.migration_by_age(spark.createDataFrame(rows, MIGRATION)).collect()


def test_exact_repeats_and_other_sexes_do_not_conflict(spark):
    rows = [("m", 2020, "All ages", "Both sexes", "Immigrants: All origins", 1.0),
            ("m", 2020, "All ages", "Both sexes", "Immigrants: All origins", 1.0),
            ("m", 2020, "All ages", "Male", "Immigrants: All origins", 0.6)]
    got = national.migration_by_age(spark.createDataFrame(rows, MIGRATION)).collect()
    assert [(r["year"], r["all_ages"]) for r in got] == [(2020, 1000.0)]


def test_only_three_components_are_scaled_and_change_is_recomputed(spark):
    rows = [("p", 2021, "Population", 4000.0), ("p", 2022, "Population", 5000.0),
            ("p", 2022, "Births", 60.0), ("p", 2022, "Population change", 123.0)]
    df = spark.createDataFrame(rows, "statistic_label string, year bigint, component string, "
                                     "value double")
    row = [r for r in national.population_components(df).collect() if r["year"] == 2022][0]
    assert row["births"] == 60.0
    assert row["population_change"] == 1_000_000.0


def test_change_is_against_the_previous_listed_year(spark):
    rows = [("p", 2019, "Population", 4000.0), ("p", 2022, "Population", 4400.0)]
    df = spark.createDataFrame(rows, "statistic_label string, year bigint, component string, "
                                     "value double")
    row = [r for r in national.population_components(df).collect() if r["year"] == 2022][0]
    assert row["population_change"] == 400_000.0
    assert row["population_change_percentage"] == pytest.approx(10.0)


@pytest.mark.parametrize("label, name", [("% Change", "_change"), ("25 - 29 years", "25_29_years"),
                                         ("Value (%)", "value_"), ("a.b", "a_b")])
def test_name_normalisation(label, name):
    assert normalize_name(label) == name
    assert normalize_name(name) == name


def test_name_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a-b` int")
    with pytest.raises(ValueError):
        normalize_names(df)


def test_pivot_members_colliding_on_a_name_raise(spark):
    df = spark.createDataFrame([(1, "A b", 1.0), (1, "a-b", 2.0)], "k int, m string, value double")
    with pytest.raises(ValueError):
        pivot_wide(df, ["k"], "m")


@pytest.mark.parametrize("rows", [0, 2])
def test_scalar_lookup_needs_exactly_one_row(spark, rows):
    facts = spark.createDataFrame([(1,)], "k int")
    lookup = spark.createDataFrame([(float(i),) for i in range(rows)], "share double")
    with pytest.raises(PySparkException):
        attach_scalars(facts, lookup).collect()


def test_rounded_total_keeps_rounded_parts_and_nulls(spark):
    from hearth.functions.arithmetic import rounded_total
    df = spark.createDataFrame([(0.004, 0.004, 0.004), (0.004, None, 0.004)],
                               "a double, b double, c double")
    parts = [F.round(c, 2) for c in ("a", "b", "c")]
    got = [r[0] for r in df.select(rounded_total(parts)).collect()]
    assert got == [0.0, None]


def test_zero_denominator_gives_null(spark):
    rows = [rp("Total private households", 2022, 1, "All ages", 5.0),
            rp("All persons in private households", 2022, 1, "All ages", 0.0)]
    got = households.headship_rates(spark.createDataFrame(rows, RP_SCHEMA)).collect()
    assert got[0]["headship_rate"] is None


def test_latest_published_value_wins_and_repeats_count_once(spark):
    rows = [rp("Total private households", 2022, 1, "All ages", 10.0, at=RELEASED),
            rp("Total private households", 2022, 1, "All ages", 10.0, at=RELEASED),
            rp("Total private households", 2022, 1, "All ages", 12.0, at=REVISED),
            rp("All persons in private households", 2022, 1, "All ages", 30.0, at=RELEASED),
            rp("All persons in private households", 2022, 1, "All ages", None, at=REVISED)]
    got = households.headship_rates_by_county(spark.createDataFrame(rows, RP_SCHEMA)).collect()
    assert (got[0]["households"], got[0]["persons"], got[0]["headship_rate"]) == (12.0, None, None)


def test_history_append_aligns_by_name_and_blanks_placeholders(spark):
    schema = T.StructType([T.StructField("census_year", T.LongType()),
                           T.StructField("housing_stock", T.DoubleType())])
    history = spark.createDataFrame([("-", "2016")], "housing_stock string, census_year string")
    new = spark.createDataFrame([(2022, 10)], "census_year bigint, housing_stock bigint")
    got = sorted(tuple(r) for r in append_rows(history, new, schema).collect())
    assert got == [(2016, None), (2022, 10.0)]


def test_create_if_absent_never_replaces(spark, scratch):
    path = f"{scratch}/tables/edge_table"
    three = spark.range(3).toDF("n")
    seven = spark.range(7).toDF("n")
    assert write_table(three, "edge_ns", "t", path) == "created"
    assert write_table(seven, "edge_ns", "t", path) == "skipped"
    assert spark.table("edge_ns.t").count() == 3
    with pytest.raises(FileExistsError):
        write_table(seven, "edge_ns", "t", path, if_exists="error")
    spark.sql("DROP TABLE edge_ns.t")
    assert os.path.isdir(path)
    assert write_table(seven, "edge_ns", "t", path) == "skipped"
    assert spark.table("edge_ns.t").count() == 3


def test_label_folding():
    assert fold_label_text("  Béal  Carrow CITY ") == "beal carrow city"
    assert fold_label_text("Lúthmore") == fold_label_text("LUTHMORE")


def test_respelled_area_labels_stay_apart_until_mapped(spark):
    composition = spark.createDataFrame(
        [("HHC02C01", "Total households", 2011, 1, "A1", "N", "Lúthmore",
          "Total private households", "Number", 10.0, RELEASED),
         ("HHC02C02", "Total persons", 2011, 1, "A1", "N", "Lúthmore",
          "Total private households", "Number", 25.0, RELEASED)],
        "statistic string, statistic_label string, census_year bigint, area_id bigint, "
        "area_code string, area_name string, county_and_city string, "
        "composition_of_private_household string, unit string, value double, "
        "published_at timestamp")
    legacy = spark.createDataFrame(
        [("Private households", 2006, "Luthmore ", "All households", 4.0),
         ("Persons in private households", 2006, "Luthmore ", "All households", 12.0),
         ("Private households", 2006, "Westmark Province", "All households", 40.0),
         ("Persons in private households", 2006, "Westmark Province", "All households", 100.0)],
        "statistic_label string, censusyear bigint, province_county_or_city string, "
        "type_of_household string, value double")
    plain = {r[0] for r in households.household_size(composition, legacy).collect()}
    assert plain == {"Lúthmore", "Luthmore ", "Westmark Province"}
    mapping = forecast.legacy_label_map(legacy, composition)
    mapped = {r[0] for r in households.household_size(composition, legacy, mapping).collect()}
    assert mapped == {"Lúthmore", "Westmark Province"}


def test_split_does_not_depend_on_partitioning(spark):
    panel = spark.createDataFrame([(f"area {i % 40}", 2000 + i % 7, float(i)) for i in range(400)],
                                  "county_and_city string, census_year bigint, value double")
    one = fc.split_train_test(panel.coalesce(1), "county_and_city", "census_year")
    eight = fc.split_train_test(panel.repartition(8), "county_and_city", "census_year")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, eight.collect()))
    splits = {r["split"] for r in one.collect()}
    assert splits == {"train", "test"}


def test_area_without_training_rows_gets_no_prediction(spark):
    panel = spark.createDataFrame(
        [("A", 2011, 3.0), ("A", 2016, 2.9), ("B", 2016, 2.5)],
        "county_and_city string, census_year bigint, average_persons_per_household double")
    train = panel.where(F.col("county_and_city") == "A")
    coeffs = fc.trend_coefficients(panel, train, "county_and_city", "census_year",
                                   "average_persons_per_household")
    got = {r["county_and_city"]: r["prediction"]
           for r in fc.predict_periods(coeffs, "county_and_city", [2023]).collect()}
    assert got["B"] is None and got["A"] == pytest.approx(2.9 - 0.02 * 7)


def test_large_groups_of_copies_expand_in_chunks(spark):
    from hearth.plans.quality import validate_rows
    rows = [rp("Total private households", 2022, 1, "All ages", 5.0, county="Corrabeg")] * 23 + [
        rp("Total private households", 2022, 2, "All ages", None, county="Corrabeg")] * 2
    got = validate_rows(spark.createDataFrame(rows, RP_SCHEMA), chunk=5)
    counts = {r["status"]: r["count"] for r in got.groupBy("status").count().collect()}
    assert counts == {"valid": 1, "null_value": 1, "duplicate": 23}


def test_command_line_lists_and_runs_jobs(spark, data_root, capsys):
    from hearth.__main__ import main
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "demand_prediction" in listed and "headship_rates" in listed
    assert main(["population_balance_check", f"{data_root}/sf0.001", "--rows", "3"]) == 0
    assert "discrepancy" in capsys.readouterr().out


def test_exact_ties_pick_the_larger_value_and_null_lowest(spark):
    from hearth.operators.cells import latest_values
    # Made-up rows that break the one-value-per-publication promise on purpose.
    df = spark.createDataFrame(
        [("a", 1.0, RELEASED), ("a", 3.0, REVISED), ("a", 2.0, REVISED), ("a", None, REVISED),
         ("b", None, REVISED), ("b", 5.0, RELEASED)],
        "cell string, value double, published_at timestamp")
    got = {r["cell"]: r["value"] for r in latest_values(df, ["cell"], exact_ties=True).collect()}
    assert got == {"a": 3.0, "b": None}


def test_pivot_takes_an_ordered_value_when_asked(spark):
    df = spark.createDataFrame([(2020, "Male", "All ages", 2.0), (2020, "Female", "All ages", 1.0)],
                               "year bigint, sex string, age_group string, value double")
    with pytest.raises(PySparkException):
        pivot_wide(df, ["year"], "age_group").collect()
    got = pivot_wide(df, ["year"], "age_group", order_by="sex").collect()
    assert [tuple(r) for r in got] == [(2020, 1.0)]


def test_command_line_writes_a_result(spark, data_root):
    from hearth.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "balance")
    assert main(["population_balance_check", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
