"""Laws the reports obey, checked on generated or sample data."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearth.functions.arithmetic import steady_sum
from hearth.functions.names import normalize_name, normalized_name
from hearth.operators import forecast as fc
from hearth.plans import households as hh
from hearth.plans.revisions import cube_latest_cells
from hearth.sources.tables import read_source
from tests.conftest import same_rows


@given(st.text(max_size=40))
def test_normalising_twice_changes_nothing(label):
    once = normalize_name(label)
    assert normalize_name(once) == once


# Latin ranges only: the JVM and Python ship different Unicode versions, and
# characters assigned in between would be letters to one and not the other.
@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(max_codepoint=0x24F,
                                               blacklist_categories=("Cs",)), max_size=25),
                min_size=50, max_size=50))
def test_spark_and_python_normalise_alike(spark, labels):
    df = spark.createDataFrame([(s,) for s in labels], "label string")
    got = [r[0] for r in df.select(normalized_name("label")).collect()]
    assert got == [normalize_name(s) for s in labels]


def test_latest_cells_of_latest_cells_are_the_same(spark, data_root):
    cube = read_source(spark, f"{data_root}/odd", "hh_reference_person")
    once = cube_latest_cells(cube)
    twice = cube_latest_cells(once)
    ok, why = same_rows([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()])
    assert ok, why


def test_split_is_complete_and_disjoint(spark, data_root):
    panel = hh.household_size(read_source(spark, f"{data_root}/sf0.001", "hh_composition"),
                              read_source(spark, f"{data_root}/sf0.001", "legacy_households"))
    split = fc.split_train_test(panel, "county_and_city", "census_year")
    assert split.count() == panel.count()
    assert split.where(F.col("split").isin("train", "test")).count() == panel.count()
    assert split.groupBy("county_and_city", "census_year").count().where("count > 1").count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    cube = read_source(spark, f"{data_root}/sf0.001", "hh_reference_person")
    a = hh.headship_rates_by_county(cube).collect()
    b = hh.headship_rates_by_county(cube.repartition(13, "age_group_of_reference_person")).collect()
    ok, why = same_rows([tuple(r) for r in a], [tuple(r) for r in b])
    assert ok, why


def test_report_by_county_equals_report_on_each_county_alone(spark, data_root):
    cube = read_source(spark, f"{data_root}/sf0.001", "hh_reference_person")
    by = hh.headship_rates(cube, by=["county_and_city"])
    for county in ("Harbourmouth City", "Oakvale"):
        alone = hh.headship_rates(cube.where(F.col("county_and_city") == county))
        grouped = by.where(F.col("county_and_city") == county).drop("county_and_city")
        ok, why = same_rows([tuple(r) for r in grouped.collect()],
                            [tuple(r) for r in alone.collect()])
        assert ok, why


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["a", "b"]),
                          st.one_of(st.none(), st.integers(0, 2).map(float))),
                min_size=1, max_size=12))
def test_pivot_raises_exactly_when_a_cell_holds_two_values(spark, rows):
    from pyspark.errors import PySparkException

    from hearth.operators.cube import pivot_wide

    df = spark.createDataFrame(rows, "k int, m string, value double")
    cells: dict = {}
    for k, m, v in rows:
        cells.setdefault((k, m), set()).add(v)
    conflict = any(len(values) > 1 for values in cells.values())
    if conflict:
        try:
            pivot_wide(df, ["k"], "m", members=["a", "b"]).collect()
        except PySparkException:
            return
        raise AssertionError("conflicting cell did not raise")
    got = {r["k"]: (r["a"], r["b"]) for r in
           pivot_wide(df, ["k"], "m", members=["a", "b"]).collect()}
    for (k, m), values in cells.items():
        assert got[k][0 if m == "a" else 1] == next(iter(values))


def test_a_cell_with_thousands_of_copies_counts_once(spark):
    from hearth.plans import households as hh
    from hearth.plans.quality import validate_rows
    from tests.test_golden import RELEASED, RP_SCHEMA, rp

    # Made-up rows: one cell repeated 5,000 times, as a hot group of copies.
    hot = [rp("Total private households", 2022, 1, "All ages", 40.0, county="Corrabeg")] * 5000
    rows = hot + [rp("All persons in private households", 2022, 1, "All ages", 100.0,
                     at=RELEASED, county="Corrabeg")]
    cube = spark.createDataFrame(rows, RP_SCHEMA).repartition(8)
    rate = hh.headship_rates(cube).collect()
    assert [(r["age_group_of_reference_person"], r["headship_rate"]) for r in rate] == [
        ("All ages", 0.4)]
    statuses = {r["status"]: r["count"] for r in
                validate_rows(cube, chunk=1000).groupBy("status").count().collect()}
    assert statuses == {"valid": 2, "duplicate": 4999}


def test_steady_sum_does_not_depend_on_the_order_of_rows(spark):
    values = [n * 1.1 + 1e6 / (n + 1) for n in range(2000)]
    orders = [values, values[::-1], sorted(values), values[::2] + values[1::2]]
    frames = [spark.createDataFrame([(x,) for x in order], "x double").coalesce(1) for order in orders]
    assert {frame.agg(steady_sum("x")).first()[0] for frame in frames} == {math.fsum(values)}
    odd = spark.createDataFrame([(1.0,), (None,), (math.inf,)], "x double")
    assert odd.agg(steady_sum("x")).first()[0] == math.inf
    assert odd.where("x IS NULL").agg(steady_sum("x")).first()[0] is None
