"""Physical-plan properties: filters reach the scan, no Python in report plans,
and the latest-value step shares one exchange with the aggregation above it."""

from __future__ import annotations

import contextlib
import io

from hearth import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_headship_pushes_label_filters_and_shuffles_twice(spark, data_root):
    df = jobs.headship_rates(spark, f"{data_root}/sf0.001", store=False)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(marital_status_of_reference_person)" in plan
    assert "EqualTo(sex_of_reference_person,All reference persons)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange (") == 2


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.household_size_by_area(spark, f"{data_root}/sf0.001"))
    assert "unit:" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "published_at:timestamp" in plan.split("ReadSchema:")[1].split("\n")[0]


def test_reports_stay_in_the_jvm(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for name in ("demand_prediction", "household_size", "dwelling_mix_by_county",
                 "household_size_forecast_by_area", "validate_cube_rows"):
        fn = getattr(jobs, name)
        df = fn(spark, data_dir, store=False) if name in ("demand_prediction",
                                                          "household_size") else None
        if df is None and name != "validate_cube_rows":
            df = fn(spark, data_dir)
        if df is None:
            from hearth.plans.quality import validate_rows
            from hearth.sources.tables import read_source
            df = validate_rows(read_source(spark, data_dir, "hh_reference_person"))
        plan = _plan(df)
        assert "EvalPython" not in plan, name


def test_area_windows_are_partitioned_by_area(spark, data_root):
    plan = _plan(jobs.headship_change_by_area(spark, f"{data_root}/sf0.001"))
    window = [line for line in plan.splitlines() if "windowspecdefinition(area_id" in line]
    assert window, plan
    assert "Exchange SinglePartition" not in plan


def test_county_aggregates_combine_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.headship_rates_by_county(spark, f"{data_root}/sf0.001"))
    assert "partial_sum" in plan and "partial_max_by" in plan
