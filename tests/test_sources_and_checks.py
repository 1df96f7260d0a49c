"""Queries without a SQL statement, checked against brute force or round trips."""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearth import jobs
from hearth.sources.tables import read_source


def test_approx_distinct_areas_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r[0]: r[1] for r in jobs.approx_areas_by_county(spark, data_dir).collect()}
    exact = read_source(spark, data_dir, "hh_reference_person").groupBy("county_and_city").agg(
        F.count_distinct("area_id")).collect()
    assert set(got) == {r[0] for r in exact}
    for county, n in exact:
        assert abs(got[county] - n) <= 0.05 * n


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    return got in values and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("name, column, keys, qs", [
    ("approx_household_size_quantiles", "average_persons_per_household",
     ["county_and_city", "census_year"], {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
    ("approx_headship_rate_quantiles", "headship_rate",
     ["census_year", "age_group_of_reference_person"], {"p50": 0.5, "p90": 0.9})])
def test_approx_quantiles_against_exact_ranks(spark, data_root, name, column, keys, qs):
    data_dir = f"{data_root}/sf0.01"
    source = (jobs.household_size_by_area if column.startswith("average")
              else jobs.headship_rates_by_area)(spark, data_dir).toPandas()
    source = source[source[column].notna()]
    got = getattr(jobs, name)(spark, data_dir).toPandas()
    assert len(got) == source.groupby(keys).ngroups
    for _, row in got.iterrows():
        mask = pd.Series(True, index=source.index)
        for k in keys:
            mask &= source[k] == row[k]
        values = list(source.loc[mask, column])
        previous = -math.inf
        for label, q in qs.items():
            assert _rank_ok(values, q, row[label]), (row.to_dict(), label)
            assert previous <= row[label]
            previous = row[label]


def test_late_revision_audit_against_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = jobs.stream_late_revision_audit(spark, data_dir).toPandas()
    rows = read_source(spark, data_dir, "hh_reference_person").dropDuplicates().toPandas()
    keys = ["statistic_label", "census_year", "area_id", "age_group_of_reference_person",
            "marital_status_of_reference_person", "sex_of_reference_person"]
    release = rows.groupby("census_year")["published_at"].min()
    rows = rows.sort_values(keys + ["published_at", "value"], na_position="first")
    rows["previous"] = rows.groupby(keys)["published_at"].shift()
    revisions = rows[rows["previous"].notna() & (rows["published_at"] > rows["previous"])]
    assert len(got) == len(revisions)
    closes = revisions["census_year"].map(release) + pd.Timedelta(days=365)
    late = int((revisions["published_at"] > closes).sum())
    assert int((got["action"] == "held_back").sum()) == late
    assert int((got["action"] == "applied").sum()) == len(revisions) - late
