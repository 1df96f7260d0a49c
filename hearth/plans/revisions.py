"""Revision history of the small-area cubes: current state, past states, log, upserts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.cells import as_of, latest_rows, revision_log
from hearth.sources.revised import add_revisions, current_cells

REFERENCE_PERSON_CELL = ("statistic_label", "census_year", "area_id",
                         "age_group_of_reference_person", "marital_status_of_reference_person",
                         "sex_of_reference_person")
COMPOSITION_CELL = ("statistic_label", "census_year", "area_id",
                    "composition_of_private_household")
ACCOMMODATION_CELL = ("statistic_label", "census_year", "area_id",
                      "type_of_private_accommodation", "type_of_family_unit",
                      "nature_of_occupancy")

DEFAULT_AS_OF = datetime(2024, 6, 30, tzinfo=timezone.utc)


def cube_latest_cells(cube: DataFrame, keys=REFERENCE_PERSON_CELL) -> DataFrame:
    """Every column of each cell's latest-published row."""
    return latest_rows(cube, list(keys))


def cube_as_of(cube: DataFrame, moment: datetime = DEFAULT_AS_OF,
               keys=ACCOMMODATION_CELL) -> DataFrame:
    """The cube as it stood at ``moment``."""
    return as_of(cube, moment, list(keys))


def composition_revision_log(cube: DataFrame, keys=COMPOSITION_CELL) -> DataFrame:
    """Cells published more than once, with first and latest values."""
    return revision_log(cube, list(keys)).select(
        *keys, "first_published_at", "first_value", "latest_published_at", "latest_value",
        "versions", "change")


def upsert_revisions(cube: DataFrame, store_path: str, keys=COMPOSITION_CELL) -> DataFrame:
    """Add the cube's rows to the one stored at ``store_path`` and return its current state.

    Every month of publication is a batch of its own (``YYYYMM``); adding a month again
    changes nothing.  The result equals the latest row per cell of all input so far.
    """
    month = F.date_format("published_at", "yyyyMM").cast("bigint")
    add_revisions(cube.withColumn("batch_id", month), store_path, keys)
    return current_cells(cube.sparkSession, store_path, keys).select(*cube.columns)


CUBE_LATEST_CELLS_SQL = """
SELECT * FROM hh_reference_person QUALIFY row_number() OVER (
  PARTITION BY statistic_label, census_year, area_id, age_group_of_reference_person,
               marital_status_of_reference_person, sex_of_reference_person
  ORDER BY published_at DESC, value DESC NULLS LAST) = 1
"""

CUBE_AS_OF_SQL = """
SELECT * FROM hh_accommodation WHERE published_at <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
QUALIFY row_number() OVER (
  PARTITION BY statistic_label, census_year, area_id, type_of_private_accommodation,
               type_of_family_unit, nature_of_occupancy
  ORDER BY published_at DESC, value DESC NULLS LAST) = 1
"""

REVISION_LOG_SQL = """
WITH t AS (SELECT statistic_label, census_year, area_id, composition_of_private_household,
                  published_at, max(value) AS v FROM hh_composition GROUP BY ALL),
c AS (SELECT statistic_label, census_year, area_id, composition_of_private_household,
             min(published_at) AS first_published_at, arg_min_null(v, published_at) AS first_value,
             max(published_at) AS latest_published_at,
             arg_max_null(v, published_at) AS latest_value,
             count(*) AS versions FROM t GROUP BY ALL)
SELECT *, latest_value - first_value AS change FROM c WHERE versions >= 2
"""

UPSERT_CUBE_REVISIONS_SQL = """
SELECT * FROM hh_composition QUALIFY row_number() OVER (
  PARTITION BY statistic_label, census_year, area_id, composition_of_private_household
  ORDER BY published_at DESC, value DESC NULLS LAST) = 1
"""
