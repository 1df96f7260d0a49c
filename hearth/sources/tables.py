"""Declared schemas of the landed source tables and a typed reader.

Years and ids are ``bigint``, measures ``double``, publication times
``timestamp`` and every other column ``string``.  Sources are read with
these schemas rather than inferred ones, so a drifting file fails loudly
instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DECLARED: dict[str, T.StructType] = {
    "hh_reference_person": _schema(
        ("statistic", S), ("statistic_label", S), ("census_year", L), ("area_id", L),
        ("area_code", S), ("county_and_city", S), ("age_group_of_reference_person", S),
        ("marital_status_of_reference_person", S), ("sex_of_reference_person", S),
        ("unit", S), ("value", D), ("published_at", TS)),
    "hh_composition": _schema(
        ("statistic", S), ("statistic_label", S), ("census_year", L), ("area_id", L),
        ("area_code", S), ("area_name", S), ("county_and_city", S),
        ("composition_of_private_household", S), ("unit", S), ("value", D),
        ("published_at", TS)),
    "hh_accommodation": _schema(
        ("statistic", S), ("statistic_label", S), ("census_year", L), ("area_id", L),
        ("area_code", S), ("county_and_city", S), ("type_of_private_accommodation", S),
        ("type_of_family_unit", S), ("nature_of_occupancy", S), ("unit", S), ("value", D),
        ("published_at", TS)),
    "housing_stock_areas": _schema(
        ("statistic", S), ("statistic_label", S), ("census_year", L), ("area_id", L),
        ("electoral_divisions", S), ("county_and_city", S), ("housing_stock", S),
        ("unit", S), ("value", D), ("published_at", TS)),
    "population_change": _schema(
        ("statistic_label", S), ("year", L), ("component", S), ("value", D)),
    "migration_flows": _schema(
        ("statistic_label", S), ("year", L), ("age_group", S), ("sex", S),
        ("inward_or_outward_flow", S), ("value", D)),
    "population_projection": _schema(
        ("statistic_label", S), ("year", L), ("age_group", S), ("sex", S),
        ("criteria_for_projection", S), ("value", D)),
    "legacy_households": _schema(
        ("statistic_label", S), ("censusyear", L), ("province_county_or_city", S),
        ("type_of_household", S), ("value", D)),
    "stock_workbook": _schema(
        ("workbook", S), ("sheet", S), ("row_index", L), ("cells", T.ArrayType(S, True))),
    "source_manifest": _schema(
        ("table_name", S), ("dataset_code", S), ("location", S), ("format", S),
        ("namespace", S), ("description", S), ("landed_at", TS)),
}

# The four cubes that grow with the number of small areas.
SMALL_AREA_CUBES = ("hh_reference_person", "hh_composition", "hh_accommodation",
                    "housing_stock_areas")
# National or fixed tables.
NATIONAL_CUBES = ("population_change", "migration_flows", "population_projection",
                  "legacy_households")
# The year column of each cube.
YEAR_COLUMN = {
    "hh_reference_person": "census_year", "hh_composition": "census_year",
    "hh_accommodation": "census_year", "housing_stock_areas": "census_year",
    "population_change": "year", "migration_flows": "year",
    "population_projection": "year", "legacy_households": "censusyear",
}


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(source_path(data_dir, name))
