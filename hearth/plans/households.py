"""Headship rates and household size, nationally and per county or small area.

All inputs are revised small-area cubes: each cell is first reduced to its
latest-published value (:func:`hearth.operators.cells.latest_values`), then
summed over small areas.  Sums skip NULL values and are NULL when no value
is present; a zero or NULL divisor gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.arithmetic import percent, ratio
from hearth.operators.cells import first_values, latest_values
from hearth.operators.cube import (pair_measures, rename_columns,
                                  slice_cube, union_releases)
from hearth.operators.members import label_columns, number_members, restore_members
from hearth.plans import labels as L

AGE = "age_group_of_reference_person"
MARITAL = "marital_status_of_reference_person"
SEX = "sex_of_reference_person"
COMPOSITION = "composition_of_private_household"

# Columns identifying a cell of each small-area cube (rows equal in these and
# in published_at are copies).
REFERENCE_PERSON_CELL = ("statistic_label", "census_year", "area_id", AGE, MARITAL, SEX)
COMPOSITION_CELL = ("statistic_label", "census_year", "area_id", COMPOSITION)


def reference_person_cells(cube: DataFrame, marital: str | None = L.ALL_MARITAL_STATES,
                           sex: str | None = L.ALL_REFERENCE_PERSONS,
                           carry: Sequence[str] = ()) -> DataFrame:
    """Latest values of the households and persons cells, sliced by marital state and sex.

    ``carry`` adds columns that depend on the area only (such as
    ``county_and_city``) to the cell key so they survive the reduction.
    """
    members = {"statistic_label": [L.HOUSEHOLDS_BY_REFERENCE_PERSON,
                                   L.PERSONS_BY_REFERENCE_PERSON]}
    if marital is not None:
        members[MARITAL] = marital
    if sex is not None:
        members[SEX] = sex
    rows, keys = slice_cube(cube, members), [*REFERENCE_PERSON_CELL, *carry]
    if marital is not None and sex is not None:
        return latest_values(rows, keys)
    # A large part of the cube: its labels are numbered while rows are grouped.
    labels = label_columns(rows.select(*keys))
    rows, numbered = number_members(rows.select(*keys, "value", "published_at"),
                                    _cell=[c for c in labels if c in REFERENCE_PERSON_CELL],
                                    _carried=[c for c in labels if c not in REFERENCE_PERSON_CELL])
    cells = latest_values(rows, [c for c in rows.columns if c not in ("value", "published_at")])
    return restore_members(cells, numbered)


def _headship(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    paired = pair_measures(cells, list(keys), "statistic_label",
                           {"households": L.HOUSEHOLDS_BY_REFERENCE_PERSON,
                            "persons": L.PERSONS_BY_REFERENCE_PERSON})
    return paired.withColumn("headship_rate", ratio("households", "persons"))


def headship_rates(cube: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Households / persons in them, per census year and age band of the reference person.

    All sexes and marital states, summed over every small area (or per
    ``by`` key, such as ``county_and_city``).  Note that the divisor is the
    persons living in those households, so the rate is the inverse of the
    household size of the band, not heads per resident of that age.
    """
    cells = reference_person_cells(cube, carry=[c for c in by if c not in REFERENCE_PERSON_CELL])
    rates = _headship(cells, [*by, "census_year", AGE])
    return rates.select(*by, "census_year", AGE, "headship_rate")


def headship_revision_impact(cube: DataFrame) -> DataFrame:
    """Headship rates as first released and as now published, per census year and band.

    The first-released rate uses each cell's earliest-published value, the
    current rate its latest; ``change`` is current minus first released.
    Both follow the national report's rules (all sexes and marital states,
    sums over small areas, bands lacking a statistic dropped).
    """
    members = {"statistic_label": [L.HOUSEHOLDS_BY_REFERENCE_PERSON,
                                   L.PERSONS_BY_REFERENCE_PERSON],
               MARITAL: L.ALL_MARITAL_STATES, SEX: L.ALL_REFERENCE_PERSONS}
    sliced = slice_cube(cube, members)
    keys = ["census_year", AGE]
    first = _headship(first_values(sliced, list(REFERENCE_PERSON_CELL)), keys).select(
        *keys, F.col("headship_rate").alias("first_released_rate"))
    current = _headship(latest_values(sliced, list(REFERENCE_PERSON_CELL)), keys).select(
        *keys, F.col("headship_rate").alias("current_rate"))
    return first.join(current, keys, "full").withColumn(
        "change", F.col("current_rate") - F.col("first_released_rate"))


def headship_rates_by_county(cube: DataFrame) -> DataFrame:
    """Headship rate per county, census year and age band, with its sums."""
    cells = reference_person_cells(cube, carry=["county_and_city"])
    return _headship(cells, ["county_and_city", "census_year", AGE]).select(
        "county_and_city", "census_year", AGE, "households", "persons", "headship_rate")


def headship_rates_by_sex(cube: DataFrame) -> DataFrame:
    """National headship rate per census year, age band and sex (every sex member)."""
    cells = reference_person_cells(cube, sex=None)
    return _headship(cells, ["census_year", AGE, SEX]).select(
        "census_year", AGE, SEX, "headship_rate")


def headship_rates_by_marital_status(cube: DataFrame) -> DataFrame:
    """National headship rate per census year, age band and marital state (all sexes)."""
    cells = reference_person_cells(cube, marital=None)
    return _headship(cells, ["census_year", AGE, MARITAL]).select(
        "census_year", AGE, MARITAL, "headship_rate")


def headship_rates_by_area(cube: DataFrame) -> DataFrame:
    """Headship rate per small area, census year and age band."""
    cells = reference_person_cells(cube, carry=["county_and_city"])
    return _headship(cells, ["area_id", "county_and_city", "census_year", AGE]).select(
        "area_id", "county_and_city", "census_year", AGE, "headship_rate")


def headship_change_by_area(rates_by_area: DataFrame) -> DataFrame:
    """Change of each area's headship rate since its previous census, per age band."""
    w = Window.partitionBy("area_id", AGE).orderBy("census_year")
    previous = F.lag("headship_rate").over(w)
    return rates_by_area.select(
        "area_id", AGE, "census_year", "headship_rate",
        previous.alias("previous_rate"),
        (F.col("headship_rate") - previous).alias("change"))


# ---------------------------------------------------------------- household size

def composition_cells(cube: DataFrame, composition: str | None = L.ALL_COMPOSITIONS,
                      statistics: Sequence[str] = (L.HOUSEHOLDS_BY_COMPOSITION,
                                                   L.PERSONS_BY_COMPOSITION),
                      carry: Sequence[str] = ()) -> DataFrame:
    """Latest values of composition-cube cells for the given composition and statistics."""
    members: dict[str, object] = {"statistic_label": list(statistics)}
    if composition is not None:
        members[COMPOSITION] = composition
    return latest_values(slice_cube(cube, members), [*COMPOSITION_CELL, *carry])


def _size(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    paired = pair_measures(cells, list(keys), "statistic_label",
                           {"households": L.HOUSEHOLDS_BY_COMPOSITION,
                            "persons": L.PERSONS_BY_COMPOSITION})
    return paired.withColumn("average_persons_per_household", ratio("persons", "households"))


def current_household_size(composition: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Persons per private household per county and census year, current release."""
    cells = composition_cells(composition, carry=[*by, "county_and_city"])
    return _size(cells, [*by, "county_and_city", "census_year"])


def legacy_household_size(legacy: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Persons per private household per area label and census year, older releases."""
    rows = slice_cube(legacy, {"type_of_household": L.LEGACY_ALL_HOUSEHOLDS,
                               "statistic_label": [L.LEGACY_HOUSEHOLDS, L.LEGACY_PERSONS]})
    rows = rows.select(*by, "statistic_label", "censusyear", "province_county_or_city",
                       "value").distinct()
    paired = pair_measures(rows, [*by, "province_county_or_city", "censusyear"], "statistic_label",
                           {"households": L.LEGACY_HOUSEHOLDS, "persons": L.LEGACY_PERSONS})
    return paired.select(*by, "province_county_or_city", "censusyear", "households", "persons")


# Column names of the older releases -> the current release's names.
LEGACY_COLUMNS = {"province_county_or_city": "county_and_city", "censusyear": "census_year"}


def household_size(composition: DataFrame, legacy: DataFrame,
                   label_map: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Average persons per private household per area label and census year.

    Stacks the current small-area release (summed to counties) and the two
    older county releases.  Area labels are not merged unless ``label_map``
    (columns ``legacy_label``, ``matched_county``) is given: then mapped
    older labels take their county's name, and rows meeting on one county
    and year have persons and households summed before dividing.  ``by`` adds
    keys that the current and the older releases have, such as a region.
    """
    current = current_household_size(composition, by).select(
        *by, "county_and_city", "census_year", "households", "persons")
    older = rename_columns(legacy_household_size(legacy, by), LEGACY_COLUMNS)
    if label_map is not None:
        mapping = label_map.where(F.col("matched_county").isNotNull()).select(
            F.col("legacy_label").alias("county_and_city"), "matched_county")
        older = (older.join(mapping, "county_and_city", "left")
                 .withColumn("county_and_city",
                             F.coalesce("matched_county", "county_and_city"))
                 .drop("matched_county"))
        stacked = union_releases([current, older]).groupBy(*by, "county_and_city", "census_year").agg(
            F.sum("households").alias("households"), F.sum("persons").alias("persons"))
    else:
        stacked = union_releases([current, older])
    return stacked.select(*by, "county_and_city", "census_year",
                          ratio("persons", "households").alias("average_persons_per_household"))


def household_size_by_composition(composition: DataFrame) -> DataFrame:
    """Persons per household per county, census year and composition (every member)."""
    cells = composition_cells(composition, composition=None, carry=["county_and_city"])
    return _size(cells, ["county_and_city", "census_year", COMPOSITION]).select(
        "county_and_city", "census_year", COMPOSITION, "households", "persons",
        "average_persons_per_household")


def household_size_by_area(composition: DataFrame) -> DataFrame:
    """Persons per private household per small area and census year."""
    cells = composition_cells(composition, carry=["area_name", "county_and_city"])
    sized = _size(cells, ["area_id", "census_year"] + ["area_name", "county_and_city"])
    return sized.select("area_id", "area_name", "county_and_city", "census_year",
                        "average_persons_per_household")


def household_size_change(panel: DataFrame) -> DataFrame:
    """Change in household size since each area label's previous census."""
    w = Window.partitionBy("county_and_city").orderBy("census_year")
    prev = F.lag("average_persons_per_household").over(w)
    change = F.col("average_persons_per_household") - prev
    return panel.select("county_and_city", "census_year", "average_persons_per_household",
                        F.lag("census_year").over(w).alias("previous_census_year"),
                        change.alias("change"), percent(change, prev).alias("change_percentage"))


def composition_mix_by_county(composition: DataFrame) -> DataFrame:
    """Households per composition and county, with each composition's share of the total."""
    cells = composition_cells(composition, composition=None,
                              statistics=[L.HOUSEHOLDS_BY_COMPOSITION],
                              carry=["county_and_city"])
    sums = cells.groupBy("county_and_city", "census_year", COMPOSITION).agg(
        F.sum("value").alias("households"))
    return shares_of_total(sums, ["county_and_city", "census_year"], COMPOSITION,
                           L.ALL_COMPOSITIONS)


def shares_of_total(sums: DataFrame, keys: Sequence[str], member: str, total: str,
                    measure: str = "households") -> DataFrame:
    """Each member's ``measure`` divided by the total member's, within ``keys``.

    ``sums`` is already aggregated to one row per key and member, so the
    window holds one group's members only.
    """
    w = Window.partitionBy(*keys)
    total_value = F.max(F.when(F.col(member) == F.lit(total), F.col(measure))).over(w)
    return (sums.withColumn("share", ratio(F.col(measure), total_value))
            .where(F.col(member) != F.lit(total))
            .select(*keys, member, measure, "share"))


def household_growth_by_area(composition: DataFrame, base_year: int = 2016,
                             current_year: int = 2022) -> DataFrame:
    """Change in private households per small area between two censuses."""
    cells = composition_cells(composition, statistics=[L.HOUSEHOLDS_BY_COMPOSITION])
    cells = cells.where(F.col("census_year").isin(base_year, current_year))
    base_hit = F.col("census_year") == base_year
    cur_hit = F.col("census_year") == current_year
    per_area = cells.groupBy("area_id").agg(
        F.max(F.when(base_hit, F.col("value"))).alias(f"households_{base_year}"),
        F.max(F.when(cur_hit, F.col("value"))).alias(f"households_{current_year}"),
        F.count(F.when(base_hit, 1)).alias("_base"), F.count(F.when(cur_hit, 1)).alias("_cur"))
    change = F.col(f"households_{current_year}") - F.col(f"households_{base_year}")
    return (per_area.where((F.col("_base") > 0) & (F.col("_cur") > 0))
            .select("area_id", f"households_{base_year}", f"households_{current_year}",
                    change.alias("households_change"),
                    percent(change, F.col(f"households_{current_year}"))
                    .alias("households_change_percentage")))


# ------------------------------------------------------------ reference SQL
# Independent statements of the reports above in portable SQL (run by the
# tests on DuckDB over the same tables).  A cell's current value is taken
# with a window over every non-value column.

def latest_cells_sql(table: str, where: str = "TRUE",
                     exclude: tuple[str, ...] = ("value", "unit", "published_at"),
                     columns: dict[str, tuple[str, ...]] | None = None) -> str:
    """SQL selecting the latest-published row of each cell of ``table``."""
    keys = ", ".join(c for c in (columns or TABLE_COLUMNS)[table] if c not in exclude)
    return (f"SELECT * FROM {table} WHERE {where} QUALIFY row_number() OVER "
            f"(PARTITION BY {keys} ORDER BY published_at DESC, value DESC NULLS LAST) = 1")


TABLE_COLUMNS = {
    "hh_reference_person": ("statistic", "statistic_label", "census_year", "area_id",
                            "area_code", "county_and_city", AGE, MARITAL, SEX, "unit",
                            "value", "published_at"),
    "hh_composition": ("statistic", "statistic_label", "census_year", "area_id", "area_code",
                       "area_name", "county_and_city", COMPOSITION, "unit", "value",
                       "published_at"),
    "hh_accommodation": ("statistic", "statistic_label", "census_year", "area_id",
                         "area_code", "county_and_city", "type_of_private_accommodation",
                         "type_of_family_unit", "nature_of_occupancy", "unit", "value",
                         "published_at"),
    "housing_stock_areas": ("statistic", "statistic_label", "census_year", "area_id",
                            "electoral_divisions", "county_and_city", "housing_stock", "unit",
                            "value", "published_at"),
}

_RP_ALL = ("marital_status_of_reference_person = 'All marital status' AND "
           "sex_of_reference_person = 'All reference persons'")
_HEADSHIP_SELECT = """
    sum(value) FILTER (WHERE statistic_label = 'Total private households') AS households,
    sum(value) FILTER (WHERE statistic_label = 'All persons in private households') AS persons"""
_HEADSHIP_HAVING = """
    HAVING count(*) FILTER (WHERE statistic_label = 'Total private households') > 0
       AND count(*) FILTER (WHERE statistic_label = 'All persons in private households') > 0"""

HEADSHIP_RATES_SQL = f"""
WITH cells AS ({latest_cells_sql('hh_reference_person', _RP_ALL)}),
sums AS (SELECT census_year, age_group_of_reference_person, {_HEADSHIP_SELECT}
         FROM cells GROUP BY ALL {_HEADSHIP_HAVING})
SELECT census_year, age_group_of_reference_person,
       CAST(households AS DOUBLE) / NULLIF(persons, 0) AS headship_rate FROM sums
"""

HEADSHIP_RATES_BY_COUNTY_SQL = f"""
WITH cells AS ({latest_cells_sql('hh_reference_person', _RP_ALL)}),
sums AS (SELECT county_and_city, census_year, age_group_of_reference_person, {_HEADSHIP_SELECT}
         FROM cells GROUP BY ALL {_HEADSHIP_HAVING})
SELECT county_and_city, census_year, age_group_of_reference_person, households, persons,
       CAST(households AS DOUBLE) / NULLIF(persons, 0) AS headship_rate FROM sums
"""

HEADSHIP_RATES_BY_SEX_SQL = f"""
WITH cells AS ({latest_cells_sql('hh_reference_person',
                                 "marital_status_of_reference_person = 'All marital status'")}),
sums AS (SELECT census_year, age_group_of_reference_person, sex_of_reference_person,
                {_HEADSHIP_SELECT} FROM cells GROUP BY ALL {_HEADSHIP_HAVING})
SELECT census_year, age_group_of_reference_person, sex_of_reference_person,
       CAST(households AS DOUBLE) / NULLIF(persons, 0) AS headship_rate FROM sums
"""

HEADSHIP_RATES_BY_AREA_SQL = f"""
WITH cells AS ({latest_cells_sql('hh_reference_person', _RP_ALL)}),
sums AS (SELECT area_id, min(county_and_city) AS county_and_city, census_year,
                age_group_of_reference_person, {_HEADSHIP_SELECT}
         FROM cells GROUP BY area_id, census_year, age_group_of_reference_person
         {_HEADSHIP_HAVING})
SELECT area_id, county_and_city, census_year, age_group_of_reference_person,
       CAST(households AS DOUBLE) / NULLIF(persons, 0) AS headship_rate FROM sums
"""

HEADSHIP_CHANGE_BY_AREA_SQL = f"""
WITH rates AS ({HEADSHIP_RATES_BY_AREA_SQL})
SELECT area_id, age_group_of_reference_person, census_year, headship_rate,
       lag(headship_rate) OVER w AS previous_rate,
       headship_rate - lag(headship_rate) OVER w AS change
FROM rates WINDOW w AS (PARTITION BY area_id, age_group_of_reference_person
                        ORDER BY census_year)
"""

_HHC_TOTAL = "composition_of_private_household = 'Total private households'"
_SIZE_SELECT = """
    sum(value) FILTER (WHERE statistic_label = 'Total households') AS households,
    sum(value) FILTER (WHERE statistic_label = 'Total persons') AS persons"""
_SIZE_HAVING = """
    HAVING count(*) FILTER (WHERE statistic_label = 'Total households') > 0
       AND count(*) FILTER (WHERE statistic_label = 'Total persons') > 0"""
_LEGACY_SIZE = """
SELECT province_county_or_city AS county_and_city, censusyear AS census_year,
       sum(value) FILTER (WHERE statistic_label = 'Private households') AS households,
       sum(value) FILTER (WHERE statistic_label = 'Persons in private households') AS persons
FROM (SELECT DISTINCT statistic_label, censusyear, province_county_or_city, value
      FROM legacy_households WHERE type_of_household = 'All households'
        AND statistic_label IN ('Private households', 'Persons in private households'))
GROUP BY ALL
HAVING count(*) FILTER (WHERE statistic_label = 'Private households') > 0
   AND count(*) FILTER (WHERE statistic_label = 'Persons in private households') > 0"""

HOUSEHOLD_SIZE_SQL = f"""
WITH cells AS ({latest_cells_sql('hh_composition', _HHC_TOTAL)}),
cur AS (SELECT county_and_city, census_year, {_SIZE_SELECT} FROM cells GROUP BY ALL
        {_SIZE_HAVING}),
stacked AS (SELECT * FROM cur UNION ALL {_LEGACY_SIZE})
SELECT county_and_city, census_year,
       CAST(persons AS DOUBLE) / NULLIF(households, 0) AS average_persons_per_household
FROM stacked
"""

HOUSEHOLD_SIZE_BY_AREA_SQL = f"""
WITH cells AS ({latest_cells_sql('hh_composition', _HHC_TOTAL)}),
s AS (SELECT area_id, min(area_name) AS area_name, min(county_and_city) AS county_and_city,
             census_year, {_SIZE_SELECT} FROM cells GROUP BY area_id, census_year
      {_SIZE_HAVING})
SELECT area_id, area_name, county_and_city, census_year,
       CAST(persons AS DOUBLE) / NULLIF(households, 0) AS average_persons_per_household FROM s
"""

HOUSEHOLD_SIZE_BY_COMPOSITION_SQL = f"""
WITH cells AS ({latest_cells_sql('hh_composition')}),
s AS (SELECT county_and_city, census_year, composition_of_private_household, {_SIZE_SELECT}
      FROM cells GROUP BY ALL {_SIZE_HAVING})
SELECT county_and_city, census_year, composition_of_private_household, households, persons,
       CAST(persons AS DOUBLE) / NULLIF(households, 0) AS average_persons_per_household FROM s
"""

HOUSEHOLD_SIZE_CHANGE_BY_COUNTY_SQL = f"""
WITH p AS ({HOUSEHOLD_SIZE_SQL})
SELECT county_and_city, census_year, average_persons_per_household,
       lag(census_year) OVER w AS previous_census_year,
       average_persons_per_household - lag(average_persons_per_household) OVER w AS change,
       (average_persons_per_household - lag(average_persons_per_household) OVER w)
         / NULLIF(lag(average_persons_per_household) OVER w, 0) * 100 AS change_percentage
FROM p WINDOW w AS (PARTITION BY county_and_city ORDER BY census_year)
"""

COMPOSITION_MIX_BY_COUNTY_SQL = f"""
WITH cells AS ({latest_cells_sql('hh_composition', "statistic_label = 'Total households'")}),
s AS (SELECT county_and_city, census_year, composition_of_private_household,
             sum(value) AS households FROM cells GROUP BY ALL),
t AS (SELECT county_and_city, census_year, households AS total FROM s
      WHERE composition_of_private_household = 'Total private households')
SELECT s.county_and_city, s.census_year, s.composition_of_private_household, s.households,
       s.households / NULLIF(t.total, 0) AS share
FROM s LEFT JOIN t USING (county_and_city, census_year)
WHERE s.composition_of_private_household <> 'Total private households'
"""

HOUSEHOLD_GROWTH_BY_AREA_SQL = f"""
WITH cells AS ({latest_cells_sql('hh_composition',
                                 "statistic_label = 'Total households' AND " + _HHC_TOTAL)}),
b AS (SELECT area_id, value AS v FROM cells WHERE census_year = 2016),
c AS (SELECT area_id, value AS v FROM cells WHERE census_year = 2022)
SELECT area_id, b.v AS households_2016, c.v AS households_2022,
       c.v - b.v AS households_change,
       (c.v - b.v) / NULLIF(c.v, 0) * 100 AS households_change_percentage
FROM b JOIN c USING (area_id)
"""

_CURRENT_SIZE = f"""
SELECT county_and_city, census_year, {_SIZE_SELECT}
FROM ({latest_cells_sql('hh_composition', _HHC_TOTAL)}) GROUP BY ALL {_SIZE_HAVING}"""


def _fold_sql(x: str) -> str:
    return (f"regexp_replace(regexp_replace(lower(strip_accents({x})), '\\s+', ' ', 'g'), "
            f"'^ | $', '', 'g')")


LEGACY_LABEL_MAP_SQL = f"""
WITH o AS (SELECT DISTINCT province_county_or_city AS legacy_label FROM legacy_households),
c AS (SELECT {_fold_sql('county_and_city')} AS folded, count(DISTINCT county_and_city) AS n,
             min(county_and_city) AS label FROM hh_composition GROUP BY 1)
SELECT legacy_label, {_fold_sql('legacy_label')} AS folded,
       CASE WHEN c.n = 1 THEN c.label END AS matched_county
FROM o LEFT JOIN c ON c.folded = {_fold_sql('legacy_label')}
"""

HOUSEHOLD_SIZE_HARMONISED_SQL = f"""
WITH m AS ({LEGACY_LABEL_MAP_SQL}),
old AS ({_LEGACY_SIZE}),
mapped AS (SELECT coalesce(m.matched_county, old.county_and_city) AS county_and_city,
                  census_year, households, persons
           FROM old LEFT JOIN m ON m.legacy_label = old.county_and_city),
s AS (SELECT county_and_city, census_year, sum(households) AS households,
             sum(persons) AS persons
      FROM (SELECT * FROM ({_CURRENT_SIZE}) UNION ALL SELECT * FROM mapped) GROUP BY ALL)
SELECT county_and_city, census_year,
       CAST(persons AS DOUBLE) / NULLIF(households, 0) AS average_persons_per_household FROM s
"""

STREAM_HOUSEHOLD_SIZE_BY_COUNTY_SQL = f"""
SELECT county_and_city, census_year, households, persons,
       CAST(persons AS DOUBLE) / NULLIF(households, 0) AS average_persons_per_household
FROM ({_CURRENT_SIZE})
"""

HEADSHIP_RATES_BY_MARITAL_STATUS_SQL = f"""
WITH cells AS ({latest_cells_sql('hh_reference_person',
                                 "sex_of_reference_person = 'All reference persons'")}),
sums AS (SELECT census_year, age_group_of_reference_person, marital_status_of_reference_person,
                {_HEADSHIP_SELECT} FROM cells GROUP BY ALL {_HEADSHIP_HAVING})
SELECT census_year, age_group_of_reference_person, marital_status_of_reference_person,
       CAST(households AS DOUBLE) / NULLIF(persons, 0) AS headship_rate FROM sums
"""

HEADSHIP_REVISION_IMPACT_SQL = f"""
WITH base AS (SELECT * FROM hh_reference_person WHERE {_RP_ALL}),
t AS (SELECT statistic_label, census_year, area_id, age_group_of_reference_person,
             published_at, max(value) AS value FROM base GROUP BY ALL),
f AS (SELECT census_year, age_group_of_reference_person, {_HEADSHIP_SELECT}
      FROM (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY statistic_label,
              census_year, area_id, age_group_of_reference_person ORDER BY published_at) = 1)
      GROUP BY ALL {_HEADSHIP_HAVING}),
c AS (SELECT census_year, age_group_of_reference_person, {_HEADSHIP_SELECT}
      FROM ({latest_cells_sql('hh_reference_person', _RP_ALL)}) GROUP BY ALL {_HEADSHIP_HAVING})
SELECT census_year, age_group_of_reference_person,
       CAST(f.households AS DOUBLE) / NULLIF(f.persons, 0) AS first_released_rate,
       CAST(c.households AS DOUBLE) / NULLIF(c.persons, 0) AS current_rate,
       CAST(c.households AS DOUBLE) / NULLIF(c.persons, 0)
         - CAST(f.households AS DOUBLE) / NULLIF(f.persons, 0) AS change
FROM f FULL JOIN c USING (census_year, age_group_of_reference_person)
"""
