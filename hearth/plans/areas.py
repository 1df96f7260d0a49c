"""What several cubes together say about small areas.

Every figure is a cell's latest-published value.  A missing or NULL part makes an
indicator NULL, and so does a zero divisor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.arithmetic import ratio, steady_sum
from hearth.operators.cells import latest_values
from hearth.operators.cube import slice_cube
from hearth.plans import labels as L
from hearth.plans.dwellings import TYPE, accommodation_cells
from hearth.plans.households import AGE, COMPOSITION, MARITAL, SEX

OCCUPANCY = "nature_of_occupancy"
FAMILY = "type_of_family_unit"
AREA_YEAR = ["area_id", "census_year"]

UNDER_35 = ("Under 20 years", "20 - 24 years", "25 - 29 years", "30 - 34 years")
ONE_PERSON = "One person"
DETACHED = "Detached house"
RENTED = ("Rented from private landlord", "Rented from local authority")


def _figures(cube: DataFrame, members: dict, *figure: str) -> DataFrame:
    """The sliced cube's rows, with the labels in ``figure`` as the name of what they count."""
    return slice_cube(cube, members).select(
        *AREA_YEAR, F.concat_ws("/", *figure).alias("figure"), "value", "published_at")


def area_profile(composition: DataFrame, reference_person: DataFrame, accommodation: DataFrame,
                 housing_stock: DataFrame) -> DataFrame:
    """Housing indicators per small area and census year that occur in any of the cubes.

    The figures needed from all cubes are stacked, so that one aggregation finds
    their current values and another one sets them side by side.
    """
    cubes = (composition, reference_person, accommodation, housing_stock)
    present = (reduce(DataFrame.unionByName, (c.select(*AREA_YEAR, "county_and_city") for c in cubes))
               .groupBy(*AREA_YEAR).agg(F.min("county_and_city").alias("county_and_city"))
               .withColumn("county_and_city",
                           F.min("county_and_city").over(Window.partitionBy("area_id"))))
    stacked = reduce(DataFrame.unionByName, (
        _figures(composition, {"statistic_label": [L.HOUSEHOLDS_BY_COMPOSITION,
                                                   L.PERSONS_BY_COMPOSITION],
                               COMPOSITION: [L.ALL_COMPOSITIONS, ONE_PERSON]},
                 "statistic_label", COMPOSITION),
        _figures(reference_person, {"statistic_label": L.HOUSEHOLDS_BY_REFERENCE_PERSON,
                                    MARITAL: L.ALL_MARITAL_STATES, SEX: L.ALL_REFERENCE_PERSONS,
                                    AGE: [L.ALL_AGES, *UNDER_35]}, AGE),
        _figures(accommodation, {TYPE: [L.ALL_ACCOMMODATION, DETACHED], FAMILY: L.ALL_FAMILY_UNITS,
                                 OCCUPANCY: [L.ALL_OCCUPANCIES, *RENTED]}, TYPE, OCCUPANCY),
        _figures(housing_stock, {"housing_stock": [L.TOTAL_STOCK, L.OTHER_VACANT]},
                 "housing_stock")))

    def figure(*labels: str) -> Column:
        return F.max(F.when(F.col("figure") == "/".join(labels), F.col("value")))

    def total(parts: Sequence[Column]) -> Column:
        return reduce(Column.__add__, parts)

    households = figure(L.HOUSEHOLDS_BY_COMPOSITION, L.ALL_COMPOSITIONS)
    persons = figure(L.PERSONS_BY_COMPOSITION, L.ALL_COMPOSITIONS)
    all_dwellings = figure(L.ALL_ACCOMMODATION, L.ALL_OCCUPANCIES)
    indicators = latest_values(stacked, [*AREA_YEAR, "figure"]).groupBy(*AREA_YEAR).agg(
        households.alias("households"), persons.alias("persons"),
        ratio(persons, households).alias("persons_per_household"),
        ratio(figure(L.HOUSEHOLDS_BY_COMPOSITION, ONE_PERSON), households).alias("one_person_share"),
        ratio(total([figure(age) for age in UNDER_35]), figure(L.ALL_AGES)).alias("young_head_share"),
        ratio(figure(DETACHED, L.ALL_OCCUPANCIES), all_dwellings).alias("detached_share"),
        ratio(total([figure(L.ALL_ACCOMMODATION, rented) for rented in RENTED]), all_dwellings
              ).alias("rented_share"),
        figure(L.TOTAL_STOCK).alias("housing_stock"),
        ratio(figure(L.OTHER_VACANT), figure(L.TOTAL_STOCK)).alias("vacancy_rate"))
    return present.join(indicators, AREA_YEAR, "left")


def yearly_population_by_area(composition: DataFrame, components: DataFrame) -> DataFrame:
    """Population of every small area in each year from its first to its last census.

    Between two censuses an area's persons in private households change evenly.
    All areas' figures of a year are then scaled to the national population in
    ``components`` (``year``, ``population``), which also says which years there are.
    """
    figures = latest_values(
        slice_cube(composition, {"statistic_label": L.PERSONS_BY_COMPOSITION,
                                 COMPOSITION: L.ALL_COMPOSITIONS}), AREA_YEAR).where("value IS NOT NULL")
    following = Window.partitionBy("area_id").orderBy("census_year")
    spans = figures.select("area_id", "census_year", "value",
                           F.lead("census_year").over(following).alias("next_year"),
                           F.lead("value").over(following).alias("next_value"))
    # A span ends before the next census, which begins the span after it.
    years = F.sequence("census_year", F.coalesce(F.col("next_year") - 1, "census_year"))
    step = (F.col("next_value") - F.col("value")) / (F.col("next_year") - F.col("census_year"))
    yearly = spans.withColumn("year", F.explode(years)).select(
        "area_id", "year", (F.col("value") + F.coalesce(step * (F.col("year") - F.col("census_year")),
                                                        F.lit(0.0))).alias("interpolated"))
    national = components.where("population IS NOT NULL").select(
        "year", F.col("population").alias("_national"))
    sums = yearly.groupBy("year").agg(steady_sum("interpolated").alias("_all_areas")).join(national, "year")
    return yearly.join(sums, "year").select(
        "area_id", "year", "interpolated",
        ratio(F.col("interpolated") * F.col("_national"), "_all_areas").alias("population"))


def households_by_age_and_dwelling(reference_person: DataFrame,
                                   accommodation: DataFrame) -> DataFrame:
    """Estimated households per census year, age band and dwelling type, and each type's share.

    No cube shows both.  Within one small area they are taken as independent of each
    other, so the national result reflects that areas differ in both.
    """
    ages = latest_values(
        slice_cube(reference_person, {"statistic_label": L.HOUSEHOLDS_BY_REFERENCE_PERSON,
                                      MARITAL: L.ALL_MARITAL_STATES, SEX: L.ALL_REFERENCE_PERSONS},
                   where=F.col(AGE) != L.ALL_AGES), [*AREA_YEAR, AGE])
    types = accommodation_cells(accommodation)
    of_all = types.where(F.col(TYPE) == L.ALL_ACCOMMODATION).select(
        *AREA_YEAR, F.col("value").alias("all_households"))
    mix = types.where(F.col(TYPE) != L.ALL_ACCOMMODATION).join(of_all, AREA_YEAR).select(
        *AREA_YEAR, TYPE, F.col("value").alias("of_type"), "all_households")
    estimate = ratio(F.col("value") * F.col("of_type"), "all_households")
    summed = (ages.join(mix, AREA_YEAR).withColumn("estimate", estimate)
              .where("estimate IS NOT NULL").groupBy("census_year", AGE, TYPE)
              .agg(F.sum("estimate").alias("households")))
    all_types = F.sum("households").over(Window.partitionBy("census_year", AGE))
    return summed.withColumn("share", ratio(F.col("households"), all_types))


def _latest_sql(table: str, where: str, keys: str) -> str:
    return (f"(SELECT * FROM {table} WHERE {where} QUALIFY row_number() OVER (PARTITION BY "
            f"area_id, census_year, {keys} ORDER BY published_at DESC, value DESC NULLS LAST) = 1)")


_COMPOSITION_SQL = _latest_sql(
    "hh_composition", "true", "statistic_label, composition_of_private_household")
_AGES_SQL = _latest_sql(
    "hh_reference_person", """statistic_label = 'Total private households'
    AND marital_status_of_reference_person = 'All marital status'
    AND sex_of_reference_person = 'All reference persons'""", "age_group_of_reference_person")
_DWELLINGS_SQL = _latest_sql(
    "hh_accommodation", "type_of_family_unit = 'All family units'",
    "type_of_private_accommodation, nature_of_occupancy")
_STOCK_SQL = _latest_sql("housing_stock_areas", "true", "housing_stock")

AREA_PROFILE_SQL = f"""
WITH every AS (
  SELECT area_id, census_year, county_and_city FROM hh_composition
  UNION SELECT area_id, census_year, county_and_city FROM hh_reference_person
  UNION SELECT area_id, census_year, county_and_city FROM hh_accommodation
  UNION SELECT area_id, census_year, county_and_city FROM housing_stock_areas),
county AS (SELECT area_id, min(county_and_city) AS county_and_city FROM every GROUP BY area_id),
c AS (SELECT area_id, census_year,
    max(value) FILTER (statistic_label = 'Total households'
      AND composition_of_private_household = 'Total private households') AS households,
    max(value) FILTER (statistic_label = 'Total persons'
      AND composition_of_private_household = 'Total private households') AS persons,
    max(value) FILTER (statistic_label = 'Total households'
      AND composition_of_private_household = 'One person') AS one_person
  FROM {_COMPOSITION_SQL} GROUP BY ALL),
r AS (SELECT area_id, census_year,
    max(value) FILTER (age_group_of_reference_person = 'All ages') AS heads,
    max(value) FILTER (age_group_of_reference_person = 'Under 20 years')
    + max(value) FILTER (age_group_of_reference_person = '20 - 24 years')
    + max(value) FILTER (age_group_of_reference_person = '25 - 29 years')
    + max(value) FILTER (age_group_of_reference_person = '30 - 34 years') AS young
  FROM {_AGES_SQL} GROUP BY ALL),
a AS (SELECT area_id, census_year,
    max(value) FILTER (type_of_private_accommodation = 'All households'
      AND nature_of_occupancy = 'All types of occupancy') AS dwellings,
    max(value) FILTER (type_of_private_accommodation = 'Detached house'
      AND nature_of_occupancy = 'All types of occupancy') AS detached,
    max(value) FILTER (type_of_private_accommodation = 'All households'
      AND nature_of_occupancy = 'Rented from private landlord')
    + max(value) FILTER (type_of_private_accommodation = 'All households'
      AND nature_of_occupancy = 'Rented from local authority') AS rented
  FROM {_DWELLINGS_SQL} GROUP BY ALL),
s AS (SELECT area_id, census_year,
    max(value) FILTER (housing_stock = 'Total housing stock') AS stock,
    max(value) FILTER (housing_stock = 'Other vacant dwellings') AS vacant
  FROM {_STOCK_SQL} GROUP BY ALL)
SELECT e.area_id, e.census_year, county_and_city, households, persons,
    persons / NULLIF(households, 0), one_person / NULLIF(households, 0), young / NULLIF(heads, 0),
    detached / NULLIF(dwellings, 0), rented / NULLIF(dwellings, 0), stock, vacant / NULLIF(stock, 0)
FROM (SELECT DISTINCT area_id, census_year FROM every) e JOIN county USING (area_id)
LEFT JOIN c USING (area_id, census_year) LEFT JOIN r USING (area_id, census_year)
LEFT JOIN a USING (area_id, census_year) LEFT JOIN s USING (area_id, census_year)
"""

YEARLY_POPULATION_BY_AREA_SQL = f"""
WITH census AS (SELECT area_id, census_year, value FROM {_COMPOSITION_SQL}
  WHERE statistic_label = 'Total persons' AND value IS NOT NULL
    AND composition_of_private_household = 'Total private households'),
national AS (SELECT year, max(value) * 1000 AS population FROM population_change
  WHERE component = 'Population' AND value IS NOT NULL GROUP BY year),
yearly AS (SELECT area_id, year, population,
    (SELECT arg_max(value, census_year) FROM census b
     WHERE b.area_id = a.area_id AND b.census_year <= year) AS v0,
    (SELECT max(census_year) FROM census b
     WHERE b.area_id = a.area_id AND b.census_year <= year) AS y0,
    (SELECT arg_min(value, census_year) FROM census b
     WHERE b.area_id = a.area_id AND b.census_year >= year) AS v1,
    (SELECT min(census_year) FROM census b
     WHERE b.area_id = a.area_id AND b.census_year >= year) AS y1
  FROM (SELECT DISTINCT area_id FROM census) a, national),
even AS (SELECT area_id, year, population,
    CASE WHEN y0 = y1 THEN v0 ELSE v0 + (v1 - v0) * (year - y0) / (y1 - y0) END AS interpolated
  FROM yearly WHERE y0 IS NOT NULL AND y1 IS NOT NULL)
SELECT area_id, year, interpolated,
    interpolated * population / NULLIF(fsum(interpolated) OVER (PARTITION BY year), 0)
FROM even
"""

HOUSEHOLDS_BY_AGE_AND_DWELLING_SQL = f"""
WITH d AS (SELECT * FROM {_DWELLINGS_SQL} WHERE nature_of_occupancy = 'All types of occupancy'),
estimates AS (
  SELECT h.census_year, h.age_group_of_reference_person, d.type_of_private_accommodation,
         sum(h.value * d.value / NULLIF(n.value, 0)) AS households
  FROM {_AGES_SQL} h JOIN d USING (area_id, census_year) JOIN d n USING (area_id, census_year)
  WHERE h.age_group_of_reference_person <> 'All ages'
    AND d.type_of_private_accommodation <> 'All households'
    AND n.type_of_private_accommodation = 'All households' GROUP BY ALL)
SELECT *, households / NULLIF(sum(households) OVER (
    PARTITION BY census_year, age_group_of_reference_person), 0)
FROM estimates WHERE households IS NOT NULL
"""
