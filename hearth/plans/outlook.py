"""Population scenarios held against the homes there are and the population there was."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.arithmetic import percent, ratio
from hearth.operators.cube import attach_scalars, single_value, slice_cube
from hearth.plans import labels as L
from hearth.plans.households import AGE, reference_person_cells
from hearth.plans.national import POPULATION_COMPONENTS_SQL, THOUSAND
from hearth.plans.stock import stock_cells

SCENARIO = "criteria_for_projection"
YOUNGEST_HEADS, YOUNGEST_PROJECTED = "Under 20 years", "15 - 19 years"


def _growth(projection: DataFrame, base_year: int) -> DataFrame:
    """Per scenario and year, each age band's growth since ``base_year`` as a map."""
    persons = slice_cube(projection, {"sex": L.BOTH_SEXES},
                         where=F.col("year") >= base_year).groupBy(SCENARIO, "age_group", "year").agg(
        single_value(what="scenario, age group and year").alias("persons"))
    base = persons.where(F.col("year") == base_year).select(
        SCENARIO, "age_group", F.col("persons").alias("base_persons"))
    return persons.join(base, [SCENARIO, "age_group"], "left").groupBy(SCENARIO, "year").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "age_group", ratio("persons", "base_persons")))).alias("growth"))


def housing_shortfall_by_county(projection: DataFrame, reference_person: DataFrame,
                                housing_stock: DataFrame, base_year: int = 2022) -> DataFrame:
    """Homes each county needs under every scenario, less the homes it has.

    A county's households of each age band in ``base_year`` grow as the band's
    persons do nationally.  ``households_needed`` is NULL if any band's growth is
    unknown.  Heads under 20 grow as persons of 15 to 19.
    """
    households = (reference_person_cells(reference_person.where(F.col("census_year") == base_year),
                                         carry=["county_and_city"])
                  .where((F.col("statistic_label") == L.HOUSEHOLDS_BY_REFERENCE_PERSON)
                         & (F.col(AGE) != L.ALL_AGES))
                  .groupBy("county_and_city", AGE)
                  .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("households")))
    band = F.when(F.col(AGE) == YOUNGEST_HEADS, YOUNGEST_PROJECTED).otherwise(F.col(AGE))
    # The projections are a national table of fixed size: all of them fit in one row.
    scenarios = _growth(projection, base_year).agg(
        F.collect_list(F.struct(SCENARIO, "year", "growth")).alias("scenarios"))
    grown = (attach_scalars(households, scenarios, "scenarios")
             .select("county_and_city", "households", band.alias("band"), F.inline("scenarios"))
             .withColumn("needed", F.col("households") * F.col("growth")[F.col("band")]))
    needed = grown.groupBy(SCENARIO, "county_and_city", "year").agg(
        F.when(F.count("needed") == F.count("*"), F.sum("needed")).alias("households_needed"))
    homes = (stock_cells(housing_stock.where(F.col("census_year") == base_year),
                         carry=["county_and_city"])
             .where(F.col("housing_stock") == L.TOTAL_STOCK)
             .groupBy("county_and_city").agg(F.sum("value").alias("housing_stock")))
    return needed.join(homes, "county_and_city", "left").select(
        SCENARIO, "county_and_city", "year", "households_needed", "housing_stock",
        (F.col("households_needed") - F.col("housing_stock")).alias("shortfall"))


def projection_accuracy_by_scenario(projection: DataFrame, components: DataFrame) -> DataFrame:
    """How far each scenario's total population was from the one estimated since.

    ``components`` has ``year`` and ``population``.  Years without either figure, or
    with a population of 0, aren't compared.  A positive mean error means that the
    scenario ran too high.
    """
    projected = slice_cube(projection, {"age_group": L.ALL_AGES, "sex": L.BOTH_SEXES}).groupBy(
        SCENARIO, "year").agg((single_value(what="scenario and year") * THOUSAND).alias("projected"))
    error = percent(F.col("projected") - F.col("population"), "population")
    return (projected.join(components.select("year", "population"), "year", "left")
            .withColumn("error", error).groupBy(SCENARIO)
            .agg(F.count("error").alias("years"), F.avg("error").alias("mean_percentage_error"),
                 F.avg(F.abs("error")).alias("mean_absolute_percentage_error")))


HOUSING_SHORTFALL_BY_COUNTY_SQL = """
WITH households AS (SELECT county_and_city, age_group_of_reference_person AS age,
    coalesce(sum(value), 0) AS households
  FROM (SELECT * FROM hh_reference_person
    WHERE census_year = 2022 AND statistic_label = 'Total private households'
      AND marital_status_of_reference_person = 'All marital status'
      AND sex_of_reference_person = 'All reference persons'
      AND age_group_of_reference_person <> 'All ages'
    QUALIFY row_number() OVER (PARTITION BY area_id, age_group_of_reference_person
                               ORDER BY published_at DESC, value DESC NULLS LAST) = 1)
  GROUP BY ALL),
homes AS (SELECT county_and_city, sum(value) AS housing_stock
  FROM (SELECT * FROM housing_stock_areas
    WHERE census_year = 2022 AND housing_stock = 'Total housing stock'
    QUALIFY row_number() OVER (PARTITION BY area_id
                               ORDER BY published_at DESC, value DESC NULLS LAST) = 1)
  GROUP BY ALL),
persons AS (SELECT DISTINCT criteria_for_projection, age_group, year, value
  FROM population_projection WHERE sex = 'Both sexes'),
needed AS (SELECT y.criteria_for_projection, county_and_city, y.year,
    CASE WHEN count(*) = count(p.value / NULLIF(b.value, 0))
         THEN sum(households * (p.value / NULLIF(b.value, 0))) END AS households_needed
  FROM households h
  CROSS JOIN (SELECT DISTINCT criteria_for_projection, year FROM persons WHERE year > 2021) y
  LEFT JOIN persons p ON p.criteria_for_projection = y.criteria_for_projection AND p.year = y.year
    AND p.age_group = CASE h.age WHEN 'Under 20 years' THEN '15 - 19 years' ELSE h.age END
  LEFT JOIN persons b ON b.criteria_for_projection = y.criteria_for_projection AND b.year = 2022
    AND b.age_group = CASE h.age WHEN 'Under 20 years' THEN '15 - 19 years' ELSE h.age END
  GROUP BY ALL)
SELECT criteria_for_projection, county_and_city, year, households_needed, housing_stock,
       households_needed - housing_stock
FROM needed LEFT JOIN homes USING (county_and_city)
"""

PROJECTION_ACCURACY_BY_SCENARIO_SQL = f"""
WITH projected AS (SELECT DISTINCT criteria_for_projection, year, value * 1000 AS projected
  FROM population_projection WHERE age_group = 'All ages' AND sex = 'Both sexes'),
errors AS (SELECT criteria_for_projection,
    (projected - population) / NULLIF(population, 0) * 100 AS error
  FROM projected LEFT JOIN ({POPULATION_COMPONENTS_SQL}) USING (year))
SELECT criteria_for_projection, count(error), avg(error), avg(abs(error)) FROM errors GROUP BY ALL
"""
