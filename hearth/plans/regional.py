"""The small-area based reports for every county at once.

Each report runs once, with the county as a further key, and gives every county what it
would get from that county's rows alone.  Wherever a national report takes the national
population, the county's persons in private households stand in for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.arithmetic import rate_per_thousand
from hearth.operators.cube import slice_cube
from hearth.plans import labels as L
from hearth.plans.dwellings import dwelling_mix
from hearth.plans.forecast import household_size_forecast
from hearth.plans.households import AGE, composition_cells, headship_rates, household_size_by_area
from hearth.plans.stock import housing_stock_series, stock_cells

COUNTY = "county_and_city"


def county_population(composition: DataFrame) -> DataFrame:
    """Persons in private households per county and census year: ``year``, ``population``."""
    persons = composition_cells(composition, statistics=[L.PERSONS_BY_COMPOSITION], carry=[COUNTY])
    return persons.groupBy(COUNTY, F.col("census_year").alias("year")).agg(
        F.sum("value").alias("population"))


def county_stock_history(housing_stock: DataFrame, population: DataFrame, year: int) -> DataFrame:
    """Every county's stock and population of ``year``, as a history of one row."""
    stock = stock_cells(slice_cube(housing_stock, {"housing_stock": L.TOTAL_STOCK},
                                   where=F.col("census_year") == year), carry=[COUNTY])
    return (stock.groupBy(COUNTY).agg(F.sum("value").alias("housing_stock"))
            .join(population.where(F.col("year") == year).drop("year"), COUNTY, "full")
            .withColumn("census_year", F.lit(year).cast("bigint"))
            .withColumn("dwellings_per_1000_pop", rate_per_thousand("housing_stock", "population")))


def _measures(report: str, rows: DataFrame, member: str | None, year: str = "census_year",
              drop: Sequence[str] = ()) -> DataFrame:
    """A wide report as one row per value that isn't NULL."""
    names = [c for c in rows.columns if c not in (COUNTY, member, year, *drop)]
    long = rows.select(
        F.lit(report).alias("report"), COUNTY, F.col(year).cast("bigint").alias("year"),
        (F.col(member).cast("string") if member else F.lit("")).alias("member"),
        F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                            for c in names))).alias("_m"))
    return long.select("report", COUNTY, "year", "member", "_m.*").where(F.col("value").isNotNull())


def regional_reports(reference_person: DataFrame, composition: DataFrame, accommodation: DataFrame,
                     housing_stock: DataFrame, base_year: int = 2016, year: int = 2022) -> DataFrame:
    """Headship rates, dwelling mix, household-size forecast and housing stock per county.

    One row per figure: ``report``, county, ``year``, ``member`` (an age band or a small
    area's id, else empty), ``measure`` and ``value``.
    """
    by = [COUNTY]
    population = county_population(composition)
    panel = household_size_by_area(composition).drop("area_name")
    stock = housing_stock_series(county_stock_history(housing_stock, population, base_year),
                                 housing_stock, population, base_year, year, by)
    return reduce(DataFrame.unionByName, (
        _measures("headship_rates", headship_rates(reference_person, by), AGE),
        _measures("dwelling_mix", dwelling_mix(accommodation, population, by=by), None),
        _measures("household_size_forecast_by_area",
                  household_size_forecast(panel, "area_id", sort=False, by=by), "area_id"),
        _measures("housing_stock_series", stock.where(F.col("census_year") == year), None)))
