"""Households of the years ahead: by area, by age, and by cohort.

All figures start from cells' latest-published values; labels match exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.arithmetic import ratio
from hearth.operators.cells import latest_values
from hearth.operators.cube import future_grid, slice_cube
from hearth.plans import labels as L
from hearth.plans.forecast import FORECAST_YEARS
from hearth.plans.households import AGE, composition_cells, reference_person_cells
from hearth.session import new_work_dir

COUNTY = "county_and_city"
#: Bands of the reference person's age, youngest first.
AGE_BANDS = ("Under 20 years", *(f"{a} - {a + 4} years" for a in range(20, 85, 5)), "85 years and over")
#: Projections have no band below 20 years that matches; those of this band grow alike.
YOUNGEST_PROJECTED = "15 - 19 years"
CENSUS_GAP = 6


def _growth(size: Column, earlier: Column, later: Column, year: Column, base_year: int) -> Column:
    """``size`` moved on from ``base_year`` at the yearly growth between two censuses."""
    growth = F.when((earlier > 0) & (later > 0), later / earlier).otherwise(1.0)
    return size * F.pow(growth, (year - base_year) / CENSUS_GAP)


def reconciled_household_forecast(composition: DataFrame, years: Sequence[int] = FORECAST_YEARS,
                                  base_year: int = 2022, earlier_year: int = 2016) -> DataFrame:
    """Households of every small area, county and the state, adding up at each level.

    Each unit has a ``base`` forecast of its own: its latest figure, moved on at the
    growth between two censuses of the areas counted in both.  The ``forecast`` is the
    one closest to all of these, each squared distance divided by its base, in which
    every county is the sum of its areas and the state the sum of its counties.

    With such weights, the sum of a unit's parts can be adjusted evenly.  A county is
    then drawn to its own base and to the sum of its areas', the state to its own and to
    its counties', and what a unit gains or loses is shared out in proportion.  So a sum
    per level, up and down again, gives the exact solution.
    """
    figures = (composition_cells(composition, statistics=[L.HOUSEHOLDS_BY_COMPOSITION], carry=[COUNTY])
               .where(F.col("value").isNotNull()))
    at = lambda year: F.max(F.when(F.col("census_year") == year, F.col("value")))
    areas = figures.groupBy("area_id").agg(
        F.min(COUNTY).alias(COUNTY), F.max_by("value", "census_year").alias("size"),
        at(earlier_year).alias("earlier"), at(base_year).alias("later"))
    both = F.col("earlier").isNotNull() & F.col("later").isNotNull()
    areas = areas.withColumns({c: F.when(both, F.col(c)) for c in ("earlier", "later")})
    areas = future_grid(areas, "area_id", "year", years, distinct=False)

    def with_base(units: DataFrame) -> DataFrame:
        return units.withColumn("base", _growth(
            F.col("size"), F.col("earlier"), F.col("later"), F.col("year"), base_year))

    sums = [F.sum(c).alias(c) for c in ("size", "earlier", "later")]
    areas = with_base(areas)
    counties = with_base(areas.groupBy(COUNTY, "year").agg(*sums, F.sum("base").alias("parts")))
    # How far a county gives way, once its own base and its areas' pull at it.
    counties = counties.withColumn("slack", F.coalesce(
        F.try_divide(F.col("base") * F.col("parts"), F.col("base") + F.col("parts")), F.lit(0.0)))
    state = with_base(counties.groupBy("year").agg(*sums, F.sum("slack").alias("slack"))).select(
        "year", "base", F.col("slack").alias("all_slack"), F.coalesce(F.try_divide(
            3 * F.col("slack") * F.col("base"), F.col("slack") + F.col("base")), F.lit(0.0)).alias("forecast"))
    counties = counties.join(state.select("year", "all_slack", F.col("forecast").alias("total")), "year").select(
        COUNTY, "year", "base", "parts", F.coalesce(F.try_divide(
            F.col("slack") * F.col("total"), F.col("all_slack")), F.lit(0.0)).alias("forecast"))
    areas = areas.join(counties.select(COUNTY, "year", "parts", F.col("forecast").alias("total")),
                       [COUNTY, "year"]).withColumn("forecast", F.coalesce(F.try_divide(
                           F.col("base") * F.col("total"), F.col("parts")), F.lit(0.0)))
    return reduce(DataFrame.unionByName, (
        units.select(F.lit(level).alias("level"), unit.alias("unit"), "year", "base", "forecast")
        for level, unit, units in (("area", F.col("area_id").cast("string"), areas),
                                   ("county", F.col(COUNTY), counties), ("state", F.lit("State"), state))))


def _band_growth(projection: DataFrame, from_year: int, to_year: int) -> dict[str, float]:
    """How much each age band's projected population grows; 1 where a figure is missing or 0."""
    bands = {band: YOUNGEST_PROJECTED if band == AGE_BANDS[0] else band for band in AGE_BANDS}
    sliced = slice_cube(projection, {"criteria_for_projection": L.DEFAULT_SCENARIO, "sex": L.BOTH_SEXES,
                                     "age_group": list(bands.values()), "year": [from_year, to_year]})
    # At most two rows per band.
    found = {(r["age_group"], r["year"]): r["value"] for r in
             sliced.groupBy("age_group", "year").agg(F.max("value").alias("value")).collect()}
    return {band: (found.get((label, to_year)) or 0) / found[label, from_year]
            if found.get((label, from_year)) and found.get((label, to_year)) is not None else 1.0
            for band, label in bands.items()}


def household_ages_by_area(reference_person: DataFrame, composition: DataFrame, projection: DataFrame,
                           year: int = 2026, base_year: int = 2022, tolerance: float = 1e-8,
                           most_rounds: int = 1000) -> DataFrame:
    """Households by age band of every small area in ``year``, fitted to two sets of totals.

    The census figures are multiplied by a factor per area and one per band, so that each
    area adds up to its reconciled forecast and the bands keep the proportions that
    national ageing gives them.  The factors are found by proportional fitting: given the
    bands' factors, an area's follows from its own row, and the sums over all areas then
    correct the bands'.  Only these few numbers leave the executors in each round.  Totals
    that no factors can meet are an error.
    """
    cells = reference_person_cells(reference_person).where(
        (F.col("statistic_label") == L.HOUSEHOLDS_BY_REFERENCE_PERSON)
        & (F.col("census_year") == base_year) & F.col(AGE).isin(*AGE_BANDS))
    held = {r[0] for r in cells.select(AGE).distinct().collect()}
    bands = [band for band in AGE_BANDS if band in held]
    start = F.array(*(F.coalesce(F.sum(F.when(F.col(AGE) == band, F.col("value"))), F.lit(0.0))
                      for band in bands))
    forecast = reconciled_household_forecast(composition, [year]).where("level = 'area'").select(
        F.col("unit").try_cast("bigint").alias("area_id"), "forecast")
    spark = cells.sparkSession
    path = new_work_dir(spark, "household-ages")
    (cells.groupBy("area_id").agg(start.alias("start")).where(F.exists("start", lambda x: x > 0))
     .join(forecast, "area_id").write.parquet(path))
    areas = spark.read.parquet(path)

    def fitted(factors: Sequence[float]) -> DataFrame:
        scaled = F.zip_with("start", F.array(*map(F.lit, factors)), lambda x, y: x * y)
        whole = F.aggregate("scaled", F.lit(0.0), lambda x, y: x + y)
        share = F.coalesce(F.try_divide("forecast", whole), F.lit(0.0))
        return areas.withColumn("scaled", scaled).withColumn("_share", share).select(
            "area_id", "forecast", F.transform("scaled", lambda x: x * F.col("_share")).alias("households"))

    def totals(frame: DataFrame, column: str) -> list[float]:
        row = frame.agg(F.sum("forecast"), *(F.sum(F.get(column, F.lit(i))) for i in range(len(bands)))).first()
        return [x or 0.0 for x in row]

    growth = _band_growth(projection, base_year, year)
    whole, *now = totals(areas, "start")
    wanted = [x * growth[band] for x, band in zip(now, bands, strict=True)]
    wanted = [x * whole / (sum(wanted) or 1.0) for x in wanted]
    factors = [1.0] * len(bands)
    for _ in range(most_rounds):
        _, *now = totals(fitted(factors), "households")
        if all(abs(x - y) <= tolerance * y for x, y in zip(now, wanted, strict=True)):
            break
        factors = [f * (y / x if x else 1.0) for f, x, y in zip(factors, now, wanted, strict=True)]
    else:
        raise ValueError("no factors per area and age band meet the given totals")
    named = F.arrays_zip(F.array(*map(F.lit, bands)).alias("band"), F.col("households"))
    return fitted(factors).select("area_id", F.explode(named).alias("x")).select(
        "area_id", F.col("x.band").alias(AGE), F.col("x.households").alias("households"))


def household_cohorts_by_county(reference_person: DataFrame, base_year: int = 2022, steps: int = 5,
                                earlier: tuple[int, int] = (2011, 2016)) -> DataFrame:
    """Households by county and age band, every cohort moved five years on at each step.

    A band follows from the next younger one, five years before; the oldest from itself
    as well.  How many households a cohort keeps or gains is taken from two earlier
    censuses, over areas counted in both: the county's own ratio, or that of all counties
    where it has none.  The youngest band keeps its size.
    """
    cells = (latest_values(slice_cube(reference_person, {
        "statistic_label": L.HOUSEHOLDS_BY_REFERENCE_PERSON, "marital_status_of_reference_person":
        L.ALL_MARITAL_STATES, "sex_of_reference_person": L.ALL_REFERENCE_PERSONS,
        "census_year": [*earlier, base_year]}), ["area_id", "census_year", COUNTY, AGE])
        .withColumn("value", F.coalesce("value", F.lit(0.0))))
    before, after = (F.col("census_year") == year for year in earlier)
    both = cells.groupBy("area_id").agg(F.max(before).alias("a"), F.max(after).alias("b")).where("a and b")
    paired = cells.where(before | after).join(both.select("area_id"), "area_id", "left_semi")
    oldest = len(AGE_BANDS) - 1

    def figures(when: Column) -> Column:
        """One figure per age band, youngest first; null where there are no cells."""
        return F.array(*(F.sum(F.when(when & (F.col(AGE) == band), F.col("value"))) for band in AGE_BANDS))

    def source(of: Column, band: int) -> Column:
        younger = F.get(of, F.lit(band - 1))
        return younger + F.get(of, F.lit(oldest)) if band == oldest else younger

    def ratios(rows: DataFrame, *keys: str) -> DataFrame:
        sums = rows.groupBy(*keys).agg(figures(before).alias("then"), figures(after).alias("now"))
        return sums.select(*keys, F.array(F.lit(None).cast("double"), *(
            ratio(F.get("now", F.lit(band)), source(F.col("then"), band))
            for band in range(1, len(AGE_BANDS)))).alias("ratios"))

    everywhere = ratios(paired).withColumnRenamed("ratios", "all_ratios")
    counties = (cells.where(F.col("census_year") == base_year).groupBy(COUNTY)
                .agg(figures(F.lit(True)).alias("households"))
                .join(ratios(paired, COUNTY), COUNTY, "left").crossJoin(F.broadcast(everywhere)))
    result = []
    for step in range(steps + 1):
        result.append(counties.select(
            COUNTY, F.lit(base_year + 5 * step).cast("bigint").alias("year"),
            F.explode(F.arrays_zip(F.array(*map(F.lit, AGE_BANDS)).alias("band"), F.col("households"))).alias("x")))
        counties = counties.withColumn("households", F.array(F.get("households", F.lit(0)), *(
            F.coalesce(F.get("ratios", F.lit(band)), F.get("all_ratios", F.lit(band)))
            * source(F.col("households"), band) for band in range(1, len(AGE_BANDS)))))
    return reduce(DataFrame.unionByName, result).select(
        COUNTY, F.col("x.band").alias(AGE), "year", F.col("x.households").alias("households"))
