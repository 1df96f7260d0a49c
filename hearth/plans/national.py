"""National series: population components, migration by age, projections.

These cubes are published in thousands; the reports scale the relevant
measures to persons.  Exact repeated rows count once, and a cell holding
two different values raises an error rather than picking one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.arithmetic import percent
from hearth.functions.names import normalize_name
from hearth.operators.change import period_change
from hearth.operators.cube import (clean_labels, pivot_wide, scale_measures, single_value,
                                  slice_cube)
from hearth.plans import labels as L

THOUSAND = 1000.0


def _members(df: DataFrame, column: str) -> list:
    """Sorted distinct non-NULL members of a (small, national) dimension."""
    return [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct()
            .orderBy(column).collect()]


def population_components(cube: DataFrame, scaled: Sequence[str] = L.SCALED_COMPONENTS,
                          members: Sequence[str] | None = None,
                          by: Sequence[str] = ()) -> DataFrame:
    """One row per year, one column per component, plus population change.

    ``scaled`` components are multiplied by 1000; others stay in thousands.
    A source ``Population change`` component is replaced by the computed
    change against the previous year present, with its percentage of the
    previous population.  With several statistic labels the change runs
    within each label, and with ``by`` (such as a region) within each group.
    """
    members = list(members) if members is not None else _members(cube, "component")
    members = [m for m in members if normalize_name(m) != normalize_name(
        L.POPULATION_CHANGE_COMPONENT)]
    wide = pivot_wide(cube, [*by, "statistic_label", "year"], "component", members=members,
                      what="statistic_label, year and component")
    wide = scale_measures(wide, THOUSAND, [normalize_name(m) for m in scaled if m in members])
    changed = period_change(wide, "population", "year", by=[*by, "statistic_label"])
    return changed.drop("statistic_label")


def population_balance_check(components: DataFrame) -> DataFrame:
    """Population against previous population + natural increase + net migration."""
    w = Window.orderBy("year")
    prev = F.lag("population").over(w)
    out = components.select(
        "year", "population", prev.alias("previous_population"), "natural_increase",
        "net_migration",
        (F.col("population") - (prev + F.col("natural_increase") + F.col("net_migration")))
        .alias("discrepancy"), F.row_number().over(w).alias("_n"))
    return out.where(F.col("_n") > 1).drop("_n")


def _total_first(members: Sequence[str], total: str) -> list[str]:
    return ([total] if total in members else []) + sorted(m for m in members if m != total)


def migration_by_age(cube: DataFrame, flow: str = L.IMMIGRANTS, sex: str | None = L.BOTH_SEXES,
                     age_groups: Sequence[str] | None = None,
                     by: Sequence[str] = ()) -> DataFrame:
    """Flow per year (and sex when ``sex`` is None), one column per age band, in persons.

    With ``by``, one row per group of these keys and year.
    """
    members = {"inward_or_outward_flow": flow}
    if sex is not None:
        members["sex"] = sex
    sliced = slice_cube(cube, members)
    ages = _total_first(age_groups if age_groups is not None
                        else _members(sliced, "age_group"), L.ALL_AGES)
    keys = [*by, "year"] if sex is not None else [*by, "year", "sex"]
    wide = pivot_wide(sliced, keys, "age_group", members=ages, what="year and age group")
    return scale_measures(wide, THOUSAND, [normalize_name(a) for a in ages])


def net_migration_by_age(cube: DataFrame, sex: str = L.BOTH_SEXES) -> DataFrame:
    """Immigrants, emigrants and their difference per year and age band, in persons."""
    sliced = slice_cube(cube, {"sex": sex,
                               "inward_or_outward_flow": [L.IMMIGRANTS, L.EMIGRANTS]})
    cells = sliced.groupBy("year", "age_group", "inward_or_outward_flow").agg(
        single_value(what="year, age group and flow").alias("value"))
    flow = F.col("inward_or_outward_flow")
    per_band = cells.groupBy("year", "age_group").agg(
        (F.max(F.when(flow == L.IMMIGRANTS, F.col("value"))) * THOUSAND).alias("immigrants"),
        (F.max(F.when(flow == L.EMIGRANTS, F.col("value"))) * THOUSAND).alias("emigrants"))
    return per_band.withColumn("net_migration", F.col("immigrants") - F.col("emigrants"))


def projection_by_scenario(cube: DataFrame, age_group: str = L.ALL_AGES,
                           sex: str = L.BOTH_SEXES, by: Sequence[str] = ()) -> DataFrame:
    """Projected population per year, one column per scenario, in persons.

    Every ``-`` is deleted from the scenario label before it is normalised
    into a column name (``Method - M1F1`` -> ``method_m1f1``).  With ``by``, one
    row per group of these keys and year.
    """
    sliced = clean_labels(slice_cube(cube, {"age_group": age_group, "sex": sex}),
                          "criteria_for_projection", "-", "")
    scenarios = _members(sliced, "criteria_for_projection")
    wide = pivot_wide(sliced, [*by, "year"], "criteria_for_projection", members=scenarios,
                      what="year and scenario")
    return scale_measures(wide, THOUSAND, [normalize_name(s) for s in scenarios])


def projection_by_age(cube: DataFrame, scenario: str | None = L.DEFAULT_SCENARIO,
                      sex: str = L.BOTH_SEXES, years: Sequence[int] | None = None,
                      by: Sequence[str] = ()) -> DataFrame:
    """Projected population per age band (and scenario when ``scenario`` is None),
    one column per projection year, in persons; ``by`` adds keys to the rows."""
    members = {"sex": sex}
    if scenario is not None:
        members["criteria_for_projection"] = scenario
    sliced = slice_cube(cube, members)
    years = sorted(years if years is not None else _members(sliced, "year"))
    keys = [*by, *([] if scenario is not None else ["criteria_for_projection"]), "age_group"]
    wide = pivot_wide(sliced, keys, "year", members=years, names={y: str(y) for y in years},
                      what="age group and year")
    return scale_measures(wide, THOUSAND, [str(y) for y in years])


def projection_growth_by_scenario(cube: DataFrame) -> DataFrame:
    """Year-on-year change of the projected total population under each scenario."""
    sliced = slice_cube(cube, {"age_group": L.ALL_AGES, "sex": L.BOTH_SEXES})
    totals = sliced.groupBy("criteria_for_projection", "year").agg(
        (single_value(what="scenario and year") * THOUSAND).alias("population"))
    w = Window.partitionBy("criteria_for_projection").orderBy("year")
    prev = F.lag("population").over(w)
    change = F.col("population") - prev
    return totals.select("criteria_for_projection", "year", "population",
                         change.alias("change"), percent(change, prev).alias("change_percentage"))


def projection_totals_check(cube: DataFrame) -> DataFrame:
    """All-ages total against the sum of the age bands, per scenario, year and sex.

    Values stay in thousands; for a cell with several values the largest is used.
    """
    keys = ["criteria_for_projection", "year", "sex"]
    cells = cube.groupBy(*keys, "age_group").agg(F.max("value").alias("value"))
    is_total = F.col("age_group") == L.ALL_AGES
    checked = cells.groupBy(*keys).agg(
        F.max(F.when(is_total, F.col("value"))).alias("total"),
        F.sum(F.when(~is_total, F.col("value"))).alias("bands_sum"))
    return checked.withColumn("difference", F.col("total") - F.col("bands_sum"))


POPULATION_COMPONENTS_SQL = """
WITH d AS (SELECT DISTINCT statistic_label, year, component, value FROM population_change),
c AS (SELECT statistic_label, year,
        CASE WHEN count(DISTINCT value) > 1 OR (count(*) > count(value) AND count(value) > 0)
             THEN error('conflict') ELSE max(value) END AS v, component
      FROM d GROUP BY statistic_label, year, component),
w AS (SELECT statistic_label, year,
        max(v) FILTER (WHERE component = 'Births') AS births,
        max(v) FILTER (WHERE component = 'Deaths') AS deaths,
        max(v) FILTER (WHERE component = 'Emigrants') AS emigrants,
        max(v) FILTER (WHERE component = 'Immigrants') AS immigrants,
        max(v) FILTER (WHERE component = 'Natural increase') * 1000 AS natural_increase,
        max(v) FILTER (WHERE component = 'Net migration') * 1000 AS net_migration,
        max(v) FILTER (WHERE component = 'Population') * 1000 AS population
      FROM c GROUP BY statistic_label, year)
SELECT year, births, deaths, emigrants, immigrants, natural_increase, net_migration, population,
       population - lag(population) OVER p AS population_change,
       (population - lag(population) OVER p) / NULLIF(lag(population) OVER p, 0) * 100
         AS population_change_percentage
FROM w WINDOW p AS (PARTITION BY statistic_label ORDER BY year)
"""

POPULATION_BALANCE_CHECK_SQL = f"""
WITH p AS ({POPULATION_COMPONENTS_SQL}),
q AS (SELECT year, population, lag(population) OVER (ORDER BY year) AS previous_population,
             natural_increase, net_migration, row_number() OVER (ORDER BY year) AS n FROM p)
SELECT year, population, previous_population, natural_increase, net_migration,
       population - (previous_population + natural_increase + net_migration) AS discrepancy
FROM q WHERE n > 1
"""

_MIGRATION_BANDS = """
        max(v) FILTER (WHERE age_group = 'All ages') * 1000 AS all_ages,
        max(v) FILTER (WHERE age_group = '0 - 14 years') * 1000 AS "0_14_years",
        max(v) FILTER (WHERE age_group = '15 - 24 years') * 1000 AS "15_24_years",
        max(v) FILTER (WHERE age_group = '25 - 44 years') * 1000 AS "25_44_years",
        max(v) FILTER (WHERE age_group = '45 - 64 years') * 1000 AS "45_64_years",
        max(v) FILTER (WHERE age_group = '65 years and over') * 1000 AS "65_years_and_over"
"""

MIGRATION_BY_AGE_SQL = f"""
WITH c AS (SELECT year, age_group, max(value) AS v FROM
             (SELECT DISTINCT year, age_group, value FROM migration_flows
              WHERE inward_or_outward_flow = 'Immigrants: All origins' AND sex = 'Both sexes')
           GROUP BY ALL)
SELECT year, {_MIGRATION_BANDS} FROM c GROUP BY year
"""

MIGRATION_BY_AGE_SEX_SQL = f"""
WITH c AS (SELECT year, sex, age_group, max(value) AS v FROM
             (SELECT DISTINCT year, sex, age_group, value FROM migration_flows
              WHERE inward_or_outward_flow = 'Immigrants: All origins')
           GROUP BY ALL)
SELECT year, sex, {_MIGRATION_BANDS} FROM c GROUP BY year, sex
"""

NET_MIGRATION_BY_AGE_SQL = """
WITH c AS (SELECT year, age_group, inward_or_outward_flow AS f, max(value) AS v FROM
             (SELECT DISTINCT year, age_group, inward_or_outward_flow, value FROM migration_flows
              WHERE sex = 'Both sexes' AND inward_or_outward_flow IN
                    ('Immigrants: All origins', 'Emigrants: All destinations'))
           GROUP BY ALL),
b AS (SELECT year, age_group,
        max(v) FILTER (WHERE f = 'Immigrants: All origins') * 1000 AS immigrants,
        max(v) FILTER (WHERE f = 'Emigrants: All destinations') * 1000 AS emigrants
      FROM c GROUP BY ALL)
SELECT year, age_group, immigrants, emigrants, immigrants - emigrants AS net_migration FROM b
"""

_SCENARIOS = ", ".join(
    f"max(v) FILTER (WHERE s = 'Method  {m}') * 1000 AS method_{m.lower()}"
    for m in ("M1F1", "M1F2", "M2F1", "M2F2", "M3F1", "M3F2"))

PROJECTION_BY_SCENARIO_SQL = f"""
WITH c AS (SELECT year, replace(criteria_for_projection, '-', '') AS s, max(value) AS v
           FROM population_projection WHERE age_group = 'All ages' AND sex = 'Both sexes'
           GROUP BY ALL)
SELECT year, {_SCENARIOS} FROM c GROUP BY year
"""

_YEARS = ", ".join(f'max(v) FILTER (WHERE year = {y}) * 1000 AS "{y}"' for y in range(2017, 2052))

PROJECTION_BY_AGE_SQL = f"""
WITH c AS (SELECT age_group, year, max(value) AS v FROM population_projection
           WHERE sex = 'Both sexes' AND criteria_for_projection = 'Method - M1F1' GROUP BY ALL)
SELECT age_group, {_YEARS} FROM c GROUP BY age_group
"""

PROJECTION_BY_AGE_SCENARIOS_SQL = f"""
WITH c AS (SELECT criteria_for_projection, age_group, year, max(value) AS v
           FROM population_projection WHERE sex = 'Both sexes' GROUP BY ALL)
SELECT criteria_for_projection, age_group, {_YEARS} FROM c
GROUP BY criteria_for_projection, age_group
"""

PROJECTION_GROWTH_BY_SCENARIO_SQL = """
WITH c AS (SELECT criteria_for_projection, year, max(value) * 1000 AS population
           FROM population_projection WHERE age_group = 'All ages' AND sex = 'Both sexes'
           GROUP BY ALL)
SELECT criteria_for_projection, year, population,
       population - lag(population) OVER w AS change,
       (population - lag(population) OVER w) / NULLIF(lag(population) OVER w, 0) * 100
         AS change_percentage
FROM c WINDOW w AS (PARTITION BY criteria_for_projection ORDER BY year)
"""

PROJECTION_TOTALS_CHECK_SQL = """
WITH c AS (SELECT criteria_for_projection, year, sex, age_group, max(value) AS v
           FROM population_projection GROUP BY ALL),
t AS (SELECT criteria_for_projection, year, sex,
             max(v) FILTER (WHERE age_group = 'All ages') AS total,
             sum(v) FILTER (WHERE age_group <> 'All ages') AS bands_sum
      FROM c GROUP BY ALL)
SELECT criteria_for_projection, year, sex, total, bands_sum, total - bands_sum AS difference
FROM t
"""
