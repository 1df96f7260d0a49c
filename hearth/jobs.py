"""One entry point per report or check: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the landed source tables (one Parquet
dataset per table, named after it).  Each function reads only the tables it
needs, with their declared schemas, and returns a lazy DataFrame.  Reports
that the published pipeline stores are also written to their catalog table
if that table is still absent (create-if-absent, never overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.arithmetic import ratio
from hearth.plans import approx as ax
from hearth.plans import area_types, areas, cohorts, missing, regional, scoring
from hearth.plans import demand as dm
from hearth.plans import dwellings as dw
from hearth.plans import forecast as fcp
from hearth.plans import households as hh
from hearth.plans import labels as L
from hearth.plans import national as nat
from hearth.plans import outlook
from hearth.plans import quality as ql
from hearth.plans import refresh
from hearth.plans import revisions as rv
from hearth.plans import stock as st
from hearth.session import new_work_dir
from hearth.sources import catalog, manifest
from hearth.sources.catalog import write_table
from hearth.sources.revised import current_cells
from hearth.sources.tables import (DECLARED, NATIONAL_CUBES, SMALL_AREA_CUBES, read_source,
                                   source_path)
from hearth.streaming import incremental as inc
from hearth.streaming import streams as sm

# Catalog table each stored report is written to.
REPORT_TABLES = {
    "population_components": ("report", "population_component"),
    "headship_rates": ("report", "headship"),
    "dwelling_mix": ("report", "dwellings"),
    "migration_by_age": ("report", "migration_age_wise"),
    "projection_by_scenario": ("report", "population_projection_by_criteria"),
    "projection_by_age": ("report", "population_projection_by_age"),
    "household_size": ("report", "average_persons_per_household"),
    "housing_stock_series": ("source", "housing_stock_and_population_1991_2022"),
    "demand_prediction": ("report", "demand_prediction"),
}


def _store(report: str, df: DataFrame, store: bool) -> DataFrame:
    """Store ``df`` as its report table if absent.

    Returns the rows just written, so that the report isn't computed twice; where a
    table was there already, ``df`` itself, which follows the sources as they are now.
    """
    if store:
        namespace, name = REPORT_TABLES[report]
        if write_table(df, namespace, name) == "created":
            return df.sparkSession.table(f"`{namespace}`.`{name}`").select(*df.columns)
    return df


def _src(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_source(spark, data_dir, name)


# ------------------------------------------------------------------ headship

def headship_rates(spark: SparkSession, data_dir: str, store: bool = True) -> DataFrame:
    """National headship rate per census year and age band; stored as report.headship."""
    df = hh.headship_rates(_src(spark, data_dir, "hh_reference_person"))
    return _store("headship_rates", df, store)


def headship_rates_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headship rate per small area, census year and age band of the reference person."""
    return hh.headship_rates_by_area(_src(spark, data_dir, "hh_reference_person"))


def headship_rates_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headship rate per county, census year and age band, with summed households and persons."""
    return hh.headship_rates_by_county(_src(spark, data_dir, "hh_reference_person"))


def headship_rates_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """National headship rate per census year, age band and sex of the reference person."""
    return hh.headship_rates_by_sex(_src(spark, data_dir, "hh_reference_person"))


def headship_rates_by_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """National headship rate per census year, age band and reference person's marital state."""
    return hh.headship_rates_by_marital_status(_src(spark, data_dir, "hh_reference_person"))


def headship_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headship rates as first released and as now published: what revisions changed."""
    return hh.headship_revision_impact(_src(spark, data_dir, "hh_reference_person"))


def headship_change_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each small area's headship rate since its previous census, by age band."""
    return hh.headship_change_by_area(headship_rates_by_area(spark, data_dir))


# ------------------------------------------------------------ household size

def household_size(spark: SparkSession, data_dir: str, store: bool = True) -> DataFrame:
    """Persons per household per county and census year over three releases."""
    df = hh.household_size(_src(spark, data_dir, "hh_composition"),
                           _src(spark, data_dir, "legacy_households"))
    return _store("household_size", df, store)


def household_size_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per private household for every small area and census year."""
    return hh.household_size_by_area(_src(spark, data_dir, "hh_composition"))


def household_size_by_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per household per county, census year and household composition."""
    return hh.household_size_by_composition(_src(spark, data_dir, "hh_composition"))


def household_size_change_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in household size between consecutive censuses for each area label."""
    return hh.household_size_change(household_size(spark, data_dir, store=False))


def composition_mix_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households per composition and county, with each composition's share of the total."""
    return hh.composition_mix_by_county(_src(spark, data_dir, "hh_composition"))


def household_growth_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in private households per small area from census 2016 to census 2022."""
    return hh.household_growth_by_area(_src(spark, data_dir, "hh_composition"))


# ---------------------------------------------------------- national series

def population_components(spark: SparkSession, data_dir: str, store: bool = True) -> DataFrame:
    """Yearly components as columns with population change; report.population_component."""
    df = nat.population_components(_src(spark, data_dir, "population_change"))
    return _store("population_components", df, store)


def population_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's population against the previous one plus natural increase and net migration."""
    return nat.population_balance_check(population_components(spark, data_dir, store=False))


def migration_by_age(spark: SparkSession, data_dir: str, store: bool = True) -> DataFrame:
    """Immigrants per year by age band, both sexes; report.migration_age_wise."""
    df = nat.migration_by_age(_src(spark, data_dir, "migration_flows"))
    return _store("migration_by_age", df, store)


def migration_by_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Immigrants per year and sex, one column per age band, in persons."""
    return nat.migration_by_age(_src(spark, data_dir, "migration_flows"), sex=None)


def net_migration_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Immigrants, emigrants and their difference per year and age band, in persons."""
    return nat.net_migration_by_age(_src(spark, data_dir, "migration_flows"))


def projection_by_scenario(spark: SparkSession, data_dir: str, store: bool = True) -> DataFrame:
    """Projected total population per year by scenario; report.population_projection_by_criteria."""
    df = nat.projection_by_scenario(_src(spark, data_dir, "population_projection"))
    return _store("projection_by_scenario", df, store)


def projection_by_age(spark: SparkSession, data_dir: str, store: bool = True) -> DataFrame:
    """Projected population by age band and year for one scenario; stored as a report table."""
    df = nat.projection_by_age(_src(spark, data_dir, "population_projection"))
    return _store("projection_by_age", df, store)


def projection_by_age_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected population per scenario and age band, one column per year, in persons."""
    return nat.projection_by_age(_src(spark, data_dir, "population_projection"), scenario=None)


def projection_growth_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of the projected total population under each scenario."""
    return nat.projection_growth_by_scenario(_src(spark, data_dir, "population_projection"))


def projection_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether projected age bands add up to the all-ages total per scenario, year and sex."""
    return nat.projection_totals_check(_src(spark, data_dir, "population_projection"))


# ---------------------------------------------------------------- dwellings

def dwelling_mix(spark: SparkSession, data_dir: str, store: bool = True) -> DataFrame:
    """Households per accommodation type and year, per person; report.dwellings."""
    df = dw.dwelling_mix(_src(spark, data_dir, "hh_accommodation"),
                         population_components(spark, data_dir, store=False))
    return _store("dwelling_mix", df, store)


def dwelling_mix_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households per accommodation type per small area, with each type's share of the area."""
    return dw.dwelling_mix_by_area(_src(spark, data_dir, "hh_accommodation"))


def dwelling_mix_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households per accommodation type per county, with each type's share of the county."""
    return dw.dwelling_mix_by_county(_src(spark, data_dir, "hh_accommodation"))


# ------------------------------------------------------------------- demand

def _demand(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return dm.demand_prediction(_src(spark, data_dir, "population_projection"),
                                headship_rates(spark, data_dir, store=False),
                                dwelling_mix(spark, data_dir, store=False), **params)


def demand_prediction(spark: SparkSession, data_dir: str, store: bool = True) -> DataFrame:
    """Demand for three dwelling types, ages 25-34, scenario M1F1; report.demand_prediction."""
    return _store("demand_prediction", _demand(spark, data_dir), store)


def demand_prediction_all_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing demand for ages 25-34 under every projection scenario in one job."""
    return _demand(spark, data_dir, scenario=None)


def demand_prediction_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per county: national projections apportioned by each county's share of persons."""
    return dm.demand_prediction_by_county(_src(spark, data_dir, "population_projection"),
                                          _src(spark, data_dir, "hh_reference_person"),
                                          _src(spark, data_dir, "hh_accommodation"),
                                          _src(spark, data_dir, "hh_composition"))


def demand_all_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing demand for every projected age band that has a 2022 headship rate."""
    return _demand(spark, data_dir, age_groups=None)


# ------------------------------------------------------------ housing stock

def parse_stock_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed housing-stock history per workbook from landed spreadsheet rows."""
    return st.parse_stock_workbook(_src(spark, data_dir, "stock_workbook"))


def housing_stock_series(spark: SparkSession, data_dir: str, store: bool = True) -> DataFrame:
    """Stock history extended with 2022; source.housing_stock_and_population_1991_2022."""
    history = parse_stock_workbook(spark, data_dir).where(
        F.col("workbook") == st.HISTORY_WORKBOOK)
    df = st.housing_stock_series(history, _src(spark, data_dir, "housing_stock_areas"),
                                 population_components(spark, data_dir, store=False))
    return _store("housing_stock_series", df, store)


def stock_change_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing stock per small area in 2016 and 2022 with the change."""
    return st.stock_change_by_area(_src(spark, data_dir, "housing_stock_areas"))


def vacancy_rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each small area's stock that is other vacant dwellings, per census year."""
    return st.vacancy_rate_by_area(_src(spark, data_dir, "housing_stock_areas"))


def vacancy_rate_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each county's housing stock that is other vacant dwellings, per census year."""
    return st.vacancy_rate_by_county(_src(spark, data_dir, "housing_stock_areas"))


def dwellings_per_thousand_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwellings per 1,000 persons in private households, per county and census year."""
    return st.dwellings_per_thousand_by_county(_src(spark, data_dir, "housing_stock_areas"),
                                               _src(spark, data_dir, "hh_composition"))


# ----------------------------------------------------------------- forecast

def forecast_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, partitioning-independent training/test assignment of the household-size panel."""
    return fcp.forecast_split(household_size(spark, data_dir, store=False))


def household_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared slope over years and per-area intercepts fitted on the training split."""
    return fcp.household_size_trend(household_size(spark, data_dir, store=False))


def forecast_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of the household-size trend on the held-out rows."""
    return fcp.forecast_holdout_accuracy(household_size(spark, data_dir, store=False))


def household_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household size per area label for 2023-2026 (displayed, not stored)."""
    return fcp.household_size_forecast(household_size(spark, data_dir, store=False))


def household_size_forecast_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household size per small area for 2023-2026 from the shared-slope trend."""
    panel = household_size_by_area(spark, data_dir).select(
        "area_id", "census_year", "average_persons_per_household")
    return fcp.household_size_forecast(panel, entity="area_id", sort=False)


def county_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category index and one-hot indicator per area label, as used as model features."""
    return fcp.county_index(household_size(spark, data_dir, store=False))


def legacy_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older-release area labels matched to current counties ignoring case, accents, spacing."""
    return fcp.legacy_label_map(_src(spark, data_dir, "legacy_households"),
                                _src(spark, data_dir, "hh_composition"))


def household_size_harmonised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household size per county and census year with older labels mapped to counties."""
    return hh.household_size(_src(spark, data_dir, "hh_composition"),
                             _src(spark, data_dir, "legacy_households"),
                             label_map=legacy_label_map(spark, data_dir))


# -------------------------------------------------------------- revisions

def cube_latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of the reference-person cube: each cell's latest-published row."""
    return rv.cube_latest_cells(_src(spark, data_dir, "hh_reference_person"))


def cube_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accommodation cube as it stood on 30 June 2024 (UTC)."""
    return rv.cube_as_of(_src(spark, data_dir, "hh_accommodation"))


def revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composition-cube cells published more than once, with first and latest values."""
    return rv.composition_revision_log(_src(spark, data_dir, "hh_composition"))


def upsert_cube_revisions(spark: SparkSession, data_dir: str,
                          store_path: str | None = None) -> DataFrame:
    """The composition cube kept current in a stored table (a new one unless ``store_path``)."""
    path = store_path or new_work_dir(spark, "composition-cells")
    return rv.upsert_revisions(_src(spark, data_dir, "hh_composition"), path)


# ---------------------------------------------------------------- quality

def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: _src(spark, data_dir, n) for n in names}


def validate_cube_rows(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Classify every reference-person row; store the clean rows and the quarantine.

    One write stores both: ``<folder>/outcome=clean`` holds the valid rows and
    ``<folder>/outcome=quarantine`` the rejected ones with their status, each
    readable as a table of its own.  Without ``folder`` a fresh one under the
    shared root is used.  The result is read back from what was stored.
    """
    folder = folder or new_work_dir(spark, "validated")
    ql.store_validation(ql.validate_rows(_src(spark, data_dir, "hh_reference_person")), folder)
    return spark.read.parquet(folder).drop("outcome")


def cube_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact repeats, missing values, revised cells and year span per source cube."""
    return ql.quality_summary(_tables(spark, data_dir, SMALL_AREA_CUBES + NATIONAL_CUBES))


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct member of every text column of the cubes, with its row count."""
    return ql.dimension_members(_tables(spark, data_dir, SMALL_AREA_CUBES + NATIONAL_CUBES))


def label_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column name each member label would become in a wide report, and collisions."""
    return ql.label_column_names(dimension_members(spark, data_dir))


def household_totals_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small-area census years where the three household cubes disagree on households."""
    return ql.household_totals_consistency(_src(spark, data_dir, "hh_composition"),
                                           _src(spark, data_dir, "hh_reference_person"),
                                           _src(spark, data_dir, "hh_accommodation"))


def age_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference-person cells whose all-ages total differs from the sum of the age bands."""
    return ql.age_subtotal_check(_src(spark, data_dir, "hh_reference_person"))


def rollup_reference_person_to_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference-person cube summed from small areas to counties, every member kept."""
    return ql.rollup_to_county(_src(spark, data_dir, "hh_reference_person"))


def area_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The small-area dimension: code, name, county, years present, cubes and label conflicts."""
    return ql.area_register(_tables(spark, data_dir, SMALL_AREA_CUBES))


def late_area_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small-area census years first delivered more than a day after their cube's release."""
    return ql.late_area_deliveries(_tables(spark, data_dir, SMALL_AREA_CUBES))


# ----------------------------------------------------------------- approx

def approx_areas_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct small areas per county (within a few percent)."""
    return ax.approx_areas_by_county(_src(spark, data_dir, "hh_reference_person"))


def approx_household_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of small-area household size."""
    return ax.approx_quantiles(household_size_by_area(spark, data_dir),
                               ["county_and_city", "census_year"],
                               "average_persons_per_household",
                               {"p10": 0.1, "p50": 0.5, "p90": 0.9})


def approx_headship_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of small-area headship rates."""
    return ax.approx_quantiles(headship_rates_by_area(spark, data_dir),
                               ["census_year", "age_group_of_reference_person"],
                               "headship_rate", {"p50": 0.5, "p90": 0.9})


# ------------------------------------------------------ sources and catalog

def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest source's columns checked against the declared schema."""
    return manifest.source_schema_check(spark, _src(spark, data_dir, "source_manifest"),
                                        data_dir)


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every manifest source into its catalog table, create-if-absent."""
    return manifest.ingest_manifest(spark, _src(spark, data_dir, "source_manifest"), data_dir)


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sources, then build and store the nine reports in dependency order."""
    return refresh.refresh_reports(spark, _src(spark, data_dir, "source_manifest"), data_dir)


# -------------------------------------------------------------- streaming

def _stream_of(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """The landed table ``name`` read as a stream of files with its declared schema."""
    path = source_path(data_dir, name)
    files = spark.read.schema(DECLARED[name]).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    folder, pattern = ((data_dir, path.rstrip("/").split("/")[-1]) if single else (path, None))
    return sm.landed_files(spark, folder, DECLARED[name], pattern, **options)


def stream_ingest_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the reference-person cube's landed files to a stored table, exactly once."""
    run = new_work_dir(spark, "stream-ingest")
    query = sm.append_to_table(_stream_of(spark, data_dir, "hh_reference_person"),
                               f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(DECLARED["hh_reference_person"]).parquet(f"{run}/table")


def stream_latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming upsert of the composition cube: latest published row per cell."""
    run = new_work_dir(spark, "stream-cells")
    keys = list(rv.COMPOSITION_CELL)
    query = sm.upsert_cells(_stream_of(spark, data_dir, "hh_composition"), f"{run}/cells",
                            keys, f"{run}/checkpoint")
    query.awaitTermination()
    return current_cells(spark, f"{run}/cells", keys).select(
        *DECLARED["hh_composition"].fieldNames())


def stream_headship_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headship rates maintained incrementally over a stream of reference-person rows."""
    run = new_work_dir(spark, "stream-headship")
    statistics = [L.HOUSEHOLDS_BY_REFERENCE_PERSON, L.PERSONS_BY_REFERENCE_PERSON]
    rows = _stream_of(spark, data_dir, "hh_reference_person").where(
        (F.col(hh.MARITAL) == L.ALL_MARITAL_STATES) & (F.col(hh.SEX) == L.ALL_REFERENCE_PERSONS)
        & F.col("statistic_label").isin(statistics))
    query = inc.maintain_sums(rows, f"{run}/state", list(hh.REFERENCE_PERSON_CELL),
                              ["census_year", hh.AGE, "statistic_label"], f"{run}/checkpoint")
    query.awaitTermination()
    paired = inc.pair_sums(inc.current_sums(spark, f"{run}/state"), ["census_year", hh.AGE],
                           "statistic_label", {"households": statistics[0],
                                               "persons": statistics[1]})
    return paired.select("census_year", hh.AGE,
                         ratio("households", "persons").alias("headship_rate"))


def stream_household_size_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household size per county and census year, maintained incrementally over a stream."""
    run = new_work_dir(spark, "stream-size")
    statistics = [L.HOUSEHOLDS_BY_COMPOSITION, L.PERSONS_BY_COMPOSITION]
    rows = _stream_of(spark, data_dir, "hh_composition").where(
        (F.col(hh.COMPOSITION) == L.ALL_COMPOSITIONS) & F.col("statistic_label").isin(statistics))
    query = inc.maintain_sums(rows, f"{run}/state", list(hh.COMPOSITION_CELL),
                              ["county_and_city", "census_year", "statistic_label"],
                              f"{run}/checkpoint")
    query.awaitTermination()
    paired = inc.pair_sums(inc.current_sums(spark, f"{run}/state"),
                           ["county_and_city", "census_year"], "statistic_label",
                           {"households": statistics[0], "persons": statistics[1]})
    return paired.select("county_and_city", "census_year", "households", "persons",
                         ratio("persons", "households").alias("average_persons_per_household"))


def stream_late_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions of the reference-person cube that arrived after their release window."""
    run = new_work_dir(spark, "stream-audit")
    query = sm.audit_late_revisions(_stream_of(spark, data_dir, "hh_reference_person"),
                                    f"{run}/cells", f"{run}/audit",
                                    list(hh.REFERENCE_PERSON_CELL), f"{run}/checkpoint")
    query.awaitTermination()
    return sm.one_attempt(spark.read.parquet(f"{run}/audit")).drop("batch_id")


# ------------------------------------------------- several cubes held together

def area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key housing indicators per small area and census year, from all four cubes."""
    return areas.area_profile(*[_src(spark, data_dir, cube) for cube in (
        "hh_composition", "hh_reference_person", "hh_accommodation", "housing_stock_areas")])


def yearly_population_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every small area's population in each year between its censuses."""
    return areas.yearly_population_by_area(_src(spark, data_dir, "hh_composition"),
                                           population_components(spark, data_dir, store=False))


def households_by_age_and_dwelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated households per census year, age band and dwelling type."""
    return areas.households_by_age_and_dwelling(_src(spark, data_dir, "hh_reference_person"),
                                                _src(spark, data_dir, "hh_accommodation"))


def housing_shortfall_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes each county needs under every population scenario, less the homes it has."""
    return outlook.housing_shortfall_by_county(_src(spark, data_dir, "population_projection"),
                                               _src(spark, data_dir, "hh_reference_person"),
                                               _src(spark, data_dir, "housing_stock_areas"))


def projection_accuracy_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each projection scenario has tracked the population estimated since."""
    return outlook.projection_accuracy_by_scenario(_src(spark, data_dir, "population_projection"),
                                                   population_components(spark, data_dir, store=False))


def regional_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The small-area based reports for every county, each as if run for it alone."""
    return regional.regional_reports(*[_src(spark, data_dir, cube) for cube in (
        "hh_reference_person", "hh_composition", "hh_accommodation", "housing_stock_areas")])


def score_new_census(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """The 2022 census scored with a stored model of household size.

    ``model`` is the folder of a model stored earlier.  Without it, one is fitted on the
    censuses before 2022 and stored in a new folder first.
    """
    panel = household_size_by_area(spark, data_dir)
    if model is None:
        model = new_work_dir(spark, "size-model")
        scoring.train_size_model(panel.where("census_year < 2022"), model)
    return scoring.score_census(panel.where("census_year = 2022"), model).select(
        "area_id", "county_and_city", "average_persons_per_household", "prediction", "departure")


def reconciled_household_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households of every small area, county and the state for 2023-2026, adding up."""
    return cohorts.reconciled_household_forecast(_src(spark, data_dir, "hh_composition"))


def household_ages_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every small area's households by age of reference person in 2026."""
    return cohorts.household_ages_by_area(*[_src(spark, data_dir, name) for name in (
        "hh_reference_person", "hh_composition", "population_projection")])


def household_cohorts_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households by county and age band to 2047, each cohort moved on step by step."""
    return cohorts.household_cohorts_by_county(_src(spark, data_dir, "hh_reference_person"))


def housing_area_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small areas grouped by their housing profile of 2022."""
    return area_types.housing_area_types(area_profile(spark, data_dir).where("census_year = 2022"))


def derive_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent and suppressed reference-person cells, recovered from their subtotals."""
    return missing.derive_missing_cells(_src(spark, data_dir, "hh_reference_person"))


# ------------------------------------------------------------------ catalog

def create_databases(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the databases for sources and reports, by default in the warehouse folder."""
    root = root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/databases"
    return catalog.create_databases(spark, _src(spark, data_dir, "source_manifest"), root)


def rebuild_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring every stored report up to date with the sources in ``data_dir``."""
    return refresh.rebuild_reports(
        spark, lambda name: _src(spark, data_dir, name.removeprefix("source.")))
