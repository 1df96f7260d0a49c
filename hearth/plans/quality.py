"""Data-quality checks over the landed cubes: row validation, summaries,
member inventories, cross-cube consistency and the small-area register."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.names import normalized_name
from hearth.operators.cells import latest_values
from hearth.operators.cube import slice_cube
from hearth.operators.members import label_columns, number_members, restore_members
from hearth.plans import labels as L
from hearth.plans.dwellings import ACCOMMODATION_CELL
from hearth.plans.households import AGE, COMPOSITION_CELL, REFERENCE_PERSON_CELL
from hearth.sources.tables import SMALL_AREA_CUBES, YEAR_COLUMN

CODE_COLUMNS = ("statistic", "area_code")


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def label_problem(column: str, code: bool = False) -> Column:
    """True when a label has edge white space, a double space, or shouts.

    "Shouting" means it has letters but no lower-case letter; it is not
    checked for code columns.
    """
    c = F.col(column)
    bad = c.rlike(r"^\s|\s$") | c.contains("  ")
    if not code:
        # Case mapping answers "no lower-case letter" and "has a cased letter"
        # without a regular expression; only labels without any cased letter
        # (digits, uncased scripts) fall back to a Unicode letter test.
        no_lower = F.upper(c) == c
        cased = F.lower(c) != c
        shouting = F.when(~no_lower, F.lit(False)).when(cased, F.lit(True)).otherwise(
            c.rlike(r"\p{L}"))
        bad = bad | shouting
    return F.coalesce(bad, F.lit(False))


def _numbered(cube: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The cube with its labels but ``keep`` numbered, the county apart from the others."""
    labels = label_columns(cube, keep)
    return number_members(cube, _labels=[c for c in labels if c != "county_and_city"],
                          _county=[c for c in labels if c == "county_and_city"])


def validate_rows(cube: DataFrame, code_columns=CODE_COLUMNS,
                  chunk: int = 100_000) -> DataFrame:
    """Every input row with a ``status``: the first problem found, else 'valid'.

    'duplicate' marks every copy of an exactly repeated row but one;
    then 'bad_label', 'null_value', 'negative_value'.  Copies are counted
    by one aggregation that combines map-side, and each distinct row is
    expanded back into its copies in chunks of at most ``chunk`` rows.
    Chunks of groups larger than one chunk are spread by hashing the chunk
    number before expanding, so even a group of copies holding a large share of all rows
    is never produced by one task.  Labels are numbered while copies are counted.
    """
    columns = cube.columns
    rows, members = _numbered(cube)
    counted = restore_members(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")), members)
    pieces = F.sequence(F.lit(0), ((F.col("_copies") - 1) / F.lit(chunk)).cast("bigint"))
    chunks = counted.withColumn("_chunk", F.explode(pieces))
    hot = F.col("_copies") > F.lit(chunk)
    chunks = chunks.where(~hot).unionByName(chunks.where(hot).repartition(*columns, "_chunk"))
    bad_label = F.lit(False)
    for c in _string_columns(cube):
        bad_label = bad_label | label_problem(c, code=c in code_columns)
    status = (F.when(bad_label, "bad_label")
              .when(F.col("value").isNull(), "null_value")
              .when(F.col("value") < 0, "negative_value")
              .otherwise("valid"))
    size = F.least(F.lit(chunk).cast("bigint"),
                   F.col("_copies") - F.col("_chunk") * F.lit(chunk)).cast("int")
    statuses = F.when(F.col("_chunk") == 0, F.concat(
        F.array(status), F.array_repeat(F.lit("duplicate"), size - 1))).otherwise(
        F.array_repeat(F.lit("duplicate"), size))
    return chunks.select(*columns, F.explode(statuses).alias("status"))


def store_validation(classified: DataFrame, folder: str) -> tuple[str, str]:
    """Write classified rows once, split into clean and quarantine partitions.

    Returns the clean and quarantine folders.
    """
    outcome = F.when(F.col("status") == "valid", "clean").otherwise("quarantine")
    (classified.withColumn("outcome", outcome).write.mode("errorifexists")
     .partitionBy("outcome").parquet(folder))
    return f"{folder}/outcome=clean", f"{folder}/outcome=quarantine"


def quality_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One line per table: rows, repeats, NULL values, revised cells, year span."""
    lines = []
    for name, df in tables.items():
        year = YEAR_COLUMN[name]
        if name in SMALL_AREA_CUBES:
            df, _ = _numbered(df, ["unit"])
        columns = df.columns
        # Copies, then cells, then the whole table: each step works on the one before.
        distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
        keys = [c for c in columns if c not in ("value", "unit", "published_at")]
        revised = (F.min("published_at") != F.max("published_at") if "published_at" in columns
                   else F.lit(None).cast("boolean"))
        cells = distinct.groupBy(*keys).agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
            F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("_nulls"),
            F.coalesce(revised, F.lit(False)).alias("_revised"))
        summary = cells.agg(
            F.sum("_rows").alias("rows"), (F.sum("_rows") - F.sum("_distinct")).alias("repeated_rows"),
            F.sum("_nulls").alias("null_values"), F.count_if("_revised").alias("revised_cells"),
            F.min(year).alias("first_year"), F.max(year).alias("last_year"))
        if "published_at" not in columns:
            summary = summary.withColumn("revised_cells", F.lit(None).cast("bigint"))
        lines.append(summary.select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
            F.col("repeated_rows").cast("bigint"), F.col("null_values").cast("bigint"),
            F.col("revised_cells").cast("bigint"), F.col("first_year").cast("bigint"),
            F.col("last_year").cast("bigint")))
    out = lines[0]
    for line in lines[1:]:
        out = out.unionByName(line)
    return out


def dimension_members(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct member of every text column, with its row count (NULL included)."""
    parts = []
    for name, df in tables.items():
        cols = _string_columns(df)
        long = df.select(*cols).unpivot([], cols, "column_name", "member")
        parts.append(long.groupBy("column_name", "member").agg(
            F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "column_name", "member", "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def label_column_names(members: DataFrame) -> DataFrame:
    """The column name each member would become in a wide report, and collisions."""
    named = members.where(F.col("member").isNotNull()).select(
        "table_name", "column_name", "member",
        normalized_name("member").alias("normalized_name"))
    from pyspark.sql import Window
    w = Window.partitionBy("table_name", "column_name", "normalized_name")
    return named.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


def household_totals_consistency(composition: DataFrame, reference_person: DataFrame,
                                  accommodation: DataFrame) -> DataFrame:
    """Small-area census years where the three cubes' household totals disagree.

    The three total cells and each cube's area-years are stacked and
    grouped once by area and year -- no joins.
    """
    comp = latest_values(slice_cube(composition, {
        "statistic_label": L.HOUSEHOLDS_BY_COMPOSITION,
        "composition_of_private_household": L.ALL_COMPOSITIONS}), list(COMPOSITION_CELL))
    ref = latest_values(slice_cube(reference_person, {
        "statistic_label": L.HOUSEHOLDS_BY_REFERENCE_PERSON,
        "age_group_of_reference_person": L.ALL_AGES,
        "marital_status_of_reference_person": L.ALL_MARITAL_STATES,
        "sex_of_reference_person": L.ALL_REFERENCE_PERSONS}), list(REFERENCE_PERSON_CELL))
    acc = latest_values(slice_cube(accommodation, {
        "type_of_private_accommodation": L.ALL_ACCOMMODATION,
        "type_of_family_unit": L.ALL_FAMILY_UNITS,
        "nature_of_occupancy": L.ALL_OCCUPANCIES}), list(ACCOMMODATION_CELL))

    def tagged(df: DataFrame, tag: str, with_value: bool) -> DataFrame:
        value = F.col("value") if with_value else F.lit(None).cast("double")
        return df.select("area_id", "census_year", F.lit(tag).alias("_src"),
                         value.alias("value"))

    area_years = [tagged(d.select("area_id", "census_year").distinct(), "any", False)
                  for d in (composition, reference_person, accommodation)]
    stacked = tagged(comp, "c", True).unionByName(tagged(ref, "r", True)).unionByName(
        tagged(acc, "a", True))
    for part in area_years:
        stacked = stacked.unionByName(part)
    src = F.col("_src")
    totals = stacked.groupBy("area_id", "census_year").agg(
        F.max(F.when(src == "c", F.col("value"))).alias("composition_households"),
        F.max(F.when(src == "r", F.col("value"))).alias("reference_person_households"),
        F.max(F.when(src == "a", F.col("value"))).alias("accommodation_households"))
    c, r, a = (F.col("composition_households"), F.col("reference_person_households"),
               F.col("accommodation_households"))
    agree = c.isNotNull() & r.isNotNull() & a.isNotNull() & (c == r) & (r == a)
    return totals.where(~agree)


def age_subtotal_check(reference_person: DataFrame) -> DataFrame:
    """Cells whose all-ages total differs from the sum of their age bands, per area."""
    keys = ["statistic_label", "census_year", "area_id", "marital_status_of_reference_person",
            "sex_of_reference_person"]
    # Both steps group all cells, so their labels are numbered.
    rows, members = number_members(
        reference_person.select(*REFERENCE_PERSON_CELL, "value", "published_at"),
        _line=[c for c in keys if c not in ("census_year", "area_id")])
    cells = latest_values(rows, ["_line", "census_year", "area_id", AGE])
    is_total = F.col(AGE) == L.ALL_AGES
    sums = cells.groupBy("_line", "census_year", "area_id").agg(
        F.max(F.when(is_total, F.col("value"))).alias("total"),
        F.sum(F.when(~is_total, F.col("value"))).alias("bands_sum"))
    t, b = F.col("total"), F.col("bands_sum")
    wrong = sums.where(~(t.isNotNull() & b.isNotNull() & (t == b)))
    return restore_members(wrong, members).select(*keys, "total", "bands_sum", (t - b).alias("difference"))


def rollup_to_county(reference_person: DataFrame) -> DataFrame:
    """Reference-person cube summed from small areas to counties, every member kept."""
    rows, members = _numbered(
        reference_person.select(*REFERENCE_PERSON_CELL, "county_and_city", "value", "published_at"))
    cells = latest_values(rows, ["_labels", "_county", "census_year", "area_id"])
    keys = ["county_and_city", "census_year", "statistic_label",
            "age_group_of_reference_person", "marital_status_of_reference_person",
            "sex_of_reference_person"]
    sums = cells.groupBy("_labels", "_county", "census_year").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("areas"))
    return restore_members(sums, members).select(*keys, "value", "areas")


def area_register(cubes: Mapping[str, DataFrame]) -> DataFrame:
    """One row per small area: code, name, county, years present, cubes, conflicts.

    Each cube is first reduced to its distinct area attributes per year
    (a map-side combine), then the four are stacked and grouped by area.
    """
    parts = []
    for i, (name, df) in enumerate(cubes.items()):
        code = F.col("area_code") if "area_code" in df.columns else F.lit(None).cast("string")
        label = ("area_name" if "area_name" in df.columns else
                 "electoral_divisions" if "electoral_divisions" in df.columns else None)
        area_name = F.col(label) if label else F.lit(None).cast("string")
        parts.append(df.select("area_id", code.alias("area_code"), area_name.alias("area_name"),
                               "county_and_city", "census_year",
                               F.lit(1 << i).alias("_cube")).distinct())
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    # String min/max would force a sort-based aggregation; the sets of an
    # area's attribute values are tiny, so hash-based set aggregation is used.
    grouped = stacked.groupBy("area_id").agg(
        F.collect_set("area_code").alias("_codes"), F.collect_set("area_name").alias("_names"),
        F.collect_set("county_and_city").alias("_counties"),
        F.min("census_year").alias("first_year"), F.max("census_year").alias("last_year"),
        F.bit_or("_cube").alias("_cubes"))
    conflicting = ((F.size("_codes") > 1) | (F.size("_names") > 1) | (F.size("_counties") > 1))
    return grouped.select(
        "area_id", F.array_min("_codes").alias("area_code"),
        F.array_min("_names").alias("area_name"),
        F.array_min("_counties").alias("county_and_city"), "first_year", "last_year",
        F.bit_count("_cubes").cast("bigint").alias("cubes"), conflicting.alias("conflicting"))


def late_area_deliveries(cubes: Mapping[str, DataFrame], grace_hours: int = 24) -> DataFrame:
    """Area-years first delivered more than ``grace_hours`` after their cube's release."""
    parts = []
    for name, df in cubes.items():
        first = df.groupBy("area_id", "census_year").agg(
            F.min("published_at").alias("first_published_at"))
        # The release of a year is its earliest publication; it comes from a
        # two-column scan, so the size-checked broadcast side is cheap to build.
        release = df.groupBy("census_year").agg(F.min("published_at").alias("release_at"))
        parts.append(first.join(release, "census_year").select(
            F.lit(name).alias("table_name"), "area_id", "census_year", "release_at",
            "first_published_at"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    late_micros = F.unix_micros("first_published_at") - F.unix_micros("release_at")
    return (out.where(late_micros > F.lit(grace_hours * 3600 * 1_000_000))
            .withColumn("days_late", F.floor(late_micros / F.lit(86_400_000_000)).cast("bigint")))


# ------------------------------------------------------------ reference SQL

def _bad_label_sql(columns, codes=CODE_COLUMNS) -> str:
    parts = []
    for c in columns:
        p = f"(regexp_matches({c}, '^\\s|\\s$') OR contains({c}, '  ')"
        if c not in codes:
            p += f" OR (regexp_matches({c}, '\\p{{L}}') AND NOT regexp_matches({c}, '\\p{{Ll}}'))"
        parts.append(f"coalesce({p}), FALSE)")
    return " OR ".join(parts)


_RP_STRINGS = ("statistic", "statistic_label", "area_code", "county_and_city",
               "age_group_of_reference_person", "marital_status_of_reference_person",
               "sex_of_reference_person", "unit")

VALIDATE_CUBE_ROWS_SQL = f"""
SELECT * EXCLUDE (n), CASE WHEN n > 1 THEN 'duplicate'
  WHEN {_bad_label_sql(_RP_STRINGS)} THEN 'bad_label'
  WHEN value IS NULL THEN 'null_value' WHEN value < 0 THEN 'negative_value' ELSE 'valid' END
  AS status
FROM (SELECT *, row_number() OVER (PARTITION BY statistic, statistic_label, census_year, area_id,
        area_code, county_and_city, age_group_of_reference_person,
        marital_status_of_reference_person, sex_of_reference_person, unit, value, published_at)
        AS n FROM hh_reference_person)
"""


def _summary_sql(table: str, year: str, cell_keys: str | None) -> str:
    revised = (f"(SELECT count(*) FROM (SELECT {cell_keys} FROM {table} GROUP BY ALL "
               f"HAVING count(DISTINCT published_at) > 1))" if cell_keys else "NULL")
    return (f"SELECT '{table}' AS table_name, count(*) AS rows, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows, "
            f"count(*) FILTER (WHERE value IS NULL) AS null_values, "
            f"{revised}::BIGINT AS revised_cells, min({year}) AS first_year, "
            f"max({year}) AS last_year FROM {table}")


def _keys(table: str) -> str:
    from hearth.plans.households import TABLE_COLUMNS
    return ", ".join(c for c in TABLE_COLUMNS[table]
                     if c not in ("value", "unit", "published_at"))


CUBE_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    [_summary_sql(t, "census_year", _keys(t)) for t in
     ("hh_reference_person", "hh_composition", "hh_accommodation", "housing_stock_areas")]
    + [_summary_sql("population_change", "year", None),
       _summary_sql("migration_flows", "year", None),
       _summary_sql("population_projection", "year", None),
       _summary_sql("legacy_households", "censusyear", None)])

_STRING_COLUMNS = {
    "hh_reference_person": _RP_STRINGS,
    "hh_composition": ("statistic", "statistic_label", "area_code", "area_name",
                       "county_and_city", "composition_of_private_household", "unit"),
    "hh_accommodation": ("statistic", "statistic_label", "area_code", "county_and_city",
                         "type_of_private_accommodation", "type_of_family_unit",
                         "nature_of_occupancy", "unit"),
    "housing_stock_areas": ("statistic", "statistic_label", "electoral_divisions",
                            "county_and_city", "housing_stock", "unit"),
    "population_change": ("statistic_label", "component"),
    "migration_flows": ("statistic_label", "age_group", "sex", "inward_or_outward_flow"),
    "population_projection": ("statistic_label", "age_group", "sex", "criteria_for_projection"),
    "legacy_households": ("statistic_label", "province_county_or_city", "type_of_household"),
}

DIMENSION_MEMBERS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS member, count(*) AS rows "
    f"FROM {t} GROUP BY {c}" for t, cols in _STRING_COLUMNS.items() for c in cols)

LABEL_COLUMN_NAMES_SQL = f"""
WITH m AS (SELECT table_name, column_name, member,
                  lower(regexp_replace(member, '[^\\p{{L}}\\p{{N}}]+', '_', 'g')) AS normalized_name
           FROM ({DIMENSION_MEMBERS_SQL}) WHERE member IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY table_name, column_name, normalized_name) > 1 AS collides
FROM m
"""


def _latest(table: str, where: str) -> str:
    return (f"SELECT * FROM {table} WHERE {where} QUALIFY row_number() OVER (PARTITION BY "
            f"{_keys(table)} ORDER BY published_at DESC, value DESC NULLS LAST) = 1")


HOUSEHOLD_TOTALS_CONSISTENCY_SQL = f"""
WITH ay AS (SELECT area_id, census_year FROM hh_composition UNION
            SELECT area_id, census_year FROM hh_reference_person UNION
            SELECT area_id, census_year FROM hh_accommodation),
c AS (SELECT area_id, census_year, max(value) AS v FROM ({_latest('hh_composition',
      "statistic_label = 'Total households' AND "
      "composition_of_private_household = 'Total private households'")}) GROUP BY ALL),
r AS (SELECT area_id, census_year, max(value) AS v FROM ({_latest('hh_reference_person',
      "statistic_label = 'Total private households' AND age_group_of_reference_person = "
      "'All ages' AND marital_status_of_reference_person = 'All marital status' AND "
      "sex_of_reference_person = 'All reference persons'")}) GROUP BY ALL),
a AS (SELECT area_id, census_year, max(value) AS v FROM ({_latest('hh_accommodation',
      "type_of_private_accommodation = 'All households' AND type_of_family_unit = "
      "'All family units' AND nature_of_occupancy = 'All types of occupancy'")}) GROUP BY ALL)
SELECT area_id, census_year, c.v AS composition_households,
       r.v AS reference_person_households, a.v AS accommodation_households
FROM ay LEFT JOIN c USING (area_id, census_year) LEFT JOIN r USING (area_id, census_year)
     LEFT JOIN a USING (area_id, census_year)
WHERE NOT coalesce(c.v = r.v AND r.v = a.v, FALSE)
"""

AGE_SUBTOTAL_CHECK_SQL = f"""
WITH cells AS ({_latest('hh_reference_person', 'TRUE')}),
s AS (SELECT statistic_label, census_year, area_id, marital_status_of_reference_person,
             sex_of_reference_person,
             max(value) FILTER (WHERE age_group_of_reference_person = 'All ages') AS total,
             sum(value) FILTER (WHERE age_group_of_reference_person <> 'All ages') AS bands_sum
      FROM cells GROUP BY ALL)
SELECT *, total - bands_sum AS difference FROM s
WHERE NOT coalesce(total = bands_sum, FALSE)
"""

ROLLUP_REFERENCE_PERSON_TO_COUNTY_SQL = f"""
SELECT county_and_city, census_year, statistic_label, age_group_of_reference_person,
       marital_status_of_reference_person, sex_of_reference_person, sum(value) AS value,
       count(DISTINCT area_id) AS areas
FROM ({_latest('hh_reference_person', 'TRUE')}) GROUP BY ALL
"""

AREA_REGISTER_SQL = """
WITH u AS (
  SELECT area_id, area_code, NULL AS area_name, county_and_city, census_year, 1 AS cube
    FROM hh_reference_person
  UNION ALL SELECT area_id, area_code, area_name, county_and_city, census_year, 2
    FROM hh_composition
  UNION ALL SELECT area_id, area_code, NULL, county_and_city, census_year, 3
    FROM hh_accommodation
  UNION ALL SELECT area_id, NULL, electoral_divisions, county_and_city, census_year, 4
    FROM housing_stock_areas)
SELECT area_id, min(area_code) AS area_code, min(area_name) AS area_name,
       min(county_and_city) AS county_and_city, min(census_year) AS first_year,
       max(census_year) AS last_year, count(DISTINCT cube) AS cubes,
       count(DISTINCT area_code) > 1 OR count(DISTINCT area_name) > 1
         OR count(DISTINCT county_and_city) > 1 AS conflicting
FROM u GROUP BY area_id
"""

LATE_AREA_DELIVERIES_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, area_id, census_year, release_at, first_published_at,
       CAST(floor((epoch_us(first_published_at) - epoch_us(release_at)) / 86400000000) AS BIGINT)
         AS days_late
FROM (SELECT area_id, census_year, min(published_at) AS first_published_at FROM {t}
      GROUP BY ALL) f
JOIN (SELECT census_year, min(published_at) AS release_at FROM {t} GROUP BY ALL) r
  USING (census_year)
WHERE epoch_us(first_published_at) - epoch_us(release_at) > 86400000000""" for t in
    ("hh_reference_person", "hh_composition", "hh_accommodation", "housing_stock_areas"))
