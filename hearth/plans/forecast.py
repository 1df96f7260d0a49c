"""Household-size panel: split, trend, forecast, accuracy, features, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.names import fold_label
from hearth.operators import forecast as fc
from hearth.operators.cube import sort_rows

AREA = "county_and_city"
SIZE = "average_persons_per_household"
FORECAST_YEARS = (2023, 2024, 2025, 2026)


def forecast_split(panel: DataFrame, entity: str = AREA, fraction: float = 0.8,
                   seed: int = 1234) -> DataFrame:
    """Each panel row with its hash ``bucket`` and ``split``."""
    return fc.split_train_test(panel, entity, "census_year", fraction, seed)


def _fitted(panel: DataFrame, entity: str, fraction: float, seed: int,
            by: Sequence[str] = ()) -> DataFrame:
    """The trend's coefficients; sizes outside the training split are hidden from it."""
    split = forecast_split(panel, entity, fraction, seed)
    training = split.withColumn(SIZE, F.when(F.col("split") == "train", F.col(SIZE)))
    return fc.fit_trend(training, entity, "census_year", SIZE, by)


def household_size_trend(panel: DataFrame, entity: str = AREA, fraction: float = 0.8,
                         seed: int = 1234) -> DataFrame:
    """Shared slope over years and each entity's intercept, fitted on the training split."""
    return _fitted(panel, entity, fraction, seed).select(entity, "training_rows", "slope", "intercept")


def forecast_holdout_accuracy(panel: DataFrame, entity: str = AREA, fraction: float = 0.8,
                              seed: int = 1234) -> DataFrame:
    """RMSE and MAE of ``intercept + slope * year`` on the held-out test rows."""
    split = forecast_split(panel, entity, fraction, seed)
    trend = household_size_trend(panel, entity, fraction, seed)
    test = split.where((F.col("split") == "test") & F.col(SIZE).isNotNull())
    scored = test.join(trend, entity, "left").withColumn(
        "_p", F.col("intercept") + F.col("slope") * F.col("census_year"))
    err = F.col("_p") - F.col(SIZE)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"), F.count("_p").alias("scored_rows"),
        F.sqrt(F.avg(F.when(F.col("_p").isNotNull(), err * err))).alias("rmse"),
        F.avg(F.when(F.col("_p").isNotNull(), F.abs(err))).alias("mae"))


def household_size_forecast(panel: DataFrame, entity: str = AREA,
                            years: Sequence[int] = FORECAST_YEARS, fraction: float = 0.8,
                            seed: int = 1234, sort: bool = True,
                            by: Sequence[str] = ()) -> DataFrame:
    """Predicted household size per entity for each of ``years``.

    Fitted on the training split only; NULL for an entity without training
    rows or when the slope is undefined.  Sorted by year, then entity.  With
    ``by``, each group of these keys has its own slope.
    """
    out = fc.predict_periods(_fitted(panel, entity, fraction, seed, by), entity, years, by=by)
    return sort_rows(out, [*by, "census_year", entity]) if sort else out


def county_index(panel: DataFrame, entity: str = AREA) -> DataFrame:
    """Category index and one-hot indicator per entity label, as used as model features."""
    indexer = fc.index_category(panel, entity, "_index")
    counts = panel.groupBy(entity).agg(F.count(F.lit(1)).alias("rows"))
    indexed = indexer.transform(counts)
    encoded = fc.one_hot(indexed, "_index", "_vector").transform(indexed)
    return encoded.select(entity, "rows", F.col("_index").cast("bigint").alias("category_index"),
                          vector_to_array("_vector").alias("one_hot"))


def legacy_label_map(legacy: DataFrame, composition: DataFrame) -> DataFrame:
    """Match older-release area labels to current county labels by folded form.

    A label matches when exactly one current county label has the same
    accent-, case- and spacing-folded form; provinces and ``State`` stay
    unmatched.  Only distinct labels pass through the folding function.
    """
    old = legacy.select(F.col("province_county_or_city").alias("legacy_label")).distinct()
    old = old.withColumn("folded", fold_label("legacy_label"))
    cur = composition.select(F.col(AREA).alias("_label")).distinct()
    cur = cur.withColumn("folded", fold_label("_label")).groupBy("folded").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_label").alias("_label"))
    cur = cur.select("folded", F.when(F.col("_n") == 1, F.col("_label")).alias("matched_county"))
    return old.join(cur, "folded", "left").select("legacy_label", "folded", "matched_county")


def _bucket_sql(entity: str) -> str:
    return (f"CAST(('0x' || substr(md5('1234|' || CAST({entity} AS VARCHAR) || '|' || "
            f"CAST(census_year AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER)")


def forecast_split_sql(panel_sql: str, entity: str = AREA) -> str:
    return f"""
SELECT *, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, {_bucket_sql(entity)} AS bucket FROM ({panel_sql}))
"""


def trend_sql(panel_sql: str, entity: str = AREA) -> str:
    return f"""
WITH s AS ({forecast_split_sql(panel_sql, entity)}),
t AS (SELECT {entity}, census_year::DOUBLE AS x, {SIZE} AS y FROM s
      WHERE split = 'train' AND {SIZE} IS NOT NULL),
m AS (SELECT {entity}, count(*) AS n, avg(x) AS mx, avg(y) AS my FROM t GROUP BY ALL),
k AS (SELECT sum((x - mx) * (y - my)) / NULLIF(sum((x - mx) * (x - mx)), 0) AS slope
      FROM t JOIN m USING ({entity})),
e AS (SELECT DISTINCT {entity} FROM s)
SELECT e.{entity}, coalesce(m.n, 0) AS training_rows, k.slope,
       m.my - k.slope * m.mx AS intercept, m.mx, m.my
FROM e LEFT JOIN m USING ({entity}) CROSS JOIN k
"""


def forecast_sql(panel_sql: str, entity: str = AREA) -> str:
    return f"""
WITH c AS ({trend_sql(panel_sql, entity)})
SELECT y.census_year, c.{entity}, c.my + c.slope * (y.census_year - c.mx) AS prediction
FROM c CROSS JOIN (SELECT unnest([2023, 2024, 2025, 2026])::BIGINT AS census_year) y
"""


def accuracy_sql(panel_sql: str, entity: str = AREA) -> str:
    return f"""
WITH s AS ({forecast_split_sql(panel_sql, entity)}),
c AS ({trend_sql(panel_sql, entity)}),
t AS (SELECT s.{SIZE} AS y, c.intercept + c.slope * s.census_year AS p FROM s
      LEFT JOIN c USING ({entity}) WHERE s.split = 'test' AND s.{SIZE} IS NOT NULL)
SELECT count(*) AS test_rows, count(p) AS scored_rows,
       sqrt(avg((p - y) * (p - y)) FILTER (WHERE p IS NOT NULL)) AS rmse,
       avg(abs(p - y)) FILTER (WHERE p IS NOT NULL) AS mae FROM t
"""


def _panel_sql() -> str:
    from hearth.plans.households import HOUSEHOLD_SIZE_SQL
    return HOUSEHOLD_SIZE_SQL


def _area_panel_sql() -> str:
    from hearth.plans.households import HOUSEHOLD_SIZE_BY_AREA_SQL
    return HOUSEHOLD_SIZE_BY_AREA_SQL


FORECAST_SPLIT_SQL = forecast_split_sql(_panel_sql())
HOUSEHOLD_SIZE_TREND_SQL = (f"SELECT {AREA}, training_rows, slope, intercept FROM "
                            f"({trend_sql(_panel_sql())})")
FORECAST_HOLDOUT_ACCURACY_SQL = accuracy_sql(_panel_sql())
HOUSEHOLD_SIZE_FORECAST_SQL = forecast_sql(_panel_sql()) + " ORDER BY 1, 2"
HOUSEHOLD_SIZE_FORECAST_BY_AREA_SQL = forecast_sql(
    f"SELECT area_id, census_year, {SIZE} FROM ({_area_panel_sql()})", "area_id")
COUNTY_INDEX_SQL = f"""
WITH c AS (SELECT {AREA}, count(*) AS rows FROM ({_panel_sql()}) GROUP BY ALL),
i AS (SELECT *, row_number() OVER (ORDER BY rows DESC, {AREA}) - 1 AS category_index,
             count(*) OVER () AS n FROM c)
SELECT {AREA}, rows, category_index,
       list_transform(range(n - 1),
                      lambda j: CASE WHEN j = category_index THEN 1.0::DOUBLE
                                     ELSE 0.0::DOUBLE END)
         AS one_hot
FROM i
"""
