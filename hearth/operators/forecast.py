"""Trend models over an entity x period panel.

The model is least squares with one slope over periods shared by every
entity and one intercept per entity (a fixed-effects trend).  It has a
closed form, computed here with distributed aggregations instead of a
solver over one-hot features, so it scales to millions of entities:

    slope      = sum((x - mx)(y - my)) / sum((x - mx)^2)   over training rows
    prediction = my + slope * (x - mx)

where mx and my are each entity's training means.  MLlib feature stages
(``StringIndexer``, ``OneHotEncoder``, ``VectorAssembler``,
``LinearRegression``) are provided for the same features when an explicit
model object is wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.cube import attach_scalars, future_grid


def split_bucket(entity: str, period: str, seed: int = 1234) -> Column:
    """Bucket 0-99 from the md5 of ``'<seed>|<entity>|<period>'``.

    The first 8 hex digits are read as an unsigned integer, modulo 100, so
    the assignment depends only on the row's key -- not on partitioning or
    row order -- and any engine with md5 can repeat it.
    """
    text = F.concat(F.lit(f"{seed}|"), F.col(entity).cast("string"), F.lit("|"),
                    F.col(period).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % 100).cast("int")


def split_train_test(df: DataFrame, entity: str, period: str, fraction: float = 0.8,
                     seed: int = 1234) -> DataFrame:
    """Add ``bucket`` and ``split`` ('train' when bucket < fraction * 100, else 'test')."""
    bucket = split_bucket(entity, period, seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < F.lit(fraction * 100), "train").otherwise("test"))


def fit_trend(panel: DataFrame, entity: str, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct entity of ``panel``: training rows, shared slope, own intercept.

    Rows with NULL ``y`` aren't trained on, but their entities are listed: one
    without training rows gets ``training_rows`` 0 and a NULL intercept (no
    fallback to another entity's level).  The slope is NULL when every entity's
    years are constant.  ``mx`` and ``my`` are the entity's means.

    With ``by``, every group of these keys has a trend of its own: its entities
    share a slope that nothing outside the group affects.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    per_entity = panel.groupBy(*by, entity).agg(
        F.count(ys).alias("training_rows"), F.regr_avgx(ys, xs).alias("mx"),
        F.regr_avgy(ys, xs).alias("my"), F.regr_sxy(ys, xs).alias("_sxy"),
        F.regr_sxx(ys, xs).alias("_sxx"))
    slope = per_entity.groupBy(*by).agg(F.try_divide(F.sum("_sxy"), F.sum("_sxx")).alias("slope"))
    return attach_scalars(per_entity, slope, "slope", by).select(
        *by, entity, "training_rows", "slope",
        (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "mx", "my")


def trend_coefficients(panel: DataFrame, train: DataFrame, entity: str, x: str,
                       y: str) -> DataFrame:
    """:func:`fit_trend` on the rows of ``train``, for every entity of ``panel``."""
    untrained = panel.select(entity, x, F.lit(None).cast(train.schema[y].dataType).alias(y))
    return fit_trend(train.select(entity, x, y).unionByName(untrained), entity, x, y)


def predict_periods(coefficients: DataFrame, entity: str, periods: Sequence[int],
                    period: str = "census_year", by: Sequence[str] = ()) -> DataFrame:
    """``my + slope * (period - mx)`` for every entity and each future period.

    The periods are a short fixed list, so that side of the cross join is
    bounded by the caller's parameter.
    """
    scored = future_grid(coefficients, entity, period, periods, distinct=False)
    prediction = F.col("my") + F.col("slope") * (F.col(period).cast("double") - F.col("mx"))
    return scored.select(*by, period, entity, prediction.alias("prediction"))


# ----------------------------------------------------------------- MLlib stages

def index_category(df: DataFrame, column: str, output: str | None = None,
                   handle_invalid: str = "error"):
    """Fit a ``StringIndexer``: most frequent label first, ties alphabetical.

    With ``handle_invalid='keep'`` an extra index is reserved for labels not
    seen in the fit, which also lengthens any one-hot vector built on it.
    """
    from pyspark.ml.feature import StringIndexer

    return StringIndexer(inputCol=column, outputCol=output or f"{column}_index",
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid).fit(df)


def one_hot(df: DataFrame, column: str, output: str | None = None):
    """Fit a ``OneHotEncoder`` that drops the last level (all zeros)."""
    from pyspark.ml.feature import OneHotEncoder

    return OneHotEncoder(inputCols=[column], outputCols=[output or f"{column}_vector"],
                         dropLast=True).fit(df)


def assemble_features(df: DataFrame, columns: Sequence[str],
                      output: str = "features") -> DataFrame:
    """``VectorAssembler`` of e.g. ``[year, area indicator vector]``; a NULL is an error."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(columns), outputCol=output,
                           handleInvalid="error").transform(df)


def trend_pipeline(entity: str, x: str, y: str):
    """Unfitted MLlib pipeline of the same model: index, one-hot, assemble, regress.

    Suitable when the number of entities is small (the normal-equation
    solver works on a dense matrix of one column per entity).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    return Pipeline(stages=[
        StringIndexer(inputCol=entity, outputCol="_entity_index",
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_entity_index"], outputCols=["_entity_vector"],
                      dropLast=True),
        VectorAssembler(inputCols=[x, "_entity_vector"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=y, regParam=0.0,
                         elasticNetParam=0.0, solver="normal"),
    ])


def score_rows(model, df: DataFrame) -> DataFrame:
    """Apply a fitted model or pipeline; adds ``prediction``."""
    return model.transform(df)
