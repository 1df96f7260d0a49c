"""A stored household-size model, and the scoring of a new census with it.

The model has one slope over the years for all areas and a level per area.  Taking each
area's means off both sides leaves a regression on a single feature, whatever the number
of areas; it is fitted and stored as a pipeline of MLlib, with the means in a table beside
it.  Scoring reads both and fits nothing, so a later session gives the same predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.forecast import score_rows
from hearth.plans.forecast import SIZE

ENTITY, YEAR = "area_id", "census_year"


def train_size_model(panel: DataFrame, path: str) -> None:
    """Fit on all rows of ``panel`` with a household size, and store the model in ``path``.

    Areas without such rows aren't known to the model.  If no area has two different
    years, there is no slope and the model predicts nothing.
    """
    known = panel.where(F.col(SIZE).isNotNull()).select(ENTITY, YEAR, SIZE)
    means = known.groupBy(ENTITY).agg(F.avg(YEAR).alias("mean_year"), F.avg(SIZE).alias("mean_size"),
                                      (F.min(YEAR) < F.max(YEAR)).alias("moves"))
    means.write.parquet(f"{path}/areas")
    means = panel.sparkSession.read.parquet(f"{path}/areas").where("moves")
    if means.isEmpty():
        return
    centred = known.join(means, ENTITY).select((F.col(YEAR) - F.col("mean_year")).alias("years"),
                                               (F.col(SIZE) - F.col("mean_size")).alias("size"))
    Pipeline(stages=[
        VectorAssembler(inputCols=["years"], outputCol="features"),
        LinearRegression(labelCol="size", fitIntercept=False, regParam=0.0, solver="normal"),
    ]).fit(centred).save(f"{path}/slope")


def score_census(panel: DataFrame, path: str) -> DataFrame:
    """``panel`` with what the stored model predicts and how far each area departs from it."""
    spark = panel.sparkSession
    areas = spark.read.parquet(f"{path}/areas")
    scored = panel.join(areas.select(ENTITY, "mean_year", "mean_size"), ENTITY, "left")
    if areas.where("moves").isEmpty():
        return scored.withColumns({c: F.lit(None).cast("double") for c in ("prediction", "departure")}).drop(
            "mean_year", "mean_size")
    years = F.coalesce(F.col(YEAR) - F.col("mean_year"), F.lit(0.0))
    scored = score_rows(PipelineModel.load(f"{path}/slope"), scored.withColumn("years", years))
    return (scored.withColumn("prediction", F.col("mean_size") + F.col("prediction"))
            .withColumn("departure", F.col(SIZE) - F.col("prediction"))
            .drop("mean_year", "mean_size", "years", "features"))
