"""Small areas grouped into types with a similar housing profile."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.session import new_work_dir

INDICATORS = ("persons_per_household", "one_person_share", "young_head_share", "detached_share",
              "rented_share", "vacancy_rate")
MOST_GROUPS = 10
#: Random starts for each number of groups, and for the number chosen.
STARTS, FINAL_STARTS = 4, 16
RUNS_AT_ONCE = 8
#: Each step of a run reports to the driver from every task, so tasks get many areas.
AREAS_PER_TASK = 50_000


def _best_fits(profiles: DataFrame, numbers: list[int], starts: int) -> list:
    """For each number of groups, the best of several runs of k-means; runs go side by side."""
    def fit(run: tuple[int, int]):
        groups, seed = run
        return KMeans(k=groups, seed=seed, maxIter=200, tol=1e-9, featuresCol="profile",
                      predictionCol="group").fit(profiles)

    with ThreadPool(RUNS_AT_ONCE) as pool:
        models = pool.map(inheritable_thread_target(profiles.sparkSession)(fit), [
            (groups, seed) for groups in numbers for seed in range(starts)], chunksize=1)
    return [min(models[i:i + starts], key=lambda model: model.summary.trainingCost)
            for i in range(0, len(models), starts)]


def housing_area_types(profile: DataFrame, path: str | None = None) -> DataFrame:
    """Each area's group and its distance from the group's mean profile.

    ``profile`` has one row per ``area_id`` with the ``INDICATORS``, which are scaled to
    mean 0 and standard deviation 1.  The number of groups is the one whose areas are on
    average clearly nearer to their own group than to the next (the highest silhouette).
    Areas that lack an indicator are in no group and affect none.

    ``path``, a new folder on shared storage, receives two small tables: ``silhouettes``
    per number of groups, and ``groups`` with the mean of each unscaled indicator.
    """
    spark = profile.sparkSession
    path = path or new_work_dir(spark, "area-types")
    complete = profile.select("area_id", *INDICATORS).dropna(subset=list(INDICATORS))
    # One row: the number of areas, and two figures per indicator.
    scale = complete.agg(F.count("*").alias("areas"), *(f(c).alias(f"{name}_{c}") for c in INDICATORS
                           for name, f in (("mean", F.avg), ("spread", F.stddev_pop)))).first()
    scaled = [(F.col(c) - scale[f"mean_{c}"]) / scale[f"spread_{c}"]
              if (scale[f"spread_{c}"] or 0) > 1e-12 else F.lit(0.0) for c in INDICATORS]
    complete.withColumn("scaled", F.array(*scaled)).write.parquet(f"{path}/profiles")
    profiles = spark.read.parquet(f"{path}/profiles").withColumn("profile", array_to_vector("scaled"))
    distinct = profiles.select("scaled").distinct().limit(MOST_GROUPS + 1).count()

    profiles = profiles.coalesce(1 + scale["areas"] // AREAS_PER_TASK).persist()
    try:
        judge = ClusteringEvaluator(featuresCol="profile", predictionCol="group")
        numbers = list(range(2, min(MOST_GROUPS, distinct - 1) + 1))
        silhouettes = [(groups, judge.evaluate(model.transform(profiles))) for groups, model in
                       zip(numbers, _best_fits(profiles, numbers, STARTS), strict=True)]
        spark.createDataFrame(silhouettes, "groups int, silhouette double").write.parquet(
            f"{path}/silhouettes")
        if silhouettes:
            best = max(silhouettes, key=lambda one: one[1])[0]
            grouped = _best_fits(profiles, [best], FINAL_STARTS)[0].transform(profiles)
        else:
            grouped = profiles.withColumn("group", F.lit(0))
        grouped = grouped.withColumn("scaled", vector_to_array("profile")).withColumn(
            "group_id", F.col("group").cast("bigint"))
        means = grouped.groupBy("group_id").agg(
            F.count("*").alias("areas"), *(F.avg(c).alias(c) for c in INDICATORS),
            F.array(*(F.avg(F.get("scaled", F.lit(i))) for i in range(len(INDICATORS)))).alias("center"))
        means.drop("center").write.parquet(f"{path}/groups")
    finally:
        profiles.unpersist()
    squares = F.zip_with("scaled", "center", lambda x, y: (x - y) * (x - y))
    placed = grouped.join(means.select("group_id", "center"), "group_id").select(
        "area_id", "group_id", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda x, y: x + y)).alias("distance"))
    return profile.select("area_id").join(placed, "area_id", "left")
