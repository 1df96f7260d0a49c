"""Approximate statistics for sizing and distribution checks.

Sketch-based aggregates (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``) merge partial
results map-side, so a county holding a large share of all rows costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_areas_by_county(cube: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of distinct small areas per county."""
    return cube.groupBy("county_and_city").agg(
        F.approx_count_distinct("area_id", relative_sd).cast("double").alias("areas_estimate"))


def approx_quantiles(df: DataFrame, keys, value: str, quantiles: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per key (rank error about 1/accuracy of n)."""
    probs = list(quantiles.values())
    q = F.percentile_approx(value, probs, accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(q.alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(name)
                               for i, name in enumerate(quantiles)])
