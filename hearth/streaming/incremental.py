"""Sums over the current cells of a revised cube, kept up to date while rows stream in.

Two tables under one folder are only ever appended to: ``cells`` holds the rows of every
micro-batch, ``changes`` what each micro-batch added to or took from each group's sums.
The sums are the total of all changes.

A batch's changes follow from its own rows and those of earlier batches.  A batch that is
processed again after a failure therefore writes the same rows again, which readers count
once.  The tables belong to the stream's checkpoint: a new one needs a new folder, unless
it gets the same files in the same batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearth.operators.cells import latest_rows
from hearth.streaming.streams import start

MEASURES = ("total", "value_count", "cell_count")


def batch_changes(cells: DataFrame, batch_id: int, cell_keys: Sequence[str],
                  group_keys: Sequence[str]) -> DataFrame:
    """What batch ``batch_id`` of ``cells`` changes in the sums of each group.

    ``total`` is the change of the sum of current values, ``value_count`` of how many
    there are, and ``cell_count`` of how many cells exist.  A cell whose revision
    belongs to another group leaves the old one.
    """
    batch = cells.where(F.col("batch_id") == batch_id).select(
        *(F.col(c).alias(f"_{c}") for c in cell_keys))
    same_cell = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cell_keys))
    # The greatest version is the latest; with equal times the larger value, NULL lowest.
    version = F.struct("published_at", "value", *(c for c in group_keys if c not in cell_keys))
    touched = (cells.where(F.col("batch_id") <= batch_id).join(batch, same_cell, "left_semi")
               .groupBy(*cell_keys).agg(
                   F.max(F.when(F.col("batch_id") < batch_id, version)).alias("old"),
                   F.max(version).alias("new")))
    moves = F.array(*(F.struct(F.lit(sign).alias("sign"), F.col(side).alias("version"))
                      for sign, side in ((-1, "old"), (1, "new"))))
    moved = (touched.where(~F.col("old").eqNullSafe(F.col("new")))
             .select(*cell_keys, F.explode(moves).alias("move"))
             .where("move.version IS NOT NULL").select(*cell_keys, "move.sign", "move.version.*"))
    return moved.groupBy(*group_keys).agg(
        F.sum(F.col("sign") * F.coalesce("value", F.lit(0.0))).alias("total"),
        F.sum(F.col("sign") * F.col("value").isNotNull().cast("int")).alias("value_count"),
        F.sum("sign").alias("cell_count"))


def maintain_sums(stream: DataFrame, path: str, cell_keys: Sequence[str],
                  group_keys: Sequence[str], checkpoint: str, period: str = "census_year",
                  available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep per-group sums of current cell values up to date as rows stream in.

    ``group_keys`` (columns of the rows, e.g. census year, age band and statistic) is the
    grain of the sums.  Earlier rows are read for those values of the cell key ``period``
    only that a batch holds.
    """
    columns = list(dict.fromkeys([*cell_keys, *group_keys, "value", "published_at"]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        (latest_rows(batch.select(*columns), cell_keys)
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy(period, "batch_id").parquet(f"{path}/cells"))
        periods = [row[0] for row in batch.select(period).distinct().collect()]
        if not periods:
            return
        schema = batch.select(*columns).schema.add("batch_id", "long")
        cells = batch.sparkSession.read.schema(schema).parquet(f"{path}/cells").where(
            F.col(period).isin(periods) | F.col(period).isNull())
        (batch_changes(cells, batch_id, cell_keys, group_keys)
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy("batch_id").parquet(f"{path}/changes"))

    return start(stream.writeStream.foreachBatch(apply), checkpoint, available_now, interval)


def current_sums(spark: SparkSession, path: str) -> DataFrame:
    """The maintained sums: ``total``, ``value_count`` and ``cell_count`` per group.

    ``total`` is NULL when a group's cells hold no value, so it follows
    the rule "sums skip NULLs and are NULL when no value is present".
    """
    changes = spark.read.parquet(f"{path}/changes")
    groups = [c for c in changes.columns if c not in (*MEASURES, "batch_id")]
    sums = (changes.dropDuplicates([*groups, "batch_id"]).groupBy(*groups)
            .agg(*(F.sum(c).alias(c) for c in MEASURES)))
    return sums.where(F.col("cell_count") > 0).withColumn(
        "total", F.when(F.col("value_count") > 0, F.col("total")))


def pair_sums(sums: DataFrame, keys: Sequence[str], label: str,
              measures: dict[str, str]) -> DataFrame:
    """Sums of several statistics side by side; keys lacking one are dropped."""
    aggs = []
    for out, member in measures.items():
        hit = F.col(label) == F.lit(member)
        aggs.append(F.max(F.when(hit, F.col("total"))).alias(out))
        aggs.append(F.max(F.when(hit, F.lit(1))).alias(f"_{out}"))
    paired = sums.groupBy(*keys).agg(*aggs)
    for out in measures:
        paired = paired.where(F.col(f"_{out}").isNotNull()).drop(f"_{out}")
    return paired
