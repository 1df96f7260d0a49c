"""A stored cube whose revisions are appended, batch by batch.

The cube is one Parquet table partitioned by ``batch_id``.  Adding a batch writes that
batch only; readers take each cell's latest-published row.  So the order in which batches
land doesn't matter, and one that is added again after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.cells import latest_rows


def add_revisions(rows: DataFrame, path: str, keys: Sequence[str],
                  batch_id: int | None = None) -> None:
    """Append the latest row per cell of a batch.

    Without ``batch_id``, the column of that name tells several batches apart.
    """
    if batch_id is not None:
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    # With the batch first, rows come out in the order in which they are written.
    write_batches(latest_rows(rows, ["batch_id", *keys]), path)


def write_batches(cells: DataFrame, path: str) -> None:
    """Append rows that are the latest of their cell in their batch."""
    cells.write.mode("append").partitionBy("batch_id").parquet(path)


def current_cells(spark: SparkSession, path: str, keys: Sequence[str],
                  before: int | None = None) -> DataFrame:
    """Each cell's latest-published row (ties: larger value, NULL lowest).

    ``before`` gives the state that batches with a smaller id led to.
    """
    rows = spark.read.parquet(path)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    return latest_rows(rows.drop("batch_id"), keys)
