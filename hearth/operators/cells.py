"""Cells of a revised cube and their current values.

Statistics offices republish cells: a later row with the same dimension
members replaces an earlier one.  A *cell* is therefore a row without its
value, unit and publication time; its current value is the one of its
latest-published row (ties: the larger value, NULL lowest), so exact
repeats count once.

Two physical strategies are offered:

* :func:`latest_values` keeps only key columns and the value and runs as
  one hash aggregation with a map-side combine, with no sort at all;
* :func:`latest_rows` keeps every column of the winning row: the first one
  of its cell, once the rows are dealt out by cell and sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.members import label_columns, number_members, restore_members

NON_KEY_COLUMNS = ("value", "unit", "published_at")


def cell_keys(df: DataFrame, exclude: Sequence[str] = NON_KEY_COLUMNS) -> list[str]:
    """Columns that identify a cell: everything but value, unit and publication time."""
    return [c for c in df.columns if c not in exclude]


def first_values(df: DataFrame, keys: Sequence[str] | None = None, *, value: str = "value",
                 published: str = "published_at") -> DataFrame:
    """One row per cell with the value of its earliest publication (as first released).

    Rows sharing the earliest time count once with their largest value
    (NULL lowest); like :func:`latest_values` the aggregation combines map-side.
    """
    keys = list(keys) if keys is not None else cell_keys(df)
    per_time = df.groupBy(*keys, published).agg(F.max(value).alias(value))
    return per_time.groupBy(*keys).agg(F.min_by(value, published).alias(value),
                                       F.min(published).alias(published))


def latest_values(df: DataFrame, keys: Sequence[str] | None = None, *,
                  exact_ties: bool = False, value: str = "value",
                  published: str = "published_at") -> DataFrame:
    """One row per cell: the key columns, its current ``value`` and ``published``.

    The published cubes promise that rows equal in a cell's keys and its
    publication time are copies, so a single ``max_by(value, published)``
    aggregation is exact.  It combines map-side, so copies and revisions of
    even a very hot cell shrink before the shuffle.  ``exact_ties=True``
    first keeps the largest value per publication time (NULL lowest), for
    sources without that promise, at the cost of a second exchange.
    """
    keys = list(keys) if keys is not None else cell_keys(df)
    source = df.select(*keys, value, published)
    if exact_ties:
        source = source.groupBy(*keys, published).agg(F.max(value).alias(value))
    return source.groupBy(*keys).agg(F.max_by(value, published).alias(value),
                                     F.max(published).alias(published))


def latest_rows(df: DataFrame, keys: Sequence[str], *, value: str = "value",
                published: str = "published_at") -> DataFrame:
    """Every column of each cell's latest-published row (ties: larger value, NULL last).

    Rows are dealt out by cell before anything is sorted.  A cube's files
    hold millions of rows in a few megabytes, so sorting what one task scans
    would take memory that grows with the files.  Labels are numbered
    meanwhile, because whole rows are shuffled and sorted.
    """
    labels = label_columns(df)
    rows, members = number_members(df, _cell=[c for c in labels if c in keys],
                                   _about=[c for c in labels if c not in keys])
    order = Window.partitionBy(*(c for c in [*keys, "_cell"] if c in rows.columns)).orderBy(
        F.col(published).desc(), F.col(value).desc_nulls_last())
    # For a filter on row_number, Spark would also sort before the shuffle.
    latest = (rows.withColumn("_later", F.lag(F.lit(True)).over(order))
              .where(F.col("_later").isNull()).drop("_later"))
    return restore_members(latest, members).select(*df.columns)


def as_of(df: DataFrame, moment: datetime, keys: Sequence[str], *,
          published: str = "published_at") -> DataFrame:
    """The cube as it stood at ``moment``: rows published up to it, latest per cell.

    ``moment`` should be timezone-aware; the filter is pushed to the scan.
    """
    return latest_rows(df.where(F.col(published) <= F.lit(moment)), keys, published=published)


def revision_log(df: DataFrame, keys: Sequence[str], *, value: str = "value",
                 published: str = "published_at") -> DataFrame:
    """Cells published at two or more distinct times, with first and latest values.

    Rows sharing one time count as one version holding their largest value
    (NULL lowest).  ``change`` is ``latest_value - first_value``.
    """
    per_time = df.groupBy(*keys, published).agg(F.max(value).alias(value))
    versions = per_time.groupBy(*keys).agg(
        F.min(published).alias("first_published_at"),
        F.min_by(value, published).alias("first_value"),
        F.max(published).alias("latest_published_at"),
        F.max_by(value, published).alias("latest_value"),
        F.count(F.lit(1)).alias("versions"))
    return (versions.where(F.col("versions") >= 2)
            .withColumn("change", F.col("latest_value") - F.col("first_value")))
