"""Streaming ingest, cell upserts, maintained reports and a late-revision audit."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearth.operators.cells import latest_rows
from hearth.operators.members import label_columns, number_members, restore_members
from hearth.sources.catalog import path_has_data
from hearth.sources.revised import add_revisions, current_cells, write_batches


def landed_files(spark: SparkSession, folder: str, schema: T.StructType,
                 pattern: str | None = None, max_files_per_trigger: int | None = None,
                 fmt: str = "parquet", recursive: bool = False) -> DataFrame:
    """A stream of the files landing in ``folder`` (optionally matching ``pattern``).

    ``recursive`` also picks up files landed in sub-folders.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def write_attempt(df: DataFrame, path: str, batch_id: int) -> None:
    """Append ``df`` as one attempt of micro-batch ``batch_id`` under ``path``.

    Each attempt gets its own partition, so a replayed batch never rewrites
    or removes what an earlier attempt stored; :func:`one_attempt` reads
    exactly one attempt per batch.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .withColumn("attempt", F.lit(uuid.uuid4().hex))
     .write.mode("append").partitionBy("batch_id", "attempt").parquet(path))


def one_attempt(df: DataFrame) -> DataFrame:
    """Rows of a single attempt per batch (the attempts of a batch hold the same rows)."""
    chosen = df.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return df.join(chosen, ["batch_id", "attempt"]).drop("attempt")


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool,
          interval: str | None) -> StreamingQuery:
    """Start a stream that ends with what has landed now, or goes on every ``interval``."""
    trigger = {"availableNow": True} if available_now else {"processingTime": interval or "1 minute"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def append_to_table(stream: DataFrame, table_path: str, checkpoint: str,
                    available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append every streamed row to a Parquet table, exactly once across restarts."""
    writer = stream.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return start(writer, checkpoint, available_now, interval)


def upsert_cells(stream: DataFrame, store_path: str, keys: Sequence[str], checkpoint: str,
                 after_merge: Callable[[SparkSession, int], None] | None = None,
                 available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Add each micro-batch to a stored cube (see :mod:`hearth.sources.revised`).

    An older row arriving late never overwrites a newer one, because readers
    take the latest-published row per cell whatever the arrival order.
    ``after_merge(spark, batch_id)`` runs after each batch, for example to
    refresh a report built on the cube.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        add_revisions(batch, store_path, keys, batch_id)
        if after_merge is not None:
            after_merge(batch.sparkSession, batch_id)

    return start(stream.writeStream.foreachBatch(merge_batch), checkpoint, available_now, interval)


def maintain_report(stream: DataFrame, store_path: str, keys: Sequence[str],
                    report: Callable[[DataFrame], DataFrame], result_path: str,
                    checkpoint: str, available_now: bool = True,
                    interval: str | None = None) -> StreamingQuery:
    """Keep ``report(current cells)`` up to date while rows stream in.

    Each micro-batch is added to the stored cube, then the report is
    rebuilt from its current cells and written as the snapshot of
    that batch id; :func:`latest_snapshot` reads the newest one.
    """
    def rebuild(spark: SparkSession, batch_id: int) -> None:
        write_attempt(report(current_cells(spark, store_path, keys)), result_path, batch_id)

    return upsert_cells(stream, store_path, keys, checkpoint, rebuild, available_now,
                        interval)


def latest_snapshot(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest snapshot written by :func:`maintain_report`."""
    snapshots = spark.read.parquet(result_path)
    newest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    latest = snapshots.join(F.broadcast(newest), "batch_id")
    return one_attempt(latest).drop("batch_id")


def audit_late_revisions(stream: DataFrame, store_path: str, audit_path: str,
                         keys: Sequence[str], checkpoint: str, window_days: int = 365,
                         hold_late: bool = True, available_now: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """Log revisions that arrive after their census year's release window closed.

    A row is a revision when its cell already had an earlier publication,
    stored or earlier in the same batch.  The window of a census year opens
    at its release (its earliest publication seen) and closes
    ``window_days`` later.  Late revisions are held back from the maintained
    cells when ``hold_late`` (action 'held_back'), else merged and marked
    'applied_late'; revisions inside the window are 'applied'.  The log is
    written as one attempt per batch (see :func:`one_attempt`).
    """
    keys = list(keys)

    def audit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        releases_path = f"{store_path}_releases"
        batch_release = batch.groupBy("census_year").agg(
            F.min("published_at").alias("release_at"))
        release = batch_release
        if path_has_data(spark, releases_path):
            release = (spark.read.parquet(releases_path).where(F.col("batch_id") < batch_id)
                       .select("census_year", "release_at").unionByName(batch_release)
                       .groupBy("census_year").agg(F.min("release_at").alias("release_at")))
        history = batch.withColumn("_stored", F.lit(False))
        if path_has_data(spark, store_path):
            stored = current_cells(spark, store_path, keys, before=batch_id).select(*batch.columns)
            history = stored.withColumn("_stored", F.lit(True)).unionByName(history)
        # Every row is shuffled, so labels are numbered until rows are written.
        labels = label_columns(history)
        history, members = number_members(history, _cell=[c for c in labels if c in keys],
                                          _about=[c for c in labels if c not in keys])
        cell = [c for c in [*keys, "_cell"] if c in history.columns]
        # Exact repeats are collapsed first (a map-side combine), so a hot
        # group of copies never lands in one window partition.
        history = history.dropDuplicates()
        order = Window.partitionBy(*cell).orderBy(F.col("published_at"),
                                                  F.col("value").asc_nulls_first())
        history = history.withColumns({
            "previous_published_at": F.lag("published_at").over(order),
            "previous_value": F.lag("value").over(order)})
        # One row per census year.
        rows = history.where(~F.col("_stored")).join(F.broadcast(release), "census_year", "left")
        closes = F.col("release_at") + F.expr(f"INTERVAL {int(window_days)} DAYS")
        is_revision = F.col("previous_published_at").isNotNull() & (
            F.col("published_at") > F.col("previous_published_at"))
        late = F.col("published_at") > closes
        action = (F.when(~is_revision, F.lit("first"))
                  .when(late & F.lit(hold_late), F.lit("held_back"))
                  .when(late, F.lit("applied_late")).otherwise(F.lit("applied")))
        logged = rows.withColumns({"window_closes_at": closes, "action": action}).persist()
        try:
            write_attempt(restore_members(logged.where(F.col("action") != "first"), members).select(
                *keys, "published_at", "value", "previous_published_at", "previous_value",
                "release_at", "window_closes_at", "action"), audit_path, batch_id)
            accepted = latest_rows(logged.where(F.col("action") != "held_back").drop("action"), cell)
            write_batches(restore_members(accepted, members).select(
                *batch.columns, F.lit(batch_id).cast("bigint").alias("batch_id")), store_path)
            write_attempt(release, releases_path, batch_id)
        finally:
            logged.unpersist()

    return start(stream.writeStream.foreachBatch(audit), checkpoint, available_now, interval)


# The audit of a table processed in one micro-batch, with the default window
# of 365 days and late revisions held back.
LATE_REVISION_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT * FROM hh_reference_person),
rel AS (SELECT census_year, min(published_at) AS release_at FROM r GROUP BY census_year),
h AS (SELECT statistic_label, census_year, area_id, age_group_of_reference_person,
             marital_status_of_reference_person, sex_of_reference_person, published_at, value,
             lag(published_at) OVER w AS previous_published_at,
             lag(value) OVER w AS previous_value
      FROM r WINDOW w AS (PARTITION BY statistic_label, census_year, area_id,
                                       age_group_of_reference_person,
                                       marital_status_of_reference_person,
                                       sex_of_reference_person
                          ORDER BY published_at, value NULLS FIRST))
SELECT h.*, rel.release_at, rel.release_at + INTERVAL 365 DAY AS window_closes_at,
       CASE WHEN h.published_at > rel.release_at + INTERVAL 365 DAY THEN 'held_back'
            ELSE 'applied' END AS action
FROM h JOIN rel USING (census_year)
WHERE h.previous_published_at IS NOT NULL AND h.published_at > h.previous_published_at
"""
