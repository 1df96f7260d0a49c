"""Mix the sources of a corpus to target weights by weighted fair queueing.

A document's size is its number of words.  The sources share the corpus's total
size by weight, but none gets more than ``MOST_REPEATS`` times its own size;
what is above that goes to the others by weight.

Each source's documents are shuffled and queued, the whole queue up to
``MOST_REPEATS`` times over.  An entry's virtual finish time is the size queued
in its source up to and with it, divided by the source's target.  The entries of
all sources are put in order of finish time and taken until the total budget is
used up, so each source comes within about a document of its target.

A source's entries finish in the order they are queued.  What is taken is
therefore told by one place per source, and documents are never sorted or moved
with their text.

Documents without text have size 0 and are never taken.  Rows with the same id
and text are taken equally often.  Null is a source of its own, the last one.
An empty corpus gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.common import documents, row_key, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
#: Queues and finish times are summed up in slices: bits that number a source's
#: slices, and slices per unit of finish time.
QUEUE_BITS = 12
TIME_SLICES = 4096


def text_size(text: str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _queue_positions(queued: DataFrame) -> DataFrame:
    """Add ``running``: the size queued in the source up to and with each row, ties together.

    Rows are summed inside their slice of the queue and slices by their totals,
    so no task sorts a whole source.
    """
    queued = queued.withColumn("slice", F.shiftright("place", 64 - QUEUE_BITS))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    slices = queued.groupBy("source", "slice").agg(F.sum("size").alias("total")).select(
        F.col("source").alias("_source"), F.col("slice").alias("_slice"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "slice").orderBy("place").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (queued.withColumn("inside", F.sum("size").over(inside))
            .join(slices, F.col("source").eqNullSafe(F.col("_source"))
                  & (F.col("slice") == F.col("_slice")))
            .select("source", "place", "size", (F.col("inside") + F.col("before"))
                    .alias("running")))


def _taken_entries(entries: DataFrame, budget: int) -> DataFrame:
    """The entries that finish first and fit the budget together.

    Finish times are cut into slices.  Whole slices are taken as long as they
    fit; only the entries of the slice in which the budget runs out are sorted.
    """
    moment = F.when(F.col("finish") < 2, F.floor(F.col("finish") * TIME_SLICES)).otherwise(
        2 * TIME_SLICES + F.floor(F.log2(F.greatest(F.col("finish"), F.lit(2.0)) / 2) * 64))
    entries = entries.withColumn("moment", moment)
    running = F.sum("total").over(Window.orderBy("moment"))
    over = (entries.groupBy("moment").agg(F.sum("size").alias("total"))
            .withColumn("running", running).where(F.col("running") > budget)
            .orderBy("moment").first())
    if over is None:
        return entries
    left = budget - (over["running"] - over["total"])
    last = entries.where(F.col("moment") == over["moment"]).withColumn(
        "running", F.sum("size").over(Window.orderBy("finish")))
    return entries.where(F.col("moment") < over["moment"]).unionByName(
        last.where(F.col("running") <= left).drop("running"))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    With sources in order of the size at which they are full, measured by their
    weight, those that fill up are a first part of them; the rest share what is
    left by weight.  The windows hold one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    most = F.col("source_size") * most_repeats
    ordered = (sources
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (place % len(weights) + 1).cast("int")))
               .withColumn("full_at", most / F.col("weight")))
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum(most).over(earlier), F.lit(0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    # The first source that isn't full at its level sets it for all after it; their
    # own levels are no higher.
    levelled = ordered.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level")))
        .over(everything))
    return levelled.select("source", "source_size", F.least(
        most.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _source_plans(docs: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target`` and ``last``.

    ``last`` is the round and place of the source's last entry that is taken.
    """
    queued = stored(docs.select("source", text_size().alias("size"), row_key().alias("place")),
                    "queued")
    sources = stored(source_targets(queued.groupBy("source").agg(
        F.sum("size").alias("source_size")), weights, most_repeats), "targets")
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    known = sources.withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    positions = stored(_queue_positions(queued.where("size > 0")), "positions")
    finish = (F.col("round") * F.col("source_size") + F.col("running")) / F.col("target")
    entries = (positions.join(known, same)
               .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
               .select("source", "place", "size", "round", finish.alias("finish")))
    last = _taken_entries(entries, budget).groupBy("source").agg(
        F.max(F.struct("round", "place")).alias("last"))
    return known.join(last, same, "left").select(
        F.col("_source").alias("source"), "source_size", "target", "last")


def _with_plans(docs: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """Add ``_plan`` of each row's source, and ``_times``: how often the row is taken."""
    plans = stored(_source_plans(docs, weights, most_repeats).select(
        F.struct("*").alias("_plan")), "plans")
    last = F.col("_plan.last")
    times = F.when(text_size() == 0, 0).otherwise(F.coalesce(
        last["round"] + (row_key() <= last["place"]).cast("int"), F.lit(0)))
    return docs.join(plans, F.col("source").eqNullSafe(F.col("_plan.source")), "left").withColumn(
        "_times", times.cast("int"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``times`` to ``docs``.

    ``times`` is how often the mix takes the document, from 0 to ``most_repeats``.
    The columns ``doc_id``, ``text`` and ``source`` are read; columns of ``docs``
    that have an added column's name are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "times")
    return _with_plans(docs, weights, most_repeats).select(
        *docs.columns, text_size().alias("size"), "_plan.source_size", "_plan.target",
        F.col("_times").alias("times"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                    most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken."""
    return (_with_plans(docs, weights, most_repeats).where("_times > 0")
            .withColumn("_times", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*docs.columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's target."""
    return mix_sources(documents(spark, data_dir).select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("times")).alias("taken"))
