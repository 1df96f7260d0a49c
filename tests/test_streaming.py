"""Streams over landed files: restarts lose and double nothing; late older rows
never overwrite newer ones; maintained reports equal their batch versions."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from hearth.plans import households as hh
from hearth.plans.revisions import COMPOSITION_CELL
from hearth.sources.revised import add_revisions, current_cells
from hearth.sources.tables import DECLARED, read_source
from hearth.streaming import streams as sm
from tests.conftest import same_rows


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` separate landed files, one write per file."""
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/landing_{i}")
    return [f"{folder}/landing_{i}" for i in range(parts)]


def test_ingest_survives_restart_without_loss_or_doubles(spark, data_root):
    source = read_source(spark, f"{data_root}/sf0.001", "hh_reference_person")
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    landing = f"{work}/landing"
    folders = _land(source, work, 3)
    schema = DECLARED["hh_reference_person"]
    # First run sees the first landed file only.
    spark.read.parquet(folders[0]).write.parquet(f"{landing}/f0")
    first = sm.append_to_table(sm.landed_files(spark, landing, schema, recursive=True),
                               f"{work}/table",
                               f"{work}/checkpoint")
    first.awaitTermination()
    # Restart after two more files landed; the first is not read again.
    spark.read.parquet(folders[1]).write.parquet(f"{landing}/f1")
    spark.read.parquet(folders[2]).write.parquet(f"{landing}/f2")
    second = sm.append_to_table(sm.landed_files(spark, landing, schema, max_files_per_trigger=1,
                                                recursive=True),
                                f"{work}/table", f"{work}/checkpoint")
    second.awaitTermination()
    got = spark.read.schema(schema).parquet(f"{work}/table").collect()
    ok, why = same_rows([tuple(r) for r in got], [tuple(r) for r in source.collect()])
    assert ok, why


def test_streaming_upsert_keeps_newest_whatever_the_arrival_order(spark, data_root):
    source = read_source(spark, f"{data_root}/sf0.001", "hh_composition")
    work = tempfile.mkdtemp(prefix="stream-cells-")
    # Newest rows land first, oldest last.
    newest_first = source.orderBy(F.col("published_at").desc())
    newest_first.coalesce(1).write.parquet(f"{work}/staging")
    staged = spark.read.parquet(f"{work}/staging")
    cut = staged.agg(F.expr("percentile_approx(unix_micros(published_at), 0.5)")).first()[0]
    staged.where(F.expr(f"unix_micros(published_at) >= {cut}")).write.parquet(f"{work}/in/a")
    stream = sm.landed_files(spark, f"{work}/in", DECLARED["hh_composition"], recursive=True)
    keys = list(COMPOSITION_CELL)
    sm.upsert_cells(stream, f"{work}/cells", keys, f"{work}/cp").awaitTermination()
    staged.where(F.expr(f"unix_micros(published_at) < {cut}")).write.parquet(f"{work}/in/b")
    stream = sm.landed_files(spark, f"{work}/in", DECLARED["hh_composition"], recursive=True)
    sm.upsert_cells(stream, f"{work}/cells", keys, f"{work}/cp").awaitTermination()
    got = current_cells(spark, f"{work}/cells", keys).select(*source.columns).collect()
    want = source.withColumn("_r", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy(*keys).orderBy(
            F.col("published_at").desc(), F.col("value").desc_nulls_last()))
    ).where("_r = 1").drop("_r").collect()
    ok, why = same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    assert ok, why


def test_replayed_batch_changes_nothing(spark, data_root):
    source = read_source(spark, f"{data_root}/sf0.001", "hh_composition")
    work = tempfile.mkdtemp(prefix="cells-")
    keys = list(COMPOSITION_CELL)
    add_revisions(source, f"{work}/cells", keys, 1)
    once = current_cells(spark, f"{work}/cells", keys).collect()
    add_revisions(source, f"{work}/cells", keys, 1)
    add_revisions(source, f"{work}/cells", keys, 2)
    twice = current_cells(spark, f"{work}/cells", keys).collect()
    ok, why = same_rows([tuple(r) for r in once], [tuple(r) for r in twice])
    assert ok, why


def test_maintained_headship_equals_batch_report(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    source = read_source(spark, data_dir, "hh_reference_person")
    work = tempfile.mkdtemp(prefix="stream-headship-")
    _land(source, f"{work}/in", 2)
    stream = sm.landed_files(spark, f"{work}/in", DECLARED["hh_reference_person"],
                             max_files_per_trigger=1, recursive=True)
    sm.maintain_report(stream, f"{work}/cells", list(hh.REFERENCE_PERSON_CELL),
                       hh.headship_rates, f"{work}/result", f"{work}/cp").awaitTermination()
    got = sm.latest_snapshot(spark, f"{work}/result").collect()
    want = hh.headship_rates(source).collect()
    ok, why = same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    assert ok, why


def test_incremental_sums_over_many_batches_and_a_replay(spark, data_root):
    from hearth.streaming import incremental as inc

    data_dir = f"{data_root}/sf0.001"
    source = read_source(spark, data_dir, "hh_reference_person").where(
        (F.col(hh.MARITAL) == "All marital status")
        & (F.col(hh.SEX) == "All reference persons"))
    work = tempfile.mkdtemp(prefix="stream-sums-")
    # Newest publications land first, so later batches carry older rows.
    ordered = source.withColumn("_k", F.ntile(4).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(
            F.col("published_at").desc(), "area_id")))
    for part in range(1, 5):
        ordered.where(F.col("_k") == part).drop("_k").coalesce(1).write.parquet(
            f"{work}/in/part{part}")
    keys = list(hh.REFERENCE_PERSON_CELL)
    groups = ["census_year", hh.AGE, "statistic_label"]

    def run(checkpoint):
        stream = sm.landed_files(spark, f"{work}/in", DECLARED["hh_reference_person"],
                                 max_files_per_trigger=1, recursive=True)
        inc.maintain_sums(stream, f"{work}/state", keys, groups, checkpoint).awaitTermination()
        paired = inc.pair_sums(inc.current_sums(spark, f"{work}/state"),
                               ["census_year", hh.AGE], "statistic_label",
                               {"households": "Total private households",
                                "persons": "All persons in private households"})
        return paired.select("census_year", hh.AGE,
                             F.try_divide("households", "persons").alias("r")).collect()

    want = [tuple(r) for r in hh.headship_rates(source).collect()]
    ok, why = same_rows([tuple(r) for r in run(f"{work}/cp1")], want)
    assert ok, why
    assert spark.read.parquet(f"{work}/state/changes").select("batch_id").distinct().count() == 4
    ok, why = same_rows([tuple(r) for r in run(f"{work}/cp2")], want)
    assert ok, why


def test_a_revision_moves_a_cell_to_another_group(spark):
    from hearth.streaming import incremental as inc

    # Made-up cells: (batch, area, county, value, publication time).
    rows = [(0, 1, "a", 5.0, "2024-01-01"), (0, 2, "a", None, "2024-01-01"),
            (1, 1, "b", 7.0, "2024-02-01"), (1, 2, "a", 3.0, "2023-01-01"),
            (1, 3, "b", 1.0, "2024-01-01"), (2, None, "a", 4.0, "2024-01-01"),
            (2, 3, "b", 2.0, "2024-01-01")]
    cells = spark.createDataFrame(
        rows, "batch_id long, area long, county string, value double, published_at string")

    def changes(batch):
        found = inc.batch_changes(cells, batch, ["area"], ["county"])
        return {r[0]: tuple(r)[1:] for r in found.collect()}

    assert changes(0) == {"a": (5.0, 1, 2)}
    assert changes(1) == {"a": (-5.0, -1, -1), "b": (8.0, 2, 2)}
    assert changes(2) == {"a": (4.0, 1, 1), "b": (1.0, 0, 0)}


def test_stored_cells_before_a_batch(spark, data_root):
    source = read_source(spark, f"{data_root}/sf0.001", "hh_composition")
    keys = list(COMPOSITION_CELL)
    early = source.where(F.col("published_at") < F.lit("2024-01-01").cast("timestamp"))
    work = tempfile.mkdtemp(prefix="cells-before-")
    add_revisions(early, f"{work}/cells", keys, 1)
    add_revisions(source, f"{work}/cells", keys, 2)
    before = current_cells(spark, f"{work}/cells", keys, before=2).collect()
    want = current_cells(spark, f"{work}/cells", keys, before=99)
    assert want.count() == source.select(*keys).distinct().count()
    from hearth.operators.cells import latest_rows

    expected = latest_rows(early, keys).collect()
    ok, why = same_rows([tuple(r) for r in before], [tuple(r) for r in expected])
    assert ok, why
