"""Find benchmark passages in documents by winnowed fingerprints.

Texts are compared as sequences of words: runs of letters, digits and any
character beyond ASCII, with A-Z in lower case.  A window is ``WINDOW``
consecutive words of a benchmark item, or all words of a shorter item.  A word
of a document that lies in any occurrence of a window is hit.

Winnowing keeps, of every stretch as long as a window, the smallest hash of its
short word sequences.  A document and an item that share a window share the
whole stretch and so its smallest hash: no shared window is missed, while only a
part of all hashes is looked up.  Around each fingerprint found, the document's
own windows are then compared word by word with the benchmark's.

Null and word-less texts have no words and no hits.  Items without an id count
for hits but aren't listed.  Repeated documents each get their own row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import documents, row_key, stored
from hearth.sources.tables import read_source

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark fingerprints up to this number (8 bytes each) are sent to all tasks.
MOST_BROADCAST = 2_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str = "text") -> Column:
    """The words of a text, in order; empty for null."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, SEPARATORS), lambda word: word != "")


def _short(window: int) -> int:
    """Words of the short sequences whose hashes are compared in a window."""
    return max(1, window // 2)


def _runs(array: Column, length: int, join: Callable[[Column, Column], Column]) -> Column:
    """One value for every run of ``length`` elements.

    Runs are joined from two shorter ones, so each element takes part in a
    logarithmic number of steps.  An array shorter than a run gives an empty one.
    """
    if length == 1:
        return array
    half = 1 << ((length - 1).bit_length() - 1)
    step = length - half
    left = lambda x: F.greatest(F.size(x) - step, F.lit(0))
    # The lambda binds the shorter runs, which are then computed once and not per use.
    return F.get(F.transform(F.array(_runs(array, half, join)), lambda x: F.zip_with(
        F.slice(x, F.lit(1), left(x)), F.slice(x, F.lit(1 + step), left(x)), join)), F.lit(0))


def _hashes(window: int) -> Column:
    """A hash of every short sequence of the column ``words``."""
    return _runs(F.transform("words", lambda word: F.xxhash64(word)), _short(window),
                 lambda a, b: F.xxhash64(a, b))


def fingerprints(texts: DataFrame, window: int, *keep: str) -> DataFrame:
    """Winnowed fingerprints of ``texts`` (``words``): the distinct values of ``hash``.

    Of the hashes of short word sequences in each window the smallest is kept.
    Texts shorter than a window have none.
    """
    smallest = _runs(_hashes(window), window - _short(window) + 1, lambda a, b: F.least(a, b))
    return texts.select(*keep, F.explode(F.array_distinct(smallest)).alias("hash"))


def _window(first: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(F.col("words"), first + 1, length), " ")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items (``item_id``, ``text``) with the items that have them."""
    items = (benchmark.select("item_id", words().alias("words"))
             .withColumn("length", F.least(F.size("words"), F.lit(window)))
             .where("length > 0"))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("length"))
    return (items.select("item_id", "length", F.explode(F.transform(
        starts, lambda i: _window(i, F.col("length")))).alias("window"))
        .groupBy("length", "window").agg(F.collect_set("item_id").alias("items")))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Places in ``docs`` (``doc_id``, ``text``) where benchmark windows occur.

    Returns ``key`` (:func:`~hearth.llm.common.row_key` of the document),
    ``place`` (the first word's, from 0), ``length`` and ``items``.
    """
    listed = stored(benchmark_windows(benchmark, window), "windows")
    lengths = sorted(row["length"] for row in listed.select("length").distinct().collect())
    texts = docs.select(row_key().alias("key"), words().alias("words"))
    found = None
    for length in lengths:
        wanted = listed.where(F.col("length") == length)
        marks = fingerprints(wanted.select(F.split("window", " ").alias("words")), length).select(
            "hash").distinct()
        if marks.count() <= MOST_BROADCAST:
            marks = F.broadcast(marks)
        hits = fingerprints(texts, length, "key").join(marks, "hash")
        hits = stored(hits.groupBy("key").agg(F.collect_set("hash").alias("marks")), "marks")
        # Every window with the fingerprint's words in it may be shared.
        slack = length - _short(length)
        marked = F.filter(F.transform("hashes", lambda x, i: F.when(
            F.array_contains("marks", x), i)), lambda i: i.isNotNull())
        starts = F.filter(F.array_distinct(F.flatten(F.transform(marked, lambda i: F.sequence(
            F.greatest(i - slack, F.lit(0)), i)))), lambda i: i + length <= F.size("words"))
        near = (docs.select(row_key().alias("key"), "text").join(hits, "key")
                .select("key", words().alias("words"), "marks")
                .withColumn("hashes", _hashes(length))
                .select("key", F.explode(F.transform(starts, lambda i: F.struct(
                    i.alias("place"), _window(i, length).alias("window")))).alias("near"))
                .select("key", "near.*"))
        exact = near.join(wanted, "window").select("key", "place", "length", "items")
        found = exact if found is None else found.unionByName(exact)
    if found is None:
        return docs.sparkSession.createDataFrame(
            [], f"key long, place int, length int, items array<"
                f"{benchmark.schema['item_id'].dataType.simpleString()}>")
    return found


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` (sorted ids) and ``contaminated`` to ``docs``.

    The columns ``doc_id`` and ``text`` are read; columns of ``docs`` that have
    an added column's name are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "items", "contaminated")
    found = stored(find_passages(docs, benchmark, window), "passages")
    # Words up to the next occurrence's start belong to this one.
    spans = found.groupBy("key", "place").agg(F.max("length").alias("length"))
    spans = spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "length")))
                                     .alias("spans"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda state, span: F.struct(
            F.greatest(state["end"], span["place"] + span["length"]).alias("end"),
            (state["hit"] + F.greatest(F.lit(0), span["place"] + span["length"]
                                       - F.greatest(state["end"], span["place"]))).alias("hit")),
        lambda state: state["hit"])
    items = (found.select("key", F.explode("items").alias("item")).distinct()
             .groupBy("key").agg(F.array_sort(F.collect_list(F.col("item").cast("string")))
                                 .alias("items")))
    per_document = (spans.select("key", covered.alias("n_hit")).join(items, "key", "left"))
    return (docs.withColumn("n_words", F.size(words()).cast("long"))
            .withColumn("_key", row_key())
            .join(per_document.withColumnRenamed("key", "_hit_key"),
                  F.col("_key") == F.col("_hit_key"), "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("contaminated", F.col("n_hit") > 0)
            .drop("_key", "_hit_key"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` in which no full benchmark window occurs.

    Items shorter than a window drop nothing: a word or two of them are in many
    clean documents.  :func:`mark_contamination` lists where they occur.
    """
    found = stored(find_passages(docs, benchmark.where(F.size(words()) >= window), window)
                   .select(F.col("key").alias("_hit_key")).distinct(), "contaminated")
    return docs.join(found, row_key() == F.col("_hit_key"), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its words that benchmark items hold too, and those items."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    marked = mark_contamination(docs, read_source(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
