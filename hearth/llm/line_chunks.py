"""Remove chunks of lines that documents share.

A chunk is a run of ``LEAST_LINES`` lines and ``LEAST_WORDS`` words or more.  One that
occurs more than once in the corpus stays where it comes first, by document id, text and
place, and is removed elsewhere.  Shorter runs stay, as they repeat by chance, and so does
a single line of any length.

A hash rolls over the hashes of a text's lines, for the shortest chunk that begins and the
one that ends at each line.  Chunks are cut where this hash starts or stops being one that
the corpus has elsewhere.  So their boundaries follow from the lines alone, whatever stands
before them, and a shared run goes whole; only blank lines at its ends may stay.  Before
anything is removed, the bytes of all chunks with one hash are compared; if they differ,
all of them stay.

Null texts stay null, and documents may become empty.  Rows that repeat an id and a
text are treated alike.  Texts may have any length, and an empty table stays empty.  A
column ``removed_chunks`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import documents, row_key, stored

LEAST_LINES, LEAST_WORDS = 2, 8


def line_chunks(text: str = "text") -> Column:
    """The lines of a text, in order: joined by line ends they are the text."""
    return F.split(F.col(text), "\n")


def _shortest_runs(lines: Column) -> Column:
    """``start`` and ``end`` of the shortest large runs that begin or end at a line with words."""
    # The line of each word; of a long line, as many words as a run needs.
    owners = F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, F.least(
        F.lit(LEAST_WORDS), F.size(F.filter(F.split(line, r"\s+", LEAST_WORDS + 2),
                                            lambda word: word != ""))))))

    def runs(owners: Column) -> Column:
        after = F.transform(owners, lambda line, k: F.when(
            (k == 0) | (F.get(owners, k - 1) != line), F.struct(
                line.alias("start"), F.when(F.get(owners, k + LEAST_WORDS - 1).isNotNull(), F.greatest(
                    line + LEAST_LINES - 1, F.get(owners, k + LEAST_WORDS - 1))).alias("end"))))
        before = F.transform(owners, lambda line, k: F.when(
            (k == F.size(owners) - 1) | (F.get(owners, k + 1) != line), F.struct(
                F.when(F.get(owners, k - LEAST_WORDS + 1).isNotNull(), F.least(
                    line - LEAST_LINES + 1, F.get(owners, k - LEAST_WORDS + 1))).alias("start"),
                line.alias("end"))))
        return F.array_distinct(F.concat(after, before))

    # The lambda binds the owners, which are then computed once and not per use.
    return F.filter(F.flatten(F.transform(F.array(owners), runs)),
                    lambda run: (run["start"] >= 0) & (run["end"] < F.size(lines)))


def _chunk(lines: Column, run: Column) -> Column:
    return F.slice(lines, run["start"] + 1, run["end"] - run["start"] + 1)


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with shared chunks removed from ``text``; ``removed_chunks`` counts their lines.

    The columns ``doc_id`` and ``text`` are read.
    """
    docs = docs.drop("removed_chunks")

    def hashed(lines: Column) -> Column:
        # Bound to a lambda, each line is hashed once and not per use.
        return F.flatten(F.transform(F.array(F.transform(lines, lambda line: F.xxhash64(line))),
                                     lambda hashes: F.transform(_shortest_runs(lines), lambda run: F.struct(
                                         run["start"].alias("start"), run["end"].alias("end"),
                                         F.xxhash64(_chunk(hashes, run)).alias("hash")))))

    places = stored(docs.where(F.col("text").isNotNull()).select(
        "doc_id", row_key().alias("key"), F.explode(F.flatten(F.transform(
            F.array(line_chunks()), hashed))).alias("run")).select("doc_id", "key", "run.*"), "places")
    where = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "key", "start")
    repeated = (places.groupBy("hash").agg(F.min(where).alias("first"), F.max(where).alias("last"))
                .where("first != last").select("hash", "first"))
    repeats = stored(places.join(repeated, "hash"), "repeats")

    # Texts are shuffled at every size, never the list of chunks copied to all tasks.
    runs = repeats.groupBy(F.col("key").alias("_key")).agg(
        F.collect_set(F.struct("start", "end", "hash")).alias("runs")).hint("merge")
    chunks = docs.join(runs, row_key() == F.col("_key")).select(F.explode(F.flatten(F.transform(
        F.array(line_chunks()), lambda lines: F.transform("runs", lambda run: F.struct(
            run["hash"].alias("hash"), F.array_join(_chunk(lines, run), "\n").alias("chunk"))))))
        .alias("run")).select("run.*")
    equal = chunks.groupBy("hash").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where(
        "low = high").select("hash")

    # A chunk that overlaps the first one loses only the lines behind it.
    behind = F.when(F.col("first.key") == F.col("key"),
                    F.col("first.start") + F.col("end") - F.col("start") + 1)
    removed = stored(repeats.join(equal, "hash").where(F.col("first") != where)
                     .groupBy(F.col("key").alias("_key")).agg(F.array_distinct(F.flatten(F.collect_set(
                         F.sequence(F.greatest("start", behind), "end")))).alias("_removed")), "removed")
    left = F.flatten(F.transform(F.array(line_chunks()), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_removed"),
        lambda i: F.get(lines, i))))
    marked = docs.join(removed.hint("merge"), row_key() == F.col("_key"), "left")
    return marked.select(
        *[F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
          .alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.size("_removed"), F.lit(0)).alias("removed_chunks"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    return drop_repeated_chunks(documents(spark, data_dir))
