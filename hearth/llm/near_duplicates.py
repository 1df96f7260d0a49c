"""Classes of nearly equal texts by ProbMinHash signatures.

A text is seen as its sequences of ``SHINGLE`` words, weighted by how often they
occur.  Every sequence sends out arrivals at random times, the faster the more it
weighs, each to a random register of the text's signature; a register keeps the
first arrival.  Two texts agree in a register with their probability Jaccard
similarity.  Arrivals later than the last register's first one can't change
anything and aren't made.

Texts that agree in a whole band of registers are candidates.  Candidates are
then compared by their sequences themselves and linked if these have a similarity
of ``SIMILARITY`` or more, as weighted or as distinct sequences.  Classes are the
connected components of the links.

In a band's group, every text is first compared with a central one.  Texts that are
still in different classes are then compared with each other: in small groups all of
them, in large ones those that can be similar by the word sequences that few texts
hold.  So a group of many near copies takes a few comparisons per text, and still no
similar pair of candidates is left out.

Equal texts are always in one class.  A text of fewer words is one sequence; texts
without words are equal or not alike.  Documents with null text are in no class
but their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import documents, stored, text_slices
from hearth.llm.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 24, 6
REGISTERS = BANDS * BAND_SIZE
#: Groups of a band up to this size are compared pair by pair.
SMALL_GROUP = 16
#: A word sequence is rare if up to this many texts of large groups hold it.
RARE = 10

WORD = re.compile(r"\w+")
REMEMBERED_WORDS = 400_000
REMEMBERED_TEXTS = 8
#: Text that is turned into signatures at a time.
SLICE_BYTES = 400_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def weighted_shingles(texts: list[str], hashes: WordHashes) -> tuple[np.ndarray, ...]:
    """Hash, weight and text number of every distinct word sequence of ``texts``."""
    found = [list(map(hashes.__getitem__, WORD.findall(text.lower()))) for text in texts]
    lengths = np.array([len(words) for words in found], np.int64)
    words = np.array([x for words in found for x in words], np.uint64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    # A shorter text's words are all in its one sequence; places past its end count as 0.
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left = lengths[owner] - place
    first = (left >= SHINGLE) | (place == 0)
    at, sequence = np.flatnonzero(first), np.zeros(int(first.sum()), np.uint64)
    for k in range(SHINGLE):
        inside = left[at] > k
        more = np.where(inside, words[np.minimum(at + k, len(words) - 1)], np.uint64(0))
        sequence = _mixed(sequence * np.uint64(31) + more)
    owner = owner[at]
    order = np.lexsort((sequence, owner))
    sequence, owner = sequence[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (sequence[1:] != sequence[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    return sequence[starts], np.diff(np.append(starts, len(order))).astype(float), owner[starts]


def signatures(shingles: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """``n`` signatures of ``REGISTERS`` values; 0 throughout for texts without shingles."""
    never = np.uint64(2 ** 64 - 1)
    registers = np.full(n * REGISTERS, never)
    total = np.bincount(owner, weights, n)
    # By then all registers of most texts have an arrival; the others get more time.
    horizon = REGISTERS * (np.log(REGISTERS) + 3) / np.maximum(total, 1)
    open_ = total > 0
    low = np.uint64((1 << 20) - 1)
    while open_.any():
        active = np.flatnonzero(open_[owner])
        registers.reshape(n, -1)[open_] = never
        times, arrival = np.zeros(len(active)), 0
        while len(active):
            arrival += 1
            drawn = _mixed(shingles[active] + np.uint64(arrival * 0x9E3779B97F4A7C15 % 2 ** 64))
            times = times - np.log(((drawn >> np.uint64(11)).astype(float) + 1) / 2 ** 53
                                   ) / weights[active]
            soon = times <= horizon[owner[active]]
            active, times, drawn = active[soon], times[soon], drawn[soon]
            register = (drawn & np.uint64(2047)).astype(np.int64) * REGISTERS >> 11
            # Times are ordered as their bits are; the last bits name the shingle.
            np.minimum.at(registers, owner[active] * REGISTERS + register,
                          times.view(np.uint64) & ~low | shingles[active] & low)
        open_ &= (registers.reshape(n, -1) == never).any(axis=1)
        horizon[open_] *= 2
    registers = registers.reshape(n, REGISTERS)
    return np.where((total > 0)[:, None], registers & low, np.uint64(0))


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    parts = signature.reshape(len(signature), BANDS, BAND_SIZE)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_SIZE):
        keys = _mixed(keys * np.uint64(31) + parts[:, :, k])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        for some in text_slices(batch, SLICE_BYTES):
            shingles = weighted_shingles(some.column("text").to_pylist(), hashes)
            keys = band_keys(signatures(*shingles, len(some)))
            worded = np.bincount(shingles[2], minlength=len(some)) > 0
            bands = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(worded * BANDS)).astype(np.int32), keys[worded].ravel())
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("node"), bands],
                                             names=["doc_id", "node", "bands"])


def text_node(text: str = "text") -> Column:
    """A 128-bit key of a text."""
    return F.unhex(F.md5(F.col(text)))


def similarity(a: Counter, b: Counter) -> float:
    """The larger of two texts' probability Jaccard and plain Jaccard similarity."""
    shared = a.keys() & b.keys()
    if not shared:
        return 0.0
    every = a.keys() | b.keys()
    plain = len(shared) / len(every)
    if len(every) == sum((a | b).values()):
        return plain
    ratios: dict[float, float] = {}
    for x in shared:
        ratios[a[x] / b[x]] = ratios.get(a[x] / b[x], 0.0) + a[x]
    weighted = sum(weight / sum(max(a[y], b[y] * ratio) for y in every)
                   for ratio, weight in ratios.items())
    return max(plain, weighted)


def _shingles(text: str) -> Counter:
    words = WORD.findall(text.lower())
    if len(words) < SHINGLE:
        return Counter([tuple(words)] if words else [])
    return Counter(zip(*(words[k:] for k in range(SHINGLE))))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, Counter] = {}
    for batch in batches:
        keep = []
        for key, one, other in zip(*(batch.column(x) for x in ("b", "text_b", "text_a")),
                                   strict=True):
            key = key.as_py()
            if key not in known:
                if len(known) == REMEMBERED_TEXTS:
                    known.clear()
                known[key] = _shingles(one.as_py())
            keep.append(similarity(known[key], _shingles(other.as_py())) >= SIMILARITY)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose texts are similar; many may have one ``b``."""
    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    # By number, so that Spark doesn't put the few bytes of many comparisons into one task.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.join(b, "b").repartition(tasks, "a").join(a, "a").select(
        "a", "b", "text_a", "text_b").mapInArrow(_similar, "a binary, b binary")


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct word sequences of texts, and how often each occurs."""
    hashes = WordHashes()
    for batch in batches:
        for some in text_slices(batch, SLICE_BYTES):
            found, times, owner = weighted_shingles(some.column("text").to_pylist(), hashes)
            ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(some)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [some.column("node"), pa.ListArray.from_arrays(ends, found.view(np.int64)),
                 pa.ListArray.from_arrays(ends, times.astype(np.int64))],
                names=["node", "sequences", "times"])


def _both(frame: DataFrame, key: str, *columns: str) -> DataFrame:
    """Pairs of rows with one ``key``; the columns of either end in ``_a`` or ``_b``."""
    a, b = (frame.select(key, *(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in "ab")
    return a.join(b, key)


def _pair() -> tuple[Column, Column]:
    return (F.greatest("node_a", "node_b").alias("a"), F.least("node_a", "node_b").alias("b"))


def _may_be_similar(shared: Column, times_a: Column, times_b: Column) -> Column:
    """Whether two texts can reach ``SIMILARITY``, given the rare sequences they share.

    These are ``shared`` sequences, which occur ``times_a`` and ``times_b`` times.  Beyond
    them, the texts share at most the common sequences of the one that has fewer.  If
    shares p and q of two texts can be shared, their weighted similarity is at most
    pq / (p + q - pq), as it is a sum of such terms over the sequences; it matters for
    texts that repeat a sequence only.
    """
    both = F.least("common_a", "common_b") + shared
    p = (F.col("common_times_a") + times_a) / F.col("all_times_a")
    q = (F.col("common_times_b") + times_b) / F.col("all_times_b")
    return ((both >= SIMILARITY * (F.col("n_a") + F.col("n_b") - both))
            | (p * q >= SIMILARITY * (p + q - p * q))
            & ((F.col("all_times_a") > F.col("n_a")) | (F.col("all_times_b") > F.col("n_b"))))


def _pairs_of_large_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``) of different classes in a group that can be similar.

    In a large group of near copies, a text that isn't similar to the central one has
    sequences of its own.  Texts are paired if they share a rare one, held by few texts;
    without, only if nearly all of both is common.
    """
    classes = members.select("node", "component").distinct()
    found = stored(texts.join(classes, "node").select("node", "text").mapInArrow(
        _sequences, "node binary, sequences array<bigint>, times array<bigint>"), "sequences")
    places = found.select("node", F.explode(F.arrays_zip("sequences", "times")).alias("x")).select(
        "node", F.col("x.sequences").alias("sequence"), F.col("x.times").alias("times"))
    held = places.groupBy("sequence").agg(F.count("*").alias("held")).where(F.col("held") <= RARE)
    rare = stored(places.join(held, "sequence"), "rare")
    own = rare.groupBy("node").agg(F.count("*").alias("rare"), F.sum("times").alias("rare_times"))
    all_times = F.aggregate("times", F.lit(0).cast("bigint"), lambda x, y: x + y)
    sizes = stored(
        found.select("node", F.size("sequences").alias("n"), all_times.alias("all_times"))
        .join(own, "node", "left").na.fill(0, ["rare", "rare_times"]).join(classes, "node").select(
            "node", "component", "n", (F.col("n") - F.col("rare")).alias("common"), "all_times",
            (F.col("all_times") - F.col("rare_times")).alias("common_times")), "sizes")
    measures = ["node", "component", "n", "common", "all_times", "common_times"]
    divided = F.col("component_a") != F.col("component_b")

    pairs = (_both(rare.where("held > 1"), "sequence", "node", "times").where("node_a > node_b")
             .groupBy("node_a", "node_b").agg(F.count("*").alias("shared"), *(
                 F.sum(f"times_{side}").alias(f"times_{side}") for side in "ab")))
    for side in "ab":
        pairs = pairs.join(sizes.select(*(F.col(c).alias(f"{c}_{side}") for c in measures)), f"node_{side}")
    pairs = pairs.where(divided & _may_be_similar(
        F.col("shared"), F.col("times_a"), F.col("times_b"))).select(*_pair())

    core = stored(members.select("bucket", "node").join(sizes, "node").where(
        F.greatest(F.col("common_times") / F.col("all_times"), F.col("common") / F.col("n")) >= SIMILARITY), "core")
    largest = (core.groupBy("bucket", "component").agg(F.count("*").alias("size")).groupBy("bucket")
               .agg(F.max(F.struct("size", "component"))["component"].alias("largest")))
    others = core.join(largest, "bucket").where("component != largest")
    a, b = (frame.select("bucket", *(F.col(c).alias(f"{c}_{side}") for c in measures))
            for frame, side in ((others, "a"), (core, "b")))
    return pairs.unionByName(a.join(b, "bucket").where(
        divided & _may_be_similar(*[F.lit(0)] * 3)).select(*_pair()))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every text: ``node`` (:func:`text_node`), ``class_id`` and ``kept``.

    ``class_id`` is the smallest ``doc_id`` of the class's documents; ``kept`` is
    the node of the text that stands for the class, one with that id.
    """
    docs = docs.where(F.col("text").isNotNull()).select("doc_id", "text", text_node().alias("node"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = stored(docs.mapInArrow(_sketch, f"doc_id {kind}, node binary, bands array<long>"),
                      "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id")).alias("first")
    nodes = stored(sketches.groupBy("node").agg(first, F.first("bands").alias("bands")), "nodes")
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(banded.join(sizes, "bucket"), "members")
    # The text that shares most bands with most others.
    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    centers = (members.join(reach, "node").groupBy("bucket")
               .agg(F.max(F.struct("reach", "node"))["node"].alias("center")))
    members = stored(members.join(centers, "bucket").where("node != center"), "members")
    wanted = (nodes.join(members.select(F.explode(F.array("node", "center")).alias("node")).distinct(), "node")
              .select(F.col("node").alias("_node"), F.col("first.doc_id").alias("_doc_id")))
    texts = stored(docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                             & (F.col("node") == F.col("_node")), "left_semi")
                   .select("node", "text"), "texts")

    pairs = members.select(F.col("node").alias("a"), F.col("center").alias("b"))
    links = stored(_linked(pairs.distinct(), texts), "similar")
    components = stored(connected_components(links), "components")
    members = members.join(components, "node", "left").select(
        "bucket", "node", "size", F.coalesce("component", "node").alias("component"))
    divided = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    members = stored(members.join(divided.select("bucket"), "bucket"), "members")
    small = (_both(members.where(F.col("size") <= SMALL_GROUP), "bucket", "node", "component")
             .where("node_a > node_b and component_a != component_b").select(*_pair()))
    large = _pairs_of_large_groups(members.where(F.col("size") > SMALL_GROUP), texts)
    more = stored(_linked(small.unionByName(large).distinct(), texts), "similar")
    components = stored(connected_components(links.unionByName(more)), "components")

    placed = nodes.join(components, "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("component"))
    classes = placed.groupBy("component").agg(F.min(F.struct("first", "node")).alias("kept"))
    return placed.join(classes, "component").select(
        "node", F.col("kept.first.doc_id").alias("class_id"), F.col("kept.node").alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class; documents with null text all stay."""
    kept = stored(near_duplicate_classes(docs).where("node = kept").select(
        F.col("node").alias("_kept"), F.col("class_id").alias("_kept_id")), "kept")
    columns = [F.col(c) for c in docs.columns]
    worded = (docs.where(F.col("text").isNotNull()).withColumn("_node", text_node())
              .join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id"))
                    & (F.col("_node") == F.col("_kept")), "left_semi")
              .dropDuplicates(["doc_id", "_node"]))
    return worded.select(*columns).unionByName(docs.where(F.col("text").isNull()))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest document id."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    classes = near_duplicate_classes(docs).select(F.col("node").alias("_node"), "class_id")
    return (docs.select("doc_id", text_node().alias("node"))
            .join(classes, F.col("node") == F.col("_node"), "left")
            .select("doc_id", F.when(F.col("node").isNull(), F.col("doc_id"))
                    .otherwise(F.col("class_id")).alias("class_id")))
