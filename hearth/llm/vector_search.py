"""Exact nearest rows by inner product.

Vectors are rounded down to multiples of 1 / ``SCALE`` and compared as whole
numbers.  They are dealt out to blocks of bounded size; each block of candidates
meets each block of queries in one task.

There, candidates are processed from the longest to the shortest.  All vectors are
turned so that the first few of their coordinates hold most of their length (by
the singular value decomposition of the block).  The inner product of those, plus
the product of what remains of both lengths, bounds the score from above
(Cauchy-Schwarz): only pairs that may still reach a query's best scores are
computed in full, and once even the longest remaining candidate can't, the rest of
the block is skipped.

Vectors that are null or hold a null, NaN or infinite component take no part.
Vectors are compared with those of the same number of components.  Rows with the
query's own id aren't its candidates; rows that repeat an id are otherwise
candidates of their own, and a repeated query is answered once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.common import stored
from hearth.sources.tables import read_source

SCALE = 256
TOP = 5
QUERY_STEP = 50
#: Vectors in a block of candidates and in a block of queries, about.
CANDIDATES, QUERIES = 8_192, 2_048
#: Candidates that are processed at a time.
SLICE = 512
#: Pairs whose scores are computed at a time.
PAIRS = 16_384


def _scores(queries: np.ndarray, row: np.ndarray, candidates: np.ndarray,
            column: np.ndarray) -> np.ndarray:
    """Inner products of pairs of whole vectors, exact as long as they fit 64 bits."""
    found = np.empty(len(row), np.int64)
    for begin in range(0, len(row), PAIRS):
        part = slice(begin, begin + PAIRS)
        np.einsum("ij,ij->i", queries[row[part]].astype(np.int64),
                  candidates[column[part]].astype(np.int64), out=found[part])
    return found


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray,
                  ids: np.ndarray, top: int) -> list[tuple[int, int, int]]:
    """``(query id, candidate id, score)`` of each query's ``top`` best candidates."""
    order = np.argsort(-np.linalg.norm(candidates, axis=1), kind="stable")
    candidates, ids = candidates[order], ids[order]
    _, strength, turn = np.linalg.svd(candidates.T @ candidates, hermitian=True)
    share = np.cumsum(strength) / max(strength.sum(), 1e-300)
    first = min(int(np.searchsorted(share, 0.8)) + 1, len(share))
    q, c = queries @ turn.T, candidates @ turn.T
    rest = lambda x: np.sqrt(np.maximum((x[:, first:] ** 2).sum(axis=1), 0))
    q_rest, c_rest = rest(q), rest(c)
    q_length, c_length = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    # Above the rounding errors of the bounds.
    slack = 1 + 1e-9 * q_length * c_length.max(initial=0)
    best_score = np.full((len(queries), top), -np.inf)
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for begin in range(0, len(candidates), SLICE):
        least = best_score[:, -1]
        open_ = np.flatnonzero(q_length * c_length[begin] + slack >= least)
        if not len(open_):
            break
        part = slice(begin, begin + SLICE)
        bound = q[open_, :first] @ c[part, :first].T + np.outer(q_rest[open_], c_rest[part])
        row, column = np.nonzero(bound + slack[open_, None] >= least[open_, None])
        row, column = open_[row], column + begin
        other = query_ids[row] != ids[column]
        row, column = row[other], column[other]
        score = _scores(queries, row, candidates, column)
        reach = score >= least[row]
        row, column, score = row[reach], column[reach], score[reach]
        held.append((row, ids[column], score))
        # The best scores so far, for the bounds of the next slice.
        rank = np.lexsort((-score, row))
        row, score = row[rank], score[rank]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        new = np.full_like(best_score, -np.inf)
        new[row[place < top], place[place < top]] = score[place < top]
        best_score = -np.sort(-np.concatenate([best_score, new], axis=1), axis=1)[:, :top]
    if not held:
        return []
    row, found, score = (np.concatenate(x) for x in zip(*held, strict=True))
    rank = np.lexsort((found, -score, row))
    row, found, score = row[rank], found[rank], score[rank]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    keep = place < top
    return list(zip(query_ids[row[keep]].tolist(), found[keep].tolist(), score[keep].tolist(),
                    strict=True))


def top_inner_products(vectors: DataFrame, is_query, top: int = TOP) -> DataFrame:
    """Each query's ``top`` best rows: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    them.  Equal scores go to the smaller ``vec_id``.
    """
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    known = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                                 & finite)
                   .select("vec_id", is_query.alias("is_query"), F.size("embedding").alias("size"),
                           values.alias("vector")), "vectors")
    n, asked = known.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = -(-n // CANDIDATES) or 1, -(-asked // QUERIES) or 1
    # Both sides' keys have to be of one type to meet.
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    spread, query_spread = dealt(blocks).alias("block"), dealt(query_blocks).alias("query_block")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    key = ["size", "block", "query_block"]
    candidates = known.select("size", spread, every(query_blocks).alias("query_block"),
                              "vec_id", "vector")
    queries = known.where("is_query").dropDuplicates(["vec_id"]).select(
        "size", every(blocks).alias("block"), query_spread, "vec_id", "vector")

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            found = best_in_block(np.stack(asked["vector"]), asked["vec_id"].to_numpy(),
                                  np.stack(rows["vector"]), rows["vec_id"].to_numpy(), top)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    best = queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows nearest to every fiftieth embedding."""
    return top_inner_products(read_source(spark, data_dir, "embeddings"),
                              F.col("vec_id") % QUERY_STEP == 0)
