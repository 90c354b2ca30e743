"""Exact search for the vectors with the largest inner products.

Branch and bound over columns: partial scores grow by a few dimensions at a
time, and a candidate is dropped once even the mass it has left can't lift it
among the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.session import materialize, ship_package

#: Queries and candidates of one task's comparison.
QUERY_BLOCK, CANDIDATE_BLOCK = 2_048, 8_192
#: Dimensions added at a time.
STEP = 16
#: Whole numbers below this are exact in a double, and so are sums of products that stay below it.
EXACT = 2.0**52


def _whole_scores(query: np.ndarray, columns: np.ndarray) -> list[int]:
    """Inner products with each column, in whole numbers of any size."""
    whole = [int(x) for x in query.tolist()]
    return [sum(a * int(b) for a, b in zip(whole, column)) for column in columns.T.tolist()]


def _sortable(score: int) -> bytes:
    """Bytes that sort as the whole numbers do."""
    size = (score.bit_length() + 7) // 8
    key = (0x8000 + size).to_bytes(2, "big") + abs(score).to_bytes(size, "big")
    return key if score >= 0 else bytes(255 - b for b in key)


def _as_long(score: int) -> int | None:
    return score if score.bit_length() < 64 else None


def best_matches(
    queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int
) -> tuple[list[int], list[int], list[int]]:
    """The ``k`` best candidates of each query, other than itself: query ids, candidate ids and scores.

    Rows are vectors of whole numbers. Equal scores go to the smaller id. If
    vectors are so long that sums may be rounded, the bounds allow for that, and
    what could still be among the best is scored again in whole numbers.
    """
    by_id = np.argsort(ids, kind="stable")
    ids = ids[by_id]
    heavy_first = np.argsort(-(candidates**2).sum(axis=0), kind="stable")
    columns = np.ascontiguousarray(candidates[by_id][:, heavy_first].T)
    queries = queries[:, heavy_first]
    steps = range(0, len(columns), STEP)

    def mass_after(squares: np.ndarray) -> list[np.ndarray]:
        """Length of what is left of each vector after each step, rounded up a little."""
        return [np.sqrt(squares[i + STEP :].sum(axis=0)) * (1 + 1e-9) for i in steps]

    left_of, left_in_query = mass_after(columns**2), mass_after(queries.T**2)
    lengths, query_lengths = np.sqrt((columns**2).sum(axis=0)), np.sqrt((queries**2).sum(axis=1))
    longest = lengths.max(initial=0) * query_lengths.max(initial=0)
    rounded, bounded = not longest < EXACT, np.isfinite(longest)
    if rounded:
        _, first, kind = np.unique(columns.T, axis=0, return_index=True, return_inverse=True)
        alike = first[kind.reshape(-1)]
    out: tuple[list[int], list[int], list[int]] = ([], [], [])
    for q, (query, own) in enumerate(zip(queries, query_ids)):
        alive = np.flatnonzero(ids != own)
        scores = np.zeros(len(alive))
        part = columns[:, alive] if len(alive) < len(ids) - 1 else None
        for n, i in enumerate(steps):
            rows = columns[i : i + STEP] if part is None else part[i : i + STEP]
            if part is None:
                scores = scores + (query[i : i + STEP] @ rows)[alive]
            else:
                scores = scores + query[i : i + STEP] @ rows
            at_end = i + STEP >= len(columns)
            if len(alive) <= k or not bounded or (at_end and not rounded):
                continue
            slack = 0 if at_end else left_of[n][alive] * left_in_query[n][q]
            if rounded:
                slack = slack + lengths[alive] * (query_lengths[q] * (len(columns) + 8) / EXACT)
            bar = np.partition(scores - slack, -k)[-k]
            keep = scores + slack >= bar
            if at_end or keep.sum() < 0.7 * len(alive):
                alive, scores = alive[keep], scores[keep]
                part = None if at_end else columns[:, alive]
        if rounded:
            kinds, kind = np.unique(alike[alive], return_inverse=True)
            whole = _whole_scores(query, columns[:, kinds])
            best = sorted((-whole[n], i) for n, i in zip(kind.tolist(), ids[alive].tolist()))[:k]
            found, values = [i for _, i in best], [-score for score, _ in best]
        else:
            top = np.lexsort((ids[alive], -scores))[:k]
            found, values = ids[alive[top]].tolist(), scores[top].astype(np.int64).tolist()
        for column, more in zip(out, ([int(own)] * len(found), found, values)):
            column += more
    return out


def _matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).reshape(-1, dim).astype(np.float64)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    Reads ``vec_id`` and ``embedding``; each component x counts as
    ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id``,
    ``score`` and its decimal digits ``exact_score``; equal scores go to the
    smaller ``vec_id``. A score beyond 64 bits leaves ``score`` null; ranks
    follow the exact scores. A query isn't its own match. Rows take no part if the id or vector is null or empty, or if a
    scaled component is null or not finite. Of rows that repeat a ``vec_id`` the
    least vector counts. Vectors are compared with those of their own length.

    Queries and candidates are dealt into blocks and every block of queries
    meets every block of candidates in a task of its own; only each query's best
    of a block leave it.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Doubles from EXACT * 2 on have no fraction, and a bigint may not hold them.
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) < 2 * EXACT, F.floor(x).cast("double")).otherwise(x))
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    usable = materialize(
        vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall(scaled, finite))
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("v"))
        .groupBy("vec_id")
        .agg(F.min("v").alias("v"))
        .withColumn("dim", F.size("v"))
    )
    queries = usable.where(is_query)
    # Columns of its own keep a caller's column selection from pruning the candidates by the queries' needs.
    others = usable.toDF(*usable.columns)
    n_candidates = usable.count() // CANDIDATE_BLOCK + 1
    n_queries = queries.count() // QUERY_BLOCK + 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own)
        return rows.select("dim", block, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other), "vec_id", "v")

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found: tuple[list[int], list[int], list[int]] = ([], [], [])
        if len(left) and len(right):
            dim = key[0].as_py()
            found = best_matches(
                _matrix(left["v"], dim), left["vec_id"].to_numpy(), _matrix(right["v"], dim), right["vec_id"].to_numpy(), k
            )
        query_ids, ids, scores = found
        return pa.table(
            {
                "query_id": pa.array(query_ids, pa.int64()),
                "vec_id": pa.array(ids, pa.int64()),
                "score": pa.array([_as_long(x) for x in scores], pa.int64()),
                "exact_score": pa.array([str(x) for x in scores], pa.string()),
                "exact": pa.array([_sortable(x) for x in scores], pa.binary()),
            }
        )

    keys = ["dim", "q", "c"]
    best = (
        dealt(queries, "q", n_queries, "c", n_candidates)
        .groupBy(*keys)
        .cogroup(dealt(others, "c", n_candidates, "q", n_queries).groupBy(*keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint, exact_score string, exact binary")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("exact"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score", "exact_score"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all ``embeddings`` for every fiftieth of them."""
    return nearest_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
