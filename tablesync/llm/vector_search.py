"""Nearest vectors by cosine, found with one-bit codes and an exact second look.

Each vector is rotated at random and reduced to the signs of its coordinates, one bit each, with a
scalar that corrects for what the signs lose. The packed bits give an estimate of the cosine with a
query and a bound on its error. Only vectors whose bound reaches the query's current k-th best exact
cosine are compared in full.

Queries and candidates are dealt into blocks of bounded size; each task compares one block of queries
with one block of candidates and returns its best few, which are merged per query.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 2_000, 16_000
#: Bits per coordinate of a query.
QUERY_BITS = 8
#: Error bound in standard deviations of the estimate.
CERTAINTY = 3.5


@lru_cache(4)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


class Codes:
    """One-bit codes of unit vectors."""

    def __init__(self, units: np.ndarray):
        self.size = units.shape[1]
        rotated = units @ rotation(self.size)
        self.bits = _pack(rotated > 0)
        self.ones = np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        self.kept = np.abs(rotated).sum(1) / np.sqrt(self.size)  # inner product of a vector and its code
        self.error = CERTAINTY * np.sqrt(np.maximum(1 - self.kept ** 2, 0) / max(self.size - 1, 1)) / self.kept

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated cosines with a unit vector, and how far off each may be."""
        rotated = query @ rotation(self.size)
        low, step = rotated.min(), max(np.ptp(rotated), 1e-12) / (2 ** QUERY_BITS - 1)
        levels = np.rint((rotated - low) / step).astype(np.int64)
        planes = _pack((levels >> np.arange(QUERY_BITS)[:, None]) & 1 > 0)
        weighted = sum(np.bitwise_count(self.bits & plane).sum(1, dtype=np.int64) << j for j, plane in enumerate(planes))
        signed = 2 * (low * self.ones + step * weighted) - (low * self.size + step * levels.sum())
        rounding = step / 2 * np.sqrt(self.size) / self.kept
        return signed / np.sqrt(self.size) / self.kept, self.error + rounding


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best distinct ids, ties to the smaller one."""
    order = np.lexsort((ids, -scores))
    return order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1)


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(candidates):
            ids, x = candidates.column("vec_id").to_numpy(), _matrix(candidates.column("vector"))
            norms = np.sqrt((x * x).sum(1))
            codes = Codes(x / norms[:, None])
            for query, q in zip(queries.column("vec_id").to_pylist(), _matrix(queries.column("vector"))):
                norm = np.sqrt((q * q).sum())

                def cosine(rows: np.ndarray) -> np.ndarray:
                    return (x[rows] * q).sum(1) / (norms[rows] * norm)

                estimate, error = codes.estimate(q / norm)
                rows = np.argpartition(-estimate, min(4 * k, len(ids) - 1))[:4 * k]
                rows = rows[ids[rows] != query]
                best = _first(scores := cosine(rows), ids[rows], k)
                least = scores[best[-1]] if len(best) == k else -np.inf
                within = (estimate + error >= least) & (ids != query)
                within[rows] = True
                rows = np.flatnonzero(within)
                best = _first(scores := cosine(rows), ids[rows], k)
                found.append((np.full(len(best), query), ids[rows[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return run


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest candidates of each query: query_id, rank from 1, vec_id and score, the cosine.

    Both tables have vec_id and embedding; other columns are ignored. A candidate with the query's own
    vec_id is left out. Ties go to the smaller vec_id. Rows without vec_id, and vectors that are null,
    empty, zero or hold null or non-finite components, take no part. Vectors of different lengths are
    not compared. Rows that repeat a vec_id count as one, by their best score.
    """
    def usable(table: DataFrame) -> DataFrame:
        return table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).where(
            "vec_id IS NOT NULL AND exists(vector, x -> x <> 0)"
            " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
        ).withColumn("size", F.size("vector"))

    queries, candidates = usable(queries), usable(candidates)
    across = max(1, -(-queries.count() // QUERY_BLOCK))
    down = max(1, -(-candidates.count() // CANDIDATE_BLOCK))
    one = F.expr("pmod(xxhash64(vec_id), {})".format(across)), F.explode(F.expr(f"sequence(0L, {down - 1}L)"))
    other = F.explode(F.expr(f"sequence(0L, {across - 1}L)")), F.expr(f"pmod(xxhash64(vec_id), {down})")
    keys = ["size", "query_block", "candidate_block"]
    queries, candidates = (t.withColumn(keys[1], a).withColumn(keys[2], b)
                           for t, (a, b) in ((queries, one), (candidates, other)))
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        _search(k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
