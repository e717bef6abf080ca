"""Exact top-k search by inner product with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it, and the index
is stored in that order, so consecutive rows form thin rings (annuli) around one
pivot. For a query q and a vector x of a ring around p,

    2 q.x = |q|^2 + |x|^2 - |q - x|^2   and   |q - x| >= | |q - p| - |x - p| |

bounds the best score a ring can hold. A query first searches the ring it lies in,
which gives a score its results must reach, and then only the rings whose bound
reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import map_batches, stored

PIVOTS = 64
RING_ROWS = 1024
# Queries sent to the executors at once; more take several passes over the index.
QUERIES_AT_ONCE = 20_000
_EXACT = float(1 << 53)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    vectors = vectors.cast(pa.list_(pa.int64()))
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    out = np.zeros((len(vectors), size), dtype=np.int64)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    a, b = vectors.astype(float), pivots.astype(float)
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products, in floating point only where it is exact."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < _EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    first = np.searchsorted(query, query, side="left")
    keep = np.arange(len(query)) - first < k
    return query[keep], ids[keep], scores[keep]


class _Queries:
    """One block of queries with their distances to all pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.distances = _distances(vectors, pivots)
        self.squares = (vectors.astype(float) ** 2).sum(axis=1)
        self.nearest = self.distances.argmin(axis=1)
        self.least = np.full(len(ids), -np.inf)

    def bounds(self, pivot: int, low: float, high: float, squares: float) -> np.ndarray:
        """The highest score each query can have in a ring."""
        own = self.distances[:, pivot]
        gap = np.maximum(np.maximum(low - own, own - high), 0)
        near = (self.squares + squares - gap**2) / 2
        return np.minimum(near, np.sqrt(self.squares * squares)) * (1 + 1e-9) + 1


def _rings(batch: pa.RecordBatch, size: int) -> Iterator[tuple]:
    pivot, distance = (batch.column(i).to_numpy() for i in (0, 1))
    ids, vectors = batch.column(2).to_numpy(), _matrix(batch.column(3), size)
    cuts = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1], True])
    for first, last in zip(cuts, cuts[1:], strict=False):
        for at in range(first, last, RING_ROWS):
            ring = slice(at, min(at + RING_ROWS, last))
            squares = (vectors[ring].astype(float) ** 2).sum(axis=1).max()
            yield pivot[at], distance[ring].min(), distance[ring].max(), squares, ids[ring], vectors[ring]


def _search(shared, size: int, k: int, own_ring: bool):
    """Searches the rings of a partition; only those that hold a query's key, or all that can do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: _Queries = shared.value
        best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        for batch in batches:
            for pivot, low, high, squares, ids, vectors in _rings(batch, size) if batch.num_rows else ():
                if own_ring:
                    key = queries.distances[:, pivot]
                    chosen = (queries.nearest == pivot) & (key >= low - 1e-6) & (key <= high + 1e-6)
                else:
                    chosen = queries.bounds(pivot, low, high, squares) >= queries.least
                asked = np.flatnonzero(chosen)
                if not len(asked):
                    continue
                scores = _products(queries.vectors[asked], vectors)
                good = (scores >= queries.least[asked, None]) & (queries.ids[asked, None] != ids)
                row, column = np.nonzero(good)
                found = (asked[row], ids[column], scores[row, column])
                best = _best(*(np.concatenate(x) for x in zip(best, found, strict=True)), k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries.ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "vec_id", "score"]
        )

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query.

    Both frames have vec_id and ``vector``, an array of whole numbers; of vectors of
    unequal length the shorter ends in zeros. A row with the query's own vec_id is no
    result. Ties go to the smaller vec_id. Rows with a null take no part, and each
    vec_id of ``queries`` is asked once.
    """
    spark = vectors.sparkSession
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = vectors.where(whole).select("vec_id", "vector")
    queries = queries.where(whole).select("vec_id", "vector").dropDuplicates(["vec_id"])
    size = max(f.agg(F.max(F.size("vector"))).first()[0] or 0 for f in (vectors, queries))
    some = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.zeros((max(len(some), 1), size), dtype=np.int64)
    for i, row in enumerate(some):
        pivots[i, : len(row["vector"])] = row["vector"]

    def key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        distances = _distances(_matrix(batch.column(1), size), pivots)
        nearest = distances.argmin(axis=1)
        told = [pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(nearest)), nearest])]
        yield pa.RecordBatch.from_arrays([*told, *batch.columns], ["pivot", "distance", "vec_id", "vector"])

    keyed = map_batches(vectors, key, "pivot int, distance double, vec_id bigint, vector array<bigint>")
    order = ["pivot", "distance", "vec_id"]
    index = stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order), "pivot-distances")

    parts = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    schema = "query_id bigint, vec_id bigint, score bigint"
    out = None
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow().combine_chunks()
        ids = rows["vec_id"].to_numpy()
        lists = rows["vector"].combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int64()))
        block = _Queries(ids, _matrix(lists, size), pivots)
        shared = [spark.sparkContext.broadcast(block)]
        first = index.mapInArrow(_search(shared[0], size, k, own_ring=True), schema)
        reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).collect()
        least = {r["query_id"]: r["least"] for r in reached if r["n"] >= k}
        block.least = np.array([least.get(i, -np.inf) for i in ids.tolist()])
        shared.append(spark.sparkContext.broadcast(block))
        found = index.mapInArrow(_search(shared[1], size, k, own_ring=False), schema)
        if parts > 1:
            # No block of queries stays in memory once it is answered.
            found = stored(found, "nearest")
            for block_copy in shared:
                block_copy.unpersist()
        out = found if out is None else out.unionByName(found)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        out.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
