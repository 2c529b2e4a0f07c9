"""Nearest neighbours by collision counting.

Vectors are projected on random lines, and each line keeps its vectors in
sorted order.  A query opens a window around its own place on every line and
widens all windows step by step (virtual rehashing: wider buckets without a new
index).  A vector that lies in the windows of many lines has collided often
with the query and is probably near; once its collisions exceed a threshold it
is verified by its true distance.  Widening stops when enough vectors have been
verified.

All vectors are indexed.  They are dealt into blocks of bounded size, the
queries likewise, and every block of queries searches every block of vectors in
a task of its own; the best of all blocks are merged.

Defined cases: null vectors, vectors of zeros and vectors with null or
non-finite components take no part; vectors of different length are never
compared; equal distances are ordered by id, and equal vectors are always
verified together; a vector never finds a row with its own id; repeated
candidate rows are repeated in the result, repeated query rows are not; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import materialise
from tessera.sources.tables import read_table

QUERY_STEP = 100
NEIGHBOURS = 10
LINES = 64
#: Share of the lines on which a vector must collide.
THRESHOLD = 0.6
#: Vectors verified for a query in each block: at least this many for each
#: neighbour wanted, and this share of the block.
VERIFY_EACH, VERIFY_SHARE = 20, 0.25
WIDENING = 1.4
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 4096
_SEED = 3307


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class LineIndex:
    """The vectors of one block in sorted order on every line."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES):
        self.vectors = vectors
        self.lines = np.random.default_rng(_SEED).normal(size=(vectors.shape[1], lines)) / np.sqrt(vectors.shape[1])
        places = vectors @ self.lines
        order = np.argsort(places, axis=0, kind="stable").T
        # The lines lie end to end in one sorted array, each shifted past the one before.
        self.shift = np.arange(lines) * 4 * (np.abs(places).max() + 1)
        self.places = (np.take_along_axis(places.T, order, 1) + self.shift[:, None]).ravel()
        self.order = order.ravel()
        self.unit = max(float(places.std(0).mean()) / 4, 1e-12)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each vector lies in the given stretches of the lines."""
        size = end - start
        at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.order[at], minlength=len(self.vectors))

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Vectors that collide with the query on enough lines."""
        n, lines = len(self.vectors), len(self.shift)
        wanted, need = min(n, wanted), ceil(THRESHOLD * lines)
        hits, width = np.zeros(n, np.int64), self.unit
        first = np.arange(lines) * n  # where each line begins
        # A query beyond the vectors of a line starts from the outermost of them.
        centre = np.clip(query @ self.lines + self.shift, self.places[first], self.places[first + n - 1])
        low = high = np.searchsorted(self.places, centre)
        while True:
            # A window never leaves its line.
            new_low = np.clip(np.searchsorted(self.places, centre - width, "left"), first, low)
            new_high = np.clip(np.searchsorted(self.places, centre + width, "right"), high, first + n)
            hits += self.between(new_low, low) + self.between(high, new_high)
            low, high = new_low, new_high
            found = np.flatnonzero(hits >= need)
            if len(found) >= wanted:
                return found
            width *= WIDENING


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query id, id, distance) of each query's k nearest found in a block."""
    index, out = LineIndex(vectors), []
    wanted = max((k + 1) * VERIFY_EACH, int(VERIFY_SHARE * len(ids)))
    for q, query in zip(query_ids, queries):
        found = index.candidates(query, wanted)
        found = found[ids[found] != q]
        distance = np.sqrt(((vectors[found] - query) ** 2).sum(1))
        best = np.lexsort((ids[found], distance))[:k]
        out.append((np.full(len(best), q), ids[found[best]], distance[best]))
    return out


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def search(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows of ``vectors`` for
    every row of ``queries``; both have vec_id and embedding."""
    def blocks(df: DataFrame, rows: int) -> tuple[DataFrame, Column, int]:
        df = materialise(df.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))))
        n = max(1, ceil(df.count() / rows))
        return df, F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)).cast("int"), n

    vectors, vector_block, v = blocks(vectors, VECTOR_BLOCK)
    queries, query_block, q = blocks(queries.dropDuplicates(["vec_id", "embedding"]), QUERY_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    group = ["length", "v", "q"]
    left = queries.select("*", F.size("embedding").alias("length"), query_block.alias("q"), every(v).alias("v")).groupBy(*group)
    right = vectors.select("*", F.size("embedding").alias("length"), vector_block.alias("v"), every(q).alias("q")).groupBy(*group)

    def search_block(some: pa.Table, block: pa.Table) -> pa.Table:
        found = nearest(block["vec_id"].to_numpy(), _matrix(block["embedding"]), some["vec_id"].to_numpy(),
                        _matrix(some["embedding"]), k) if len(some) and len(block) else []
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = left.cogroup(right).applyInArrow(search_block, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
