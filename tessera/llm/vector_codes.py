"""Compressing vectors to a few bytes with integer codebooks.

Components become whole numbers, 1024 to a unit, and every vector is cut into
``PARTS`` equal parts.  Each part position has a codebook of up to 256 entries,
and a vector's code is the number of the nearest entry for each part: one byte
where the part had many components.  The codebooks are trained on all vectors by
alternating assignment and averaging, in integers throughout, so any split of
the work gives the same result.

Distances come from per-dimension value dictionaries.  A block of vectors has
few distinct numbers in each dimension.  Their squared differences to all
entries are tabulated once, and the distances of the block's parts are then
gathered from the tables by dictionary code and added up: no difference is
squared twice.

Each round reads the vectors once; tasks return sums for the entries, never
vectors.  What reaches the driver is bounded by the size of the codebooks.

Defined cases: vectors that are null or hold null or non-finite components are
left out, as are vectors of another length than that with the smallest id;
components beyond 2**17 in size count as that size, so that distances fit 64
bits; with fewer than 256 vectors the codebooks have fewer entries; repeated rows
count as often as they occur; an empty table gives an empty result; further
columns are left as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import broadcast_if_small, limit_arrow_batches, materialise
from tessera.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
STEPS = 1024
LARGEST = 2**17 * STEPS
#: Vectors whose distances are added up at once; their sums stay in the processor's cache.
BLOCK = 1024


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * STEPS), -LARGEST, LARGEST).astype(np.int64)


def part_distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``values`` to each row of ``entries``."""
    widest = int(max(values.max(), entries.max()) - min(values.min(), entries.min()))
    kind = np.int32 if widest**2 * values.shape[1] < 2**31 else np.int64
    total = np.zeros((len(values), len(entries)), kind)
    gathered = np.empty_like(total)
    for column, entry in zip(values.T, entries.T):
        dictionary, codes = np.unique(column, return_inverse=True)
        table = ((dictionary[:, None] - entry) ** 2).astype(kind)
        total += np.take(table, codes, axis=0, out=gathered, mode="clip")
    return total


@dataclass
class Codebooks:
    """One array of entries for each part position."""

    parts: list[np.ndarray]

    def nearest(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each vector (ties to the lower entry) and its squared distance."""
        codes, errors = np.zeros((len(values), len(self.parts)), np.uint8), np.zeros(len(values), np.int64)
        cuts = np.cumsum([entries.shape[1] for entries in self.parts])[:-1]
        for start in range(0, len(values), BLOCK):
            rows = slice(start, start + BLOCK)
            for i, (part, entries) in enumerate(zip(np.split(values[rows], cuts, axis=1), self.parts)):
                distances = part_distances(part, entries)
                codes[rows, i] = distances.argmin(1)
                errors[rows] += distances.min(1)
        return codes, errors

    def sha256(self) -> str:
        numbers = ",".join(str(n) for entries in self.parts for n in entries.ravel().tolist())
        return hashlib.sha256(numbers.encode()).hexdigest()


def _matrix(column: pa.Array) -> np.ndarray:
    return whole_numbers(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def complete_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector has a finite number in every place."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


def first_codebooks(complete: DataFrame, key: str, vector: str) -> Codebooks:
    """The parts of the vectors with the smallest keys."""
    rows = [r[0] for r in complete.orderBy(F.col(key).asc_nulls_last(), vector).limit(ENTRIES).select(vector).collect()]
    rows = [r for r in rows if len(r) == len(rows[0])]
    return Codebooks(np.array_split(whole_numbers(np.array(rows)), PARTS, axis=1) if rows else [])


def improved(same_length: DataFrame, vector: str, books: Codebooks) -> Codebooks:
    """Every entry moved to the mean of the parts nearest to it, rounded down."""
    wide = max(entries.shape[1] for entries in books.parts)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(e), wide + 1), np.int64) for e in books.parts]
        cuts = np.cumsum([e.shape[1] for e in books.parts])[:-1]
        for batch in batches:
            values = _matrix(batch.column(0))
            codes, _ = books.nearest(values)
            for part, code, sum_ in zip(np.split(values, cuts, axis=1), codes.T, total):
                np.add.at(sum_, (code, slice(1, part.shape[1] + 1)), part)
                sum_[:, 0] += np.bincount(code, minlength=len(sum_))
        for i, sum_ in enumerate(total):
            used = np.flatnonzero(sum_[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), i, np.int32)), pa.array(used.astype(np.int32)),
                                              pa.array(list(sum_[used]), pa.list_(pa.int64()))], ["part", "entry", "sums"])

    found = (same_length.select(vector).mapInArrow(sums, "part int, entry int, sums array<long>")
             .groupBy("part", "entry").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(wide + 1)]).alias("sums")).collect())
    parts = [entries.copy() for entries in books.parts]
    for part, entry, (rows, *sums_) in found:
        parts[part][entry] = [s // rows for s in sums_[:parts[part].shape[1]]]
    return Codebooks(parts)


def train_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", rounds: int = ROUNDS) -> Codebooks:
    """Codebooks fitted to all vectors; without vectors they have no parts."""
    limit_arrow_batches(vectors.sparkSession, rows=8 * BLOCK)
    complete = complete_vectors(vectors, vector)
    books = first_codebooks(complete, key, vector)
    for _ in range(rounds if books.parts else 0):
        books = improved(fitting(complete, vector, books), vector, books)
    return books


def fitting(complete: DataFrame, vector: str, books: Codebooks) -> DataFrame:
    return complete.where(F.size(vector) == sum(entries.shape[1] for entries in books.parts))


def encode(vector: Column, books: Codebooks) -> Column:
    """struct<code: binary, error: long> of complete vectors."""
    @F.arrow_udf("struct<code: binary, error: long>")
    def nearest(column: pa.Array) -> pa.Array:
        codes, errors = books.nearest(_matrix(column)) if len(column) else (np.zeros((0, 1), np.uint8), np.zeros(0, np.int64))
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)], ["code", "error"])

    return nearest.asNondeterministic()(vector)


def decode(code: Column, books: Codebooks) -> Column:
    """array<double>: the vector that a code stands for."""
    @F.arrow_udf("array<double>")
    def entries(codes: pa.Array) -> pa.Array:
        found = [None if c is None else (np.concatenate([p[i] for p, i in zip(books.parts, c)]) + 0.5) / STEPS for c in codes.to_pylist()]
        return pa.array(found, pa.list_(pa.float64()))

    return entries(code)


def compress_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """The complete vectors' rows with ``code`` and ``error`` in place of the vector."""
    others = [c for c in vectors.columns if c not in (vector, "code", "error")]
    coded = fitting(complete_vectors(vectors, vector), vector, books).select(*others, encode(F.col(vector), books).alias("_coded"))
    return coded.select(*others, "_coded.code", "_coded.error")


def compress_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors alone and by label."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = train_codebooks(vectors)
    coded = materialise(compress_vectors(vectors, books))
    by_label = broadcast_if_small(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")))
