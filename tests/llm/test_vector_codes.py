import hashlib
import math
import random

import numpy as np
import pytest

from tessera.llm.vector_codes import (ENTRIES, Codebooks, complete_vectors, compress_vectors, compress_vectors_job, decode, part_distances,
                                      train_codebooks)

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors):
    """Codes, errors and entries of {id: vector}, one distance at a time."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in sorted(vectors.items())}
    size = len(next(iter(whole.values()))) // 4
    parts = {i: [v[p * size:(p + 1) * size] for p in range(4)] for i, v in whole.items()}
    books = [[parts[i][p] for i in list(parts)[:ENTRIES]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            groups = {}
            for v in parts.values():
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for n, group in groups.items():
                book[n] = [sum(column) // len(group) for column in zip(*group)]
    found = {i: [nearest(v[p], books[p]) for p in range(4)] for i, v in parts.items()}
    text = ",".join(str(x) for book in books for e in book for x in e)
    return ({i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()},
            hashlib.sha256(text.encode()).hexdigest())


@pytest.fixture
def vectors():
    rng = random.Random(5)
    near = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(40)]
    found = {i: [float(np.float32(x + rng.gauss(0, 0.05))) for x in rng.choice(near)] for i in range(3, 420)}
    return found | {500: found[7], 501: found[7], 502: [0.0] * 8, 503: [900.0, -2e5] + [0.25] * 6}


def test_distances_equal_plain_ones():
    rng = np.random.default_rng(1)
    for size in (3, 2**26):
        values, entries = rng.integers(-size, size, (50, 5)), rng.integers(-size, size, (9, 5))
        assert (part_distances(values, entries) == ((values[:, None] - entries) ** 2).sum(2)).all()


def test_codes_equal_plain_ones(spark, vectors):
    del vectors[503]
    bad = [(0, None), (1, [None] + [0.1] * 7), (2, [float("nan")] * 8), (600, [float("inf")] * 8), (601, [1.0]), (602, [])]
    rows = [(i, v, i % 3 or None, "x") for i, v in [*vectors.items(), *bad]]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books = train_codebooks(df)
    expected, digest = plain_codes(vectors)
    got = {r.vec_id: (bytes(r.code).hex(), r.error) for r in compress_vectors(df, books).collect()}
    assert got == expected and books.sha256() == digest


def test_decoded_vectors_are_as_near_as_their_error_says(spark, vectors):
    df = spark.createDataFrame([(i, v, 0, "x") for i, v in vectors.items()], SCHEMA)
    books = train_codebooks(df, rounds=2)
    coded = compress_vectors(df, books)
    for r in coded.select("vec_id", "error", decode(coded["code"], books).alias("v")).collect():
        if r.vec_id != 503:  # a component beyond the greatest size
            assert math.dist(r.v, vectors[r.vec_id]) <= (math.sqrt(r.error) + math.sqrt(8)) / 1024


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 8, 1, "x"), (2, [0.5] * 8, 1, "x"), (9, [0.25] * 8, None, "x")], SCHEMA)
    assert {bytes(r.code).hex() for r in compress_vectors(few, train_codebooks(few)).collect()} == {"00000000", "02020202"}
    none = few.where("vec_id > 9")
    assert train_codebooks(none) == Codebooks([]) and compress_vectors(none, Codebooks([])).isEmpty()


def test_job_sums_errors_by_label(spark, odd):
    got = compress_vectors_job(spark, odd).collect()
    stored = spark.read.parquet(f"{odd}/embeddings.parquet")
    labels = {r.vec_id: r.label for r in stored.collect()}
    sums = {}
    for r in got:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    assert len(got) == complete_vectors(stored).count()
    if len(labels) == stored.count():
        assert all(r.label_error == sums[labels[r.vec_id]] for r in got)
    assert len({r.codebooks_sha256 for r in got}) == 1
