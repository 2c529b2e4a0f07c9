import numpy as np

from tessera.llm.collision_search import VECTOR_BLOCK, nearest, search

VECTORS = "vec_id long, embedding array<float>"


def test_finds_the_nearest(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 24))
    vectors = (centres[rng.integers(6, size=1500)] + 0.6 * rng.normal(size=(1500, 24))).astype(np.float32)
    vectors[700:760] = vectors[100]  # many equal vectors: ties go to the smaller id
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] * 24), (5200, [float("inf")] + [1.0] * 23),
           (5250, [1.0, 2.0]), (5300, [1.0, 2.5])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame(rows, VECTORS).withColumnRenamed("vec_id", "vec_id")
    got = search(df, df.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found[5250] == [(5300, 0.5)] and set(found) == {*range(0, 1500, 50), 5250, 5300}
    hits, exact = 0, vectors.astype(float)
    for q in range(0, 1500, 50):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10].tolist()
        hits += len(set(best) & {i for i, _ in found[q]})
        assert np.allclose([s for _, s in found[q]], distance[[i for i, _ in found[q]]])
    assert hits >= 0.95 * 300
    assert [i for i, _ in found[100]] == list(range(700, 710))


def test_finds_the_nearest_of_a_far_out_query():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(4000, 64))
    vectors /= np.sqrt((vectors ** 2).sum(1))[:, None]
    ids, hits = np.arange(4000), 0
    queries = np.concatenate([vectors[:20] * 20, vectors[20:40] * -1000])
    for (_, found, score), query in zip(nearest(ids, vectors, ids[:40] + 4000, queries, 10), queries):
        distance = np.sqrt(((vectors - query) ** 2).sum(1))
        assert np.allclose(score, distance[found])
        hits += len(set(found) & set(np.argsort(distance)[:10]))
    assert hits >= 0.95 * 400


def test_one_very_long_vector_among_two_blocks(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(VECTOR_BLOCK + 100, 8))
    vectors /= np.sqrt((vectors ** 2).sum(1))[:, None]
    vectors[0] *= 1000
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], VECTORS)
    got = search(df, df.where("vec_id = 0")).orderBy("rank").collect()
    distance = np.sqrt(((vectors.astype(np.float32).astype(float) - vectors[0]) ** 2).sum(1))
    assert [r.vec_id for r in got] == np.argsort(distance)[1:11].tolist()


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], VECTORS)
    assert [tuple(r) for r in search(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 2 ** 0.5)]
    assert search(df.limit(0), df.limit(0)).isEmpty()
