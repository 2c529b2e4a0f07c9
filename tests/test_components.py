import random

from tessera.operators.components import connected_components, strongly_connected_components


def plain_components(arcs):
    """The smallest node that each node reaches and is reached from."""
    nodes = {n for a in arcs for n in a}
    after = {n: {y for x, y in arcs if x == n} for n in nodes}
    reach = {}
    for n in nodes:
        seen, rest = {n}, [n]
        while rest:
            new = after[rest.pop()] - seen
            seen |= new
            rest += new
        reach[n] = seen
    return {n: min(m for m in reach[n] if n in reach[m]) for n in nodes}


def test_strong_components_equal_plain_ones(spark):
    rng, arcs = random.Random(2), []
    for start, links in ((0, 50), (100, 70), (200, 90), (300, 150)):  # separate graphs, ever denser
        arcs += [(start + rng.randrange(60), start + rng.randrange(60)) for _ in range(links)]
    arcs += [(400 + i, 400 + (i + 1) % 17) for i in range(17)] + [(400, 5), (7, 410), (500, 500), (501, 502), (502, 501), (502, 501)]
    got = strongly_connected_components(spark.createDataFrame(arcs, "x long, y long"))
    assert {r.v: r.component for r in got.collect()} == plain_components(arcs)


def test_long_paths_and_rings(spark):
    size = 10_000
    path = spark.range(size).selectExpr("hash(id) AS x", "hash(id + 1) AS y")
    assert strongly_connected_components(path).where("v != component").isEmpty()
    linked = connected_components(path.withColumnsRenamed({"x": "a", "y": "b"}))
    assert linked.count() == size + 1 and linked.select("component").distinct().count() == 1


def test_no_edges(spark):
    assert strongly_connected_components(spark.createDataFrame([], "x long, y long")).isEmpty()
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
