import pytest

from tessera.llm.source_mixing import MAX_REPEATS, WEIGHTS, document_shares, mix_documents
from tests.llm.rows import documents, prose


def expected_targets(sizes):
    """Share by weight, stop full sources, share what is left again."""
    names = sorted(s for s in sizes if s is not None) + [s for s in sizes if s is None]
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    full, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > MAX_REPEATS * sizes[s]}
        if not over:
            return full | {s: level * weight[s] for s in open_}
        for s in over:
            full[s] = MAX_REPEATS * sizes[s]
            left -= full[s]
        open_ -= over
    return full


@pytest.fixture(scope="module")
def corpus(spark):
    counts = {"a": 60, "b": 400, "c": 200, "d": 90, None: 50}
    rows = [(i, prose(i, 5 + i % 40), s) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    return documents(spark, rows + [(9001, None, "a"), (9002, "  \n", "b"), rows[0], rows[0]], clashing=True).cache()


def test_sources_reach_their_targets(corpus):
    shares = document_shares(corpus).toPandas().merge(corpus.select("doc_id", "source").distinct().toPandas(), on="doc_id")
    by_source = {None if s != s or s is None else s: g for s, g in shares.groupby("source", dropna=False)}
    want = expected_targets({s: int(g["size"].sum()) for s, g in by_source.items()})
    for source, g in by_source.items():
        assert g["target"].iloc[0] == pytest.approx(want[source])
        assert abs(g["taken"].sum() - want[source]) <= 2 * shares["size"].max() * 3
        assert (g["taken"] <= MAX_REPEATS * g["size"]).all()


def test_mix_repeats_rows_as_often_as_taken(corpus):
    shares, mixed = document_shares(corpus).toPandas(), mix_documents(corpus)
    assert mixed.columns == corpus.columns
    assert mixed.count() == (shares["taken"] / shares["size"].clip(lower=1)).sum()
    assert document_shares(corpus).exceptAll(document_shares(corpus.repartition(3))).isEmpty()


def test_empty_table(spark):
    assert document_shares(documents(spark, [])).isEmpty()
    assert mix_documents(documents(spark, [])).isEmpty()
    assert document_shares(documents(spark, [None])).first()["taken"] == 0
