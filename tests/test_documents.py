import math
import re

import numpy as np
import pytest

from tessera.plans import documents, embeddings
from tests.compare import assert_matches_sql, duck_frame

EXACT = [
    (documents.document_word_counts_job, documents.DOCUMENT_WORD_COUNTS_SQL),
    (documents.document_top_tfidf_job, documents.DOCUMENT_TOP_TFIDF_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_tokens_split_on_non_alphanumerics(spark):
    # Made-up snippets: punctuation, digits, accented letters, stop words and nulls.
    rows = [("The Cat, the HAT-3 and élan!",), ("  ",), (None,), ("a1b2 ... ΑΒΓ δ",)]
    df = spark.createDataFrame(rows, "text string")
    got = [r[0] for r in df.select(documents.tokens("text")).collect()]
    assert got == [["cat", "hat", "3", "élan"], [], [], ["a1b2", "αβγ", "δ"]]


def test_repeated_documents_count_again(spark):
    rows = [(1, "en", "red red blue"), (1, "en", "red"), (2, "en", "blue"), (3, "de", "Red")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = {(r["lang"], r["token"]): (r["occurrences"], r["documents"])
           for r in documents.word_counts(df).collect()}
    assert got == {("en", "red"): (3, 1), ("en", "blue"): (2, 2), ("de", "red"): (1, 1)}


def _shuffles(df):
    return re.findall(r"hashpartitioning\(([^)]*?), \d+\)", re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString()))


def test_bigrams_are_summed_before_they_are_shuffled(spark, tiny):
    assert _shuffles(documents.document_bigrams_job(spark, tiny)) == ["lang, bigram", "doc_id, lang"]


@pytest.mark.parametrize("common", [1, 200])
def test_few_terms_of_a_document_move(spark, tiny, monkeypatch, common):
    monkeypatch.setattr(documents, "COMMON_TERMS", common)
    job = documents.document_top_tfidf_job(spark, tiny)
    assert_matches_sql(job, tiny, documents.DOCUMENT_TOP_TFIDF_SQL)
    assert "doc_id, term" not in _shuffles(job)


def test_term_totals_take_one_shuffle(spark):
    totals = documents.term_totals(spark.createDataFrame([(["a", "b", "a"],), (["a"],), ([],)], "tokens array<string>"))
    assert _shuffles(totals) == ["term"]
    assert sorted(map(tuple, totals.collect())) == [("a", 3, 2), ("b", 1, 1)]


def test_quality_classifier_laws(spark, small):
    labelled, _ = duck_frame(small, "SELECT COUNT(*) FROM documents d JOIN labels l USING (doc_id) "
                                    "WHERE l.quality IS NOT NULL")
    first = {r["split"]: r for r in documents.document_quality_classifier_job(spark, small).collect()}
    again = {r["split"]: r for r in documents.document_quality_classifier_job(spark, small).collect()}
    assert set(first) == {"train", "test"}
    assert sum(r["rows"] for r in first.values()) == labelled[0][0]
    for split, r in first.items():
        assert 0.0 <= r["accuracy"] <= 1.0
        assert r["f1"] is None or 0.0 <= r["f1"] <= 1.0
        assert tuple(r) == tuple(again[split])


def test_topic_laws(spark, tiny):
    rows = documents.document_topics_job(spark, tiny).collect()
    vocab = set(documents.vocabulary(
        spark.read.parquet(f"{tiny}/documents.parquet").select(documents.tokens("text").alias("tokens"))))
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r["topic"], []).append((r["rank"], r["weight"], r["term"]))
    assert sorted(by_topic) == list(range(10))
    for terms in by_topic.values():
        terms.sort()
        assert [t[0] for t in terms] == list(range(1, 11))
        weights = [t[1] for t in terms]
        assert all(0.0 <= w <= 1.0 for w in weights)
        assert weights == sorted(weights, reverse=True)
        assert {t[2] for t in terms} <= vocab


def _embedding_matrix(data_dir):
    rows, _ = duck_frame(data_dir, "SELECT embedding, label FROM embeddings WHERE embedding IS NOT NULL")
    return np.array([r[0] for r in rows], dtype=np.float64), [r[1] for r in rows]


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_pca_matches_eigenvalues(spark, request, which):
    data_dir = request.getfixturevalue(which)
    x, _ = _embedding_matrix(data_dir)
    cov = np.cov(x, rowvar=False, ddof=1)
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1]
    got = sorted(embeddings.embedding_pca_job(spark, data_dir).collect(), key=lambda r: r["component"])
    assert [r["component"] for r in got] == [1, 2]
    for r, e in zip(got, eig[:2]):
        assert math.isclose(r["variance"], e, rel_tol=1e-6)
        assert math.isclose(r["share"], e / np.trace(cov), rel_tol=1e-6)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_cluster_report_laws(spark, request, which):
    data_dir = request.getfixturevalue(which)
    x, labels = _embedding_matrix(data_dir)
    rows = embeddings.embedding_clusters_job(spark, data_dir).collect()
    assert sum(r["size"] for r in rows) == len(x)
    assert all(0.0 < r["purity"] <= 1.0 for r in rows if r["top_label"] is not None)
    assert all(r["cost"] >= 0.0 for r in rows)
    assert len({r["cluster"] for r in rows}) == len(rows) <= 10
