import pytest

from tessera.llm.importance_resampling import kth_largest, resample_documents, score_documents
from tests.llm.rows import documents, prose

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    good = [(i, prose(i, 60), "a") for i in range(200)]
    bad = [(1000 + i, prose(i, 60).replace(" ", "$$ ## "), "a") for i in range(60)]
    labels = [(i, 1, 0) for i in range(0, 200, 3)] + [(1000 + i, 0, 0) for i in range(0, 60, 3)] + [(None, 1, 0), (5, None, None)]
    return documents(spark, good + bad + [(3000, None, "a"), (3001, " \n", "a"), good[4]], clashing=True), spark.createDataFrame(labels, LABELS)


def test_good_documents_are_drawn(corpus):
    docs, labels = corpus
    kept = {r.doc_id for r in score_documents(docs, labels).where("kept").collect()}
    assert len(kept & set(range(200))) >= 196
    assert not kept & set(range(1000, 4000))
    drawn = resample_documents(docs, labels)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == kept


def test_without_labels_every_text_is_drawn(spark, corpus):
    docs, labels = corpus
    assert resample_documents(docs, labels.limit(0)).count() == 261
    assert score_documents(documents(spark, []), labels).isEmpty()


@pytest.mark.parametrize("k", [1, 2, 37, 99, 100])
def test_kth_largest(spark, k):
    values = [float(i % 41) ** 2 for i in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert kth_largest(df, "v", k, bins=7, few=3) == sorted(values, reverse=True)[k - 1]
