import numpy as np

from tessera.llm.toxicity import fit, score_documents
from tests.llm.rows import documents, prose


def test_pairs_count_beyond_single_terms():
    """Toxic only where both terms meet; a sum of single weights can't say so
    when the rest of the documents hold one of them."""
    rng = np.random.default_rng(1)
    a, b = np.uint64(1), np.uint64(2)
    sets = [[], [a], [b], [a, b]]
    kinds = rng.integers(4, size=4000)
    documents_ = [np.array([*sets[k], np.uint64(10 + rng.integers(5))], np.uint64) for k in kinds]
    labels = np.isin(kinds, [0, 3]).astype(float)  # neither or both: no linear boundary
    model = fit(documents_, labels, np.array([1, 2, 10, 11, 12, 13, 14], np.uint64))
    index, row = zip(*[(model.look_up(np.zeros(len(s), np.int64), np.array(s, np.uint64))[0], i) for i, s in enumerate(sets)])
    margins = model.margins(np.concatenate(index), np.repeat(row, [len(i) for i in index]), 4)
    assert (margins > 0).tolist() == [True, False, False, True]


def test_words_that_matter_only_together_are_learned(spark):
    """Each word is as common in toxic documents as in others; texts and labels are made up."""
    rng = np.random.default_rng(2)
    kinds = rng.permutation(np.arange(4000) % 4)
    rows = [(i, " ".join([["", "brin", "sold", "brin sold"][k], f"filler{rng.integers(5)}"]), "a") for i, k in enumerate(kinds)]
    labels = spark.createDataFrame([(i, 1, int(k in (0, 3))) for i, k in enumerate(kinds)], "doc_id long, quality int, toxic int")
    scored = score_documents(documents(spark, rows), labels).where("held_out").toPandas()
    assert (np.isin(kinds[scored.doc_id], [0, 3]) == (scored.predicted == 1)).mean() > 0.97


def test_held_out_documents_are_recognised(spark):
    insults = ["grobnik", "zultan", "fermok"]  # made up for the test
    rows = [(i, prose(i, 40) + (" " + insults[i % 3] + "! " if i % 5 == 0 else " ") + prose(i + 9000, 20), "a") for i in range(1500)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(1400)] + [(None, 1, 1), (3, 1, None)], "doc_id long, quality int, toxic int")
    docs = documents(spark, rows + [(9000, None, "a"), (9001, "", "a"), rows[5]], clashing=True)
    scored = score_documents(docs, labels).toPandas()
    held = scored[scored.held_out & (scored.doc_id < 9000)]
    assert len(scored) == 1503 and scored.score.between(0, 1).all()
    assert ((held.doc_id % 5 == 0) == (held.predicted == 1)).mean() > 0.97
    assert (scored[scored.doc_id >= 9000].predicted == 0).all()
    assert (score_documents(docs, labels.limit(0)).toPandas().predicted == 0).all()
    assert score_documents(docs.limit(0), labels).isEmpty()
