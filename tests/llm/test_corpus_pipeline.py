from corpus_pipeline import STAGES, remove_repeated_lines, run
from tessera.sources.tables import read_table
from tests.llm.rows import documents, prose


def test_stages_keep_the_columns_and_shrink_or_mix(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, tiny)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left and left <= ids, name
        ids = left


def test_run_encodes_what_is_left(spark, tiny):
    encoded = run(spark, tiny)
    assert encoded.count() > 0 and encoded.where("size(piece_ids) < 1 AND text != ''").isEmpty()


def test_copies_leave_no_scraps(spark, tiny):
    body = prose(1, 12)
    texts = [f"Preface.\n{body}\n\nThe end.", f"Preface.\n{body}\n\nThe end.", f"The end.\n{body}", f"My own title\n{body}", "The end."]
    left = remove_repeated_lines(spark, documents(spark, texts), tiny).collect()
    assert {r.doc_id: r.text for r in left} == {0: texts[0], 3: "My own title", 4: "The end."}
