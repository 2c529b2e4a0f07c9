import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.edit_token_counts import (PLACEHOLDER, SENSITIVE, Counter, SegmentTree, apply_edits, build_trees, read_ranks,
                                           redacted_counts, total_tokens)
from tests.llm.rows import documents, prose

ADDRESS, SECRET = "10.1.22.3", "0f" * 20  # made up for the test


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def test_edited_trees_equal_new_counts(ranks):
    rng, counter = random.Random(3), Counter(ranks)
    inserts = ["", " ", "  x", "a b", " q\n", "'s", "\n\n", "word " * 300, " ", "12"]
    for i in range(400):
        text = prose(i, rng.randint(0, 400)).replace("ka", rng.choice(["ka", "\n", "  ", "'"]))
        tree = SegmentTree.build(text, counter)
        for _ in range(3):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 0, 1, 4, 900]))
            text, encoded = tree.edit(text, start, end, rng.choice(inserts), counter)
            assert tree.tokens[1] == counter.count(text) and tree.chars[1] == len(text)


def test_small_edits_encode_little(ranks):
    counter, text = Counter(ranks), prose(1, 20_000)
    _, encoded = SegmentTree.build(text, counter).edit(text, 50_000, 50_003, "new", counter)
    assert encoded < 2000


def test_text_without_spaces_is_cut_at_its_marks(ranks):
    rng, counter = random.Random(6), Counter(ranks)
    text = "".join(rng.choice("的一是不了人我在有他这中大来上国个到说们") if rng.random() < 0.9 else rng.choice("，。、！？「」3７²_'sกิ") for _ in range(9000))
    tree = SegmentTree.build(text, counter)
    assert tree.tokens[1] == counter.count(text)
    for _ in range(40):
        start = rng.randrange(len(text) - 2)
        text, encoded = tree.edit(text, start, start + rng.randrange(3), rng.choice(["", "国", "。", "'", "_", " "]), counter)
        assert encoded < 2000 and tree.tokens[1] == counter.count(text)


def test_stored_trees_take_edits(spark, ranks):
    docs = documents(spark, [prose(1, 500), None, ""]).withColumn("tree", build_trees(F.col("text"), ranks))
    edits = F.expr("array(named_struct('start', 3, 'end', 9, 'replacement', 'x y'), named_struct('start', 0, 'end', 0, 'replacement', 'so '))")
    got = docs.withColumn("new", apply_edits(F.col("text"), F.col("tree"), edits, ranks)).orderBy("doc_id").select(
        "text", "new.text", total_tokens(F.col("new.tree"))).collect()
    text = prose(1, 500)
    assert got[0][1] == "so " + text[:3] + "x y" + text[9:] and got[0][2] == Counter(ranks).count(got[0][1])
    assert got[1][1] is None and got[2][1] == "so "


def test_counts_after_redaction(spark, ranks):
    texts = [prose(1, 80), f"{ADDRESS} {prose(2, 600)} {SECRET}, {ADDRESS}.", "", None, SECRET]
    got = redacted_counts(documents(spark, texts, clashing=True), ranks).orderBy("doc_id").collect()
    count = Counter(ranks).count
    assert [(r.n_tokens, r.n_edits, r.n_tokens_after) for r in got] == [
        (count(t or ""), len(SENSITIVE.findall(t or "")), count(SENSITIVE.sub(PLACEHOLDER, t or ""))) for t in texts]
    assert redacted_counts(documents(spark, []), ranks).isEmpty()
