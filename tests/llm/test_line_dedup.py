import random

import pytest

from tessera.llm.line_dedup import MIN_CHARS, MIN_WORDS, clean_documents, words_apart
from tests.llm.rows import documents, prose


def word_distance(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        row, before = [i], row
        for j, b in enumerate(y, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]


def expected_removals(texts):
    seen, out = [], {}
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            words = line.encode().split()
            if len(words) < MIN_WORDS and len("".join(line.split())) < MIN_CHARS:
                continue
            if any(words == s or min(len(words), len(s)) >= MIN_WORDS and word_distance(words, s) <= 1 for s in seen):
                out.setdefault(i, []).append(n)
            seen.append(words)
    return out


@pytest.fixture(scope="module")
def texts():
    rng, lines, out = random.Random(5), [prose(i, 5 + i % 12) for i in range(25)], []
    for _ in range(70):
        text = []
        for line in rng.choices(lines, k=rng.randint(1, 4)):
            words, at = line.split(), rng.randrange(5)
            edit = rng.choice(["none", "replace", "insert", "delete", "twice"])
            if edit in ("replace", "twice"):
                words[at] = prose(rng.random(), 1)
            if edit == "insert":
                words.insert(at, prose(rng.random(), 1))
            if edit in ("delete", "twice"):
                del words[rng.randrange(len(words))]
            text.append("  ".join(words) if rng.random() < 0.2 else " ".join(words))
        out.append("\n".join(text))
    return [None, "", "\n\n", "short line", "short line", *out, "word " * 30, "word " * 29]


def test_removals_match_all_pairs(spark, texts):
    got = clean_documents(documents(spark, texts, clashing=True)).orderBy("doc_id").collect()
    want = expected_removals(texts)
    assert {r.doc_id: r.removed_lines for r in got if r.removed_lines} == want
    for r in got:
        lines = None if texts[r.doc_id] is None else "\n".join(
            x for n, x in enumerate(texts[r.doc_id].split("\n")) if n not in want.get(r.doc_id, ()))
        assert r.text == lines


def test_long_lines_of_few_words_are_compared(spark):
    # Made-up sentences in scripts without spaces, and a short notice.
    repeated = ["这个句子没有空格但是它很长所以也要比较一次。", "ประโยคนี้ไม่มีช่องว่างแต่ยาวพอที่จะเปรียบเทียบ", "All  rights reserved."]
    texts = ["\n".join(["目录", *repeated, "Contents"]), "\n".join(["目录", *repeated, "Contents", "别的句子也没有空格但是它在这里只出现一次。"])]
    got = {r.doc_id: r.removed_lines for r in clean_documents(documents(spark, texts)).collect()}
    assert got == {0: None, 1: [1, 2, 3]} and expected_removals(texts) == {1: [1, 2, 3]}


def test_lines_that_collide_in_a_running_hash_both_stay(spark):
    """Sums of powers modulo 2**64 can't tell this sequence of two words from its opposite."""
    parity = [bin(i).count("1") % 2 for i in range(1024)]
    texts = [" ".join("ab"[p ^ flip] for p in parity) for flip in (0, 1)]
    got = clean_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == texts


def test_one_line_in_most_documents(spark):
    """Copies of a line must not meet each other, only its first place."""
    common, near = prose(1, 9), prose(1, 8)
    got = clean_documents(documents(spark, [f"{common}\n{prose(i, 7)}" for i in range(2, 1500)] + [near])).where("removed_lines IS NOT NULL")
    assert got.count() == 1498


def test_own_columns_replace_clashing_ones(spark):
    docs = documents(spark, [prose(1, 12), prose(1, 12)]).selectExpr("*", "1 AS removed_lines", "2 AS kept_in", "3 AS nothing_new")
    got = {r.doc_id: r.removed_lines for r in clean_documents(docs).select("doc_id", "removed_lines").collect()}
    assert got == {0: None, 1: [0]}


def test_repeated_rows_count_as_one(spark):
    row = (1, prose(1, 12), "a")
    got = clean_documents(documents(spark, [row, row, (2, prose(1, 12), "a"), (None, prose(2, 12), "a")])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, prose(2, 12)), (1, row[1]), (1, row[1]), (2, prose(1, 12))] or \
        sorted((r.doc_id or 0, r.text) for r in got) == [(0, prose(2, 12)), (1, row[1]), (1, row[1]), (2, "")]
    assert clean_documents(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("a, b, n", [("a b c", "a b c", 0), ("a b c", "a x c", 1), ("a b c", "a c", 1), ("a c", "a b c", 1),
                                     ("a b c", "b c a", 2), ("", "a", 1), ("a a", "a a a a", 2)])
def test_words_apart(a, b, n):
    assert words_apart(a, b) == n
