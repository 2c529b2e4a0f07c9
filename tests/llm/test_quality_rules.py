import re

from tessera.llm.quality_rules import judge_documents
from tests.llm.rows import documents, prose


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again),
            len(words) < 10 or 100 * len(again) > 20 * len(words))


ODD = [None, "", " \t\r\n", "one", "a b c d e", "a b c d e f a b c d e", "x " * 300, "a\n\na\n b\na", prose(1, 12) + " " + prose(2, 60) + "\n" + prose(1, 12),
       "ünï cödé\x0bwörds\x0c|#$ " * 3, "\n".join(["same line of text"] * 3), "  no break spaces are words"]


def test_counts_match_plain_python(spark):
    got = judge_documents(documents(spark, ODD, clashing=True)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got] == [counted(t) for t in ODD]
    assert not any(r.kept for r in got if r.base_failed)


def test_limits_follow_the_group(spark):
    """Many symbols are normal in one source and an exception in the other."""
    plain = [(i, prose(i, 40), "prose") for i in range(300)]
    marked = [(1000 + i, prose(i, 40).replace(" ", " # "), "code") for i in range(300)]
    strange = (5000, prose(7, 40).replace(" ", " # "), "prose")
    kept = {r.doc_id: r.kept for r in judge_documents(documents(spark, plain + marked + [strange])).collect()}
    assert not kept.pop(5000)
    assert all(kept.values())


def test_empty_table(spark):
    assert judge_documents(documents(spark, [])).isEmpty()
