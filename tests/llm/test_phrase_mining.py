import random
import re
from collections import Counter

import pytest

from tessera.llm.phrase_mining import collocations, collocations_job, frequent_phrases

SCHEMA = "doc_id long, text string, lang string, n long, a long, phrase string"


def plain_counts(rows):
    """{language: {words of a phrase: count}}, phrase by phrase."""
    counts = {}
    for _, text, lang in rows:
        count = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = tuple(re.findall("[^ \t]+", piece))
            count[()] += len(words)
            count.update(words[i:i + k] for k in range(1, 6) for i in range(len(words) - k + 1))
    return counts


def plain_collocations(rows, min_count, best, percent=100):
    out = []
    for lang, count in plain_counts(rows).items():
        often = {p: c for p, c in count.items() if len(p) > 1 and c >= min_count}
        found = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * c >= percent * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, c in often.items()):
                continue
            score, _, l, r = min((1000 * a * count[()] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, count[()], -score))
    return sorted(out)


def made_up_rows(seed):
    rng = random.Random(seed)
    words = ["Ab", "b", "ç", "dd", "E", "f'", "中文", "\x01"]
    rows = [(i, rng.choice(["", " ", "\t"]) + "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".\r"])
                                                     for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None])) for i in range(60)]
    return rows + [(0, None, "en"), (61, "", None), (62, "once more this here " * 40, "en"), (62, "once more this here " * 40, "en")]


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_collocations_equal_plain_ones(spark, share):
    rows = made_up_rows(4)
    docs = spark.createDataFrame([(*r, 1, 1, "x") for r in rows], SCHEMA).repartition(3)
    for percent in (60, 100):
        got = collocations(docs, min_count=12, best=25, share=share, covered_percent=percent)
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 12, 25, percent)


@pytest.mark.parametrize("share", [0.0, 0.1])
def test_phrases_missed_by_the_sample_are_found(spark, share):
    rows = made_up_rows(9)
    docs = spark.createDataFrame([(*r, 1, 1, "x") for r in rows], SCHEMA)
    got = {(r.lang, tuple(r.phrase.split(" ")) if r.words else ()): r.n for r in frequent_phrases(docs, 10, share=share, lowered=5.0).collect()}
    assert got == {(lang, p): n for lang, c in plain_counts(rows).items() for p, n in c.items() if n >= 10 or not p}


def test_empty_and_wordless_tables(spark, odd):
    none = spark.createDataFrame([], SCHEMA)
    assert collocations(none).isEmpty()
    assert collocations(spark.createDataFrame([(1, " ,\n", "en", 1, 1, "x"), (None, None, None, 1, 1, "x")], SCHEMA)).isEmpty()
    assert collocations_job(spark, odd).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
