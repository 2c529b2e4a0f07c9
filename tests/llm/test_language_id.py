import random

from pyspark.sql import functions as F

from tessera.llm.language_id import identify_languages
from tests.llm.rows import documents

PARTS = {"xa": ["the", "ing", "wh", "ou", "an"], "xb": ["sch", "ung", "ein", "ü", "tz"], "xc": ["ción", "ll", "os", "ñ", "qu"]}


def sentence(lang, seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(PARTS[lang], k=3)) for _ in range(words))


def test_held_out_documents_are_recognised(spark):
    langs = list(PARTS)
    rows = [(i, sentence(langs[i % 3], i, 5 + i % 80), langs[i % 3]) for i in range(600)]
    odd = [(9000, None, "xa"), (9001, "", "xa"), (9002, " 12 + 34 !", "xb"), (9003, sentence("xc", 1, 3000), None)]
    docs = documents(spark, rows + odd, clashing=True).withColumn("lang", F.col("source"))
    got = identify_languages(docs).toPandas().set_index("doc_id")
    held = got[got.held_out & (got.index < 9000)]
    assert (held.lang_pred == [langs[i % 3] for i in held.index]).mean() > 0.97
    assert got.lang_pred[[9000, 9001, 9002]].tolist() == ["und"] * 3 and got.lang_pred[9003] == "xc"
    assert got.score.between(0, 1).all()
    assert set(identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).toPandas().lang_pred) == {"und"}
    assert identify_languages(docs.limit(0)).isEmpty()
