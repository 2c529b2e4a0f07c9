"""Small document tables for the tests.  All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that share names with what the operators add while they work.
CLASHING = {"row": "x", "key": "x", "size": "x", "position": "x", "version": "x", "weight": "x", "_id": "x", "_s": "x",
            "times": "x", "value": "x", "cuts": "x"}
SYLLABLES = ["ka", "lo", "mir", "ten", "su", "ra", "vel", "on", "pri", "do"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, clashing=False):
    """One row for each text or (doc_id, text, source)."""
    rows = [t if isinstance(t, tuple) else (i, t, "a") for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], SCHEMA)
    if clashing:
        from pyspark.sql import functions as F
        df = df.withColumns({k: F.lit(v) for k, v in CLASHING.items()})
    return df
