import math
import random

import pandas as pd
import pytest

from tessera.operators.binary_metrics import ranking_areas
from tessera.operators.prefix import running_totals


def _brute_areas(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    roc = wins / (len(pos) * len(neg))
    pr = 0.0
    for s in sorted({s for s, _ in rows}, reverse=True):
        gained = sum(1 for t, y in rows if t == s and y == 1)
        at_least = [y for t, y in rows if t >= s]
        pr += gained / len(pos) * (sum(at_least) / len(at_least))
    return roc, pr


def test_ranking_areas_match_pairwise_count(spark):
    rng = random.Random(7)
    # Coarse scores so that many rows tie; a few null scores and labels.
    rows = [(float(rng.randint(0, 12)), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows + [(None, 1), (3.0, None)], "score double, y int")
    got = ranking_areas(df, "score", "y").first()
    roc, pr = _brute_areas(rows)
    assert math.isclose(got["roc_auc"], roc, rel_tol=1e-12)
    assert math.isclose(got["pr_auc"], pr, rel_tol=1e-12)


def test_ranking_areas_single_class(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "score double, y int")
    got = ranking_areas(df, "score", "y").first()
    assert got["roc_auc"] is None and math.isclose(got["pr_auc"], 1.0)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_cumsum(spark, descending):
    rng = random.Random(3)
    rows = [(float(i), rng.randint(-5, 9)) for i in rng.sample(range(5000), 2000)]
    df = spark.createDataFrame(rows, "k double, v long")
    got = running_totals(df, "k", ["v"], descending=descending, ranges=16).toPandas()
    want = pd.DataFrame(rows, columns=["k", "v"]).sort_values("k", ascending=not descending)
    want["cum_v"] = want["v"].cumsum()
    merged = got.merge(want, on="k", suffixes=("", "_want"))
    assert len(merged) == len(rows)
    assert (merged["cum_v"] == merged["cum_v_want"]).all()
