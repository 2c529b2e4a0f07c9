import math
import random

import numpy as np
import pytest

from tessera.operators.indexing import dense_index
from tessera.plans import recommender


def test_dense_index_numbers_in_value_order(spark):
    values = [f"k{random.Random(1).randint(0, 10**6) + i:08d}" for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values + values[:50]] + [(None,)], "key string").repartition(7)
    rows = sorted((r["key"], r["ix"]) for r in dense_index(df, "key", "ix").collect())
    assert [ix for _, ix in rows] == list(range(len(set(values))))
    assert [k for k, _ in rows] == sorted(set(values))


@pytest.fixture(scope="module")
def fitted(spark, small):
    return recommender.fit(spark.read.parquet(f"{small}/social_edges.parquet"))


def _factors(df):
    return {r["id"]: np.array(r["features"], dtype=np.float64) for r in df.collect()}


def _names(df, key, ix):
    return {r[ix]: r[key] for r in df.collect()}


def test_top_items_match_brute_force(fitted):
    users, items = _factors(fitted.model.userFactors), _factors(fitted.model.itemFactors)
    cust, prod = _names(fitted.customers, "customer_id", "user"), _names(fitted.products, "product_id", "item")
    got = {}
    for r in recommender.top_items_per_user(fitted, 5).collect():
        got.setdefault(r["customer_id"], []).append((r["rank"], r["product_id"], r["score"]))
    assert set(got) == {cust[u] for u in users}
    for u, uf in users.items():
        want = sorted((-float(uf @ f), prod[i]) for i, f in items.items())[:5]
        rows = sorted(got[cust[u]])
        assert [p for _, p, _ in rows] == [p for _, p in want]
        assert all(math.isclose(s, -w, rel_tol=1e-9, abs_tol=1e-12) for (_, _, s), (w, _) in zip(rows, want))


def test_top_users_match_brute_force(fitted):
    users, items = _factors(fitted.model.userFactors), _factors(fitted.model.itemFactors)
    cust, prod = _names(fitted.customers, "customer_id", "user"), _names(fitted.products, "product_id", "item")
    got = {}
    for r in recommender.top_users_per_item(fitted, 5).collect():
        got.setdefault(r["product_id"], []).append((r["rank"], r["customer_id"]))
    assert set(got) == {prod[i] for i in items}
    for i, f in items.items():
        want = [c for _, c in sorted((-float(uf @ f), cust[u]) for u, uf in users.items())[:5]]
        assert [c for _, c in sorted(got[prod[i]])] == want


def test_rmse_over_known_pairs(fitted):
    row = recommender.test_rmse(fitted).first()
    known_users = {r["id"] for r in fitted.model.userFactors.collect()}
    known_items = {r["id"] for r in fitted.model.itemFactors.collect()}
    test = fitted.test.collect()
    assert row["pairs"] == sum(1 for r in test if r["user"] in known_users and r["item"] in known_items)
    assert row["rmse"] >= 0.0


def test_ranking_quality_matches_definition(fitted):
    top = {}
    for r in recommender.top_items_per_user(fitted, 15).collect():
        top.setdefault(r["customer_id"], []).append((r["rank"], r["product_id"]))
    relevant = {}
    for r in fitted.test.collect():
        if r["rating"] > 2.5:
            relevant.setdefault(r["customer_id"], set()).add(r["product_id"])
    aps, p5 = [], []
    for c, rel in relevant.items():
        preds = [p for _, p in sorted(top.get(c, []))]
        hits, total = 0, 0.0
        for i, p in enumerate(preds):
            if p in rel:
                hits += 1
                total += hits / (i + 1)
        aps.append(total / len(rel))
        p5.append(sum(p in rel for p in preds[:5]) / 5)
    row = recommender.ranking_quality(fitted).first()
    assert row["customers"] == len(aps)
    assert math.isclose(row["map"], sum(aps) / len(aps), rel_tol=1e-9)
    assert math.isclose(row["precision_at_5"], sum(p5) / len(p5), rel_tol=1e-9)
    assert 0.0 <= row["map"] <= 1.0 and 0.0 <= row["precision_at_5"] <= 1.0


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_recommendation_laws(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = recommender.product_ratings_als_job(spark, data_dir).collect()
    assert rows
    per = {}
    for r in rows:
        per.setdefault(r["customer_id"], []).append((r["rank"], r["score"]))
    for ranked in per.values():
        ranked.sort()
        assert len(ranked) <= 5 and [k for k, _ in ranked] == list(range(1, len(ranked) + 1))
        assert all(a[1] >= b[1] for a, b in zip(ranked, ranked[1:]))
