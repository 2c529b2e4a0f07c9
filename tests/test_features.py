import math

import numpy as np
import pandas as pd
import pytest

from tessera.plans import documents, features
from tests.compare import assert_matches_sql, duck_frame


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_bigrams_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(documents.document_bigrams_job(spark, data_dir), data_dir, documents.DOCUMENT_BIGRAMS_SQL)


def test_bigrams_skip_stop_words(spark):
    df = spark.createDataFrame([(1, "en", "Red and blue, red blue!"), (2, "en", "one")],
                               "doc_id long, lang string, text string")
    got = {r["bigram"]: (r["occurrences"], r["documents"]) for r in documents.bigram_counts(df).collect()}
    assert got == {"red blue": (2, 1), "blue red": (1, 1)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_fixed_income_bands_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    fixed = features.loan_income_bands_job(spark, data_dir).where("scheme = 'fixed'")
    assert_matches_sql(fixed, data_dir, features.LOAN_FIXED_INCOME_BANDS_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quantile_bands_are_even(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = features.loan_income_bands_job(spark, data_dir).where("scheme = 'quantile'").collect()
    incomes, _ = duck_frame(data_dir, "SELECT annual_inc FROM loans WHERE annual_inc IS NOT NULL")
    values = sorted(r[0] for r in incomes)
    banded = [r for r in rows if r["band"] is not None]
    assert sum(r["loans"] for r in rows) == duck_frame(data_dir, "SELECT COUNT(*) FROM loans")[0][0][0]
    assert sum(r["loans"] for r in banded) == len(values)
    for r in banded:
        lo = -math.inf if r["lower"] is None else r["lower"]
        hi = math.inf if r["upper"] is None else r["upper"]
        # Each band holds exactly the incomes in [lower, upper).
        assert r["loans"] == sum(1 for v in values if lo <= v < hi or (hi == math.inf and v == hi))
        # Cut points are quantiles, so no band is far from a fifth (ties aside).
        assert abs(r["loans"] - len(values) / 5) <= 0.05 * len(values) + values.count(lo)


def test_scaled_features_match_numpy(spark, odd):
    rows = sorted(features.loan_scaled_features_job(spark, odd).collect(), key=lambda r: r["id"])
    loans = spark.read.parquet(f"{odd}/loans.parquet")
    raw = sorted(features.impute_median_mode(loans).select("id", *features.SCALED_COLUMNS).collect(),
                 key=lambda r: r["id"])
    x = np.array([[float(v) for v in r[1:]] for r in raw])
    std = x.std(axis=0, ddof=1)
    span = x.max(axis=0) - x.min(axis=0)
    want = {
        "standard": np.where(std > 0, (x - x.mean(axis=0)) / np.where(std > 0, std, 1), 0.0),
        "min_max": np.where(span > 0, (x - x.min(axis=0)) / np.where(span > 0, span, 1), 0.5),
        "max_abs": x / np.abs(x).max(axis=0),
        "unit": x / np.linalg.norm(x, axis=1, keepdims=True),
    }
    assert [r["id"] for r in rows] == [r["id"] for r in raw]
    for name, expected in want.items():
        got = np.array([r[name] for r in rows])
        assert np.allclose(got, expected, rtol=1e-9, atol=1e-9), name


def test_chi_square_matches_contingency(spark, small):
    got = {r["feature"]: r for r in features.loan_chi_square_selection_job(spark, small).collect()}
    pdf = pd.read_parquet(f"{small}/loans.parquet")
    label = pdf["loan_status"].isin(["Charged Off", "Default", "Late (31-120 days)"]).astype(int)
    assert sorted(r["rank"] for r in got.values()) == list(range(1, len(features.CATEGORICAL_COLUMNS) + 1))
    for col in features.CATEGORICAL_COLUMNS:
        table = pd.crosstab(pdf[col].astype("string").fillna("\0missing"), label).to_numpy(dtype=float)
        expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
        stat = float(((table - expected) ** 2 / expected).sum())
        dof = (table.shape[0] - 1) * (table.shape[1] - 1)
        assert math.isclose(got[col]["statistic"], stat, rel_tol=1e-9), col
        assert got[col]["degrees_of_freedom"] == dof
        assert 0.0 <= got[col]["p_value"] <= 1.0
    ranked = sorted(got.values(), key=lambda r: r["rank"])
    assert all(a["p_value"] <= b["p_value"] for a, b in zip(ranked, ranked[1:]))


def test_formula_features(spark, odd):
    rows = features.loan_formula_features_job(spark, odd).collect()
    grades = {r[0] for r in duck_frame(odd, "SELECT DISTINCT grade FROM loans")[0]}
    homes = {r[0] for r in duck_frame(odd, "SELECT DISTINCT home_ownership FROM loans")[0]}
    assert len(rows) == duck_frame(odd, "SELECT COUNT(*) FROM loans")[0][0][0]
    for r in rows:
        a, b = r["polynomial"][0], r["polynomial"][2]
        assert r["polynomial"] == pytest.approx([a, a * a, b, a * b, b * b], rel=1e-12)
        f = r["formula"]
        # Every level seen in fitting has a slot; an unseen level codes as all zeros.
        assert len(f) == len(grades) + len(homes) + 3
        assert f[-3:] == pytest.approx([a, b, a * b], rel=1e-12)
        # One-hot slots take the values 0 and 1, which index to themselves.
        assert r["indexed"][:-3] == f[:-3]
        assert r["label"] in (0.0, 1.0)
