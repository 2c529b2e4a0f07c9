import math

import numpy as np
import pandas as pd
import pytest

from tessera.plans import credit, profiling
from tests.compare import assert_matches_sql

EXACT = [
    (credit.loan_parse_job, credit.LOAN_PARSE_SQL),
    (credit.loan_features_job, credit.LOAN_FEATURES_SQL),
    (credit.loan_status_category_job, credit.LOAN_STATUS_CATEGORY_SQL),
    (credit.loan_portfolio_job, credit.LOAN_PORTFOLIO_SQL),
    (credit.loan_risk_by_segment_job, credit.LOAN_RISK_BY_SEGMENT_SQL),
    (credit.loan_yearly_trend_job, credit.LOAN_YEARLY_TREND_SQL),
    (profiling.loan_value_counts_job, profiling.LOAN_VALUE_COUNTS_SQL),
    (profiling.loan_histogram_job, profiling.LOAN_HISTOGRAM_SQL),
    (profiling.loan_grade_purpose_crosstab_job, profiling.LOAN_GRADE_PURPOSE_CROSSTAB_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.fixture(scope="module")
def loans_pd(odd):
    return pd.read_parquet(f"{odd}/loans.parquet")


def test_risk_score_example(spark):
    df = spark.createDataFrame([(1, 1000.0, 0.0, "C", 15.0, 3, 5.0, "Current")],
                               "id long, loan_amnt double, annual_inc double, grade string, dti double, "
                               "delinq_2yrs int, revol_bal double, loan_status string")
    r = credit.loan_features(df).first()
    assert r["risk_score"] == 35.0 and r["loan_to_income"] is None and r["grade_numeric"] == 3


def test_impute_matches_pandas(spark, odd, loans_pd):
    got = credit.loan_impute_job(spark, odd).toPandas().set_index("id").sort_index()
    want = loans_pd.drop(columns=["mths_since_last_delinq", "desc"]).set_index("id").sort_index()
    assert list(got.columns) == list(want.columns)
    assert not got.isna().any().any()
    for c in want.columns:
        col = want[c]
        if col.isna().sum() == 0:
            assert (got[c] == col).all(), c
            continue
        if pd.api.types.is_numeric_dtype(col):
            fill = col.median()
            expect = col.fillna(fill).astype(float)
            if str(col.dtype).startswith("int") or str(col.dtype) == "Int32":
                expect = col.fillna(math.trunc(fill)).astype(float)
            assert np.allclose(got[c].astype(float), expect), c
        else:
            counts = col.value_counts()
            top = sorted(counts[counts == counts.max()].index)[0]
            assert (got[c] == col.fillna(top)).all(), c


def test_outliers_clip_example(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])], "id long, x double")
    out = credit.clip_iqr(df, ["x"], 3.0).orderBy("id").collect()
    assert [r["x"] for r in out] == [1.0, 2.0, 3.0, 4.0, 10.0]


def test_outliers_match_pandas(spark, odd, loans_pd):
    got = credit.loan_outliers_iqr_job(spark, odd).toPandas().set_index("id").sort_index()
    want = loans_pd.set_index("id").sort_index()
    for c in got.columns:
        col = want[c].astype(float)
        q1, q3 = col.quantile(0.25), col.quantile(0.75)
        expect = col.clip(q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
        assert np.allclose(got[c], expect, equal_nan=True), c


def test_encode_matches_pandas(spark, odd, loans_pd):
    got = credit.loan_encode_job(spark, odd).toPandas().set_index("id").sort_index()
    want = loans_pd.set_index("id").sort_index()
    for c in credit.ENCODED_COLUMNS:
        vals = want[c].fillna("None")
        order = sorted(vals.unique())
        assert (got[f"{c}_encoded"] == vals.map({v: i for i, v in enumerate(order)})).all()
    counts = want["purpose"].value_counts()
    top = sorted(counts.index, key=lambda v: (-counts[v], v))[:10]
    assert list(got["top_purposes"].iloc[0]) == top
    flags = got["purpose_flags"].map(list)
    for i, pid in enumerate(got.index):
        assert flags.iloc[i] == [int(want.loc[pid, "purpose"] == t) for t in top]


def test_profile_matches_pandas(spark, odd, loans_pd):
    got = profiling.loan_profile_job(spark, odd).toPandas().set_index("column_name")
    assert list(got.index.sort_values()) == sorted(loans_pd.columns)
    n = len(loans_pd)
    for c in loans_pd.columns:
        col = loans_pd[c]
        r = got.loc[c]
        assert r["total_values"] == n
        assert r["missing_count"] == col.isna().sum()
        assert r["unique_values"] == col.dropna().nunique()
        if pd.api.types.is_numeric_dtype(col):
            assert math.isclose(r["mean_value"], col.mean(), rel_tol=1e-9)
            assert r["top_value"] is None
        else:
            counts = col.value_counts()
            top = sorted(counts[counts == counts.max()].index)[0]
            assert r["top_value"] == top and r["top_count"] == counts.max()


def test_missing_profile_bands(spark, odd, loans_pd):
    got = profiling.loan_missing_profile_job(spark, odd).toPandas().set_index("column_name")
    for c in loans_pd.columns:
        m = loans_pd[c].isna().sum()
        assert got.loc[c, "missing"] == m
    assert got.loc["id", "band"] == "none"
    zeros = profiling.profile_missing(spark.read.parquet(f"{odd}/loans.parquet"), zero_is_missing=True)
    z = zeros.toPandas().set_index("column_name")
    assert z.loc["delinq_2yrs", "missing"] == ((loans_pd["delinq_2yrs"] == 0) | loans_pd["delinq_2yrs"].isna()).sum()


def test_profile_issues_flags(spark):
    df = spark.createDataFrame(
        [(i, "x", None if i % 3 else "a", str(i), f"t{i}") for i in range(150)],
        "id long, const string, sparse string, digits string, many string")
    got = {(r["column_name"], r["issue"]) for r in profiling.profile_issues(df).collect()}
    assert ("const", "constant") in got
    assert ("sparse", "high_missing") in got and ("sparse", "constant") in got
    assert ("digits", "numeric_as_text") in got and ("digits", "high_cardinality") in got
    assert ("many", "high_cardinality") in got and ("many", "numeric_as_text") not in got
    assert not any(c == "id" for c, _ in got)


def test_correlation_matches_pandas(spark, odd, loans_pd):
    got = profiling.loan_correlation_job(spark, odd).toPandas()
    d = loans_pd.copy()
    d["is_default"] = d["loan_status"].isin(credit.DEFAULT_STATUSES).astype(int)
    cols = [c for c in d.columns if pd.api.types.is_numeric_dtype(d[c]) and c != "id"]
    assert len(got) == len(cols) * (len(cols) - 1) // 2
    for _, r in got.iterrows():
        both = d[[r["column_a"], r["column_b"]]].dropna()
        assert r["pairs"] == len(both)
        want = both.iloc[:, 0].astype(float).corr(both.iloc[:, 1].astype(float))
        if pd.isna(want):
            assert pd.isna(r["corr"])
        else:
            assert math.isclose(r["corr"], want, rel_tol=1e-6, abs_tol=1e-9)


def test_prepared_loans_equal_the_single_steps(spark, tiny):
    loans = credit._loans(spark, tiny)
    prepared, imputed = credit.loan_prepare(loans), credit.impute_median_mode(loans)
    nums = list(credit.numeric_columns(imputed))
    steps = [credit.clip_iqr(imputed.select("id", *nums), nums, 3.0), credit.loan_parse(imputed).drop("issue_date", "earliest_cr_date"),
             credit.loan_features(imputed), credit.loan_encode(imputed).drop("top_purposes"),
             imputed.select("id", "grade", "sub_grade", "purpose", "loan_status")]
    assert prepared.columns == ["id"] + [c for step in steps for c in step.columns if c != "id"]
    for step in steps:
        assert prepared.select(*step.columns).exceptAll(step).isEmpty() and step.count() == prepared.count()
