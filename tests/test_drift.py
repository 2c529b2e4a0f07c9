import pytest

from tessera.plans import drift
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(drift.loan_feature_drift_job(spark, data_dir), data_dir, drift.LOAN_FEATURE_DRIFT_SQL)


def _drifts(spark, rows, **options):
    table = spark.createDataFrame(rows, "issue_year int, amount double, state string")
    return {(r["feature"], r["issue_year"]): tuple(r)[2:] for r in drift.feature_drift(table, ["amount"], ["state"], **options).collect()}


def test_equal_and_separate_distributions(spark):
    first = [(2015, float(i % 7), "CA" if i % 2 else None) for i in range(70)]
    same = [(2016, amount, state) for _, amount, state in first for _ in range(3)]
    apart = [(2017, 100.0 + i, "NY") for i in range(10)]
    got = _drifts(spark, first + same + apart, slices=3)
    assert got == {("amount", 2016): (210, 70, 0.0), ("state", 2016): (210, 70, 0.0),
                   ("amount", 2017): (10, 280, 1.0), ("state", 2017): (10, 280, 1.0)}


def test_empty_groups(spark):
    rows = [(2015, None, "CA"), (2016, 5.0, "CA"), (None, 1.0, "CA")]
    assert _drifts(spark, rows) == {("amount", 2016): (1, 0, None), ("state", 2016): (1, 1, 0.0)}
    assert _drifts(spark, rows[:1]) == {} and _drifts(spark, []) == {}
