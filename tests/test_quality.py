import pytest

from tessera.plans import quality as qa
from tests.compare import assert_matches_sql

EXACT = [
    (qa.shop_quality_suite_job, qa.SHOP_QUALITY_SUITE_SQL),
    (qa.order_freshness_job, qa.ORDER_FRESHNESS_SQL),
    (qa.customer_store_reconcile_job, qa.CUSTOMER_STORE_RECONCILE_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_each_check_can_pass_and_fail(spark):
    good = spark.createDataFrame([(1, "a@b.co", 5), (2, "c@d.io", 7)], "id int, email string, q int")
    bad = spark.createDataFrame([(1, "a@b", 0), (1, None, 700)], "id int, email string, q int")
    checks = [qa.Check("not_null", "t", "email"), qa.Check("unique", "t", "id"),
              qa.Check("between", "t", "q", {"lo": 1, "hi": 100}),
              qa.Check("regex", "t", "email", {"pattern": qa.EMAIL_PATTERN}),
              qa.Check("expression", "t", "q", {"predicate": "q > 0"})]
    ok = qa.run_checks({"t": good}, checks).collect()
    assert all(r["success"] for r in ok) and ok[0]["grade"] == "high"
    ko = qa.run_checks({"t": bad}, checks).collect()
    assert not any(r["success"] for r in ko) and ko[0]["grade"] == "low"


def test_blocking_checks_raise(spark, odd):
    tables = qa._shop_tables(spark, odd)
    report = qa.shop_quality_suite(tables)
    blocking = [r for r in report.collect() if r["check"] in ("not_null", "unique") and not r["success"]]
    if blocking:
        with pytest.raises(qa.CheckFailed):
            qa.shop_quality_suite(tables, fail_on_blocking=True)
