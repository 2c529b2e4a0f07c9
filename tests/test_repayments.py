import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import repayments
from tests.compare import assert_matches_sql

LOAN = "loan_amnt double, int_rate string, term string, issue_d string, earliest_cr_line string, emp_length string, loan_status string"


def loan(amount, rate, term, issued="Dec-2015", status="Current"):
    return amount, rate, term, issued, None, None, status


@pytest.mark.parametrize("which", ["small", "odd"])
def test_cash_flow_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(repayments.loan_cash_flow_job(spark, data_dir), data_dir, repayments.LOAN_CASH_FLOW_SQL)


def test_a_loan_is_paid_back_in_equal_payments(spark):
    rows = repayments.cash_flow(spark.createDataFrame([loan(1200.0, " 12%", " 12 months")], LOAN)).orderBy("due_month").collect()
    assert [r["due_month"] for r in rows] == [dt.date(2016, m, 1) for m in range(1, 13)]
    assert rows[0]["interest"] == pytest.approx(12)
    assert all(r["principal"] + r["interest"] == pytest.approx(106.6185, abs=1e-4) for r in rows)
    assert sum(r["principal"] for r in rows) == pytest.approx(1200)


def test_loans_have_none_one_or_several_payments(spark):
    without = [loan(5.0, None, "36"), loan(5.0, "-1%", "36"), loan(5.0, "1%", "0 months"), loan(5.0, "1%", None), loan(5.0, "1%", "3", None)]
    rows = without + [loan(7.0, "0%", "1 month", status="one"), loan(9.0, "0%", "3 months"), loan(None, "5%", "3 months")]
    got = repayments.cash_flow(spark.createDataFrame(rows, LOAN)).groupBy("loan_status_category").sum("payments", "principal")
    assert {tuple(r) for r in got.collect()} == {("Other", 1, 7.0), ("Current", 6, 9.0)}


def test_tiny_and_huge_rates_keep_their_digits(spark):
    rows = [loan(1000.0, "0.0000000001%", "360", status="Current"), loan(1000.0, "900000%", "360", status="Late")]
    got = repayments.cash_flow(spark.createDataFrame(rows, LOAN)).groupBy("loan_status_category").sum("principal").collect()
    assert [r[1] for r in got] == [pytest.approx(1000), pytest.approx(1000)]


def test_no_loans(spark):
    assert repayments.cash_flow(spark.createDataFrame([], LOAN)).count() == 0


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_payment_plans_add_up_to_the_cash_flow(spark, request, which):
    data_dir = request.getfixturevalue(which)

    def by_month(rows, payments):
        sums = rows.groupBy("due_month").agg(payments, F.sum("principal"), F.sum("interest")).orderBy("due_month").collect()
        return [r[0] for r in sums], [x for r in sums for x in r[1:]]

    months, sums = by_month(repayments.loan_payment_plan_job(spark, data_dir), F.count("number"))
    want_months, want_sums = by_month(repayments.loan_cash_flow_job(spark, data_dir), F.sum("payments"))
    assert months == want_months and sums == pytest.approx(want_sums)


def test_payment_plan_has_none_one_or_several_rows(spark):
    rows = [(1, 6.0, "0%", "3 months", "Dec-2015"), (2, 5.0, "x", "3 months", "Dec-2015"), (3, 5.0, "12%", "1 month", "Jan-2016"),
            (4, 5.0, "1%", "none", "Jan-2016"), (5, 5.0, None, None, None)]
    plan = repayments.payment_plan(spark.createDataFrame(rows, "id int, loan_amnt double, int_rate string, term string, issue_d string"))
    assert [tuple(r) for r in plan.orderBy("id", "number").collect()] == [
        (1, 1, dt.date(2016, 1, 1), 2.0, 0.0), (1, 2, dt.date(2016, 2, 1), 2.0, 0.0), (1, 3, dt.date(2016, 3, 1), 2.0, 0.0),
        (3, 1, dt.date(2016, 2, 1), pytest.approx(5.0), pytest.approx(0.05))]
