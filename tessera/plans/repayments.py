"""What the loan book is due to pay back, month by month.

Principal and interest are proportional to the amount lent, so loans of one rate,
term, first month and status are summed before their payments are laid out: the
schedule grows with the number of different terms offered, not with the loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.sql_functions import register_functions
from tessera.plans.credit import parsed_fields, status_category
from tessera.sources.tables import read_table


def payment_shares(monthly_rate: Column, term: Column, number: Column) -> tuple[Column, Column]:
    """Principal and interest in payment ``number`` of ``term`` equal ones, for each
    unit lent.  Powers of the growth factor are taken relative to the last payment,
    so neither tiny nor huge rates lose digits or overflow."""
    growth = F.log1p(monthly_rate)
    repaid = -F.expm1(-term * growth)
    principal = F.when(monthly_rate == 0, 1 / term).otherwise(monthly_rate * F.exp((number - 1 - term) * growth) / repaid)
    interest = F.when(monthly_rate == 0, F.lit(0.0)).otherwise(monthly_rate * -F.expm1((number - 1 - term) * growth) / repaid)
    return principal, interest


def cash_flow(loans: DataFrame) -> DataFrame:
    """Payments, principal and interest due per calendar month and loan status.  A
    loan without a readable rate, date or term, with a negative rate or with a term
    of 0 has no payments.  An unknown amount counts as payments of no money."""
    fields = parsed_fields()
    terms = loans.select(
        fields["int_rate_num"].alias("rate"), fields["term_numeric"].alias("term"), fields["issue_date"].alias("issued"),
        status_category().alias("loan_status_category"), F.coalesce(F.col("loan_amnt").cast("double"), F.lit(0.0)).alias("lent"))
    alike = (terms.where("rate >= 0 AND NOT isnan(rate) AND term > 0 AND issued IS NOT NULL")
             .groupBy("rate", "term", "issued", "loan_status_category")
             .agg(F.count(F.lit(1)).alias("loans"), F.sum("lent").alias("lent")))
    numbers = loans.sparkSession.tvf.explode(F.sequence(F.lit(1), F.col("term").outer())).toDF("number")
    principal, interest = payment_shares(F.col("rate") / 1200, F.col("term"), F.col("number"))
    return (alike.lateralJoin(numbers)
            .groupBy(F.add_months("issued", F.col("number")).alias("due_month"), "loan_status_category")
            .agg(F.sum("loans").alias("payments"), F.sum(F.col("lent") * principal).alias("principal"),
                 F.sum(F.col("lent") * interest).alias("interest")))


def payment_plan(loans: DataFrame) -> DataFrame:
    """Every payment that each loan is due to make, written in SQL with the
    library's own functions.  Loans without payments are those of ``cash_flow``."""
    register_functions(loans.sparkSession)
    return loans.sparkSession.sql("""
        SELECT id, p.*
        FROM (SELECT id, coalesce(CAST(loan_amnt AS DOUBLE), 0) AS lent, rate_percent(int_rate) AS percent,
                     leading_number(term) AS months, month_start(issue_d) AS issued FROM {loans}) AS l,
             LATERAL equal_payments(lent, percent, months, issued) AS p""", loans=loans)


def loan_payment_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_plan(read_table(spark, data_dir, "loans"))


def loan_cash_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cash_flow(read_table(spark, data_dir, "loans"))


# Every payment of every loan, one by one.
LOAN_CASH_FLOW_SQL = r"""
WITH parsed AS (
  SELECT try_cast(regexp_replace(int_rate, '[\s%]', '', 'g') AS DOUBLE) / 1200 AS r,
         try_cast(regexp_extract(term, '(\d+)', 1) AS INT) AS n,
         CAST(try_strptime(trim(issue_d), '%b-%Y') AS DATE) AS issued, coalesce(loan_amnt, 0) AS lent, lower(loan_status) AS s
  FROM loans),
payments AS (SELECT *, unnest(range(1, n + 1)) AS k FROM parsed WHERE r >= 0 AND n > 0 AND issued IS NOT NULL)
SELECT CAST(issued + to_months(CAST(k AS INT)) AS DATE) AS due_month,
       CASE WHEN s IS NULL THEN 'Unknown' WHEN contains(s, 'charged off') OR contains(s, 'default') THEN 'Charged Off/Default'
            WHEN contains(s, 'fully paid') THEN 'Fully Paid' WHEN contains(s, 'current') OR contains(s, 'in progress') THEN 'Current'
            WHEN contains(s, 'late') OR contains(s, 'grace') THEN 'Late' ELSE 'Other' END AS loan_status_category,
       count(*) AS payments,
       sum(CASE WHEN r = 0 THEN lent / n ELSE lent * r * (1 + r) ** (k - 1) / ((1 + r) ** n - 1) END) AS principal,
       sum(CASE WHEN r = 0 THEN 0 ELSE lent * r * ((1 + r) ** n - (1 + r) ** (k - 1)) / ((1 + r) ** n - 1) END) AS interest
FROM payments GROUP BY 1, 2
"""
