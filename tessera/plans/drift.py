"""How far the features of new loans have moved from those of earlier years,
which default models learned from.

Rows are first counted per distinct value of a feature, one column for each
year, so a value that many loans share is one row from then on.  The shares of
loans up to each value need those counts in order: each feature is cut into
slices at its own approximate quantiles and every slice starts from the total of
those before it, so no task holds a whole feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.credit import ENCODED_COLUMNS, numeric_columns, parsed_fields
from tessera.sources.tables import read_table

DRIFT_SCHEMA = "feature string, issue_year int, loans bigint, earlier_loans bigint, drift double"


def _counts_by_value(rows: DataFrame, features: Sequence[str], kind: str, years: Sequence[int]) -> DataFrame:
    """(feature, value, n0, n1, ...): loans of each year with that value."""
    typed = rows.select("issue_year", *[F.col(c).cast(kind).alias(c) for c in features])
    return (typed.unpivot("issue_year", list(features), "feature", "value").groupBy("feature", "value")
            .agg(*[F.count_if(F.col("issue_year") == y).alias(f"n{i}") for i, y in enumerate(years)]))


def _cumulated(counts: DataFrame, names: Sequence[str], slices: int) -> DataFrame:
    """``counts`` with each count replaced by that of all values up to this one."""
    cuts = counts.groupBy("feature").agg(
        F.percentile_approx("value", [i / slices for i in range(1, slices)], 10_000).alias("cuts"))
    # One row for each feature, of at most ``slices`` numbers.
    sliced = (counts.join(F.broadcast(cuts), "feature")
              .withColumn("slice", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts"))
    before = Window.partitionBy("feature").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy("feature", "slice").agg(*[F.sum(n).alias(n) for n in names])
              .select("feature", "slice", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in names]))
    inside = Window.partitionBy("feature", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.select("feature", "slice", *[F.sum(n).over(inside).alias(n) for n in names])
    return (summed.join(F.broadcast(starts), ["feature", "slice"])
            .select("feature", *[(F.col(n) + F.col(f"{n}_before")).alias(n) for n in names]))


def _gap(i: int) -> Column:
    """Difference between the shares of year ``i`` and of all years before it;
    null if either has no loans."""
    def share(total: str, years: range) -> Column:
        n, of = (sum((F.col(f"{c}{j}") for j in years), F.lit(0)) for c in ("n", total))
        return F.when(of > 0, n / of)

    return F.abs(share("all", range(i, i + 1)) - share("all", range(i)))


def _drift(counts: DataFrame, totals: DataFrame, years: Sequence[int], combine) -> DataFrame:
    """One row per feature and year but the first."""
    gaps = (counts.join(F.broadcast(totals), "feature").groupBy("feature")
            .agg(*[combine(_gap(i)).alias(f"drift{i}") for i in range(1, len(years))]))
    by_year = [F.struct(F.lit(y).alias("issue_year"), F.col(f"all{i}").alias("loans"),
                        sum((F.col(f"all{j}") for j in range(i)), F.lit(0)).cast("bigint").alias("earlier_loans"),
                        F.col(f"drift{i}").alias("drift")) for i, y in enumerate(years) if i]
    return totals.join(gaps, "feature", "left").select("feature", F.inline(F.array(*by_year)))


def feature_drift(rows: DataFrame, numbers: Sequence[str], texts: Sequence[str], slices: int = 64) -> DataFrame:
    """Compare each ``issue_year`` with all years before it, feature by feature.

    For numbers, drift is the greatest difference between the two groups' shares
    of loans up to any value, nulls left out.  For texts it is half the summed
    difference between the shares of each value, null being one.  It is null if a
    group is empty, and there are no rows if all loans are of one year."""
    dated = rows.where(F.col("issue_year").isNotNull())
    # One row for each calendar year.
    years = [r[0] for r in dated.select("issue_year").distinct().orderBy("issue_year").collect()]
    if len(years) < 2:
        return rows.sparkSession.createDataFrame([], DRIFT_SCHEMA)
    names = [f"n{i}" for i in range(len(years))]

    by_number = _counts_by_value(dated, numbers, "double", years)
    present = F.col("value").isNotNull()
    number_totals = by_number.groupBy("feature").agg(
        *[F.sum(F.when(present, F.col(n)).otherwise(0)).alias(f"all{n[1:]}") for n in names])
    by_text = _counts_by_value(dated, texts, "string", years)
    text_totals = by_text.groupBy("feature").agg(*[F.sum(n).alias(f"all{n[1:]}") for n in names])
    return _drift(_cumulated(by_number.where(present), names, slices), number_totals, years, F.max).unionByName(
        _drift(by_text, text_totals, years, lambda gap: F.sum(gap) / 2))


def loan_feature_drift(loans: DataFrame) -> DataFrame:
    """Drift of the interest rate, every numeric column and the categories."""
    parsed = parsed_fields()
    numbers = numeric_columns(loans)
    rows = loans.select(parsed["issue_year"].alias("issue_year"), parsed["int_rate_num"].alias("int_rate_num"),
                        *numbers, *ENCODED_COLUMNS)
    return feature_drift(rows, ["int_rate_num", *numbers], ENCODED_COLUMNS)


def loan_feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_feature_drift(read_table(spark, data_dir, "loans"))


LOAN_FEATURE_DRIFT_SQL = """
WITH d AS (
  SELECT *, CAST(year(try_strptime(trim(issue_d), '%b-%Y')) AS INTEGER) AS y,
         TRY_CAST(regexp_replace(int_rate, '[\\s%]', '', 'g') AS DOUBLE) AS int_rate_num
  FROM loans),
long AS (
  SELECT y, feature, CAST(value AS DOUBLE) AS number, NULL AS txt, true AS numeric
  FROM (SELECT y, int_rate_num, loan_amnt, installment, annual_inc, dti, CAST(delinq_2yrs AS DOUBLE) AS delinq_2yrs,
               CAST(inq_last_6mths AS DOUBLE) AS inq_last_6mths, mths_since_last_delinq, CAST(open_acc AS DOUBLE) AS open_acc,
               CAST(pub_rec AS DOUBLE) AS pub_rec, revol_bal, revol_util, CAST(total_acc AS DOUBLE) AS total_acc,
               total_pymnt, total_rec_prncp, total_rec_int, last_pymnt_amnt FROM d)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (
    int_rate_num, loan_amnt, installment, annual_inc, dti, delinq_2yrs, inq_last_6mths, mths_since_last_delinq, open_acc,
    pub_rec, revol_bal, revol_util, total_acc, total_pymnt, total_rec_prncp, total_rec_int, last_pymnt_amnt))
  UNION ALL
  SELECT y, feature, NULL, value, false
  FROM (SELECT y, home_ownership, verification_status, purpose, addr_state, application_type FROM d)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (home_ownership, verification_status, purpose, addr_state, application_type))),
years AS (SELECT DISTINCT y AS issue_year FROM d WHERE y > (SELECT min(y) FROM d)),
counted AS (
  SELECT feature, issue_year, numeric, number, txt,
         count(*) FILTER (WHERE y = issue_year AND (number IS NOT NULL OR NOT numeric)) AS now,
         count(*) FILTER (WHERE y < issue_year AND (number IS NOT NULL OR NOT numeric)) AS past
  FROM long JOIN years ON y <= issue_year GROUP BY ALL),
shares AS (
  SELECT *, sum(now) OVER a AS all_now, sum(past) OVER a AS all_past,
         sum(now) OVER upto AS now_upto, sum(past) OVER upto AS past_upto
  FROM counted
  WINDOW a AS (PARTITION BY feature, issue_year),
         upto AS (PARTITION BY feature, issue_year ORDER BY number NULLS FIRST))
SELECT feature, issue_year, CAST(any_value(all_now) AS BIGINT) AS loans, CAST(any_value(all_past) AS BIGINT) AS earlier_loans,
       CASE WHEN any_value(all_now) = 0 OR any_value(all_past) = 0 THEN NULL
            WHEN any_value(numeric) THEN max(abs(now_upto / all_now - past_upto / all_past))
            ELSE sum(abs(now / all_now - past / all_past)) / 2 END AS drift
FROM shares GROUP BY feature, issue_year
"""
