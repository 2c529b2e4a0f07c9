"""Consumer-loan preparation and credit-risk reports.

The raw ``loans`` table carries text-coded numbers (``' 13.49%'``,
``' 36 months'``, ``'10+ years'``, ``'Dec-2015'``) and a free-text outcome.
Parsing, feature derivation and encoding are column expressions over one
scan.  Statistics that must be fitted (medians, modes, quartile fences,
category codes) are computed as distributed aggregates whose results are a
handful of values per column, and only those reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.quantiles import column_quantiles
from tessera.sources.tables import read_table

# Outcomes counted as a default by the risk features.
DEFAULT_STATUSES = ["Charged Off", "Default", "Late (31-120 days)"]
# Outcomes counted as a default by the portfolio summary.
PORTFOLIO_DEFAULT_STATUSES = ["Charged Off", "Default"]
# Columns too sparse to impute.
SPARSE_COLUMNS = ["mths_since_last_delinq", "desc"]
# Category columns given zero-based codes.
ENCODED_COLUMNS = ["home_ownership", "verification_status", "purpose", "addr_state", "application_type"]
GRADES = "ABCDEFG"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("id",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


# ---------------------------------------------------------------------------
# Parsing and features.

def month_year_date(c: str | Column) -> Column:
    """'Mon-YYYY' with an English month abbreviation to the month's first
    day; null when unreadable."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.try_to_timestamp(F.trim(col), F.lit("MMM-yyyy")))


def leading_number(c: str | Column) -> Column:
    """First run of digits as an integer, null when there is none."""
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(col, r"(\d+)", 1)
    return F.when(digits != "", digits.cast("int"))


def rate_percent(c: str | Column) -> Column:
    """'13.49%' (white space allowed) as 13.49; null when not a number."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"[\s%]", "").try_cast("double")


def parsed_fields() -> dict[str, Column]:
    """Numbers and dates read from the text-coded loan fields."""
    issue = month_year_date("issue_d")
    return {
        "int_rate_num": rate_percent("int_rate"), "issue_date": issue, "issue_year": F.year(issue), "issue_month": F.month(issue),
        "term_numeric": leading_number("term"), "emp_length_numeric": F.coalesce(leading_number("emp_length"), F.lit(0)),
        "earliest_cr_date": month_year_date("earliest_cr_line")}


def loan_parse(loans: DataFrame) -> DataFrame:
    return loans.select("id", *[c.alias(name) for name, c in parsed_fields().items()])


def is_default(statuses: Sequence[str] = DEFAULT_STATUSES) -> Column:
    return F.coalesce(F.col("loan_status").isin(list(statuses)), F.lit(False)).cast("int")


def grade_number(c: str | Column = "grade") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return (F.when(col.isin(list(GRADES)), F.instr(F.lit(GRADES), col))).cast("int")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n / d)


def mean_of_present(*cols: Column) -> Column:
    """Mean of the non-null values among several columns, null if none."""
    total = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in cols), F.lit(0.0))
    present = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    return F.when(present > 0, total / present)


def risk_fields(default_statuses: Sequence[str] = DEFAULT_STATUSES) -> dict[str, Column]:
    """Risk features and the default label of a loan."""
    grade = grade_number()
    return {
        "loan_to_income": safe_ratio("loan_amnt", "annual_inc"), "revol_to_income": safe_ratio("revol_bal", "annual_inc"),
        "grade_numeric": grade, "is_default": is_default(default_statuses),
        "risk_score": mean_of_present(grade * 20, F.col("dti"), F.col("delinq_2yrs") * 10)}


def loan_features(loans: DataFrame, default_statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    return loans.select("id", *[c.alias(name) for name, c in risk_fields(default_statuses).items()])


def status_category(c: str | Column = "loan_status") -> Column:
    """Free-text loan status to a small set of categories; first match wins."""
    s = F.lower(F.col(c) if isinstance(c, str) else c)
    return (F.when(s.isNull(), "Unknown")
             .when(s.contains("charged off") | s.contains("default"), "Charged Off/Default")
             .when(s.contains("fully paid"), "Fully Paid")
             .when(s.contains("current") | s.contains("in progress"), "Current")
             .when(s.contains("late") | s.contains("grace"), "Late")
             .otherwise("Other"))


def loan_status_category(loans: DataFrame) -> DataFrame:
    return loans.select("id", "loan_status", status_category().alias("loan_status_category"))


# ---------------------------------------------------------------------------
# Fitted cleaning steps.

def column_modes(df: DataFrame, cols: Sequence[str]) -> dict:
    """Most frequent non-null value per text column, smallest text on ties.
    Counted per (column, value) with partial aggregation, then reduced by a
    min over (-count, value) -- an aggregate, so no column's values meet in
    one task."""
    if not cols:
        return {}
    long = df.unpivot([], [F.col(c).cast("string") for c in cols], "column", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").count()
    best = counts.groupBy("column").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("b"))
    return {r["column"]: r["b"]["value"] for r in best.collect()}


def null_counts(df: DataFrame, cols: Sequence[str]) -> dict:
    row = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]).first()
    return row.asDict()


def impute_median_mode(df: DataFrame, drop: Sequence[str] = SPARSE_COLUMNS) -> DataFrame:
    """Drop the sparse columns, then fill nulls: exact median for numbers,
    most frequent value for text.  Only columns that have nulls are fitted."""
    kept = df.drop(*drop)
    nulls = null_counts(kept, kept.columns)
    nums = [c for c in numeric_columns(kept, exclude=()) if nulls[c] > 0]
    texts = [c for c in text_columns(kept) if nulls[c] > 0]
    medians = {c: q[0.5] for c, q in column_quantiles(kept, nums, [0.5]).items() if q}
    modes = column_modes(kept, texts)
    fills = {**medians, **modes}
    types = dict(kept.dtypes)
    return kept.select(*[
        F.coalesce(F.col(c), F.lit(fills[c]).cast(types[c])).alias(c) if c in fills else F.col(c)
        for c in kept.columns])


def clip_iqr(df: DataFrame, cols: Sequence[str], k: float = 3.0) -> DataFrame:
    """Clip each column to [Q1 - k*IQR, Q3 + k*IQR] with exact linear
    quartiles; values become doubles, nulls stay null."""
    return df.select(*_clipped(df, cols, k))


def _clipped(df: DataFrame, cols: Sequence[str], k: float) -> list[Column]:
    q = column_quantiles(df, cols, [0.25, 0.75])
    exprs = []
    for c in df.columns:
        if c in cols and q.get(c):
            q1, q3 = q[c][0.25], q[c][0.75]
            lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
            v = F.col(c).cast("double")
            exprs.append(F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v).alias(c))
        elif c in cols:
            exprs.append(F.col(c).cast("double").alias(c))
        else:
            exprs.append(F.col(c))
    return exprs


def loan_outliers_iqr(loans: DataFrame, k: float = 3.0) -> DataFrame:
    cols = numeric_columns(loans)
    return clip_iqr(loans, cols, k).select("id", *cols)


def sorted_codes(df: DataFrame, col: str) -> DataFrame:
    """(value, code) with code = zero-based position among the column's
    distinct values in code-point order, null written as 'None'.  One row
    per distinct value; the numbering window runs over that small table."""
    v = F.coalesce(F.col(col), F.lit("None")).alias("_value")
    distinct = df.select(v).distinct()
    return distinct.select("_value", (F.row_number().over(Window.orderBy("_value")) - 1)
                           .cast("int").alias(f"{col}_encoded"))


def top_values(df: DataFrame, col: str, k: int = 10) -> list:
    """The k most frequent non-null values, ties by ascending text."""
    rows = (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .orderBy(F.desc("count"), F.asc(col)).limit(k).collect())
    return [r[col] for r in rows]


def loan_encode(loans: DataFrame, cols: Sequence[str] = ENCODED_COLUMNS, k: int = 10) -> DataFrame:
    return _with_codes(loans.select("id", *cols), loans, cols, k).select(
        "id", *[f"{c}_encoded" for c in cols], "top_purposes", "purpose_flags")


def _with_codes(out: DataFrame, loans: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """``out`` with the codes that the values of ``loans`` give its columns."""
    for c in cols:
        codes = sorted_codes(loans, c)
        # One row per distinct value; adaptive execution broadcasts it when
        # it is measured small, and shuffles it otherwise.
        out = (out.withColumn("_value", F.coalesce(F.col(c), F.lit("None")))
                  .join(codes, "_value", "left").drop("_value"))
    top = top_values(loans, "purpose", k)
    flags = F.array(*[(F.col("purpose") == F.lit(v)).cast("int") for v in top]) if top \
        else F.array().cast("array<int>")
    flags = F.transform(flags, lambda x: F.coalesce(x, F.lit(0)))
    return out.withColumns({"top_purposes": F.array(*[F.lit(v) for v in top]).cast("array<string>"), "purpose_flags": flags})


# ---------------------------------------------------------------------------
# Reports.

def loan_portfolio(loans: DataFrame, default_statuses: Sequence[str] = PORTFOLIO_DEFAULT_STATUSES) -> DataFrame:
    kept = (loans.fillna(0, subset=["delinq_2yrs", "revol_util"])
            .where(F.col("loan_amnt").isNotNull() & F.col("annual_inc").isNotNull()))
    return kept.agg(
        F.count(F.lit(1)).alias("total_loans"), F.avg("loan_amnt").alias("avg_loan"),
        F.avg(is_default(default_statuses).cast("double")).alias("default_rate"),
        F.sum("loan_amnt").alias("total_volume"))


def loan_risk_by_segment(loans: DataFrame, segment: str = "grade") -> DataFrame:
    per = loans.groupBy(F.col(segment).cast("string").alias("segment")).agg(
        F.count(F.lit(1)).alias("loans"), F.avg("loan_amnt").alias("avg_amount"),
        F.sum("loan_amnt").alias("total_volume"),
        F.avg(is_default().cast("double")).alias("_rate"))
    rank = Window.orderBy(F.desc("_rate"), F.asc_nulls_last("segment"))
    return per.select("segment", "loans", "avg_amount", "total_volume",
                      F.round(F.col("_rate") * 100, 2).alias("default_pct"),
                      F.row_number().over(rank).cast("int").alias("risk_rank"))


def loan_yearly_trend(loans: DataFrame) -> DataFrame:
    year = F.year(month_year_date("issue_d"))
    return loans.groupBy(year.alias("issue_year")).agg(
        F.count(F.lit(1)).alias("loans"), F.avg("loan_amnt").alias("avg_amount"),
        F.sum("loan_amnt").alias("total_amount"), F.avg(rate_percent("int_rate")).alias("avg_int_rate"),
        F.round(F.avg(is_default().cast("double")) * 100, 2).alias("default_pct"))


def impute_income_by_title(loans: DataFrame, min_known: int = 30) -> DataFrame:
    """Missing incomes filled with the mean of the job title.  Titles with few
    known incomes are pooled, and the overall mean stands in for a group
    without any."""
    title = F.lower(F.regexp_replace("emp_title", r"^\s+|\s+$", ""))
    titled = loans.select("id", "annual_inc", F.when(title != "", title).alias("_title"))
    known = titled.groupBy("_title").agg(F.count("annual_inc").alias("_n"), F.sum("annual_inc").alias("_sum"))
    own = (F.col("_n") >= min_known) & F.col("_title").isNotNull()
    pooled = known.agg(F.sum(F.when(~own, F.col("_sum"))) / F.sum(F.when(~own, F.col("_n"))), F.sum("_sum") / F.sum("_n")).first()
    means = known.where(own).select("_title", (F.col("_sum") / F.col("_n")).alias("_mean"))
    fallback = F.lit(pooled[0] if pooled[0] is not None else pooled[1]).cast("double")
    return titled.join(means, "_title", "left").select(
        "id", F.when(F.col("_mean").isNotNull(), F.col("_title")).alias("title_group"),
        F.coalesce("annual_inc", "_mean", fallback).alias("annual_inc"), F.col("annual_inc").isNull().alias("imputed"))


def loan_prepare(loans: DataFrame) -> DataFrame:
    """The whole preparation job: drop sparse columns and impute, parse the
    text-coded fields, derive risk features and the label, clip numeric
    outliers at k = 3 and encode categories, giving one model-ready row per
    loan."""
    imputed = impute_median_mode(loans)
    nums = list(numeric_columns(imputed))
    derived = {name: c for name, c in (parsed_fields() | risk_fields()).items() if name not in ("issue_date", "earliest_cr_date")}
    labels = ["grade", "sub_grade", "purpose", "loan_status"]
    # Everything but the codes comes from the loan's own row, in one projection.
    rows = imputed.select(*_clipped(imputed.select("id", *nums), nums, 3.0), *[c.alias(name) for name, c in derived.items()],
                          *dict.fromkeys([*ENCODED_COLUMNS, *labels]))
    return _with_codes(rows, imputed, ENCODED_COLUMNS).select(
        "id", *nums, *derived, *[f"{c}_encoded" for c in ENCODED_COLUMNS], "purpose_flags", *labels)


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")


def loan_income_impute_job(spark, data_dir):
    return impute_income_by_title(_loans(spark, data_dir))


def loan_parse_job(spark, data_dir):
    return loan_parse(_loans(spark, data_dir))


def loan_impute_job(spark, data_dir):
    return impute_median_mode(_loans(spark, data_dir))


def loan_features_job(spark, data_dir):
    return loan_features(_loans(spark, data_dir))


def loan_outliers_iqr_job(spark, data_dir):
    return loan_outliers_iqr(_loans(spark, data_dir))


def loan_status_category_job(spark, data_dir):
    return loan_status_category(_loans(spark, data_dir))


def loan_encode_job(spark, data_dir):
    return loan_encode(_loans(spark, data_dir))


def loan_portfolio_job(spark, data_dir):
    return loan_portfolio(_loans(spark, data_dir))


def loan_risk_by_segment_job(spark, data_dir):
    return loan_risk_by_segment(_loans(spark, data_dir))


def loan_yearly_trend_job(spark, data_dir):
    return loan_yearly_trend(_loans(spark, data_dir))


def loan_prepare_job(spark, data_dir):
    return loan_prepare(_loans(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results, used as test oracles.

LOAN_PARSE_SQL = """
SELECT id, TRY_CAST(regexp_replace(int_rate, '[\\s%]', '', 'g') AS DOUBLE) AS int_rate_num,
       CAST(try_strptime(trim(issue_d), '%b-%Y') AS DATE) AS issue_date,
       CAST(year(try_strptime(trim(issue_d), '%b-%Y')) AS INTEGER) AS issue_year,
       CAST(month(try_strptime(trim(issue_d), '%b-%Y')) AS INTEGER) AS issue_month,
       CAST(NULLIF(regexp_extract(term, '(\\d+)', 1), '') AS INTEGER) AS term_numeric,
       coalesce(CAST(NULLIF(regexp_extract(emp_length, '(\\d+)', 1), '') AS INTEGER), 0) AS emp_length_numeric,
       CAST(try_strptime(trim(earliest_cr_line), '%b-%Y') AS DATE) AS earliest_cr_date
FROM loans
"""

LOAN_FEATURES_SQL = """
SELECT id, CASE WHEN annual_inc <> 0 THEN loan_amnt / annual_inc END AS loan_to_income,
       CASE WHEN annual_inc <> 0 THEN revol_bal / annual_inc END AS revol_to_income,
       CAST(CASE WHEN grade IN ('A','B','C','D','E','F','G') THEN strpos('ABCDEFG', grade) END AS INTEGER) AS grade_numeric,
       CAST(coalesce(loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)'), false) AS INTEGER) AS is_default,
       (SELECT avg(v) FROM (SELECT unnest([20.0 * CASE WHEN grade IN ('A','B','C','D','E','F','G')
                                                        THEN strpos('ABCDEFG', grade) END,
                                           dti, 10.0 * delinq_2yrs]) AS v)) AS risk_score
FROM loans
"""

LOAN_STATUS_CATEGORY_SQL = """
SELECT id, loan_status,
       CASE WHEN loan_status IS NULL THEN 'Unknown'
            WHEN contains(lower(loan_status), 'charged off') OR contains(lower(loan_status), 'default')
              THEN 'Charged Off/Default'
            WHEN contains(lower(loan_status), 'fully paid') THEN 'Fully Paid'
            WHEN contains(lower(loan_status), 'current') OR contains(lower(loan_status), 'in progress') THEN 'Current'
            WHEN contains(lower(loan_status), 'late') OR contains(lower(loan_status), 'grace') THEN 'Late'
            ELSE 'Other' END AS loan_status_category
FROM loans
"""

LOAN_PORTFOLIO_SQL = """
SELECT count(*) AS total_loans, avg(loan_amnt) AS avg_loan,
       avg(CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1.0 ELSE 0.0 END) AS default_rate,
       sum(loan_amnt) AS total_volume
FROM loans WHERE loan_amnt IS NOT NULL AND annual_inc IS NOT NULL
"""

LOAN_RISK_BY_SEGMENT_SQL = """
WITH s AS (
  SELECT grade AS segment, count(*) AS loans, avg(loan_amnt) AS avg_amount, sum(loan_amnt) AS total_volume,
         avg(CASE WHEN loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)') THEN 1.0 ELSE 0.0 END) AS r
  FROM loans GROUP BY grade)
SELECT segment, loans, avg_amount, total_volume, round(r * 100, 2) AS default_pct,
       CAST(row_number() OVER (ORDER BY r DESC, segment ASC NULLS LAST) AS INTEGER) AS risk_rank
FROM s
"""

LOAN_YEARLY_TREND_SQL = """
SELECT CAST(year(try_strptime(trim(issue_d), '%b-%Y')) AS INTEGER) AS issue_year, count(*) AS loans,
       avg(loan_amnt) AS avg_amount, sum(loan_amnt) AS total_amount,
       avg(TRY_CAST(regexp_replace(int_rate, '[\\s%]', '', 'g') AS DOUBLE)) AS avg_int_rate,
       round(avg(CASE WHEN loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)') THEN 1.0 ELSE 0.0 END) * 100, 2)
         AS default_pct
FROM loans GROUP BY 1
"""

LOAN_INCOME_IMPUTE_SQL = r"""
WITH t AS (SELECT id, annual_inc, nullif(lower(regexp_replace(emp_title, '^\s+|\s+$', '', 'g')), '') AS title FROM loans),
k AS (SELECT title FROM t WHERE title IS NOT NULL GROUP BY 1 HAVING count(annual_inc) >= 30),
g AS (SELECT t.*, k.title AS title_group FROM t LEFT JOIN k ON t.title = k.title),
m AS (SELECT title_group, avg(annual_inc) AS mean FROM g GROUP BY 1)
SELECT id, g.title_group, coalesce(annual_inc, mean, (SELECT avg(annual_inc) FROM t)) AS annual_inc, annual_inc IS NULL AS imputed
FROM g JOIN m ON g.title_group IS NOT DISTINCT FROM m.title_group
"""
