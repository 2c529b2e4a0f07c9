"""Column profiles and distribution summaries for any table.

Distinct counts and most frequent values are computed from one aggregation
of (column, value) pairs over the unpivoted table, so partial aggregation
runs per task before the shuffle and no column's values are gathered in one
place; min, max and mean come from one more pass.  Each result has one row
per column (or per bin, pair, value), so these reports stay small.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.credit import NUMERIC_TYPES, is_default, numeric_columns
from tessera.sources.tables import read_table


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def value_frequencies(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column, value, count) for every non-null value of every column,
    values as text."""
    cols = list(cols or df.columns)
    long = df.unpivot([], [F.col(c).cast("string").alias(c) for c in cols], "column", "value")
    return long.where(F.col("value").isNotNull()).groupBy("column", "value").count()


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, rows, missing count and percent, distinct values; min, max, mean
    for numbers; most frequent value (smallest text on ties) and its count
    for other columns."""
    spark = df.sparkSession
    fields = df.schema.fields
    nums = [f.name for f in fields if _is_numeric(f.dataType)]
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{i}") for i, f in enumerate(fields)],
        *[F.min(F.col(c).cast("double")).alias(f"min_{c}") for c in nums],
        *[F.max(F.col(c).cast("double")).alias(f"max_{c}") for c in nums],
        *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in nums]).first()
    freq = value_frequencies(df).groupBy("column").agg(
        F.count(F.lit(1)).alias("unique_values"),
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("top"))
    rows = stats["_rows"]
    meta = spark.createDataFrame(
        [(f.name, i, f.dataType.simpleString(), rows, stats[f"n_{i}"],
          stats[f"min_{f.name}"] if f.name in nums else None,
          stats[f"max_{f.name}"] if f.name in nums else None,
          stats[f"avg_{f.name}"] if f.name in nums else None,
          f.name in nums) for i, f in enumerate(fields)],
        "column_name string, position int, data_type string, total_values bigint, missing_count bigint, "
        "min_value double, max_value double, mean_value double, numeric boolean")
    j = meta.join(freq, meta["column_name"] == freq["column"], "left")
    return j.select(
        "column_name", "data_type", "total_values", "missing_count",
        F.round(F.col("missing_count") / F.col("total_values") * 100, 2).alias("missing_percentage"),
        F.coalesce("unique_values", F.lit(0)).cast("bigint").alias("unique_values"),
        "min_value", "max_value", "mean_value",
        F.when(~F.col("numeric"), F.col("top.value")).alias("top_value"),
        F.when(~F.col("numeric"), -F.col("top.neg")).cast("bigint").alias("top_count"))


def profile_missing(df: DataFrame, zero_is_missing: bool = False) -> DataFrame:
    """Missing share per column, banded at 0, 20, 50 and 80 percent.  With
    ``zero_is_missing``, numeric zeros and NaN count as missing as well."""
    spark = df.sparkSession

    def missing(f: T.StructField):
        c = F.col(f.name)
        cond = c.isNull()
        if zero_is_missing and _is_numeric(f.dataType):
            cond = cond | (c == 0)
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                cond = cond | F.isnan(c)
        return F.count(F.when(cond, 1))

    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[missing(f).alias(f"m_{i}") for i, f in enumerate(fields)]).first()
    out = spark.createDataFrame([(f.name, row[f"m_{i}"], row["_rows"]) for i, f in enumerate(fields)],
                                "column_name string, missing bigint, rows bigint")
    pct = F.col("missing") / F.col("rows") * 100
    band = (F.when(F.col("missing") == 0, "none").when(pct < 20, "low").when(pct < 50, "medium")
             .when(pct < 80, "high").otherwise("critical"))
    return out.select("column_name", "missing", pct.alias("missing_pct"), band.alias("band"))


NUMERIC_TEXT = r"^[0-9.,]+$"


def profile_issues(df: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Data-quality issues per column: over half missing, constant, more than
    100 distinct texts, and text columns whose every value looks numeric."""
    profile = profile if profile is not None else profile_columns(df)
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    looks = df.agg(*[F.count(F.col(c)).alias(f"n_{i}") for i, c in enumerate(texts)],
                   *[F.count(F.when(F.col(c).rlike(NUMERIC_TEXT), 1)).alias(f"m_{i}")
                     for i, c in enumerate(texts)]).first() if texts else None
    numeric_text = [c for i, c in enumerate(texts) if looks[f"n_{i}"] > 0 and looks[f"n_{i}"] == looks[f"m_{i}"]]
    p = profile.withColumn("is_text", F.col("data_type") == "string")
    issues = [
        p.where(F.col("missing_percentage") > 50).select(
            "column_name", F.lit("high_missing").alias("issue"),
            F.format_string("%.2f%% missing", "missing_percentage").alias("detail")),
        p.where(F.col("unique_values") <= 1).select(
            "column_name", F.lit("constant").alias("issue"),
            F.format_string("%d distinct values", "unique_values").alias("detail")),
        p.where(F.col("is_text") & (F.col("unique_values") > 100)).select(
            "column_name", F.lit("high_cardinality").alias("issue"),
            F.format_string("%d distinct values", "unique_values").alias("detail")),
        p.where(F.col("column_name").isin(numeric_text)).select(
            "column_name", F.lit("numeric_as_text").alias("issue"),
            F.lit("every value matches " + NUMERIC_TEXT).alias("detail")),
    ]
    out = issues[0]
    for x in issues[1:]:
        out = out.unionAll(x)
    return out


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Value counts (null its own value) with percent of all rows."""
    total = df.count()
    return df.groupBy(F.col(col).cast("string").alias("value")).count().select(
        "value", "count", F.round(F.col("count") / F.lit(total) * 100, 2).alias("percentage"))


def histogram(df: DataFrame, col: str, bins: int = 30, by: str | None = None) -> DataFrame:
    """Equal-width bin counts of a numeric column, optionally split by a
    second column; the last bin is closed at the maximum."""
    v = F.col(col).cast("double")
    bounds = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    keys = [by] if by else []
    if lo is None:
        return df.select(*keys, F.lit(0).alias("bin"), F.lit(0.0).alias("lower"),
                         F.lit(0.0).alias("upper"), F.lit(0).cast("bigint").alias("count")).limit(0)
    w = (hi - lo) / bins
    b = F.lit(0) if w == 0 else F.least(F.floor((v - F.lit(lo)) / F.lit(w)), F.lit(bins - 1))
    counted = (df.where(v.isNotNull()).groupBy(*keys, b.cast("int").alias("bin"))
               .agg(F.count(F.lit(1)).alias("count")))
    return counted.select(*keys, "bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
                          (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"), "count")


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of columns over rows where
    both are present, in one aggregation pass."""
    spark = df.sparkSession
    pairs = list(combinations(cols, 2))
    exprs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        exprs += [F.count(F.when(both, 1)).alias(f"n_{i}"),
                  F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r_{i}")]
    row = df.agg(*exprs).first()
    out = []
    for i, (a, b) in enumerate(pairs):
        n, r = row[f"n_{i}"], row[f"r_{i}"]
        if n < 2 or r is None or r != r:
            r = None
        out.append((a, b, n, r))
    return spark.createDataFrame(out, "column_a string, column_b string, pairs bigint, corr double")


def crosstab_shares(df: DataFrame, a: str, b: str) -> DataFrame:
    """Contingency counts of (a, b) with each cell's share of its row.  The
    share window runs over the aggregated cells, not over the input rows."""
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("count"))
    return cells.select(a, b, "count",
                        (F.col("count") / F.sum("count").over(Window.partitionBy(a))).alias("row_share"))


# ---------------------------------------------------------------------------
# Jobs over the loan table.

def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")


def loan_profile_job(spark, data_dir):
    return profile_columns(_loans(spark, data_dir))


def loan_missing_profile_job(spark, data_dir):
    return profile_missing(_loans(spark, data_dir))


def loan_profile_issues_job(spark, data_dir):
    return profile_issues(_loans(spark, data_dir))


def loan_value_counts_job(spark, data_dir):
    return value_counts(_loans(spark, data_dir), "purpose")


def loan_histogram_job(spark, data_dir):
    loans = _loans(spark, data_dir).withColumn("is_default", is_default())
    return histogram(loans, "loan_amnt", 30, by="is_default")


def loan_correlation_job(spark, data_dir):
    loans = _loans(spark, data_dir)
    cols = numeric_columns(loans) + ["is_default"]
    return correlation_pairs(loans.withColumn("is_default", is_default()), cols)


def loan_grade_purpose_crosstab_job(spark, data_dir):
    return crosstab_shares(_loans(spark, data_dir), "grade", "purpose")


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results, used as test oracles.

LOAN_VALUE_COUNTS_SQL = """
SELECT purpose AS value, count(*) AS count, round(count(*) / (SELECT count(*) FROM loans) * 100, 2) AS percentage
FROM loans GROUP BY purpose
"""

LOAN_HISTOGRAM_SQL = """
WITH b AS (SELECT min(loan_amnt) AS lo, max(loan_amnt) AS hi FROM loans),
v AS (SELECT CAST(coalesce(loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)'), false) AS INTEGER)
               AS is_default,
             CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((loan_amnt - lo) / ((hi - lo) / 30)), 29) END AS INTEGER)
               AS bin, lo, hi
      FROM loans, b WHERE loan_amnt IS NOT NULL)
SELECT is_default, bin, lo + bin * (hi - lo) / 30 AS lower, lo + (bin + 1) * (hi - lo) / 30 AS upper,
       count(*) AS count
FROM v GROUP BY is_default, bin, lo, hi
"""

LOAN_GRADE_PURPOSE_CROSSTAB_SQL = """
SELECT grade, purpose, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY grade) AS row_share
FROM loans GROUP BY grade, purpose
"""
