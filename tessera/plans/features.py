"""Feature-engineering jobs over the loans table with MLlib transformers.

* Income bands: fixed-width bins (``Bucketizer``) and equal-frequency bins
  (``QuantileDiscretizer``, whose cut points come from a distributed
  approximate-quantile sketch), each reported with loans and default rate.
* Scaled features: standard, min-max and max-abs scaling and unit-norm
  vectors of the imputed numeric columns.  Scalers learn their statistics in
  one distributed summary pass each; the transform is row-local.
* Formula features: an R-style formula (categories one-hot coded, one slot
  per level seen when fitting, unseen levels all zeros; an interaction term), a degree-2 polynomial expansion
  of two amounts, and automatic indexing of the vector slots that take few
  values.
* Chi-square selection: every categorical column indexed by frequency and
  tested against the default label; the contingency counts are aggregated
  across partitions, so only (feature, value, label) counts meet.

Missing incomes fall in no band (band is null) rather than being dropped, and
missing categories are a category of their own.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import (Bucketizer, MaxAbsScaler, MinMaxScaler, Normalizer, PolynomialExpansion,
                                QuantileDiscretizer, RFormula, StandardScaler, StringIndexer, VectorAssembler,
                                VectorIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.credit import impute_median_mode, is_default
from tessera.sources.tables import read_table

# Fixed income band edges in currency units; the outer bands are open.
INCOME_EDGES = [25_000.0, 50_000.0, 75_000.0, 100_000.0, 150_000.0]
INCOME_QUANTILE_BANDS = 5
QUANTILE_RELATIVE_ERROR = 0.001
# Numeric loan columns scaled for distance-based models.
SCALED_COLUMNS = ["loan_amnt", "installment", "annual_inc", "dti", "revol_bal", "revol_util", "open_acc",
                  "total_acc"]
# Categorical loan columns tested against the default label.
CATEGORICAL_COLUMNS = ["term", "grade", "sub_grade", "emp_length", "home_ownership", "verification_status",
                       "purpose", "addr_state", "application_type"]


def _band_report(banded: DataFrame, scheme: str, band: str, splits: list[float]) -> DataFrame:
    spark = banded.sparkSession
    edges = spark.createDataFrame(
        [(i, None if math.isinf(lo) else lo, None if math.isinf(hi) else hi)
         for i, (lo, hi) in enumerate(zip(splits, splits[1:]))],
        "band int, lower double, upper double")
    counts = banded.groupBy(F.col(band).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum(F.col("is_default").cast("long")).alias("defaults"))
    # One row per band (a handful), so the edge table is broadcast.
    return (counts.join(F.broadcast(edges), "band", "left")
                  .select(F.lit(scheme).alias("scheme"), "band", "lower", "upper", "loans", "defaults",
                          (F.col("defaults") / F.col("loans")).alias("default_rate")))


def income_bands(loans: DataFrame, edges: list[float] = INCOME_EDGES,
                 quantile_bands: int = INCOME_QUANTILE_BANDS) -> DataFrame:
    """Per scheme ('fixed', 'quantile') and band: its edges (null when
    open), loans and default rate.  Bands are half-open [lower, upper)."""
    income = F.col("annual_inc").cast("double")
    base = loans.select(F.when(~F.isnan(income), income).alias("annual_inc"), is_default().alias("is_default"))
    present = F.col("annual_inc").isNotNull()
    fixed_splits = [-math.inf, *edges, math.inf]
    fixed = Bucketizer(splits=fixed_splits, inputCol="annual_inc", outputCol="_b", handleInvalid="keep")
    fixed_rows = fixed.transform(base).withColumn("fixed_band", F.when(present, F.col("_b")))
    quant_model = QuantileDiscretizer(numBuckets=quantile_bands, inputCol="annual_inc", outputCol="_q",
                                      relativeError=QUANTILE_RELATIVE_ERROR, handleInvalid="keep").fit(base)
    quant_splits = list(quant_model.getSplits())
    quant_rows = quant_model.transform(base).withColumn("quantile_band", F.when(present, F.col("_q")))
    return _band_report(fixed_rows, "fixed", "fixed_band", fixed_splits).unionByName(
        _band_report(quant_rows, "quantile", "quantile_band", quant_splits))


def scaled_features(loans: DataFrame, columns: list[str] = SCALED_COLUMNS) -> DataFrame:
    """Per loan: the imputed numeric columns as standard-scaled (sample
    deviation), min-max scaled, max-abs scaled and unit-L2 vectors."""
    frame = impute_median_mode(loans).select("id", *[F.col(c).cast("double").alias(c) for c in columns])
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="standard", withMean=True, withStd=True),
        MinMaxScaler(inputCol="raw", outputCol="min_max"),
        MaxAbsScaler(inputCol="raw", outputCol="max_abs"),
        Normalizer(inputCol="raw", outputCol="unit", p=2.0)])
    out = pipe.fit(frame).transform(frame)
    return out.select("id", *[vector_to_array(c).alias(c) for c in ("standard", "min_max", "max_abs", "unit")])


# Default label from grade, home ownership, the two amounts and their product.
LOAN_FORMULA = "label ~ grade + home_ownership + loan_amnt + annual_inc + loan_amnt:annual_inc"
POLYNOMIAL_COLUMNS = ["loan_amnt", "annual_inc"]
MAX_INDEXED_CATEGORIES = 10


def formula_features(loans: DataFrame, formula: str = LOAN_FORMULA) -> DataFrame:
    """Per loan: the label, the formula's feature vector, the degree-2
    expansion of (loan_amnt, annual_inc) as (a, a^2, b, ab, b^2), and the
    formula vector with every slot of at most ten distinct values replaced
    by its value's index."""
    frame = impute_median_mode(loans).select(
        "id", "grade", "home_ownership", *[F.col(c).cast("double").alias(c) for c in POLYNOMIAL_COLUMNS],
        is_default().cast("double").alias("label"))
    pipe = Pipeline(stages=[
        RFormula(formula=formula, featuresCol="formula", labelCol="_label", handleInvalid="keep"),
        VectorAssembler(inputCols=POLYNOMIAL_COLUMNS, outputCol="_pair"),
        PolynomialExpansion(degree=2, inputCol="_pair", outputCol="polynomial"),
        VectorIndexer(inputCol="formula", outputCol="indexed", maxCategories=MAX_INDEXED_CATEGORIES,
                      handleInvalid="keep")])
    out = pipe.fit(frame).transform(frame)
    return out.select("id", "label", *[vector_to_array(c).alias(c) for c in ("formula", "polynomial", "indexed")])


def chi_square_selection(loans: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Per categorical column: Pearson chi-square statistic of its
    contingency table with the default label, degrees of freedom, p-value
    and rank (smallest p first, then largest statistic)."""
    spark = loans.sparkSession
    text = loans.select(*[F.col(c).cast("string").alias(c) for c in columns], is_default().alias("is_default"))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_code", handleInvalid="keep",
                              stringOrderType="frequencyDesc") for c in columns]
    assembled = Pipeline(stages=[*indexers, VectorAssembler(inputCols=[f"{c}_code" for c in columns],
                                                            outputCol="features")]).fit(text).transform(text)
    labelled = assembled.select("features", F.col("is_default").cast("double").alias("label"))
    tests = ChiSquareTest.test(labelled, "features", "label", flatten=True).collect()
    rows = sorted(((columns[r["featureIndex"]], float(r["statistic"]), int(r["degreesOfFreedom"]),
                    float(r["pValue"])) for r in tests), key=lambda r: (r[3], -r[1], r[0]))
    return spark.createDataFrame([(*r, i + 1) for i, r in enumerate(rows)],
                                 "feature string, statistic double, degrees_of_freedom int, p_value double, "
                                 "rank int")


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def loan_income_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_bands(read_table(spark, data_dir, "loans"))


def loan_scaled_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_features(read_table(spark, data_dir, "loans"))


def loan_formula_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return formula_features(read_table(spark, data_dir, "loans"))


def loan_chi_square_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chi_square_selection(read_table(spark, data_dir, "loans"))


# ---------------------------------------------------------------------------
# Reference statement (DuckDB) for the fixed-band half of the income report.

LOAN_FIXED_INCOME_BANDS_SQL = """
WITH b AS (
  SELECT CASE WHEN annual_inc IS NULL OR isnan(annual_inc) THEN NULL
              WHEN annual_inc < 25000 THEN 0 WHEN annual_inc < 50000 THEN 1
              WHEN annual_inc < 75000 THEN 2 WHEN annual_inc < 100000 THEN 3
              WHEN annual_inc < 150000 THEN 4 ELSE 5 END AS band,
         CASE WHEN loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)') THEN 1 ELSE 0 END AS d
  FROM loans)
SELECT 'fixed' AS scheme, band,
       [NULL, 25000, 50000, 75000, 100000, 150000][band + 1]::DOUBLE AS lower,
       [25000, 50000, 75000, 100000, 150000, NULL][band + 1]::DOUBLE AS upper,
       COUNT(*) AS loans, SUM(d) AS defaults, SUM(d) / COUNT(*) AS default_rate
FROM b GROUP BY band
"""
