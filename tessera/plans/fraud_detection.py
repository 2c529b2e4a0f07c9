"""A fraud detector learned from past transactions, compared on later ones with
the rule that the payment system itself applies, and run over the stream.

The saved model takes raw transactions: deriving the features is its first
stage, so training, evaluation and the stream cannot differ in them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.binary_metrics import ranking_areas
from tessera.plans.fraud import CLEAN_COLUMNS, TRANSACTION_SCHEMA, VALID_TYPES, is_valid
from tessera.session import scratch_path
from tessera.sources.tables import read_table
from tessera.streaming.runner import run_to_parquet, table_stream

SEED = 42
# What the detector looks at, by name.  The built-in flag is not among it.
FEATURES = {
    "f_amount": "amount",
    "f_before": "oldbalanceOrg",
    "f_after": "newbalanceOrig",
    "f_dest_before": "oldbalanceDest",
    "f_dest_gain": "newbalanceDest - oldbalanceDest",
    "f_gap": "abs(oldbalanceOrg - amount - newbalanceOrig)",
    "f_share": "CASE WHEN oldbalanceOrg > 0 THEN amount / oldbalanceOrg ELSE 0 END",
    "f_hour": "step % 24",
} | {f"f_{name.lower()}": f"CASE WHEN type = '{name}' THEN 1 ELSE 0 END" for name in VALID_TYPES}


def usable(tx: DataFrame) -> DataFrame:
    """Complete and valid transactions with the built-in flag."""
    return tx.select([f.name for f in TRANSACTION_SCHEMA]).dropna(subset=CLEAN_COLUMNS).where(is_valid())


def fit_detector(train: DataFrame, seed: int = SEED) -> PipelineModel | None:
    """A forest over the derived features; None if there is no fraud to learn from.
    Rows are sorted within their partitions, so a seed always draws the same."""
    rows = train.sortWithinPartitions(*train.columns).persist(StorageLevel.MEMORY_AND_DISK)
    model = None
    if not rows.where("isFraud = 1").isEmpty():
        derived = ", ".join(f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in FEATURES.items())
        model = Pipeline(stages=[
            SQLTransformer(statement=f"SELECT *, {derived} FROM __THIS__"),
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            RandomForestClassifier(labelCol="isFraud", numTrees=30, maxDepth=8, seed=seed)]).fit(rows)
    rows.unpersist()
    return model


def with_fraud_probability(model: PipelineModel | None, tx: DataFrame) -> DataFrame:
    if model is None:
        return tx.withColumn("fraud_probability", F.lit(0.0))
    return model.transform(tx).select(*tx.columns, vector_to_array("probability")[1].alias("fraud_probability"))


def detector_row(scored: DataFrame, name: str, score: str) -> DataFrame:
    """One row: how well ``score``, at 0.5 or more, tells the frauds."""
    fraud, caught = F.col("isFraud") == 1, F.col(score) >= 0.5
    counts = scored.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(fraud).alias("frauds"), F.count_if(fraud & caught).alias("tp"),
                        F.count_if(~fraud & caught).alias("fp"), F.count_if(fraud & ~caught).alias("fn"))

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole)

    tp = F.col("tp")
    return (counts.withColumns({"precision": ratio(tp, tp + F.col("fp")), "recall": ratio(tp, tp + F.col("fn"))})
            .select(F.lit(name).alias("detector"), "*",
                    ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"),
                    F.lit(ranking_areas(scored, score, "isFraud").first()["pr_auc"]).cast("double").alias("pr_auc")))


def train_and_compare(tx: DataFrame, seed: int = SEED) -> tuple[PipelineModel | None, DataFrame]:
    """Learn from the first 70 % of the hours; the rest tells how the model and the
    built-in flag compare.  Repeated rows count once."""
    rows = usable(tx).distinct()
    first, last = rows.agg(F.min("step"), F.max("step")).first()
    later = 10 * (F.col("step") - F.lit(first)) > 7 * (F.lit(last) - F.lit(first))
    model = fit_detector(rows.where(~later), seed)
    scored = with_fraud_probability(model, rows.where(later)).select("isFraud", "isFlaggedFraud", "fraud_probability").persist()
    compared = detector_row(scored, "flag", "isFlaggedFraud").unionAll(detector_row(scored, "model", "fraud_probability"))
    return model, compared


def run_detector(spark: SparkSession, model: PipelineModel | None, source: str, out: str, name: str | None = "transactions",
                 max_files: int | None = None) -> DataFrame:
    """Label a folder's transactions as they come and return the alerts so far; run
    again, it goes on where it stopped."""
    stream = usable(table_stream(spark, source, name, max_files=max_files, schema=TRANSACTION_SCHEMA))
    alerts = with_fraud_probability(model, stream).where(F.col("fraud_probability") >= 0.5)
    run_to_parquet(alerts, f"{out}/alerts", f"{out}/_checkpoint")
    return spark.read.schema(alerts.schema).parquet(f"{out}/alerts")


def detect_frauds(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Train, save the model to ``out``, write the comparison and the alerts."""
    model, compared = train_and_compare(read_table(spark, source, "transactions"))
    compared.write.parquet(f"{out}/comparison")
    if model is not None:
        model.save(f"{out}/model")
        model = PipelineModel.load(f"{out}/model")
    run_detector(spark, model, source, out)
    return spark.read.parquet(f"{out}/comparison")


def fraud_detection_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect_frauds(spark, data_dir, scratch_path(spark, "fraud-detector"))


BUILT_IN_FLAG_SQL = """
WITH u AS (
  SELECT DISTINCT * FROM transactions
  WHERE step IS NOT NULL AND type IN ('TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT', 'PAYMENT') AND amount > 0 AND nameOrig IS NOT NULL
    AND oldbalanceOrg >= 0 AND newbalanceOrig >= 0 AND nameDest IS NOT NULL AND oldbalanceDest IS NOT NULL
    AND newbalanceDest IS NOT NULL AND isFraud IS NOT NULL),
t AS (SELECT isFraud, isFlaggedFraud AS flag FROM u
      WHERE 10 * (step - (SELECT min(step) FROM u)) > 7 * ((SELECT max(step) FROM u) - (SELECT min(step) FROM u))),
c AS (SELECT count(*) AS test_rows, count(*) FILTER (WHERE isFraud = 1) AS frauds, count(*) FILTER (WHERE isFraud = 1 AND flag = 1) AS tp,
             count(*) FILTER (WHERE isFraud = 0 AND flag = 1) AS fp, count(*) FILTER (WHERE isFraud = 1 AND flag = 0) AS fn FROM t)
SELECT 'flag' AS detector, test_rows, frauds, tp, fp, fn, tp / nullif(tp + fp, 0) AS precision, tp / nullif(frauds, 0) AS recall,
       CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN frauds > 0 THEN coalesce(tp / frauds * (tp / nullif(tp + fp, 0)), 0) + fn / frauds * (frauds / test_rows) END AS pr_auc
FROM c
"""
