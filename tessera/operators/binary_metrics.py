"""Exact ranking metrics of a score against a 0/1 label.

ROC AUC is the share of (positive, negative) pairs in which the positive
scores higher, ties counting one half; PR AUC is the sum over distinct
scores, from high to low, of the recall gained at that score times the
precision of all rows scoring at least that much.  Both come from one table
of per-score counts and its running totals; no pair is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.prefix import running_totals


def score_counts(df: DataFrame, score: str | Column, label: str | Column) -> DataFrame:
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label) if isinstance(label, str) else label
    return (df.select(s.cast("double").alias("score"), y.cast("int").alias("label"))
              .where(F.col("score").isNotNull() & F.col("label").isNotNull())
              .groupBy("score")
              .agg(F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("pos"),
                   F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).cast("long").alias("neg")))


def ranking_areas(df: DataFrame, score: str | Column, label: str | Column) -> DataFrame:
    """One row: roc_auc and pr_auc (null when a class is absent)."""
    counts = score_counts(df, score, label)
    t = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    n_pos, n_neg = int(t["P"] or 0), int(t["N"] or 0)
    spark = df.sparkSession
    if n_pos == 0:
        return spark.createDataFrame([(None, None)], "roc_auc double, pr_auc double")
    cum = running_totals(counts, "score", ["pos", "neg"])
    P, N = F.lit(n_pos), F.lit(n_neg)
    pos_ge = P - F.col("cum_pos") + F.col("pos")
    all_ge = (P + N) - (F.col("cum_pos") + F.col("cum_neg")) + F.col("pos") + F.col("neg")
    pairs = F.col("pos") * (F.col("cum_neg") - F.col("neg")) + 0.5 * F.col("pos") * F.col("neg")
    pr = (F.col("pos") / P) * (pos_ge / all_ge)
    agg = cum.agg(F.sum(pairs.cast("double")).alias("_pairs"), F.sum(pr).alias("_pr"))
    roc = (F.col("_pairs") / F.lit(float(n_pos) * n_neg)) if n_neg else F.lit(None).cast("double")
    return agg.select(roc.alias("roc_auc"), F.col("_pr").alias("pr_auc"))


def roc_auc_value(df: DataFrame, score: str | Column, label: str | Column) -> float | None:
    return ranking_areas(df, score, label).first()["roc_auc"]
