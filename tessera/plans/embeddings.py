"""Jobs over embedding vectors: k-means clusters with label purity, and the
variance carried by the leading principal components.

Both use MLlib's distributed estimators (k-means|| over the rows, and a
covariance matrix summed across partitions).  What reaches the driver is
bounded by the vector width and k: k centres, and a d x d covariance whose
eigenvalues are taken there.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.vectors import squared_distance_to_centre
from tessera.sources.tables import read_table

SEED = 42
CLUSTERS = 10
COMPONENTS = 2


def vectors(embeddings: DataFrame) -> DataFrame:
    """Rows with a vector, as an MLlib dense vector next to the raw array."""
    return (embeddings.where(F.col("embedding").isNotNull())
                      .select("vec_id", "label", F.col("embedding").cast("array<double>").alias("values"))
                      .withColumn("features", array_to_vector("values")))


def cluster_report(embeddings: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Per cluster: size, most common label (ties: smallest), the share of
    the cluster carrying it, and the squared distance of its vectors to
    the returned centre."""
    data = vectors(embeddings).persist(StorageLevel.MEMORY_AND_DISK)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    assigned = model.transform(data).select(
        F.col("cluster").cast("int"), "label",
        squared_distance_to_centre(F.col("values"), F.col("cluster"), model.clusterCenters()).alias("d2"))
    per_label = (assigned.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"),
                                                         F.sum("d2").alias("d2")))
    # At most k * labels rows from here on.
    top = F.min(F.when(F.col("label").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("label"))))
    report = per_label.groupBy("cluster").agg(
        F.sum("n").cast("long").alias("size"), top.alias("_top"), F.sum("d2").alias("cost"))
    out = report.select("cluster", "size", F.col("_top.label").cast("int").alias("top_label"),
                        (-F.col("_top.neg_n") / F.col("size")).alias("purity"), "cost")
    return out


def principal_variances(embeddings: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """Eigenvalues of the sample covariance (divisor n - 1) for the ``k``
    leading components, and their share of the trace."""
    spark = embeddings.sparkSession
    data = vectors(embeddings).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    shares = [float(x) for x in PCA(k=k, inputCol="features").fit(data).explainedVariance.toArray()]
    # The trace of the covariance is the sum of per-coordinate variances.
    per_dim = data.select(Summarizer.variance(F.col("features")).alias("v")).first()["v"]
    trace = float(sum(per_dim.toArray()))
    data.unpersist()
    rows = [(i + 1, s * trace, s) for i, s in enumerate(shares)]
    return spark.createDataFrame(rows, "component int, variance double, share double")


def embedding_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_report(read_table(spark, data_dir, "embeddings"))


def embedding_pca_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return principal_variances(read_table(spark, data_dir, "embeddings"))
