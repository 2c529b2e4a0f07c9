"""Matrix-factorisation recommender over purchase ratings.

Ratings are the PURCHASED edges that carry a rating, one per (customer,
product) pair (a repeated pair uses its mean).  Customers and products are
numbered with dense 32-bit ids (MLlib's ALS needs ints), the pairs are split
80/20 by a seeded hash of the pair so the split does not depend on file
layout, and ALS is fitted on the training side.

Scoring every customer against every product is the definition of an exact
top-k.  MLlib does it block by block, so neither side's factors have to fit in
one task.  It works in single precision; a few more candidates than wanted are
taken and scored again in double precision, which settles near ties.

Ranking quality is measured per test customer with array expressions over
the customer's top 15 and relevant set, both bounded by the catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.indexing import dense_index
from tessera.operators.splitting import hash_fraction_flag
from tessera.session import scratch_path
from tessera.sources.tables import read_table

SEED = 42
RANK = 10
ITERATIONS = 5
REGULARISATION = 0.01
TRAIN_FRACTION = 0.8
TOP = 5
EVALUATION_DEPTH = 15
RELEVANT_ABOVE = 2.5
# Candidates scored again in double precision beyond those wanted.
SPARE = 5


def purchase_ratings(edges: DataFrame) -> DataFrame:
    """(customer_id, product_id, rating): mean rating per purchased pair."""
    rated = edges.where((F.col("type") == "PURCHASED") & F.col("rating").isNotNull()
                        & F.col("src").isNotNull() & F.col("dst").isNotNull())
    return rated.groupBy(F.col("src").alias("customer_id"), F.col("dst").alias("product_id")).agg(
        F.avg(F.col("rating").cast("double")).alias("rating"))


@dataclass
class Recommender:
    model: ALSModel
    customers: DataFrame   # customer_id, user
    products: DataFrame    # product_id, item
    train: DataFrame       # customer_id, product_id, user, item, rating
    test: DataFrame


def fit(edges: DataFrame, seed: int = SEED, rank: int = RANK, iterations: int = ITERATIONS,
        regularisation: float = REGULARISATION, train_fraction: float = TRAIN_FRACTION) -> Recommender:
    ratings = purchase_ratings(edges).persist(StorageLevel.MEMORY_AND_DISK)
    customers = dense_index(ratings, "customer_id", "user")
    products = dense_index(ratings, "product_id", "item")
    in_train = hash_fraction_flag(F.concat_ws("\u0001", "customer_id", "product_id"), train_fraction, seed)
    indexed = (ratings.join(customers, "customer_id").join(products, "product_id")
                      .withColumn("_train", in_train)
                      .persist(StorageLevel.MEMORY_AND_DISK))
    train = indexed.where(F.col("_train")).drop("_train")
    test = indexed.where(~F.col("_train")).drop("_train")
    als = ALS(rank=rank, maxIter=iterations, regParam=regularisation, seed=seed, userCol="user",
              itemCol="item", ratingCol="rating", coldStartStrategy="drop", nonnegative=False)
    return Recommender(als.fit(train), customers, products, train, test)


def test_rmse(rec: Recommender) -> DataFrame:
    """One row: root mean squared error over test pairs whose customer and
    product both have factors, and the number of such pairs."""
    scored = rec.model.transform(rec.test)
    err = (F.col("prediction") - F.col("rating")) ** 2
    return scored.agg(F.sqrt(F.avg(err)).alias("rmse"), F.count(F.lit(1)).alias("pairs"))


def _best(rec: Recommender, recommended: DataFrame, key: str, other: str, k: int) -> DataFrame:
    """(user, item, rank, score): the ``k`` best recommendations of each
    ``key``, ties by ``other``, from lists of a few more."""
    pairs = recommended.select(key, F.explode(f"recommendations.{other}").alias(other))
    scored = (pairs.join(rec.model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("_u")), "user")
              .join(rec.model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("_i")), "item"))
    product = F.zip_with("_u", "_i", lambda a, b: a.cast("double") * b.cast("double"))
    score = F.aggregate(product, F.lit(0.0), lambda total, x: total + x)
    order = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col(other))
    return (scored.select("user", "item", score.alias("score")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k))


def top_items_per_user(rec: Recommender, k: int) -> DataFrame:
    """(customer_id, product_id, rank, score): each training customer's ``k``
    best-scored products, ties by product id."""
    ranked = _best(rec, rec.model.recommendForAllUsers(k + SPARE), "user", "item", k)
    return (ranked.join(rec.customers, "user").join(rec.products, "item")
                  .select("customer_id", "product_id", F.col("rank").cast("int"), "score"))


def top_users_per_item(rec: Recommender, k: int) -> DataFrame:
    """(product_id, customer_id, rank, score): each product's ``k`` best-scored
    training customers, ties by customer id."""
    ranked = _best(rec, rec.model.recommendForAllItems(k + SPARE), "item", "user", k)
    return (ranked.join(rec.products, "item").join(rec.customers, "user")
                  .select("product_id", "customer_id", F.col("rank").cast("int"), "score"))


def ranking_quality(rec: Recommender, depth: int = EVALUATION_DEPTH, relevant_above: float = RELEVANT_ABOVE,
                    at: int = TOP) -> DataFrame:
    """One row: mean average precision of each test customer's top ``depth``
    against their relevant test products (rated above ``relevant_above``),
    mean precision at ``at``, and the number of customers averaged: all with a
    relevant test product.  One without training ratings gets no
    recommendations and scores 0."""
    relevant = (rec.test.where(F.col("rating") > relevant_above)
                        .groupBy("customer_id").agg(F.collect_set("product_id").alias("relevant")))
    predicted = (top_items_per_user(rec, depth)
                 .groupBy("customer_id")
                 .agg(F.sort_array(F.collect_list(F.struct("rank", "product_id"))).alias("_ranked"))
                 .select("customer_id", F.transform("_ranked", lambda r: r["product_id"]).alias("predicted")))
    both = relevant.join(predicted, "customer_id", "left").withColumn(
        "predicted", F.coalesce("predicted", F.array().cast("array<string>")))
    hit = F.transform("predicted", lambda p: F.array_contains("relevant", p).cast("int"))
    # Precision at each hit position i (1-based): hits among the first i, over i.
    at_hit = F.transform(hit, lambda h, i: h * F.aggregate(F.slice(hit, 1, i + 1), F.lit(0), lambda a, x: a + x)
                         / (i + 1))
    ap = F.aggregate(at_hit, F.lit(0.0), lambda a, x: a + x) / F.size("relevant")
    p_at = F.aggregate(F.slice(hit, 1, at), F.lit(0), lambda a, x: a + x) / F.lit(float(at))
    return both.agg(F.avg(ap).alias("map"), F.avg(p_at).alias("precision_at_5"),
                    F.count(F.lit(1)).alias("customers"))


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def product_ratings_als_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five products per training customer.  The test RMSE and the top
    five customers per product are written beside it as side outputs."""
    rec = fit(read_table(spark, data_dir, "social_edges"))
    run = scratch_path(spark, "product-ratings-als")
    test_rmse(rec).write.parquet(f"{run}/test_rmse")
    top_users_per_item(rec, TOP).write.parquet(f"{run}/top_customers_per_product")
    return top_items_per_user(rec, TOP)


def product_ranking_eval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking_quality(fit(read_table(spark, data_dir, "social_edges")))
