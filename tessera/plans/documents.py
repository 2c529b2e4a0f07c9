"""Text jobs over the documents table: word counts, TF-IDF keywords, a
bag-of-words quality classifier and a topic model.

Tokenizing is one built-in expression (lower-case, split on every run of
characters that are neither letters nor decimal digits, drop empty pieces and
stop words), so it runs inside generated code on the executors.  Texts are
brought together by document before they are split, so terms are counted per
document where they lie, and then summed per term before anything else is
shuffled.  Vocabularies for the models are the
distributed top terms of that count, a bounded list of a few hundred strings.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.splitting import hash_fraction_flag
from tessera.sources.tables import read_table

SEED = 42
# English function words dropped from every token list.
STOP_WORDS = ["the", "a", "an", "and", "or", "of", "to", "in", "is", "it", "for", "on", "with", "as",
              "at", "by", "that", "this", "be", "are", "was"]
# Anything that is not a letter or a decimal digit separates tokens.
TOKEN_SEPARATOR = r"[^\p{L}\p{Nd}]+"
VOCABULARY_SIZE = 500
MIN_DOCUMENT_FREQUENCY = 2
TOP_TERMS = 10
COMMON_TERMS = 50_000
TOPICS = 10


def tokens(text: str | Column) -> Column:
    """Array of lower-cased tokens without stop words; null text gives an
    empty array."""
    return F.filter(_pieces(F.col(text) if isinstance(text, str) else text), _is_token)


def _pieces(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), TOKEN_SEPARATOR)


def _is_token(piece: Column) -> Column:
    return (piece != F.lit("")) & ~piece.isin(STOP_WORDS)


def together(docs: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and texts with equal keys in one place.  A text becomes many
    rows, so the partitions stay as many and small as they are set."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.select(*keys, "text").repartition(parts, *keys)


def document_terms(docs: DataFrame) -> DataFrame:
    """One row per (doc_id, lang, term) with its count, summed over every
    row of that document (a repeated document counts again)."""
    exploded = together(docs, "doc_id", "lang").select("doc_id", "lang", F.explode(_pieces(F.col("text"))).alias("term")).where(_is_token(F.col("term")))
    return exploded.groupBy("doc_id", "lang", "term").agg(F.count(F.lit(1)).alias("tf"))


def word_counts(docs: DataFrame) -> DataFrame:
    per_doc = document_terms(docs)
    return per_doc.groupBy("lang", F.col("term").alias("token")).agg(
        F.sum("tf").cast("long").alias("occurrences"),
        F.count("doc_id").cast("long").alias("documents"))


def bigram_counts(docs: DataFrame) -> DataFrame:
    """Per (lang, bigram): occurrences and distinct documents, where a bigram
    is two tokens adjacent after stop-word removal, joined by one space."""
    grams = NGram(n=2, inputCol="tokens", outputCol="grams").transform(
        together(docs, "doc_id", "lang").select("doc_id", "lang", tokens("text").alias("tokens")))
    per_doc = (grams.select("doc_id", "lang", F.explode("grams").alias("bigram"))
                    .groupBy("doc_id", "lang", "bigram").agg(F.count(F.lit(1)).alias("n")))
    return per_doc.groupBy("lang", "bigram").agg(F.sum("n").cast("long").alias("occurrences"),
                                                 F.count("doc_id").cast("long").alias("documents"))


def top_tfidf_terms(docs: DataFrame, top: int = TOP_TERMS,
                    min_df: int = MIN_DOCUMENT_FREQUENCY) -> DataFrame:
    """The ``top`` terms of each document by tf * ln((N + 1) / (df + 1)),
    ties by term; N and df count distinct documents."""
    keyed = docs.where(F.col("doc_id").isNotNull())
    tf = (together(keyed, "doc_id").select("doc_id", F.explode(_pieces(F.col("text"))).alias("term")).where(_is_token(F.col("term")))
               .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    n_docs = keyed.agg(F.countDistinct("doc_id").alias("n")).first()["n"]
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df)
    weight = F.col("tf").cast("double") * F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))
    # A window per document: bounded by the document's distinct terms.
    order = Window.partitionBy("doc_id").orderBy(F.col("weight").desc(), F.col("term").asc())
    # Most of a text is common terms.  A bounded list of them settles which of a
    # document's common terms can be among its best, so that only these and the rare ones move.
    common = df.orderBy(F.col("df").desc(), "term").limit(COMMON_TERMS)
    hopeful = (tf.join(F.broadcast(common), "term", "left").withColumn("weight", weight).withColumn("rank", F.row_number().over(order))
                 .where(F.col("weight").isNull() | (F.col("rank") <= top)).select("doc_id", "term", "tf"))
    # One row per term: adaptive execution broadcasts it only when the
    # measured vocabulary is small, otherwise both sides shuffle on term.
    weighted = hopeful.join(df, "term").select("doc_id", "term", weight.alias("weight"))
    ranked = weighted.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("doc_id", "term", "weight", F.col("rank").cast("int"))


def term_totals(token_lists: DataFrame) -> DataFrame:
    """(term, occurrences, df): how often each term stands in all rows and in
    how many of them.  A row counts its distinct terms by itself, so terms are
    summed before they are shuffled, once."""
    each = F.transform("tokens", lambda t: F.struct(t.alias("term"), F.lit(1).alias("n"), F.lit(0).alias("in_row")))
    once = F.transform(F.array_distinct("tokens"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("n"), F.lit(1).alias("in_row")))
    return (token_lists.select(F.inline(F.concat(each, once))).groupBy("term")
                       .agg(F.sum("n").alias("occurrences"), F.sum("in_row").alias("df")))


def vocabulary(token_lists: DataFrame, size: int = VOCABULARY_SIZE,
               min_df: int = MIN_DOCUMENT_FREQUENCY) -> list[str]:
    """The ``size`` most frequent terms (total occurrences, ties by term)
    among those in at least ``min_df`` rows.  Picked with a distributed
    top-k; only the chosen terms reach the driver."""
    top = (term_totals(token_lists).where(F.col("df") >= min_df)
                                   .orderBy(F.col("occurrences").desc(), F.col("term").asc()).limit(size))
    return [r["term"] for r in top.collect()]


def bag_of_words(token_lists: DataFrame, vocab: list[str]) -> DataFrame:
    model = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="features")
    return model.transform(token_lists)


def quality_classifier(docs: DataFrame, labels: DataFrame, train_fraction: float = 0.7,
                       seed: int = SEED) -> DataFrame:
    """Multinomial naive Bayes of the 0/1 quality label from term counts,
    trained on a seeded hash split of the labelled documents; accuracy and
    class-1 F1 per split."""
    labelled = (docs.join(labels.where(F.col("quality").isNotNull()).select("doc_id", "quality"), "doc_id")
                    .select("doc_id", tokens("text").alias("tokens"),
                            F.col("quality").cast("double").alias("label"))
                    .withColumn("split", F.when(hash_fraction_flag("doc_id", train_fraction, seed), "train")
                                .otherwise("test"))
                    .persist(StorageLevel.MEMORY_AND_DISK))
    vectors = bag_of_words(labelled, vocabulary(labelled))
    model = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                       smoothing=1.0).fit(vectors.where(F.col("split") == "train"))
    scored = model.transform(vectors).select("split", "label", "prediction")
    y, p = F.col("label") == 1.0, F.col("prediction") == 1.0
    agg = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.sum((y & p).cast("long")).alias("_tp"), F.sum((~y & p).cast("long")).alias("_fp"),
        F.sum((y & ~p).cast("long")).alias("_fn"))
    f1 = F.when(2 * F.col("_tp") + F.col("_fp") + F.col("_fn") > 0,
                2.0 * F.col("_tp") / (2 * F.col("_tp") + F.col("_fp") + F.col("_fn")))
    # F1 is 2PR / (P + R) = 2tp / (2tp + fp + fn); undefined when tp = 0,
    # where precision or recall has no value or both are zero.
    f1 = F.when(F.col("_tp") > 0, f1)
    return agg.select("split", F.col("rows").cast("long"), "accuracy", f1.alias("f1"))


def topic_terms(docs: DataFrame, k: int = TOPICS, top: int = TOP_TERMS, seed: int = SEED) -> DataFrame:
    """Online LDA with ``k`` topics over the bag of words of every document;
    the ``top`` terms of each topic with their weight in the topic."""
    spark = docs.sparkSession
    token_lists = docs.select(tokens("text").alias("tokens"))
    vocab = vocabulary(token_lists)
    # Kept are the counts of the vocabulary, a fraction of the texts.
    vectors = (bag_of_words(token_lists, vocab)
               .where(F.size("tokens") > 0).select("features").persist(StorageLevel.MEMORY_AND_DISK))
    model = LDA(k=k, seed=seed, maxIter=20, optimizer="online", featuresCol="features").fit(vectors)
    topics = model.describeTopics(top)
    terms = spark.createDataFrame([(i, t) for i, t in enumerate(vocab)], "term_index int, term string")
    exploded = topics.select(F.col("topic").cast("int"),
                             F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"))
    out = exploded.select("topic", (F.col("pos") + 1).cast("int").alias("rank"),
                          F.col("tw.termIndices").cast("int").alias("term_index"),
                          F.col("tw.termWeights").cast("double").alias("weight"))
    # The vocabulary has at most VOCABULARY_SIZE rows.
    return out.join(F.broadcast(terms), "term_index").select("topic", "rank", "term", "weight")


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def document_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(read_table(spark, data_dir, "documents"))


def document_bigrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bigram_counts(read_table(spark, data_dir, "documents"))


def document_top_tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tfidf_terms(read_table(spark, data_dir, "documents"))


def document_quality_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_classifier(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_terms(read_table(spark, data_dir, "documents"))


# ---------------------------------------------------------------------------
# Reference statements (DuckDB) for the exact reports.

_DOCUMENT_TOKENS_SQL = """
WITH pieces AS (
  SELECT doc_id, lang,
         unnest(regexp_split_to_array(lower(coalesce(text, '')), '[^\\p{L}\\p{Nd}]+')) AS term
  FROM documents),
toks AS (
  SELECT doc_id, lang, term FROM pieces
  WHERE term <> '' AND term NOT IN ('the', 'a', 'an', 'and', 'or', 'of', 'to', 'in', 'is', 'it', 'for', 'on',
                                    'with', 'as', 'at', 'by', 'that', 'this', 'be', 'are', 'was'))
"""

DOCUMENT_WORD_COUNTS_SQL = _DOCUMENT_TOKENS_SQL + """
SELECT lang, term AS token, COUNT(*) AS occurrences, COUNT(DISTINCT doc_id) AS documents
FROM toks GROUP BY lang, term
"""

DOCUMENT_TOP_TFIDF_SQL = _DOCUMENT_TOKENS_SQL + """
, tf AS (SELECT doc_id, term, COUNT(*) AS tf FROM toks WHERE doc_id IS NOT NULL GROUP BY doc_id, term),
n AS (SELECT COUNT(DISTINCT doc_id) AS n FROM documents WHERE doc_id IS NOT NULL),
df AS (SELECT term, COUNT(*) AS df FROM tf GROUP BY term HAVING COUNT(*) >= 2),
w AS (
  SELECT tf.doc_id, tf.term, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS weight
  FROM tf JOIN df USING (term) CROSS JOIN n),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY weight DESC, term) AS rank FROM w)
SELECT doc_id, term, weight, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""

DOCUMENT_BIGRAMS_SQL = """
WITH t AS (
  SELECT doc_id, lang,
         list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[^\\p{L}\\p{Nd}]+'),
                     lambda x: x <> '' AND x NOT IN ('the', 'a', 'an', 'and', 'or', 'of', 'to', 'in', 'is', 'it', 'for',
                                                'on', 'with', 'as', 'at', 'by', 'that', 'this', 'be', 'are',
                                                'was')) AS toks
  FROM documents),
g AS (SELECT doc_id, lang, toks, unnest(range(1, len(toks))) AS i FROM t)
SELECT lang, toks[i] || ' ' || toks[i + 1] AS bigram, COUNT(*) AS occurrences, COUNT(DISTINCT doc_id) AS documents
FROM g GROUP BY lang, bigram
"""
