"""Selecting good documents by importance resampling.

Two generative models of hashed n-grams (single tokens and neighbouring pairs)
are counted: one of the target, texts labelled good, and one of the raw corpus.
The logarithm of their ratio, averaged over a document's n-grams, says how much
likelier the document is as target text.  Documents are then drawn without
replacement in proportion to this importance: each gets its log weight plus
Gumbel noise, and the k largest are the sample.

How many to draw follows from the labels too: k is the number of documents
above the weight that best parts labelled good from labelled bad texts.

The labelled sample is bounded by ``LABELLED_ROWS``; the raw model, the weights
and the draw cover every document.

Defined cases: a null or blank text has no n-grams and is never drawn; equal
rows get equal noise and stand or fall together; without labelled bad texts
every document with an n-gram is drawn; an empty table gives an empty result;
further columns are left as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_text import LOWER, WORDS_AND_MARKS, mixed, running, slices, tokens
from tessera.llm.common import bounded_sample, limit_arrow_batches, materialise, unit_uniform, whole_rows
from tessera.sources.tables import read_table

BUCKET_BITS = 16
#: Labelled documents used for the target model and for the size of the sample.
LABELLED_ROWS = 20_000
#: Pseudo-count of every bucket in both models.
SMOOTHING = 1.0
#: Neutral n-grams added to each document, which keep short texts near weight 0.
PRIOR_NGRAMS = 20.0
#: N-grams that a document's average weight counts for, whatever its length.
SHARPNESS = 100.0
NOISE_SEED = 40_961


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of single tokens and of each token with the one before it, a
    mask of tokens that have one before, and the tokens' bounds by text."""
    found = tokens(LOWER[data], offsets, WORDS_AND_MARKS)
    shift = np.uint64(64 - BUCKET_BITS)
    one = found.hash
    two = mixed(np.roll(one, 1) * np.uint64(3) + one)
    follows = np.ones(len(one), bool)
    first = found.bounds[:-1]
    follows[first[first < len(one)]] = False
    return (one >> shift).astype(np.int64), (two >> shift).astype(np.int64), follows, found.bounds


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of one task's texts, for the target and for all."""
    size = 1 << BUCKET_BITS
    raw, target = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for batch in batches:
        good = batch.column("_good").to_numpy(zero_copy_only=False)
        for row, end, data, offsets in slices(batch.column("text")):
            one, two, follows, bounds = _ngrams(data, offsets)
            marked = np.repeat(good[row:end], np.diff(bounds))
            raw += np.bincount(one, minlength=size) + np.bincount(two[follows], minlength=size)
            if marked.any():
                target += np.bincount(one[marked], minlength=size) + np.bincount(two[follows & marked], minlength=size)
    seen = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])],
                                     ["bucket", "raw", "target"])


def labelled_sample(labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """(doc_id, quality) of at most ``rows`` labelled documents, chosen by a hash of their ids."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return materialise(bounded_sample(known, rows, NOISE_SEED + 1))


def log_ratios(docs: DataFrame, sample: DataFrame) -> np.ndarray:
    """Log of target over raw probability for every n-gram bucket."""
    good = F.broadcast(sample.where("quality = 1").select(F.col("doc_id").alias("_id")))  # LABELLED_ROWS at most
    marked = docs.join(good, docs["doc_id"] == F.col("_id"), "left").select("text", F.col("_id").isNotNull().alias("_good"))
    # One row per bucket.
    counts = (marked.mapInArrow(_count_ngrams, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = (np.full(1 << BUCKET_BITS, SMOOTHING) for _ in range(2))
    raw[counts["bucket"]] += counts["raw"]
    target[counts["bucket"]] += counts["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """A text's log importance weight; null if it has no n-grams."""
    ratios = ratios.astype(np.float32)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, data, offsets in slices(texts):
            one, two, follows, bounds = _ngrams(data, offsets)
            sums, n = running((ratios[one] + ratios[two] * follows).astype(np.float64)), np.diff(bounds)
            total = sums[bounds[1:]] - sums[bounds[:-1]]
            mean = total / (np.maximum(2 * n - 1, 0) + PRIOR_NGRAMS)
            out.append(pa.array(mean * SHARPNESS, mask=n == 0))
        return pa.concat_arrays(out) if out else pa.array([], pa.float64())

    return weigh(text)


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 1000, few: int = 10_000) -> float:
    """The k-th largest value, found by counting ever finer bins; only bin
    counts and at most ``few`` values reach the driver."""
    while True:
        low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
        if low == high:
            return low
        if n <= few:
            return values.orderBy(F.desc(column)).limit(k).agg(F.min(column)).first()[0]
        bin_ = F.least(F.floor((F.col(column) - low) / ((high - low) / bins)), F.lit(bins - 1))
        for b, n in sorted(values.groupBy(bin_.alias("b")).count().collect(), reverse=True):
            if n >= k:
                break
            k -= n
        values = values.where(bin_ == b)


def sample_size(weighted: DataFrame, sample: DataFrame) -> int:
    """Number of documents above the weight that best parts good from bad labels."""
    known = (weighted.join(F.broadcast(sample), "doc_id").where("weight IS NOT NULL")  # LABELLED_ROWS at most
             .select("weight", "quality").toPandas().sort_values("weight"))
    good = (known["quality"] == 1).to_numpy()
    total = weighted.agg(F.count("weight")).first()[0]
    if good.all() or not good.any():
        return total
    # Accuracy on good plus accuracy on bad texts, for a cut before each place.
    gain = running(~good / (~good).sum() - good / good.sum())
    best = np.flatnonzero(gain >= gain.max() - 1e-12)[0]
    weights = known["weight"].to_numpy()
    cut = (weights[max(best - 1, 0)] + weights[min(best, len(weights) - 1)]) / 2
    return weighted.where(F.col("weight") >= F.lit(float(cut))).count()


def _draw(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Callable[[Column, Column], Column], float]:
    """All documents' weights and keys, the key as a function of id and text,
    and the least key drawn."""
    docs = docs.select("doc_id", "text")
    limit_arrow_batches(docs.sparkSession)
    sample = labelled_sample(labels)
    ratios = log_ratios(docs, sample)

    def noise(doc_id: Column, text: Column) -> Column:
        return -F.log(-F.log(unit_uniform(doc_id, F.length(text), seed=NOISE_SEED)))

    keyed = materialise(docs.select("doc_id", log_weight(F.col("text"), ratios).alias("weight"),
                                    noise(F.col("doc_id"), F.col("text")).alias("noise"))
                        .select("doc_id", "weight", (F.col("weight") + F.col("noise")).alias("key")))
    k = sample_size(keyed, sample)
    least = kth_largest(keyed.where("key IS NOT NULL"), "key", k) if k else float("inf")
    return keyed, lambda doc_id, text: log_weight(text, ratios) + noise(doc_id, text), least


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, weight, key, kept) for every document."""
    keyed, _, least = _draw(docs, labels)
    return keyed.withColumn("kept", F.coalesce(F.col("key") >= F.lit(least), F.lit(False)))


def resample_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The drawn documents, all columns unchanged.  Weights are computed anew
    while the texts stream past, which is cheaper than shuffling the texts."""
    _, key, least = _draw(docs, labels)
    return (whole_rows(docs).withColumn("key", key(F.col("row.doc_id"), F.col("row.text")))
            .where(F.col("key") >= F.lit(least)).select("row.*"))


def score_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weights and the drawn sample over all documents."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
