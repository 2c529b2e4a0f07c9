"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single words.  A factorization machine
also gives every term a short vector, and each pair of terms in a document adds
the product of their vectors.  So it can learn that an insult beside the name
of a group weighs more than either alone.

The model is fitted on at most ``TRAIN_ROWS`` labelled documents outside the
held-out fold; the score then covers whole texts of every document.  Only the
text enters a score.

Defined cases: texts without known terms, null and empty ones included, get the
score of an empty document; repeated rows get equal scores; rows with a null id
are never held out; without toxic labels, or without labels, every score is
near 0; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.byte_text import LOWER, WORDS_AND_MARKS, slices, tokens
from tessera.llm.common import bounded_sample, limit_arrow_batches, materialise
from tessera.sources.tables import read_table

TRAIN_ROWS = 12_000
FOLDS, HELD_OUT_FOLD = 5, 0
#: A term counts if it is in this many training documents and its share of toxic ones
#: lies this many standard deviations from the average.  Terms in at least
#: COMMON_SHARE of the documents count in any case, as they may matter only beside
#: another.  MAX_TERMS bounds both together, telling terms first.
MIN_DOCUMENTS, MIN_SURPRISE, COMMON_SHARE = 4, 3.0, 0.1
MAX_TERMS = 20_000
FACTORS = 4
EPOCHS, BATCH, STEP, SHRINK = 25, 128, 0.02, 2e-4
_SEED = 9176
_LETTERS = (WORDS_AND_MARKS == 1).astype(np.uint8)


@dataclass
class FactorizationMachine:
    terms: np.ndarray      # sorted hashes
    bias: float
    weights: np.ndarray    # one for each term
    factors: np.ndarray    # one row for each term

    def margins(self, index: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """Log odds of documents given as (row, term) pairs without repeats."""
        sums = np.stack([np.bincount(row, self.factors[index, f], rows) for f in range(self.factors.shape[1])])
        single = self.weights[index] - 0.5 * (self.factors[index] ** 2).sum(1)
        return self.bias + np.bincount(row, single, rows) + 0.5 * (sums ** 2).sum(0)

    def look_up(self, row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(term, row) of the known terms, each once in a row."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        pairs = np.unique(row[known] * len(self.terms) + at[known])
        return pairs % len(self.terms), pairs // len(self.terms)


def held_out(doc_id: Column, folds: int = FOLDS, fold: int = HELD_OUT_FOLD) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _distinct_terms(texts: pa.Array) -> pa.Array:
    out = []
    for _, _, data, offsets in slices(texts):
        words = tokens(LOWER[data], offsets, _LETTERS)
        out += [np.unique(words.hash[a:b]).view(np.int64) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    return pa.array(out, pa.list_(pa.int64()))


def model_terms(sample: DataFrame) -> np.ndarray:
    """Hashes of the terms whose documents are toxic more or less often than chance
    explains, and of common terms.  ``sample`` has toxic and terms, distinct in a
    document."""
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / max(total, 1)
    counted = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
    surprise = F.abs(F.col("t") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1e-9)
    telling = surprise >= MIN_SURPRISE
    found = (counted.where((F.col("n") >= MIN_DOCUMENTS) & (telling | (F.col("n") >= COMMON_SHARE * total)))
             .orderBy(F.when(telling, surprise).desc_nulls_last(), F.desc("n"), "term").limit(MAX_TERMS).select("term").toPandas())
    return np.sort(found["term"].to_numpy(np.int64).view(np.uint64))


def fit(documents: list[np.ndarray], labels: np.ndarray, terms: np.ndarray) -> FactorizationMachine:
    """Fit the model to documents given as arrays of distinct term hashes."""
    rng, n = np.random.default_rng(_SEED), len(terms)
    model = FactorizationMachine(terms, 0.0, np.zeros(n), rng.normal(0, 0.01, (n, FACTORS)))
    if not len(labels) or not labels.any():
        model.bias, model.factors = -5.0, model.factors * 0
        return model
    known = [model.look_up(np.zeros(len(d), np.int64), d)[0] for d in documents]
    model.bias = float(np.log(labels.mean() / max(1 - labels.mean(), 1e-3)))
    # Adam over weights and factors together.
    values = np.column_stack([model.weights, model.factors])
    first, second, step = np.zeros_like(values), np.zeros_like(values), 0
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(known)), max(1, len(known) // BATCH)):
            index = np.concatenate([known[d] for d in batch])
            row = np.repeat(np.arange(len(batch)), [len(known[d]) for d in batch])
            model.weights, model.factors = values[:, 0], values[:, 1:]
            error = 1 / (1 + np.exp(-np.clip(model.margins(index, row, len(batch)), -30, 30))) - labels[batch]
            error /= len(batch)
            sums = np.stack([np.bincount(row, model.factors[index, f], len(batch)) for f in range(FACTORS)], 1)
            own = np.bincount(index, error[row], n)
            slope = np.column_stack([own] + [np.bincount(index, error[row] * sums[row, f], n) - own * model.factors[:, f]
                                             for f in range(FACTORS)]) + SHRINK * values
            step += 1
            first += 0.1 * (slope - first)
            second += 0.01 * (slope ** 2 - second)
            values = values - STEP * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
            model.bias -= STEP * float(error.sum())
    model.weights, model.factors = values[:, 0].copy(), values[:, 1:].copy()
    return model


def train(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on a bounded sample of the labelled documents that are not held out,
    chosen by a hash of their ids."""
    limit_arrow_batches(docs.sparkSession)
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    sample = materialise(bounded_sample(known, TRAIN_ROWS, _SEED))
    rows = materialise(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # TRAIN_ROWS at most
                       .select("doc_id", "toxic", _distinct_terms("text").alias("terms")))
    terms = model_terms(rows)
    if not len(terms):
        return fit([], np.zeros(0), terms)
    chosen = F.broadcast(docs.sparkSession.createDataFrame([(t,) for t in terms.view(np.int64).tolist()], "term long"))  # MAX_TERMS at most
    # Each document with the model's terms only.
    fitted = (rows.select("toxic", F.struct("doc_id", F.xxhash64("terms")).alias("place"), F.explode_outer("terms").alias("term"))
              .join(chosen.withColumn("known", F.col("term")), "term", "left")
              .groupBy("place").agg(F.max("toxic").alias("toxic"), F.sort_array(F.collect_set("known")).alias("terms"))
              .orderBy("place").toPandas())
    return fit([np.asarray(t, np.int64).view(np.uint64) for t in fitted["terms"]], fitted["toxic"].to_numpy(np.float64), terms)


def score(text: Column, model: FactorizationMachine) -> Column:
    """Probability that a text is toxic."""
    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for first, end, data, offsets in slices(texts):
            words = tokens(LOWER[data], offsets, _LETTERS)
            margins = model.margins(*model.look_up(words.rows(), words.hash), end - first)
            out.append(1 / (1 + np.exp(-np.clip(margins, -30, 30))))
        return pa.array(np.concatenate(out))

    return score_texts(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         score(F.col("text"), train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
