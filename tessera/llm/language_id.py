"""Language identification by a convolutional network over bytes.

A text is read in windows of ``WINDOW`` bytes.  Filters of two, three and four
bytes slide over a window, each filter reports its strongest response, and a
softmax layer turns these into language probabilities.  A document's prediction
averages all windows of its whole text.

The network is trained in numpy on a bounded sample: at most ``TRAIN_ROWS``
documents of each language, each giving ``TRAIN_WINDOWS`` windows spread over
its text.  Only the text enters a prediction.

Defined cases: a null text, or one without letters, is ``und`` with score 0;
repeated rows get equal predictions; without any labelled text all are ``und``;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.byte_text import LOWER, slices
from tessera.llm.common import broadcast_if_small, limit_arrow_batches, materialise, unit_uniform
from tessera.sources.tables import read_table

UNKNOWN = "und"
WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
TRAIN_ROWS, TRAIN_WINDOWS = 800, 4
EPOCHS, BATCH, STEP = 12, 64, 0.01
FOLDS, HELD_OUT_FOLD = 4, 2
_SEED = 5501
_SLICE_BYTES = 1 << 18


@dataclass
class ByteNetwork:
    languages: list[str]
    filters: list[np.ndarray]   # for each width: (width, 256, FILTERS)
    output: np.ndarray          # (all filters + 1, languages); the last row is the bias

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's greatest response in every window, and where it lies."""
        best, places = [], []
        for table in self.filters:
            n = windows.shape[1] - len(table) + 1
            found = sum(table[k][windows[:, k:k + n]] for k in range(len(table)))
            places.append(found.argmax(1))
            best.append(np.take_along_axis(found, places[-1][:, None], 1)[:, 0])
        return np.concatenate(best, 1), places

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        """As ``responses``, without the places; neighbouring bytes are looked
        up together."""
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        best = []
        for table in self.filters:
            n = windows.shape[1] - len(table) + 1
            found = np.take(self.joined(table[0], table[1]), pairs[:, :n], 0)
            for k in range(2, len(table), 2):
                if k + 1 < len(table):
                    found += np.take(self.joined(table[k], table[k + 1]), pairs[:, k:k + n], 0)
                else:
                    found += np.take(table[k], windows[:, k:k + n], 0)
            best.append(found.max(1))
        return np.concatenate(best, 1)

    def joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        cache = self.__dict__.setdefault("_joined", {})
        key = (a.ctypes.data, b.ctypes.data)
        if key not in cache:
            cache[key] = (a[:, None] + b[None]).reshape(-1, a.shape[1])
        return cache[key]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_joined"}

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        odds = np.maximum(features, 0) @ self.output[:-1] + self.output[-1]
        odds = np.exp(odds - odds.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def cut_windows(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Windows from each start, filled with spaces from its text's end."""
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < end[:, None], LOWER[data[np.minimum(at, len(data) - 1)]], 32).astype(np.uint8)


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _training_windows(texts: pa.Array) -> pa.Array:
    out = []
    for _, _, data, offsets in slices(texts):
        for a, b in zip(offsets[:-1], offsets[1:]):
            starts = np.unique(np.linspace(a, max(a, b - WINDOW), TRAIN_WINDOWS).astype(np.int64))
            out.append([w.tobytes() for w in cut_windows(data, starts, np.full(len(starts), b))] if b > a else [])
    return pa.array(out, pa.list_(pa.binary()))


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str]) -> ByteNetwork:
    """Train on windows (rows of WINDOW bytes) and their language numbers."""
    rng = np.random.default_rng(_SEED)
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    width = FILTERS * len(WIDTHS)
    output = np.concatenate([rng.normal(0, 0.3, (width, len(languages))), np.zeros((1, len(languages)))]).astype(np.float32)
    net = ByteNetwork(languages, filters, output)
    values = [*filters, output]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    # Every language weighs the same, however many windows it has.
    weight = (len(labels) / len(languages) / np.maximum(np.bincount(labels, minlength=len(languages)), 1))[labels]
    step = 0
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // BATCH)):
            x, y = windows[batch], labels[batch]
            features, places = net.responses(x)
            error = net.probabilities(features)
            error[np.arange(len(y)), y] -= 1
            error *= (weight[batch] / len(y))[:, None]
            active = np.maximum(features, 0)
            back = error @ output[:-1].T * (features > 0)
            slopes = []
            for i, table in enumerate(filters):
                slope, part = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(len(table)):
                    np.add.at(slope[k], (np.take_along_axis(x, places[i] + k, 1), np.arange(FILTERS)[None]), part)
                slopes.append(slope)
            slopes.append(np.concatenate([active.T @ error, error.sum(0, keepdims=True)]))
            step += 1
            for value, slope, (first, second) in zip(values, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope ** 2 - second)
                value -= STEP * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
    return net


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def train(docs: DataFrame) -> ByteNetwork | None:
    """Fit on a bounded sample of every language's documents outside the
    held-out fold; None without any."""
    limit_arrow_batches(docs.sparkSession)
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(_SEED), "doc_id"), "doc_id", F.xxhash64("text"))
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"))).select("lang", "doc_id", "text")
    # Thinned where the rows lie, to about twice as many as wanted of each language.
    share = 2 * TRAIN_ROWS / F.col("_rows")
    counts = broadcast_if_small(materialise(known.groupBy(F.col("lang").alias("_l")).agg(F.count("*").alias("_rows"))))
    sample = (known.join(counts, F.col("lang") == F.col("_l"))
              .where(unit_uniform("doc_id", F.length("text"), seed=_SEED) < share).select("lang", "doc_id", "text").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= TRAIN_ROWS)
              .select("lang", "_n", F.explode(_training_windows("text")).alias("window")).toPandas())
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "_n", "window"])
    languages = sorted(sample["lang"].unique())
    windows = np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, WINDOW)
    return fit(windows, np.searchsorted(languages, sample["lang"]), languages)


def predict(text: Column, net: ByteNetwork | None) -> Column:
    """struct<lang_pred, score> of a text."""
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict_texts(texts: pa.Array) -> pa.Array:
        total = np.zeros((len(texts), len(net.languages) if net else 1))
        for first, _, data, offsets in slices(texts, _SLICE_BYTES) if net else ():
            # A very long text is cut into groups of windows as well.
            count = -(-np.diff(offsets) // WINDOW)
            row = np.repeat(np.arange(len(count)), count)
            start = offsets[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
            for i in range(0, len(row), _SLICE_BYTES // WINDOW):
                part = slice(i, i + _SLICE_BYTES // WINDOW)
                found = net.probabilities(net.strongest(cut_windows(data, start[part], offsets[row[part] + 1])))
                np.add.at(total, first + row[part], found)
        readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & (net is not None)
        share = np.where(readable, total.max(1) / np.maximum(total.sum(1), 1e-9), 0.0)
        names = np.where(readable, np.array(net.languages if net else [UNKNOWN], object)[total.argmax(1)], UNKNOWN)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(share)], ["lang_pred", "score"])

    return predict_texts(text)


def identify_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every document."""
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(F.col("text"), train(docs)).alias("_found"))
    return found.select("doc_id", "held_out", "_found.lang_pred", "_found.score")


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, data_dir, "documents"))
