"""Mining phrases whose words occur together more often than by chance.

Frequent phrases are found by Toivonen's method.  A phrase can only be frequent
if the phrases without its first and without its last word are.

1. A sample of the texts, counted with a lowered threshold, proposes phrases.
2. A full pass counts their *negative border*: what is not proposed although both
   of its shorter phrases are.  Where a border phrase turns out frequent, the
   sample has missed it.
3. An expansion pass counts exactly what was proposed, what failed at the border,
   and all longer phrases around failed ones as far as nothing shorter in them is
   known to be rare.  That closes the search: no frequent phrase is left out.

So the sample decides how much is counted, never the result.

The border is as large as the corpus, and nearly all of it occurs once, so it is
counted by hash: no count comes out too low, and one that is too high only has a
phrase counted without need.  Likewise, which phrases are proposed is sent to the
tasks as bits by hash, of fixed size.  The last pass counts words as they are.

A phrase of k words is scored by its weakest cut: how many times more often it
occurs than its two parts would meet by chance.

Defined cases: null texts are empty; a null language is ``und``; repeated rows
count each time; texts without words add nothing; an empty table gives an empty
result; columns other than ``doc_id``, ``text`` and ``lang`` are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.byte_text import LOWER, mixed, running, slices, tokens
from tessera.llm.common import broadcast_if_small, limit_arrow_batches, materialise
from tessera.llm.hash_filter import HashFilter
from tessera.sources.tables import read_table

MIN_COUNT, MAX_WORDS, BEST = 100, 5, 2000
#: A phrase goes if a longer one around it occurs at least this many percent as often.
COVERED_PERCENT = 100
#: The sample's share of all runs of so many words, and how far its threshold lies below its share of MIN_COUNT.
SAMPLE_SHARE, SAMPLE_WORDS, LOWERED = 0.05, 64, 0.6
SLICE_BYTES = 1 << 21

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_WORDS = (~_BREAKS & ~np.isin(np.arange(256), list(b" \t"))).astype(np.uint8)
_SAMPLE_SEED, _MULTIPLIER = np.uint64(0x5DEECE66D), np.uint64(0x9E3779B97F4A7C15)


# ---------------------------------------------------------------------------
# Phrases of a slice of texts.

class WordRun:
    """The words of a slice of texts, lower-cased, with the text piece and
    language of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: list[str]):
        data = LOWER[data]
        found = tokens(data, offsets, _WORDS)
        self.row = found.rows()
        self.piece = running(_BREAKS[data].astype(np.int32))[found.start] + self.row
        self.in_text = np.arange(len(self.row)) - found.bounds[self.row]
        names, code = np.unique(languages, return_inverse=True)
        self.names, self.language = names.tolist(), code[self.row]
        seeds = np.array([xxhash.xxh64_intdigest(n) for n in self.names], np.uint64)
        self.hash = mixed(found.hash * _MULTIPLIER + seeds[self.language])
        self._letters, self._size = data[_WORDS[data] > 0], found.end - found.start

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """The number of each word, and the words by number."""
        words = pa.Array.from_buffers(pa.large_binary(), len(self._size), [None, pa.py_buffer(running(self._size)), pa.py_buffer(self._letters)])
        words = words.dictionary_encode()
        return words.indices.to_numpy(), words.dictionary

    def longer(self, place: np.ndarray, words: int) -> np.ndarray:
        """Of phrases of so many words at ascending places, the indexes of those
        that make a phrase of one word more with the next."""
        following = np.flatnonzero(place[1:] == place[:-1] + 1)
        at = place[following]
        return following[self.piece[at] == self.piece[np.minimum(at + words, len(self.piece) - 1)]]

    def sampled(self, chosen: np.ndarray, longest: int) -> Iterator[np.ndarray]:
        """Hashes of all phrases among the chosen words."""
        place = np.flatnonzero(chosen)
        hashes = self.hash[place]
        for words in range(1, longest + 1):
            yield hashes
            next_ = self.longer(place, words)
            place, hashes = place[next_], _joined(hashes, next_)

    def border(self, proposed: HashFilter, longest: int) -> Iterator[np.ndarray]:
        """Hashes of the phrases that are not proposed although both of their
        shorter phrases are."""
        place, hashes = np.arange(len(self.hash)), self.hash
        for words in range(1, longest + 1):
            inside = proposed.holds(hashes)
            yield hashes[~inside]
            place, hashes = place[inside], hashes[inside]
            next_ = self.longer(place, words)
            place, hashes = place[next_], _joined(hashes, next_)

    def counted(self, proposed: HashFilter, hopeful: HashFilter, longest: int) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """For each number of words: languages, texts and counts of the distinct
        phrases that may be frequent.  These are the hopeful ones and those
        beyond the border of ``proposed``, if all of their shorter phrases may be."""
        number, dictionary = self.numbered()
        place, hashes, code = np.arange(len(number)), self.hash, number.astype(np.int64) * len(self.names) + self.language
        within = np.ones(len(place), bool)
        for words in range(1, longest + 1):
            keep = np.flatnonzero(~within | hopeful.holds(hashes))
            if not len(keep):
                return
            place, hashes, within = place[keep], hashes[keep], within[keep]
            _, first, code, count = np.unique(code[keep], return_index=True, return_inverse=True, return_counts=True)
            at = place[first]
            parts = [dictionary.take(pa.array(number[at + i])) for i in range(words)]
            text = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if words > 1 else parts[0]
            yield self.language[at], text.cast(pa.string()), count
            next_, within = self.longer(place, words), within & proposed.holds(hashes)
            place, hashes, within = place[next_], _joined(hashes, next_), within[next_] & within[next_ + 1]
            code = code[next_] * len(count) + code[next_ + 1]


def _joined(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    return mixed(hashes[at] * _MULTIPLIER + hashes[at + 1])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[WordRun, pa.RecordBatch]]:
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for first, end, data, offsets in slices(batch.column("text"), SLICE_BYTES):
            yield WordRun(data, offsets, languages[first:end]), batch.slice(first, end - first)


# ---------------------------------------------------------------------------
# Counting by hash.

_BLOCKS = "part int, hashes binary"


def hash_blocks(hashes: np.ndarray, parts: int, enough: int) -> list[pa.Array]:
    """Hashes dealt to parts, each as one block of 32-bit numbers in order.
    Most phrases of a border occur once in all texts, so a few bytes for each
    matter.  More than ``enough`` equal ones say no more than that many."""
    keys = np.sort((hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | hashes & np.uint64(2**32 - 1))
    if len(keys) > enough:
        keys = np.concatenate([keys[:enough], keys[enough:][keys[enough:] != keys[:-enough]]])
    part = (keys >> np.uint64(32)).astype(np.int32)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(first, len(keys)).astype(np.int32) * 4
    blocks = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(keys.astype(np.uint32))])
    return [pa.array(part[first]), blocks]


def frequent_hashes(blocks: DataFrame, enough: int) -> DataFrame:
    """(hash): the 32-bit numbers that occur ``enough`` times in their part.
    Different phrases may share one, so none that is frequent is missing."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def often() -> pa.RecordBatch:
            numbers = np.sort(np.frombuffer(b"".join(held), np.uint32))
            found = numbers[enough - 1:][numbers[enough - 1:] == numbers[:max(0, len(numbers) - enough + 1)]]
            return pa.RecordBatch.from_arrays([pa.array(found[np.diff(found, prepend=found[:1] + np.uint32(1)) != 0].astype(np.int64))], ["hash"])

        part, held = None, []
        for batch in batches:
            for p, block in zip(batch.column("part").to_pylist(), batch.column("hashes").to_pylist()):
                if p != part and held:
                    yield often()
                    held = []
                part = p
                held.append(block)
        yield often()

    return blocks.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "hash long")


def _parts(spark: SparkSession) -> int:
    """Several parts for each shuffle partition, so a task holds a fraction of its partition at once."""
    return 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))


# ---------------------------------------------------------------------------
# Passes over the corpus.

def proposed_phrases(texts: DataFrame, min_count: int, share: float, lowered: float, longest: int) -> DataFrame:
    """(hash): phrases that are frequent in a sample of short runs of words."""
    enough, parts = max(1, int(min_count * share * lowered)), _parts(texts.sparkSession)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, rows in _runs(batches):
            ids = rows.column("doc_id").fill_null(0).to_numpy().view(np.uint64)
            draw = mixed((ids[run.row] + _SAMPLE_SEED) * _MULTIPLIER + (run.in_text // SAMPLE_WORDS).astype(np.uint64))
            found = np.concatenate(list(run.sampled((draw >> np.uint64(11)) < share * 2**53, longest - 1)))
            yield pa.RecordBatch.from_arrays(hash_blocks(found, parts, enough), ["part", "hashes"])

    return frequent_hashes(texts.mapInArrow(sample, _BLOCKS), enough)


def failed_phrases(texts: DataFrame, proposed: HashFilter, min_count: int, longest: int) -> DataFrame:
    """(hash): phrases of the negative border that may be frequent."""
    parts = _parts(texts.sparkSession)

    def border(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, _ in _runs(batches):
            found = np.concatenate(list(run.border(proposed, longest)))
            yield pa.RecordBatch.from_arrays(hash_blocks(found, parts, min_count), ["part", "hashes"])

    return frequent_hashes(texts.mapInArrow(border, _BLOCKS), min_count)


def counted_phrases(texts: DataFrame, proposed: HashFilter, hopeful: HashFilter, longest: int) -> DataFrame:
    """(lang, phrase, words, n): exact counts of all phrases that may be
    frequent; the phrase of no words has the number of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, _ in _runs(batches):
            names, every = pa.array(run.names, pa.string()), np.arange(len(run.names))
            none = every, pa.array([""] * len(every), pa.string()), np.bincount(run.language, minlength=len(every))
            for words, (language, text, n) in enumerate([none, *run.counted(proposed, hopeful, longest)]):
                yield pa.RecordBatch.from_arrays([names.take(pa.array(language)), text, pa.array(np.full(len(n), words, np.int32)), pa.array(n)],
                                                 ["lang", "phrase", "words", "n"])

    return texts.mapInArrow(count, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, share: float = SAMPLE_SHARE,
                     lowered: float = LOWERED) -> DataFrame:
    """(lang, phrase, words, n): every phrase of up to ``longest`` words that
    occurs ``min_count`` times in its language, and for no words the number of
    all words of the language."""
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("lang", F.lit("und")).alias("lang"))
    proposed = HashFilter.empty().plus(proposed_phrases(texts, min_count, share, lowered, longest))
    hopeful = proposed.plus(failed_phrases(texts, proposed, min_count, longest))
    return materialise(counted_phrases(texts, proposed, hopeful, longest).where((F.col("n") >= min_count) | (F.col("words") == 0)))


# ---------------------------------------------------------------------------
# Scores.

def _words(phrase: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def _whole(column: str) -> Column:
    return F.col(column).cast("decimal(17,0)")


def scored_phrases(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, words, a, l, r, n, score): phrases of two words or more
    with their count, the counts of both parts of the weakest cut, and 1000
    times the ratio of a to what chance would give, in exact whole numbers."""
    phrases = frequent.where("words >= 2").withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("*", _words(F.col("phrase"), 1, F.col("cut")).alias("left"),
                       _words(F.col("phrase"), F.col("cut") + 1, F.col("words")).alias("right"))
    parts = frequent.where("words > 0")
    totals = broadcast_if_small(frequent.where("words = 0").select("lang", "n"))
    both = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(totals, "lang"))
    both = both.select("*", (F.lit(1000).cast("decimal(4,0)") * _whole("a") * _whole("n")).alias("_above"), (_whole("l") * _whole("r")).alias("_below"))
    score = F.expr("_above div _below")
    return (both.groupBy("lang", "phrase", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("_weakest"))
            .select("lang", "phrase", "words", "a", "_weakest.l", "_weakest.r", "n", "_weakest.score"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, best: int = BEST,
                 covered_percent: int = COVERED_PERCENT, share: float = SAMPLE_SHARE, lowered: float = LOWERED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's best phrases
    without those that mostly occur inside a longer one.  A longer phrase by
    several words implies one by a single word that occurs at least as often."""
    scored = materialise(scored_phrases(frequent_phrases(docs, min_count, longest, share, lowered)))
    inner = F.explode(F.array(_words(F.col("phrase"), 1, F.col("words") - 1), _words(F.col("phrase"), 2, F.col("words"))))
    around = scored.where("words >= 3").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("_around").isNull() | (100 * F.col("_around") < covered_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language of all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
