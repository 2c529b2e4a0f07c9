"""Removing lines that repeat earlier lines of the corpus, up to one word.

Two lines are near if one word inserted, deleted or replaced turns one into the
other.  Their deletion neighbourhoods then meet: each line emits, as hashed
keys, itself and every variant with one word left out.

* Lines with the same variant at the same place differ in that word only, so
  they are all near each other, and each is near the earliest of them.
* A line equal to a variant of another is that line with one word less.

Both cases need only the earliest line of a key, never the pairs within it.
The word distance of every match is then verified on the lines themselves, and
only the earliest line stays.  Equal lines are known by a 128-bit digest of their
words as written, so different lines are never taken for the same.

Emitting a variant per word of the corpus would be wasteful, since most lines
have no near line.  One edit leaves the left or the right half of a line
intact, so lines whose halves occur nowhere else are set aside first; this
loses no match.

Order is by document id, then position.  Lines of fewer than ``MIN_WORDS``
words always stay if they also have fewer than ``MIN_CHARS`` characters; a
script without spaces writes whole sentences as one word.  Such sentences are
compared for equal words.  A document may lose all but short lines; the column
``nothing_new`` tells whether those, too, all repeat earlier lines.

Defined cases: null texts have no lines and stay null; repeated rows (same id
and text) count as one document and are cleaned alike; an empty table gives an
empty result; further columns pass through unchanged, save that columns named
``removed_lines``, ``kept_in`` or ``nothing_new`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.byte_text import SequenceHash, Tokens, mixed, slices, tokens
from tessera.llm.common import broadcast_if_small, limit_arrow_batches, materialise, stored, whole_rows
from tessera.llm.hash_filter import HashFilter
from tessera.sources.tables import read_table

MIN_WORDS = 5
#: Characters other than white space.
MIN_CHARS = 16

_LINE = "doc_id long, version long, line int"
_LEFT, _RIGHT = np.uint64(0x51), np.uint64(0xA7)


def _word_lines(texts: pa.Array) -> Iterator[tuple]:
    """For each slice of texts: word hashes as a sequence, and of every line
    with words its row, number, first word and end word, and the byte
    limits of the line's words."""
    for first, _, data, offsets in slices(texts):
        words = tokens(data, offsets)
        breaks = np.flatnonzero(data == 10)
        rows = words.rows()
        # Lines are numbered through the slice; a text starts a new one.
        starts = np.union1d(offsets[:-1], breaks + 1)
        line = np.searchsorted(starts, words.start, "right") - 1
        begin = np.flatnonzero(np.diff(line, prepend=-1))
        end = np.append(begin[1:], len(line))
        row = rows[begin]
        number = np.searchsorted(breaks, words.start[begin]) - np.searchsorted(breaks, offsets[row])
        yield first + row, number.astype(np.int32), SequenceHash(words.hash), begin, end, data, words


def _digests(data: np.ndarray, words: Tokens, begin: np.ndarray, end: np.ndarray) -> list[pa.Array]:
    """Both halves of the digest of each line's words, joined by single spaces."""
    text = data.tobytes()
    digests = b"".join([xxhash.xxh3_128_digest(b" ".join(text[s:t].split()))
                        for s, t in zip(words.start[begin].tolist(), words.end[end - 1].tolist())])
    return [pa.array(half) for half in np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()]


def _spots(batch: pa.RecordBatch, row: np.ndarray, number: np.ndarray) -> np.ndarray:
    """A hash of each line's place, by which a task knows lines again."""
    doc_id, version = (batch.column(c).fill_null(0).to_numpy().view(np.uint64)[row] for c in ("doc_id", "version"))
    return mixed(mixed(doc_id + _LEFT) + version + (number.astype(np.uint64) << np.uint64(20)))


def _signed(h: np.ndarray) -> pa.Array:
    return pa.array(h.view(np.int64))


def _short(data: np.ndarray, words: Tokens, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which lines have both few words and few characters."""
    short = end - begin < MIN_WORDS
    few = np.flatnonzero(short)
    for i, s, t in zip(few.tolist(), words.start[begin[few]].tolist(), words.end[end[few] - 1].tolist()):
        line = data[s:t]
        # Every character has one byte that does not continue another.
        short[i] = np.count_nonzero((line & 0xC0 != 0x80) & (line > 32)) < MIN_CHARS
    return short


def _half_keys(words: SequenceHash, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Four keys for each line: its halves as they are, and as they would be
    after losing a word in the other half."""
    n = end - begin
    half, less = n // 2, (n - 1) // 2
    size, shorter = n.astype(np.uint64) << np.uint64(8), (n - 1).astype(np.uint64) << np.uint64(8)
    return np.stack([mixed(words.of(begin, begin + half) + (size | _LEFT)),
                     mixed(words.of(begin + half, end) + (size | _RIGHT)),
                     mixed(words.of(begin, begin + less) + (shorter | _LEFT)),
                     mixed(words.of(begin + less + 1, end) + (shorter | _RIGHT))], 1)


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, number, words, begin, end, data, limits in _word_lines(batch.column("text")):
            keys = _half_keys(words, begin, end).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1, dtype=np.int32) * 4), pa.array(keys.ravel()))
            near = pa.array(end - begin >= MIN_WORDS)
            in_text = np.bincount(row)[row]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), batch.column("version").take(pa.array(row)), pa.array(number),
                 _signed(_spots(batch, row, number)), *_digests(data, limits, begin, end), pa.compute.if_else(near, lists, None),
                 pa.array(_short(data, limits, begin, end)), pa.array(in_text.astype(np.int32))],
                ["doc_id", "version", "line", "spot", "hash", "check", "halves", "short", "in_text"])


def _emit_variants(batches: Iterator[pa.RecordBatch], hopeful: HashFilter) -> Iterator[pa.RecordBatch]:
    """Each hopeful line as itself (gone = -1) and without each of its words."""
    for batch in batches:
        for row, number, words, begin, end, data, limits in _word_lines(batch.column("text")):
            chosen = (end - begin >= MIN_WORDS) & hopeful.holds(_spots(batch, row, number))
            begin, end, row, number = begin[chosen], end[chosen], row[chosen], number[chosen]
            n = end - begin
            of_line = np.repeat(np.arange(len(n)), n + 1)
            gone = np.arange(len(of_line)) - np.repeat(np.cumsum(n + 1) - n - 1, n + 1) - 1
            b, e = begin[of_line], end[of_line]
            whole = gone < 0
            key = np.where(whole, words.of(b, e), words.without(b, np.where(whole, b, b + gone), e))
            text = [data[s:t].tobytes().decode("utf-8", "replace")
                    for s, t in zip(limits.start[begin].tolist(), limits.end[end - 1].tolist())]
            pick = pa.array(row[of_line])
            texts = pa.array(text, pa.string()).take(pa.array(np.where(whole, of_line, 0), mask=~whole))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pick), batch.column("version").take(pick), pa.array(number[of_line]),
                 _signed(mixed(key)), pa.array(gone.astype(np.int32)), texts],
                ["doc_id", "version", "line", "key", "gone", "words"])


def words_apart(a: str, b: str) -> int:
    """Words to insert, delete or replace to turn one line into the other,
    exact up to 1; greater distances are reported as 2."""
    x, y = a.encode().split(), b.encode().split()
    if len(x) > len(y):
        x, y = y, x
    same = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), len(x))
    if same == len(x):
        return min(2, len(y) - len(x))
    rest = x[same + 1:] if len(x) == len(y) else x[same:]
    return 1 if rest == y[same + 1:] else 2


@F.arrow_udf(T.IntegerType())
def _distance(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([words_apart(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int32())


def _place() -> Column:
    return F.struct("doc_id", "version", "line")


def near_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(place, earlier): places of lines with that of an earlier line one word
    away.  ``distinct`` has the halves of each different line and the spot, a
    hash of the place, where it stands first."""
    halves = distinct.where("halves IS NOT NULL").select(F.col("first.spot").alias("hash"), F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("_a"), F.max("hash").alias("_b")).where("_a != _b").select("half")
    hopeful = HashFilter.empty().plus(halves.join(shared, "half", "left_semi"))
    # Lines are looked up where their texts lie; joining them would shuffle the texts.
    variants = docs.select("doc_id", "version", "text").mapInArrow(
        lambda batches: _emit_variants(batches, hopeful), f"{_LINE}, key long, gone int, words string")
    variants = stored(variants.select(_place().alias("place"), "key", "gone", "words"), "line-variants")

    lines = variants.where("gone < 0").select("place", "key", "words")
    cut = variants.where("gone >= 0").select("place", "key", "gone")
    earliest = cut.groupBy("key", "gone").agg(F.min("place").alias("earlier"))
    replaced = cut.join(earliest, ["key", "gone"]).where("earlier < place").select("place", "earlier")
    shortened = lines.select("key", F.col("place").alias("short")).join(cut, "key")
    changed = shortened.select(F.greatest("short", "place").alias("place"), F.least("short", "place").alias("earlier"))
    pairs = replaced.unionAll(changed).where("earlier < place").distinct()
    verified = (pairs.join(lines.select("place", F.col("words").alias("_x")), "place")
                .join(lines.select(F.col("place").alias("earlier"), F.col("words").alias("_y")), "earlier")
                .where(_distance("_x", "_y") <= 1))
    return verified.groupBy("place").agg(F.min("earlier").alias("earlier"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, line, short, in_text, kept): every line that repeats an
    earlier one, with the place of the line that stands for it, whether it is too
    short to be removed, and the number of lines with words in its text.
    ``docs`` has doc_id, version, text."""
    limit_arrow_batches(docs.sparkSession)
    lines = stored(docs.where("text IS NOT NULL").mapInArrow(
        _read_lines, f"{_LINE}, spot long, hash long, check long, halves array<long>, short boolean, in_text int"), "lines")
    first = F.struct("first.doc_id", "first.version", "first.line")
    distinct = stored(lines.groupBy("hash", "check")
                      .agg(F.min(F.struct("doc_id", "version", "line", "spot")).alias("first"), F.max(_place()).alias("_last"),
                           F.first("halves").alias("halves"))
                      .select("hash", "check", "first", "halves", (first != F.col("_last")).alias("_again")), "distinct-lines")
    near = near_lines(docs, distinct)
    # Only lines that occur in several places or have a near line are repeats.
    known = (distinct.select("hash", "check", first.alias("place"), "_again").join(near, "place", "left")
             .where("_again OR earlier IS NOT NULL").select("hash", "check", F.coalesce("earlier", "place").alias("kept")))
    return lines.drop("halves", "spot").join(known, ["hash", "check"]).where(_place() > F.col("kept")).drop("hash", "check")


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and three more columns:
    ``removed_lines``, their numbers from 0, ``kept_in``, the ids of the
    documents that hold the lines which stay, and ``nothing_new``, whether all
    lines repeat earlier ones, those too short to be removed included.  All
    three are null where no line was removed."""
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    gone = materialise(repeated_lines(known)
                       .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
                       .agg(F.sort_array(F.collect_set(F.when(~F.col("short"), F.col("line")))).alias("removed_lines"),
                            F.sort_array(F.collect_set(F.when(~F.col("short"), F.col("kept.doc_id")))).alias("kept_in"),
                            (F.size(F.collect_set("line")) == F.max("in_text")).alias("nothing_new"))
                       .where(F.size("removed_lines") > 0))
    gone = broadcast_if_small(gone, items=F.size("removed_lines") + F.size("kept_in"))
    added = ["removed_lines", "kept_in", "nothing_new"]
    left = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("removed_lines", i))
    text = F.when(F.col("removed_lines").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_version"))
    return (whole_rows(docs).join(gone, same, "left")
            .select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in added],
                    *added))


def clean_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_documents(docs).drop("nothing_new")
