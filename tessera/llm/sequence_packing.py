"""Packing documents into training sequences of a fixed number of tokens.

Every document becomes its token ids and an end mark.  Documents longer than a
sequence are cut into full pieces, of which the first may be shorter; no other
document is cut.

Pieces of one length are interchangeable, so packing needs only the number of
pieces of each length, at most one count per possible length whatever the size
of the corpus.  The plan says how many sequences are filled with which lengths:

1. *Exact complements.*  The longest length left opens a sequence.  Sums of one,
   two and three available lengths are indexed, so one lookup tells whether a
   choice of them fills the gap exactly.  If none does, the longest piece that
   fits makes the gap smaller and the lookup is repeated.  A filled combination
   is used as often as the counts of its lengths allow.
2. *Best fit.*  What takes part in no exact filling goes, longest first, to the
   fullest sequence that has room.

Pieces are then numbered within their length by a distributed sort, and each
finds its sequence and place by its number.

Defined cases: a null text is an empty one and consists of its end mark;
repeated rows are packed each for itself, in any order among them; an empty
table gives an empty result; columns other than ``doc_id`` and ``text`` are not
read.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.common import limit_arrow_batches, materialise
from tessera.llm.edit_token_counts import PRE_TOKENS
from tessera.operators.ranking import positions_within_groups
from tessera.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
VOCABULARY_FILE = "byte_bpe_50k.json"

#: Bits of a lookup key below a piece's length: its number among the pieces of that length.
_NUMBER_BITS = 48

#: Lengths and how often each is in a sequence, and the number of such sequences.
Pattern = tuple[Counter, int]


# ---------------------------------------------------------------------------
# Token ids.

def _byte_letters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: visible
    Latin-1 characters stand for themselves, the others follow from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenEncoder:
    """Ids by a byte-level vocabulary in the format of the tokenizers library,
    found with tiktoken, which is several times faster."""

    def __init__(self, definition: str):
        self.exact = Tokenizer.from_str(definition)
        letters, special = _byte_letters(), {t.content: i for i, t in self.exact.get_added_tokens_decoder().items()}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in self.exact.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("packing", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:  # runs of a million spaces exceed its pattern matcher
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


_encoders: dict[int, TokenEncoder] = {}


def _encoder(definition: str) -> TokenEncoder:
    """The worker's encoder; it outlives a task."""
    if hash(definition) not in _encoders:
        _encoders[hash(definition)] = TokenEncoder(definition)
    return _encoders[hash(definition)]


def read_definition(path: str | None = None) -> str:
    """A vocabulary file, or VOCABULARY_FILE of a folder (default: TOKENIZER_DIR)."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, VOCABULARY_FILE) if os.path.isdir(path) else path, encoding="utf-8") as file:
        return file.read()


def cut_documents(docs: DataFrame, definition: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, tokens): every document as pieces of at
    most ``capacity`` tokens.  ``tokens`` holds little-endian 32-bit ids, as
    training files do."""
    definition = definition or read_definition()
    limit_arrow_batches(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            row, piece, start, length, tokens = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encoder.ids(text or ""), np.uint32(END_ID)).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity) if len(ids) > capacity else [len(ids)]
                for number, (a, b) in enumerate(zip([0, *ends], ends)):
                    row.append(i), piece.append(number), start.append(a), length.append(b - a), tokens.append(ids[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(tokens, pa.binary())], ["doc_id", "piece", "start", "length", "tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, tokens binary")


# ---------------------------------------------------------------------------
# The plan.

def _shifted(a: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(a)
    out[by:] = a[:len(a) - by]
    return out


class SumIndex:
    """For every sum up to the capacity, the number of ordered choices of one,
    two and three available lengths that give it."""

    def __init__(self, available: np.ndarray):
        size = len(available)
        self.one = available.astype(np.int64)
        self.two = np.convolve(self.one, self.one)[:size]
        self.three = np.convolve(self.two, self.one)[:size]

    def remove(self, length: int) -> None:
        """Take out all choices with a length that is used up."""
        def alone(times: int) -> np.ndarray:
            return np.arange(len(self.one)) == times * length

        self.one = self.one - alone(1)
        self.two = self.two - 2 * _shifted(self.one, length) - alone(2)
        self.three = self.three - 3 * _shifted(self.two, length) - 3 * _shifted(self.one, min(2 * length, len(self.one))) - alone(3)

    def complement(self, gap: int, left: np.ndarray) -> list[int] | None:
        """Lengths that add up to ``gap`` and of which enough are left: as few
        as possible, then the longest."""
        if self.one[gap] and left[gap] > 0:
            return [gap]
        if self.two[gap]:
            for a in self._candidates(gap, self.one):
                if a >= gap - a and left[a] > 0 and left[gap - a] > (a == gap - a):
                    return [a, gap - a]
        if self.three[gap]:
            for a in self._candidates(gap, self.two):
                left[a] -= 1
                rest = self.complement(gap - a, left) if left[a] >= 0 else None
                left[a] += 1
                if rest:
                    return [a, *rest]
        return None

    def _candidates(self, gap: int, rest: np.ndarray) -> list[int]:
        """Available lengths, longest first, whose difference to ``gap`` is in ``rest``."""
        return np.flatnonzero(self.one[:gap + 1] * rest[gap::-1])[::-1].tolist()


def _fill_exactly(left: np.ndarray, capacity: int) -> list[Pattern]:
    """Full sequences, taken out of ``left``."""
    index, patterns = SumIndex(left > 0), []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            chosen, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                if found := index.complement(gap, left):
                    chosen, gap = chosen + found, 0
                    left[longest] += 1
                    np.subtract.at(left, [longest, *found], 1)
                    break
                fitting = np.flatnonzero(left[:gap + 1])
                if not len(fitting):
                    break
                chosen.append(int(fitting[-1]))
                left[fitting[-1]] -= 1
                gap -= chosen[-1]
            np.add.at(left, chosen, 1)
            if gap:
                break
            sizes = Counter(chosen)
            times = min(int(left[length]) // n for length, n in sizes.items())
            for length, n in sizes.items():
                left[length] -= n * times
                if not left[length]:
                    index.remove(length)
            patterns.append((sizes, times))
    return patterns


def _fit_best(left: np.ndarray, capacity: int) -> list[Pattern]:
    """The pieces in ``left``, longest first, each in the fullest sequence with room."""
    by_gap: dict[int, list[Pattern]] = {capacity: []}
    for length in np.flatnonzero(left)[::-1].tolist():
        pieces = int(left[length])
        while pieces:
            gap = min(g for g, group in by_gap.items() if g >= length and (group or g == capacity))
            sizes, times = by_gap[gap].pop() if by_gap[gap] else (Counter(), pieces)
            each = min(gap // length, pieces)
            used = min(times, pieces // each)
            if times > used and sizes:
                by_gap[gap].append((sizes, times - used))
            by_gap.setdefault(gap - each * length, []).append((sizes + Counter({length: each}), used))
            pieces -= each * used
    return [pattern for group in by_gap.values() for pattern in group]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """How to fill sequences with ``counts[length]`` pieces of each length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    return _fill_exactly(left, capacity) + _fit_best(left, capacity)


# ---------------------------------------------------------------------------
# Pieces in their places.

def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any further columns) with
    ``sequence_id`` and ``offset``, the number of tokens before the piece."""
    numbered = positions_within_groups(pieces, ["length"], ["doc_id", "piece"], "_number")
    # One count for each possible length.
    counts = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    used, first, table = Counter(), 0, []
    for sizes, times in plan_sequences(counts, capacity):
        offset = 0
        for length, each in sizes.items():
            table.append((length << _NUMBER_BITS | used[length], first, each, offset))
            used[length] += each * times
            offset += each * length
        first += times
    keys, firsts, eachs, offsets = np.array(sorted(table), np.int64).reshape(-1, 4).T.copy()

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length = length.to_numpy()
        key = length << _NUMBER_BITS | number.to_numpy()
        at = np.searchsorted(keys, key, "right") - 1
        sequence, slot = np.divmod(key - keys[at], eachs[at])
        return pa.StructArray.from_arrays([pa.array(firsts[at] + sequence), pa.array(offsets[at] + slot * length)], ["sequence_id", "offset"])

    return (numbered.withColumn("_at", place.asNondeterministic()("length", "_number"))
            .select(*pieces.columns, "_at.sequence_id", "_at.offset"))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, tokens): the training sequences, from placed pieces that
    carry their tokens.  A sequence gathers no more than its capacity."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    return placed.groupBy("sequence_id").agg(
        F.aggregate(pieces, F.lit(b""), lambda text, p: F.concat(text, p["tokens"])).alias("tokens"))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of all documents, with a checksum of its ids."""
    pieces = cut_documents(read_table(spark, data_dir, "documents")).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return place_pieces(materialise(pieces)).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
