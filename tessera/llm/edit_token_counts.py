"""Token counts that follow edits without encoding documents again.

Each document keeps a segment tree.  Its leaves are segments of about
``SEGMENT_CHARS`` characters that end where a pre-token surely ends, and every
node holds the characters and tokens below it.  A byte-pair tokenizer never
merges across pre-tokens, so a document's count is the sum of its leaves.

An edit replaces a span of characters.  The segments it touches, and the
neighbour whose cut it comes near, are encoded again; the sums above them are
updated and all else stands.

Trees are a column of plain arrays, so they can be stored beside the documents
and updated by later jobs.

Defined cases: a null text has no tokens and takes no edits; edits of a document
apply from its end to its start, so all refer to the text before them; of
overlapping edits the later one in the text wins; edits for unknown documents
have no effect; repeated rows are counted alike; an empty table gives an empty
result; further columns are left as they are.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import limit_arrow_batches
from tessera.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT_CHARS = 512

#: A space between two visible characters always starts a pre-token, and so does a
#: mark after a letter or digit, which also cuts text written without spaces.
_CUT = re.compile(r"(?<=\S)(?= \S)|(?<=[^\W_])(?=[^\w\s])")
#: Network addresses and long hexadecimal secrets.
SENSITIVE = re.compile(r"\b(?:\d{1,3}(?:\.\d{1,3}){3}|[0-9a-f]{32,})\b")
PLACEHOLDER = "[removed]"

TREE = "struct<chars: array<int>, tokens: array<int>>"


class Counter:
    """Token counts by a byte-pair vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("counting", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    def count(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))


@dataclass
class SegmentTree:
    """Node 1 is the root, node i has the children 2i and 2i + 1, and the
    second half of both arrays are the leaves in text order."""

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def build(cls, text: str, counter: Counter) -> SegmentTree:
        cuts = [0]
        while found := _CUT.search(text, cuts[-1] + SEGMENT_CHARS):
            cuts.append(found.start())
        cuts.append(len(text))
        size = 1 << (len(cuts) - 2).bit_length()
        chars, tokens = np.zeros(2 * size, np.int32), np.zeros(2 * size, np.int32)
        chars[size:size + len(cuts) - 1] = np.diff(cuts)
        tokens[size:size + len(cuts) - 1] = [counter.count(text[a:b]) for a, b in zip(cuts, cuts[1:])]
        half = size
        while half > 1:
            for sums in (chars, tokens):
                sums[half // 2:half] = sums[half:2 * half].reshape(-1, 2).sum(1)
            half //= 2
        return cls(chars, tokens)

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character place, and the leaf's first place."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - int(self.chars[leaf]), tokens - int(self.tokens[leaf])
        while leaf:
            self.chars[leaf] += more_chars
            self.tokens[leaf] += more_tokens
            leaf //= 2

    def edit(self, text: str, start: int, end: int, new: str, counter: Counter) -> tuple[str, int]:
        """Replace text[start:end]; returns the new text and the number of
        characters encoded for it.  A cut rests on the character before it and
        the two after it at most, so it stands if these do."""
        first, begin = self.find(max(0, start - 2))
        last, stop = self.find(end)
        stop += int(self.chars[last])
        region = text[begin:start] + new + text[end:stop]
        for leaf in range(first + 1, last + 1):
            if self.chars[leaf]:
                self.put(leaf, 0, 0)
        self.put(first, len(region), counter.count(region) if region else 0)
        return text[:start] + new + text[end:], len(region)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """From a rank file, or the folder that holds RANKS_FILE (default: TOKENIZER_DIR)."""
    path = path or os.environ["TOKENIZER_DIR"]
    path = os.path.join(path, RANKS_FILE) if os.path.isdir(path) else path
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_counters: dict[int, Counter] = {}


def _counter(name: int, ranks: dict[bytes, int]) -> Counter:
    """The worker's counter of a vocabulary; it outlives a task."""
    if name not in _counters:
        _counters[name] = Counter(ranks)
    return _counters[name]


def _name(ranks: dict[bytes, int]) -> int:
    return zlib.crc32(repr(sorted(ranks.items())).encode())


def build_trees(text: Column, ranks: dict[bytes, int]) -> Column:
    """The segment tree of each text."""
    name = _name(ranks)

    @F.arrow_udf(TREE)
    def build(texts: pa.Array) -> pa.Array:
        counter = _counter(name, ranks)
        trees = [None if t is None else SegmentTree.build(t, counter) for t in texts.to_pylist()]
        return pa.array([t and {"chars": t.chars, "tokens": t.tokens} for t in trees],
                        pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]))

    # Else Spark would build a tree anew for each use.
    return build.asNondeterministic()(text)


def apply_edits(text: Column, tree: Column, edits: Column, ranks: dict[bytes, int]) -> Column:
    """struct<text, tree, encoded_chars> after ``edits``, an array of
    struct<start, end, replacement> in characters of the old text."""
    name = _name(ranks)

    @F.arrow_udf(f"struct<text: string, tree: {TREE}, encoded_chars: long>")
    def apply(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        counter, out = _counter(name, ranks), []
        for t, tree, changes in zip(texts, trees, edits):
            t, encoded = t.as_py(), 0
            if t is None:
                out.append(None)
                continue
            kept = SegmentTree(*(tree[k].values.to_numpy().copy() for k in ("chars", "tokens")))
            before = len(t)
            for e in sorted(changes.as_py() or [], key=lambda e: (-e["start"], -e["end"])):
                if 0 <= e["start"] <= e["end"] <= before:
                    t, n = kept.edit(t, e["start"], e["end"], e["replacement"] or "", counter)
                    encoded, before = encoded + n, e["start"]
            out.append({"text": t, "tree": {"chars": kept.chars, "tokens": kept.tokens}, "encoded_chars": encoded})
        sums = pa.list_(pa.int32())
        return pa.array(out, pa.struct([("text", pa.string()), ("tree", pa.struct([("chars", sums), ("tokens", sums)])),
                                        ("encoded_chars", pa.int64())]))

    return apply.asNondeterministic()(text, tree, edits)


@F.arrow_udf(T.ArrayType(T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType())
                         .add("replacement", T.StringType())))
def redactions(texts: pa.Array) -> pa.Array:
    """Edits that replace network addresses and long secrets by a placeholder."""
    found = [None if t is None else [{"start": m.start(), "end": m.end(), "replacement": PLACEHOLDER}
                                     for m in SENSITIVE.finditer(t)] for t in texts.to_pylist()]
    return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("replacement", pa.string())])))


def total_tokens(tree: Column) -> Column:
    return F.coalesce(tree["tokens"][1], F.lit(0))


def redacted_counts(docs: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_edits, n_tokens_after, encoded_chars): each
    document's tokens before and after redaction.  Only documents with edits
    meet the second step."""
    limit_arrow_batches(docs.sparkSession, rows=500)
    ranks = ranks or read_ranks()
    trees = docs.select("doc_id", "text", build_trees(F.col("text"), ranks).alias("tree"), redactions("text").alias("edits"))
    edited = trees.withColumn("new", apply_edits(F.when(F.size("edits") > 0, F.col("text")), F.col("tree"), F.col("edits"), ranks))
    return edited.select("doc_id", total_tokens(F.col("tree")).alias("n_tokens"),
                         F.greatest(F.size("edits"), F.lit(0)).alias("n_edits"),
                         F.when(F.col("new").isNull(), total_tokens(F.col("tree"))).otherwise(total_tokens(F.col("new.tree"))).alias("n_tokens_after"),
                         F.coalesce("new.encoded_chars", F.lit(0)).alias("encoded_chars"))


def redacted_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents before and after redaction."""
    return redacted_counts(read_table(spark, data_dir, "documents"))
