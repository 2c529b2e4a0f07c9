"""Groups of near-duplicate documents by SimHash.

A document's fingerprint has 64 bits: each says whether most of the hashes of
its word shingles have that bit set.  Documents whose fingerprints differ in
at most ``MAX_BITS`` bits are linked, and linked documents form a group.

Links are found with an inverted index over byte positions.  Four changed bits
touch at most four of the eight bytes, so linked fingerprints share at least
four bytes in place.  A list for each single byte would hold one in 256 of all
fingerprints, and tallying pairs from such lists would cost the square of the
corpus.  The index is therefore keyed by every set of four positions together
with their bytes: two fingerprints meet in a list exactly when their tally
reaches the guaranteed minimum.  What meets is verified bit by bit.

A list of many near copies is not expanded into pairs.  It is walked from one
fingerprint to all unvisited ones within reach, which yields as many links as
keep the group connected.  Lists above ``LIST_BLOCK`` fingerprints are cut into
blocks, and every two blocks meet in a task of their own, so no task holds an
unbounded list and no link is lost.

Defined cases: texts without words have fingerprint 0 and are linked like any
other; texts shorter than a shingle are hashed whole; a null id can be in a
group but never names it; equal rows share a fingerprint; an empty table gives
an empty result; further columns pass through ``keep_one_per_group`` unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.byte_text import free_unused
from tessera.llm.common import broadcast_if_small, limit_arrow_batches, materialise, whole_rows
from tessera.operators.components import connected_components
from tessera.sources.tables import read_table

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_BITS = 4
LIST_BLOCK = 4096

_SHARED_BYTES = 8 - MAX_BITS


def fingerprint(text: str | None) -> int:
    """Signed 64-bit fingerprint of one text."""
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    spans = [words[i:] for i in range(SHINGLE_WORDS)] if len(words) >= SHINGLE_WORDS else [[w] for w in words]
    digests = b"".join([xxhash.xxh64_digest(b" ".join(s), HASH_SEED) for s in zip(*spans)])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(bits)).view(">i8")[0])


@F.arrow_udf(T.LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    found = pa.array([fingerprint(t.as_py()) for t in texts], pa.int64())
    free_unused()
    return found


def as_hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed value, it would count the magnitude's bits


def _reach(values: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a list that are joined by steps
    of at most MAX_BITS bits."""
    links, left = [], np.ones(len(values), bool)
    while left.any():
        front = [int(np.flatnonzero(left)[0])]
        left[front[0]] = False
        while front:
            at = front.pop()
            rest = np.flatnonzero(left)
            near = rest[_bits_apart(values[rest], values[at]) <= MAX_BITS]
            left[near] = False
            front += near.tolist()
            links += [(int(values[at]), int(values[i])) for i in near]
    return links


def _link_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each list; a task's rows come sorted by list."""
    def links(lists: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = [], []
        cuts = np.flatnonzero(np.any(lists[1:] != lists[:-1], axis=1)) + 1
        start, end = np.append(0, cuts), np.append(cuts, len(values))
        pair = end - start == 2
        x, y = values[start[pair]], values[start[pair] + 1]
        near = _bits_apart(x, y) <= MAX_BITS
        a.append(x[near])
        b.append(y[near])
        for s, e in zip(start[end - start > 2].tolist(), end[end - start > 2].tolist()):
            if found := _reach(values[s:e]):
                a.append(np.array([p for p, _ in found], np.int64))
                b.append(np.array([q for _, q in found], np.int64))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    lists, values = np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
    for batch in batches:
        columns = [batch.column(c).to_numpy() for c in ("list", "block_a", "block_b", "value")]
        lists = np.concatenate([lists, np.stack(columns[:3], 1)])
        values = np.concatenate([values, columns[3]])
        if len(values):
            # The last list may go on in the next batch.
            done = np.flatnonzero(np.any(lists != lists[-1], axis=1))
            n = done[-1] + 1 if len(done) else 0
            if n:
                yield links(lists[:n], values[:n])
                lists, values = lists[n:], values[n:]
    if len(values):
        yield links(lists, values)


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """(a, b): links that connect whatever fingerprints (column ``value``) are
    joined by steps of at most MAX_BITS bits."""
    keys = []
    for i, places in enumerate(combinations(range(8), _SHARED_BYTES)):
        mask = sum(0xFF << 8 * p for p in places)
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(F.lit(i), F.col("value").bitwiseAND(F.lit(mask).cast("long"))))
    # Every fingerprint becomes many rows, so a few small partitions would soon be large.
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = distinct.repartition(parts, "value").select("value", F.explode(F.array(*keys)).alias("list"))
    shared = listed.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / LIST_BLOCK).cast("long")
    own = F.pmod(F.xxhash64("value"), F.col("blocks"))
    # Spark takes the lists for as small as the fingerprints they come from, and would broadcast them whole.
    met = (listed.hint("merge").join(shared, "list").withColumn("blocks", blocks).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("list", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"), "value"))
    where = ["list", "block_a", "block_b"]
    return met.repartition(*where).sortWithinPartitions(*where).mapInArrow(_link_lists, "a long, b long").distinct()


def group_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, version, value, component_id) for every row of ``docs``
    (doc_id, text); version tells rows of one id with different texts apart."""
    limit_arrow_batches(docs.sparkSession)
    marked = materialise(docs.select("doc_id", F.xxhash64("text").alias("version"), fingerprints("text").alias("value")))
    distinct = materialise(marked.groupBy("value").agg(F.min("doc_id").alias("first")))
    linked = connected_components(fingerprint_links(distinct.select("value"))).withColumnRenamed("node", "value")
    rooted = distinct.join(linked, "value", "left").select("value", "first", F.coalesce("component", "value").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return marked.join(named.select("value", "component_id"), "value").select("doc_id", "version", "value", "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of every group only."""
    grouped = materialise(group_documents(docs.select("doc_id", "text")))
    place = F.struct("doc_id", "version")
    # Named groups keep the document they are named for; rows without any id share the group null.
    kept = grouped.groupBy("component_id").agg(F.min(F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), place)).alias("_kept"))
    rows = (grouped.groupBy("component_id", "doc_id", "version").agg(F.count("*").alias("_n"))
            .join(kept.withColumnRenamed("component_id", "_c"), F.col("component_id").eqNullSafe(F.col("_c"))))
    gone = rows.where(~place.eqNullSafe(F.col("_kept"))).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
    again = rows.where(place.eqNullSafe(F.col("_kept")) & (F.col("_n") > 1)).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))

    named = whole_rows(docs).withColumn("version", F.xxhash64("row.text"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    left = named.join(broadcast_if_small(materialise(gone)), same, "left_anti")
    again = materialise(again)
    if again.isEmpty():
        return left.select("row.*")
    again = broadcast_if_small(again)
    once = left.join(again, same, "left_semi").withColumn("id", F.col("row.doc_id")).dropDuplicates(["id", "version"]).drop("id")
    return left.join(again, same, "left_anti").unionAll(once).select("row.*")


def group_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return group_documents(docs).select("doc_id", as_hex(F.col("value")).alias("fingerprint"), "component_id")
