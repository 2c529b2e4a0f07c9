"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Every source is a queue of documents in shuffled order.  A document's virtual
finish time is the number of words its queue has served up to and including
it, divided by the source's weight.  All documents are sorted by finish time
across the cluster and taken until the total budget is spent, so at any moment
the sources have been served in proportion to their weights.  A queue may be
played ``max_repeats`` times; when it is exhausted, the others keep their
proportions and share what it leaves.

A cut of the sorted order is, inside each source, a cut of its shuffled order.
The operator therefore returns one row per source with these cuts, and texts
are never shuffled: a document compares its own shuffle position with them.

Only DataFrame functions are used.

Defined cases: a null text has size 0 and is taken 0 words; rows with a null
source form a source of their own, last in order; rows that agree in id and
size share one position, so repeated rows are taken together; an empty table
gives an empty mix; further columns pass through ``mix_documents`` unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import broadcast_if_small, materialise, whole_rows, word_count
from tessera.operators.prefix import running_totals
from tessera.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
SHUFFLE_SEED = 20_117
_SLICES = 1024


def _position(doc_id: Column, size: Column) -> Column:
    """Place of a document in its source's shuffled order."""
    return F.xxhash64(F.lit(SHUFFLE_SEED), doc_id, size)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, weight, target): the words each source should
    give.  ``sizes`` has ``source`` and ``size``.  Sources in code-point order,
    null last, take the weights in turn.  A target stops at ``max_repeats``
    times the source's size; the excess is shared again by weight.

    The level at which the shares settle is found by ordering the sources by
    how soon they fill: with the first few full, the rest divide what is left.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    filling = Window.orderBy("_fill", F.col("source").isNull(), F.col("source"))
    upto, everything = filling.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", cycle[(F.row_number().over(by_name) - 1) % len(weights)])
               .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
               .withColumn("_fill", F.col("_cap") / F.col("weight")))
    budget = F.sum("source_size").over(everything) * F.lit(float(budget_share))
    # Level if exactly this source and those that fill later are still open; the first open one has the highest.
    level = (budget - (F.sum("_cap").over(upto) - F.col("_cap"))) / (
        F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight"))
    return (sources.withColumn("_open", F.when(F.col("_fill") >= level, level))
            .withColumn("_level", F.max("_open").over(everything))
            .select("source", "source_size", "weight",
                    F.least("_cap", F.coalesce(F.col("_level") * F.col("weight"), F.col("_cap"))).alias("target")))


def mixing_cuts(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source_targets`` plus ``cuts``, for every
    repetition the last shuffled position that the mix takes (null: none).
    ``sizes`` has ``source``, ``size`` and ``position``."""
    targets = materialise(source_targets(sizes, weights, budget_share, max_repeats))
    total = targets.agg(F.sum("source_size")).first()[0] or 0

    # Words served before each slice of a queue, then inside the slice; no
    # task orders a whole source.
    slice_ = F.shiftright("position", 64 - _SLICES.bit_length() + 1)
    served = (sizes.where("size > 0").groupBy("source", "position").agg(F.sum("size").alias("size"))
              .withColumn("_slice", slice_))
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (served.groupBy("source", "_slice").agg(F.sum("size").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = Window.partitionBy("source", "_slice").orderBy("position")
    queue = (served.withColumn("_served", F.sum("size").over(inside))
             .join(_renamed(starts, "_s", "_k"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_k")))
             .select("source", "position", "size", (F.col("_served") + F.col("_before")).alias("served")))

    weighted = broadcast_if_small(targets.select(F.col("source").alias("_s"), "source_size", "weight"))
    plays = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("play")
    timed = materialise(
        queue.join(weighted, F.col("source").eqNullSafe(F.col("_s")))
        .select("source", "position", "size", "served", "source_size", "weight", plays)
        .select("source", "position", "play", "size",
                ((F.col("play") * F.col("source_size") + F.col("served")) / F.col("weight")).alias("finish")))

    # The global sort: equal finish times are one step, so the cut is the same in every run.
    steps = running_totals(timed.groupBy("finish").agg(F.sum("size").alias("size")), "finish", ["size"], ranges=256)
    last = steps.where(F.col("cum_size") <= total * budget_share).agg(F.max("finish")).first()[0]
    ends = (timed.where(F.col("finish") <= F.lit(-1.0 if last is None else last))
            .groupBy(F.col("source").alias("_s"))
            .agg(*[F.max(F.when(F.col("play") == i, F.col("position"))).alias(f"_c{i}") for i in range(max_repeats)]))
    return materialise(targets.join(ends, F.col("source").eqNullSafe(F.col("_s")), "left")
                       .select("source", "source_size", "weight", "target",
                               F.array(*[f"_c{i}" for i in range(max_repeats)]).alias("cuts")))


def _renamed(df: DataFrame, source: str, slice_: str) -> DataFrame:
    return df.withColumnsRenamed({"source": source, "_slice": slice_})


def _times_taken(position: Column, cuts: Column) -> Column:
    return F.size(F.filter(cuts, lambda cut: cut.isNotNull() & (position <= cut)))


def document_shares(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document."""
    sizes = materialise(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                        .withColumn("position", _position(F.col("doc_id"), F.col("size"))))
    cuts = broadcast_if_small(mixing_cuts(sizes).withColumnRenamed("source", "_s"))
    return (sizes.join(cuts, F.col("source").eqNullSafe(F.col("_s")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * _times_taken(F.col("position"), F.col("cuts"))).alias("taken")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: each row as often as the mix takes it."""
    sizes = materialise(docs.select("source", "doc_id", word_count(F.col("text")).alias("size"))
                        .select("source", "size", _position(F.col("doc_id"), F.col("size")).alias("position")))
    cuts = broadcast_if_small(mixing_cuts(sizes).select(F.col("source").alias("_s"), F.col("cuts").alias("_cuts")))
    size = word_count(F.col("row.text"))
    times = _times_taken(_position(F.col("row.doc_id"), size), F.col("_cuts"))
    return (whole_rows(docs).join(cuts, F.col("row.source").eqNullSafe(F.col("_s")))
            .select("row", F.when(size > 0, times).otherwise(0).alias("times")).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*"))


def document_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, over all documents."""
    return document_shares(read_table(spark, data_dir, "documents"))
