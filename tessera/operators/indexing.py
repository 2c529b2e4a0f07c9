"""Dense integer numbering of the distinct values of a column.

Estimators such as ALS want 32-bit ids.  A hash would collide and a sorted
global rank would pull every value through one task, so the numbering is
built the way ``zipWithIndex`` does it, with DataFrame operations: the
distinct values are range-partitioned and sorted (a distributed sort), each
gets its partition-local position, and a value's id is its position plus the
number of values in the partitions before its own.  Ids therefore follow the
order of the values, so "ties by id" and "ties by value" agree.  The
per-partition counts (one row per partition) are the only thing that reaches
the driver.  The numbered table is checkpointed before the counts are taken,
so a recomputed partition can never renumber values.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

_POSITION_BITS = 33
_MAX_ID = 2**31 - 1


def dense_index(df: DataFrame, column: str, index_column: str) -> DataFrame:
    """(``column``, ``index_column``): every distinct non-null value once,
    numbered 0..n-1 in ascending order of value.  Fails when n exceeds the int
    range."""
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright("_mid", _POSITION_BITS)
    counts = sorted((r["_part"], r["n"]) for r in
                    tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(n for _, n in counts)
    if total - 1 > _MAX_ID:
        raise ValueError(f"{total} distinct values of {column} do not fit 32-bit ids")
    starts = [0, *accumulate(n for _, n in counts)][:-1]
    # One row per non-empty partition of the numbered table.
    offsets = spark.createDataFrame([(p, s) for (p, _), s in zip(counts, starts)],
                                    "_part long, _start long")
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (tagged.withColumn("_part", part)
                  .join(F.broadcast(offsets), "_part")
                  .select(column, (F.col("_start") + position).cast("int").alias(index_column)))
