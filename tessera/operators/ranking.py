"""Row positions within groups that stay distributed when a group is huge.

``row_number()`` over ``Window.partitionBy(group)`` sends every row of a group
to one task.  When a group can hold a third of the table (a fraud label, a
default class, a hot sport) that task becomes the whole job.  The operator
below range-partitions on (group, order) instead, so one group is spread over
many tasks, numbers rows inside each task, and adds the number of rows of the
same group in earlier tasks -- a prefix sum over a table with one row per
(task, group) piece, which is bounded by tasks + groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def positions_within_groups(df: DataFrame, group_cols: Sequence[str],
                            order_cols: Sequence[str | Column],
                            out_col: str = "position",
                            num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row inside its group when
    the group is sorted by ``order_cols``.  Ties get distinct positions in an
    arbitrary but materialised order.  Lineage is cut with a reliable
    checkpoint so the numbering is computed exactly once even if executors are
    lost afterwards."""
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(group_cols)
    orders = _as_cols(order_cols)
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + orders
    laid_out = (df.repartitionByRange(num_partitions, *sort_keys)
                  .sortWithinPartitions(*sort_keys)
                  .withColumn("_piece", F.spark_partition_id())
                  .withColumn("_seq", F.monotonically_increasing_id()))
    from tessera.session import checkpoint_root
    checkpoint_root(spark)
    laid_out = laid_out.checkpoint(eager=True)

    pieces = (laid_out.groupBy("_piece", *groups)
              .agg(F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_rows")))
    before = Window.partitionBy(*groups).orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1)
    renamed = {g: f"_g{i}" for i, g in enumerate(groups)}
    pieces = pieces.select(
        F.col("_piece").alias("_p_piece"), *[F.col(g).alias(renamed[g]) for g in groups],
        "_first_seq", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per (task, group) piece: at most tasks plus groups rows.
    cond = [F.col("_piece") == F.col("_p_piece")] + [
        F.col(g).eqNullSafe(F.col(renamed[g])) for g in groups]
    # Left to adaptive execution, which broadcasts it when it is measured small.
    joined = laid_out.join(pieces, on=cond, how="inner")
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_seq") - F.col("_first_seq")).alias(out_col))


def uniform_key(seed: int, *cols: str | Column) -> Column:
    """A deterministic pseudo-random number in [0, 1) from the row's values and
    a seed; equal rows get equal keys, which is harmless for bag draws."""
    h = F.xxhash64(F.lit(seed), *_as_cols(cols))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def exact_sample_per_group(df: DataFrame, group_cols: Sequence[str],
                           fractions: dict, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Keep exactly round-half-up(fraction * group rows) rows of each group,
    chosen by a seeded hash of ``key_cols``.  ``fractions`` maps the (single)
    group value to its fraction; groups not listed keep nothing."""
    (group,) = group_cols
    frac_map = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
    listed = df.where(F.col(group).isin(list(fractions)))
    counts = listed.groupBy(group).agg(F.count(F.lit(1)).alias("_group_rows"))
    # One row per stratum listed in ``fractions``: a broadcast bounded by the
    # caller's dictionary, not by the data.
    quota = counts.select(
        group,
        F.floor(F.coalesce(frac_map[F.col(group)], F.lit(0.0)) * F.col("_group_rows") + 0.5)
        .cast("long").alias("_quota"))
    ranked = positions_within_groups(
        listed.withColumn("_u", uniform_key(seed, *key_cols)), [group], ["_u"], out_col="_pos")
    kept = ranked.join(F.broadcast(quota), on=group, how="inner").where(F.col("_pos") < F.col("_quota"))
    return kept.select(*df.columns)


def running_sums_within_groups(positioned: DataFrame, group_cols: Sequence[str], pos_col: str, value_col: str,
                               out_col: str, slice_rows: int = 100_000) -> DataFrame:
    """Add the sum of ``value_col`` over the group's rows up to and including
    this one, given their positions.  Groups are cut into slices of positions:
    each slice is summed on its own and starts from the total of those before
    it, so no task holds a whole group."""
    groups = list(group_cols)
    sliced = positioned.withColumn("_slice", F.floor(F.col(pos_col) / slice_rows))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(*groups, "_slice").agg(F.sum(value_col).alias("_total"))
              .withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0)))
              .select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_slice").alias("_from"), "_start"))
    inside = Window.partitionBy(*groups, "_slice").orderBy(pos_col)
    same = F.col("_slice") == F.col("_from")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    summed = sliced.withColumn("_inside", F.sum(value_col).over(inside))
    return summed.join(starts, same).select(*positioned.columns, (F.col("_start") + F.col("_inside")).alias(out_col))
