"""Running totals over a large ordered table without a single-task window.

The rows are cut into ranges by approximate quantiles of the ordering
column; each range is summed on its own (a small table, one row per range),
the offsets of the ranges come from a window over that small table, and the
running total inside a range is a window partitioned by the range.  Every
task therefore holds one range, never the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str], descending: bool = False,
                   ranges: int = 64, prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<v>`` = sum of ``v`` over all rows ordered at or before this
    one.  ``order_col`` must be numeric and unique per row (aggregate
    first)."""
    sign = -1.0 if descending else 1.0
    key = (F.col(order_col).cast("double") * F.lit(sign))
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.agg(F.percentile_approx(key, probs, 10_000).alias("b")).first()["b"] or []
    bounds = sorted(set(bounds))
    arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    keyed = df.withColumn("_ord", key).withColumn(
        "_range", F.size(F.filter(arr, lambda b: b < F.col("_ord"))))
    totals = keyed.groupBy("_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
                                        for v in value_cols])
    inside = Window.partitionBy("_range").orderBy("_ord").rowsBetween(Window.unboundedPreceding, 0)
    # One row per range: at most ``ranges`` rows, so broadcasting is bounded.
    out = keyed.join(F.broadcast(offsets), "_range")
    return out.select(*df.columns, *[(F.col(f"_o_{v}") + F.sum(v).over(inside)).alias(f"{prefix}{v}")
                                     for v in value_cols])
