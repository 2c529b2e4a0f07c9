"""Exact quantiles that stay distributed.

Spark's exact ``percentile`` aggregate keeps a map of every distinct value of
a group in one task's memory; for a hot group (a sport holding a third of all
samples, one numeric column of a 100 TB table) that is the whole column.
Here equal values are counted first, so a value that repeats in a third of the
rows is one row from then on.  The distinct values of each group are numbered
and their counts summed in slices, which gives the positions that each value
fills in sorted order, and only the order statistics the quantiles need -- two
per probability per group -- are picked out and interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import positions_within_groups, running_sums_within_groups


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float]) -> DataFrame:
    """Per group and probability p, the quantile by linear interpolation
    between order statistics at zero-based position p * (n - 1) of the
    group's sorted non-null values.  Returns ``group_cols``, ``probability``,
    ``value``; groups without values are absent."""
    groups = list(group_cols)
    vals = df.where(F.col(value_col).isNotNull()).select(*groups, F.col(value_col).cast("double").alias("_v"))
    counts = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    needs = counts.select(*groups, "_n", F.explode(p_arr).alias("probability")).select(
        *groups, "probability",
        (F.col("probability") * (F.col("_n") - 1)).alias("_at"))
    needs = needs.select(*groups, "probability", "_at",
                         F.floor("_at").cast("long").alias("_lo"), F.ceil("_at").cast("long").alias("_hi"))
    distinct = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_times"))
    ranked = running_sums_within_groups(positions_within_groups(distinct, groups, ["_v"], out_col="_pos"),
                                        groups, "_pos", "_times", "_end")
    # A value fills the positions from _end - _times to _end - 1.
    fills = lambda at: (F.col(at) < F.col("_end")) & (F.col(at) >= F.col("_end") - F.col("_times"))
    met = ranked.join(needs.withColumnsRenamed({g: f"_n_{g}" for g in groups}),
                      [F.col(g).eqNullSafe(F.col(f"_n_{g}")) for g in groups] + [fills("_lo") | fills("_hi")])
    frac = F.col("_at") - F.col("_lo")
    return (met.groupBy(*groups, "probability", "_at", "_lo")
            .agg(F.max(F.when(fills("_lo"), F.col("_v"))).alias("_vlo"), F.max(F.when(fills("_hi"), F.col("_v"))).alias("_vhi"))
            .select(*groups, "probability", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac).alias("value")))


def unpivot_values(df: DataFrame, cols: Sequence[str], name_col: str = "column",
                   value_col: str = "value") -> DataFrame:
    """Long form (column name, value as double) of several numeric columns."""
    return df.unpivot([], [F.col(c).cast("double").alias(c) for c in cols], name_col, value_col)


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict:
    """Exact quantiles of several numeric columns, as a small
    {column: {p: value}} dictionary (columns times probabilities entries)."""
    if not cols:
        return {}
    long = unpivot_values(df, cols)
    rows = exact_quantiles(long, ["column"], "value", probs).collect()
    out: dict = {c: {} for c in cols}
    for r in rows:
        out[r["column"]][round(r["probability"], 12)] = r["value"]
    return out
