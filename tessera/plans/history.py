"""Table history from full snapshots: a type-2 history with validity ranges,
as-of reads, a version log, snapshot diffs, restore, expiry, upserts,
updates and deletes, and schema evolution.

A history row is one version of a customer: its values and the half-open
range [valid_from, valid_to) of snapshot ids in which it was the live row
(valid_to null while it still is).  Everything here returns DataFrames or
writes to a new folder; nothing overwrites its own input.

Each customer has at most one row per snapshot, so the windows that compare
a customer's consecutive snapshots see a handful of rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.tables import read_table

KEY = "customer_id"
VERSION = "snapshot_id"
SNAPSHOT_META = ["snapshot_id", "snapshot_time"]
HISTORY_META = ["valid_from", "valid_to", "is_current"]


def value_columns(snapshots: DataFrame) -> list[str]:
    return [c for c in snapshots.columns if c not in SNAPSHOT_META]


def _same(a: str, b: str, cols: Sequence[str]) -> Column:
    """Null-safe equality of every column between two aliased sides."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def history_apply(snapshots: DataFrame) -> DataFrame:
    """Versions as runs of consecutive snapshots with identical values; a
    gap (the customer absent) or any changed value starts a new version."""
    cols = value_columns(snapshots)
    latest = snapshots.agg(F.max(VERSION)).first()[0]
    w = Window.partitionBy(KEY).orderBy(VERSION)
    values = F.struct(*[F.col(c) for c in cols if c != KEY])
    s = snapshots.select(VERSION, *cols, values.alias("_v"))
    s = s.withColumn("_prev_v", F.lag("_v").over(w)).withColumn("_prev_id", F.lag(VERSION).over(w))
    starts = (F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col(VERSION) - 1)
              | ~F.col("_v").eqNullSafe(F.col("_prev_v")))
    s = s.withColumn("_run", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = s.groupBy(KEY, "_run").agg(F.min(VERSION).alias("valid_from"), F.max(VERSION).alias("_last"),
                                     F.first("_v").alias("_v"))
    valid_to = F.when(F.col("_last") < latest, F.col("_last") + 1).cast("int")
    return runs.select(KEY, *[F.col(f"_v.{c}").alias(c) for c in cols if c != KEY],
                       F.col("valid_from").cast("int").alias("valid_from"), valid_to.alias("valid_to"),
                       valid_to.isNull().alias("is_current")).select(*cols, *HISTORY_META)


def visible_at(version: int | Column) -> Column:
    v = version if isinstance(version, Column) else F.lit(version)
    return (F.col("valid_from") <= v) & (F.col("valid_to").isNull() | (F.col("valid_to") > v))


def history_as_of(history: DataFrame, version: int) -> DataFrame:
    return history.where(visible_at(version)).drop(*HISTORY_META)


def version_at_time(snapshots: DataFrame, t: str) -> int:
    """The largest snapshot id whose snapshot time is not after ``t``."""
    return snapshots.where(F.col("snapshot_time") <= F.to_timestamp(F.lit(t))).agg(F.max(VERSION)).first()[0]


def history_log(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per version: visible rows, rows opened and closed, total of
    total_spent, and opened rows so far.  Each history row is spread over the
    versions it is visible at (a bounded range), so the log is an equi-key
    aggregation rather than a range join."""
    versions = snapshots.select(VERSION, "snapshot_time").distinct()
    latest = versions.agg(F.max(VERSION)).first()[0]
    last_visible = F.coalesce(F.col("valid_to") - 1, F.lit(latest))
    live = (history.select(F.explode(F.sequence("valid_from", last_visible)).alias(VERSION), "total_spent")
            .groupBy(VERSION).agg(F.count(F.lit(1)).alias("live_rows"), F.sum("total_spent").alias("total_spent")))
    opened = history.groupBy(F.col("valid_from").alias(VERSION)).agg(F.count(F.lit(1)).alias("opened"))
    closed = (history.where(F.col("valid_to").isNotNull()).groupBy(F.col("valid_to").alias(VERSION))
              .agg(F.count(F.lit(1)).alias("closed")))
    j = versions.join(live, VERSION, "left").join(opened, VERSION, "left").join(closed, VERSION, "left")
    run = Window.orderBy(VERSION).rowsBetween(Window.unboundedPreceding, 0)  # one row per version
    return j.select(
        F.col(VERSION).cast("int").alias(VERSION), "snapshot_time",
        F.coalesce("live_rows", F.lit(0)).cast("bigint").alias("live_rows"),
        F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
        F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
        F.col("total_spent"),
        F.sum(F.coalesce("opened", F.lit(0))).over(run).cast("bigint").alias("cumulative_opened"))


def snapshot_diff(snapshots: DataFrame, old: int = 5, new: int = 6) -> DataFrame:
    cols = [c for c in value_columns(snapshots) if c != KEY]
    o = snapshots.where(F.col(VERSION) == old).drop(*SNAPSHOT_META).alias("o")
    n = snapshots.where(F.col(VERSION) == new).drop(*SNAPSHOT_META).alias("n")
    j = o.join(n, F.col(f"o.{KEY}") == F.col(f"n.{KEY}"), "full_outer")
    in_o, in_n = F.col(f"o.{KEY}").isNotNull(), F.col(f"n.{KEY}").isNotNull()
    kind = F.when(in_o & in_n, "update").when(in_n, "insert").otherwise("delete")
    diffs = F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in cols])
    changed = F.when(in_o & in_n, F.array_sort(F.filter(diffs, lambda x: x.isNotNull()))).otherwise(
        F.array().cast("array<string>"))
    out = j.select(F.coalesce(f"n.{KEY}", f"o.{KEY}").alias(KEY), kind.alias("change_type"),
                   changed.alias("changed_columns"),
                   (F.coalesce("n.total_spent", F.lit(0.0)) - F.coalesce("o.total_spent", F.lit(0.0)))
                   .alias("spent_delta"),
                   (F.coalesce("n.loyalty_points", F.lit(0)) - F.coalesce("o.loyalty_points", F.lit(0)))
                   .cast("int").alias("points_delta"))
    return out.where((F.col("change_type") != "update") | (F.size("changed_columns") > 0))


def apply_snapshot(history: DataFrame, snapshot: DataFrame, version: int) -> DataFrame:
    """Record a full snapshot as ``version``: live rows whose values changed or
    that are absent are closed at ``version``; changed and new customers get
    a new live row.  Closed history is untouched."""
    cols = [c for c in history.columns if c not in HISTORY_META]
    vals = [c for c in cols if c != KEY]
    closed_before = history.where(~F.col("is_current"))
    cur = history.where(F.col("is_current")).alias("c")
    new = snapshot.select(*cols).alias("s")
    j = cur.join(new, F.col(f"c.{KEY}") == F.col(f"s.{KEY}"), "full_outer")
    same = _same("c", "s", vals) & F.col(f"c.{KEY}").isNotNull() & F.col(f"s.{KEY}").isNotNull()
    kept = j.where(same).select(*[F.col(f"c.{c}").alias(c) for c in cols + HISTORY_META])
    closing = j.where(F.col(f"c.{KEY}").isNotNull() & ~same).select(
        *[F.col(f"c.{c}").alias(c) for c in cols], "c.valid_from", F.lit(version).cast("int").alias("valid_to"),
        F.lit(False).alias("is_current"))
    opening = j.where(F.col(f"s.{KEY}").isNotNull() & ~same).select(
        *[F.col(f"s.{c}").alias(c) for c in cols], F.lit(version).cast("int").alias("valid_from"),
        F.lit(None).cast("int").alias("valid_to"), F.lit(True).alias("is_current"))
    return closed_before.unionByName(kept).unionByName(closing).unionByName(opening)


def history_restore(history: DataFrame, version: int, as_version: int) -> DataFrame:
    """Write the table as it was at ``version`` as the new version
    ``as_version``; no history row is removed."""
    return apply_snapshot(history, history_as_of(history, version), as_version)


def history_expire(history: DataFrame, versions: Sequence[int], older_than: int = 4,
                   retain_last: int = 2) -> DataFrame:
    """Drop rows no kept version can see.  Kept: versions >= ``older_than``
    and the ``retain_last`` newest."""
    vs = sorted(set(versions))
    kept = {v for v in vs if v >= older_than} | set(vs[-retain_last:] if retain_last else [])
    if not kept:
        return history.limit(0)
    oldest = min(kept)
    return history.where(F.col("valid_to").isNull() | (F.col("valid_to") > oldest))


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Matched rows replaced by the update, new rows inserted, the rest kept."""
    keys = list(keys)
    return target.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(*target.columns))


def update_delete(df: DataFrame) -> DataFrame:
    """Delete inactive customers; flag as premium those who spent over 2000."""
    kept = df.where(~F.coalesce(F.col("account_status") == "inactive", F.lit(False)))
    return kept.withColumn("is_premium", F.when(F.col("total_spent") > 2000, F.lit(True))
                           .otherwise(F.col("is_premium")))


def evolve_schema(spark: SparkSession, snapshots: DataFrame, folder: str, split_at: int = 4) -> DataFrame:
    """Write snapshots before ``split_at`` without credit_score and the rest
    with it, each under its own schema; read both back merged by name, then
    rename customer_segment to segment, widen loyalty_points and drop
    newsletter_subscribed."""
    snapshots.where(F.col(VERSION) < split_at).drop("credit_score").write.parquet(f"{folder}/v=old")
    snapshots.where(F.col(VERSION) >= split_at).write.parquet(f"{folder}/v=new")
    merged = spark.read.option("mergeSchema", "true").parquet(folder)
    return merged.select(
        VERSION, KEY, F.col("customer_segment").alias("segment"),
        F.col("loyalty_points").cast("bigint").alias("loyalty_points"), "credit_score", "total_spent",
        "account_status")


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_snapshots")


def write_history(history: DataFrame, folder: str) -> None:
    """Write a history to a new folder (it must not exist yet)."""
    history.write.mode("errorifexists").parquet(folder)


def customer_history_apply_job(spark, data_dir):
    return history_apply(_snapshots(spark, data_dir))


def customer_as_of_job(spark, data_dir, version: int = 3):
    return history_as_of(history_apply(_snapshots(spark, data_dir)), version)


def customer_history_log_job(spark, data_dir):
    snaps = _snapshots(spark, data_dir)
    return history_log(history_apply(snaps), snaps)


def customer_snapshot_diff_job(spark, data_dir):
    return snapshot_diff(_snapshots(spark, data_dir))


def customer_history_restore_job(spark, data_dir, version: int = 2):
    snaps = _snapshots(spark, data_dir)
    latest = snaps.agg(F.max(VERSION)).first()[0]
    return history_restore(history_apply(snaps), version, latest + 1)


def customer_history_expire_job(spark, data_dir):
    snaps = _snapshots(spark, data_dir)
    versions = [r[0] for r in snaps.select(VERSION).distinct().collect()]
    return history_expire(history_apply(snaps), versions)


def customer_upsert_job(spark, data_dir):
    snaps = _snapshots(spark, data_dir)
    target = snaps.where(F.col(VERSION) == 5).drop(*SNAPSHOT_META)
    updates = snaps.where(F.col(VERSION) == 6).drop(*SNAPSHOT_META)
    return upsert(target, updates)


def customer_update_delete_job(spark, data_dir):
    latest = _snapshots(spark, data_dir).where(F.col(VERSION) == 6)
    return update_delete(latest).select(KEY, "account_status", "total_spent", "is_premium")


def customer_schema_evolution_job(spark, data_dir):
    return evolve_schema(spark, _snapshots(spark, data_dir), scratch_path(spark, "schema-evolution"))


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results, used as test oracles.

CUSTOMER_UPSERT_SQL = """
SELECT * EXCLUDE (snapshot_id, snapshot_time) FROM customer_snapshots WHERE snapshot_id = 6
UNION ALL
SELECT * EXCLUDE (snapshot_id, snapshot_time) FROM customer_snapshots t WHERE snapshot_id = 5
  AND customer_id NOT IN (SELECT customer_id FROM customer_snapshots WHERE snapshot_id = 6)
"""

CUSTOMER_UPDATE_DELETE_SQL = """
SELECT customer_id, account_status, total_spent, CASE WHEN total_spent > 2000 THEN true ELSE is_premium END
FROM customer_snapshots WHERE snapshot_id = 6 AND account_status IS DISTINCT FROM 'inactive'
"""

CUSTOMER_SCHEMA_EVOLUTION_SQL = """
SELECT snapshot_id, customer_id, customer_segment AS segment, CAST(loyalty_points AS BIGINT) AS loyalty_points,
       CASE WHEN snapshot_id >= 4 THEN credit_score END AS credit_score, total_spent, account_status
FROM customer_snapshots
"""

CUSTOMER_AS_OF_SQL = """
SELECT * EXCLUDE (snapshot_id, snapshot_time) FROM customer_snapshots WHERE snapshot_id = 3
"""
