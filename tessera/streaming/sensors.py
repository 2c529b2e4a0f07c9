"""Accelerometer readings: current activity per user, fixed-size blocks per
device and inactivity sessions per user.

Blocks of 500 readings and sessions (which close on a 5-second gap or at 1000
readings) are cut from distributed row positions, so a device or user with many
readings is spread over many tasks.  The current activity is found with
aggregates over a whole table, and with ``applyInPandasWithState`` on a stream.
As streams, blocks and sessions keep what is unfinished in state; a session is
emitted when it times out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.operators.ranking import positions_within_groups, running_sums_within_groups
from tessera.sources.tables import read_table
from tessera.streaming.ordered import OrderedFold, fold_in_order
from tessera.streaming.runner import run_to_parquet, table_stream


def reading_time(c: str = "creation_time"):
    """Nanoseconds since the epoch, truncated to a microsecond timestamp."""
    return F.timestamp_micros(F.expr(f"div({c}, 1000)"))


# ---------------------------------------------------------------------------
# Current activity.

CURRENT_STATE_SCHEMA = "user_id string, activity string, start timestamp, end timestamp"


def _activity_fold(acts: np.ndarray, times: np.ndarray, state):
    activity, start, end = state if state is not None else (None, None, None)
    for a, t in zip(acts, times):
        t = int(t)
        if activity is None:
            activity, start, end = a, t, t
        elif a == activity:
            start, end = min(start, t), max(end, t)
        elif t > end:
            activity, start, end = a, t, t
    return (activity, start, end) if activity is not None else None


def _sorted_readings(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["_t", "device", "reading_index"], kind="mergesort")


def _final_activity(r: DataFrame) -> DataFrame:
    """The state after all readings.  Readings come in order of time, and one
    at the time of the last cannot replace it, so only the first reading of
    each distinct time matters.  The state holds the last such activity since
    any other one; minima and maxima give both, whatever a user's share."""
    order = F.struct(F.col("device").isNull(), "device", F.col("reading_index").isNull(), "reading_index", "gt")
    first = r.groupBy("user_id", "_t").agg(F.min(order).alias("_r")).select("user_id", "_t", F.col("_r.gt").alias("gt"))
    changes = first.groupBy("user_id", "gt").agg(F.max("_t").alias("_last"))
    # The last time of the final activity, and of any other.
    ends = changes.groupBy("user_id").agg(F.max(F.struct("_last", "gt")).alias("_end"))
    others = (changes.join(ends.select("user_id", F.col("_end.gt").alias("_final")), "user_id").where("gt != _final")
              .groupBy("user_id").agg(F.max("_last").alias("_other")))
    final = ends.select("user_id", F.col("_end.gt").alias("activity"), F.col("_end._last").alias("_stop")).join(others, "user_id", "left")
    runs = first.join(final, "user_id").where(F.col("_other").isNull() | (F.col("_t") > F.col("_other")))
    return (runs.groupBy("user_id", "activity", "_stop").agg(F.min("_t").alias("_from"))
            .select("user_id", "activity", F.timestamp_micros("_from").alias("start"), F.timestamp_micros("_stop").alias("end")))


def current_activity(readings: DataFrame) -> DataFrame:
    r = readings.where(F.col("creation_time").isNotNull() & F.col("gt").isNotNull()).select(
        "user_id", "device", "reading_index", "gt", F.expr("div(creation_time, 1000)").alias("_t"))

    def frame(user, st):
        if st is None:
            return pd.DataFrame({"user_id": [], "activity": [], "start": [], "end": []})
        return pd.DataFrame({"user_id": [user], "activity": [st[0]],
                             "start": pd.to_datetime([st[1]], unit="us"),
                             "end": pd.to_datetime([st[2]], unit="us")})

    if not r.isStreaming:
        return _final_activity(r)

    def per_user_state(key, pdfs, state: GroupState):
        st = state.get if state.exists else None
        for pdf in pdfs:
            pdf = _sorted_readings(pdf)
            st = _activity_fold(pdf["gt"].to_numpy(), pdf["_t"].to_numpy(), st)
        if st is not None:
            state.update(st)
        yield frame(key[0], st)

    return r.groupBy("user_id").applyInPandasWithState(
        per_user_state, CURRENT_STATE_SCHEMA, "activity string, start long, end long", "update",
        GroupStateTimeout.NoTimeout)


# ---------------------------------------------------------------------------
# Blocks of n readings per device.

def count_blocks(readings: DataFrame, n: int = 500) -> DataFrame:
    """Mean x of each full block of ``n`` readings per device in (creation
    time, reading index) order; a trailing partial block gives no row."""
    r = readings.where(F.col("creation_time").isNotNull() & F.col("x").isNotNull()).select(
        "device", "creation_time", "reading_index", "x")
    pos = positions_within_groups(r, ["device"], ["creation_time", "reading_index"], out_col="_pos")
    blocks = pos.groupBy("device", F.floor(F.col("_pos") / n).cast("bigint").alias("block")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("creation_time").alias("_first"),
        F.max("creation_time").alias("_last"), F.avg("x").alias("avg_x"))
    return blocks.where(F.col("_rows") == n).select(
        "device", "block", reading_time("_first").alias("first_time"), reading_time("_last").alias("last_time"),
        "avg_x")


BLOCK_SCHEMA = "device string, block bigint, first_time timestamp, last_time timestamp, avg_x double"


def _times(micros: list[int]) -> pd.Series:
    return pd.to_datetime(pd.Series(micros, dtype="int64"), unit="us")


def block_stream(readings: DataFrame, n: int = 500, delay: str = "10 minutes") -> DataFrame:
    """``count_blocks`` over a stream: a device's unfinished block, its count
    and sum, is carried from one micro-batch to the next."""
    def step(key, rows, carried):
        c = carried or {"block": 0, "rows": 0, "sum": 0.0, "first": 0}
        time, x, done, at = rows["micros"].to_numpy(), rows["x"].to_numpy(), [], 0
        while at < len(x):
            if not c["rows"]:
                c["first"] = int(time[at])
            end = min(len(x), at + n - c["rows"])
            c["rows"], c["sum"] = c["rows"] + end - at, c["sum"] + float(x[at:end].sum())
            if c["rows"] == n:
                done.append((c["block"], c["first"], int(time[end - 1]), c["sum"] / n))
                c = {"block": c["block"] + 1, "rows": 0, "sum": 0.0, "first": 0}
            at = end
        block, first, last, mean = map(list, zip(*done)) if done else ([], [], [], [])
        return pd.DataFrame({"device": [key[0]] * len(done), "block": block, "first_time": _times(first), "last_time": _times(last),
                             "avg_x": mean}), c

    r = readings.where("creation_time IS NOT NULL AND x IS NOT NULL").select("device", "creation_time", "reading_index", "x",
                                                                            reading_time().alias("time"))
    return fold_in_order(r, ["device"], "time", ["creation_time", "reading_index"], delay, OrderedFold(BLOCK_SCHEMA, step))


# ---------------------------------------------------------------------------
# Sessions.

def sessions(readings: DataFrame, gap_s: float = 5.0, cap: int = 1000) -> DataFrame:
    """Per-user activity sessions that close after ``gap_s`` seconds without
    readings or when they reach ``cap`` readings.  Gaps cut a user's readings
    into stretches whatever came before, and a stretch is cut every ``cap``
    positions, so positions and sums in slices replace a walk over the user."""
    r = readings.where(F.col("creation_time").isNotNull()).select(
        "user_id", "device", "reading_index", "gt", "x", F.expr("div(creation_time, 1000)").alias("_t"))
    order = ["_t", F.col("device").asc_nulls_last(), F.col("reading_index").asc_nulls_last()]
    placed = positions_within_groups(r, ["user_id"], order, out_col="_pos")
    before = placed.select(F.col("user_id").alias("_u"), (F.col("_pos") + 1).alias("_next"), F.col("_t").alias("_before"))
    opened = placed.join(before, F.col("user_id").eqNullSafe(F.col("_u")) & (F.col("_pos") == F.col("_next")), "left").select(
        *placed.columns, F.coalesce(F.col("_t") - F.col("_before") >= int(gap_s * 1_000_000), F.lit(False)).cast("int").alias("_gap"))
    stretched = running_sums_within_groups(opened, ["user_id"], "_pos", "_gap", "_stretch")
    starts = stretched.groupBy(F.col("user_id").alias("_u"), F.col("_stretch").alias("_s")).agg(F.min("_pos").alias("_first"))
    numbered = stretched.join(starts, F.col("user_id").eqNullSafe(F.col("_u")) & (F.col("_stretch") == F.col("_s")))
    return (numbered.groupBy("user_id", "_stretch", F.floor((F.col("_pos") - F.col("_first")) / cap).alias("_part"))
            .agg(F.timestamp_micros(F.min("_t")).alias("session_start"), F.timestamp_micros(F.max("_t")).alias("session_end"),
                 F.count(F.lit(1)).alias("readings"), F.sort_array(F.collect_set("gt")).alias("activities"), F.avg("x").alias("avg_x"))
            .drop("_stretch", "_part"))


SESSION_SCHEMA = ("user_id string, session_start timestamp, session_end timestamp, readings bigint, activities array<string>, "
                  "avg_x double")


def session_stream(readings: DataFrame, gap_s: float = 5.0, cap: int = 1000, delay: str = "10 minutes") -> DataFrame:
    """``sessions`` over a stream.  A session is emitted when it is full, when a
    later reading opens the next, or when the watermark shows that none can
    join it any more."""
    gap = int(gap_s * 1_000_000)

    def table(key, done):
        return pd.DataFrame({
            "user_id": [key[0]] * len(done), "session_start": _times([c["start"] for c in done]), "session_end": _times([c["end"] for c in done]),
            "readings": [c["rows"] for c in done], "activities": [sorted(c["activities"]) for c in done],
            "avg_x": [c["sum"] / c["known"] if c["known"] else None for c in done]}).astype({"avg_x": "float64"})

    def step(key, rows, carried):
        time, x, activity, done, at = rows["micros"].to_numpy(), rows["x"].to_numpy(), rows["gt"].to_numpy(), [], 0
        # Where a gap comes before a reading, whatever session it is in.
        cuts = [*(np.flatnonzero(np.diff(time) >= gap) + 1), len(time)]
        for cut in cuts:
            while at < cut:
                if carried and (time[at] - carried["end"] >= gap or carried["rows"] >= cap):
                    done.append(carried)
                    carried = None
                c = carried or {"start": int(time[at]), "rows": 0, "sum": 0.0, "known": 0, "activities": []}
                end = min(cut, at + cap - c["rows"])
                known = x[at:end][~np.isnan(x[at:end])]
                seen = {a for a in activity[at:end] if a is not None and a == a}
                carried = c | {"end": int(time[end - 1]), "rows": c["rows"] + int(end - at), "sum": c["sum"] + float(known.sum()),
                               "known": c["known"] + len(known), "activities": list(seen.union(c["activities"]))}
                at = end
        return table(key, done), carried

    r = readings.where("creation_time IS NOT NULL").select("user_id", "device", "reading_index", "gt", F.col("x").cast("double").alias("x"),
                                                          reading_time().alias("time"))
    return fold_in_order(r, ["user_id"], "time", ["device", "reading_index"], delay,
                         OrderedFold(SESSION_SCHEMA, step, lambda c: c["end"] + gap, lambda key, c: table(key, [c])))


def run_sensor_streams(spark: SparkSession, source_dir: str, out_dir: str, name: str | None = "sensor_readings", max_files: int | None = None,
                       delay: str = "10 minutes") -> None:
    """Block and session tables from the stream of readings; run again, they go
    on where they stopped."""
    for label, stream in (("blocks", block_stream), ("sessions", session_stream)):
        readings = table_stream(spark, source_dir, name, max_files=max_files)
        run_to_parquet(stream(readings, delay=delay), f"{out_dir}/{label}", f"{out_dir}/_checkpoints/{label}")


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def activity_current_state_job(spark, data_dir):
    return current_activity(_readings(spark, data_dir))


def activity_count_blocks_job(spark, data_dir):
    return count_blocks(_readings(spark, data_dir))


def activity_sessions_job(spark, data_dir):
    return sessions(_readings(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results, used as test oracles.

ACTIVITY_COUNT_BLOCKS_SQL = """
WITH r AS (SELECT device, creation_time, x,
                  (row_number() OVER (PARTITION BY device ORDER BY creation_time, reading_index) - 1) // 500 AS block
           FROM sensor_readings WHERE creation_time IS NOT NULL AND x IS NOT NULL)
SELECT device, CAST(block AS BIGINT) AS block, make_timestamp(min(creation_time) // 1000) AS first_time,
       make_timestamp(max(creation_time) // 1000) AS last_time, avg(x) AS avg_x
FROM r GROUP BY device, block HAVING count(*) = 500
"""

ACTIVITY_SESSIONS_SQL = """
WITH RECURSIVE r AS (
  SELECT user_id, gt, x, creation_time // 1000 AS t,
         row_number() OVER (PARTITION BY user_id ORDER BY creation_time // 1000, device, reading_index) AS i
  FROM sensor_readings WHERE creation_time IS NOT NULL),
walk AS (
  SELECT user_id, i, t, 0 AS sid, 1 AS size FROM r WHERE i = 1
  UNION ALL
  SELECT r.user_id, r.i, r.t,
         CASE WHEN r.t - walk.t >= 5000000 OR walk.size >= 1000 THEN walk.sid + 1 ELSE walk.sid END,
         CASE WHEN r.t - walk.t >= 5000000 OR walk.size >= 1000 THEN 1 ELSE walk.size + 1 END
  FROM walk JOIN r ON r.user_id = walk.user_id AND r.i = walk.i + 1)
SELECT r.user_id, make_timestamp(min(r.t)) AS session_start, make_timestamp(max(r.t)) AS session_end,
       count(*) AS readings,
       coalesce(list_sort(list_distinct(list(r.gt) FILTER (WHERE r.gt IS NOT NULL))), []) AS activities,
       avg(r.x) AS avg_x
FROM r JOIN walk ON walk.user_id = r.user_id AND walk.i = r.i
GROUP BY r.user_id, walk.sid
"""
