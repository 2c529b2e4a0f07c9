import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tessera.streaming import trades


def _brute_rate_limit(rows, limit, window):
    out = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for reqs in by_user.values():
        start, count = None, 0
        for u, e, ts, rec in sorted(reqs, key=lambda r: (r[2], r[3], r[1])):
            if start is None or ts >= start + window:
                start, count = ts, 0
            count += 1
            out[e] = (start, count <= limit, max(limit - count, 0))
    return out


def _split_events(spark, data_dir, parts):
    """Writes the click-stream rows, in arrival order, as several files."""
    root = tempfile.mkdtemp(prefix="events-parts-", dir="/tmp")
    raw = spark.read.parquet(f"{data_dir}/user_events.parquet")
    n = raw.count()
    ranked = raw.withColumn("_i", F.row_number().over(Window.orderBy("received_at", "event_id")))
    for p in range(parts):
        lo, hi = p * n // parts, (p + 1) * n // parts
        ranked.where((F.col("_i") > lo) & (F.col("_i") <= hi)).drop("_i").coalesce(1).write.parquet(
            f"{root}/src/part={p}")
        os.makedirs(f"{root}/flat", exist_ok=True)
        for f in glob.glob(f"{root}/src/part={p}/*.parquet"):
            os.link(f, f"{root}/flat/{p:03d}.parquet")
    return root


def test_progress_covers_every_message(spark, tiny):
    rows = trades.stream_progress_metrics_job(spark, tiny).collect()
    messages = spark.read.parquet(f"{tiny}/trade_messages.parquet").count()
    for job in ("trade_bronze", "trade_dead_letter"):
        assert sum(r["input_rows"] for r in rows if r["job"] == job) == messages
    assert all(r["duration_ms"] >= 0 for r in rows)
