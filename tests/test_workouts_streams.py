import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import workouts as wo
from tessera.session import scratch_path
from tessera.streaming import fraud_stream as fs
from tests.compare import assert_matches_sql

EXACT = [
    (wo.workout_series_stats_job, wo.WORKOUT_SERIES_STATS_SQL),
    (wo.workout_series_features_job, wo.WORKOUT_SERIES_FEATURES_SQL),
    (wo.workout_summary_job, wo.WORKOUT_SUMMARY_SQL),
    (fs.fraud_alert_stream_job, fs.FRAUD_ALERT_STREAM_SQL),
    (fs.fraud_window_stats_job, fs.FRAUD_WINDOW_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_sample_counts_are_the_minima(spark, odd):
    w = pd.read_parquet(f"{odd}/workouts.parquet")
    got = wo.workout_sample_per_group_job(spark, odd).toPandas()
    assert got["id"].is_unique
    for sport, g in w.groupby("sport"):
        users = g["user_id"].nunique()
        chosen = got[got.sport == sport]
        assert chosen["user_id"].nunique() == min(10, users)
        for u, cg in chosen.groupby("user_id"):
            assert len(cg) == min(2, (g.user_id == u).sum())
    again = wo.workout_sample_per_group_job(spark, odd).toPandas()
    assert sorted(again["id"]) == sorted(got["id"])


def test_alert_stream_split_and_restart(spark, small):
    """The transactions, written as several files, streamed one file per
    batch; a restart on the same checkpoint adds nothing."""
    src = scratch_path(spark, "tx-parts")
    spark.read.parquet(f"{small}/transactions.parquet").repartition(5).write.parquet(src)
    out = scratch_path(spark, "tx-alerts")
    q = fs.land_and_alert(spark, src, out, name=None, max_files=1)
    assert len(q.recentProgress) >= 5
    fs.land_and_alert(spark, src, out, name=None, max_files=1)
    tx = spark.read.parquet(f"{small}/transactions.parquet")
    lake = spark.read.parquet(f"{out}/lake").drop("batch_id")
    alerts = spark.read.parquet(f"{out}/alerts").drop("batch_id")
    assert lake.exceptAll(tx).count() == 0 and tx.exceptAll(lake).count() == 0
    want = tx.where("isFraud = 1")
    assert alerts.exceptAll(want).count() == 0 and want.exceptAll(alerts).count() == 0
