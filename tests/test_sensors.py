import pandas as pd
import pytest

from tessera.streaming import sensors as se
from tests.compare import assert_matches_sql

EXACT = [
    (se.activity_count_blocks_job, se.ACTIVITY_COUNT_BLOCKS_SQL),
    (se.activity_sessions_job, se.ACTIVITY_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def _brute_current(pdf):
    out = {}
    pdf = pdf.dropna(subset=["creation_time", "gt"]).copy()
    pdf["t"] = pdf["creation_time"].astype("int64") // 1000
    for user, g in pdf.sort_values(["t", "device", "reading_index"], kind="mergesort").groupby("user_id"):
        state = None
        for a, t in zip(g["gt"], g["t"]):
            if state is None:
                state = [a, t, t]
            elif a == state[0]:
                state[1], state[2] = min(state[1], t), max(state[2], t)
            elif t > state[2]:
                state = [a, t, t]
        out[user] = (state[0], pd.Timestamp(state[1], unit="us"), pd.Timestamp(state[2], unit="us"))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_current_state_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = _brute_current(pd.read_parquet(f"{data_dir}/sensor_readings.parquet"))
    got = {r["user_id"]: (r["activity"], pd.Timestamp(r["start"]), pd.Timestamp(r["end"]))
           for r in se.activity_current_state_job(spark, data_dir).collect()}
    assert got == want


def test_same_activity_widens_and_earlier_other_is_ignored(spark):
    rows = [("u", "d", 0, "sit", 1_000_000_000, 0.0), ("u", "d", 1, "walk", 1_000_000_000, 0.0),
            ("u", "d", 2, "sit", 3_000_000_000, 0.0), ("u", "d", 3, "bike", 4_000_000_000, 0.0)]
    df = spark.createDataFrame(rows, "user_id string, device string, reading_index long, gt string, "
                                     "creation_time long, x double")
    r = se.current_activity(df).first()
    assert r["activity"] == "bike" and r["start"] == r["end"]
