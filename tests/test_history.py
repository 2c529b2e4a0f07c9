import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import history as hi
from tessera.session import checkpoint_root
from tests.compare import assert_matches_sql

EXACT = [
    (hi.customer_upsert_job, hi.CUSTOMER_UPSERT_SQL),
    (hi.customer_update_delete_job, hi.CUSTOMER_UPDATE_DELETE_SQL),
    (hi.customer_schema_evolution_job, hi.CUSTOMER_SCHEMA_EVOLUTION_SQL),
    (hi.customer_as_of_job, hi.CUSTOMER_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def _rows(df):
    rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def snaps(spark, odd):
    return spark.read.parquet(f"{odd}/customer_snapshots.parquet")


@pytest.fixture(scope="module")
def hist(snaps):
    return hi.history_apply(snaps).cache()


def test_as_of_every_version_equals_snapshot(snaps, hist):
    for v in range(1, 7):
        want = snaps.where(F.col("snapshot_id") == v).drop("snapshot_id", "snapshot_time")
        assert _rows(hi.history_as_of(hist, v)) == _rows(want)


def test_apply_matches_incremental_application(spark, snaps, hist):
    checkpoint_root(spark)
    cols = hi.value_columns(snaps)
    inc = None
    for v in range(1, 7):
        s = snaps.where(F.col("snapshot_id") == v).select(*cols)
        if inc is None:
            inc = s.select(*cols, F.lit(v).cast("int").alias("valid_from"),
                           F.lit(None).cast("int").alias("valid_to"), F.lit(True).alias("is_current"))
        else:
            inc = hi.apply_snapshot(inc, s, v)
        inc = inc.checkpoint(eager=True)
    assert _rows(inc.select(*hist.columns)) == _rows(hist)


def test_history_keys_unique_and_ranges_disjoint(hist):
    assert hist.count() == hist.select("customer_id", "valid_from").distinct().count()
    assert hist.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count() == 0


def test_log_matches_brute_force(spark, snaps, hist):
    log = {r["snapshot_id"]: r for r in hi.history_log(hist, snaps).collect()}
    h = hist.toPandas()
    cum = 0
    for v in range(1, 7):
        vis = h[(h.valid_from <= v) & (h.valid_to.isna() | (h.valid_to > v))]
        opened = (h.valid_from == v).sum()
        cum += opened
        r = log[v]
        assert r["live_rows"] == len(vis) and r["opened"] == opened
        assert r["closed"] == (h.valid_to == v).sum() and r["cumulative_opened"] == cum
        assert math.isclose(r["total_spent"], vis.total_spent.sum(), rel_tol=1e-9)


def test_diff_matches_pandas(spark, odd, snaps):
    p = pd.read_parquet(f"{odd}/customer_snapshots.parquet")
    o = p[p.snapshot_id == 5].drop(columns=["snapshot_id", "snapshot_time"]).set_index("customer_id")
    n = p[p.snapshot_id == 6].drop(columns=["snapshot_id", "snapshot_time"]).set_index("customer_id")
    got = {r["customer_id"]: r for r in hi.snapshot_diff(snaps).collect()}
    expected = {}
    for cid in set(o.index) | set(n.index):
        if cid not in o.index:
            expected[cid] = ("insert", [])
        elif cid not in n.index:
            expected[cid] = ("delete", [])
        else:
            changed = sorted(c for c in o.columns
                             if not ((pd.isna(o.at[cid, c]) and pd.isna(n.at[cid, c])) or o.at[cid, c] == n.at[cid, c]))
            if changed:
                expected[cid] = ("update", changed)
    assert {k: (v["change_type"], list(v["changed_columns"])) for k, v in got.items()} == expected


def test_restore_laws(snaps, hist):
    restored = hi.history_restore(hist, 2, 7).cache()
    assert _rows(restored.where("is_current").drop(*hi.HISTORY_META)) == _rows(hi.history_as_of(hist, 2))
    for v in range(1, 7):
        assert _rows(hi.history_as_of(restored, v)) == _rows(hi.history_as_of(hist, v))
    assert restored.count() >= hist.count()


def test_expire_keeps_kept_versions(hist):
    expired = hi.history_expire(hist, range(1, 7), older_than=4, retain_last=2)
    for v in (4, 5, 6):
        assert _rows(hi.history_as_of(expired, v)) == _rows(hi.history_as_of(hist, v))
    assert expired.count() < hist.count()


def test_upsert_twice_is_same(spark, small):
    once = hi.customer_upsert_job(spark, small)
    updates = spark.read.parquet(f"{small}/customer_snapshots.parquet").where("snapshot_id = 6").drop(
        "snapshot_id", "snapshot_time")
    assert _rows(hi.upsert(once, updates)) == _rows(once)
