import re

import pytest
from pyspark.sql import functions as F

from tessera.plans import fraud
from tessera.session import scratch_path
from tessera.sources.tables import read_table
from tessera.streaming import fraud_stream
from tests.compare import assert_matches_sql, duck_frame

EXACT = [
    (fraud.fraud_clean_job, fraud.CLEAN_TRANSACTIONS_SQL),
    (fraud.fraud_dim_accounts_job, fraud.ACCOUNT_DIMENSION_SQL),
    (fraud.fraud_dim_transaction_type_job, fraud.TYPE_DIMENSION_SQL),
    (fraud.fraud_dim_datetime_job, fraud.TIME_DIMENSION_SQL),
    (fraud.fraud_fact_transactions_job, fraud.FACT_TRANSACTIONS_SQL),
    (fraud.fraud_hourly_report_job, fraud.HOURLY_REPORT_SQL),
    (fraud.fraud_loss_report_job, fraud.LOSS_REPORT_SQL),
    (fraud.transaction_type_cube_job, fraud.TYPE_DAY_CUBE_SQL),
    (fraud.amount_shape_stats_job, fraud.SHAPE_STATS_SQL),
    (fraud.top_merchants_with_others_job, fraud.TOP_DESTINATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_approx_distinct_within_error(spark, tiny):
    got = {r["type"]: r for r in fraud.account_approx_distinct_job(spark, tiny).collect()}
    exact, _ = duck_frame(tiny, "SELECT type, count(DISTINCT nameOrig), count(DISTINCT nameDest) "
                                "FROM transactions GROUP BY type")
    assert len(got) == len(exact)
    for t, o, d in exact:
        assert abs(got[t]["approx_origins"] - o) <= 0.3 * o
        assert abs(got[t]["approx_destinations"] - d) <= 0.3 * d


def test_quantiles_within_rank_error(spark, small):
    rows = fraud.amount_approx_quantiles_job(spark, small).collect()
    amounts, _ = duck_frame(small, f"SELECT type, amount FROM ({fraud.CLEAN_TRANSACTIONS_SQL})")
    by_type = {}
    for t, a in amounts:
        by_type.setdefault(t, []).append(a)
    assert len(rows) == 5 * len(by_type)
    for r in rows:
        values = sorted(by_type[r["type"]])
        n = len(values)
        lo = sum(v < r["value"] for v in values)
        hi = sum(v <= r["value"] for v in values)
        p = r["probability"]
        assert r["value"] in values
        assert hi >= (p - 0.05) * n and lo <= (p + 0.05) * n


def test_frequent_destinations_has_every_heavy_hitter(spark, small):
    got = {r["nameDest"]: r["exact_count"] for r in fraud.frequent_destinations_job(spark, small).collect()}
    heavy, _ = duck_frame(small, "SELECT nameDest, count(*) FROM transactions WHERE nameDest IS NOT NULL "
                                 "GROUP BY nameDest HAVING count(*) > 0.01 * "
                                 "(SELECT count(*) FROM transactions WHERE nameDest IS NOT NULL)")
    assert heavy
    for d, c in heavy:
        assert got[d] == c


def test_stratified_sample_counts(spark, small):
    out = fraud.transaction_stratified_sample_job(spark, small)
    counts = {r["isFraud"]: r["count"] for r in out.groupBy("isFraud").count().collect()}
    strata, _ = duck_frame(small, "SELECT isFraud, count(*) FROM transactions GROUP BY isFraud")
    for label, n in strata:
        want = n if label == 1 else int(n * 0.01 + 0.5)
        assert counts.get(label, 0) == want
    # A sub-multiset of the input.
    src = spark.read.parquet(f"{small}/transactions.parquet").select(*out.columns)
    assert out.exceptAll(src).count() == 0


def test_streamed_windows_keep_rows_of_any_hour(spark, tiny):
    """Three files that each mix all hours, one for each micro-batch."""
    tx, folder = read_table(spark, tiny, "transactions"), scratch_path(spark, "shuffled-transactions")
    tx.repartition(3, "nameOrig", "amount").write.parquet(folder)
    streamed = fraud_stream.run_window_stats(spark, folder, scratch_path(spark, "window-stats"), name=None, max_files=1)
    key = lambda r: (str(r.window_start), str(r.type), r.total_transactions, r.fraud_cases, round(r.total_amount or 0, 2))
    assert sorted(map(key, streamed.collect())) == sorted(map(key, fraud_stream.window_stats(tx).collect()))


def test_alerts_of_a_table_in_several_files(spark, tiny):
    tx, folder = read_table(spark, tiny, "transactions"), scratch_path(spark, "tables")
    tx.repartition(3).write.parquet(f"{folder}/transactions.parquet")
    got = fraud_stream.fraud_alert_stream_job(spark, folder)
    assert got.count() == tx.where("isFraud = 1").count() > 0
    assert got.exceptAll(tx.where("isFraud = 1")).isEmpty()


def test_stratified_sample_keeps_the_column_order(spark, tiny):
    assert fraud.transaction_stratified_sample_job(spark, tiny).columns == [
        "step", "type", "amount", "nameOrig", "nameDest", "isFraud"]


def test_larger_tables_take_more_tasks_for_account_features(spark, tiny, monkeypatch):
    """No task gathers more facts because the table is larger."""
    monkeypatch.setattr(fraud, "ACCOUNT_TASK_ROWS", 100)
    features = fraud.fraud_account_features_job(spark, tiny)
    tasks = -(-read_table(spark, tiny, "transactions").count() // 100)
    assert re.search(rf"hashpartitioning\(account_id#\d+, step#\d+, other#\d+, {tasks}\)", features._jdf.queryExecution().executedPlan().toString())
    assert_matches_sql(features, tiny, fraud.ACCOUNT_FEATURES_SQL)
