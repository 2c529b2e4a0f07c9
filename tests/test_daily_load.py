import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import daily_load, fraud
from tessera.session import scratch_path
from tests.compare import assert_matches_sql


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_report_matches_sql(spark, odd):
    assert_matches_sql(daily_load.fraud_daily_load_job(spark, odd), odd, daily_load.FRAUD_DAILY_LOAD_SQL)


@pytest.fixture(scope="module")
def three_days(spark, tiny):
    """Three days of transactions, one row with many copies among them."""
    tx = spark.read.parquet(f"{tiny}/transactions.parquet").where(F.col("step").between(24, 95))
    copied = tx.where("type = 'PAYMENT' AND amount > 0").orderBy("step", "nameOrig").limit(1)
    return tx.unionAll(copied.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(25)))).drop("copy")).checkpoint()


def _load(spark, tx, days):
    out = scratch_path(spark, "load")
    daily_load.create_tables(spark, out)
    for day in days:
        daily_load.load_day(spark, tx, dt.date(1970, 1, day), out)
    return out


def test_order_and_repeats_change_nothing(spark, three_days):
    clean = fraud.fraud_clean(three_days)
    in_order, mixed = _load(spark, three_days, [2, 3, 4]), _load(spark, three_days, [4, 2, 4, 3])
    for out in in_order, mixed:
        types = daily_load.read_loaded(spark, out, "types")
        assert _rows(types.select("transaction_type")) == _rows(fraud.dim_transaction_type(clean).select("transaction_type"))
        assert types.select("type_id").distinct().count() == types.count()
        assert _rows(daily_load.read_loaded(spark, out, "facts")) == _rows(fraud.fact_transactions(clean, types))
        assert _rows(daily_load.read_loaded(spark, out, "accounts")) == _rows(fraud.dim_accounts(clean))
        assert _rows(daily_load.read_loaded(spark, out, "hours")) == _rows(fraud.dim_datetime(clean))
    for table in "report", "quarantine":
        assert _rows(daily_load.read_loaded(spark, in_order, table)) == _rows(daily_load.read_loaded(spark, mixed, table))
    rejects = daily_load.read_loaded(spark, mixed, "quarantine")
    assert rejects.count() == three_days.count() - clean.count()
    assert rejects.drop("reason").exceptAll(three_days).isEmpty()


def test_unfinished_load_does_not_count(spark, three_days):
    out = _load(spark, three_days, [2])
    before = {t: _rows(daily_load.read_loaded(spark, out, t)) for t in daily_load.SCHEMAS}
    # Made up for the test: what a load leaves that fails before its report.
    spark.createDataFrame([("C1", "Customer")], daily_load.SCHEMAS["accounts"]).write.parquet(f"{out}/accounts/load=000000002-cut")
    spark.createDataFrame([(9, "CASH_IN")], daily_load.SCHEMAS["types"]).write.parquet(f"{out}/types/load=000000002-cut")
    assert {t: _rows(daily_load.read_loaded(spark, out, t)) for t in daily_load.SCHEMAS} == before


def test_copies_are_written_in_blocks(spark, three_days):
    rows = daily_load.judged(three_days)
    assert _rows(daily_load.rejected(rows, block=4)) == _rows(daily_load.rejected(rows))


def test_known_accounts_are_never_broadcast(spark):
    clean = spark.createDataFrame([("C1", "M1"), ("C2", "M1")], "nameOrig string, nameDest string")
    new = daily_load.new_accounts(clean, spark.createDataFrame([("C1",)], "account_id string"))
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.account_id for r in new.collect()) == ["C2", "M1"]
