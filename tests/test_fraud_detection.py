import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.plans import fraud_detection as fd
from tessera.session import scratch_path
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def run(spark, small):
    out = scratch_path(spark, "detector")
    return out, fd.detect_frauds(spark, small, out)


def test_flag_row_matches_sql(spark, run, small, odd):
    assert_matches_sql(run[1].where("detector = 'flag'"), small, fd.BUILT_IN_FLAG_SQL)
    tx = spark.read.parquet(f"{odd}/transactions.parquet")
    assert_matches_sql(fd.train_and_compare(tx)[1].where("detector = 'flag'"), odd, fd.BUILT_IN_FLAG_SQL)


def test_model_beats_the_flag(run):
    rows = {r["detector"]: r for r in run[1].collect()}
    model = rows["model"]
    assert model["tp"] + model["fn"] == model["frauds"] > 0
    assert model["pr_auc"] > max(rows["flag"]["pr_auc"], model["frauds"] / model["test_rows"])


def test_same_seed_gives_the_same_result(spark, run, small):
    again = fd.train_and_compare(spark.read.parquet(f"{small}/transactions.parquet"))[1]
    assert sorted(map(repr, again.collect())) == sorted(map(repr, run[1].collect()))


def test_stream_alerts_equal_the_saved_model(spark, run, small):
    out, _ = run
    tx = fd.usable(spark.read.parquet(f"{small}/transactions.parquet"))
    want = fd.with_fraud_probability(PipelineModel.load(f"{out}/model"), tx).where("fraud_probability >= 0.5")
    got = spark.read.parquet(f"{out}/alerts")
    assert want.count() > 0 and sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))


def test_without_frauds_or_rows(spark, tiny):
    tx = spark.read.parquet(f"{tiny}/transactions.parquet").where("isFraud = 0")
    model, compared = fd.train_and_compare(tx)
    rows = {r["detector"]: r for r in compared.collect()}
    assert model is None and rows["model"]["tp"] == rows["model"]["fp"] == 0 and rows["model"]["pr_auc"] is None
    empty = fd.train_and_compare(tx.where(F.lit(False)))[1].collect()
    assert [r["test_rows"] for r in empty] == [0, 0]
