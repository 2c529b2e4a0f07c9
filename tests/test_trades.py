import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.streaming import trades as tr
from tests.compare import assert_matches_sql

EXACT = [
    (tr.trade_dead_letter_job, tr.TRADE_DEAD_LETTER_SQL),
    (tr.trade_silver_stream_job, tr.TRADE_SILVER_STREAM_SQL),
    (tr.trade_gold_windows_job, tr.TRADE_GOLD_WINDOWS_SQL),
    (tr.trade_rollup_job, tr.TRADE_ROLLUP_SQL),
    (tr.trade_vwap_bars_job, tr.TRADE_VWAP_BARS_SQL),
    (tr.latest_trade_per_symbol_job, tr.LATEST_TRADE_PER_SYMBOL_SQL),
    (tr.tick_moving_stats_job, tr.TICK_MOVING_STATS_SQL),
    (tr.tick_trend_job, tr.TICK_TREND_SQL),
    (tr.tick_price_alerts_job, tr.TICK_PRICE_ALERTS_SQL),
    (tr.tick_threshold_alerts_job, tr.TICK_THRESHOLD_ALERTS_SQL),
    (tr.trade_route_balance_job, tr.TRADE_ROUTE_BALANCE_SQL),
    (tr.message_stats_job, tr.MESSAGE_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_bronze_matches_sql(spark, odd):
    got = tr.trade_bronze_stream_job(spark, odd).drop("ingestion_timestamp")
    sql = f"SELECT * EXCLUDE (malformed, event_timestamp), event_timestamp FROM ({tr._BRONZE_TIMED_SQL})"
    cols = [c for c in got.columns if c != "event_timestamp"] + ["event_timestamp"]
    assert_matches_sql(got.select(*cols), odd, sql)


def _ticks(spark, closes, volumes=None):
    t0 = dt.datetime(2026, 3, 2, 9)
    volumes = volumes or [100] * len(closes)
    rows = [(f"T{i}", "ABC", float(c), v, t0 + dt.timedelta(seconds=i), "BUY", "X", float(c) * v, 0, i)
            for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, "trade_id string, symbol string, price double, volume int, "
                                       "event_timestamp timestamp, trade_type string, exchange string, "
                                       "total_value double, kafka_partition int, kafka_offset long")


def test_trend_example(spark):
    out = tr.trend(tr.ticks(_ticks(spark, [100, 103, 106, 108, 112]))).orderBy("trade_id").collect()
    assert [r["trend"] for r in out] == ["insufficient_data"] * 4 + ["uptrend"]


def test_price_alert_anchor_moves_only_on_alert(spark):
    out = tr.price_alerts(_ticks(spark, [100, 103, 106, 108, 112])).orderBy("trade_id").collect()
    assert [r["current_price"] for r in out] == [106.0, 112.0]
    assert [r["previous_price"] for r in out] == [100.0, 106.0]


def test_price_alert_anchor_outlasts_a_batch(spark):
    closes = [100, 103, 106, 108, 112, 113, 90]
    both = _ticks(spark, closes).unionAll(_ticks(spark, closes[::-1]).withColumn("symbol", F.lit("XYZ"))).repartition(3)
    rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        alerts = tr.price_alerts(both)
        got = [(r.symbol, r.previous_price, r.current_price) for r in alerts.orderBy("symbol", "event_timestamp").collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    assert got == [("ABC", 100, 106), ("ABC", 106, 112), ("ABC", 112, 90), ("XYZ", 90, 113), ("XYZ", 113, 106), ("XYZ", 106, 100)]
    # Python gets batches of bounded size, never a symbol's ticks as one group.
    assert "FlatMapGroups" not in alerts._jdf.queryExecution().toString()


def test_moving_window_counts_only_last_n(spark):
    closes = list(range(1, 16))
    out = tr.moving_stats(tr.ticks(_ticks(spark, closes)), n=10).orderBy("event_timestamp").collect()
    assert out[0]["moving_average"] == 1.0
    assert out[-1]["moving_average"] == sum(range(6, 16)) / 10
    assert all(r["volume_ratio"] == 1.0 for r in out)


def test_rotation_routing_balances(spark, small):
    routed = tr.route(tr._silver(spark, small, ("kafka_timestamp",)), "rotation")
    rows = {r["shard"]: r["rows"] for r in tr.route_balance(routed).collect()}
    assert max(rows.values()) - min(rows.values()) <= 1


def test_upsert_is_idempotent(spark, small):
    b = tr.bronze(spark.read.parquet(f"{small}/trade_messages.parquet"))
    once = tr.keep_first_position(tr.validated(b))
    twice = tr.keep_first_position(once.unionByName(tr.validated(b)))
    assert once.exceptAll(twice).count() == 0 and twice.count() == once.count()


def test_moving_stats_do_not_depend_on_the_slices(spark):
    ticks = tr.ticks(_ticks(spark, [100 + i % 7 for i in range(60)]))
    whole, cut = (tr.moving_stats(ticks, n=10, slice_ticks=k).orderBy("trade_id").collect() for k in (1000, 4))
    assert whole == cut


# Messages made up for the test: what each breaks, and the reason it is set aside for.
ODD_MESSAGES = [
    (b'{"trade_id":"T","symbol":"ABC","price":1.5,"volume":3,"timestamp":"2026-03-02T09:00:00Z"}', None),
    (b'{"trade_id":"T","symbol":"ABC","price":2,"volume":3,"timestamp":"2026-03-02T09:00:00.5"}', None),
    (b'{"trade_id":"\xff\xfe"}', "malformed"),
    (b'{"trade_id":"T"} and more', "malformed"),
    (b'{"trade_id":"T"},{"trade_id":"U"}', "malformed"),
    (b'["T"]', "malformed"), (b'"T"', "malformed"), (b"", "malformed"), (None, "malformed"),
    (b'{"trade_id":123,"symbol":"ABC"}', "missing_trade_id"),
    (b'{"trade_id":"T","symbol":{"a":1}}', "missing_symbol"),
    (b'{"trade_id":"T","symbol":"ABC","price":"NaN","volume":3}', "missing_price"),
    (b'{"trade_id":"T","symbol":"ABC","price":1.0,"volume":2.5}', "missing_volume"),
    (b'{"trade_id":"T","symbol":"ABC","price":1.0,"volume":99999999999}', "missing_volume"),
    (b'{"trade_id":"T","symbol":"ABC","price":1.0,"volume":2,"timestamp":5}', "missing_timestamp"),
    (b'{"trade_id":"T","symbol":"ABC","price":1.0,"volume":2,"timestamp":"today"}', "bad_timestamp"),
]


def test_odd_messages_are_set_aside_with_a_reason(spark):
    rows = [(b"\xffK", bytearray(v) if v is not None else None, "t", 0, i, dt.datetime(2026, 3, 2)) for i, (v, _) in enumerate(ODD_MESSAGES)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    reasons = {r.kafka_offset: r.reason for r in tr.dead_letter(messages).collect()}
    assert reasons == {i: reason for i, (_, reason) in enumerate(ODD_MESSAGES) if reason}
    bronze = {r.kafka_offset: r for r in tr.bronze(messages).collect()}
    assert len(bronze) == len(ODD_MESSAGES) and (bronze[1].price, bronze[1].volume) == (2.0, 3)
    assert bronze[3].trade_id is None and bronze[9].trade_id is None and bronze[11].price is None
    assert tr.silver(tr.bronze(messages)).count() == 2 and tr.message_stats(messages).first().messages == len(ODD_MESSAGES)


def test_every_route_covers_all_trades(spark, small):
    rows = tr.trade_route_comparison_job(spark, small).collect()
    trades = tr.trade_silver_stream_job(spark, small).count()
    assert len(rows) == 18
    for strategy in tr.ROUTES:
        shards = {r.shard: r for r in rows if r.strategy == strategy}
        assert sorted(shards) == [0, 1, 2] and sum(r.rows for r in shards.values()) == trades
        sizes = [r.rows for r in shards.values()]
        assert all(r.balance == min(sizes) / max(sizes) and r.share == r.rows / trades for r in shards.values())
    hour = {r.shard: r.rows for r in tr.trade_route_balance_job(spark, small).collect()}
    assert {r.shard: r.rows for r in rows if r.strategy == "hour" and r.rows} == hour


def test_streamed_silver_and_gold_equal_the_batch_result(spark, tiny):
    """Messages in shuffled files, one for each micro-batch, with a stop in between."""
    messages, source, out = tr._messages(spark, tiny), scratch_path(spark, "messages"), scratch_path(spark, "trade-tables")
    first = F.pmod(F.xxhash64("offset"), F.lit(3)) > 0
    for part in (messages.where(first).repartition(2), messages.where(~first).coalesce(1)):
        part.write.mode("append").parquet(source)
        tr.run_silver_stream(spark, source, out, name=None, max_files=1)
    silver = tr.trade_silver_stream_job(spark, tiny)
    streamed = tr.read_silver(spark, out)
    assert streamed.count() == silver.count() and streamed.exceptAll(silver).isEmpty()
    rounded = lambda df: df.select([F.round(c, 4).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    gold, whole = rounded(tr.read_gold(spark, out)), rounded(tr.gold_windows(silver))
    assert gold.count() == whole.count() and gold.select(*whole.columns).exceptAll(whole).isEmpty()


def test_silver_parses_each_message_once(spark, tiny):
    plan = tr.trade_silver_stream_job(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
