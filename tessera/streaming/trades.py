"""Trade messages to bronze, silver and gold layers, tick analytics and
message-log statistics.

Bronze parses each message's JSON payload and keeps the log coordinates;
the dead-letter table holds messages that cannot be used, with a reason.
Silver validates, normalises and de-duplicates trades by (trade_id, event
time), keeping the message with the smallest log position, so the result
does not depend on arrival order.  Gold is one-minute event-time windows.

Per-symbol tick statistics over "the last n ticks" are computed from
distributed row positions (see ``positions_within_groups``): a symbol's ticks
are cut into slices of positions, and each slice is a window of its own.  No
symbol's ticks are ever gathered into one task, so a symbol carrying a large share of trades
spreads over the cluster.  Only the price-alert anchor, which depends on the
previous alerts, is a per-symbol fold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ranking import positions_within_groups
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table
from tessera.streaming.ordered import OrderedFold, fold_in_order
from tessera.streaming.runner import fresh_run_dir, progress_table, run_for_each_batch, run_to_parquet, table_stream

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("trade_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("trade_type", T.StringType()),
    T.StructField("exchange", T.StringType()),
])

# ISO 8601 date-time: 'T' separator, optional fraction, optional trailing Z.
TRADE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"

BRONZE_COLUMNS = ["kafka_key", "trade_id", "symbol", "price", "volume", "timestamp", "trade_type", "exchange",
                  "event_timestamp", "kafka_partition", "kafka_offset", "kafka_timestamp", "ingestion_timestamp"]


def iso_time(c: str, pattern: str = TRADE_TIME_PATTERN):
    col = F.col(c)
    return F.when(col.rlike(pattern), F.regexp_replace(col, "Z$", "").try_cast("timestamp"))


def message_text(value: Column) -> Column:
    """A message as text; bytes that are not UTF-8 become the replacement mark."""
    return F.make_valid_utf8(value.cast("string"))


def listed(value: Column) -> Column:
    """The message's JSON value in a list, with whatever else it holds."""
    return F.try_parse_json(F.concat(F.lit("["), F.try_validate_utf8(value.cast("string")), F.lit("]")))


def only_object(values: Column) -> Column:
    """The object of a ``listed`` message, null if it is anything else: invalid
    bytes, other JSON values, or an object with text after it."""
    first, second = (F.try_variant_get(values, path, "variant") for path in ("$[0]", "$[1]"))
    return F.when(F.schema_of_variant(first).startswith("OBJECT") & second.isNull(), first)


def payload_field(parsed: Column, name: str, type_: T.DataType) -> Column:
    """A field of the payload, null if its JSON type does not fit: text for
    strings, whole numbers for integers, numbers for doubles."""
    fitting = {"string": "STRING$", "int": r"(BIGINT|DECIMAL\(\d+,0\))$", "double": r"(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))$"}
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
    value = F.try_variant_get(parsed, f"$.{name}", type_.simpleString())
    return F.when(kind.rlike("^" + fitting[type_.simpleString()]), value)


def payload_fields(parsed: Column) -> list[Column]:
    return [payload_field(parsed, f.name, f.dataType).alias(f.name) for f in PAYLOAD_SCHEMA.fields]


def parsed(messages: DataFrame, *kept: Column) -> DataFrame:
    """The ``kept`` columns, the payload's fields as the struct ``p``, and
    whether the message is no JSON object.  The fields pass through a generator,
    below which no later filter is pushed: it would carry the parser with it and
    parse every message again for each condition."""
    values = messages.select(*kept, listed(F.col("value")).alias("_listed"))
    names = [c for c in values.columns if c != "_listed"]
    objects = values.select(*names, only_object(F.col("_listed")).alias("_object"))
    fields = F.struct(F.col("_object").isNull().alias("malformed"), *payload_fields(F.col("_object")))
    return objects.select(*names, F.explode(F.array(fields)).alias("p"))


def bronze(messages: DataFrame) -> DataFrame:
    """Every message with its payload fields as columns; unreadable payloads
    give null fields.  Log coordinates and broker time are kept."""
    p = parsed(messages, message_text(F.col("key")).alias("kafka_key"), F.col("partition").alias("kafka_partition"),
               F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_timestamp"))
    return p.select("kafka_key", "p.*", "kafka_partition", "kafka_offset", "kafka_timestamp").withColumn(
        "event_timestamp", iso_time("timestamp")).withColumn("ingestion_timestamp", F.current_timestamp()).select(*BRONZE_COLUMNS)


def dead_letter(messages: DataFrame) -> DataFrame:
    """Messages that cannot become trades, with the first reason they fail."""
    p = parsed(messages, F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
               message_text(F.col("value")).alias("payload"))
    reason = F.when(F.col("p.malformed"), "malformed")
    for f in ["trade_id", "symbol", "price", "volume", "timestamp"]:
        reason = reason.when(F.col(f"p.{f}").isNull(), f"missing_{f}")
    reason = reason.when(iso_time("p.timestamp").isNull(), "bad_timestamp")
    return p.select("kafka_partition", "kafka_offset", "payload", reason.alias("reason")).where(
        F.col("reason").isNotNull())


SILVER_COLUMNS = ["trade_id", "symbol", "price", "volume", "event_timestamp", "trade_type", "exchange",
                  "total_value", "kafka_partition", "kafka_offset"]


def validated(bronze_rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    ok = (F.col("trade_id").isNotNull() & F.col("symbol").isNotNull() & F.col("price").isNotNull()
          & F.col("volume").isNotNull() & F.col("event_timestamp").isNotNull()
          & (F.col("price") > 0) & (F.col("volume") > 0))
    return bronze_rows.where(ok).select(
        "trade_id", F.upper(F.trim("symbol")).alias("symbol"), "price", "volume", "event_timestamp",
        F.upper(F.trim("trade_type")).alias("trade_type"), "exchange",
        (F.col("price") * F.col("volume")).alias("total_value"), "kafka_partition", "kafka_offset", *extra)


def keep_first_position(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (trade_id, event_timestamp): the smallest log position.
    A min over a struct, so replays of one trade are merged by partial
    aggregation."""
    rest = [c for c in SILVER_COLUMNS if c not in ("trade_id", "event_timestamp", "kafka_partition",
                                                   "kafka_offset")] + list(extra)
    best = rows.groupBy("trade_id", "event_timestamp").agg(
        F.min(F.struct("kafka_partition", "kafka_offset", *rest)).alias("b"))
    return best.select("trade_id", "event_timestamp",
                       *[F.col(f"b.{c}").alias(c) for c in rest + ["kafka_partition", "kafka_offset"]]
                       ).select(*SILVER_COLUMNS, *extra)


def silver(bronze_rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Validated, normalised trades, one per (trade_id, event_timestamp);
    ``extra`` bronze columns of the kept message may be carried along."""
    return keep_first_position(validated(bronze_rows, extra), extra)


def gold_windows(silver_rows: DataFrame, size: str = "1 minute") -> DataFrame:
    agg = silver_rows.groupBy("symbol", F.window("event_timestamp", size).alias("w")).agg(
        F.avg("price").alias("avg_price"), F.max("price").alias("max_price"), F.min("price").alias("min_price"),
        F.sum("volume").cast("bigint").alias("total_volume"), F.sum("total_value").alias("total_value"),
        F.count(F.lit(1)).alias("trade_count"))
    return agg.select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "avg_price", "max_price", "min_price",
                      (F.col("max_price") - F.col("min_price")).alias("price_range"),
                      "total_volume", "total_value", "trade_count")


def rollup(gold: DataFrame, since: str | None = None) -> DataFrame:
    g = gold if since is None else gold.where(F.col("window_start") >= F.to_timestamp(F.lit(since)))
    return g.groupBy("symbol").agg(
        F.avg("avg_price").alias("avg_price"), F.sum("total_volume").cast("bigint").alias("total_volume"),
        F.sum("trade_count").cast("bigint").alias("total_trades"), F.count(F.lit(1)).alias("windows"),
        F.max("window_start").alias("last_window_start"))


def latest_per_symbol(silver_rows: DataFrame) -> DataFrame:
    best = silver_rows.groupBy("symbol").agg(
        F.max(F.struct("event_timestamp", "trade_id", "price", "volume")).alias("b"))
    return best.select("symbol", F.col("b.trade_id").alias("trade_id"), F.col("b.price").alias("price"),
                       F.col("b.volume").alias("volume"), F.col("b.event_timestamp").alias("event_timestamp"))


# ---------------------------------------------------------------------------
# Ticks.

def ticks(silver_rows: DataFrame) -> DataFrame:
    """Ticks numbered per symbol in (event time, trade id) order."""
    t = silver_rows.select("symbol", "trade_id", "event_timestamp", F.col("price").alias("close_price"),
                           "volume")
    return positions_within_groups(t, ["symbol"], ["event_timestamp", "trade_id"], out_col="pos")


SLICE_TICKS = 100_000


def with_last_n_sums(numbered: DataFrame, n: int, slice_ticks: int = SLICE_TICKS) -> DataFrame:
    """Add sums and counts of close and volume over each tick's last ``n``
    ticks (itself included).  A symbol's ticks are cut into slices of
    positions; the last ``n - 1`` ticks of a slice are repeated in the next, so
    every slice is a window of its own.  Sums are exact decimals, so rounding
    the means half-up does not depend on the order of additions."""
    own = F.floor(F.col("pos") / slice_ticks)
    reach = F.floor((F.col("pos") + (n - 1)) / slice_ticks)
    last_n = Window.partitionBy("symbol", "_slice").orderBy("pos").rowsBetween(1 - n, 0)
    return (numbered.withColumn("_slice", F.explode(F.sequence(own, reach)))
            .withColumns({"_sum_close": F.sum(F.col("close_price").cast("decimal(20,4)")).over(last_n),
                          "_sum_volume": F.sum(F.col("volume").cast("long")).over(last_n),
                          "_n": F.count(F.lit(1)).over(last_n)})
            .where(F.col("_slice") == own).drop("_slice"))


def moving_stats(numbered: DataFrame, n: int = 10, slice_ticks: int = SLICE_TICKS) -> DataFrame:
    j = with_last_n_sums(numbered, n, slice_ticks)
    cnt = F.col("_n").cast("decimal(20,0)")
    ratio = F.when(F.col("_sum_volume") == 0, F.lit(1.0)).otherwise(
        F.round(F.col("volume").cast("decimal(20,0)") * cnt / F.col("_sum_volume").cast("decimal(20,0)"), 2)
        .cast("double"))
    return j.select("symbol", "trade_id", "event_timestamp", "close_price", "volume",
                    F.round(F.col("_sum_close") / cnt, 2).cast("double").alias("moving_average"),
                    F.round(F.col("_sum_volume").cast("decimal(20,0)") / cnt, 0).cast("double").alias("avg_volume"),
                    ratio.alias("volume_ratio"), "_sum_volume", "_n")


def trend(numbered: DataFrame, n: int = 5, band: float = 0.02) -> DataFrame:
    """Trend from the change over the last ``n`` ticks: the tick ``n - 1``
    places earlier is found by an equi-join on (symbol, position)."""
    earlier = numbered.select("symbol", (F.col("pos") + (n - 1)).alias("pos"),
                              F.col("close_price").alias("_then"))
    j = numbered.join(earlier, ["symbol", "pos"], "left")
    change = (F.col("close_price") - F.col("_then")) / F.col("_then")
    label = (F.when(F.col("pos") < n - 1, "insufficient_data").when(change > band, "uptrend")
              .when(change < -band, "downtrend").otherwise("sideways"))
    return j.select("symbol", "trade_id", "event_timestamp", "close_price", label.alias("trend"))


PRICE_ALERT_SCHEMA = ("symbol string, trade_id string, event_timestamp timestamp, previous_price double, "
                      "current_price double, change_percent double, alert_type string")


def _anchor_fold(close: np.ndarray, anchor: float | None, threshold: float):
    """Indices that alert and the anchor before each, continuing from
    ``anchor`` (None: the first close becomes the anchor)."""
    hits, before = [], []
    start = 0
    if anchor is None and len(close):
        anchor, start = float(close[0]), 1
    for i in range(start, len(close)):
        c = float(close[i])
        if anchor != 0 and abs(c - anchor) / anchor >= threshold:
            hits.append(i)
            before.append(anchor)
            anchor = c
    return hits, before, anchor


def price_alerts(silver_rows: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Alerts when a tick is at least ``threshold`` away from the symbol's
    anchor price; the anchor moves only on an alert.  Each alert depends on
    the previous ones, so this is a fold over the symbol's ticks in order.  It
    streams through sorted partitions and carries the anchor from batch to
    batch, so no symbol's ticks are held in memory at once."""
    t = silver_rows.select("symbol", "trade_id", "event_timestamp", F.col("price").alias("close_price"))

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol, anchor = None, None
        for pdf in batches:
            symbols, close = pdf["symbol"].to_numpy(), pdf["close_price"].to_numpy()
            hits, before = [], []
            edges = [0, *(np.nonzero(symbols[1:] != symbols[:-1])[0] + 1), len(pdf)] if len(pdf) else [0]
            for a, b in zip(edges[:-1], edges[1:]):
                if symbols[a] != symbol:
                    symbol, anchor = symbols[a], None
                at, prev, anchor = _anchor_fold(close[a:b], anchor, threshold)
                hits += [a + i for i in at]
                before += prev
            sel, prev = pdf.iloc[hits], np.array(before, dtype="float64")
            cur = sel["close_price"].to_numpy(dtype="float64")
            yield pd.DataFrame({
                "symbol": sel["symbol"].to_numpy(), "trade_id": sel["trade_id"].to_numpy(),
                "event_timestamp": sel["event_timestamp"].to_numpy(), "previous_price": prev,
                "current_price": cur, "change_percent": np.abs(cur - prev) / prev * 100, "alert_type": "price_change"})

    out = (t.repartition("symbol").sortWithinPartitions("symbol", "event_timestamp", "trade_id")
           .mapInPandas(fold, PRICE_ALERT_SCHEMA))
    return out.withColumn("change_percent", F.round("change_percent", 2))


def price_alert_stream(messages: DataFrame, threshold: float = 0.05, delay: str = "1 day") -> DataFrame:
    """``price_alerts`` over a message stream: the anchor price of each symbol
    is kept in state.  Replays of a trade are dropped as in the silver table."""
    def step(key, rows, carried):
        rows = rows.drop_duplicates(["micros", "trade_id"], ignore_index=True)
        hits, before, anchor = _anchor_fold(rows["price"].to_numpy(), carried and carried["anchor"], threshold)
        found, before = rows.iloc[hits], np.array(before, dtype="float64")
        price = found["price"].to_numpy(dtype="float64")
        return pd.DataFrame({
            "symbol": [key[0]] * len(hits), "trade_id": found["trade_id"].to_numpy(), "event_timestamp": pd.to_datetime(found["micros"].to_numpy(), unit="us"),
            "previous_price": before, "current_price": price, "change_percent": np.abs(price - before) / before * 100,
            "alert_type": "price_change"}), {"anchor": anchor}

    trades = validated(bronze(messages)).select("symbol", "trade_id", "event_timestamp", "price", "kafka_partition", "kafka_offset")
    alerts = fold_in_order(trades, ["symbol"], "event_timestamp", ["trade_id", "kafka_partition", "kafka_offset"], delay,
                           OrderedFold(PRICE_ALERT_SCHEMA, step))
    return alerts.withColumn("change_percent", F.round("change_percent", 2))


def threshold_alerts(stats: DataFrame, ratio: float = 2.0, level: float = 200.0) -> DataFrame:
    # volume / (sum / n) >= ratio, compared in exact integers.
    spike = stats.where((F.col("_sum_volume") > 0)
                        & (F.col("volume") * F.col("_n") >= F.lit(ratio) * F.col("_sum_volume"))).select(
        "symbol", "trade_id", "event_timestamp", F.lit("volume_spike").alias("alert_type"),
        F.col("volume_ratio").cast("double").alias("value"))
    above = stats.where(F.col("close_price") > level).select(
        "symbol", "trade_id", "event_timestamp", F.lit("price_above").alias("alert_type"),
        F.col("close_price").alias("value"))
    return spike.unionAll(above)


# ---------------------------------------------------------------------------
# Routing and log statistics.

def vwap_bars(silver_rows: DataFrame, size: str = "1 minute") -> DataFrame:
    """Volume-weighted price with open, high, low and close per symbol and
    minute.  First and last trades are minima and maxima over (time, trade id),
    so neither arrival order nor the split into batches matters."""
    trade = F.struct("event_timestamp", "trade_id", "price")
    bars = silver_rows.groupBy("symbol", F.window("event_timestamp", size).alias("w")).agg(
        F.sum(F.col("price") * F.col("volume")).alias("_value"), F.sum("volume").cast("bigint").alias("volume"),
        F.min(trade).alias("_open"), F.max(trade).alias("_close"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.count(F.lit(1)).alias("trades"))
    return bars.select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       (F.col("_value") / F.col("volume")).alias("vwap"), F.col("_open.price").alias("open"), "high", "low",
                       F.col("_close.price").alias("close"), "volume", "trades")


ROUTES = ("rotation", "hour", "hash", "symbol_group", "volume", "hot_key")
SYMBOL_SHARDS = {1: ("AMZN", "TSLA"), 2: ("NFLX", "ADBE", "CRM")}


def route(silver_rows: DataFrame, strategy: str = "hour", shards: int = 3) -> DataFrame:
    """A shard number per trade.  'hour': 9-11 to 0, 12-14 to 1, 15-17 to 2,
    other hours to 0.  'hash': by symbol.  'symbol_group': fixed groups of
    symbols.  'volume': by trade size.  'hot_key': the busiest symbol alone, the
    rest spread over the other shards.  'rotation': a global sequence number by (broker time
    of the kept message, partition, offset) modulo the shard count, from
    distributed positions rather than one ordered task."""
    if strategy == "hour":
        h = F.hour("event_timestamp")
        shard = F.when(h.between(9, 11), 0).when(h.between(12, 14), 1).when(h.between(15, 17), 2).otherwise(0)
        return silver_rows.withColumn("shard", shard.cast("int"))
    if strategy == "hash":
        return silver_rows.withColumn("shard", F.pmod(F.xxhash64("symbol"), F.lit(shards)).cast("int"))
    if strategy == "symbol_group":
        shard = F.lit(0)
        for number, symbols in SYMBOL_SHARDS.items():
            shard = F.when(F.col("symbol").isin(*symbols), number).otherwise(shard)
        return silver_rows.withColumn("shard", shard)
    if strategy == "volume":
        return silver_rows.withColumn("shard", F.when(F.col("volume") < 500_000, 0).when(F.col("volume") < 800_000, 1).otherwise(2))
    if strategy == "hot_key":
        busiest = silver_rows.groupBy("symbol").count().orderBy(F.desc("count"), "symbol").first()
        spread = 1 + F.pmod(F.xxhash64("trade_id", "event_timestamp"), F.lit(shards - 1))
        return silver_rows.withColumn("shard", F.when(F.col("symbol") == F.lit(busiest and busiest["symbol"]), 0).otherwise(spread).cast("int"))
    if strategy == "rotation":
        numbered = positions_within_groups(silver_rows.withColumn("_all", F.lit(0)), ["_all"],
                                           ["kafka_timestamp", "kafka_partition", "kafka_offset"], "_seq")
        return numbered.drop("_all").withColumn("shard", (F.col("_seq") % shards).cast("int")).drop("_seq")
    raise ValueError(f"unknown routing strategy {strategy!r}")


def route_balance(routed: DataFrame) -> DataFrame:
    per = routed.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()  # one row per shard: a handful of rows
    return per.select("shard", "rows", (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
                      (F.min("rows").over(everything) / F.max("rows").over(everything)).alias("balance"))


def route_comparison(silver_rows: DataFrame, shards: int = 3) -> DataFrame:
    """Rows, share and balance of every strategy's shards, empty ones included."""
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    out = None
    for strategy in ROUTES:
        counted = route(silver_rows, strategy, shards).groupBy("shard").count()
        grid = silver_rows.sparkSession.range(1).select(F.lit(strategy).alias("strategy"), every)
        rows = grid.join(counted, "shard", "left").select("strategy", "shard", F.coalesce("count", F.lit(0)).alias("rows"))
        out = rows if out is None else out.unionAll(rows)
    whole = Window.partitionBy("strategy")  # ``shards`` rows
    return (out.withColumn("_all", F.sum("rows").over(whole)).where("_all > 0")
            .select("strategy", "shard", "rows", (F.col("rows") / F.col("_all")).alias("share"),
                    (F.min("rows").over(whole) / F.max("rows").over(whole)).alias("balance")))


def message_stats(messages: DataFrame) -> DataFrame:
    ev = iso_time("_ts")
    m = messages.withColumn("_ts", payload_field(only_object(listed(F.col("value"))), "timestamp", T.StringType()))
    latency = (F.unix_micros("timestamp") - F.unix_micros(ev)) / 1000.0
    agg = m.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("key").alias("distinct_keys"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.avg(F.length("value")).alias("avg_bytes"), F.avg(latency).alias("avg_latency_ms"))
    span = (F.unix_micros("last_time") - F.unix_micros("first_time")) / 1_000_000.0
    return agg.withColumn("throughput", F.when(span > 0, F.col("messages") / span))


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_messages")


def _silver(spark, data_dir, extra: tuple[str, ...] = ()):
    return silver(bronze(_messages(spark, data_dir)), extra)


def trade_bronze_stream_job(spark, data_dir):
    return bronze(_messages(spark, data_dir))


def trade_dead_letter_job(spark, data_dir):
    return dead_letter(_messages(spark, data_dir))


def trade_silver_stream_job(spark, data_dir):
    return _silver(spark, data_dir)


def trade_gold_windows_job(spark, data_dir):
    return gold_windows(_silver(spark, data_dir))


def trade_rollup_job(spark, data_dir):
    return rollup(gold_windows(_silver(spark, data_dir)))


def latest_trade_per_symbol_job(spark, data_dir):
    return latest_per_symbol(_silver(spark, data_dir))


def tick_moving_stats_job(spark, data_dir):
    return moving_stats(ticks(_silver(spark, data_dir))).drop("_sum_volume", "_n")


def tick_trend_job(spark, data_dir):
    return trend(ticks(_silver(spark, data_dir)))


def tick_price_alerts_job(spark, data_dir):
    return price_alerts(_silver(spark, data_dir))


def tick_threshold_alerts_job(spark, data_dir):
    return threshold_alerts(moving_stats(ticks(_silver(spark, data_dir))))


def trade_route_balance_job(spark, data_dir):
    return route_balance(route(_silver(spark, data_dir)))


def trade_vwap_bars_job(spark, data_dir):
    return vwap_bars(_silver(spark, data_dir))


def trade_route_comparison_job(spark, data_dir):
    checkpoint_root(spark)
    return route_comparison(_silver(spark, data_dir, ("kafka_timestamp",)).checkpoint())


def message_stats_job(spark, data_dir):
    return message_stats(_messages(spark, data_dir))


def run_bronze_stream(spark: SparkSession, source_dir: str, out_dir: str, name: str | None = "trade_messages",
                      max_files: int | None = None):
    """Bronze and dead-letter tables from one message stream, each with its
    own checkpoint, so a restart neither loses nor repeats messages."""
    msgs = table_stream(spark, source_dir, name, max_files=max_files)
    qb = run_to_parquet(bronze(msgs), f"{out_dir}/bronze", f"{out_dir}/_checkpoints/bronze")
    msgs2 = table_stream(spark, source_dir, name, max_files=max_files)
    qd = run_to_parquet(dead_letter(msgs2), f"{out_dir}/dead_letter", f"{out_dir}/_checkpoints/dead_letter")
    return qb, qd


def read_silver(spark: SparkSession, out_dir: str) -> DataFrame:
    """The silver table as the stream has left it: of every trade's versions,
    the one with the smallest log position."""
    return keep_first_position(spark.read.parquet(f"{out_dir}/silver"))


def read_gold(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest state of every window."""
    windows = spark.read.parquet(f"{out_dir}/gold")
    newest = windows.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return windows.join(newest, ["window_start", "batch_id"], "left_semi").drop("batch_id")


def run_silver_stream(spark: SparkSession, source_dir: str, out_dir: str, name: str | None = "trade_messages",
                      max_files: int | None = None, size: str = "1 minute"):
    """Silver and gold tables from the message stream, resuming from a
    checkpoint.  Each micro-batch adds the trades it has changed and computes
    anew the windows they fall in; both go to a folder named by the batch, so a
    repeated batch replaces itself.  Messages count however late they arrive."""
    changed = silver(bronze(table_stream(spark, source_dir, name, max_files=max_files)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/silver/batch_id={batch_id}")
        start = F.window("event_timestamp", size)["start"]
        touched = spark.read.parquet(f"{out_dir}/silver/batch_id={batch_id}").select(start.alias("_start")).distinct()
        rows = read_silver(spark, out_dir).withColumn("_start", start).join(touched, "_start", "left_semi").drop("_start")
        gold_windows(rows, size).write.mode("overwrite").parquet(f"{out_dir}/gold/batch_id={batch_id}")

    return run_for_each_batch(changed, sink, f"{out_dir}/_checkpoints/silver")


def stream_progress_metrics_job(spark, data_dir):
    """Runs the bronze and dead-letter streams over the message log and
    returns each micro-batch's rows, rates and duration as a table."""
    run = fresh_run_dir(spark, "trade-streams")
    qb, qd = run_bronze_stream(spark, data_dir, run)
    return progress_table(spark, {"trade_bronze": qb, "trade_dead_letter": qd})


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results, used as test oracles.

_BRONZE_SQL = r"""
SELECT decode(key) AS kafka_key,
       CASE WHEN json_type(j, '$.trade_id') = 'VARCHAR' THEN j->>'$.trade_id' END AS trade_id,
       CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN j->>'$.symbol' END AS symbol,
       CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.price' AS DOUBLE) END AS price,
       CASE WHEN json_type(j, '$.volume') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.volume' AS INTEGER) END AS volume,
       CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j->>'$.timestamp' END AS timestamp,
       CASE WHEN json_type(j, '$.trade_type') = 'VARCHAR' THEN j->>'$.trade_type' END AS trade_type,
       CASE WHEN json_type(j, '$.exchange') = 'VARCHAR' THEN j->>'$.exchange' END AS exchange,
       "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS kafka_timestamp, j IS NULL AS malformed
FROM (SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                     THEN CAST(decode(value) AS JSON) END AS j
      FROM trade_messages)
"""

_BRONZE_TIMED_SQL = rf"""
SELECT *, CASE WHEN regexp_matches(timestamp, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?Z?$')
               THEN CAST(TRY_CAST(regexp_replace(timestamp, 'Z$', '') AS TIMESTAMP) AS TIMESTAMPTZ) END
          AS event_timestamp
FROM ({_BRONZE_SQL})
"""

TRADE_DEAD_LETTER_SQL = f"""
SELECT kafka_partition, kafka_offset, decode(m.value) AS payload, reason FROM (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN malformed THEN 'malformed' WHEN trade_id IS NULL THEN 'missing_trade_id'
              WHEN symbol IS NULL THEN 'missing_symbol' WHEN price IS NULL THEN 'missing_price'
              WHEN volume IS NULL THEN 'missing_volume' WHEN timestamp IS NULL THEN 'missing_timestamp'
              WHEN event_timestamp IS NULL THEN 'bad_timestamp' END AS reason
  FROM ({_BRONZE_TIMED_SQL})) b
JOIN trade_messages m ON m."partition" = b.kafka_partition AND m."offset" = b.kafka_offset
WHERE reason IS NOT NULL
"""

_SILVER_SQL = f"""
SELECT trade_id, symbol, price, volume, event_timestamp, trade_type, exchange, total_value,
       kafka_partition, kafka_offset FROM (
  SELECT trade_id, upper(trim(symbol)) AS symbol, price, volume, event_timestamp,
         upper(trim(trade_type)) AS trade_type, exchange, price * volume AS total_value,
         kafka_partition, kafka_offset,
         row_number() OVER (PARTITION BY trade_id, event_timestamp ORDER BY kafka_partition, kafka_offset) AS rn
  FROM ({_BRONZE_TIMED_SQL})
  WHERE trade_id IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
    AND event_timestamp IS NOT NULL AND price > 0 AND volume > 0)
WHERE rn = 1
"""

TRADE_SILVER_STREAM_SQL = _SILVER_SQL

TRADE_GOLD_WINDOWS_SQL = f"""
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_timestamp) + INTERVAL 1 MINUTE AS window_end,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price, max(price) - min(price) AS price_range,
       CAST(sum(volume) AS BIGINT) AS total_volume, sum(total_value) AS total_value, count(*) AS trade_count
FROM ({_SILVER_SQL}) GROUP BY 1, 2, 3
"""

TRADE_VWAP_BARS_SQL = f"""
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_timestamp) + INTERVAL 1 MINUTE AS window_end, sum(price * volume) / sum(volume) AS vwap,
       first(price ORDER BY event_timestamp, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY event_timestamp, trade_id) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trades
FROM ({_SILVER_SQL}) GROUP BY 1, 2, 3
"""

TRADE_ROLLUP_SQL = f"""
SELECT symbol, avg(avg_price) AS avg_price, CAST(sum(total_volume) AS BIGINT) AS total_volume,
       CAST(sum(trade_count) AS BIGINT) AS total_trades, count(*) AS windows, max(window_start) AS last_window_start
FROM ({TRADE_GOLD_WINDOWS_SQL}) GROUP BY symbol
"""

LATEST_TRADE_PER_SYMBOL_SQL = f"""
SELECT symbol, arg_max(trade_id, (event_timestamp, trade_id)) AS trade_id,
       arg_max(price, (event_timestamp, trade_id)) AS price, arg_max(volume, (event_timestamp, trade_id)) AS volume,
       max(event_timestamp) AS event_timestamp
FROM ({_SILVER_SQL}) GROUP BY symbol
"""

_TICKS_SQL = f"""
SELECT symbol, trade_id, event_timestamp, price AS close_price, volume,
       row_number() OVER (PARTITION BY symbol ORDER BY event_timestamp, trade_id) - 1 AS pos
FROM ({_SILVER_SQL})
"""

_MOVING_SQL = f"""
SELECT *, sum(CAST(round(close_price * 10000) AS BIGINT)) OVER w AS sc, sum(volume) OVER w AS sv,
       count(*) OVER w AS n
FROM ({_TICKS_SQL})
WINDOW w AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

TICK_MOVING_STATS_SQL = f"""
SELECT symbol, trade_id, event_timestamp, close_price, volume,
       ((2 * sc + 100 * n) // (200 * n)) / 100.0 AS moving_average,
       CAST((2 * sv + n) // (2 * n) AS DOUBLE) AS avg_volume,
       CASE WHEN sv = 0 THEN 1.0 ELSE ((200 * volume * n + sv) // (2 * sv)) / 100.0 END AS volume_ratio
FROM ({_MOVING_SQL})
"""

TICK_TREND_SQL = f"""
SELECT symbol, trade_id, event_timestamp, close_price,
       CASE WHEN pos < 4 THEN 'insufficient_data'
            WHEN (close_price - lag(close_price, 4) OVER w) / lag(close_price, 4) OVER w > 0.02 THEN 'uptrend'
            WHEN (close_price - lag(close_price, 4) OVER w) / lag(close_price, 4) OVER w < -0.02 THEN 'downtrend'
            ELSE 'sideways' END AS trend
FROM ({_TICKS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY pos)
"""

TICK_PRICE_ALERTS_SQL = f"""
WITH RECURSIVE t AS ({_TICKS_SQL}),
walk AS (
  SELECT symbol, pos, close_price AS anchor, NULL::DOUBLE AS before, false AS hit FROM t WHERE pos = 0
  UNION ALL
  SELECT t.symbol, t.pos,
         CASE WHEN abs(t.close_price - walk.anchor) / walk.anchor >= 0.05 THEN t.close_price ELSE walk.anchor END,
         walk.anchor, abs(t.close_price - walk.anchor) / walk.anchor >= 0.05
  FROM walk JOIN t ON t.symbol = walk.symbol AND t.pos = walk.pos + 1)
SELECT t.symbol, t.trade_id, t.event_timestamp, walk.before AS previous_price, t.close_price AS current_price,
       round(abs(t.close_price - walk.before) / walk.before * 100, 2) AS change_percent, 'price_change' AS alert_type
FROM walk JOIN t ON t.symbol = walk.symbol AND t.pos = walk.pos WHERE walk.hit
"""

TICK_THRESHOLD_ALERTS_SQL = f"""
SELECT symbol, trade_id, event_timestamp, 'volume_spike' AS alert_type,
       ((200 * volume * n + sv) // (2 * sv)) / 100.0 AS value
FROM ({_MOVING_SQL}) WHERE sv > 0 AND volume * n >= 2.0 * sv
UNION ALL
SELECT symbol, trade_id, event_timestamp, 'price_above', close_price FROM ({_MOVING_SQL}) WHERE close_price > 200
"""

TRADE_ROUTE_BALANCE_SQL = f"""
WITH s AS (SELECT CASE WHEN hour(event_timestamp) BETWEEN 9 AND 11 THEN 0 WHEN hour(event_timestamp) BETWEEN 12 AND 14
                       THEN 1 WHEN hour(event_timestamp) BETWEEN 15 AND 17 THEN 2 ELSE 0 END AS shard
           FROM ({_SILVER_SQL})),
c AS (SELECT CAST(shard AS INTEGER) AS shard, count(*) AS rows FROM s GROUP BY shard)
SELECT shard, rows, rows / sum(rows) OVER () AS share, min(rows) OVER () / max(rows) OVER () AS balance FROM c
"""

MESSAGE_STATS_SQL = r"""
WITH m AS (SELECT *, json_extract_string(CASE WHEN json_valid(decode(value)) THEN decode(value) END, '$.timestamp') AS ts
           FROM trade_messages),
e AS (SELECT *, CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$')
                     THEN CAST(TRY_CAST(regexp_replace(ts, 'Z$', '') AS TIMESTAMP) AS TIMESTAMPTZ) END AS et FROM m)
SELECT "partition", count(*) AS messages, count(DISTINCT key) AS distinct_keys, min("offset") AS min_offset,
       max("offset") AS max_offset, min("timestamp") AS first_time, max("timestamp") AS last_time,
       avg(octet_length(value)) AS avg_bytes, avg((epoch_us("timestamp") - epoch_us(et)) / 1000.0) AS avg_latency_ms,
       CASE WHEN epoch_us(max("timestamp")) > epoch_us(min("timestamp"))
            THEN count(*) / ((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000.0) END AS throughput
FROM e GROUP BY "partition"
"""
