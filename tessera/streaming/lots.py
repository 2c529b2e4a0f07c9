"""Realised profit of trades: shares sold matched with shares bought, first in,
first out.

Per symbol, the shares bought and the shares sold are numbered in order of time, so
a trade is a span of numbers and two trades match where their spans meet.  The
numbers are cut into blocks of a fixed size, each of which is swept on its own:
memory and time do not depend on how much of the market one symbol makes up, and no
pair of trades is tried that does not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import positions_within_groups, running_sums_within_groups
from tessera.streaming.trades import TRADE_SILVER_STREAM_SQL, trade_silver_stream_job

BLOCK_SHARES = 1 << 20


def share_spans(trades: DataFrame) -> DataFrame:
    """Each purchase and sale with the numbers of its shares within its symbol and
    side: those after ``after``, up to ``upto``."""
    sides = trades.where(F.col("trade_type").isin("BUY", "SELL")).select(
        "symbol", F.col("trade_type").alias("side"), "trade_id", "event_timestamp", "price", F.col("volume").cast("long").alias("volume"))
    ordered = positions_within_groups(sides, ["symbol", "side"], ["event_timestamp", "trade_id"], out_col="place")
    return running_sums_within_groups(ordered, ["symbol", "side"], "place", "volume", "upto").withColumn(
        "after", F.col("upto") - F.col("volume"))


def match_lots(trades: DataFrame, block_shares: int = BLOCK_SHARES) -> DataFrame:
    """One row per purchase and sale that share matched shares.  The i-th share sold
    belongs to the i-th bought, also if it was sold first; shares without a partner
    have no row.  ``trades`` hold one row per trade id and time, with a positive
    volume."""
    blocks = F.sequence(F.floor(F.col("after") / block_shares), F.floor((F.col("upto") - 1) / block_shares))
    trade = F.struct("after", "upto", "trade_id", "event_timestamp", "price")
    pieces = share_spans(trades).select("symbol", "side", "upto", trade.alias("trade"), F.explode(blocks).alias("block"))
    # Grouping by (symbol, block, cut) and the window below reuse this partitioning.
    cuts = (pieces.repartition("symbol", "block")
            .groupBy("symbol", "block", F.least("upto", (F.col("block") + 1) * block_shares).alias("cut"))
            .agg(F.max(F.when(F.col("side") == "BUY", F.col("trade"))).alias("buy"),
                 F.max(F.when(F.col("side") == "SELL", F.col("trade"))).alias("sell")))
    # From the last cut backwards, the latest trade seen on a side covers the shares up to the cut.
    backwards = Window.partitionBy("symbol", "block").orderBy(F.desc("cut"))
    held = cuts.select(
        F.lead("cut", 1).over(backwards).alias("previous"), "symbol", "block",
        F.last("buy", ignorenulls=True).over(backwards).alias("buy"), F.last("sell", ignorenulls=True).over(backwards).alias("sell"))
    first = F.greatest("buy.after", "sell.after")
    shares = F.least("buy.upto", "sell.upto") - first
    # A pair may cover several stretches between cuts; the one where it begins stands for all.
    begins = F.coalesce("previous", F.col("block") * block_shares) == first
    return held.where(F.col("buy").isNotNull() & F.col("sell").isNotNull() & begins).select(
        "symbol", F.col("buy.trade_id").alias("buy_trade_id"), F.col("buy.event_timestamp").alias("buy_time"),
        F.col("sell.trade_id").alias("sell_trade_id"), F.col("sell.event_timestamp").alias("sell_time"),
        shares.alias("shares"), (shares * (F.col("sell.price") - F.col("buy.price"))).alias("profit"))


def trade_lot_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_lots(trade_silver_stream_job(spark, data_dir))


TRADE_LOT_MATCHES_SQL = f"""
WITH spans AS (
  SELECT *, sum(volume) OVER (PARTITION BY symbol, trade_type ORDER BY event_timestamp, trade_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM ({TRADE_SILVER_STREAM_SQL}) WHERE trade_type IN ('BUY', 'SELL')),
pairs AS (
  SELECT b.symbol, b.trade_id AS buy_trade_id, b.event_timestamp AS buy_time, s.trade_id AS sell_trade_id,
         s.event_timestamp AS sell_time, s.price - b.price AS gain,
         least(b.upto, s.upto) - greatest(b.upto - b.volume, s.upto - s.volume) AS shares
  FROM spans b JOIN spans s ON b.symbol = s.symbol AND b.trade_type = 'BUY' AND s.trade_type = 'SELL'
       AND b.upto > s.upto - s.volume AND s.upto > b.upto - b.volume)
SELECT symbol, buy_trade_id, buy_time, sell_trade_id, sell_time, CAST(shares AS BIGINT) AS shares, shares * gain AS profit FROM pairs
"""
