"""Streaming fraud jobs: land every transaction and emit the labelled frauds
as alerts, and sliding-window totals per transaction type.

The landing job writes each micro-batch to a folder named by its batch id,
overwriting it, so a batch replayed after a failure replaces its own output
instead of adding to it: no lost and no repeated rows in either sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.delimited import encode_row, parse_row
from tessera.plans.fraud import TRANSACTION_SCHEMA, step_time
from tessera.sources.tables import read_table
from tessera.streaming.runner import fresh_run_dir, run_for_each_batch, run_to_parquet, table_stream


def alerts(tx: DataFrame) -> DataFrame:
    """Labelled fraud rows, unchanged; no model is involved."""
    return tx.where(F.col("isFraud") == 1)


def land_and_alert(spark: SparkSession, source_dir: str, out_dir: str, name: str | None = "transactions",
                   max_files: int | None = None):
    stream = table_stream(spark, source_dir, name, max_files=max_files, schema=TRANSACTION_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(f"{out_dir}/lake/batch_id={batch_id}")
        alerts(batch).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")
        batch.unpersist()

    q = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def to_messages(tx: DataFrame) -> DataFrame:
    """One message per transaction as a log takes them: the sending account as
    key, all fields as delimited text."""
    return tx.select(F.col("nameOrig").cast("binary").alias("key"), encode_row(TRANSACTION_SCHEMA).cast("binary").alias("value"))


def from_messages(messages: DataFrame) -> DataFrame:
    """Typed transactions of delimited messages, one row for each."""
    return messages.select(*parse_row(F.col("value").cast("string"), TRANSACTION_SCHEMA))


def run_message_stream(spark: SparkSession, messages: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Parse the messages of a folder as a stream and return the table so far;
    run again, it goes on where it stopped."""
    run_to_parquet(from_messages(table_stream(spark, messages, max_files=max_files)), f"{out_dir}/transactions", f"{out_dir}/_checkpoint")
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(f"{out_dir}/transactions")


def window_stats(tx: DataFrame, size: str = "1 hour", slide: str = "30 minutes") -> DataFrame:
    """Totals of every sliding window and type.  Files may hold any mix of
    hours, so no row is ever too late; the state is one row for each window and
    type."""
    timed = tx.withColumn("event_time", step_time())
    agg = timed.groupBy(F.window("event_time", size, slide).alias("w"), "type").agg(
        F.count(F.lit(1)).alias("total_transactions"), F.sum("isFraud").cast("bigint").alias("fraud_cases"),
        F.sum("amount").alias("total_amount"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "type",
                      "total_transactions", "fraud_cases", "total_amount")


def run_window_stats(spark: SparkSession, source_dir: str, out_dir: str, name: str | None = "transactions",
                     max_files: int | None = None) -> DataFrame:
    """Stream the window totals, resuming from the checkpoint in ``out_dir``.
    Each micro-batch writes the full state under its batch id; the newest is
    the result."""
    stream = table_stream(spark, source_dir, name, max_files=max_files, schema=TRANSACTION_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/windows/batch_id={batch_id}")

    run_for_each_batch(window_stats(stream), sink, f"{out_dir}/_checkpoint", mode="complete")
    states = spark.read.parquet(f"{out_dir}/windows")
    newest = states.agg(F.max("batch_id")).first()[0]
    return states.where(F.col("batch_id") == newest).drop("batch_id")


def fraud_alert_stream_job(spark, data_dir):
    run = fresh_run_dir(spark, "fraud-alerts")
    land_and_alert(spark, data_dir, run)
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(f"{run}/alerts").select(
        *[f.name for f in TRANSACTION_SCHEMA.fields])


def transaction_messages_job(spark, data_dir):
    """Sends all transactions as messages and parses them back as a stream."""
    run = fresh_run_dir(spark, "transaction-messages")
    to_messages(read_table(spark, data_dir, "transactions")).write.parquet(f"{run}/messages")
    return run_message_stream(spark, f"{run}/messages", run)


def fraud_window_stats_job(spark, data_dir):
    return window_stats(read_table(spark, data_dir, "transactions"))


FRAUD_ALERT_STREAM_SQL = "SELECT * FROM transactions WHERE isFraud = 1"

FRAUD_WINDOW_STATS_SQL = """
WITH t AS (SELECT *, to_timestamp(step * 3600) AS et FROM transactions),
w AS (SELECT *, time_bucket(INTERVAL 30 MINUTE, et) - k * INTERVAL 30 MINUTE AS window_start
      FROM t, range(0, 2) r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, type, count(*) AS total_transactions,
       CAST(sum(isFraud) AS BIGINT) AS fraud_cases, sum(amount) AS total_amount
FROM w GROUP BY 1, 2, 3
"""
