"""Where stolen money may have gone: accounts reached from known frauds by later
transfers.

The search goes hop by hop.  For each account it keeps the earliest hour at which
money from a fraud can have arrived, since whatever a later arrival could reach an
earlier one reaches too.  Only accounts whose hour has just become earlier are
followed further, so a round costs their transfers and rounds end with the longest
chain that still brings something new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.fraud import cleaned
from tessera.session import checkpoint_root


def follow_money(clean: DataFrame) -> DataFrame:
    """(account_id, first_step, hops, cashed_out) of every account reached: the
    earliest hour and the fewest hops of any chain from a fraudulent transfer, and
    what the account cashed out from that hour on."""
    checkpoint_root(clean.sparkSession)
    moves = clean.where("type IN ('TRANSFER', 'CASH_OUT')").select("type", "nameOrig", "nameDest", "step", "isFraud", "amount").checkpoint()
    transfers = moves.where("type = 'TRANSFER'")
    # Money is passed on only by accounts that get some, which few senders do.
    receivers = transfers.select(F.col("nameDest").alias("nameOrig")).distinct()
    onward = transfers.join(receivers, "nameOrig", "left_semi").select("nameOrig", "nameDest", "step").distinct().checkpoint()
    reached = (transfers.where("isFraud = 1").groupBy(F.col("nameDest").alias("account_id"))
               .agg(F.min("step").alias("first_step")).select("*", F.lit(1).alias("hops"), F.lit(True).alias("earlier")).checkpoint())
    hops = 1
    while not reached.where("earlier").isEmpty():
        hops += 1
        senders = reached.where("earlier").select(F.col("account_id").alias("nameOrig"), "first_step")
        arrivals = (onward.join(senders, "nameOrig").where("step >= first_step")
                    .groupBy(F.col("nameDest").alias("account_id")).agg(F.min("step").alias("arrival")))
        reached = reached.join(arrivals, "account_id", "full").select(
            "account_id", F.least("first_step", "arrival").alias("first_step"), F.coalesce("hops", F.lit(hops)).alias("hops"),
            F.coalesce(F.col("arrival") < F.col("first_step"), F.col("first_step").isNull()).alias("earlier")).checkpoint()
    withdrawals = moves.where("type = 'CASH_OUT'").groupBy(F.col("nameOrig").alias("account_id"), "step").agg(F.sum("amount").alias("amount"))
    counts = F.col("step") >= F.col("first_step")
    return reached.join(withdrawals, "account_id", "left").groupBy("account_id", "first_step", "hops").agg(
        F.coalesce(F.sum(F.when(counts, F.col("amount"))), F.lit(0.0)).alias("cashed_out"))


def fraud_money_trail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_money(cleaned(spark, data_dir))
