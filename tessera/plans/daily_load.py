"""The fraud star schema, loaded one day at a time.

Each load of a day writes its facts, new dimension rows and rejected rows to
folders of its own, and its line of the report last.  Readers take only loads
that stand in the report, so a load that was cut off leaves nothing behind that
counts.  Loading a day again replaces its facts, rejects and report line;
dimension rows stay, so a transaction type keeps its id for good.

Rows equal in all columns share a day.  They are counted before they are
shuffled, however many there are, and written out again only as rejects.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.fraud import (CLEAN_COLUMNS, TRANSACTION_SCHEMA, dim_accounts, dim_datetime, fact_transactions, is_valid,
                                 step_time, with_balance_error)
from tessera.session import scratch_path
from tessera.sources.tables import read_table

EPOCH = dt.date(1970, 1, 1)
COUNTS = ["read_rows", "incomplete", "invalid", "duplicates", "loaded"]
SCHEMAS = {
    "facts": "orig_account_id string, dest_account_id string, type_id int, datetime_id int, amount double, oldbalanceOrg double, "
             "newbalanceOrig double, errorBalanceOrig double, isFraud int",
    "accounts": "account_id string, account_type string",
    "types": "type_id int, transaction_type string",
    "hours": "datetime_id int, transaction_timestamp timestamp, year int, month int, day int, hour int, weekday int",
    "quarantine": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTION_SCHEMA) + ", reason string",
    "report": "load_day date, " + ", ".join(f"{c} bigint" for c in COUNTS),
}
DIMENSIONS = ["accounts", "types", "hours"]


def create_tables(spark: SparkSession, out: str) -> None:
    """An empty first load of every table that is not there yet."""
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{out}/{table}/load=0")


def _finished(spark: SparkSession, out: str) -> dict[str, dt.date]:
    """The loads in the report with their days, oldest first: one for each day
    loaded."""
    report = spark.read.schema(f"{SCHEMAS['report']}, load string").parquet(f"{out}/report")
    return dict(sorted(tuple(r) for r in report.select("load", "load_day").collect()))


def _of_loads(spark: SparkSession, out: str, table: str, loads: dict[str, dt.date]) -> DataFrame:
    wanted = loads if table in DIMENSIONS else {day: load for load, day in loads.items()}.values()
    return spark.read.schema(f"{SCHEMAS[table]}, load string").parquet(f"{out}/{table}").where(F.col("load").isin(list(wanted))).drop("load")


def read_loaded(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One of the tables as finished loads left it: facts, rejects and report lines
    of each day's last load, dimension rows of all."""
    return _of_loads(spark, out, table, _finished(spark, out))


def judged(rows: DataFrame) -> DataFrame:
    """Distinct rows with their ``copies``, how many of them are ``loaded`` (one of
    all that are equal in the modelling columns) and the ``reason`` for the rest."""
    incomplete = F.lit(False)
    for c in CLEAN_COLUMNS:
        incomplete |= F.col(c).isNull()
        if dict(rows.dtypes)[c] == "double":
            incomplete |= F.isnan(c)
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    others = [c for c in rows.columns if c not in CLEAN_COLUMNS]
    first = F.row_number().over(Window.partitionBy(*CLEAN_COLUMNS).orderBy(*others)) == 1
    return (counted.withColumn("reason", F.when(incomplete, "incomplete").when(~is_valid(), "invalid").otherwise("duplicates"))
            .withColumn("loaded", F.when((F.col("reason") == "duplicates") & first, 1).otherwise(0)))


def rejected(rows: DataFrame, block: int = 10_000) -> DataFrame:
    """Every rejected copy as a row of its own, made in blocks so that no array
    grows with the number of copies."""
    left = rows.withColumn("left", F.col("copies") - F.col("loaded")).where(F.col("left") > 0)
    blocks = left.withColumn("done", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("left") - 1, F.lit(block).cast("bigint"))))
    size = F.least(F.lit(block), F.col("left") - F.col("done")).cast("int")
    return blocks.withColumn("copy", F.explode(F.array_repeat(F.lit(0), size))).select(*[f.name for f in TRANSACTION_SCHEMA], "reason")


def new_accounts(clean: DataFrame, known: DataFrame) -> DataFrame:
    """Accounts that are not ``known`` yet.  These grow with the data, and by the
    size of their compressed files Spark would broadcast them."""
    return dim_accounts(clean).join(known.hint("merge"), "account_id", "left_anti")


def load_day(spark: SparkSession, tx: DataFrame, day: dt.date, out: str) -> None:
    """Add the transactions of one UTC day to the tables in ``out``, which
    ``create_tables`` made."""
    finished = _finished(spark, out)
    load = f"{len(finished) + 1:09d}-{uuid.uuid4().hex[:8]}"

    def write(rows: DataFrame, table: str) -> None:
        rows.write.parquet(f"{out}/{table}/load={load}")

    start = (day - EPOCH).days * 24
    columns = [f.name for f in TRANSACTION_SCHEMA]
    rows = judged(tx.select(*columns).where(F.col("step").between(start, start + 23))).persist()
    clean = with_balance_error(rows.where(F.col("loaded") == 1).select(*CLEAN_COLUMNS))

    # At most five types.
    known = {r["transaction_type"]: r["type_id"] for r in _of_loads(spark, out, "types", finished).collect()}
    new = sorted(r["type"] for r in clean.select("type").distinct().collect() if r["type"] not in known)
    added = [(i, name) for i, name in enumerate(new, max(known.values(), default=0) + 1)]
    if added:
        write(spark.createDataFrame(added, SCHEMAS["types"]), "types")
    types = spark.createDataFrame([(i, name) for name, i in known.items()] + added, SCHEMAS["types"])

    write(new_accounts(clean, _of_loads(spark, out, "accounts", finished)), "accounts")
    write(dim_datetime(clean).join(_of_loads(spark, out, "hours", finished), "datetime_id", "left_anti"), "hours")
    write(fact_transactions(clean, types), "facts")
    write(rejected(rows), "quarantine")
    refused = F.col("copies") - F.col("loaded")
    write(rows.agg(F.lit(day).alias("load_day"), F.sum("copies").alias("read_rows"),
                   *[F.sum(F.when(F.col("reason") == r, refused).otherwise(0)).alias(r) for r in COUNTS[1:4]],
                   F.sum("loaded").alias("loaded")), "report")
    rows.unpersist()


def load_all_days(spark: SparkSession, tx: DataFrame, out: str) -> DataFrame:
    """Load every day that has transactions, oldest first; returns the report."""
    create_tables(spark, out)
    # One row for each day.
    for (day,) in tx.select(F.to_date(step_time()).alias("day")).where("day IS NOT NULL").distinct().orderBy("day").collect():
        load_day(spark, tx, day, out)
    return read_loaded(spark, out, "report")


def write_daily_loads(spark: SparkSession, source: str, out: str) -> None:
    load_all_days(spark, read_table(spark, source, "transactions"), out).orderBy("load_day").show(1000)


def fraud_daily_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_all_days(spark, read_table(spark, data_dir, "transactions"), scratch_path(spark, "fraud-daily-load"))


FRAUD_DAILY_LOAD_SQL = """
WITH t AS (
  SELECT CAST(to_timestamp(step * 3600) AS DATE) AS load_day,
         (step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, isFraud) AS fields,
         type IS NULL OR amount IS NULL OR nameOrig IS NULL OR oldbalanceOrg IS NULL OR newbalanceOrig IS NULL
           OR nameDest IS NULL OR oldbalanceDest IS NULL OR newbalanceDest IS NULL OR isFraud IS NULL AS incomplete,
         amount > 0 AND oldbalanceOrg >= 0 AND newbalanceOrig >= 0
           AND type IN ('TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT', 'PAYMENT') AS valid
  FROM transactions WHERE step IS NOT NULL)
SELECT load_day, count(*) AS read_rows, count(*) FILTER (WHERE incomplete) AS incomplete,
       count(*) FILTER (WHERE NOT incomplete AND NOT valid) AS invalid,
       count(*) FILTER (WHERE NOT incomplete AND valid) - count(DISTINCT fields) FILTER (WHERE NOT incomplete AND valid) AS duplicates,
       count(DISTINCT fields) FILTER (WHERE NOT incomplete AND valid) AS loaded
FROM t GROUP BY load_day
"""
