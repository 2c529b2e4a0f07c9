"""Mobile-money fraud pipeline: cleaning, a star schema and hourly risk reports.

The raw ``transactions`` table has one row per transfer with an hour index
``step`` (hour 1 starts at the epoch).  Cleaning keeps ten columns, drops
invalid rows and duplicates and adds the origin balance error; every report
and dimension is built from the cleaned rows in one lazy plan.

Scale notes: the only shuffles are the ten-column de-duplication (hashed on
all ten values, so the hot merchant does not concentrate), the report
aggregations (partial aggregation first), and the distinct account ids.  The
only broadcast is the transaction-type dimension, bounded at five rows by the
cleaning filter.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_table

# The declared schema of the raw transaction files, in file order.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("isFlaggedFraud", T.IntegerType()),
])

# Transaction types a cleaned row may carry, exactly as written.
VALID_TYPES = ["TRANSFER", "CASH_OUT", "CASH_IN", "DEBIT", "PAYMENT"]

CLEAN_COLUMNS = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
                 "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud"]

# Transactions whose accounts one task gathers; each gives up to four facts.
ACCOUNT_TASK_ROWS = 100_000


def step_time(step: Column | str = "step") -> Column:
    """Hour ``step`` as a UTC timestamp: the epoch plus ``step`` hours."""
    c = F.col(step) if isinstance(step, str) else step
    return F.timestamp_seconds(c.cast("long") * 3600)


def is_valid() -> Column:
    """Whether a complete row has a known type, an amount and no negative balance."""
    return ((F.col("amount") > 0)
            & (F.col("oldbalanceOrg") >= 0)
            & (F.col("newbalanceOrig") >= 0)
            & F.col("type").isin(VALID_TYPES))


def with_balance_error(tx: DataFrame) -> DataFrame:
    return tx.withColumn(
        "errorBalanceOrig",
        F.round(F.abs(F.col("oldbalanceOrg") - F.col("amount") - F.col("newbalanceOrig")), 2))


def fraud_clean(tx: DataFrame) -> DataFrame:
    """Keep the ten modelling columns, drop incomplete or invalid rows and
    exact duplicates, and add ``errorBalanceOrig``."""
    valid = tx.select(*CLEAN_COLUMNS).dropna(how="any").where(is_valid())
    return with_balance_error(valid.dropDuplicates(CLEAN_COLUMNS))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_clean(read_table(spark, data_dir, "transactions"))


def dim_accounts(clean: DataFrame) -> DataFrame:
    """Every distinct origin or destination id with its kind.  The ids are
    gathered with one ``explode`` so the table is scanned once; partial
    aggregation collapses the hot merchant before the shuffle."""
    ids = clean.select(F.explode(F.array("nameOrig", "nameDest")).alias("account_id")).distinct()
    return ids.withColumn(
        "account_type",
        F.when(F.col("account_id").startswith("C"), "Customer")
         .when(F.col("account_id").startswith("M"), "Merchant")
         .otherwise("Unknown"))


def dim_transaction_type(clean: DataFrame) -> DataFrame:
    """Distinct types numbered 1.. in code-point order.  Cleaning leaves at
    most five types, so the global ordering window sees at most five rows."""
    types = clean.select(F.col("type").alias("transaction_type")).distinct()
    return types.select(
        F.row_number().over(Window.orderBy("transaction_type")).cast("int").alias("type_id"),
        "transaction_type")


def dim_datetime(clean: DataFrame) -> DataFrame:
    """Calendar parts of every hour step present (Sunday = 1 .. Saturday = 7)."""
    steps = clean.select(F.col("step").alias("datetime_id")).distinct()
    ts = step_time("datetime_id")
    return steps.select(
        F.col("datetime_id").cast("int").alias("datetime_id"),
        ts.alias("transaction_timestamp"),
        F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"), F.dayofweek(ts).alias("weekday"))


def fact_transactions(clean: DataFrame, type_dim: DataFrame | None = None) -> DataFrame:
    """One fact row per cleaned row with keys into the dimensions.  Account and
    time keys are the natural ids themselves; only the type needs a lookup, and
    that dimension is bounded at five rows, so it is broadcast."""
    if type_dim is None:
        type_dim = dim_transaction_type(clean)
    joined = clean.join(F.broadcast(type_dim), clean["type"] == type_dim["transaction_type"], "left")
    return joined.select(
        F.col("nameOrig").alias("orig_account_id"),
        F.col("nameDest").alias("dest_account_id"),
        F.col("type_id"),
        F.col("step").cast("int").alias("datetime_id"),
        "amount", "oldbalanceOrg", "newbalanceOrig", "errorBalanceOrig", "isFraud")


def hourly_report(clean: DataFrame) -> DataFrame:
    """Per type and hour: volume, fraud count and rate, mean balance gap."""
    gap = F.abs(F.col("oldbalanceOrg") - F.col("amount") - F.col("newbalanceOrig"))
    agg = (clean.groupBy(F.col("type").alias("transaction_type"),
                         step_time().alias("transaction_hour"))
           .agg(F.count(F.lit(1)).alias("total_transactions"),
                F.sum("amount").alias("total_amount_vol"),
                F.avg("amount").alias("avg_transaction_amount"),
                F.sum(F.when(F.col("isFraud") == 1, 1).otherwise(0)).cast("long").alias("confirmed_fraud_count"),
                F.avg(gap).alias("avg_balance_discrepancy")))
    return agg.select(
        "transaction_type", "transaction_hour", "total_transactions", "total_amount_vol",
        "avg_transaction_amount", "confirmed_fraud_count",
        F.round(F.col("confirmed_fraud_count") / F.col("total_transactions") * 100, 2)
         .alias("fraud_rate_percentage"),
        "avg_balance_discrepancy")


def loss_report(clean: DataFrame) -> DataFrame:
    """Per hour and type: counts, volume, fraud cases and amount, rate and the
    mean rounded balance error."""
    is_fraud = F.col("isFraud") == 1
    agg = (clean.groupBy(step_time().alias("event_hour"), F.col("type").alias("transaction_type"))
           .agg(F.count(F.lit(1)).alias("total_tx_count"),
                F.sum("amount").alias("total_amount_vol"),
                F.count(F.when(is_fraud, 1)).alias("total_fraud_cases"),
                F.coalesce(F.sum(F.when(is_fraud, F.col("amount"))), F.lit(0.0)).alias("total_fraud_amount"),
                F.avg("errorBalanceOrig").alias("avg_balance_error")))
    return agg.select(
        "event_hour", "transaction_type", "total_tx_count", "total_amount_vol", "total_fraud_cases",
        "total_fraud_amount",
        F.round(F.col("total_fraud_cases") / F.col("total_tx_count") * 100, 2).alias("fraud_rate_percentage"),
        "avg_balance_error")


def type_day_cube(clean: DataFrame) -> DataFrame:
    """Every subtotal of (type, day); ``level`` = 2 * type rolled up + day
    rolled up, computed by ``grouping_id`` so nulls in the data are never
    mistaken for subtotals."""
    day = F.to_date(step_time()).alias("day")
    return (clean.cube("type", day)
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount").alias("total_amount"),
                 F.sum("isFraud").cast("long").alias("frauds"))
            .select("type", "day", "level", "transactions", "total_amount", "frauds"))


def account_approx_distinct(tx: DataFrame, rsd: float = 0.1) -> DataFrame:
    """HyperLogLog++ estimates of distinct origin and destination accounts per
    type; sketches merge across tasks, so no account ids are shuffled.

    ``rsd`` is the error the caller accepts (three standard errors may be
    spent).  The sketch itself is sized at a quarter of it: a few kilobytes
    per group and task, and small counts, where a coarse sketch collides
    most, stay inside the accepted error."""
    sketch_rsd = max(rsd / 4, 0.005)
    return tx.groupBy("type").agg(
        F.approx_count_distinct("nameOrig", sketch_rsd).alias("approx_origins"),
        F.approx_count_distinct("nameDest", sketch_rsd).alias("approx_destinations"))


QUANTILE_PROBS = [0.25, 0.5, 0.75, 0.95, 0.99]


def amount_approx_quantiles(clean: DataFrame, probs=QUANTILE_PROBS, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches of amount per type (rank error
    1 / accuracy), one output row per probability."""
    agg = clean.groupBy("type").agg(
        F.percentile_approx("amount", list(probs), accuracy).alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("probability"),
                         F.col("_values").alias("value"))
    return (agg.select("type", F.explode(pairs).alias("_p"))
               .select("type", F.col("_p.probability").alias("probability"),
                       F.col("_p.value").alias("value")))


def amount_shape_stats(clean: DataFrame) -> DataFrame:
    """Moments of amount per type and its co-movement with origin balance."""
    agg = clean.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean"),
        F.var_pop("amount").alias("var_pop"), F.var_samp("amount").alias("var_samp"),
        F.stddev_pop("amount").alias("stddev_pop"), F.stddev_samp("amount").alias("stddev_samp"),
        F.skewness("amount").alias("skewness"), F.kurtosis("amount").alias("kurtosis"),
        F.corr("amount", "oldbalanceOrg").alias("corr"),
        F.covar_pop("amount", "oldbalanceOrg").alias("covar_pop"),
        F.covar_samp("amount", "oldbalanceOrg").alias("covar_samp"),
        F.var_pop("oldbalanceOrg").alias("_var_bal"))
    flat = F.col("var_pop") == 0
    one = F.col("n") == 1

    def guard(c: str, cond: Column) -> Column:
        return F.when(cond, F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)

    return agg.select(
        "type", "n", "mean", "var_pop", guard("var_samp", one), "stddev_pop", guard("stddev_samp", one),
        guard("skewness", flat), guard("kurtosis", flat),
        guard("corr", flat | (F.col("_var_bal") == 0)), "covar_pop", guard("covar_samp", one))


def frequent_destinations(tx: DataFrame, support: float = 0.01) -> DataFrame:
    """Heavy-hitter destinations.  A one-pass frequent-items sketch (at most
    1 / support counters per task) proposes candidates; their exact counts are
    then taken with a broadcast semi join against that bounded list."""
    dests = tx.where(F.col("nameDest").isNotNull()).select("nameDest")
    sketch = dests.stat.freqItems(["nameDest"], support)
    candidates = sketch.select(F.explode(F.col("nameDest_freqItems")).alias("nameDest")).distinct()
    return (dests.join(F.broadcast(candidates), "nameDest", "left_semi")
                 .groupBy("nameDest").agg(F.count(F.lit(1)).alias("exact_count")))


def top_destinations_with_others(clean: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` payment destinations by distinct payers; all other
    destinations are folded into one 'Others' row.  Shares are against the
    distinct payers over all payments."""
    pay = clean.where(F.col("type") == "PAYMENT").select("nameOrig", "nameDest")
    per_dest = pay.groupBy("nameDest").agg(F.count_distinct("nameOrig").alias("payers"))
    top = per_dest.orderBy(F.desc("payers"), F.asc("nameDest")).limit(k).select(
        "nameDest", F.lit(True).alias("_top"))
    labelled = (pay.join(F.broadcast(top), "nameDest", "left")
                   .select(F.when(F.col("_top"), F.col("nameDest")).otherwise(F.lit("Others")).alias("merchant"),
                           "nameOrig"))
    total = pay.select(F.count_distinct("nameOrig")).scalar()
    return (labelled.groupBy("merchant").agg(F.count_distinct("nameOrig").alias("payers"))
                    .select("merchant", "payers", (F.col("payers") / total).alias("share")))


def account_features(clean: DataFrame, tasks: int) -> DataFrame:
    """What each account sent and received, how many others it dealt with, and
    when.  A row counts for both its accounts; a transfer to oneself is one row
    of one account.

    Every row is split into facts about an account's hours and its counterparties.
    They are gathered per hour and per counterparty first, in ``tasks`` tasks, so
    neither a busy account nor a large table makes a task large."""
    def fact(account: str, other: str | None = None, sent: str | None = None, received: str | None = None) -> Column:
        value = lambda name, kind: F.lit(None).cast(kind) if name is None else F.col(name)
        hour = other is None
        return F.struct(F.col(account).alias("account_id"), value("step" if hour else None, "int").alias("step"), value(other, "string").alias("other"),
                        value(sent, "double").alias("sent"), value(received, "double").alias("received"), value("isFraud" if hour else None, "int").alias("isFraud"))

    facts = F.when(F.col("nameOrig") == F.col("nameDest"), F.array(fact("nameOrig", sent="amount", received="amount"))).otherwise(F.array(
        fact("nameOrig", sent="amount"), fact("nameDest", received="amount"), fact("nameOrig", "nameDest"), fact("nameDest", "nameOrig")))
    keys = ["account_id", "step", "other"]
    gathered = clean.select(F.explode(facts).alias("f")).select("f.*").repartition(tasks, *keys).groupBy(*keys).agg(
        F.count("sent").alias("sent_count"), F.sum("sent").alias("sent"), F.count("received").alias("received_count"),
        F.sum("received").alias("received"), F.count_if(F.col("isFraud") == 1).alias("frauds"))
    return gathered.groupBy("account_id").agg(
        F.sum("sent_count").alias("sent_count"), F.coalesce(F.sum("sent"), F.lit(0.0)).alias("sent_amount"),
        F.sum("received_count").alias("received_count"), F.coalesce(F.sum("received"), F.lit(0.0)).alias("received_amount"),
        F.count("other").alias("counterparties"), F.count("step").alias("active_hours"),
        F.min("step").alias("first_step"), F.max("step").alias("last_step"), F.sum("frauds").alias("fraud_count"))


def stratified_sample(tx: DataFrame, fractions: dict | None = None, seed: int = 42) -> DataFrame:
    """Exactly round-half-up(fraction * stratum rows) rows per fraud label,
    drawn by a seeded hash; strata are split across tasks, never gathered."""
    from tessera.operators.ranking import exact_sample_per_group
    fractions = fractions or {1: 1.0, 0: 0.01}
    cols = ["step", "type", "amount", "nameOrig", "nameDest", "isFraud"]
    base = tx.select(*cols)
    return exact_sample_per_group(base, ["isFraud"], fractions, seed, cols)


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def fraud_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir)


def fraud_dim_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_accounts(cleaned(spark, data_dir))


def fraud_dim_transaction_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_transaction_type(cleaned(spark, data_dir))


def fraud_dim_datetime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_datetime(cleaned(spark, data_dir))


def fraud_fact_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_transactions(cleaned(spark, data_dir))


def fraud_hourly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_report(cleaned(spark, data_dir))


def fraud_loss_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loss_report(cleaned(spark, data_dir))


def transaction_type_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_day_cube(cleaned(spark, data_dir))


def account_approx_distinct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_approx_distinct(read_table(spark, data_dir, "transactions"))


def amount_approx_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_approx_quantiles(cleaned(spark, data_dir))


def amount_shape_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_shape_stats(cleaned(spark, data_dir))


def frequent_destinations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_destinations(read_table(spark, data_dir, "transactions"))


def top_merchants_with_others_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_destinations_with_others(cleaned(spark, data_dir))


def fraud_account_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "transactions")
    return account_features(fraud_clean(raw), ceil(raw.count() / ACCOUNT_TASK_ROWS) or 1)


def transaction_stratified_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_sample(read_table(spark, data_dir, "transactions"))


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results, used as test oracles.

CLEAN_TRANSACTIONS_SQL = """
SELECT DISTINCT step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest, isFraud,
       round(abs(oldbalanceOrg - amount - newbalanceOrig), 2) AS errorBalanceOrig
FROM transactions
WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL AND nameOrig IS NOT NULL
  AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL AND nameDest IS NOT NULL
  AND oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL AND isFraud IS NOT NULL
  AND amount > 0 AND oldbalanceOrg >= 0 AND newbalanceOrig >= 0
  AND type IN ('TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT', 'PAYMENT')
"""

ACCOUNT_DIMENSION_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
ids AS (SELECT nameOrig AS account_id FROM clean UNION SELECT nameDest FROM clean)
SELECT account_id,
       CASE WHEN starts_with(account_id, 'C') THEN 'Customer'
            WHEN starts_with(account_id, 'M') THEN 'Merchant' ELSE 'Unknown' END AS account_type
FROM ids
"""

TYPE_DIMENSION_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY type) AS INTEGER) AS type_id, type AS transaction_type
FROM (SELECT DISTINCT type FROM clean)
"""

TIME_DIMENSION_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
s AS (SELECT DISTINCT step, to_timestamp(step * 3600) AS ts FROM clean)
SELECT CAST(step AS INTEGER) AS datetime_id, ts AS transaction_timestamp,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday
FROM s
"""

FACT_TRANSACTIONS_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
t AS ({TYPE_DIMENSION_SQL})
SELECT nameOrig AS orig_account_id, nameDest AS dest_account_id, t.type_id,
       CAST(step AS INTEGER) AS datetime_id, amount, oldbalanceOrg, newbalanceOrig,
       errorBalanceOrig, isFraud
FROM clean LEFT JOIN t ON clean.type = t.transaction_type
"""

HOURLY_REPORT_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT type AS transaction_type, to_timestamp(step * 3600) AS transaction_hour,
       count(*) AS total_transactions, sum(amount) AS total_amount_vol,
       avg(amount) AS avg_transaction_amount,
       CAST(sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS confirmed_fraud_count,
       round(sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) / count(*) * 100, 2) AS fraud_rate_percentage,
       avg(abs(oldbalanceOrg - amount - newbalanceOrig)) AS avg_balance_discrepancy
FROM clean GROUP BY 1, 2
"""

LOSS_REPORT_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT to_timestamp(step * 3600) AS event_hour, type AS transaction_type,
       count(*) AS total_tx_count, sum(amount) AS total_amount_vol,
       count(*) FILTER (WHERE isFraud = 1) AS total_fraud_cases,
       coalesce(sum(amount) FILTER (WHERE isFraud = 1), 0) AS total_fraud_amount,
       round(count(*) FILTER (WHERE isFraud = 1) / count(*) * 100, 2) AS fraud_rate_percentage,
       avg(errorBalanceOrig) AS avg_balance_error
FROM clean GROUP BY 1, 2
"""

TYPE_DAY_CUBE_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT type, CAST(to_timestamp(step * 3600) AS DATE) AS day,
       CAST(grouping(type, CAST(to_timestamp(step * 3600) AS DATE)) AS INTEGER) AS level,
       count(*) AS transactions, sum(amount) AS total_amount, CAST(sum(isFraud) AS BIGINT) AS frauds
FROM clean GROUP BY CUBE (type, CAST(to_timestamp(step * 3600) AS DATE))
"""

SHAPE_STATS_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
m AS (SELECT type, amount, oldbalanceOrg, avg(amount) OVER (PARTITION BY type) AS mu FROM clean),
a AS (
  SELECT type, count(*) AS n, avg(amount) AS mean,
         var_pop(amount) AS var_pop, var_samp(amount) AS var_samp,
         stddev_pop(amount) AS stddev_pop, stddev_samp(amount) AS stddev_samp,
         avg(power(amount - mu, 2)) AS m2, avg(power(amount - mu, 3)) AS m3,
         avg(power(amount - mu, 4)) AS m4,
         corr(amount, oldbalanceOrg) AS corr, covar_pop(amount, oldbalanceOrg) AS covar_pop,
         covar_samp(amount, oldbalanceOrg) AS covar_samp, var_pop(oldbalanceOrg) AS vb
  FROM m GROUP BY type)
SELECT type, n, mean, var_pop, CASE WHEN n = 1 THEN NULL ELSE var_samp END AS var_samp,
       stddev_pop, CASE WHEN n = 1 THEN NULL ELSE stddev_samp END AS stddev_samp,
       CASE WHEN var_pop = 0 THEN NULL ELSE m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN var_pop = 0 THEN NULL ELSE m4 / power(m2, 2) - 3 END AS kurtosis,
       CASE WHEN var_pop = 0 OR vb = 0 THEN NULL ELSE corr END AS corr,
       covar_pop, CASE WHEN n = 1 THEN NULL ELSE covar_samp END AS covar_samp
FROM a
"""

TOP_DESTINATIONS_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
pay AS (SELECT nameOrig, nameDest FROM clean WHERE type = 'PAYMENT'),
per AS (SELECT nameDest, count(DISTINCT nameOrig) AS payers FROM pay GROUP BY nameDest),
top AS (SELECT nameDest FROM per ORDER BY payers DESC, nameDest ASC LIMIT 5),
lab AS (SELECT CASE WHEN nameDest IN (SELECT nameDest FROM top) THEN nameDest ELSE 'Others' END AS merchant,
               nameOrig FROM pay)
SELECT merchant, count(DISTINCT nameOrig) AS payers,
       count(DISTINCT nameOrig) / (SELECT count(DISTINCT nameOrig) FROM pay) AS share
FROM lab GROUP BY merchant
"""

ACCOUNT_FEATURES_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}),
s AS (SELECT nameOrig AS a, nullif(nameDest, nameOrig) AS other, 1 AS sent, CAST(nameOrig = nameDest AS INTEGER) AS received, * FROM c
      UNION ALL SELECT nameDest, nameOrig, 0, 1, * FROM c WHERE nameOrig <> nameDest)
SELECT a AS account_id, sum(sent) AS sent_count, sum(sent * amount) AS sent_amount, sum(received) AS received_count,
       sum(received * amount) AS received_amount, count(DISTINCT other) AS counterparties, count(DISTINCT step) AS active_hours,
       min(step) AS first_step, max(step) AS last_step, count(*) FILTER (isFraud = 1) AS fraud_count
FROM s GROUP BY 1
"""
