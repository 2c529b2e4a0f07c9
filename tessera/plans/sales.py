"""Sales reports over orders, customers and products: discounts and profit by
customer group, hierarchical totals, churn flags and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import days_between, money, normalized_text
from tessera.sources.tables import read_table

#: Order totals in VND above which a share is taken off, highest first.
DISCOUNTS = ((1_000_000, 0.10), (500_000, 0.05))
CHURN_DAYS = 90


def _completed(orders: DataFrame) -> DataFrame:
    return orders.where(normalized_text("status") == "completed")


def sales_discounts(orders: DataFrame, customers: DataFrame, discounts=DISCOUNTS) -> DataFrame:
    """Gross, discount and net per customer tier, per payment method and over
    all orders, from one pass over the orders with grouping sets."""
    tiers = customers.select(F.col("customer_id").alias("user_id"), normalized_text("customer_tier").alias("tier"))
    total, rate = F.col("quantity") * F.col("unit_price"), F.lit(0.0)
    for above, share in reversed(discounts):
        rate = F.when(total > above, F.lit(share)).otherwise(rate)
    priced = orders.join(tiers, "user_id", "left").select(
        "tier", "payment_method", total.alias("total"), (total.cast("double") * rate).alias("discount"))
    tier, method = F.col("tier"), F.col("payment_method")
    sums = priced.groupingSets([[tier], [method], []], tier, method).agg(
        F.grouping("tier").alias("_no_tier"), F.grouping("payment_method").alias("_no_method"),
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("discount") > 0).alias("discounted_orders"),
        money(F.sum("total")).alias("gross"), F.sum("discount").alias("discount"))
    name = F.when(F.col("_no_tier") == 0, "tier").when(F.col("_no_method") == 0, "payment_method").otherwise("total")
    # Without any order the grand total would still be a row.
    return sums.where("orders > 0").select(
        name.alias("grouping"), F.coalesce("tier", "payment_method").alias("group_value"), "orders", "discounted_orders",
        "gross", "discount", (F.col("gross").cast("double") - F.col("discount")).alias("net"))


def sales_summary(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per country and category, per country and in total.  ``level``
    tells the subtotals of a rollup from groups whose value is null."""
    placed = (orders.join(customers.select(F.col("customer_id").alias("user_id"), "country"), "user_id", "left")
              .join(products.select("product_id", "category"), "product_id", "left"))
    revenue = F.col("quantity") * F.col("unit_price")
    sums = placed.rollup("country", "category").agg(
        (F.grouping("country") + F.grouping("category")).cast("int").alias("level"),
        F.count_distinct("user_id").alias("unique_customers"), F.count(F.lit(1)).alias("total_sales"),
        F.sum("quantity").alias("units"), money(F.sum(revenue)).alias("total_revenue"),
        F.avg(revenue.cast("double")).alias("avg_transaction_value"), F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"))
    return sums.where("total_sales > 0")


def profit_by_tier(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and profit per customer tier over orders of known customers and
    products; orders without a known cost count towards revenue only."""
    sold = (orders.join(customers.select(F.col("customer_id").alias("user_id"), normalized_text("customer_tier").alias("tier")), "user_id")
            .join(products.select("product_id", "cost_price"), "product_id"))
    revenue = F.col("quantity") * F.col("unit_price")
    profit = revenue.cast("double") - F.col("quantity") * F.col("cost_price")
    return sold.groupBy("tier").agg(
        money(F.sum(revenue)).alias("total_revenue"), F.sum(profit).alias("total_profit"),
        F.avg(profit).alias("avg_profit_per_transaction"), F.count(F.lit(1)).alias("transaction_count"))


def customer_churn_flags(customers: DataFrame, orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Each customer's last completed order, its age at the end of the order
    table, and whether it is too old to keep the customer."""
    end = F.lit(orders.agg(F.max("order_date")).first()[0]).cast("timestamp")
    last = _completed(orders).groupBy(F.col("user_id").alias("customer_id")).agg(F.max("order_date").alias("last_completed_order"))
    recent = F.col("last_completed_order") > end - F.make_dt_interval(F.lit(days))
    return customers.select("customer_id").join(last, "customer_id", "left").select(
        "customer_id", "last_completed_order", days_between(end, "last_completed_order").alias("days_since_completed"),
        (~F.coalesce(recent, F.lit(False))).alias("churned"))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of the customers who first completed an order in a month that
    completed one in each later month."""
    active = (_completed(orders).where("order_date IS NOT NULL AND user_id IS NOT NULL")
              .select("user_id", F.trunc("order_date", "month").alias("month")).distinct())
    # A customer has at most one row for each month.
    first = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counted = first.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def sales_discounts_job(spark, data_dir):
    return sales_discounts(*_tables(spark, data_dir, "shop_orders", "shop_customers"))


def sales_summary_job(spark, data_dir):
    return sales_summary(*_tables(spark, data_dir, "shop_orders", "shop_customers", "products"))


def profit_by_tier_job(spark, data_dir):
    return profit_by_tier(*_tables(spark, data_dir, "shop_orders", "shop_customers", "products"))


def customer_churn_flags_job(spark, data_dir):
    return customer_churn_flags(*_tables(spark, data_dir, "shop_customers", "shop_orders"))


def customer_cohort_retention_job(spark, data_dir):
    return customer_cohort_retention(read_table(spark, data_dir, "shop_orders"))


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results, used as test oracles.

SALES_DISCOUNTS_SQL = """
WITH o AS (
  SELECT lower(trim(customer_tier)) AS tier, payment_method, quantity * unit_price AS total,
         CASE WHEN quantity * unit_price > 1000000 THEN 0.10 WHEN quantity * unit_price > 500000 THEN 0.05 ELSE 0 END
           * CAST(quantity * unit_price AS DOUBLE) AS discount
  FROM shop_orders LEFT JOIN shop_customers ON user_id = customer_id),
g AS (SELECT 'tier' AS "grouping", tier AS group_value, total, discount FROM o
      UNION ALL SELECT 'payment_method', payment_method, total, discount FROM o
      UNION ALL SELECT 'total', NULL, total, discount FROM o)
SELECT "grouping", group_value, count(*) AS orders, count(*) FILTER (discount > 0) AS discounted_orders,
       CAST(sum(total) AS DECIMAL(24,2)) AS gross, sum(discount) AS discount, CAST(sum(total) AS DOUBLE) - sum(discount) AS net
FROM g GROUP BY 1, 2
"""

SALES_SUMMARY_SQL = """
WITH o AS (SELECT o.*, country, category FROM shop_orders o LEFT JOIN shop_customers ON user_id = customer_id
           LEFT JOIN products p ON p.product_id = o.product_id),
g AS (SELECT 0 AS level, country AS c, category AS k, o.* FROM o UNION ALL SELECT 1, country, NULL, o.* FROM o
      UNION ALL SELECT 2, NULL, NULL, o.* FROM o)
SELECT c AS country, k AS category, level, count(DISTINCT user_id) AS unique_customers, count(*) AS total_sales, sum(quantity) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(24,2)) AS total_revenue, avg(CAST(quantity * unit_price AS DOUBLE)) AS avg_transaction_value,
       min(unit_price) AS min_price, max(unit_price) AS max_price
FROM g GROUP BY 1, 2, 3
"""

PROFIT_BY_TIER_SQL = """
SELECT lower(trim(customer_tier)) AS tier, CAST(sum(quantity * unit_price) AS DECIMAL(24,2)) AS total_revenue,
       sum(quantity * unit_price - quantity * cost_price) AS total_profit,
       avg(quantity * unit_price - quantity * cost_price) AS avg_profit_per_transaction, count(*) AS transaction_count
FROM shop_orders o JOIN shop_customers ON user_id = customer_id JOIN products p ON p.product_id = o.product_id GROUP BY 1
"""

CUSTOMER_CHURN_FLAGS_SQL = """
WITH e AS (SELECT max(order_date) AS stop FROM shop_orders),
l AS (SELECT user_id, max(order_date) AS last FROM shop_orders WHERE lower(trim(status)) = 'completed' GROUP BY 1)
SELECT customer_id, last AS last_completed_order, (epoch_us(stop) - epoch_us(last)) / 86400000000.0 AS days_since_completed,
       coalesce(last <= stop - INTERVAL 90 DAY, true) AS churned
FROM shop_customers CROSS JOIN e LEFT JOIN l ON user_id = customer_id
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM shop_orders
           WHERE lower(trim(status)) = 'completed' AND order_date IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT user_id, min(m) AS cohort_month FROM a GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_since, count(*) AS customers, cohort_size,
       count(*) / cohort_size AS retention
FROM a JOIN c USING (user_id) JOIN n USING (cohort_month) GROUP BY 1, 2, cohort_size
"""
