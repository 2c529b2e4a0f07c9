"""Shop marts and business reports over customers, orders and products.

Every per-customer or per-product figure is computed by aggregating the
orders by their key first (partial aggregation runs before the shuffle, so a
hot customer collapses to one row per task) and only then joined to the
dimension table.  ``products`` is the one table with a fixed size (5,000
documents); it is the only side ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import (days_between, md5_hex, money, normalized_text,
                                       utc_instant)
from tessera.session import scratch_path
from tessera.sources.files import read_json, write_json
from tessera.sources.tables import read_table

# Order statuses in their clean form, in report column order.
ORDER_STATUSES = ["completed", "shipped", "pending", "cancelled", "returned"]
DEFAULT_AS_OF = "2026-03-30 00:00:00"


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# ---------------------------------------------------------------------------
# Customer marts.

def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed-order count, lifetime value and first/last order date per
    customer; customers without completed orders get zeros and nulls."""
    done = orders.where(normalized_text("status") == "completed")
    per_user = done.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("number_of_orders"),
        F.sum("total_amount").alias("lifetime_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    return customers.select("customer_id", "name", "email").join(per_user, "customer_id", "left").select(
        "customer_id", "name", "email",
        F.coalesce("number_of_orders", F.lit(0)).cast("bigint").alias("number_of_orders"),
        money(F.coalesce("lifetime_value", F.lit(0))).alias("lifetime_value"),
        "first_order_date", "last_order_date")


def customer_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, spend, mean order value and last order per customer over all
    statuses.  Order ids are unique, so counting them counts distinct orders."""
    per_user = orders.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count("order_id").alias("orders"),
        F.sum("total_amount").alias("total_spent"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"))
    return customers.select("customer_id", "customer_tier").join(per_user, "customer_id", "left").select(
        "customer_id", "customer_tier", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        money("total_spent").alias("total_spent"), "avg_order_value", "last_order_date")


def tier_order_age(customers: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per clean tier: customers, matched orders and the mean age in days of
    those orders at ``as_of`` (a mean over orders, not over customers).  The
    mean is carried as a sum and a count so orders are aggregated per
    customer before the join."""
    age = days_between(utc_instant(as_of), "order_date")
    per_user = orders.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(age).alias("_age_sum"),
        F.count("order_date").alias("_dated"))
    joined = customers.select("customer_id", normalized_text("customer_tier").alias("tier")).join(
        per_user, "customer_id", "left")
    return joined.groupBy("tier").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        (F.sum("_age_sum") / F.sum("_dated")).alias("mean_order_age_days"))


def customer_rfm(customers: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and value segments with counts and means per
    segment combination."""
    per_user = orders.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.sum("total_amount").alias("total_spent"),
        F.count("order_id").alias("frequency"),
        F.max("order_date").alias("last_order"))
    c = customers.select("customer_id").join(per_user, "customer_id", "left").select(
        "customer_id", "total_spent", F.coalesce("frequency", F.lit(0)).alias("frequency"),
        F.floor(days_between(utc_instant(as_of), "last_order")).alias("days"))
    value = (F.when(F.col("total_spent") >= 30_000_000, "High Value")
              .when(F.col("total_spent") >= 15_000_000, "Medium Value").otherwise("Low Value"))
    freq = (F.when(F.col("frequency") >= 3, "Frequent")
             .when(F.col("frequency") >= 2, "Regular").otherwise("Occasional"))
    recency = (F.when(F.col("days") <= 7, "Recent")
                .when(F.col("days") <= 30, "Active").otherwise("Inactive"))
    return c.groupBy(value.alias("value_segment"), freq.alias("frequency_segment"),
                     recency.alias("recency_segment")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg(F.col("total_spent").cast("double")).alias("avg_total_spent"),
        F.avg(F.col("frequency").cast("double")).alias("avg_order_frequency"),
        F.avg(F.col("days").cast("double")).alias("avg_days_since_last_order"))


# ---------------------------------------------------------------------------
# Product reports.

def _orders_per_product(orders: DataFrame) -> DataFrame:
    return orders.groupBy("product_id").agg(
        F.count("order_id").alias("_orders"),
        F.sum("quantity").cast("bigint").alias("_units"),
        F.sum("total_amount").alias("_revenue"),
        F.avg(F.col("unit_price").cast("double")).alias("_avg_price"))


def product_insights(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales, revenue, stock turnover, performance and stock classes and a
    recommended action for every product."""
    p = products.select("product_id", "category",
                        F.col("inventory.available").alias("stock"),
                        F.col("metadata.reviews.averageRating").alias("rating"))
    j = p.join(_orders_per_product(orders), "product_id", "left")
    stock, times, revenue = F.col("stock"), F.col("times_ordered"), F.col("total_revenue")
    return j.select(
        "product_id", "category", "stock", "rating",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("times_ordered"),
        F.col("_units").alias("quantity_sold"), money("_revenue").alias("total_revenue"),
    ).select(
        "*",
        F.when(stock > 0, F.col("quantity_sold") / stock).otherwise(F.lit(0.0)).alias("turnover"),
        F.when(revenue >= 50_000_000, "Top Performer").when(revenue >= 20_000_000, "Good Performer")
         .when(revenue >= 10_000_000, "Average Performer").otherwise("Low Performer")
         .alias("performance_category"),
        F.when(stock <= 10, "Low Stock").when(stock <= 30, "Medium Stock").otherwise("High Stock")
         .alias("stock_status"),
        F.when((stock <= 10) & (times >= 2), "URGENT: Restock")
         .when((stock <= 30) & (times >= 1), "Restock Soon")
         .when((times == 0) & (stock > 20), "Consider Promotion").otherwise("Monitor")
         .alias("recommended_action"))


def federated_product_orders(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Nested product documents beside relational order totals."""
    p = products.select("product_id", "name", "category", "price",
                        F.col("inventory.warehouse").alias("warehouse"),
                        F.col("metadata.reviews.averageRating").alias("rating"))
    j = p.join(_orders_per_product(orders), "product_id", "left")
    return j.select("product_id", "name", "category", "price", "warehouse", "rating",
                    F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.col("_units").alias("units"), money("_revenue").alias("revenue"),
                    F.col("_avg_price").alias("avg_price"))


def apply_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Check each order against opening stock.  An order is rejected for an
    unknown product, a quantity under 1, or stock below its quantity (in that
    order of checks); accepted units are then summed per product to flag
    oversold items.  Products are a fixed-size table and are broadcast."""
    stock = products.select("product_id",
                            F.coalesce(F.col("inventory.available"), F.lit(0)).cast("bigint").alias("_stock"),
                            F.lit(True).alias("_known"))
    checked = orders.select("order_id", "user_id", "product_id", "quantity").join(
        F.broadcast(stock), "product_id", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_product")
               .when(F.col("quantity") <= 0, "bad_quantity")
               .when(F.col("_stock") < F.col("quantity"), "out_of_stock"))
    checked = checked.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    units = (checked.where("accepted").groupBy("product_id")
             .agg(F.sum("quantity").cast("bigint").alias("units_ordered")))
    out = checked.join(units, "product_id", "left")
    opening = F.coalesce(F.col("_stock"), F.lit(0))
    used = F.coalesce(F.col("units_ordered"), F.lit(0)).cast("bigint")
    return out.select("order_id", "product_id", "accepted", "reason",
                      used.alias("units_ordered"), (opening - used).alias("stock_after"),
                      (used > opening).alias("oversold"))


def accepted_purchase_edges(checked: DataFrame, orders: DataFrame) -> DataFrame:
    """PURCHASED edges (customer, product) for the accepted orders."""
    ok = checked.where("accepted").select("order_id")
    return orders.join(ok, "order_id", "left_semi").select(
        F.col("user_id").alias("src"), F.col("product_id").alias("dst"),
        F.lit("PURCHASED").alias("type"), F.to_date("order_date").alias("date"))


def product_search(products: DataFrame, term: str = "pro", category: str | None = None,
                   lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Products whose name contains ``term`` (ignoring case, taken literally)
    or whose tags hold exactly ``term``, then the category and inclusive
    price filters."""
    hit = (F.instr(F.lower("name"), term.lower()) > 0) | F.coalesce(
        F.array_contains("metadata.tags", term), F.lit(False))
    cond = hit
    if category is not None:
        cond = cond & (F.col("category") == category)
    if lo is not None:
        cond = cond & (F.col("price") >= lo)
    if hi is not None:
        cond = cond & (F.col("price") <= hi)
    return products.where(cond).select("product_id", "name", "category", "price",
                                       F.col("metadata.tags").alias("tags"))


def product_changes(products: DataFrame) -> DataFrame:
    """The change batch applied by ``product_update``, one row per product
    that changes: op is 'delete', 'restock' (+5 available) or 'reprice'
    (price doubled), chosen by the digits of the product id."""
    number = F.regexp_extract("product_id", r"(\d+)", 1).cast("long")
    op = (F.when(number % 10 == 0, "delete").when(number % 3 == 0, "restock")
           .when(number % 7 == 0, "reprice"))
    return products.select("product_id", op.alias("op")).where(F.col("op").isNotNull())


def product_update(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply document changes by key: increment a nested field, set a field,
    delete a document.  The change batch joins by key (products are a
    fixed-size table, the batch at most as large)."""
    j = products.join(F.broadcast(changes), "product_id", "left").where(
        F.col("op").isNull() | (F.col("op") != "delete"))
    inventory = F.when((F.col("op") == "restock") & F.col("inventory").isNotNull(),
                       F.col("inventory").withField("available", F.col("inventory.available") + 5)
                       ).otherwise(F.col("inventory"))
    price = F.when(F.col("op") == "reprice", F.col("price") * 2).otherwise(F.col("price"))
    return j.select("product_id", "name", "category", price.alias("price"), "cost_price", "attributes",
                    inventory.alias("inventory"), "metadata", "created_at")


def product_tag_join(events: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase events matched to products whose tag list holds the event's
    category word.  The theta join on array membership is rewritten as an
    equi-join on the exploded (distinct) tags of each product, and the pair
    count is the product of the two per-tag counts, so pairs are never
    materialised: a hot category costs nothing extra."""
    tag = normalized_text("category")
    ev = (events.where((F.col("event_type") == "purchase") & F.col("category").isNotNull())
          .groupBy(tag.alias("tag")).agg(F.count(F.lit(1)).alias("events")))
    pt = (products.select("product_id", F.explode(F.array_distinct("metadata.tags")).alias("tag"))
          .groupBy("tag").agg(F.count(F.lit(1)).alias("products")))
    return ev.join(pt, "tag", "inner").select(
        "tag", "events", "products", (F.col("events") * F.col("products")).alias("pairs"))


# ---------------------------------------------------------------------------
# Order reports.

def order_status_pivot(orders: DataFrame) -> DataFrame:
    """Monthly revenue with one column per clean status.  The pivot values
    are given, so Spark needs no extra pass to discover them."""
    o = orders.where(F.col("order_date").isNotNull()).select(
        F.date_format("order_date", "yyyy-MM").alias("month"),
        normalized_text("status").alias("status"), "total_amount")
    o = o.where(F.col("status").isin(ORDER_STATUSES))
    p = o.groupBy("month").pivot("status", ORDER_STATUSES).agg(F.sum("total_amount"))
    return p.select("month", *[money(F.coalesce(F.col(s), F.lit(0))).alias(s) for s in ORDER_STATUSES])


def customer_order_windows(orders: DataFrame) -> DataFrame:
    """Per order: ranks within the customer by value, running totals by date
    (row frame and range frame with shared ties), a three-order moving mean
    and the customer mean."""
    by_value = Window.partitionBy("user_id").orderBy(F.desc("total_amount"))
    by_value_id = Window.partitionBy("user_id").orderBy(F.desc("total_amount"), F.asc("order_id"))
    by_date = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("order_date"), F.asc("order_id"))
    rows_upto = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last3 = by_date.rowsBetween(-2, Window.currentRow)
    ties = (Window.partitionBy("user_id").orderBy(F.asc_nulls_first("order_date"))
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy("user_id")
    amt = F.col("total_amount")
    return orders.select(
        "order_id", "user_id",
        F.rank().over(by_value).cast("int").alias("value_rank"),
        F.dense_rank().over(by_value).cast("int").alias("value_dense_rank"),
        F.row_number().over(by_value_id).cast("int").alias("row_num"),
        money(F.sum(amt).over(rows_upto)).alias("running_total"),
        money(F.sum(amt).over(ties)).alias("running_total_ties"),
        F.avg(amt.cast("double")).over(last3).alias("moving_avg_3"),
        F.avg(amt.cast("double")).over(whole).alias("customer_avg"))


def kpi_table(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Headline KPIs as (metric, value, unit) rows: one aggregate pass per
    table, unioned."""
    c = customers.agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(F.col("customer_tier") == "gold", 1)).alias("gold"))
    p = products.agg(F.count(F.lit(1)).alias("n"))
    o = orders.agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue"),
                   F.avg(F.col("total_amount").cast("double")).alias("mean"))

    def row(df: DataFrame, name: str, value: Column, unit: str) -> DataFrame:
        return df.select(F.lit(name).alias("metric_name"), value.cast("double").alias("metric_value"),
                         F.lit(unit).alias("unit"))

    return (row(c, "Total Customers", F.col("n"), "customers")
            .unionAll(row(p, "Total Products", F.col("n"), "products"))
            .unionAll(row(o, "Total Orders", F.col("n"), "orders"))
            .unionAll(row(o, "Total Revenue", F.col("revenue"), "VND"))
            .unionAll(row(o, "Average Order Value", F.col("mean"), "VND"))
            .unionAll(row(c, "Gold Customers", F.col("gold"), "customers")))


def daily_order_growth(orders: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Daily customers, orders and revenue since ``as_of`` minus ``days``,
    with day-over-day revenue growth.  The growth window runs over the daily
    rows (one per day), not over orders."""
    since = utc_instant(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    daily = (orders.where(F.col("order_date") >= since)
             .groupBy(F.to_date("order_date").alias("order_day"))
             .agg(F.count_distinct("user_id").alias("unique_customers"),
                  F.count(F.lit(1)).alias("total_orders"),
                  money(F.sum("total_amount")).alias("daily_revenue"),
                  F.avg(F.col("total_amount").cast("double")).alias("avg_order_value")))
    prev = F.lag("daily_revenue").over(Window.orderBy("order_day"))
    daily = daily.withColumn("prev_day_revenue", prev)
    growth = F.when(F.col("prev_day_revenue") > 0,
                    (F.col("daily_revenue") - F.col("prev_day_revenue")).cast("double")
                    / F.col("prev_day_revenue").cast("double") * 100).otherwise(F.lit(0.0))
    return daily.withColumn("revenue_growth_pct", growth)


def date_spine(start: Column, end: Column) -> Column:
    """One element per calendar day from ``start`` to ``end`` inclusive."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))


def daily_orders_filled(orders: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Daily order counts and revenue over a calendar with no missing days.
    The calendar is one generated row per day (bounded by the date range),
    left-joined to the daily totals."""
    daily = (orders.where(F.col("order_date").isNotNull())
             .groupBy(F.to_date("order_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_revenue")))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    lo = F.to_date(F.lit(start)) if start else F.col("lo")
    hi = F.to_date(F.lit(end)) if end else F.col("hi")
    days = bounds.select(F.explode(date_spine(lo, hi)).alias("day"))
    return days.join(daily, "day", "left").select(
        "day", md5_hex(F.date_format("day", "yyyy-MM-dd")).alias("day_key"),
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"),
        money(F.coalesce("_revenue", F.lit(0))).alias("revenue"))


def customer_all_completed(orders: DataFrame) -> DataFrame:
    """Per customer, whether every order is completed and whether any is,
    with the boolean AND and OR aggregates (null status is not completed)."""
    done = F.coalesce(normalized_text("status") == "completed", F.lit(False))
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.every(done).alias("all_completed"),
        F.some(done).alias("any_completed"))


def customer_documents(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with the list of all their orders, oldest first.  Ids
    found only in orders have no name.  A document holds its customer's whole
    list, so the largest customer must fit a task."""
    fields = ["order_id", "product_id", "quantity", "total_amount", "order_date", "status"]
    first = ["order_date", "order_id"]  # the order of the list
    listed = orders.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.sort_array(F.collect_list(F.struct(*first, *[f for f in fields if f not in first]))).alias("_orders"))
    none = F.array().cast("array<struct<order_id:string,product_id:string,quantity:int,total_amount:decimal(14,2),order_date:timestamp,status:string>>")
    nested = F.transform("_orders", lambda o: F.struct(*[o[f].alias(f) for f in fields]))
    return customers.select("customer_id", "name", "email", "country").join(listed, "customer_id", "full").select(
        "customer_id", "name", "email", "country", F.coalesce(nested, none).alias("orders"))


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def customer_documents_job(spark, data_dir):
    """Writes one JSON document per customer and returns what was written."""
    documents = customer_documents(read_table(spark, data_dir, "shop_customers"), read_table(spark, data_dir, "shop_orders"))
    path = scratch_path(spark, "customer-documents")
    write_json(documents, path)
    return read_json(spark, path, documents.schema)


def customer_orders_job(spark, data_dir):
    return customer_orders(*_tables(spark, data_dir, "shop_customers", "shop_orders"))


def customer_spend_job(spark, data_dir):
    return customer_spend(*_tables(spark, data_dir, "shop_customers", "shop_orders"))


def tier_order_age_job(spark, data_dir):
    return tier_order_age(*_tables(spark, data_dir, "shop_customers", "shop_orders"))


def customer_rfm_job(spark, data_dir):
    return customer_rfm(*_tables(spark, data_dir, "shop_customers", "shop_orders"))


def product_insights_job(spark, data_dir):
    return product_insights(*_tables(spark, data_dir, "products", "shop_orders"))


def federated_product_orders_job(spark, data_dir):
    return federated_product_orders(*_tables(spark, data_dir, "products", "shop_orders"))


def apply_orders_job(spark, data_dir):
    return apply_orders(*_tables(spark, data_dir, "shop_orders", "products"))


def product_search_job(spark, data_dir):
    return product_search(read_table(spark, data_dir, "products"))


def product_update_job(spark, data_dir):
    products = read_table(spark, data_dir, "products")
    return product_update(products, product_changes(products))


def product_tag_join_job(spark, data_dir):
    return product_tag_join(*_tables(spark, data_dir, "user_events", "products"))


def order_status_pivot_job(spark, data_dir):
    return order_status_pivot(read_table(spark, data_dir, "shop_orders"))


def customer_order_windows_job(spark, data_dir):
    return customer_order_windows(read_table(spark, data_dir, "shop_orders"))


def kpi_table_job(spark, data_dir):
    return kpi_table(*_tables(spark, data_dir, "shop_customers", "products", "shop_orders"))


def daily_order_growth_job(spark, data_dir):
    return daily_order_growth(read_table(spark, data_dir, "shop_orders"))


def daily_orders_filled_job(spark, data_dir):
    return daily_orders_filled(read_table(spark, data_dir, "shop_orders"))


def customer_all_completed_job(spark, data_dir):
    return customer_all_completed(read_table(spark, data_dir, "shop_orders"))


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results, used as test oracles.

CUSTOMER_ORDERS_SQL = """
SELECT c.customer_id, c.name, c.email, count(o.order_id) AS number_of_orders,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(24,2)) AS lifetime_value,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM shop_customers c
LEFT JOIN (SELECT * FROM shop_orders WHERE lower(trim(status)) = 'completed') o ON o.user_id = c.customer_id
GROUP BY c.customer_id, c.name, c.email
"""

CUSTOMER_SPEND_SQL = """
SELECT c.customer_id, c.customer_tier, count(DISTINCT o.order_id) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(24,2)) AS total_spent,
       avg(CAST(o.total_amount AS DOUBLE)) AS avg_order_value, max(o.order_date) AS last_order_date
FROM shop_customers c LEFT JOIN shop_orders o ON o.user_id = c.customer_id
GROUP BY c.customer_id, c.customer_tier
"""

TIER_ORDER_AGE_SQL = """
SELECT lower(trim(c.customer_tier)) AS tier, count(DISTINCT c.customer_id) AS customers,
       count(o.order_id) AS orders,
       avg(epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(o.order_date)) / 86400000000.0
         AS mean_order_age_days
FROM shop_customers c LEFT JOIN shop_orders o ON o.user_id = c.customer_id
GROUP BY 1
"""

CUSTOMER_RFM_SQL = """
WITH per AS (
  SELECT c.customer_id, sum(o.total_amount) AS total_spent, count(DISTINCT o.order_id) AS frequency,
         floor((epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(max(o.order_date)))
               / 86400000000.0) AS days
  FROM shop_customers c LEFT JOIN shop_orders o ON o.user_id = c.customer_id
  GROUP BY c.customer_id)
SELECT CASE WHEN total_spent >= 30000000 THEN 'High Value' WHEN total_spent >= 15000000 THEN 'Medium Value'
            ELSE 'Low Value' END AS value_segment,
       CASE WHEN frequency >= 3 THEN 'Frequent' WHEN frequency >= 2 THEN 'Regular' ELSE 'Occasional' END
         AS frequency_segment,
       CASE WHEN days <= 7 THEN 'Recent' WHEN days <= 30 THEN 'Active' ELSE 'Inactive' END AS recency_segment,
       count(*) AS customer_count, avg(CAST(total_spent AS DOUBLE)) AS avg_total_spent,
       avg(CAST(frequency AS DOUBLE)) AS avg_order_frequency, avg(CAST(days AS DOUBLE)) AS avg_days_since_last_order
FROM per GROUP BY 1, 2, 3
"""

PRODUCT_INSIGHTS_SQL = """
WITH agg AS (
  SELECT p.product_id, p.category, p.inventory.available AS stock, p.metadata.reviews.averageRating AS rating,
         count(DISTINCT o.order_id) AS times_ordered, CAST(sum(o.quantity) AS BIGINT) AS quantity_sold,
         CAST(sum(o.total_amount) AS DECIMAL(24,2)) AS total_revenue
  FROM products p LEFT JOIN shop_orders o ON o.product_id = p.product_id
  GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN stock > 0 THEN quantity_sold / stock ELSE 0 END AS turnover,
       CASE WHEN total_revenue >= 50000000 THEN 'Top Performer' WHEN total_revenue >= 20000000 THEN 'Good Performer'
            WHEN total_revenue >= 10000000 THEN 'Average Performer' ELSE 'Low Performer' END AS performance_category,
       CASE WHEN stock <= 10 THEN 'Low Stock' WHEN stock <= 30 THEN 'Medium Stock' ELSE 'High Stock' END AS stock_status,
       CASE WHEN stock <= 10 AND times_ordered >= 2 THEN 'URGENT: Restock'
            WHEN stock <= 30 AND times_ordered >= 1 THEN 'Restock Soon'
            WHEN times_ordered = 0 AND stock > 20 THEN 'Consider Promotion' ELSE 'Monitor' END AS recommended_action
FROM agg
"""

FEDERATED_PRODUCT_ORDERS_SQL = """
SELECT p.product_id, p.name, p.category, p.price, p.inventory.warehouse AS warehouse,
       p.metadata.reviews.averageRating AS rating, count(DISTINCT o.order_id) AS orders,
       CAST(sum(o.quantity) AS BIGINT) AS units, CAST(sum(o.total_amount) AS DECIMAL(24,2)) AS revenue,
       avg(CAST(o.unit_price AS DOUBLE)) AS avg_price
FROM products p LEFT JOIN shop_orders o ON o.product_id = p.product_id
GROUP BY 1, 2, 3, 4, 5, 6
"""

APPLY_ORDERS_SQL = """
WITH chk AS (
  SELECT o.order_id, o.product_id, o.quantity, p.product_id IS NOT NULL AS known,
         coalesce(p.inventory.available, 0) AS stock,
         CASE WHEN p.product_id IS NULL THEN 'unknown_product' WHEN o.quantity <= 0 THEN 'bad_quantity'
              WHEN coalesce(p.inventory.available, 0) < o.quantity THEN 'out_of_stock' END AS reason
  FROM shop_orders o LEFT JOIN products p ON p.product_id = o.product_id),
used AS (SELECT product_id, sum(quantity) AS units FROM chk WHERE reason IS NULL GROUP BY product_id)
SELECT order_id, chk.product_id, reason IS NULL AS accepted, reason,
       CAST(coalesce(units, 0) AS BIGINT) AS units_ordered,
       CAST(stock - coalesce(units, 0) AS BIGINT) AS stock_after, coalesce(units, 0) > stock AS oversold
FROM chk LEFT JOIN used ON used.product_id = chk.product_id
"""

PRODUCT_SEARCH_SQL = """
SELECT product_id, name, category, price, metadata.tags AS tags FROM products
WHERE strpos(lower(name), 'pro') > 0 OR coalesce(list_contains(metadata.tags, 'pro'), false)
"""

PRODUCT_TAG_JOIN_SQL = """
WITH ev AS (SELECT lower(trim(category)) AS tag FROM user_events
            WHERE event_type = 'purchase' AND category IS NOT NULL),
pairs AS (SELECT ev.tag, p.product_id FROM ev JOIN products p ON list_contains(p.metadata.tags, ev.tag)),
evc AS (SELECT tag, count(*) AS events FROM ev WHERE tag IN (SELECT tag FROM pairs) GROUP BY tag)
SELECT evc.tag, evc.events, count(DISTINCT pairs.product_id) AS products, count(*) AS pairs
FROM evc JOIN pairs ON pairs.tag = evc.tag GROUP BY evc.tag, evc.events
"""

ORDER_STATUS_PIVOT_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month,
       CAST(coalesce(sum(total_amount) FILTER (WHERE s = 'completed'), 0) AS DECIMAL(24,2)) AS completed,
       CAST(coalesce(sum(total_amount) FILTER (WHERE s = 'shipped'), 0) AS DECIMAL(24,2)) AS shipped,
       CAST(coalesce(sum(total_amount) FILTER (WHERE s = 'pending'), 0) AS DECIMAL(24,2)) AS pending,
       CAST(coalesce(sum(total_amount) FILTER (WHERE s = 'cancelled'), 0) AS DECIMAL(24,2)) AS cancelled,
       CAST(coalesce(sum(total_amount) FILTER (WHERE s = 'returned'), 0) AS DECIMAL(24,2)) AS returned
FROM (SELECT *, lower(trim(status)) AS s FROM shop_orders WHERE order_date IS NOT NULL)
WHERE s IN ('completed', 'shipped', 'pending', 'cancelled', 'returned')
GROUP BY 1
"""

CUSTOMER_ORDER_WINDOWS_SQL = """
SELECT order_id, user_id,
       CAST(rank() OVER (PARTITION BY user_id ORDER BY total_amount DESC) AS INTEGER) AS value_rank,
       CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY total_amount DESC) AS INTEGER) AS value_dense_rank,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_amount DESC, order_id) AS INTEGER) AS row_num,
       CAST(sum(total_amount) OVER (PARTITION BY user_id ORDER BY order_date ASC NULLS FIRST, order_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS running_total,
       CAST(sum(total_amount) OVER (PARTITION BY user_id ORDER BY order_date ASC NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS running_total_ties,
       avg(CAST(total_amount AS DOUBLE)) OVER (PARTITION BY user_id ORDER BY order_date ASC NULLS FIRST, order_id
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3,
       avg(CAST(total_amount AS DOUBLE)) OVER (PARTITION BY user_id) AS customer_avg
FROM shop_orders
"""

KPI_TABLE_SQL = """
SELECT 'Total Customers' AS metric_name, CAST(count(*) AS DOUBLE) AS metric_value, 'customers' AS unit FROM shop_customers
UNION ALL SELECT 'Total Products', count(*), 'products' FROM products
UNION ALL SELECT 'Total Orders', count(*), 'orders' FROM shop_orders
UNION ALL SELECT 'Total Revenue', CAST(sum(total_amount) AS DOUBLE), 'VND' FROM shop_orders
UNION ALL SELECT 'Average Order Value', avg(CAST(total_amount AS DOUBLE)), 'VND' FROM shop_orders
UNION ALL SELECT 'Gold Customers', count(*) FILTER (WHERE customer_tier = 'gold'), 'customers' FROM shop_customers
"""

DAILY_ORDER_GROWTH_SQL = """
WITH d AS (
  SELECT CAST(order_date AS DATE) AS order_day, count(DISTINCT user_id) AS unique_customers,
         count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(24,2)) AS daily_revenue,
         avg(CAST(total_amount AS DOUBLE)) AS avg_order_value
  FROM shop_orders WHERE order_date >= TIMESTAMPTZ '2026-02-28 00:00:00+00' GROUP BY 1),
l AS (SELECT *, lag(daily_revenue) OVER (ORDER BY order_day) AS prev_day_revenue FROM d)
SELECT *, CASE WHEN prev_day_revenue > 0
               THEN CAST(daily_revenue - prev_day_revenue AS DOUBLE) / CAST(prev_day_revenue AS DOUBLE) * 100
               ELSE 0 END AS revenue_growth_pct
FROM l
"""

DAILY_ORDERS_FILLED_SQL = """
WITH d AS (SELECT CAST(order_date AS DATE) AS day, count(*) AS n, sum(total_amount) AS r
           FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP),
                                         INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT s.day, md5(strftime(s.day, '%Y-%m-%d')) AS day_key, coalesce(n, 0) AS orders,
       CAST(coalesce(r, 0) AS DECIMAL(24,2)) AS revenue
FROM s LEFT JOIN d ON d.day = s.day
"""

CUSTOMER_ALL_COMPLETED_SQL = """
SELECT user_id, count(*) AS orders,
       bool_and(coalesce(lower(trim(status)) = 'completed', false)) AS all_completed,
       bool_or(coalesce(lower(trim(status)) = 'completed', false)) AS any_completed
FROM shop_orders GROUP BY user_id
"""
