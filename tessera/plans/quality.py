"""Data-quality checks, freshness limits and cross-store reconciliation.

A check is a small description (kind, table, column, parameters); a suite
evaluates all checks of a table in as few passes as the kinds allow: value
checks share one aggregation, uniqueness needs one grouping per column and
relationships one anti join each.  The report has one row per check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import hours_between, normalized_text, utc_instant
from tessera.sources.tables import read_table

EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
CLEAN_STATUSES = ["completed", "shipped", "pending", "cancelled", "returned"]
TIERS = ["gold", "silver", "bronze"]


class CheckFailed(AssertionError):
    """A blocking check failed."""


@dataclass
class Check:
    kind: str
    table: str
    column: str
    params: dict = field(default_factory=dict)


def _value_check(c: Check) -> tuple[Column, Column]:
    """(evaluated, failed) counting expressions of a single-pass check."""
    col = F.col(c.column)
    if c.kind == "not_null":
        return F.count(F.lit(1)), F.count(F.when(col.isNull(), 1))
    present = col.isNotNull()
    if c.kind == "between":
        bad = F.lit(False)
        if c.params.get("lo") is not None:
            bad = bad | (col < c.params["lo"])
        if c.params.get("hi") is not None:
            bad = bad | (col > c.params["hi"])
        return F.count(F.when(present, 1)), F.count(F.when(present & bad, 1))
    if c.kind == "regex":
        return F.count(F.when(present, 1)), F.count(F.when(present & ~col.rlike(c.params["pattern"]), 1))
    if c.kind == "in_set":
        v = normalized_text(col) if c.params.get("normalize") else col
        return F.count(F.when(present, 1)), F.count(F.when(present & ~v.isin(c.params["values"]), 1))
    if c.kind == "expression":
        ok = F.expr(c.params["predicate"])
        return F.count(F.when(ok.isNotNull(), 1)), F.count(F.when(ok.isNotNull() & ~ok, 1))
    raise ValueError(c.kind)


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    rows = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ("not_null", "between", "regex", "in_set", "expression"):
            by_table.setdefault(c.table, []).append(c)
    for t, cs in by_table.items():
        exprs = []
        for i, c in enumerate(cs):
            ev, bad = _value_check(c)
            exprs += [ev.alias(f"e{i}"), bad.alias(f"f{i}")]
        r = tables[t].agg(*exprs).first()
        rows += [(c.kind, c.table, c.column, r[f"e{i}"], r[f"f{i}"]) for i, c in enumerate(cs)]
    for c in checks:
        if c.kind == "unique":
            df = tables[c.table].where(F.col(c.column).isNotNull())
            dup = df.groupBy(c.column).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            r = df.agg(F.count(F.lit(1)).alias("e")).first()
            rows.append((c.kind, c.table, c.column, r["e"], dup.agg(F.sum("n")).first()[0] or 0))
        elif c.kind == "relationship":
            child = tables[c.table].where(F.col(c.column).isNotNull()).select(F.col(c.column).alias("_k"))
            parent = tables[c.params["parent"]].select(F.col(c.params["key"]).alias("_k"))
            orphans = child.join(parent, "_k", "left_anti").count()
            rows.append((c.kind, c.table, c.column, child.count(), orphans))
    report = spark.createDataFrame(rows, "check string, table_name string, column string, evaluated bigint, "
                                         "failed bigint")
    passed = sum(1 for r in rows if r[4] == 0)
    share = passed / len(rows) if rows else 1.0
    grade = "high" if share >= 0.9 else "medium" if share >= 0.8 else "low"
    return report.select("*", (F.col("failed") == 0).alias("success"), F.lit(grade).alias("grade"))


SHOP_CHECKS = [
    Check("not_null", "shop_customers", "customer_id"),
    Check("not_null", "shop_customers", "email"),
    Check("not_null", "shop_orders", "order_id"),
    Check("not_null", "shop_orders", "order_date"),
    Check("unique", "shop_customers", "customer_id"),
    Check("unique", "shop_customers", "email"),
    Check("unique", "shop_orders", "order_id"),
    Check("between", "shop_orders", "quantity", {"lo": 1, "hi": 100}),
    Check("regex", "shop_customers", "email", {"pattern": EMAIL_PATTERN}),
    Check("in_set", "shop_orders", "status", {"values": CLEAN_STATUSES, "normalize": True}),
    Check("in_set", "shop_customers", "customer_tier", {"values": TIERS}),
    Check("relationship", "shop_orders", "user_id", {"parent": "shop_customers", "key": "customer_id"}),
    Check("relationship", "shop_orders", "product_id", {"parent": "products", "key": "product_id"}),
    Check("expression", "shop_orders", "total_amount", {"predicate": "total_amount = quantity * unit_price"}),
]


def shop_quality_suite(tables: dict[str, DataFrame], fail_on_blocking: bool = False) -> DataFrame:
    report = run_checks(tables, SHOP_CHECKS)
    if fail_on_blocking:
        bad = report.where(F.col("check").isin("not_null", "unique") & ~F.col("success")).collect()
        if bad:
            raise CheckFailed(", ".join(f"{r['check']}({r['table_name']}.{r['column']})" for r in bad))
    return report


CUSTOMER_COLUMNS = ["customer_id", "name", "email", "phone", "registration_date", "customer_tier", "country", "city",
                    "total_orders", "total_spent"]
ORDER_COLUMNS = ["order_id", "user_id", "product_id", "quantity", "unit_price", "total_amount", "order_date", "status",
                 "shipping_address", "payment_method"]


def table_checks(name: str, table: DataFrame, key: str, columns: list[str], measured: str,
                 rows: tuple[float, float] = (1, 1000), mean: tuple[float, float] = (0, 100)) -> DataFrame:
    """Whether a table has its key column, exactly the expected columns, and a
    row count and a column mean within bounds.  A missing column fails its
    checks; names are compared with their case."""
    there = measured in table.columns
    n, average = table.agg(F.count(F.lit(1)), F.avg(F.col(measured).cast("double")) if there else F.lit(None).cast("double")).first()
    inside = lambda value, bounds: value is not None and bounds[0] <= value <= bounds[1]
    return table.sparkSession.createDataFrame([
        ("column_exists", name, key, None, key in table.columns), ("columns_match", name, "*", None, table.columns == columns),
        ("row_count", name, "*", float(n), inside(n, rows)), ("mean", name, measured, average, inside(average, mean)),
    ], "check string, table_name string, column string, observed double, success boolean")


def freshness(spark: SparkSession, sources: list[tuple[str, DataFrame, str, float, float]],
              as_of: str) -> DataFrame:
    """Per source (name, table, time column, warn hours, error hours): the
    newest time, its age at ``as_of`` and pass / warn / error."""
    out = None
    for name, df, col, warn, error in sources:
        newest = df.agg(F.max(col).alias("newest"))
        age = hours_between(utc_instant(as_of), "newest")
        status = (F.when(F.col("newest").isNull() | (age > error), "error").when(age > warn, "warn")
                   .otherwise("pass"))
        row = newest.select(F.lit(name).alias("source"), "newest", age.alias("age_hours"), status.alias("status"))
        out = row if out is None else out.unionAll(row)
    return out


def reconcile(shop_ids: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """Distinct customer ids per source, how many are shop customers, and
    the difference against the shop's count."""
    shop = shop_ids.select(F.col("id")).where(F.col("id").isNotNull()).distinct()
    shop_n = shop.count()
    out = None
    for name, ids in {"shop_customers": shop_ids, **others}.items():
        d = ids.select("id").where(F.col("id").isNotNull()).distinct()
        matched = d.join(shop, "id", "left_semi")
        n, m = d.count(), matched.count()
        row = ids.sparkSession.createDataFrame([(name, n, m, n - m, n - shop_n)],
                                               "source string, customers bigint, in_shop bigint, "
                                               "missing_from_shop bigint, diff bigint")
        out = row if out is None else out.unionAll(row)
    return out


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def _shop_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in ("shop_customers", "shop_orders", "products")}


def shop_table_checks_job(spark, data_dir):
    tables = _shop_tables(spark, data_dir)
    return table_checks("shop_customers", tables["shop_customers"], "customer_id", CUSTOMER_COLUMNS, "total_orders").unionAll(
        table_checks("shop_orders", tables["shop_orders"], "order_id", ORDER_COLUMNS, "quantity"))


def shop_quality_suite_job(spark, data_dir):
    return shop_quality_suite(_shop_tables(spark, data_dir))


def order_freshness_job(spark, data_dir, as_of: str = "2026-03-30 00:00:00"):
    return freshness(spark, [
        ("shop_orders", read_table(spark, data_dir, "shop_orders"), "order_date", 12.0, 24.0),
        ("user_events", read_table(spark, data_dir, "user_events"), "received_at", 6.0, 12.0)], as_of)


def customer_store_reconcile_job(spark, data_dir):
    snaps = read_table(spark, data_dir, "customer_snapshots")
    latest = snaps.agg(F.max("snapshot_id")).first()[0]
    return reconcile(
        read_table(spark, data_dir, "shop_customers").select(F.col("customer_id").alias("id")),
        {"customer_snapshots": snaps.where(F.col("snapshot_id") == latest).select(F.col("customer_id").alias("id")),
         "user_events": read_table(spark, data_dir, "user_events").select(F.col("user_id").alias("id"))})


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results, used as test oracles.

ORDER_FRESHNESS_SQL = """
WITH s AS (SELECT 'shop_orders' AS source, max(order_date) AS newest, 12.0 AS warn, 24.0 AS err FROM shop_orders
           UNION ALL SELECT 'user_events', max(received_at), 6.0, 12.0 FROM user_events)
SELECT source, newest, (epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(newest)) / 3600000000.0 AS age_hours,
       CASE WHEN newest IS NULL OR (epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(newest)) / 3600000000.0 > err
            THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(newest)) / 3600000000.0 > warn THEN 'warn'
            ELSE 'pass' END AS status
FROM s
"""

CUSTOMER_STORE_RECONCILE_SQL = """
WITH shop AS (SELECT DISTINCT customer_id AS id FROM shop_customers),
src AS (SELECT 'shop_customers' AS source, id FROM shop
        UNION ALL SELECT DISTINCT 'customer_snapshots', customer_id FROM customer_snapshots
                  WHERE snapshot_id = (SELECT max(snapshot_id) FROM customer_snapshots)
        UNION ALL SELECT DISTINCT 'user_events', user_id FROM user_events WHERE user_id IS NOT NULL)
SELECT source, count(*) AS customers, count(*) FILTER (WHERE id IN (SELECT id FROM shop)) AS in_shop,
       count(*) - count(*) FILTER (WHERE id IN (SELECT id FROM shop)) AS missing_from_shop,
       count(*) - (SELECT count(*) FROM shop) AS diff
FROM src GROUP BY source
"""

SHOP_QUALITY_SUITE_SQL = r"""
WITH r AS (
  SELECT 'not_null' AS "check", 'shop_customers' AS table_name, 'customer_id' AS "column", count(*) AS evaluated,
         count(*) FILTER (WHERE customer_id IS NULL) AS failed FROM shop_customers
  UNION ALL SELECT 'not_null', 'shop_customers', 'email', count(*), count(*) FILTER (WHERE email IS NULL) FROM shop_customers
  UNION ALL SELECT 'not_null', 'shop_orders', 'order_id', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
  UNION ALL SELECT 'not_null', 'shop_orders', 'order_date', count(*), count(*) FILTER (WHERE order_date IS NULL) FROM shop_orders
  UNION ALL SELECT 'unique', 'shop_customers', 'customer_id', count(customer_id),
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_customers WHERE customer_id IS NOT NULL
                                         GROUP BY customer_id HAVING count(*) > 1)) FROM shop_customers
  UNION ALL SELECT 'unique', 'shop_customers', 'email', count(email),
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_customers WHERE email IS NOT NULL
                                         GROUP BY email HAVING count(*) > 1)) FROM shop_customers
  UNION ALL SELECT 'unique', 'shop_orders', 'order_id', count(order_id),
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL
                                         GROUP BY order_id HAVING count(*) > 1)) FROM shop_orders
  UNION ALL SELECT 'between', 'shop_orders', 'quantity', count(quantity),
         count(*) FILTER (WHERE quantity < 1 OR quantity > 100) FROM shop_orders
  UNION ALL SELECT 'regex', 'shop_customers', 'email', count(email),
         count(*) FILTER (WHERE NOT regexp_full_match(email, '^[^@\s]+@[^@\s]+\.[^@\s]+$')) FROM shop_customers
  UNION ALL SELECT 'in_set', 'shop_orders', 'status', count(status),
         count(*) FILTER (WHERE lower(trim(status)) NOT IN ('completed', 'shipped', 'pending', 'cancelled', 'returned'))
         FROM shop_orders
  UNION ALL SELECT 'in_set', 'shop_customers', 'customer_tier', count(customer_tier),
         count(*) FILTER (WHERE customer_tier NOT IN ('gold', 'silver', 'bronze')) FROM shop_customers
  UNION ALL SELECT 'relationship', 'shop_orders', 'user_id', count(user_id),
         count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT customer_id FROM shop_customers
                                                                        WHERE customer_id IS NOT NULL))
         FROM shop_orders
  UNION ALL SELECT 'relationship', 'shop_orders', 'product_id', count(product_id),
         count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products
                                                                              WHERE product_id IS NOT NULL))
         FROM shop_orders
  UNION ALL SELECT 'expression', 'shop_orders', 'total_amount',
         count(*) FILTER (WHERE total_amount IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL),
         count(*) FILTER (WHERE total_amount <> quantity * unit_price) FROM shop_orders)
SELECT *, failed = 0 AS success,
       CASE WHEN avg(CASE WHEN failed = 0 THEN 1.0 ELSE 0.0 END) OVER () >= 0.9 THEN 'high'
            WHEN avg(CASE WHEN failed = 0 THEN 1.0 ELSE 0.0 END) OVER () >= 0.8 THEN 'medium' ELSE 'low' END AS grade
FROM r
"""
