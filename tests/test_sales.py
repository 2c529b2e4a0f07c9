import pytest

from tessera.plans import  quality, sales
from tessera.sources.tables import read_table


def test_subtotals_add_up(spark, small):
    rows = sales.sales_summary_job(spark, small).collect()
    total = next(r for r in rows if r.level == 2)
    for level in (0, 1):
        assert sum(r.total_sales for r in rows if r.level == level) == total.total_sales
        assert sum(r.total_revenue for r in rows if r.level == level) == total.total_revenue


def test_reports_of_empty_tables(spark, tiny):
    orders, customers, products = (read_table(spark, tiny, n).limit(0) for n in ("shop_orders", "shop_customers", "products"))
    assert sales.sales_discounts(orders, customers).isEmpty() and sales.sales_summary(orders, customers, products).isEmpty()
    assert sales.customer_churn_flags(customers, orders).isEmpty()


def test_table_checks(spark, tiny):
    found = {(r.table_name, r.check): (r.observed, r.success) for r in quality.shop_table_checks_job(spark, tiny).collect()}
    orders = read_table(spark, tiny, "shop_orders")
    assert found["shop_orders", "row_count"] == (orders.count(), 1 <= orders.count() <= 1000)
    assert all(found[t, c] == (None, True) for t in ("shop_customers", "shop_orders") for c in ("column_exists", "columns_match"))
    broken = orders.drop("quantity").withColumnRenamed("order_id", "Order_id")
    checks = quality.table_checks("shop_orders", broken, "order_id", quality.ORDER_COLUMNS, "quantity").collect()
    assert [r.success for r in checks] == [False, False, True, False]
