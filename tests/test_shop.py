import pytest

from tessera.plans import shop
from tests.compare import assert_matches_sql

EXACT = [
    (shop.customer_orders_job, shop.CUSTOMER_ORDERS_SQL),
    (shop.customer_spend_job, shop.CUSTOMER_SPEND_SQL),
    (shop.tier_order_age_job, shop.TIER_ORDER_AGE_SQL),
    (shop.customer_rfm_job, shop.CUSTOMER_RFM_SQL),
    (shop.product_insights_job, shop.PRODUCT_INSIGHTS_SQL),
    (shop.federated_product_orders_job, shop.FEDERATED_PRODUCT_ORDERS_SQL),
    (shop.apply_orders_job, shop.APPLY_ORDERS_SQL),
    (shop.product_search_job, shop.PRODUCT_SEARCH_SQL),
    (shop.product_tag_join_job, shop.PRODUCT_TAG_JOIN_SQL),
    (shop.order_status_pivot_job, shop.ORDER_STATUS_PIVOT_SQL),
    (shop.customer_order_windows_job, shop.CUSTOMER_ORDER_WINDOWS_SQL),
    (shop.kpi_table_job, shop.KPI_TABLE_SQL),
    (shop.daily_order_growth_job, shop.DAILY_ORDER_GROWTH_SQL),
    (shop.daily_orders_filled_job, shop.DAILY_ORDERS_FILLED_SQL),
    (shop.customer_all_completed_job, shop.CUSTOMER_ALL_COMPLETED_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_product_update_changes(spark, small):
    products = spark.read.parquet(f"{small}/products.parquet")
    out = {r["product_id"]: r for r in shop.product_update_job(spark, small).collect()}
    for p in products.collect():
        n = int("".join(ch for ch in p["product_id"] if ch.isdigit()))
        if n % 10 == 0:
            assert p["product_id"] not in out
            continue
        o = out[p["product_id"]]
        if n % 3 == 0:
            if p["inventory"] is None:
                assert o["inventory"] is None
            else:
                assert o["inventory"]["available"] == p["inventory"]["available"] + 5
            assert o["price"] == p["price"]
        elif n % 7 == 0:
            assert o["price"] == 2 * p["price"]
        else:
            assert o == p
