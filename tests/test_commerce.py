import pytest

from tidelake.plans import commerce as c
from tidelake.plans import commerce_sql as q
from tests.oracle import assert_same

CASES = [
    (c.gold_fact_sales_query, q.GOLD_FACT_SALES_SQL),
    (c.gold_dim_customer_query, q.GOLD_DIM_CUSTOMER_SQL),
    (c.gold_dim_product_query, q.GOLD_DIM_PRODUCT_SQL),
    (c.gold_star_tests_query, q.GOLD_STAR_TESTS_SQL),
    (c.top_products_per_category_query, q.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (c.monthly_running_revenue_query, q.MONTHLY_RUNNING_REVENUE_SQL),
    (c.customer_lifetime_spend_query, q.CUSTOMER_LIFETIME_SPEND_SQL),
    (c.customer_spend_quartiles_query, q.CUSTOMER_SPEND_QUARTILES_SQL),
    (c.customers_without_orders_query, q.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (c.yearly_orders_with_lifetime_value_query, q.YEARLY_ORDERS_WITH_LIFETIME_VALUE_SQL),
    (c.top_orders_query, q.TOP_ORDERS_SQL),
    (c.order_pricing_query, q.ORDER_PRICING_SQL),
    (c.payments_reconciliation_query, q.PAYMENTS_RECONCILIATION_SQL),
    (c.order_status_upsert_changed_query, q.ORDER_STATUS_UPSERT_CHANGED_SQL),
    (c.orders_high_watermark_query, q.ORDERS_HIGH_WATERMARK_SQL),
    (c.orders_after_watermark_query, q.ORDERS_AFTER_WATERMARK_SQL),
    (c.batch_inventory_query, q.BATCH_INVENTORY_SQL),
    (c.order_lines_profile_query, q.ORDER_LINES_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def test_star_tests_count_fact_rows(spark):
    fact = spark.createDataFrame([(1, 10, 5), (1, 10, 5), (2, None, None), (None, 11, 6), (None, 11, 6), (3, 11, 5)],
                                 "order_item_id long, customer_id long, product_id long")
    customers, products = spark.sql("SELECT 10L AS customer_id UNION ALL SELECT NULL"), spark.sql("SELECT explode(array(5L, 5L)) AS product_id")
    tests = c.star_tests(fact, customers, products)
    assert [tuple(row) for row in tests.collect()] == [
        ("unique_order_item_id", 2, False), ("not_null_order_item_id", 2, False),
        ("customer_in_dim_customer", 3, False), ("product_in_dim_product", 2, False)]
    assert {tuple(row)[1:] for row in c.star_tests(fact.limit(0), customers, products).collect()} == {(0, True)}
