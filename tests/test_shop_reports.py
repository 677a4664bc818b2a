import pytest

from tidelake.plans import shop_reports as reports
from tidelake.plans import shop_reports_sql as q
from tests.oracle import assert_same

CASES = [
    (reports.order_milestones_query, q.ORDER_MILESTONES_SQL),
    (reports.purchase_cohort_retention_query, q.PURCHASE_COHORT_RETENTION_SQL),
    (reports.monthly_profit_and_loss_query, q.MONTHLY_PROFIT_AND_LOSS_SQL),
    (reports.batch_delivery_overlap_query, q.BATCH_DELIVERY_OVERLAP_SQL),
    (reports.product_companions_query, q.PRODUCT_COMPANIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def test_companions_of_a_very_large_order(spark):
    """Made-up orders: one with 40 products, whose pairs are counted in many blocks, and two small ones."""
    lines = [(1, product) for product in range(40)] + [(2, 3), (2, 7), (3, 3), (3, 7), (3, 7), (None, 1), (4, None), (5, 9)]
    items = spark.createDataFrame(lines, "order_id long, product_id long")
    found = {(row.product_id, row.position): tuple(row[2:]) for row in reports.product_companions(items, top=2, block=3).collect()}
    assert len(found) == 80
    assert found[3, 1] == (7, 3, 3) and found[3, 2] == (0, 1, 3) and found[0, 1] == (1, 1, 1) and found[9, 1] == (0, 1, 2)
