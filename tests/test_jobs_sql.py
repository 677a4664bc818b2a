import pytest

from tidelake.plans import commerce, commerce_jobs, commerce_sql, rental_jobs, rentals, rentals_sql
from tests.oracle import assert_same

CASES = [
    (commerce_jobs.commerce_extract_by_control, commerce_sql.COMMERCE_EXTRACT_BY_CONTROL_SQL),
    (commerce_jobs.commerce_nightly_run, commerce_sql.COMMERCE_NIGHTLY_RUN_SQL),
    (commerce_jobs.orders_partitioned_by_month, commerce_sql.ORDERS_PARTITIONED_BY_MONTH_SQL),
    (commerce_jobs.order_lines_compaction, commerce_sql.ORDER_LINES_COMPACTION_SQL),
    (commerce.approx_buyers_by_city_query, commerce_sql.APPROX_BUYERS_BY_CITY_SQL),
    (rentals.revenue_per_rental_by_depot_query, rentals_sql.REVENUE_PER_RENTAL_BY_DEPOT_SQL),
    (rentals.rental_rule_violations_query, rentals_sql.RENTAL_RULE_VIOLATIONS_SQL),
    (rentals.rental_parse_failures_query, rentals_sql.RENTAL_PARSE_FAILURES_SQL),
    (rental_jobs.rental_bronze_landing, rentals_sql.RENTAL_BRONZE_LANDING_SQL),
    (rental_jobs.rental_lakehouse_build, rentals_sql.RENTAL_GOLD_FACT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_sql(spark, odd_root, fn, sql):
    assert_same(fn(spark, odd_root), odd_root, sql)
