import pytest

from tidelake.plans import rentals as r
from tidelake.plans import rentals_sql as q
from tests.oracle import assert_same

CASES = [
    (r.rental_silver_rentals_query, q.RENTAL_SILVER_RENTALS_SQL),
    (r.rental_quarantine_query, q.RENTAL_QUARANTINE_SQL),
    (r.rental_silver_billing_query, q.RENTAL_SILVER_BILLING_SQL),
    (r.rental_silver_depots_query, q.RENTAL_SILVER_DEPOTS_SQL),
    (r.rental_silver_customers_query, q.RENTAL_SILVER_CUSTOMERS_SQL),
    (r.rental_customer_dimension_query, q.RENTAL_CUSTOMER_DIMENSION_SQL),
    (r.rental_gold_fact_query, q.RENTAL_GOLD_FACT_SQL),
    (r.rental_billing_fact_query, q.RENTAL_BILLING_FACT_SQL),
    (r.rental_avg_duration_by_asset_query, q.RENTAL_AVG_DURATION_BY_ASSET_SQL),
    (r.depot_utilisation_query, q.DEPOT_UTILISATION_SQL),
    (r.revenue_by_payer_query, q.REVENUE_BY_PAYER_SQL),
    (r.open_rentals_by_depot_query, q.OPEN_RENTALS_BY_DEPOT_SQL),
    (r.rental_type_mix_query, q.RENTAL_TYPE_MIX_SQL),
    (r.oldest_open_rentals_query, q.OLDEST_OPEN_RENTALS_SQL),
    (r.null_filter_impact_query, q.NULL_FILTER_IMPACT_SQL),
    (r.rental_duplicate_keys_query, q.RENTAL_DUPLICATE_KEYS_SQL),
    (r.payer_type_values_query, q.PAYER_TYPE_VALUES_SQL),
    (r.billing_reconciliation_query, q.BILLING_RECONCILIATION_SQL),
    (r.rental_orphan_keys_query, q.RENTAL_ORPHAN_KEYS_SQL),
    (r.depot_peak_demand_query, q.DEPOT_PEAK_DEMAND_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)
