"""SQL that states what the shop reports return, for comparison over the same tables."""

from __future__ import annotations

from tidelake.plans.commerce_sql import SILVER_CTES

ORDER_MILESTONES_SQL = """
WITH t AS (
  SELECT order_id, min(created_at) AS placed_at,
         min(updated_at) FILTER (status = 'Shipped') AS shipped_at, min(updated_at) FILTER (status = 'Delivered') AS delivered_at,
         min(updated_at) FILTER (status = 'Cancelled') AS cancelled_at, min(updated_at) FILTER (status = 'Returned') AS returned_at
  FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT *, (200 * date_diff('second', placed_at, shipped_at) + 86400) // 172800 / 100 AS days_to_ship,
       (200 * date_diff('second', placed_at, delivered_at) + 86400) // 172800 / 100 AS days_to_deliver
FROM t"""

PURCHASE_COHORT_RETENTION_SQL = f"""WITH {SILVER_CTES},
d AS (SELECT *, date_trunc('month', order_date) AS m FROM silver_orders WHERE status = 'Delivered'),
f AS (SELECT customer_id, min(m) AS c FROM d GROUP BY customer_id),
n AS (SELECT c, count(*) AS size FROM f GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort_month, date_diff('month', c, m)::INT AS months_since, any_value(size) AS cohort_customers,
       count(DISTINCT customer_id) AS active_customers, round(100.0 * count(DISTINCT customer_id) / any_value(size), 2) AS retention_pct,
       count(*) AS orders, coalesce(sum(order_amount), 0) AS order_amount
FROM d JOIN f USING (customer_id) JOIN n USING (c) GROUP BY c, m"""

MONTHLY_PROFIT_AND_LOSS_SQL = f"""WITH {SILVER_CTES},
cost AS (SELECT product_id, arg_min(round(supplier_cost::DECIMAL(18,6), 2), supplier_cost) AS cost FROM supplier_prices p
         WHERE effective_date = (SELECT max(effective_date) FROM supplier_prices q WHERE q.product_id = p.product_id) GROUP BY product_id),
s AS (SELECT strftime(order_date, '%Y-%m') AS month, gross_revenue AS r, CASE WHEN cost IS NULL THEN gross_revenue END AS u,
             quantity * cost AS g, NULL AS a
      FROM fact_sales LEFT JOIN cost USING (product_id) WHERE status = 'Delivered'
      UNION ALL SELECT strftime(spend_date, '%Y-%m'), NULL, NULL, NULL, round(spend_amount::DECIMAL(18,6), 2) FROM marketing_spend),
t AS (SELECT month, coalesce(sum(r), 0) AS revenue, coalesce(sum(u), 0) AS uncosted_revenue, coalesce(sum(g), 0) AS cost_of_goods,
             coalesce(sum(a), 0) AS marketing_spend FROM s GROUP BY month)
SELECT month, revenue, uncosted_revenue, cost_of_goods, revenue - uncosted_revenue - cost_of_goods AS gross_margin, marketing_spend,
       revenue - uncosted_revenue - cost_of_goods - marketing_spend AS result
FROM t"""


def _overlap(table: str, columns: str) -> str:
    key = columns.split(",")[0]
    return f"""
SELECT '{table}' AS table_name, ingest_date, sum(n)::BIGINT AS rows, sum(again)::BIGINT AS resent_rows, count(id) AS ids,
       count(id) FILTER (ingest_date = first) AS new_ids, count(id) FILTER (ingest_date > first AND again < n) AS changed_ids,
       count(id) FILTER (ingest_date > first AND again = n) AS repeated_ids
FROM (SELECT *, min(ingest_date) OVER (PARTITION BY id) AS first
      FROM (SELECT {key} AS id, ingest_date, count(*) AS n, count(*) FILTER (ingest_date > before) AS again
            FROM (SELECT *, min(ingest_date) OVER (PARTITION BY {columns}) AS before FROM {table})
            GROUP BY ALL))
GROUP BY ingest_date"""


BATCH_DELIVERY_OVERLAP_SQL = " UNION ALL ".join([
    _overlap("shop_orders", "order_id, customer_id, order_date, status, order_amount, created_at, updated_at"),
    _overlap("order_lines", "order_item_id, order_id, product_id, quantity, item_price, created_at"),
    _overlap("payments", "payment_id, order_id, amount, method, paid_at, updated_at"),
])

PRODUCT_COMPANIONS_SQL = f"""WITH {SILVER_CTES},
bought AS (SELECT DISTINCT order_id, product_id FROM silver_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
          FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS INTEGER) AS position,
       companion_id, orders_together, (SELECT count(*) FROM bought b WHERE b.product_id = pairs.product_id) AS product_orders
FROM pairs QUALIFY position <= 5"""
