"""Cross-check SQL (DuckDB dialect) for the commerce reports, over the landed tables as views.

Each constant states, in plain SQL, what the matching function in ``commerce`` returns; the tests
run both and compare. Silver rules are shared CTE fragments, with the same tie-breaks.
"""

TAB = "chr(9)"

# Title case of each space-separated word, after trimming spaces and tabs.
_TITLE = ("array_to_string(list_transform(string_split(lower(trim({c}, ' ' || chr(9))), ' '), "
          "lambda w: upper(w[1]) || w[2:]), ' ')")

def silver_ctes(orders: str = "shop_orders", payments: str = "payments", lines: str = "order_lines",
                customers: str = "shop_customers", products: str = "shop_products") -> str:
    """The silver and gold CTEs over the given source tables (the landed copies by default)."""
    return f"""
silver_customers AS (
  SELECT customer_id, customer_name, email, {_TITLE.format(c='city')} AS city, signup_date, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
          customer_name ASC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST,
          signup_date ASC NULLS LAST) AS rn
        FROM {customers} WHERE customer_id IS NOT NULL) WHERE rn = 1),
silver_products AS (
  SELECT product_id, trim(product_name, ' ' || chr(9)) AS product_name,
         {_TITLE.format(c='category')} AS category, unit_price, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST,
          {_TITLE.format(c='category')} DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST, unit_price ASC NULLS LAST) AS rn
        FROM {products} WHERE product_id IS NOT NULL) WHERE rn = 1),
silver_supplier_prices AS (
  SELECT product_id, product_name, supplier_name, supplier_cost, effective_date
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY effective_date DESC NULLS LAST,
          supplier_cost ASC NULLS LAST, supplier_name ASC NULLS LAST, product_name ASC NULLS LAST) AS rn
        FROM supplier_prices WHERE product_id IS NOT NULL) WHERE rn = 1),
silver_orders AS (
  SELECT order_id, customer_id, order_date, status, order_amount, created_at, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
          ingest_date ASC, status DESC NULLS LAST, order_amount DESC NULLS LAST,
          customer_id DESC NULLS LAST, order_date DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
        FROM {orders} WHERE order_id IS NOT NULL) WHERE rn = 1),
silver_payments AS (
  SELECT payment_id, order_id, amount, method, paid_at, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC NULLS LAST,
          ingest_date ASC, amount DESC NULLS LAST, method DESC NULLS LAST, paid_at DESC NULLS LAST,
          order_id DESC NULLS LAST) AS rn
        FROM {payments} WHERE payment_id IS NOT NULL) WHERE rn = 1),
silver_items AS (
  SELECT order_item_id, order_id, product_id, quantity, item_price, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ingest_date ASC,
          created_at DESC NULLS LAST, order_id ASC NULLS LAST, product_id ASC NULLS LAST,
          quantity ASC NULLS LAST, item_price ASC NULLS LAST) AS rn
        FROM {lines} WHERE order_item_id IS NOT NULL) WHERE rn = 1),
dim_product AS (
  SELECT p.product_id, p.product_name, p.category, p.unit_price, s.supplier_cost,
         CAST(p.unit_price AS DOUBLE) - s.supplier_cost AS unit_margin
  FROM silver_products p LEFT JOIN silver_supplier_prices s USING (product_id)),
fact_sales AS (
  SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, o.order_date, i.quantity,
         i.item_price, CAST(i.quantity * i.item_price AS DECIMAL(21,2)) AS gross_revenue, o.status
  FROM silver_items i JOIN silver_orders o USING (order_id))
"""


SILVER_CTES = silver_ctes()

SILVER_CUSTOMERS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_products"
SILVER_SUPPLIER_PRICES_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_supplier_prices"
SILVER_MARKETING_SPEND_SQL = "SELECT * FROM marketing_spend"
SILVER_ORDERS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_orders"
SILVER_PAYMENTS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_payments"
SILVER_ORDER_ITEMS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_items"

GOLD_DIM_CUSTOMER_SQL = f"""WITH {SILVER_CTES}
SELECT customer_id, customer_name, email, city, signup_date,
       CAST(date_trunc('month', signup_date) AS DATE) AS signup_cohort
FROM silver_customers"""

GOLD_DIM_PRODUCT_SQL = f"WITH {SILVER_CTES} SELECT * FROM dim_product"
GOLD_FACT_SALES_SQL = f"WITH {SILVER_CTES} SELECT * FROM fact_sales"

GOLD_STAR_TESTS_SQL = f"""WITH {SILVER_CTES},
t AS (
SELECT 'unique_order_item_id' AS test_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM fact_sales
                      WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1)), 0)
            AS BIGINT) AS failures
UNION ALL SELECT 'not_null_order_item_id', count(*) FROM fact_sales WHERE order_item_id IS NULL
UNION ALL SELECT 'customer_in_dim_customer', count(*) FROM fact_sales f
  WHERE f.customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = f.customer_id)
UNION ALL SELECT 'product_in_dim_product', count(*) FROM fact_sales f
  WHERE f.product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id))
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {SILVER_CTES},
rev AS (SELECT f.product_id, p.product_name, p.category, sum(f.gross_revenue) AS revenue
        FROM fact_sales f JOIN dim_product p USING (product_id)
        WHERE f.status = 'Delivered' GROUP BY 1, 2, 3),
ranked AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS rnk FROM rev)
SELECT category, product_id, product_name, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(rnk AS INTEGER) AS rank
FROM ranked WHERE rnk <= 3"""

MONTHLY_RUNNING_REVENUE_SQL = f"""WITH {SILVER_CTES},
m AS (SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS revenue
      FROM fact_sales WHERE status = 'Delivered' AND order_date IS NOT NULL GROUP BY 1)
SELECT month, revenue,
       CAST(sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_revenue,
       CAST(round((revenue - lag(revenue) OVER (ORDER BY month)) * 100
             / nullif(lag(revenue) OVER (ORDER BY month), 0), 2) AS DOUBLE) AS pct_change
FROM m"""

CUSTOMER_LIFETIME_SPEND_SQL = f"""WITH {SILVER_CTES}
SELECT c.customer_id, c.customer_name,
       CAST(count(o.order_id) AS BIGINT) AS delivered_orders,
       CAST(coalesce(sum(o.order_amount), 0) AS DECIMAL(38,2)) AS lifetime_spend
FROM silver_customers c LEFT JOIN silver_orders o
  ON o.customer_id = c.customer_id AND o.status = 'Delivered'
GROUP BY 1, 2"""

CUSTOMER_SPEND_QUARTILES_SQL = f"""WITH spend AS ({CUSTOMER_LIFETIME_SPEND_SQL}),
t AS (SELECT *, ntile(4) OVER (ORDER BY lifetime_spend DESC, customer_id ASC) AS tile FROM spend)
SELECT CAST(tile AS INTEGER) AS tile, CAST(count(*) AS BIGINT) AS customers,
       CAST(round(avg(lifetime_spend), 2) AS DECIMAL(38,2)) AS avg_spend,
       CAST(min(lifetime_spend) AS DECIMAL(38,2)) AS min_spend,
       CAST(max(lifetime_spend) AS DECIMAL(38,2)) AS max_spend
FROM t GROUP BY tile"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""WITH {SILVER_CTES}
SELECT customer_id, customer_name, signup_date FROM silver_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)"""

YEARLY_ORDERS_WITH_LIFETIME_VALUE_SQL = f"""WITH {SILVER_CTES},
ov AS (SELECT order_id, sum(quantity * item_price) AS value FROM silver_items GROUP BY 1)
SELECT o.customer_id,
       CAST(count(*) FILTER (WHERE o.order_date >= DATE '2026-01-01' AND o.order_date < DATE '2027-01-01')
            AS BIGINT) AS orders_in_year,
       CAST(sum(ov.value) AS DECIMAL(38,2)) AS lifetime_item_value
FROM silver_orders o LEFT JOIN ov USING (order_id)
GROUP BY 1
HAVING count(*) FILTER (WHERE o.order_date >= DATE '2026-01-01' AND o.order_date < DATE '2027-01-01') > 0"""

TOP_ORDERS_SQL = f"""WITH {SILVER_CTES}
SELECT CAST(row_number() OVER (ORDER BY o.order_amount DESC, o.order_id ASC) AS INTEGER) AS rank,
       o.order_id, o.order_date, o.order_amount, o.customer_id, c.customer_name
FROM silver_orders o LEFT JOIN silver_customers c USING (customer_id)
WHERE o.status = 'Delivered' AND o.order_amount IS NOT NULL
ORDER BY o.order_amount DESC, o.order_id ASC LIMIT 20"""

ORDER_PRICING_SQL = f"""WITH {SILVER_CTES}
SELECT order_id, order_amount,
       CAST(round(order_amount * 0.90, 2) AS DECIMAL(14,2)) AS member_price,
       CAST(round(order_amount * 1.05, 2) AS DECIMAL(14,2)) AS taxed_price,
       CAST(CASE WHEN order_amount >= 500 THEN 0 ELSE 40 END AS DECIMAL(12,2)) AS delivery_fee,
       CAST(floor(order_amount / 100) AS BIGINT) AS points
FROM silver_orders WHERE order_amount IS NOT NULL"""

PAYMENTS_RECONCILIATION_SQL = f"""WITH {SILVER_CTES},
paid AS (SELECT order_id, sum(amount) AS paid FROM silver_payments GROUP BY 1),
per_status AS (
  SELECT o.status, CAST(count(*) AS BIGINT) AS orders,
         CAST(coalesce(sum(o.order_amount), 0) AS DECIMAL(38,2)) AS order_amount,
         CAST(coalesce(sum(p.paid), 0) AS DECIMAL(38,2)) AS paid_amount,
         CAST(count(p.order_id) AS BIGINT) AS paid_orders
  FROM silver_orders o LEFT JOIN paid p USING (order_id) GROUP BY 1),
orphan AS (
  SELECT CAST(NULL AS VARCHAR) AS status, CAST(0 AS BIGINT) AS orders, CAST(0 AS DECIMAL(38,2)) AS order_amount,
         CAST(sum(p.paid) AS DECIMAL(38,2)) AS paid_amount, CAST(0 AS BIGINT) AS paid_orders
  FROM paid p WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = p.order_id)
  HAVING count(*) > 0)
SELECT *, CAST(order_amount - paid_amount AS DECIMAL(38,2)) AS difference
FROM (SELECT * FROM per_status UNION ALL SELECT * FROM orphan)"""

ORDERS_HIGH_WATERMARK_SQL = """SELECT max(updated_at) AS high_watermark, CAST(count(*) AS BIGINT) AS rows
FROM shop_orders"""

ORDERS_AFTER_WATERMARK_SQL = """SELECT * FROM shop_orders
WHERE updated_at > TIMESTAMP '2026-06-15 00:00:00'"""

BATCH_INVENTORY_SQL = """WITH counts AS (
  SELECT 'shop_orders' AS table_name, ingest_date, count(*) AS n FROM shop_orders GROUP BY 2
  UNION ALL SELECT 'order_lines', ingest_date, count(*) FROM order_lines GROUP BY 2
  UNION ALL SELECT 'payments', ingest_date, count(*) FROM payments GROUP BY 2),
span AS (SELECT min(ingest_date) AS lo, max(ingest_date) AS hi FROM counts),
grid AS (SELECT t.table_name, CAST(d.d AS DATE) AS ingest_date
         FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS d(d),
              (VALUES ('shop_orders'), ('order_lines'), ('payments')) AS t(table_name))
SELECT g.table_name, g.ingest_date, CAST(coalesce(c.n, 0) AS BIGINT) AS rows, coalesce(c.n, 0) = 0 AS missing
FROM grid g LEFT JOIN counts c USING (table_name, ingest_date)"""

ORDER_STATUS_UPSERT_CHANGED_SQL = """WITH last AS (SELECT max(ingest_date) AS d FROM shop_orders),
target AS (
  SELECT order_id, customer_id, order_date, status, order_amount, created_at, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
          ingest_date ASC, status DESC NULLS LAST, order_amount DESC NULLS LAST,
          customer_id DESC NULLS LAST, order_date DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL AND ingest_date < (SELECT d FROM last)) WHERE rn = 1),
source AS (
  SELECT order_id, customer_id, order_date, status, order_amount, created_at, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
          status DESC NULLS LAST, order_amount DESC NULLS LAST,
          customer_id DESC NULLS LAST, order_date DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL AND ingest_date = (SELECT d FROM last)) WHERE rn = 1),
j AS (
  SELECT t.order_id AS t_id, s.order_id AS s_id, t.customer_id AS t_customer_id, s.customer_id AS s_customer_id,
         t.order_date AS t_order_date, s.order_date AS s_order_date, t.status AS t_status, s.status AS s_status,
         t.order_amount AS t_amount, s.order_amount AS s_amount, t.created_at AS t_created, s.created_at AS s_created,
         t.updated_at AS t_updated, s.updated_at AS s_updated,
         CASE WHEN t.order_id IS NULL THEN 'inserted'
              WHEN s.order_id IS NOT NULL AND (coalesce(t.status, '') <> coalesce(s.status, '')
                   OR coalesce(t.order_amount, 0) <> coalesce(s.order_amount, 0)) THEN 'updated'
              ELSE 'unchanged' END AS action
  FROM target t FULL OUTER JOIN source s ON t.order_id = s.order_id)
SELECT coalesce(t_id, s_id) AS order_id,
       CASE WHEN action = 'inserted' THEN s_customer_id ELSE t_customer_id END AS customer_id,
       CASE WHEN action = 'inserted' THEN s_order_date ELSE t_order_date END AS order_date,
       CASE WHEN action = 'unchanged' THEN t_status ELSE s_status END AS status,
       CASE WHEN action = 'unchanged' THEN t_amount ELSE s_amount END AS order_amount,
       CASE WHEN action = 'inserted' THEN s_created ELSE t_created END AS created_at,
       CASE WHEN action = 'unchanged' THEN t_updated ELSE s_updated END AS updated_at,
       action
FROM j"""

ORDER_LINES_PROFILE_SQL = """
SELECT 'quantity' AS column_name, CAST(count(quantity) AS BIGINT) AS count, avg(quantity::DOUBLE) AS mean,
       stddev_samp(quantity::DOUBLE) AS stddev, min(quantity)::DOUBLE AS min, max(quantity)::DOUBLE AS max
FROM order_lines
UNION ALL
SELECT 'item_price', count(item_price), avg(item_price::DOUBLE), stddev_samp(item_price::DOUBLE),
       min(item_price)::DOUBLE, max(item_price)::DOUBLE
FROM order_lines"""

# Silver orders after the batches of the 100 smallest distinct ingest dates (version 100).
ORDERS_READ_AS_OF_SQL = """WITH d AS (SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS v
                            FROM (SELECT DISTINCT ingest_date FROM shop_orders WHERE order_id IS NOT NULL))
SELECT order_id, customer_id, order_date, status, order_amount, created_at, updated_at
FROM (SELECT o.*, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
        o.ingest_date ASC, status DESC NULLS LAST, order_amount DESC NULLS LAST,
        customer_id DESC NULLS LAST, order_date DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
      FROM shop_orders o JOIN d USING (ingest_date) WHERE o.order_id IS NOT NULL AND d.v <= 100)
WHERE rn = 1"""

ORDER_SNAPSHOT_HISTORY_SQL = """WITH rows AS (SELECT * FROM shop_orders WHERE order_id IS NOT NULL),
d AS (SELECT ingest_date, CAST(row_number() OVER (ORDER BY ingest_date) AS INTEGER) AS version
      FROM (SELECT DISTINCT ingest_date FROM rows)),
per_batch AS (SELECT order_id, ingest_date, max(updated_at) AS u FROM rows GROUP BY 1, 2),
marked AS (SELECT *, max(u) OVER (PARTITION BY order_id ORDER BY ingest_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
                  row_number() OVER (PARTITION BY order_id ORDER BY ingest_date) = 1 AS first
           FROM per_batch),
stats AS (SELECT ingest_date, count(*) FILTER (WHERE first) AS added,
                 count(*) FILTER (WHERE NOT first AND u > prev) AS changed
          FROM marked GROUP BY 1)
SELECT d.version, d.ingest_date, 'MERGE' AS operation,
       CAST(sum(coalesce(s.added, 0)) OVER (ORDER BY d.version) AS BIGINT) AS row_count,
       CAST(coalesce(s.added, 0) AS BIGINT) AS rows_added, CAST(coalesce(s.changed, 0) AS BIGINT) AS rows_changed,
       CAST(0 AS BIGINT) AS rows_removed
FROM d LEFT JOIN stats s USING (ingest_date)"""

CATEGORY_REVENUE_SQL = f"""WITH {SILVER_CTES}
SELECT p.category, CAST(sum(l.quantity * l.item_price) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
FROM order_lines l JOIN silver_products p USING (product_id)
WHERE p.category IS NOT NULL GROUP BY 1"""

APPROX_BUYERS_BY_CITY_SQL = f"""WITH {SILVER_CTES}
SELECT c.city, count(*) AS orders, count(DISTINCT o.customer_id) AS buyers
FROM silver_orders o JOIN silver_customers c USING (customer_id) GROUP BY 1"""

RUN_START = "TIMESTAMP '2026-07-01 02:00:00'"
_MARK = "(SELECT last_loaded_at FROM load_control WHERE table_name = '{t}')"
LANDED_CTES = f"""
landed_orders AS (SELECT * FROM shop_orders
  WHERE updated_at > {_MARK.format(t='shop_orders')} AND updated_at <= {RUN_START}),
landed_lines AS (SELECT * FROM order_lines
  WHERE created_at > {_MARK.format(t='order_lines')} AND created_at <= {RUN_START}),
landed_payments AS (SELECT * FROM payments
  WHERE updated_at > {_MARK.format(t='payments')} AND updated_at <= {RUN_START})"""

COMMERCE_EXTRACT_BY_CONTROL_SQL = f"""WITH {LANDED_CTES},
counts AS (
  SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS n
  UNION ALL SELECT 'shop_products', (SELECT count(*) FROM shop_products)
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM landed_orders)
  UNION ALL SELECT 'order_lines', (SELECT count(*) FROM landed_lines)
  UNION ALL SELECT 'payments', (SELECT count(*) FROM landed_payments))
SELECT c.table_name, c.load_type, CAST(n.n AS BIGINT) AS rows_landed, c.last_loaded_at AS previous_loaded_at,
       {RUN_START} AS last_loaded_at
FROM load_control c JOIN counts n USING (table_name)"""

# What silver holds after the run: everything up to its start. A line id that an earlier run stored keeps its row.
LOADED_CTES = f"""
loaded_orders AS (SELECT * FROM shop_orders WHERE updated_at <= {RUN_START}),
loaded_payments AS (SELECT * FROM payments WHERE updated_at <= {RUN_START}),
earlier_lines AS (SELECT * FROM order_lines WHERE created_at <= {_MARK.format(t='order_lines')}),
loaded_lines AS (SELECT * FROM earlier_lines UNION ALL
  SELECT * FROM order_lines o WHERE created_at > {_MARK.format(t='order_lines')} AND created_at <= {RUN_START}
    AND NOT EXISTS (SELECT 1 FROM earlier_lines e WHERE e.order_item_id = o.order_item_id))"""

COMMERCE_NIGHTLY_RUN_SQL = f"""WITH {LOADED_CTES},
{silver_ctes("loaded_orders", "loaded_payments", "loaded_lines")}
SELECT * FROM fact_sales"""

COMMERCE_RERUN_CHECK_SQL = f"""WITH {LOADED_CTES},
{silver_ctes("loaded_orders", "loaded_payments", "loaded_lines")},
t AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS revenue FROM fact_sales)
SELECT 1 AS run_number, n AS fact_rows, revenue AS gross_revenue, n AS rows_added, CAST(0 AS BIGINT) AS rows_changed
FROM t
UNION ALL SELECT 2, n, revenue, CAST(0 AS BIGINT), CAST(0 AS BIGINT) FROM t"""

ORDER_LINES_COMPACTION_SQL = "SELECT * FROM order_lines"

ORDERS_PARTITIONED_BY_MONTH_SQL = """SELECT *, CAST((SELECT count(*) FROM generate_series(DATE '2025-07-01', DATE '2026-07-01',
         INTERVAL 1 MONTH) AS b(b) WHERE CAST(b.b AS DATE) <= o.order_date) AS INTEGER) AS range_id
FROM shop_orders o"""

COMMERCE_CALENDAR_SQL = f"""WITH {SILVER_CTES},
span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM silver_orders),
d AS (SELECT CAST(g.d AS DATE) AS d FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d))
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
       CAST(day(d) AS INTEGER) AS day, strftime(d, '%A') AS day_name, CAST(weekofyear(d) AS INTEGER) AS iso_week,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM d"""

SALES_REPORTS_SQL = f"""WITH {LOADED_CTES},
{silver_ctes("loaded_orders", "loaded_payments", "loaded_lines")},
sold AS (SELECT * FROM fact_sales WHERE status = 'Delivered'),
ranked AS (SELECT p.category, p.product_id, sum(gross_revenue) AS revenue,
             rank() OVER (PARTITION BY p.category ORDER BY sum(gross_revenue) DESC) AS rank
           FROM sold JOIN dim_product p USING (product_id) GROUP BY 1, 2),
months AS (SELECT strftime(order_date, '%Y-%m') AS month, sum(gross_revenue) AS revenue
           FROM sold WHERE order_date IS NOT NULL GROUP BY 1),
lifetime AS (SELECT c.customer_id, coalesce(sum(gross_revenue), 0) AS revenue
             FROM silver_customers c LEFT JOIN sold USING (customer_id) GROUP BY 1),
tiles AS (SELECT ntile(4) OVER (ORDER BY revenue DESC, customer_id) AS tile, revenue FROM lifetime),
reports AS (
  SELECT 'top_products_per_category' AS report, category, product_id, NULL AS month, NULL AS customer_id, NULL AS tile, revenue,
         rank, NULL AS running_revenue, NULL AS pct_change, NULL AS customers, NULL AS orders FROM ranked WHERE rank <= 3
  UNION ALL BY NAME SELECT 'monthly_running_revenue' AS report, month, revenue, sum(revenue) OVER (ORDER BY month) AS running_revenue,
         round((revenue - lag(revenue) OVER (ORDER BY month)) * 100 / nullif(lag(revenue) OVER (ORDER BY month), 0), 2) AS pct_change
         FROM months
  UNION ALL BY NAME SELECT 'customer_lifetime_spend' AS report, customer_id, revenue FROM lifetime
  UNION ALL BY NAME SELECT 'customer_spend_quartiles' AS report, tile, count(*) AS customers, sum(revenue) AS revenue FROM tiles GROUP BY tile
  UNION ALL BY NAME SELECT 'yearly_orders_with_lifetime_value' AS report, customer_id, sum(gross_revenue) AS revenue,
         count(DISTINCT order_id) FILTER (WHERE year(order_date) = 2026) AS orders FROM fact_sales GROUP BY customer_id HAVING orders > 0)
SELECT report, category, product_id, month, customer_id, tile, CAST(revenue AS DECIMAL(38,2)) AS revenue, rank,
       CAST(running_revenue AS DECIMAL(38,2)) AS running_revenue, CAST(pct_change AS DOUBLE) AS pct_change, customers, orders
FROM reports"""
