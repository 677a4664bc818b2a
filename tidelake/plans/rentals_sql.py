"""Cross-check SQL (DuckDB dialect) for the rental jobs, over the raw tables as views.

The parse rules are written out once as SQL fragments and shared by the constants below, which
the tests compare with the Spark jobs in ``rentals``.
"""

_WS = "' ' || chr(9)"
_TITLE = ("array_to_string(list_transform(string_split(lower(trim({c}, ' ' || chr(9))), ' '), "
          "lambda w: upper(w[1]) || w[2:]), ' ')")
_LETTERS = "upper(regexp_replace({c}, '[^A-Za-z]', '', 'g'))"
_TS = ("CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:[0-5]\\d') "
       "THEN try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S') END")
_DMY = "CASE WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}}') THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END"
_YMD_SLASH = "CASE WHEN regexp_full_match({c}, '\\d{{4}}/\\d{{2}}/\\d{{2}}') THEN CAST(try_strptime({c}, '%Y/%m/%d') AS DATE) END"
_ISO = "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
_AMOUNT = ("TRY_CAST(replace(regexp_replace(trim({c}), '^[Rr][Ss]\\.\\s*', ''), ',', '') AS DECIMAL(18,2))")

RENTAL_CTES = f"""
parsed AS (
  SELECT rental_id, customer_id, depot_code, asset_id,
         {_TS.format(c='checkout_ts')} AS checkout_ts, {_TS.format(c='checkin_ts')} AS checkin_ts,
         CASE WHEN regexp_matches({_LETTERS.format(c='rental_type')}, '^(STANDARD|STD)') THEN 'standard'
              WHEN regexp_matches({_LETTERS.format(c='rental_type')}, '^(PRIORITY|PRIO|PRI)') THEN 'priority'
         END AS rental_type,
         source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY source_file DESC NULLS LAST,
          customer_id DESC NULLS LAST, depot_code DESC NULLS LAST, asset_id DESC NULLS LAST,
          checkout_ts DESC NULLS LAST, checkin_ts DESC NULLS LAST, rental_type DESC NULLS LAST) AS rn
        FROM rental_log) WHERE rn = 1),
valid AS (SELECT * FROM parsed WHERE NOT coalesce(checkin_ts < checkout_ts, false)),
quarantined AS (SELECT *, 'checkin_before_checkout' AS quarantine_reason FROM parsed
                WHERE coalesce(checkin_ts < checkout_ts, false)),
bills AS (
  SELECT bill_id, rental_id, {_ISO.format(c='bill_date')} AS bill_date, {_AMOUNT.format(c='amount_inr')} AS amount_inr,
         lower(trim(payer_type)) AS payer_type, source_file
  FROM rental_bills),
matched AS (
  SELECT b.*, v.customer_id, v.depot_code, v.asset_id, v.checkout_ts, v.checkin_ts, v.rental_type
  FROM bills b JOIN valid v USING (rental_id)),
unmatched AS (
  SELECT b.*, 'rental_not_found' AS unmatched_reason FROM bills b
  WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.rental_id = b.rental_id)),
depots_silver AS (
  SELECT trim(depot_code, {_WS}) AS depot_code, trim(depot_name, {_WS}) AS depot_name,
         trim(zone, {_WS}) AS zone, TRY_CAST(trim(fleet_size, {_WS}) AS INTEGER) AS fleet_size
  FROM depots d
  QUALIFY row_number() OVER (PARTITION BY trim(d.depot_code, {_WS}) ORDER BY d.source_file DESC NULLS LAST,
          d.depot_code DESC NULLS LAST, d.depot_name DESC NULLS LAST, d.zone DESC NULLS LAST, d.fleet_size DESC NULLS LAST) = 1),
customers_silver AS (
  SELECT customer_id, {_TITLE.format(c='customer_name')} AS customer_name,
         coalesce({_DMY.format(c='registered_on')}, {_YMD_SLASH.format(c='registered_on')}) AS registered_on,
         {_ISO.format(c='kyc_verified_on')} AS kyc_verified_on,
         CASE WHEN regexp_matches({_LETTERS.format(c='customer_type')}, '^IND') THEN 'individual'
              WHEN regexp_matches({_LETTERS.format(c='customer_type')}, '^(CONTR|CONTRACT|CNTR|CTR)') THEN 'contractor'
              WHEN regexp_matches({_LETTERS.format(c='customer_type')}, '^(COMP|CORP|CO$)') THEN 'company'
         END AS customer_type,
         {_TITLE.format(c='city')} AS city, source_file
  FROM rental_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_file DESC NULLS LAST,
          customer_name DESC NULLS LAST, registered_on DESC NULLS LAST, kyc_verified_on DESC NULLS LAST,
          customer_type DESC NULLS LAST, city DESC NULLS LAST) = 1),
fact AS (
  SELECT rental_id, customer_id, depot_code, asset_id,
         coalesce(regexp_extract(asset_id, '^([A-Za-z]+)', 1), '') AS asset_type,
         CAST(strftime(checkout_ts, '%Y%m%d') AS INTEGER) AS checkout_date_key,
         CAST(strftime(checkin_ts, '%Y%m%d') AS INTEGER) AS checkin_date_key,
         checkout_ts, checkin_ts, rental_type,
         CAST(round(CAST(date_diff('second', checkout_ts, checkin_ts) AS DECIMAL(20,0)) / 86400, 2)
              AS DECIMAL(10,2)) AS rental_duration_days,
         CASE WHEN checkin_ts IS NOT NULL THEN 1 ELSE 0 END AS is_returned,
         CAST(round(CAST(greatest(date_diff('second',
                greatest(coalesce(checkout_ts, TIMESTAMP '2026-06-01 00:00:00'), TIMESTAMP '2026-06-01 00:00:00'),
                least(coalesce(checkin_ts, TIMESTAMP '2026-07-01 00:00:00'), TIMESTAMP '2026-07-01 00:00:00')), 0)
              AS DECIMAL(20,0)) / 86400, 2) AS DECIMAL(10,2)) AS asset_days_in_window
  FROM valid),
billing_fact AS (
  SELECT bill_id, rental_id, customer_id, depot_code,
         CAST(strftime(bill_date, '%Y%m%d') AS INTEGER) AS bill_date_key, bill_date, amount_inr, payer_type
  FROM matched)
"""

RENTAL_SILVER_RENTALS_SQL = f"""WITH {RENTAL_CTES}
SELECT rental_id, customer_id, depot_code, asset_id, checkout_ts, checkin_ts, rental_type, source_file FROM valid"""
RENTAL_QUARANTINE_SQL = f"WITH {RENTAL_CTES} SELECT * FROM quarantined"
RENTAL_SILVER_BILLING_SQL = f"WITH {RENTAL_CTES} SELECT * FROM matched"
RENTAL_SILVER_DEPOTS_SQL = f"WITH {RENTAL_CTES} SELECT * FROM depots_silver"
RENTAL_SILVER_CUSTOMERS_SQL = f"WITH {RENTAL_CTES} SELECT * FROM customers_silver"
RENTAL_GOLD_FACT_SQL = f"WITH {RENTAL_CTES} SELECT * FROM fact"
RENTAL_BILLING_FACT_SQL = f"WITH {RENTAL_CTES} SELECT * FROM billing_fact"

RENTAL_CUSTOMER_DIMENSION_SQL = f"""WITH {RENTAL_CTES},
t AS (SELECT *, CAST(greatest(coalesce(date_part('year', age(DATE '2026-06-30', registered_on)), 0), 0)
             AS INTEGER) AS y
      FROM customers_silver)
SELECT customer_id, customer_name, registered_on, kyc_verified_on, customer_type, city, y AS tenure_years,
       CASE WHEN y < 1 THEN 'Less than 1 year' WHEN y < 3 THEN '1-2 years' WHEN y < 5 THEN '3-4 years'
            ELSE '5+ years' END AS tenure_band
FROM t"""

RENTAL_AVG_DURATION_BY_ASSET_SQL = f"""WITH {RENTAL_CTES}
SELECT asset_type, CAST(round(avg(rental_duration_days), 2) AS DOUBLE) AS avg_duration_days,
       CAST(count(*) AS BIGINT) AS rentals
FROM fact WHERE is_returned = 1 GROUP BY 1"""

DEPOT_UTILISATION_SQL = f"""WITH {RENTAL_CTES},
u AS (SELECT d.depot_name, d.fleet_size, sum(f.asset_days_in_window) AS used
      FROM fact f JOIN depots_silver d USING (depot_code) GROUP BY 1, 2)
SELECT depot_name, fleet_size, CAST(round(used, 1) AS DOUBLE) AS asset_days_used,
       CAST(CASE WHEN coalesce(fleet_size, 0) <> 0 THEN round(used * 100 / (fleet_size * 30.0), 1) END AS DOUBLE)
         AS utilisation_pct
FROM u"""

REVENUE_BY_PAYER_SQL = f"""WITH {RENTAL_CTES}
SELECT payer_type, CAST(count(*) AS BIGINT) AS bills, CAST(round(sum(amount_inr), 0) AS DECIMAL(28,0)) AS revenue,
       CAST(round(avg(amount_inr), 0) AS DECIMAL(28,0)) AS avg_bill
FROM billing_fact GROUP BY 1"""

OPEN_RENTALS_BY_DEPOT_SQL = f"""WITH {RENTAL_CTES}
SELECT f.depot_code, d.depot_name, CAST(count(*) AS BIGINT) AS open_rentals
FROM fact f JOIN depots_silver d USING (depot_code) WHERE f.is_returned = 0 GROUP BY 1, 2"""

RENTAL_TYPE_MIX_SQL = f"""WITH {RENTAL_CTES}
SELECT rental_type, CAST(count(*) AS BIGINT) AS rentals,
       CAST(round(count(*) * 100.0 / sum(count(*)) OVER (), 1) AS DOUBLE) AS share_pct
FROM fact GROUP BY 1"""

OLDEST_OPEN_RENTALS_SQL = f"""WITH {RENTAL_CTES}
SELECT CAST(row_number() OVER (ORDER BY checkout_ts, rental_id) AS INTEGER) AS rank,
       rental_id, customer_id, depot_code, asset_id, checkout_ts
FROM fact WHERE is_returned = 0 AND checkout_ts IS NOT NULL
ORDER BY checkout_ts, rental_id LIMIT 20"""

NULL_FILTER_IMPACT_SQL = f"""WITH {RENTAL_CTES}
SELECT count(*) AS total,
       count(*) FILTER (WHERE checkin_ts >= checkout_ts) AS naive_kept,
       count(*) FILTER (WHERE NOT coalesce(checkin_ts < checkout_ts, false)) AS safe_kept,
       count(*) FILTER (WHERE checkin_ts < checkout_ts) AS quarantined,
       count(*) FILTER (WHERE NOT coalesce(checkin_ts < checkout_ts, false))
         - count(*) FILTER (WHERE checkin_ts >= checkout_ts) AS saved
FROM parsed"""

RENTAL_DUPLICATE_KEYS_SQL = """SELECT rental_id, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(*) - 1 AS excess
FROM rental_log GROUP BY 1 HAVING count(*) > 1"""

PAYER_TYPE_VALUES_SQL = """SELECT payer_type, count(*) AS rows, lower(trim(payer_type)) AS cleaned,
       lower(trim(payer_type)) IS NULL
         OR lower(trim(payer_type)) IN ('direct', 'contract', 'corporate', 'prepaid') AS accepted
FROM rental_bills GROUP BY 1"""

BILLING_RECONCILIATION_SQL = f"""WITH {RENTAL_CTES}
SELECT 'all' AS side, count(*) AS bills, CAST(coalesce(sum(amount_inr), 0) AS DECIMAL(28,2)) AS amount FROM bills
UNION ALL SELECT 'matched', count(*), CAST(coalesce(sum(amount_inr), 0) AS DECIMAL(28,2)) FROM matched
UNION ALL SELECT 'unmatched', count(*), CAST(coalesce(sum(amount_inr), 0) AS DECIMAL(28,2)) FROM unmatched"""

RENTAL_ORPHAN_KEYS_SQL = f"""WITH {RENTAL_CTES}
SELECT 'rental.customer_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE f.customer_id IS NOT NULL AND NOT EXISTS
         (SELECT 1 FROM customers_silver c WHERE c.customer_id = f.customer_id)) AS orphans,
       count(*) FILTER (WHERE f.customer_id IS NULL) AS null_keys
FROM fact f
UNION ALL
SELECT 'rental.depot_code', count(*),
       count(*) FILTER (WHERE f.depot_code IS NOT NULL AND NOT EXISTS
         (SELECT 1 FROM depots_silver d WHERE d.depot_code = f.depot_code)),
       count(*) FILTER (WHERE f.depot_code IS NULL)
FROM fact f
UNION ALL
SELECT 'billing.rental_id', count(*),
       count(*) FILTER (WHERE b.rental_id IS NOT NULL AND NOT EXISTS
         (SELECT 1 FROM fact f WHERE f.rental_id = b.rental_id)),
       count(*) FILTER (WHERE b.rental_id IS NULL)
FROM billing_fact b"""

# Whole rupees, half-up, from an exact ratio: floor((2 * cents + 100 * n) / (200 * n)) for n > 0.
REVENUE_PER_RENTAL_BY_DEPOT_SQL = f"""WITH {RENTAL_CTES},
j AS (SELECT d.depot_name, b.rental_id, b.amount_inr FROM billing_fact b JOIN fact f USING (rental_id)
      JOIN depots_silver d ON d.depot_code = f.depot_code),
per AS (SELECT depot_name, count(*) AS bills, sum(amount_inr) AS revenue, count(DISTINCT rental_id) AS n
        FROM j GROUP BY 1)
SELECT depot_name, bills, CAST(round(revenue, 0) AS DECIMAL(28,0)) AS revenue,
       CAST(floor((2 * CAST(revenue * 100 AS HUGEINT) + 100 * n) / (200 * n)) AS DECIMAL(28,0)) AS revenue_per_rental
FROM per"""

RENTAL_RULE_VIOLATIONS_SQL = f"""WITH {RENTAL_CTES}
UNPIVOT (SELECT
    count(*) FILTER (WHERE is_returned = 1 AND rental_duration_days IS NULL) AS returned_without_duration,
    count(*) FILTER (WHERE is_returned = 0 AND rental_duration_days IS NOT NULL) AS open_with_duration,
    count(*) FILTER (WHERE rental_duration_days < 0) AS negative_duration,
    count(*) FILTER (WHERE asset_days_in_window < 0 OR asset_days_in_window > 30) AS window_days_out_of_range,
    count(*) FILTER (WHERE (checkin_date_key IS NULL) <> (checkin_ts IS NULL)) AS checkin_key_mismatch,
    count(*) FILTER (WHERE checkout_ts IS NULL) AS missing_checkout,
    count(*) FILTER (WHERE rental_type IS NULL) AS unmapped_rental_type
  FROM fact)
ON COLUMNS(*) INTO NAME rule VALUE violations"""

_NB = "({c} IS NOT NULL AND trim({c}) <> '')"
RENTAL_PARSE_FAILURES_SQL = f"""
SELECT 'rental_customers' AS table_name, 'registered_on' AS column_name,
       count(*) FILTER (WHERE {_NB.format(c='registered_on')}) AS non_blank,
       count(*) FILTER (WHERE {_NB.format(c='registered_on')}
         AND coalesce({_DMY.format(c='registered_on')}, {_YMD_SLASH.format(c='registered_on')}) IS NULL) AS failures,
       count(*) FILTER (WHERE {_NB.format(c='registered_on')} AND {_DMY.format(c='registered_on')} IS NULL)
         AS first_format_failures
FROM rental_customers
UNION ALL SELECT 'rental_customers', 'kyc_verified_on', count(*) FILTER (WHERE {_NB.format(c='kyc_verified_on')}),
       count(*) FILTER (WHERE {_NB.format(c='kyc_verified_on')} AND {_ISO.format(c='kyc_verified_on')} IS NULL), NULL
FROM rental_customers
UNION ALL SELECT 'rental_log', 'checkout_ts', count(*) FILTER (WHERE {_NB.format(c='checkout_ts')}),
       count(*) FILTER (WHERE {_NB.format(c='checkout_ts')} AND ({_TS.format(c='checkout_ts')}) IS NULL), NULL
FROM rental_log
UNION ALL SELECT 'rental_log', 'checkin_ts', count(*) FILTER (WHERE {_NB.format(c='checkin_ts')}),
       count(*) FILTER (WHERE {_NB.format(c='checkin_ts')} AND ({_TS.format(c='checkin_ts')}) IS NULL), NULL
FROM rental_log
UNION ALL SELECT 'rental_bills', 'bill_date', count(*) FILTER (WHERE {_NB.format(c='bill_date')}),
       count(*) FILTER (WHERE {_NB.format(c='bill_date')} AND {_ISO.format(c='bill_date')} IS NULL), NULL
FROM rental_bills
UNION ALL SELECT 'rental_bills', 'amount_inr', count(*) FILTER (WHERE {_NB.format(c='amount_inr')}),
       count(*) FILTER (WHERE {_NB.format(c='amount_inr')} AND {_AMOUNT.format(c='amount_inr')} IS NULL), NULL
FROM rental_bills"""

RENTAL_BRONZE_LANDING_SQL = """
SELECT 'rental_log' AS table_name, source_file, count(*) AS rows, count(DISTINCT rental_id) AS distinct_keys
FROM rental_log GROUP BY 2
UNION ALL SELECT 'rental_bills', source_file, count(*), count(DISTINCT bill_id) FROM rental_bills GROUP BY 2
UNION ALL SELECT 'rental_customers', source_file, count(*), count(DISTINCT customer_id) FROM rental_customers GROUP BY 2
UNION ALL SELECT 'depots', source_file, count(*), count(DISTINCT depot_code) FROM depots GROUP BY 2"""

RENTAL_UNMATCHED_BILLS_SQL = f"WITH {RENTAL_CTES} SELECT * FROM unmatched"

RENTAL_DEPOT_DIMENSION_SQL = f"WITH {RENTAL_CTES} SELECT * FROM depots_silver"

# For each instant at which a rental begins, the rentals of its depot that are then out.
DEPOT_PEAK_DEMAND_SQL = f"""WITH {RENTAL_CTES},
outs AS (SELECT depot_code, checkout_ts AS a, checkin_ts AS b FROM valid
         WHERE checkout_ts IS NOT NULL AND checkin_ts IS DISTINCT FROM checkout_ts),
counted AS (SELECT t.depot_code, t.a, count(*) AS n
            FROM (SELECT DISTINCT depot_code, a FROM outs) t JOIN outs o
              ON o.depot_code = t.depot_code AND o.a <= t.a AND (o.b IS NULL OR o.b > t.a)
            GROUP BY 1, 2)
SELECT c.depot_code, d.depot_name, d.fleet_size, c.n AS peak_out, c.a AS peak_from, c.n > d.fleet_size AS over_fleet
FROM counted c JOIN depots_silver d USING (depot_code)
QUALIFY row_number() OVER (PARTITION BY c.depot_code ORDER BY c.n DESC, c.a) = 1"""
