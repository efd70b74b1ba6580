"""DuckDB reference queries for the audit plans."""

from tallymill.plans.terms_sql import (
    SALES_CTES,
    parse_number_sql,
    parse_timestamp_sql,
    trim_sql,
)

STAGE_COUNTS = f"""{SALES_CTES}
SELECT 1 AS step, 'records' AS stage, count(*) AS row_count FROM records
UNION ALL SELECT 2, 'paid_records', count(*) FROM records WHERE paid
UNION ALL SELECT 3, 'lines', count(*) FROM lines WHERE paid
UNION ALL SELECT 4, 'rejected_lines', count(*) FROM lines WHERE paid AND price < 0
UNION ALL SELECT 5, 'valid_lines', count(*) FROM valid_lines
UNION ALL SELECT 6, 'deduplicated', count(*) FROM kept_lines
UNION ALL SELECT 7, 'active', count(*) FROM kept_lines JOIN customers USING (customer_id)
          WHERE active
UNION ALL SELECT 8, 'dated', count(*) FROM sales
"""

_STATUS_CTE = f"""{SALES_CTES}, status AS (
    SELECT customer_id, count(*) AS row_count, count(*) FILTER (active) AS active_rows,
           count(DISTINCT [city]) AS city_count
    FROM customers WHERE customer_id IS NOT NULL GROUP BY ALL
)"""

ORDER_OUTCOMES = f"""{_STATUS_CTE}, ids AS (
    SELECT order_id, bool_or(paid) AS any_paid,
           bool_or(paid AND coalesce(len(items), 0) > 0) AS any_lines
    FROM records GROUP BY ALL
)
SELECT i.order_id,
       CASE WHEN NOT any_paid THEN 'not_paid'
            WHEN NOT any_lines THEN 'no_lines'
            WHEN k.record_id IS NULL THEN 'all_rejected'
            WHEN s.customer_id IS NULL THEN 'unknown_customer'
            WHEN active_rows = 0 THEN 'inactive_customer'
            WHEN k.day IS NULL THEN 'bad_time'
            ELSE 'reported' END AS outcome,
       k.record_id
FROM ids i
LEFT JOIN kept_lines k ON k.order_id IS NOT DISTINCT FROM i.order_id
LEFT JOIN status s ON s.customer_id = k.customer_id
"""

REVENUE_BUCKETS = f"""{_STATUS_CTE}, sorted_lines AS (
    SELECT l.value, active_rows,
           CASE WHEN NOT l.paid THEN 'not_paid'
                WHEN l.price < 0 THEN 'rejected'
                WHEN l.record_id <> k.record_id THEN 'other_copy'
                WHEN l.line_no <> k.line_no THEN 'other_line'
                WHEN coalesce(active_rows, 0) = 0 THEN 'no_active_customer'
                WHEN l.day IS NULL THEN 'bad_time'
                ELSE 'reported' END AS bucket
    FROM lines l
    LEFT JOIN kept_lines k ON k.order_id IS NOT DISTINCT FROM l.order_id
    LEFT JOIN status s ON s.customer_id = l.customer_id
), entries AS (
    SELECT bucket, 1 AS times, value FROM sorted_lines
    UNION ALL
    SELECT 'repeated_customer', active_rows - 1, value FROM sorted_lines WHERE bucket = 'reported'
    UNION ALL
    SELECT unnest(['not_paid', 'rejected', 'other_copy', 'other_line', 'no_active_customer',
                   'bad_time', 'reported', 'repeated_customer']), 0, 0
)
SELECT bucket, CAST(sum(times) AS BIGINT) AS line_count,
       CAST(sum(times * value) AS DOUBLE) AS value_eur
FROM entries GROUP BY ALL
"""

RECORDS_PER_FILE_DATE = """
WITH days AS (
    SELECT DATE '2025-03-01' + CAST(n AS INTEGER) AS file_date FROM range(31) r(n)
    UNION SELECT file_date FROM order_records
)
SELECT file_date, count(record_id) AS record_count, count(record_id) = 0 AS missing
FROM days LEFT JOIN order_records USING (file_date) GROUP BY file_date
"""

LATE_ARRIVALS = f"""{SALES_CTES}
SELECT file_date, CAST(file_date - day AS INTEGER) AS days_late, count(*) AS record_count,
       count(*) FILTER (arrival = 1 AND order_id IS NOT NULL) AS first_arrivals
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_date, record_id) AS arrival
      FROM records)
GROUP BY ALL
"""

DISTINCT_VERSIONS = (
    "SELECT DISTINCT * EXCLUDE (record_id, file_date) FROM order_records"
)

FIRST_COPIES = """
SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM order_records
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY created_at NULLS LAST, file_date, record_id) = 1
"""

NUMBERED_COPIES = """
SELECT order_id, created_at, file_date, record_id, payment_status,
       row_number() OVER (
           PARTITION BY order_id ORDER BY created_at NULLS LAST, file_date, record_id) AS copy_no
FROM order_records WHERE order_id IS NOT NULL
"""

ORDER_CONFLICTS = """
SELECT order_id, count(*) AS copies,
       count(DISTINCT (customer_id, channel, created_at, payment_status, items)) AS versions,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date,
       [name FOR name IN [
           CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
           CASE WHEN count(DISTINCT [channel]) > 1 THEN 'channel' END,
           CASE WHEN count(DISTINCT [created_at]) > 1 THEN 'created_at' END,
           CASE WHEN count(DISTINCT [payment_status]) > 1 THEN 'payment_status' END,
           CASE WHEN count(DISTINCT [items]) > 1 THEN 'items' END
       ] IF name IS NOT NULL] AS differing
FROM order_records WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

REPEATED_CUSTOMERS = f"""{_STATUS_CTE}
SELECT s.customer_id, row_count, active_rows, city_count, count(k.record_id) AS orders_count,
       CAST(coalesce(sum(value * greatest(active_rows - 1, 0)), 0) AS DOUBLE) AS overstated_eur
FROM status s LEFT JOIN kept_lines k ON k.customer_id = s.customer_id AND k.day IS NOT NULL
WHERE row_count > 1 GROUP BY ALL
"""

RESUBMISSIONS = f"""{SALES_CTES}, firsts AS (
    SELECT * FROM records WHERE paid AND order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY created_at NULLS LAST, file_date, record_id) = 1
), gaps AS (
    SELECT *, lag(order_id) OVER alike AS previous_order_id,
           date_diff('second', lag(placed_at) OVER alike, placed_at) AS gap_seconds
    FROM firsts WHERE customer_id IS NOT NULL AND placed_at IS NOT NULL AND len(items) > 0
    WINDOW alike AS (PARTITION BY customer_id, items ORDER BY placed_at, order_id)
)
SELECT order_id, customer_id, previous_order_id,
       last_value(CASE WHEN gap_seconds IS NULL OR gap_seconds > 600 THEN order_id END IGNORE NULLS)
           OVER (PARTITION BY customer_id, items ORDER BY placed_at, order_id) AS first_order_id,
       gap_seconds
FROM gaps QUALIFY gap_seconds <= 600
"""

UNREPORTED_REFUNDS = f"""{SALES_CTES}
SELECT order_id,
       CASE WHEN order_id IS NULL THEN 'no_id'
            WHEN order_id IN (SELECT order_id FROM records) THEN 'order_dropped'
            ELSE 'unknown_order' END AS reason,
       refund_count, CAST(refunded AS DOUBLE) AS refunds_eur
FROM refund_sums ANTI JOIN sales USING (order_id)
"""

OVER_REFUNDED_ORDERS = f"""{SALES_CTES}
SELECT order_id, CAST(o.value AS DOUBLE) AS gross_revenue_eur,
       CAST(sum(r.value) AS DOUBLE) AS refunds_eur, count(*) AS refund_count,
       count(*) - count(DISTINCT (r.amount, r.created_at)) AS repeated_refunds
FROM whole_orders o JOIN refunds r USING (order_id)
GROUP BY order_id, o.value HAVING sum(r.value) < 0 AND o.value + sum(r.value) < 0
"""

QUALITY_PROFILE = f"""
WITH cells AS (
    SELECT 'orders' AS source, column_name, cell
    FROM (SELECT order_id, customer_id, channel, created_at, payment_status FROM order_records)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lines', column_name, cell
    FROM (SELECT item.* FROM (SELECT unnest(items) AS item FROM order_records))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', column_name, cell
    FROM customer_records UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'refunds', column_name, cell
    FROM refund_records UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT source, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER ({trim_sql("cell")} = '') AS blank_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN column_name IN ('qty', 'unit_price', 'amount')
                THEN count(cell) - count({parse_number_sql("cell")})
            WHEN column_name = 'created_at'
                THEN count(cell) - count({parse_timestamp_sql("cell")}) END AS unreadable_count
FROM cells GROUP BY source, column_name
"""

SUSPECT_PRICES = f"""{SALES_CTES}, usual AS (
    SELECT sku, quantile_disc(price, 0.5) AS usual FROM lines WHERE paid AND price > 0 GROUP BY sku
)
SELECT record_id, line_no, sku,
       CASE WHEN price = 0 THEN 'unreadable' ELSE 'outlier' END AS reason,
       CAST(price AS DOUBLE) AS price, CAST(usual AS DOUBLE) AS usual_price,
       CAST(qty * (usual - price) AS DOUBLE) AS correction_eur
FROM lines JOIN usual USING (sku)
WHERE paid AND ({parse_number_sql("price_text")} IS NULL
                OR price > 0 AND (price >= 10 * usual OR 10 * price <= usual))
"""

NORMALIZED_STATUSES = """
SELECT record_id, payment_status,
       CASE WHEN lower(payment_status) IN ('paid', 'p', 'ok', 'yes') THEN 'paid'
            ELSE 'other' END AS status,
       coalesce(lower(payment_status) IN ('p', 'ok', 'yes'), false) AS recovered
FROM order_records
"""

CITY_SPELLINGS = f"""
SELECT nullif(nfc_normalize(lower({trim_sql("city")})), '') AS city_key,
       list_sort(list_distinct(list(city))) AS spellings, count(*) AS row_count
FROM customer_records GROUP BY ALL
"""
