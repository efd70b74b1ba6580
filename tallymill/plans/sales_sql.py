"""DuckDB reference queries for the sales plans."""

from tallymill.plans.files_sql import DELIVERED_CUSTOMERS, UPLOADED_RECORDS
from tallymill.plans.terms_sql import (
    SALES_CTES,
    is_active_sql,
    build_report_sql,
    build_sales_sql,
    build_sales_ctes,
    parse_timestamp_sql,
)

DAILY_CITY_SALES = f"{SALES_CTES} SELECT * FROM report"

DAILY_CITY_SALES_OF_WHOLE_ORDERS = f"""{SALES_CTES},
whole_sales AS ({build_sales_sql("first_copies")})
{build_report_sql("whole_sales")}
"""

_UPLOADS_IN_FILE_ORDER = f"""(
SELECT *, file_name AS file_date, record_no AS record_id FROM ({UPLOADED_RECORDS}))"""

DAILY_CITY_SALES_OF_UPLOADS = (
    f"{build_sales_ctes(_UPLOADS_IN_FILE_ORDER)} SELECT * FROM report"
)

CLEAN_ORDERS_WITH_FILE_DATE = f"""{SALES_CTES}
SELECT order_id, customer_id, city, channel, CAST(day AS VARCHAR) AS order_date,
       qty AS items_sold, CAST(value AS DOUBLE) AS gross_revenue_eur, file_date
FROM sales
"""

CLEAN_ORDERS = f"SELECT * EXCLUDE (file_date) FROM ({CLEAN_ORDERS_WITH_FILE_DATE})"

PAID_LINES = f"""{SALES_CTES}
SELECT record_id, line_no, order_id, customer_id, channel, day AS order_date, sku AS item_sku,
       qty AS item_qty, CAST(price AS DOUBLE) AS item_unit_price,
       CAST(value AS DOUBLE) AS line_gross
FROM lines WHERE paid
"""

REJECTED_LINES = f"""{SALES_CTES}
SELECT order_id, customer_id, channel, created_at, payment_status, sku AS item_sku,
       qty AS item_qty, CAST(price AS DOUBLE) AS item_unit_price
FROM lines WHERE paid AND price < 0
"""

SUMMARY_LINES = rf"""{SALES_CTES}, rendered AS (
    SELECT day, city, channel,
           array_to_string([
               CASE WHEN regexp_matches(f, '[;"\r\n]') THEN '"' || replace(f, '"', '""') || '"'
                    ELSE coalesce(f, '') END
               FOR f IN [day::VARCHAR, city, channel, count(DISTINCT order_id)::VARCHAR,
                         count(DISTINCT customer_id)::VARCHAR, sum(qty)::VARCHAR,
                         round(sum(value), 2)::VARCHAR, round(sum(refunded), 2)::VARCHAR,
                         round(sum(value + refunded), 2)::VARCHAR]], ';') AS line
    FROM sales GROUP BY day, city, channel
)
SELECT file,
       row_number() OVER (
           PARTITION BY file ORDER BY day, city NULLS FIRST, channel NULLS FIRST) AS line_no,
       line
FROM (SELECT *, 'daily_summary_' || unnest(['all', strftime(day, '%Y%m%d')]) AS file FROM rendered)
"""

_GROUP_JOIN_CONDITION = """
    ON a.date = b.date AND a.city IS NOT DISTINCT FROM b.city
   AND a.channel IS NOT DISTINCT FROM b.channel"""

_COALESCED_GROUP_KEYS = """
    coalesce(a.date, b.date) AS date, coalesce(a.city, b.city) AS city,
    coalesce(a.channel, b.channel) AS channel"""

_ANY_MEASURE_DIFFERS = " OR ".join(
    f"abs(a.{name} - b.{name}) > greatest(1e-9, 1e-6 * greatest(abs(a.{name}), abs(b.{name})))"
    for name in (
        "orders_count",
        "unique_customers",
        "items_sold",
        "gross_revenue_eur",
        "refunds_eur",
        "net_revenue_eur",
    )
)

RULE_DISAGREEMENTS = f"""{SALES_CTES}, old_lines AS (
    SELECT order_id, customer_id, channel, created_at, file_date, record_id, line_no, day,
           exact_qty AS qty, exact_qty * price AS value
    FROM valid_lines
    UNION ALL
    SELECT order_id, customer_id, channel, created_at, file_date, record_id, 1, day, 0, 0
    FROM records WHERE paid AND coalesce(len(items), 0) = 0
), old_kept AS (
    SELECT * FROM old_lines
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY created_at NULLS LAST, file_date, record_id, line_no) = 1
), old_sales AS ({build_sales_sql("old_kept", "(c.active OR c.is_active IS NULL)")}
      AND o.order_id IS NOT NULL AND o.channel IS NOT NULL AND c.city IS NOT NULL
), old_report AS ({build_report_sql("old_sales", "DOUBLE")}
)
SELECT {_COALESCED_GROUP_KEYS},
       CASE WHEN b.date IS NULL THEN 'only_new' WHEN a.date IS NULL THEN 'only_old'
            ELSE 'values' END AS issue,
       a.net_revenue_eur AS net_new_eur, b.net_revenue_eur AS net_old_eur
FROM report a FULL JOIN old_report b {_GROUP_JOIN_CONDITION}
WHERE a.date IS NULL OR b.date IS NULL OR {_ANY_MEASURE_DIFFERS}
"""

_CTES_AT_PUBLICATION = build_sales_ctes(
    "(SELECT * FROM order_records WHERE file_date <= DATE '2025-03-21')",
    f"(SELECT * FROM refund_records WHERE {parse_timestamp_sql('created_at')} < DATE '2025-03-22')",
)

RESTATED_GROUPS = f"""
SELECT {_COALESCED_GROUP_KEYS},
       CASE WHEN a.date IS NULL THEN 'inserted' WHEN b.date IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       a.net_revenue_eur AS net_before_eur, b.net_revenue_eur AS net_after_eur
FROM ({_CTES_AT_PUBLICATION} SELECT * FROM report) a
FULL JOIN ({DAILY_CITY_SALES}) b {_GROUP_JOIN_CONDITION}
WHERE a.net_revenue_eur IS DISTINCT FROM b.net_revenue_eur
"""

MERGED_CUSTOMERS = f"""
WITH winners AS (
    SELECT * FROM ({DELIVERED_CUSTOMERS}) WHERE complete AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, row_no DESC) = 1
)
SELECT customer_id, city, is_active,
       CASE WHEN customer_id IN (SELECT customer_id FROM customer_records) THEN 'updated'
            ELSE 'inserted' END AS action
FROM winners
UNION ALL
SELECT customer_id, city, {is_active_sql("is_active")}, 'kept'
FROM customer_records ANTI JOIN winners USING (customer_id)
"""
