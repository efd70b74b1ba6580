"""DuckDB reference queries for the results that the analytics plans compute or estimate."""

from tallymill.plans.terms_sql import SALES_CTES, build_measures_sql, parse_number_sql

MONEY_LEDGER = f"""{SALES_CTES}
SELECT 'sale' AS kind, order_id, day AS entry_date, CAST(value AS DOUBLE) AS amount_eur
FROM valid_lines
UNION ALL SELECT 'refund', order_id, day, CAST(value AS DOUBLE) FROM refunds
"""

NET_BY_ORDER = f"""{SALES_CTES}
SELECT order_id, customer_id, channel, day AS order_date, line_count,
       CAST(qty AS BIGINT) AS items_sold, CAST(value AS DOUBLE) AS gross_revenue_eur,
       CAST(coalesce(refunded, 0) AS DOUBLE) AS refunds_eur,
       CAST(value + coalesce(refunded, 0) AS DOUBLE) AS net_revenue_eur
FROM whole_orders LEFT JOIN refund_sums USING (order_id)
"""

REFUND_TOTALS = f"""{SALES_CTES}
SELECT order_id, count(*) AS refund_count, count(*) - count({parse_number_sql("amount")}) AS unreadable_count,
       CAST(sum(value) AS DOUBLE) AS refunds_eur
FROM refunds GROUP BY order_id
"""

REFUND_LISTS = f"""{SALES_CTES}
SELECT order_id, list(CAST(value AS DOUBLE) ORDER BY value) AS amounts,
       CAST(sum(value) AS DOUBLE) AS refunds_eur
FROM refunds GROUP BY ALL
"""

CASH_FLOW = f"""{SALES_CTES}
SELECT day, CAST(sum(gross) AS DOUBLE) AS gross_revenue_eur,
       CAST(sum(refunded) AS DOUBLE) AS refunds_eur,
       CAST(sum(gross + refunded) AS DOUBLE) AS net_eur,
       CASE WHEN day IS NOT NULL
            THEN CAST(sum(sum(gross + refunded)) OVER (ORDER BY day NULLS LAST) AS DOUBLE)
            END AS balance_eur
FROM (SELECT day, value AS gross, 0 AS refunded FROM whole_orders
      UNION ALL SELECT day, 0, value FROM refunds)
GROUP BY day
"""

MONTHLY_SUBTOTALS = f"""{SALES_CTES}
SELECT month, ['city_channel', 'city', 'channel', 'total'][grouping(city, channel) + 1] AS level,
       city, channel, {build_measures_sql()}
FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM sales)
GROUP BY month, CUBE (city, channel)
"""

CITY_TREND = f"""{SALES_CTES}, nets AS (
    SELECT city, day, sum(value + refunded) AS net FROM sales GROUP BY ALL
), calendar AS (
    SELECT city, month, month + CAST(unnest(range(last_day(month) - month + 1)) AS INTEGER) AS day
    FROM (SELECT DISTINCT city, CAST(date_trunc('month', day) AS DATE) AS month FROM nets)
)
SELECT c.city, c.day,
       CAST(coalesce(sum(net) FILTER (n.day = c.day), 0) AS DOUBLE) AS net_revenue_eur,
       CAST(coalesce(sum(net) FILTER (n.day >= c.month), 0) AS DOUBLE) AS month_to_date_eur,
       CAST(coalesce(sum(net) FILTER (n.day >= c.day - 6), 0) AS DOUBLE) AS last_7_days_eur
FROM calendar c LEFT JOIN nets n ON n.city IS NOT DISTINCT FROM c.city AND n.day <= c.day
GROUP BY ALL
"""

RECORDS_BY_TEAM = """
SELECT team, count(record_id) AS record_count
FROM order_records
FULL JOIN (VALUES ('web', 'digital'), ('app', 'digital'), ('shop', 'retail'),
                  ('reseller', 'indirect'), ('kiosk', 'trial')) teams(channel, team) USING (channel)
GROUP BY team
"""

ORDERS_AND_CUSTOMERS = """
SELECT customer_id, record_id, order_id, city, is_active,
       CASE WHEN listed IS NULL THEN 'order_only' WHEN record_id IS NULL THEN 'customer_only'
            ELSE 'both' END AS side
FROM order_records FULL JOIN (SELECT *, true AS listed FROM customer_records) USING (customer_id)
"""

CUSTOMER_VALUE = f"""{SALES_CTES}
SELECT customer_id, c.is_active, count(order_id) AS orders_count,
       CAST(coalesce(sum(value), 0) AS DOUBLE) AS gross_revenue_eur,
       CAST(coalesce(sum(refunded), 0) AS DOUBLE) AS refunds_eur,
       CAST(coalesce(sum(value), 0) + coalesce(sum(refunded), 0) AS DOUBLE) AS net_revenue_eur,
       min(day) AS first_date, max(day) AS last_date
FROM (SELECT customer_id, bool_or(active) AS is_active FROM customers
      WHERE customer_id IS NOT NULL GROUP BY ALL) c
LEFT JOIN whole_orders USING (customer_id)
LEFT JOIN refund_sums USING (order_id)
GROUP BY ALL
"""

_VISITS_CTE = f"""{SALES_CTES}, visits AS (
    SELECT DISTINCT customer_id, channel, day, CAST(date_trunc('week', day) AS DATE) AS week
    FROM records WHERE paid AND customer_id IS NOT NULL AND day IS NOT NULL
)"""

WEEKLY_RETENTION = f"""{_VISITS_CTE}, counted AS (
    SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later,
           count(DISTINCT customer_id) AS customers
    FROM (SELECT *, min(week) OVER (PARTITION BY customer_id) AS cohort_week FROM visits)
    GROUP BY ALL
)
SELECT c.*, f.customers AS cohort_size, c.customers / f.customers AS retention
FROM counted c JOIN counted f ON f.cohort_week = c.cohort_week AND f.weeks_later = 0
"""

EXACT_UNIQUE_CUSTOMERS = f"""{_VISITS_CTE}
SELECT d.day, d.channel, count(DISTINCT customer_id) FILTER (v.day = d.day) AS customers,
       count(DISTINCT customer_id) AS customers_7_days
FROM (SELECT DISTINCT day, channel FROM visits) d
JOIN visits v ON v.channel IS NOT DISTINCT FROM d.channel AND v.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
"""

TOP_ARTICLES_BY_CITY = f"""{SALES_CTES}
SELECT city,
       CAST(row_number() OVER (PARTITION BY city ORDER BY sum(value) DESC, sku) AS INT) AS place,
       sku, CAST(sum(qty) AS BIGINT) AS items_sold, CAST(sum(value) AS DOUBLE) AS gross_revenue_eur
FROM first_copy_lines
JOIN (SELECT DISTINCT customer_id, city FROM customers WHERE active) USING (customer_id)
WHERE order_id IS NOT NULL AND sku IS NOT NULL
GROUP BY city, sku QUALIFY place <= 20
"""

REVENUE_CLASSES = f"""{SALES_CTES}, ranked AS (
    SELECT sku, sum(value) AS gross, row_number() OVER best_first AS place,
           sum(sum(value)) OVER best_first AS running, sum(sum(value)) OVER () AS total
    FROM first_copy_lines WHERE order_id IS NOT NULL AND sku IS NOT NULL
    GROUP BY sku HAVING sum(value) > 0
    WINDOW best_first AS (ORDER BY sum(value) DESC, sku)
)
SELECT sku, place, CAST(gross AS DOUBLE) AS gross_revenue_eur,
       CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (running - gross) * 100 < total * 80 THEN 'A'
            WHEN (running - gross) * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
"""

_PAIRS_CTE = """
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, item.sku AS sku
    FROM (SELECT order_id, unnest(items) AS item FROM order_records
          WHERE lower(payment_status) = 'paid')
    WHERE order_id IS NOT NULL AND item.sku IS NOT NULL
), singles AS (
    SELECT sku, count(*) AS baskets FROM members GROUP BY sku
), pairs AS (
    SELECT sku_a, sku_b, p.baskets, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM (SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets
          FROM members a JOIN members b ON a.order_id = b.order_id AND a.sku < b.sku
          GROUP BY ALL HAVING count(*) >= 3) p
    JOIN singles a ON a.sku = sku_a
    JOIN singles b ON b.sku = sku_b
)"""

_TOTAL_BASKET_COUNT = "(SELECT count(DISTINCT order_id) FROM members)"

ARTICLE_PAIRS = f"""{_PAIRS_CTE}
SELECT *, baskets * {_TOTAL_BASKET_COUNT} / (baskets_a * baskets_b) AS lift FROM pairs
"""

FREQUENT_ARTICLE_SETS = f"""{_PAIRS_CTE}, held(order_id, skus) AS (
    SELECT order_id, [sku] FROM members
    UNION ALL
    SELECT order_id, skus
    FROM (SELECT h.order_id, list_append(h.skus, m.sku) AS skus,
                 count(*) OVER (PARTITION BY h.skus, m.sku) AS baskets
          FROM held h JOIN members m ON m.order_id = h.order_id AND m.sku > h.skus[-1])
    WHERE baskets >= 5 AND baskets * 2000 >= {_TOTAL_BASKET_COUNT}
)
SELECT skus, CAST(len(skus) AS INTEGER) AS set_size, count(*) AS baskets
FROM held WHERE len(skus) > 1 GROUP BY skus
"""

ARTICLE_BUNDLES = f"""{_PAIRS_CTE}, links AS (
    SELECT unnest([sku_a, sku_b]) AS here, unnest([sku_b, sku_a]) AS there
    FROM pairs WHERE baskets * 10 >= baskets_a + baskets_b - baskets
), reached(sku, other) AS (
    SELECT sku, sku FROM singles
    UNION
    SELECT sku, there FROM reached JOIN links ON here = other
)
SELECT sku, bundle, count(*) OVER (PARTITION BY bundle) AS bundle_size
FROM (SELECT sku, min(other) AS bundle FROM reached GROUP BY sku)
"""

NET_BY_ARTICLE = f"""{SALES_CTES}, articles AS (
    SELECT order_id, sku, sum(value) AS gross,
           CAST(sum(greatest(value, 0)) * 1000000 AS HUGEINT) AS weight, min(line_no) AS first_line
    FROM first_copy_lines WHERE order_id IS NOT NULL GROUP BY ALL
), weighed AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id) AS total,
           first_line = min(first_line) OVER (PARTITION BY order_id) AS is_first,
           CAST(coalesce(refunded, 0) * 1000000 AS HUGEINT) AS refund
    FROM articles LEFT JOIN refund_sums USING (order_id)
), shares AS (
    SELECT sku, gross, 0.000001 * CAST(
        CASE WHEN total > 0 THEN sign(refund) * ((2 * abs(refund) * weight + total) // (2 * total))
             WHEN is_first THEN refund ELSE 0 END AS DECIMAL(30, 0)) AS share
    FROM weighed
)
SELECT sku, CAST(sum(gross) AS DOUBLE) AS gross_revenue_eur,
       CAST(sum(share) AS DOUBLE) AS refunds_eur,
       CAST(sum(gross + share) AS DOUBLE) AS net_revenue_eur
FROM shares GROUP BY sku
"""
