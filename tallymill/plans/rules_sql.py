"""DuckDB reference queries for the rule plans with their default rules."""

from tallymill.plans.terms_sql import is_active_sql

CUSTOMERS_WITH_FLAGS = f"""
SELECT customer_id, city, {is_active_sql("is_active")} AS is_active FROM customer_records
"""

PIECE_LENGTHS_BY_PARITY = """
SELECT CAST(length(piece) % 2 AS INTEGER) AS parity, count(*) AS element_count,
       CAST(sum(length(piece)) AS BIGINT) AS total
FROM (SELECT unnest(string_split(value, ' ')) AS piece FROM text_lines)
WHERE length(piece) > 5 GROUP BY 1
"""
