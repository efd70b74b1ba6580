"""DuckDB reference queries for the counter sales plans."""

REVENUE_BY_CITY = """
SELECT city, sum(quantity * unit_price) AS total_revenue FROM counter_sales GROUP BY city
"""

LARGE_SALES = """
SELECT id, city, product, quantity, quantity * unit_price AS revenue
FROM counter_sales WHERE quantity > 6
"""

CONTROL_TOTALS = """
SELECT count(*) AS row_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       sum(quantity * unit_price) AS total_revenue
FROM counter_sales
"""

SALES_BY_REVENUE = """
SELECT id, row_number() OVER (ORDER BY quantity * unit_price DESC NULLS LAST, id) AS place,
       city, product, quantity * unit_price AS revenue
FROM counter_sales
"""

SALES_AND_COPY = """
SELECT 'counter_sales' AS source, * FROM counter_sales
UNION ALL BY NAME SELECT 'counter_sales_copy' AS source, * FROM counter_sales_copy
"""

UNCHANGED_SALES = """
SELECT id, city, product, CAST(quantity AS DOUBLE) AS quantity, unit_price FROM counter_sales
INTERSECT SELECT id, city, product, quantity, unit_price FROM counter_sales_copy
"""


def _build_columns_sql(table: str) -> str:
    return f"""
    SELECT column_name, CAST(row_number() OVER () AS INTEGER) AS position,
           replace(lower(column_type), 'varchar', 'string') AS type
    FROM (DESCRIBE {table})"""


SCHEMA_DIFFERENCES = f"""
SELECT column_name, l.position AS left_position, r.position AS right_position,
       l.type AS left_type, r.type AS right_type,
       CASE WHEN r.type IS NULL THEN 'only_left' WHEN l.type IS NULL THEN 'only_right'
            WHEN l.type <> r.type THEN 'type' WHEN l.position <> r.position THEN 'order'
            ELSE 'same' END AS issue
FROM ({_build_columns_sql("counter_sales")}) l
FULL JOIN ({_build_columns_sql("counter_sales_copy")}) r USING (column_name)
"""


def _build_column_diff_sql(column: str, *, is_number: bool) -> str:
    left, right = f"l.{column}", f"r.{column}"
    within_tolerance = f"""isfinite({left}) AND isfinite({right})
        AND abs({left} - {right}) <= greatest(1e-9, 1e-6 * greatest(abs({left}), abs({right})))"""
    return f"""
SELECT id, '{column}', 'value', 1, 1,
       regexp_replace(CAST({left} AS VARCHAR), '^nan$', 'NaN'),
       regexp_replace(CAST({right} AS VARCHAR), '^nan$', 'NaN')
FROM paired
WHERE {left} IS DISTINCT FROM {right} AND ({within_tolerance if is_number else "false"}) IS NOT TRUE"""


ROW_DIFFERENCES = f"""
WITH ids AS (
    SELECT id, count(*) FILTER (is_left) AS left_rows, count(*) FILTER (NOT is_left) AS right_rows
    FROM (SELECT id, true AS is_left FROM counter_sales
          UNION ALL SELECT id, false FROM counter_sales_copy)
    GROUP BY id
), paired AS (
    SELECT ids.id, l, r
    FROM ids
    JOIN counter_sales l ON l.id IS NOT DISTINCT FROM ids.id
    JOIN counter_sales_copy r ON r.id IS NOT DISTINCT FROM ids.id
    WHERE left_rows = 1 AND right_rows = 1
)
SELECT id, CAST(NULL AS VARCHAR) AS column_name,
       CASE WHEN greatest(left_rows, right_rows) > 1 THEN 'repeated_key'
            WHEN right_rows = 0 THEN 'only_left' ELSE 'only_right' END AS issue,
       left_rows, right_rows,
       CAST(NULL AS VARCHAR) AS left_value, CAST(NULL AS VARCHAR) AS right_value
FROM ids WHERE left_rows <> 1 OR right_rows <> 1
UNION ALL {_build_column_diff_sql("city", is_number=False)}
UNION ALL {_build_column_diff_sql("product", is_number=False)}
UNION ALL {_build_column_diff_sql("quantity", is_number=True)}
UNION ALL {_build_column_diff_sql("unit_price", is_number=True)}
"""
