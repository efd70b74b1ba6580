"""DuckDB reference queries for the file plans."""

from tallymill.plans.terms_sql import (
    is_active_sql,
    coerce_amount_sql,
    parse_number_sql,
    coerce_quantity_sql,
    parse_timestamp_sql,
    trim_sql,
)

_ORDERS_JSON_SCHEMA = """[{
    "order_id": "VARCHAR", "customer_id": "VARCHAR", "channel": "VARCHAR",
    "created_at": "VARCHAR", "payment_status": "VARCHAR",
    "items": [{"sku": "VARCHAR", "qty": "VARCHAR", "unit_price": "VARCHAR"}]}]"""

PARSED_ORDER_FILES = f"""
SELECT file_name,
       CASE WHEN json_type(doc) = 'ARRAY'
             AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
             AND list_has_all(['ARRAY', 'NULL'], json_type(doc, '$[*].items'))
             AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$[*].items[*]'))
            THEN from_json(doc, '{_ORDERS_JSON_SCHEMA}') END AS orders
FROM (SELECT file_name, CASE WHEN json_valid(body) THEN body END AS doc FROM order_files)
"""

UPLOADED_RECORDS = f"""
SELECT file_name, record_no, entry.*
FROM (SELECT file_name, unnest(orders) AS entry,
             CAST(generate_subscripts(orders, 1) AS INTEGER) AS record_no
      FROM ({PARSED_ORDER_FILES}))
"""

UPLOADED_LINES = f"""
WITH uploaded AS ({UPLOADED_RECORDS})
SELECT file_name, record_no, line_no, order_id, customer_id, channel, created_at, payment_status,
       item.sku AS item_sku, {coerce_quantity_sql("item.qty")} AS item_qty,
       CAST({coerce_amount_sql("item.unit_price")} AS DOUBLE) AS item_unit_price
FROM (SELECT *, unnest(items) AS item, CAST(generate_subscripts(items, 1) AS INTEGER) AS line_no
      FROM uploaded)
UNION ALL
SELECT file_name, record_no, 0, order_id, customer_id, channel, created_at, payment_status,
       NULL, NULL, NULL
FROM uploaded WHERE coalesce(len(items), 0) = 0
"""

ORDER_FILE_STATUS = f"""
WITH per_file AS (
    SELECT file_name, count(*) AS lines, count(item.qty) AS quantities,
           count(item.unit_price) AS prices
    FROM (SELECT file_name, unnest(items) AS item FROM ({UPLOADED_RECORDS})) GROUP BY ALL
)
SELECT file_name,
       CASE WHEN orders IS NULL THEN 'broken'
            WHEN len(orders) = 0 THEN 'empty'
            WHEN coalesce(quantities, 0) = 0 THEN 'missing_qty'
            WHEN prices = 0 THEN 'missing_price'
            ELSE 'ok' END AS status,
       len(orders) AS record_count,
       CASE WHEN orders IS NOT NULL THEN coalesce(lines, 0) END AS line_count
FROM ({PARSED_ORDER_FILES}) LEFT JOIN per_file USING (file_name)
"""

_CSV_LINES_CTE = r"""
WITH csv_lines AS (
    SELECT file_name, unnest(texts) AS text,
           CAST(generate_subscripts(texts, 1) - 1 AS INTEGER) AS row_no
    FROM (SELECT file_name, [t FOR t IN regexp_split_to_array(body, '\r?\n') IF t <> ''] AS texts
          FROM csv_files)
), csv_rows AS (
    SELECT file_name, row_no,
           [nullif(CASE WHEN f LIKE '"%'
                        THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                        ELSE f END, '')
            FOR f IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS fields
    FROM csv_lines
), headers AS (
    SELECT file_name, fields AS header FROM csv_rows WHERE row_no = 0
)"""

DELIVERED_CUSTOMERS = f"""{_CSV_LINES_CTE}
SELECT file_name, row_no,
       fields[list_position(header, 'customer_id')] AS customer_id,
       fields[list_position(header, 'city')] AS city,
       {is_active_sql("fields[list_position(header, 'is_active')]")} AS is_active,
       list_has_all(header, ['customer_id', 'city', 'is_active']) AS complete
FROM csv_rows JOIN headers USING (file_name)
WHERE row_no > 0 AND starts_with(file_name, 'customers_')
"""

LOADED_CUSTOMERS = f"SELECT * EXCLUDE (complete) FROM ({DELIVERED_CUSTOMERS})"

LOADED_REFUNDS = f"""{_CSV_LINES_CTE}
SELECT file_name, row_no, fields[list_position(header, 'order_id')] AS order_id,
       CAST({coerce_amount_sql("fields[list_position(header, 'amount')]")} AS DOUBLE) AS amount_eur,
       CAST({parse_timestamp_sql("fields[list_position(header, 'created_at')]")} AS DATE) AS refund_date,
       list_has_all(header, ['order_id', 'amount', 'created_at']) AS complete
FROM csv_rows JOIN headers USING (file_name)
WHERE row_no > 0 AND starts_with(file_name, 'refunds_')
"""

COLUMN_TYPE_DRIFT = f"""{_CSV_LINES_CTE}, header_fields AS (
    SELECT file_name, unnest(header) AS name,
           CAST(generate_subscripts(header, 1) AS INTEGER) AS column_no
    FROM headers
), cells AS (
    SELECT h.file_name, column_no, coalesce(name, '') AS column_name,
           {trim_sql("fields[column_no]")} AS cell
    FROM header_fields h LEFT JOIN csv_rows r ON r.file_name = h.file_name AND row_no > 0
), typed AS (
    SELECT file_name, column_no, column_name, count(cell) AS filled,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
                WHEN count({parse_number_sql("cell")}) = count(cell) THEN 'decimal'
                ELSE 'string' END AS inferred_type
    FROM cells GROUP BY ALL
), usual AS (
    SELECT column_name, inferred_type AS usual_type FROM typed WHERE filled > 0 GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, usual_type) = 1
)
SELECT typed.*, filled > 0 AND inferred_type <> usual_type AS drifts
FROM typed LEFT JOIN usual USING (column_name)
"""

ARCHIVED_ORDERS = "SELECT * FROM order_records"

CUSTOMER_VERSIONS = f"""
WITH states AS (
    SELECT * FROM ({DELIVERED_CUSTOMERS}) WHERE complete AND customer_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id, file_name)
), changes AS (
    SELECT *, lag(city) OVER files IS DISTINCT FROM city
              OR lag(is_active) OVER files IS DISTINCT FROM is_active AS changed
    FROM states WINDOW files AS (PARTITION BY customer_id ORDER BY file_name)
), runs AS (
    SELECT customer_id, version, city, is_active, min(file_name) AS from_file, count(*) AS files
    FROM (SELECT *, count(*) FILTER (changed)
                    OVER (PARTITION BY customer_id ORDER BY file_name) AS version FROM changes)
    GROUP BY ALL
)
SELECT * EXCLUDE (files),
       lead(from_file) OVER (PARTITION BY customer_id ORDER BY version) AS until_file,
       files AS file_count
FROM runs
"""

ORDER_FIELD_KINDS = f"""
WITH sound AS (
    SELECT file_name FROM ({PARSED_ORDER_FILES}) WHERE orders IS NOT NULL
), orders AS (
    SELECT file_name,
           unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]')) AS fields
    FROM order_files SEMI JOIN sound USING (file_name)
), objects AS (
    SELECT file_name, 'order' AS level, fields FROM orders
    UNION ALL
    SELECT file_name, 'item', unnest(json_extract(fields, '$.items[*]')) FROM orders
), typed AS (
    SELECT file_name, level, unnest(json_keys(fields)) AS field,
           lower(unnest(json_type(fields, '$.*'))) AS type
    FROM objects
), kinds AS (
    SELECT level, field,
           CASE WHEN type = 'varchar' THEN 'string'
                WHEN type IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE type END AS kind,
           count(*) AS value_count, count(DISTINCT file_name) AS file_count,
           min(file_name) AS first_file
    FROM typed GROUP BY ALL
)
SELECT *, CASE WHEN count(nullif(kind, 'null')) OVER same = 1
               THEN max(nullif(kind, 'null')) OVER same ELSE 'string' END AS inferred_type
FROM kinds WINDOW same AS (PARTITION BY level, field)
"""
