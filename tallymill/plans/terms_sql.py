"""Shared DuckDB SQL fragments for the sales logic, used to build each plan's reference query."""

SPACE_CHARACTERS = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{SPACE_CHARACTERS}]+|[{SPACE_CHARACTERS}]+$', '', 'g')"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a decimal, yielding null if unparseable."""
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return f"TRY_CAST(regexp_extract({trim_sql(expr)}, '{pattern}') AS DECIMAL(18, 6))"


def coerce_amount_sql(expr: str) -> str:
    """Return SQL that parses a price or amount, yielding 0 if unparseable."""
    return f"CAST(coalesce({parse_number_sql(expr)}, 0) AS DECIMAL(38, 6))"


def coerce_quantity_sql(expr: str) -> str:
    """Return SQL that parses a quantity and truncates it toward zero, yielding 0 if unparseable."""
    return f"CAST(trunc({coerce_amount_sql(expr)}) AS BIGINT)"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a timestamp, yielding null if unparseable."""
    pattern = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?"
    parsed = f"try_strptime({expr}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def is_active_sql(expr: str) -> str:
    """Return SQL that parses a boolean flag, treating null as false."""
    return f"coalesce(lower({trim_sql(expr)}) IN ('1', 'true', 'yes', 'y', 't'), false)"


def build_sales_ctes(
    order_source: str = "order_records", refund_source: str = "refund_records"
) -> str:
    """Build a WITH clause with one CTE per stage, from the raw rows to the daily `report`."""
    return f"""
WITH records AS (
    SELECT *, coalesce(lower(payment_status) = 'paid', false) AS paid,
           {parse_timestamp_sql("created_at")} AS placed_at, CAST(placed_at AS DATE) AS day
    FROM {order_source}
), raw_lines AS (
    SELECT * EXCLUDE (items), unnest(items) AS item,
           CAST(generate_subscripts(items, 1) AS INTEGER) AS line_no
    FROM records
), lines AS (
    SELECT * EXCLUDE (item), item.sku AS sku, item.unit_price AS price_text,
           {coerce_amount_sql("item.qty")} AS exact_qty, CAST(trunc(exact_qty) AS BIGINT) AS qty,
           {coerce_amount_sql("item.unit_price")} AS price, qty * price AS value
    FROM raw_lines
), valid_lines AS (
    SELECT * FROM lines WHERE paid AND price >= 0
), first_copy_lines AS (
    SELECT * FROM valid_lines
    QUALIFY rank() OVER (
        PARTITION BY order_id ORDER BY created_at NULLS LAST, file_date, record_id) = 1
), kept_lines AS (
    SELECT * FROM first_copy_lines
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
), first_copies AS (
    SELECT order_id, customer_id, channel, day, file_date, count(*) AS line_count,
           sum(qty) AS qty, sum(value) AS value
    FROM first_copy_lines GROUP BY ALL
), whole_orders AS (
    SELECT * FROM first_copies WHERE order_id IS NOT NULL
), customers AS (
    SELECT *, {is_active_sql("is_active")} AS active FROM customer_records
), refunds AS (
    SELECT *, {coerce_amount_sql("amount")} AS value, CAST({parse_timestamp_sql("created_at")} AS DATE) AS day
    FROM {refund_source}
), refund_sums AS (
    SELECT order_id, count(*) AS refund_count, sum(value) AS refunded FROM refunds GROUP BY ALL
), sales AS ({build_sales_sql("kept_lines")}
), report AS ({build_report_sql("sales")}
)"""


def build_sales_sql(orders_table: str, active_condition: str = "c.active") -> str:
    """Build a query returning one sale per dated order and matching active customer row."""
    return f"""
    SELECT o.*, c.city, coalesce(r.refunded, 0) AS refunded
    FROM {orders_table} o
    JOIN customers c ON c.customer_id = o.customer_id AND {active_condition}
    LEFT JOIN refund_sums r ON r.order_id = o.order_id
    WHERE o.day IS NOT NULL"""


def build_measures_sql(quantity_type: str = "BIGINT") -> str:
    """Build the aggregate expressions for the six sales measures."""
    return f"""
           count(DISTINCT order_id) AS orders_count,
           count(DISTINCT customer_id) AS unique_customers,
           CAST(sum(qty) AS {quantity_type}) AS items_sold,
           CAST(sum(value) AS DOUBLE) AS gross_revenue_eur,
           CAST(sum(refunded) AS DOUBLE) AS refunds_eur,
           CAST(sum(value + refunded) AS DOUBLE) AS net_revenue_eur"""


def build_report_sql(sales_table: str, quantity_type: str = "BIGINT") -> str:
    """Build a query that aggregates a sales table into the daily report."""
    return f"""
    SELECT CAST(day AS VARCHAR) AS date, city, channel, {build_measures_sql(quantity_type)}
    FROM {sales_table} GROUP BY ALL"""


SALES_CTES = build_sales_ctes()
