"""DuckDB reference SQL for the `conversions` queries."""

from starkeep.queries import sql_parts as parts

CAST_BOUNDED_STRING = (
    "SELECT product_id, left(product_name, 100) AS product_name FROM src_products"
)

CAST_FIXED_STRING = (
    "SELECT order_id, rpad(customer_id, 5, ' ') AS customer_id FROM src_orders"
)

CAST_INT = f"""
SELECT line_id, {parts.field(6)} AS field,
       {parts.parse_number("field", "-?[0-9]+", "INT")} AS quantity
FROM order_exports"""

CAST_MONEY = f"""
SELECT line_id, {parts.field(5)} AS field, {parts.parse_money("field")} AS unit_price
FROM order_exports"""

DATE_PARSE_US = f"""
SELECT line_id, {parts.field(3)} AS field, {parts.parse_date("field")} AS order_date
FROM order_exports"""

CAST_STRING = "SELECT order_id, year(order_date)::VARCHAR AS year_name FROM src_orders"

DATE_KEY = (
    f"SELECT order_id, {parts.date_key('order_date')} AS order_date_key FROM src_orders"
)

DATE_US_TEXT = (
    "SELECT order_id, strftime(order_date, '%m-%d-%Y') AS us_date FROM src_orders"
)

DATE_PART_NAMES = """
SELECT order_id, dayname(order_date) AS weekday_name, monthname(order_date) AS month_name,
       quarter(order_date)::VARCHAR AS quarter_name, year(order_date)::VARCHAR AS year_name
FROM src_orders"""

DATE_YEAR = "SELECT order_id, year(order_date)::INT AS year_key FROM src_orders"

DATE_ADD_DAYS = "SELECT order_id, order_date::DATE + 1 AS later_day FROM src_orders"

STRING_LEFT = (
    "SELECT order_id, strftime(order_date, '%Y%m') AS month_text FROM src_orders"
)

STRING_CONCAT = (
    "SELECT customer_id, city || ', ' || country AS place FROM src_customers"
)

LOAD_DATE_STAMP = "SELECT *, 19991201 AS start_date FROM src_products"
