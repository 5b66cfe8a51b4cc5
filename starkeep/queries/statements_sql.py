"""Expected results for `statements`, as DuckDB SQL."""

from starkeep.queries import sql_parts as parts

TABLE_SCAN = "SELECT * FROM src_order_details"

TABLE_READBACK = "SELECT * FROM fact_orders"

FULL_REFRESH = f"""
{parts.customers("customer_snapshots")}
WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshots)"""

NAMED_VIEW = f"""
SELECT order_id, rpad(customer_id, 5, ' ') AS customer_id,
       {parts.date_key("order_date")} AS order_date_key
FROM src_orders WHERE year(order_date) BETWEEN 1990 AND 1999"""

NAMED_SUBQUERY = """
SELECT * FROM src_products WHERE product_id NOT IN (SELECT product_id FROM dim_products)"""

INSERT_SELECT = f"""
SELECT * FROM src_order_details
UNION ALL SELECT order_id, product_id, unit_price, quantity FROM ({parts.ACCEPTED_LINES})"""

INSERT_VALUES = """
SELECT * FROM dim_customers UNION ALL SELECT -1, '?????', 'Unknown', NULL, NULL, 19900101, NULL, 1
"""

UPDATE_WHERE = """
SELECT * REPLACE (if(end_date IS NULL, is_current, 0) AS is_current) FROM dim_products"""

UPDATE_BY_KEYS = parts.close_versions(
    "dim_products",
    "is_current = 1 AND product_id IN (SELECT product_id FROM product_changes WHERE op = 'D')",
    20000101,
)

DELETE_WHERE = "SELECT * FROM src_order_details WHERE quantity > 0 OR quantity IS NULL"

PROJECT_RENAME = """
SELECT customer_id, company_name AS customer_name, city AS customer_city,
       country AS customer_country
FROM src_customers"""

PROJECT_CONSTANTS = "SELECT *, NULL::INT AS end_date, 1 AS is_current FROM src_products"

FILTER_EQUALS = "SELECT * FROM order_detail_changes WHERE op = 'D'"

CURRENT_ROWS = "SELECT * FROM dim_products WHERE is_current = 1"

MEASURES_DIFFER = f"""
SELECT order_id, product_id, l.unit_price <> c.unit_price OR l.quantity <> c.quantity AS differs,
       (l.unit_price IS DISTINCT FROM c.unit_price) OR (l.quantity IS DISTINCT FROM c.quantity)
           AS differs_null_safe
FROM src_order_details l
JOIN ({parts.latest_changes("order_detail_changes", "order_id, product_id")}) c
USING (order_id, product_id)"""

CASE_DECODE = """
SELECT change_id, op,
       CASE op WHEN 'I' THEN 'insert' WHEN 'U' THEN 'update' WHEN 'D' THEN 'delete' END AS operation
FROM order_detail_changes"""

JOIN_DENORMALIZE = "SELECT * FROM src_products JOIN src_categories USING (category_id)"

JOIN_HEADER_DETAIL = "SELECT * FROM src_order_details JOIN src_orders USING (order_id)"

SEMI_JOIN_IN = """
SELECT * FROM src_order_details WHERE product_id IN (SELECT product_id FROM product_changes)"""
