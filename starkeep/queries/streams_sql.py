"""Expected results for `streams`, as DuckDB SQL.

The expected values of new surrogate keys assume that each feed arrives in a single batch.
"""

from starkeep.plans.model import PRODUCTS
from starkeep.queries import sql_parts as parts
from starkeep.queries.feeds_sql import (
    PRODUCT_STATES,
    apply_snapshots,
    apply_scd2_states,
)

STREAM_ORDER_EXPORTS = f"""
SELECT DISTINCT order_id, customer_id, order_date, product_id, unit_price, quantity
FROM ({parts.ACCEPTED_LINES})"""

STREAM_CUSTOMER_SNAPSHOTS = apply_snapshots("dim_customers")

STREAM_PRODUCT_HISTORY = apply_scd2_states(
    "(SELECT * FROM dim_products WHERE false)",
    parts.latest_changes(f"({PRODUCT_STATES})", "product_id, day"),
    PRODUCTS,
    "day",
)

STREAM_FACT_MERGE = parts.apply_line_changes()

STREAM_JOIN_ORDERS_LINES = f"""
SELECT l.*, rpad(customer_id, 5, ' ') AS customer_id,
       {parts.date_key("order_date")} AS order_date_key
FROM src_order_details l JOIN src_orders USING (order_id)"""

STREAM_CHANGE_COUNTS = """
SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS changes,
       count(*) FILTER (op = 'I') AS inserts, count(*) FILTER (op = 'U') AS updates,
       count(*) FILTER (op = 'D') AS deletes,
       count(*) FILTER (arrived_at > changed_at + INTERVAL 1 HOUR) AS late_changes
FROM (SELECT DISTINCT * FROM order_detail_changes) GROUP BY hour_start"""
