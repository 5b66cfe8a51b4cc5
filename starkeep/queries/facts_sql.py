"""DuckDB reference SQL for the queries in `facts`."""

from starkeep.plans.model import CUSTOMERS, PRODUCTS
from starkeep.queries import sql_parts as parts
from starkeep.queries.sql_parts import FACT_KEYS, IN_CALENDAR, with_tables

_ACTIONS = parts.classify_merge_actions()
_PRODUCT_KEYS = parts.current_keys("dim_products", PRODUCTS)
_CUSTOMER_KEYS = parts.current_keys("dim_customers", CUSTOMERS)
_ORDER_DAY = parts.date_key("order_date")

EXTRACT_FACT_ORDERS = parts.keyed_lines()

LOOKUP_SURROGATE_KEY = (
    f"SELECT * FROM src_order_details JOIN ({_PRODUCT_KEYS}) USING (product_id)"
)

LOOKUP_DATE_KEY = (
    f"SELECT *, {_ORDER_DAY} AS order_date_key FROM src_orders WHERE {IN_CALENDAR}"
)

LOOKUP_SURROGATE_KEY_ALL_VERSIONS = parts.keyed_lines(all_versions=True)

_CUSTOMER_KEY_AT_ORDER_DATE = parts.lookup_as_of_order_date(
    "dim_customers", CUSTOMERS, "buyer", "customer_key"
)
_PRODUCT_KEY_AT_ORDER_DATE = parts.lookup_as_of_order_date(
    "dim_products", PRODUCTS, "dated.product_id", "product_key"
)

_DATED_LINES = f"""
SELECT l.*, {_ORDER_DAY} AS order_date_key, rpad(customer_id, 5, ' ') AS buyer
FROM src_order_details l JOIN src_orders USING (order_id) WHERE {IN_CALENDAR}"""

LOOKUP_KEYS_AT_ORDER_DATE = f"""
SELECT * EXCLUDE (buyer), {_CUSTOMER_KEY_AT_ORDER_DATE} AS customer_key, {_PRODUCT_KEY_AT_ORDER_DATE} AS product_key
FROM ({_DATED_LINES}) dated"""

LOOKUP_KEYS_UNKNOWN_MEMBER = f"""
SELECT l.*, coalesce(customer_key, -1) AS customer_key,
       CASE WHEN {IN_CALENDAR} THEN {_ORDER_DAY} ELSE -1 END AS order_date_key,
       coalesce(product_key, -1) AS product_key
FROM src_order_details l
LEFT JOIN src_orders o USING (order_id)
LEFT JOIN ({_PRODUCT_KEYS}) USING (product_id)
LEFT JOIN ({_CUSTOMER_KEYS}) c ON c.customer_id = rpad(o.customer_id, 5, ' ')"""

SYNC_FACT_ORDERS = parts.merged()

SYNC_FACT_ORDERS_NULL_SAFE = parts.merged(
    parts.classify_merge_actions(null_safe=True),
    "if(action IN ('insert', 'update'), action, 'none') AS last_action",
)

_FACTS_AT_ORDER_DATE = f"""
SELECT order_id, order_date_key,
       unit_price AS actual_order_unit_price, quantity AS actual_order_quantity,
       coalesce({_CUSTOMER_KEY_AT_ORDER_DATE}, first_customer_key) AS customer_key,
       coalesce({_PRODUCT_KEY_AT_ORDER_DATE}, first_product_key) AS product_key
FROM ({_DATED_LINES}) dated
JOIN (SELECT product_id, min(product_key) AS first_product_key FROM dim_products GROUP BY 1)
USING (product_id)
JOIN (SELECT customer_id, min(customer_key) AS first_customer_key FROM dim_customers GROUP BY 1)
  ON customer_id = buyer"""

SYNC_FACT_ORDERS_AT_ORDER_DATE = parts.merged(
    parts.classify_merge_actions(lines=_FACTS_AT_ORDER_DATE)
)

MERGE_CLASSIFY = f"SELECT * EXCLUDE (was_stored) FROM ({_ACTIONS})"

_INSERTS = f"""
SELECT {FACT_KEYS}, new_unit_price, new_quantity FROM ({_ACTIONS}) WHERE action = 'insert'"""

MERGE_INSERT = f"SELECT * FROM fact_orders UNION ALL {_INSERTS}"

MERGE_UPDATE = f"""
SELECT {FACT_KEYS},
       if(action = 'update', new_unit_price, old_unit_price) AS actual_order_unit_price,
       if(action = 'update', new_quantity, old_quantity) AS actual_order_quantity
FROM ({_ACTIONS}) WHERE was_stored"""

MERGE_DELETE = (
    f"SELECT * FROM fact_orders SEMI JOIN ({EXTRACT_FACT_ORDERS}) USING ({FACT_KEYS})"
)

APPEND_NEW_FACTS = f"""
SELECT * FROM fact_orders
UNION ALL
SELECT i.* FROM ({_INSERTS}) i JOIN dim_products own USING (product_key)
WHERE NOT EXISTS (SELECT * FROM fact_orders f JOIN dim_products p USING (product_key)
                  WHERE f.order_id = i.order_id AND p.product_id = own.product_id)"""

SYNC_CHANGED_MONTHS = f"""
SELECT order_date_key // 100 AS month_key, count(*) FILTER (was_stored) AS rows_before,
       count(*) FILTER (action = 'insert') AS inserted,
       count(*) FILTER (action = 'update') AS updated,
       count(*) FILTER (action = 'delete') AS deleted,
       rows_before + inserted - deleted AS rows_after, inserted + updated + deleted > 0 AS rewritten
FROM ({_ACTIONS}) WHERE was_stored OR action = 'insert' GROUP BY month_key"""

REFRESH_MONTHLY_SUMMARY = f"""
SELECT order_date_key // 100 AS month_key, product_key, count(*) AS facts,
       coalesce(sum(actual_order_quantity), 0)::BIGINT AS quantity,
       coalesce(sum({parts.REVENUE}), 0) AS revenue
FROM ({SYNC_FACT_ORDERS}) GROUP BY ALL"""

FACT_CORRECTION_POSTINGS = with_tables(
    f"""
    SELECT {FACT_KEYS}, old_unit_price AS actual_order_unit_price,
           old_quantity AS actual_order_quantity, -1 AS sign, 19991201 AS load_date
    FROM actions WHERE action IN ('delete', 'update')
    UNION ALL
    SELECT {FACT_KEYS}, new_unit_price, new_quantity, 1, 19991201
    FROM actions WHERE action IN ('insert', 'update')""",
    actions=_ACTIONS,
)

_WITH_NEW_KEYS = f"""
SELECT f.*, coalesce(c.customer_key, f.customer_key) AS new_customer_key,
       coalesce(p.product_key, f.product_key) AS new_product_key,
       new_customer_key <> f.customer_key OR new_product_key <> f.product_key AS moves
FROM fact_orders f
LEFT JOIN dim_customers dc ON dc.customer_key = f.customer_key
LEFT JOIN ({_CUSTOMER_KEYS}) c ON c.customer_id = dc.customer_id
LEFT JOIN dim_products dp ON dp.product_key = f.product_key
LEFT JOIN ({_PRODUCT_KEYS}) p ON p.product_id = dp.product_id"""

REKEY_STALE_FACTS = f"""
SELECT * EXCLUDE (moves), row_number() OVER (
    PARTITION BY order_id, new_customer_key, order_date_key, new_product_key
    ORDER BY moves, product_key DESC, customer_key DESC) > 1 AS quarantined
FROM ({_WITH_NEW_KEYS}) QUALIFY moves"""
