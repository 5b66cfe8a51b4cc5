"""DuckDB reference SQL for the `audits` queries."""

from starkeep.operators.dimension import Dimension
from starkeep.plans.model import DIMENSIONS
from starkeep.queries import sql_parts as parts
from starkeep.queries.sql_parts import FACT_KEYS, with_tables

CHECK_FOREIGN_KEY = f"""
SELECT {FACT_KEYS}, 'dim_dates' AS missing_in
FROM fact_orders ANTI JOIN ({parts.calendar()}) ON date_key = order_date_key
UNION ALL
SELECT {FACT_KEYS}, 'dim_customers' FROM fact_orders ANTI JOIN dim_customers USING (customer_key)
UNION ALL
SELECT {FACT_KEYS}, 'dim_products' FROM fact_orders ANTI JOIN dim_products USING (product_key)"""


def _history_violations_sql(dim: str, spec: Dimension) -> str:
    partition_by = f"PARTITION BY {spec.ids[0]}"
    return f"""
    SELECT '{dim}' AS dimension, {spec.key} AS surrogate_key, unnest([
        CASE WHEN is_current = 1 AND currents > 1 THEN 'several_current' END,
        CASE WHEN (is_current = 1 AND end_date IS NOT NULL)
               OR (is_current <> 1 AND end_date IS NULL) THEN 'flag_mismatch' END,
        CASE WHEN end_date < start_date THEN 'ends_before_start' END,
        CASE WHEN next_start IS NOT NULL AND (end_date IS NULL OR end_date > next_start)
             THEN 'overlap' END,
        CASE WHEN end_date < next_start THEN 'gap' END]) AS problem
    FROM (SELECT *, lead(start_date) OVER ({partition_by} ORDER BY start_date, {spec.key}) AS next_start,
                 count(*) FILTER (is_current = 1) OVER ({partition_by}) AS currents
          FROM {dim})"""


AUDIT_DIMENSION_HISTORY = with_tables(
    "SELECT * FROM checked WHERE problem IS NOT NULL",
    checked=" UNION ALL ".join(
        _history_violations_sql(*dimension) for dimension in DIMENSIONS.items()
    ),
)

AUDIT_SOURCE_KEYS = with_tables(
    """
    SELECT source_table, customer_id, order_id, product_id,
           CASE WHEN null_key THEN 'null_key' WHEN variants > 1 THEN 'conflict' ELSE 'repeat' END
               AS problem, row_count, variants
    FROM grouped WHERE null_key OR row_count > 1""",
    grouped=f"""
    SELECT 'src_customers' AS source_table, customer_id, customer_id IS NULL AS null_key,
           count(*) AS row_count,
           count(DISTINCT [customer_name, customer_city, customer_country]) AS variants
    FROM ({parts.customers()}) GROUP BY customer_id
    UNION ALL BY NAME
    SELECT 'src_order_details' AS source_table, order_id, product_id,
           order_id IS NULL OR product_id IS NULL AS null_key, count(*) AS row_count,
           count(DISTINCT [unit_price, quantity]) AS variants
    FROM src_order_details GROUP BY order_id, product_id""",
)

_LINES_WITH_REASON = """
SELECT l.*, CASE
    WHEN o.order_id IS NULL THEN 'no_order'
    WHEN order_date IS NULL THEN 'no_date'
    WHEN year(order_date) NOT BETWEEN 1990 AND 1999 THEN 'outside_calendar'
    WHEN NOT EXISTS (FROM dim_customers WHERE customer_id = buyer) THEN 'unknown_customer'
    WHEN NOT EXISTS (FROM dim_customers WHERE customer_id = buyer AND is_current = 1)
        THEN 'closed_customer'
    WHEN NOT EXISTS (FROM dim_products p WHERE p.product_id = l.product_id) THEN 'unknown_product'
    WHEN NOT EXISTS (FROM dim_products p WHERE p.product_id = l.product_id AND is_current = 1)
        THEN 'closed_product' END AS reason
FROM src_order_details l
LEFT JOIN (SELECT order_id, order_date, rpad(customer_id, 5, ' ') AS buyer FROM src_orders) o
  ON o.order_id = l.order_id"""

AUDIT_DROPPED_LINES = f"SELECT * FROM ({_LINES_WITH_REASON}) WHERE reason IS NOT NULL"

AUDIT_TRUNCATION = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, {row_id}::VARCHAR AS row_id,
           length({column})::INT AS full_length, left({column}, {width}) AS kept_text,
           substr({column}, {width} + 1) AS lost_text
    FROM {table} WHERE trim(lost_text, ' ') <> ''"""
    for table, row_id, column, width in (
        ("src_categories", "category_id", "category_name", 100),
        ("src_products", "product_id", "product_name", 100),
        ("src_customers", "customer_id", "customer_id", 5),
        ("src_customers", "customer_id", "company_name", 100),
        ("src_customers", "customer_id", "city", 100),
        ("src_customers", "customer_id", "country", 100),
        ("src_orders", "order_id", "customer_id", 5),
    )
)

_SOURCE_COLUMNS = {
    "src_categories": "category_id category_name",
    "src_products": "product_id product_name category_id",
    "src_customers": "customer_id company_name contact_name street city country",
    "src_orders": "order_id customer_id order_date",
    "src_order_details": "order_id product_id unit_price quantity",
}

PROFILE_SOURCE_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count,
           max(length({column}::VARCHAR)::INT) FILTER (typeof({column}) = 'VARCHAR') AS max_length
    FROM {table}"""
    for table, columns in _SOURCE_COLUMNS.items()
    for column in columns.split()
)

RECONCILE_DAILY_TOTALS = with_tables(
    """
    SELECT date_key, coalesce(s.n, 0) AS source_rows,
           coalesce(s.quantity, 0)::BIGINT AS source_quantity,
           coalesce(s.revenue, 0) AS source_revenue, coalesce(f.n, 0) AS fact_rows,
           coalesce(f.quantity, 0)::BIGINT AS fact_quantity, coalesce(f.revenue, 0) AS fact_revenue,
           source_rows = fact_rows AND source_quantity = fact_quantity
               AND source_revenue = fact_revenue AS balanced
    FROM given s FULL JOIN stored f USING (date_key)""",
    given=f"""
    SELECT {parts.date_key("order_date")} AS date_key, count(*) AS n, sum(quantity) AS quantity,
           sum(unit_price::DECIMAL(38,4) * quantity) AS revenue
    FROM (SELECT DISTINCT * FROM src_order_details) JOIN src_orders USING (order_id)
    WHERE order_date IS NOT NULL GROUP BY 1""",
    stored=f"""
    SELECT order_date_key AS date_key, count(*) AS n, sum(actual_order_quantity) AS quantity,
           sum({parts.REVENUE}) AS revenue
    FROM fact_orders GROUP BY 1""",
)
