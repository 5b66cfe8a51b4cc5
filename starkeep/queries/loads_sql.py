"""DuckDB reference SQL for the queries in `loads`."""

from starkeep.operators.dimension import Dimension
from starkeep.plans.model import CUSTOMERS, PRODUCTS
from starkeep.queries import sql_parts as parts
from starkeep.queries.sql_parts import LOAD_CTES, with_tables


def _with_versions(facts: str, customers: str, products: str) -> str:
    return f"""
    SELECT f.*, customer_id, c.start_date AS customer_start_date,
           product_id, p.start_date AS product_start_date
    FROM {facts} f
    LEFT JOIN {customers} c USING (customer_key) LEFT JOIN {products} p USING (product_key)"""


def _quarterly_sales(stage: str, facts: str, customers: str, products: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, quarter_name, customer_country, product_category_name,
           count(*) AS facts, count(DISTINCT customer_id) AS buyers,
           coalesce(sum(actual_order_quantity), 0)::BIGINT AS quantity,
           coalesce(sum({parts.REVENUE}), 0) AS revenue
    FROM {facts} JOIN ({parts.calendar()}) ON date_key = order_date_key
    JOIN {customers} USING (customer_key) JOIN {products} USING (product_key) GROUP BY 2, 3, 4"""


def _dimension_change_counts(
    dim: str, step: int, source_sql: str, spec: Dimension
) -> str:
    (business_key,) = spec.ids
    variants = f"list(DISTINCT struct_pack({', '.join(spec.attributes)}))"
    return f"""
    SELECT '{dim}' AS object, {step} AS step, 1 AS status,
           count(*) FILTER (len(given) = 1 AND held IS NULL) AS inserted,
           count(*) FILTER (len(given) = 1 AND held IS NOT NULL
                            AND held IS DISTINCT FROM given) AS updated,
           count(*) FILTER (given IS NULL) AS deleted,
           count(*) FILTER (len(given) = 1 AND held IS NOT DISTINCT FROM given) AS unchanged,
           count(*) FILTER (len(given) > 1) AS quarantined
    FROM (SELECT {business_key}, {variants} AS given
          FROM ({source_sql}) WHERE {business_key} IS NOT NULL GROUP BY 1)
    FULL JOIN (SELECT {business_key}, {variants} AS held FROM {dim} WHERE is_current = 1 GROUP BY 1)
    USING ({business_key})"""


SYNC_WAREHOUSE = with_tables(
    _with_versions("loaded_facts", "loaded_customers", "loaded_products"), **LOAD_CTES
)

LOAD_CASELESS_CUSTOMER_IDS = with_tables(
    _with_versions("final_facts", "spelled_customers", "loaded_products"),
    loaded_products=LOAD_CTES["loaded_products"],
    lower_dim="SELECT * REPLACE (lower(customer_id) AS customer_id) FROM dim_customers",
    spellings=f"""
    SELECT lower(customer_id) AS lower_id, min(customer_id) AS least_id
    FROM ({parts.customers()}) GROUP BY 1""",
    lower_customers=parts.sync_dimension(
        "lower_dim",
        f"SELECT * REPLACE (lower(customer_id) AS customer_id) FROM ({parts.customers()})",
        CUSTOMERS,
    ),
    spelled_customers="""
    SELECT customer_key, coalesce(stored.customer_id, least_id) AS customer_id, c.start_date
    FROM lower_customers c
    LEFT JOIN dim_customers stored USING (customer_key)
    LEFT JOIN spellings ON lower_id = c.customer_id""",
    as_ordered="""
    SELECT buyer AS customer_id, customer_key, is_current
    FROM (SELECT DISTINCT rpad(customer_id, 5, ' ') AS buyer FROM src_orders)
    JOIN lower_customers ON customer_id = lower(buyer)""",
    final_facts=parts.merged(
        parts.classify_merge_actions(
            lines=parts.keyed_lines(
                product_dim="loaded_products", customer_dim="as_ordered"
            )
        )
    ),
)

QUERY_WAREHOUSE_BY_NAME = with_tables(
    f"""
    {_quarterly_sales("before", "fact_orders", "dim_customers", "dim_products")}
    UNION ALL {_quarterly_sales("after", "loaded_facts", "loaded_customers", "loaded_products")}""",
    **LOAD_CTES,
)

LOAD_EMPTY_WAREHOUSE = with_tables(
    f"""
    SELECT f.*, customer_id, customer_name, product_id, product_name, product_category_name
    FROM ({parts.keyed_lines("single_lines", "first_products", "first_customers")}) f
    JOIN first_customers USING (customer_key) JOIN first_products USING (product_key)""",
    first_products=f"""
    SELECT row_number() OVER (ORDER BY product_id) AS product_key, *, 1 AS is_current
    FROM ({parts.products()})""",
    single_customers=f"""
    SELECT * FROM (SELECT DISTINCT * FROM ({parts.customers()}) WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1""",
    first_customers="""
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, *, 1 AS is_current
    FROM single_customers""",
    single_lines="""
    SELECT * FROM (SELECT DISTINCT * FROM src_order_details)
    QUALIFY count(*) OVER (PARTITION BY order_id, product_id) = 1""",
)

LOAD_REPORT = with_tables(
    f"""
    {_dimension_change_counts("dim_products", 1, parts.products(), PRODUCTS)}
    UNION ALL {_dimension_change_counts("dim_customers", 2, parts.customers(), CUSTOMERS)}
    UNION ALL SELECT 'dim_dates', 3, {parts.CALENDAR_STATUS}, 3652, 0, 0, 0, 0
    UNION ALL
    SELECT 'fact_orders', 4, 1, count(*) FILTER (action = 'insert'),
           count(*) FILTER (action = 'update'), count(*) FILTER (action = 'delete'),
           count(*) FILTER (action = 'unchanged'), count(*) FILTER (action = 'conflict')
    FROM fact_actions""",
    **LOAD_CTES,
)

_VERSION_COUNTS = """
count(*) AS row_count, count(*) FILTER (is_current = 1) AS current_rows,
count(*) FILTER (start_date = 19991201) AS opened_rows,
count(*) FILTER (end_date = 19991201) AS closed_rows, NULL::BIGINT AS total_quantity"""

RESUME_STOPPED_LOAD = with_tables(
    f"""
    SELECT 'dim_products' AS object, {_VERSION_COUNTS} FROM loaded_products
    UNION ALL SELECT 'dim_customers', {_VERSION_COUNTS} FROM loaded_customers
    UNION ALL SELECT 'dim_dates', 3652, NULL, NULL, NULL, NULL
    UNION ALL
    SELECT 'fact_orders', count(*), NULL, NULL, NULL,
           coalesce(sum(actual_order_quantity), 0)::BIGINT
    FROM loaded_facts""",
    **LOAD_CTES,
)

CATCH_UP_WAREHOUSE = with_tables(
    _with_versions("final_facts", "final_customers", "final_products"),
    **LOAD_CTES,
    **parts.CATCH_UP_CTES,
    later_lines=parts.apply_change_log(
        "src_order_details",
        "order_detail_changes",
        "order_id, product_id",
        "unit_price, quantity",
    ),
    final_facts=parts.merged(
        parts.classify_merge_actions(
            "loaded_facts",
            parts.keyed_lines("later_lines", "final_products", "final_customers"),
        )
    ),
)

EXPORT_WAREHOUSE = f"""
SELECT f.*, customer_id, customer_name, customer_city, customer_country,
       product_id, product_name, product_category_id, product_category_name, usa_date_name
FROM fact_orders f
LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products USING (product_key)
LEFT JOIN ({parts.calendar()}) ON date_key = order_date_key"""
