"""DuckDB reference SQL for the `dimensions` queries."""

from starkeep.plans.model import CUSTOMERS, PRODUCTS
from starkeep.queries import sql_parts as parts
from starkeep.queries.sql_parts import sync_dimension, with_tables

EXTRACT_PRODUCTS = parts.products()
EXTRACT_CUSTOMERS = parts.customers()

_UNAMBIGUOUS_CUSTOMERS = f"""
SELECT * FROM (SELECT DISTINCT * FROM ({EXTRACT_CUSTOMERS}))
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1"""

SYNC_DIM_PRODUCTS = sync_dimension("dim_products", EXTRACT_PRODUCTS, PRODUCTS)

SYNC_DIM_PRODUCTS_KEEP_HISTORY = sync_dimension(
    "dim_products", EXTRACT_PRODUCTS, PRODUCTS, restamp=False
)

SYNC_DIM_PRODUCTS_OVERWRITE = with_tables(
    "SELECT * FROM result",
    corrected=f"""
    SELECT product_key, s.*, start_date, end_date, is_current
    FROM dim_products d JOIN ({EXTRACT_PRODUCTS}) s ON s.product_id = d.product_id
    WHERE is_current = 1
    UNION ALL
    SELECT * FROM dim_products
    WHERE is_current <> 1 OR product_id NOT IN (SELECT product_id FROM ({EXTRACT_PRODUCTS}))""",
    result=sync_dimension(
        "corrected", EXTRACT_PRODUCTS, PRODUCTS, restamp=False, compared=[]
    ),
)

SYNC_DIM_CUSTOMERS = sync_dimension("dim_customers", EXTRACT_CUSTOMERS, CUSTOMERS)

SYNC_DIM_CUSTOMERS_IGNORE_CASE = sync_dimension(
    "dim_customers",
    EXTRACT_CUSTOMERS,
    CUSTOMERS,
    restamp=False,
    compared=[f"lower(rtrim({name}, ' '))" for name in CUSTOMERS.attributes],
)

SYNC_DIM_CUSTOMERS_MIXED = with_tables(
    "SELECT * FROM result",
    renamed=f"""
    SELECT d.* REPLACE (
        if(s.customer_id IS NULL, d.customer_name, s.customer_name) AS customer_name)
    FROM dim_customers d LEFT JOIN ({_UNAMBIGUOUS_CUSTOMERS}) s ON s.customer_id = d.customer_id""",
    result=sync_dimension(
        "renamed",
        EXTRACT_CUSTOMERS,
        CUSTOMERS,
        restamp=False,
        compared=["customer_city", "customer_country"],
    ),
)

ADD_CUSTOMER_ATTRIBUTE = """
SELECT *, (SELECT min(left(contact_name, 100)) FROM src_customers s
           WHERE rpad(s.customer_id, 5, ' ') = d.customer_id AND d.is_current = 1
           HAVING count(DISTINCT left(contact_name, 100)) = 1) AS customer_contact
FROM dim_customers d"""

INFER_MISSING_CUSTOMERS = f"""
SELECT {parts.next_surrogate_key("dim_customers", CUSTOMERS, "customer_id")} AS customer_key, customer_id,
       NULL::VARCHAR AS customer_name, NULL::VARCHAR AS customer_city,
       NULL::VARCHAR AS customer_country, 19991201 AS start_date, NULL::INT AS end_date,
       1 AS is_current, count(*) AS waiting_orders
FROM (SELECT rpad(customer_id, 5, ' ') AS customer_id FROM src_orders WHERE customer_id IS NOT NULL)
WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers)
GROUP BY customer_id"""

FILL_DIM_DATES = parts.calendar()

DATE_SPINE = parts.days(
    "(SELECT least(min(order_date)::DATE, DATE '1990-01-01') FROM src_orders)",
    "(SELECT greatest(max(order_date)::DATE, DATE '1999-12-31') FROM src_orders)",
)

EXTEND_DIM_DATES = parts.calendar(DATE_SPINE)

_CURRENT_PRODUCTS = """
SELECT product_id, product_name, product_category_id, product_category_name
FROM dim_products WHERE is_current = 1"""

EXCEPT_ADDED_OR_CHANGED = f"{EXTRACT_PRODUCTS} EXCEPT {_CURRENT_PRODUCTS}"

EXCEPT_REMOVED = f"{_CURRENT_PRODUCTS} EXCEPT {EXTRACT_PRODUCTS}"

ASSIGN_SURROGATE_KEYS = f"""
SELECT {parts.next_surrogate_key("dim_products", PRODUCTS, "product_id")} AS product_key, *
FROM ({EXCEPT_ADDED_OR_CHANGED})"""

SCD2_EXPIRE_CHANGED = parts.close_versions(
    "dim_products",
    f"product_id IN (SELECT product_id FROM ({EXCEPT_ADDED_OR_CHANGED}))",
    19991201,
)

SCD2_INSERT_VERSIONS = f"""
SELECT * FROM dim_products UNION ALL SELECT *, 19991201, NULL, 1 FROM ({ASSIGN_SURROGATE_KEYS})"""

SCD2_EXPIRE_DELETED = parts.close_versions(
    "dim_products",
    f"product_id IN (SELECT product_id FROM ({EXCEPT_REMOVED}))",
    19991201,
)

PRODUCT_CHANGE_SET = with_tables(
    f"""
    SELECT c.product_id,
           CASE WHEN c.product_id NOT IN (SELECT product_id FROM dim_products) THEN 'insert'
                WHEN d.product_id IS NULL THEN 'return' WHEN s.product_id IS NULL THEN 'delete'
                ELSE 'update' END AS action,
           d.product_key AS old_product_key, d.product_name AS old_name,
           d.product_category_id AS old_category_id, d.product_category_name AS old_category_name,
           s.product_name AS new_name, s.product_category_id AS new_category_id,
           s.product_category_name AS new_category_name
    FROM changed c
    LEFT JOIN latest d ON d.product_id = c.product_id
    LEFT JOIN ({EXTRACT_PRODUCTS}) s ON s.product_id = c.product_id""",
    changed=f"""
    SELECT product_id FROM ({EXCEPT_ADDED_OR_CHANGED})
    UNION SELECT product_id FROM ({EXCEPT_REMOVED})""",
    latest="""
    SELECT * FROM dim_products WHERE is_current = 1
    QUALIFY product_key = max(product_key) OVER (PARTITION BY product_id)""",
)

CUSTOMER_COLUMN_CHANGES = with_tables(
    """
    SELECT *, CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared'
                   WHEN lower(rtrim(old_value, ' ')) = lower(rtrim(new_value, ' ')) THEN 'cosmetic'
                   ELSE 'changed' END AS kind
    FROM compared WHERE old_value IS DISTINCT FROM new_value""",
    given=_UNAMBIGUOUS_CUSTOMERS,
    compared=" UNION ALL ".join(
        f"""
        SELECT customer_key, customer_id, '{name}' AS column_name,
               d.{name} AS old_value, given.{name} AS new_value
        FROM dim_customers d JOIN given USING (customer_id) WHERE is_current = 1"""
        for name in CUSTOMERS.attributes
    ),
)

PRODUCT_CHANGE_IMPACT = with_tables(
    f"""
    SELECT cause, product_category_id, count(DISTINCT product_key) AS versions,
           count(order_id) AS facts, coalesce(sum({parts.REVENUE}), 0) AS revenue
    FROM causes LEFT JOIN fact_orders USING (product_key)
    WHERE cause IS NOT NULL GROUP BY ALL""",
    causes="""
    SELECT product_key, product_category_id,
           CASE WHEN p.product_id IS NULL THEN 'product_gone'
                WHEN c.category_id IS NULL THEN 'category_missing'
                WHEN c.category_id IS DISTINCT FROM product_category_id THEN 'category_moved'
                WHEN left(category_name, 100) IS DISTINCT FROM product_category_name
                    THEN 'category_renamed'
                WHEN left(p.product_name, 100) IS DISTINCT FROM d.product_name
                    THEN 'product_renamed' END AS cause
    FROM dim_products d
    LEFT JOIN src_products p ON p.product_id = d.product_id
    LEFT JOIN src_categories c ON c.category_id = p.category_id
    WHERE is_current = 1""",
)
