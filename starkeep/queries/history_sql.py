"""DuckDB reference SQL for the queries in `history`."""

from starkeep.queries.sql_parts import with_tables

_PRODUCT_VERSION_WINDOW = "PARTITION BY product_id ORDER BY start_date, product_key"
_PRODUCT_VALUES = (
    "struct_pack(product_name, product_category_id, product_category_name)"
)

ORDER_BY_KEY = """
SELECT row_number() OVER (ORDER BY product_id, product_key) AS row_position, *
FROM dim_products ORDER BY row_position"""

CUSTOMERS_AS_OF_DATE = """
SELECT * FROM dim_customers
WHERE start_date <= 19980630 AND (end_date IS NULL OR end_date > 19980630)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, customer_key DESC) = 1
"""

REPAIR_END_DATES = with_tables(
    """
    SELECT * EXCLUDE (next_start, new_end, new_flag)
             REPLACE (new_end AS end_date, new_flag AS is_current),
           new_end IS DISTINCT FROM v.end_date OR new_flag <> v.is_current AS repaired
    FROM versions v""",
    versions=f"""
    SELECT *, lead(start_date) OVER ({_PRODUCT_VERSION_WINDOW}) AS next_start,
           least(end_date, next_start) AS new_end, if(next_start IS NULL, is_current, 0) AS new_flag
    FROM dim_products""",
)

_VERSION_ISLANDS = with_tables(
    f"SELECT *, sum((NOT continues)::INT) OVER ({_PRODUCT_VERSION_WINDOW}) AS chain FROM compared",
    compared=f"""
    SELECT *, lag({_PRODUCT_VALUES}) OVER ({_PRODUCT_VERSION_WINDOW}) IS NOT DISTINCT FROM {_PRODUCT_VALUES}
              AND coalesce(lag(end_date) OVER ({_PRODUCT_VERSION_WINDOW}) >= start_date, true) AS continues
    FROM dim_products""",
)

COLLAPSE_REPEATED_VERSIONS = f"""
SELECT first(product_key ORDER BY start_date, product_key) AS product_key,
       product_id, product_name, product_category_id, product_category_name,
       min(start_date) AS start_date,
       last(end_date ORDER BY start_date, product_key) AS end_date,
       last(is_current ORDER BY start_date, product_key) AS is_current, count(*) AS versions
FROM ({_VERSION_ISLANDS})
GROUP BY product_id, chain, product_name, product_category_id, product_category_name"""

REKEY_COLLAPSED_FACTS = with_tables(
    """
    SELECT f.* REPLACE (coalesce(survivor, f.product_key) AS product_key)
    FROM fact_orders f LEFT JOIN survivors s ON s.product_key = f.product_key
    QUALIFY row_number() OVER (
        PARTITION BY order_id, customer_key, order_date_key, coalesce(survivor, f.product_key)
        ORDER BY survivor <> f.product_key, f.product_key DESC) = 1""",
    survivors=f"""
    SELECT product_key, first(product_key) OVER (
               PARTITION BY product_id, chain ORDER BY start_date, product_key) AS survivor
    FROM ({_VERSION_ISLANDS})""",
)

ROLL_BACK_DIMENSION = """
SELECT * EXCLUDE (next_start) REPLACE (
           if(end_date > 19990630, next_start, end_date) AS end_date,
           if(end_date > 19990630 AND next_start IS NULL, 1, is_current) AS is_current)
FROM (SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, customer_key)
                    AS next_start
      FROM dim_customers WHERE start_date <= 19990630)"""

ARCHIVE_UNUSED_VERSIONS = """
SELECT * FROM dim_products
WHERE is_current = 0 AND end_date < 19990101
  AND product_key NOT IN (SELECT product_key FROM fact_orders)"""
