"""Expected results for `reports`, as DuckDB SQL."""

from starkeep.plans.model import CUSTOMERS
from starkeep.queries import sql_parts as parts
from starkeep.queries.sql_parts import with_tables

_DATED_FACTS = f"""
SELECT *, {parts.REVENUE} AS amount
FROM fact_orders JOIN ({parts.calendar()}) ON date_key = order_date_key"""

_SALES = f"SELECT * FROM ({_DATED_FACTS}) JOIN dim_products USING (product_key)"

_PERIODS = {
    "month": "month_key",
    "quarter": "quarter_key",
    "year": "year_key",
    "all": "0",
}

REVENUE_CALENDAR_ROLLUP = with_tables(
    " UNION ALL ".join(f"""
        SELECT product_category_id, '{level}' AS level, {period} AS period_key, count(*) AS facts,
               count(DISTINCT order_id) AS order_count,
               coalesce(sum(actual_order_quantity), 0)::BIGINT AS quantity,
               coalesce(sum(amount), 0) AS revenue
        FROM sales GROUP BY ALL""" for level, period in _PERIODS.items()),
    sales=_SALES,
)

TOP_PRODUCTS_PER_QUARTER = with_tables(
    """
    SELECT quarter_key, product_category_id,
           row_number() OVER (PARTITION BY quarter_key, product_category_id
                              ORDER BY revenue DESC, product_id)::INT AS place,
           product_id, product_name, revenue
    FROM totals JOIN names USING (product_id) QUALIFY place <= 10""",
    totals=f"""
    SELECT quarter_key, product_category_id, product_id, coalesce(sum(amount), 0) AS revenue
    FROM ({_SALES}) GROUP BY ALL""",
    names="""
    SELECT product_id, last(product_name ORDER BY product_key) AS product_name
    FROM dim_products GROUP BY product_id""",
)

_COUNTRY_AT_ORDER_DATE = parts.lookup_as_of_order_date(
    "dim_customers", CUSTOMERS, "own.customer_id", "customer_country"
)

REVENUE_COUNTRY_THEN_AND_NOW = with_tables(
    """
    SELECT year_key, country_then, country_now, count(*) AS facts,
           coalesce(sum(amount), 0) AS revenue
    FROM placed GROUP BY ALL""",
    placed=f"""
    SELECT year_key, amount, {_COUNTRY_AT_ORDER_DATE} AS country_then,
           (SELECT v.customer_country FROM dim_customers v
            WHERE v.customer_id = own.customer_id AND v.is_current = 1
            ORDER BY v.customer_key DESC LIMIT 1) AS country_now
    FROM ({_DATED_FACTS}) JOIN dim_customers own USING (customer_key)""",
)

DAILY_REVENUE_SERIES = with_tables(
    """
    SELECT product_category_id, date_key, revenue,
           sum(revenue) OVER (PARTITION BY product_category_id ORDER BY date_key ROWS 27 PRECEDING)
               AS revenue_28_days,
           sum(revenue) OVER (PARTITION BY product_category_id, date_key // 10000 ORDER BY date_key)
               AS revenue_year_to_date
    FROM daily""",
    sales=_SALES,
    daily=f"""
    SELECT product_category_id, date_key, sum(amount) AS revenue
    FROM (SELECT product_category_id, date_key, amount FROM sales
          UNION ALL
          SELECT product_category_id, date_key, 0
          FROM (SELECT DISTINCT product_category_id FROM sales), ({parts.calendar()}))
    GROUP BY ALL""",
)

MONTH_END_CUSTOMER_COUNTS = with_tables(
    "SELECT month_key, customer_country, count(*) AS customers FROM holding GROUP BY ALL",
    month_ends=f"SELECT month_key, max(date_key) AS day FROM ({parts.calendar()}) GROUP BY 1",
    holding="""
    SELECT month_key, customer_country
    FROM month_ends JOIN dim_customers ON start_date <= day AND (end_date IS NULL OR end_date > day)
    QUALIFY row_number() OVER (PARTITION BY month_key, customer_id
                               ORDER BY start_date DESC, customer_key DESC) = 1""",
)
