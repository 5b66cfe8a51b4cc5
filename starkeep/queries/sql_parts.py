"""DuckDB SQL fragments shared by the expected-result queries."""

from __future__ import annotations

from collections.abc import Sequence

from starkeep.operators.dimension import Dimension
from starkeep.plans.model import CUSTOMERS, PRODUCTS

FACT_KEYS = "order_id, customer_key, order_date_key, product_key"
REVENUE = "actual_order_unit_price::DECIMAL(38,4) * actual_order_quantity"
IN_CALENDAR = "year(order_date) BETWEEN 1990 AND 1999"


def with_tables(select: str, **ctes: str) -> str:
    """Prefix a query with CTEs, each of which may reference the ones before it."""
    definitions = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\n{select}"


def date_key(date_expr: str) -> str:
    return f"strftime({date_expr}, '%Y%m%d')::INT"


def days(
    start_date: str = "DATE '1990-01-01'", end_date: str = "DATE '1999-12-31'"
) -> str:
    return f"SELECT {start_date} + unnest(range({end_date} - {start_date} + 1))::INT AS day"


def calendar(days_query: str = days()) -> str:
    return f"""
    SELECT {date_key("day")} AS date_key, strftime(day, '%A, %m-%d-%Y') AS usa_date_name,
           strftime(day, '%Y%m')::INT AS month_key, strftime(day, '%B - %Y') AS month_name,
           (year(day) * 100 + quarter(day))::INT AS quarter_key,
           'Q' || quarter(day) || ' - ' || year(day) AS quarter_name,
           year(day)::INT AS year_key, year(day)::VARCHAR AS year_name
    FROM ({days_query})"""


def products(table: str = "src_products") -> str:
    return f"""
    SELECT product_id, left(product_name, 100) AS product_name, category_id AS product_category_id,
           left(category_name, 100) AS product_category_name
    FROM {table} JOIN src_categories USING (category_id)"""


def customers(table: str = "src_customers", *extra_columns: str) -> str:
    return f"""
    SELECT rpad(customer_id, 5, ' ') AS customer_id, left(company_name, 100) AS customer_name,
           left(city, 100) AS customer_city, left(country, 100) AS customer_country
           {"".join(f", {column}" for column in extra_columns)}
    FROM {table}"""


def close_versions(dim: str, condition: str, end_date: int | str) -> str:
    """Select all dimension rows, closing the versions that match `condition` on `end_date`."""
    return f"""
    SELECT * REPLACE (CASE WHEN {condition} THEN {end_date} ELSE end_date END AS end_date,
                      CASE WHEN {condition} THEN 0 ELSE is_current END AS is_current)
    FROM {dim}"""


def next_surrogate_key(dim: str, spec: Dimension, order_by: str) -> str:
    max_key = f"(SELECT coalesce(max({spec.key}), 0) FROM {dim})"
    return f"{max_key} + row_number() OVER (ORDER BY {order_by})"


def sync_dimension(
    dim: str,
    source_query: str,
    spec: Dimension,
    load_date: int = 19991201,
    restamp: bool = True,
    compared: Sequence[str] | None = None,
) -> str:
    """Select the dimension after an SCD Type 2 sync with the rows of `source_query`."""
    (business_key,) = spec.ids
    columns = ", ".join(
        [business_key, *(spec.attributes if compared is None else compared)]
    )
    incoming = f"SELECT {columns} FROM given"
    current = f"SELECT {columns} FROM {dim} WHERE is_current = 1"
    is_changed = f"{business_key} IN (SELECT * FROM changed)"
    return with_tables(
        f"""
        {close_versions(dim, is_changed if restamp else f"{is_changed} AND is_current = 1", load_date)}
        UNION ALL
        SELECT {next_surrogate_key(dim, spec, business_key)}, *, {load_date}, NULL, 1 FROM given WHERE {is_changed}""",
        given=f"SELECT DISTINCT * FROM ({source_query}) WHERE {business_key} IS NOT NULL",
        changed=f"""
        SELECT {business_key} FROM (({incoming} EXCEPT {current}) UNION ({current} EXCEPT {incoming}))
        EXCEPT SELECT {business_key} FROM given GROUP BY {business_key} HAVING count(*) > 1""",
    )


def current_keys(dim: str, spec: Dimension) -> str:
    return f"""
    SELECT {spec.ids[0]}, max({spec.key}) AS {spec.key}
    FROM {dim} WHERE is_current = 1 GROUP BY 1"""


def lookup_as_of_order_date(
    dim: str, spec: Dimension, business_key: str, column: str
) -> str:
    """Build a scalar subquery that looks up `column` for a business key as of `order_date_key`."""
    return f"""(
    SELECT v.{column} FROM {dim} v
    WHERE v.{spec.ids[0]} = {business_key} AND v.start_date <= order_date_key
      AND (v.end_date IS NULL OR v.end_date > order_date_key)
    ORDER BY v.start_date DESC, v.{spec.key} DESC LIMIT 1)"""


def keyed_lines(
    lines: str = "src_order_details",
    product_dim: str = "dim_products",
    customer_dim: str = "dim_customers",
    all_versions: bool = False,
    in_calendar: str = IN_CALENDAR,
) -> str:
    """Select order lines as fact rows by looking up their dimension keys."""
    if not all_versions:
        product_dim = f"({current_keys(product_dim, PRODUCTS)})"
        customer_dim = f"({current_keys(customer_dim, CUSTOMERS)})"
    return f"""
    SELECT l.order_id, customer_key, {date_key("order_date")} AS order_date_key, product_key,
           unit_price AS actual_order_unit_price, quantity AS actual_order_quantity
    FROM {lines} l
    JOIN src_orders o ON o.order_id = l.order_id
    JOIN {product_dim} p ON p.product_id = l.product_id
    JOIN {customer_dim} c ON c.customer_id = rpad(o.customer_id, 5, ' ')
    WHERE {in_calendar}"""


def lookup_file_line_keys(
    lines: str,
    product_dim: str = "dim_products",
    customer_dim: str = "dim_customers",
    in_calendar: str = IN_CALENDAR,
) -> str:
    """Select order-file lines as fact rows, retaining `product_id`."""
    return f"""
    SELECT order_id, customer_key, {date_key("order_date")} AS order_date_key, product_key,
           unit_price, quantity, product_id
    FROM {lines} l
    JOIN ({current_keys(product_dim, PRODUCTS)}) USING (product_id)
    JOIN ({current_keys(customer_dim, CUSTOMERS)}) c ON c.customer_id = rpad(l.customer_id, 5, ' ')
    WHERE {in_calendar}"""


def classify_merge_actions(
    facts: str = "fact_orders", lines: str = keyed_lines(), null_safe: bool = False
) -> str:
    """Select the merge action for each key in the fact table or the `lines` query."""
    not_equal_op = "IS DISTINCT FROM" if null_safe else "<>"
    return with_tables(
        f"""
        SELECT {FACT_KEYS},
               CASE WHEN variants > 1 THEN 'conflict' WHEN f.order_id IS NULL THEN 'insert'
                    WHEN variants IS NULL THEN 'delete'
                    WHEN price {not_equal_op} actual_order_unit_price
                      OR quantity {not_equal_op} actual_order_quantity THEN 'update'
                    ELSE 'unchanged' END AS action,
               actual_order_unit_price AS old_unit_price, actual_order_quantity AS old_quantity,
               CASE WHEN variants = 1 THEN price END AS new_unit_price,
               CASE WHEN variants = 1 THEN quantity END AS new_quantity,
               f.order_id IS NOT NULL AS was_stored
        FROM {facts} f FULL JOIN per_key USING ({FACT_KEYS})""",
        per_key=f"""
        SELECT {FACT_KEYS}, count(*) AS variants, min(actual_order_unit_price) AS price,
               min(actual_order_quantity) AS quantity
        FROM (SELECT DISTINCT * FROM ({lines})) GROUP BY ALL""",
    )


def merged(actions: str = classify_merge_actions(), *extra_columns: str) -> str:
    """Select the fact table after applying the actions from `classify_merge_actions`."""
    is_upsert = "action IN ('insert', 'update')"
    return f"""
    SELECT {FACT_KEYS},
           if({is_upsert}, new_unit_price, old_unit_price) AS actual_order_unit_price,
           if({is_upsert}, new_quantity, old_quantity) AS actual_order_quantity
           {"".join(f", {column}" for column in extra_columns)}
    FROM ({actions}) WHERE action = 'insert' OR (was_stored AND action <> 'delete')"""


def latest_changes(change_log: str, keys: str) -> str:
    return f"""
    SELECT * FROM {change_log}
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY changed_at DESC, change_id DESC) = 1"""


def apply_change_log(table: str, change_log: str, keys: str, value_columns: str) -> str:
    """Select the table after applying a change log, adding `last_change_id`."""
    return f"""
    SELECT {keys}, {value_columns}, NULL::BIGINT AS last_change_id
    FROM {table} ANTI JOIN {change_log} USING ({keys})
    UNION ALL
    SELECT {keys}, {value_columns}, change_id FROM ({latest_changes(change_log, keys)}) WHERE op <> 'D'"""


def exclude_facts_for_lines(
    lines: str, facts: str = "fact_orders", product_dim: str = "dim_products"
) -> str:
    """Select the facts with no matching order and product in the `lines` table."""
    return f"""
    SELECT * FROM {facts} f WHERE NOT EXISTS (
        SELECT * FROM {lines} l JOIN {product_dim} p USING (product_id)
        WHERE l.order_id = f.order_id AND p.product_key = f.product_key)"""


def apply_line_changes(
    facts: str = "fact_orders", in_calendar: str = IN_CALENDAR
) -> str:
    """Select the fact table after applying the order-line change log."""
    new_facts = keyed_lines("upserts", in_calendar=in_calendar)
    return with_tables(
        f"{exclude_facts_for_lines('latest', facts)} UNION ALL {new_facts}",
        latest=latest_changes("order_detail_changes", "order_id, product_id"),
        upserts="SELECT * FROM latest WHERE op <> 'D'",
    )


def upsert_keyed_lines(
    lines: str, facts: str = "fact_orders", dim: str = "dim_products"
) -> str:
    """Select the fact table after upserting `lines`, which has the `lookup_file_line_keys` schema."""
    new_facts = f"SELECT * EXCLUDE (product_id) FROM {lines}"
    return f"{exclude_facts_for_lines(lines, facts, dim)} UNION ALL {new_facts}"


def parse_number(text: str, pattern: str, data_type: str) -> str:
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS {data_type}), NULL)"


def parse_money(text: str) -> str:
    return parse_number(text, r"-?[0-9]+(\.[0-9]+)?", "DECIMAL(19,4)")


def parse_date(text: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
          AND right({text}, 4) <> '0000' THEN try_strptime({text}, '%m/%d/%Y')::DATE END"""


def field(position: int) -> str:
    return f"trim(string_split(raw_line, ',')[{position}], ' ')"


# Order-file lines with typed fields or a reject reason. Null, blank and header lines are skipped.
PARSED_LINES = with_tables(
    """
    SELECT * EXCLUDE (raw_line) FROM parsed WHERE reject_reason IS NULL
    UNION ALL BY NAME
    SELECT line_id, file_name, reject_reason FROM parsed WHERE reject_reason IS NOT NULL""",
    typed=f"""
    SELECT line_id, file_name, raw_line,
           {parse_number(field(1), "[0-9]+", "BIGINT")} AS order_id,
           {field(2)} AS customer_id, {parse_date(field(3))} AS order_date,
           {parse_number(field(4), "[0-9]+", "BIGINT")} AS product_id,
           {parse_money(field(5))} AS unit_price,
           {parse_number(field(6), "-?[0-9]+", "INT")} AS quantity
    FROM order_exports
    WHERE trim(raw_line, ' ') <> '' AND NOT starts_with(raw_line, 'order_id,')""",
    parsed=f"""
    SELECT *, CASE WHEN len(string_split(raw_line, ',')) <> 6 THEN 'field_count'
                   WHEN order_id IS NULL THEN 'order_id' WHEN customer_id = '' THEN 'customer_id'
                   WHEN order_date IS NULL THEN 'order_date'
                   WHEN product_id IS NULL THEN 'product_id'
                   WHEN unit_price IS NULL AND {field(5)} <> '' THEN 'unit_price'
                   WHEN quantity IS NULL AND {field(6)} <> '' THEN 'quantity' END AS reject_reason
    FROM typed""",
)
ACCEPTED_LINES = f"SELECT * FROM ({PARSED_LINES}) WHERE reject_reason IS NULL"
LATEST_FILE_LINES = f"""
SELECT * FROM ({ACCEPTED_LINES})
QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id, product_id)"""

# CTEs for `with_tables`: both dimensions and the fact table after loading the extract.
LOAD_CTES = {
    "loaded_products": sync_dimension("dim_products", products(), PRODUCTS),
    "loaded_customers": sync_dimension("dim_customers", customers(), CUSTOMERS),
    "fact_actions": classify_merge_actions(
        lines=keyed_lines(
            product_dim="loaded_products", customer_dim="loaded_customers"
        )
    ),
    "loaded_facts": merged("SELECT * FROM fact_actions"),
}

# The dimensions after a second load, with the feeds applied to the source. Must follow `LOAD_CTES`.
CATCH_UP_CTES = {
    "later_products": apply_change_log(
        "src_products", "product_changes", "product_id", "product_name, category_id"
    ),
    "later_customers": """
    SELECT * FROM customer_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshots)""",
    "final_products": sync_dimension(
        "loaded_products", products("later_products"), PRODUCTS, 20000101
    ),
    "final_customers": sync_dimension(
        "loaded_customers", customers("later_customers"), CUSTOMERS, 20000101
    ),
}

CALENDAR_STATUS = f"""
CASE WHEN EXISTS (SELECT * FROM fact_orders ANTI JOIN ({calendar()}) ON order_date_key = date_key)
     THEN -1 ELSE 1 END"""
