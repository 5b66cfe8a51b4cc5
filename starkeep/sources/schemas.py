"""Explicit schemas for the order database, its feeds and the warehouse. No schema is inferred."""

from starkeep.functions.numbers import MONEY_TYPE

_SCD_COLUMNS = "start_date int, end_date int, is_current int"
_CHANGE_LOG_COLUMNS = (
    "change_id bigint, changed_at timestamp_ntz, arrived_at timestamp_ntz, op string"
)
_PRODUCT_COLUMNS = "product_id bigint, product_name string, category_id bigint"
_ORDER_LINE_COLUMNS = (
    f"order_id bigint, product_id bigint, unit_price {MONEY_TYPE}, quantity int"
)
_ORDER_EXPORT_COLUMNS = (
    "order_id bigint, customer_id string, order_date date, product_id bigint, "
    f"unit_price {MONEY_TYPE}, quantity int"
)
_DIMENSION_KEY_COLUMNS = "customer_key bigint, order_date_key int, product_key bigint"

EXTRACT_SCHEMAS = {
    "src_categories": "category_id bigint, category_name string",
    "src_products": _PRODUCT_COLUMNS,
    "src_customers": (
        "customer_id string, company_name string, contact_name string, street string, "
        "city string, country string"
    ),
    "src_orders": "order_id bigint, customer_id string, order_date timestamp_ntz",
    "src_order_details": _ORDER_LINE_COLUMNS,
}

FEED_SCHEMAS = {
    "customer_snapshots": (
        "snapshot_date date, customer_id string, company_name string, city string, country string"
    ),
    "product_changes": f"{_CHANGE_LOG_COLUMNS}, {_PRODUCT_COLUMNS}",
    "order_detail_changes": f"{_CHANGE_LOG_COLUMNS}, {_ORDER_LINE_COLUMNS}",
    "order_exports": "line_id bigint, file_name string, raw_line string",
}

WAREHOUSE_SCHEMAS = {
    "dim_products": (
        "product_key bigint, product_id bigint, product_name string, "
        f"product_category_id bigint, product_category_name string, {_SCD_COLUMNS}"
    ),
    "dim_customers": (
        "customer_key bigint, customer_id string, customer_name string, customer_city string, "
        f"customer_country string, {_SCD_COLUMNS}"
    ),
    "dim_dates": (
        "date_key int, usa_date_name string, month_key int, month_name string, "
        "quarter_key int, quarter_name string, year_key int, year_name string"
    ),
    "fact_orders": (
        "order_id bigint, customer_key bigint, order_date_key int, product_key bigint, "
        f"actual_order_unit_price {MONEY_TYPE}, actual_order_quantity int"
    ),
}

STREAM_OUTPUT_SCHEMAS = {
    "product_history": WAREHOUSE_SCHEMAS["dim_products"],
    "waiting_lines": _ORDER_LINE_COLUMNS,
    "staged_lines": f"{_ORDER_LINE_COLUMNS}, customer_id string, order_date_key int",
    "distinct_lines": _ORDER_EXPORT_COLUMNS,
    "change_counts": (
        "hour_start timestamp_ntz, changes bigint, inserts bigint, updates bigint, "
        "deletes bigint, late_changes bigint"
    ),
}

LOAD_LOG_SCHEMA = (
    "load_id string, load_date int, attempt int, object string, step int, status int, "
    "message string, error string, inserted bigint, updated bigint, deleted bigint, "
    "unchanged bigint, quarantined bigint"
)

CONTROL_TABLE_SCHEMAS = {
    "load_log": LOAD_LOG_SCHEMA,
    "applied_product_changes": "product_id bigint, changed_at timestamp_ntz, change_id bigint",
    "lines_from_files": "order_id bigint, product_id bigint",
    "quarantine/unkeyed_changes": (
        f"change_id bigint, changed_at timestamp_ntz, op string, {_ORDER_LINE_COLUMNS}, {_DIMENSION_KEY_COLUMNS}"
    ),
    "quarantine/unkeyed_lines": (
        f"line_id bigint, file_name string, {_ORDER_EXPORT_COLUMNS}, {_DIMENSION_KEY_COLUMNS}"
    ),
}

SCHEMAS = {
    **EXTRACT_SCHEMAS,
    **FEED_SCHEMAS,
    **WAREHOUSE_SCHEMAS,
    **STREAM_OUTPUT_SCHEMAS,
    **CONTROL_TABLE_SCHEMAS,
}
