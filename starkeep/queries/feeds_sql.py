"""DuckDB reference SQL for the queries in `feeds`."""

from starkeep.operators.dimension import Dimension
from starkeep.plans.model import CUSTOMERS, PRODUCTS
from starkeep.queries import sql_parts as parts
from starkeep.queries.dimensions_sql import EXTEND_DIM_DATES
from starkeep.queries.sql_parts import with_tables


def apply_scd2_states(dim: str, states_sql: str, spec: Dimension, order_by: str) -> str:
    """Build SQL that applies the rows of `states_sql` to a dimension as SCD Type 2 changes.

    Each row has a business key, a `day` and a `state`, which is null if the member is absent.
    """
    (business_key,) = spec.ids
    window_spec = f"PARTITION BY {business_key} ORDER BY {order_by}"
    first_change_date = f"(SELECT arg_min(day, place) FROM turns t WHERE t.{business_key} = d.{business_key})"
    return with_tables(
        f"""
        {parts.close_versions("stored d", f"is_current = 1 AND {first_change_date} IS NOT NULL", first_change_date)}
        UNION ALL
        SELECT {parts.next_surrogate_key("stored", spec, f"{order_by}, {business_key}")}, {business_key}, state.*,
               day, next_day, (next_day IS NULL)::INT
        FROM turns WHERE state IS NOT NULL""",
        stored=f"SELECT * FROM {dim}",
        # Two variants are enough to detect conflicting current versions of a business key.
        held=f"""
        SELECT {business_key}, list(DISTINCT struct_pack({", ".join(spec.attributes)}))[:2] AS variants
        FROM stored WHERE is_current = 1 GROUP BY 1""",
        compared=f"""
        SELECT s.*, row_number() OVER ({window_spec}) AS place,
               coalesce(lag([state]) OVER ({window_spec}), variants, [NULL]) AS earlier
        FROM ({states_sql}) s LEFT JOIN held USING ({business_key})""",
        turns=f"""
        SELECT *, lead(day) OVER ({window_spec}) AS next_day
        FROM compared WHERE earlier IS DISTINCT FROM [state]""",
    )


def apply_snapshots(dim: str, snapshots: str = "customer_snapshots") -> str:
    """Build SQL that syncs a customer dimension from each ID's state on every snapshot date."""
    date_expr = f"{parts.date_key('snapshot_date')} AS day"
    states_sql = with_tables(
        """
        SELECT customer_id, day, variants[1] AS state
        FROM (SELECT * FROM ids, (SELECT DISTINCT day FROM given))
        LEFT JOIN seen USING (customer_id, day)
        WHERE customer_id IS NOT NULL AND coalesce(len(variants), 0) <= 1""",
        given=parts.customers(snapshots, date_expr),
        ids=f"SELECT customer_id FROM given UNION SELECT customer_id FROM {dim}",
        seen="""
        SELECT customer_id, day,
               list(DISTINCT struct_pack(customer_name, customer_city, customer_country))
                   AS variants
        FROM given GROUP BY ALL""",
    )
    return apply_scd2_states(dim, states_sql, CUSTOMERS, "day")


# Deduplicated product change events, each with the resulting product state.
PRODUCT_STATES = f"""
SELECT DISTINCT product_id, changed_at, change_id, {parts.date_key("changed_at")} AS day,
       CASE WHEN op <> 'D' AND c.category_id IS NOT NULL THEN struct_pack(
           product_name := left(product_name, 100), product_category_id := c.category_id,
           product_category_name := left(category_name, 100)) END AS state
FROM product_changes p LEFT JOIN src_categories c ON c.category_id = p.category_id"""

_EMPTY_DIM_CUSTOMERS = "(SELECT * FROM dim_customers WHERE false)"

REPLAY_CUSTOMER_SNAPSHOTS = apply_snapshots(_EMPTY_DIM_CUSTOMERS)

SPLICE_LATE_SNAPSHOT = with_tables(
    f"""
    SELECT f.* REPLACE (e.customer_key AS customer_key),
           if(e.end_date IS DISTINCT FROM f.end_date, 'redated', 'kept') AS effect
    FROM final f JOIN early e USING (customer_id, start_date)
    UNION ALL
    SELECT {parts.next_surrogate_key("early", CUSTOMERS, "start_date, customer_id")},
           * EXCLUDE (customer_key), 'added'
    FROM final ANTI JOIN early USING (customer_id, start_date)""",
    on_time="""
    SELECT * FROM customer_snapshots
    QUALIFY dense_rank() OVER (ORDER BY snapshot_date DESC) <> 2""",
    early=apply_snapshots(_EMPTY_DIM_CUSTOMERS, "on_time"),
    final=REPLAY_CUSTOMER_SNAPSHOTS,
)

GUARD_PARTIAL_SNAPSHOTS = """
WITH RECURSIVE members AS (
    SELECT DISTINCT snapshot_date, rpad(customer_id, 5, ' ') AS id FROM customer_snapshots),
sizes AS (
    SELECT snapshot_date, count(id) AS ids, row_number() OVER (ORDER BY snapshot_date) AS place
    FROM members GROUP BY snapshot_date),
shared AS (
    SELECT a.snapshot_date AS earlier, b.snapshot_date AS later, count(*) AS common
    FROM members a JOIN members b USING (id) GROUP BY ALL),
assessed AS (
    SELECT snapshot_date, NULL::DATE AS baseline_date, ids, 0::BIGINT AS missing_ids,
           ids AS new_ids, true AS accepted, place
    FROM sizes WHERE place = 1
    UNION ALL
    SELECT s.snapshot_date, b.snapshot_date, s.ids, b.ids - coalesce(common, 0),
           s.ids - coalesce(common, 0), (b.ids - coalesce(common, 0)) * 5 <= b.ids, s.place
    FROM assessed j
    JOIN sizes s ON s.place = j.place + 1
    JOIN sizes b ON b.snapshot_date = if(j.accepted, j.snapshot_date, j.baseline_date)
    LEFT JOIN shared ON earlier = b.snapshot_date AND later = s.snapshot_date)
SELECT * EXCLUDE (place) FROM assessed"""

APPLY_PRODUCT_CHANGES = apply_scd2_states(
    "dim_products", PRODUCT_STATES, PRODUCTS, "changed_at, change_id"
)

APPLY_ORDER_DETAIL_CHANGES = parts.apply_change_log(
    "src_order_details",
    "order_detail_changes",
    "order_id, product_id",
    "unit_price, quantity",
)

INGEST_ORDER_EXPORTS = parts.PARSED_LINES

EXPORT_FILE_REPORT = with_tables(
    """
    SELECT file_name, count(*) AS line_count, count(*) FILTER (fate IS NULL) AS skipped,
           count(*) FILTER (fate = 'rejected') AS rejected,
           count(*) FILTER (fate = 'resent') AS resent, count(*) FILTER (fate = 'fresh') AS fresh,
           coalesce(sum(revenue) FILTER (fate = 'fresh'), 0) AS fresh_revenue
    FROM order_exports LEFT JOIN fates USING (line_id) GROUP BY file_name""",
    fates=f"""
    SELECT line_id, unit_price::DECIMAL(38,4) * quantity AS revenue,
           CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
                WHEN line_id > min(line_id) OVER (
                    PARTITION BY order_id, customer_id, order_date, product_id, unit_price, quantity
                ) THEN 'resent' ELSE 'fresh' END AS fate
    FROM ({parts.PARSED_LINES})""",
)

UPSERT_EXPORT_FACTS = with_tables(
    parts.upsert_keyed_lines("keyed"),
    last_lines=parts.LATEST_FILE_LINES,
    keyed=parts.lookup_file_line_keys("last_lines"),
)

# Facts affected by the change log are recomputed for every arrival date.
KEEP_FACT_HISTORY = with_tables(
    f"""
    SELECT *, 0 AS known_from, NULL::INT AS known_to FROM untouched
    UNION ALL
    SELECT {parts.FACT_KEYS}, actual_order_unit_price, actual_order_quantity,
           min(day), last(next_day ORDER BY day)
    FROM runs GROUP BY {parts.FACT_KEYS}, actual_order_unit_price, actual_order_quantity, run""",
    log=f"SELECT *, {parts.date_key('arrived_at')} AS arrival FROM order_detail_changes",
    days="""
    SELECT day, lead(day) OVER (ORDER BY day) AS next_day, rank() OVER (ORDER BY day) AS step
    FROM (SELECT 0 AS day UNION SELECT arrival FROM log)""",
    untouched=parts.exclude_facts_for_lines("log"),
    newest=parts.latest_changes(
        "log JOIN days ON arrival <= day", "order_id, product_id, day"
    ),
    known=f"""
    SELECT f.*, day FROM fact_orders f JOIN dim_products USING (product_key)
    JOIN (SELECT order_id, product_id, min(arrival) AS first_arrival FROM log GROUP BY ALL)
    USING (order_id, product_id)
    JOIN days ON day < first_arrival
    UNION ALL
    SELECT order_id, customer_key, {parts.date_key("order_date")}, product_key,
           unit_price, quantity, day
    FROM newest JOIN src_orders o USING (order_id)
    JOIN ({parts.current_keys("dim_products", PRODUCTS)}) USING (product_id)
    JOIN ({parts.current_keys("dim_customers", CUSTOMERS)}) c
      ON c.customer_id = rpad(o.customer_id, 5, ' ')
    WHERE op <> 'D' AND {parts.IN_CALENDAR}""",
    runs=f"""
    SELECT *, step - row_number() OVER (
        PARTITION BY {parts.FACT_KEYS}, actual_order_unit_price, actual_order_quantity
        ORDER BY day) AS run
    FROM known JOIN days USING (day)""",
)

_IN_STORED_CALENDAR = (
    f"{parts.date_key('order_date')} IN (SELECT date_key FROM widened)"
)

LOAD_FACTS_STORED_CALENDAR = with_tables(
    "SELECT f.*, usa_date_name FROM upserted f LEFT JOIN widened ON date_key = order_date_key",
    widened=EXTEND_DIM_DATES,
    merged=parts.merged(
        parts.classify_merge_actions(
            lines=parts.keyed_lines(in_calendar=_IN_STORED_CALENDAR)
        )
    ),
    changed=parts.apply_line_changes("merged", _IN_STORED_CALENDAR),
    last_lines=parts.LATEST_FILE_LINES,
    keyed=parts.lookup_file_line_keys("last_lines", in_calendar=_IN_STORED_CALENDAR),
    upserted=parts.upsert_keyed_lines("keyed", "changed"),
)

RETRY_UNKEYED_LINES = with_tables(
    f"""
    SELECT f.*, customer_id, p.product_id, again.order_id IS NOT NULL AS retried
    FROM final_facts f
    LEFT JOIN final_customers USING (customer_key) LEFT JOIN final_products p USING (product_key)
    LEFT JOIN (SELECT DISTINCT {parts.FACT_KEYS} FROM (FROM late_changes UNION FROM late_lines))
    again USING ({parts.FACT_KEYS})""",
    **parts.LOAD_CTES,
    **parts.CATCH_UP_CTES,
    last_lines=parts.LATEST_FILE_LINES,
    last_upserts=f"""
    FROM ({parts.latest_changes("order_detail_changes", "order_id, product_id")}) WHERE op <> 'D'""",
    changed_facts=parts.apply_line_changes(),
    keyed=parts.lookup_file_line_keys("last_lines"),
    first_facts=parts.upsert_keyed_lines("keyed", "changed_facts"),
    waiting_lines="FROM last_lines ANTI JOIN keyed USING (order_id, product_id)",
    waiting_changes=f"""
    FROM last_upserts ANTI JOIN keyed USING (order_id, product_id)
    ANTI JOIN (FROM ({parts.keyed_lines("last_upserts")}) JOIN dim_products USING (product_key))
    USING (order_id, product_id)""",
    late_changes=f"""
    SELECT f.*, product_id
    FROM ({parts.keyed_lines("waiting_changes", "final_products", "final_customers")}) f
    JOIN final_products USING (product_key)""",
    late_lines=parts.lookup_file_line_keys(
        "waiting_lines", "final_products", "final_customers"
    ),
    second_facts=parts.upsert_keyed_lines(
        "late_changes", "first_facts", "final_products"
    ),
    final_facts=parts.upsert_keyed_lines(
        "late_lines", "second_facts", "final_products"
    ),
)
