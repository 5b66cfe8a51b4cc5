"""Reports over the star schema.

Reports include facts whose date is in the calendar and whose keys exist in the dimensions. Each
fact is attributed to the dimension version it references, whether or not that version is current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.functions.dates import (
    date_key,
    date_from_key,
    month_of,
    quarter_of,
    year_of,
)
from starkeep.functions.logic import total
from starkeep.operators.calendar import Calendar
from starkeep.operators.dimension import current_rows
from starkeep.operators.lookups import SINCE, UNTIL, YEAR, lookup_as_of, timeline
from starkeep.operators.ordering import latest_per_key
from starkeep.operators.skew import FREQUENT_ONE_IN, max_broadcast_keys, spread_join
from starkeep.plans.model import (
    CUSTOMERS,
    DEFAULT_CALENDAR,
    DIMENSIONS,
    QUANTITY,
    Tables,
    revenue,
)
from starkeep.sources.scratch import materialize

CATEGORY = "product_category_id"
DAY = "order_date_key"


def quarterly_sales_sql(warehouse: Tables) -> str:
    """Build Spark SQL over `Warehouse.publish_views` for sales by quarter, country and category.

    The query is valid for any table contents; current table sizes only affect the join strategy.
    """
    product_join_sql = _build_join_sql(
        warehouse, "fact_orders", "dim_products", "product_category_name"
    )
    customer_join_sql = _build_join_sql(
        warehouse, "sold", "dim_customers", "customer_id", "customer_country"
    )
    return f"""
WITH sold AS ({product_join_sql}), bought AS ({customer_join_sql})
SELECT quarter_name, customer_country, product_category_name,
       count(*) AS facts, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(actual_order_quantity), 0) AS quantity,
       coalesce(sum(actual_order_unit_price * actual_order_quantity), 0) AS revenue
FROM bought
JOIN dim_dates ON date_key = order_date_key
GROUP BY ALL"""


def _build_join_sql(
    warehouse: Tables, facts: str, dimension: str, *column_names: str
) -> str:
    """Build SQL joining dimension columns to facts. As in `star_join`, hot keys skip the shuffle."""
    key = DIMENSIONS[dimension].key
    columns = ", ".join(column_names)
    max_hot_keys = max_broadcast_keys(
        warehouse[dimension].select(key, *column_names)
    ) // len(column_names)
    if not max_hot_keys:
        return f"SELECT f.*, {columns} FROM {facts} f JOIN {dimension} d ON f.{key} = d.{key}"
    # Sampling and ordering are deterministic, so both branches of the union see the same hot keys.
    return f"""
WITH counted AS (
    SELECT {key} AS listed, count(*) AS sampled FROM fact_orders
    WHERE {key} IS NOT NULL AND xxhash64(order_id, product_key) % {FREQUENT_ONE_IN} = 0
    GROUP BY {key}
),
frequent AS (SELECT listed FROM counted WHERE sampled > 1 ORDER BY -sampled, listed LIMIT {max_hot_keys}),
their_rows AS (SELECT /*+ BROADCAST(k) */ * FROM {dimension} SEMI JOIN frequent k ON {key} = listed)
SELECT /*+ BROADCAST(d) */ f.*, {columns} FROM {facts} f JOIN their_rows d ON f.{key} = d.{key}
UNION ALL
SELECT /*+ BROADCAST(k) */ f.*, {columns}
FROM {facts} f ANTI JOIN frequent k ON f.{key} = listed JOIN {dimension} d ON f.{key} = d.{key}"""


def get_facts_in_calendar(warehouse: Tables, calendar: Calendar) -> DataFrame:
    """Return the facts whose date key is in the calendar."""
    return warehouse["fact_orders"].filter(calendar.has_key(DAY))


def with_category(facts: DataFrame, warehouse: Tables) -> DataFrame:
    """Replace each fact's product key with the category of that product version."""
    categories = warehouse["dim_products"].select("product_key", CATEGORY)
    return spread_join(facts, categories, ["product_key"]).drop("product_key")


def revenue_calendar_rollup(
    warehouse: Tables, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Roll up facts, orders, quantity and revenue per category by month, quarter, year and overall.

    Distinct order counts aren't additive across levels. To avoid a distinct count per level, each
    order is counted only in its first month within a period, which makes the counts additive.
    """
    levels = {
        "month": month_of,
        "quarter": quarter_of,
        "year": year_of,
        "all": lambda day: day * 0,
    }
    month = F.col("first_of_month")
    order_window = Window.partitionBy(CATEGORY, "order_id").orderBy(month)
    per_order = (
        with_category(
            get_facts_in_calendar(warehouse, calendar).drop("customer_key"), warehouse
        )
        .groupBy(
            CATEGORY, "order_id", (month_of(DAY) * 100 + 1).alias("first_of_month")
        )
        .agg(
            F.count("*").alias("facts"),
            F.sum(QUANTITY).alias("quantity"),
            F.sum(revenue()).alias("revenue"),
        )
        .withColumn("earlier", F.lag(month).over(order_window))
    )
    sums = [total(name).alias(name) for name in ("facts", "quantity", "revenue")]
    periods = [
        F.struct(
            F.lit(level).alias("level"),
            to_period_key(month).alias("period_key"),
            F.count_if(
                ~to_period_key(month).eqNullSafe(to_period_key(F.col("earlier")))
            ).alias("new_orders"),
        )
        for level, to_period_key in levels.items()
    ]
    per_month = per_order.groupBy(CATEGORY, month).agg(
        *sums, F.array(*periods).alias("periods")
    )
    return (
        per_month.select("*", F.inline("periods"))
        .groupBy(CATEGORY, "level", "period_key")
        .agg(*sums, total("new_orders").alias("order_count"))
        .select(
            CATEGORY,
            "level",
            "period_key",
            "facts",
            "order_count",
            "quantity",
            "revenue",
        )
    )


def top_products_per_quarter(
    warehouse: Tables, calendar: Calendar = DEFAULT_CALENDAR, top_n: int = 10
) -> DataFrame:
    """Return the top products per category and quarter, by revenue across all their versions."""
    dim = warehouse["dim_products"]
    # Pre-aggregate to one row per version and quarter, so the join has no hot key.
    per_version = (
        get_facts_in_calendar(warehouse, calendar)
        .groupBy("product_key", quarter_of(DAY).alias("quarter_key"))
        .agg(F.sum(revenue()).alias("revenue"))
    )
    per_product = (
        per_version.join(
            dim.select("product_key", "product_id", CATEGORY), "product_key"
        )
        .groupBy("quarter_key", CATEGORY, "product_id")
        .agg(total("revenue").alias("revenue"))
    )
    # Spark keeps only the top rows of each group before it shuffles for this window.
    rank_window = Window.partitionBy("quarter_key", CATEGORY).orderBy(
        F.desc("revenue"), "product_id"
    )
    ranked = per_product.withColumn("place", F.row_number().over(rank_window))
    product_names = dim.select("product_id", "product_key", "product_name")
    return (
        ranked.filter(F.col("place") <= top_n)
        .join(
            latest_per_key(product_names, ["product_id"], ["product_key"]), "product_id"
        )
        .select(
            "quarter_key", CATEGORY, "place", "product_id", "product_name", "revenue"
        )
    )


def revenue_country_then_and_now(
    warehouse: Tables, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return yearly revenue by the customer's country as of the order date and current country."""
    dim = warehouse["dim_customers"]
    facts = get_facts_in_calendar(warehouse, calendar).select(
        "customer_key", DAY, revenue().alias("revenue")
    )
    current_country = F.max_by("customer_country", "customer_key").alias("country_now")
    current_customers = current_rows(dim).groupBy("customer_id").agg(current_country)
    customer_lookup = spread_join(
        dim.select("customer_key", "customer_id"),
        current_customers,
        CUSTOMERS.ids,
        "left",
    )
    daily_sales = (
        spread_join(facts, materialize(customer_lookup, "key-owners"), ["customer_key"])
        .groupBy("customer_id", "country_now", DAY)
        .agg(F.count("*").alias("facts"), F.sum("revenue").alias("revenue"))
    )
    return (
        lookup_as_of(
            daily_sales,
            dim,
            CUSTOMERS,
            DAY,
            calendar,
            carry=["customer_country"],
            like=dim,
        )
        .withColumnRenamed("customer_country", "country_then")
        .groupBy(year_of(DAY).alias("year_key"), "country_then", "country_now")
        .agg(total("facts").alias("facts"), total("revenue").alias("revenue"))
    )


def daily_revenue_series(
    warehouse: Tables, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return daily, rolling 28-day and year-to-date revenue per category for every calendar day."""
    facts = get_facts_in_calendar(warehouse, calendar).select(
        "product_key", DAY, revenue().alias("revenue")
    )
    sales = (
        with_category(facts, warehouse)
        .groupBy(CATEGORY, DAY)
        .agg(total("revenue").alias("revenue"))
        .withColumn("sold_on", date_from_key(DAY))
    )
    # Each category now has at most one row per day. Fill date gaps by expanding each row up to
    # the next day with sales; the first row also extends back to the start of the calendar.
    sales_window = Window.partitionBy(CATEGORY).orderBy("sold_on")
    first_day, last_day = calendar.bounds()
    range_start = F.when(F.row_number().over(sales_window) == 1, first_day).otherwise(
        F.col("sold_on")
    )
    range_end = F.coalesce(
        F.date_sub(F.lead("sold_on").over(sales_window), 1), last_day
    )
    daily_revenue = F.when(
        F.col("day") == F.col("sold_on"), F.col("revenue")
    ).otherwise(0)
    daily_series = (
        sales.withColumns({"since": range_start, "until": range_end})
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("until", "since")))
        )
        .withColumn("day", F.date_add("since", "offset"))
        .withColumn("revenue", daily_revenue)
    )

    def sum_trailing_revenue(frame_start: int, *partition_columns: Column) -> Column:
        window = (
            Window.partitionBy(CATEGORY, *partition_columns)
            .orderBy("day")
            .rowsBetween(frame_start, 0)
        )
        return F.sum("revenue").over(window)

    return daily_series.select(
        CATEGORY,
        date_key("day").alias("date_key"),
        "revenue",
        sum_trailing_revenue(-27).alias("revenue_28_days"),
        sum_trailing_revenue(Window.unboundedPreceding, F.year("day")).alias(
            "revenue_year_to_date"
        ),
    )


def month_end_customer_counts(
    warehouse: Tables, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the customers on record in each country as of the last day of every month."""
    dim = warehouse["dim_customers"]
    # Only twelve rows per calendar year, so this is small enough to broadcast.
    month_ends = (
        calendar.days(dim.sparkSession)
        .filter(F.col("day") == F.last_day("day"))
        .select(F.year("day").alias(YEAR), date_key("day").alias("month_end"))
    )
    validity_periods = timeline(dim, CUSTOMERS, calendar, carry=["customer_country"])
    return (
        validity_periods.join(F.broadcast(month_ends), YEAR)
        .filter(
            (F.col(SINCE) <= F.col("month_end")) & (F.col("month_end") < F.col(UNTIL))
        )
        .groupBy(month_of("month_end").alias("month_key"), "customer_country")
        .agg(F.count("*").alias("customers"))
    )
