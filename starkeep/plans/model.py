"""Star schema definition and load configuration for the order warehouse."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import asdict, dataclass, field
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.dates import to_date_key, today_key
from starkeep.operators.actions import ActionCounts
from starkeep.operators.calendar import Calendar
from starkeep.operators.dimension import Dimension
from starkeep.operators.merge import Fact
from starkeep.operators.scd import Policy

# Widths of the warehouse's text columns, and the default date range of its calendar.
NAME_WIDTH = 100
CUSTOMER_ID_WIDTH = 5
DEFAULT_CALENDAR = Calendar.parse("01/01/1990", "12/31/1999")

# Metadata key for a dimension's high-water mark: the last date for which any job has versioned it.
VERSIONED_UNTIL = "versioned_until"

# Placeholder surrogate key for failed lookups.
UNKNOWN_KEY = -1

PRODUCTS = Dimension(
    key="product_key",
    ids=("product_id",),
    attributes=("product_name", "product_category_id", "product_category_name"),
)
CUSTOMERS = Dimension(
    key="customer_key",
    ids=("customer_id",),
    attributes=("customer_name", "customer_city", "customer_country"),
)
DIMENSIONS = {"dim_products": PRODUCTS, "dim_customers": CUSTOMERS}

PRICE = "actual_order_unit_price"
QUANTITY = "actual_order_quantity"
FACTS = Fact(
    keys=("order_id", "customer_key", "order_date_key", "product_key"),
    measures=(PRICE, QUANTITY),
)

# Natural key and measures of an order line in the source system.
LINE_KEY = ("order_id", "product_id")
LINE_MEASURES = ("unit_price", "quantity")
LINE_COLUMNS = (*LINE_KEY, *LINE_MEASURES)


class Tables(Protocol):
    """A lookup of DataFrames by table name, such as a `Source`, a `Warehouse` or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def revenue(price: str = PRICE, quantity: str = QUANTITY) -> Column:
    return F.col(price) * F.col(quantity)


@dataclass(frozen=True)
class Load:
    """Configuration for one warehouse load.

    By default, closing an id overwrites the end date of all its versions (`restamp_history`),
    matching the warehouse's earlier loads. Pass `Policy()` to leave closed versions unchanged.
    `null_safe` makes the fact merge apply changes to and from null. With `keys_at_order_date`,
    facts reference the dimension versions as of their order date instead of the current ones.

    A `calendar` replaces the stored one. If omitted, the stored one keeps its date range, and the
    first load uses `DEFAULT_CALENDAR`. Fact date keys are resolved against the stored calendar.

    Rows missing from the extract count as deleted, so a truncated extract could empty the
    warehouse. A step fails if its table would lose more than the `max_loss` fraction of live rows.

    A restarted load uses its `id` to identify the tables it has already written.
    """

    date: int = field(default_factory=today_key)
    calendar: Calendar | None = None
    products: Policy = Policy(restamp_history=True)
    customers: Policy = Policy(restamp_history=True)
    null_safe: bool = False
    keys_at_order_date: bool = False
    max_loss: float = 1.0
    id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self) -> None:
        if to_date_key(dt.datetime.strptime(str(self.date), "%Y%m%d")) != self.date:
            raise ValueError(
                f"the load date must be an int of the form yyyyMMdd: {self.date!r}"
            )

    def check_loss(self, counts: ActionCounts) -> None:
        """Raise if these changes would shrink a table by more than `max_loss`."""
        existing_count = counts.updated + counts.deleted + counts.unchanged
        net_loss = counts.deleted - counts.inserted
        if net_loss > self.max_loss * existing_count:
            raise ValueError(
                f"{net_loss} of {existing_count} rows would be lost; is the extract complete?"
            )

    def notes(self, counts: ActionCounts, **extra: Any) -> dict[str, Any]:
        """Build the metadata a step commits with its table, so a restart can recover its outcome."""
        return {
            "load": {
                "id": self.id,
                "date": self.date,
                "counts": asdict(counts),
                **extra,
            }
        }

    def to_record(self) -> dict[str, Any]:
        calendar = self.calendar
        return {
            **asdict(self),
            "calendar": calendar and [str(calendar.first), str(calendar.last)],
        }

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Load:
        bounds = record["calendar"]
        nested_fields = {
            "calendar": bounds and Calendar(*map(dt.date.fromisoformat, bounds)),
            "products": Policy(**record["products"]),
            "customers": Policy(**record["customers"]),
        }
        return cls(**{**record, **nested_fields})
