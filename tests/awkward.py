"""A small edge-case dataset that satisfies only the input tables' guaranteed constraints.

All data is synthetic, including the malformed order lines. Values are sampled from short lists so
that nulls, duplicates, conflicts, ties and overlaps occur in many combinations.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

LONG_TEXT = "ł" * 98 + "🌿x"
NAMES = [
    None,
    "",
    " ",
    "Tea",
    "tea",
    "Tea ",
    "Café",
    "Café",
    'a\t"b"\n',
    LONG_TEXT,
    LONG_TEXT + "y",
]
CITIES = [None, "", "Oslo", "OSLO", "Oslo  ", "Łódź", LONG_TEXT + "  "]
CUSTOMER_IDS = [
    None,
    "",
    "a",
    "a ",
    "A",
    "ABCDE",
    "ABCDEF",
    "🌿🌿",
    *(f"C{n:04}" for n in range(24)),
]
PRODUCT_IDS = [-3, 0, 76, 2**40, *range(1, 25)]
ORDER_IDS = [-1, 11077, 2**33, *range(100, 140)]
CATEGORY_IDS = [None, 1, 1, 2, 2, 3, 2**35, 99]
PRICES = [None, *map(Decimal, ["0", "1.5", "1.5", "-2.0001", "999999999999999.9999"])]
QUANTITIES = [None, 0, 1, 1, -7, 2**31 - 1, -(2**31)]
ORDER_DATES = [
    None,
    dt.datetime(1900, 1, 1),
    dt.datetime(1989, 12, 31, 23, 59, 59, 999999),
    dt.datetime(1990, 1, 1),
    dt.datetime(1994, 12, 31, 12),
    dt.datetime(1996, 2, 29, 8),
    dt.datetime(1998, 6, 30),
    dt.datetime(1999, 4, 4, 2, 30),
    dt.datetime(1999, 11, 15),
    dt.datetime(1999, 12, 31, 23, 59, 59, 999999),
    dt.datetime(2000, 1, 1),
]
VERSION_DATE_KEYS = [
    0,
    19890101,
    19950101,
    19960229,
    19961399,
    19980630,
    19990630,
    19990701,
    19991210,
]
FACT_DATE_KEYS = [
    19900101,
    19941231,
    19960229,
    19980630,
    19991231,
    19970229,
    19951300,
    20000101,
    -150,
]
SNAPSHOT_DATES = [dt.date(1999, 12, day) for day in (5, 10, 15, 20, 25)]

BAD_FIELDS = [
    [
        "",
        "-1",
        "1e3",
        "٣",
        "9223372036854775808",
        "000000000000000000000100",
        " 101 ",
        "101\n",
    ],
    ["", "  ", " a ", "\t"],
    [
        "02/30/1999",
        "2/3/1999",
        "1999-12-01",
        "13/01/1999",
        "01/01/0000",
        "01/01/2000",
        "",
    ],
    ["", "+5", "7.0", "9223372036854775807", "076"],
    [
        "",
        ".5",
        "5.",
        "1.00005",
        "-1.00005",
        "1.000049999",
        "999999999999999.99995",
        "-0",
        "NaN",
    ],
    ["", "-0", "2147483648", "-2147483648", "1.0", " 3 "],
]
BAD_LINES = [
    None,
    "",
    "   ",
    "order_id,customer_id",
    " order_id,",
    "call me",
    ",,,,,",
    ",,,,,,",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    categories = {1: "Tea", 2: None, 3: LONG_TEXT + "z", 2**35: "Tea"}
    products = [
        (id_, choice(NAMES), choice(CATEGORY_IDS))
        for id_ in rng.sample(PRODUCT_IDS, 24)
    ]
    customers = _add_duplicates(
        rng, [_generate_customer(rng, choice(CUSTOMER_IDS)) for _ in range(34)]
    )
    orders = [
        (id_, choice(CUSTOMER_IDS), choice(ORDER_DATES))
        for id_ in rng.sample(ORDER_IDS, 40)
    ]
    lines = _add_duplicates(
        rng,
        [
            (
                choice([None, *ORDER_IDS]),
                choice([None, 76, *PRODUCT_IDS]),
                *_generate_measures(rng),
            )
            for _ in range(700)
        ],
    )

    product_attributes = {
        id_: (_truncate(name), category, _truncate(categories.get(category)))
        for id_, name, category in products
    }
    dim_products = _generate_scd_versions(
        rng,
        PRODUCT_IDS,
        product_attributes,
        lambda: (_truncate(choice(NAMES)), choice(CATEGORY_IDS), choice(NAMES[:5])),
    )
    dim_customer_ids = [
        "a",
        *sorted({_pad_customer_id(id_) for id_ in CUSTOMER_IDS[1:]}),
    ]
    customer_attributes = {
        _pad_customer_id(row[0]): (
            _truncate(row[1]),
            _truncate(row[4]),
            _truncate(row[5]),
        )
        for row in customers
    }
    dim_customers = _generate_scd_versions(
        rng,
        dim_customer_ids,
        customer_attributes,
        lambda: (
            _truncate(choice(NAMES)),
            _truncate(choice(CITIES)),
            choice(CITIES[:4]),
        ),
    )
    return {
        "src_categories": list(categories.items()),
        "src_products": products,
        "src_customers": customers,
        "src_orders": orders,
        "src_order_details": lines,
        "dim_products": dim_products,
        "dim_customers": dim_customers,
        "fact_orders": _generate_facts(rng, lines, orders, dim_products, dim_customers),
        "customer_snapshots": _generate_snapshots(rng, customers),
        "product_changes": _generate_change_log(
            rng,
            lambda: (
                choice([76, 76, *PRODUCT_IDS]),
                choice(NAMES[:5]),
                choice(CATEGORY_IDS),
            ),
        ),
        "order_detail_changes": _generate_change_log(
            rng,
            lambda: (
                choice(ORDER_IDS),
                choice(PRODUCT_IDS[:9]),
                *_generate_measures(rng),
            ),
        ),
        "order_exports": [
            (
                2**32 + index,
                choice(["a.csv", "A.csv", "b.csv"]),
                _generate_raw_line(rng),
            )
            for index in range(600)
        ],
    }


def _truncate(text):
    return text and text[:100]


def _pad_customer_id(customer_id):
    return None if customer_id is None else customer_id[:5].ljust(5)


def _generate_measures(rng):
    return rng.choice(PRICES), rng.choice(QUANTITIES)


def _generate_customer(rng, customer_id):
    choice = rng.choice
    return (
        customer_id,
        choice(NAMES),
        choice(NAMES),
        choice(CITIES),
        choice(CITIES),
        choice(CITIES[:4]),
    )


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_scd_versions(rng, ids, source_attributes, generate_attributes):
    surrogate_keys = rng.sample([-1, 0, *range(1, 400), 2**34], 400)
    rows = []
    for id_ in ids:
        for _ in range(rng.choice([0, 1, 1, 2, 3, 4, 9])):
            attributes = source_attributes.get(id_) if rng.random() < 0.6 else None
            end_date_key = rng.choice([None, None, None, 99991231, *VERSION_DATE_KEYS])
            validity = (
                rng.choice(VERSION_DATE_KEYS),
                end_date_key,
                rng.choice([0, 0, 1, 1, 1, 2]),
            )
            rows.append(
                (
                    surrogate_keys.pop(),
                    id_,
                    *(attributes or generate_attributes()),
                    *validity,
                )
            )
    return rows


def _generate_facts(rng, lines, orders, dim_products, dim_customers):
    def choose_surrogate_key(dim, id_):
        current_keys = [row[0] for row in dim if row[1] == id_ and row[-1] == 1]
        all_keys = [row[0] for row in dim if row[1] == id_]
        return (
            max(current_keys)
            if current_keys and rng.random() < 0.8
            else rng.choice([9999, *all_keys])
        )

    headers = {
        order_id: (customer_id, order_date)
        for order_id, customer_id, order_date in orders
    }
    facts = {}
    for order_id, product_id, price, quantity in rng.sample(lines, 650):
        customer_id, order_date = headers.get(order_id, (None, None))
        use_order_date = order_date and rng.random() < 0.9
        key = (
            order_id or 5,
            choose_surrogate_key(dim_customers, _pad_customer_id(customer_id)),
            (
                int(order_date.strftime("%Y%m%d"))
                if use_order_date
                else rng.choice(FACT_DATE_KEYS)
            ),
            choose_surrogate_key(dim_products, product_id),
        )
        facts[key] = rng.choice(
            [(price, quantity), (None, quantity), _generate_measures(rng)]
        )
    return [(*key, *measures) for key, measures in facts.items()]


def _generate_snapshots(rng, customers):
    rows = [
        (dt.date(1999, 12, 12), None, "only a null id", None, None)
    ] * rng.randrange(2)
    for snapshot_date in SNAPSHOT_DATES:
        customers = [
            _generate_customer(rng, row[0]) if rng.random() < 0.15 else row
            for row in customers
        ]
        sample_fraction = rng.choice([0.5, 0.9, 1, 1])
        rows += [
            (snapshot_date, *row[:2], *row[4:])
            for row in customers
            if rng.random() < sample_fraction
        ]
    return _add_duplicates(rng, rows)


def _generate_change_log(rng, generate_row):
    entries = []
    for change_id in rng.sample(range(2**32, 2**32 + 1000), 250):
        changed_at = dt.datetime(1999, 12, 1) + dt.timedelta(
            hours=7 * rng.randrange(20)
        )
        delay = dt.timedelta(
            seconds=rng.choice([-5, 0, 0.25, 3600, 3600.000001, 10**6])
        )
        op = rng.choice("IUUUDd")
        entries.append((change_id, changed_at, changed_at + delay, op, *generate_row()))
    return _add_duplicates(rng, entries)


def _generate_raw_line(rng):
    if rng.random() < 0.06:
        return rng.choice(BAD_LINES)
    fields = [
        str(rng.choice(ORDER_IDS[1:12])),
        rng.choice(CUSTOMER_IDS[2:14]),
        rng.choice(["02/29/1996", "12/31/1999"]),
        str(rng.choice(PRODUCT_IDS[1:7])),
        rng.choice(["1.5", "01.50"]),
        "1",
    ]
    for index in rng.sample(range(6), rng.choice([0, 0, 1, 1, 2])):
        fields[index] = rng.choice(BAD_FIELDS[index])
    return ",".join(fields)
