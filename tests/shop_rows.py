"""A tiny shop data set with the ties, gaps and orphans that real data may lack.

Categories 1 Tea, 2 Tools, 3 Maps; customers 1 to 4 (4 never orders);
product 5 never sells; order 5 has no lines; order 6 is cancelled and holds
the line with the highest id; orders 2 and 3 share the same second.
All names, emails and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martlet import schema as S
from martlet.sources.tables import ShopTables


def D(v: str) -> Decimal:
    return Decimal(v)


def ts(v: str) -> dt.datetime:
    return dt.datetime.fromisoformat(v)


CATEGORIES = [(1, "Tea"), (2, "Tools"), (3, "Maps")]
PRODUCTS = [
    (1, 1, "SKU-1", "Green tea", D("4.10"), ts("2024-01-01 10:00:00")),
    (2, 1, "SKU-2", "Black tea", D("4.10"), ts("2024-01-01 10:00:00")),
    (3, 2, "SKU-3", "Hammer", D("20.00"), ts("2024-01-01 10:00:00")),
    (4, 2, "SKU-4", "Pliers", D("6.35"), ts("2024-01-01 10:00:00")),
    (5, 3, "SKU-5", "Atlas", D("55.00"), ts("2024-01-01 10:00:00")),
]
CUSTOMERS = [
    (1, "Ada", "One", "ada@example.org", "Portugal", dt.date(2019, 3, 1)),
    (2, "Bo", "Two", "bo@example.org", "France", dt.date(2020, 3, 1)),
    (3, "Cy", "Three", "cy@example.org", "Germany", dt.date(2021, 3, 1)),
    (4, "Di", "Four", "di@example.org", "Spain", dt.date(2019, 6, 1)),
]
ORDERS = [
    (1, 1, "shipped", ts("2024-02-29 23:59:59")),
    (2, 2, "paid", ts("2024-03-31 10:00:00")),
    (3, 2, "pending", ts("2024-03-31 10:00:00")),
    (4, 3, "shipped", ts("2024-04-01 00:00:00")),
    (5, 1, "paid", ts("2024-04-06 12:00:00")),
    (6, 3, "cancelled", ts("2024-04-07 09:00:00")),
]
ITEMS = [
    (1, 1, 1, 3, D("4.10")),
    (2, 1, 3, 1, D("18.00")),
    (3, 2, 2, 3, D("4.10")),
    (4, 3, 3, 1, D("18.00")),
    (5, 4, 4, 2, D("6.35")),
    (7, 6, 3, 5, D("20.00")),
]
CONTROL = [("shop_to_warehouse_sales", 0, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))]


def shop(spark, **overrides) -> ShopTables:
    rows = {"categories": CATEGORIES, "products": PRODUCTS, "customers": CUSTOMERS, "shop_orders": ORDERS,
            "order_items": ITEMS, "etl_control": CONTROL, "order_events": [], "customer_changes": []}
    rows.update(overrides)
    frames = {name: spark.createDataFrame(r, S.SPECS[name].schema) for name, r in rows.items()}
    return ShopTables(spark, None, frames)
