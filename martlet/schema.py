"""Declared schemas and rules of the shop's operational and warehouse tables.

Parquet does not enforce keys, checks, domains or references, so every rule is
written down here once and enforced by the operators in
``martlet.operators.integrity`` before a write publishes anything.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """Schema plus rules of one table.

    ``key`` is the primary key; ``unique`` further unique columns;
    ``checks`` maps a rule name to a SQL boolean expression that must not be
    false; ``domains`` maps a column to its allowed values; ``max_length``
    holds character limits of text columns; ``ranges`` inclusive bounds of
    numeric columns; ``defaults`` values for omitted columns as SQL text.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: dict[str, str] = field(default_factory=dict)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def id_column(self) -> str:
        return self.schema.fields[0].name


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: The order statuses the shop's schema allows.
ORDER_STATUSES = ("pending", "paid", "shipped", "cancelled")

CATEGORIES = TableSpec(
    "categories",
    _struct(("category_id", T.LongType()), ("name", T.StringType())),
    key=("category_id",),
    required=("category_id", "name"),
    unique=("name",),
    max_length={"name": 100},
)

PRODUCTS = TableSpec(
    "products",
    _struct(("product_id", T.LongType()), ("category_id", T.LongType()), ("sku", T.StringType()),
            ("name", T.StringType()), ("unit_price", MONEY), ("created_at", T.TimestampType())),
    key=("product_id",),
    required=("product_id", "category_id", "sku", "name", "unit_price", "created_at"),
    unique=("sku",),
    foreign_keys=(ForeignKey("category_id", "categories", "category_id"),),
    checks={"price_non_negative": "unit_price >= 0"},
    max_length={"sku": 32, "name": 150},
    defaults={"created_at": "current_timestamp()"},
)

CUSTOMERS = TableSpec(
    "customers",
    _struct(("customer_id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
            ("email", T.StringType()), ("country", T.StringType()), ("signed_up_at", T.DateType())),
    key=("customer_id",),
    required=("customer_id", "first_name", "last_name", "email", "country", "signed_up_at"),
    unique=("email",),
    max_length={"first_name": 50, "last_name": 50, "email": 150, "country": 60},
    defaults={"signed_up_at": "current_date()"},
)

SHOP_ORDERS = TableSpec(
    "shop_orders",
    _struct(("order_id", T.LongType()), ("customer_id", T.LongType()), ("status", T.StringType()),
            ("ordered_at", T.TimestampNTZType())),
    key=("order_id",),
    required=("order_id", "customer_id", "status", "ordered_at"),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
    domains={"status": ORDER_STATUSES},
    defaults={"status": "'pending'", "ordered_at": "localtimestamp()"},
)

ORDER_ITEMS = TableSpec(
    "order_items",
    _struct(("order_item_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
            ("quantity", T.IntegerType()), ("unit_price", MONEY)),
    key=("order_item_id",),
    required=("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    foreign_keys=(ForeignKey("order_id", "shop_orders", "order_id"),
                  ForeignKey("product_id", "products", "product_id")),
    checks={"quantity_positive": "quantity > 0"},
    ranges={"quantity": (0, 65535)},
)

ORDER_EVENTS = TableSpec(
    "order_events",
    _struct(("event_id", T.LongType()), ("order_id", T.LongType()), ("op", T.StringType()),
            ("status", T.StringType()), ("customer_id", T.LongType()), ("changed_at", T.TimestampNTZType())),
    key=("event_id",),
    required=("event_id", "order_id", "op", "changed_at"),
)

CUSTOMER_CHANGES = TableSpec(
    "customer_changes",
    _struct(("change_id", T.LongType()), ("customer_id", T.LongType()), ("op", T.StringType()),
            ("first_name", T.StringType()), ("last_name", T.StringType()), ("email", T.StringType()),
            ("country", T.StringType()), ("changed_at", T.TimestampNTZType())),
    key=("change_id",),
    required=("change_id", "customer_id", "op", "changed_at"),
)

ETL_CONTROL = TableSpec(
    "etl_control",
    _struct(("job_name", T.StringType()), ("last_watermark", T.LongType()), ("updated_at", T.TimestampType())),
    key=("job_name",),
    required=("job_name", "last_watermark", "updated_at"),
    defaults={"last_watermark": "0", "updated_at": "current_timestamp()"},
)

#: Operational tables in load order: every parent before its children.
SHOP_TABLES = (CATEGORIES, PRODUCTS, CUSTOMERS, SHOP_ORDERS, ORDER_ITEMS)
#: Every table of the shop data set, including change feeds and job state.
ALL_TABLES = SHOP_TABLES + (ORDER_EVENTS, CUSTOMER_CHANGES, ETL_CONTROL)
SPECS = {spec.name: spec for spec in ALL_TABLES}

# Warehouse (star schema) tables.
DIM_DATE = _struct(("date_key", T.IntegerType()), ("full_date", T.DateType()), ("year", T.ShortType()),
                   ("quarter", T.ByteType()), ("month", T.ByteType()), ("month_name", T.StringType()),
                   ("day", T.ByteType()), ("day_of_week", T.StringType()), ("is_weekend", T.BooleanType()))
DIM_CUSTOMER = _struct(("customer_key", T.LongType()), ("first_name", T.StringType()),
                       ("last_name", T.StringType()), ("email", T.StringType()), ("country", T.StringType()),
                       ("loaded_at", T.TimestampType()))
DIM_PRODUCT = _struct(("product_key", T.LongType()), ("sku", T.StringType()), ("name", T.StringType()),
                      ("category_name", T.StringType()), ("current_price", MONEY),
                      ("loaded_at", T.TimestampType()))
FACT_SALES = _struct(("sale_key", T.LongType()), ("order_item_id", T.LongType()), ("order_id", T.LongType()),
                     ("date_key", T.IntegerType()), ("customer_key", T.LongType()),
                     ("product_key", T.LongType()), ("quantity", T.IntegerType()), ("unit_price", MONEY),
                     ("revenue", T.DecimalType(12, 2)))
ORDER_AUDIT = _struct(("audit_id", T.LongType()), ("event_id", T.LongType()), ("order_id", T.LongType()),
                      ("old_status", T.StringType()), ("new_status", T.StringType()),
                      ("changed_at", T.TimestampNTZType()))
