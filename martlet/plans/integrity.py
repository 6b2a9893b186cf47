"""Data-quality and integrity jobs over the shop tables.

Checks list violating rows instead of failing row by row; deletes under
RESTRICT, CASCADE and SET NULL compute the next state of every affected
table; the line report counts every rule's violations in one pass.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet import schema as S
from martlet.functions import expressions as X
from martlet.operators import integrity as I
from martlet.operators.changes import delete_where, update_where
from martlet.operators.dedupe import spread_by
from martlet.operators.profile import profile
from martlet.plans.lines import distinct_lines
from martlet.session import new_work_dir
from martlet.sources.store import TableStore
from martlet.sources.tables import ShopTables, shop_tables

Data = "str | ShopTables"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _table(shop: ShopTables, spec: S.TableSpec) -> DataFrame:
    return shop.table(spec.name)


# ----------------------------------------------------------------- profiles


def column_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Rows, nulls and exact distinct values of every column of the shop tables."""
    shop = shop_tables(spark, data)
    return _union([profile(_table(shop, spec), spec.name) for spec in S.SHOP_TABLES])


def approx_column_profile(spark: SparkSession, data: Data) -> DataFrame:
    """The column profile with estimated distinct counts (within about 1%)."""
    shop = shop_tables(spark, data)
    return _union([profile(_table(shop, spec), spec.name, approximate=True) for spec in S.SHOP_TABLES])


def _profile_sql() -> str:
    parts = []
    for spec in S.SHOP_TABLES:
        for c in spec.columns:
            parts.append(f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                         f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count "
                         f"FROM {spec.name}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()

# ------------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, data: Data) -> DataFrame:
    """Missing required values: one row per (table, row id, column) holding a null."""
    shop = shop_tables(spark, data)
    return _union([I.null_violations(_table(shop, spec), spec.name, spec.columns) for spec in S.SHOP_TABLES])


CHECK_NOT_NULL_SQL = "\nUNION\n".join(
    f"SELECT '{spec.name}' AS table_name, {spec.id_column} AS row_id, '{c}' AS column_name "
    f"FROM {spec.name} WHERE {c} IS NULL"
    for spec in S.SHOP_TABLES for c in spec.columns)


def publish_checked(df: DataFrame, path: str, violations: DataFrame, rule: str) -> None:
    """Write ``df`` to ``path`` only when ``violations`` is empty; otherwise
    raise before anything is written."""
    I.require_none(violations, rule)
    df.write.parquet(path)


def check_unique_email(spark: SparkSession, data: Data) -> DataFrame:
    """Customers whose email, trimmed and lower-cased, is also another customer's."""
    shop = shop_tables(spark, data)
    return (I.duplicate_values(shop.customers, ["email"], normalize=X.normalized)
            .select("customer_id", "email", "holders"))


CHECK_UNIQUE_EMAIL_SQL = """
SELECT c.customer_id, c.email, d.holders FROM customers c JOIN (
  SELECT lower(trim(email)) AS e, count(*) AS holders FROM customers WHERE email IS NOT NULL
  GROUP BY 1 HAVING count(*) > 1) d ON d.e = lower(trim(c.email))
"""


def check_line_key_unique(spark: SparkSession, data: Data) -> DataFrame:
    """Line ids carried by more than one distinct row, and (order, product)
    pairs carried by more than one line id."""
    shop = shop_tables(spark, data)
    lines = distinct_lines(shop)
    by_id = (spread_by(lines.select("order_item_id"), "order_item_id").groupBy("order_item_id")
             .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
             .select(F.lit("order_item_id").alias("rule"), "order_item_id",
                     F.lit(None).cast("long").alias("order_id"), F.lit(None).cast("long").alias("product_id"),
                     "copies"))
    by_pair = (lines.groupBy("order_id", "product_id").agg(F.count_distinct("order_item_id").alias("copies"))
               .filter(F.col("copies") > 1)
               .select(F.lit("order_product").alias("rule"), F.lit(None).cast("long").alias("order_item_id"),
                       "order_id", "product_id", "copies"))
    return by_id.unionByName(by_pair)


CHECK_LINE_KEY_UNIQUE_SQL = """
SELECT 'order_item_id' AS rule, order_item_id, NULL::BIGINT AS order_id, NULL::BIGINT AS product_id,
       count(*) AS copies
FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'order_product', NULL, order_id, product_id, count(DISTINCT order_item_id)
FROM order_items GROUP BY order_id, product_id HAVING count(DISTINCT order_item_id) > 1
"""


def check_foreign_key(spark: SparkSession, data: Data) -> DataFrame:
    """Orphans of every declared reference; null references pass."""
    shop = shop_tables(spark, data)
    out = []
    for spec in S.SHOP_TABLES:
        for fk in spec.foreign_keys:
            out.append(I.foreign_key_violations(_table(shop, spec), spec.name, fk.column,
                                                shop.table(fk.parent), fk.parent_column))
    return _union(out)


CHECK_FOREIGN_KEY_SQL = "\nUNION\n".join(
    f"SELECT '{spec.name}' AS table_name, c.{spec.id_column} AS row_id, '{fk.column}' AS column_name, "
    f"c.{fk.column} AS missing_id FROM {spec.name} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
    for spec in S.SHOP_TABLES for fk in spec.foreign_keys)


def check_expression(spark: SparkSession, data: Data) -> DataFrame:
    """Rows breaking a CHECK rule (price at least zero, quantity above zero)."""
    shop = shop_tables(spark, data)
    return _union([I.check_violations(_table(shop, spec), spec.name, spec.checks)
                   for spec in S.SHOP_TABLES if spec.checks])


CHECK_EXPRESSION_SQL = """
SELECT DISTINCT 'price_non_negative' AS rule, 'products' AS table_name, product_id AS row_id
FROM products WHERE unit_price < 0
UNION
SELECT DISTINCT 'quantity_positive', 'order_items', order_item_id FROM order_items WHERE quantity <= 0
"""


def check_domain(spark: SparkSession, data: Data) -> DataFrame:
    """Values outside their declared domain, range or length (reported, not truncated)."""
    shop = shop_tables(spark, data)
    return _union([I.domain_violations(_table(shop, spec), spec) for spec in S.SHOP_TABLES
                   if spec.domains or spec.ranges or spec.max_length])


CHECK_DOMAIN_SQL = """
SELECT DISTINCT * FROM (
SELECT 'shop_orders' AS table_name, order_id AS row_id, 'status' AS column_name, status AS value FROM shop_orders
 WHERE status NOT IN ('pending', 'paid', 'shipped', 'cancelled')
UNION ALL SELECT 'order_items', order_item_id, 'quantity', CAST(quantity AS VARCHAR) FROM order_items
 WHERE quantity NOT BETWEEN 0 AND 65535
UNION ALL SELECT 'categories', category_id, 'name', name FROM categories WHERE length(name) > 100
UNION ALL SELECT 'products', product_id, 'sku', sku FROM products WHERE length(sku) > 32
UNION ALL SELECT 'products', product_id, 'name', name FROM products WHERE length(name) > 150
UNION ALL SELECT 'customers', customer_id, 'first_name', first_name FROM customers WHERE length(first_name) > 50
UNION ALL SELECT 'customers', customer_id, 'last_name', last_name FROM customers WHERE length(last_name) > 50
UNION ALL SELECT 'customers', customer_id, 'email', email FROM customers WHERE length(email) > 150
UNION ALL SELECT 'customers', customer_id, 'country', country FROM customers WHERE length(country) > 60)
"""


def guard_line_quantity(spark: SparkSession, data: Data, limit: int = 100) -> DataFrame:
    """Lines an insert guard would reject: quantity above ``limit``, with a message."""
    shop = shop_tables(spark, data)
    return (distinct_lines(shop).filter(F.col("quantity") > limit)
            .select("order_item_id", "order_id", "quantity",
                    F.lit(f"Quantity cannot exceed {limit}").alias("message")))


GUARD_LINE_QUANTITY_SQL = """
SELECT DISTINCT order_item_id, order_id, quantity, 'Quantity cannot exceed 100' AS message
FROM order_items WHERE quantity > 100
"""


def strict_line_load(lines: DataFrame, path: str, limit: int = 100) -> None:
    """Load lines with the quantity guard enforced: the first line above the
    limit fails the job, and the write commits nothing."""
    I.guard_limit(lines, "quantity", limit, f"Quantity cannot exceed {limit}").write.parquet(path)


# ------------------------------------------------------------------ deletes


def _signed_up_in(year: int):
    return (F.col("signed_up_at") >= F.lit(f"{year}-01-01").cast("date")) & (
        F.col("signed_up_at") < F.lit(f"{year + 1}-01-01").cast("date"))


def delete_restrict_customers(spark: SparkSession, data: Data, year: int = 2019) -> DataFrame:
    """Blocking parents of a requested delete of the customers who signed up in
    ``year``: customers that still have orders, with their order count. When
    any row is returned, the delete is refused (see ``delete_customers_restrict``)."""
    shop = shop_tables(spark, data)
    doomed = shop.customers.filter(_signed_up_in(year)).select("customer_id")
    blockers = I.restrict_delete(doomed, "customer_id", {"shop_orders": (shop.orders, "customer_id")})
    return blockers.select("customer_id", F.col("references").alias("order_count"))


DELETE_RESTRICT_CUSTOMERS_SQL = """
SELECT o.customer_id, count(*) AS order_count FROM shop_orders o
WHERE o.customer_id IN (SELECT customer_id FROM customers WHERE year(signed_up_at) = 2019)
GROUP BY o.customer_id
"""


def delete_customers_restrict(customers: DataFrame, orders: DataFrame, where) -> tuple[DataFrame, DataFrame]:
    """(next customers table, blockers): the table is unchanged when any
    customer to delete still has orders."""
    doomed = customers.filter(F.coalesce(where, F.lit(False))).select("customer_id")
    blockers = I.restrict_delete(doomed, "customer_id", {"shop_orders": (orders, "customer_id")})
    if blockers.limit(1).count():
        return customers, blockers
    return delete_where(customers, where), blockers


def publish_together(store: TableStore, tables: dict[str, DataFrame]) -> TableStore:
    """Write ``tables`` as a new version of the data set in ``store``, and return that version.

    Readers follow the table ``version``, which is switched once all are
    complete; a run that stops before leaves them with the version before.
    """
    version = TableStore(store.spark, f"{store.root}/versions/{uuid.uuid4().hex}")
    for name, df in tables.items():
        version.replace(name, df)
    store.replace("version", store.spark.createDataFrame([(version.root,)], "folder string"))
    return current_version(store)


def current_version(store: TableStore) -> TableStore:
    """The tables that were last published together in ``store``."""
    return TableStore(store.spark, store.read("version").first()["folder"])


def delete_cascade_customers(spark: SparkSession, data: Data, year: int = 2019,
                             target: str | None = None) -> DataFrame:
    """Delete the customers who signed up in ``year``, their orders and those
    orders' lines; write the three reduced tables together and report per
    table how many rows went and how many remain."""
    shop = shop_tables(spark, data)
    doomed = shop.customers.filter(_signed_up_in(year))
    doomed_orders = shop.orders.join(doomed.select("customer_id"), "customer_id", "left_semi")
    lines = distinct_lines(shop)
    kept = {
        "customers": shop.customers.join(doomed.select("customer_id"), "customer_id", "left_anti"),
        "shop_orders": shop.orders.join(doomed_orders.select("order_id"), "order_id", "left_anti"),
        "order_items": lines.join(doomed_orders.select("order_id"), "order_id", "left_anti"),
    }
    before = {"customers": shop.customers, "shop_orders": shop.orders, "order_items": lines}
    store = publish_together(TableStore(spark, target or new_work_dir(spark, "cascade")), kept)
    rows = []
    for name in ("customers", "shop_orders", "order_items"):
        remaining = store.read(name).count()
        rows.append((name, before[name].count() - remaining, remaining))
    return spark.createDataFrame(rows, "table_name string, deleted bigint, remaining bigint")


DELETE_CASCADE_CUSTOMERS_SQL = """
WITH d AS (SELECT customer_id FROM customers WHERE year(signed_up_at) = 2019),
     o AS (SELECT order_id FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM d)),
     l AS (SELECT DISTINCT * FROM order_items)
SELECT 'customers' AS table_name, (SELECT count(*) FROM d) AS deleted,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM d) AS remaining
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM o), (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM o)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM l WHERE order_id IN (SELECT order_id FROM o)),
       (SELECT count(*) FROM l WHERE order_id NOT IN (SELECT order_id FROM o))
"""


def delete_set_null_categories(spark: SparkSession, data: Data, name: str = "garden",
                               target: str | None = None) -> DataFrame:
    """Delete categories named ``name`` (trimmed, case-insensitive); their
    products stay with a null category. Writes the reduced categories table
    and returns the products after the delete."""
    shop = shop_tables(spark, data)
    doomed = shop.categories.filter(X.normalized("name") == name.strip().lower())
    store = TableStore(spark, target or new_work_dir(spark, "set-null"))
    store.replace("categories", shop.categories.join(doomed.select("category_id"), "category_id", "left_anti"))
    marked = shop.products.join(doomed.select("category_id").withColumn("_gone", F.lit(True)), "category_id", "left")
    products = update_where(marked, {"category_id": F.lit(None).cast("long")}, F.col("_gone"))
    return products.select(*S.PRODUCTS.columns)


DELETE_SET_NULL_CATEGORIES_SQL = """
SELECT p.product_id,
       CASE WHEN p.category_id IN (SELECT category_id FROM categories WHERE lower(trim(name)) = 'garden')
            THEN NULL ELSE p.category_id END AS category_id,
       p.sku, p.name, p.unit_price, p.created_at
FROM products p
"""

# ------------------------------------------------------------- line report

LINE_RULES = ("repeated_row", "null_price", "missing_order", "missing_product", "quantity_not_positive",
              "quantity_over_limit", "negative_price")


def line_integrity_report(spark: SparkSession, data: Data, limit: int = 100) -> DataFrame:
    """Every integrity rule on the order lines counted in one pass, zero counts included."""
    shop = shop_tables(spark, data)
    # distinct rows with their number of copies: raw and distinct counts in one pass
    lines = (spread_by(shop.items, "order_id").groupBy(*shop.items.columns)
             .agg(F.count(F.lit(1)).alias("_copies")))
    orders = shop.orders.select("order_id").distinct().withColumn("_o", F.lit(True))
    products = shop.products.select("product_id").distinct().withColumn("_p", F.lit(True))
    checked = lines.join(orders, "order_id", "left").join(products, "product_id", "left")
    counts = checked.agg(
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_row"),
        F.count(F.when(F.col("unit_price").isNull(), 1)).alias("null_price"),
        F.count(F.when(F.col("_o").isNull(), 1)).alias("missing_order"),
        F.count(F.when(F.col("_p").isNull(), 1)).alias("missing_product"),
        F.count(F.when(F.col("quantity") <= 0, 1)).alias("quantity_not_positive"),
        F.count(F.when(F.col("quantity") > limit, 1)).alias("quantity_over_limit"),
        F.count(F.when(F.col("unit_price") < 0, 1)).alias("negative_price"))
    per_rule = F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long")
                                  .alias("violations")) for r in LINE_RULES])
    return counts.select(F.inline(per_rule))


LINE_INTEGRITY_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT 'repeated_row' AS rule, (SELECT count(*) FROM order_items) - (SELECT count(*) FROM l) AS violations
UNION ALL SELECT 'null_price', count(*) FROM l WHERE unit_price IS NULL
UNION ALL SELECT 'missing_order', count(*) FROM l WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT 'missing_product', count(*) FROM l WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'quantity_not_positive', count(*) FROM l WHERE quantity <= 0
UNION ALL SELECT 'quantity_over_limit', count(*) FROM l WHERE quantity > 100
UNION ALL SELECT 'negative_price', count(*) FROM l WHERE unit_price < 0
"""
