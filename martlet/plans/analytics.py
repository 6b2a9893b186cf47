"""The shop's analytical queries: filters, joins, subqueries and aggregates.

Every query is a function ``(spark, data, **params) -> DataFrame`` where
``data`` is a folder of the shop's Parquet tables or a ``ShopTables``. Each
returns a lazy DataFrame; nothing is collected. Revenue is always quantity x
the line's own price (a snapshot), never the product's current price.

Where a query's result can be stated in SQL, the SQL sits next to it as a
``*_SQL`` constant over the shop's tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import expressions as X
from martlet.operators.dedupe import first_by_key
from martlet.operators.joins import padded_outer_join
from martlet.plans.lines import distinct_lines, lines_with_orders, sale_lines
from martlet.sources.tables import ShopTables, shop_tables

Data = "str | ShopTables"

# ---------------------------------------------------------------- aggregates


def count_customers(spark: SparkSession, data: Data) -> DataFrame:
    """Total number of customers."""
    shop = shop_tables(spark, data)
    return shop.customers.agg(F.count(F.lit(1)).alias("customer_count"))


COUNT_CUSTOMERS_SQL = "SELECT count(*) AS customer_count FROM customers"


def revenue_by_category(spark: SparkSession, data: Data) -> DataFrame:
    """Revenue per product category over all lines, cancelled orders included,
    highest first. Lines are aggregated per product first (a hot product
    collapses map-side), then joined to the small product and category tables."""
    shop = shop_tables(spark, data)
    per_product = (distinct_lines(shop).groupBy("product_id")
                   .agg(F.sum(X.line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("_lines")))
    products = shop.products.select("product_id", "category_id")
    cats = shop.categories.select("category_id", F.col("name").alias("category_name"))
    return (per_product.join(products, "product_id").join(cats, "category_id")
            .groupBy("category_id", "category_name").agg(F.sum("revenue").cast("decimal(31,2)").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), "category_id"))


REVENUE_BY_CATEGORY_SQL = """
SELECT c.category_id, c.name AS category_name, sum(l.quantity * l.unit_price) AS revenue
FROM (SELECT DISTINCT * FROM order_items) l
JOIN products p ON p.product_id = l.product_id
JOIN categories c ON c.category_id = p.category_id
GROUP BY c.category_id, c.name
ORDER BY revenue DESC NULLS LAST, c.category_id
"""


def frequent_customers(spark: SparkSession, data: Data, n: int = 3) -> DataFrame:
    """Customers with at least ``n`` orders of any status (GROUP BY ... HAVING)."""
    shop = shop_tables(spark, data)
    return (shop.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
            .filter(F.col("order_count") >= n))


FREQUENT_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS order_count FROM shop_orders GROUP BY customer_id HAVING count(*) >= 3
"""


def revenue_by_product(spark: SparkSession, data: Data) -> DataFrame:
    """Revenue per product over all lines, cancelled orders included, highest first."""
    shop = shop_tables(spark, data)
    per_product = distinct_lines(shop).groupBy("product_id").agg(F.sum(X.line_revenue()).alias("revenue"))
    return (per_product.join(shop.products.select("product_id", "name"), "product_id")
            .select("product_id", "name", "revenue")
            .orderBy(F.desc_nulls_last("revenue"), "product_id"))


REVENUE_BY_PRODUCT_SQL = """
SELECT p.product_id, p.name, sum(l.quantity * l.unit_price) AS revenue
FROM (SELECT DISTINCT * FROM order_items) l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
ORDER BY revenue DESC NULLS LAST, p.product_id
"""


def revenue_by_month(spark: SparkSession, data: Data) -> DataFrame:
    """Sales revenue per calendar month ('yyyy-MM'), cancelled orders excluded."""
    shop = shop_tables(spark, data)
    return (sale_lines(shop).groupBy(X.year_month("ordered_at").alias("month"))
            .agg(F.sum(X.line_revenue()).alias("revenue")).orderBy("month"))


REVENUE_BY_MONTH_SQL = """
SELECT strftime(o.ordered_at, '%Y-%m') AS month, sum(l.quantity * l.unit_price) AS revenue
FROM (SELECT DISTINCT * FROM order_items) l JOIN shop_orders o ON o.order_id = l.order_id
WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false
GROUP BY 1
ORDER BY 1
"""


def _category_buyers(shop: ShopTables) -> DataFrame:
    """(category, customer) pairs of orders of any status with a line in the category.

    Lines are reduced to distinct (product, customer) pairs before the join
    to products, so the best-selling product costs one row per buyer.
    """
    pairs = lines_with_orders(shop).select("product_id", "customer_id").distinct()
    products = shop.products.select("product_id", "category_id")
    cats = shop.categories.select("category_id", F.col("name").alias("category_name"))
    return pairs.join(products, "product_id").join(cats, "category_id")


def distinct_buyers_by_category(spark: SparkSession, data: Data) -> DataFrame:
    """Exact number of distinct customers who bought in each category, cancelled included."""
    shop = shop_tables(spark, data)
    return (_category_buyers(shop).groupBy("category_id", "category_name")
            .agg(F.count_distinct("customer_id").alias("buyers")))


DISTINCT_BUYERS_BY_CATEGORY_SQL = """
SELECT c.category_id, c.name AS category_name, count(DISTINCT o.customer_id) AS buyers
FROM order_items l JOIN shop_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.category_id
GROUP BY c.category_id, c.name
"""


def approx_distinct_buyers_by_category(spark: SparkSession, data: Data, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per category, for very large line tables.

    A HyperLogLog sketch of buyers is built per product (map-side, so the
    best-selling product never gathers its buyers in one place), joined to
    the product's category and unioned per category. ``lg_config_k`` 14 gives
    about 1% standard error, well inside 5%.
    """
    shop = shop_tables(spark, data)
    lines = lines_with_orders(shop).select("product_id", "customer_id")
    per_product = lines.groupBy("product_id").agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("_s"))
    products = shop.products.select("product_id", "category_id")
    cats = shop.categories.select("category_id", F.col("name").alias("category_name"))
    return (per_product.join(products, "product_id").join(cats, "category_id")
            .groupBy("category_id", "category_name")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_s")).cast("double").alias("buyers")))


def average_order_value(spark: SparkSession, data: Data) -> DataFrame:
    """Mean value per sale order (not per line), cancelled orders excluded."""
    shop = shop_tables(spark, data)
    totals = (sale_lines(shop).filter(F.col("unit_price").isNotNull())
              .groupBy("order_id").agg(F.sum(X.line_revenue()).alias("value")))
    return totals.agg(X.mean("value").alias("avg_order_value"))


AVERAGE_ORDER_VALUE_SQL = """
SELECT avg(value)::DOUBLE AS avg_order_value FROM (
  SELECT l.order_id, sum(l.quantity * l.unit_price) AS value
  FROM (SELECT DISTINCT * FROM order_items) l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false AND l.unit_price IS NOT NULL
  GROUP BY l.order_id)
"""


def average_price_by_category(spark: SparkSession, data: Data) -> DataFrame:
    """Mean current product price per category_id (negatives included, nulls ignored)."""
    shop = shop_tables(spark, data)
    return (shop.products.filter(F.col("unit_price").isNotNull()).groupBy("category_id")
            .agg(X.mean("unit_price").alias("avg_price")))


AVERAGE_PRICE_BY_CATEGORY_SQL = """
SELECT category_id, avg(unit_price)::DOUBLE AS avg_price FROM products
WHERE unit_price IS NOT NULL GROUP BY category_id
"""

# ----------------------------------------------------------------- filters


def customers_in_country(spark: SparkSession, data: Data, country: str = "Portugal") -> DataFrame:
    """Customers of one country, ignoring case and surrounding spaces."""
    shop = shop_tables(spark, data)
    return (shop.customers.filter(X.normalized("country") == country.strip().lower())
            .select("customer_id", "first_name", "last_name", "email", "country"))


CUSTOMERS_IN_COUNTRY_SQL = """
SELECT customer_id, first_name, last_name, email, country FROM customers
WHERE lower(trim(country)) = 'portugal'
"""


def emails_in_countries(spark: SparkSession, data: Data,
                        countries: Sequence[str] = ("Germany", "France")) -> DataFrame:
    """Emails of customers living in any of a list of countries (IN list)."""
    shop = shop_tables(spark, data)
    wanted = [c.strip().lower() for c in countries]
    return shop.customers.filter(X.normalized("country").isin(wanted)).select("customer_id", "email", "country")


EMAILS_IN_COUNTRIES_SQL = """
SELECT customer_id, email, country FROM customers WHERE lower(trim(country)) IN ('germany', 'france')
"""


def category_products_above_price(spark: SparkSession, data: Data, category_id: int | None = 1,
                                  threshold: str = "30.00") -> DataFrame:
    """Products of one category (or all, with ``None``) priced strictly above a threshold."""
    shop = shop_tables(spark, data)
    cond = F.col("unit_price") > F.lit(threshold).cast("decimal(10,2)")
    if category_id is not None:
        cond = (F.col("category_id") == category_id) & cond
    return shop.products.filter(cond).select("product_id", "name", "unit_price")


CATEGORY_PRODUCTS_ABOVE_PRICE_SQL = """
SELECT product_id, name, unit_price FROM products WHERE category_id = 1 AND unit_price > 30.00
"""


def orders_in_time_range(spark: SparkSession, data: Data, lo: str = "2026-03-01 00:00:00",
                         hi: str | None = None) -> DataFrame:
    """Orders placed after ``lo`` and, when given, before ``hi`` (wall-clock times)."""
    shop = shop_tables(spark, data)
    return shop.orders.filter(X.in_time_range("ordered_at", lo, hi))


ORDERS_IN_TIME_RANGE_SQL = """
SELECT order_id, customer_id, status, ordered_at FROM shop_orders
WHERE ordered_at > TIMESTAMP '2026-03-01 00:00:00'
"""


def orders_in_year(spark: SparkSession, data: Data, year: int = 2026) -> DataFrame:
    """Orders placed in one calendar year, as a range the Parquet scan can use."""
    shop = shop_tables(spark, data)
    return shop.orders.filter(X.in_year("ordered_at", year))


ORDERS_IN_YEAR_SQL = """
SELECT order_id, customer_id, status, ordered_at FROM shop_orders WHERE year(ordered_at) = 2026
"""


def orders_without_lines(spark: SparkSession, data: Data) -> DataFrame:
    """Orders that have no line at all (an anti-join; the outer-join-and-null
    idiom would keep the whole line table in the join output)."""
    shop = shop_tables(spark, data)
    return shop.orders.join(shop.items.select("order_id").distinct(), "order_id", "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT o.* FROM shop_orders o LEFT JOIN order_items l ON l.order_id = o.order_id WHERE l.order_id IS NULL
"""


def distinct_countries(spark: SparkSession, data: Data) -> DataFrame:
    """The distinct country values stored for customers (null once if present)."""
    shop = shop_tables(spark, data)
    return shop.customers.select("country").distinct()


DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM customers"


def all_known_countries(spark: SparkSession, data: Data) -> DataFrame:
    """Countries named anywhere: customers united with the customer change feed (UNION)."""
    shop = shop_tables(spark, data)
    return (shop.customers.select("country").distinct()
            .union(shop.customer_changes.select("country").distinct()).distinct())


ALL_KNOWN_COUNTRIES_SQL = "SELECT country FROM customers UNION SELECT country FROM customer_changes"


def first_line_per_product(spark: SparkSession, data: Data) -> DataFrame:
    """Each product's first order line by line id (one row per key by explicit order)."""
    shop = shop_tables(spark, data)
    first = first_by_key(shop.items, ["product_id"], ["order_item_id"])
    return first.select("product_id", "order_item_id", "order_id", "quantity", "unit_price")


FIRST_LINE_PER_PRODUCT_SQL = """
SELECT DISTINCT l.product_id, l.order_item_id, l.order_id, l.quantity, l.unit_price FROM order_items l
JOIN (SELECT product_id, min(order_item_id) AS m FROM order_items GROUP BY product_id) f
  ON f.product_id = l.product_id AND f.m = l.order_item_id
"""

# ------------------------------------------------------------------- joins


def order_customer_names(spark: SparkSession, data: Data) -> DataFrame:
    """Each order with its customer's full name and its status (inner join)."""
    shop = shop_tables(spark, data)
    names = shop.customers.select("customer_id", X.full_name().alias("customer_name"))
    return shop.orders.join(names, "customer_id").select("order_id", "customer_name", "status", "ordered_at")


ORDER_CUSTOMER_NAMES_SQL = """
SELECT o.order_id, concat_ws(' ', c.first_name, c.last_name) AS customer_name, o.status, o.ordered_at
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
"""


def customers_with_their_orders(spark: SparkSession, data: Data) -> DataFrame:
    """Every customer with each of their orders; customers without orders padded
    (a left outer join, built so the busiest customers' orders can be split)."""
    shop = shop_tables(spark, data)
    out = padded_outer_join(shop.customers.select("customer_id", "first_name", "last_name"),
                            shop.orders.select("customer_id", "order_id", "status", "ordered_at"),
                            "customer_id", "customer_id")
    return out.select("customer_id", "first_name", "last_name", "order_id", "status", "ordered_at")


CUSTOMERS_WITH_THEIR_ORDERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.status, o.ordered_at
FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
"""


def products_with_their_lines(spark: SparkSession, data: Data) -> DataFrame:
    """Every product with each of its lines; never-sold products padded (lines
    right-joined to products, built so the best-selling product's lines can be
    split across tasks)."""
    shop = shop_tables(spark, data)
    lines = distinct_lines(shop).select("product_id", "order_item_id", "order_id", "quantity")
    out = padded_outer_join(shop.products.select("product_id", "name"), lines, "product_id", "product_id")
    return out.select("product_id", "name", "order_item_id", "order_id", "quantity")


PRODUCTS_WITH_THEIR_LINES_SQL = """
SELECT p.product_id, p.name, l.order_item_id, l.order_id, l.quantity
FROM (SELECT DISTINCT * FROM order_items) l RIGHT JOIN products p ON p.product_id = l.product_id
"""


def customers_full_join_orders(spark: SparkSession, data: Data) -> DataFrame:
    """Customers and orders matched on customer, unmatched rows of both sides kept (full join)."""
    shop = shop_tables(spark, data)
    customers = shop.customers.select("customer_id", "email")
    orders = shop.orders.select("order_id", F.col("customer_id").alias("order_customer_id"))
    out = padded_outer_join(customers, orders, "customer_id", "order_customer_id", keep_unmatched_many=True)
    return out.select("customer_id", "email", "order_id", "order_customer_id")


CUSTOMERS_FULL_JOIN_ORDERS_SQL = """
SELECT c.customer_id, c.email, o.order_id, o.customer_id AS order_customer_id
FROM customers c FULL OUTER JOIN shop_orders o ON o.customer_id = c.customer_id
"""


def customers_without_orders(spark: SparkSession, data: Data, since: str | None = None) -> DataFrame:
    """Customers who never placed an order (since ``since``, when given): an anti-join."""
    shop = shop_tables(spark, data)
    orders = shop.orders
    if since is not None:
        orders = orders.filter(X.in_time_range("ordered_at", since, lo_inclusive=True))
    # distinct buyer ids first: the busiest customer collapses before the shuffle
    return (shop.customers.join(orders.select("customer_id").distinct(), "customer_id", "left_anti")
            .select("customer_id", "first_name", "last_name", "email"))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, c.email FROM customers c
LEFT JOIN shop_orders o ON o.customer_id = c.customer_id WHERE o.order_id IS NULL
"""


def products_never_ordered(spark: SparkSession, data: Data) -> DataFrame:
    """Products on no order line; a cancelled order's line still counts as ordered."""
    shop = shop_tables(spark, data)
    # distinct sold ids first: the best-selling product collapses before the shuffle
    return (shop.products.join(shop.items.select("product_id").distinct(), "product_id", "left_anti")
            .select("product_id", "sku", "name", "unit_price"))


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT p.product_id, p.sku, p.name, p.unit_price FROM products p
WHERE p.product_id NOT IN (SELECT product_id FROM order_items)
"""


def order_line_details(spark: SparkSession, data: Data, order_id: int | None = None) -> DataFrame:
    """Order lines with their order and product, for all orders or one given order."""
    shop = shop_tables(spark, data)
    lines = lines_with_orders(shop)
    if order_id is not None:
        lines = lines.filter(F.col("order_id") == order_id)
    products = shop.products.select("product_id", F.col("name").alias("product_name"))
    return (lines.join(products, "product_id")
            .select("order_id", "ordered_at", "status", "order_item_id", "quantity", "unit_price",
                    "product_name", X.line_revenue().alias("line_total")))


ORDER_LINE_DETAILS_SQL = """
SELECT o.order_id, o.ordered_at, o.status, l.order_item_id, l.quantity, l.unit_price,
       p.name AS product_name, l.quantity * l.unit_price AS line_total
FROM (SELECT DISTINCT * FROM order_items) l JOIN shop_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
"""


def lines_below_list_price(spark: SparkSession, data: Data) -> DataFrame:
    """Lines sold below their product's current list price (equi-join plus a condition)."""
    shop = shop_tables(spark, data)
    lines = distinct_lines(shop).select("order_item_id", "product_id", F.col("unit_price").alias("paid_price"))
    products = shop.products.select(F.col("product_id").alias("_pid"), F.col("unit_price").alias("list_price"))
    joined = lines.join(products, (lines.product_id == products._pid) & (lines.paid_price < products.list_price))
    return joined.select("order_item_id", "product_id", "paid_price", "list_price",
                         (F.col("list_price") - F.col("paid_price")).alias("discount"))


LINES_BELOW_LIST_PRICE_SQL = """
SELECT l.order_item_id, l.product_id, l.unit_price AS paid_price, p.unit_price AS list_price,
       p.unit_price - l.unit_price AS discount
FROM (SELECT DISTINCT * FROM order_items) l JOIN products p
  ON p.product_id = l.product_id AND l.unit_price < p.unit_price
"""


def customers_with_cancelled_orders(spark: SparkSession, data: Data, form: str = "semi") -> DataFrame:
    """Customers with at least one cancelled order, each once.

    ``form`` 'semi' is the IN-subquery form, a left semi-join; 'cte' names the
    distinct cancelled buyers as an intermediate and joins it on the shared
    column (JOIN ... USING). Both return the same rows; Spark plans the IN
    form as the semi-join too.
    """
    shop = shop_tables(spark, data)
    cancelled = shop.orders.filter(X.is_cancelled("status")).select("customer_id").distinct()
    if form == "cte":
        joined = shop.customers.join(cancelled, "customer_id")
    else:
        joined = shop.customers.join(cancelled, "customer_id", "left_semi")
    return joined.select("customer_id", "first_name", "last_name")


CUSTOMERS_WITH_CANCELLED_ORDERS_SQL = """
SELECT customer_id, first_name, last_name FROM customers
WHERE customer_id IN (SELECT customer_id FROM shop_orders WHERE lower(trim(status)) = 'cancelled')
"""


def above_category_average(spark: SparkSession, data: Data) -> DataFrame:
    """Products priced strictly above their own category's mean price.

    The correlated subquery becomes an aggregate joined back. The mean is
    never rounded: price x count > sum is tested in exact decimals.
    """
    shop = shop_tables(spark, data)
    stats = (shop.products.filter(F.col("unit_price").isNotNull()).groupBy("category_id")
             .agg(F.sum("unit_price").alias("_sum"), F.count("unit_price").alias("_n")))
    p = shop.products.filter(F.col("unit_price").isNotNull())
    return (p.join(stats, "category_id")
            .filter(F.col("unit_price") * F.col("_n") > F.col("_sum"))
            .select("product_id", "category_id", "name", "unit_price"))


ABOVE_CATEGORY_AVERAGE_SQL = """
SELECT p.product_id, p.category_id, p.name, p.unit_price FROM products p
WHERE p.unit_price * (SELECT count(q.unit_price) FROM products q WHERE q.category_id = p.category_id)
    > (SELECT sum(q.unit_price) FROM products q WHERE q.category_id = p.category_id)
"""

# ---------------------------------------------------------- views, routines


def order_totals(shop: ShopTables) -> DataFrame:
    """Per-order totals for every status; orders without a priced line are absent."""
    totals = (distinct_lines(shop).filter(F.col("unit_price").isNotNull())
              .groupBy("order_id").agg(F.sum(X.line_revenue()).alias("total")))
    return shop.orders.join(totals, "order_id").select("order_id", "customer_id", "status", "total")


def view_order_totals(spark: SparkSession, data: Data, min_total: str = "100.00",
                      view_name: str = "order_totals") -> DataFrame:
    """Register per-order totals as a named view (no data held) and query it for
    orders above ``min_total``."""
    shop = shop_tables(spark, data)
    order_totals(shop).createOrReplaceTempView(view_name)
    return spark.sql(f"SELECT * FROM {view_name} WHERE total > CAST({float(min_total)!r} AS DECIMAL(10,2))")


VIEW_ORDER_TOTALS_SQL = """
SELECT o.order_id, o.customer_id, o.status, t.total FROM shop_orders o JOIN (
  SELECT order_id, sum(quantity * unit_price) AS total FROM (SELECT DISTINCT * FROM order_items)
  WHERE unit_price IS NOT NULL GROUP BY order_id) t ON t.order_id = o.order_id
WHERE t.total > 100.00
"""


def product_revenue(shop: ShopTables) -> DataFrame:
    """Revenue per existing product over all lines, any status."""
    per_product = distinct_lines(shop).groupBy("product_id").agg(F.sum(X.line_revenue()).alias("revenue"))
    return per_product.join(shop.products.select("product_id", "name"), "product_id").select(
        "product_id", "name", "revenue")


def view_product_revenue(spark: SparkSession, data: Data, min_revenue: str = "200.00",
                         view_name: str = "product_revenue") -> DataFrame:
    """Register product revenue as a named view and query it for products above a revenue."""
    shop = shop_tables(spark, data)
    product_revenue(shop).createOrReplaceTempView(view_name)
    return spark.sql(f"SELECT * FROM {view_name} WHERE revenue > CAST({float(min_revenue)!r} AS DECIMAL(10,2))")


VIEW_PRODUCT_REVENUE_SQL = """
SELECT p.product_id, p.name, sum(l.quantity * l.unit_price) AS revenue
FROM (SELECT DISTINCT * FROM order_items) l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name HAVING sum(l.quantity * l.unit_price) > 200.00
"""


def customer_order_count(spark: SparkSession, data: Data) -> DataFrame:
    """The order-count routine as a set operation: orders per customer, 0 when none."""
    shop = shop_tables(spark, data)
    counts = shop.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return (shop.customers.select("customer_id").join(counts, "customer_id", "left")
            .select("customer_id", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count")))


CUSTOMER_ORDER_COUNT_SQL = """
SELECT c.customer_id, count(o.order_id) AS order_count FROM customers c
LEFT JOIN shop_orders o ON o.customer_id = c.customer_id GROUP BY c.customer_id
"""


def products_created_local_time(spark: SparkSession, data: Data, zone: str = "Europe/Berlin") -> DataFrame:
    """Product creation instants as wall-clock time in ``zone`` (daylight saving included)."""
    shop = shop_tables(spark, data)
    local = X.wall_clock_in_zone("created_at", zone)
    return shop.products.select("product_id", X.utc_wall_clock("created_at").alias("created_utc"),
                                local.alias("created_local"), F.to_date(local).alias("created_local_date"))


PRODUCTS_CREATED_LOCAL_TIME_SQL = """
SELECT product_id, timezone('UTC', created_at) AS created_utc,
       timezone('Europe/Berlin', created_at) AS created_local,
       CAST(timezone('Europe/Berlin', created_at) AS DATE) AS created_local_date
FROM products
"""

# ------------------------------------------------------------ sales reports


def customer_360(spark: SparkSession, data: Data) -> DataFrame:
    """One summary row per customer: order counts, sales spend, first and last
    order, and spend rank (1 plus the number of customers spending more)."""
    from martlet.operators.ranking import rank_by

    shop = shop_tables(spark, data)
    per_order = shop.orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(X.is_cancelled("status"), 1)).alias("cancelled_orders"),
        F.min("ordered_at").alias("first_order_at"), F.max("ordered_at").alias("last_order_at"))
    spend = sale_lines(shop).groupBy("customer_id").agg(F.sum(X.line_revenue()).alias("_spend"))
    base = (shop.customers.select("customer_id", X.full_name().alias("full_name"))
            .join(per_order, "customer_id", "left").join(spend, "customer_id", "left")
            .select("customer_id", "full_name",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("cancelled_orders", F.lit(0)).cast("long").alias("cancelled_orders"),
                    F.coalesce("_spend", F.lit(0).cast("decimal(31,2)")).cast("decimal(31,2)").alias("spend"),
                    "first_order_at", "last_order_at"))
    return rank_by(base, "spend", out="spend_rank")


CUSTOMER_360_SQL = """
WITH spend AS (
  SELECT o.customer_id, sum(l.quantity * l.unit_price) AS s
  FROM (SELECT DISTINCT * FROM order_items) l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false GROUP BY o.customer_id),
base AS (
  SELECT c.customer_id, concat_ws(' ', c.first_name, c.last_name) AS full_name,
    (SELECT count(*) FROM shop_orders o WHERE o.customer_id = c.customer_id) AS orders,
    (SELECT count(*) FROM shop_orders o WHERE o.customer_id = c.customer_id
       AND lower(trim(o.status)) = 'cancelled') AS cancelled_orders,
    coalesce(s.s, 0) AS spend,
    (SELECT min(ordered_at) FROM shop_orders o WHERE o.customer_id = c.customer_id) AS first_order_at,
    (SELECT max(ordered_at) FROM shop_orders o WHERE o.customer_id = c.customer_id) AS last_order_at
  FROM customers c LEFT JOIN spend s ON s.customer_id = c.customer_id)
SELECT *, rank() OVER (ORDER BY spend DESC) AS spend_rank FROM base
"""


def reorder_interval_stats(spark: SparkSession, data: Data) -> DataFrame:
    """Mean and longest gap (days, fractional) between a customer's consecutive orders."""
    from martlet.operators.sequence import sequence_in_groups

    shop = shop_tables(spark, data)
    seq = sequence_in_groups(shop.orders.select("customer_id", "order_id", "ordered_at"), ["customer_id"],
                             ["ordered_at", "order_id"], F.date_trunc("month", "ordered_at"),
                             previous={"_prev": "ordered_at"}, keys_present=True)
    gap = (X.wall_micros("ordered_at") - X.wall_micros("_prev")) / F.lit(86400.0 * 1e6)
    return (seq.filter(F.col("_prev").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("gaps"), F.avg(gap).alias("mean_gap_days"),
                 F.max(gap).alias("max_gap_days")))


REORDER_INTERVAL_STATS_SQL = """
SELECT customer_id, count(*) AS gaps, avg(g) AS mean_gap_days, max(g) AS max_gap_days FROM (
  SELECT customer_id, (epoch(ordered_at) - epoch(lag(ordered_at) OVER w)) / 86400.0 AS g
  FROM shop_orders WINDOW w AS (PARTITION BY customer_id ORDER BY ordered_at, order_id))
WHERE g IS NOT NULL GROUP BY customer_id
"""


def daily_product_sales(spark: SparkSession, data: Data) -> DataFrame:
    """Units and sales revenue per product per day; partial aggregation absorbs
    the best-selling product before the shuffle."""
    shop = shop_tables(spark, data)
    return (sale_lines(shop).groupBy("product_id", X.date_of("ordered_at").alias("day"))
            .agg(F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("lines"),
                 F.sum(X.line_revenue()).alias("revenue")))


DAILY_PRODUCT_SALES_SQL = """
SELECT l.product_id, CAST(o.ordered_at AS DATE) AS day, sum(l.quantity) AS units, count(*) AS lines,
       sum(l.quantity * l.unit_price) AS revenue
FROM (SELECT DISTINCT * FROM order_items) l JOIN shop_orders o ON o.order_id = l.order_id
WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false
GROUP BY 1, 2
"""


def price_drift_by_product(spark: SparkSession, data: Data) -> DataFrame:
    """Each product's list price against the prices actually paid on its lines.

    Lines are counted per product and price before the join, so the
    best-selling product costs no more than its number of prices.
    """
    shop = shop_tables(spark, data)
    products = shop.products.select("product_id", F.col("unit_price").alias("list_price"))
    prices = (distinct_lines(shop).filter(F.col("unit_price").isNotNull())
              .groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n")))
    paid = F.sum(F.col("unit_price") * F.col("_n").cast("decimal(20,0)")).cast("double")
    below = F.when(F.col("unit_price") < F.col("list_price"), F.col("_n")).otherwise(0)
    return prices.join(products, "product_id").groupBy("product_id", "list_price").agg(
        F.sum("_n").alias("lines"), F.min("unit_price").alias("min_paid"),
        F.max("unit_price").alias("max_paid"), (paid / F.sum("_n")).alias("avg_paid"),
        F.sum(below).alias("below_list"))


PRICE_DRIFT_BY_PRODUCT_SQL = """
SELECT p.product_id, p.unit_price AS list_price, count(*) AS lines, min(l.unit_price) AS min_paid,
       max(l.unit_price) AS max_paid, avg(l.unit_price)::DOUBLE AS avg_paid,
       count(*) FILTER (WHERE l.unit_price < p.unit_price) AS below_list
FROM (SELECT DISTINCT * FROM order_items) l JOIN products p ON p.product_id = l.product_id
WHERE l.unit_price IS NOT NULL GROUP BY p.product_id, p.unit_price
"""


def country_monthly_sales(spark: SparkSession, data: Data) -> DataFrame:
    """Sales revenue and distinct buyers per customer country (trimmed) and month."""
    shop = shop_tables(spark, data)
    # one row per customer and month before the join: busy customers are small there
    spend = (sale_lines(shop).groupBy("customer_id", X.year_month("ordered_at").alias("month"))
             .agg(F.sum(X.line_revenue()).alias("_rev")))
    countries = shop.customers.select("customer_id", F.trim("country").alias("country"))
    return (spend.join(countries, "customer_id").groupBy("country", "month")
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("_rev").cast("decimal(31,2)").alias("revenue")))


COUNTRY_MONTHLY_SALES_SQL = """
SELECT trim(c.country) AS country, strftime(o.ordered_at, '%Y-%m') AS month,
       count(DISTINCT o.customer_id) AS buyers, sum(l.quantity * l.unit_price) AS revenue
FROM (SELECT DISTINCT * FROM order_items) l JOIN shop_orders o ON o.order_id = l.order_id
JOIN customers c ON c.customer_id = o.customer_id
WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false
GROUP BY 1, 2
"""


def approx_daily_distinct_buyers(spark: SparkSession, data: Data, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per sales day.

    HyperLogLog sketches are built per partition and merged per day. The
    sketch keeps exact hash coupons while a day has few buyers, so small days
    are (almost) exact and large days stay within about 1%.
    """
    shop = shop_tables(spark, data)
    return (sale_lines(shop).groupBy(X.date_of("ordered_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double")
                 .alias("buyers")))


def order_status_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Orders, lines and revenue per normalized status, and whether it is a sale."""
    shop = shop_tables(spark, data)
    per_order = (distinct_lines(shop).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum(X.line_revenue()).alias("_rev")))
    orders = shop.orders.select("order_id", X.normalized("status").alias("status"))
    return (orders.join(per_order, "order_id", "left").groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
                 F.sum("_rev").cast("decimal(31,2)").alias("revenue"))
            .withColumn("is_sale", X.is_sale("status")))


ORDER_STATUS_SUMMARY_SQL = """
SELECT lower(trim(o.status)) AS status, count(DISTINCT o.order_id) AS orders, count(l.order_item_id) AS lines,
       sum(l.quantity * l.unit_price) AS revenue,
       coalesce(lower(trim(o.status)) = 'cancelled', false) = false AS is_sale
FROM shop_orders o LEFT JOIN (SELECT DISTINCT * FROM order_items) l ON l.order_id = o.order_id
GROUP BY 1
"""


def products_bought_together(spark: SparkSession, data: Data) -> DataFrame:
    """Every pair of products that share a sale order, with the number of such
    orders and how much more often than by chance (lift).

    Orders hold few lines, so pairs are formed within orders; a best-selling
    product's pairs are counted partially before the shuffle.
    """
    shop = shop_tables(spark, data)
    held = (sale_lines(shop).join(shop.products.select("product_id"), "product_id", "left_semi")
            .groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    later = F.expr("flatten(transform(products, (a, i) -> "
                   "transform(slice(products, i + 2, size(products)), b -> struct(a AS product_a, b AS product_b))))")
    together = (held.select(F.explode(later).alias("pair")).groupBy("pair.product_a", "pair.product_b")
                .agg(F.count(F.lit(1)).alias("orders_together")))
    single = held.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    orders = held.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (together.join(single.select(F.col("product_id").alias("product_a"), F.col("n").alias("a")), "product_a")
            .join(single.select(F.col("product_id").alias("product_b"), F.col("n").alias("b")), "product_b")
            .select("product_a", "product_b", "orders_together",
                    (F.col("orders_together") * orders / (F.col("a").cast("double") * F.col("b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT l.order_id, l.product_id FROM order_items l JOIN shop_orders o ON o.order_id = l.order_id
              JOIN products p ON p.product_id = l.product_id
              WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false),
single AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (any_value(a.n)::DOUBLE * any_value(b.n)) AS lift
FROM held x JOIN held y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN single a ON a.product_id = x.product_id JOIN single b ON b.product_id = y.product_id
GROUP BY 1, 2
"""


def customer_cohort_retention(spark: SparkSession, data: Data) -> DataFrame:
    """Per month of first purchase, how many of its customers buy again in each
    later month. Purchases are orders that are not cancelled."""
    shop = shop_tables(spark, data)
    month = F.year("ordered_at") * 12 + F.month("ordered_at") - 1
    # one row per customer and month of purchase, whatever the number of orders
    active = (shop.orders.filter(X.is_sale("status")).select("customer_id", month.alias("month")).distinct()
              .join(shop.customers.select("customer_id"), "customer_id", "left_semi"))
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    counts = (active.join(first, "customer_id").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return counts.join(sizes, "cohort").select(
        name.alias("cohort_month"), "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT o.customer_id, date_trunc('month', o.ordered_at) AS m FROM shop_orders o
           JOIN customers c ON c.customer_id = o.customer_id
           WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false),
f AS (SELECT customer_id, min(m) AS cohort FROM p GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, datediff('month', f.cohort, p.m)::INTEGER AS months_since,
       count(*) AS customers, any_value(s.cohort_size) AS cohort_size, count(*) / any_value(s.cohort_size) AS retention
FROM p JOIN f ON f.customer_id = p.customer_id JOIN s ON s.cohort = f.cohort GROUP BY 1, 2
"""
