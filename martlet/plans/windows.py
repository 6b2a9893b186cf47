"""Window queries: running totals, ranks, per-customer sequences, top-k.

Global ranks use ``martlet.operators.ranking`` (bucketed, so no single task
sees the whole table); per-customer sequences use
``martlet.operators.sequence`` (split by month, so the busiest customer is
spread over many tasks). Top-k reports use a sort with a limit, which Spark
plans as a per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions import expressions as X
from martlet.operators.ranking import number_rows, rank_by
from martlet.operators.sequence import sequence_in_groups
from martlet.plans.lines import sale_lines
from martlet.sources.tables import ShopTables, shop_tables

Data = "str | ShopTables"


def customer_spend(shop: ShopTables) -> DataFrame:
    """Sales spend per customer over priced lines of non-cancelled orders."""
    return (sale_lines(shop).filter(F.col("unit_price").isNotNull())
            .groupBy("customer_id").agg(F.sum(X.line_revenue()).alias("spend")))


SPEND_CTE = """
WITH spend AS (
  SELECT o.customer_id, sum(l.quantity * l.unit_price) AS spend
  FROM (SELECT DISTINCT * FROM order_items) l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false AND l.unit_price IS NOT NULL
  GROUP BY o.customer_id)
"""


def running_daily_revenue(spark: SparkSession, data: Data) -> DataFrame:
    """Daily sales revenue and its running total over days.

    The running sum runs over one row per day: the calendar span bounds that
    table (a few thousand rows), so ordering it in one partition is cheap.
    """
    shop = shop_tables(spark, data)
    daily = (sale_lines(shop).filter(F.col("unit_price").isNotNull())
             .groupBy(X.date_of("ordered_at").alias("day")).agg(F.sum(X.line_revenue()).alias("revenue")))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("revenue").over(upto).cast("decimal(38,2)"))


RUNNING_DAILY_REVENUE_SQL = """
SELECT day, revenue, sum(revenue) OVER (ORDER BY day) AS running_revenue FROM (
  SELECT CAST(o.ordered_at AS DATE) AS day, sum(l.quantity * l.unit_price) AS revenue
  FROM (SELECT DISTINCT * FROM order_items) l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false AND l.unit_price IS NOT NULL
  GROUP BY 1)
"""


def customer_spend_rank(spark: SparkSession, data: Data) -> DataFrame:
    """Buyers ranked by total spend; ties share a rank and leave a gap."""
    shop = shop_tables(spark, data)
    return rank_by(customer_spend(shop), "spend", out="spend_rank")


CUSTOMER_SPEND_RANK_SQL = SPEND_CTE + """
SELECT customer_id, spend, rank() OVER (ORDER BY spend DESC) AS spend_rank FROM spend
"""


def top_customers_with_ties(spark: SparkSession, data: Data, n: int = 5) -> DataFrame:
    """The top ``n`` customers by spend, keeping everyone tied at the cut."""
    shop = shop_tables(spark, data)
    spend = customer_spend(shop)
    # the n-th best spend is the cut (a scalar subquery over a top-n); every
    # customer at or above it is in, and everyone better than a customer is too
    cut = spend.orderBy(F.desc("spend")).limit(n).agg(F.min("spend"))
    top = spend.filter(F.col("spend") >= cut.scalar())
    ranked = rank_by(top, "spend", out="spend_rank", buckets=1)
    return ranked.filter(F.col("spend_rank") <= n)


TOP_CUSTOMERS_WITH_TIES_SQL = SPEND_CTE + """
SELECT * FROM (SELECT customer_id, spend, rank() OVER (ORDER BY spend DESC) AS spend_rank FROM spend)
WHERE spend_rank <= 5
"""


def top_customers_by_spend(spark: SparkSession, data: Data, n: int = 5) -> DataFrame:
    """The ``n`` biggest spenders, ties broken by customer id (exactly n rows)."""
    shop = shop_tables(spark, data)
    return customer_spend(shop).orderBy(F.desc("spend"), "customer_id").limit(n)


TOP_CUSTOMERS_BY_SPEND_SQL = SPEND_CTE + """
SELECT customer_id, spend FROM spend ORDER BY spend DESC, customer_id LIMIT 5
"""


def previous_order_lag(spark: SparkSession, data: Data) -> DataFrame:
    """Each order with the time of the same customer's previous order (any status)."""
    shop = shop_tables(spark, data)
    orders = shop.orders.select("order_id", "customer_id", "ordered_at")
    out = sequence_in_groups(orders, ["customer_id"], ["ordered_at", "order_id"],
                             F.date_trunc("month", "ordered_at"), previous={"previous_ordered_at": "ordered_at"},
                             keys_present=True)
    return out.select("order_id", "customer_id", "ordered_at", "previous_ordered_at")


PREVIOUS_ORDER_LAG_SQL = """
SELECT order_id, customer_id, ordered_at,
       lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) AS previous_ordered_at
FROM shop_orders
"""


def order_sequence_number(spark: SparkSession, data: Data) -> DataFrame:
    """Each customer's orders numbered 1, 2, 3 in time order, ties by order id."""
    shop = shop_tables(spark, data)
    orders = shop.orders.select("order_id", "customer_id", "ordered_at")
    out = sequence_in_groups(orders, ["customer_id"], ["ordered_at", "order_id"],
                             F.date_trunc("month", "ordered_at"), number="order_number", keys_present=True)
    return out.select("order_id", "customer_id", "ordered_at", "order_number")


ORDER_SEQUENCE_NUMBER_SQL = """
SELECT order_id, customer_id, ordered_at,
       row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) AS order_number
FROM shop_orders
"""


def product_revenue_dense_rank(spark: SparkSession, data: Data) -> DataFrame:
    """Dense rank of products by sales revenue within their category."""
    shop = shop_tables(spark, data)
    revenue = (sale_lines(shop).filter(F.col("unit_price").isNotNull())
               .groupBy("product_id").agg(F.sum(X.line_revenue()).alias("revenue"))
               .join(shop.products.select("product_id", "category_id"), "product_id"))
    ranked = rank_by(revenue, "revenue", out="revenue_rank", by=["category_id"], dense=True)
    return ranked.select("category_id", "product_id", "revenue", "revenue_rank")


PRODUCT_REVENUE_DENSE_RANK_SQL = """
SELECT p.category_id, r.product_id, r.revenue,
       dense_rank() OVER (PARTITION BY p.category_id ORDER BY r.revenue DESC) AS revenue_rank
FROM (SELECT l.product_id, sum(l.quantity * l.unit_price) AS revenue
      FROM (SELECT DISTINCT * FROM order_items) l JOIN shop_orders o ON o.order_id = l.order_id
      WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false AND l.unit_price IS NOT NULL
      GROUP BY l.product_id) r
JOIN products p ON p.product_id = r.product_id
"""


def priciest_product_per_category(spark: SparkSession, data: Data) -> DataFrame:
    """The single dearest product of each category; the lowest product id wins a tie.

    A max over (price, -id) per category: partial aggregation, no sort.
    """
    shop = shop_tables(spark, data)
    best = (shop.products.filter(F.col("unit_price").isNotNull()).groupBy("category_id")
            .agg(F.max(F.struct("unit_price", (-F.col("product_id")).alias("_neg"), "product_id", "name"))
                 .alias("_b")))
    cats = shop.categories.select("category_id", F.col("name").alias("category_name"))
    return (best.join(cats, "category_id")
            .select("category_id", "category_name", "_b.product_id", "_b.name", "_b.unit_price"))


PRICIEST_PRODUCT_PER_CATEGORY_SQL = """
SELECT category_id, category_name, product_id, name, unit_price FROM (
  SELECT c.category_id, c.name AS category_name, p.product_id, p.name, p.unit_price,
         row_number() OVER (PARTITION BY c.category_id ORDER BY p.unit_price DESC, p.product_id) AS rn
  FROM products p JOIN categories c ON c.category_id = p.category_id WHERE p.unit_price IS NOT NULL)
WHERE rn = 1
"""


def latest_orders(spark: SparkSession, data: Data, n: int = 5) -> DataFrame:
    """The ``n`` most recent orders of any status, ties by order id descending."""
    shop = shop_tables(spark, data)
    return shop.orders.orderBy(F.desc("ordered_at"), F.desc("order_id")).limit(n)


LATEST_ORDERS_SQL = """
SELECT order_id, customer_id, status, ordered_at FROM shop_orders ORDER BY ordered_at DESC, order_id DESC LIMIT 5
"""


def products_by_price(spark: SparkSession, data: Data) -> DataFrame:
    """Products from cheapest to dearest, then by name (binary order), then id,
    with their 1-based position."""
    shop = shop_tables(spark, data)
    priced = shop.products.filter(F.col("unit_price").isNotNull()).select("product_id", "name", "unit_price")
    numbered = number_rows(priced, ["unit_price", "name", "product_id"], out="position")
    return numbered.select("position", "product_id", "name", "unit_price").orderBy("position")


PRODUCTS_BY_PRICE_SQL = """
SELECT row_number() OVER (ORDER BY unit_price, name, product_id) AS position,
       product_id, name, unit_price
FROM products WHERE unit_price IS NOT NULL
ORDER BY position
"""


def any_orders_sample(spark: SparkSession, data: Data, n: int = 10) -> DataFrame:
    """Any ``n`` orders without sorting: a plain limit, which stops reading early."""
    shop = shop_tables(spark, data)
    return shop.orders.limit(n)
