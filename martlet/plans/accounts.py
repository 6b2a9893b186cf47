"""Merging the accounts of people who registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import expressions as X
from martlet.operators import cdc
from martlet.operators.components import connected_components
from martlet.plans.integrity import publish_together
from martlet.session import new_work_dir
from martlet.sources.store import TableStore
from martlet.sources.tables import ShopTables, shop_tables


def same_person(accounts: DataFrame) -> DataFrame:
    """(customer_id, person) for accounts that share an email with another one, directly or through others.

    ``accounts`` has a row per customer_id and email it ever had. Emails are
    compared trimmed and lower-cased; null and blank ones link nobody. An email
    links each of its accounts to its lowest one only, so one that very many
    accounts use adds as many links as accounts.
    """
    emails = accounts.select("customer_id", X.normalized("email").alias("email")).filter("email <> ''").distinct()
    lowest = emails.groupBy("email").agg(F.min("customer_id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = emails.join(lowest, "email").select(F.col("customer_id").alias("a"), "b")
    return connected_components(links).select(F.col("node").alias("customer_id"), F.col("component").alias("person"))


def merge_customer_accounts(spark: SparkSession, data: "str | ShopTables", target: str | None = None) -> DataFrame:
    """Give each person one account, so that no email belongs to two customers, and move their orders to it.

    The account kept is the person's lowest one among the stored customers.
    Customers without the merged accounts, and orders under the accounts kept,
    are published together. Returns one row per account: which one it became,
    how many its person had, and how many orders moved.
    """
    shop = shop_tables(spark, data)
    changes = cdc.normalized_changes(shop.customer_changes).filter(F.col("op").isin("insert", "update"))
    rows = (shop.customers.select("customer_id", "email", F.lit(True).alias("stored"))
            .union(changes.select("customer_id", "email", F.lit(False))))
    accounts = (rows.groupBy("customer_id").agg(F.max("stored").alias("stored"))
                .join(same_person(rows), "customer_id", "left")
                .withColumn("person", F.coalesce("person", "customer_id")))
    kept = accounts.groupBy("person").agg(
        F.coalesce(F.min(F.when(F.col("stored"), F.col("customer_id"))), F.min("customer_id")).alias("kept_id"),
        F.count(F.lit(1)).alias("accounts"))
    orders = shop.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    moved = F.when(F.col("kept_id") != F.col("customer_id"), F.col("orders"))
    store = TableStore(spark, target or new_work_dir(spark, "accounts"))
    store.replace("merged_accounts", accounts.join(kept, "person").join(orders, "customer_id", "left").select(
        "customer_id", "kept_id", "accounts", F.coalesce(moved, F.lit(0)).cast("long").alias("orders_moved")))
    merged = store.read("merged_accounts")
    gone = merged.filter("customer_id <> kept_id").select("customer_id", "kept_id")
    owner = F.coalesce("kept_id", "customer_id").alias("customer_id")
    publish_together(store, {
        "customers": shop.customers.join(gone, "customer_id", "left_anti").select(shop.customers.columns),
        "shop_orders": shop.orders.join(gone, "customer_id", "left").select(
            *[owner if c == "customer_id" else c for c in shop.orders.columns])})
    return merged


MERGE_CUSTOMER_ACCOUNTS_SQL = """
WITH RECURSIVE r AS (
  SELECT customer_id, lower(trim(email)) AS email, true AS stored FROM customers UNION
  SELECT customer_id, lower(trim(email)), false FROM customer_changes WHERE lower(trim(op)) IN ('insert', 'update')),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM r a JOIN r b ON a.email = b.email AND a.email <> ''),
reach AS (SELECT DISTINCT customer_id AS a, customer_id AS b FROM r UNION
          SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
k AS (SELECT a AS customer_id, coalesce(min(b) FILTER (b IN (SELECT customer_id FROM customers)), min(b)) AS kept_id,
             count(*) AS accounts FROM reach GROUP BY 1)
SELECT customer_id, kept_id, accounts, CASE WHEN kept_id = customer_id THEN 0 ELSE
       (SELECT count(*) FROM shop_orders o WHERE o.customer_id = k.customer_id) END AS orders_moved
FROM k
"""
