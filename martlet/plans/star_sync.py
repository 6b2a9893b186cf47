"""Keeping a loaded star in step with changes to orders, customers and products.

The sales load looks at new line ids only. This job follows the three change
feeds: it finds the lines whose facts a change can affect, works out what they
are now, and adds, changes or removes exactly the facts that differ. What it
learned from the feeds is kept per order, customer and product, so each run reads
only the new part of a feed; how far each feed was followed is stored last, and a
run that stopped is repaired by the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions import expressions as X
from martlet.operators import cdc
from martlet.operators.changes import assign_surrogate_keys, differs
from martlet.operators.dedupe import distinct_rows
from martlet.operators.seen import with_ids
from martlet.plans.changes import CUSTOMER_ATTRS, apply_order_summary, order_event_summary
from martlet.plans.warehouse import (StarWarehouse, fact_rows, highest_sale_key, load_increment, merge_dates,
                                     merge_dimension, write_mark)
from martlet.session import new_work_dir
from martlet.sources.ranged import RangedTable
from martlet.sources.tables import ShopTables, shop_tables

#: Per feed: its sequence column, and the job under which its position is stored.
FEEDS = {"order_events": ("event_id", "star_order_events"),
         "customer_changes": ("change_id", "star_customer_changes"),
         "product_changes": ("change_id", "star_product_changes")}
PRODUCT_ATTRS = ["category_id", "sku", "name", "unit_price"]


def _position(wh: StarWarehouse, job: str) -> int:
    """The last id of a feed that the star has followed, -1 before the first."""
    row = wh.control().filter(F.col("job_name") == job).agg(F.max("last_watermark")).first()
    return -1 if row[0] is None else int(row[0])


def _remember(wh: StarWarehouse, name: str, key: str, new: DataFrame, merge) -> RangedTable:
    """Merge what a slice of a feed says per key into what is stored; merging it again changes nothing."""
    table = RangedTable(wh.spark, f"{wh.root}/{name}", T.StructType([f for f in new.schema.fields]), key)
    table.change(new, lambda stored: merge(stored.unionByName(new)))
    return table


def _latest(key: str):
    """Keeps the row with the highest change id of each key."""
    def merge(rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c not in (key, "change_id")]
        return (rows.groupBy(key).agg(F.max(F.struct("change_id", *columns)).alias("_last"))
                .select(key, "_last.change_id", *[F.col(f"_last.{c}") for c in columns]))
    return merge


def _now(table: DataFrame, changes: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """``table``'s key and attributes after the latest insert or update of each key."""
    return (table.select(key, *attrs).join(changes.select(key, "change_id", *[F.col(a).alias(f"_{a}") for a in attrs]),
                                           key, "full")
            .select(key, *[F.when(F.col("change_id").isNotNull(), F.col(f"_{a}")).otherwise(F.col(a)).alias(a)
                           for a in attrs]))


def follow_changes(shop: ShopTables, wh: StarWarehouse, upto: dict[str, int] | None = None,
                   now: Column | None = None) -> dict[str, int]:
    """Bring the star up to date with the feeds' changes after the stored positions.

    ``upto`` may end a feed's slice at an id. Returns how many facts were added,
    changed and removed. Successive slices give the same star as a single run.
    """
    now = F.current_timestamp() if now is None else now
    slices, ends = {}, {}
    for feed, (seq, job) in FEEDS.items():
        new = shop.table(feed).filter(F.col(seq) > _position(wh, job))
        if upto and feed in upto:
            new = new.filter(F.col(seq) <= upto[feed])
        slices[feed], stats = wh.stage_counted(cdc.normalized_changes(new), feed, {"end": F.max(seq)})
        if stats["end"] is not None:
            ends[job] = int(stats["end"])
    if not ends:
        return {"insert": 0, "update": 0, "delete": 0}

    # what the feeds say so far, per order, customer and product
    events = wh.stage(order_event_summary(slices["order_events"]), "order-changes")
    orders_said = _remember(wh, "order_changes", "order_id", events, lambda rows: rows.groupBy("order_id").agg(
        F.max("_win").alias("_win"), F.max("_ins").alias("_ins"), F.min("_first").alias("_first"))).read()
    said, changed = {}, {}
    for name, key, attrs in (("customer", "customer_id", CUSTOMER_ATTRS), ("product", "product_id", PRODUCT_ATTRS)):
        live = cdc.latest_live_change(slices[f"{name}_changes"].select(key, "change_id", "op", *attrs), key, "change_id")
        changed[name] = wh.stage(live.select(key, "change_id", *attrs), f"{name}-changes")
        said[name] = _remember(wh, f"{name}_changes", key, changed[name], _latest(key)).read()
    customers = _now(shop.customers, said["customer"], "customer_id", CUSTOMER_ATTRS)
    products = (_now(shop.products, said["product"], "product_id", PRODUCT_ATTRS)
                .join(shop.categories.select("category_id", F.col("name").alias("category_name")), "category_id"))

    lines = wh.stage(_affected_lines(shop, events, orders_said, changed), "affected-lines")
    orders_of = lines.select("order_id").distinct()
    orders = apply_order_summary(shop.orders.join(orders_of, "order_id", "left_semi"),
                                 orders_said.join(orders_of, "order_id", "left_semi"))
    sales = (lines.join(orders.filter(X.is_sale("status")), "order_id")
             .join(customers.select("customer_id"), "customer_id", "left_semi")
             .join(products.select("product_id"), "product_id", "left_semi"))
    sales = wh.stage(sales, "affected-sales")

    merge_dates(wh, sales)
    for name, rows, attrs in (
            ("customer", customers, CUSTOMER_ATTRS),
            ("product", products.withColumnRenamed("unit_price", "current_price"),
             ["sku", "name", "category_name", "current_price"])):
        known = wh.table(f"dim_{name}").select(F.col(f"{name}_key").alias(f"{name}_id"))
        wanted = (changed[name].select(f"{name}_id").join(known, f"{name}_id", "left_semi")
                  .union(sales.select(f"{name}_id")).distinct())
        rows = rows.join(wanted, f"{name}_id", "left_semi").select(F.col(f"{name}_id").alias(f"{name}_key"), *attrs)
        merge_dimension(wh, f"dim_{name}", rows, f"{name}_key", attrs, now)
    counts = _replace_facts(wh, lines, fact_rows(sales))
    for job, end in ends.items():
        write_mark(wh, end, now, job=job)
    return counts


def _affected_lines(shop: ShopTables, events: DataFrame, orders_said: DataFrame,
                    changed: dict[str, DataFrame]) -> DataFrame:
    """Lines that a slice of the feeds may add to the facts, remove from them or move within them.

    These are the lines of changed orders, of orders whose customer came with the
    feed, and of products that lack a category, now or in any earlier state.
    """
    newcomers = changed["customer"].select("customer_id").join(shop.customers, "customer_id", "left_anti")
    of_newcomers = (shop.orders.select("order_id", "customer_id")
                    .union(orders_said.select("order_id", "_ins.customer_id"))
                    .join(newcomers, "customer_id", "left_semi").select("order_id"))
    orders = events.select("order_id").union(of_newcomers).distinct()
    stray = (shop.table("product_changes").select("product_id", "category_id")
             .union(shop.products.select("product_id", "category_id"))
             .join(shop.categories, "category_id", "left_anti").select("product_id"))
    new = changed["product"].select("product_id").join(shop.products, "product_id", "left_anti")
    products = changed["product"].select("product_id").join(stray.union(new).distinct(), "product_id", "left_semi")
    return distinct_rows(shop.items.join(orders, "order_id", "left_semi")
                         .unionByName(shop.items.join(products, "product_id", "left_semi")), cluster_by=["order_id"])


def _replace_facts(wh: StarWarehouse, lines: DataFrame, facts: DataFrame) -> dict[str, int]:
    """Make ``facts`` the facts of ``lines``; those that stay the same keep their files' ranges untouched,
    and those that stay at all keep their sale_key."""
    table = wh.ranged["fact_sales"]
    columns = [c for c in facts.columns if c != "order_item_id"]
    held = with_ids(table.read(), "order_item_id", wh.stage_ids(lines, "order_item_id", "affected-ids"))
    both = held.alias("_t").join(facts.alias("_s"), "order_item_id", "full")
    here, there = F.col("_t.order_id").isNotNull(), F.col("_s.order_id").isNotNull()
    action = (F.when(~there, "delete").when(~here, "insert").when(differs(columns), "update").otherwise("same"))
    delta = both.select("order_item_id", "sale_key", *[F.col(f"_s.{c}").alias(c) for c in columns],
                        action.alias("_action")).filter(F.col("_action") != "same")
    kinds = {kind: F.count(F.when(F.col("_action") == kind, 1)) for kind in ("insert", "update", "delete")}
    delta, stats = wh.stage_counted(delta, "fact-changes", kinds | {
        "low": F.min("order_item_id"), "top": F.max("order_item_id")})
    if stats["low"] is not None:
        fresh = assign_surrogate_keys(delta.filter("_action = 'insert'").drop("sale_key"), "sale_key",
                                      ["order_item_id"], start=highest_sale_key(wh),
                                      id_range=(int(stats["low"]), int(stats["top"])), gapless=False)
        new = wh.stage(delta.filter("_action = 'update'").unionByName(fresh).drop("_action"), "new-facts")
        replaced = wh.stage_ids(delta, "order_item_id", "changed-ids")
        table.change(delta, lambda current: (
            with_ids(current, "order_item_id", replaced, present=False).unionByName(new)))
    return {kind: int(stats[kind]) for kind in kinds}


def star_change_sync(spark: SparkSession, data: "str | ShopTables", warehouse: str | None = None) -> DataFrame:
    """Load the star in full, let it follow the three change feeds, and report every fact
    with the country, category and list price of today."""
    shop = shop_tables(spark, data)
    wh = StarWarehouse(spark, warehouse or new_work_dir(spark, "star-sync"))
    load_increment(shop, wh, full=True)
    follow_changes(shop, wh)
    return sales_today(wh)


def sales_today(wh: StarWarehouse) -> DataFrame:
    """The star's facts with the current attributes of their customers and products."""
    return (wh.table("fact_sales").join(wh.table("dim_customer").select("customer_key", "country"), "customer_key")
            .join(wh.table("dim_product").select("product_key", "category_name", "current_price"), "product_key")
            .select("order_item_id", "order_id", "customer_key", "product_key", "date_key", "country", "category_name",
                    "current_price", "revenue"))


#: The facts as the changed orders, customers and products give them at once.
STAR_CHANGE_SYNC_SQL = """
WITH ev AS (SELECT DISTINCT event_id, order_id, lower(trim(op)) AS op, status, customer_id, changed_at
            FROM order_events),
win AS (SELECT order_id, arg_max({'op': op, 'status': status}, event_id) AS w,
               arg_max({'customer': customer_id, 'at': changed_at}, event_id) FILTER (op = 'insert') AS i
        FROM ev GROUP BY 1),
o AS (SELECT order_id, CASE WHEN w IS NULL THEN s.status ELSE w.status END AS status,
             CASE WHEN s.ordered_at IS NULL THEN i.customer ELSE s.customer_id END AS customer_id,
             coalesce(s.ordered_at, i.at) AS ordered_at
      FROM shop_orders s FULL JOIN win USING (order_id) WHERE w IS NULL OR w.op <> 'delete'),
cc AS (SELECT customer_id, arg_max({'country': country}, change_id) AS v FROM customer_changes
       WHERE lower(trim(op)) <> 'delete' GROUP BY 1),
c AS (SELECT customer_id, CASE WHEN v IS NULL THEN country ELSE v.country END AS country
      FROM customers FULL JOIN cc USING (customer_id)),
pc AS (SELECT product_id, arg_max({'category': category_id, 'price': unit_price}, change_id) AS v FROM product_changes
       WHERE lower(trim(op)) <> 'delete' GROUP BY 1),
p AS (SELECT product_id, CASE WHEN v IS NULL THEN category_id ELSE v.category END AS category_id,
             CASE WHEN v IS NULL THEN unit_price ELSE v.price END AS current_price
      FROM products FULL JOIN pc USING (product_id))
SELECT l.order_item_id, l.order_id, o.customer_id AS customer_key, l.product_id AS product_key,
       CAST(strftime(o.ordered_at, '%Y%m%d') AS INTEGER) AS date_key, c.country, ca.name AS category_name,
       p.current_price, CAST(l.quantity * l.unit_price AS DECIMAL(12,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_items) l JOIN o USING (order_id) JOIN c ON c.customer_id = o.customer_id
JOIN p ON p.product_id = l.product_id JOIN categories ca ON ca.category_id = p.category_id
WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false
"""
