"""Reports on what happened around and between changes: sales before and after a new price, and time spent in a status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions import expressions as X
from martlet.operators import cdc
from martlet.plans.lines import sale_lines
from martlet.sources.tables import ShopTables, shop_tables

Data = "str | ShopTables"

# ------------------------------------------------------------ price changes


def price_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """(change_id, product_id, changed_at, old_price, new_price): the changes that give a product another list price.

    A product starts with the price of its ``products`` row. A price that is set
    after a delete, or where none was known, changes nothing.
    """
    first = products.select("product_id", F.col("unit_price").alias("first_price"))
    in_time = Window.partitionBy("product_id").orderBy("changed_at", "change_id")
    price = F.when(F.col("op") != "delete", F.col("unit_price"))
    states = (cdc.normalized_changes(changes).select("change_id", "product_id", "changed_at", price.alias("new_price"))
              .withColumns({"n": F.row_number().over(in_time), "before": F.lag("new_price").over(in_time)}))
    return (states.join(first, "product_id", "left")
            .withColumn("old_price", F.when(F.col("n") == 1, F.col("first_price")).otherwise(F.col("before")))
            .filter("old_price <> new_price").select("change_id", "product_id", "changed_at", "old_price", "new_price"))


def price_change_effect(spark: SparkSession, data: Data, days: int = 28) -> DataFrame:
    """Units and revenue sold in the ``days`` before and after each change of a list price.

    Changes and lines meet by product and calendar day, so the lines of a
    best-seller are spread over as many keys as it has days.
    """
    shop = shop_tables(spark, data)
    changes = price_changes(shop.products, shop.table("product_changes"))
    span = F.expr(f"INTERVAL {days} DAYS")
    near = changes.select("change_id", "product_id", "changed_at", F.explode(F.sequence(
        X.date_of(F.col("changed_at") - span), X.date_of(F.col("changed_at") + span))).alias("day"))
    sales = sale_lines(shop).select("product_id", X.date_of("ordered_at").alias("day"), "ordered_at", "quantity",
                                    F.coalesce(X.line_revenue(), F.lit(0)).alias("revenue"))
    after = F.col("ordered_at") >= F.col("changed_at")
    sums = (sales.join(near, ["product_id", "day"])
            .filter((F.col("ordered_at") >= F.col("changed_at") - span) & (F.col("ordered_at") < F.col("changed_at") + span))
            .groupBy("change_id").agg(*[F.sum(F.when(side, F.col(of))).alias(f"{name}_{when}")
                                        for name, of in (("units", "quantity"), ("revenue", "revenue"))
                                        for when, side in (("before", ~after), ("after", after))]))
    types = {"units_before": "long", "units_after": "long", "revenue_before": "decimal(31,2)",
             "revenue_after": "decimal(31,2)"}
    return changes.join(sums, "change_id", "left").select(
        *changes.columns, *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in types.items()])


PRICE_CHANGE_EFFECT_SQL = """
WITH c AS (SELECT DISTINCT change_id, product_id, changed_at, lower(trim(op)) AS op, unit_price FROM product_changes),
s AS (SELECT c.*, lag(op) OVER w AS op0, lag(c.unit_price) OVER w AS price0, p.unit_price AS first_price
      FROM c LEFT JOIN products p USING (product_id)
      WINDOW w AS (PARTITION BY product_id ORDER BY changed_at, change_id)),
k AS (SELECT change_id, product_id, changed_at, unit_price AS new_price,
             CASE WHEN op0 IS NULL THEN first_price WHEN op0 <> 'delete' THEN price0 END AS old_price
      FROM s WHERE op <> 'delete'),
l AS (SELECT product_id, ordered_at, quantity AS q, quantity * coalesce(unit_price, 0) AS r
      FROM (SELECT DISTINCT * FROM order_items) JOIN shop_orders o USING (order_id)
      WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false)
SELECT change_id, k.product_id, changed_at, old_price, new_price,
       CAST(coalesce(sum(q) FILTER (ordered_at < changed_at), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(q) FILTER (ordered_at >= changed_at), 0) AS BIGINT) AS units_after,
       CAST(coalesce(sum(r) FILTER (ordered_at < changed_at), 0) AS DECIMAL(31,2)) AS revenue_before,
       CAST(coalesce(sum(r) FILTER (ordered_at >= changed_at), 0) AS DECIMAL(31,2)) AS revenue_after
FROM k LEFT JOIN l ON l.product_id = k.product_id AND ordered_at >= changed_at - INTERVAL 28 DAYS
                  AND ordered_at < changed_at + INTERVAL 28 DAYS
WHERE old_price <> new_price GROUP BY ALL
"""

# ------------------------------------------------------- time in a status

HOUR = 3_600_000_000


def status_stays(orders: DataFrame, events: DataFrame) -> DataFrame:
    """(order_id, status, since, until): each time an order took another status, and when it left it again.

    Events count in the order of their times, not of their arrival. ``until``
    is null while the order keeps the status; a delete ends it. The status an
    order had before its first event only tells whether that event changed it.
    """
    in_time = Window.partitionBy("order_id").orderBy("changed_at", "event_id")
    status = F.when(F.col("op") != "delete", X.normalized("status"))
    states = (cdc.normalized_changes(events).filter("op = 'delete' OR status IS NOT NULL")
              .select("event_id", "order_id", "changed_at", status.alias("status"))
              .withColumns({"n": F.row_number().over(in_time), "before": F.lag("status").over(in_time)}))
    first = orders.select("order_id", X.normalized("status").alias("first_status"))
    before = F.when(F.col("n") == 1, F.col("first_status")).otherwise(F.col("before"))
    changed = states.join(first, "order_id", "left").filter(~F.col("status").eqNullSafe(before))
    return (changed.withColumn("until", F.lead("changed_at").over(in_time)).filter("status IS NOT NULL")
            .select("order_id", "status", F.col("changed_at").alias("since"), "until"))


def exact_percentiles(rows: DataFrame, group: list[str], value: str, shares: dict[str, float], width: int) -> DataFrame:
    """Per group and name in ``shares``, the smallest whole number in ``value`` that at least that share don't exceed.

    The values are first counted in steps of ``width``. Only the step that holds
    the wanted value is then looked at value by value, so no task ever gets all
    values of a group.
    """
    counts = (rows.filter(F.col(value).isNotNull()).groupBy(*group, F.col(value).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.floor(F.col("value") / width)))
    upward = Window.partitionBy(*group).orderBy("step")
    wanted = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(s).alias("share")) for n, s in shares.items()]))
    steps = (counts.groupBy(*group, "step").agg(F.sum("n").alias("n"))
             .withColumns({"upto": F.sum("n").over(upward), "all": F.sum("n").over(Window.partitionBy(*group))})
             .select(*group, "step", "n", "upto", "all", wanted.alias("w"))
             .withColumn("rank", F.ceil(F.round(F.col("all") * F.col("w.share"), 6)) - (F.col("upto") - F.col("n")))
             .filter("rank > 0 AND rank <= n").select(*group, "step", "w.name", "rank"))
    inside = Window.partitionBy(*group, "name").orderBy("value")
    return (counts.join(steps, [*group, "step"]).withColumn("upto", F.sum("n").over(inside)).filter("upto >= rank")
            .groupBy(*group).agg(*[F.min(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in shares]))


def order_status_durations(spark: SparkSession, data: Data) -> DataFrame:
    """Per month and status: how many orders took the status, how many still have it, and how long the others stayed."""
    shop = shop_tables(spark, data)
    stays = status_stays(shop.orders, shop.order_events).select(
        X.year_month("since").alias("month"), "status", (X.wall_micros("until") - X.wall_micros("since")).alias("micros"))
    counts = stays.groupBy("month", "status").agg(
        F.count(F.lit(1)).alias("stays"), (F.count(F.lit(1)) - F.count("micros")).alias("still_open"))
    hours = exact_percentiles(stays, ["month", "status"], "micros", {"median_hours": 0.5, "p90_hours": 0.9}, HOUR)
    return counts.join(hours, ["month", "status"], "left").select(
        *counts.columns, *[(F.col(c) / F.lit(float(HOUR))).alias(c) for c in ("median_hours", "p90_hours")])


ORDER_STATUS_DURATIONS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, order_id, changed_at, lower(trim(op)) = 'delete' AS gone,
         CASE WHEN lower(trim(op)) <> 'delete' THEN lower(trim(status)) END AS status
  FROM order_events WHERE lower(trim(op)) = 'delete' OR status IS NOT NULL),
s AS (SELECT ev.*, CASE WHEN row_number() OVER w = 1 THEN lower(trim(o.status)) ELSE lag(ev.status) OVER w END AS before
      FROM ev LEFT JOIN shop_orders o USING (order_id) WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, event_id)),
t AS (SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, event_id) AS until
      FROM s WHERE status IS DISTINCT FROM before),
d AS (SELECT strftime(changed_at, '%Y-%m') AS month, status, until,
             (epoch_us(until) - epoch_us(changed_at)) / 3.6e9 AS hours FROM t WHERE status IS NOT NULL)
SELECT month, status, count(*) AS stays, count(*) - count(until) AS still_open,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY hours) AS median_hours,
       percentile_disc(0.9) WITHIN GROUP (ORDER BY hours) AS p90_hours
FROM d GROUP BY 1, 2
"""
