"""Table changes over the shop tables: change feeds, upserts, set-based
updates and deletes, inserts with defaults, history and audit trails.

Each job computes the next state of a table as a DataFrame; jobs that publish
write through a ``TableStore`` below the session's shared folder (or a
``target`` folder the caller names).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet import schema as S
from martlet.functions import expressions as X
from martlet.operators import cdc
from martlet.operators.changes import apply_defaults, delete_where, upsert, update_where
from martlet.operators.integrity import IntegrityError
from martlet.operators.sequence import sequence_in_groups
from martlet.plans.lines import distinct_lines
from martlet.session import new_work_dir
from martlet.sources.ranged import RangedTable
from martlet.sources.store import TableStore
from martlet.sources.tables import ShopTables, shop_tables

Data = "str | ShopTables"

# ------------------------------------------------------------- order events

ORDER_VALUES = ["status"]


def order_event_summary(events: DataFrame) -> DataFrame:
    """Per order: winning event, latest insert (customer and time) and first
    non-delete event. Summaries of parts of the feed merge with
    ``cdc.merge_summaries``."""
    ev = cdc.normalized_changes(events)
    return cdc.summarize_changes(ev.withColumnRenamed("changed_at", "time_"), "order_id", "event_id",
                                 ["status", "customer_id"], time="time_")


def apply_order_summary(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Orders after their change summary: deleted orders gone, status from the
    winning event, customer and time of new orders from their latest insert."""
    return cdc.apply_summary(orders, summary, "order_id", ORDER_VALUES,
                             for_new={"customer_id": F.col("_ins.customer_id"), "ordered_at": F.col("_ins.time")})


def cdc_apply_orders(spark: SparkSession, data: Data, target: str | None = None) -> DataFrame:
    """Apply the order change feed to the orders table, later event ids
    winning; write the new table and the per-order summary (which keeps
    tombstones of deleted orders) and return the new table."""
    shop = shop_tables(spark, data)
    summary = order_event_summary(shop.order_events)
    store = TableStore(spark, target or new_work_dir(spark, "orders-cdc"))
    store.replace("order_change_state", summary)
    store.replace("shop_orders", apply_order_summary(shop.orders, store.read("order_change_state")))
    return store.read("shop_orders")


CDC_APPLY_ORDERS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, order_id, lower(trim(op)) AS op, status, customer_id, changed_at
            FROM order_events),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_id DESC) AS rn FROM ev)
        WHERE rn = 1),
ins AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_id DESC) AS rn FROM ev
        WHERE op = 'insert') WHERE rn = 1),
ids AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM ev)
SELECT ids.order_id, coalesce(o.customer_id, CASE WHEN o.order_id IS NULL THEN ins.customer_id END) AS customer_id,
       CASE WHEN w.order_id IS NOT NULL THEN w.status ELSE o.status END AS status,
       CASE WHEN o.order_id IS NOT NULL THEN o.ordered_at ELSE ins.changed_at END AS ordered_at
FROM ids LEFT JOIN shop_orders o ON o.order_id = ids.order_id LEFT JOIN win w ON w.order_id = ids.order_id
LEFT JOIN ins ON ins.order_id = ids.order_id
WHERE w.op IS NULL OR w.op <> 'delete'
"""

# ---------------------------------------------------------- customer changes

CUSTOMER_ATTRS = ["first_name", "last_name", "email", "country"]


def customer_change_summary(changes: DataFrame) -> DataFrame:
    ch = cdc.normalized_changes(changes)
    return cdc.summarize_changes(ch.withColumnRenamed("changed_at", "time_"), "customer_id", "change_id",
                                 CUSTOMER_ATTRS, time="time_")


def cdc_apply_customers(spark: SparkSession, data: Data, target: str | None = None) -> DataFrame:
    """Apply the customer change feed, later change ids winning; new customers
    sign up on the date of their first non-delete change."""
    shop = shop_tables(spark, data)
    summary = customer_change_summary(shop.customer_changes)
    new = cdc.apply_summary(shop.customers, summary, "customer_id", CUSTOMER_ATTRS,
                            for_new={"signed_up_at": F.to_date(F.col("_first.time"))})
    store = TableStore(spark, target or new_work_dir(spark, "customers-cdc"))
    store.replace("customers", new)
    return store.read("customers")


CDC_APPLY_CUSTOMERS_SQL = """
WITH ch AS (SELECT DISTINCT change_id, customer_id, lower(trim(op)) AS op, first_name, last_name, email, country,
            changed_at FROM customer_changes),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) AS rn
        FROM ch) WHERE rn = 1),
fst AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_id) AS rn FROM ch
        WHERE op <> 'delete') WHERE rn = 1),
ids AS (SELECT customer_id FROM customers UNION SELECT customer_id FROM ch)
SELECT ids.customer_id,
       CASE WHEN w.customer_id IS NOT NULL THEN w.first_name ELSE c.first_name END AS first_name,
       CASE WHEN w.customer_id IS NOT NULL THEN w.last_name ELSE c.last_name END AS last_name,
       CASE WHEN w.customer_id IS NOT NULL THEN w.email ELSE c.email END AS email,
       CASE WHEN w.customer_id IS NOT NULL THEN w.country ELSE c.country END AS country,
       CASE WHEN c.customer_id IS NOT NULL THEN c.signed_up_at ELSE CAST(f.changed_at AS DATE) END AS signed_up_at
FROM ids LEFT JOIN customers c ON c.customer_id = ids.customer_id LEFT JOIN win w ON w.customer_id = ids.customer_id
LEFT JOIN fst f ON f.customer_id = ids.customer_id
WHERE w.op IS NULL OR w.op <> 'delete'
"""


def scd2_customer_history(spark: SparkSession, data: Data, target: str | None = None) -> DataFrame:
    """Type 2 customer dimension built from the customers table and the change
    feed, merged into the stored history (closed versions are only rewritten
    when a late change corrects them)."""
    shop = shop_tables(spark, data)
    changes = cdc.normalized_changes(shop.customer_changes)
    history = cdc.scd2_history(shop.customers, changes, "customer_id", CUSTOMER_ATTRS, "change_id", "changed_at")
    store = TableStore(spark, target or new_work_dir(spark, "customer-history"))
    merge_history(store, history, "customer_id")
    return read_history(store)


def merge_history(store: TableStore, history: DataFrame, key: str) -> None:
    """Merge the whole type 2 history of some keys into ``store``.

    Closed versions not yet stored are appended. Only where a late change
    corrects versions that are stored already are closed versions written anew;
    keys that ``history`` lacks keep theirs. A rerun with the same history adds
    nothing, and several runs leave what a single one would.
    """
    store.replace("history_run", history)
    history = store.read("history_run")
    closed, current = history.filter(~F.col("is_current")), history.filter(F.col("is_current"))
    keys = history.select(key).distinct()
    if not store.exists("history_closed"):
        store.replace("history_closed", closed)
        store.replace("history_current", current)
        return
    stored = store.read("history_closed")
    corrected = stored.join(keys, key, "left_semi").subtract(closed)
    if not corrected.isEmpty():
        store.replace("history_closed", stored.join(keys, key, "left_anti").unionByName(closed))
    else:
        added = closed.subtract(stored)
        if not added.isEmpty():
            store.append("history_closed", added)
    store.replace("history_current", store.read("history_current").join(keys, key, "left_anti").unionByName(current))


def read_history(store: TableStore) -> DataFrame:
    return store.read("history_closed").unionByName(store.read("history_current"))


PRODUCT_ATTRS = ["category_id", "unit_price"]


def scd2_dim_product_history(spark: SparkSession, data: Data, target: str | None = None) -> DataFrame:
    """Type 2 product dimension: one version per distinct category and list
    price of each product, so that a sale can be reported at the price and in
    the category of its time. Merged into the stored history like the
    customers'; category names are looked up when it is read."""
    shop = shop_tables(spark, data)
    changes = cdc.normalized_changes(shop.table("product_changes"))
    history = cdc.scd2_history(shop.products, changes, "product_id", PRODUCT_ATTRS, "change_id", "changed_at")
    store = TableStore(spark, target or new_work_dir(spark, "product-history"))
    merge_history(store, history, "product_id")
    names = shop.categories.select("category_id", F.col("name").alias("category_name"))
    return (read_history(store).join(names, "category_id", "left")
            .select(F.col("product_id").alias("product_key"), "version", "category_id", "category_name", "unit_price",
                    "valid_from", "valid_to", "is_current"))


#: Versions are the events that change a product's state; each ends at the next such event.
SCD2_DIM_PRODUCT_HISTORY_SQL = """
WITH ev AS (
  SELECT product_id, category_id, unit_price, 'insert' AS op, NULL::TIMESTAMP AS since, -1 AS seq FROM products
  UNION ALL
  SELECT DISTINCT product_id, category_id, unit_price, lower(trim(op)), changed_at, change_id FROM product_changes),
s AS (SELECT *, lag(op) OVER w AS op0, lag(category_id) OVER w AS category0, lag(unit_price) OVER w AS price0
      FROM ev WINDOW w AS (PARTITION BY product_id ORDER BY since NULLS FIRST, seq)),
b AS (SELECT * FROM s WHERE CASE WHEN op = 'delete' THEN coalesce(op0, 'delete') <> 'delete'
        ELSE coalesce(op0, 'delete') = 'delete' OR category_id IS DISTINCT FROM category0
             OR unit_price IS DISTINCT FROM price0 END),
v AS (SELECT *, lead(since) OVER (PARTITION BY product_id ORDER BY since NULLS FIRST, seq) AS valid_to FROM b)
SELECT product_id AS product_key,
       row_number() OVER (PARTITION BY product_id ORDER BY since NULLS FIRST, seq)::INTEGER AS version,
       v.category_id, c.name AS category_name, unit_price, since AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM v LEFT JOIN categories c ON c.category_id = v.category_id WHERE op <> 'delete'
"""


# --------------------------------------------------------------- audit trail


def status_audit_rows(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Audit rows of an order change feed: one per update event that really
    changes the order's status (compared trimmed and case-insensitively).

    The previous status is the status left by the order's preceding event
    (insert or update: its status; delete: none), or the order's stored
    status before its first event. ``audit_id`` is the event id: unique,
    increasing with it, and stable under replays.
    """
    ev = cdc.normalized_changes(events)
    left_by = F.when(F.col("op").isin("insert", "update"), F.col("status"))
    ev = ev.withColumn("_after", left_by)
    seq = sequence_in_groups(ev, ["order_id"], ["event_id"], F.floor(F.col("event_id") / F.lit(1 << 20)),
                             number="_n", previous={"_before": "_after"}, keys_present=True)
    start = orders.select("order_id", F.col("status").alias("_initial"))
    seq = seq.join(start, "order_id", "left")
    prev = F.when(F.col("_n") == 1, F.col("_initial")).otherwise(F.col("_before"))
    audited = seq.withColumn("old_status", prev).filter(
        (F.col("op") == "update") & F.col("status").isNotNull() & F.col("old_status").isNotNull()
        & (X.normalized("status") != X.normalized("old_status")))
    return audited.select(F.col("event_id").alias("audit_id"), "event_id", "order_id", "old_status",
                          F.col("status").alias("new_status"), "changed_at")


def append_audit(store: TableStore, rows: DataFrame, name: str = "order_audit") -> None:
    """Append audit rows whose event is not yet in the audit table (replays add nothing)."""
    if store.exists(name):
        rows = rows.join(store.read(name).select("event_id"), "event_id", "left_anti")
        if rows.isEmpty():
            return
        store.append(name, rows.select(*S.ORDER_AUDIT.fieldNames()))
    else:
        store.replace(name, rows.select(*S.ORDER_AUDIT.fieldNames()))


def status_change_audit(spark: SparkSession, data: Data, target: str | None = None) -> DataFrame:
    """The order status audit trail from the change feed, appended to a
    persistent audit table; returns the table."""
    shop = shop_tables(spark, data)
    store = TableStore(spark, target or new_work_dir(spark, "order-audit"))
    append_audit(store, status_audit_rows(shop.orders, shop.order_events))
    return store.read("order_audit")


STATUS_CHANGE_AUDIT_SQL = """
WITH ev AS (SELECT DISTINCT event_id, order_id, lower(trim(op)) AS op, status, changed_at FROM order_events),
s AS (SELECT ev.*, row_number() OVER (PARTITION BY ev.order_id ORDER BY event_id) AS n,
             lag(CASE WHEN op IN ('insert', 'update') THEN status END)
               OVER (PARTITION BY ev.order_id ORDER BY event_id) AS before
      FROM ev),
p AS (SELECT s.*, CASE WHEN n = 1 THEN o.status ELSE before END AS old_status
      FROM s LEFT JOIN shop_orders o ON o.order_id = s.order_id)
SELECT event_id AS audit_id, event_id, order_id, old_status, status AS new_status, changed_at FROM p
WHERE op = 'update' AND status IS NOT NULL AND old_status IS NOT NULL
  AND lower(trim(status)) <> lower(trim(old_status))
"""

# ------------------------------------------------------- derived and updates


def order_totals_for(lines: DataFrame) -> DataFrame:
    """Exact total of priced lines per order."""
    return (lines.filter(F.col("unit_price").isNotNull()).groupBy("order_id")
            .agg(F.sum(X.line_revenue()).alias("total_amount")))


ORDER_TOTALS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("total_amount", T.DecimalType(22, 2)),
                             T.StructField("batch", T.LongType())])


def apply_line_changes(totals: RangedTable, added: DataFrame, removed: DataFrame | None = None, batch: int = 0) -> None:
    """Keep stored order totals in step with their lines by adding and subtracting what changed.

    A changed line counts as removed and added. No other lines are read, and
    only ranges with changed orders are rewritten. ``batch`` must rise from one
    set of changes to the next; repeating the last one changes nothing.
    """
    signed = added.select("order_id", X.line_revenue().alias("change"))
    if removed is not None:
        signed = signed.union(removed.select("order_id", -X.line_revenue()))
    changes = signed.filter("change IS NOT NULL").groupBy("order_id").agg(F.sum("change").alias("change"))
    number = F.lit(batch).cast("long")
    if not totals.exists():
        totals.create(changes.select("order_id", F.col("change").cast("decimal(22,2)").alias("total_amount"),
                                     number.alias("batch")))
        return

    def changed(current: DataFrame) -> DataFrame:
        new = F.col("change").isNotNull() & (F.coalesce("batch", number - 1) < number)
        amount = (F.coalesce("total_amount", F.lit(0)) + F.col("change")).cast("decimal(22,2)")
        return current.join(changes, "order_id", "full").select(
            "order_id", F.when(new, amount).otherwise(F.col("total_amount")).alias("total_amount"),
            F.when(new, number).otherwise(F.col("batch")).alias("batch"))

    totals.change(changes.select("order_id"), changed)


def denormalize_order_total(spark: SparkSession, data: Data, target: str | None = None, added: DataFrame | None = None,
                            removed: DataFrame | None = None, batch: int = 0) -> DataFrame:
    """Every order with the total of its lines (0.00 without priced lines), from totals stored below ``target``.

    The first run sums all lines. Later runs with the same ``target`` take the
    lines ``added`` and ``removed`` since, with a rising ``batch``, and read no others.
    """
    shop = shop_tables(spark, data)
    stored = RangedTable(spark, target or new_work_dir(spark, "order-totals"), ORDER_TOTALS, "order_id")
    if not stored.exists():
        apply_line_changes(stored, distinct_lines(shop), batch=batch)
    elif added is not None or removed is not None:
        apply_line_changes(stored, shop.items.limit(0) if added is None else added, removed, batch)
    return (shop.orders.join(stored.read().drop("batch"), "order_id", "left")
            .withColumn("total_amount", F.coalesce("total_amount", F.lit(0)).cast("decimal(22,2)")))


DENORMALIZE_ORDER_TOTAL_SQL = """
SELECT o.order_id, o.customer_id, o.status, o.ordered_at,
       coalesce((SELECT sum(quantity * unit_price) FROM (SELECT DISTINCT * FROM order_items) l
                 WHERE l.order_id = o.order_id), 0) AS total_amount
FROM shop_orders o
"""


def refresh_order_totals(orders_with_totals: DataFrame, all_lines: DataFrame, changed_lines: DataFrame) -> DataFrame:
    """Keep stored totals in step: recompute only the orders that appear in
    ``changed_lines`` (from all their current lines); others keep their total."""
    touched = changed_lines.select("order_id").distinct()
    fresh = order_totals_for(all_lines.join(touched, "order_id", "left_semi")).withColumnRenamed(
        "total_amount", "_fresh")
    marked = orders_with_totals.join(touched.withColumn("_t", F.lit(True)), "order_id", "left").join(
        fresh, "order_id", "left")
    return update_where(marked, {"total_amount": F.coalesce("_fresh", F.lit(0)).cast("decimal(22,2)")},
                        F.col("_t")).drop("_t", "_fresh")


def expire_stale_pending_orders(spark: SparkSession, data: Data, cutoff: str = "2026-12-01 00:00:00",
                                target: str | None = None) -> DataFrame:
    """Mark pending orders placed before ``cutoff`` as cancelled (one set-based
    update); record one audit row per order whose status changes."""
    shop = shop_tables(spark, data)
    stale = (X.normalized("status") == "pending") & (F.col("ordered_at") < X.wall_clock(cutoff))
    updated = update_where(shop.orders, {"status": F.lit("cancelled")}, stale)
    store = TableStore(spark, target or new_work_dir(spark, "expire-pending"))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    audit = (shop.orders.filter(F.coalesce(stale, F.lit(False)))
             .select(F.col("order_id"), F.col("status").alias("old_status"), F.lit("cancelled").alias("new_status"),
                     F.lit(now).cast("timestamp_ntz").alias("changed_at")))
    store.replace("status_audit", audit)
    store.replace("shop_orders", updated)
    return store.read("shop_orders")


EXPIRE_STALE_PENDING_ORDERS_SQL = """
SELECT order_id, customer_id,
       CASE WHEN lower(trim(status)) = 'pending' AND ordered_at < TIMESTAMP '2026-12-01 00:00:00'
            THEN 'cancelled' ELSE status END AS status, ordered_at
FROM shop_orders
"""


def purge_old_cancelled_orders(spark: SparkSession, data: Data, cutoff: str = "2024-01-01 00:00:00",
                               lines: str = "cascade", target: str | None = None) -> DataFrame:
    """Delete cancelled orders placed before ``cutoff``; a null status keeps
    the row. ``lines`` says what happens to their lines: 'restrict' refuses
    the delete while any line references a doomed order, 'cascade' deletes
    those lines too. Writes the new tables and returns the orders."""
    shop = shop_tables(spark, data)
    doomed_if = X.is_cancelled("status") & (F.col("ordered_at") < X.wall_clock(cutoff))
    doomed = shop.orders.filter(doomed_if).select("order_id")
    referenced = shop.items.join(doomed, "order_id", "left_semi")
    if lines == "restrict" and not referenced.isEmpty():
        raise IntegrityError("order lines still reference orders to be deleted")
    store = TableStore(spark, target or new_work_dir(spark, "purge-cancelled"))
    store.replace("order_items", shop.items.join(doomed, "order_id", "left_anti"))
    store.replace("shop_orders", delete_where(shop.orders, doomed_if))
    return store.read("shop_orders")


PURGE_OLD_CANCELLED_ORDERS_SQL = """
SELECT * FROM shop_orders
WHERE NOT coalesce(lower(trim(status)) = 'cancelled' AND ordered_at < TIMESTAMP '2024-01-01 00:00:00', false)
"""


def new_order_candidates(shop: ShopTables) -> DataFrame:
    """Insert events for orders absent from the orders table, the lowest event
    id per order, with the rule each breaks (null when it is accepted)."""
    ev = cdc.normalized_changes(shop.order_events).filter(F.col("op") == "insert")
    ev = ev.join(shop.orders.select("order_id"), "order_id", "left_anti")
    first = ev.groupBy("order_id").agg(F.min(F.struct("event_id", "customer_id", "status", "changed_at")).alias("_e"))
    known = shop.customers.select("customer_id").withColumn("_known", F.lit(True))
    cand = first.select("order_id", "_e.*").join(known, "customer_id", "left")
    rule = (F.when(F.col("customer_id").isNull(), F.lit("customer_id not null"))
            .when(F.col("_known").isNull(), F.lit("customer_id references customers")))
    return cand.withColumn("rule", rule).drop("_known")


def append_new_orders(spark: SparkSession, data: Data, all_or_nothing: bool = False,
                      target: str | None = None) -> DataFrame:
    """Append the feed's newly created orders, given only some columns: the
    status defaults to 'pending'; candidates breaking a rule are rejected and
    written to a rejects table with the rule (with ``all_or_nothing`` any
    reject fails the whole insert)."""
    shop = shop_tables(spark, data)
    store = TableStore(spark, target or new_work_dir(spark, "append-orders"))
    cand = new_order_candidates(shop)
    rejected = cand.filter(F.col("rule").isNotNull())
    if all_or_nothing and not rejected.isEmpty():
        raise IntegrityError("new orders break rules; nothing was inserted")
    store.replace("rejected_orders", rejected)
    given = cand.filter(F.col("rule").isNull()).select("order_id", "customer_id", "status",
                                                       F.col("changed_at").alias("ordered_at"))
    # rows that give a status keep it; rows that omit it take the column default
    filled = apply_defaults(given.filter(F.col("status").isNotNull()), S.SHOP_ORDERS.schema, S.SHOP_ORDERS.defaults)
    defaulted = apply_defaults(given.filter(F.col("status").isNull()).drop("status"), S.SHOP_ORDERS.schema,
                               S.SHOP_ORDERS.defaults)
    store.replace("shop_orders", shop.orders.unionByName(filled).unionByName(defaulted))
    return store.read("shop_orders")


APPEND_NEW_ORDERS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, order_id, lower(trim(op)) AS op, status, customer_id, changed_at
            FROM order_events),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_id) AS rn FROM ev
      WHERE op = 'insert' AND order_id NOT IN (SELECT order_id FROM shop_orders)) WHERE rn = 1)
SELECT order_id, customer_id, status, ordered_at FROM shop_orders
UNION ALL
SELECT order_id, customer_id, coalesce(status, 'pending'), changed_at FROM c
WHERE customer_id IN (SELECT customer_id FROM customers)
"""


def refresh_dim_customer(spark: SparkSession, data: Data, t0: str = "2026-01-01 00:00:00",
                         t1: str = "2026-02-01 00:00:00") -> DataFrame:
    """Type 1 upsert of each customer's latest insert or update into a customer
    dimension loaded at ``t0``; inserted and really changed rows are stamped
    ``t1`` (UTC), unchanged rows keep ``t0``."""
    shop = shop_tables(spark, data)
    stamp0 = F.lit(dt.datetime.fromisoformat(t0).replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    stamp1 = F.lit(dt.datetime.fromisoformat(t1).replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    dim = shop.customers.select(F.col("customer_id").alias("customer_key"), *CUSTOMER_ATTRS,
                                stamp0.alias("loaded_at"))
    latest = cdc.latest_live_change(cdc.normalized_changes(shop.customer_changes), "customer_id", "change_id")
    source = latest.select(F.col("customer_id").alias("customer_key"), *CUSTOMER_ATTRS)
    return upsert(dim, source, ["customer_key"], CUSTOMER_ATTRS, stamp="loaded_at", now=stamp1)


_LATEST_LIVE_CTE = """
WITH ch AS (SELECT DISTINCT change_id, customer_id, lower(trim(op)) AS op, first_name, last_name, email, country,
            changed_at FROM customer_changes),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) AS rn FROM ch
      WHERE op IN ('insert', 'update')) WHERE rn = 1)
"""

REFRESH_DIM_CUSTOMER_SQL = _LATEST_LIVE_CTE + """
SELECT coalesce(c.customer_id, s.customer_id) AS customer_key,
       CASE WHEN s.customer_id IS NOT NULL THEN s.first_name ELSE c.first_name END AS first_name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.last_name ELSE c.last_name END AS last_name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE c.email END AS email,
       CASE WHEN s.customer_id IS NOT NULL THEN s.country ELSE c.country END AS country,
       CASE WHEN c.customer_id IS NULL OR (s.customer_id IS NOT NULL AND (
              c.first_name IS DISTINCT FROM s.first_name OR c.last_name IS DISTINCT FROM s.last_name
              OR c.email IS DISTINCT FROM s.email OR c.country IS DISTINCT FROM s.country))
            THEN TIMESTAMPTZ '2026-02-01 00:00:00+00' ELSE TIMESTAMPTZ '2026-01-01 00:00:00+00' END AS loaded_at
FROM customers c FULL OUTER JOIN s ON s.customer_id = c.customer_id
"""


def upsert_contact_details(spark: SparkSession, data: Data) -> DataFrame:
    """Overwrite only email and country of existing customers from their latest
    insert or update (even with nulls); insert new customers whole, signed up
    on the date of that change."""
    shop = shop_tables(spark, data)
    latest = cdc.latest_live_change(cdc.normalized_changes(shop.customer_changes), "customer_id", "change_id")
    source = latest.select("customer_id", "email", "country", "first_name", "last_name",
                           F.to_date("changed_at").alias("signed_up_at"))
    return upsert(shop.customers, source, ["customer_id"], ["email", "country"])


UPSERT_CONTACT_DETAILS_SQL = _LATEST_LIVE_CTE + """
SELECT coalesce(c.customer_id, s.customer_id) AS customer_id,
       CASE WHEN c.customer_id IS NOT NULL THEN c.first_name ELSE s.first_name END AS first_name,
       CASE WHEN c.customer_id IS NOT NULL THEN c.last_name ELSE s.last_name END AS last_name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE c.email END AS email,
       CASE WHEN s.customer_id IS NOT NULL THEN s.country ELSE c.country END AS country,
       CASE WHEN c.customer_id IS NOT NULL THEN c.signed_up_at ELSE CAST(s.changed_at AS DATE) END AS signed_up_at
FROM customers c FULL OUTER JOIN s ON s.customer_id = c.customer_id
"""
