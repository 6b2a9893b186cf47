"""Incremental, idempotent load of the shop's sales into a star schema.

The warehouse has ``dim_date``, ``dim_customer``, ``dim_product`` (both type
1: overwritten on change, keyed by the source ids), ``fact_sales`` (one row
per non-cancelled order line, natural key ``order_item_id``, surrogate key
``sale_key``) and ``etl_control`` (per job, the highest source line id
already processed).

One run of the load:

1. reads the sales job's id mark;
2. extracts every line above the mark whose order, customer, product and
   category exist (cancelled lines included) and stages that batch as a
   written table, so all later steps see the same rows;
3. keeps the non-cancelled lines as facts and derives the three dimensions;
4. writes dim_date, dim_customer, dim_product, then fact_sales, then moves
   the mark to the highest extracted line id, in that order.

Every write is an upsert that changes nothing when replayed, and the mark
moves last, so a run that stops after any write is healed by running again.
Only the mark and a few counts ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet import schema as S
from martlet.functions import expressions as X
from martlet.operators.changes import assign_surrogate_keys, classify_upsert, upsert
from martlet.operators.ranking import number_rows
from martlet.operators.seen import SENT_BITMAPS, id_bitmaps, with_ids
from martlet.plans.lines import distinct_lines
from martlet.session import new_work_dir
from martlet.sources.layout import access_paths, interleaved
from martlet.sources.ranged import RangedTable
from martlet.sources.store import TableStore
from martlet.sources.tables import ShopTables, shop_tables

SALES_JOB = "shop_to_warehouse_sales"
WRITE_STEPS = ("dim_date", "dim_customer", "dim_product", "fact_sales", "mark")

Data = "str | ShopTables"

# ----------------------------------------------------------------- transform


def extract_lines(shop: ShopTables, above: int | None = None, *more: str) -> DataFrame:
    """The load's batch, narrow: one row per line (exact repeats once) with id
    above ``above`` whose order, customer, product and category exist, with
    the line's columns, its order's time, status and customer, and the order's
    columns ``more``.

    Orders are semi-joined to customers and products to categories first
    (both far smaller than the lines); the lines, de-duplicated and
    partitioned by order id, meet orders on that same partitioning. The id
    filter reaches the Parquet scan. Customer and product attributes are not
    repeated on every line; the dimensions fetch them once per key.
    """
    items = shop.items
    if above is not None:
        items = items.filter(F.col("order_item_id") > F.lit(above))
    lines = shop.with_table("order_items", items)
    orders = (shop.orders.join(shop.customers.select("customer_id"), "customer_id", "left_semi")
              .select("order_id", "ordered_at", "status", "customer_id", *more))
    products = (shop.products.select("product_id", "category_id")
                .join(shop.categories.select("category_id"), "category_id", "left_semi").select("product_id"))
    return (distinct_lines(lines).join(orders, "order_id").join(products, "product_id", "left_semi")
            .select("order_item_id", "order_id", "quantity", "unit_price", "ordered_at", "status",
                    "customer_id", "product_id", *more))


def customer_attributes(shop: ShopTables) -> DataFrame:
    return shop.customers.select("customer_id", "first_name", "last_name", "email", "country")


def product_attributes(shop: ShopTables) -> DataFrame:
    return (shop.products.select("product_id", "category_id", "sku", F.col("name").alias("product_name"),
                                 F.col("unit_price").alias("current_price"))
            .join(shop.categories.select("category_id", F.col("name").alias("category_name")), "category_id")
            .drop("category_id"))


def extract(shop: ShopTables, above: int | None = None) -> DataFrame:
    """The load's full extract: the narrow batch with the customer's and the
    product's attributes; 16 columns."""
    return (extract_lines(shop, above).join(customer_attributes(shop), "customer_id")
            .join(product_attributes(shop), "product_id")
            .select("order_item_id", "order_id", "quantity", "unit_price", "ordered_at", "status", "customer_id",
                    "first_name", "last_name", "email", "country", "product_id", "sku", "product_name",
                    "current_price", "category_name"))


def fact_rows(batch: DataFrame, *more: str) -> DataFrame:
    """Facts of an extract, without surrogate key: non-cancelled lines with
    date key and exact revenue, and the columns ``more`` as they are."""
    return (batch.filter(X.is_sale("status"))
            .select("order_item_id", "order_id", X.date_key(X.date_of("ordered_at")).alias("date_key"),
                    F.col("customer_id").alias("customer_key"), F.col("product_id").alias("product_key"),
                    "quantity", "unit_price", X.stored_revenue().alias("revenue"), *more))


def dim_date_rows(batch: DataFrame) -> DataFrame:
    """Distinct sale dates with calendar fields and English names."""
    days = batch.filter(X.is_sale("status")).select(X.date_of("ordered_at").alias("full_date")).distinct()
    d = F.col("full_date")
    return days.select(X.date_key(d).alias("date_key"), d, F.year(d).cast("smallint").alias("year"),
                       F.quarter(d).cast("tinyint").alias("quarter"), F.month(d).cast("tinyint").alias("month"),
                       X.month_name(d).alias("month_name"), F.dayofmonth(d).cast("tinyint").alias("day"),
                       X.day_name(d).alias("day_of_week"), X.is_weekend(d).alias("is_weekend"))


def dim_customer_rows(batch: DataFrame, shop: ShopTables) -> DataFrame:
    """One row per customer with a sale in the batch, attributes as stored.
    The batch's buyers are reduced to distinct ids first (the busiest
    customer collapses map-side), then meet the customers table once."""
    buyers = batch.filter(X.is_sale("status")).select("customer_id").distinct()
    return (customer_attributes(shop).join(buyers, "customer_id", "left_semi")
            .withColumnRenamed("customer_id", "customer_key"))


def dim_product_rows(batch: DataFrame, shop: ShopTables) -> DataFrame:
    """One row per product with a sale in the batch, with category name and
    the product's current (list) price."""
    sold = batch.filter(X.is_sale("status")).select("product_id").distinct()
    return (product_attributes(shop).join(sold, "product_id", "left_semi")
            .select(F.col("product_id").alias("product_key"), "sku", F.col("product_name").alias("name"),
                    "category_name", "current_price"))


def monthly_category_revenue(facts: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The star query: sales revenue per year, month and category name,
    ordered by year, month number and falling revenue. Facts are summed per day
    and product first, so the best-selling product is small in the joins."""
    daily = facts.groupBy("date_key", "product_key").agg(F.sum("revenue").alias("revenue"))
    return (daily.join(dim_date.select("date_key", "year", "month", "month_name"), "date_key")
            .join(dim_product.select("product_key", "category_name"), "product_key")
            .groupBy(F.col("year").cast("int").alias("year"), "month", "month_name", "category_name")
            .agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
            .orderBy("year", "month", F.desc_nulls_last("revenue"), "category_name")
            .select("year", "month_name", "category_name", "revenue"))


STAR_MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT year(o.ordered_at)::INTEGER AS year, strftime(o.ordered_at, '%B') AS month_name,
       c.name AS category_name, sum(CAST(l.quantity * l.unit_price AS DECIMAL(12,2))) AS revenue
FROM (SELECT DISTINCT * FROM order_items) l
JOIN shop_orders o ON o.order_id = l.order_id JOIN customers cu ON cu.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.category_id
WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false
GROUP BY 1, 2, 3
ORDER BY 1, min(month(o.ordered_at)), 4 DESC NULLS LAST, 3
"""

#: The facts of a full load, as SQL over the shop tables (sale_key aside).
FULL_LOAD_FACTS_SQL = """
SELECT l.order_item_id, l.order_id,
       CAST(strftime(o.ordered_at, '%Y%m%d') AS INTEGER) AS date_key,
       o.customer_id AS customer_key, l.product_id AS product_key, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(12,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_items) l
JOIN shop_orders o ON o.order_id = l.order_id JOIN customers cu ON cu.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.category_id
WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false
"""

_FACT_LINES = """
FROM (SELECT DISTINCT * FROM order_items) l
JOIN shop_orders o ON o.order_id = l.order_id JOIN customers cu ON cu.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.category_id
WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false
"""

#: The date dimension of a full load, as SQL over the shop tables.
DIM_DATE_SQL = """
SELECT DISTINCT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, year(d) AS year,
       quarter(d) AS quarter, month(d) AS month, strftime(d, '%B') AS month_name, day(d) AS day,
       strftime(d, '%A') AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM (SELECT CAST(o.ordered_at AS DATE) AS d """ + _FACT_LINES + ")"

#: The category dimension split out of a full load, as SQL over the shop tables.
DIM_CATEGORY_SQL = "SELECT DISTINCT c.category_id AS category_key, c.name AS category_name " + _FACT_LINES

# ---------------------------------------------------------------------- load


class LoadStopped(RuntimeError):
    """Raised when a run is asked to stop after a given write (restart drills)."""


@dataclass
class LoadReport:
    outcome: str
    mark_before: int
    mark_after: int
    extracted: int = 0
    facts: int = 0
    customers: int = 0
    products: int = 0
    dates: int = 0
    writes: list[str] = field(default_factory=list)


class StarWarehouse:
    """The star schema's tables.

    Facts, customers and products are stored by ranges of their ids, so that a
    change rewrites only the ranges it touches; facts are laid out for filters by
    date, customer or product. All other tables are small or derived, and are
    published through a ``TableStore``. ``fact_span`` and ``dim_span`` are the
    ids of a range (the same for the life of a warehouse).
    """

    TABLES = {"dim_date": S.DIM_DATE, "dim_customer": S.DIM_CUSTOMER, "dim_product": S.DIM_PRODUCT,
              "fact_sales": S.FACT_SALES, "etl_control": S.ETL_CONTROL.schema}

    def __init__(self, spark: SparkSession, root: str, fact_span: int = 1 << 24, dim_span: int = 1 << 22,
                 row_group_bytes: int = 16 << 20, facts: T.StructType = S.FACT_SALES):
        self.spark = spark
        self.root = root
        self.store = TableStore(spark, root)
        self.ranged = {
            "fact_sales": RangedTable(
                spark, f"{root}/fact_sales", facts, "order_item_id", fact_span,
                layout=interleaved("date_key", "customer_key", "product_key"),
                options=access_paths("customer_key", "product_key", row_group_bytes=row_group_bytes)),
            "dim_customer": RangedTable(spark, f"{root}/dim_customer", S.DIM_CUSTOMER, "customer_key", dim_span),
            "dim_product": RangedTable(spark, f"{root}/dim_product", S.DIM_PRODUCT, "product_key", dim_span)}

    def exists(self, name: str) -> bool:
        return self.ranged[name].exists() if name in self.ranged else self.store.exists(name)

    def table(self, name: str) -> DataFrame:
        if name in self.ranged:
            return self.ranged[name].read()
        return self.store.read(name, self.TABLES.get(name))

    def has_control(self) -> bool:
        return self.store.exists("etl_control")

    def seed_control(self, control: DataFrame) -> None:
        """Start the job-state table from an existing one (e.g. the source's)."""
        self.store.replace("etl_control", control.select(*S.ETL_CONTROL.columns))

    def control(self, seed: DataFrame | None = None) -> DataFrame:
        """The job-state table; before the first run, ``seed`` (e.g. the source's) or empty."""
        if self.has_control() or seed is None:
            return self.table("etl_control")
        return seed.select(*S.ETL_CONTROL.columns)

    def mark(self, job: str = SALES_JOB, seed: DataFrame | None = None) -> int:
        """The job's mark, 0 when the job has none."""
        row = (self.control(seed).filter(F.col("job_name") == job)
               .agg(F.max("last_watermark").alias("m")).first())
        return int(row["m"]) if row and row["m"] is not None else 0

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write an intermediate result below the warehouse and read it back:
        it cuts the lineage and survives the loss of executors."""
        return self.stage_counted(df, label)[0]

    def stage_counted(self, df: DataFrame, label: str, metrics: dict[str, Column] | None = None):
        """``stage`` that also returns aggregate ``metrics`` of the rows,
        gathered by the write job itself (no extra pass over the data)."""
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        values = write_observed(df, metrics or {}, lambda d: d.write.option("compression", "zstd").parquet(path))
        return self.spark.read.schema(df.schema).parquet(path), values

    def stage_ids(self, rows: DataFrame, column: str, label: str) -> DataFrame:
        """The ids in ``column`` as staged bitmaps. Unless they are very many, they are sent to
        every task, so that a large table is filtered by them (``with_ids``) where it is read."""
        bitmaps, values = self.stage_counted(id_bitmaps(rows, column), label, {"n": F.count(F.lit(1))})
        return F.broadcast(bitmaps) if values["n"] <= SENT_BITMAPS else bitmaps


def write_observed(df: DataFrame, metrics: dict[str, Column], write) -> dict:
    """Run ``write(df)`` and return ``metrics`` (aggregate columns) computed
    during that same job through an ``Observation``."""
    if not metrics:
        write(df)
        return {}
    obs = Observation(f"m{uuid.uuid4().hex[:8]}")
    write(df.observe(obs, *[c.alias(n) for n, c in metrics.items()]))
    return obs.get


def _action_counts() -> dict[str, Column]:
    """Counts of a classified upsert delta, gathered while it is staged."""
    return {"insert": F.count(F.when(F.col("_action") == "insert", 1)),
            "update": F.count(F.when(F.col("_action") == "update", 1))}


def merge_dimension(wh: StarWarehouse, name: str, rows: DataFrame, key: str,
                     attrs: list[str], now: Column) -> int:
    """Type 1 upsert of dimension rows; restamp ``loaded_at`` only on real change.

    New keys are appended; ranges that hold a changed key are rewritten, all
    others keep their files. Replaying a batch changes nothing. Returns the
    number of rows inserted or changed.
    """
    table = wh.ranged[name]
    if not table.exists():
        # first load: every row is new, nothing to compare against
        return table.create(rows.withColumn("loaded_at", now))
    delta, counts = _staged_delta(wh, name, classify_upsert(table.read(), rows, [key], attrs))
    if counts["insert"]:
        table.append(delta.filter(F.col("_action") == "insert").withColumn("loaded_at", now))
    if counts["update"]:
        changed = delta.filter(F.col("_action") == "update").drop("_action")
        table.change(changed, lambda current: upsert(current, changed, [key], attrs, stamp="loaded_at", now=now))
    return sum(counts.values())


def _staged_delta(wh: StarWarehouse, name: str, classified: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """The new and the changed rows of a classified upsert, written once, and how many each are."""
    delta, counts = wh.stage_counted(classified.filter(F.col("_action") != "same"), f"{name}-delta", _action_counts())
    return delta, {k: int(v) for k, v in counts.items()}


def merge_facts(wh: StarWarehouse, facts: DataFrame, id_range: tuple[int, int]) -> int | None:
    """Upsert facts on ``order_item_id``: quantity, price and revenue change (and
    columns the warehouse has beyond the plain facts); sale_key, order and dimension keys stay. New facts get sale keys above the
    current maximum, increasing with the line id: the current maximum plus
    the line id's offset in the batch's ``id_range`` (lowest and highest line
    id), so keys are unique across runs without numbering the batch. Only
    stored facts within that range are compared with the batch, and only ranges
    with a changed fact are rewritten. Returns the number of facts inserted or
    changed (None when all are new)."""
    table = wh.ranged["fact_sales"]
    if not table.exists():
        # first load: every fact is new; keys from 1 up, in line id order,
        # computed row by row from the line id
        table.create(assign_surrogate_keys(facts, "sale_key", ["order_item_id"], start=0, id_range=id_range,
                                           gapless=False), id_range)
        return None
    if table.between(*id_range).isEmpty():
        # no stored fact can be one of these: nothing to compare them with
        table.append(assign_surrogate_keys(facts, "sale_key", ["order_item_id"], start=highest_sale_key(wh),
                                           id_range=id_range, gapless=False), id_range)
        return None
    measures = ["quantity", "unit_price", "revenue",
                *[c for c in table.schema.fieldNames() if c not in S.FACT_SALES.fieldNames()]]
    delta, counts = _staged_delta(wh, "fact_sales", classify_upsert(
        table.between(*id_range), facts, ["order_item_id"], measures))
    if counts["insert"]:
        new = delta.filter(F.col("_action") == "insert")
        table.append(assign_surrogate_keys(new, "sale_key", ["order_item_id"], start=highest_sale_key(wh),
                                           id_range=id_range, gapless=False), id_range)
    if counts["update"]:
        changed = delta.filter(F.col("_action") == "update").drop("_action")
        table.change(changed, lambda current: upsert(current, changed, ["order_item_id"], measures))
    return sum(counts.values())


def highest_sale_key(wh: StarWarehouse) -> Column:
    """The highest sale key so far (0 without facts), as a scalar subquery of the job that uses it."""
    return wh.table("fact_sales").agg(F.coalesce(F.max("sale_key"), F.lit(0))).scalar()


def write_mark(wh: StarWarehouse, mark: int, now: Column, seed: DataFrame | None = None,
                job: str = SALES_JOB) -> None:
    """Upsert the job's mark into the job-state table (seeded on the first run);
    ``updated_at`` changes only when the mark does."""
    row = wh.spark.createDataFrame([(job, int(mark))], "job_name string, last_watermark bigint")
    merged = upsert(wh.control(seed), row, ["job_name"], ["last_watermark"], stamp="updated_at", now=now)
    wh.store.replace("etl_control", merged)


def load_increment(shop: ShopTables, wh: StarWarehouse, mark: int | None = None,
                   full: bool = False, batch_limit: int | None = None, upto: int | None = None,
                   stop_after: str | None = None, now: dt.datetime | None = None,
                   extracted: DataFrame | None = None) -> LoadReport:
    """One run of the sales load into ``wh``.

    ``mark`` overrides the stored mark; ``full`` loads every line whatever its
    id; ``batch_limit`` takes at most that many lines above the mark, lowest
    ids first; ``upto`` takes only lines with ids up to it; ``stop_after``
    names a write after which the run stops (to drill restarts); ``extracted``
    are the lines of ``extract_lines``, if a caller of several runs has staged them.
    Returns what happened; three outcomes: nothing new, all cancelled (only the
    mark moves), loaded.
    """
    before = wh.mark(seed=shop.etl_control) if mark is None else mark
    stamp = F.lit(now or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    if extracted is None:
        batch = extract_lines(shop, None if full else before)
    else:
        batch = extracted if full else extracted.filter(F.col("order_item_id") > F.lit(before))
    if upto is not None:
        batch = batch.filter(F.col("order_item_id") <= F.lit(upto))
    whole = extracted is not None and upto is None and batch_limit is None
    if batch_limit is not None:
        cut = batch.select("order_item_id").orderBy("order_item_id").limit(batch_limit).agg(F.max("order_item_id"))
        batch = batch.filter(F.col("order_item_id") <= cut.scalar())
    if whole:
        stats = batch_stats(batch)
    else:
        batch, stats = wh.stage_counted(batch, "extract", _batch_metrics())
    if stats["n"] == 0:
        if not wh.store.exists("etl_control"):
            wh.store.replace("etl_control", wh.control(shop.etl_control))
        return LoadReport("nothing new", before, before)
    after = int(stats["top"]) if full else max(before, int(stats["top"]))
    report = LoadReport("loaded", before, after, extracted=int(stats["n"]))

    def done(step: str) -> None:
        report.writes.append(step)
        if stop_after == step:
            raise LoadStopped(f"stopped after {step}")

    if stats["sales"] == 0:
        report.outcome = "all cancelled"
    else:
        load_batch(wh, shop, batch, stamp, report, done, stats)
    write_mark(wh, after, stamp, seed=shop.etl_control)
    done("mark")
    return report


def _batch_metrics() -> dict[str, Column]:
    """What a run needs to know about its batch: lines, sales and the id range."""
    return {"n": F.count(F.lit(1)), "low": F.min("order_item_id"), "top": F.max("order_item_id"),
            "sales": F.count(F.when(X.is_sale("status"), 1))}


def batch_stats(batch: DataFrame) -> dict:
    """The batch statistics of an already staged batch (one pass)."""
    return batch.agg(*[c.alias(n) for n, c in _batch_metrics().items()]).first().asDict()


def merge_dates(wh: StarWarehouse, batch: DataFrame) -> int:
    """Insert the batch's sale dates that ``dim_date`` lacks; returns how many."""
    days = dim_date_rows(batch)
    if wh.store.exists("dim_date"):
        days = days.join(wh.table("dim_date").select("date_key"), "date_key", "left_anti")
    return int(write_observed(days, {"n": F.count(F.lit(1))}, lambda d: wh.store.append("dim_date", d))["n"])


def load_batch(wh: StarWarehouse, shop: ShopTables, batch: DataFrame, stamp: Column,
               report: LoadReport | None = None, done=None, stats=None) -> LoadReport:
    """Write one staged extract into the warehouse: dim_date (insert if
    absent), dim_customer and dim_product (type 1), then fact_sales (upsert on
    ``order_item_id``). Replaying the same batch changes nothing. The mark is
    the caller's business (a streaming load has none)."""
    stats = stats or batch_stats(batch)
    report = report or LoadReport("loaded", 0, 0, extracted=int(stats["n"]))
    done = done or (lambda step: report.writes.append(step))
    report.dates = merge_dates(wh, batch)
    done("dim_date")
    report.customers = merge_dimension(wh, "dim_customer", dim_customer_rows(batch, shop), "customer_key",
                                        ["first_name", "last_name", "email", "country"], stamp)
    done("dim_customer")
    report.products = merge_dimension(wh, "dim_product", dim_product_rows(batch, shop), "product_key",
                                       ["sku", "name", "category_name", "current_price"], stamp)
    done("dim_product")
    id_range = (int(stats["low"]), int(stats["top"])) if stats["n"] else (0, 0)
    changed = merge_facts(wh, fact_rows(batch), id_range)
    report.facts = int(stats["sales"]) if changed is None else changed
    done("fact_sales")
    return report


# ------------------------------------------------------------------- queries


def _fresh_warehouse(spark: SparkSession, warehouse: str | None) -> StarWarehouse:
    return StarWarehouse(spark, warehouse or new_work_dir(spark, "warehouse"))


def star_full_load(spark: SparkSession, data: Data, warehouse: str | None = None) -> DataFrame:
    """Load the whole sales history into an (empty) star schema, ignoring any
    stored mark; returns the fact table as written."""
    shop = shop_tables(spark, data)
    wh = _fresh_warehouse(spark, warehouse)
    load_increment(shop, wh, full=True)
    return wh.table("fact_sales")


def star_incremental_load(spark: SparkSession, data: Data, warehouse: str | None = None) -> DataFrame:
    """One incremental run from the stored mark into an empty star schema;
    returns the fact table it leaves."""
    shop = shop_tables(spark, data)
    wh = _fresh_warehouse(spark, warehouse)
    load_increment(shop, wh)
    return wh.table("fact_sales")


def star_load_watermark(spark: SparkSession, data: Data, warehouse: str | None = None) -> DataFrame:
    """The job-state table after one incremental run."""
    shop = shop_tables(spark, data)
    wh = _fresh_warehouse(spark, warehouse)
    load_increment(shop, wh)
    return wh.table("etl_control")


def star_dim_date(spark: SparkSession, data: Data, warehouse: str | None = None) -> DataFrame:
    """The date dimension a full load writes."""
    shop = shop_tables(spark, data)
    wh = _fresh_warehouse(spark, warehouse)
    load_increment(shop, wh, full=True)
    return wh.table("dim_date")


def star_dim_customer(spark: SparkSession, data: Data, warehouse: str | None = None) -> DataFrame:
    """The customer dimension a full load writes."""
    shop = shop_tables(spark, data)
    wh = _fresh_warehouse(spark, warehouse)
    load_increment(shop, wh, full=True)
    return wh.table("dim_customer")


def star_dim_product(spark: SparkSession, data: Data, warehouse: str | None = None) -> DataFrame:
    """The product dimension a full load writes."""
    shop = shop_tables(spark, data)
    wh = _fresh_warehouse(spark, warehouse)
    load_increment(shop, wh, full=True)
    return wh.table("dim_product")


def star_load_in_increments(spark: SparkSession, data: Data, batch_lines: int | None = None,
                            warehouse: str | None = None) -> DataFrame:
    """Catch up an empty warehouse by repeated loads of at most ``batch_lines``
    lines (default a tenth of all lines) until a run takes nothing."""
    shop = shop_tables(spark, data)
    wh = _fresh_warehouse(spark, warehouse)
    wh.seed_control(shop.etl_control.filter(F.col("job_name") != SALES_JOB))
    if batch_lines is None:
        batch_lines = max(1, -(-shop.items.count() // 10))
    # the lines that qualify are extracted once for all rounds; the last line id
    # of every round is found in one pass: number them by id and cut after every
    # batch_lines of them
    lines = wh.stage(extract_lines(shop, 0), "rounds")
    numbered = number_rows(lines.select("order_item_id"), ["order_item_id"], out="_pos")
    cuts = [r["cut"] for r in numbered.groupBy(F.floor((F.col("_pos") - 1) / batch_lines).alias("round"))
            .agg(F.max("order_item_id").alias("cut")).orderBy("round").collect()]
    for cut in cuts:
        load_increment(shop, wh, upto=cut, extracted=lines)
    # a last round takes nothing and ends the catch-up
    last = load_increment(shop, wh)
    if last.outcome != "nothing new":
        raise RuntimeError(f"lines were left after the last round: {last}")
    return wh.table("fact_sales")


def star_load_restart(spark: SparkSession, data: Data, warehouse: str | None = None) -> DataFrame:
    """Stop the load after each of its five writes in turn, restarting from the
    stored mark each time; the healed fact table equals an uninterrupted run."""
    shop = shop_tables(spark, data)
    wh = _fresh_warehouse(spark, warehouse)
    # every run takes the lines above the mark it finds; they are extracted once for all runs
    lines = wh.stage(extract_lines(shop, wh.mark(seed=shop.etl_control)), "restarts")
    for step in WRITE_STEPS:
        try:
            load_increment(shop, wh, stop_after=step, extracted=lines)
        except LoadStopped:
            pass
    load_increment(shop, wh, extracted=lines)
    return wh.table("fact_sales")


def star_tables(spark: SparkSession, data: Data, warehouse: str | None = None) -> dict[str, DataFrame]:
    """The star's facts and dimensions: those loaded in ``warehouse``, or, without
    one, those that a full load would write, derived when they are read.

    The derived dimensions also hold rows that no fact refers to.
    """
    if warehouse is not None:
        wh = StarWarehouse(spark, warehouse)
        return {name: wh.table(name) for name in ("fact_sales", "dim_date", "dim_customer", "dim_product")}
    shop = shop_tables(spark, data)
    return {"fact_sales": fact_rows(extract_lines(shop)), "dim_date": dim_date_rows(shop.orders),
            "dim_customer": customer_attributes(shop).withColumnRenamed("customer_id", "customer_key"),
            "dim_product": product_attributes(shop).withColumnsRenamed(
                {"product_id": "product_key", "product_name": "name"})}


def star_monthly_category_revenue(spark: SparkSession, data: Data, warehouse: str | None = None) -> DataFrame:
    """Flagship star query: sales revenue per year, month and category, from the
    facts joined with the date and product dimensions."""
    star = star_tables(spark, data, warehouse)
    return monthly_category_revenue(star["fact_sales"], star["dim_date"], star["dim_product"])


def star_customer_monthly_spend(spark: SparkSession, data: Data, warehouse: str | None = None) -> DataFrame:
    """Sales spend and lines per customer and calendar month, from the facts
    joined with the date and customer dimensions. Partial sums per customer and
    day absorb the busiest customers before the joins."""
    star = star_tables(spark, data, warehouse)
    daily = star["fact_sales"].groupBy("customer_key", "date_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("spend"))
    return (daily.join(star["dim_date"].select("date_key", "year", "month"), "date_key")
            .join(star["dim_customer"].select("customer_key"), "customer_key")
            .groupBy("customer_key", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
            .agg(F.sum("lines").alias("lines"), F.sum("spend").cast("decimal(22,2)").alias("spend")))


STAR_CUSTOMER_MONTHLY_SPEND_SQL = """
SELECT customer_key, date_key // 10000 AS year, (date_key // 100) % 100 AS month,
       count(*) AS lines, sum(revenue) AS spend
FROM (""" + FULL_LOAD_FACTS_SQL + """) GROUP BY 1, 2, 3
"""


def retract_cancelled(wh: StarWarehouse, orders: DataFrame) -> int:
    """Remove facts whose order is now cancelled (or gone) according to
    ``orders`` (the current orders table, e.g. after its change feed).

    The incremental load only looks at new line ids, so an order cancelled
    after its lines were loaded keeps its facts; this pass retracts them.
    Returns the number of facts removed; writes only when there are any.
    """
    live = orders.filter(X.is_sale("status")).select("order_id")
    facts = wh.table("fact_sales").select("order_item_id", "order_id")
    gone, found = wh.stage_counted(facts.join(live, "order_id", "left_anti").select("order_item_id"), "retracted",
                                   {"n": F.count(F.lit(1))})
    if found["n"]:
        ids = wh.stage_ids(gone, "order_item_id", "retracted-ids")
        wh.ranged["fact_sales"].change(gone, lambda current: with_ids(current, "order_item_id", ids, present=False))
    return int(found["n"])


def retract_cancelled_facts(spark: SparkSession, data: Data, warehouse: str | None = None) -> DataFrame:
    """Full load, then apply the order change feed to the orders and retract
    the facts of orders that are cancelled or deleted now; returns the facts."""
    from martlet.plans.changes import apply_order_summary, order_event_summary

    shop = shop_tables(spark, data)
    wh = _fresh_warehouse(spark, warehouse)
    load_increment(shop, wh, full=True)
    current = apply_order_summary(shop.orders, order_event_summary(shop.order_events))
    retract_cancelled(wh, wh.stage(current, "orders"))
    return wh.table("fact_sales")


RETRACT_CANCELLED_FACTS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, order_id, lower(trim(op)) AS op, status FROM order_events),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_id DESC) AS rn FROM ev)
        WHERE rn = 1),
cur AS (SELECT o.order_id, CASE WHEN w.order_id IS NOT NULL THEN w.status ELSE o.status END AS status,
               w.op AS op
        FROM shop_orders o LEFT JOIN win w ON w.order_id = o.order_id)
SELECT f.* FROM (""" + FULL_LOAD_FACTS_SQL + """) f JOIN cur ON cur.order_id = f.order_id
WHERE (cur.op IS NULL OR cur.op <> 'delete') AND coalesce(lower(trim(cur.status)) = 'cancelled', false) = false
"""


def etl_dim_category(spark: SparkSession, data: Data, warehouse: str | None = None) -> DataFrame:
    """Split categories into their own dimension: one row per category with a
    sale, upserted on ``category_key``; each fact gets its ``category_key``
    (written as ``fact_sales_by_category``)."""
    shop = shop_tables(spark, data)
    wh = _fresh_warehouse(spark, warehouse)
    load_increment(shop, wh, full=True)
    facts = wh.table("fact_sales")
    product_category = shop.products.select(F.col("product_id").alias("product_key"),
                                            F.col("category_id").alias("category_key"))
    with_category = facts.join(product_category, "product_key")
    # one row per product sold before the join, whatever the number of facts
    dim = (facts.select("product_key").distinct().join(product_category, "product_key").select("category_key").distinct()
           .join(shop.categories.select(F.col("category_id").alias("category_key"),
                                        F.col("name").alias("category_name")), "category_key"))
    current = wh.store.read("dim_category", None) if wh.store.exists("dim_category") else None
    if current is None:
        wh.store.replace("dim_category", dim)
    else:
        wh.store.replace("dim_category", upsert(current, dim, ["category_key"], ["category_name"]))
    wh.store.replace("fact_sales_by_category", with_category)
    return wh.store.read("dim_category")
