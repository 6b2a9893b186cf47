"""Validated bulk load of raw shop files into typed tables, parents first.

Each table is read with its declared schema (never inferred), exact repeated
rows load once, and a row is quarantined when a required value is missing, a
check fails, a value is outside its domain, range or length, or its parent row is missing or was itself
quarantined. Loaded tables keep their declared types; quarantined rows are
written with their table and the first rule they break. Tables are created
only when absent.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet import schema as S
from martlet.session import new_work_dir
from martlet.sources.tables import ShopTables

#: Parent references checked during the load: (table, column) -> (parent table, parent column).
PARENTS = {spec.name: [(fk.column, fk.parent, fk.parent_column) for fk in spec.foreign_keys]
           for spec in S.SHOP_TABLES}


def _first_rule(spec: S.TableSpec) -> Column:
    """The first rule a row breaks (null when it breaks none), parents aside."""
    rule = None
    conditions = [(F.col(c).isNull(), f"not_null:{c}") for c in spec.columns]
    conditions += [(F.expr(e) == F.lit(False), name) for name, e in spec.checks.items()]
    conditions += [(~F.col(c).isin(list(v)), f"domain:{c}") for c, v in spec.domains.items()]
    conditions += [(~F.col(c).between(*bounds), f"range:{c}") for c, bounds in spec.ranges.items()]
    conditions += [(F.char_length(c) > limit, f"length:{c}") for c, limit in spec.max_length.items()]
    for cond, name in conditions:
        rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
    return rule if rule is not None else F.lit(None).cast("string")


def validated_bulk_load(spark: SparkSession, data: "str | ShopTables", target: str | None = None) -> DataFrame:
    """Load categories, products, customers, shop_orders and order_items in that
    order; returns one row per table: table_name, loaded, quarantined."""
    folder = data.folder if isinstance(data, ShopTables) else data
    target = target or new_work_dir(spark, "bulk-load")
    loaded: dict[str, DataFrame] = {}
    report = []
    for spec in S.SHOP_TABLES:
        raw = spark.read.schema(spec.schema).parquet(os.path.join(folder, f"{spec.name}.parquet")).distinct()
        rows = raw.withColumn("_rule", _first_rule(spec))
        for column, parent, parent_column in PARENTS[spec.name]:
            # distinct: a parent id on two differing rows must not multiply the children
            keys = (loaded[parent].select(F.col(parent_column).alias(column)).distinct()
                    .withColumn(f"_has_{column}", F.lit(True)))
            rows = rows.join(keys, column, "left").withColumn(
                "_rule", F.coalesce(F.col("_rule"), F.when(F.col(f"_has_{column}").isNull(),
                                                           F.lit(f"parent:{column}"))))
            rows = rows.drop(f"_has_{column}")
        path = f"{target}/{spec.name}"
        good = rows.filter(F.col("_rule").isNull()).select(
            *[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        bad = rows.filter(F.col("_rule").isNotNull()).select(
            F.lit(spec.name).alias("table_name"), F.col("_rule").alias("rule"),
            F.to_json(F.struct(*spec.columns)).alias("row"))
        good.write.mode("ignore").parquet(path)
        bad.write.mode("ignore").parquet(f"{target}/_quarantine/{spec.name}")
        loaded[spec.name] = spark.read.schema(spec.schema).parquet(path)
        quarantined = (spark.read.schema("table_name string, rule string, row string")
                       .parquet(f"{target}/_quarantine/{spec.name}").count())
        report.append((spec.name, loaded[spec.name].count(), quarantined))
    return spark.createDataFrame(report, "table_name string, loaded bigint, quarantined bigint")
