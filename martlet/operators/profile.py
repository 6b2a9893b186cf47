"""Column profiles: rows, nulls and distinct values per column.

A profile helps choose clustering columns (many distinct values, few nulls)
and spot dirty data. Each table is profiled in one aggregation; the exact form
counts distinct values with ``count_distinct``, the approximate form with
HyperLogLog sketches that merge across partitions without shuffling values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame, table: str, approximate: bool = False, lg_config_k: int = 14) -> DataFrame:
    """One row per column: table_name, column_name, row_count, null_count and
    distinct_count (or distinct_estimate when ``approximate``)."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        if approximate:
            # text form: exact and one-to-one for the ids, money, dates and
            # times here; the sketch keeps exact coupons for small counts
            # (the sketch leaves out empty strings, hence the prefix)
            text = F.concat(F.lit("="), F.col(c).cast("string"))
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(text, lg_config_k))
                        .alias(f"_d{i}"))
        else:
            aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    name = "distinct_estimate" if approximate else "distinct_count"
    dtype = "double" if approximate else "bigint"
    one = df.agg(*aggs)
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                    (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                                    F.col(f"_d{i}").cast(dtype).alias(name)) for i, c in enumerate(cols)])
    return (one.select("_rows", F.explode(per_column).alias("_c"))
            .select(F.lit(table).alias("table_name"), "_c.column_name", F.col("_rows").alias("row_count"),
                    "_c.null_count", f"_c.{name}"))
