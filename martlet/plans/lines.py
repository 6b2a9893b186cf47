"""Order lines as the shop's queries see them.

Exact repeated line rows are counted once. De-duplication hash-partitions the
lines on ``order_id``: order ids are spread evenly (no order has many lines),
and the join to orders that most queries need next reuses that partitioning,
so the largest table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.expressions import is_sale
from martlet.operators.dedupe import distinct_rows
from martlet.sources.tables import ShopTables


def distinct_lines(shop: ShopTables) -> DataFrame:
    """order_items with exact repeats removed.

    Lines stored bucketed by order are already partitioned that way, so they
    are de-duplicated in place; otherwise they are hash-partitioned on
    ``order_id`` first.
    """
    return distinct_rows(shop.items, cluster_by=[] if shop.lines_bucketed else ["order_id"])


def lines_with_orders(shop: ShopTables) -> DataFrame:
    """Lines whose order exists, with the order's customer, status and time."""
    return distinct_lines(shop).join(shop.orders, "order_id")


def sale_lines(shop: ShopTables) -> DataFrame:
    """Lines of existing orders that are not cancelled (the sales rule)."""
    return lines_with_orders(shop).filter(is_sale(F.col("status")))
