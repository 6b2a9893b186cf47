"""Backups, restores, clustered layout, JDBC and the validated bulk load."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from martlet.sources import bulk_load, layout
from martlet.sources.tables import ShopTables
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of_spark


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def _row_groups_read(path: str, lo: str, hi: str) -> tuple[int, int]:
    """(row groups whose ordered_at statistics overlap [lo, hi), all row groups)."""
    hit = total = 0
    for f in glob.glob(os.path.join(path, "*.parquet")):
        meta = pq.ParquetFile(f).metadata
        idx = meta.schema.names.index("ordered_at")
        for g in range(meta.num_row_groups):
            st = meta.row_group(g).column(idx).statistics
            total += 1
            if st is None or not (str(st.max) < lo or str(st.min) >= hi):
                hit += 1
    return hit, total


def test_clustered_write_lets_a_year_filter_skip_data(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.01")
    shop = ShopTables(spark, folder)
    plain = str(tmp_path / "plain")
    shop.orders.repartition(16).write.parquet(plain)
    out = layout.clustered_order_write(spark, folder, target=str(tmp_path / "clustered"), files=16)
    assert_same_rows(rows_of_spark(out), rows_of_spark(shop.orders))
    hit_c, total_c = _row_groups_read(str(tmp_path / "clustered"), "2026-01-01", "2027-01-01")
    hit_p, total_p = _row_groups_read(plain, "2026-01-01", "2027-01-01")
    assert hit_p == total_p and hit_c <= total_c / 3


BULK_SQL = """
WITH c AS (SELECT DISTINCT * FROM categories WHERE category_id IS NOT NULL AND length(name) <= 100),
p AS (SELECT DISTINCT * FROM products WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND sku IS NOT NULL
      AND name IS NOT NULL AND unit_price IS NOT NULL AND created_at IS NOT NULL AND unit_price >= 0
      AND length(sku) <= 32 AND length(name) <= 150
      AND category_id IN (SELECT category_id FROM c)),
cu AS (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL AND first_name IS NOT NULL
      AND last_name IS NOT NULL AND email IS NOT NULL AND country IS NOT NULL AND signed_up_at IS NOT NULL
      AND length(first_name) <= 50 AND length(last_name) <= 50 AND length(email) <= 150 AND length(country) <= 60),
o AS (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
      AND status IN ('pending', 'paid', 'shipped', 'cancelled') AND ordered_at IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM cu)),
l AS (SELECT DISTINCT * FROM order_items WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL
      AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND quantity BETWEEN 1 AND 65535
      AND order_id IN (SELECT order_id FROM o) AND product_id IN (SELECT product_id FROM p))
SELECT 'categories', (SELECT count(*) FROM c), (SELECT count(*) FROM (SELECT DISTINCT * FROM categories)) -
       (SELECT count(*) FROM c)
UNION ALL SELECT 'products', (SELECT count(*) FROM p),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) - (SELECT count(*) FROM p)
UNION ALL SELECT 'customers', (SELECT count(*) FROM cu),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) - (SELECT count(*) FROM cu)
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM o),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) - (SELECT count(*) FROM o)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM l),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) - (SELECT count(*) FROM l)
"""


def test_bulk_load_counts(spark, folder, tmp_path):
    got = bulk_load.validated_bulk_load(spark, folder, target=str(tmp_path))
    want = [tuple(r) for r in duck(folder).sql(BULK_SQL).fetchall()]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert spark.read.parquet(str(tmp_path / "products")).schema["unit_price"].dataType.simpleString() == (
        "decimal(10,2)")
    # tables are created only when absent: a second run writes nothing new
    again = bulk_load.validated_bulk_load(spark, folder, target=str(tmp_path))
    assert sorted(tuple(r) for r in again.collect()) == sorted(want)
