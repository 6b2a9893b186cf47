"""Approximate counts stay within 5% of the exact counts for every group."""

from __future__ import annotations

import os

import pytest

from martlet.plans import analytics as A
from martlet.plans import integrity as I
from tests.conftest import data_root
from tests.oracle import duck

DAILY_BUYERS_SQL = """
SELECT CAST(o.ordered_at AS DATE) AS day, count(DISTINCT o.customer_id) AS buyers
FROM order_items l JOIN shop_orders o ON o.order_id = l.order_id
WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false
GROUP BY 1
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def close(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= 0.05 * exact


def test_buyers_by_category(spark, folder):
    exact = {r["category_id"]: r["buyers"] for r in A.distinct_buyers_by_category(spark, folder).collect()}
    approx = {r["category_id"]: r["buyers"] for r in A.approx_distinct_buyers_by_category(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(close(approx[k], exact[k]) for k in exact)


def test_daily_buyers(spark, folder):
    exact = {str(d): n for d, n in duck(folder).sql(DAILY_BUYERS_SQL).fetchall()}
    approx = {str(r["day"]): r["buyers"] for r in A.approx_daily_distinct_buyers(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(close(approx[k], exact[k]) for k in exact)


def test_column_profile(spark, folder):
    exact = {(r[0], r[1]): tuple(r[2:]) for r in I.column_profile(spark, folder).collect()}
    approx = {(r[0], r[1]): tuple(r[2:]) for r in I.approx_column_profile(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, (rows, nulls, distinct) in exact.items():
        assert approx[k][:2] == (rows, nulls)
        assert close(approx[k][2], distinct), k
