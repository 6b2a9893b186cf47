"""Ids remembered as bits, and daily revenue that counts each line once through stops and replays."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from martlet.operators.seen import SeenIds
from martlet.sources.store import TableStore
from martlet.streaming import revenue_stream as R

EDGES = [-40_000, -32_768, -32_767, -1, 0, 1, 7, 8, 9, 32_767, 32_768, 32_769, 200_000_000, 2**62]


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "id long")


def left(seen, spark, values):
    return sorted(r.id for r in seen.unseen(ids(spark, values), "id").collect())


def test_ids_are_in_the_set_once_added(spark, tmp_path):
    seen = SeenIds(spark, str(tmp_path / "seen"))
    assert left(seen, spark, EDGES) == EDGES
    seen.add(ids(spark, [*EDGES[::2], EDGES[0], None]), "id")
    assert left(seen, spark, EDGES) == EDGES[1::2]
    seen.add(ids(spark, EDGES[::2]), "id")
    seen.add(ids(spark, EDGES[1:4]), "id")
    assert left(seen, spark, EDGES) == EDGES[5::2]
    assert [r.id for r in seen.unseen(ids(spark, [None]), "id").collect()] == [None]


def test_a_hundred_thousand_ids_take_few_bits(spark, tmp_path):
    seen = SeenIds(spark, str(tmp_path / "seen"))
    seen.add(spark.range(1, 100_001), "id")
    assert seen.unseen(spark.range(1, 100_003), "id").count() == 2
    stored = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(tmp_path) for f in files
                 if f.endswith(".parquet"))
    assert stored * 8 < 2 * 100_000


def test_days_survive_a_stop_between_days_and_ids(spark, tmp_path):
    store, counted = TableStore(spark, str(tmp_path)), SeenIds(spark, str(tmp_path / "ids"))
    day, later = dt.date(2024, 5, 1), dt.date(2024, 5, 2)

    def sales(*rows):
        return spark.createDataFrame(rows, "order_item_id long, day date, revenue decimal(21,2)")

    def days():
        return {r.day: (r.lines, r.revenue) for r in store.read(R.DAILY).collect()}

    first = sales((1, day, Decimal("2.50")), (2, day, None))

    class Stopped(SeenIds):
        def add(self, rows, column):
            raise InterruptedError

    try:
        R.add_to_days(store, Stopped(spark, str(tmp_path / "ids")), first, 0)
    except InterruptedError:
        pass
    assert days() == {day: (2, Decimal("2.50"))}
    R.add_to_days(store, counted, first, 0)
    assert days() == {day: (2, Decimal("2.50"))}
    # the next lines repeat an old one, and bring a late one and one without a price
    R.add_to_days(store, counted, sales((1, day, Decimal("2.50")), (3, day, Decimal("1.00")), (4, later, None)), 1)
    assert days() == {day: (3, Decimal("3.50")), later: (1, None)}
