"""Empty runs, empty strings, time zones and null-aware checksums."""

import os

from martlet.functions.expressions import wall_micros
from martlet.operators.profile import profile
from martlet.plans import warehouse
from martlet.session import create_session
from martlet.sources.tables import ShopTables


def test_job_state_survives_a_run_with_nothing_new(spark, sf0001, tmp_path):
    shop = ShopTables(spark, sf0001)
    wh = warehouse.StarWarehouse(spark, os.path.join(tmp_path, "warehouse"))
    assert warehouse.load_increment(shop, wh, mark=2**40).outcome == "nothing new"
    assert sorted(wh.table("etl_control").collect()) == sorted(shop.etl_control.collect())


def test_estimates_count_empty_strings(spark):
    names = spark.createDataFrame([("",), ("Tea",), ("Tools",), (None,)], "name string")
    assert round(profile(names, "t", approximate=True).first()["distinct_estimate"]) == 3


def test_wall_clock_times_ignore_the_session_zone(spark):
    times = spark.sql("SELECT timestamp_ntz'2024-03-31 03:30:00.25' AS a, timestamp_ntz'1969-12-31 23:59:59' AS b")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert tuple(times.select(wall_micros("a"), wall_micros("b")).first()) == (1711855800250000, -1000000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_session_keeps_settings_made_elsewhere(spark):
    partitions, master = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.master
    again = create_session()
    assert (again.conf.get("spark.sql.shuffle.partitions"), again.sparkContext.master) == (partitions, master)
