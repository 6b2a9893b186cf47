"""Command line: run a shop query or the warehouse load.

    python -m martlet list
    python -m martlet query revenue_by_category /data/shop [--limit 20]
    python -m martlet load /data/shop /shared/warehouse [--full] [--batch-lines N]
    python -m martlet write revenue_by_month /data/shop /shared/reports/revenue_by_month

Spark settings come from the usual places (spark-submit, spark-defaults);
``--master`` is only for running it standalone.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from martlet.plans import (analytics, changes, integrity, star_history, star_reports, star_sync, warehouse,
                           windows)
from martlet.session import create_session
from martlet.sources import backup, bulk_load, jdbc, layout
from martlet.sources.tables import ShopTables
from martlet.streaming import audit_stream, cdc_stream, revenue_stream, star_stream

_MODULES = (analytics, windows, integrity, changes, warehouse, star_history, star_sync, star_reports, backup,
            bulk_load, jdbc, layout, audit_stream, cdc_stream, revenue_stream, star_stream)


def available_queries() -> dict:
    """Every public function of the query modules that takes (spark, data)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martlet", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master; by default the submitted one")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    q = sub.add_parser("query", help="run a query and show its rows")
    q.add_argument("name")
    q.add_argument("data")
    q.add_argument("--limit", type=int, default=20)
    w = sub.add_parser("write", help="run a query and write its result as Parquet")
    w.add_argument("name")
    w.add_argument("data")
    w.add_argument("target")
    ld = sub.add_parser("load", help="run the incremental sales load")
    ld.add_argument("data")
    ld.add_argument("warehouse")
    ld.add_argument("--full", action="store_true")
    ld.add_argument("--batch-lines", type=int)
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        for name in sorted(queries):
            print(name)
        return
    spark = create_session(args.master)
    if args.command == "query":
        queries[args.name](spark, args.data).show(args.limit, truncate=False)
    elif args.command == "write":
        queries[args.name](spark, args.data).write.parquet(args.target)
    elif args.command == "load":
        report = warehouse.load_increment(ShopTables(spark, args.data), warehouse.StarWarehouse(spark, args.warehouse),
                                          full=args.full, batch_limit=args.batch_lines)
        print(report)


if __name__ == "__main__":
    main()
