"""martlet: sales analytics and warehouse loading for a web shop, on Spark.

The package answers analytical questions over the shop's operational tables
(joins, aggregates, subqueries, windows, views), applies set-based table
changes under integrity rules with an audit trail, and loads the operational
schema into a star schema incrementally and idempotently, in batch or with
Structured Streaming.

Layout:

* ``functions``  column expressions (money, dates, status rules, names)
* ``operators``  general DataFrame operators (dedupe, ranking, upsert,
  change feeds, integrity checks, profiling)
* ``sources``    reading the shop tables, table storage, backups, clustered
  layout, JDBC, validated bulk loads
* ``plans``      the shop's queries and jobs, one function per query
* ``streaming``  the streaming forms of the load, change feed and audit jobs
"""

__version__ = "0.1.0"
