"""logferry: move and shape delimited log records with Spark.

Log lines travel between message topics, text files, a wide-column keyed table and
columnar warehouse tables.  Every route is a DataFrame plan: payloads are split into
lines and fields by built-in column expressions, keyed tables are resolved with
aggregations, and streams are Structured Streaming queries that resume from their
checkpoints.

Sub-packages:

* ``functions`` - column expressions: UTF-8 repair, line and field splitting, row keys,
  text renderings.
* ``sources`` - readers for topic tables or Kafka, text files, catalog tables, JDBC and
  keyed tables.
* ``sinks`` - writers for topics, keyed tables, warehouse tables and text archives.
* ``operators`` - DataFrame-to-DataFrame jobs: parsing, keyed-table resolution,
  topic and warehouse analytics.
* ``plans`` - end-to-end publishing routes.
* ``streaming`` - consumer routes as streaming queries.
* ``jobs`` - ready-made jobs over a folder of input tables.
* ``cli`` - ``python -m logferry``: run the configured consumer routes, publish to a topic, or
  run one job.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "jobs", "cli"]
