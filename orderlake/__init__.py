"""orderlake: a Spark-native retail warehouse pipeline.

Operational tables land in a Parquet Bronze layer by watermark with an audit trail,
are cleaned into a Silver layer that keeps the newest version of each record, and
feed a star schema (customer, product and date dimensions plus an order-grain sales
fact) that is refreshed incrementally by merge. On top sit row and column security,
data-quality checks and the revenue measures at any grouping.

Every operator is an ordinary ``DataFrame -> DataFrame`` transformation, so Catalyst
plans the joins, shuffles and pushdowns and the work runs on the executors.

Subpackages:

* ``orderlake.functions``  column expressions shared by every layer
* ``orderlake.sources``    declared schemas, typed reads, input checks and writers
* ``orderlake.operators``  dedup, Silver, star, measures, merge, quality, security
* ``orderlake.plans``      multi-step jobs: ingestion, layer builds, refreshes, reports
* ``orderlake.streaming``  Structured Streaming versions of landing and Silver upkeep
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
