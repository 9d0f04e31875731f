"""aurum: typed, versioned insurance warehouse tables built with Spark.

The package turns raw landing extracts (all-text columns, as they arrive)
into clean gold tables, keeps every table version as a Parquet folder
of its own with an audit history, and offers the maintenance jobs a data team
runs on such tables: compaction, Z-order clustering, time travel, restore and
vacuum.  Reports, data-quality checks, incremental merges, streaming ingest
and a few learned models are built on top of the same cleaning rules.

Subpackages
-----------
functions   Column-level cleaning rules (dates, money, names, categories).
sources     Landing readers and the versioned table store.
operators   Reusable DataFrame operators (current versions, merges, skew-safe
            joins, ranking, Z-order, connected components, file statistics).
plans       The jobs: gold loads, maintenance, quality checks, reports.
streaming   Structured Streaming ingest and stateful alerts.
models      Spark ML pipelines over the gold tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "models"]
