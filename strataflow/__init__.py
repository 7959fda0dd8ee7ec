"""strataflow: incremental, layered road-traffic pipelines on Apache Spark.

Landing CSV files are refined through bronze, silver and gold tables with
deduplication, null handling, quality rules and derived measures. Tables can
also be kept as versioned Parquet snapshots with updates, deletes, upserts,
time travel, compaction and retention, all as DataFrame jobs.
"""
