"""Ready-to-run jobs over a folder of landing tables.

Each public job takes ``(spark, base)``, where ``base`` is a folder holding
the landing tables as ``<name>.parquet``, and returns a DataFrame. Where a
job's result can be stated in SQL, a ``*_SQL`` constant beside it states it
over the same tables (registered as views named after the tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read landing table ``name`` from folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
