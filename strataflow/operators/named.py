"""Catalog tables that keep their earlier versions readable.

Each version is a Parquet folder of its own. The catalog table points at the newest one, and a table beside it,
``<name>_history``, lists all of them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F


class NamedTable:
    """A table that is written and read by its catalog name; ``folder`` holds its data. It has one writer."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark, self.name, self.folder = spark, name, folder.rstrip("/")

    def history(self) -> DataFrame:
        """One row per version: ``version``, ``saved_at``, ``operation`` and ``folder``."""
        return self.spark.table(f"{self.name}_history").orderBy("version")

    def read(self, version: int | None = None) -> DataFrame:
        """The current rows, or those of an earlier version with the columns it had."""
        if version is None:
            return self.spark.table(self.name)
        entry = self.history().where(F.col("version") == version).first()
        if entry is None:
            raise ValueError(f"{self.name} has no version {version}")
        return self.spark.read.parquet(entry.folder)

    def save(self, rows: DataFrame, operation: str) -> int:
        """Make ``rows`` the next version. New columns may follow the table's own.

        The table is switched last: a run that stops before leaves the current rows as they were.
        """
        exists = self.spark.catalog.tableExists(self.name)
        version = self.history().agg(F.max("version")).first()[0] + 1 if exists else 0
        folder = f"{self.folder}/v{version}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder)
        entry = self.spark.createDataFrame([(version, datetime.now(timezone.utc), operation, folder)], "version INT, saved_at TIMESTAMP, operation STRING, folder STRING")
        entry.write.mode("append").saveAsTable(f"{self.name}_history")
        if exists:
            known = {c.lower() for c in self.spark.table(self.name).columns}
            new = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name.lower() not in known)
            if new:
                self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({new})")
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(self.name)
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
            self.spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet LOCATION '{folder}'")
        return version
