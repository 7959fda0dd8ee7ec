"""Saving and reading tables by name or by path."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from strataflow.config import new_run_dir
from strataflow.operators.versions import VersionedTable
from strataflow.plans import table


def save_table(df: DataFrame, ref: str, mode: str = "errorifexists") -> None:
    """Save ``df`` to a catalog table (a dotted name) or a Parquet folder (a path)."""
    writer = df.write.format("parquet").mode(mode)
    if "/" in ref or ":" in ref:
        writer.save(ref)
    else:
        writer.saveAsTable(ref)


def read_table(spark: SparkSession, ref: str, version: int | None = None, timestamp: str | None = None) -> DataFrame:
    """Current rows of a table by name or path; a versioned table folder may be read as of a version."""
    if "/" in ref or ":" in ref:
        t = VersionedTable(spark, ref)
        if t.exists():
            return t.read(version=version, timestamp=timestamp)
        return spark.read.parquet(ref)
    return spark.table(ref)


def write_table(spark: SparkSession, base: str) -> DataFrame:
    """Roads rows saved by name in create mode, appended, then overwritten; read back.

    Creating an existing table again is refused and leaves it unchanged.
    """
    schema = f"tables_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{new_run_dir(spark, 'tables')}'")
    name = f"{schema}.roads"
    rows = table(spark, base, "road_stats")
    save_table(rows, name, "errorifexists")
    save_table(rows, name, "append")
    save_table(rows, name, "overwrite")
    try:
        save_table(rows, name, "errorifexists")
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"creating {name} twice should have been refused")
    return read_table(spark, name)


WRITE_TABLE_SQL = "SELECT * FROM road_stats"


def scan_table(spark: SparkSession, base: str) -> DataFrame:
    """The education table saved as a versioned folder, read back by its path."""
    folder = new_run_dir(spark, "education_path")
    VersionedTable(spark, folder).create(table(spark, base, "education_stats"))
    return read_table(spark, folder)


SCAN_TABLE_SQL = "SELECT * FROM education_stats"
