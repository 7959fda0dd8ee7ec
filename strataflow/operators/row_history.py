"""What the versions of a table did to its rows.

Versions share the folders that a change left alone, so two neighbouring versions are compared over the folders that only
one of them has. Rows are equal if all columns are, NULLs included, and repeats count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from strataflow.operators.versions import VersionedTable


def _signed(table: VersionedTable, folders: list[str], version: int, sign: int) -> DataFrame:
    rows = table._scan(folders, table.entry().schema)
    return rows.select(F.lit(version).alias("version"), *rows.columns, F.lit(sign).cast("bigint").alias("_n"))


def row_differences(table: VersionedTable, first: int = 1) -> DataFrame:
    """``version``, the table's columns and ``_n``: how many more copies of a row each version from ``first`` on holds.

    Each version is compared with the one before it; the oldest version is compared with an empty table. Rows are read with
    the current schema, so a column that a version lacked is NULL in its rows.
    """
    parts, before = [], []
    for entry in sorted((table.entry(v) for v in range(table.current_version() + 1)), key=lambda e: e.version):
        if entry.version >= first:
            parts.append(_signed(table, [f for f in entry.folders if f not in before], entry.version, 1))
            parts.append(_signed(table, [f for f in before if f not in entry.folders], entry.version, -1))
        before = entry.folders
    rows = reduce(DataFrame.unionByName, parts)
    keys = [c for c in rows.columns if c != "_n"]
    return rows.groupBy(*keys).agg(F.sum("_n").alias("_n")).where("_n <> 0")


def row_changes(table: VersionedTable) -> DataFrame:
    """The rows that each version after the first added and removed, with the number of ``copies``."""
    found = row_differences(table)
    values = [c for c in found.columns if c not in ("version", "_n")]
    change = F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change")
    return found.select("version", change, *values, F.abs("_n").alias("copies"))


def row_validity(table: VersionedTable) -> DataFrame:
    """Every row with the unbroken runs of versions that hold it equally often.

    ``valid_from`` and ``valid_to`` are the first and last version of a run; ``valid_to`` is NULL while the row is current.
    A row's copies at a version are the sum of all differences up to it, so the table's versions are never expanded.
    """
    found = row_differences(table, first=0)
    values = [c for c in found.columns if c not in ("version", "_n")]
    order = Window.partitionBy(*values).orderBy("version")
    copies: Column = F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, 0))
    runs = found.select(*values, copies.alias("copies"), F.col("version").alias("valid_from"), (F.lead("version").over(order) - 1).alias("valid_to"))
    return runs.where("copies > 0")
