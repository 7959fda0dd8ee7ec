"""What each delivery of traffic files brought that was not there before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strataflow.plans import table
from strataflow.schemas import TEXT_LIMIT, TRAFFIC_COLUMNS, TRAFFIC_FIELDS

DELIVERY = ["source_file", "arrived_at"]


def row_key(columns: list[str]) -> Column:
    """A 128-bit key of a row's values, equal for equal rows; a NULL equals only a NULL in the same column."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(*reversed(columns), nulls).alias("b"))


def too_long(fields: list[tuple[str, str]] = TRAFFIC_FIELDS, limit: int = TEXT_LIMIT) -> Column:
    """Whether any text column of a row exceeds ``limit`` characters."""
    return F.coalesce(F.greatest(*[F.char_length(n) for n, t in fields if t == "string"]) > limit, F.lit(False))


def traffic_delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per delivery: its rows, and how many of them repeat, came before, are new or are too long for bronze.

    A delivery is a landed file. Copies within a file are added up before anything is shuffled, and rows travel as keys, so
    a row that comes in every file costs one short entry per file. A row is new in the earliest delivery that holds it,
    however long ago that was.
    """
    rows = table(spark, base, "traffic_counts").select(*DELIVERY, row_key(TRAFFIC_COLUMNS).alias("row"), too_long().cast("bigint").alias("long"))
    held = rows.groupBy(*DELIVERY, "row").agg(F.count(F.lit(1)).alias("n"), F.sum("long").alias("long"))
    totals = held.groupBy(*DELIVERY).agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"), F.sum("long").alias("overlong_rows"))
    first = rows.groupBy("row").agg(F.min(F.struct("arrived_at", "source_file")).alias("first"))
    new = first.groupBy("first.source_file", "first.arrived_at").agg(F.count(F.lit(1)).alias("new_rows"))
    found = totals.join(new, DELIVERY, "left").fillna(0, ["new_rows"])
    repeated, again = F.col("total_rows") - F.col("distinct_rows"), F.col("distinct_rows") - F.col("new_rows")
    return found.select(*DELIVERY, "total_rows", repeated.alias("repeated_rows"), again.alias("redelivered_rows"), "new_rows", "overlong_rows")


_ROW = ", ".join(TRAFFIC_COLUMNS)
_LONG = " OR ".join(f"coalesce(length({n}) > {TEXT_LIMIT}, false)" for n, t in TRAFFIC_FIELDS if t == "string")

TRAFFIC_DELIVERY_AUDIT_SQL = f"""
WITH t AS (SELECT *, {_LONG} AS long FROM traffic_counts),
n AS (SELECT *, row_number() OVER (PARTITION BY {_ROW}, source_file, arrived_at) AS copy,
             dense_rank() OVER (PARTITION BY {_ROW} ORDER BY arrived_at, source_file) AS delivery FROM t)
SELECT source_file, arrived_at, count(*) AS total_rows, count(*) FILTER (WHERE copy > 1) AS repeated_rows,
       count(*) FILTER (WHERE copy = 1 AND delivery > 1) AS redelivered_rows,
       count(*) FILTER (WHERE copy = 1 AND delivery = 1) AS new_rows, count(*) FILTER (WHERE long) AS overlong_rows
FROM n GROUP BY source_file, arrived_at
"""
