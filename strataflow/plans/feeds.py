"""Batch jobs over the raw lines of the citizens and education landing feeds.

``landing_lines`` holds every line of every landed file of both feeds. The
jobs here parse those lines in place (see :mod:`strataflow.sources.lines`),
so they scale with the lines and never gather a file on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strataflow.config import new_run_dir
from strataflow.plans import table
from strataflow.schemas import CITIZENS_POSITIONAL, EDUCATION_CSV_HEADER, EDUCATION_CSV_TYPED
from strataflow.sources import lines as L

BASE_EDUCATION_HEADER = ",".join(EDUCATION_CSV_HEADER)


def feed_lines(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """Raw lines of one feed: file_name, line_no, line, arrived_at."""
    return table(spark, base, "landing_lines").filter(F.col("feed") == feed).select("file_name", "line_no", "line", "arrived_at")


def citizens_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Citizens data lines bound by header name: Country text, Citizens BIGINT."""
    rows = L.lines_with_headers(feed_lines(spark, base, "citizens"))
    return L.parse_by_name(rows, {"Country": "string", "Citizens": "bigint"})


def sum_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Total citizens per distinct Country text, as BIGINT; NULLs skipped."""
    return citizens_by_name(spark, base).groupBy("Country").agg(F.sum("Citizens").alias("Total_Population"))


# Reference SQL over landing_lines. Every citizens header starts with
# Country,Citizens, and a Country may be quoted because it holds a comma.
CITIZENS_FIELDS_SQL = """
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line
  FROM landing_lines WHERE feed = 'citizens' AND line_no > 1
), f AS (
  SELECT file_name, line_no,
         CASE WHEN line LIKE '"%' THEN regexp_extract(line, '^"([^"]*)"', 1) ELSE split_part(line, ',', 1) END AS c1,
         CASE WHEN line LIKE '"%' THEN split_part(regexp_replace(line, '^"[^"]*"', ''), ',', 2) ELSE split_part(line, ',', 2) END AS c2
  FROM l WHERE line <> ''
)
SELECT file_name, line_no, nullif(c1, '') AS Country, nullif(c2, '') AS Citizens_text FROM f
"""

SUM_BY_KEY_SQL = f"""
WITH c AS ({CITIZENS_FIELDS_SQL})
SELECT Country, CAST(sum(TRY_CAST(trim(Citizens_text) AS BIGINT)) AS BIGINT) AS Total_Population
FROM c GROUP BY Country
"""


def education_typed(spark: SparkSession, base: str) -> DataFrame:
    """All education data lines read by position with the declared schema."""
    rows = L.data_lines(feed_lines(spark, base, "education"))
    return L.parse_by_position(rows, EDUCATION_CSV_TYPED)


def scan_csv_typed(spark: SparkSession, base: str) -> DataFrame:
    """Education CSV read with a declared schema, binding fields by position."""
    return education_typed(spark, base)


def scan_csv_strings(spark: SparkSession, base: str) -> DataFrame:
    """Base-header education files with header names and every column as text."""
    lines = feed_lines(spark, base, "education")
    rows = L.lines_with_headers(lines).filter(F.col("_header") == BASE_EDUCATION_HEADER)
    return L.parse_by_name(rows, {c: "string" for c in EDUCATION_CSV_HEADER})


def create_table_as(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    """A named table created from a query over a view of the base-header files."""
    lines = feed_lines(spark, base, "education")
    rows = L.lines_with_headers(lines).filter(F.col("_header") == BASE_EDUCATION_HEADER)
    typed = L.parse_by_position(rows, EDUCATION_CSV_TYPED, keep=())
    view = name or f"education_csv_{new_run_dir(spark, 'v').rsplit('-', 1)[1]}"
    typed.createOrReplaceTempView(f"{view}_rows")
    location = new_run_dir(spark, "ctas")
    spark.sql(f"CREATE TABLE {view} USING parquet LOCATION '{location}' AS SELECT * FROM {view}_rows")
    return spark.table(view)


def citizens_positional(rows: DataFrame) -> DataFrame:
    """Citizens data lines under the declared positional schema (Citizens INT)."""
    return L.parse_by_position(rows, CITIZENS_POSITIONAL)


def _education_fields_sql(where_header: str | None = None) -> str:
    """Education data lines split at commas (the feed has no quoted fields)."""
    header_filter = ""
    if where_header:
        header_filter = (
            " AND file_name IN (SELECT file_name FROM landing_lines WHERE feed = 'education' AND line_no = 1"
            f" AND regexp_replace(line, '\\r$', '') = '{where_header}')"
        )
    return (
        "SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM landing_lines "
        f"WHERE feed = 'education' AND line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''{header_filter}"
    )


def _typed_fields_sql() -> str:
    cols = []
    for i, (name, sql_type) in enumerate(EDUCATION_CSV_TYPED, 1):
        text = f"nullif(f[{i}], '')"
        cols.append(f"{text} AS {name}" if sql_type == "string" else f"TRY_CAST(trim({text}) AS {sql_type.upper()}) AS {name}")
    return ", ".join(cols)


SCAN_CSV_TYPED_SQL = f"SELECT file_name, line_no, {_typed_fields_sql()} FROM ({_education_fields_sql()})"
SCAN_CSV_STRINGS_SQL = (
    "SELECT file_name, line_no, "
    + ", ".join(f"nullif(f[{i}], '') AS {n}" for i, n in enumerate(EDUCATION_CSV_HEADER, 1))
    + f" FROM ({_education_fields_sql(BASE_EDUCATION_HEADER)})"
)
CREATE_TABLE_AS_SQL = f"SELECT {_typed_fields_sql()} FROM ({_education_fields_sql(BASE_EDUCATION_HEADER)})"
