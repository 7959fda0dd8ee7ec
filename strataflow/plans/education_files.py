"""Appends of landed education CSV files to the versioned education table.

Education files come in several header shapes: the eight base columns, a
wider one with ``Max_Salary_USD``, a narrower one with the first six columns,
and one that spells ``Line_Number`` as ``LNo``. Values bind by header name
and are cast to the table's types; the table then enforces its schema rules
(refuse unknown columns and type conflicts, accept missing columns, merge
new columns on request, or replace the schema on overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strataflow.operators.evolution import SchemaMismatch
from strataflow.plans.education import new_table
from strataflow.plans.feeds import feed_lines
from strataflow.schemas import EDUCATION_CSV_HEADER, EDUCATION_TYPES
from strataflow.sources import lines as L

BASE = EDUCATION_CSV_HEADER
WIDER = BASE + ["Max_Salary_USD"]
NARROWER = BASE[:6]


def education_rows(spark: SparkSession, base: str) -> DataFrame:
    """Education data lines with their file's header."""
    return L.lines_with_headers(feed_lines(spark, base, "education"))


def header_shapes(rows: DataFrame) -> list[list[str]]:
    """Distinct header column lists (a handful, whatever the number of files)."""
    got = rows.select(L.header_fields(F.col("_header")).alias("names")).distinct().collect()
    return sorted(r.names for r in got)


def files_with_header(rows: DataFrame, header: list[str], typed: bool = True) -> DataFrame:
    """Rows of the files with exactly this header, bound by name.

    ``typed`` casts to the table types (an uncastable value is NULL);
    otherwise every column stays text.
    """
    same = rows.filter(L.header_fields(F.col("_header")) == F.array(*map(F.lit, header)))
    columns = {h: (EDUCATION_TYPES.get(h, "string") if typed else "string") for h in header}
    return L.parse_by_name(same, columns, keep=())


def append_reject_extra(spark: SparkSession, base: str) -> DataFrame:
    """Appends of files with a column the table lacks are refused; the table is unchanged."""
    t = new_table(spark, base, "reject_extra")
    rows = education_rows(spark, base)
    known = {f.name.lower() for f in t.entry().schema.fields}
    refused = []
    for header in header_shapes(rows):
        if any(h.lower() not in known for h in header):
            try:
                t.append(files_with_header(rows, header))
            except SchemaMismatch as err:
                refused.append((header, str(err)))
            else:
                raise RuntimeError(f"append with header {header} should have been refused")
    return t.read()


def append_missing_columns(spark: SparkSession, base: str) -> DataFrame:
    """Narrower files appended; their missing last two columns read NULL."""
    t = new_table(spark, base, "missing_columns")
    t.append(files_with_header(education_rows(spark, base), NARROWER))
    return t.read()


def append_reject_types(spark: SparkSession, base: str) -> DataFrame:
    """All-text rows of the base-header files are refused by the typed table."""
    t = new_table(spark, base, "reject_types")
    text = files_with_header(education_rows(spark, base), BASE, typed=False)
    try:
        t.append(text)
    except SchemaMismatch:
        pass
    else:
        raise RuntimeError("an all-text append to the typed table should have been refused")
    return t.read()


def append_merge_schema(spark: SparkSession, base: str) -> DataFrame:
    """Wider files appended with schema merging: Max_Salary_USD added at the end."""
    t = new_table(spark, base, "merge_schema")
    t.append(files_with_header(education_rows(spark, base), WIDER), merge_schema=True)
    return t.read()


def overwrite_schema(spark: SparkSession, base: str) -> DataFrame:
    """Data and schema replaced by the files that call the key column LNo."""
    t = new_table(spark, base, "overwrite_schema")
    renamed = ["LNo" if h == "Line_Number" else h for h in BASE]
    t.overwrite(files_with_header(education_rows(spark, base), renamed), replace_schema=True)
    return t.read()


def _parsed_sql(header: list[str]) -> str:
    cols = []
    for i, h in enumerate(header, 1):
        text = f"nullif(string_split(line, ',')[{i}], '')"
        sql_type = EDUCATION_TYPES.get(h, "string")
        cols.append(f"{text} AS {h}" if sql_type == "string" else f"TRY_CAST(trim({text}) AS {sql_type.upper()}) AS {h}")
    return f"""SELECT {', '.join(cols)} FROM (
  SELECT l.file_name, regexp_replace(l.line, '\\r$', '') AS line FROM landing_lines l
  JOIN (SELECT file_name FROM landing_lines WHERE feed = 'education' AND line_no = 1
        AND regexp_replace(line, '\\r$', '') = '{','.join(header)}') h ON l.file_name = h.file_name
  WHERE l.feed = 'education' AND l.line_no > 1) WHERE line <> ''"""


APPEND_REJECT_EXTRA_SQL = "SELECT * FROM education_stats"
APPEND_REJECT_TYPES_SQL = "SELECT * FROM education_stats"
APPEND_MISSING_COLUMNS_SQL = f"""
SELECT * FROM education_stats
UNION ALL
SELECT Line_Number, Education_Level, Employed, Unemployed, Industry, Gender, NULL, NULL FROM ({_parsed_sql(NARROWER)})
"""
APPEND_MERGE_SCHEMA_SQL = f"""
SELECT *, CAST(NULL AS INTEGER) AS Max_Salary_USD FROM education_stats
UNION ALL
SELECT Line_Number, Education_Level, Employed, Unemployed, Industry, Gender, Date_Inserted, dense_rank, Max_Salary_USD
FROM ({_parsed_sql(WIDER)})
"""
OVERWRITE_SCHEMA_SQL = _parsed_sql(["LNo" if h == "Line_Number" else h for h in BASE])
