"""Education table jobs: filters, row changes and versioned-table history.

Version 0 of the education table is ``education_stats``. The table of
numbered changes (``education_changes``) holds twelve versions; each version
is one operation (insert, update, delete or upsert) applied to the version
before it and committed at that version's own time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from strataflow.config import new_run_dir
from strataflow.operators.changes import check_unambiguous
from strataflow.operators.versions import VersionedTable
from strataflow.plans import table
from strataflow.schemas import EDUCATION_COLUMNS

KEY = ["Line_Number"]
OPERATIONS = {"insert": "WRITE", "update": "UPDATE", "delete": "DELETE", "upsert": "MERGE"}


def education(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "education_stats").select(*EDUCATION_COLUMNS)


def filter_equals(spark: SparkSession, base: str, level: str = "High School") -> DataFrame:
    """Education rows whose level equals ``level`` exactly."""
    return education(spark, base).filter(F.col("Education_Level") == F.lit(level))


FILTER_EQUALS_SQL = "SELECT * FROM education_stats WHERE Education_Level = 'High School'"


def sql_over_view(spark: SparkSession, base: str) -> DataFrame:
    """The education table exposed to SQL as a session view, then filtered."""
    view = f"education_{datetime.now().strftime('%H%M%S%f')}"
    education(spark, base).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} WHERE Education_Level = 'High School'")


SQL_OVER_VIEW_SQL = FILTER_EQUALS_SQL


def rename_column(spark: SparkSession, base: str) -> DataFrame:
    """Line_Number renamed to LNo in place (names match case-insensitively)."""
    return education(spark, base).withColumnsRenamed({"line_number": "LNo"})


RENAME_COLUMN_SQL = "SELECT * RENAME (Line_Number AS LNo) FROM education_stats"


# ---- versioned education table ------------------------------------------


def new_table(spark: SparkSession, base: str, label: str = "education") -> VersionedTable:
    """A fresh versioned education table whose version 0 is education_stats."""
    t = VersionedTable(spark, new_run_dir(spark, label))
    rows = education(spark, base)
    t.create(rows, source_rows=rows.count())
    return t


def changes_of(spark: SparkSession, base: str, version: int) -> DataFrame:
    return table(spark, base, "education_changes").filter(F.col("version") == version)


def version_summary(spark: SparkSession, base: str) -> list:
    """(version, op, committed_at, rows) of every change version, in order; one small job."""
    return (
        table(spark, base, "education_changes")
        .groupBy("version")
        .agg(F.first("op").alias("op"), F.first("committed_at").alias("at"), F.count(F.lit(1)).alias("n"))
        .orderBy("version")
        .collect()
    )


def apply_version(t: VersionedTable, changes: DataFrame, summary=None) -> int:
    """Apply one change version (all rows share op and committed_at)."""
    head = summary or changes.agg(F.first("op").alias("op"), F.first("committed_at").alias("at"), F.count(F.lit(1)).alias("n")).first()
    if not head or not head.n:
        raise ValueError("empty change version")
    op, at, n = head.op, head.at, head.n
    rows = changes.select(*EDUCATION_COLUMNS)
    check_unambiguous(rows, KEY)
    if op == "insert":
        return t.append(rows, by="name", committed_at=at, source_rows=n)
    if op == "update":
        return t.upsert(rows, KEY, committed_at=at, source_rows=n, insert=False, operation="UPDATE", checked=True)
    if op == "upsert":
        return t.upsert(rows, KEY, committed_at=at, source_rows=n, checked=True)
    if op == "delete":
        return t.delete_keys(rows, KEY, committed_at=at, source_rows=n)
    raise ValueError(f"unknown change operation {op!r}")


def build_history(spark: SparkSession, base: str, upto: int | None = None, label: str = "education") -> VersionedTable:
    """Version 0 from education_stats, then every change version in order."""
    t = new_table(spark, base, label)
    for head in version_summary(spark, base):
        if upto is not None and head.version > upto:
            break
        apply_version(t, changes_of(spark, base, head.version), head)
    return t


def insert_rows(spark: SparkSession, base: str) -> DataFrame:
    """Change version 1 appended by position and cast to the table's types."""
    t = new_table(spark, base, "insert")
    src = changes_of(spark, base, 1).select(*EDUCATION_COLUMNS)
    t.append(src, by="position")
    return t.read()


INSERT_ROWS_SQL = """
SELECT * FROM education_stats
UNION ALL
SELECT Line_Number, Education_Level, Employed, Unemployed, Industry, Gender, CAST(Date_Inserted AS DATE), dense_rank
FROM education_changes WHERE version = 1
"""


def update_where(spark: SparkSession, base: str) -> DataFrame:
    """Industry set to 'Finance' on rows whose level is exactly 'PhD'."""
    t = new_table(spark, base, "update")
    t.update(F.col("Education_Level") == "PhD", {"Industry": F.lit("Finance")})
    return t.read()


UPDATE_WHERE_SQL = """
SELECT Line_Number, Education_Level, Employed, Unemployed,
       CASE WHEN Education_Level = 'PhD' THEN 'Finance' ELSE Industry END AS Industry,
       Gender, Date_Inserted, dense_rank
FROM education_stats
"""


def delete_where(spark: SparkSession, base: str) -> DataFrame:
    """Rows with dense_rank 2 removed; NULL ranks stay."""
    t = new_table(spark, base, "delete")
    t.delete(F.col("dense_rank") == 2)
    return t.read()


DELETE_WHERE_SQL = "SELECT * FROM education_stats WHERE dense_rank IS DISTINCT FROM 2"


def merge_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Change version 4 upserted by Line_Number."""
    t = new_table(spark, base, "merge")
    src = changes_of(spark, base, 4).select(*EDUCATION_COLUMNS)
    t.upsert(src, KEY)
    return t.read()


MERGE_UPSERT_SQL = """
WITH src AS (SELECT Line_Number, Education_Level, Employed, Unemployed, Industry, Gender,
                    CAST(Date_Inserted AS DATE) AS Date_Inserted, dense_rank
             FROM education_changes WHERE version = 4)
SELECT t.Line_Number,
       CASE WHEN s.Line_Number IS NOT NULL THEN s.Education_Level ELSE t.Education_Level END AS Education_Level,
       CASE WHEN s.Line_Number IS NOT NULL THEN s.Employed ELSE t.Employed END AS Employed,
       CASE WHEN s.Line_Number IS NOT NULL THEN s.Unemployed ELSE t.Unemployed END AS Unemployed,
       CASE WHEN s.Line_Number IS NOT NULL THEN s.Industry ELSE t.Industry END AS Industry,
       CASE WHEN s.Line_Number IS NOT NULL THEN s.Gender ELSE t.Gender END AS Gender,
       CASE WHEN s.Line_Number IS NOT NULL THEN s.Date_Inserted ELSE t.Date_Inserted END AS Date_Inserted,
       CASE WHEN s.Line_Number IS NOT NULL THEN s.dense_rank ELSE t.dense_rank END AS dense_rank
FROM education_stats t LEFT JOIN src s ON t.Line_Number = s.Line_Number
UNION ALL
SELECT s.* FROM src s
WHERE s.Line_Number IS NULL OR s.Line_Number NOT IN (SELECT Line_Number FROM education_stats)
"""


def education_apply_changes(spark: SparkSession, base: str) -> DataFrame:
    """Rows of version 12, after every change version in order."""
    return build_history(spark, base, label="apply").read()


def table_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per version: time, operation and number of source rows."""
    return build_history(spark, base, label="history").history().orderBy("version")


def read_as_of_version(spark: SparkSession, base: str, version: int = 6) -> DataFrame:
    """The table as it was at ``version``, with that version's schema."""
    return build_history(spark, base, label="asof").read(version=version)


def read_as_of_timestamp(spark: SparkSession, base: str, at: str = "2024-04-01 00:00:00") -> DataFrame:
    """The last version committed at or before ``at`` (version 0 if none)."""
    t = build_history(spark, base, label="asof_time")
    # Version 0 is stamped when the table is created here, after the change
    # versions' own commit times; a time before every change reads version 0.
    return t.read(version=t.version_at(at, fallback=0))


def restore_version(spark: SparkSession, base: str, version: int = 3) -> DataFrame:
    """After all versions, ``version`` restored as a new current version."""
    t = build_history(spark, base, label="restore")
    t.restore(version)
    return t.read()


def version_file_changes(spark: SparkSession, base: str, version: int = 4) -> DataFrame:
    """Files that one version added and removed."""
    return build_history(spark, base, label="file_changes").file_changes(version)


def compact_files(spark: SparkSession, base: str, target_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Version 12 rewritten into fewer files as an OPTIMIZE version."""
    t = build_history(spark, base, label="compact")
    t.compact(target_bytes)
    return t.read()


def scan_file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Data files of the current education table version, with size and time."""
    return build_history(spark, base, label="inventory").files()


def retention_dry_run(spark: SparkSession, base: str, hours: float = 168) -> DataFrame:
    """Files a retention pass with ``hours`` would remove; nothing is removed."""
    return build_history(spark, base, label="retention_dry").expire(hours, dry_run=True)


def retention_expire(spark: SparkSession, base: str, hours: float = 168, force: bool = False) -> DataFrame:
    """Remove files needed only by versions superseded over ``hours`` ago; list them."""
    return build_history(spark, base, label="retention").expire(hours, force=force)


def adopt_parquet(spark: SparkSession, base: str) -> DataFrame:
    """A plain Parquet folder of education_stats adopted in place as version 0."""
    folder = new_run_dir(spark, "plain_education")
    education(spark, base).write.parquet(folder)
    t = VersionedTable(spark, new_run_dir(spark, "adopted"))
    t.adopt(folder)
    return t.read()


ADOPT_PARQUET_SQL = "SELECT * FROM education_stats"


def rewrite_filtered(spark: SparkSession, base: str, level: str = "High School") -> DataFrame:
    """Replace the table with its rows of ``level``, staged in a new folder first."""
    t = new_table(spark, base, "rewrite")
    kept = t.read().filter(F.col("Education_Level") == F.lit(level))
    t.overwrite(kept)
    return t.read()


REWRITE_FILTERED_SQL = FILTER_EQUALS_SQL



def _chain_sql(last: int) -> str:
    """SQL stating version ``last`` as a chain of per-version CTEs over the changes."""
    cols = ["Education_Level", "Employed", "Unemployed", "Industry", "Gender", "Date_Inserted", "dense_rank"]
    ctes = ["v0 AS (SELECT * FROM education_stats)"]
    for k in range(1, last + 1):
        src = (
            f"(SELECT Line_Number, {', '.join(cols[:-2])}, CAST(Date_Inserted AS DATE) AS Date_Inserted, dense_rank, op "
            f"FROM education_changes WHERE version = {k})"
        )
        ctes.append(f"s{k} AS {src}")
        assigned = ", ".join(
            f"CASE WHEN s.op IN ('update', 'upsert') THEN s.{c} ELSE t.{c} END AS {c}" for c in cols
        )
        ctes.append(
            f"v{k} AS ("
            f"SELECT t.Line_Number, {assigned} FROM v{k - 1} t LEFT JOIN s{k} s ON t.Line_Number = s.Line_Number "
            f"WHERE s.op IS NULL OR s.op <> 'delete' "
            f"UNION ALL SELECT s.Line_Number, {', '.join('s.' + c for c in cols)} FROM s{k} s "
            f"WHERE s.op = 'insert' OR (s.op = 'upsert' AND (s.Line_Number IS NULL OR NOT EXISTS "
            f"(SELECT 1 FROM v{k - 1} p WHERE p.Line_Number = s.Line_Number))))"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM v{last}"


EDUCATION_APPLY_CHANGES_SQL = _chain_sql(12)
READ_AS_OF_VERSION_SQL = _chain_sql(6)
# 2024-04-01 falls after version 7 (2024-03-25) and before version 8 (2024-04-03).
READ_AS_OF_TIMESTAMP_SQL = _chain_sql(7)
RESTORE_VERSION_SQL = _chain_sql(3)
COMPACT_FILES_SQL = EDUCATION_APPLY_CHANGES_SQL
