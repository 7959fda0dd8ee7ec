"""Loading education files with differing headers into one named table, line by line.

A line changes only the columns that its file has. All lines of a key are folded in one aggregation: each column takes the
value of the last line that has it, in load order. Spark combines them before the shuffle, so a key that most lines name
costs one row per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strataflow.config import new_run_dir
from strataflow.operators.named import NamedTable
from strataflow.plans import table
from strataflow.plans.education import education
from strataflow.schemas import EDUCATION_FIELDS
from strataflow.sources import lines as L

FIELDS = [*EDUCATION_FIELDS, ("Max_Salary_USD", "int")]
KEY = "Line_Number"
#: Other spellings of a column in the files' headers.
ALIASES = {KEY: ["lno"]}
#: Characters that a text column holds at most.
LIMITS = {"Education_Level": 50, "Industry": 50, "Gender": 10}
_ORDER = ["arrived_at", "file_name", "line_no"]


def _place(name: str) -> Column:
    """Where a file's header has a column, from 1; 0 if it has not."""
    return F.greatest(*[F.array_position("names", n) for n in (name.lower(), *ALIASES.get(name, []))], F.lit(0).cast("bigint")).cast("int")


def _converted(text: Column, sql_type: str) -> Column:
    """A field in its column's type; NULL if it does not convert. Dates are YYYY-MM-DD only."""
    if sql_type == "string":
        return text
    value = F.trim(text).try_cast(sql_type)
    return F.when(F.trim(text).rlike(r"^\d{4}-\d{2}-\d{2}$"), value) if sql_type == "date" else value


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a struct for each column: ``has``, whether the file has it, and its ``value``.

    ``fault`` names what is wrong with a line, NULL if it is good.
    """
    rows = L.lines_with_headers(lines).withColumnsRenamed({"_fields": "fields", "_names": "names"})
    texts = rows.select(*_ORDER, "line", "fields", "names", *[_place(n).alias(f"at_{n}") for n, _ in FIELDS])
    texts = texts.withColumns({f"text_{n}": F.when(F.col(f"at_{n}") > 0, F.try_element_at("fields", F.col(f"at_{n}"))) for n, _ in FIELDS})
    typed = texts.withColumns({n: F.struct((F.col(f"at_{n}") > 0).alias("has"), _converted(F.col(f"text_{n}"), t).alias("value")) for n, t in FIELDS})
    unread = [F.col(f"{n}.value").isNull() & (F.trim(f"text_{n}") != "") for n, t in FIELDS if t != "string"]
    fault = (
        F.when(F.size("fields") != F.size("names"), "field count")
        .when(F.greatest(*[F.coalesce(u, F.lit(False)) for u in unread]), "value")
        .when(F.col(f"{KEY}.value").isNull(), "no key")
        .when(F.greatest(*[F.coalesce(F.char_length(f"{n}.value") > limit, F.lit(False)) for n, limit in LIMITS.items()]), "text length")
    )
    return typed.select(*_ORDER, "line", fault.alias("fault"), *[n for n, _ in FIELDS])


def fold(lines: DataFrame) -> DataFrame:
    """One row per key with, for each column, the ``value`` of the last line that has it; NULL if none has."""
    last = [F.max(F.when(F.col(f"{n}.has"), F.struct(*_ORDER, F.col(f"{n}.value").alias("value")))).alias(n) for n, _ in FIELDS if n != KEY]
    return lines.groupBy(F.col(f"{KEY}.value").alias(KEY)).agg(*last)


def merge_folded(rows: DataFrame, folded: DataFrame) -> DataFrame:
    """Existing rows take the columns that their lines had, and rows with new keys are added."""
    old = {n: F.col(f"old.{n}") if n in rows.columns else F.lit(None).cast(t) for n, t in FIELDS}
    merged = rows.alias("old").join(folded.alias("new"), KEY, "full")
    return merged.select(KEY, *[F.when(F.col(f"new.{n}").isNotNull(), F.col(f"new.{n}.value")).otherwise(old[n]).alias(n) for n, _ in FIELDS if n != KEY])


def load_education(spark: SparkSession, target: NamedTable, lines: DataFrame) -> None:
    """Upsert the good lines into ``target`` as its next version; bad ones go to ``<name>_quarantine``."""
    parsed = parsed_lines(lines)
    bad = parsed.where("fault IS NOT NULL").select("file_name", "line_no", "line", "fault")
    bad.write.mode("append").saveAsTable(f"{target.name}_quarantine")
    target.save(merge_folded(target.read(), fold(parsed.where("fault IS NULL"))), "LOAD")


def education_landing_load(spark: SparkSession, base: str) -> DataFrame:
    """The education table after all its landing files were loaded, whatever their headers."""
    folder, schema = new_run_dir(spark, "education_load"), f"education_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{folder}'")
    target = NamedTable(spark, f"{schema}.education", f"{folder}/versions")
    target.save(education(spark, base), "CREATE")
    load_education(spark, target, table(spark, base, "landing_lines").where("feed = 'education'"))
    return target.read()


def _text_sql(name: str) -> str:
    places = " + ".join(f"coalesce(list_position(h, '{n}'), 0)" for n in (name, *[a for a in (["LNo"] if name == KEY else [])]))
    return f"{places} AS at_{name}, nullif(f[{places}], '') AS t_{name}"


def _value_sql(name: str, sql_type: str) -> str:
    if sql_type == "string":
        return f"t_{name} AS {name}"
    cast = f"TRY_CAST(trim(t_{name}) AS {sql_type.upper()})"
    return f"{cast} AS {name}, coalesce(trim(t_{name}) <> '' AND {cast} IS NULL, false) AS bad_{name}"


_VALUES = [n for n, _ in FIELDS if n != KEY]
# The feed quotes no field, and its dates are either YYYY-MM-DD or not dates at all for TRY_CAST.
EDUCATION_LANDING_LOAD_SQL = f"""
WITH l AS (SELECT DISTINCT file_name, line_no, arrived_at, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
           FROM landing_lines WHERE feed = 'education' AND regexp_replace(line, '\\r$', '') <> ''),
p AS (SELECT l.*, h.f AS h FROM l JOIN l h ON l.file_name = h.file_name AND h.line_no = 1 WHERE l.line_no > 1),
t AS (SELECT arrived_at, file_name, line_no, len(f) AS n, len(h) AS want, {", ".join(_text_sql(n) for n, _ in FIELDS)} FROM p),
v AS (SELECT *, {", ".join(_value_sql(n, t) for n, t in FIELDS)} FROM t),
g AS (SELECT *, {{'a': arrived_at, 'f': file_name, 'l': line_no}} AS o FROM v
      WHERE n = want AND {KEY} IS NOT NULL AND NOT ({" OR ".join(f"bad_{n}" for n, t in FIELDS if t != "string")})
        AND NOT ({" OR ".join(f"coalesce(length({n}) > {limit}, false)" for n, limit in LIMITS.items())})),
d AS (SELECT {KEY}, {", ".join(f"max({{'o': o, 'v': {n}}}) FILTER (WHERE at_{n} > 0) AS {n}" for n in _VALUES)} FROM g GROUP BY ALL)
SELECT coalesce(e.{KEY}, d.{KEY}) AS {KEY},
       {", ".join(f"CASE WHEN d.{n} IS NOT NULL THEN d.{n}.v ELSE {'NULL' if n == 'Max_Salary_USD' else 'e.' + n} END AS {n}" for n in _VALUES)}
FROM education_stats e FULL JOIN d ON e.{KEY} = d.{KEY}
"""
