"""Parse delimited landing lines with per-file headers, as DataFrame expressions.

A landing feed is a set of files whose first line is a header. Parsing works
on a frame of data lines that carry their file's header text:
``(file_name, line_no, line, _header)``. Two builders make such a frame:
:func:`lines_with_headers` from a table of raw lines (one row per line), and
:func:`file_lines` from whole files read as text, where the header is
already in the same row. Everything stays in the JVM: fields are split at
commas outside double quotes, bound by header name or by position, and cast
with ``try_cast`` so that a bad value becomes NULL instead of failing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from strataflow.operators.joins import BROADCAST_ROW_LIMIT, row_count_at_most

# A comma outside double quotes: followed by an even number of quotes.
_FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

KEEP = ("file_name", "line_no")


def strip_cr(line: Column) -> Column:
    """Drop one trailing CR: it belongs to a CRLF line ending, not to the data."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """Array of field texts; enclosing quotes removed, empty fields NULL."""
    parts = F.split(line, _FIELD_SEPARATOR, -1)

    def clean(f: Column) -> Column:
        unq = F.when(f.rlike('^".*"$'), F.regexp_replace(F.regexp_extract(f, '^"(.*)"$', 1), '""', '"')).otherwise(f)
        return F.when(unq == "", F.lit(None).cast("string")).otherwise(unq)

    return F.transform(parts, clean)


def lines_with_headers(lines: DataFrame) -> DataFrame:
    """Data lines of a raw-lines table, each with its file's header text.

    ``lines`` has ``file_name``, ``line_no`` and ``line``. The header side has
    one row per file; it is broadcast when its size is proven small, else
    joined by shuffle, where adaptive execution splits a hot file.
    """
    lines = lines.withColumn("line", strip_cr(F.col("line")))
    headers = lines.filter(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hfile"), F.col("line").alias("_header")
    )
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    side = F.broadcast(headers) if row_count_at_most(headers, BROADCAST_ROW_LIMIT) else headers
    return split_once(data.join(side, data["file_name"] == side["_hfile"], "inner").drop("_hfile"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of a raw-lines table without header binding (positional reads)."""
    lines = lines.withColumn("line", strip_cr(F.col("line")))
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def file_lines(files: DataFrame, content: str = "value", name: str = "file_name") -> DataFrame:
    """Explode whole-file text rows into data lines that carry their header.

    Line numbers are 1-based; the header is line 1 and empty lines are dropped.
    """
    arr = F.split(F.col(content), "\n", -1)
    exploded = files.select(
        F.col(name).alias("file_name"),
        strip_cr(arr[0]).alias("_header"),
        F.posexplode(F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(1)))).alias("_pos", "line"),
        *[c for c in files.columns if c not in (content, name)],
    )
    out = exploded.withColumn("line_no", (F.col("_pos") + 2).cast("int")).withColumn("line", strip_cr(F.col("line")))
    return split_once(out.filter(F.col("line").isNotNull() & (F.col("line") != "")).drop("_pos"))


def header_fields(header: Column) -> Column:
    """Trimmed header names as the file spells them, without enclosing quotes."""
    return F.transform(split_fields(header), F.trim)


def header_names(header: Column) -> Column:
    """Lower-cased, trimmed header names for case-insensitive binding."""
    return F.transform(split_fields(header), lambda h: F.lower(F.trim(h)))


def split_once(rows: DataFrame) -> DataFrame:
    """Add a line's ``_fields`` and, where it carries a header, the header's ``_names``, for all columns to share."""
    split = {"_fields": split_fields(F.col("line"))}
    if "_header" in rows.columns:
        split["_names"] = header_names(F.col("_header"))
    return rows if "_fields" in rows.columns else rows.withColumns(split)


def bind_by_name(column: str) -> Column:
    """Field text of ``column`` by its position in the file's header; NULL if absent. Needs :func:`split_once`."""
    pos = F.array_position("_names", column.lower())
    return F.when(pos > 0, F.try_element_at("_fields", pos.cast("int")))


def bind_by_position(index: int) -> Column:
    """Field text at 0-based ``index``, whatever the header says. Needs :func:`split_once`."""
    return F.try_element_at("_fields", F.lit(index + 1))


def cast_text(value: Column, sql_type: str) -> Column:
    """Text stays as is; other types parse after trimming, NULL when they do not."""
    if sql_type.lower() in ("string", "varchar"):
        return value
    return F.trim(value).try_cast(sql_type)


def parse_by_name(rows: DataFrame, columns: Mapping[str, str], keep: Sequence[str] = KEEP) -> DataFrame:
    """Bind fields by header name and cast them; a column a file lacks is NULL."""
    return split_once(rows).select(*keep, *[cast_text(bind_by_name(c), t).alias(c) for c, t in columns.items()])


def parse_by_position(rows: DataFrame, fields: Sequence[tuple[str, str]], keep: Sequence[str] = KEEP) -> DataFrame:
    """Bind fields by position; extra fields are dropped and missing ones are NULL."""
    return split_once(rows).select(*keep, *[cast_text(bind_by_position(i), t).alias(n) for i, (n, t) in enumerate(fields)])


def rescued(columns: Mapping[str, str]) -> Column:
    """JSON object of header fields outside ``columns`` and of values failing their cast.

    Keys keep header order; empty fields are not rescued; NULL when nothing is. Needs :func:`split_once`.
    """
    known = {c.lower(): t for c, t in columns.items()}
    names = F.col("_names")
    values = F.slice(F.concat(F.col("_fields"), F.array_repeat(F.lit(None).cast("string"), F.size(names))), 1, F.size(names))
    original = header_fields(F.col("_header"))
    pairs = F.arrays_zip(names.alias("k"), original.alias("name"), values.alias("v"))

    def keep(p: Column) -> Column:
        k, v = p["k"], p["v"]
        unknown = ~k.isin(list(known)) if known else F.lit(True)
        bad = F.lit(False)
        for name, sql_type in known.items():
            if sql_type.lower() not in ("string", "varchar"):
                bad = bad | ((k == name) & F.trim(v).try_cast(sql_type).isNull())
        return v.isNotNull() & (unknown | bad)

    kept = F.filter(pairs, keep)
    as_map = F.map_from_entries(F.transform(kept, lambda p: F.struct(p["name"], p["v"])))
    return F.when(F.size(kept) > 0, F.to_json(as_map))
