"""Deduplication, null filling and row expectations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, functions as F, types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def dedupe(df: DataFrame, ignore: Iterable[str] = ()) -> DataFrame:
    """Drop rows equal in every column (NULLs compare equal), except ``ignore``.

    Works on batch and streaming frames. Spark plans it as an aggregate with a
    map-side partial step, so a hot key collapses before the shuffle.
    """
    skip = {c.lower() for c in ignore}
    if not skip:
        return df.dropDuplicates()
    return df.dropDuplicates([c for c in df.columns if c.lower() not in skip])


def fill_nulls(
    df: DataFrame,
    text: str = "Unknown",
    number: int | float = 0,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """NULL strings become ``text`` and NULL numbers ``number``.

    Timestamps, dates and booleans keep their NULLs. ``columns`` limits the
    fill to those columns.
    """
    wanted = None if columns is None else {c.lower() for c in columns}
    strings, numbers = [], []
    for f in df.schema.fields:
        if wanted is not None and f.name.lower() not in wanted:
            continue
        if isinstance(f.dataType, T.StringType):
            strings.append(f.name)
        elif isinstance(f.dataType, _NUMERIC):
            numbers.append(f.name)
    out = df
    if strings:
        out = out.fillna(text, subset=strings)
    if numbers:
        out = out.fillna(number, subset=numbers)
    return out


def _rule(rule: str | Column) -> Column:
    return F.expr(rule) if isinstance(rule, str) else rule


def expect_or_drop(df: DataFrame, rules: Mapping[str, str | Column]) -> DataFrame:
    """Keep rows for which every named rule is true; a NULL result is a violation."""
    keep = F.lit(True)
    for rule in rules.values():
        keep = keep & F.coalesce(_rule(rule), F.lit(False))
    return df.filter(keep)


def expectation_metrics(rules: Mapping[str, str | Column]) -> list[Column]:
    """Aggregate columns counting, per rule, the rows that pass and that fail.

    Use with ``DataFrame.observe`` on a stream or ``agg`` on a batch; the
    counts are computed in the same pass as the data.
    """
    cols = [F.count(F.lit(1)).alias("rows_in")]
    for name, rule in rules.items():
        cols.append(F.count_if(F.coalesce(_rule(rule), F.lit(False))).alias(f"passed:{name}"))
    return cols


def expectation_counts(df: DataFrame, table: str, rules: Mapping[str, str | Column]) -> DataFrame:
    """One row per rule: table_name, constraint_name, rows_passed, rows_dropped."""
    totals = df.agg(*expectation_metrics(rules))
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("constraint_name"),
            F.col(f"`passed:{name}`").alias("rows_passed"),
            (F.col("rows_in") - F.col(f"`passed:{name}`")).alias("rows_dropped"),
        )
        for name in rules
    ]
    return totals.select(F.inline(F.array(*rows)))
