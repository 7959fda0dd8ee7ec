"""Row changes as pure DataFrame-to-DataFrame functions.

Each returns the new contents of the rows it was given; the versioned table
decides which stored files those rows come from and records the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from strataflow.operators.joins import BROADCAST_ROW_LIMIT, row_count_at_most


def predicate(where: str | Column) -> Column:
    """A row predicate; a NULL result counts as false."""
    cond = F.expr(where) if isinstance(where, str) else where
    return F.coalesce(cond, F.lit(False))


def conform(df: DataFrame, schema: T.StructType, by: str = "position") -> DataFrame:
    """Cast ``df`` to ``schema`` by position or by name; missing columns are NULL."""
    if by == "position":
        if len(df.columns) > len(schema.fields):
            raise ValueError(f"{len(df.columns)} values for {len(schema.fields)} columns")
        cols = [F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]
        cols += [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields[len(df.columns):]]
        return df.select(*cols)
    present = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (F.col(f"`{present[f.name.lower()]}`").cast(f.dataType) if f.name.lower() in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def update_rows(df: DataFrame, where: str | Column, assignments: Mapping[str, str | Column]) -> DataFrame:
    """Assign new values where ``where`` holds; predicate and values see the old row."""
    cond = predicate(where)
    lowered = {k.lower(): (F.expr(v) if isinstance(v, str) else v) for k, v in assignments.items()}
    cols = []
    for f in df.schema.fields:
        new = lowered.get(f.name.lower())
        cols.append(F.when(cond, new.cast(f.dataType)).otherwise(F.col(f"`{f.name}`")).alias(f.name) if new is not None else F.col(f"`{f.name}`"))
    return df.select(*cols)


def delete_rows(df: DataFrame, where: str | Column) -> DataFrame:
    """Rows for which ``where`` is not true; NULL results stay."""
    return df.filter(~predicate(where))


def maybe_broadcast(df: DataFrame, small: bool | None = None) -> DataFrame:
    """Broadcast hint for a side proven small (``small``), or checked by counting."""
    if small is None:
        small = row_count_at_most(df, BROADCAST_ROW_LIMIT)
    return F.broadcast(df) if small else df


def not_null(keys: Sequence[str]) -> str:
    return " AND ".join(f"`{k}` IS NOT NULL" for k in keys)


def duplicate_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL keys named by more than one source row."""
    return source.filter(not_null(keys)).groupBy(*keys).count().filter(F.col("count") > 1).drop("count")


def check_unambiguous(source: DataFrame, keys: Sequence[str], target: DataFrame | None = None, small: bool | None = None) -> None:
    """Raise if one target row would match two source rows (or, without a target, any repeat)."""
    repeated = duplicate_keys(source, keys)
    if target is not None:
        repeated = target.select(*keys).join(maybe_broadcast(repeated, small), list(keys), "left_semi")
    found = repeated.first()
    if found is not None:
        raise ValueError(f"ambiguous change: key {found.asDict()} matches more than one source row")


def merge_values(target: DataFrame, source: DataFrame, keys: Sequence[str], small: bool | None = None) -> DataFrame:
    """Target rows with every value of their matching source row (NULLs overwrite)."""
    values = [c for c in target.columns if c not in keys]
    src = source.filter(not_null(keys)).select(*keys, *[F.col(c).alias(f"_src_{c}") for c in values]).withColumn("_matched", F.lit(True))
    joined = target.join(maybe_broadcast(src, small), list(keys), "left")
    return joined.select(
        *[
            F.col(c) if c in keys else F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
            for c in target.columns
        ]
    )


def unmatched_rows(source: DataFrame, found_keys: DataFrame, keys: Sequence[str], small: bool | None = None) -> DataFrame:
    """Source rows whose key is not among ``found_keys``; NULL keys never match."""
    return source.join(maybe_broadcast(found_keys, small), list(keys), "left_anti")
