"""Schema rules for appends to a versioned table.

Plain Parquet enforces neither rule (a path append accepts any schema), so
the table checks the incoming schema before it writes anything.
"""

from __future__ import annotations

from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """An append whose columns or types do not fit the table."""


def check_append(table: T.StructType, incoming: T.StructType, by: str = "name") -> None:
    """Refuse unknown columns and type conflicts; fewer columns are accepted.

    Names compare case-insensitively. A type conflict is any difference other
    than a narrower integer into a wider one (for example INT into BIGINT).
    By position only the number of columns is checked: values are cast, and one
    that cannot be cast fails the append.
    """
    if by == "position":
        if len(incoming.fields) > len(table.fields):
            raise SchemaMismatch(f"{len(incoming.fields)} columns for a table of {len(table.fields)}")
        return
    known = {f.name.lower() for f in table.fields}
    extra = [f.name for f in incoming.fields if f.name.lower() not in known]
    if extra:
        raise SchemaMismatch(f"columns not in the table: {', '.join(extra)}; enable schema merging to add them")
    check_types(table, incoming)


def check_types(table: T.StructType, incoming: T.StructType) -> None:
    """Refuse incoming columns whose type does not fit the table's column of the same name."""
    known = {f.name.lower(): f for f in table.fields}
    pairs = [(known[f.name.lower()], f) for f in incoming.fields if f.name.lower() in known]
    conflicts = [f"{t.name}: {t.dataType.simpleString()} <- {i.dataType.simpleString()}" for t, i in pairs if not _fits(t.dataType, i.dataType)]
    if conflicts:
        raise SchemaMismatch("type mismatch: " + "; ".join(conflicts))


_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _fits(target: T.DataType, value: T.DataType) -> bool:
    if target == value or isinstance(value, T.NullType):
        return True
    tw, vw = _WIDTH.get(type(target)), _WIDTH.get(type(value))
    if tw and vw:
        return vw <= tw
    return isinstance(target, T.StringType) and isinstance(value, (T.StringType, T.VarcharType, T.CharType))


def merged_schema(table: T.StructType, incoming: T.StructType) -> T.StructType:
    """Table columns, then incoming columns it lacks, in their order. Type conflicts are refused."""
    check_types(table, incoming)
    known = {f.name.lower() for f in table.fields}
    fields = list(table.fields)
    for f in incoming.fields:
        if f.name.lower() not in known:
            fields.append(T.StructField(f.name, f.dataType, True))
    return T.StructType(fields)
