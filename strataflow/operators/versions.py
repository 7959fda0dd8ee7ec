"""Versioned tables as immutable Parquet folders plus a small commit log.

Every change writes its rows to a new, uniquely named folder and then records
one log entry: ``(version, committed_at, operation, folders, schema, ...)``.
A version is read by scanning exactly the folders its entry lists with the
schema it recorded, so old versions stay readable after later changes and a
write that failed before its entry is never visible. Appends list the earlier
folders plus the new one; updates, deletes and upserts rewrite only the
folders holding affected rows (copy-on-write). The log itself is a folder of
one-line JSON files, one per version, written from the driver (they are a few
hundred bytes); a version number can be taken only once.

Limits: one writer per table; a versioned table is not a streaming source.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from strataflow.operators import changes

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("committed_us", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("folders", T.ArrayType(T.StringType())),
        T.StructField("schema_json", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("parameters", T.StringType()),
    ]
)

MIN_RETENTION_HOURS = 168


def _micros(ts: datetime | None) -> int:
    if ts is None:
        ts = datetime.now(timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(round(ts.timestamp() * 1_000_000))


def parse_instant(value: str | datetime) -> datetime:
    """A point in time; a bare date means midnight UTC, naive times are UTC."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = value.strip().replace("Z", "+00:00")
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        text += "T00:00:00"
    ts = datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def _filesystem(spark: SparkSession, path: str):
    """The file system that Spark itself uses for a path or URI, and the path in its terms."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _publish(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file: staged under a temporary name, then renamed into place.

    An entry that exists is refused. Two writers that commit at the same moment
    are not told apart: a table has one writer.
    """
    filesystem, target = _filesystem(spark, path)
    if filesystem.exists(target):
        raise FileExistsError(f"{path} is already committed; another writer changed the table")
    staged = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}.tmp")
    out = filesystem.create(staged, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not filesystem.rename(staged, target):
        raise FileExistsError(f"{path} could not be committed")


def _norm(path: str) -> str:
    """Path without scheme or trailing slash, for comparing folder names."""
    p = re.sub(r"^file:", "", path)
    p = re.sub(r"^/+", "/", p)
    return p.rstrip("/")


@dataclass(frozen=True)
class Entry:
    version: int
    committed_us: int
    operation: str
    folders: list[str]
    schema: T.StructType
    source_rows: int | None


class VersionedTable:
    """A table at ``root`` with numbered, timestamped, readable versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_log"
        self.data = f"{self.root}/data"
        self._known: list[Entry] | None = None

    # ---- log -------------------------------------------------------------
    def _entries(self) -> list[Entry]:
        """Log entries, oldest first; read once, then kept up to date by this writer."""
        if self._known is None:
            self._known = self._read_log()
        return list(self._known)

    def refresh(self) -> None:
        """Forget the cached log, e.g. after another session wrote to the table."""
        self._known = None

    def _read_log(self) -> list[Entry]:
        filesystem, path = _filesystem(self.spark, self.log)
        out = []
        for status in filesystem.listStatus(path) if filesystem.exists(path) else []:
            if not status.getPath().getName().endswith(".json"):
                continue
            stream = filesystem.open(status.getPath())
            r = json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
            stream.close()
            out.append(
                Entry(r["version"], r["committed_us"], r["operation"], list(r["folders"]), T.StructType.fromJson(json.loads(r["schema_json"])), r.get("source_rows"))
            )
        return sorted(out, key=lambda e: e.version)

    def entry(self, version: int | None = None) -> Entry:
        entries = self._entries()
        if not entries:
            raise ValueError(f"no table at {self.root}")
        if version is None:
            return entries[-1]
        for e in entries:
            if e.version == version:
                return e
        raise ValueError(f"version {version} does not exist (latest is {entries[-1].version})")

    def exists(self) -> bool:
        return bool(self._entries())

    def current_version(self) -> int:
        return self.entry().version

    def _commit(
        self,
        operation: str,
        folders: Sequence[str],
        schema: T.StructType,
        committed_at: datetime | None = None,
        source_rows: int | None = None,
        parameters: Mapping | None = None,
    ) -> int:
        entries = self._entries()
        version = entries[-1].version + 1 if entries else 0
        record = {
            "version": version,
            "committed_us": _micros(committed_at),
            "operation": operation,
            "folders": list(folders),
            "schema_json": json.dumps(schema.jsonValue()),
            "source_rows": source_rows,
            "parameters": json.dumps(parameters or {}),
        }
        _publish(self.spark, f"{self.log}/{version:010d}.json", json.dumps(record))
        self._known = entries + [Entry(version, record["committed_us"], operation, list(folders), schema, source_rows)]
        return version

    def _new_folder(self) -> str:
        return f"{self.data}/d-{uuid.uuid4().hex}"

    def _write(self, df: DataFrame) -> str:
        folder = self._new_folder()
        df.write.mode("errorifexists").parquet(folder)
        return folder

    # ---- reads -----------------------------------------------------------
    def _scan(self, folders: Sequence[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read(self, version: int | None = None, timestamp: str | datetime | None = None) -> DataFrame:
        """Rows of a version (default: current), with the schema it had then.

        ``timestamp`` picks the last version committed at or before it; a time
        before version 0 is an error.
        """
        if timestamp is not None:
            version = self.version_at(timestamp)
        e = self.entry(version)
        return self._scan(e.folders, e.schema)

    def version_at(self, timestamp: str | datetime, fallback: int | None = None) -> int:
        """Highest version whose commit time is at or before ``timestamp``.

        A time before every commit is an error unless ``fallback`` names the
        version to read instead.
        """
        t = _micros(parse_instant(timestamp))
        entries = self._entries()
        eligible = [e.version for e in entries if e.committed_us <= t]
        if not eligible:
            if fallback is not None:
                return fallback
            raise ValueError(f"{timestamp} is before the first version of {self.root}")
        return max(eligible)

    def history(self) -> DataFrame:
        """One row per version: version, committed_at, operation, source_rows."""
        rows = [(e.version, e.committed_us, e.operation, list(e.folders), None, e.source_rows, None) for e in self._entries()]
        log = self.spark.createDataFrame(rows, LOG_SCHEMA)
        return log.select(
            "version",
            F.timestamp_micros("committed_us").alias("committed_at"),
            "operation",
            "source_rows",
        )

    def files(self, version: int | None = None) -> DataFrame:
        """Data files of a version: path, size and modification time."""
        return list_files(self.spark, self.entry(version).folders)

    # ---- writes ----------------------------------------------------------
    def create(self, df: DataFrame, committed_at: datetime | None = None, operation: str = "CREATE", source_rows: int | None = None) -> int:
        folder = self._write(df)
        return self._commit(operation, [folder], df.schema, committed_at, source_rows)

    def adopt(self, folder: str, committed_at: datetime | None = None) -> int:
        """Make an existing Parquet folder version 0 without rewriting it."""
        schema = self.spark.read.parquet(folder).schema
        return self._commit("CONVERT", [folder], schema, committed_at)

    def append(
        self,
        df: DataFrame,
        by: str = "name",
        merge_schema: bool = False,
        committed_at: datetime | None = None,
        operation: str = "WRITE",
        source_rows: int | None = None,
    ) -> int:
        """Append rows; the table schema is enforced unless ``merge_schema``.

        Extra columns and type conflicts are refused (nothing is written);
        missing columns read NULL. With ``merge_schema`` new columns are added
        at the end and older rows read them as NULL.
        """
        from strataflow.operators.evolution import check_append, merged_schema

        e = self.entry()
        if merge_schema:
            schema = merged_schema(e.schema, df.schema)
        else:
            check_append(e.schema, df.schema, by=by)
            schema = e.schema
        rows = changes.conform(df, schema, by=by)
        folder = self._write(rows)
        return self._commit(operation, e.folders + [folder], schema, committed_at, source_rows)

    def overwrite(self, df: DataFrame, replace_schema: bool = False, committed_at: datetime | None = None, operation: str | None = None) -> int:
        """Replace the contents; with ``replace_schema`` also the schema. ``operation`` names the change in the history."""
        e = self.entry()
        if replace_schema:
            schema, rows = df.schema, df
        else:
            from strataflow.operators.evolution import check_append

            check_append(e.schema, df.schema, by="name")
            schema, rows = e.schema, changes.conform(df, e.schema, by="name")
        folder = self._write(rows)
        return self._commit(operation or ("REPLACE" if replace_schema else "WRITE"), [folder], schema, committed_at)

    def _touched(self, e: Entry, rows: DataFrame) -> list[str]:
        """Folders of version ``e`` holding at least one of ``rows``.

        ``rows`` must come from :meth:`_with_path`; only folder names reach the driver.
        """
        got = rows.select(F.regexp_extract("_path", r"^(.*)/[^/]*$", 1).alias("d")).distinct().collect()
        names = {_norm(r.d) for r in got}
        return [f for f in e.folders if _norm(f) in names]

    def _with_path(self, e: Entry) -> DataFrame:
        return self._scan(e.folders, e.schema).withColumn("_path", F.col("_metadata.file_path"))

    def _rewrite(self, e: Entry, touched: list[str], rows: DataFrame | None, operation: str, committed_at, source_rows, parameters=None) -> int:
        keep = [f for f in e.folders if f not in touched]
        new = [self._write(rows)] if rows is not None else []
        return self._commit(operation, keep + new, e.schema, committed_at, source_rows, parameters)

    def update(self, where: str | Column, assignments: Mapping[str, str | Column], committed_at: datetime | None = None) -> int:
        """Set columns where ``where`` holds, rewriting only affected folders."""
        e = self.entry()
        touched = self._touched(e, self._with_path(e).filter(changes.predicate(where)))
        rows = changes.update_rows(self._scan(touched, e.schema), where, assignments) if touched else None
        return self._rewrite(e, touched, rows, "UPDATE", committed_at, None)

    def delete(self, where: str | Column, committed_at: datetime | None = None) -> int:
        """Remove rows where ``where`` is true; rows where it is NULL stay."""
        e = self.entry()
        touched = self._touched(e, self._with_path(e).filter(changes.predicate(where)))
        rows = changes.delete_rows(self._scan(touched, e.schema), where) if touched else None
        return self._rewrite(e, touched, rows, "DELETE", committed_at, None)

    def _matched(self, e: Entry, source: DataFrame, keys: Sequence[str], small: bool | None) -> DataFrame:
        """(folder, key) of every stored row whose key a source row names.

        Only the key columns of the table are scanned; the source keys are
        broadcast when small, so the table is never shuffled.
        """
        src_keys = source.select(*keys).filter(changes.not_null(keys)).distinct()
        rows = self._scan(e.folders, e.schema).select(*keys, F.col("_metadata.file_path").alias("_path"))
        return rows.join(changes.maybe_broadcast(src_keys, small), list(keys), "left_semi")

    def upsert(
        self,
        source: DataFrame,
        keys: Sequence[str],
        committed_at: datetime | None = None,
        source_rows: int | None = None,
        insert: bool = True,
        operation: str = "MERGE",
        checked: bool = False,
    ) -> int:
        """Update matched rows with every source value, insert the unmatched.

        NULL keys never match. A target row matching two source rows is an
        error and nothing is written. Only folders holding matched rows are
        rewritten.
        """
        e = self.entry()
        small = source_rows is not None and source_rows <= changes.BROADCAST_ROW_LIMIT
        small = small or None
        source = changes.conform(source, e.schema, by="name")
        if not checked:
            changes.check_unambiguous(source, keys, self._scan(e.folders, e.schema), small)
        matched = self._matched(e, source, keys, small).persist()
        try:
            touched = self._touched(e, matched)
            parts = []
            if touched:
                parts.append(changes.merge_values(self._scan(touched, e.schema), source, keys, small))
            if insert:
                found = matched.select(*keys).distinct()
                parts.append(changes.unmatched_rows(source, found, keys, small).select(*e.schema.fieldNames()))
            rows = None
            for p in parts:
                rows = p if rows is None else rows.unionByName(p)
            return self._rewrite(e, touched, rows, operation, committed_at, source_rows)
        finally:
            matched.unpersist()

    def delete_keys(self, source: DataFrame, keys: Sequence[str], committed_at: datetime | None = None, source_rows: int | None = None) -> int:
        """Delete every row whose key appears in ``source``."""
        e = self.entry()
        small = (source_rows is not None and source_rows <= changes.BROADCAST_ROW_LIMIT) or None
        src_keys = source.select(*keys).filter(changes.not_null(keys)).distinct()
        touched = self._touched(e, self._matched(e, source, keys, small))
        rows = self._scan(touched, e.schema).join(changes.maybe_broadcast(src_keys, small), list(keys), "left_anti") if touched else None
        return self._rewrite(e, touched, rows, "DELETE", committed_at, source_rows)

    def restore(self, version: int, committed_at: datetime | None = None) -> int:
        """Make an old version current as a new version; history is kept.

        A version whose files a retention pass has removed is refused.
        """
        old = self.entry(version)
        gone = self._removed().intersection(map(_norm, old.folders))
        if gone:
            raise ValueError(f"version {version} has expired: {len(gone)} of its folders were removed")
        return self._commit("RESTORE", old.folders, old.schema, committed_at, parameters={"version": version})

    def compact(self, target_bytes: int = 128 * 1024 * 1024, committed_at: datetime | None = None) -> int:
        """Gather files that are smaller than half the target into about ceil(size / target) new ones.

        Folders of larger files stay as they are. If at most one small file is
        left, the rows are well placed already and nothing is rewritten.
        """
        e = self.entry()
        folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder")
        sizes = self.files().groupBy(folder).agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("size")).collect()
        small = {_norm(r.folder): r for r in sizes if r.size < r.files * target_bytes / 2}
        if sum(r.files for r in small.values()) > 1:
            n = max(1, math.ceil(sum(r.size for r in small.values()) / target_bytes))
            old = [f for f in e.folders if _norm(f) in small]
            new = self._write(self._scan(old, e.schema).repartition(n))
            folders = [f for f in e.folders if _norm(f) not in small] + [new]
        else:
            folders = e.folders
        return self._commit("OPTIMIZE", folders, e.schema, committed_at, parameters={"target_bytes": target_bytes})

    def file_changes(self, version: int) -> DataFrame:
        """Files that ``version`` added and removed relative to the one before."""
        now = self.files(version)
        before = self.files(version - 1) if version > 0 else self.spark.createDataFrame([], now.schema)
        added = now.join(before.select("path"), "path", "left_anti").withColumn("change", F.lit("add"))
        removed = before.join(now.select("path"), "path", "left_anti").withColumn("change", F.lit("remove"))
        return added.unionByName(removed).select(F.lit(version).alias("version"), "change", "path", "size", "modification_time")

    # ---- retention -------------------------------------------------------
    def expired_folders(self, hours: float = MIN_RETENTION_HOURS, force: bool = False, now: datetime | None = None) -> list[str]:
        """Folders this table wrote that only versions superseded over ``hours`` ago use."""
        if hours < MIN_RETENTION_HOURS and not force:
            raise ValueError(f"retention of {hours} hours is below the {MIN_RETENTION_HOURS}-hour minimum; pass force=True to override")
        entries = self._entries()
        horizon = _micros(now) - int(hours * 3600 * 1_000_000)
        keep: set[str] = set()
        for i, e in enumerate(entries):
            superseded = entries[i + 1].committed_us if i + 1 < len(entries) else None
            if superseded is None or superseded > horizon:
                keep.update(_norm(f) for f in e.folders)
        own = _norm(self.data) + "/"
        seen: dict[str, str] = {}
        for e in entries:
            for f in e.folders:
                if _norm(f).startswith(own):
                    seen.setdefault(_norm(f), f)
        gone = self._removed()
        return [f for n, f in seen.items() if n not in keep and n not in gone]

    def _removed(self) -> set[str]:
        """Folders an earlier retention pass already removed."""
        try:
            rows = self.spark.read.schema("folder STRING").json(f"{self.root}/_removed").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return set()
            raise
        return {_norm(r.folder) for r in rows}

    def expire(self, hours: float = MIN_RETENTION_HOURS, dry_run: bool = False, force: bool = False, now: datetime | None = None) -> DataFrame:
        """Files retention removes (dry run: would remove). Only this table's own folders go."""
        folders = self.expired_folders(hours, force, now)
        listed = list_files(self.spark, folders)
        if dry_run or not folders:
            return listed
        # Record the list as a table first: once the files are gone it cannot be recomputed.
        record = f"{self.root}/_expired/{uuid.uuid4().hex}"
        listed.write.parquet(record)
        remove_folders(self.spark, folders)
        self.spark.createDataFrame([(f,) for f in folders], "folder STRING").coalesce(1).write.mode("append").json(f"{self.root}/_removed")
        return self.spark.read.parquet(record)


FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
    ]
)


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Parquet data files under ``folders`` with size and modification time."""
    schema = FILE_SCHEMA
    if not folders:
        return spark.createDataFrame([], schema)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(list(folders))
    return files.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modification_time"))


def remove_folders(spark: SparkSession, folders: Sequence[str]) -> None:
    """Delete folders that a table wrote; each is one request to the file system."""
    for folder in folders:
        filesystem, path = _filesystem(spark, folder)
        filesystem.delete(path, True)
