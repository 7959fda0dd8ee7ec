"""Readers for landed files: CSV, whole-file text, plain text, JSON and Parquet.

Paths are folders of a landing zone; files may sit in sub-folders. Every
reader also reports each row's file name relative to the folder it was given.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

#: A stream reads every file it has not seen, however old. By default Spark passes over files a week older than the newest.
EVERY_AGE = {"maxFileAge": "36500d"}
#: Spark's setting for the tasks that look up the files a reader names, and its default.
LISTING_TASKS, MANY = "spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000"


def share_listing(spark: SparkSession) -> None:
    """Let each task look up many files instead of one, since a batch of small landing files names thousands.

    Only applies when the session keeps Spark's default. A stream takes the setting over when it starts.
    """
    if spark.conf.get(LISTING_TASKS, MANY) == MANY:
        spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))


def _root_pattern(root: str) -> str:
    bare = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).rstrip("/")
    bare = re.sub(r"^/+", "/", bare)
    return re.escape(bare) + "/(.*)$"


def relative_name(path: Column, root: str) -> Column:
    """Path of a file relative to ``root``, whatever URI form Spark reports."""
    return F.regexp_extract(path, _root_pattern(root), 1)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True) -> DataFrame:
    """CSV with a declared schema bound by position (header skipped), or all strings by header name."""
    reader = spark.read.option("header", header).option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
    check_header: bool = False,
) -> DataFrame:
    """Stream a landing folder of CSV files with a declared schema.

    With ``check_header`` each file's header must name the schema's columns
    (case-insensitively), so values are never bound to the wrong column.
    """
    share_listing(spark)
    reader = (
        spark.readStream.schema(schema)
        .options(**EVERY_AGE)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("enforceSchema", not check_header)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(path)


def whole_files(spark: SparkSession, path: str, stream: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """One row per file: file_name (relative), value (its text) and modified time.

    Reading a file as one value is what gives exact line numbers; it suits
    landing files of modest size (a value is limited to 2 GB).
    """
    share_listing(spark)
    source = spark.readStream.options(**EVERY_AGE) if stream else spark.read
    reader = source.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if stream and files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.load(path)
    return df.select(
        relative_name(F.col("_metadata.file_path"), path).alias("file_name"),
        F.col("value"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def numbered_lines(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Lines of the files under ``root``, or of ``paths`` within it: file_name, 1-based line_no and line (a CR stays).

    Files are read in splits, so a large one is shared by several tasks. Spark numbers the lines of each split as it reads
    them; the lines in the splits before it, which are counted first, are added.
    """
    share_listing(spark)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths or root)
    place = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split")]
    lines = raw.select(*place, F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    splits = lines.groupBy("path", "split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    number = (F.col("id") + F.col("shift")).cast("int").alias("line_no")
    return lines.join(before, ["path", "split"]).select(relative_name(F.col("path"), root).alias("file_name"), number, "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text, one row per line with file_name, 1-based line_no and value.

    Line endings (LF or CRLF) are removed; header and empty lines are kept.
    A final line ending does not start another line, and an empty file has no lines.
    """
    return numbered_lines(spark, path).select("file_name", "line_no", F.regexp_replace("line", "\r\\z", "").alias("value"))


def new_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the names of landed files, not their contents: path and modificationTime."""
    share_listing(spark)
    fields = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    reader = spark.readStream.format("binaryFile").schema(fields).options(**EVERY_AGE).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path).select("path", "modificationTime")


def read_json_sql(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Query JSON files in place with SQL, one row per record, without loading a table."""
    clean = path.replace("`", "")
    select = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    return spark.sql(f"SELECT {select} FROM json.`{clean}`")


def read_spaced_csv(spark: SparkSession, path: str, fields: list[tuple[str, str]]) -> DataFrame:
    """CSV files whose header spells the columns with spaces, under underscore names.

    Each file's header is checked against the spaced names, so values are
    bound to the right columns; the result is typed as declared.
    """
    from strataflow.schemas import spaced, struct

    schema = struct([(spaced(n), t) for n, t in fields])
    raw = spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("recursiveFileLookup", True).csv(path)
    return normalize_headers(raw)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename spaced column names to underscore names (``Record ID`` to ``Record_ID``)."""
    from strataflow.schemas import underscored

    return df.toDF(*[underscored(c) for c in df.columns])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet folder as a batch relation."""
    return spark.read.parquet(path)
