"""Spark-side helpers shared by the corpus operators: shelves, ordered parts and shared folders."""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """A new folder name in the storage that the driver and all executors share.

    Taken from ``spark.checkpoint.dir``; only a local session without that setting falls back to a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"file://{tempfile.gettempdir()}/strataflow-shared"
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read again, so that nothing before them is computed twice."""
    path = shared_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, keep_rows: bool = False) -> DataFrame:
    """``doc_id`` and ``text`` in their types; with ``keep_rows`` also ``row``, a struct of all columns but the text."""
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    return docs.select(*columns, *([rest] if keep_rows else []))


def with_row(columns: str, texts: DataFrame) -> StructType:
    """The schema of ``columns``, followed by the ``row`` of ``texts`` if it has one."""
    return StructType(StructType.fromDDL(columns).fields + [f for f in texts.schema.fields if f.name == "row"])


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts together."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def on_shelves(docs: DataFrame, shelf_bytes: int) -> DataFrame:
    """``doc_id`` and ``text`` with a ``shelf`` number; all rows of an id share a shelf of about ``shelf_bytes``."""
    docs = id_and_text(docs)
    shelves = text_bytes(docs) // shelf_bytes + 1
    return docs.withColumn("shelf", F.pmod(F.xxhash64("doc_id"), F.lit(shelves)))


def bucket_count(spark: SparkSession) -> int:
    """Groups that keys are dealt to: four for each shuffle partition, so that they grow with the job."""
    return 4 * max(4, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _place(column: Column, bounds: list[int], first: int) -> Column:
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return F.when(column < bounds[mid], _place(column, bounds[:mid], first)).otherwise(
        _place(column, bounds[mid + 1 :], first + mid + 1)
    )


def in_parts(docs: DataFrame, parts: int) -> DataFrame:
    """Add ``part``: a number that rises with ``doc_id`` and cuts the rows into parts of similar counts.

    Rows without an id belong to part 0.
    """
    steps = [i / parts for i in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", steps, 100 * parts)).first()[0] if steps else None
    place = _place(F.col("doc_id"), sorted(set(found or [])), 0)
    return docs.withColumn("part", F.when(F.col("doc_id").isNull(), 0).otherwise(place).cast("int"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
