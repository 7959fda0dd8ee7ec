"""Incremental file ingestion, stream deduplication and table-to-table streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from strataflow.sources.files import relative_name, stream_csv
from strataflow.streaming.writers import AVAILABLE, finish, state_partitions, use_rocksdb_state, write_stream


def new_file_rows(spark: SparkSession, landing: str, schema: T.StructType, name_column: str = "source_file") -> DataFrame:
    """Rows of landing CSV files not yet seen, with each row's file name first."""
    rows = stream_csv(spark, landing, schema)
    return rows.select(relative_name(F.col("_metadata.file_path"), landing).alias(name_column), *schema.fieldNames())


def ingest_new_files(spark: SparkSession, landing: str, target: str, checkpoint: str, schema: T.StructType, trigger: str | None = AVAILABLE):
    """Append the rows of files earlier runs have not seen.

    The checkpoint records the files taken; the file sink commits each batch
    whole, so a file's rows are written all or none, and never twice.
    """
    return finish(write_stream(new_file_rows(spark, landing, schema), target, checkpoint, trigger=trigger), trigger)


def dedupe_stream(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows equal in ``columns`` to any row seen before, across batches and restarts.

    There is no watermark, so a repeat arriving months later is still dropped;
    the state holds one entry per distinct key (kept in RocksDB).
    """
    return df.dropDuplicates(list(columns))


def run_dedupe(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema: T.StructType,
    trigger: str | None = AVAILABLE,
    partitions: int | None = None,
):
    """Stream landing CSV files, dropping repeats of the declared columns.

    ``partitions`` sizes the dedupe state on the first run (see
    :func:`strataflow.streaming.writers.state_partitions`).
    """
    use_rocksdb_state(spark)
    rows = dedupe_stream(stream_csv(spark, landing, schema), schema.fieldNames())
    with state_partitions(spark, partitions):
        return finish(write_stream(rows, target, checkpoint, trigger=trigger), trigger)


def copy_stream(spark: SparkSession, upstream: str, downstream: str, checkpoint: str, trigger: str | None = AVAILABLE):
    """Append rows newly appended to table ``upstream`` to table ``downstream``, unchanged."""
    return finish(write_stream(spark.readStream.table(upstream), downstream, checkpoint, trigger=trigger), trigger)
