"""Start, run and stop streaming writes to tables or folders.

A trigger is given as ``"available"`` (process what has arrived, then stop),
``None`` (start each batch as soon as the last one ends) or an interval such
as ``"2 minutes"`` (start batches on that schedule).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

AVAILABLE = "available"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large dedupe and join state in RocksDB (on local disk, spilled), not on the heap.

    Only applies when no state store provider was chosen for the session.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start stateful queries with ``n`` state partitions (kept by their checkpoint).

    A stateful query fixes its partition count on its first run from
    ``spark.sql.shuffle.partitions``; later runs reuse the checkpoint's value.
    ``None`` keeps the session's setting.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _apply_trigger(writer, trigger: str | None):
    if trigger is None:
        return writer
    if trigger == AVAILABLE:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _is_table(target: str) -> bool:
    return "/" not in target and ":" not in target


def write_stream(
    df: DataFrame,
    target: str,
    checkpoint: str,
    name: str | None = None,
    trigger: str | None = AVAILABLE,
    mode: str = "append",
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append a stream to a table (by name) or a folder, under a named query."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = _apply_trigger(writer, trigger)
    if _is_table(target):
        return writer.format(fmt).toTable(target)
    return writer.format(fmt).start(target)


def write_stream_batches(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    trigger: str | None = AVAILABLE,
    mode: str = "append",
) -> StreamingQuery:
    """Hand each micro-batch to ``handler(batch, batch_id)``; it must be idempotent per id."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    return _apply_trigger(writer, trigger).start()


def finish(query: StreamingQuery, trigger: str | None = AVAILABLE, timeout: float | None = None) -> StreamingQuery:
    """Wait for a run to end.

    An availability trigger stops by itself; other triggers run until every
    file present now is processed and are then stopped.
    """
    try:
        if trigger == AVAILABLE:
            if timeout is None:
                query.awaitTermination()
            else:
                query.awaitTermination(timeout)
        else:
            query.processAllAvailable()
    except Exception as err:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}") from err
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
    return query


def run_stream(df: DataFrame, target: str, checkpoint: str, name: str | None = None, trigger: str | None = AVAILABLE, mode: str = "append") -> StreamingQuery:
    """Start a streaming write and wait for it as :func:`finish` does."""
    return finish(write_stream(df, target, checkpoint, name, trigger, mode), trigger)
