"""The layered traffic and roads pipeline: landing CSV to bronze, silver and gold.

Each layer is one incremental streaming query with its own checkpoint,
reading the layer below as a stream and appending to its own table:

* bronze reads the landing folder with the declared schema (fields bound by
  position); traffic rows get ``Extract_Time``, the time of the load;
* silver drops repeated rows, fills NULLs and derives the counts (traffic)
  or the category name and road type (roads);
* gold adds vehicle intensity (traffic) and ``Load_Time``.

Each run processes what has arrived and stops, so a rerun with nothing new
adds nothing. The transforms are plain DataFrame functions, shared with batch
use.

Traffic copies are dropped only within one landing file: every file of a load
has its own ``Extract_Time``, a microsecond after the one before. A file lies
in one load, so silver compares the rows of a load with each other and keeps
no state. Silver must run after bronze, not beside it, because it takes loads
whole. Roads are a small dimension without a load time; their dedupe spans all
files and runs.

Every table carries the name of its generation and that of the table it is
built from. Its checkpoint belongs to its generation. A table that was dropped
comes back as a new generation, and the tables built from it are then built
anew, so dropping any one of them and running again makes all of them whole.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from strataflow.config import PipelineConfig, Variant
from strataflow.functions import roads as rf, traffic as tf
from strataflow.functions.cleaning import dedupe, fill_nulls
from strataflow.schemas import ROADS_FIELDS, ROADS_SCHEMA, TEXT_LIMIT, TRAFFIC_FIELDS, TRAFFIC_SCHEMA, struct
from strataflow.sources.files import stream_csv
from strataflow.streaming.writers import finish, run_stream, state_partitions, use_rocksdb_state, write_stream_batches

TRAFFIC_BRONZE_FIELDS = TRAFFIC_FIELDS + [("Extract_Time", "timestamp")]
#: Table properties that name a table's generation and that of the table it is built from.
GENERATION, SOURCE = "strataflow.generation", "strataflow.source"
#: Column that carries a row's landing file until it is stamped.
FILE = "_landing_file"


# ---- setup and reset ------------------------------------------------------


def setup(spark: SparkSession, cfg: PipelineConfig) -> DataFrame:
    """Create the environment's three schemas and its typed, empty bronze tables.

    Safe to repeat. Returns one row per bronze column: schema_name,
    table_name, position, column_name, data_type.
    """
    for feed, fields in (("traffic", TRAFFIC_BRONZE_FIELDS), ("roads", ROADS_FIELDS)):
        prepare(spark, cfg, feed, "bronze", struct(fields))
    rows = []
    for feed in ("traffic", "roads"):
        name = cfg.table(feed, "bronze")
        for i, f in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((cfg.schema("bronze"), name.split(".", 1)[1], i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "schema_name STRING, table_name STRING, position INT, column_name STRING, data_type STRING")


def _property(spark: SparkSession, table: str, name: str) -> str | None:
    found = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return found.get(name)


def prepare(spark: SparkSession, cfg: PipelineConfig, feed: str, layer: str, schema: T.StructType) -> str:
    """Make the table of one layer ready for a load, and return the checkpoint that goes with it.

    A missing table is created. One that was built from a table which has since been dropped is made anew.
    """
    below = {"silver": "bronze", "gold": "silver"}.get(layer)
    source = _property(spark, cfg.table(feed, below), GENERATION) if below else "landing"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {cfg.schema(layer)} LOCATION '{cfg.schema_location(layer)}'")
    name = cfg.table(feed, layer)
    if spark.catalog.tableExists(name) and _property(spark, name, SOURCE) != source:
        spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') "
            f"TBLPROPERTIES ('{GENERATION}' = '{uuid.uuid4().hex[:12]}', '{SOURCE}' = '{source}')"
        )
    return f"{cfg.checkpoints()}/{cfg.schema(layer)}/{feed}/{_property(spark, name, GENERATION)}"


def _folder(cfg: PipelineConfig, feed: str, layer: str) -> str:
    return f"{cfg.schema_location(layer)}/{cfg.table(feed, layer).split('.', 1)[1]}"


def reset(spark: SparkSession, cfg: PipelineConfig) -> None:
    """Drop the environment's layered tables and schemas, and with them the use of their checkpoints.

    The next run, under any configuration of the same environment, makes new
    tables with new checkpoints and reads every landing file again.
    """
    for layer in ("gold", "silver", "bronze"):
        spark.sql(f"DROP SCHEMA IF EXISTS {cfg.schema(layer)} CASCADE")


def _append(spark: SparkSession, cfg: PipelineConfig, feed: str, layer: str, df: DataFrame, trigger: str | None):
    return run_stream(df, cfg.table(feed, layer), prepare(spark, cfg, feed, layer, df.schema), trigger=trigger)


# ---- traffic --------------------------------------------------------------


def bronze_traffic_stream(spark: SparkSession, cfg: PipelineConfig, landing: str) -> DataFrame:
    """Landing traffic CSV files as a typed stream, with the path of each row's file."""
    raw = stream_csv(spark, landing, TRAFFIC_SCHEMA, files_per_batch=cfg.files_per_load)
    return raw.withColumn(FILE, F.col("_metadata.file_path"))


def within_limit(rows: DataFrame) -> DataFrame:
    """The same rows, read with an error if any text is longer than a bronze table takes."""
    fits = {n: F.when(F.char_length(n) <= TEXT_LIMIT, F.col(n)).when(F.col(n).isNotNull(), _refused(n)) for n, t in TRAFFIC_FIELDS if t == "string"}
    return rows.withColumns(fits)


def _refused(column: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{column} is longer than {TEXT_LIMIT} characters: "), F.left(F.col(column), F.lit(40))))


def bronze_traffic_load(spark: SparkSession, cfg: PipelineConfig):
    """foreachBatch handler that stamps each file of a load and writes the load as one folder of the table.

    A file's ``Extract_Time`` is the time of the load plus its place in the load in microseconds, so two files never share
    one. A fixed clock moves on by a whole load each time. A replayed load replaces its own folder. Text over the limit
    stops the load, and nothing of it is written.
    """
    name, folder = cfg.table("traffic", "bronze"), _folder(cfg, "traffic", "bronze")

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = cfg.clock + timedelta(microseconds=batch_id * cfg.files_per_load) if cfg.clock else datetime.now(timezone.utc)
        batch = batch.persist()
        try:
            files = [r[0] for r in batch.select(FILE).distinct().orderBy(FILE).collect()]  # at most files_per_load
            stamps = [(f, start + timedelta(microseconds=i)) for i, f in enumerate(files)]
            times = batch.sparkSession.createDataFrame(stamps, f"{FILE} STRING, Extract_Time TIMESTAMP")
            rows = within_limit(batch).join(F.broadcast(times), FILE).select([n for n, _ in TRAFFIC_BRONZE_FIELDS])
            rows.write.mode("overwrite").parquet(f"{folder}/load-{batch_id:08d}")
            spark.catalog.refreshTable(name)  # the caller's session; the batch runs in a copy of it
        finally:
            batch.unpersist()

    return handle


def silver_traffic_frame(bronze: DataFrame, variant: Variant) -> DataFrame:
    """Dedupe (before the fill), fill NULLs, add counts and ``Transformed_Time``."""
    rows = fill_nulls(dedupe(bronze), text=variant.text_fill, number=0)
    rows = tf.with_electric_count(rows, variant.electric_column)
    rows = tf.with_motor_count(rows, variant.motor_column, electric=variant.electric_column)
    return tf.stamp(rows, "Transformed_Time")


def gold_traffic_frame(silver: DataFrame, variant: Variant) -> DataFrame:
    """Add vehicle intensity (NULL for a zero length) and ``Load_Time``."""
    return tf.stamp(tf.with_intensity(silver, variant.motor_column), "Load_Time")


def load_bronze_traffic(spark: SparkSession, cfg: PipelineConfig, landing: str, trigger: str | None = "available"):
    where = prepare(spark, cfg, "traffic", "bronze", struct(TRAFFIC_BRONZE_FIELDS))
    df = bronze_traffic_stream(spark, cfg, landing)
    return finish(write_stream_batches(df, bronze_traffic_load(spark, cfg), where, trigger=trigger), trigger)


def load_silver_traffic(spark: SparkSession, cfg: PipelineConfig, trigger: str | None = "available"):
    """Refine the bronze loads that silver has not seen. Each batch is one folder, which a replay replaces."""
    name, folder = cfg.table("traffic", "silver"), _folder(cfg, "traffic", "silver")
    bronze = spark.readStream.table(cfg.table("traffic", "bronze"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        silver_traffic_frame(batch, cfg.variant).write.mode("overwrite").parquet(f"{folder}/load-{batch_id:08d}")
        spark.catalog.refreshTable(name)

    where = prepare(spark, cfg, "traffic", "silver", silver_traffic_frame(bronze, cfg.variant).schema)
    return finish(write_stream_batches(bronze, handle, where, trigger=trigger), trigger)


def load_gold_traffic(spark: SparkSession, cfg: PipelineConfig, trigger: str | None = "available"):
    return _append(spark, cfg, "traffic", "gold", gold_traffic_frame(spark.readStream.table(cfg.table("traffic", "silver")), cfg.variant), trigger)


def run_traffic(spark: SparkSession, cfg: PipelineConfig, landing: str) -> None:
    """One incremental run of the traffic chain: bronze, then silver, then gold."""
    load_bronze_traffic(spark, cfg, landing)
    load_silver_traffic(spark, cfg)
    load_gold_traffic(spark, cfg)


# ---- roads ----------------------------------------------------------------


def bronze_roads_stream(spark: SparkSession, cfg: PipelineConfig, landing: str) -> DataFrame:
    """Landing roads CSV files as a typed stream (no timestamp)."""
    return stream_csv(spark, landing, ROADS_SCHEMA)


def silver_roads_frame(bronze: DataFrame, variant: Variant) -> DataFrame:
    """Dedupe across all files and runs, fill NULLs, add category name and road type."""
    rows = fill_nulls(dedupe(bronze), text=variant.text_fill, number=0)
    return rf.with_road_type(rf.with_category_name(rows, variant.category_labels))


def gold_roads_frame(silver: DataFrame) -> DataFrame:
    return tf.stamp(silver, "Load_Time")


def load_bronze_roads(spark: SparkSession, cfg: PipelineConfig, landing: str, trigger: str | None = "available"):
    return _append(spark, cfg, "roads", "bronze", bronze_roads_stream(spark, cfg, landing), trigger)


def load_silver_roads(spark: SparkSession, cfg: PipelineConfig, trigger: str | None = "available"):
    use_rocksdb_state(spark)
    df = silver_roads_frame(spark.readStream.table(cfg.table("roads", "bronze")), cfg.variant)
    with state_partitions(spark, cfg.state_partitions):
        return _append(spark, cfg, "roads", "silver", df, trigger)


def load_gold_roads(spark: SparkSession, cfg: PipelineConfig, trigger: str | None = "available"):
    return _append(spark, cfg, "roads", "gold", gold_roads_frame(spark.readStream.table(cfg.table("roads", "silver"))), trigger)


def run_roads(spark: SparkSession, cfg: PipelineConfig, landing: str) -> None:
    """One incremental run of the roads chain: bronze, then silver, then gold."""
    load_bronze_roads(spark, cfg, landing)
    load_silver_roads(spark, cfg)
    load_gold_roads(spark, cfg)


# ---- reconciliation -------------------------------------------------------


def layer_counts(spark: SparkSession, cfg: PipelineConfig) -> DataFrame:
    """Row count of every layered table: layer, table_name, row_count."""
    parts = []
    for layer in ("bronze", "silver", "gold"):
        for feed in ("traffic", "roads"):
            name = cfg.table(feed, layer)
            parts.append(
                spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(layer).alias("layer"), F.lit(name.split(".", 1)[1]).alias("table_name"), "row_count"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
