"""Run configuration: environment name, storage roots, variant labels and clock."""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

_IDENTIFIER = re.compile(r"[a-z][a-z0-9_]*")


def validate_env(env: str) -> str:
    """Return env if it is a lower-case SQL identifier, else raise ValueError."""
    if not isinstance(env, str) or not _IDENTIFIER.fullmatch(env):
        raise ValueError(f"environment name must be a lower-case identifier, got {env!r}")
    return env


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and
    Spark runs in local mode (where this machine is the whole cluster) is a
    fresh local folder taken and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="strataflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Variant:
    """Names and labels that differ between the two pipeline variants."""

    text_fill: str
    electric_column: str
    motor_column: str
    category_labels: dict[str, str]
    schema_pattern: str  # '{env}_{layer}' schemas, or one catalog-like prefix
    traffic_tables: dict[str, str]
    roads_tables: dict[str, str]


# Road category codes and their display names. Variant A ends the PA and M
# labels in 'road', variant B in 'Road'.
CATEGORY_LABELS_A = {
    "TA": "Class A Trunk Road",
    "TM": "Class A Trunk Motor",
    "PA": "Class A Principal road",
    "PM": "Class A Principal Motorway",
    "M": "Class B road",
}
CATEGORY_LABELS_B = {
    "TA": "Class A Trunk Road",
    "TM": "Class A Trunk Motor",
    "PA": "Class A Principal Road",
    "PM": "Class A Principal Motorway",
    "M": "Class B Road",
}

VARIANT_A = Variant(
    text_fill="Unknown",
    electric_column="Electric_Vehicles_Count",
    motor_column="Motor_Vehicles_Count",
    category_labels=CATEGORY_LABELS_A,
    schema_pattern="{env}_{layer}",
    traffic_tables={"bronze": "raw_traffic", "silver": "silver_traffic", "gold": "gold_traffic"},
    roads_tables={"bronze": "raw_roads", "silver": "silver_roads", "gold": "gold_roads"},
)

VARIANT_B = Variant(
    text_fill="None",
    electric_column="Electric_Vehicle_Count",
    motor_column="Motor_Vehicle_Count",
    category_labels=CATEGORY_LABELS_B,
    schema_pattern="{env}_traffic_{layer}_db",
    traffic_tables={"bronze": "traffic_data", "silver": "traffic_data", "gold": "traffic_data"},
    roads_tables={"bronze": "roads_data", "silver": "roads_data", "gold": "roads_data"},
)

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class PipelineConfig:
    """Where one environment's layered tables and checkpoints live.

    ``root`` holds one folder per layer (table data) and a separate
    ``_checkpoints`` tree, never inside a landing folder. ``clock`` fixes the
    audit timestamps for tests; by default each load stamps its own time.
    ``state_partitions`` sizes the dedupe state of silver roads on its first
    run (default: the session's shuffle partitions). ``files_per_load`` bounds
    how many landing files one bronze micro-batch takes; each file has its own
    ``Extract_Time`` all the same, which is what keeps copies in different
    files apart.
    """

    env: str
    root: str
    variant: Variant = VARIANT_A
    clock: datetime | None = None
    files_per_load: int = 1000
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        validate_env(self.env)

    def schema(self, layer: str) -> str:
        return self.variant.schema_pattern.format(env=self.env, layer=layer)

    def schema_location(self, layer: str) -> str:
        return f"{self.root}/{self.schema(layer)}"

    def table(self, feed: str, layer: str) -> str:
        tables = self.variant.traffic_tables if feed == "traffic" else self.variant.roads_tables
        return f"{self.schema(layer)}.{tables[layer]}"

    def checkpoints(self) -> str:
        return f"{self.root}/_checkpoints"
