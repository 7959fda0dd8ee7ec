"""Traffic totals per counting site and year, kept current load by load.

Suppliers deliver the same rows again, so a sum over deliveries would count them twice. Each load therefore looks up which
of its rows are known, keeps the keys of the new ones and adds only those to the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strataflow.config import new_run_dir
from strataflow.functions.traffic import ELECTRIC_CLASSES, MOTOR_CLASSES, motor_count
from strataflow.plans import table
from strataflow.plans.deliveries import row_key
from strataflow.plans.traffic import as_bronze_types
from strataflow.schemas import TRAFFIC_COLUMNS

SITE_YEAR = ["Count_point_id", "Year"]
_NEW_ROWS = "row STRUCT<a: BIGINT, b: BIGINT>, Count_point_id INT, Year INT, Motor_Vehicles INT, landed_at {}, load_id BIGINT"
_TOTALS = "Count_point_id INT, Year INT, Traffic_Rows BIGINT, Motor_Vehicles BIGINT, Last_New_At {}, load_id BIGINT"


class SiteTotals:
    """The totals under folder ``root``, and the rows that they count.

    Both are kept as one partition for each load. A load is compared with the loads before it only and writes its partitions
    whole, so one that stopped halfway or runs twice leaves the same totals. Loads are numbered in order of landing.
    """

    def __init__(self, spark: SparkSession, root: str, time_type: str = "timestamp"):
        self.spark, self.time_type = spark, time_type
        self.rows, self.totals = f"{root}/new_rows", f"{root}/totals"

    def _parts(self, path: str, columns: str) -> DataFrame:
        return self.spark.read.schema(columns.format(self.time_type)).parquet(path)

    def load(self, landed: DataFrame, load_id: int) -> None:
        """Add the rows of ``landed`` that no earlier load brought. Fits ``foreachBatch``.

        ``landed`` has the traffic columns and ``arrived_at``. The known rows are scanned by key and not shuffled as long as
        the load's own keys are small enough for Spark to broadcast.
        """
        typed = as_bronze_types(landed.select(*TRAFFIC_COLUMNS)).schema
        used = [F.col(c).cast(typed[c].dataType) for c in [*SITE_YEAR, *MOTOR_CLASSES, *ELECTRIC_CLASSES]]
        values = landed.select(row_key(TRAFFIC_COLUMNS).alias("row"), "arrived_at", *used)
        counted = values.fillna(0).withColumn("Motor_Vehicles", motor_count())
        same = [F.first(c).alias(c) for c in [*SITE_YEAR, "Motor_Vehicles"]]
        new = counted.groupBy("row").agg(*same, F.min("arrived_at").alias("landed_at"))
        if load_id > 0:
            known = self._parts(self.rows, _NEW_ROWS).where(F.col("load_id") < load_id).select("row")
            new = new.join(known.join(values.select("row"), "row", "left_semi"), "row", "left_anti")
        new.write.mode("overwrite").parquet(f"{self.rows}/load_id={load_id}")
        added = self._parts(self.rows, _NEW_ROWS).where(F.col("load_id") == load_id).groupBy(*SITE_YEAR)
        sums = [F.count(F.lit(1)).alias("Traffic_Rows"), F.sum("Motor_Vehicles").alias("Motor_Vehicles"), F.max("landed_at").alias("Last_New_At")]
        added.agg(*sums).write.mode("overwrite").parquet(f"{self.totals}/load_id={load_id}")

    def read(self) -> DataFrame:
        """One row for each site and year, over all loads."""
        sums = [F.sum(c).alias(c) for c in ("Traffic_Rows", "Motor_Vehicles")]
        return self._parts(self.totals, _TOTALS).groupBy(*SITE_YEAR).agg(*sums, F.max("Last_New_At").alias("Last_New_At"))


def site_year_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals per site and year after all landed files, loaded quarter by quarter; rows without a landing time come last."""
    landed = table(spark, base, "traffic_counts")
    at, kind = F.col("arrived_at"), landed.schema["arrived_at"].dataType
    quarters = [r[0] for r in landed.select(F.date_trunc("quarter", at).cast("string")).distinct().collect()]
    totals = SiteTotals(spark, new_run_dir(spark, "site_totals"), kind.simpleString())
    for load_id, start in enumerate(sorted(quarters or [None], key=lambda q: (q is None, q))):
        first = F.lit(start).cast(kind)
        due = at.isNull() if start is None else (at >= first) & (at < first + F.expr("INTERVAL 3 MONTHS"))
        totals.load(landed.where(due), load_id)
    return totals.read().withColumn("Last_New_At", F.col("Last_New_At").cast("timestamp"))


_MOTOR = " + ".join(f"coalesce({c}, 0)" for c in [*ELECTRIC_CLASSES, *MOTOR_CLASSES])

SITE_YEAR_TOTALS_SQL = f"""
WITH landed AS (SELECT {", ".join(TRAFFIC_COLUMNS)}, min(arrived_at) AS landed_at FROM traffic_counts GROUP BY ALL)
SELECT CAST(coalesce(Count_point_id, 0) AS INTEGER) AS Count_point_id, CAST(coalesce(Year, 0) AS INTEGER) AS Year,
       count(*) AS Traffic_Rows, CAST(sum({_MOTOR}) AS BIGINT) AS Motor_Vehicles, max(landed_at) AS Last_New_At
FROM landed GROUP BY 1, 2
"""
