"""Batch jobs over the traffic landing table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from strataflow.functions import traffic as tf
from strataflow.functions.cleaning import expectation_counts
from strataflow.operators.joins import join_traffic_roads as join_on_category
from strataflow.plans import table
from strataflow.schemas import TRAFFIC_FIELDS

# Motor classes summed by the motor count, in SQL.
_MOTOR_SQL = "EV_Car + EV_Bike + Two_wheeled_motor_vehicles + Cars_and_taxis + Buses_and_coaches + LGV_Type + HGV_Type"


def as_bronze_types(df: DataFrame) -> DataFrame:
    """The 24 landing columns cast to their declared bronze types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in TRAFFIC_FIELDS])


def electric_vehicle_count(spark: SparkSession, base: str) -> DataFrame:
    """Electric count per traffic row, with no fill: NULL if a term is NULL."""
    t = table(spark, base, "traffic_counts")
    return t.select("Record_ID", "source_file", "EV_Car", "EV_Bike", tf.electric_count().alias("Electric_Vehicles_Count"))


ELECTRIC_VEHICLE_COUNT_SQL = """
SELECT Record_ID, source_file, EV_Car, EV_Bike, EV_Car + EV_Bike AS Electric_Vehicles_Count
FROM traffic_counts
"""


def motor_vehicle_count(spark: SparkSession, base: str) -> DataFrame:
    """Motor count per traffic row: electric plus the five motor classes."""
    t = table(spark, base, "traffic_counts")
    return t.select("Record_ID", "source_file", tf.motor_count().alias("Motor_Vehicles_Count"))


MOTOR_VEHICLE_COUNT_SQL = f"""
SELECT Record_ID, source_file, {_MOTOR_SQL} AS Motor_Vehicles_Count
FROM traffic_counts
"""


def vehicle_intensity(spark: SparkSession, base: str) -> DataFrame:
    """Motor vehicles per link kilometre; NULL for a zero or NULL length."""
    t = table(spark, base, "traffic_counts")
    return t.select("Record_ID", "source_file", "Link_length_km", tf.intensity(tf.motor_count()).alias("Vehicle_Intensity"))


VEHICLE_INTENSITY_SQL = f"""
SELECT Record_ID, source_file, Link_length_km,
       CAST({_MOTOR_SQL} AS DOUBLE) / nullif(Link_length_km, 0) AS Vehicle_Intensity
FROM traffic_counts
"""


def audit_timestamp(spark: SparkSession, base: str, at: datetime | None = None) -> DataFrame:
    """Stamp every row of one load with that load's processing time."""
    t = table(spark, base, "traffic_counts").select("Record_ID", "source_file")
    return tf.stamp(t, "Extract_Time", at)


def record_range_lookup(spark: SparkSession, base: str, low: str = "37086", high: str = "37096") -> DataFrame:
    """Traffic rows with low <= Record_ID <= high, bounds given as text; sorted by id.

    The bounds are cast to numbers once, so the filter reaches the Parquet scan.
    """
    t = table(spark, base, "traffic_counts")
    lo, hi = F.lit(low).cast("bigint"), F.lit(high).cast("bigint")
    return as_bronze_types(t.filter(F.col("Record_ID").between(lo, hi))).orderBy("Record_ID")


RECORD_RANGE_LOOKUP_SQL = """
SELECT * EXCLUDE (source_file, arrived_at) FROM traffic_counts
WHERE Record_ID BETWEEN CAST('37086' AS BIGINT) AND CAST('37096' AS BIGINT)
ORDER BY Record_ID
"""


def read_parquet_table(spark: SparkSession, base: str) -> DataFrame:
    """The traffic landing table as stored: all columns, every row."""
    return table(spark, base, "traffic_counts")


READ_PARQUET_TABLE_SQL = "SELECT * FROM traffic_counts"


def count_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows in the traffic landing table, and rows lacking a year."""
    t = table(spark, base, "traffic_counts")
    return t.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("Year").isNull()).alias("null_year_rows"))


COUNT_ROWS_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE Year IS NULL) AS null_year_rows FROM traffic_counts
"""


def project_columns(spark: SparkSession, base: str) -> DataFrame:
    """Identifying and count columns of every traffic row."""
    t = table(spark, base, "traffic_counts")
    return t.select("Record_ID", "Count_point_id", "Road_name", "Road_Category_ID", "Cars_and_taxis", "LGV_Type")


PROJECT_COLUMNS_SQL = """
SELECT Record_ID, Count_point_id, Road_name, Road_Category_ID, Cars_and_taxis, LGV_Type FROM traffic_counts
"""


def filter_parameterized(spark: SparkSession, base: str, region: str = "Northmere") -> DataFrame:
    """Traffic rows of one region; the region is a bound parameter, never query text."""
    t = table(spark, base, "traffic_counts")
    return spark.sql(
        "SELECT Record_ID, Count_point_id, Region_name, Road_name, Count_date FROM {traffic} WHERE Region_name = :region",
        args={"region": region},
        traffic=t,
    )


FILTER_PARAMETERIZED_SQL = """
SELECT Record_ID, Count_point_id, Region_name, Road_name, Count_date FROM traffic_counts WHERE Region_name = 'Northmere'
"""


def join_traffic_roads(spark: SparkSession, base: str) -> DataFrame:
    """Every traffic row paired with every road of its category (batch)."""
    traffic = as_bronze_types(table(spark, base, "traffic_counts"))
    roads = table(spark, base, "road_stats")
    return join_on_category(traffic, roads)


JOIN_TRAFFIC_ROADS_SQL = """
SELECT t.Record_ID, t.Count_point_id, t.Direction_of_travel, t.Year, t.Count_date, t.hour, t.Region_id,
       t.Region_name, t.Local_authority_name, t.Road_name, t.Road_Category_ID, t.Start_junction_road_name,
       t.End_junction_road_name, t.Latitude, t.Longitude, t.Link_length_km, t.Pedal_cycles,
       t.Two_wheeled_motor_vehicles, t.Cars_and_taxis, t.Buses_and_coaches, t.LGV_Type,
       CAST(r.Road_ID AS INTEGER) AS Road_ID
FROM traffic_counts t JOIN road_stats r ON t.Road_Category_ID = r.Road_Category_Id
"""

# Named row constraints of the quality job.
TRAFFIC_RULES = {"valid_Record1": "Year IS NOT NULL"}
ROADS_RULES = {"valid_Record1": "Region_name IS NOT NULL"}


def expectation_drop_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows passed and dropped per named constraint, over the whole landing tables."""
    traffic = expectation_counts(table(spark, base, "traffic_counts"), "traffic_cleaned_dl", TRAFFIC_RULES)
    roads = expectation_counts(table(spark, base, "road_stats"), "roads_cleaned_dl", ROADS_RULES)
    return traffic.unionByName(roads)


EXPECTATION_DROP_COUNTS_SQL = """
SELECT 'traffic_cleaned_dl' AS table_name, 'valid_Record1' AS constraint_name,
       count(*) FILTER (WHERE Year IS NOT NULL) AS rows_passed,
       count(*) FILTER (WHERE Year IS NULL) AS rows_dropped
FROM traffic_counts
UNION ALL
SELECT 'roads_cleaned_dl', 'valid_Record1',
       count(*) FILTER (WHERE Region_Name IS NOT NULL), count(*) FILTER (WHERE Region_Name IS NULL)
FROM road_stats
"""


def gold_measures(spark: SparkSession, base: str, text_fill: str = "Unknown") -> DataFrame:
    """Gold traffic measures computed in one batch over the landing table.

    The same steps as the layered pipeline: repeats within one landing file
    dropped (before the fill), NULLs filled, electric and motor counts and
    vehicle intensity added. Timestamps are left out.
    """
    from strataflow.functions.cleaning import fill_nulls

    t = table(spark, base, "traffic_counts")
    rows = as_bronze_types(t.dropDuplicates([*[n for n, _ in TRAFFIC_FIELDS], "source_file"]))
    rows = fill_nulls(rows, text=text_fill, number=0)
    rows = tf.with_motor_count(tf.with_electric_count(rows))
    return tf.with_intensity(rows)


def intensity_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Gold reporting: per region and count year, counts, motor vehicles and intensity.

    One row per (Region_name, Year) of the gold measures: rows, total motor
    vehicles, mean vehicle intensity over rows with a length, and the share of
    rows without one (both rounded to six decimals). Aggregated map-side first, so a hot region is combined
    before the shuffle.
    """
    g = gold_measures(spark, base)
    return g.groupBy("Region_name", "Year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("Motor_Vehicles_Count").alias("motor_vehicles"),
        F.round(F.avg("Vehicle_Intensity"), 6).alias("mean_intensity"),
        F.round(F.count_if(F.col("Vehicle_Intensity").isNull()) / F.count(F.lit(1)), 6).alias("share_without_length"),
    )


INTENSITY_BY_REGION_SQL = f"""
WITH d AS (
  SELECT DISTINCT {", ".join(f"CAST({n} AS {t.upper()}) AS {n}" for n, t in TRAFFIC_FIELDS)}, source_file FROM traffic_counts
), f AS (
  SELECT coalesce(Region_name, 'Unknown') AS Region_name, coalesce(Year, 0) AS Year,
         coalesce(EV_Car, 0) + coalesce(EV_Bike, 0) + coalesce(Two_wheeled_motor_vehicles, 0) + coalesce(Cars_and_taxis, 0)
         + coalesce(Buses_and_coaches, 0) + coalesce(LGV_Type, 0) + coalesce(HGV_Type, 0) AS motor,
         coalesce(Link_length_km, 0) AS len
  FROM d
)
SELECT Region_name, Year, count(*) AS rows, CAST(sum(motor) AS BIGINT) AS motor_vehicles,
       round(avg(CAST(motor AS DOUBLE) / nullif(len, 0)), 6) AS mean_intensity,
       round(count(*) FILTER (WHERE len = 0) / count(*), 6) AS share_without_length
FROM f GROUP BY Region_name, Year
"""
