"""Batch jobs over the roads landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strataflow.functions import roads as rf
from strataflow.functions.cleaning import dedupe, fill_nulls as fill
from strataflow.plans import table


def dedupe_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct roads rows over all columns; NULLs compare equal."""
    return dedupe(table(spark, base, "road_stats"))


DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM road_stats"


def fill_nulls(spark: SparkSession, base: str) -> DataFrame:
    """NULL strings become 'Unknown', NULL numbers 0; timestamps stay NULL."""
    return fill(table(spark, base, "road_stats"))


FILL_NULLS_SQL = """
SELECT coalesce(Road_ID, 0) AS Road_ID, coalesce(Road_Category_Id, 0) AS Road_Category_Id,
       coalesce(Road_Category, 'Unknown') AS Road_Category, coalesce(Region_ID, 0) AS Region_ID,
       coalesce(Region_Name, 'Unknown') AS Region_Name,
       coalesce(Total_Link_Length_Km, 0) AS Total_Link_Length_Km,
       coalesce(Total_Link_Length_Miles, 0) AS Total_Link_Length_Miles,
       coalesce(All_Motor_Vehicles, 0) AS All_Motor_Vehicles,
       coalesce(source_file, 'Unknown') AS source_file, arrived_at
FROM road_stats
"""

_CATEGORY_NAME_SQL = """CASE Road_Category
         WHEN 'TA' THEN 'Class A Trunk Road' WHEN 'TM' THEN 'Class A Trunk Motor'
         WHEN 'PA' THEN 'Class A Principal road' WHEN 'PM' THEN 'Class A Principal Motorway'
         WHEN 'M' THEN 'Class B road' ELSE 'NA' END"""


def road_category_name(spark: SparkSession, base: str) -> DataFrame:
    """Category name of each road by exact code match; other codes 'NA'."""
    r = table(spark, base, "road_stats").select("Road_ID", "Road_Category")
    return rf.with_category_name(r)


ROAD_CATEGORY_NAME_SQL = f"""
SELECT Road_ID, Road_Category, {_CATEGORY_NAME_SQL} AS Road_Category_Name FROM road_stats
"""


def road_type(spark: SparkSession, base: str) -> DataFrame:
    """Major for Class A names, Minor for Class B, else 'NA'."""
    r = table(spark, base, "road_stats").select("Road_ID", "Road_Category")
    return rf.with_road_type(rf.with_category_name(r))


ROAD_TYPE_SQL = f"""
SELECT Road_ID, Road_Category, Road_Category_Name,
       CASE WHEN Road_Category_Name LIKE '%Class A%' THEN 'Major'
            WHEN Road_Category_Name LIKE '%Class B%' THEN 'Minor' ELSE 'NA' END AS Road_Type
FROM (SELECT Road_ID, Road_Category, {_CATEGORY_NAME_SQL} AS Road_Category_Name FROM road_stats)
"""


def write_parquet(spark: SparkSession, base: str) -> DataFrame:
    """Roads rows written to a new folder (fail if it exists), then overwritten; read back.

    A third write in error-if-exists mode is refused and leaves the folder as it was.
    """
    from pyspark.errors import AnalysisException

    from strataflow.config import new_run_dir

    rows = table(spark, base, "road_stats")
    folder = new_run_dir(spark, "roads_parquet")
    rows.write.mode("errorifexists").parquet(folder)
    rows.write.mode("overwrite").parquet(folder)
    try:
        rows.write.mode("errorifexists").parquet(folder)
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"writing to existing folder {folder} should have been refused")
    return spark.read.parquet(folder)


WRITE_PARQUET_SQL = "SELECT * FROM road_stats"
