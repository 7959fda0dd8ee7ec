"""Reports over the gold layer's traffic counts and road statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strataflow.config import VARIANT_A
from strataflow.plans import table
from strataflow.plans.roads import _CATEGORY_NAME_SQL
from strataflow.plans.traffic import _MOTOR_SQL, as_bronze_types, gold_measures
from strataflow.schemas import ROADS_COLUMNS, TRAFFIC_FIELDS
from strataflow.streaming.layers import silver_roads_frame


def road_network_summary(spark: SparkSession, base: str) -> DataFrame:
    """Total link length and motor vehicles per region and road type."""
    gold = silver_roads_frame(table(spark, base, "road_stats").select(ROADS_COLUMNS), VARIANT_A)
    sums = [F.sum(c).alias(c) for c in ("Total_Link_Length_Km", "All_Motor_Vehicles")]
    return gold.groupBy(F.col("Region_Name"), "Road_Type").agg(*sums)


def electric_uptake(spark: SparkSession, base: str) -> DataFrame:
    """Electric share of motor traffic per local authority and year, and its change since the year before it."""
    authority = F.lower(F.trim("Local_authority_name")).alias("Authority")
    sums = gold_measures(spark, base).where("Year <> 0").groupBy(authority, "Year").agg(
        F.sum("Electric_Vehicles_Count").alias("Electric_Vehicles"), F.sum("Motor_Vehicles_Count").alias("Motor_Vehicles")
    )
    share = F.when(F.col("Motor_Vehicles") != 0, F.col("Electric_Vehicles") / F.col("Motor_Vehicles"))
    before = F.lag("Electric_Share").over(Window.partitionBy("Authority").orderBy("Year"))
    return sums.withColumn("Electric_Share", share).withColumn("Share_Change", F.col("Electric_Share") - before)


def busiest_sites(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The sites of each region with the most motor traffic on average, and the hour in which each is busiest.

    Counts are first summed per site and hour, so what is ranked is a few rows for each site.
    """
    site = ["Region_id", "Count_point_id"]
    counts = gold_measures(spark, base).where("Region_id <> 0 AND Count_point_id <> 0")
    hours = counts.groupBy(*site, "hour").agg(F.sum("Motor_Vehicles_Count").alias("vehicles"), F.count(F.lit(1)).alias("n"))
    busiest = F.max(F.when(F.col("hour") != 0, F.struct(F.col("vehicles") / F.col("n"), (-F.col("hour")).alias("earliest"))))
    sites = hours.groupBy(*site).agg(
        F.sum("n").alias("Traffic_Rows"),
        (F.sum("vehicles") / F.sum("n")).alias("Mean_Motor_Vehicles"),
        (-busiest["earliest"]).alias("Peak_Hour"),
    )
    order = Window.partitionBy("Region_id").orderBy(F.desc("Mean_Motor_Vehicles"), "Count_point_id")
    ranked = sites.withColumn("Site_Rank", F.row_number().over(order)).where(F.col("Site_Rank") <= top)
    return ranked.select("Region_id", "Site_Rank", "Count_point_id", "Traffic_Rows", "Mean_Motor_Vehicles", "Peak_Hour")


def traffic_network_profile(spark: SparkSession, base: str) -> DataFrame:
    """Counted traffic of each region and road category beside the length and yearly traffic of its roads.

    Both sides are added up first, so that every row counts once and only one row per pair is joined. A pair that only one
    side has keeps its place.
    """
    traffic = gold_measures(spark, base).groupBy(F.col("Region_id").alias("Region_ID"), "Road_Category_ID").agg(
        F.count(F.lit(1)).alias("Traffic_Rows"),
        F.sum("Motor_Vehicles_Count").alias("Motor_Vehicles"),
        F.avg("Vehicle_Intensity").alias("Mean_Intensity"),
    )
    gold = silver_roads_frame(table(spark, base, "road_stats").select(*ROADS_COLUMNS), VARIANT_A)
    roads = gold.groupBy(F.col("Region_ID").cast("int").alias("Region_ID"), F.col("Road_Category_Id").cast("int").alias("Road_Category_ID")).agg(
        F.count(F.lit(1)).alias("Road_Rows"),
        F.sum("Total_Link_Length_Km").alias("Link_Length_Km"),
        F.sum("All_Motor_Vehicles").alias("Network_Vehicles"),
    )
    return traffic.join(roads, ["Region_ID", "Road_Category_ID"], "full").fillna(0, ["Traffic_Rows", "Road_Rows"])


def like_for_like_growth(spark: SparkSession, base: str) -> DataFrame:
    """Traffic growth of each region from year to year, over the sites that were counted in both years.

    A site's level is its mean motor traffic in a year, and every site weighs the same.
    """
    known = gold_measures(spark, base).where("Year <> 0 AND Region_id <> 0 AND Count_point_id <> 0")
    levels = known.groupBy("Region_id", "Count_point_id", "Year").agg(F.avg("Motor_Vehicles_Count").alias("level"))
    years = Window.partitionBy("Region_id", "Count_point_id").orderBy("Year")
    matched = levels.withColumns({"before": F.lag("level").over(years), "last": F.lag("Year").over(years)}).where("last = Year - 1")
    means = matched.groupBy("Region_id", "Year").agg(
        F.count(F.lit(1)).alias("Matched_Sites"), F.avg("before").alias("Previous_Level"), F.avg("level").alias("Current_Level")
    )
    return means.withColumn("Growth_Factor", F.try_divide("Current_Level", "Previous_Level"))


#: Attributes of a counting site, each chosen by itself; its position is chosen as a pair.
SITE_ATTRIBUTES = [
    "Region_id",
    "Region_name",
    "Local_authority_name",
    "Road_name",
    "Road_Category_ID",
    "Start_junction_road_name",
    "End_junction_road_name",
    "Link_length_km",
]


def site_register(spark: SparkSession, base: str) -> DataFrame:
    """One row per counting site with the most frequent known value of each attribute, ties to the smaller one.

    ``Conflicts`` says for how many of them the site has more than one value.
    """
    rows = as_bronze_types(table(spark, base, "traffic_counts")).where("Count_point_id IS NOT NULL").dropDuplicates()
    place = F.struct("Latitude", "Longitude")
    known = F.when(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull(), place)
    at = known_places(rows.withColumn("place", known))
    conflicts = sum((F.coalesce(F.min(c) != F.max(c), F.lit(False)).cast("int") for c in SITE_ATTRIBUTES), F.lit(0))
    values = [F.mode(c, deterministic=True).alias(c) for c in SITE_ATTRIBUTES]
    sites = rows.groupBy("Count_point_id").agg(*values, F.count(F.lit(1)).alias("Traffic_Rows"), conflicts.alias("known"))
    found = sites.join(at, "Count_point_id", "left")
    return found.select(
        "Count_point_id",
        *SITE_ATTRIBUTES[:-1],
        "place.Latitude",
        "place.Longitude",
        "Link_length_km",
        "Traffic_Rows",
        (F.col("known") + F.coalesce(F.col("places") > 1, F.lit(False)).cast("int")).alias("Conflicts"),
    )


def known_places(rows: DataFrame) -> DataFrame:
    """The most frequent ``place`` of each site, and how many it has."""
    counts = rows.where("place IS NOT NULL").groupBy("Count_point_id", "place").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("rarest"), "place"))["place"]
    return counts.groupBy("Count_point_id").agg(best.alias("place"), F.count(F.lit(1)).alias("places"))


_FILLED = ", ".join(f"coalesce({n}, {repr('Unknown') if t == 'string' else 0}) AS {n}" for n, t in TRAFFIC_FIELDS)
_GOLD_SQL = f"""
SELECT *, EV_Car + EV_Bike AS electric, {_MOTOR_SQL} AS motor
FROM (SELECT {_FILLED} FROM (SELECT DISTINCT {", ".join(n for n, _ in TRAFFIC_FIELDS)}, source_file FROM traffic_counts))
"""

ROAD_NETWORK_SUMMARY_SQL = f"""
SELECT coalesce(Region_Name, 'Unknown') AS Region_Name,
       CASE WHEN name LIKE '%Class A%' THEN 'Major' WHEN name LIKE '%Class B%' THEN 'Minor' ELSE 'NA' END AS Road_Type,
       sum(coalesce(Total_Link_Length_Km, 0)) AS Total_Link_Length_Km, sum(coalesce(All_Motor_Vehicles, 0)) AS All_Motor_Vehicles
FROM (SELECT *, {_CATEGORY_NAME_SQL} AS name FROM (SELECT DISTINCT {", ".join(ROADS_COLUMNS)} FROM road_stats))
GROUP BY ALL
"""

ELECTRIC_UPTAKE_SQL = f"""
WITH s AS (SELECT lower(trim(Local_authority_name)) AS Authority, CAST(Year AS INT) AS Year,
                  CAST(sum(electric) AS BIGINT) AS Electric_Vehicles, CAST(sum(motor) AS BIGINT) AS Motor_Vehicles
           FROM ({_GOLD_SQL}) WHERE Year <> 0 GROUP BY ALL),
r AS (SELECT *, CAST(Electric_Vehicles AS DOUBLE) / nullif(Motor_Vehicles, 0) AS Electric_Share FROM s)
SELECT *, Electric_Share - lag(Electric_Share) OVER (PARTITION BY Authority ORDER BY Year) AS Share_Change FROM r
"""

BUSIEST_SITES_SQL = f"""
WITH g AS (SELECT * FROM ({_GOLD_SQL}) WHERE Region_id <> 0 AND Count_point_id <> 0),
s AS (SELECT Region_id, Count_point_id, count(*) AS Traffic_Rows, avg(motor) AS Mean_Motor_Vehicles FROM g GROUP BY ALL),
h AS (SELECT Region_id, Count_point_id, hour, row_number() OVER (PARTITION BY Region_id, Count_point_id ORDER BY avg(motor) DESC, hour) AS place
      FROM g WHERE hour <> 0 GROUP BY Region_id, Count_point_id, hour),
k AS (SELECT *, row_number() OVER (PARTITION BY Region_id ORDER BY Mean_Motor_Vehicles DESC, Count_point_id) AS Site_Rank FROM s)
SELECT k.Region_id, CAST(Site_Rank AS INT) AS Site_Rank, CAST(k.Count_point_id AS INT) AS Count_point_id, Traffic_Rows,
       Mean_Motor_Vehicles, CAST(h.hour AS INT) AS Peak_Hour
FROM k LEFT JOIN h ON h.Region_id = k.Region_id AND h.Count_point_id = k.Count_point_id AND h.place = 1 WHERE Site_Rank <= 10
"""

TRAFFIC_NETWORK_PROFILE_SQL = f"""
WITH t AS (SELECT Region_id, Road_Category_ID, count(*) AS n, sum(motor) AS motor, avg(motor / nullif(Link_length_km, 0)) AS intensity
           FROM ({_GOLD_SQL}) GROUP BY ALL),
r AS (SELECT coalesce(Region_ID, 0) AS Region_ID, coalesce(Road_Category_Id, 0) AS Road_Category_Id, count(*) AS n,
             sum(coalesce(Total_Link_Length_Km, 0)) AS km, sum(coalesce(All_Motor_Vehicles, 0)) AS vehicles
      FROM (SELECT DISTINCT {", ".join(ROADS_COLUMNS)} FROM road_stats) GROUP BY ALL)
SELECT CAST(coalesce(t.Region_id, r.Region_ID) AS INT) AS Region_ID, CAST(coalesce(t.Road_Category_ID, r.Road_Category_Id) AS INT) AS Road_Category_ID,
       coalesce(t.n, 0) AS Traffic_Rows, CAST(t.motor AS BIGINT) AS Motor_Vehicles, intensity AS Mean_Intensity,
       coalesce(r.n, 0) AS Road_Rows, km AS Link_Length_Km, vehicles AS Network_Vehicles
FROM t FULL JOIN r ON t.Region_id = r.Region_ID AND t.Road_Category_ID = r.Road_Category_Id
"""

LIKE_FOR_LIKE_GROWTH_SQL = f"""
WITH s AS (SELECT Region_id, Count_point_id, Year, avg(motor) AS level FROM ({_GOLD_SQL})
           WHERE Year <> 0 AND Region_id <> 0 AND Count_point_id <> 0 GROUP BY ALL)
SELECT CAST(b.Region_id AS INT) AS Region_id, CAST(b.Year AS INT) AS Year, count(*) AS Matched_Sites, avg(a.level) AS Previous_Level,
       avg(b.level) AS Current_Level, avg(b.level) / nullif(avg(a.level), 0) AS Growth_Factor
FROM s a JOIN s b ON a.Region_id = b.Region_id AND a.Count_point_id = b.Count_point_id AND b.Year = a.Year + 1 GROUP BY ALL
"""


def _choice_sql(name: str, value: str) -> str:
    return f"""{name} AS (
SELECT Count_point_id, value, count(*) OVER (PARTITION BY Count_point_id) AS n,
       row_number() OVER (PARTITION BY Count_point_id ORDER BY count(*) DESC, value) AS place
FROM (SELECT Count_point_id, {value} AS value FROM d) WHERE value IS NOT NULL GROUP BY Count_point_id, value)"""


_CHOICES = {f"c{i}": c for i, c in enumerate(SITE_ATTRIBUTES)} | {
    "spot": "CASE WHEN Latitude IS NOT NULL AND Longitude IS NOT NULL THEN {'a': Latitude, 'b': Longitude} END"
}
SITE_REGISTER_SQL = f"""
WITH d AS (SELECT DISTINCT {", ".join(n for n, _ in TRAFFIC_FIELDS)} FROM traffic_counts WHERE Count_point_id IS NOT NULL),
{", ".join(_choice_sql(n, v) for n, v in _CHOICES.items())},
s AS (SELECT Count_point_id, count(*) AS Traffic_Rows FROM d GROUP BY ALL)
SELECT CAST(s.Count_point_id AS INT) AS Count_point_id, {", ".join(f"c{i}.value AS {c}" for i, c in enumerate(SITE_ATTRIBUTES[:-1]))},
       spot.value.a AS Latitude, spot.value.b AS Longitude, c7.value AS Link_length_km, Traffic_Rows,
       CAST({" + ".join(f"coalesce(({n}.n > 1)::INT, 0)" for n in _CHOICES)} AS INT) AS Conflicts
FROM s {" ".join(f"LEFT JOIN {n} ON {n}.Count_point_id = s.Count_point_id AND {n}.place = 1" for n in _CHOICES)}
"""
