"""Declared schemas of the landing feeds and of the layered tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze traffic columns, in landing-file order, with their declared types.
TRAFFIC_FIELDS: list[tuple[str, str]] = [
    ("Record_ID", "int"),
    ("Count_point_id", "int"),
    ("Direction_of_travel", "string"),
    ("Year", "int"),
    ("Count_date", "string"),
    ("hour", "int"),
    ("Region_id", "int"),
    ("Region_name", "string"),
    ("Local_authority_name", "string"),
    ("Road_name", "string"),
    ("Road_Category_ID", "int"),
    ("Start_junction_road_name", "string"),
    ("End_junction_road_name", "string"),
    ("Latitude", "double"),
    ("Longitude", "double"),
    ("Link_length_km", "double"),
    ("Pedal_cycles", "int"),
    ("Two_wheeled_motor_vehicles", "int"),
    ("Cars_and_taxis", "int"),
    ("Buses_and_coaches", "int"),
    ("LGV_Type", "int"),
    ("HGV_Type", "int"),
    ("EV_Car", "int"),
    ("EV_Bike", "int"),
]
TRAFFIC_COLUMNS = [name for name, _ in TRAFFIC_FIELDS]
#: Characters that a text column of a bronze table holds at most.
TEXT_LIMIT = 255

# Bronze roads columns, in landing-file order.
ROADS_FIELDS: list[tuple[str, str]] = [
    ("Road_ID", "int"),
    ("Road_Category_Id", "int"),
    ("Road_Category", "string"),
    ("Region_ID", "int"),
    ("Region_Name", "string"),
    ("Total_Link_Length_Km", "double"),
    ("Total_Link_Length_Miles", "double"),
    ("All_Motor_Vehicles", "double"),
]
ROADS_COLUMNS = [name for name, _ in ROADS_FIELDS]

# Spaced header of the landing roads files.
ROADS_HEADER = [
    "Road ID",
    "Road category id",
    "Road category",
    "Region id",
    "Region name",
    "Total link length km",
    "Total link length miles",
    "All motor vehicles",
]

# Education table, as stored (key first).
EDUCATION_FIELDS: list[tuple[str, str]] = [
    ("Line_Number", "bigint"),
    ("Education_Level", "string"),
    ("Employed", "int"),
    ("Unemployed", "int"),
    ("Industry", "string"),
    ("Gender", "string"),
    ("Date_Inserted", "date"),
    ("dense_rank", "int"),
]
EDUCATION_COLUMNS = [name for name, _ in EDUCATION_FIELDS]
EDUCATION_VALUE_COLUMNS = EDUCATION_COLUMNS[1:]

# Column order of the education CSV files (base header).
EDUCATION_CSV_HEADER = [
    "Education_Level",
    "Line_Number",
    "Employed",
    "Unemployed",
    "Industry",
    "Gender",
    "Date_Inserted",
    "dense_rank",
]

# Types the education CSV columns take when bound to the table.
EDUCATION_TYPES = dict(EDUCATION_FIELDS) | {"Max_Salary_USD": "int", "LNo": "bigint"}

# Declared positional schema of the education CSV files.
EDUCATION_CSV_TYPED: list[tuple[str, str]] = [
    ("Education_Level", "string"),
    ("Line_Number", "int"),
    ("Employed", "int"),
    ("Unemployed", "int"),
    ("Industry", "string"),
    ("Gender", "string"),
    ("Date_Inserted", "string"),
    ("dense_rank", "int"),
]

# Citizens feed: declared positional schema and the types its columns take
# when bound by name (Citizens widened to BIGINT by hint).
CITIZENS_POSITIONAL: list[tuple[str, str]] = [("Country", "string"), ("Citizens", "int")]
CITIZENS_TYPES = {
    "Country": "string",
    "Citizens": "bigint",
    "Year": "int",
    "Month": "string",
    "Channel": "string",
}


def spaced(name: str) -> str:
    """Landing header spelling of a bronze column name: underscores become spaces."""
    return name.replace("_", " ")


def underscored(header: str) -> str:
    """Column name for a spaced landing header: spaces become underscores."""
    return header.replace(" ", "_")


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def spark_type(name: str) -> T.DataType:
    """Spark type for a simple SQL type name (int, bigint, string, double, date, timestamp)."""
    return _TYPES[name.lower()]


def struct(fields: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, Spark SQL type) pairs."""
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in fields])


def ddl(fields: list[tuple[str, str]]) -> str:
    """DDL column list for CREATE TABLE."""
    return ", ".join(f"`{n}` {t.upper()}" for n, t in fields)


TRAFFIC_SCHEMA = struct(TRAFFIC_FIELDS)
ROADS_SCHEMA = struct(ROADS_FIELDS)
EDUCATION_SCHEMA = struct(EDUCATION_FIELDS)
