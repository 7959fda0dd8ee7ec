"""Derived traffic measures and audit stamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

# Motor classes added to the electric count; pedal cycles are not motor vehicles.
MOTOR_CLASSES = [
    "Two_wheeled_motor_vehicles",
    "Cars_and_taxis",
    "Buses_and_coaches",
    "LGV_Type",
    "HGV_Type",
]
ELECTRIC_CLASSES = ["EV_Car", "EV_Bike"]


def electric_count() -> Column:
    """EV cars plus EV bikes; NULL if either is NULL."""
    return F.col("EV_Car") + F.col("EV_Bike")


def motor_count(electric: Column | None = None) -> Column:
    """Electric count plus the five motor classes; INT overflow raises under ANSI."""
    total = electric if electric is not None else electric_count()
    for name in MOTOR_CLASSES:
        total = total + F.col(name)
    return total


def intensity(motor: Column) -> Column:
    """Vehicles per link kilometre as an unrounded DOUBLE; NULL for a zero length."""
    return F.try_divide(motor.cast("double"), F.col("Link_length_km"))


def with_electric_count(df: DataFrame, name: str = "Electric_Vehicles_Count") -> DataFrame:
    return df.withColumn(name, electric_count())


def with_motor_count(
    df: DataFrame, name: str = "Motor_Vehicles_Count", electric: str | None = "Electric_Vehicles_Count"
) -> DataFrame:
    """Add the motor count, reusing an existing electric column when present."""
    base = F.col(electric) if electric and electric in df.columns else None
    return df.withColumn(name, motor_count(base))


def with_intensity(df: DataFrame, motor: str = "Motor_Vehicles_Count") -> DataFrame:
    return df.withColumn("Vehicle_Intensity", intensity(F.col(motor)))


def stamp(df: DataFrame, name: str, at: datetime | None = None) -> DataFrame:
    """Add the processing time as ``name``; a fixed ``at`` replaces the clock.

    On a stream, ``current_timestamp()`` is the micro-batch time, so every row
    of one load carries the same value.
    """
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)
