from datetime import datetime

import pytest
from pyspark.errors import ArithmeticException
from strataflow.functions import traffic as tf
from strataflow.functions.cleaning import dedupe, expect_or_drop, expectation_counts, fill_nulls

COUNTS = "EV_Car INT, EV_Bike INT, Two_wheeled_motor_vehicles INT, Cars_and_taxis INT, Buses_and_coaches INT, LGV_Type INT, HGV_Type INT, Link_length_km DOUBLE"


def test_counts_and_intensity(spark):
    rows = [
        (1, 2, 3, 4, 5, 6, 7, 2.0),  # plain row
        (None, 2, 3, 4, 5, 6, 7, 2.0),  # NULL term
        (1, 2, 3, -40, 5, 6, 7, 0.0),  # negative count, zero length
        (1, 2, 3, 4, 5, 6, 7, None),  # NULL length
    ]
    df = spark.createDataFrame(rows, COUNTS)
    out = df.select(
        tf.electric_count().alias("e"), tf.motor_count().alias("m"), tf.intensity(tf.motor_count()).alias("i")
    ).collect()
    assert [tuple(r) for r in out] == [(3, 28, 14.0), (None, None, None), (3, -16, None), (3, 28, None)]


def test_motor_count_overflow_raises(spark):
    df = spark.createDataFrame([(2**31 - 1, 1, 0, 0, 0, 0, 0, 1.0)], COUNTS)
    with pytest.raises(ArithmeticException):
        df.select(tf.motor_count()).collect()


def test_stamp_fixed_clock(spark):
    at = datetime(2024, 5, 1, 12, 0)
    out = tf.stamp(spark.range(3), "Extract_Time", at).select("Extract_Time").distinct().collect()
    assert [r[0] for r in out] == [at]


def test_fill_nulls_keeps_timestamps_and_empty_strings(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, ""), ("a", 1, 2.5, datetime(2024, 1, 1), "x")],
        "s STRING, i INT, d DOUBLE, t TIMESTAMP, e STRING",
    )
    got = [tuple(r) for r in fill_nulls(df).collect()]
    assert got == [("Unknown", 0, 0.0, None, ""), ("a", 1, 2.5, datetime(2024, 1, 1), "x")]
    assert fill_nulls(df, text="None").first().s == "None"


def test_dedupe_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (1, "A"), (1, "a ")], "k INT, v STRING")
    assert dedupe(df).count() == 4
    ts = spark.createDataFrame([(1, 10), (1, 11)], "k INT, Extract_Time INT")
    assert dedupe(ts).count() == 2
    assert dedupe(ts, ignore=["extract_time"]).count() == 1


def test_dedupe_then_fill_keeps_order_of_steps(spark):
    # NULL versus 0 are different before the fill, so both rows survive the dedupe.
    df = spark.createDataFrame([(None,), (0,)], "n INT")
    assert fill_nulls(dedupe(df)).count() == 2


def test_expectations_drop_null_results(spark):
    df = spark.createDataFrame([(2020,), (None,), (2021,), (2021,)], "Year INT")
    rules = {"valid_Record1": "Year IS NOT NULL", "recent": "Year > 2020"}
    assert expect_or_drop(df, rules).count() == 2
    counts = {r.constraint_name: (r.rows_passed, r.rows_dropped) for r in expectation_counts(df, "t", rules).collect()}
    assert counts == {"valid_Record1": (3, 1), "recent": (2, 2)}
