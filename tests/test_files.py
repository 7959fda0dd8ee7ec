"""File readers on small files written by the tests (contents are made up)."""

import pytest
from pyspark.sql import functions as F

from helpers import write_file
from strataflow.schemas import TRAFFIC_FIELDS
from strataflow.sources.files import numbered_lines, read_json_sql, read_spaced_csv, read_text_lines
from strataflow.streaming.writers import state_partitions


def test_text_lines_keep_empty_and_header_lines(spark, tmp):
    write_file(f"{tmp}/t/a.csv", "h1,h2\r\nx,1\r\n\r\n")
    write_file(f"{tmp}/t/sub/b.csv", "h\nlast")
    got = sorted((r.file_name, r.line_no, r.value) for r in read_text_lines(spark, f"{tmp}/t").collect())
    assert got == [("a.csv", 1, "h1,h2"), ("a.csv", 2, "x,1"), ("a.csv", 3, ""), ("sub/b.csv", 1, "h"), ("sub/b.csv", 2, "last")]


def test_a_large_file_is_read_in_splits(spark, tmp):
    want = [f"{i}," + "x" * (i % 50) for i in range(1, 4000)]
    write_file(f"{tmp}/t/big.csv", "\n".join(want) + "\n")
    write_file(f"{tmp}/t/small.csv", "h\n" * 3)
    write_file(f"{tmp}/t/empty.csv", "")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = numbered_lines(spark, f"{tmp}/t").where("file_name = 'big.csv'")
        assert lines.select(F.spark_partition_id().alias("p")).distinct().count() > 5
        assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == list(enumerate(want, 1))
        assert numbered_lines(spark, f"{tmp}/t").count() == len(want) + 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_spaced_headers_become_underscores(spark, tmp):
    header = ",".join(n.replace("_", " ") for n, _ in TRAFFIC_FIELDS)
    values = "5,7, E,2020,2020-01-01,9,1,R1,LA,A1,2,a,b,50.5,-1.25,0.0,1,2,3,4,5,6,7,8"
    write_file(f"{tmp}/s/f.csv", header + "\n" + values + "\n")
    df = read_spaced_csv(spark, f"{tmp}/s", TRAFFIC_FIELDS)
    assert df.columns == [n for n, _ in TRAFFIC_FIELDS]
    row = df.first()
    assert (row.Record_ID, row.Direction_of_travel, row.Link_length_km, row.EV_Bike) == (5, " E", 0.0, 8)


def test_spaced_header_mismatch_is_refused(spark, tmp):
    write_file(f"{tmp}/s/f.csv", "wrong,header\n1,2\n")
    with pytest.raises(Exception):
        read_spaced_csv(spark, f"{tmp}/s", TRAFFIC_FIELDS).collect()


def test_json_in_place(spark, tmp):
    write_file(f"{tmp}/j/a.json", '{"b": 2, "a": "x"}\n{"a": "y"}\n')
    got = [tuple(r) for r in read_json_sql(spark, f"{tmp}/j", ["a", "b"]).orderBy("a").collect()]
    assert got == [("x", 2), ("y", None)]


def test_state_partitions_restores_the_session(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with state_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
