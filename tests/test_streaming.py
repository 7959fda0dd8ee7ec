"""Streaming jobs on small landing folders built by the tests (all values are made up)."""

import time
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from helpers import write_file
from strataflow.config import VARIANT_B, PipelineConfig
from strataflow.schemas import ROADS_HEADER, TRAFFIC_COLUMNS, TRAFFIC_SCHEMA, spaced
from strataflow.streaming import incremental, layers

HEADER = ",".join(spaced(c) for c in TRAFFIC_COLUMNS)


def traffic_line(rid, cat=1, year="2020", length="2.0", ev_car="1", direction="N"):
    # Record_ID, point, direction, year, date, hour, region id/name, authority, road, category,
    # junctions, lat, lon, length, pedal, two-wheel, cars, buses, lgv, hgv, ev car, ev bike
    return f"{rid},7,{direction},{year},2020-05-01,8,3,Northmere, Elm Vale ,A1,{cat},X,,51.5,-0.1,{length},1,2,3,4,5,6,{ev_car},1"


def land(folder, name, lines, header=HEADER, ending="\n", order=[0], days_old=0):
    order[0] += 1
    write_file(f"{folder}/{name}", ending.join([header] + lines) + ending, time.time_ns() + order[0] * 1_000_000 - days_old * 86_400 * 10**9)


def cfg(tmp, variant=None):
    kw = {"variant": variant} if variant else {}
    return PipelineConfig(env=f"t{uuid.uuid4().hex[:8]}", root=f"{tmp}/tables", **kw)


def test_layered_traffic_two_deliveries(spark, tmp):
    landing, c = f"{tmp}/landing", cfg(tmp)
    same = traffic_line(1)
    land(landing, "raw_traffic/a.csv", [same, same, traffic_line(2, length="0.0"), traffic_line(3, year="")])
    layers.run_traffic(spark, c, landing)
    gold = spark.table(c.table("traffic", "gold"))
    assert gold.count() == 3  # the repeat within the file counts once
    assert len(gold.columns) == 30
    rows = {r.Record_ID: r for r in gold.collect()}
    assert rows[1].Electric_Vehicles_Count == 2 and rows[1].Motor_Vehicles_Count == 2 + 2 + 3 + 4 + 5 + 6
    assert rows[1].Vehicle_Intensity == pytest.approx(22 / 2.0)
    assert rows[2].Vehicle_Intensity is None  # zero length gives NULL, never an error
    assert rows[3].Year == 0 and rows[3].Start_junction_road_name == "X" and rows[3].End_junction_road_name == "Unknown"
    assert rows[1].Local_authority_name == " Elm Vale "  # text is kept as is
    layers.run_traffic(spark, c, landing)
    assert gold.count() == 3  # rerun adds nothing
    land(landing, "raw_traffic/b.csv", [same, traffic_line(4)])
    layers.run_traffic(spark, c, landing)
    assert spark.table(c.table("traffic", "gold")).count() == 5  # a copy in another file is kept
    bronze = spark.table(c.table("traffic", "bronze"))
    assert bronze.count() == 6
    assert bronze.select("Extract_Time").distinct().count() == 2  # one load per file


def test_layered_roads_and_counts(spark, tmp):
    traffic, roads, c = f"{tmp}/traffic", f"{tmp}/roads", cfg(tmp)
    land(traffic, "t.csv", [traffic_line(1)])
    header = ",".join(ROADS_HEADER)
    land(roads, "first.csv", ["71,1,TM,4,Harrowdale,12.5,7.8,4.125E9", "72,3,TA,4,,40.25,25.0,9.5E8"], header)
    # CRLF file with a reused Road_ID, an unknown code and an exact repeat of the first file
    land(roads, "later.csv", ["71,5,XX,9,Fenwick,1.0,0.6,1.0", "71,1,TM,4,Harrowdale,12.5,7.8,4.125E9"], header, ending="\r\n")
    layers.run_traffic(spark, c, traffic)
    layers.run_roads(spark, c, roads)
    gold = {(r.Road_ID, r.Road_Category): r for r in spark.table(c.table("roads", "gold")).collect()}
    assert len(gold) == 3
    assert gold[(71, "XX")].Road_Category_Name == "NA" and gold[(71, "XX")].Road_Type == "NA"
    assert gold[(71, "TM")].All_Motor_Vehicles == 4.125e9
    assert gold[(72, "TA")].Region_Name == "Unknown" and gold[(72, "TA")].Road_Type == "Major"
    counts = {(r.layer, r.table_name): r.row_count for r in layers.layer_counts(spark, c).collect()}
    assert counts == {
        ("bronze", "raw_traffic"): 1, ("bronze", "raw_roads"): 4,
        ("silver", "silver_traffic"): 1, ("silver", "silver_roads"): 3,
        ("gold", "gold_traffic"): 1, ("gold", "gold_roads"): 3,
    }
    layers.reset(spark, c)
    for _ in range(2):  # the second run finds nothing new, although its configuration is built anew
        again = PipelineConfig(env=c.env, root=c.root)
        layers.run_traffic(spark, again, traffic)
        layers.run_roads(spark, again, roads)
        assert {(r.layer, r.table_name): r.row_count for r in layers.layer_counts(spark, again).collect()} == counts


def test_copies_in_files_of_one_load_stay_apart(spark, tmp):
    landing = f"{tmp}/landing"
    for clock in (None, datetime(2024, 5, 1, tzinfo=timezone.utc)):
        c = PipelineConfig(env=f"t{uuid.uuid4().hex[:8]}", root=f"{tmp}/{uuid.uuid4().hex}", clock=clock, files_per_load=2)
        folder = f"{landing}/{uuid.uuid4().hex}"
        same = traffic_line(1)
        for name in ("a", "b", "c"):
            land(folder, f"{name}.csv", [same, same, traffic_line(f"5{ord(name)}")])
        layers.run_traffic(spark, c, folder)
        bronze = spark.table(c.table("traffic", "bronze"))
        assert (bronze.count(), len(bronze.columns), bronze.select("Extract_Time").distinct().count()) == (9, 25, 3)
        assert spark.table(c.table("traffic", "silver")).count() == 6


def test_a_load_stamped_earlier_reaches_silver(spark, tmp):
    landing, env = f"{tmp}/landing", f"t{uuid.uuid4().hex[:8]}"
    for day in (20, 19):
        land(landing, f"{day}.csv", [traffic_line(day)])
        layers.run_traffic(spark, PipelineConfig(env=env, root=f"{tmp}/tables", clock=datetime(2024, 5, day, tzinfo=timezone.utc)), landing)
    assert spark.table(f"{env}_silver.silver_traffic").count() == 2


def test_any_dropped_table_comes_back_whole(spark, tmp):
    header = ",".join(ROADS_HEADER)
    c, traffic, roads = cfg(tmp), f"{tmp}/traffic", f"{tmp}/roads"

    def arrive(n):
        land(traffic, f"{n}.csv", [traffic_line(n), traffic_line(n), traffic_line(100 + n)])
        land(roads, f"{n}.csv", [f"{n},1,TM,4,Harrowdale,12.5,7.8,4.0", "99,1,TM,4,Harrowdale,12.5,7.8,4.0"], header)

    def run():
        layers.run_traffic(spark, c, traffic)
        layers.run_roads(spark, c, roads)
        return {r.table_name: r.row_count for r in layers.layer_counts(spark, c).collect()}

    arrive(1)
    run()
    for n, (feed, layer) in enumerate([(f, y) for f in ("traffic", "roads") for y in ("bronze", "silver", "gold")], 2):
        spark.sql(f"DROP TABLE {c.table(feed, layer)}")
        arrive(n)
        want = {"raw_traffic": 3 * n, "silver_traffic": 2 * n, "gold_traffic": 2 * n, "raw_roads": 2 * n, "silver_roads": n + 1, "gold_roads": n + 1}
        assert run() == want, (feed, layer)
    assert run() == want


def test_load_times_stay_within_the_load(spark, tmp):
    c = cfg(tmp)
    layers.prepare(spark, c, "traffic", "bronze", layers.struct(layers.TRAFFIC_BRONZE_FIELDS))
    rows = spark.createDataFrame([], TRAFFIC_SCHEMA).withColumn(layers.FILE, F.lit("f"))
    one = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TRAFFIC_SCHEMA.fields], F.lit("f").alias(layers.FILE))
    start = datetime.now(timezone.utc)
    layers.bronze_traffic_load(spark, c)(rows.union(one), 10_000)
    stamp = spark.table(c.table("traffic", "bronze")).select(F.unix_micros("Extract_Time")).first()[0] / 1e6
    assert start.timestamp() - 1e-3 <= stamp <= datetime.now(timezone.utc).timestamp()


def test_overlong_text_stops_the_whole_load(spark, tmp):
    c, landing = cfg(tmp), f"{tmp}/landing"
    land(landing, "a.csv", [traffic_line(1), traffic_line(2, direction="N" * 255)])
    layers.load_bronze_traffic(spark, c, landing)
    land(landing, "b.csv", [traffic_line(3), traffic_line(4, direction="N" * 256)])
    with pytest.raises(RuntimeError, match="longer than 255 characters"):
        layers.load_bronze_traffic(spark, c, landing)
    assert spark.table(c.table("traffic", "bronze")).count() == 2


def test_variant_b_names_and_labels(spark, tmp):
    landing, c = f"{tmp}/landing", cfg(tmp, VARIANT_B)
    land(landing, "t.csv", [traffic_line(1, direction="")])
    layers.run_traffic(spark, c, landing)
    row = spark.table(c.table("traffic", "gold")).first()
    assert row.Direction_of_travel == "None" and row.Electric_Vehicle_Count == 2
    assert c.table("traffic", "gold") == f"{c.env}_traffic_gold_db.traffic_data"


def test_setup_is_repeatable_and_env_checked(spark, tmp):
    c = cfg(tmp)
    first = layers.setup(spark, c).collect()
    assert layers.setup(spark, c).collect() == first
    assert [r.column_name for r in first if r.table_name == "raw_traffic"][-1] == "Extract_Time"
    with pytest.raises(ValueError):
        PipelineConfig(env="Dev-1", root=tmp)
    with pytest.raises(ValueError):
        PipelineConfig(env="dev\n", root=tmp)


def test_stream_dedupe_survives_restart(spark, tmp):
    landing, target = f"{tmp}/landing", f"{tmp}/out"
    land(landing, "a.csv", [traffic_line(1), traffic_line(1), traffic_line(2)])
    incremental.run_dedupe(spark, landing, target, f"{tmp}/ck", TRAFFIC_SCHEMA)
    land(landing, "b.csv", [traffic_line(1), traffic_line(3)])
    incremental.run_dedupe(spark, landing, target, f"{tmp}/ck", TRAFFIC_SCHEMA)
    assert sorted(r.Record_ID for r in spark.read.parquet(target).collect()) == [1, 2, 3]


def test_incremental_ingest_reads_each_file_once(spark, tmp):
    landing, target = f"{tmp}/landing", f"{tmp}/out"
    land(landing, "x/a.csv", [traffic_line(1), traffic_line(1)])
    incremental.ingest_new_files(spark, landing, target, f"{tmp}/ck", TRAFFIC_SCHEMA)
    incremental.ingest_new_files(spark, landing, target, f"{tmp}/ck", TRAFFIC_SCHEMA)
    land(landing, "x/b.csv", [traffic_line(2)])
    incremental.ingest_new_files(spark, landing, target, f"{tmp}/ck", TRAFFIC_SCHEMA)
    got = sorted((r.source_file, r.Record_ID) for r in spark.read.parquet(target).collect())
    assert got == [("x/a.csv", 1), ("x/a.csv", 1), ("x/b.csv", 2)]


# Citizens files of countries made up for these tests: one file of five rows, one of them
# repeated, and a drifting one that adds Year and Month.
BASE_ROWS = ["Ostrava Isles,12", "Quillon,31", "Veldmark,7", "Ostrava Isles,12", "Tarn,2"]
DRIFT_ROWS = ["Quillon,4,2031,May", "Veldmark,9,2031,June", "Brackwater,15,2031,June"]


def citizens(tmp):
    folder = f"{tmp}/citizens"
    land(folder, "base.csv", BASE_ROWS, "Country,Citizens")
    land(folder, "wider.csv", DRIFT_ROWS, "Country,Citizens,Year,Month")
    return folder
