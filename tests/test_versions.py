import glob
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from strataflow.operators.evolution import SchemaMismatch
from strataflow.operators.versions import VersionedTable
from strataflow.schemas import EDUCATION_SCHEMA

D = date(2023, 1, 1)


def edu(spark, rows):
    return spark.createDataFrame(rows, EDUCATION_SCHEMA)


def row(line, level="Bachelor", employed=100, unemployed=10, industry="IT", gender="F", rank=1):
    return (line, level, employed, unemployed, industry, gender, D, rank)


def lines(df):
    return sorted(r.Line_Number for r in df.collect())


def test_row_changes(spark, tmp):
    t = VersionedTable(spark, tmp)
    t.create(edu(spark, []))
    t.append(edu(spark, [row(1, industry="IT"), row(2, "Master", industry="Sales", rank=2), row(3, "Diploma", industry="Retail", rank=3), row(4, "PhD", industry="Healthcare", rank=4)]))
    t.update(F.col("Education_Level") == "PhD", {"Industry": F.lit("Finance")})
    t.delete(F.col("dense_rank") == 2)
    got = sorted((r.Line_Number, r.Industry) for r in t.read().collect())
    assert got == [(1, "IT"), (3, "Retail"), (4, "Finance")]
    assert [r.operation for r in t.history().orderBy("version").collect()] == ["CREATE", "WRITE", "UPDATE", "DELETE"]
    assert lines(t.read(version=1)) == [1, 2, 3, 4]


def test_delete_keeps_null_predicate_rows(spark, tmp):
    t = VersionedTable(spark, tmp)
    t.create(edu(spark, [row(1, rank=2), row(2, rank=None), row(3, rank=3)]))
    t.delete("dense_rank = 2")
    assert lines(t.read()) == [2, 3]


def test_upsert(spark, tmp):
    t = VersionedTable(spark, tmp)
    t.create(edu(spark, [row(100, employed=4000, unemployed=400), row(101, employed=6000, unemployed=1000)]))
    src = edu(spark, [row(100, employed=4500, unemployed=500), row(101, employed=6500, unemployed=1500), row(103, employed=5500, unemployed=500)])
    t.upsert(src, ["Line_Number"])
    got = sorted((r.Line_Number, r.Employed, r.Unemployed) for r in t.read().collect())
    assert got == [(100, 4500, 500), (101, 6500, 1500), (103, 5500, 500)]
    # idempotent: the same upsert again changes nothing
    t.upsert(src, ["Line_Number"])
    assert sorted((r.Line_Number, r.Employed) for r in t.read().collect()) == [(100, 4500), (101, 6500), (103, 5500)]


def test_upsert_null_overwrites_and_null_key_inserts(spark, tmp):
    t = VersionedTable(spark, tmp)
    t.create(edu(spark, [row(1, industry="IT")]))
    t.upsert(edu(spark, [row(1, industry=None), row(None, industry="New")]), ["Line_Number"])
    got = sorted(((r.Line_Number or -1), r.Industry) for r in t.read().collect())
    assert got == [(-1, "New"), (1, None)]


def test_ambiguous_upsert_writes_nothing(spark, tmp):
    t = VersionedTable(spark, tmp)
    t.create(edu(spark, [row(1)]))
    with pytest.raises(ValueError, match="ambiguous"):
        t.upsert(edu(spark, [row(1, employed=1), row(1, employed=2)]), ["Line_Number"])
    assert t.current_version() == 0
    # repeated keys that match nothing are both inserted
    t.upsert(edu(spark, [row(7), row(7)]), ["Line_Number"])
    assert lines(t.read()) == [1, 7, 7]


def test_one_ambiguous_key_among_many_repeats(spark, tmp):
    t = VersionedTable(spark, tmp)
    t.create(edu(spark, [row(7)]))
    keys = spark.range(5001).selectExpr("id + 7 AS Line_Number")
    source = keys.union(keys).selectExpr("Line_Number", "'PhD' AS Education_Level")
    with pytest.raises(ValueError, match="ambiguous"):
        t.upsert(source, ["Line_Number"])
    assert lines(t.read()) == [7]


def test_values_in_order_are_cast(spark, tmp):
    t = VersionedTable(spark, f"{tmp}/with a space")
    t.create(edu(spark, [row(1)]))
    t.append(spark.createDataFrame([(2, "PhD", 5, 6, "IT", "F", "2023-04-09", 1)]), by="position")
    assert t.read().filter("Line_Number = 2").first().Date_Inserted == date(2023, 4, 9)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        t.append(spark.createDataFrame([(3, "PhD", 5, 6, "IT", "F", "soon", 1)]), by="position")
    assert lines(VersionedTable(spark, f"{tmp}/with a space").read()) == [1, 2]


def test_expired_version_is_not_restored(spark, tmp):
    t = VersionedTable(spark, tmp)
    t.create(edu(spark, [row(1)]))
    t.overwrite(edu(spark, [row(2)]))
    t.expire(0, force=True)
    with pytest.raises(ValueError, match="expired"):
        t.restore(0)
    assert lines(t.read()) == [2]


def test_compaction_leaves_large_files(spark, tmp):
    t = VersionedTable(spark, tmp)
    t.create(edu(spark, [row(i) for i in range(50)]).coalesce(1))
    for line in (100, 101):
        t.append(edu(spark, [row(line)]).coalesce(1))
    first = t.entry(0).folders[0]
    size = t.files(0).first()["size"]
    t.compact(target_bytes=int(size * 1.05))
    t.compact(target_bytes=int(size * 1.05))
    before, after = t.entry(3).folders, t.entry(4).folders
    assert len(t.read().collect()) == 52 and before == after
    assert first in t.entry(3).folders or size < 2 * t.files(1).agg(F.min("size")).first()[0]


def test_time_travel_and_restore(spark, tmp):
    t = VersionedTable(spark, tmp)
    t.create(edu(spark, [row(1)]), committed_at=datetime(2024, 1, 1, tzinfo=timezone.utc))
    t.append(edu(spark, [row(10 + i, level=lvl, industry="Networking") for i, lvl in enumerate(["PhD", "Master", "Diploma", "Bachelor"])]), committed_at=datetime(2024, 1, 2, tzinfo=timezone.utc))
    t.update("Industry = 'Networking'", {"Education_Level": "'PhD'"}, committed_at=datetime(2024, 1, 3, tzinfo=timezone.utc))
    t.restore(1, committed_at=datetime(2024, 1, 4, tzinfo=timezone.utc))

    def levels(df):
        return df.filter("Industry = 'Networking'").select("Education_Level").distinct().count()

    assert (levels(t.read(version=1)), levels(t.read(version=2)), levels(t.read())) == (4, 1, 4)
    assert t.version_at("2024-01-02") == 1  # a bare date means midnight UTC
    assert t.version_at("2024-01-02 12:00:00") == 1
    with pytest.raises(ValueError):
        t.read(timestamp="2023-12-31")
    assert t.history().orderBy("version").collect()[-1].operation == "RESTORE"


def test_compaction(spark, tmp):
    t = VersionedTable(spark, tmp)
    t.create(edu(spark, []))
    for line in (100, 101, 102):
        t.append(edu(spark, [row(line)]))
    t.delete("Line_Number = 101")
    t.update("Line_Number = 102", {"Line_Number": F.lit(99)})
    before = t.files().count()
    t.compact(target_bytes=1 << 30)
    assert lines(t.read()) == [99, 100]
    assert t.files().count() == 1 < before
    assert lines(t.read(version=4)) == [100, 102]
    assert t.history().orderBy("version").collect()[-1].operation == "OPTIMIZE"


def test_retention(spark, tmp):
    t = VersionedTable(spark, tmp)
    t.create(edu(spark, [row(1)]))
    for line in (2, 3, 4, 5):
        t.append(edu(spark, [row(line)]))
    t.update("Line_Number = 5", {"Employed": "0"})
    t.delete("Line_Number = 1")
    assert t.expire(dry_run=True).count() == 0  # everything superseded recently
    with pytest.raises(ValueError, match="minimum"):
        t.expire(5, dry_run=True)
    current = {r.path for r in t.files().collect()}
    removed = t.expire(0, force=True)
    assert removed.count() > 0
    assert {r.path for r in t.files().collect()} == current
    assert lines(t.read()) == [2, 3, 4, 5]
    remaining = {p for p in glob.glob(f"{tmp}/data/*/*.parquet")}
    assert len(remaining) == len(current)
    later = datetime.now(timezone.utc) + timedelta(days=30)
    assert t.expire(now=later, dry_run=True).count() == 0


def test_schema_rules_on_append(spark, tmp):
    t = VersionedTable(spark, tmp)
    t.create(edu(spark, [row(1)]))
    wider = edu(spark, [row(2)]).withColumn("Max_Salary_USD", F.lit(10))
    with pytest.raises(SchemaMismatch):
        t.append(wider)
    as_text = edu(spark, [row(3)]).select(*[F.col(c).cast("string") for c in EDUCATION_SCHEMA.fieldNames()])
    with pytest.raises(SchemaMismatch):
        t.append(as_text)
    assert t.current_version() == 0
    t.append(edu(spark, [row(4)]).select(*EDUCATION_SCHEMA.fieldNames()[:6]))
    got = {r.Line_Number: r.dense_rank for r in t.read().collect()}
    assert got == {1: 1, 4: None}
    with pytest.raises(SchemaMismatch):
        t.append(as_text, merge_schema=True)
    t.append(wider, merge_schema=True)
    cur = t.read()
    assert cur.columns[-1] == "Max_Salary_USD"
    assert sorted((r.Line_Number, r.Max_Salary_USD) for r in cur.collect()) == [(1, None), (2, 10), (4, None)]
    t.overwrite(edu(spark, [row(9)]).withColumnRenamed("Line_Number", "LNo"), replace_schema=True)
    assert t.read().columns[0] == "LNo"
    assert t.read(version=1).columns[0] == "Line_Number"


def test_adopt_without_rewrite(spark, tmp):
    plain = f"{tmp}/plain"
    edu(spark, [row(1), row(2)]).write.parquet(plain)
    files = sorted(glob.glob(f"{plain}/*.parquet"))
    t = VersionedTable(spark, f"{tmp}/table")
    t.adopt(plain)
    assert lines(t.read()) == [1, 2]
    assert sorted(glob.glob(f"{plain}/*.parquet")) == files
    assert [r.operation for r in t.history().collect()] == ["CONVERT"]
    # retention never removes a folder the table did not write
    t.overwrite(edu(spark, [row(3)]))
    t.expire(0, force=True)
    assert sorted(glob.glob(f"{plain}/*.parquet")) == files
