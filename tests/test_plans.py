"""Every batch job with reference SQL agrees with it on the small and the odd tables."""

import os

import pytest

from helpers import assert_same_as_sql, bag, duck_rows
from strataflow.plans import deliveries, education, education_files, education_load, feeds, history, roads, tables, traffic

MODULES = [traffic, roads, education, education_files, feeds, tables, history, deliveries, education_load]
CASES = [
    (m, name[:-4].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and name.isupper() and hasattr(m, name[:-4].lower())
]


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_dir, module, name):
    for base in _folders(data_dir):
        got = getattr(module, name)(spark, base)
        assert_same_as_sql(got, base, getattr(module, f"{name.upper()}_SQL"), f"{name} at {base}")


def test_range_lookup_sorted_and_numeric(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    ids = [r.Record_ID for r in traffic.record_range_lookup(spark, base, "10", "900").collect()]
    assert ids == sorted(ids) and ids and min(ids) >= 10 and max(ids) <= 900
    assert traffic.record_range_lookup(spark, base, "9", "10").filter("Record_ID = 100").count() == 0


def test_join_many_to_many_counts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    got = traffic.join_traffic_roads(spark, base).count()
    want = duck_rows(base, "SELECT count(*) FROM traffic_counts t JOIN road_stats r ON t.Road_Category_ID = r.Road_Category_Id")[0][0]
    assert got == want


def test_salted_join_equals_broadcast(spark, data_dir):
    from strataflow.operators.joins import dimension_join, salted_join

    base = os.path.join(data_dir, "sf0.001")
    t = spark.read.parquet(f"{base}/traffic_counts.parquet").select("Record_ID", "Road_Category_ID")
    r = spark.read.parquet(f"{base}/road_stats.parquet").select("Road_ID", "Road_Category_Id")
    a = salted_join(t, r, [("Road_Category_ID", "Road_Category_Id")], salts=7).select("Record_ID", "Road_ID")
    b = dimension_join(t, r, [("Road_Category_ID", "Road_Category_Id")]).select("Record_ID", "Road_ID")
    assert bag(a.collect()) == bag(b.collect())


def test_table_history_rows(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    hist = education.table_history(spark, base).collect()
    assert [r.version for r in hist] == list(range(13))
    ops = {"insert": "WRITE", "update": "UPDATE", "delete": "DELETE", "upsert": "MERGE"}
    want = duck_rows(base, "SELECT version, any_value(op), count(*) FROM education_changes GROUP BY 1 ORDER BY 1")
    assert [(r.version, r.operation, r.source_rows) for r in hist[1:]] == [(v, ops[o], n) for v, o, n in want]
    assert hist[0].operation == "CREATE"


def test_file_changes_of_a_delete(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    t = education.build_history(spark, base, upto=3)
    changes = {r.change for r in t.file_changes(3).collect()}
    assert "add" in changes and "remove" in changes


def test_rescue_and_csv_readers_keep_every_line(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    n = duck_rows(base, "SELECT count(*) FROM landing_lines WHERE feed = 'education' AND line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''")[0][0]
    assert feeds.scan_csv_typed(spark, base).count() == n
    strings = feeds.scan_csv_strings(spark, base)
    assert all(t == "string" for c, t in strings.dtypes if c not in ("file_name", "line_no"))
