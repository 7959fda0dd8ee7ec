"""Loading education lines with differing headers (all values are made up for the tests)."""

import uuid
from datetime import date, datetime

from strataflow.operators.named import NamedTable
from strataflow.plans.education_load import load_education
from strataflow.schemas import EDUCATION_SCHEMA

BASE = "Education_Level,Line_Number,Employed,Unemployed,Industry,Gender,Date_Inserted,dense_rank"


def target(spark, tmp):
    schema = f"load_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{tmp}/{schema}'")
    return NamedTable(spark, f"{schema}.education", f"{tmp}/versions")


def test_lines_change_only_the_columns_they_have(spark, tmp):
    t = target(spark, tmp)
    old = [(1, "PhD", 10, 1, "Mining", "F", date(2020, 1, 2), 3), (2, "BSc", 20, 2, "Trade", "M", date(2020, 1, 3), 4)]
    t.save(spark.createDataFrame(old, EDUCATION_SCHEMA), "CREATE")
    files = {
        # the later file comes first in the table, and its narrow header leaves two columns alone
        ("z.csv", 5): ["Education_Level,LNo,Employed,Unemployed,Industry,Gender", " MSc ,1,,7,\"Arts, Crafts\",F", "", "BSc,3,1,1,Law,X"],
        ("b.csv", 4): [BASE + ",Max_Salary_USD", "PhD,1, 11 ,5,Law,F,2021-02-03,2,900\r", "PhD,1,12,6,Law,F,2021-02-04,1,\r"],
        ("bad.csv", 6): [
            BASE, "too,2,few", "PhD,x,1,1,a,F,2020-01-01,1", "PhD,,1,1,a,F,2020-01-01,1", "PhD,2,1.5,1,a,F,2020-01-01,1",
            "PhD,2,1,1,a,F,01/02/2020,1", "PhD,2,1,1,a,F,2020-1-1,1", f"{'x' * 51},2,1,1,a,F,2020-01-01,1", "PhD,2,1,1,a,unspecified,2020-01-01,1",
        ],
    }
    lines = [(f, i, line, datetime(2024, 1, day)) for (f, day), rows in files.items() for i, line in enumerate(rows, 1)]
    load_education(spark, t, spark.createDataFrame(lines, "file_name string, line_no int, line string, arrived_at timestamp"))
    got = {r.Line_Number: tuple(r)[1:] for r in t.read().collect()}
    assert got == {
        1: (" MSc ", None, 7, "Arts, Crafts", "F", date(2021, 2, 4), 1, None),
        2: ("BSc", 20, 2, "Trade", "M", date(2020, 1, 3), 4, None),
        3: ("BSc", 1, 1, "Law", "X", None, None, None),
    }
    assert t.read().columns[-1] == "Max_Salary_USD"
    bad = spark.table(f"{t.name}_quarantine").orderBy("line_no").collect()
    assert [(r.file_name, r.line_no) for r in bad] == [("bad.csv", i) for i in range(2, 10)]
    assert [r.fault for r in bad] == ["field count", "value", "no key", "value", "value", "value", "text length", "text length"]
    assert [(r.version, r.operation) for r in t.history().collect()] == [(0, "CREATE"), (1, "LOAD")]
    assert sorted(map(tuple, t.read(0).collect())) == old


def test_a_stop_before_the_switch_keeps_the_current_rows(spark, tmp, monkeypatch):
    t = target(spark, tmp)
    t.save(spark.range(3), "CREATE")
    with monkeypatch.context() as patch:
        patch.setattr(type(t.spark), "sql", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        try:
            t.save(spark.range(9), "LOAD")
        except RuntimeError:
            pass
    assert t.read().count() == 3
    assert t.save(spark.range(5), "LOAD") == 2 and t.read().count() == 5
