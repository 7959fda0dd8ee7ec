"""The documents, labels and credentials here are made up for these tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"
ITEM = "who was the first of all to cross the wide northern sea alone"


def sentence(rng):
    return " ".join("".join(rng.choices(["la", "ro", "mi", "ten", "sol", "ka"], k=3)) for _ in range(12)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    rows = [(i, " ".join(sentence(rng) for _ in range(8))) for i in range(300)]
    marks = [(i, 1, 0) for i, _ in rows[:150]]
    bad = [(1000 + i, sentence(rng).upper().replace(" ", "!! ") * 3) for i in range(100)]
    marks += [(i, 0, 0) for i, _ in bad[:80]]
    extra = [(2000, rows[0][1]), (2001, rows[1][1] + " end"), (2002, f"{rows[2][1][::-1]} {ITEM}. {sentence(rng)}"), (2003, ITEM)]
    extra += [(2004, f"{sentence(rng)} password=a1b2c3d4e5 {sentence(rng)}"), (2005, None), (2006, ""), (None, sentence(rng)), (5, rows[5][1])]
    path = str(tmp_path_factory.mktemp("corpus"))
    full = [(i, t, None, "s", None if t is None else len(t), "x") for i, t in rows + bad + extra]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    good = set(range(300))
    assert good | {2000, 2001, 2002} <= kept["quality"].keys() and not kept["quality"].keys() & set(range(1000, 1100))
    assert good <= kept["near_duplicates"].keys() and not kept["near_duplicates"].keys() & {2000, 2001}
    assert ITEM not in kept["benchmarks"][2002].text and 2003 not in kept["benchmarks"]
    assert kept["benchmarks"][2002].n_chars == len(kept["benchmarks"][2002].text)
    assert "[secret]" in kept["secrets"][2004].text and None in kept["secrets"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == kept["secrets"].keys()


def test_near_duplicates_are_judged_by_row(spark):
    rng = random.Random(10)
    a, b, c, d = (" ".join(sentence(rng) for _ in range(8)) for _ in range(4))
    rows = [(1, a), (2, b), (3, a), (3, c), (3, c), (None, b), (None, d), (None, d), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, None, "s", 0, "x") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(1, a), (2, b), (3, c), (None, d), (4, None)], key=str)


def test_runs_on_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
    assert docs.count() == 0


def test_whole_run(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() > 300
