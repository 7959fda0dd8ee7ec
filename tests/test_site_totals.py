"""Site totals do not depend on how files are grouped into loads, on stops or on repeated loads."""

import os

import pytest

from helpers import bag, duck_rows
from strataflow.plans import site_totals, table
from strataflow.plans.site_totals import SITE_YEAR_TOTALS_SQL, SiteTotals, site_year_totals


def test_matches_reference_sql(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_dir, folder)
        if os.path.isdir(base):
            got = site_year_totals(spark, base)
            assert got.count() and bag(got.collect()) == bag(duck_rows(base, SITE_YEAR_TOTALS_SQL))


def test_repeated_and_interrupted_loads(spark, data_dir, tmp, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    landed = table(spark, base, "traffic_counts")
    median = landed.selectExpr("percentile_approx(arrived_at, 0.5)").first()[0]
    early, late = landed.where(landed.arrived_at <= median), landed.where(landed.arrived_at > median)
    totals = SiteTotals(spark, tmp, landed.schema["arrived_at"].dataType.simpleString())
    totals.load(early, 0)
    with monkeypatch.context() as broken, pytest.raises(TypeError):  # stops after the new rows, before their totals
        broken.setattr(site_totals.F, "count", None)
        totals.load(late, 1)
    totals.load(late, 1)
    want = bag(duck_rows(base, SITE_YEAR_TOTALS_SQL))
    assert bag(totals.read().collect()) == want
    totals.load(early, 0)
    totals.load(late, 1)
    totals.load(landed, 2)  # nothing but known rows
    assert bag(totals.read().collect()) == want


def test_empty_landing(spark, data_dir, tmp):
    table(spark, os.path.join(data_dir, "sf0.001"), "traffic_counts").limit(0).write.parquet(f"{tmp}/traffic_counts.parquet")
    assert site_year_totals(spark, tmp).count() == 0
