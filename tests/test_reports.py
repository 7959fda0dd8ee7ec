"""Reports agree with their reference SQL on the small and the odd tables."""

import os

import pytest

from helpers import bag, duck_rows
from strataflow.plans import reports

NAMES = ["road_network_summary", "electric_uptake", "busiest_sites", "traffic_network_profile", "like_for_like_growth", "site_register"]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_dir, name):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_dir, folder)
        if os.path.isdir(base):
            got = getattr(reports, name)(spark, base).collect()
            assert got and bag(got) == bag(duck_rows(base, getattr(reports, f"{name.upper()}_SQL")))
