"""Current prices and version histories merged run by run, against computing them at once, on made-up rows."""

import datetime as dt
import itertools
import random

import pytest
from pricelens.plans import shop_history
from pricelens.sinks.tables import read_current

SCHEMA = "source string, competitor_id string, product string, category string, sale_price long, normal_price long, discount int, date timestamp_ntz"


def snapshot_runs(seed=1):
    """Rows of four days; some days have two runs, and some rows no price, shop or id."""
    pick = random.Random(seed)
    rows = [[] for _ in range(4)]
    for day, hour, item in itertools.product(range(4), (8, 15), range(25)):
        if pick.random() < 0.7:
            price = pick.choice([100, 100, 200, None])
            rows[day].append(("shop" if item else None, str(item) if item != 1 else None, pick.choice(["a", "a", "b"]), pick.choice(["x", None]),
                              price, 300, 5, dt.datetime(2026, 11, 2 + day, hour)))
    return rows


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def runs(spark):
    return [spark.createDataFrame(rows, SCHEMA) for rows in snapshot_runs()]


def test_a_run_rewrites_only_its_buckets(spark, runs, tmp_path):
    path = str(tmp_path / "t")
    shop_history.merge_prices(runs[0], path)
    before = set(read_current(spark, path).inputFiles())
    shop_history.merge_prices(runs[1].filter("competitor_id = '7'"), path)
    after = set(read_current(spark, path).inputFiles())
    assert len(before - after) <= 1 and len(after - before) <= 1 and len(before) > 5
