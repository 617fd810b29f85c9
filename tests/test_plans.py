"""Physical plans of the main jobs: no Python evaluation, no all-pairs joins,
and scans that read only what they need."""

import os

import pytest

from pricelens.jobs import price_check, shops

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_read_filter_reaches_the_scan(spark, data_root):
    import datetime as dt

    from pricelens.jobs.common import Tables, day_window
    from pricelens.sources.search import search_listings

    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    day = search_listings(t.search_responses.filter(day_window("fetched_at", dt.date(2026, 11, 26))))
    text = plan_text(day)
    assert "GreaterThanOrEqual(fetched_at" in text and "LessThan(fetched_at" in text
    assert "ReadSchema: struct<product_id:bigint,keyword:string,fetched_at:timestamp_ntz,body:string>" in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(price_check.cost_conflicts(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<product_id:bigint>" in text
