"""Names are cut into trigrams once per row, however many columns use their similarity."""

import datetime as dt
import json

from pricelens.jobs.price_check import score_pairs


def times_cut(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("(.{3})")


def test_score_pairs(spark, tmp_path):
    at = dt.datetime(2026, 11, 2, 9)
    # A response made up for this test.
    body = json.dumps({"data": {"ace_search_product_v4": {"data": {"products": [{"id": "1", "name": "Susu Cokelat"}]}}}})
    spark.createDataFrame([(1, "susu coklat", "r", at, at, body)],
                          "product_id long, keyword string, run_id string, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
                          "body string").write.parquet(str(tmp_path / "search_responses.parquet"))
    found = score_pairs(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [("susu coklat", "susu cokelat", 66)]
    assert times_cut(found) == 2
