"""The incremental search load survives a stop inside a batch; the responses
below are made up for the test."""

import datetime as dt
import json
import os
import tempfile

from pricelens.plans.incremental import (incremental_search_load, plan_and_write_batch, read_loaded_listings,
                                         read_state)
from pricelens.sources.search import search_listings


def body(listing_id):
    return json.dumps({"data": {"ace_search_product_v4": {"data": {"products": [
        {"id": listing_id, "name": f"Susu {listing_id}", "price": "Rp1.000", "shop": {"city": "Depok"}}]}}}})


def test_stop_inside_a_batch_then_resume(spark):
    t0 = dt.datetime(2026, 11, 2, 8, 0)
    rows = [
        (1, "susu", "r1", t0, t0 + dt.timedelta(minutes=5), body("a")),
        (1, "susu", "r1", t0, t0 + dt.timedelta(minutes=5), body("a")),              # exact copy
        (2, "teh", "r1", t0, t0 + dt.timedelta(days=1, hours=2), body("b")),
        (3, "kopi", "r2", t0 - dt.timedelta(days=2), t0 + dt.timedelta(days=2), body("c")),  # landed late
        (4, "gula", "r2", t0 + dt.timedelta(days=3), t0 + dt.timedelta(days=3), "<html>"),    # broken body
        (5, "beras", "r3", t0 + dt.timedelta(days=4), t0 + dt.timedelta(days=4, hours=1), body("d")),
    ]
    responses = spark.createDataFrame(
        rows, "product_id long, keyword string, run_id string, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
              "body string")
    root = tempfile.mkdtemp(prefix="incremental-", dir=os.environ.get("TMPDIR", "/tmp"))
    assert incremental_search_load(spark, responses, root, max_batches=1) == 1
    newest = max(r[4] for r in rows)
    plan_and_write_batch(spark, responses, root, newest)
    done, planned = read_state(spark, root)
    assert planned > done
    incremental_search_load(spark, responses, root)
    cols = ["product_id", "listing_id", "fetched_at", "snapshot_day"]
    got = sorted(tuple(r) for r in read_loaded_listings(spark, root).select(*cols).collect())
    want = sorted(tuple(r) for r in search_listings(responses).select(*cols).collect())
    assert got == want
    assert len(got) == 5
    late = [r for r in got if r[1] == "c"][0]
    assert late[3] == (t0 - dt.timedelta(days=2)).date()
    rejects = spark.read.parquet(os.path.join(root, "search_rejects")).collect()
    assert [r["reason"] for r in rejects] == ["not_json"]
