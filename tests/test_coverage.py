"""Coverage of the price check and undercut streaks, against runs of single days and on made-up rows."""

import datetime as dt
import json
from decimal import Decimal
from functools import reduce

from pyspark.sql import functions as F

from pricelens.jobs import price_check as jobs
from pricelens.jobs.common import Tables, fetch_days
from pricelens.plans import coverage
from pricelens.plans import price_check as pc
from pricelens.sources.search import search_listings, search_outcomes


def single_days(t):
    """(day, product, stage, price cut) of each stage's rows when every day is run alone."""
    parts = []
    for day in fetch_days(t.search_responses):
        today = F.to_date("fetched_at") == F.lit(day)
        matches = pc.price_matches(search_listings(t.search_responses.filter(today)), t.costs, t.products, t.priority, day)
        shortlist = pc.recheck_shortlist(matches)
        offers = pc.stock_offers(t.detail_responses.filter(today), shortlist)
        report = pc.undercut_report(offers, t.products)
        for name, rows in (("matched", matches), ("shortlisted", shortlist), ("offered", offers), ("reported", report)):
            cut = F.col("price_cut") if name == "reported" else F.lit(None).cast("double")
            parts.append(rows.select(F.lit(day).alias("day"), "product_id", F.lit(name).alias("stage"), cut.alias("cut")).distinct())
    return reduce(lambda a, b: a.unionByName(b), parts).collect()


def test_equal_to_runs_of_single_days(spark, data_root):
    root = f"{data_root}/sf0.01"
    t = Tables(spark, root)
    rows = single_days(t)
    reached, cuts = {}, {}
    for day, product, stage, cut in rows:
        at = coverage.STAGES.index(stage)
        reached[day, product] = max(at, reached.get((day, product), 0))
        if cut is not None:
            cuts[day, product] = max(cut, cuts.get((day, product), 0))
    found = {(r.snapshot_day, r.product_id): r.stage for r in jobs.price_check_coverage(spark, root).collect()}
    due = {(day, r.product_id) for day in fetch_days(t.search_responses)
           for r in pc.keyword_selection(t.products, t.priority, day).select("product_id").collect()}
    assert set(found) == due
    for key, stage in found.items():
        at = reached.get(key, 0)
        assert coverage.STAGES.index(stage) == at if at else coverage.STAGES.index(stage) < 5

    days = sorted(r[0] for r in search_listings(t.search_responses).select("snapshot_day").distinct().collect())
    want = []
    for product in {p for _, p in cuts}:
        run = []
        for day in [*days, None]:
            if day and (day, product) in cuts:
                run.append(day)
            elif run:
                want.append((product, run[0], run[-1], len(run), max(cuts[d, product] for d in run), run[-1] == days[-1]))
                run = []
    assert sorted(tuple(r) for r in jobs.undercut_streaks(spark, root).collect()) == sorted(want)


def hit(name="Merek teh 250 ml", price="Rp5.000", url="https://x.example/shop/key?src=1"):
    return {"id": "1", "name": name, "price": price, "url": url, "shop": {"city": "Depok"}}


def search_body(products=(), related=()):
    return json.dumps({"data": {"ace_search_product_v4": {"data": {
        "products": list(products), "related": {"otherRelated": [{"keyword": "teh", "product": list(related)}]}}}}})


def detail_body(price, stock):
    data = [{"name": "Merek teh", "price": {"value": price}, "stock": {"value": stock}}]
    return json.dumps({"data": {"pdpGetLayout": {"components": [{"name": "product_content", "data": data}]}}})


# Landed bodies made up for the test, one product for each stage; the rejected one is cut short on purpose.
SEARCHES = {
    "rejected": ['{"data": {"ace'],
    "no_listings": [search_body(), '{"data": {"ace'],
    "related": [search_body(related=[hit(price="Rp90.000")]), search_body()],
    "found": [search_body([hit(price="Rp90.000")]), search_body(related=[hit(price="Rp90.000")])],
    "matched": [search_body([hit(price="Rp9.900")])],
    "shortlisted": [search_body([hit(url="https://x.example/shop/none?a=1")])],
    "offered": [search_body([hit(url="https://x.example/shop/few?a=1")])],
    "reported": [search_body([hit()]), search_body()],
}


def tables(spark, days, reported_on):
    at = [dt.datetime.combine(day, dt.time(8)) for day in days]
    names = ["not_searched", *SEARCHES]
    products = spark.createDataFrame([(i, "Merek Teh 250 ml", "Merek", "Teh", "SOURCE") for i in range(9)],
                                     "product_id long, product_name string, brand_name string, l1_category_name string, source_status string")
    priority = spark.createDataFrame([(i, dt.date(2026, 11, 1), tag) for i in range(9) for tag in "AB"], "product_id long, month_year date, pareto_tag string")
    costs = spark.createDataFrame([(i, day, Decimal(10_000)) for i in range(9) for day in days], "product_id long, date_key date, cogs decimal(18,2)")
    landed = "run_id string, fetched_at timestamp_ntz, landed_at timestamp_ntz, body string"
    searches = [(names.index(name), "merek teh 250 ml", "r", ts, ts, body) for ts in at for name, bodies in SEARCHES.items() for body in bodies * 2]
    details = [("https://x.example/shop/key?src=1", "r", ts, ts, detail_body(5000 + 100 * i, "60")) for i, ts in enumerate(at) if ts.date() in reported_on]
    details += [("https://x.example/shop/few?a=1", "r", ts, ts, detail_body(5000, "50")) for ts in at]
    return (spark.createDataFrame(searches, "product_id long, keyword string, " + landed),
            spark.createDataFrame(details, "url string, " + landed), costs, products, priority)


def test_one_product_for_each_stage(spark):
    day = dt.date(2026, 11, 26)
    searches, *others = tables(spark, [day], [day])
    found = coverage.price_check_coverage(search_outcomes(searches), *others).collect()
    assert sorted((r.product_id, r.stage) for r in found) == list(enumerate(coverage.STAGES))


def test_days_without_searches_keep_a_streak_and_days_without_a_report_end_it(spark):
    days = [dt.date(2026, 11, d) for d in (2, 5, 9, 12, 26)]
    searches, *others = tables(spark, days, [days[0], days[1], days[3], days[4]])
    found = coverage.undercut_streaks(search_listings(searches), *others).collect()
    assert sorted(tuple(r) for r in found) == [(8, days[0], days[1], 2, 0.5, False), (8, days[3], days[4], 2, 0.47, True)]
