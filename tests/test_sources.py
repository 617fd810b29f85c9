"""Parsing of landed responses; the bodies below are made up for the tests."""

import datetime as dt
import json
from pricelens.sources.ingest import response_ingest
from pricelens.sources.search import search_listings
from pricelens.sources.shops import shop_pages, shop_showcases

TS = dt.datetime(2026, 11, 26, 8, 0, 0)


def search_body(products=None, related=None):
    return json.dumps({"data": {"ace_search_product_v4": {"data": {"products": products or [],
                                                                    "related": {"otherRelated": related or []}}}}})


def responses(spark, bodies):
    rows = [(1000 + i, "susu coklat", "r1", TS, TS, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "product_id long, keyword string, run_id string, fetched_at timestamp_ntz, "
              "landed_at timestamp_ntz, body string")


def test_ingest_reasons(spark):
    bodies = [None, "   ", "<html>oops</html>", '{"data":{"ace', '{"errors":[{"message":"x"}],"data":null}',
              search_body([{"id": "1", "name": "a"}]), "[1, 2]"]
    got = [(r["ok"], r["reason"]) for r in response_ingest(responses(spark, bodies), "search_responses")
           .orderBy("request_key").collect()]
    assert got == [(False, "null_body"), (False, "empty"), (False, "not_json"), (False, "not_json"),
                   (False, "no_data"), (True, None), (False, "not_json")]


def test_direct_or_fallback_never_both(spark):
    direct = search_body([{"id": "1", "name": "A", "price": "Rp1.000", "countReview": 5,
                           "shop": {"city": "Depok", "name": "S", "isOfficial": True}}],
                         [{"keyword": "kw", "product": [{"id": "9", "name": "Z"}]}])
    fallback = search_body([], [{"keyword": "teh", "product": [{"id": "2", "name": "B", "countReview": "7"},
                                                               {"id": "3", "name": "C"}]},
                                {"keyword": "kopi", "product": [{"id": "4", "name": "D", "shop": None}]}])
    rows = search_listings(responses(spark, [direct, fallback, direct])).orderBy("product_id", "listing_id").collect()
    assert [(r["product_id"], r["listing_id"], r["search_type"]) for r in rows] == [
        (1000, "1", "found"),
        (1001, "2", "not found using new keyword: teh"),
        (1001, "3", "not found using new keyword: teh"),
        (1001, "4", "not found using new keyword: kopi"),
        (1002, "1", "found"),
    ]
    assert rows[0]["review_count"] == 5 and rows[0]["is_official"] is True and rows[0]["city"] == "Depok"
    assert rows[1]["review_count"] == 7 and rows[1]["original_price"] is None and rows[1]["discount_pct"] is None
    assert rows[3]["city"] is None
    assert rows[0]["snapshot_day"] == TS.date()


def detail_body(components):
    return json.dumps({"data": {"pdpGetLayout": {"components": components}}})


def content(name, price, stock):
    return {"name": "product_content", "data": [{"name": name, "price": {"value": price}, "stock": {"value": stock}}]}


def variants(*children, entries=1):
    data = [{"children": [{"productName": n, "price": p, "stock": {"stock": s}} for n, p, s in children]}]
    return {"name": "new_variant_options", "data": data * entries}


def details(spark, bodies):
    rows = [(f"https://shop.example/t/p{i}?x=1", "d1", TS, TS, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "url string, run_id string, fetched_at timestamp_ntz, landed_at timestamp_ntz, body string")


def page_body(items, next_link):
    return json.dumps({"data": {"GetShopProduct": {"links": {"next": next_link}, "data": items}}})


def test_showcases_and_last_page(spark):
    sc = spark.createDataFrame([
        ("1", "run1", TS, TS, json.dumps({"data": {"shopShowcasesByShopID": {"result": [
            {"id": "11", "title": "Susu", "type": 1}, {"id": "0", "title": "Semua", "type": 2}]}}})),
        ("2", "run2", TS, TS, json.dumps({"data": {"shopShowcasesByShopID": {"result": [
            {"id": "0", "title": "Semua", "type": 2}]}}})),
    ], "shop_id string, run_id string, fetched_at timestamp_ntz, landed_at timestamp_ntz, body string")
    chosen = sorted((r["shop_id"], r["showcase_id"], r["title"]) for r in shop_showcases(sc).collect())
    assert chosen == [("1", "11", "Susu"), ("2", "etalase", None)]

    def item(i):
        return {"product_id": str(i), "name": f"n{i}", "price": {"text_idr": "Rp1.000"},
                "stats": {"reviewCount": 1, "rating": 5}, "label_groups": [{"title": "7 terjual"}]}
    pages = spark.createDataFrame([
        ("1", "11", 1, "run1", TS, TS, page_body([item(1)], "2")),
        ("1", "11", 2, "run1", TS, TS, page_body([item(2)], "")),
        ("1", "11", 3, "run1", TS, TS, page_body([item(3)], "")),
        ("1", "99", 1, "run1", TS, TS, page_body([item(4)], "")),
        ("2", "etalase", 1, "run2", TS, TS, page_body([item(5)], "2")),
        ("2", "etalase", 2, "run2", TS, TS, "not json"),
    ], "shop_id string, showcase_id string, page int, run_id string, fetched_at timestamp_ntz, "
       "landed_at timestamp_ntz, body string")
    got = sorted((r["shop_id"], r["product_id"], r["category"], r["labels"]) for r in shop_pages(sc, pages).collect())
    assert got == [("1", "1", "Susu", ["7 terjual"]), ("1", "2", "Susu", ["7 terjual"]),
                   ("2", "5", None, ["7 terjual"])]
