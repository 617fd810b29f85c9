"""Thresholds and joins of the price check on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricelens.operators.filters import in_stock, recheck_filter, region_filter
from pricelens.operators.joins import below_cost, priority_tags, resolve_brands
from pricelens.operators.snapshots import current_costs, latest_snapshot
from pricelens.plans.price_check import price_cut, recheck_shortlist, undercut_report

DAY = dt.date(2026, 11, 26)


def test_recheck_thresholds(spark):
    df = spark.createDataFrame([(0.10, 80), (0.20, 50), (0.11, 51), (None, 90)], "price_gap double, similarity int")
    assert [tuple(r) for r in recheck_filter(df).collect()] == [(0.11, 51)]


def test_in_stock(spark):
    df = spark.createDataFrame([("50",), ("51",), ("habis",), ("",), (None,), ("99999999999999999999",)],
                               "stock string")
    assert [r["stock"] for r in in_stock(df).collect()] == ["51", "99999999999999999999"]


def test_price_cut_exact(spark):
    df = spark.createDataFrame([(Decimal("10000.00"), 9660), (Decimal("10000.00"), 9640), (Decimal("0.00"), 1),
                                (Decimal("10000.00"), 9850)], "cogs decimal(18,2), price long")
    got = [r["c"] for r in df.select(price_cut(F.col("cogs"), F.col("price")).alias("c")).collect()]
    assert got == [0.03, 0.04, None, 0.02]


def test_region_filter(spark):
    df = spark.createDataFrame([("Depok",), ("depok",), ("Bekasi ",), ("",), (None,), ("Kab. Bekasi",)], "city string")
    assert [r["city"] for r in region_filter(df).collect()] == ["Depok", "", "Kab. Bekasi"]


def test_resolve_brands(spark):
    pairs = spark.createDataFrame([(1, "ab susu"), (2, "mievana kopi"), (3, "ab"), (4, "kopi bubuk")],
                                  "product_id long, keyword string")
    products = spark.createDataFrame([(1, "xyz"), (2, "Mievana"), (3, None), (4, None)],
                                     "product_id long, brand_name string")
    got = {r["product_id"]: r["brand_name"] for r in resolve_brands(pairs, products).collect()}
    assert got == {1: "susu", 2: "mievana", 3: None, 4: "kopi"}


def test_below_cost_rounds_cost(spark):
    listings = spark.createDataFrame([(1, "a", 100), (1, "b", 101), (2, "c", 5)],
                                     "product_id long, listing_id string, price long")
    costs = spark.createDataFrame([(1, DAY, Decimal("100.50")), (1, DAY, Decimal("100.50")),
                                   (2, DAY, None), (1, dt.date(2026, 11, 23), Decimal("999.00"))],
                                  "product_id long, date_key date, cogs decimal(18,2)")
    assert current_costs(costs, DAY).count() == 2
    got = sorted(r["listing_id"] for r in below_cost(listings, costs, DAY).collect())
    assert got == ["a"]


def test_priority_tags_multiply(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "product_id long, listing_id string")
    pr = spark.createDataFrame([(1, dt.date(2026, 11, 1), "A"), (1, dt.date(2026, 11, 1), "B"),
                                (2, dt.date(2026, 11, 15), "C")], "product_id long, month_year date, pareto_tag string")
    got = sorted((r["listing_id"], r["pareto_tag"]) for r in priority_tags(rows, pr, DAY).collect())
    assert got == [("a", "A"), ("a", "B"), ("b", None)]


def test_latest_snapshot_keeps_whole_day(spark):
    df = spark.createDataFrame([(1, DAY), (2, DAY), (2, DAY), (3, dt.date(2026, 11, 23))],
                               "k long, snapshot_day date")
    assert sorted(r["k"] for r in latest_snapshot(df).collect()) == [1, 2, 2]


def test_shortlist_drops_urls_without_query(spark):
    m = spark.createDataFrame([
        (1, "https://shop.example/toko/susu-1?x=1", "kw", "Depok", "A", Decimal("1.00"), 0.5, 60),
        (1, "https://shop.example/toko/susu-2", "kw", "Depok", "A", Decimal("1.00"), 0.5, 60),
    ], "product_id long, url string, keyword string, city string, pareto_tag string, cogs decimal(18,2), "
       "price_gap double, similarity int")
    rows = recheck_shortlist(m).collect()
    assert [(r["shop_domain"], r["product_key"], r["ext_param"]) for r in rows] == [("toko", "susu-1", "x=1")]


def test_undercut_report(spark):
    ts = dt.datetime(2026, 11, 26, 9)
    offers = spark.createDataFrame([
        ("Susu Coklat", 9640, "51", 1, "Depok", "A", Decimal("10000.00"), "u1", ts, DAY),
        ("Susu Coklat", 9660, "51", 1, "Depok", "A", Decimal("10000.00"), "u2", ts, DAY),
        ("Susu Coklat", 5000, "50", 1, "Depok", "A", Decimal("10000.00"), "u3", ts, DAY),
        ("Susu Coklat", 5000, "99", 9, "Depok", "A", Decimal("10000.00"), "u4", ts, DAY),
        ("Susu Coklat", 5000, "99", 1, "Depok", "A", Decimal("10000.00"), "u5", ts, dt.date(2026, 11, 23)),
    ], "name string, price long, stock string, product_id long, city string, pareto_tag string, "
       "cogs decimal(18,2), url string, fetched_at timestamp_ntz, snapshot_day date")
    products = spark.createDataFrame([(1, "SUSU COKLAT")], "product_id long, product_name string")
    got = sorted((r["url"], r["price_cut"], r["product_name"], r["similarity"])
                 for r in undercut_report(offers, products).collect())
    assert got == [("u1", 0.04, "SUSU COKLAT", 99), ("u4", 0.5, None, None)]


def test_list_prices_defaults(spark):
    from pricelens.plans.shop_prices import list_prices

    df = spark.createDataFrame([("Rp9.000", "", None), ("Rp9.000", None, ""), ("Rp9.000", "Rp12.000", "25"),
                                ("Harga Spesial", "Rp12.000", "x")],
                               "price_text string, original_price_fmt string, discounted_percentage string")
    got = [(r["sale_price"], r["normal_price"], r["discount"]) for r in list_prices(df).collect()]
    assert got == [(9000, 9000, 0), (9000, 9000, 0), (9000, 12000, 25), (None, 12000, None)]


def test_brand_is_matched_literally(spark):
    from pricelens.operators.filters import brand_filter

    pairs = spark.createDataFrame([("Susu A.B Coklat", "a.b"), ("Susu AxB Coklat", "a.b"), ("Susu", None)],
                                  "name string, brand_name string")
    assert [r["name"] for r in brand_filter(pairs).collect()] == ["Susu A.B Coklat"]


def test_sizes_compare_numbers_only(spark):
    from pricelens.operators.filters import unit_match

    pairs = spark.createDataFrame([("minyak 1 kg", "Minyak 1 L"), ("gula 1 kg", "Gula 1000 g"),
                                   ("teh", "Teh")], "keyword string, name string")
    assert [r["keyword"] for r in unit_match(pairs).collect()] == ["minyak 1 kg"]


def test_cost_is_compared_with_pack_price(spark):
    from pricelens.plans.price_check import match_candidates

    listings = spark.createDataFrame([
        (1, "susu coklat 250 ml", "Susu Coklat 250 ml isi 2", "Rp15.000", "Depok", "u1", "l1", DAY, DAY,
         dt.date(2026, 11, 1)),
        (1, "susu coklat 250 ml", "Susu Coklat 250 ml isi 2", "Rp9.000", "Depok", "u2", "l2", DAY, DAY,
         dt.date(2026, 11, 1)),
    ], "product_id long, keyword string, name string, price string, city string, url string, listing_id string, "
       "snapshot_day date, cost_day date, tag_month date")
    costs = spark.createDataFrame([(1, DAY, Decimal("10000.00"))], "product_id long, cost_day date, cogs decimal(18,2)")
    products = spark.createDataFrame([(1, "Susu")], "product_id long, brand_name string")
    tags = spark.createDataFrame([], "product_id long, tag_month date, pareto_tag string")
    rows = match_candidates(listings, costs, products, tags).collect()
    assert [(r["url"], r["pack_count"], round(r["price_gap"], 4)) for r in rows] == [("u2", 2, 0.55)]
