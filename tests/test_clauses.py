"""Single clauses of loads and reports on made-up rows."""

import datetime as dt
import json

from pricelens.operators.joins import resolve_brands
from pricelens.plans.shop_prices import shop_price_rows

AT = dt.datetime(2026, 11, 2, 8, 0, 0, 1)
SHOP = "shop_id string, run_id string, fetched_at timestamp_ntz, landed_at timestamp_ntz, body string"
PAGE = "shop_id string, showcase_id string, page int, run_id string, fetched_at timestamp_ntz, landed_at timestamp_ntz, body string"


def test_words_stay_as_the_keyword_writes_them(spark):
    pairs = spark.createDataFrame([(1, "NusaMilk Susu"), (2, "Ab Susu"), (3, "Teh")], "product_id long, keyword string")
    products = spark.createDataFrame([(1, "NUSAMILK"), (2, "xyz")], "product_id long, brand_name string")
    assert {r.product_id: r.brand_name for r in resolve_brands(pairs, products).collect()} == {1: "nusamilk", 2: "Susu", 3: "Teh"}
