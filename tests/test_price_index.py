"""Shops' prices against own costs, compared with listing all ratios; the rows are made up."""

import datetime as dt
import random
from statistics import median

from pricelens.plans import price_index


def test_median_ratios_equal_listing_them_all(spark, monkeypatch):
    pick, day = random.Random(4), dt.date(2026, 1, 1)
    kinds = [("soap", "a", "1"), ("soap bar", "a", "1"), ("oil", "b", "2")]
    offers = [(shop, day, f"n{pick.randrange(4)}", float(pick.choice([0, 500, pick.randrange(1, 90_000)])), pick.randrange(1, 4))
              for shop in "pqrstu" for _ in range(pick.randrange(1, 9))]
    matches = [("n0", *kinds[0]), ("n0", *kinds[1]), ("n1", *kinds[1]), ("n2", *kinds[2])]
    paid = [(*kind, day, float(pick.randrange(100, 20_000)), pick.randrange(1, 3)) for kind in kinds for _ in range(40)]
    expected = {}
    for shop, _, name, price, n in offers:
        found = [price / cost for m in matches if m[0] == name for *kind, _, cost, k in paid if tuple(kind) == m[1:] for _ in range(k * n)]
        expected.setdefault(shop, []).extend(found)
    tables = (spark.createDataFrame(offers, "shop string, date_key date, name string, price double, n int"),
              spark.createDataFrame(matches, "name string, keyword string, brand string, size string"),
              spark.createDataFrame(paid, "keyword string, brand string, size string, date_key date, cogs double, n int"))
    for steps in (64, 1):
        monkeypatch.setattr(price_index, "STEPS", steps)
        found = {r.shop: r.median for r in price_index.median_ratios(*tables, ["shop", "date_key"]).collect()}
        assert found == {shop: median(ratios) for shop, ratios in expected.items() if ratios}
