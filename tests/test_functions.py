"""Hand-derived values of the cleaning, parsing and scoring expressions."""

import pytest
from pyspark.sql import functions as F

from pricelens.functions.similarity import name_similarity
from pricelens.functions.text import (clean_name, normalize_price, pack_count, promo_period, search_keyword,
                                      sold_from_labels, unit_size, url_parts)


def one(spark, expr, schema="a string", row=("x",)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def col_values(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    return [r["v"] for r in df.select(fn(F.col("a")).alias("v")).collect()]


@pytest.mark.parametrize("a,b,expected", [
    ("susu coklat", "susu coklat", 99),
    ("susu coklat", "susu cokelat", 66),
    ("promo susu murah", "susu", 99),
    ("segari bayam", "sayurbox bayam", 59),
    ("aaaa", "aaa", 74),
    ("ab", "ab", 0),
])
def test_similarity_cases(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    got = df.select(name_similarity(F.col("a"), F.col("b")).alias("s")).first()["s"]
    assert got == expected
    back = df.select(name_similarity(F.col("b"), F.col("a")).alias("s")).first()["s"]
    assert back == expected


def test_similarity_null(spark):
    df = spark.createDataFrame([(None, "susu")], "a string, b string")
    assert df.select(name_similarity(F.col("a"), F.col("b")).alias("s")).first()["s"] is None


def test_keyword_loses_punctuation(spark):
    assert col_values(spark, [" Teh-Botol 1.5 L "], search_keyword) == ["tehbotol 15 l"]


def test_clean_name(spark):
    got = col_values(spark, ["Susu  UHT 250ml!!  Coklat", None, "Krémes \U0001F600 susu"], clean_name)
    assert got == ["susu uht ml coklat", None, "krmes susu"]


def test_normalize_price(spark):
    got = col_values(spark, ["Rp1.250.000", "Rp 12.500", "Rp9.000 - Rp10.800", "", None, "Harga Spesial",
                             "Rp12500"], normalize_price)
    assert got == [1250000, 12500, None, None, None, None, 12500]


def test_unit_sizes(spark):
    got = col_values(spark, ["susu 250ml", "beras 2,5 kg", "susu 6x250ml", "telur", "Minyak 1.5 L",
                             "kopi 5é gram"], unit_size)
    assert got == ["250", "2,5", None, None, "1.5", None]


def test_pack_counts(spark):
    names = ["isi 6x250ml", "isi 12pcs", "isi 24", "isi 500gram", "isi 2+1", "isi 10sachet", "isi: 12",
             "isi12", "isi 500 gram", "(isi 6)", "no token", "ISI 3X100ML", "isi 5bks"]
    assert col_values(spark, names, pack_count) == [6, 12, 24, 1, 1, 1, 1, 1, 500, 1, 1, 3, 1]


def test_url_parts(spark):
    df = spark.createDataFrame([("https://shop.example/toko/susu-1?x=1",), ("https://shop.example/toko/susu-2",)],
                               "url string")
    d, k, e, has = url_parts("url")
    rows = df.select(d.alias("d"), k.alias("k"), e.alias("e"), has.alias("h")).collect()
    assert (rows[0]["d"], rows[0]["k"], rows[0]["e"], rows[0]["h"]) == ("toko", "susu-1", "x=1", True)
    assert rows[1]["h"] is False


def test_sold_counts(spark):
    df = spark.createDataFrame([(["Cashback", "100+ terjual"],), (["7 terjual"],), (["1rb+ terjual"],), ([],),
                                (None,)], "labels array<string>")
    got = [r["v"] for r in df.select(sold_from_labels("labels").alias("v")).collect()]
    assert got == [100, 7, None, None, None]


def test_promo_period(spark):
    df = spark.createDataFrame([("", ""), (None, "2026-11-02"), ("a", "b")], "s string, e string")
    got = [r["v"] for r in df.select(promo_period("s", "e").alias("v")).collect()]
    assert got == [" _ ", " _ 2026-11-02", "a _ b"]


def test_sold_counts_thousands_opt_in(spark):
    df = spark.createDataFrame([(["1rb+ terjual"],), (["7 terjual"],)], "labels array<string>")
    got = [r["v"] for r in df.select(sold_from_labels("labels", expand_thousands=True).alias("v")).collect()]
    assert got == [1000, 7]
