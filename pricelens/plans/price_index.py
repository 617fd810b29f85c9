"""How official shops' prices compare with the own catalog's costs.

Shop listings were not searched for a product, so matches are found by name:
the own products whose size and brand occur in a listing's name are its
candidates, and the name similarity decides. Each distinct name is matched
once, however many listings, shops and days carry it.

Listings times matching products are too many to list. Their costs are counted
in steps first, which shows between which steps the median ratio must lie, and
only ratios from there are computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.similarity import with_name_similarity
from ..functions.text import clean_name, pack_count, search_keyword, unit_size
from ..operators.containment import join_contained
from ..operators.joins import resolve_brands
from ..session import stored
from .price_check import MIN_SIMILARITY

# Steps in which costs and ratios are counted, for each factor of e; only speed depends on it.
STEPS = 64
# What own products must share to match the same names.
KIND = ["keyword", "brand", "size"]


def product_kinds(products: DataFrame) -> DataFrame:
    """(product_id, keyword, brand, size) of own products with a name; the keyword is cleaned for comparison."""
    keywords = products.filter(F.col("product_name").isNotNull()).select("product_id", search_keyword("product_name").alias("keyword"))
    return resolve_brands(keywords, products).select(
        "product_id", clean_name("keyword").alias("keyword"), F.lower("brand_name").alias("brand"),
        unit_size("keyword").alias("size")).distinct()


def match_names(names: DataFrame, kinds: DataFrame, min_similarity: int = MIN_SIMILARITY) -> DataFrame:
    """(name, keyword, brand, size) of every distinct ``name`` and each kind of product it matches by size, brand and similarity."""
    sized = names.select("name", F.lower("name").alias("text"), unit_size("name").alias("size"),
                         clean_name("name").alias("cleaned")).filter(F.col("size").isNotNull())
    pairs = join_contained(sized, "text", kinds.select(*KIND).distinct(), "brand", ["size"])
    pairs = stored(pairs.select("name", *KIND, "cleaned"), "name-candidates")
    # Texts that names share are scored once, dealt evenly over the tasks however common a brand is.
    scored = with_name_similarity(pairs.select("cleaned", "keyword").distinct(), F.col("cleaned"), F.col("keyword"))
    return pairs.join(scored.filter(F.col("similarity") > min_similarity), ["cleaned", "keyword"]).select("name", *KIND)


def _step(value: Column) -> Column:
    """Never falls where ``value`` rises; values up to 0 share the lowest step."""
    return F.coalesce(F.floor(F.ln(value) * STEPS), F.lit(-1_000_000))


def _running(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """(group, value, n, upto) of each distinct value; ``upto`` counts the values up to it."""
    upto = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.groupBy(*group, value).agg(F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(upto))


def median_ratios(offers: DataFrame, matches: DataFrame, paid: DataFrame, group: list[str]) -> DataFrame:
    """(group, median) of price / cogs over all pairs of an offer and a cost of the kinds its name matches that day.

    ``offers`` are (group, name, price, n) and ``paid`` (kind, date_key, cogs,
    n), where n counts equal ones; ``group`` has the date_key. With an even
    number of ratios the median is the mean of the middle two.
    """
    costs = paid.withColumn("step", _step(F.col("cogs")))
    by_step = costs.groupBy(*KIND, "date_key", "step").agg(F.sum("n").alias("costs"), F.min("cogs").alias("least"), F.max("cogs").alias("most"))
    spread = matches.join(by_step, KIND).groupBy("name", "date_key", "step").agg(
        F.sum("costs").alias("costs"), F.min("least").alias("least"), F.max("most").alias("most"))
    ends = [_step(F.col("price") / F.col(c)) for c in ("most", "least")]
    ranges = stored(offers.join(spread, ["name", "date_key"]).select(
        *group, "name", "price", "step", F.col("n").alias("offers"), (F.col("n") * F.col("costs")).alias("n"),
        F.least(*ends).alias("low"), F.greatest(*ends).alias("high")), "ratio-ranges")
    middle = ranges.groupBy(*group).agg(F.sum("n").alias("all")).select(
        *group, F.floor((F.col("all") + 1) / 2).alias("first"), (F.floor(F.col("all") / 2) + 1).alias("second"))
    lows, highs = (_running(ranges, group, end).join(middle, group) for end in ("low", "high"))
    bounds = lows.filter("upto >= first").groupBy(*group).agg(F.min("low").alias("from")).join(
        highs.groupBy(*group, "first", "second").agg(F.min(F.when(F.col("upto") >= F.col("second"), F.col("high"))).alias("to")), group)
    placed = ranges.join(bounds, group)
    below = placed.filter(F.col("high") < F.col("from")).groupBy(*group).agg(F.sum("n").alias("below"))
    near = placed.filter((F.col("high") >= F.col("from")) & (F.col("low") <= F.col("to"))).select(*group, "name", "price", "step", "offers")
    ratios = near.join(matches, "name").join(costs, [*KIND, "date_key", "step"]).select(
        *group, (F.col("price") / F.col("cogs")).alias("ratio"), (F.col("offers") * F.col("n")).alias("n"))
    ranked = _running(ratios, group, "ratio").join(bounds, group).join(below, group, "left").withColumn(
        "upto", F.col("upto") + F.coalesce("below", F.lit(0)))

    def holds(place: str) -> Column:
        return ((F.col("upto") >= F.col(place)) & (F.col("upto") - F.col("n") < F.col(place))).cast("int")

    return ranked.withColumn("w", holds("first") + holds("second")).filter("w > 0").groupBy(*group).agg(
        (F.sum(F.col("ratio") * F.col("w")) / 2).alias("median"))


def shop_price_index(prices: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """The median ratio of each shop's sale prices to own costs on each day.

    ``prices`` are snapshot rows with their ``shop_id``. A listing counts once
    a day, with its smallest price, for each product it matches and each
    distinct cost of that product above 0. Prices are per item of a pack.
    Each product has one name.
    """
    shop_day = ["shop_id", "date_key", "source"]
    items = F.coalesce(pack_count("name"), F.lit(1))
    listings = stored(prices.groupBy(*shop_day, "competitor_id", F.col("product").alias("name")).agg(
        F.min("sale_price").alias("sale_price")).withColumn(
        "price", F.when(items != 0, F.col("sale_price").cast("double") / items)).filter("price is not null"), "shop-listings")
    kinds = product_kinds(products)
    matches = stored(match_names(listings.select("name").distinct(), kinds), "name-matches")
    paid = stored(kinds.join(costs.filter("cogs > 0").select("product_id", "date_key", "cogs").distinct(), "product_id").withColumn(
        "cogs", F.col("cogs").cast("double")), "kind-costs")
    sold = paid.groupBy(*KIND, "date_key").agg(F.count_distinct("product_id").alias("products"))
    known = matches.join(sold.select(*KIND, "date_key"), KIND).select("name", "date_key").distinct()
    counts = listings.join(known, ["name", "date_key"]).groupBy(*shop_day).agg(F.count_distinct("competitor_id").alias("listings"))
    own = listings.select(*shop_day, "name").distinct().join(matches, "name").select(*shop_day, *KIND).distinct().join(
        sold, [*KIND, "date_key"]).groupBy(*shop_day).agg(F.sum("products").alias("products"))
    medians = median_ratios(listings.groupBy(*shop_day, "name", "price").agg(F.count("*").alias("n")), matches,
                            paid.groupBy(*KIND, "date_key", "cogs").agg(F.count("*").alias("n")), shop_day)
    return counts.join(own, shop_day).join(medians, shop_day).select(
        *shop_day[:2], "source", "listings", "products", F.col("median").alias("price_index"))
