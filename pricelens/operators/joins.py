"""Joins of listings with the own catalog, costs and priority list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .snapshots import current_costs, month_start


def priority_products(products: DataFrame, priority: DataFrame, as_of) -> DataFrame:
    """Products with a priority row dated the first day of ``as_of``'s month."""
    month = priority.filter(F.col("month_year") == month_start(as_of)).select("product_id")
    return products.join(month, "product_id", "left_semi")


def below_cost(listings: DataFrame, costs: DataFrame, as_of, price_col: str = "price") -> DataFrame:
    """Listings whose price is below the rounded cost of ``as_of``.

    Cost is rounded to whole rupiah half away from zero before comparing;
    each distinct cost of the day gives its own row.
    """
    day = current_costs(costs, as_of)
    return listings.join(day, "product_id").filter(F.round(F.col("cogs"), 0) > F.col(price_col))


def resolve_brands(pairs: DataFrame, products: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """Brand used to confirm a match.

    The lowercased catalog brand when the keyword contains it literally; else
    the keyword's first word when it has at least three characters; else its
    second word, null when there is none. Words stay as the keyword writes them.
    """
    brands = products.select("product_id", F.lower(F.col("brand_name")).alias("_catalog_brand"))
    kw = F.lower(F.col(keyword_col))
    words = F.split(F.col(keyword_col), " ")
    first, second = F.get(words, 0), F.get(words, 1)
    resolved = (
        F.when(kw.contains(F.col("_catalog_brand")), F.col("_catalog_brand"))
        .when(F.length(first) >= 3, first)
        .otherwise(second)
    )
    return pairs.join(brands, "product_id", "left").withColumn("brand_name", resolved).drop("_catalog_brand")


def priority_tags(rows: DataFrame, priority: DataFrame, as_of) -> DataFrame:
    """Add this month's Pareto tag; every matching priority row gives a row."""
    month = priority.filter(F.col("month_year") == month_start(as_of)).select("product_id", "pareto_tag")
    return rows.join(month, "product_id", "left")


def offer_context(offers: DataFrame, shortlist: DataFrame, products: DataFrame) -> DataFrame:
    """Give each offer its shortlist row's product, city, tag, cost and URL, and
    the catalog name. A URL shortlisted twice doubles its offers."""
    context = shortlist.select("url", "product_id", "city", "pareto_tag", "cogs")
    names = products.select("product_id", "product_name")
    return offers.join(context, "url").join(names, "product_id", "left")
