"""Search responses to listing rows.

A search body holds direct hits, or, when there are none, related keywords
each with their own products. Every parsed body yields direct rows or
fallback rows, never both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import whole_number
from .ingest import PAYLOAD, parse_responses, parsed_rows

FALLBACK_PREFIX = "not found using new keyword: "

LISTING_COLUMNS = (
    "product_id", "keyword", "search_type", "listing_id", "name", "price", "original_price",
    "discount_pct", "review_count", "url", "city", "shop_name", "is_official", "fetched_at",
    "snapshot_day",
)


def parse_search(responses: DataFrame) -> DataFrame:
    """Parsed search responses with their ``payload``."""
    return parsed_rows(responses, "search_responses")


def _direct(parsed: DataFrame) -> DataFrame:
    products = F.col(f"{PAYLOAD}.products")
    return parsed.filter(F.size(products) > 0).select(
        "product_id", "keyword", "run_id", "fetched_at", products["id"].alias("ids"),
        F.posexplode(products).alias("position", "p"))


def search_hits(responses: DataFrame, parsed: DataFrame | None = None, repeats: bool = True) -> DataFrame:
    """One row per direct hit with its 0-based position, tagged ``found``.

    Without ``repeats``, a listing that one response names more than once
    gives only its first hit.
    """
    parsed = parse_search(responses) if parsed is None else parsed
    first = F.coalesce(F.array_position("ids", F.col("p.id")) == F.col("position") + 1, F.lit(True))
    return _direct(parsed).filter(F.lit(repeats) | first).select(
        "product_id", "keyword", F.col("position").cast("int").alias("position"),
        F.col("p.id").alias("listing_id"), F.col("p.name").alias("name"),
        F.col("p.price").alias("price"), F.col("p.url").alias("url"),
        F.col("p.shop.city").alias("city"), "fetched_at", F.lit("found").alias("search_type"))


def _fallback(parsed: DataFrame) -> DataFrame:
    products = F.col(f"{PAYLOAD}.products")
    related = F.col(f"{PAYLOAD}.related.otherRelated")
    return (
        parsed.filter(F.coalesce(F.size(products), F.lit(0)) <= 0)
        .select("product_id", "keyword", "run_id", "fetched_at", F.explode(related).alias("r"))
        .select("product_id", "keyword", "run_id", "fetched_at",
                F.col("r.keyword").alias("related_keyword"), F.explode(F.col("r.product")).alias("p"))
    )


def search_related_fallback(responses: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Rows from related keywords of bodies without direct hits."""
    parsed = parse_search(responses) if parsed is None else parsed
    return _fallback(parsed).select(
        "product_id", "keyword", "related_keyword",
        F.col("p.id").alias("listing_id"), F.col("p.name").alias("name"),
        F.col("p.price").alias("price"), F.col("p.url").alias("url"),
        F.col("p.shop.city").alias("city"),
        whole_number(F.col("p.countReview"), "int").alias("review_count"),
        "fetched_at",
        F.concat(F.lit(FALLBACK_PREFIX), F.col("related_keyword")).alias("search_type"))


def _listing(p, search_type, direct: bool):
    def field(name, kind="string"):
        return p.getField(name) if direct or name in ("id", "name", "price", "countReview", "url", "shop") \
            else F.lit(None).cast(kind)
    return F.struct(
        search_type.alias("search_type"),
        p.getField("id").alias("listing_id"),
        p.getField("name").alias("name"),
        p.getField("price").alias("price"),
        field("originalPrice").alias("original_price"),
        whole_number(field("discountPercentage"), "int").alias("discount_pct"),
        whole_number(p.getField("countReview"), "int").alias("review_count"),
        p.getField("url").alias("url"),
        p.getField("shop").getField("city").alias("city"),
        p.getField("shop").getField("name").alias("shop_name"),
        p.getField("shop").getField("isOfficial").alias("is_official"),
    )


def _listings_of_body():
    """The listings of a parsed body: the direct hits, else the products of every related keyword."""
    products = F.col(f"{PAYLOAD}.products")
    related = F.col(f"{PAYLOAD}.related.otherRelated")
    found = F.transform(products, lambda p: _listing(p, F.lit("found"), True))
    fallback = F.flatten(F.filter(F.transform(related, lambda r: F.transform(
        r.getField("product"),
        lambda p: _listing(p, F.concat(F.lit(FALLBACK_PREFIX), r.getField("keyword")), False))), lambda x: x.isNotNull()))
    return F.when(F.size(products) > 0, found).otherwise(fallback)


def search_listings(responses: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Daily search-listing rows: direct hits, else related-keyword fallback.

    Each body is parsed once and exploded once: the direct hits when there
    are any, else the products of every related keyword. Fields that fallback
    products lack (original price, discount) are typed nulls. Text is kept as
    given; repeats stay repeats.
    """
    parsed = parse_search(responses) if parsed is None else parsed
    return (
        parsed.select("product_id", "keyword", "fetched_at", F.explode(_listings_of_body()).alias("l"))
        .select("product_id", "keyword", "l.*", "fetched_at")
        .withColumn("snapshot_day", F.to_date("fetched_at"))
        .select(*LISTING_COLUMNS)
    )


def search_outcomes(responses: DataFrame) -> DataFrame:
    """The rows of ``search_listings`` and one row for each response without any.

    ``outcome`` is ``found`` or ``related`` for a listing, and ``rejected`` or
    ``no_listings`` for a response that gave none.
    """
    direct = F.size(F.col(f"{PAYLOAD}.products")) > 0
    return (
        parse_responses(responses, "search_responses")
        .select("product_id", "keyword", "fetched_at", "ok", direct.alias("direct"), F.explode_outer(_listings_of_body()).alias("l"))
        .select("product_id", "keyword", "l.*", "fetched_at", F.to_date("fetched_at").alias("snapshot_day"),
                F.when(~F.col("ok"), "rejected").when(F.col("l").isNull(), "no_listings")
                .when(F.col("direct"), "found").otherwise("related").alias("outcome"))
        .select(*LISTING_COLUMNS, "outcome")
    )
