"""Official shop responses: showcases and paged listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import whole_number
from .bodies import SHOP_PAGE_LINKS
from .ingest import PAYLOAD, parsed_rows

WHOLE_SHOP = "etalase"

RUN_KEYS = ("shop_id", "run_id", "showcase_id")


def shop_showcases(showcases: DataFrame) -> DataFrame:
    """Showcases to page through per shop run.

    Type-1 showcases are the shop's own; a run without any pages through the
    whole shop, showcase id ``etalase``, with a null title.
    """
    parsed = parsed_rows(showcases, "showcase_responses")
    own = F.filter(F.col(f"{PAYLOAD}.result"), lambda s: whole_number(s.getField("type"), "int") == F.lit(1))
    whole = F.array(F.struct(F.lit(WHOLE_SHOP).alias("id"), F.lit(None).cast("string").alias("title")))
    chosen = F.when(F.size(own) > 0,
                    F.transform(own, lambda s: F.struct(s.getField("id").alias("id"),
                                                        s.getField("title").alias("title")))
                    ).otherwise(whole)
    return (
        parsed.select("shop_id", "run_id", F.explode(chosen).alias("s"))
        .select("shop_id", "run_id", F.col("s.id").alias("showcase_id"), F.col("s.title").alias("title"))
        .distinct()
    )


def _page_listings(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "shop_id", "run_id", "showcase_id", "page", "fetched_at",
        F.explode(F.col(f"{PAYLOAD}.data")).alias("p"))


def shop_pages(showcases: DataFrame, pages: DataFrame) -> DataFrame:
    """Listings of each chosen showcase's pages up to the first last page.

    The last page is the smallest page number whose ``links.next`` is empty;
    pages after it are ignored. ``category`` is the showcase title. The last
    page is found from a parse that reads only the paging link, so the full
    listing parse runs once, on the kept pages.
    """
    chosen = shop_showcases(showcases)
    links = parsed_rows(pages, "shop_page_responses", SHOP_PAGE_LINKS)
    last = links.groupBy(*RUN_KEYS).agg(
        F.min(F.when(F.col(f"{PAYLOAD}.links.next") == "", F.col("page"))).alias("last_page"))
    groups = chosen.join(last, list(RUN_KEYS), "left")
    wanted = pages.join(groups, list(RUN_KEYS)).filter(
        F.col("last_page").isNull() | (F.col("page") <= F.col("last_page")))
    kept = parsed_rows(wanted, "shop_page_responses")
    return kept.select(
        "shop_id", "run_id", "showcase_id", "page", "fetched_at",
        F.col("title").alias("category"), F.explode(F.col(f"{PAYLOAD}.data")).alias("p"),
    ).select(
        "shop_id", "run_id", "showcase_id", "page", "category",
        F.col("p.product_id").alias("product_id"), F.col("p.name").alias("name"),
        F.col("p.product_url").alias("product_url"),
        F.col("p.price.text_idr").alias("price_text"),
        F.col("p.campaign.discounted_percentage").alias("discounted_percentage"),
        F.col("p.campaign.original_price_fmt").alias("original_price_fmt"),
        F.col("p.campaign.start_date").alias("start_date"),
        F.col("p.campaign.end_date").alias("end_date"),
        whole_number(F.col("p.stats.reviewCount"), "int").alias("review_count"),
        whole_number(F.col("p.stats.rating"), "int").alias("rating"),
        F.transform(F.col("p.label_groups"), lambda g: g.getField("title")).alias("labels"),
        "fetched_at",
    )


def flatten_shop_listings(pages: DataFrame) -> DataFrame:
    """Every listing of every parsed shop page with price, campaign and stats
    expanded into columns under the snapshot's names."""
    parsed = parsed_rows(pages, "shop_page_responses")
    return _page_listings(parsed).select(
        "shop_id",
        F.col("p.product_id").alias("competitor_id"),
        F.col("p.name").alias("product"),
        F.col("p.product_url").alias("url"),
        F.col("p.price.text_idr").alias("sale_price_text"),
        F.col("p.campaign.discounted_percentage").alias("discount_text"),
        F.col("p.campaign.original_price_fmt").alias("original_price_fmt"),
        F.col("p.campaign.start_date").alias("start_date"),
        F.col("p.campaign.end_date").alias("end_date"),
        whole_number(F.col("p.stats.reviewCount"), "int").alias("review_count"),
        whole_number(F.col("p.stats.rating"), "int").alias("rating"),
        F.transform(F.col("p.label_groups"), lambda g: g.getField("title")).alias("labels"),
    )
