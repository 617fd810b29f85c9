"""The price check: which priority products does a nearby seller offer, in
stock, below our cost?

Stages, each a DataFrame plan:

1. ``keyword_selection``: own products to search for and their keywords.
2. ``search_listings``: landed search responses parsed into listing rows.
3. ``price_matches``: latest-day listings matched to own products by name
   similarity, brand and size, priced below cost, with the unit price gap.
4. ``recheck_shortlist``: matches worth a stock check, URL split into parts.
5. ``stock_offers``: landed detail responses of shortlisted URLs as offers.
6. ``undercut_report``: latest-day in-stock offers more than 3% below cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.similarity import with_name_similarity
from ..functions.text import clean_name, normalize_price, pack_count, search_keyword, unit_size, url_parts
from ..operators.filters import eligible_products, in_stock, recheck_filter, region_filter
from ..operators.joins import priority_products, resolve_brands
from ..operators.snapshots import as_date, latest_snapshot
from ..sources.details import classify_details

MIN_SIMILARITY = 30

MATCH_COLUMNS = (
    "product_id", "comp_name", "keyword", "similarity", "comp_price", "cogs", "url", "city",
    "brand_name", "pack_count", "match_units", "price_gap", "pareto_tag", "snapshot_day",
)

SHORTLIST_COLUMNS = (
    "product_id", "url", "keyword", "city", "pareto_tag", "cogs", "shop_domain", "product_key", "ext_param",
)

OFFER_COLUMNS = (
    "name", "price", "stock", "product_id", "city", "pareto_tag", "cogs", "url", "fetched_at", "snapshot_day",
)

REPORT_COLUMNS = (
    "name", "price", "stock", "product_id", "city", "pareto_tag", "cogs", "url", "product_name",
    "price_cut", "similarity", "fetched_at", "snapshot_day",
)


def keyword_selection(products: DataFrame, priority: DataFrame, as_of) -> DataFrame:
    """Eligible products on this month's priority list, with search keywords."""
    chosen = priority_products(eligible_products(products), priority, as_of)
    return chosen.select("product_id", search_keyword("product_name").alias("keyword"))


def match_candidates(listings: DataFrame, costs_by_day: DataFrame, products: DataFrame,
                     tags_by_month: DataFrame, min_similarity: int = MIN_SIMILARITY) -> DataFrame:
    """Match listings to own products; the shared core of daily and backfill runs.

    ``listings`` carry ``cost_day`` and ``tag_month`` columns naming the cost
    day and priority month each row is judged by; ``costs_by_day`` holds
    distinct (product_id, cost_day, cogs) and ``tags_by_month`` holds
    (product_id, tag_month, pareto_tag). Cheap filters run first so that the
    similarity is only computed for nearby listings priced below cost.
    """
    priced = listings.withColumn("comp_price", normalize_price("price")).filter(F.col("comp_price").isNotNull())
    nearby = region_filter(priced)
    costed = nearby.join(costs_by_day, ["product_id", "cost_day"]).filter(
        F.round(F.col("cogs"), 0) > F.col("comp_price"))
    sized = costed.filter(unit_size(F.col("keyword")) == unit_size(F.col("name"))).withColumn(
        "match_units", F.lit("units matched"))
    branded = resolve_brands(sized, products).filter(
        F.lower(F.col("name")).contains(F.col("brand_name")))
    scored = with_name_similarity(branded, clean_name("name"), clean_name("keyword"))
    packs = scored.filter(F.col("similarity") > min_similarity).withColumn("pack_count", pack_count("name"))
    per_item = F.try_divide(F.col("comp_price").cast("double"),
                            F.coalesce(F.col("pack_count"), F.lit(1)).cast("double"))
    per_item = F.when(F.coalesce(F.col("pack_count"), F.lit(1)) != 0, per_item)
    gap = F.try_divide(F.col("cogs").cast("double") - per_item, F.col("cogs").cast("double"))
    gapped = packs.withColumn("price_gap", F.when(F.col("cogs") != 0, gap))
    tagged = gapped.join(tags_by_month, ["product_id", "tag_month"], "left")
    return tagged.withColumn("comp_name", F.lower(F.col("name")))


def price_matches(listings: DataFrame, costs: DataFrame, products: DataFrame, priority: DataFrame,
                  as_of, min_similarity: int = MIN_SIMILARITY) -> DataFrame:
    """Latest-day search listings priced below the cost of ``as_of`` that match
    an own product by name, brand and size, with the unit price gap."""
    day = as_date(as_of)
    latest = latest_snapshot(listings).withColumn("cost_day", day).withColumn("tag_month", F.trunc(day, "month"))
    costs_by_day = (costs.filter(F.col("date_key") == day)
                    .select("product_id", F.col("date_key").alias("cost_day"), "cogs").distinct())
    tags = (priority.filter(F.col("month_year") == F.trunc(day, "month"))
            .select("product_id", F.col("month_year").alias("tag_month"), "pareto_tag"))
    return match_candidates(latest, costs_by_day, products, tags, min_similarity).select(*MATCH_COLUMNS)


def price_matches_backfill(listings: DataFrame, costs: DataFrame, products: DataFrame, priority: DataFrame,
                           min_similarity: int = MIN_SIMILARITY) -> DataFrame:
    """The price match of every snapshot day in one plan.

    Each day is judged by its own costs and its month's priority tags; the
    day is a join key, so all days share one shuffle instead of one job each.
    """
    days = listings.withColumn("cost_day", F.col("snapshot_day")).withColumn(
        "tag_month", F.trunc(F.col("snapshot_day"), "month"))
    costs_by_day = costs.select("product_id", F.col("date_key").alias("cost_day"), "cogs").distinct()
    tags = priority.select("product_id", F.col("month_year").alias("tag_month"), "pareto_tag")
    return match_candidates(days, costs_by_day, products, tags, min_similarity).select(
        "snapshot_day", "product_id", "url", "similarity", "comp_price", "cogs", "pack_count", "price_gap",
        "pareto_tag", "listing_id", "keyword", "comp_name")


def recheck_shortlist(matches: DataFrame, min_gap: float = 0.10, min_score: int = 50) -> DataFrame:
    """Matches worth a stock check, with shop domain, product key and query."""
    domain, key, ext, has_query = url_parts("url")
    return (
        recheck_filter(matches, min_gap, min_score)
        .select("*", domain.alias("shop_domain"), key.alias("product_key"), ext.alias("ext_param"),
                has_query.alias("_has_query"))
        .filter("_has_query")
        .select(*SHORTLIST_COLUMNS)
    )


def stock_offers(details: DataFrame, shortlist: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Offer rows of the detail responses of shortlisted URLs.

    Responses are first narrowed to shortlisted URLs with a semi join, so
    only those bodies are parsed. Each offer carries its shortlist context;
    exact duplicate rows of a day are kept once.
    """
    if classified is None:
        wanted = details.join(shortlist.select("url").distinct(), "url", "left_semi")
        classified = classify_details(wanted)
    offers = classified.filter("ok").select("url", "fetched_at", F.explode("offers").alias("o")).select(
        "url", "fetched_at", "o.name", "o.price", "o.stock")
    context = shortlist.select("url", "product_id", "city", "pareto_tag", "cogs")
    return (
        offers.join(context, "url")
        .withColumn("snapshot_day", F.to_date("fetched_at"))
        .select(*OFFER_COLUMNS)
        .dropDuplicates()
    )


def price_cut(cogs: Column, price: Column) -> Column:
    """round((cogs - price) / cogs, 2), half away from zero, in exact decimals."""
    exact = F.try_divide(cogs.cast("decimal(20,2)") - price.cast("decimal(20,0)"), cogs.cast("decimal(20,2)"))
    return F.round(exact, 2).cast("double")


def undercut_report(offers: DataFrame, products: DataFrame, min_stock: int = 50,
                    min_cut: float = 0.03) -> DataFrame:
    """Latest-day in-stock offers priced more than ``min_cut`` below cost, with
    the catalog name and its similarity to the offer name (reported only)."""
    latest = in_stock(latest_snapshot(offers), min_stock)
    cut = latest.withColumn("price_cut", price_cut(F.col("cogs"), F.col("price"))).filter(
        F.col("price_cut") > min_cut)
    named = cut.join(products.select("product_id", "product_name"), "product_id", "left")
    return with_name_similarity(named, clean_name("product_name"), clean_name("name")).select(*REPORT_COLUMNS)
