"""Price check jobs over a data folder: stages, their building blocks and
reports built on them.

Every function takes (spark, root) and returns a DataFrame. The run day
``as_of`` defaults to the latest day searches were fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.similarity import with_name_similarity
from ..functions.text import clean_name, normalize_price, pack_count, unit_size, url_parts
from ..operators import filters, joins, ranking, snapshots
from ..operators.graph import connected_components
from ..plans import coverage
from ..plans import price_check as pc
from ..sources import details as det
from ..sources import search
from ..session import materialize, scratch_path, stored
from .common import Tables, day_window, default_as_of, fetch_days, latest_nonempty_rows


def _listings(t: Tables) -> DataFrame:
    return search.search_listings(t.search_responses)


def latest_listings(t: Tables) -> DataFrame:
    """Search listings of the latest snapshot day, parsing only that day's bodies.

    A listing's snapshot day is its response's fetch day, so the latest day is
    found by trying fetch days newest first on their own rows.
    """
    raw = t.search_responses

    def of_day(day):
        return search.search_listings(raw.filter(day_window("fetched_at", day)))

    rows = latest_nonempty_rows(fetch_days(raw), of_day)
    return rows if rows is not None else search.search_listings(raw.filter(F.lit(False)))


def _matches(t: Tables, as_of=None) -> DataFrame:
    as_of = as_of or default_as_of(t)
    return pc.price_matches(latest_listings(t), t.costs, t.products, t.priority, as_of)


def _shortlist(t: Tables, as_of=None) -> DataFrame:
    return pc.recheck_shortlist(_matches(t, as_of))


def _offers(t: Tables, as_of=None) -> DataFrame:
    return pc.stock_offers(t.detail_responses, _shortlist(t, as_of))


def _latest_offers(t: Tables, as_of=None) -> DataFrame:
    """Stock offers of the latest offer day, parsing only that day's detail bodies."""
    shortlist = materialize(_shortlist(t, as_of))
    raw = t.detail_responses

    def of_day(day):
        return pc.stock_offers(raw.filter(day_window("fetched_at", day)), shortlist)

    rows = latest_nonempty_rows(fetch_days(raw), of_day)
    return rows if rows is not None else pc.stock_offers(raw.filter(F.lit(False)), shortlist)


def _report(t: Tables, as_of=None) -> DataFrame:
    return pc.undercut_report(_latest_offers(t, as_of), t.products)


# Stages -------------------------------------------------------------------

def keyword_selection(spark: SparkSession, root: str) -> DataFrame:
    """Own products to search for on the run day, with their keywords."""
    t = Tables(spark, root)
    return pc.keyword_selection(t.products, t.priority, default_as_of(t))


def search_listings_load(spark: SparkSession, root: str) -> DataFrame:
    """Landed search responses as daily listing rows (direct or fallback)."""
    return _listings(Tables(spark, root))


def price_matches(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day listings matched to own products and priced below cost."""
    return _matches(Tables(spark, root))


def recheck_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """Matches worth a stock check, with their URL parts."""
    return _shortlist(Tables(spark, root))


def stock_offers_load(spark: SparkSession, root: str) -> DataFrame:
    """Detail responses of shortlisted URLs as offer rows with stock."""
    return _offers(Tables(spark, root))


def undercut_report(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day in-stock offers more than 3 percent below cost."""
    return _report(Tables(spark, root))


def price_matches_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The price match of every snapshot day, each by its own costs and tags, stored by day."""
    t = Tables(spark, root)
    matches = pc.price_matches_backfill(_listings(t), t.costs, t.products, t.priority).select(
        "snapshot_day", "product_id", "url", "similarity", "comp_price", "cogs", "pack_count", "price_gap",
        "pareto_tag")
    path = scratch_path(spark, "price-matches-by-day")
    matches.write.partitionBy("snapshot_day").parquet(path)
    return spark.read.schema(matches.schema).parquet(path).select(*matches.columns)


# Sources ------------------------------------------------------------------

def search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Direct search hits with their 0-based position."""
    return search.search_hits(Tables(spark, root).search_responses)


def search_related_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Related-keyword rows of searches without direct hits."""
    return search.search_related_fallback(Tables(spark, root).search_responses)


def variant_offers(spark: SparkSession, root: str) -> DataFrame:
    """Variant children of detail responses with several variants."""
    return det.variant_offers(Tables(spark, root).detail_responses)


def product_offers(spark: SparkSession, root: str) -> DataFrame:
    """The product offer of detail responses without several variants."""
    return det.product_offers(Tables(spark, root).detail_responses)


def union_listings(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of direct hits and fallback rows aligned by column name."""
    t = Tables(spark, root)
    parsed = search.parse_search(t.search_responses)
    hits = search.search_hits(t.search_responses, parsed)
    fallback = search.search_related_fallback(t.search_responses, parsed)
    cols = ["product_id", "keyword", "search_type", "listing_id", "name", "related_keyword", "position"]
    return snapshots.union_listings(hits, fallback).select(*cols)


# Cleaning functions over the landed names and prices -----------------------

def _listing_names(t: Tables) -> DataFrame:
    return _listings(t).select("name")


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Listing and own product names cleaned for similarity."""
    t = Tables(spark, root)
    names = _listing_names(t).unionByName(t.products.select(F.col("product_name").alias("name")))
    return names.select("name", clean_name("name").alias("clean_name"))


def normalize_prices(spark: SparkSession, root: str) -> DataFrame:
    """Search and shop price texts as whole rupiah."""
    from ..sources.shops import flatten_shop_listings
    t = Tables(spark, root)
    texts = _listings(t).select(F.col("price").alias("price_text")).unionByName(
        flatten_shop_listings(t.shop_page_responses).select(F.col("sale_price_text").alias("price_text")))
    return texts.select("price_text", normalize_price("price_text").alias("price"))


def unit_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Size number of listing and own product names."""
    t = Tables(spark, root)
    names = _listing_names(t).unionByName(t.products.select(F.col("product_name").alias("name")))
    return names.select("name", unit_size("name").alias("unit_size"))


def pack_counts(spark: SparkSession, root: str) -> DataFrame:
    """Items per pack of listing names."""
    return _listing_names(Tables(spark, root)).select("name", pack_count("name").alias("pack_count"))


def listing_url_keys(spark: SparkSession, root: str) -> DataFrame:
    """Shop domain, product key and query string of listing URLs with a query."""
    listings = _listings(Tables(spark, root))
    domain, key, ext, has_query = url_parts("url")
    return listings.filter(has_query).select(
        "url", domain.alias("shop_domain"), key.alias("product_key"), ext.alias("ext_param"))


# Filters and joins ----------------------------------------------------------

def eligible_products(spark: SparkSession, root: str) -> DataFrame:
    """Own products allowed for price checking."""
    t = Tables(spark, root)
    return filters.eligible_products(t.products).select(
        "product_id", "product_name", "brand_name", "l1_category_name")


def region_filter(spark: SparkSession, root: str) -> DataFrame:
    """Search listings of nearby or unknown seller cities."""
    return filters.region_filter(_listings(Tables(spark, root))).select("listing_id", "city", "fetched_at")


def resolve_brands(spark: SparkSession, root: str) -> DataFrame:
    """Brand confirming a match for each searched product and keyword."""
    t = Tables(spark, root)
    pairs = t.search_responses.select("product_id", "keyword").distinct()
    return joins.resolve_brands(pairs, t.products).select("product_id", "keyword", "brand_name")


def brand_filter(spark: SparkSession, root: str) -> DataFrame:
    """Search listings whose name contains the resolved brand of their product."""
    t = Tables(spark, root)
    pairs = joins.resolve_brands(_listings(t), t.products)
    return filters.brand_filter(pairs).select("product_id", "listing_id", "brand_name")


def unit_match(spark: SparkSession, root: str) -> DataFrame:
    """Search listings whose size equals the keyword's size."""
    return filters.unit_match(_listings(Tables(spark, root))).select("product_id", "listing_id", "match_units")


def in_stock(spark: SparkSession, root: str) -> DataFrame:
    """Detail offers with more than 50 in stock."""
    offers = det.detail_offers(Tables(spark, root).detail_responses)
    return filters.in_stock(offers).select("url", "name", "stock")


def priority_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on the run month's priority list."""
    t = Tables(spark, root)
    return joins.priority_products(t.products, t.priority, default_as_of(t)).select("product_id")


def current_costs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct product costs of the run day."""
    t = Tables(spark, root)
    return snapshots.current_costs(t.costs, default_as_of(t))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Search listings of the latest snapshot day."""
    return latest_listings(Tables(spark, root)).select("product_id", "listing_id", "fetched_at", "snapshot_day")


def below_cost(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day listings priced below the run day's rounded cost."""
    t = Tables(spark, root)
    latest = latest_listings(t).withColumn("price", normalize_price("price"))
    return joins.below_cost(latest, t.costs, default_as_of(t)).select("product_id", "listing_id", "price", "cogs")


def priority_tags(spark: SparkSession, root: str) -> DataFrame:
    """Search listings with the run month's Pareto tag."""
    t = Tables(spark, root)
    return joins.priority_tags(_listings(t), t.priority, default_as_of(t)).select(
        "product_id", "listing_id", "pareto_tag")


def offer_context(spark: SparkSession, root: str) -> DataFrame:
    """Detail offers with the context of their shortlist rows and catalog name."""
    t = Tables(spark, root)
    offers = det.detail_offers(t.detail_responses)
    return joins.offer_context(offers, _shortlist(t), t.products).select(
        "url", "name", "price", "stock", "product_id", "city", "pareto_tag", "cogs", "product_name")


def score_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Similarity of each search listing's cleaned keyword and cleaned name."""
    listings = _listings(Tables(spark, root))
    pairs = listings.select(clean_name("keyword").alias("left_name"), clean_name("name").alias("right_name"))
    return with_name_similarity(pairs, F.col("left_name"), F.col("right_name"))


def unit_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Gap between each listing's per-item price and its product's cost of the same day."""
    t = Tables(spark, root)
    priced = _listings(t).withColumn("price", normalize_price("price"))
    costs = t.costs.select("product_id", F.col("date_key").alias("snapshot_day"), "cogs").distinct()
    costed = priced.join(costs, ["product_id", "snapshot_day"])
    packs = F.coalesce(pack_count("name"), F.lit(1))
    per_item = F.when(packs != 0, F.col("price").cast("double") / packs)
    gap = F.when(F.col("cogs") != 0, (F.col("cogs").cast("double") - per_item) / F.col("cogs").cast("double"))
    return costed.select("product_id", "listing_id", gap.alias("price_gap"))


# Reports built on the stages -------------------------------------------------

def listing_search_rank(spark: SparkSession, root: str) -> DataFrame:
    """Best daily position of each listing in each product's direct results."""
    from ..operators.history import listing_search_rank as rank
    return rank(search.search_hits(Tables(spark, root).search_responses, repeats=False))


def cheapest_offer_per_product(spark: SparkSession, root: str) -> DataFrame:
    """The lowest-priced in-stock offer of each product on the latest day."""
    offers = filters.in_stock(_latest_offers(Tables(spark, root)))
    best = F.min(F.when(F.col("price").isNotNull(),
                        F.struct("price", "url", "name", "stock", "cogs"))).alias("best")
    return offers.groupBy("product_id").agg(best, F.count("*").alias("offers")).select(
        "product_id", "best.url", "best.name", "best.price", "best.stock", "best.cogs", "offers")


def top_undercuts_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The ten deepest undercuts of each own product category."""
    t = Tables(spark, root)
    rows = _report(t).join(t.products.select("product_id", "l1_category_name"), "product_id", "left")
    order = [F.col("price_cut").desc(), F.col("url").asc(), F.col("name").asc(), F.col("price").asc()]
    top = ranking.top_k_per_group(rows, ["l1_category_name"], order, 10)
    return top.select("l1_category_name", F.col("rank").cast("int").alias("rank"), "product_id", "url", "name",
                      "price", "price_cut")


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Listings priced under 30 percent of their product's daily median."""
    priced = _listings(Tables(spark, root)).withColumn("price", normalize_price("price")).filter(
        F.col("price").isNotNull())
    keys = ["product_id", "snapshot_day"]
    medians = ranking.lower_median(priced, keys, "price", min_rows=5)
    return priced.join(medians, keys).filter(F.col("price") < F.lit(0.3) * F.col("median")).select(
        "product_id", "snapshot_day", "listing_id", "price", F.col("median").alias("median_price"),
        (F.col("price") / F.col("median")).alias("ratio"))


def frequent_name_words(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent words of listing names per own product category.

    Listings of unknown products and products without a category form a
    category of their own, null.

    Counts are exact: (category, word) pairs are counted with map-side
    combine, which is cheaper than a sketch at this vocabulary size.
    """
    t = Tables(spark, root)
    words = _listings(t).select("product_id", F.explode(F.split(clean_name("name"), " ")).alias("word")).filter(
        F.col("word") != "")
    tagged = words.join(t.products.select("product_id", "l1_category_name"), "product_id", "left")
    counts = tagged.groupBy("l1_category_name", "word").agg(F.count("*").alias("est_count"))
    top = ranking.top_k_per_group(counts, ["l1_category_name"], [F.col("est_count").desc(), F.col("word")], 20)
    return top.select("l1_category_name", "word", "est_count")


def match_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of own products and listings joined by accepted matches.

    Node keys are text: ``a|`` and a zero-padded product id sort before every
    ``b|`` listing key, so the smallest label of a component is its smallest
    product id.
    """
    t = Tables(spark, root)
    matches = pc.price_matches_backfill(_listings(t), t.costs, t.products, t.priority)
    edges = matches.select(F.concat(F.lit("a|"), F.lpad(F.col("product_id").cast("string"), 20, "0")).alias("src"),
                           F.concat(F.lit("b|"), F.col("listing_id")).alias("dst")).filter(
        F.col("dst").isNotNull()).distinct()
    labels = connected_components(edges)
    is_product = F.col("node").startswith("a|")
    nodes = labels.select(
        F.when(is_product, F.lit("product")).otherwise(F.lit("listing")).alias("node_type"),
        F.when(is_product, F.regexp_replace(F.expr("substring(node, 3)"), "^0+(?=.)", ""))
        .otherwise(F.expr("substring(node, 3)")).alias("node_id"),
        F.expr("substring(label, 3)").cast("bigint").alias("cluster_id"))
    sizes = nodes.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return nodes.join(sizes, "cluster_id").select("node_type", "node_id", "cluster_id", "cluster_size")


def cost_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Own products with missing, null-only, zero or conflicting costs on the run day."""
    from ..operators.quality import cost_conflicts as conflicts
    t = Tables(spark, root)
    return conflicts(t.products, t.costs, default_as_of(t))


def priority_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Products listed more than once, or with different tags, in a priority month."""
    from ..operators.quality import priority_conflicts as conflicts
    return conflicts(Tables(spark, root).priority)


def match_quality_review(spark: SparkSession, root: str) -> DataFrame:
    """Size in base units, pack counts and shared words of every search
    listing against the own product it was searched for, with a verdict."""
    from ..operators.review import review_matches
    t = Tables(spark, root)
    pairs = _listings(t).join(t.products.select("product_id", "product_name"), "product_id").select(
        "product_id", "listing_id", "product_name", "name", "snapshot_day")
    return review_matches(pairs)


def undercutting_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Nearby sellers offering own products below cost, over all days."""
    from ..operators.market import undercutting_sellers as sellers
    t = Tables(spark, root)
    return sellers(pc.price_matches_backfill(_listings(t), t.costs, t.products, t.priority))


def price_check_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How far each product due for a price check got on each search day."""
    t = Tables(spark, root)
    outcomes = stored(search.search_outcomes(t.search_responses), "search-outcomes")
    return coverage.price_check_coverage(outcomes, t.detail_responses, t.costs, t.products, t.priority)


def undercut_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of snapshot days on which a product was undercut, and whether they go on."""
    t = Tables(spark, root)
    listings = stored(_listings(t), "search-listings")
    return coverage.undercut_streaks(listings, t.detail_responses, t.costs, t.products, t.priority)
