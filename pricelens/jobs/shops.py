"""Official shop jobs over a data folder: the daily price snapshot, its
building blocks, and history and reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.similarity import normalized_for_trigrams, trigrams
from ..functions.text import clean_name, promo_period, sold_from_labels, unit_size
from ..operators import history, ranking, snapshots
from ..operators.graph import connected_components
from ..operators.pairs import similar_pairs
from ..plans import price_index, shop_history
from ..plans import shop_prices as sp
from ..session import scratch_path, stored
from ..sinks.tables import read_current
from ..sources import shops as src
from .common import Tables, latest_nonempty_rows


def _prices(t: Tables) -> DataFrame:
    return sp.shop_prices(t.shops, t.showcase_responses, t.shop_page_responses)


def _latest_prices(t: Tables) -> DataFrame:
    """Shop prices of the latest snapshot day, parsing only that day's runs.

    A row's day is its run's start day. Run starts come from the fetch times
    alone (no body is read); the runs of the newest start day are then
    rebuilt from their own rows, trying older days only if none gives a row.
    The rows found are checkpointed, since reports read them more than once.
    """
    sc, pg = t.showcase_responses, t.shop_page_responses
    starts = sp.run_starts(sc, pg).withColumn("day", F.to_date("date"))
    days = [r[0] for r in starts.select("day").distinct().orderBy(F.desc("day")).collect() if r[0] is not None]

    def of_day(day):
        runs = starts.filter(F.col("day") == F.lit(day)).select("shop_id", "run_id")
        since = F.col("fetched_at") >= F.lit(day)
        return sp.shop_prices(t.shops, sc.filter(since).join(runs, ["shop_id", "run_id"], "left_semi"),
                              pg.filter(since).join(runs, ["shop_id", "run_id"], "left_semi"))

    rows = latest_nonempty_rows(days, of_day)
    if rows is None:
        return _prices(t).filter(F.lit(False))
    return snapshots.latest_snapshot(rows, "date_key")


def shop_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily price snapshot of the chosen shops in the 22-column layout."""
    return _prices(Tables(spark, root))


def shop_showcases(spark: SparkSession, root: str) -> DataFrame:
    """Showcases to page through per shop run."""
    return src.shop_showcases(Tables(spark, root).showcase_responses)


def shop_pages(spark: SparkSession, root: str) -> DataFrame:
    """Listings of each showcase's pages up to the last page."""
    t = Tables(spark, root)
    return src.shop_pages(t.showcase_responses, t.shop_page_responses).drop("fetched_at")


def flatten_shop_listings(spark: SparkSession, root: str) -> DataFrame:
    """Shop listings with price, campaign and stats expanded into columns."""
    return src.flatten_shop_listings(Tables(spark, root).shop_page_responses).drop("labels")


def list_prices(spark: SparkSession, root: str) -> DataFrame:
    """Normal and sale price and discount of shop listings."""
    flat = src.flatten_shop_listings(Tables(spark, root).shop_page_responses)
    return sp.list_prices(flat, "sale_price_text", "original_price_fmt", "discount_text").select(
        "competitor_id", "normal_price", "sale_price", "discount")


def sold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Units sold read from shop listing labels."""
    flat = src.flatten_shop_listings(Tables(spark, root).shop_page_responses)
    return flat.select("competitor_id", sold_from_labels("labels").alias("sold"))


def promo_periods(spark: SparkSession, root: str) -> DataFrame:
    """Promotion period text of shop listings."""
    flat = src.flatten_shop_listings(Tables(spark, root).shop_page_responses)
    return flat.select("competitor_id", promo_period("start_date", "end_date").alias("promo"))


def conform_shop_prices(spark: SparkSession, root: str) -> DataFrame:
    """Shop listings in the snapshot layout, before dedupe."""
    t = Tables(spark, root)
    return sp.conform_shop_prices(t.shops, t.showcase_responses, t.shop_page_responses).select(
        "competitor_id", "competitor_skuid", "product", "normal_price", "sale_price", "discount", "web", "source",
        "date", "date_key")


def dedupe_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Shop snapshot rows with exact duplicates of a run kept once."""
    return _prices(Tables(spark, root)).select("competitor_id", "category", "sale_price", "date", "source")


def listing_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily price range of each shop listing."""
    return history.listing_price_history(_prices(Tables(spark, root)))


def shop_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose daily lowest price changed from the previous observed day."""
    return history.shop_price_changes(history.listing_price_history(_prices(Tables(spark, root))))


def assortment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Listings added to or removed from each shop between observed days."""
    return history.assortment_changes(_prices(Tables(spark, root)))


def promotion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per shop and day, how many listings are discounted and how deep."""
    return history.promotion_summary(_prices(Tables(spark, root)))


def sold_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Sold-count growth per listing between its first and last observed day."""
    return history.sold_velocity(_prices(Tables(spark, root)))


def _runs_by_day(spark: SparkSession, root: str) -> list[tuple[str, DataFrame]]:
    """The snapshot rows of each run day, oldest first, from one parse of the pages."""
    prices = stored(_prices(Tables(spark, root)).select(*history.CURRENT_COLUMNS, "date_key"), "shop-prices")
    days = [r[0] for r in prices.select("date_key").distinct().orderBy("date_key").collect()]
    return [(str(day), prices.filter(F.col("date_key") == F.lit(day))) for day in days]


def current_prices_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One current price row per shop listing after merging every run day into a keyed table."""
    path = scratch_path(spark, "current-prices")
    runs = _runs_by_day(spark, root)
    for _, run in runs:
        shop_history.merge_prices(run, path)
    return read_current(spark, path) if runs else history.current_price_rows(_prices(Tables(spark, root)))


def listing_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versioned name and price history of each shop listing, extended day by day."""
    path = scratch_path(spark, "listing-versions")
    runs = _runs_by_day(spark, root)
    for day, run in runs:
        shop_history.record_versions(run, path, day)
    if not runs:
        return history.listing_history_versions(history.run_observations(_prices(Tables(spark, root))))
    return shop_history.read_versions(spark, path)


def discount_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Listing counts and mean discount by shop and showcase with subtotals."""
    latest = _latest_prices(Tables(spark, root))
    agg = latest.rollup("source", "category").agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("listings"),
        F.avg("discount").alias("avg_discount"),
        F.avg("sale_price").alias("avg_sale_price"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return agg.select(level.alias("level"), "source", "category", "listings", "avg_discount", "avg_sale_price")


def approx_distinct_listings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listings per shop and day.

    Counted exactly in two aggregation stages (distinct keys with map-side
    combine, then a count per group), which meets any error bound and keeps
    no per-group state beyond one row per listing key.
    """
    prices = _prices(Tables(spark, root))
    return prices.select("source", "date_key", "competitor_id").distinct().groupBy("source", "date_key").agg(
        F.count("competitor_id").alias("distinct_listings"))


def listing_sample_audit(spark: SparkSession, root: str, seed: int = 17, rate: float = 0.01) -> DataFrame:
    """A reproducible 1 percent sample of latest-day listings per shop.

    Each (shop, listing) is kept when a hash of the pair and the seed falls
    below the rate, so the choice is independent per pair and stable.
    """
    latest = _latest_prices(Tables(spark, root))
    pairs = latest.groupBy("source", "competitor_id").agg(
        F.min("product").alias("product"), F.min("sale_price").alias("sale_price"))
    bucket = F.pmod(F.xxhash64(F.col("source"), F.col("competitor_id"), F.lit(seed)), F.lit(1_000_000))
    return pairs.filter(bucket < F.lit(int(rate * 1_000_000))).select(
        "source", "competitor_id", "product", "sale_price")


def near_duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different listings of one shop with nearly the same name."""
    latest = _latest_prices(Tables(spark, root))
    names = latest.select("source", "competitor_id", clean_name("product").alias("name")).filter(
        F.col("name").isNotNull() & F.col("competitor_id").isNotNull())
    return similar_pairs(names, "competitor_id", "name", ["source"], 90).select(
        "source", "left_id", "right_id", "similarity")


def cross_shop_product_groups(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of listings across shops whose names and sizes match."""
    latest = _latest_prices(Tables(spark, root))
    nodes = latest.groupBy("source", "competitor_id").agg(F.min("product").alias("product")).filter(
        F.col("competitor_id").isNotNull())
    keyed = nodes.select(
        F.concat_ws("|", "source", "competitor_id").alias("node"),
        clean_name("product").alias("name"), unit_size("product").alias("unit_size")).filter(
        F.col("unit_size").isNotNull() & F.col("name").isNotNull()).withColumn(
        "sized_name", F.concat_ws("|", "unit_size", "name")).filter(
        F.size(trigrams(normalized_for_trigrams(F.col("name")))) > 0)
    # Each distinct name is compared once, however many listings carry it.
    edges = similar_pairs(keyed, "sized_name", "name", ["unit_size"], 90).select(
        F.col("left_id").alias("src"), F.col("right_id").alias("dst"))
    linked = connected_components(edges).select(F.col("node").alias("sized_name"), F.col("label").alias("names"))
    grouped = keyed.join(linked, "sized_name", "left").select("node", F.coalesce("names", "sized_name").alias("names"))
    first = grouped.groupBy("names").agg(F.min("node").alias("label"), F.count("*").alias("n")).filter("n > 1")
    labels = grouped.join(first, "names").select("node", "label")
    prices = latest.select(F.concat_ws("|", "source", "competitor_id").alias("node"), "source", "competitor_id",
                           "sale_price")
    members = prices.join(labels, "node")
    groups = members.groupBy(F.col("label").alias("group_id")).agg(
        F.count_distinct("node").alias("group_size"), F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"))
    return members.select("source", "competitor_id", F.col("label").alias("group_id")).distinct().join(
        groups, "group_id").select("source", "competitor_id", "group_id", "group_size", "min_price", "max_price")


def discount_claim_check(spark: SparkSession, root: str) -> DataFrame:
    """Claimed normal prices of discounted listings against their last 30 days."""
    return history.discount_claims(listing_price_history(spark, root))


def top_discounts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k deepest discounts of each shop on the latest day."""
    latest = _latest_prices(Tables(spark, root))
    order = [F.col("discount").desc(), F.col("competitor_id").asc(), F.col("category").asc_nulls_first()]
    return ranking.top_k_per_group(latest, ["source"], order, k).select(
        "source", "rank", "competitor_id", "product", "category", "discount", "sale_price", "normal_price")


def sold_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units each shop listing is expected to sell next week, from its sold labels."""
    return history.sold_forecast(_prices(Tables(spark, root)))


def shop_price_index(spark: SparkSession, root: str) -> DataFrame:
    """How the prices of each official shop compare with the own catalog's costs, day by day."""
    t = Tables(spark, root)
    prices = sp.shop_price_rows(t.shops, t.showcase_responses, t.shop_page_responses).filter("ok")
    return price_index.shop_price_index(prices, t.products, t.costs)
