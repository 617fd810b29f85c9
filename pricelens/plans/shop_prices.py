"""Official shop price snapshot: today's prices, promotions, discounts and
sales counts of chosen shops, in a fixed 22-column layout.

All shops and runs go through one plan: showcases, pages up to the last
one, listing expansion, price cleaning, then the layout. The per-run tables
(chosen showcases with their last page, run start times, shop labels) are
small relative to the listings, so AQE broadcasts them from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_price, promo_period, sold_from_labels, strip_ws, whole_number
from ..sources.shops import shop_pages

SITE = "marketplace"

SNAPSHOT_COLUMNS = (
    "competitor_id", "competitor_skuid", "product", "category", "unit", "normal_price", "sale_price",
    "unit_price", "promo", "discount", "quantity", "sameday_quantity", "sold", "stock_type", "out_of_stock",
    "web", "source", "review_count", "rating", "date", "own_id", "url", "date_key",
)

BLANK_COLUMNS = ("unit", "unit_price", "quantity", "sameday_quantity", "stock_type", "out_of_stock", "own_id")


def list_prices(listings: DataFrame, sale_col: str = "price_text", original_col: str = "original_price_fmt",
                discount_col: str = "discounted_percentage") -> DataFrame:
    """Sale price, normal price (the sale price when no original is given) and
    discount (0 when none is given) of shop listings."""
    sale = normalize_price(sale_col)
    original_clean = strip_ws(F.replace(F.replace(F.col(original_col), F.lit("Rp"), F.lit("")),
                                        F.lit("."), F.lit("")))
    normal = F.when(F.coalesce(original_clean, F.lit("")) == "", sale).otherwise(normalize_price(original_col))
    disc = F.col(discount_col)
    discount = F.when(F.coalesce(strip_ws(disc), F.lit("")) == "", F.lit(0)).otherwise(
        whole_number(strip_ws(disc), "int"))
    return listings.withColumns({"sale_price": sale, "normal_price": normal, "discount": discount})


def run_starts(showcases: DataFrame, pages: DataFrame) -> DataFrame:
    """The first fetch time of each shop run over its showcase and page responses."""
    times = showcases.select("shop_id", "run_id", "fetched_at").unionByName(
        pages.select("shop_id", "run_id", "fetched_at"))
    return times.groupBy("shop_id", "run_id").agg(F.min("fetched_at").alias("date"))


def shop_price_rows(shops: DataFrame, showcases: DataFrame, pages: DataFrame) -> DataFrame:
    """Snapshot rows of every shop run before dedupe, with ``ok`` false for a
    listing whose sale price is not a whole number."""
    listings = shop_pages(showcases, pages)
    priced = list_prices(listings)
    with_run = priced.join(run_starts(showcases, pages), ["shop_id", "run_id"]).join(
        shops.select("shop_id", "source"), "shop_id")
    blanks = {c: F.lit("") for c in BLANK_COLUMNS}
    rows = with_run.select(
        F.col("product_id").alias("competitor_id"),
        F.col("product_id").alias("competitor_skuid"),
        F.col("name").alias("product"),
        "category",
        blanks["unit"].alias("unit"),
        "normal_price", "sale_price",
        blanks["unit_price"].alias("unit_price"),
        promo_period("start_date", "end_date").alias("promo"),
        "discount",
        blanks["quantity"].alias("quantity"),
        blanks["sameday_quantity"].alias("sameday_quantity"),
        sold_from_labels("labels").alias("sold"),
        blanks["stock_type"].alias("stock_type"),
        blanks["out_of_stock"].alias("out_of_stock"),
        F.lit(SITE).alias("web"),
        "source", "review_count", "rating", "date",
        blanks["own_id"].alias("own_id"),
        F.col("product_url").alias("url"),
        F.to_date("date").alias("date_key"),
        "shop_id", "run_id",
    )
    return rows.withColumn("ok", F.col("sale_price").isNotNull())


def conform_shop_prices(shops: DataFrame, showcases: DataFrame, pages: DataFrame) -> DataFrame:
    """The 22-column layout with date key, one row per listing, before dedupe."""
    return shop_price_rows(shops, showcases, pages).filter("ok").select(*SNAPSHOT_COLUMNS)


def shop_prices(shops: DataFrame, showcases: DataFrame, pages: DataFrame) -> DataFrame:
    """Daily price snapshot of the chosen shops; exact duplicates within a run
    (equal in every column, run time included) are kept once."""
    return conform_shop_prices(shops, showcases, pages).dropDuplicates()
