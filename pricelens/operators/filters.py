"""Row filters of the price check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.similarity import HOUSE_BRANDS
from ..functions.text import unit_size

# Own-catalog categories never price checked.
EXCLUDED_CATEGORIES = (
    "Special Deals [OFF]",
    "Official Merchandise",
    "[OFF} Kesehatan",
    "House Kitchen ( Raw Material )",
    "Internal Warehouse",
    "Diskon s.d 40%",
    "Tiket",
    "Voucher Langganan",
)

# Substrings of a lowercased product name that exclude it: the house brands
# and "test" (which also catches "latest").
NAME_EXCLUDES = HOUSE_BRANDS + ("test",)

# Seller cities close enough to deliver, compared exactly; '' is an unknown city.
NEARBY_CITIES = (
    "Jakarta Selatan", "Jakarta Pusat", "Jakarta Barat", "Jakarta Timur", "Jakarta Utara",
    "Bogor", "Kab. Bogor", "Depok", "Tangerang", "Tangerang Selatan", "Kab. Tangerang",
    "Bekasi", "Kab. Bekasi", "",
)


def eligible_products(products: DataFrame, name_excludes=NAME_EXCLUDES,
                      category_excludes=EXCLUDED_CATEGORIES, status: str = "SOURCE") -> DataFrame:
    """Own products allowed for price checking."""
    name = F.lower(F.col("product_name"))
    cond = (F.col("source_status") == status) & F.col("product_name").isNotNull() \
        & F.col("l1_category_name").isNotNull() & ~F.col("l1_category_name").isin(*category_excludes)
    for word in name_excludes:
        cond = cond & ~name.contains(word)
    return products.filter(cond)


def region_filter(listings: DataFrame, cities=NEARBY_CITIES, city_col: str = "city") -> DataFrame:
    """Listings whose seller city is nearby or empty; null cities drop out."""
    return listings.filter(F.col(city_col).isin(*cities))


def brand_filter(pairs: DataFrame, name_col: str = "name", brand_col: str = "brand_name") -> DataFrame:
    """Pairs whose lowercased listing name contains the brand literally."""
    return pairs.filter(F.lower(F.col(name_col)).contains(F.lower(F.col(brand_col))))


def unit_match(pairs: DataFrame, keyword_col: str = "keyword", name_col: str = "name") -> DataFrame:
    """Pairs whose keyword and listing sizes are both present and equal as text."""
    left, right = unit_size(F.col(keyword_col)), unit_size(F.col(name_col))
    return pairs.filter(left == right).withColumn("match_units", F.lit("units matched"))


def stock_above(stock: Column, min_stock: int = 50) -> Column:
    """Whether a stock text is a run of digits above ``min_stock``."""
    return stock.rlike(r"^[0-9]+\z") & (stock.try_cast("decimal(38,0)") > F.lit(min_stock))


def in_stock(offers: DataFrame, min_stock: int = 50, stock_col: str = "stock") -> DataFrame:
    """Offers whose stock is a run of digits above ``min_stock``."""
    return offers.filter(stock_above(F.col(stock_col), min_stock))


def worth_recheck(min_gap: float = 0.10, min_score: int = 50) -> Column:
    """Whether a match's price gap and similarity are both strictly above thresholds."""
    return (F.col("price_gap") > min_gap) & (F.col("similarity") > min_score)


def recheck_filter(matches: DataFrame, min_gap: float = 0.10, min_score: int = 50) -> DataFrame:
    """Matches that are worth a stock check."""
    return matches.filter(worth_recheck(min_gap, min_score))
