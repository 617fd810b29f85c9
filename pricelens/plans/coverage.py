"""The price check of every snapshot day at once: how far each product got, and
for how long its undercuts last.

The single-day run answers what is undercut today. These reports follow all
days: each day is judged by its own searches, details, costs and priority
month, with the day as a join key, so the history takes one plan, not a run a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import url_parts
from ..operators.filters import eligible_products, stock_above, worth_recheck
from ..sources.details import detail_offers
from .price_check import price_cut, price_matches_backfill

# How far a product can get in a day's price check, in order.
STAGES = ("not_searched", "rejected", "no_listings", "related", "found", "matched", "shortlisted", "offered", "reported")


def _stage(name: str) -> Column:
    return F.lit(STAGES.index(name))


def checked_matches(listings: DataFrame, details: DataFrame, costs: DataFrame, products: DataFrame,
                    priority: DataFrame) -> DataFrame:
    """(snapshot_day, product_id, stage, price_cut) of every match and each offer found for it.

    A match is shortlisted by the same rule as in the daily run, and looked up
    among the details fetched on its own day. ``stage`` is a place in
    ``STAGES``; ``price_cut`` is null for a match without an offer.
    """
    matches = price_matches_backfill(listings, costs, products, priority).select(
        "snapshot_day", "product_id", "url", "cogs",
        F.coalesce(worth_recheck() & url_parts("url")[3], F.lit(False)).alias("shortlisted")).distinct()
    offers = detail_offers(details).select(
        F.col("url").alias("offer_url"), F.to_date("fetched_at").alias("offer_day"), "price", "stock").distinct()
    joined = matches.join(offers, F.col("shortlisted") & (F.col("url") == F.col("offer_url"))
                          & (F.col("snapshot_day") == F.col("offer_day")), "left")
    cut = price_cut(F.col("cogs"), F.col("price"))
    stage = (F.when(~F.col("shortlisted"), _stage("matched")).when(F.col("offer_url").isNull(), _stage("shortlisted"))
             .when(stock_above(F.col("stock")) & (cut > 0.03), _stage("reported")).otherwise(_stage("offered")))
    return joined.select("snapshot_day", "product_id", stage.alias("stage"), cut.alias("price_cut"))


def due_products(days: DataFrame, products: DataFrame, priority: DataFrame) -> DataFrame:
    """(snapshot_day, product_id): eligible products on the priority list of each day's month."""
    months = days.withColumn("month_year", F.trunc("snapshot_day", "month"))
    listed = priority.select("month_year", "product_id").distinct()
    return months.join(listed, "month_year").join(eligible_products(products), "product_id", "left_semi").select(
        "snapshot_day", "product_id")


def price_check_coverage(outcomes: DataFrame, details: DataFrame, costs: DataFrame, products: DataFrame,
                         priority: DataFrame) -> DataFrame:
    """The furthest stage of each product due on each day that anything was searched.

    ``outcomes`` are the rows of ``search_outcomes``. With several responses or
    offers the furthest stage counts, so repeated rows change nothing.
    """
    searched = F.create_map(*[x for s in STAGES[1:5] for x in (F.lit(s), _stage(s))])
    first = outcomes.select("snapshot_day", "product_id", searched[F.col("outcome")].alias("stage"))
    later = checked_matches(outcomes.filter(F.col("outcome").isin("found", "related")), details, costs, products, priority)
    reached = first.unionByName(later.select("snapshot_day", "product_id", "stage")).groupBy("snapshot_day", "product_id").agg(
        F.max("stage").alias("stage"))
    due = due_products(outcomes.select("snapshot_day").distinct(), products, priority)
    names = F.array(*[F.lit(s) for s in STAGES])
    return due.join(reached, ["snapshot_day", "product_id"], "left").select(
        "snapshot_day", "product_id", F.get(names, F.coalesce("stage", _stage("not_searched"))).alias("stage"))


def undercut_streaks(listings: DataFrame, details: DataFrame, costs: DataFrame, products: DataFrame,
                     priority: DataFrame) -> DataFrame:
    """Unbroken runs of snapshot days on which a product was reported as undercut.

    Snapshot days are the days with any listing, numbered in order, so days
    without searches don't end a run, and a snapshot day without a report does.
    """
    days = listings.select("snapshot_day").distinct().select(
        "snapshot_day", F.row_number().over(Window.orderBy("snapshot_day")).alias("number"),
        F.max("snapshot_day").over(Window.partitionBy(F.lit(1))).alias("latest"))
    cuts = checked_matches(listings, details, costs, products, priority).filter(F.col("stage") == _stage("reported")).groupBy(
        "product_id", "snapshot_day").agg(F.max("price_cut").alias("price_cut"))
    order = Window.partitionBy("product_id").orderBy("number")
    runs = cuts.join(days, "snapshot_day").withColumn("run", F.col("number") - F.row_number().over(order))
    return runs.groupBy("product_id", "run").agg(
        F.min("snapshot_day").alias("first_day"), F.max("snapshot_day").alias("last_day"), F.count("*").alias("days"),
        F.max("price_cut").alias("max_price_cut"), F.max(F.col("snapshot_day") == F.col("latest")).alias("is_current")).drop("run")
