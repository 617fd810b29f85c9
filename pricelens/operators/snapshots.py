"""Snapshot-table operators: latest day, day costs, dedupe and union."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, day_col: str = "snapshot_day") -> DataFrame:
    """All rows of the table's latest day, not each key's latest row.

    The latest day is a one-row aggregate, so the semi join broadcasts a
    single value whatever the table size.
    """
    latest = df.agg(F.max(day_col).alias(day_col))
    return df.join(F.broadcast(latest), day_col, "left_semi")


def as_date(value) -> Column:
    """A date literal from a ``date``, ISO text or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_start(as_of) -> Column:
    return F.trunc(as_date(as_of), "month")


def current_costs(costs: DataFrame, as_of) -> DataFrame:
    """Distinct (product, cost) pairs on ``as_of``; conflicting costs both stay."""
    return costs.filter(F.col("date_key") == as_date(as_of)).select("product_id", "cogs").distinct()


def dedupe_snapshot(df: DataFrame) -> DataFrame:
    """Rows equal in every column, the run time included, are kept once."""
    return df.dropDuplicates()


def union_listings(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name; missing columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
