"""Shared helpers of the job entry points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def latest_day(df: DataFrame, ts_col: str = "fetched_at") -> dt.date | None:
    """The latest fetch day of a landed table; reads one column only."""
    return df.select(F.max(F.to_date(ts_col))).first()[0]


def latest_ts(df: DataFrame, ts_col: str = "landed_at") -> dt.datetime | None:
    """The latest timestamp of a landed table; reads one column only."""
    return df.select(F.max(ts_col)).first()[0]


def default_as_of(t: Tables) -> dt.date:
    """The run day of the price check: the latest day searches were fetched."""
    return latest_day(t.search_responses)


def day_window(ts_col: str, day: dt.date, days: int = 1):
    """``ts_col`` within [day, day + days), as a range parquet can push down."""
    start = dt.datetime.combine(day, dt.time(0, 0))
    return (F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(start + dt.timedelta(days=days)))


def latest_nonempty_rows(days: list[dt.date], rows_for_day) -> DataFrame | None:
    """The rows of the latest of ``days`` (newest first) that has any.

    Only the raw rows of the day tried are parsed, so finding the latest
    snapshot day costs one day's parse instead of a full one. Each tried
    day's rows are checkpointed into the shared folder, so the day found is
    not computed a second time.
    """
    from ..session import materialize

    for day in days:
        rows = rows_for_day(day)
        rows = materialize(rows)
        if rows.limit(1).count() > 0:
            return rows
    return None


def fetch_days(df: DataFrame, ts_col: str = "fetched_at") -> list[dt.date]:
    """Distinct fetch days of a landed table, newest first; reads one column."""
    return [r[0] for r in df.select(F.to_date(ts_col).alias("d")).distinct().orderBy(F.desc("d")).collect()
            if r[0] is not None]
