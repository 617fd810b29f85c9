"""Stored current prices and version histories of shop listings, kept up run by run.

A run costs as much as the listings it brings and the buckets they lie in, not
as the history: current prices and open versions are keyed tables, and closed
versions are only appended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import extend_versions, merge_current_prices, run_observations
from ..session import stored
from ..sinks.keyed import merge_into
from ..sinks.tables import read_current, read_parts, replace_part

KEYS = ["source", "competitor_id"]


def merge_prices(run: DataFrame, path: str) -> None:
    """Merge a run of snapshot rows into the current prices in ``path``; the order of runs doesn't matter."""
    merge_into(run.filter(F.col("sale_price").isNotNull()), path, KEYS, merge_current_prices)


def record_versions(run: DataFrame, path: str, name: str) -> None:
    """Add a run of snapshot rows to the version history in ``path``.

    Runs come in the order of their dates; for one that arrives later, the
    history has to be built anew. Versions that the run closes are stored under
    its ``name`` before the open ones change, so a run that stopped halfway, or
    ran before, can simply run again.
    """
    closed_path = os.path.join(path, "closed")

    def merge(current: DataFrame | None, observations: DataFrame) -> DataFrame:
        versions = stored(extend_versions(current, observations), "versions")
        closed = versions.filter(~F.col("is_current"))
        try:
            closed = closed.unionByName(read_parts(versions.sparkSession, closed_path, [name])).distinct()
        except FileNotFoundError:
            pass
        replace_part(closed, closed_path, name)
        return versions.filter("is_current")

    merge_into(stored(run_observations(run), "observations"), os.path.join(path, "open"), KEYS, merge)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all listings, open ones included."""
    return read_current(spark, os.path.join(path, "open")).unionByName(read_current(spark, os.path.join(path, "closed")))
