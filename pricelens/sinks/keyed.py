"""Keyed tables that a run merges into without reading the whole table.

Rows lie in hash buckets of their keys. A run reads and rewrites only the
buckets that its own keys fall into, all in one step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import PART, read_parts, replace_parts

# Buckets of a table, about one for each gigabyte; it must stay the same for as long as the table is used.
BUCKETS = 16


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")


def merge_into(run: DataFrame, path: str, keys: list[str], merge: Callable[[DataFrame | None, DataFrame], DataFrame],
               buckets: int = BUCKETS) -> None:
    """Merge a run's rows into the table in ``path``.

    ``merge(stored, run)`` gets the stored rows of the touched buckets, None
    for a new table, and returns what these buckets hold from now on. At most
    one value for each bucket passes the driver. ``run`` is read twice.
    """
    touched = [r[0] for r in run.select(_bucket(keys, buckets)).distinct().collect()]
    if not touched:
        return
    try:
        stored = read_parts(run.sparkSession, path, touched)
    except FileNotFoundError:
        stored = None
    replace_parts(merge(stored, run).withColumn(PART, _bucket(keys, buckets)), path, touched)
