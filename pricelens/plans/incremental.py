"""Incremental load of newly landed search responses that survives stops.

Rows are taken in batches of landing time: each batch covers the landing
interval (marker, marker + span], capped at the newest landed row seen when
the run starts. A batch writes its listings and rejects into sub-partitions
keyed by the batch's upper bound, with dynamic partition overwrite, and only
then moves the progress marker. A run stopped anywhere redoes at most the
batch it was in, and redoing a batch overwrites its own sub-partitions, so
no row is lost or doubled. Late rows land in the partition of their own
snapshot day, because partitions follow ``fetched_at``, not ``landed_at``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.tables import read_current, replace_table
from ..sources.ingest import parse_responses, request_key
from ..sources.search import search_listings

STATE_SCHEMA = "done_through timestamp_ntz, planned_through timestamp_ntz"


def _paths(root: str) -> dict[str, str]:
    return {n: os.path.join(root, n) for n in ("search_listings", "search_rejects", "progress")}


def read_state(spark: SparkSession, root: str) -> tuple[dt.datetime | None, dt.datetime | None]:
    """(landed time loaded through, landed time of the batch in progress)."""
    path = _paths(root)["progress"]
    try:
        row = read_current(spark, path).first()
    except FileNotFoundError:
        return None, None
    return (row["done_through"], row["planned_through"]) if row else (None, None)


def _write_state(spark: SparkSession, root: str, done, planned) -> None:
    replace_table(spark.createDataFrame([(done, planned)], STATE_SCHEMA), _paths(root)["progress"])


def load_batch(responses: DataFrame, root: str, low: dt.datetime | None, high: dt.datetime) -> None:
    """Write the listings and rejects of rows landed in (low, high]."""
    paths = _paths(root)
    window = F.col("landed_at") <= F.lit(high)
    if low is not None:
        window = window & (F.col("landed_at") > F.lit(low))
    batch = responses.filter(window)
    key = high.strftime("%Y%m%dT%H%M%S%f")
    parsed = parse_responses(batch, "search_responses")
    listings = search_listings(batch, parsed.filter("ok").drop("ok", "reason")).withColumn("batch", F.lit(key))
    (listings.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_day", "batch").parquet(paths["search_listings"]))
    rejects = parsed.filter(~F.col("ok")).select(
        request_key("search_responses").alias("request_key"), "fetched_at", "landed_at", "reason",
        F.lit(key).alias("batch"))
    (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(paths["search_rejects"]))


def plan_and_write_batch(spark: SparkSession, responses: DataFrame, root: str, newest: dt.datetime,
                         span: dt.timedelta = dt.timedelta(days=1)) -> dt.datetime | None:
    """Write the next batch, or redo the one a stop interrupted; returns its
    upper bound, or None when everything up to ``newest`` is loaded.

    The bound is recorded before writing, so a redo covers exactly the same
    rows and overwrites the same sub-partitions.
    """
    done, planned = read_state(spark, root)
    if planned is not None and (done is None or planned > done):
        high = planned
    else:
        if done is not None and done >= newest:
            return None
        start = done if done is not None else responses.agg(F.min("landed_at")).first()[0]
        high = min(start + span, newest)
        _write_state(spark, root, done, high)
    load_batch(responses, root, done, high)
    return high


def incremental_search_load(spark: SparkSession, responses: DataFrame, root: str,
                            span: dt.timedelta = dt.timedelta(days=1), max_batches: int | None = None) -> int:
    """Load newly landed responses batch by batch; returns batches done."""
    newest = responses.agg(F.max("landed_at")).first()[0]
    if newest is None:
        return 0
    done = 0
    while max_batches is None or done < max_batches:
        high = plan_and_write_batch(spark, responses, root, newest, span)
        if high is None:
            break
        _write_state(spark, root, high, high)
        done += 1
    return done


def read_loaded_listings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_paths(root)["search_listings"]).drop("batch")
