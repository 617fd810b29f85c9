"""Spark session helpers and table access."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The tables a data folder holds, one parquet file or folder each.
TABLES = (
    "products",
    "priority",
    "costs",
    "shops",
    "search_responses",
    "detail_responses",
    "category_tree",
    "facet_responses",
    "category_responses",
    "showcase_responses",
    "shop_page_responses",
)


def build_session(app: str = "pricelens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session tuned for the jobs of this library.

    AQE stays on so that shuffle partitions coalesce and skewed joins split at
    run time; the session time zone is UTC because every timestamp in the
    data is a naive local time that must not shift.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of a data folder."""
    path = os.path.join(root, f"{name}.parquet")
    return spark.read.parquet(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own. Spark makes a folder
    of its own below the one it is given, so it is told only once.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if not configured and not current:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder on this cluster")
        configured = tempfile.mkdtemp(prefix="pricelens-ckpt-")
    if not current:
        context.setCheckpointDir(configured)
    return configured or current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for an intermediate table."""
    root = checkpoint_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    For results that several later steps read in part: the files are columnar
    and compressed, and no executor's memory holds them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a checkpoint in the shared folder.

    An eager checkpoint computes its input once to count it and once more to
    write it, unless the input is persisted; persisting first makes it one
    computation. The persisted copy is released once the files are written,
    and the checkpoint, not an executor's memory, is what later reads use.
    """
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.checkpoint(eager=True)
    held.unpersist()
    return out
