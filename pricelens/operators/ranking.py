"""Top-k and order statistics per group that stay safe under skewed groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    A first pass ranks rows within (group, salt) buckets and keeps k per
    bucket, so a group holding a third of all rows is spread over
    ``salt_buckets`` tasks; the final ranking then sees at most
    ``k * salt_buckets`` rows per group. The salt is a hash of the whole row,
    so reruns choose the same rows.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return local.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)


def lower_median(df: DataFrame, group_cols: list[str], value_col: str, min_rows: int = 1) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest value) per group.

    Values are first counted per (group, value), so the window that finds the
    median row sees one row per distinct value, never one per input row.
    Groups with fewer than ``min_rows`` values are left out.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*group_cols).orderBy(value_col)
    total = Window.partitionBy(*group_cols)
    ranked = counts.select(
        *group_cols, value_col,
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(total).alias("_n"))
    median_rank = F.ceil(F.col("_n") / F.lit(2))
    return (
        ranked.filter((F.col("_n") >= min_rows) & (F.col("_cum") >= median_rank))
        .groupBy(*group_cols)
        .agg(F.min(value_col).alias("median"), F.first("_n").alias("rows"))
    )


def median(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Exact median per group; with an even number of values, the mean of the middle two.

    As in ``lower_median``, the window sees one row per distinct value.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count("*").alias("_c"))
    upto = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"_cum": F.sum("_c").over(upto), "_n": F.sum("_c").over(Window.partitionBy(*group_cols))})

    def holds(place: Column) -> Column:
        return ((F.col("_cum") >= place) & (F.col("_cum") - F.col("_c") < place)).cast("int")

    weight = holds(F.floor((F.col("_n") + 1) / 2)) + holds(F.floor(F.col("_n") / 2) + 1)
    return ranked.withColumn("_w", weight).filter("_w > 0").groupBy(*group_cols).agg(
        (F.sum(F.col(value_col) * F.col("_w")) / 2).alias("median"))
