"""Similar-name pairs without comparing all pairs of a group.

A similarity of at least 90 needs ``hits >= 1.8 * max(|A|, |B|)``, so at
least 80 percent of each name's trigram entries occur in the other name. Put
the distinct trigrams of every name in one global order, rarest first, and
cut each name's list at the first trigram where the running count of its
entries exceeds 20 percent of the name's entries: the first trigram the two
names share lies inside both prefixes. Candidate pairs are therefore the
pairs whose prefixes share a trigram (prefix filtering, as in set-similarity
joins on MapReduce, Vernica et al., SIGMOD 2010), and each candidate is then
scored exactly. Rare trigrams come first, so the lists being joined are
short; no group emits all its pairs. Names are compared, not the ids that
carry them, so a name that many listings share costs one comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.similarity import normalized_for_trigrams, trigrams, with_normalized_score
from ..session import materialize


def prefix_share(min_score: int) -> float:
    """Largest fraction of a name's trigram entries that may be missing from
    the other name when the score is at least ``min_score``.

    From ``hits >= (s / 50) * M`` and ``b <= M`` follows ``a >= (s / 50 - 1) * M``,
    so at most ``(2 - s / 50) * |A|`` entries of A are missing from B.
    """
    return min(1.0, max(0.0, 2.0 - min_score / 50.0))


def similar_pairs(names: DataFrame, id_col: str, name_col: str, block_cols: list[str],
                  min_score: int = 90) -> DataFrame:
    """Pairs of different ids in the same block whose names score >= ``min_score``.

    ``names`` holds (block..., id, name) rows, names already cleaned. Returns
    block columns, ``left_id`` < ``right_id``, and the best similarity over
    all name pairs of the two ids.
    """
    missing = prefix_share(min_score)
    # Each name is normalized once; the table is read several times below, so it
    # is checkpointed in the shared folder rather than recomputed each time.
    base = (names.select(*block_cols, F.col(id_col).alias("id"), F.col(name_col).alias("name")).distinct()
            .select(*block_cols, "id", normalized_for_trigrams(F.col("name")).alias("norm")).distinct())
    holders = materialize(base.filter(F.length("norm") >= 3))
    # Ids with the same name are compared once, as that name.
    texts = holders.select(*block_cols, "norm").distinct().withColumn("grams", trigrams(F.col("norm")))
    entries = texts.select(*block_cols, "norm", F.size("grams").alias("n"), F.explode("grams").alias("g"))
    per_name = entries.groupBy(*block_cols, "norm", "n", "g").agg(F.count("*").alias("m"))
    freq = per_name.groupBy(*block_cols, "g").agg(F.count("*").alias("df"))
    ranked = per_name.join(freq, [*block_cols, "g"])
    w = Window.partitionBy(*block_cols, "norm").orderBy("df", "g").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = ranked.withColumn("cum", F.sum("m").over(w))
    prefix = materialize(cum.filter(F.col("cum") - F.col("m") <= F.lit(missing) * F.col("n")).select(
        *block_cols, "g", "norm", "n"))
    left = prefix.select(*block_cols, "g", F.col("norm").alias("left_norm"), F.col("n").alias("left_n"))
    right = prefix.select(*block_cols, "g", F.col("norm").alias("right_norm"), F.col("n").alias("right_n"))
    near = F.least("left_n", "right_n") >= F.lit(1 - missing) * F.greatest("left_n", "right_n")
    cands = left.join(right, [*block_cols, "g"]).filter((F.col("left_norm") <= F.col("right_norm")) & near).select(
        *block_cols, "left_norm", "right_norm").distinct()
    scored = materialize(with_normalized_score(cands, "left_norm", "right_norm").filter(F.col("similarity") >= min_score))
    one = holders.select(*block_cols, F.col("norm").alias("left_norm"), F.col("id").alias("a"))
    other = holders.select(*block_cols, F.col("norm").alias("right_norm"), F.col("id").alias("b"))
    # Two ids with one name meet twice, once in each order.
    pairs = scored.join(one, [*block_cols, "left_norm"]).join(other, [*block_cols, "right_norm"]).filter(
        (F.col("a") < F.col("b")) | ((F.col("a") > F.col("b")) & (F.col("left_norm") != F.col("right_norm"))))
    return pairs.groupBy(*block_cols, F.least("a", "b").alias("left_id"), F.greatest("a", "b").alias("right_id")).agg(
        F.max("similarity").alias("similarity"))
