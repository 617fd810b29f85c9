"""Mix sources to target weights by Pareto order sampling.

A source whose target is r times its size takes every document floor(r) times
for certain. The rest of its target is a sample of fixed size, in which longer
documents are likelier: each document gets random odds divided by the odds of
its inclusion, and the documents of the smallest values are taken until their
words fill the quota. The random odds of a document depend on its own id and
text alone, so reruns agree and a lost task changes nothing.

No source is ever sorted as a whole. Its values are counted in ``SLOTS`` equal
ranges first, and only the range in which the quota is reached is ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import read_table, stored

# Ranges of the sampling value whose words are summed before any ranking.
SLOTS = 65_536
# Classes of document size in each doubling; documents of a class are equally likely.
CLASSES = 4


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, cap: float = 3.0) -> DataFrame:
    """Words each source should give, from (source, source_size).

    Sources in code-point order, null last, weigh 1, 2, 3, repeating, and
    share the total size by weight. None gets more than ``cap`` times its
    size; what exceeds that is shared by weight among the others. Sorted by
    cap per weight, the sources that stop at their cap come first, so one
    running sum finds the level at which the rest share. One row per source.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.withColumn("weight", (F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1).withColumn(
        "most", cap * F.col("source_size"))
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    open_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    first_open = F.min(F.when(F.col("share") * F.col("weight") < F.col("most"), F.struct(
        F.col("most") / F.col("weight"), F.col("share")))).over(everything)
    return ranked.withColumn("share", open_words / open_weight).withColumn("level", first_open["share"]).select(
        "source", "source_size",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                cap: int = 3, seed: int = 17, lean: float = 0.5) -> DataFrame:
    """Every row of ``docs`` with the number of copies the mix takes of it.

    Returns (doc, size, source_size, target, copies): ``doc`` is the input row
    as a struct, so no column name can clash. ``size`` is its words,
    ``target`` the words wanted of its source, and ``copies`` 0 to ``cap``.
    Within a source the chance of the last copy grows with ``size ** lean``,
    up to certainty; with ``lean`` 0 all documents are equally likely.
    Null texts and texts without words have size 0; null is a source of its
    own. Repeated rows have the same sampling value and are taken or left
    together. The words taken of a source differ from its target by half of
    one document, or of one group of repeated rows.
    """
    drawn = F.xxhash64(F.lit(seed), F.col(f"doc.`{id_col}`"), F.col(f"doc.`{text_col}`"))
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.col(f"doc.`{source_col}`").alias("source"), word_count(F.col(f"doc.`{text_col}`")).alias("size"),
        ((F.pmod(drawn, F.lit(1 << 52)) + 0.5) / (1 << 52)).alias("u"))
    light = stored(rows.select("source", "size", "u"), "mix-sizes")
    plan = source_targets(light.groupBy("source").agg(F.sum("size").alias("source_size")), cap)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("whole", F.floor(ratio)).withColumn(
        "quota", F.col("target") - F.col("whole") * F.col("source_size"))
    chances = stored(_inclusion(light, stored(plan, "mix-targets"), lean), "mix-chances")
    last = _last_taken(light, chances)
    # Written out, the limits have a known size, and Spark broadcasts them while they are few.
    limits = stored(chances.join(last, chances["of"].eqNullSafe(last["full"]), "left").drop("full", "quota"), "mix-limits")
    extra = F.coalesce(_value() <= F.col("last_value"), F.lit(False)).cast("int")
    return rows.join(limits, rows["source"].eqNullSafe(limits["of"]) & (_size_class() == limits["size_class"])).select(
        "doc", "size", "source_size", "target", (F.col("whole") + extra).cast("int").alias("copies"))


def _size_class() -> Column:
    return F.floor(CLASSES * F.log2(F.greatest("size", F.lit(1)))).cast("int")


def _value() -> Column:
    """Random odds divided by the odds of inclusion: 0 where inclusion is certain, null where it is impossible."""
    return F.when(F.col("inclusion") > 0, F.col("u") / (1 - F.col("u")) * ((1 - F.col("inclusion")) / F.col("inclusion")))


def _inclusion(light: DataFrame, plan: DataFrame, lean: float) -> DataFrame:
    """The chance of a document's last copy, one row for each source and size class.

    Chances are proportional to a weight that grows with size, and the words
    expected add up to the source's quota. From the largest class down,
    classes whose chance would reach 1 are certain, and the others share what
    is left of the quota.
    """
    classes = light.groupBy(F.col("source").alias("of"), _size_class().alias("size_class")).agg(F.sum("size").alias("words"))
    source = Window.partitionBy("of")
    down = source.orderBy(F.col("size_class").desc())
    larger = F.coalesce(F.sum("words").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weighed = F.sum(F.col("words") * F.col("weight")).over(down.rowsBetween(0, Window.unboundedFollowing))
    shared = classes.join(plan, classes["of"].eqNullSafe(plan["source"])).withColumn(
        "weight", F.pow(F.lit(2.0), F.col("size_class") * (lean / CLASSES))).withColumn(
        "scale", F.when(weighed > 0, (F.col("quota") - larger) / F.when(weighed > 0, weighed)))
    open_scale = F.max(F.when(F.col("scale") * F.col("weight") < 1, F.struct("size_class", "scale"))).over(source)["scale"]
    return shared.withColumn("inclusion", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(
        open_scale * F.col("weight"), F.lit(0.0))))).select(
        "of", "size_class", "source_size", "target", "whole", "quota", "inclusion")


def _last_taken(light: DataFrame, chances: DataFrame) -> DataFrame:
    """(full, last_value): the value of the last document in each source's sample, null for an empty one."""
    wanted = chances.filter("quota > 0").select("of", "size_class", "quota", "inclusion")
    valued = light.filter("size > 0").join(wanted, F.col("source").eqNullSafe(F.col("of")) & (
        _size_class() == F.col("size_class"))).select("of", "quota", "size", _value().alias("value")).withColumn(
        "slot", F.floor(SLOTS * (F.col("value") / (1 + F.col("value")))))
    before = Window.partitionBy("of").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = valued.groupBy("of", "slot", "quota").agg(F.sum("size").alias("words"), F.max("value").alias("top")).select(
        "of", "slot", "quota", "words", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("below"),
        F.max("top").over(before).alias("below_value"))
    reached = slots.filter("below < quota and below + words >= quota").select(
        F.col("of").alias("full"), F.col("slot").alias("full_slot"), "below", "below_value")
    within = valued.join(reached, F.col("of").eqNullSafe(F.col("full")) & (F.col("slot") == F.col("full_slot")))
    # Rows of the same value count as one step, since they are taken together.
    steps = within.groupBy("full", "quota", "below", "below_value", "value").agg(F.sum("size").alias("words"))
    after = F.col("below") + F.sum("words").over(Window.partitionBy("full").orderBy("value"))
    return steps.withColumn("after", after).groupBy("full").agg(F.coalesce(
        F.max(F.when(F.col("after") - F.col("words") / 2 <= F.col("quota"), F.col("value"))),
        F.max("below_value")).alias("last_value"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words the mix takes of each document: doc_id, size, source_size, target, taken."""
    mixed = mix_sources(read_table(spark, sf_dir, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
