"""Remove lines that stand on many sites.

Each line is known by a hash. The sites that show it are gathered in a
HyperLogLog sketch; lines whose estimate lies near the threshold get an exact
distinct count. A site counts only by a document that holds enough other text.
Where a whole document was copied, nearly all of its lines are about as
frequent as the line at hand; such copies are left to the removal of near
duplicates, since cutting their lines would leave fragments behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import read_table, stored

# log2 of the buckets of a site sketch; its standard error is 1.04 / sqrt(2 ** SKETCH_BITS).
SKETCH_BITS = 8
# Estimates within this share of the threshold are counted exactly: four standard errors.
NEAR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
# Steps in which a line's frequency is told, for each doubling.
OCTAVE = 8


def spread_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                 min_sites: int = 5, min_words: int = 5, copied: float = 0.75) -> DataFrame:
    """Lines of at least ``min_words`` words that stand on ``min_sites`` sites or more.

    Lines are compared in lower case without outer white space. A document is
    a copy, as seen from one of its lines, if lines at least half as frequent
    as that one make up ``copied`` of its text or more; its site doesn't count
    for the line. Returns (line, first_id, first_key, first_at): the line's
    hash and its first occurrence. Null sites count as one site.
    """
    lines = _lines(docs, id_col, text_col, site_col, min_words)
    several = lines.groupBy("line").agg(F.min("site").alias("a"), F.max("site").alias("b"), F.count("*").alias("times")).filter(
        "a < b").select("line", F.floor(OCTAVE * F.log2("times")).cast("int").alias("pitch"))
    as_frequent = Window.partitionBy("row").orderBy("pitch").rangeBetween(-OCTAVE, Window.unboundedFollowing)
    own = F.sum("length").over(as_frequent) < copied * F.col("of_length")
    shown = stored(lines.join(several, "line").select(
        "line", "wordy", "id", "key", "at", F.when(own, F.col("site")).alias("site")).filter("wordy"), "repeated-lines")
    merged = shown.groupBy("line").agg(
        F.min(F.struct("id", "key", "at")).alias("first"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("estimate")).filter(
        F.col("estimate") >= F.floor(F.lit(min_sites * (1 - NEAR))))
    merged = stored(merged, "spread-lines")
    clear = F.col("estimate") > F.ceil(F.lit(min_sites * (1 + NEAR)))
    exact = shown.filter("site is not null").join(merged.filter(~clear).select("line"), "line", "left_semi").select(
        "line", "site").distinct().groupBy("line").count().filter(F.col("count") >= min_sites).select("line")
    found = merged.filter(clear).unionByName(merged.join(exact, "line", "left_semi"))
    return found.select("line", F.col("first.id").alias("first_id"), F.col("first.key").alias("first_key"),
                        F.col("first.at").alias("first_at"))


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str, min_words: int) -> DataFrame:
    """One row per line that isn't blank: its hash and length, its site, and its document and place."""
    wordy = r"^\s*(\S+\s+){%d}\S" % (min_words - 1)
    parts = F.transform(F.split(F.col(text_col), "\n"), lambda x: F.struct(
        F.xxhash64(F.lower(F.trim(x))).alias("line"), F.length(x).alias("length"), x.rlike(wordy).alias("wordy"),
        x.rlike(r"\S").alias("filled")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"),
                       F.xxhash64(site_col).alias("site"), F.length(text_col).alias("of_length"), parts.alias("parts"))
    return rows.select("*", F.posexplode("parts").alias("at", "part")).filter("part.filled").select(
        "row", "id", "key", "site", "of_length", "at", "part.line", "part.length", "part.wordy")


def drop_spread_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                      min_sites: int = 5, min_words: int = 5) -> DataFrame:
    """Every document without the lines that stand on many sites.

    Returns (doc, text, lines_removed): ``doc`` is the input row as a struct,
    ``text`` what remains of its text. The first occurrence of a line stays,
    in the document with the smallest id. Null and empty texts stay as they
    are; repeated rows are treated alike.
    """
    spread = spread_lines(docs, id_col, text_col, site_col, min_sites, min_words)
    again = _lines(docs, id_col, text_col, site_col, min_words).filter("wordy").join(spread, "line").filter(
        ~(F.col("id").eqNullSafe(F.col("first_id")) & (F.col("key") == F.col("first_key"))
          & (F.col("at") == F.col("first_at"))))
    cuts = again.groupBy(F.col("id").alias("cut_id"), F.col("key").alias("cut_key")).agg(
        F.collect_set("at").alias("cut"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"))
    text = F.col(f"doc.`{text_col}`")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("cut", i)), "\n")
    return rows.join(cuts.hint("shuffle_hash"), (F.col("key") == F.col("cut_key")) & F.col("id").eqNullSafe(
        F.col("cut_id")), "left").select(
        "doc", F.when(F.col("cut").isNull(), text).otherwise(left).alias("text"),
        F.coalesce(F.size("cut"), F.lit(0)).alias("lines_removed"))


def documents_without_spread_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's text without cross-site boilerplate, and how many lines went."""
    return drop_spread_lines(read_table(spark, sf_dir, "documents")).select("doc.doc_id", "text", "lines_removed")
