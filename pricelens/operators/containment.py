"""Joins on one text containing another, through an index of substrings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams(text: Column, length: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)


def join_contained(texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str, on: list[str]) -> DataFrame:
    """Pairs of rows with equal ``on`` columns where the text contains the pattern literally.

    Each pattern is looked up by its rarest three-character substring, or as a
    whole if it is shorter, so texts meet only patterns they share that
    substring with, never all patterns of their group. The empty pattern is in
    every text; a null text or pattern is in no pair.
    """
    text, pattern = F.col(text_col), F.col(pattern_col)
    pieces = F.array_distinct(F.concat(F.array(F.lit("")), *[_grams(text, n) for n in range(1, GRAM + 1)]))
    indexed = texts.filter(text.isNotNull()).withColumn("_gram", F.explode(pieces))
    common = indexed.groupBy(*on, "_gram").agg(F.count("*").alias("_texts"))
    own = F.when(F.length(pattern) < GRAM, F.array(pattern)).otherwise(_grams(pattern, GRAM))
    keys = patterns.filter(pattern.isNotNull()).select(*on, pattern_col).distinct()
    rarest = keys.withColumn("_gram", F.explode(own)).join(common, [*on, "_gram"]).groupBy(*on, pattern_col).agg(
        F.min(F.struct("_texts", "_gram"))["_gram"].alias("_gram"))
    found = indexed.join(rarest, [*on, "_gram"]).filter(text.contains(pattern)).drop("_gram")
    return found.join(patterns, [*on, pattern_col])
