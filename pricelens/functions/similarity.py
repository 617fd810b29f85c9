"""Trigram name similarity as a native Spark expression.

For each name: lowercase; delete whole stop words; replace the first whole
retailer word by its first two letters in upper case; delete spaces and a set
of punctuation characters; list every three-character substring, keeping
repeats. With lists A and B, ``hits`` counts the entries of A found in B plus
the entries of B found in A, and

    score = floor(100 * hits / (0.01 + max(|A|, |B|)) / 2)

which runs from 0 to 99 and is symmetric. It is neither Jaccard nor Dice.

``hits`` is counted without comparing every pair of entries: the distinct
trigrams the names share come from ``array_intersect``, and one lookahead
pattern made of them counts, in each normalized name, every position where
a shared trigram starts, which is that name's entries found in the other.
Everything stays in the JVM: regular expressions and array functions, no
Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words deleted before scoring: size units and marketing words.
STOP_WORDS = ("g", "kg", "ml", "l", "gr", "goods", "daun", "murah", "promo", "diskon", "termurah")

# House brands of the retailer; they are deleted as stop words too.
HOUSE_BRANDS = ("kedaiku", "1ntergalaksi")

# Grocery retailers whose first mention is shortened to two capital letters.
RETAILER_WORDS = ("segari", "sayurbox", "happyfresh", "alfamart", "indomaret")

# Characters deleted after the word rules: space - _ . , ' " / ( )
STOP_CHARS = "[-_ .,'\"/()]"

_WB_BEFORE = "(?<![0-9A-Za-z_])"
_WB_AFTER = "(?![0-9A-Za-z_])"


def _word_pattern(words) -> str:
    return _WB_BEFORE + "(" + "|".join(re.escape(w) for w in words) + ")" + _WB_AFTER


def _first_word_shortened(s: Column, retailer_words) -> Column:
    """Replace only the first whole retailer word by its first two letters in
    upper case.

    One constant pattern per word: the word is replaced only where no retailer
    word starts before it and no upper-case letter (an earlier replacement;
    the text is lowercased) precedes it, so exactly the first occurrence of
    the earliest retailer word is shortened. Each step reads the text once,
    which keeps the expression small enough for whole-stage code generation.
    """
    any_word = _word_pattern(retailer_words)
    for word in retailer_words:
        prefix = "^((?:(?!" + any_word + ")[^A-Z])*?)"
        pattern = prefix + _WB_BEFORE + re.escape(word) + _WB_AFTER
        s = F.regexp_replace(s, pattern, "$1" + word[:2].upper())
    return s


def normalized_for_trigrams(name: Column, stop_words=STOP_WORDS + HOUSE_BRANDS,
                            retailer_words=RETAILER_WORDS) -> Column:
    """The text whose trigrams are compared."""
    s = F.regexp_replace(F.lower(name), _word_pattern(stop_words), "")
    s = _first_word_shortened(s, retailer_words)
    return F.regexp_replace(s, STOP_CHARS, "")


def trigrams(text: Column) -> Column:
    """Every three-character substring of ``text``, repeats kept, in order."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(.{3}))"), 1)


_REGEX_SPECIALS = r"([\\^$.|?*+()\[\]{}])"
_SEP = "\u0001"


def _score(sa: Column, sb: Column, ga: Column, gb: Column, common: Column) -> Column:
    escaped = F.regexp_replace(F.array_join(common, _SEP), _REGEX_SPECIALS, r"\\$1")
    starts = F.concat(F.lit("(?s)(?=("), F.translate(escaped, _SEP, "|"), F.lit("))"))

    def hits(text: Column, grams: Column) -> Column:
        # Where no trigram comes twice, each shared one is one entry.
        return F.when((F.size(common) == 0) | (F.size(F.array_distinct(grams)) == F.size(grams)), F.size(common)).otherwise(
            F.size(F.regexp_extract_all(text, starts, 1)))

    longest = F.greatest(F.size(ga), F.size(gb))
    raw = F.floor(F.lit(100.0) * (hits(sa, ga) + hits(sb, gb)) / (F.lit(0.01) + longest) / F.lit(2.0))
    return F.when(sa.isNotNull() & sb.isNotNull(), raw.cast("int"))


def score_normalized(sa: Column, sb: Column) -> Column:
    """Score two normalized names; null when either is null."""
    ga, gb = trigrams(sa), trigrams(sb)
    return _score(sa, sb, ga, gb, F.array_intersect(ga, gb))


def name_similarity(left: Column, right: Column, stop_words=STOP_WORDS + HOUSE_BRANDS,
                    retailer_words=RETAILER_WORDS) -> Column:
    """Similarity of two names from 0 to 99; null when either name is null."""
    return score_normalized(normalized_for_trigrams(left, stop_words, retailer_words),
                            normalized_for_trigrams(right, stop_words, retailer_words))


def _splice(side: str) -> Column:
    """The text of column ``side`` with its first retailer word (found at
    ``<side>_pos`` as ``<side>_word``) shortened to two capitals."""
    text, pos, word = F.col(side), F.col(side + "_pos"), F.col(side + "_word")
    shortened = F.concat(F.substring(text, F.lit(1), pos - 1), F.upper(F.substring(word, 1, 2)),
                         F.substring(text, pos + F.length(word), F.lit(1 << 30)))
    return F.when(pos > 0, shortened).otherwise(text)


def with_name_similarity(df: DataFrame, left: Column, right: Column, out: str = "similarity") -> DataFrame:
    """``df`` with the similarity of two name columns, computed once per row.

    The normalized names, their trigrams and the shared trigrams become
    columns of their own first, so every step reads its inputs as columns
    instead of repeating the expressions that made them (here the first
    retailer word is found once and spliced out); the final score is
    produced behind the evaluate-once barrier, so filters on it are not
    pushed below this point.
    """
    stop = _word_pattern(STOP_WORDS + HOUSE_BRANDS)
    shops = _word_pattern(RETAILER_WORDS)
    steps = df.withColumns({"_sim_a": F.regexp_replace(F.lower(left), stop, ""),
                            "_sim_b": F.regexp_replace(F.lower(right), stop, "")})
    for side in ("_sim_a", "_sim_b"):
        steps = steps.withColumns({side + "_pos": F.regexp_instr(F.col(side), F.lit(shops)),
                                   side + "_word": F.regexp_extract(F.col(side), shops, 1)})
        steps = steps.withColumn(side, F.regexp_replace(_splice(side), STOP_CHARS, "")).drop(
            side + "_pos", side + "_word")
    return with_normalized_score(steps, "_sim_a", "_sim_b", out).drop("_sim_a", "_sim_b")


def with_normalized_score(df: DataFrame, left: str, right: str, out: str = "similarity") -> DataFrame:
    """``df`` with the score of two columns of normalized names, their trigrams listed once per row."""
    from .once import with_column_once

    steps = df.withColumns({"_sim_ga": trigrams(F.col(left)), "_sim_gb": trigrams(F.col(right))})
    steps = steps.withColumn("_sim_common", F.array_intersect("_sim_ga", "_sim_gb"))
    score = _score(F.col(left), F.col(right), F.col("_sim_ga"), F.col("_sim_gb"), F.col("_sim_common"))
    return with_column_once(steps, out, score).drop("_sim_ga", "_sim_gb", "_sim_common")
