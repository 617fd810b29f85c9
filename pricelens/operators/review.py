"""Second opinion on a listing-to-product match, beyond similarity, brand and size text.

The fixed match rules compare size numbers as text, so ``1 kg`` equals
``1 l`` and ``1000 g`` differs from ``1 kg``; they ignore pack counts on the
own product's side and how many words the names share. This review converts
sizes to base units (grams, millilitres, sheets), compares pack counts of
both names and the share of common words, and gives a verdict with its
reasons. Everything is a column expression over the candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.similarity import with_name_similarity
from ..functions.text import clean_name, pack_count

_SIZE = (r"(?<![0-9A-Za-z_])([0-9]+(?:[.,][0-9]+)?)\s?"
         r"(gram|g|ml|litre|liter|l|kilogram|kg|gr|mg|lembar)(?![0-9A-Za-z_])")

# Unit words with their dimension and factor to the base unit.
UNITS = {
    "mg": ("mass", 0.001), "g": ("mass", 1.0), "gr": ("mass", 1.0), "gram": ("mass", 1.0),
    "kg": ("mass", 1000.0), "kilogram": ("mass", 1000.0),
    "ml": ("volume", 1.0), "l": ("volume", 1000.0), "liter": ("volume", 1000.0), "litre": ("volume", 1000.0),
    "lembar": ("sheets", 1.0),
}


def base_size(name: Column) -> Column:
    """(dimension, amount in base units) of the first size in a name, or null."""
    low = F.lower(name)
    number = F.nullif(F.regexp_extract(low, _SIZE, 1), F.lit(""))
    unit = F.nullif(F.regexp_extract(low, _SIZE, 2), F.lit(""))
    known = F.create_map(*[x for word, (dim, factor) in UNITS.items() for x in (
        F.lit(word), F.struct(F.lit(dim).alias("dim"), F.lit(factor).alias("factor")))])
    found = F.try_element_at(known, unit)
    amount = F.regexp_replace(number, ",", ".").try_cast("double") * found["factor"]
    return F.when(number.isNotNull(), F.struct(found["dim"].alias("dim"), amount.alias("amount")))


def word_overlap(a: Column, b: Column) -> Column:
    """Shared distinct words over all distinct words of two cleaned names."""
    wa = F.array_distinct(F.filter(F.split(F.trim(a), " "), lambda x: x != ""))
    wb = F.array_distinct(F.filter(F.split(F.trim(b), " "), lambda x: x != ""))
    union = F.size(F.array_union(wa, wb))
    return F.when(union > 0, F.size(F.array_intersect(wa, wb)) / union)


def review_matches(pairs: DataFrame, product_col: str = "product_name", listing_col: str = "name") -> DataFrame:
    """Add size, pack, overlap checks and a verdict to (own product, listing) pairs."""
    # Each check becomes a column first, so that none is computed again for the reasons and the verdict.
    checked = with_name_similarity(pairs, clean_name(product_col), clean_name(listing_col)).withColumns({
        "_ps": base_size(F.col(product_col)), "_ls": base_size(F.col(listing_col)),
        "pack_match": pack_count(F.col(product_col)) == pack_count(F.col(listing_col)),
        "word_overlap": word_overlap(clean_name(product_col), clean_name(listing_col))})
    ps, ls = F.col("_ps"), F.col("_ls")
    size_ok = (ps["dim"] == ls["dim"]) & (
        F.abs(ps["amount"] - ls["amount"]) <= F.lit(0.01) * F.greatest(ps["amount"], ls["amount"]))
    sized = ps.isNotNull() & ls.isNotNull()
    reasons = F.array_compact(F.array(
        F.when(~sized, F.lit("size missing")),
        F.when(sized & ~size_ok, F.lit("size differs")),
        F.when(~F.col("pack_match"), F.lit("pack differs")),
        F.when(F.col("word_overlap") < 0.5, F.lit("few shared words")),
        F.when(F.col("similarity") <= 50, F.lit("low similarity"))))
    verdict = (F.when(sized & (~size_ok | ~F.col("pack_match")), F.lit("different"))
               .when(F.size("reasons") == 0, F.lit("same"))
               .otherwise(F.lit("unsure")))
    return checked.withColumn("reasons", reasons).select(
        *pairs.columns, "similarity", F.coalesce(size_ok, F.lit(False)).alias("size_match"), "pack_match", "word_overlap",
        verdict.alias("verdict"), "reasons")
