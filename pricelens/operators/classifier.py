"""Leaf-category classifier for listing names: multinomial naive Bayes.

Features are the words of the cleaned name, its adjacent word pairs and the
whole cleaned name. Training is a feature count per (label, feature) and per
label, two aggregations
with map-side combine. Scoring joins an item's words to the word-label table,
so an item is only scored against labels that share a word with it, and a
hot word is pre-aggregated before its shuffle. With Laplace smoothing alpha,

    score(l) = log prior(l) + n * log(alpha / (T_l + alpha * V))
               + sum over shared words w of log((c_lw + alpha) / alpha)

where n is the number of the item's known words, T_l the label's word count,
V the vocabulary size and c_lw the word's count under the label. Items with
no known word get the most frequent label. Confidence is the softmax of the
candidate scores. Everything is deterministic: ties go to the smaller label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_name


def words(df: DataFrame, id_cols: list[str], name_col: str) -> DataFrame:
    """(id..., word) feature rows of the cleaned name: its words of two letters
    or more, its adjacent word pairs, and the whole cleaned name."""
    toks = F.filter(F.split(F.trim(clean_name(name_col)), " "), lambda x: F.length(x) >= 2)
    pairs = F.transform(F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))),
                        lambda x, i: F.concat(x, F.lit("_"), F.get(toks, i + 1)))
    whole = F.array(F.concat(F.lit("="), F.array_join(toks, "_")))
    return df.select(*id_cols, F.explode(F.concat(toks, pairs, whole)).alias("word"))


def holdout_flag(id_col: str, percent: int = 10, seed: int = 7):
    """True for the fixed share of ids held out from training."""
    return F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit(seed)), F.lit(100)) < F.lit(percent)


ALPHA = 0.3


def train(labelled: DataFrame, id_col: str, name_col: str, label_col: str, alpha: float = ALPHA):
    """Fit the model; returns (word_label, labels) tables.

    ``word_label`` holds (word, label, gain) with gain = log((c + alpha) / alpha);
    ``labels`` holds (label, base, per_word) where base is the log prior and
    per_word = log(alpha / (T_l + alpha * V)).
    """
    docs = labelled.select(F.col(id_col).alias("_doc"), F.col(name_col).alias("_name"),
                           F.col(label_col).alias("label")).filter(F.col("label").isNotNull())
    toks = words(docs, ["_doc", "label"], "_name")
    counts = toks.groupBy("word", "label").agg(F.count("*").alias("c"))
    vocab = counts.select("word").distinct().count()
    totals = counts.groupBy("label").agg(F.sum("c").alias("T"))
    priors = docs.groupBy("label").agg(F.count("*").alias("n"))
    n_docs = docs.count()
    labels = priors.join(totals, "label", "left").select(
        "label",
        F.log(F.col("n") / F.lit(n_docs)).alias("base"),
        F.log(F.lit(alpha) / (F.coalesce(F.col("T"), F.lit(0)) + F.lit(alpha * vocab))).alias("per_word"))
    word_label = counts.select("word", "label", F.log((F.col("c") + F.lit(alpha)) / F.lit(alpha)).alias("gain"))
    return word_label, labels


def predict(items: DataFrame, id_cols: list[str], name_col: str, word_label: DataFrame,
            labels: DataFrame) -> DataFrame:
    """Best label and confidence for every item; (id..., label, confidence)."""
    known = words(items, id_cols, name_col).join(word_label.select("word").distinct(), "word", "left_semi")
    n_known = known.groupBy(*id_cols).agg(F.count("*").alias("n"))
    gains = known.join(word_label, "word").groupBy(*id_cols, "label").agg(F.sum("gain").alias("g"))
    scored = gains.join(n_known, id_cols).join(labels, "label").select(
        *id_cols, "label", (F.col("base") + F.col("n") * F.col("per_word") + F.col("g")).alias("score"))
    w = Window.partitionBy(*id_cols)
    ranked = scored.withColumn("_max", F.max("score").over(w)).withColumn(
        "_z", F.sum(F.exp(F.col("score") - F.col("_max"))).over(w))
    best = ranked.withColumn("_r", F.row_number().over(w.orderBy(F.col("score").desc(), F.col("label")))).filter(
        F.col("_r") == 1).select(*id_cols, "label", (F.lit(1.0) / F.col("_z")).alias("confidence"))
    fallback, fallback_base = most_frequent(labels)
    everyone = items.select(*id_cols).distinct()
    return everyone.join(best, id_cols, "left").select(
        *id_cols, F.coalesce(F.col("label"), F.lit(fallback)).alias("label"),
        F.coalesce(F.col("confidence"), F.exp(F.lit(fallback_base))).alias("confidence"))


def most_frequent(labels: DataFrame):
    """The label with the largest prior and its log prior, as driver-side scalars."""
    row = labels.orderBy(F.col("base").desc(), F.col("label")).select("label", "base").first()
    return (row["label"], row["base"]) if row else (None, None)


def holdout_accuracy(labelled: DataFrame, id_col: str, name_col: str, label_col: str,
                     percent: int = 10, alpha: float = ALPHA) -> DataFrame:
    """Accuracy on held-out ids next to always guessing the most frequent label."""
    held = labelled.filter(holdout_flag(id_col, percent))
    trained = labelled.filter(~holdout_flag(id_col, percent))
    word_label, labels = train(trained, id_col, name_col, label_col, alpha)
    truth = held.select(F.col(id_col).alias("_id"), F.col(name_col).alias("_name"),
                        F.col(label_col).alias("_truth")).filter(F.col("_truth").isNotNull())
    pred = predict(truth.select("_id", "_name").distinct(), ["_id", "_name"], "_name", word_label, labels)
    joined = truth.join(pred, ["_id", "_name"])
    major, _ = most_frequent(labels)
    return joined.agg(
        F.avg((F.col("label") == F.col("_truth")).cast("double")).alias("accuracy"),
        F.avg((F.lit(major) == F.col("_truth")).cast("double")).alias("majority_accuracy"),
        F.count("*").alias("held_out"))
