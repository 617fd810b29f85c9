"""Prepare a training corpus from raw documents, stage by stage.

Each stage works on all documents that the one before it kept. Between stages
the documents are written as Parquet to the shared checkpoint folder, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import decontamination, line_dedup, mixing, near_dedup, quality_classifier
from pricelens.session import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels, doesn't reject."""
    model = quality_classifier.fit(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_classifier.score(docs, model)
    return scored.filter(F.col("score") >= quality_classifier.THRESHOLD).select("doc.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that stand on many sites; ``n_chars`` follows the text."""
    cut = line_dedup.drop_spread_lines(docs)
    changed = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))
        changed = changed.withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cut.select(changed.alias("doc")).select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontamination.find_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return found.filter("n_hit = 0").select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with the number of copies in ``copies``."""
    return mixing.mix_sources(docs).filter("copies > 0").select(F.col("doc").withField("copies", F.col("copies")).alias("doc")).select("doc.*")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus made from the table of documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
