"""A quality classifier on learned subword embeddings.

A text is the mean of the vectors of its hashed features: words, pairs of
words, character n-grams, and a mark for each word that repeats one shortly
before it. A softmax layer turns the mean into a probability. Vectors and
layer are trained together by stochastic gradient descent in numpy, in one
task, on a sample of labelled texts whose size is a parameter. Since all is
linear up to the softmax, scoring needs one number for each feature.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .texts import with_text_columns
from .words import WordIds

BUCKETS_BITS, WIDTH = 18, 8
# Labelled texts to learn from at most, taken in the order of a hash of their ids.
TRAINING_TEXTS = 6000
EPOCHS, RATE, DECAY = 8, 0.5, 1e-6
THRESHOLD = 0.7
_MIX = np.uint64(0x9E3779B97F4A7C15)


def features(text: bytes | None, ids: WordIds) -> np.ndarray:
    """Hashed features of a whole text, with repeats; none for a text without words."""
    found = ids.of(text.split()) if text else np.zeros(0, np.uint64)
    if not len(found):
        return np.zeros(0, np.int64)
    parts = [found, (found[1:] * _MIX) ^ found[:-1]]
    again = np.zeros(len(found), bool)
    for back in (1, 2, 3, 4, 6, 8, 12, 16):
        again[back:] |= found[back:] == found[:-back]
    parts.append(again.astype(np.uint64) + np.uint64(11))
    letters = np.frombuffer(text, np.uint8).astype(np.uint64)
    for n in (1, 2, 3, 4):
        if len(letters) >= n:
            gram = np.full(len(letters) - n + 1, n, np.uint64)
            for i in range(n):
                gram = (gram << np.uint64(8)) | letters[i : len(letters) - n + 1 + i]
            parts.append(gram)
    return ((np.concatenate(parts) * _MIX) >> np.uint64(64 - BUCKETS_BITS)).astype(np.int64)


def train(texts: list[bytes | None], labels: list[int], seed: int = 5) -> tuple[np.ndarray, float]:
    """Weight of each feature and bias: the log odds of label 1 are the mean weight plus the bias."""
    ids, rng = WordIds(), np.random.default_rng(seed)
    rows = [np.unique(features(t, ids), return_counts=True) for t in texts]
    rows = [(i.astype(np.int32), (c / max(1, c.sum())).astype(np.float32)) for i, c in rows]
    vectors = rng.normal(0, 1 / WIDTH, (2**BUCKETS_BITS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    layer[:] = rng.normal(0, 0.5, layer.shape)
    total, done = EPOCHS * len(rows), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(rows)).tolist():
            index, share = rows[k]
            mean = share @ vectors[index]
            odds = np.exp(mean @ layer + bias - (mean @ layer + bias).max())
            error = odds / odds.sum()
            error[labels[k]] -= 1
            step = RATE * (1 - done / total)
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            # Shares are small where a text is long; scaled by their norm, each text moves its mean alike.
            vectors[index] -= (step / max(float(share @ share), 1e-4) * 0.1) * share[:, None] * back
            done += 1
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> tuple[np.ndarray, float]:
    """Learn from the texts whose ids have a 0 or 1 in ``label_col``; without any, every score is 0.5."""
    chosen = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).alias("of")).agg(F.max(label_col).cast("int").alias("label")).orderBy(
        F.xxhash64("of"), "of").limit(TRAINING_TEXTS)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("of")).select("id", "text", "label")

    def run(batches):
        rows = sorted(((i, t or b"", y) for b in batches for i, t, y in zip(*(c.to_pylist() for c in b.columns))), key=repr)
        if rows:
            weights, bias = train([t for _, t, _ in rows], [y for _, _, y in rows])
            yield pa.RecordBatch.from_pydict({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary()),
                                              "bias": pa.array([bias], pa.float64())})

    found = sample.repartition(1).mapInArrow(run, "weights binary, bias double").first()
    return (np.frombuffer(found.weights, np.float32), found.bias) if found else (np.zeros(2**BUCKETS_BITS, np.float32), 0.0)


def score(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """(doc, score) of each row: the probability of label 1. Texts without words get the bias alone."""
    weights, bias = model

    def start():
        ids = WordIds()

        def compute(texts):
            found = (features(t, ids) for t in texts)
            odds = [bias + (float(weights[x].mean(dtype=np.float64)) if len(x) else 0.0) for x in found]
            return [(1 / (1 + np.exp(-np.clip(odds, -50, 50)))).tolist()]

        return compute

    return with_text_columns(docs, text_col, "score double", start, carry)


def held_out(id_col: str = "doc_id"):
    """Every fourth id by checksum, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    return score(docs, model, carry=["doc_id"]).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
