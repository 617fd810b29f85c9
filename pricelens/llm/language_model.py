"""Score texts with a small causal attention model over subword ids.

The model reads subwords of lower-case words. One attention layer looks at the
``CONTEXT`` subwords before each place; a softmax over ``CLASSES`` classes,
times the subword's share of its class, gives a probability for every subword
of the vocabulary. Windows overlap, so each subword is scored once and with
context. Counts and training cover every subword of the training texts once, in
the same windows as scoring. The tasks train side by side, and their weights are
averaged after every round.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import cycle

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import read_table, stored
from .quality_rules import Pieces, read_vocabulary
from .texts import TEXTS_AT_ONCE, small_batches, with_text_columns
from .words import lower_words

CONTEXT, STRIDE = 32, 24
WIDTH, HIDDEN, CLASSES, SINGLE, KNOWN = 16, 32, 96, 80, 4000
ROUNDS, BATCH, RATE = 3, 64, 0.02
# A word with at least 1 / FREQUENT of all tokens is sent to every task: there are at most FREQUENT of them.
FREQUENT = 4_000_000
# Texts counted at once in a task; it bounds memory and changes no result.
COUNTED_AT_ONCE = 4096
# Windows scored at once: so few that their scores stay in a core's cache.
WINDOWS_AT_ONCE = 64
# Windows shuffled and trained on together; it bounds a task's memory.
WINDOWS_IN_MEMORY = 20_000
END = b"\n"  # stands for the end of a text; no word can equal it
_SHAPES = {"embed": (KNOWN + CLASSES - SINGLE, WIDTH), "place": (CONTEXT, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
           "value": (WIDTH, WIDTH), "inner": (2 * WIDTH, HIDDEN), "inner_bias": (HIDDEN,), "outer": (HIDDEN, CLASSES), "outer_bias": (CLASSES,)}
_MASK = np.where(np.arange(CONTEXT) <= np.arange(CONTEXT - STRIDE, CONTEXT)[:, None], 0, -1e9).astype(np.float32)


def first_weights(seed: int = 3) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {k: (rng.normal(0, 1 / np.sqrt(s[0] if k not in ("embed", "place") else WIDTH), s) if len(s) > 1 else np.zeros(s)).astype(np.float32)
            for k, s in _SHAPES.items()}


def forward(w: dict, inputs: np.ndarray) -> tuple:
    """Score of each class after each of the last ``STRIDE`` inputs of a window, and what led to it.

    A softmax over the scores gives the probabilities. Here and in
    ``gradients`` matrices are multiplied window by window: for products of
    that size numpy starts no threads, which would only keep other tasks'
    cores busy.
    """
    x = w["embed"][inputs]
    x += w["place"]
    last = x[:, CONTEXT - STRIDE :]
    query, key, value = last @ w["query"], x @ w["key"], x @ w["value"]
    looks = query @ key.transpose(0, 2, 1)
    looks *= np.float32(WIDTH**-0.5)
    looks += _MASK
    np.exp(looks, out=looks)
    looks /= (looks @ np.ones(CONTEXT, np.float32))[..., None]
    seen = np.concatenate([last, looks @ value], -1)
    inner = seen @ w["inner"]
    inner += w["inner_bias"]
    np.tanh(inner, out=inner)
    scores = inner @ w["outer"]
    scores += w["outer_bias"]
    return scores, x, last, query, key, value, looks, seen, inner


def _summed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of the rows of two layers, summed over all windows."""
    return (a.transpose(0, 2, 1) @ b).sum(0)


def gradients(w: dict, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean loss over the targets, which are classes or -1 for none."""
    error, x, last, query, key, value, looks, seen, inner = forward(w, inputs)
    window, place = np.nonzero(targets >= 0)
    share = np.float32(1 / max(1, len(window)))
    np.exp(error, out=error)
    error *= ((targets >= 0) * share / (error @ np.ones(CLASSES, np.float32)))[..., None]
    error[window, place, targets[window, place]] -= share
    g = {"outer": _summed(inner, error), "outer_bias": error.sum(0).sum(0)}
    back = error @ w["outer"].T
    back *= 1 - inner * inner
    g |= {"inner": _summed(seen, back), "inner_bias": back.sum(0).sum(0)}
    back = back @ w["inner"].T
    to_last, to_mix = back[..., :WIDTH], back[..., WIDTH:]
    to_value = looks.transpose(0, 2, 1) @ to_mix
    to_looks = to_mix @ value.transpose(0, 2, 1)
    to_looks -= ((to_looks * looks) @ np.ones(CONTEXT, np.float32))[..., None]
    to_looks *= looks
    to_looks *= np.float32(WIDTH**-0.5)
    to_query, to_key = to_looks @ key, to_looks.transpose(0, 2, 1) @ query
    g |= {"query": _summed(last, to_query), "key": _summed(x, to_key), "value": _summed(x, to_value)}
    to_x = to_key @ w["key"].T
    to_x += to_value @ w["value"].T
    to_x[:, CONTEXT - STRIDE :] += to_last + to_query @ w["query"].T
    g |= {"place": to_x.sum(0), "embed": np.zeros_like(w["embed"])}
    order = np.argsort(inputs.astype(np.int16), axis=None, kind="stable")
    row = inputs.ravel()[order]
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    g["embed"][row[first]] = np.add.reduceat(to_x.reshape(-1, WIDTH)[order], first)
    return g


class Vocabulary:
    """Input number, class and share of its class for each subword, from their counts; the last is the end of a text."""

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), np.int64)
        rank[order] = np.arange(len(counts))
        depth = np.log(np.maximum(1, rank / SINGLE)) / np.log(len(counts) / SINGLE)
        band = (depth * (CLASSES - SINGLE)).astype(np.int64)
        self.of_class = np.where(rank < SINGLE, rank, SINGLE + band)
        self.input = np.where(rank < KNOWN, rank, KNOWN + band)
        total = np.bincount(self.of_class, counts + 0.5, CLASSES)
        self.log_share = np.log((counts + 0.5) / total[self.of_class])


def cut_windows(ids: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that cover each sequence: their inputs, the ``STRIDE`` subwords to predict (-1 for none) and the sequence's number.

    Every subword is predicted once. ``end`` stands before the start of a sequence.
    """
    windows, targets, owner = [], [], []
    for number, seq in enumerate(ids):
        blocks = -(-len(seq) // STRIDE)
        padded = np.full(blocks * STRIDE + CONTEXT - STRIDE + 1, end)
        padded[CONTEXT - STRIDE + 1 : CONTEXT - STRIDE + 1 + len(seq)] = seq
        windows.append(padded[np.arange(blocks)[:, None] * STRIDE + np.arange(CONTEXT)])
        after = np.full(blocks * STRIDE, -1)
        after[: len(seq)] = seq
        targets.append(after.reshape(-1, STRIDE))
        owner.append(np.full(blocks, number))
    return np.concatenate(windows), np.concatenate(targets), np.concatenate(owner)


def train_part(w: dict, vocabulary: Vocabulary, sequences: Iterable[np.ndarray], rate: float, seed: int) -> tuple[dict[str, np.ndarray], int]:
    """Weights after one pass over all windows of ``sequences``, and the number of windows."""
    w, speed = {k: v.copy() for k, v in w.items()}, {k: np.full_like(v, 1e-6) for k, v in w.items()}
    pick, count = np.random.default_rng(seed), 0

    def train(held):
        windows, targets, _ = cut_windows(held, len(vocabulary.input) - 1)
        order = pick.permutation(len(windows))
        inputs, classes = vocabulary.input[windows[order]], np.where(targets >= 0, vocabulary.of_class[targets], -1)[order]
        for at in range(0, len(order), BATCH):
            for k, g in gradients(w, inputs[at : at + BATCH], classes[at : at + BATCH]).items():
                speed[k] = 0.99 * speed[k] + 0.01 * g * g
                w[k] -= np.float32(rate) * g / (np.sqrt(speed[k]) + np.float32(1e-4))
        return len(order)

    held, size = [], 0
    for seq in sequences:
        for at in range(0, len(seq), STRIDE * WINDOWS_IN_MEMORY):
            held.append(seq[at : at + STRIDE * WINDOWS_IN_MEMORY])
            size += -(-len(held[-1]) // STRIDE)
            if size >= WINDOWS_IN_MEMORY:
                count += train(held)
                held, size = [], 0
    return w, count + (train(held) if held else 0)


def subword_type(end: int) -> np.dtype:
    """The smallest type that holds all subword ids up to ``end``."""
    return np.min_scalar_type(end)


def _unpacked(column: pa.Array, kind: type) -> np.ndarray:
    """The numbers of all rows of a column of packed numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _tokenized(docs: DataFrame, learn: Column, text_col: str, model: bytes, carry: list[str] | None) -> DataFrame:
    """(doc, learn, ...) with the distinct words of each text by hash, how often each occurs, and its subwords.

    Each list of numbers is packed into one binary value, which takes Spark and
    the tasks less memory and time than an array: words as int64, times as
    int32, subwords as the type of ``subword_type``. ``turn`` deals the texts
    out to the rounds of training.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"), F.col(f"`{text_col}`").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))

    def start():
        pieces, turns = Pieces(model), cycle(range(ROUNDS))
        end, kind = len(pieces.is_byte), subword_type(len(pieces.is_byte))
        end_key = np.array([xxhash.xxh3_64_intdigest(END)], np.uint64).view(np.int64)

        def compute(texts):
            out = []
            for own in pieces.numbers([lower_words(text) for text in texts]):
                keys, times = np.unique(np.append(pieces.keys[own], end_key), return_counts=True)
                out.append((len(own) + 1, keys.tobytes(), times.astype(np.int32).tobytes(),
                            np.append(pieces.of(own), end).astype(kind).tobytes(), next(turns)))
            return list(zip(*out))

        return compute

    fields = "n_tokens long, words binary, times binary, part binary, turn int"
    return with_text_columns(rows, "text", fields, start, ["doc", "learn"]).select("doc.*", *[f.split()[0] for f in fields.split(", ")])


def _counted(texts: DataFrame, end: int) -> DataFrame:
    """(is_word, key, times): how often each word, by hash, and each subword, by id, occurs in the texts to learn from."""
    def rows(is_word, keys, times):
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_word)), pa.array(keys, pa.int64()), pa.array(times, pa.int64())],
                                          ["is_word", "key", "times"])

    def run(batches):
        subwords = np.zeros(end + 1, np.int64)
        for whole in batches:
            for first in range(0, whole.num_rows, COUNTED_AT_ONCE):
                words, times, parts = whole.slice(first, COUNTED_AT_ONCE).columns
                found = pa.table({"key": _unpacked(words, np.int64), "times": _unpacked(times, np.int32)}).group_by(
                    "key", use_threads=False).aggregate([("times", "sum")]).combine_chunks()
                yield rows(True, found["key"].to_numpy(), found["times_sum"].to_numpy())
                subwords += np.bincount(_unpacked(parts, subword_type(end)), minlength=end + 1)
        there = np.flatnonzero(subwords)
        yield rows(False, there, subwords[there])

    return texts.filter("learn").select("words", "times", "part").mapInArrow(run, "is_word boolean, key long, times long").groupBy(
        "is_word", "key").agg(F.sum("times").alias("times"))


def fit(texts: DataFrame, counts: np.ndarray) -> tuple[Vocabulary, dict[str, np.ndarray]]:
    """Train once on every subword of the texts to learn from.

    Each of ``ROUNDS`` rounds takes its own share of the texts; after it the
    tasks' weights are averaged by the windows they saw.
    """
    vocabulary, w, kind = Vocabulary(counts), first_weights(), subword_type(len(counts) - 1)
    edges = np.cumsum([0] + [int(np.prod(s)) for s in _SHAPES.values()])
    for turn in range(ROUNDS):
        def run(batches, w=w, turn=turn):
            sequences = (np.frombuffer(part.as_py(), kind) for b in batches for part in b.column(0))
            done, count = train_part(w, vocabulary, sequences, RATE / (1 + 2 * turn), turn)
            if count:
                flat = np.concatenate([done[k].ravel() for k in _SHAPES]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * count),
                                                  pa.array(np.full(len(flat), count))], ["i", "v", "n"])

        found = texts.filter(F.col("learn") & (F.col("turn") == turn)).select("part").mapInArrow(run, "i long, v double, n long").groupBy(
            "i").agg((F.sum("v") / F.sum("n")).alias("v")).toPandas().sort_values("i")
        if len(found):
            flat = found["v"].to_numpy(np.float32)
            w = {k: flat[a:b].reshape(s) for (k, s), a, b in zip(_SHAPES.items(), edges, edges[1:])}
    return vocabulary, w


def text_log_probability(ids: list[np.ndarray], vocabulary: Vocabulary, w: dict) -> np.ndarray:
    """log10 probability of each sequence of subwords; each sequence ends with the end of the text."""
    windows, targets, owner = cut_windows(ids, len(vocabulary.input) - 1)
    inputs, classes, shares = vocabulary.input[windows], vocabulary.of_class[targets], vocabulary.log_share[targets]
    sums = np.empty(len(windows))
    for at in range(0, len(windows), WINDOWS_AT_ONCE):
        part = slice(at, at + WINDOWS_AT_ONCE)
        scores = forward(w, inputs[part])[0]
        found = np.take_along_axis(scores, classes[part][..., None], -1)[..., 0] + shares[part]
        np.exp(scores, out=scores)
        found -= np.log(scores @ np.ones(CLASSES, np.float32))
        sums[part] = np.where(targets[part] >= 0, found, 0).sum(-1)
    return np.bincount(owner, sums, len(ids)) / np.log(10)


def score_texts(docs: DataFrame, learn: Column, model: bytes, text_col: str = "text",
                carry: list[str] | None = None) -> DataFrame:
    """(doc, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    ``score`` is the attention model's log10 probability of the text,
    ``base_score`` that of a smoothed word count; tokens are lower-case words
    and one end. Both learn from all rows for which ``learn`` is true, repeated
    rows included. A null text counts as empty and consists of its end alone.
    Every text is cut into subwords once; counts, training and scores read
    them from the shared folder.
    """
    spark = docs.sparkSession
    with small_batches(spark, TEXTS_AT_ONCE):
        texts = stored(_tokenized(docs, learn, text_col, model, carry), "tokenized-texts")
    end = len(Pieces(model).is_byte)
    with small_batches(spark, COUNTED_AT_ONCE):
        counted = stored(_counted(texts, end), "language-counts")
    words = counted.filter("is_word").select("key", "times")
    all_words, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    counts = np.zeros(end + 1)
    for key, times in counted.filter("not is_word").select("key", "times").collect():
        counts[key] = times
    with small_batches(spark, TEXTS_AT_ONCE):
        vocabulary, w = fit(texts, counts)
    hot = words.filter(F.col("times") >= max(1, all_words / FREQUENT)).toPandas().sort_values("key")
    # One more entry than there are keys, so that looking past the last is no special case.
    hot_keys, hot_times = np.append(hot["key"].to_numpy(np.int64), 0), np.append(hot["times"].to_numpy(np.int64), 0)

    def score(batches):
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                own, times = _unpacked(batch.column("words"), np.int64), _unpacked(batch.column("times"), np.int32)
                sizes = np.array([len(x) // 4 for x in batch.column("times").to_pylist()])
                text = np.repeat(np.arange(len(sizes)), sizes)
                at = np.searchsorted(hot_keys[:-1], own)
                known = np.where(hot_keys[at] == own, hot_times[at], 0)
                is_hot = known > 0
                known_times = np.where(is_hot, times, 0)
                ends = np.append(0, np.cumsum(np.bincount(text[~is_hot], minlength=len(sizes)))).astype(np.int32)
                logs = text_log_probability([np.frombuffer(part, subword_type(end)) for part in batch.column("part").to_pylist()], vocabulary, w)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc"), batch.column("n_tokens"),
                    pa.array(np.bincount(text, known_times, len(sizes)).astype(np.int64)),
                    pa.array(np.bincount(text, known_times * np.log10(known + 0.5), len(sizes))),
                    pa.ListArray.from_arrays(ends, own[~is_hot]), pa.ListArray.from_arrays(ends, times[~is_hot]), pa.array(logs)], names)

    added = StructType.fromDDL("n_tokens long, hot_known long, hot_sum double, rare array<long>, rare_times array<int>, score double")
    names = ["doc", *added.names]
    with small_batches(spark, TEXTS_AT_ONCE):
        scored = stored(texts.select("doc", "n_tokens", "words", "times", "part").mapInArrow(
            score, StructType([texts.schema["doc"], *added.fields])).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("x")).select("row", "x.rare", "x.rare_times").join(
        words, F.col("rare") == F.col("key")).groupBy(F.col("row").alias("of")).agg(
        F.sum("rare_times").alias("rare_known"), F.sum(F.col("rare_times") * F.log10(F.col("times") + 0.5)).alias("rare_sum"))
    known = F.col("hot_known") + F.coalesce("rare_known", F.lit(0))
    base = F.col("hot_sum") + F.coalesce("rare_sum", F.lit(0.0)) + (F.col("n_tokens") - known) * float(np.log10(0.5)) \
        - F.col("n_tokens") * float(np.log10(all_words + 0.5 * (distinct + 1)))
    return scored.join(rare, F.col("row") == F.col("of"), "left").select(
        "doc", "n_tokens", known.alias("n_known"), F.lit(all_words).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def held_out(id_col: str = "doc_id"):
    """Every fifth id by checksum, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document, learned from those that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_texts(docs, ~held_out(), read_vocabulary(), carry=["doc_id"])
    return scored.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
