"""Quality rules: plain counts and the fit of a public tokenizer.

A tokenizer made for natural text spends few tokens on such text and many on
noise. For each text three figures are taken from a byte-fallback vocabulary:
characters per token, the share of tokens that are single fallback bytes, and
the entropy of the tokens in blocks, relative to the most it could be. Texts
far outside what is usual for their language are rejected; what is usual comes
from the quartiles of texts of the language and of like length, of the whole
language where those are few, or of all texts where the language is rare.
"""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import chain, count, islice

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, stored
from .texts import with_text_columns
from .words import CACHED_WORDS

MODEL = "piece_bpe_32k.model"
MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
# Tokens whose entropy is taken together, so that texts of all lengths compare.
BLOCK = 256
# Texts of about so many tokens or fewer vary more by chance, so their bands are wider.
SHORT = 60
# Fewer texts than this don't show what is usual.
LEAST_TEXTS = 20
# How many interquartile ranges beyond the quartiles are still usual.
REACH = 3.0
# Narrowest interquartile range assumed, so that uniform languages keep some room.
LEAST_RANGE = {"chars_per_token": 0.1, "fallback_share": 0.01, "token_entropy": 0.02}

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = b"#*$%&|<>"
# ASCII white space, and the bytes of UTF-8 that continue a character.
_UNCOUNTED = bytes([9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)])


def plain_counts(text: bytes, numbers: np.ndarray) -> tuple[int, ...]:
    """The values of ``COUNTS``; ``numbers`` has one for each word, the same for equal words only."""
    repeated = 0
    if len(numbers) >= 5:
        runs = np.zeros(len(numbers) - 4, np.uint64)
        for i in range(5):
            runs = (runs ^ numbers[i : i + len(runs)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            runs ^= runs >> np.uint64(29)
        _, where, times = np.unique(runs, return_inverse=True, return_counts=True)
        twice = np.flatnonzero(times[where] > 1)
        if len(twice):
            edge = np.zeros(len(numbers) + 1, np.int64)
            edge[:-5] += times[where] > 1
            edge[5:] -= times[where] > 1
            repeated = int(np.count_nonzero(np.cumsum(edge)))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(numbers), len(text.translate(None, _UNCOUNTED)), len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


class Pieces:
    """Words and their tokens, each word tokenized once per task.

    A word's number is its place in the table. ``keys`` has a 64-bit hash of
    each word; its tokens stand in one flat array from ``start`` on.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self._forget()

    def _forget(self) -> None:
        self.number: dict[bytes, int] = defaultdict(count().__next__)
        self.tokens, self.start, self.keys = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def numbers(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """The number of each word of each text, valid until the next call."""
        words = list(chain.from_iterable(texts))
        if len(self.number) > CACHED_WORDS:
            self._forget()
        known = len(self.number)
        numbers = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        new = list(islice(reversed(self.number), len(self.number) - known))[::-1]
        if new:
            found = self.model.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
            ends = self.start[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            keys = np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64, len(new)).view(np.int64)
            self.start, self.keys = np.concatenate([self.start, ends]), np.concatenate([self.keys, keys])
            self.tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(found), np.int32)])
        return np.split(numbers, np.cumsum([len(t) for t in texts])[:-1]) if texts else []

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """The tokens of the words with these numbers, in order."""
        start = self.start[numbers]
        sizes = self.start[numbers + 1] - start
        places = np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)
        return self.tokens[places]

    def measures(self, numbers: np.ndarray, chars: int) -> tuple:
        """Tokens, and the values of ``MEASURES``; null without tokens."""
        tokens = self.of(numbers)
        if not len(tokens):
            return 0, None, None, None
        blocks = -(-len(tokens) // BLOCK)
        block = np.arange(len(tokens)) * blocks // len(tokens)
        size = len(tokens) / blocks
        share = np.unique(block * len(self.is_byte) + tokens, return_counts=True)[1] / size
        entropy = float(-(share * np.log2(share)).sum() / blocks / np.log2(max(2, size)))
        return len(tokens), chars / len(tokens), float(self.is_byte[tokens].mean()), entropy


def judge(docs: DataFrame, model: bytes, text_col: str = "text", lang_col: str = "lang",
          carry: list[str] | None = None) -> DataFrame:
    """(doc, counts, measures, base_failed, kept) for each row of ``docs``.

    ``base_failed`` marks texts of fewer than 10 words, or with more than a
    fifth of their words in repeated five-word runs. The others are kept
    unless a measure lies outside the band of their language. Null languages
    form one language; null texts have no words and fail. Repeated rows are
    judged alike. ``doc`` is a struct of the columns in ``carry``, all by
    default, so no column name can clash.
    """
    def start():
        pieces = Pieces(model)

        def compute(texts):
            out = []
            for text, own in zip(texts, pieces.numbers([(text or b"").split() for text in texts])):
                counts = plain_counts(text or b"", own)
                out.append(counts + pieces.measures(own, counts[1]))
            return list(zip(*out))

        return compute

    fields = f"{COUNTS}, n_tokens long, " + ", ".join(f"{m} double" for m in MEASURES)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"),
                       F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"))
    rows = with_text_columns(rows, "text", fields, start, ["doc", "lang"]).select(
        "doc.*", *COUNTS.replace(" long", "").split(", "), "n_tokens", *MEASURES)
    rows = stored(rows.withColumn("base_failed", (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).withColumn(
        "length", F.floor(F.log2(F.greatest("n_words", F.lit(1))))), "text-measures")
    bands = F.struct(*[F.percentile_approx(m, [0.25, 0.75], 1000).alias(m) for m in MEASURES])
    groups = stored(rows.filter(~F.col("base_failed")).rollup("lang", "length").agg(
        F.grouping_id().alias("level"), F.when(F.count("*") >= LEAST_TEXTS, bands).alias("usual")), "usual-measures")
    alike = groups.filter("level = 0").select(F.col("lang").alias("of"), F.col("length").alias("long"), F.col("usual").alias("usual_alike"))
    language = groups.filter("level = 1").select(F.col("lang").alias("all_of"), F.col("usual").alias("usual_language"))
    overall = groups.filter("level = 3").select(F.lit(True).alias("any"), F.col("usual").alias("usual_overall"))
    judged = rows.join(alike, rows["lang"].eqNullSafe(F.col("of")) & (F.col("length") == F.col("long")), "left").join(
        language, rows["lang"].eqNullSafe(F.col("all_of")), "left").join(overall, ~rows["base_failed"] == F.col("any"), "left")
    usual = F.coalesce("usual_alike", "usual_language", "usual_overall")
    reach = REACH * F.sqrt(1 + SHORT / F.greatest("n_tokens", F.lit(1)))
    inside = F.lit(True)
    for m in MEASURES:
        low, high = usual[m][0], usual[m][1]
        room = reach * F.greatest(high - low, F.lit(LEAST_RANGE[m]))
        inside &= F.coalesce(F.col(m).between(low - room, high + room), F.lit(True))
    return judged.select("doc", *COUNTS.replace(" long", "").split(", "), "n_tokens", *MEASURES, "base_failed",
                         (~F.col("base_failed") & inside).alias("kept"))


def read_vocabulary(folder: str | None = None, name: str = MODEL) -> bytes:
    """A tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, tokenizer measures and verdict of every document."""
    judged = judge(read_table(spark, sf_dir, "documents"), read_vocabulary(), carry=["doc_id"])
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", *MEASURES)
