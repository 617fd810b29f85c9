"""Find benchmark text inside documents with suffix arrays.

The words of a shard of documents are numbered by the benchmark's vocabulary,
and the suffixes that can start a match are sorted. Every suffix of every
benchmark item is then looked up by binary search, which gives all places that
hold its first ``WINDOW`` words; places that follow one another belong to one
longer verbatim match. Word numbers are exact, so no match depends on a hash.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .texts import with_text_columns
from .words import vocabulary_ids

WINDOW = 10
# Words whose suffixes are sorted together, and benchmark words searched for in one pass.
SHARD_WORDS, BLOCK_WORDS = 200_000, 5_000_000

# Bytes that separate words become spaces and A-Z lower case; other characters' bytes are all letters.
_PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_PLAIN).split() if text else []


class Items:
    """The windows of some benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]]):
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, words in items for w in words}), 1)}
        self.names = [name for name, _ in items]
        windows = [(i, at, words[at : at + WINDOW]) for i, (_, words) in enumerate(items)
                   for at in range(max(1, len(words) - WINDOW + 1)) if words]
        self.item = np.array([i for i, _, _ in windows], np.int64)
        self.start = np.array([at for _, at, _ in windows], np.int64)
        self.width = np.array([len(w) for _, _, w in windows], np.int64)
        rows = np.zeros((len(windows), WINDOW), np.uint32)
        for row, (_, _, words) in zip(rows, windows):
            row[: len(words)] = [self.vocabulary[w] for w in words]
        self.low = _keys(rows)
        self.high = _keys(np.where(np.arange(WINDOW) < self.width[:, None], rows, np.uint32(2**32 - 1)))

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, place) of every occurrence in a sequence of word numbers."""
        if not len(self.item) or not len(words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        stops = np.append(np.flatnonzero(words == 0), len(words))
        run = stops[np.searchsorted(stops, np.arange(len(words)))] - np.arange(len(words))
        places = np.flatnonzero(run >= self.width.min())
        padded = np.append(words, np.zeros(WINDOW, np.int64))
        rows = padded[places[:, None] + np.arange(WINDOW)]
        keys = _keys(np.where(np.arange(WINDOW) < run[places, None], rows, 0))
        order = np.argsort(keys, kind="stable")
        first = np.searchsorted(keys[order], self.low, "left")
        count = np.searchsorted(keys[order], self.high, "right") - first
        window = np.repeat(np.arange(len(count)), count)
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return window, places[order[at]]


    def matches(self, words: np.ndarray) -> list[tuple[int, int, str | None, int]]:
        """Maximal matches (start, length, item, item start) in order of their start."""
        window, place = self.search(words)
        item, shift = self.item[window], place - self.start[window]
        order = np.lexsort((place, shift, item))
        window, place, item, shift = window[order], place[order], item[order], shift[order]
        goes_on = (item[1:] == item[:-1]) & (shift[1:] == shift[:-1]) & (place[1:] == place[:-1] + 1)
        first = np.flatnonzero(np.append(True, ~goes_on)[: len(place)])
        last = np.append(first[1:], len(place))[: len(first)] - 1
        length = place[last] - place[first] + self.width[window[first]]
        return sorted(zip(place[first].tolist(), length.tolist(), (self.names[i] for i in item[first].tolist()),
                          self.start[window[first]].tolist()), key=lambda m: m[:2])


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort as the rows do."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * WINDOW}").ravel()


def _blocks(items: DataFrame, item_id: str, item_text: str):
    """The items in blocks of about ``BLOCK_WORDS`` words, at least one block."""
    block, words = [], 0
    for name, text in items.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary")).toLocalIterator():
        block.append((name, plain_words(bytes(text or b""))))
        words += len(block[-1][1])
        if words >= BLOCK_WORDS:
            yield Items(block)
            block, words = [], 0
    yield Items(block)


def _search(items: Items):
    def compute(texts):
        counts, found, start = [], [], 0
        numbers = [vocabulary_ids(plain_words(text), items.vocabulary) for text in texts]
        while start < len(numbers):
            end, size = start, 0
            while end < len(numbers) and (end == start or size + len(numbers[end]) < SHARD_WORDS):
                size += len(numbers[end]) + 1
                end += 1
            shard = numbers[start:end]
            offsets = np.cumsum([0] + [len(x) + 1 for x in shard])
            lists = [[] for _ in shard]
            for place, *rest in items.matches(np.concatenate([np.append(x, 0) for x in shard])):
                doc = int(np.searchsorted(offsets, place, "right")) - 1
                lists[doc].append((place - int(offsets[doc]), *rest))
            found += lists
            counts += [len(x) for x in shard]
            start = end
        return counts, found

    return lambda: compute


def find_matches(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                 item_text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """(doc, n_words, n_hit, matches) for each row of ``docs``.

    ``matches`` lists the maximal verbatim matches of at least ``WINDOW`` words,
    or of a whole shorter item: (start, length, item, item_start), counted in
    words. ``n_hit`` is the number of words they cover. Null texts and texts
    without words have no match, and items without words match nothing. ``doc``
    is a struct of the columns in ``carry``, all by default. The items reach
    the tasks through the driver in blocks of bounded size, one pass for each.
    """
    kind = "array<struct<start:long,length:long,item:string,item_start:long>>"
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"),
                       F.col(f"`{text_col}`").alias("text"), F.array().cast(kind).alias("matches"))
    blocks = list(_blocks(items, item_id, item_text))
    for left, block in zip(range(len(blocks) - 1, -1, -1), blocks):
        rows = with_text_columns(rows, "text", f"n_words long, found {kind}", _search(block),
                                 carry=["doc", "matches", "text"] if left else ["doc", "matches"]).select(
            "doc.*", "n_words", "found").withColumn("matches", F.concat("matches", "found")).drop("found")
    zero = F.lit(0).cast("long")

    def cover(so_far, match):
        end = match["start"] + match["length"]
        return F.struct((so_far["words"] + F.greatest(zero, end - F.greatest(match["start"], so_far["upto"]))).alias("words"),
                        F.greatest(end, so_far["upto"]).alias("upto"))

    covered = F.aggregate(F.array_sort("matches"), F.struct(zero.alias("words"), zero.alias("upto")), cover)
    return rows.select("doc", "n_words", covered["words"].alias("n_hit"), "matches")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which items."""
    found = find_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), carry=["doc_id"])
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches.item"), lambda x: x.isNotNull())))
    return found.withColumn("items", items).select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
