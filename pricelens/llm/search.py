"""Rank documents for many queries at once, sharing the work that queries have in common.

A document's score for a query is a sum over the query's terms, so queries that
share terms share partial sums. Terms that stand in the same queries form one
sum. Then pairs of sums that follow each other in at least two queries become
a sum of their own, again and again, until no pair repeats. That gives a graph
of additions. For each batch of documents every sum in the graph is computed
once, and each query adds up the few sums that are left in it.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from ..session import read_table, stored
from .decontamination import plain_words
from .texts import with_text_columns
from .words import vocabulary_ids

# Terms of the queries that are evaluated in one pass over the documents; more queries take more passes.
PASS_TERMS = 500_000
# Partial sums held at once in a task, over all documents of a batch.
SUMS_AT_ONCE = 4_000_000


class SharedSums:
    """The graph of additions for some queries, given as sets of terms.

    ``terms`` lists all terms. Term t adds to sum ``of_term[t]``; the sums in
    ``steps`` each add two earlier ones, step by step; query q adds up
    ``parts[starts[q] : starts[q + 1]]``.
    """

    def __init__(self, queries: list[set[bytes]]):
        members: dict[bytes, list[int]] = {}
        for number, terms in enumerate(queries):
            for term in terms:
                members.setdefault(term, []).append(number)
        self.terms = sorted(members)
        same = Counter(tuple(members[t]) for t in self.terms)
        order = {group: i for i, group in enumerate(sorted(same, key=lambda g: (-len(g), g)))}
        self.of_term = np.array([order[tuple(members[t])] for t in self.terms], np.int64)
        self.count = len(order)
        left = [[] for _ in queries]
        for group, number in order.items():
            for query in group:
                left[query].append(number)
        self.steps = []
        while step := self._share_pairs(left):
            self.steps.append(np.array(step, np.int64))
        self.parts = np.array([s for row in left for s in row], np.int64)
        self.starts = np.cumsum([0] + [len(row) for row in left])

    def _share_pairs(self, rows: list[list[int]]) -> list[tuple[int, int]]:
        """Replace neighbours that occur in several rows by a new sum; returns what the new sums add."""
        pairs = Counter(pair for row in rows for pair in zip(row, row[1:]))
        new: dict[tuple[int, int], int] = {}
        for number, row in enumerate(rows):
            out, at = [], 0
            while at < len(row):
                pair = tuple(row[at : at + 2])
                if pairs[pair] > 1:
                    out.append(new.setdefault(pair, self.count + len(new)))
                    at += 2
                else:
                    out.append(row[at])
                    at += 1
            rows[number] = out
        self.count += len(new)
        return list(new)

    def evaluate(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, docs: int) -> np.ndarray:
        """Scores (query, document) from the values that terms have in documents."""
        cells = self.of_term[term] * docs + doc
        sums = np.zeros((self.count, docs), np.int64)
        np.add.at(sums.reshape(-1), cells, value)
        done = self.of_term.max(initial=-1) + 1
        for step in self.steps:
            sums[done : done + len(step)] = sums[step[:, 0]] + sums[step[:, 1]]
            done += len(step)
        scores = np.zeros((len(self.starts) - 1, docs), np.int64)
        used = np.flatnonzero(np.diff(self.starts))
        if len(used):
            scores[used] = np.add.reduceat(sums[self.parts], self.starts[used], axis=0)
        return scores


class Best:
    """The ``k`` best (score, id) of each query seen so far; equal scores by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries, np.int64)
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        query, at = np.nonzero(scores >= self.least[:, None])
        if not len(query):
            return
        self.query = np.concatenate([self.query, query])
        self.score = np.concatenate([self.score, scores[query, at]])
        self.id = np.concatenate([self.id, ids[at]])
        order = np.lexsort((self.id, -self.score, self.query))
        first = np.searchsorted(self.query[order], np.arange(len(self.least)))
        rank = np.arange(len(order)) - first[self.query[order]]
        kept = order[rank < self.k]
        full = order[rank == self.k - 1]
        self.least[self.query[full]] = self.score[full]
        self.query, self.score, self.id = self.query[kept], self.score[kept], self.id[kept]


def _postings(docs: DataFrame, id_col: str, text_col: str, terms: list[bytes]) -> DataFrame:
    """(id, n, terms, times) of each row: its number of terms, and how often each of ``terms`` is in it."""
    def start():
        numbers = {t: i for i, t in enumerate(terms, 1)}

        def compute(texts):
            out = []
            for text in texts:
                words = plain_words(text)
                found, times = np.unique(vocabulary_ids(words, numbers), return_counts=True)
                known = found > 0
                out.append((len(words), found[known] - 1, times[known]))
            return list(zip(*out))

        return compute

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return with_text_columns(rows, "text", "n long, terms array<int>, times array<int>", start, carry=["id"]).select(
        "doc.id", "n", "terms", "times")


def _held_by(postings: DataFrame, terms: int) -> np.ndarray:
    """The number of rows that hold each term."""
    def run(batches):
        counts = np.zeros(terms, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(counts[at])], ["term", "docs"])

    held = np.zeros(terms, np.int64)
    for term, docs in postings.select("terms").mapInArrow(run, "term int, docs long").groupBy("term").agg(F.sum("docs")).collect():
        held[term] = docs
    return held


def _best_in_tasks(postings: DataFrame, sums: SharedSums, weight: np.ndarray, docs: int, words: int, k: int) -> DataFrame:
    """(query, id, score) of the best rows of each task."""
    def run(batches):
        best = Best(len(sums.starts) - 1, k)
        size = max(1, SUMS_AT_ONCE // max(1, sums.count))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                ids, n, terms, times = batch.slice(at, size).columns
                count = len(ids)
                doc = np.repeat(np.arange(count), np.diff(terms.offsets.to_numpy()))
                term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                length = np.array([10 + 90 * x * docs // words for x in n.to_pylist()], np.int64)
                value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
                best.add(sums.evaluate(doc, term, value, count), ids.to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.id, best.score)], ["query", "id", "score"])

    return postings.filter("id is not null and size(terms) > 0").mapInArrow(run, "query long, id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item, rank, id, score): the ``k`` best rows of ``docs`` for each item.

    Terms are runs of ASCII letters, digits and other characters beyond ASCII,
    with A-Z in lower case. A term weighs more the fewer rows hold it, and
    counts less than in proportion to its occurrences, the less so the longer
    the text. Only scores above 0 are ranked; equal ones by ascending id.
    Rows that share an item id, null included, are one item with the terms of
    all. A null text has no terms, a row without an id counts in the
    statistics only, and repeated rows are ranked one by one. Items are
    evaluated in passes of about ``PASS_TERMS`` terms, which bounds what the
    driver and each task hold of them.
    """
    spark = docs.sparkSession
    words = items.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{item_text}`").cast("string").alias("text"))
    total = words.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = 1 + total // (4 * PASS_TERMS)
    kind = words.schema["item"].dataType.simpleString()
    ranked = None
    for number in range(passes):
        queries: dict = {}
        for item, text in words.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toLocalIterator():
            queries.setdefault(item, set()).update(plain_words((text or "").encode()))
        names, sums = list(queries), SharedSums(list(queries.values()))
        postings = stored(_postings(docs, id_col, text_col, sums.terms), "postings")
        filled, length = postings.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
        weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(x) + 1))) for x in _held_by(postings, len(sums.terms))], np.int64)
        found = _best_in_tasks(postings, sums, weight, filled, length or 1, k)
        named = spark.createDataFrame([(i, name) for i, name in enumerate(names)], f"query long, item {kind}")
        found = stored(found.join(named, "query").select("item", "id", "score"), "ranked").select("item", "id", "score")
        ranked = found if ranked is None else ranked.unionByName(found)
    order = [F.col("score").desc(), F.col("id").asc()]
    return top_k_per_group(ranked, ["item"], order, k).select("item", "rank", "id", "score")


def benchmark_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    found = rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("doc_id"), "score")
