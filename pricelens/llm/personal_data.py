"""Personal data by patterns and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card numbers and phone numbers. The
same data often stands elsewhere in a document in a form that no pattern
accepts: a number without its prefix, or with a digit mistyped. The tokens with
a digit or an at sign form a graph: neighbours in the text are joined, and so
are tokens that repeat or resemble an earlier one, however far apart.
Loopy message passing then makes the labels of a document agree. Tokens that a
pattern found keep their label. The field's potentials are learned from how
often shapes and pairs of labels occur in all documents, piece by piece.
A token that ends in the same ``TAIL`` digits as a match counts as unlabelled:
that no pattern accepts its shape is no evidence against it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .texts import with_text_columns

KINDS = ("email", "ip", "card", "phone")
SHAPES, ROUNDS = 4096, 10
# Last digits by which longer numbers are taken to be the same.
TAIL = 7
# Probability from which a token that no pattern found becomes a span.
CONFIDENCE = 0.9

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MAYBE = re.compile(rb"[0-9@]")
# A whole stretch between delimiters with a digit or an at sign; each stretch is read once.
_TOKEN = re.compile(r"(?<![^\s\"'<>|,;=])[^\s\"'<>|,;=0-9@]*+[0-9@][^\s\"'<>|,;=]*+")


def luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of all matches, by start and kind."""
    found, free = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, match.end(), 0))
            free = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), 1))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*match.span(), 2))
    for match in _PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
            found.append((*match.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


class Graph:
    """The tokens of a text that may be personal data, with their labels and edges."""

    def __init__(self, text: str, spans: list[tuple[int, int, int]]):
        self.places, self.labels, self.shapes = [], [], []
        chain, skip, same, last, at = [], [], [], {}, 0
        by_start = sorted(spans)
        for match in _TOKEN.finditer(text):
            token = match[0].rstrip(".:!?)]}").lstrip("([{")
            if not _MAYBE.search(token.encode("utf-8", "replace")):
                continue
            start = match.start() + match[0].index(token)
            end, node = start + len(token), len(self.places)
            while at < len(by_start) and by_start[at][1] <= start:
                at += 1
            label = next((kind + 1 for s, e, kind in by_start[at : at + 4] if s < end and start < e), 0)
            if node and start - self.places[-1][1] <= 2:
                chain.append((node - 1, node))
            digits = re.sub("[^0-9]", "", token)
            key = digits[-TAIL:] if len(digits) >= TAIL else token.lower()
            if key in last:
                (same if len(digits) >= TAIL else skip).append((last[key], node))
            last[key] = node
            self.places.append((start, end))
            self.labels.append(label)
            self.shapes.append(shape(token))
        self.edges = [np.array(x, np.int64).reshape(-1, 2) for x in (chain, skip, same)]

    def unlabelled(self) -> list[int]:
        """Tokens without a match that end in the same digits as one with a match."""
        reached, same = [y > 0 for y in self.labels], self.edges[2].tolist()
        for a, b in same + [(b, a) for a, b in reversed(same)]:
            reached[b] |= reached[a]
        return [i for i, y in enumerate(self.labels) if reached[i] and not y]


def shape(token: str) -> int:
    """A token's number of digits, runs of letters and punctuation, hashed."""
    plain = re.sub("[^\\W\\d_]+", "a", token)
    plain = re.sub("[0-9]+", lambda m: f"{min(len(m[0]), 20)}d", plain)
    return zlib.crc32(plain.encode("utf-8", "replace")) % SHAPES


def factor_counts(text: bytes | None) -> Counter:
    """How often each label goes with a shape, and each pair of labels with an edge."""
    counts: Counter = Counter()
    if text and _MAYBE.search(text):
        text = text.decode("utf-8", "replace")
        graph = Graph(text, pattern_spans(text))
        unknown = set(graph.unlabelled())
        counts.update(5 * s + y for i, (s, y) in enumerate(zip(graph.shapes, graph.labels)) if i not in unknown)
        for kind, edges in enumerate(graph.edges):
            counts.update(5 * SHAPES + 25 * kind + 5 * graph.labels[a] + graph.labels[b] for a, b in edges.tolist()
                          if a not in unknown and b not in unknown)
    return counts


def learn(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Log potentials of labels given shapes, and of pairs of labels on each kind of edge.

    The last row of the first is for unlabelled tokens, whatever their shape.
    """
    def start():
        def compute(texts):
            total = sum(map(factor_counts, texts), Counter())
            return [[list(total), *[None] * (len(texts) - 1)], [list(total.values()), *[None] * (len(texts) - 1)]]

        return compute

    counted = with_text_columns(docs, text_col, "factor array<int>, times array<long>", start, carry=[docs.columns[0]])
    totals = np.zeros(5 * SHAPES + 75)
    for factor, times in counted.select(F.explode(F.arrays_zip("factor", "times")).alias("x")).groupBy("x.factor").agg(
            F.sum("x.times")).collect():
        totals[factor] = times
    shapes, pairs = totals[: 5 * SHAPES].reshape(-1, 5), totals[5 * SHAPES :].reshape(3, 5, 5)
    prior = (shapes.sum(0) + 1) / (shapes.sum() + 5)
    alone = np.log((shapes + 2 * prior) / (shapes.sum(1, keepdims=True) + 2))
    joint = (pairs + 0.1) / (pairs + 0.1).sum((1, 2), keepdims=True)
    alone = np.vstack([alone, np.log((joint[2].sum(0) + joint[2].sum(1)) / 2)])
    return alone, np.log(joint / joint.sum(2, keepdims=True) / joint.sum(1, keepdims=True))


def infer(graph: Graph, alone: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Probability of each label for each token, by loopy message passing."""
    local = alone[graph.shapes].copy()
    local[graph.unlabelled()] = alone[SHAPES]
    known = np.flatnonzero(graph.labels)
    local[known] = -50.0
    local[known, np.array(graph.labels)[known]] = 0.0
    edges = np.concatenate(graph.edges)
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    kinds = np.repeat([0, 1, 2], [len(x) for x in graph.edges])
    table = np.concatenate([pairs[kinds], pairs[kinds].transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(edges))
    message = np.zeros((len(source), 5))
    for _ in range(ROUNDS if len(edges) else 0):
        belief = local.copy()
        np.add.at(belief, target, message)
        sent = np.logaddexp.reduce(table + (belief[source] - message[back])[:, :, None], axis=1)
        message = 0.5 * message + 0.5 * (sent - np.logaddexp.reduce(sent, axis=1)[:, None])
    np.add.at(local, target, message)
    return np.exp(local - np.logaddexp.reduce(local, axis=1)[:, None])


def added_spans(text: str, spans: list[tuple[int, int, int]], alone: np.ndarray, pairs: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans of tokens that no pattern found but the field labels with confidence."""
    graph = Graph(text, spans)
    if all(graph.labels):
        return []
    chance = infer(graph, alone, pairs)
    best = chance.argmax(1)
    return [(*graph.places[i], int(best[i]) - 1) for i in np.flatnonzero((best > 0) & (chance.max(1) >= CONFIDENCE)).tolist()
            if not graph.labels[i]]


def find_personal_data(docs: DataFrame, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """(doc, patterns, spans) for each row of ``docs``.

    Both are arrays of (start, end, kind) in code points, by start and then
    kind; ``spans`` holds the patterns' matches and those that the field adds.
    Null texts have none.
    """
    alone, pairs = learn(docs, text_col)

    def start():
        def compute(texts):
            base, full = [], []
            for text in texts:
                found, added = [], []
                if text and _MAYBE.search(text):
                    text = text.decode("utf-8", "replace")
                    found = pattern_spans(text)
                    added = added_spans(text, found, alone, pairs)
                base.append([(s, e, KINDS[k]) for s, e, k in found])
                full.append([(s, e, KINDS[k]) for s, e, k in sorted(found + added, key=lambda x: (x[0], x[2]))])
            return base, full

        return compute

    kind = "array<struct<start:long,end:long,kind:string>>"
    return with_text_columns(docs, text_col, f"patterns {kind}, spans {kind}", start, carry)


def _is(kind, span):
    return span["kind"] == kind


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: pattern matches by kind, their digest, and all spans."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = find_personal_data(read_table(spark, sf_dir, "documents"), carry=["doc_id"])
    counts = [F.size(F.filter("patterns", partial(_is, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc.doc_id", *counts, F.sha2(listed("patterns"), 256).alias("base_sha256"), listed("spans").alias("spans"))
