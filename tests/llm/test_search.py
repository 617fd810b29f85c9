"""Ranked search for many queries against scoring each pair, on made-up texts."""

import math
import random
import re

import numpy as np
import pytest

from pricelens.llm import search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_ranking(rows, items, k):
    found = [(i, terms(t)) for i, t in rows]
    count, length = sum(1 for _, t in found if t), sum(len(t) for _, t in found)
    holders = {}
    for _, words in found:
        for w in set(words):
            holders[w] = holders.get(w, 0) + 1
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    out = []
    for item, query in queries.items():
        scores = []
        for i, words in found:
            score = 0
            for w in query & set(words):
                m = 10 + 90 * len(words) * count // length
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders[w] + 1)))
                tf = words.count(w)
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("pass_terms, sums", [(500_000, 4_000_000), (60, 50)])
def test_ranking_equals_brute_force(spark, monkeypatch, pass_terms, sums):
    monkeypatch.setattr(search, "PASS_TERMS", pass_terms)
    monkeypatch.setattr(search, "SUMS_AT_ONCE", sums)
    pick = random.Random(5)
    words = [f"{a}{b}" for a in "abcdeéÉ" for b in "xyzXY1"]
    text = lambda n: " ".join(pick.choices(words, range(1, len(words) + 1), k=n))
    rows = [(i, text(pick.randrange(40))) for i in range(150)] + [(200, None), (201, ""), (202, "--"), (None, text(20)), (5, "ax ax"), (5, "ax ax")]
    rows += [(300 + i, "same WORDS, here") for i in range(15)] + [(400, "ax " * 30_000)]
    items = [(i, text(pick.randrange(1, 15))) for i in range(20)] + [(30, "Same words"), (30, "here_here"), (None, "ax"), (31, None), (32, "nowhere")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, id int, terms string").repartition(4)
    found = search.rank_documents(docs, spark.createDataFrame(items, "item_id int, text string"), 7)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_ranking(rows, items, 7)


def test_shared_terms_are_added_once():
    common = {b"a", b"b", b"c", b"d"}
    sums = search.SharedSums([common | {b"x"}, common | {b"y"}, {b"a", b"b", b"z"}])
    values = np.arange(1, len(sums.terms) + 1)
    scores = sums.evaluate(np.zeros(len(values), int), np.arange(len(values)), values, 1)
    value = dict(zip(sums.terms, values))
    assert scores[:, 0].tolist() == [sum(value[t] for t in q) for q in (common | {b"x"}, common | {b"y"}, {b"a", b"b", b"z"})]
    assert sums.of_term[0] == sums.of_term[1] and len(sums.steps) == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
