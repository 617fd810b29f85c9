"""Distributed operators against brute-force Python versions on rows built here."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.functions.similarity import name_similarity
from pricelens.operators.graph import connected_components
from pricelens.operators.pairs import similar_pairs
from pricelens.operators.ranking import lower_median, top_k_per_group

STOP = r"\b(g|kg|ml|l|gr|goods|daun|murah|promo|diskon|termurah|kedaiku|1ntergalaksi)\b"
SHOPS = r"\b(segari|sayurbox|happyfresh|alfamart|indomaret)\b"


def py_grams(s):
    s = re.sub(STOP, "", s.lower(), flags=re.I | re.A)
    m = re.search(SHOPS, s, flags=re.I | re.A)
    if m:
        s = s[:m.start()] + m.group(0)[:2].upper() + s[m.end():]
    s = re.sub(r"[-_ .,'\"/()]", "", s)
    return [s[i:i + 3] for i in range(len(s) - 2)]


def py_score(a, b):
    ga, gb = py_grams(a), py_grams(b)
    hits = sum(1 for x in ga if x in gb) + sum(1 for x in gb if x in ga)
    return int(100 * hits / (0.01 + max(len(ga), len(gb))) / 2)


WORDS = ["susu", "coklat", "cokelat", "segari", "sayurbox", "promo", "murah", "g", "kg", "l", "bayam", "teh",
         "botol", "aaa", "a", "isi", "kopi", "alfamart", "x"]
name = st.lists(st.sampled_from(WORDS), min_size=0, max_size=6).map(" ".join)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(name, name), min_size=1, max_size=60))
def test_similarity_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select("a", "b", name_similarity(F.col("a"), F.col("b")).alias("s"),
                     name_similarity(F.col("b"), F.col("a")).alias("t")).collect()
    for r in rows:
        assert r["s"] == py_score(r["a"], r["b"]) == r["t"]
        assert 0 <= r["s"] <= 99


def test_similar_pairs_equal_all_pairs(spark):
    rnd = random.Random(3)
    base = ["susu uht coklat", "kopi bubuk robusta", "teh celup melati", "minyak goreng"]
    rows = []
    for i in range(120):
        words = rnd.choice(base).split()
        if rnd.random() < 0.5:
            words.append(rnd.choice(["", "extra", "promo", "s", "coklatt"]))
        if rnd.random() < 0.2:
            rnd.shuffle(words)
        rows.append((f"shop{i % 3}", f"id{i % 40}", " ".join(w for w in words if w)))
    rows.append(("shop0", "id99", "ab"))
    rows.append(("shop0", "id98", "ab"))
    df = spark.createDataFrame(rows, "source string, competitor_id string, name string")
    got = {(r["source"], r["left_id"], r["right_id"]): r["similarity"]
           for r in similar_pairs(df, "competitor_id", "name", ["source"], 90).collect()}
    want = {}
    for s1, i1, n1 in set(rows):
        for s2, i2, n2 in set(rows):
            if s1 == s2 and i1 < i2:
                sc = py_score(n1, n2)
                if sc >= 90:
                    want[(s1, i1, i2)] = max(want.get((s1, i1, i2), 0), sc)
    assert got == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"n{rnd.randrange(60):03d}", f"n{rnd.randrange(60):03d}") for _ in range(45)]
    edges += [("n100", "n101"), ("n101", "n102"), ("n102", "n100"), ("n200", "n200")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e}
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    want = {x: min(groups[find(x)]) for x in nodes}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["label"] for r in connected_components(df).collect()}
    assert got == want


def test_top_k_per_group(spark):
    rnd = random.Random(11)
    rows = [("hot" if rnd.random() < 0.6 else f"g{rnd.randrange(4)}", rnd.randrange(50), f"u{i}")
            for i in range(400)]
    rows.append((None, 5, "null-group"))
    df = spark.createDataFrame(rows, "g string, v int, u string")
    top = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("u")], 3, salt_buckets=8).collect()
    got = sorted((r["g"] or "", r["rank"], r["u"]) for r in top)
    want = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:3]
        want += [(g or "", i + 1, m[2]) for i, m in enumerate(members)]
    assert got == sorted(want)


def test_lower_median(spark):
    rows = [("a", v) for v in [5, 1, 3, 3, 9, 7]] + [("b", v) for v in [2, 2, 2, 8]] + [("c", 1), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r["k"]: (r["median"], r["rows"]) for r in lower_median(df, ["k"], "v", min_rows=2).collect()}
    assert got == {"a": (3, 6), "b": (2, 4)}
