"""Joins on contained text and exact medians against plain Python on random rows."""

import random
import statistics

from pricelens.operators.containment import join_contained
from pricelens.operators.ranking import median


def test_contained_pairs_equal_all_pairs(spark):
    pick = random.Random(6)
    word = lambda least, most: "".join(pick.choices("ab .é", k=pick.randrange(least, most)))
    texts = [(i % 3, word(0, 12)) for i in range(200)] + [(1, None), (None, "ab"), (1, "ab ab ab"), (1, "ab ab ab")]
    patterns = [(i, i % 3, word(0, 6)) for i in range(60)] + [(90, 1, None), (91, None, "ab"), (92, 1, "ab ab"), (93, 1, "ab ab"), (94, 2, "")]
    found = join_contained(spark.createDataFrame(texts, "size int, text string"), "text",
                           spark.createDataFrame(patterns, "id int, size int, pattern string"), "pattern", ["size"])
    want = [(i, text) for size, text in texts for i, other, pattern in patterns
            if size is not None and size == other and None not in (text, pattern) and pattern in text]
    assert sorted((r.id, r.text) for r in found.collect()) == sorted(want)


def test_median(spark):
    pick = random.Random(7)
    groups = {g: [pick.choice([1.0, 2.5, 4.0, 9.0]) for _ in range(g + 1)] for g in range(30)}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]], "g int, v double")
    assert {r.g: r.median for r in median(rows, ["g"], "v").collect()} == {g: statistics.median(v) for g, v in groups.items()}
