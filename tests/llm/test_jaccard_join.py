"""The exact join of similar texts against comparing all pairs, on made-up texts."""

import random

import numpy as np
import pytest

from pricelens.llm import jaccard_join

ODD = [(None, None), (7, ""), (8, " \n\t"), (9, "One two"), (9, "One two"), (10, "one TWO"), (None, "one two"), (11, "x " * 30_000), (None, "alone here")]


def edited_copies(groups, copies, edits, seed=1):
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    rows = []
    for _ in range(groups):
        base = [word() for _ in range(pick.choice([12, 40, 90]))]
        for _ in range(copies):
            text = list(base)
            for _ in range(pick.randrange(edits)):
                text[pick.randrange(len(base))] = word()
            rows.append((len(rows) + 100, " ".join(text)))
    return rows


def sets_of(rows, width=4):
    out = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        out.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    return out


def brute_components(rows, similarity=85):
    sets, label = sets_of(rows), list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if label[a] != label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                label = [label[b] if x == label[a] else x for x in label]
    least = {k: min((r[0] for r, x in zip(rows, label) if x == k and r[0] is not None), default=None) for k in label}
    return sorted(((r[0], len(s), least[x] if s else r[0]) for r, s, x in zip(rows, sets, label)), key=str)


@pytest.mark.parametrize("pivots, values", [(64, 8_000_000), (3, 8_000_000), (4, 900)])
def test_components_equal_brute_force(spark, monkeypatch, pivots, values):
    monkeypatch.setattr(jaccard_join, "PIVOTS", pivots)
    monkeypatch.setattr(jaccard_join, "SPACE_VALUES", values)
    rows = ODD + edited_copies(5, 30, 5)
    docs = spark.createDataFrame([(i, t, 1, 2, "x", "y") for i, t in rows], "doc_id long, text string, n long, id int, set_key string, space string")
    found = jaccard_join.join_similar(docs)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_components(rows)


def test_similar_sets_share_a_part():
    pick = np.random.default_rng(2)
    for size in [*range(1, 60), 300, 5000]:
        for _ in range(20):
            one = pick.integers(0, 2**64, size, np.uint64)
            other = one[pick.permutation(size)][: -(-85 * size // 100)]
            if pick.random() < 0.5:
                swapped = int(0.081 * size)
                other = np.concatenate([one[swapped:], pick.integers(0, 2**64, swapped, np.uint64)])
            assert set(jaccard_join.part_hashes(np.unique(one), 85)) & set(jaccard_join.part_hashes(np.unique(other), 85))


def test_regions_keep_close_sets_together():
    pick = random.Random(3)
    sets = [np.array(sorted(pick.sample(range(60), pick.randrange(20, 40))), np.uint64) for _ in range(150)]
    sets += [np.sort(np.append(np.delete(s, 3), np.uint64(99))) for s in sets]
    shared = jaccard_join.shared_counts(sets, sets)
    sizes = np.array([len(s) for s in sets])
    distance = 1 - shared / (sizes[:, None] + sizes - shared)
    assert np.array_equal(shared, [[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    together = np.zeros_like(shared, bool)
    for _, part in jaccard_join.regions(distance[:10], 0.15):
        together[np.ix_(part, part)] = True
    assert together[distance <= 0.15].all()


def test_an_empty_table(spark):
    assert jaccard_join.join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sets_with_a_common_passage_seldom_share_a_part():
    pick = np.random.default_rng(4)
    passage = pick.integers(0, 2**64, 30, np.uint64)
    times = {}
    for _ in range(300):
        for part in set(jaccard_join.part_hashes(np.unique(np.append(passage, pick.integers(0, 2**64, 270, np.uint64))), 85)):
            times[part] = times.get(part, 0) + 1
    assert sum(n for n in times.values() if n > 1) < 100


def test_sketches_tell_unlike_sets_apart_and_keep_linked_ones():
    pick = np.random.default_rng(5)
    passage = pick.integers(0, 2**64, 60, np.uint64)
    sets = [np.unique(np.append(passage, pick.integers(0, 2**64, size, np.uint64))) for size in (200, 400, 1200) for _ in range(20)]
    sets += [np.append(s[len(s) * 8 // 100 :], pick.integers(0, 2**64, len(s) * 8 // 100, np.uint64)) for s in sets]
    sketches = np.frombuffer(b"".join(map(jaccard_join.sketch, sets)), np.uint64).reshape(len(sets), -1)
    pairs = jaccard_join.like_sketches(np.array([len(s) for s in sets]), sketches, 85)
    assert sorted((int(a), int(b)) for a, b in pairs) == [(i, i + 60) for i in range(60)]


def test_texts_with_a_common_passage_form_no_space(spark):
    pick = np.random.default_rng(6)
    passage = pick.integers(0, 2**64, 150, np.uint64)
    sets = [np.unique(np.append(passage, pick.integers(0, 2**64, 150, np.uint64))) for _ in range(60)]
    sets.append(np.append(sets[0][:-5], np.uint64(7)))
    rows = [(bytes([i]), len(s), jaccard_join.part_hashes(s, 85).tolist(), jaccard_join.sketch(s)) for i, s in enumerate(sets)]
    found = jaccard_join._spaces(spark.createDataFrame(rows, "set_key binary, n long, parts array<long>, sketch binary"), 85)
    assert found.count() == 2 and found.select("label").distinct().count() == 1
