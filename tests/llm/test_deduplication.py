"""Near duplicates, repeated lines, benchmark passages and mixing against brute force on made-up texts."""

import random

import numpy as np
import pytest

from pricelens.llm import decontamination, line_dedup, mixing, near_dedup
from pricelens.llm.words import lower_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, size int, text_key string, id int"
ODD = [(None, None), (7, ""), (8, " \n\t"), (9, "One two"), (9, "One two"), (10, "one TWO"), (None, "one two"), (11, "x " * 30_000)]


def documents(spark, rows, source=lambda i: f"s{i % 7}"):
    """Rows of (id, text) with further columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, "en", source(k), 0, "d", 1, "k", 2) for k, (i, t) in enumerate(rows)], SCHEMA)


def near_copies(groups, copies, seed=1):
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    rows = []
    for _ in range(groups):
        base = [word() for _ in range(60)]
        for _ in range(copies):
            text = list(base)
            for _ in range(pick.randrange(4)):
                text[pick.randrange(60)] = word()
            rows.append((len(rows) + 100, " ".join(text)))
    return rows


def brute_components(rows):
    sets = []
    for _, text in rows:
        words = lower_words((text or "").encode())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]) and label[a] != label[b]:
                label = [label[b] if x == label[a] else x for x in label]
    least = {k: min((rows[i][0] for i in range(len(rows)) if label[i] == k and rows[i][0] is not None), default=None) for k in label}
    return sorted(((rows[i][0], len(sets[i]), least[label[i]] if sets[i] else rows[i][0]) for i in range(len(rows))), key=str)


@pytest.mark.parametrize("hubs, region", [(256, 200), (6, 5)])
def test_components_equal_brute_force(spark, monkeypatch, hubs, region):
    monkeypatch.setattr(near_dedup, "HUBS", hubs)
    monkeypatch.setattr(near_dedup, "REGION", region)
    monkeypatch.setattr(near_dedup, "MEMBERS", 4 * hubs)
    rows = ODD + near_copies(4, 40)
    found = near_dedup.near_duplicates(documents(spark, rows)).collect()
    assert sorted(((r.id, r.n_shingles, r.component_id) for r in found), key=str) == brute_components(rows)


def test_a_row_apart_from_a_crowd_is_compared():
    label = np.ones((500, near_dedup.DEPTH), ">u2")
    label[-1, near_dedup.LEAST_DEPTH :] = 2
    child, root = near_dedup.region_links(np.zeros(500, int), label, np.ones((500, near_dedup.TREES * near_dedup.DEPTH), np.uint8))
    assert set(child) == set(range(1, 500)) and set(root) == {0}


def test_one_of_each_group_stays(spark):
    docs = documents(spark, ODD[:6] + [(20, "a b c d e f"), (21, "A b c d e f")])
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [20, 7, 8, 9, None]


def test_lines_on_many_sites_go(spark):
    bar = "Share this page with all your friends"
    rows = [(i, f"{bar}\nText number {i} has its own words here\nshort line") for i in range(12)]
    rows += [(50 + i, "A whole text that was copied many times\nand its second line is copied as well") for i in range(12)]
    rows += [(90, None), (91, ""), (92, bar), (92, bar)]
    found = {(r.doc.doc_id, r.text) for r in line_dedup.drop_spread_lines(documents(spark, rows)).collect()}
    want = {(i, t if i in (0,) else t.replace(bar + "\n", "")) if i < 50 else (i, t) for i, t in rows[:-2]} | {(92, "")}
    assert found == want


def test_repeated_blocks_go_and_copied_documents_stay(spark):
    block = "Share this page with all your friends\nRead our rules before you write here\n\nAll rights belong to their owners today"
    own = "Text number {0} has many words of its own\nand line {0} goes on about something else entirely"
    article = [f"Sentence {i} of an article that other sites took over" for i in range(20)]
    rows = [(i, own.format(i) + "\n" + block) for i in range(12)]
    rows += [(50 + i, "\n".join([*article[:i], f"Sentence changed by editor {i} of this site", *article[i + 1 :]])) for i in range(12)]
    found = {r.doc.doc_id: r.text for r in line_dedup.drop_spread_lines(documents(spark, rows)).collect()}
    assert found == {i: t if i in (0, *range(50, 62)) else own.format(i) + "\n" for i, t in rows}


def test_matches_equal_brute_force(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(12)]
    items = [(str(i), " ".join(pick.choices(words, k=pick.choice([0, 1, 4, 10, 11, 25])))) for i in range(12)] + [(None, "solo"), ("n", None)]
    rows = ODD + [(100 + i, ", ".join(pick.choices(words, k=60)) + " " + pick.choice(items)[1:][0].__str__() + " SOLO"[: 5 * (i % 2)]) for i in range(40)]
    found = decontamination.find_matches(documents(spark, rows), spark.createDataFrame(items, "item_id string, text string"))
    want = []
    for i, text in rows:
        have, hit, names = decontamination.plain_words((text or "").encode()), set(), set()
        for name, item in items:
            item = decontamination.plain_words((item or "").encode())
            size = min(10, len(item))
            windows = {tuple(item[a : a + size]) for a in range(len(item) - size + 1)} if item else set()
            for a in range(len(have) - size + 1):
                if tuple(have[a : a + size]) in windows:
                    hit.update(range(a, a + size))
                    names.add(name)
        want.append((i, len(have), len(hit), sorted(map(str, names))))
    got = [(r.doc.doc_id, r.n_words, r.n_hit, sorted({str(m["item"]) for m in r.matches})) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_mix_reaches_its_targets(spark):
    pick = random.Random(4)
    rows = ODD[:7] + [(100 + i, "w " * pick.randrange(1, 40)) for i in range(900)]
    docs = documents(spark, rows, lambda k: None if k < 7 else "tiny" if k < 12 else f"s{k % 4}")
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    targets = {(r.doc.source, r.source_size, r.target) for r in mixed}
    assert sum(t for _, _, t in targets) == pytest.approx(sum(r.size for r in mixed))
    for source, size, target in targets:
        taken = sum(r.copies * r.size for r in mixed if r.doc.source == source)
        assert target <= 3 * size and abs(taken - target) <= 40
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert sorted((str(r.doc), r.copies) for r in again) == sorted((str(r.doc), r.copies) for r in mixed)


def test_longer_documents_are_likelier_in_the_mix(spark):
    # Both sources have 5400 words; the first weighs half as much as the second, so it gives 3600.
    docs = spark.createDataFrame([(i, "w " * n, s) for s in "ab" for i, n in enumerate([1] * 600 + [16] * 300)],
                                 "doc_id long, text string, source string")
    taken = {1: 0, 16: 0}
    for row in mixing.mix_sources(docs).filter("doc.source = 'a'").collect():
        taken[row.size] += row.copies
    # Chances grow with the square root of the size.
    assert 3 < taken[16] / 300 / (taken[1] / 600) < 5.5 and abs(taken[16] * 16 + taken[1] - 3600) <= 8


def test_empty_tables(spark):
    none = documents(spark, [(1, "a")]).limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    for found in (near_dedup.keep_one_of_each(none), line_dedup.drop_spread_lines(none), mixing.mix_sources(none),
                  decontamination.find_matches(none, items)):
        assert found.count() == 0
    assert decontamination.find_matches(documents(spark, ODD), items).filter("n_hit = 0").count() == len(ODD)
