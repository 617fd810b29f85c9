"""Hash trees, their logs and proofs against trees built level by level on made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pricelens.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        low = levels[-1]
        levels.append([digest("".join(low[i : i + 2])) for i in range(0, len(low), 2)])
    return levels


def siblings_of(levels, place):
    return [level[(place >> height) ^ 1] for height, level in enumerate(levels) if (place >> height) ^ 1 < len(level)]


def leaf_of(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_positions_address_every_node():
    for size in range(1, 40):
        nodes = [sha256(bytes([i])).digest() for i in range(size)]
        levels = levels_of([n.hex() for n in nodes])
        log = manifest.build_log(nodes, len(levels) - 1)
        assert len(log) == 32 * sum(map(len, levels))
        for height, level in enumerate(levels):
            for index, node in enumerate(level):
                at = 32 * manifest.node_position(height, index, size)
                assert log[at : at + 32].hex() == node


@pytest.mark.parametrize("bits", [1, 2, 12])
def test_proofs_equal_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(manifest, "BITS", bits)
    rows = [(i, "é" * (i % 5) or None, ["en", None, "de", "", "é"][i % 17 % 5], i if i % 6 else None, "x") for i in range(41)]
    rows += [(7, "again", "en", 1, "y"), (7, "again", "en", 1, "y"), (None, None, None, None, None), (99, "one", "xx", 3, None)]
    docs = spark.createDataFrame(rows, "id long, leaf string, tree string, run long, log string").repartition(5)
    names = ["id", "leaf", "tree", "run", "log"]
    found = manifest.prove(docs, "id", "tree", names, {"run": F.when(F.col("id") % 2 == 0, F.col("run") + 1).otherwise(F.col("run"))})
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0], leaf_of(row)))
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = {t: levels_of([leaf for _, leaf in sorted(trees[t], key=lambda r: (r[0] is not None, r))]) for t in order}
    forest = levels_of([built[t][-1][0] for t in order])
    want = []
    for row in rows:
        levels, leaf = built[row[2]], leaf_of(row)
        subroot = levels[-1][0]
        changed = row[0] is not None and row[0] % 2 == 0 and row[3] is not None
        proofs = {digest("".join(siblings_of(levels, place) + siblings_of(forest, order.index(row[2]))))
                  for place, node in enumerate(levels[0]) if node == leaf}
        want.append((row[0], leaf, subroot, forest[-1][0], proofs, not changed))
    got = [(r.id, *(bytes(x).hex() for x in (r.leaf, r.subroot, r.root, r.proof)), r.folded_root == r.root) for r in found.collect()]
    assert len(got) == len(want)
    for one, other in zip(sorted(got, key=str), sorted(want, key=str)):
        assert one[:4] == other[:4] and one[4] in other[4] and one[5] == other[5]


def test_an_empty_table_has_no_proofs(spark):
    none = spark.createDataFrame([], "id long, lang string, text string")
    assert manifest.prove(none, "id", "lang", ["id", "text"]).count() == 0
