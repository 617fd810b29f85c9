"""A Merkle manifest of a dataset, and proofs that a row belongs to it.

Rows are leaves of one binary hash tree for each value of a column, and the
roots of those trees are the leaves of a last one. Leaves are numbered in
order; each aligned run of ``2 ** BITS`` leaves goes to a builder that appends
every node to its log when it is complete, which is postorder. The roots of
the runs are the leaves of the next log, so the number of logs grows with the
logarithm of the rows. A node's place in its log follows from the number of
leaves before it, so a proof reads its siblings by position, without a search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ..session import read_table, stored

# A builder's run holds 2 ** BITS leaves.
BITS = 12
DIGEST = 32
# Which side of its sibling a node is hashed on; a node without one is hashed alone.
ALONE, AFTER, BEFORE = b"0", b"1", b"2"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as byte count, colon and text, ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[
        F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256))


def parent(*children: bytes) -> bytes:
    """Digest of one or two nodes, hashed as hexadecimal text."""
    return sha256(b"".join(children).hex().encode()).digest()


def node_position(height: int, index: int, leaves: int) -> int:
    """Place in the log of the ``index``-th node of a height in a run of ``leaves`` leaves.

    When m leaves are complete, so are ``2 * m - popcount(m)`` nodes. Nodes
    that lack leaves on the right complete after all others, lowest first.
    """
    last = ((index + 1) << height) - 1
    if last < leaves:
        return 2 * last - last.bit_count() + height
    trailing_zeros = (leaves & -leaves).bit_length() - 1
    return 2 * leaves - leaves.bit_count() + height - 1 - trailing_zeros


def build_log(leaves: list[bytes], height: int) -> bytes:
    """All nodes of a run up to ``height``, in the order in which they are complete."""
    log, open_nodes = [], []
    for number, node in enumerate(leaves, 1):
        log.append(node)
        level = 0
        while level < height and number % (2 << level) == 0:
            node = parent(open_nodes.pop()[1], node)
            log.append(node)
            level += 1
        open_nodes.append((level, node))
    level, node = open_nodes.pop()
    while level < height:
        node = parent(open_nodes.pop()[1], node) if open_nodes and open_nodes[-1][0] == level else parent(node)
        log.append(node)
        level += 1
    return b"".join(log)


def siblings(log: bytes, leaves: int, height: int, above: bytes) -> list[bytes]:
    """For each leaf of a run, the siblings up to the root: sides and digests, ``above`` last."""
    paths = [above]
    for level in range(height - 1, -1, -1):
        nodes = -(-leaves >> level)
        found = []
        for index in range(nodes):
            other = index ^ 1
            if other < nodes:
                at = DIGEST * node_position(level, other, leaves)
                step = (AFTER if other < index else BEFORE) + log[at : at + DIGEST]
            else:
                step = ALONE + bytes(DIGEST)
            found.append(step + paths[index >> 1])
        paths = found
    return paths


def fold(node: bytes, path: bytes) -> bytes:
    """The root that a leaf and its siblings lead to."""
    for at in range(0, len(path), DIGEST + 1):
        side, other = path[at : at + 1], path[at + 1 : at + 1 + DIGEST]
        node = parent(node) if side == ALONE else parent(other, node) if side == AFTER else parent(node, other)
    return node


def proof_digest(path: bytes) -> bytes:
    """One digest of all siblings of a proof, from the leaf to the root."""
    steps = (path[at : at + DIGEST + 1] for at in range(0, len(path), DIGEST + 1))
    return parent(*[s[1:] for s in steps if s[:1] != ALONE])


def _height(leaves: int, bits: int) -> int:
    """Height of a run's log in a tree of ``leaves`` leaves."""
    return min(bits, (leaves - 1).bit_length())


def _numbered(rows: DataFrame, tree: str | None, order: list[str]) -> DataFrame:
    """``rows`` with the number of their tree, their place in it and its number of leaves.

    Rows are sorted into ranges once and stored; the places follow from the
    number of rows in each range, so no task needs a whole tree. Trees are
    numbered in the order of their values, null first.
    """
    keys = [tree, *order] if tree else order
    line = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "line", F.monotonically_increasing_id()), "manifest-leaves")
    own = F.col(tree) if tree else F.lit(0)
    line = line.withColumn("range", F.shiftright("line", 33)).withColumn("of", own)
    parts = line.groupBy("of", "range").agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("of")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("of").alias("same"), F.col("range").alias("part"), "first", F.min("first").over(whole).alias("tree"),
        F.sum("rows").over(whole).alias("leaves"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("skipped"))
    return line.join(parts, F.col("of").eqNullSafe(F.col("same")) & (F.col("range") == F.col("part"))).withColumn(
        "place", F.col("line") - F.col("first") + F.col("skipped")).drop("same", "part", "first", "skipped", "of", "range", "line")


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each (tree, run), the first two columns, from batches sorted by them."""
    held, now = [], None
    for batch in filter(len, batches):
        keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        start = 0
        for at in range(len(keys) + 1):
            if at == len(keys) or keys[at] != keys[start]:
                if held and now != keys[start]:
                    yield pa.Table.from_batches(held)
                    held = []
                if at > start:
                    now = keys[start]
                    held.append(batch.slice(start, at - start))
                start = at
    if held:
        yield pa.Table.from_batches(held)


def _logs(leaves: DataFrame) -> DataFrame:
    """(tree, run, leaves, log, ids, altered) of every run of leaves.

    ``leaves`` holds (tree, place, leaves, id, leaf, altered).
    """
    rows = leaves.select("tree", F.shiftright("place", BITS).alias("run"), "place", "leaves", "id", "leaf", "altered")
    id_type = to_arrow_type(leaves.schema["id"].dataType)
    schema = pa.schema([("tree", pa.int64()), ("run", pa.int64()), ("leaves", pa.int64()), ("log", pa.binary()),
                        ("ids", pa.list_(id_type)), ("altered", pa.list_(pa.binary()))])
    bits = BITS

    def run(batches):
        for table in _runs(batches):
            tree, number, _, total, ids, digests, altered = (c.to_pylist() for c in table.columns)
            height = _height(total[0], bits)
            yield pa.RecordBatch.from_pylist([{
                "tree": tree[0], "run": number[0], "leaves": total[0], "log": build_log(digests, height), "ids": ids,
                "altered": altered}], schema=schema)

    kind = leaves.schema["id"].dataType.simpleString()
    return rows.repartition("tree", "run").sortWithinPartitions("tree", "run", "place").mapInArrow(
        run, f"tree long, run long, leaves long, log binary, ids array<{kind}>, altered array<binary>")


class Manifest:
    """The logs of a forest of hash trees, lowest first."""

    def __init__(self, leaves: DataFrame):
        self.logs = []
        many = F.col("leaves") > 1 << BITS
        while True:
            log = stored(_logs(leaves), "manifest-log")
            self.logs.append(log)
            if log.filter(many).isEmpty():
                break
            leaves = log.filter(many).select(
                "tree", F.col("run").alias("place"), F.ceil(F.col("leaves") / (1 << BITS)).alias("leaves"),
                F.lit(None).cast("long").alias("id"), _last_node().alias("leaf"), F.lit(None).cast("binary").alias("altered"))

    def roots(self) -> DataFrame:
        """(tree, level, root): each tree's root and the log that holds it."""
        found = [log.filter(F.col("leaves") <= 1 << BITS).select("tree", F.lit(level).alias("level"), _last_node().alias("root"))
                 for level, log in enumerate(self.logs)]
        roots = found[0]
        for more in found[1:]:
            roots = roots.unionByName(more)
        return roots

    def runs_with_path(self, roots: DataFrame) -> DataFrame:
        """The lowest log with the path above each run; ``roots`` has (tree, level, path, subroot)."""
        above = None
        for level in range(len(self.logs) - 1, -1, -1):
            top = roots.filter(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("run"), "path", "subroot")
            above = top if above is None else top.unionByName(above)
            joined = self.logs[level].join(above, ["tree", "run"])
            if level:
                above = stored(joined.select("tree", "run", "leaves", "log", "path", "subroot").mapInArrow(
                    _paths_below(BITS), "tree long, run long, path binary, subroot binary"), "manifest-paths")
        return joined


def _last_node() -> Column:
    return F.expr(f"substring(log, octet_length(log) - {DIGEST - 1}, {DIGEST})")


def _size(run: int, total: int, bits: int) -> int:
    return min(1 << bits, total - (run << bits))


def _paths_below(bits: int):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                size = _size(row["run"], row["leaves"], bits)
                paths = siblings(row["log"], size, _height(row["leaves"], bits), row["path"])
                places = range(row["run"] << bits, (row["run"] << bits) + size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * size, pa.int64()), pa.array(places, pa.int64()), pa.array(paths, pa.binary()),
                     pa.array([row["subroot"]] * size, pa.binary())], ["tree", "run", "path", "subroot"])

    return run


def prove(docs: DataFrame, id_col: str, tree_col: str, columns: list[str], altered: dict[str, Column] | None = None) -> DataFrame:
    """(id, leaf, subroot, root, proof, folded_root) of every row; digests are binary.

    A row's leaf is the digest of ``columns``. The trees hold the rows of each
    value of ``tree_col`` in the order of ``id_col``; rows with equal ids are
    ordered by their leaves, and null ids and values come first. ``proof`` is
    one digest of all siblings up to the root. ``folded_root`` is what the
    siblings and the row lead to after the columns in ``altered`` were
    replaced, to show whether the change would be noticed. An empty table has
    no rows and no root.
    """
    leaf = row_digest(*[F.col(f"`{c}`") for c in columns])
    changed = altered or {}
    same = F.lit(True)
    for name, value in changed.items():
        same = same & value.eqNullSafe(F.col(f"`{name}`"))
    other = F.when(~same, row_digest(*[changed.get(c, F.col(f"`{c}`")) for c in columns]))
    rows = stored(docs.select(F.col(f"`{tree_col}`").alias("value"), F.col(f"`{id_col}`").alias("id"), leaf.alias("leaf"),
                              other.alias("altered")), "row-digests")
    trees = Manifest(_numbered(rows, "value", ["id", "leaf"]))
    subroots = stored(trees.roots(), "subroots")
    forest = Manifest(_numbered(subroots.select(
        F.struct("tree", "level", "root").alias("id"), F.col("root").alias("leaf"), F.lit(None).cast("binary").alias("altered"),
        F.col("tree").alias("order")), None, ["order"]))
    root = (forest.roots().first() or {"root": None})["root"]
    top = forest.runs_with_path(forest.roots().withColumn("path", F.lit(b"")).withColumnRenamed("root", "subroot"))
    above = top.mapInArrow(_proofs(BITS, top.schema["ids"].dataType.elementType), _proof_schema(top)).select(
        "id.tree", "id.level", "path", F.col("id.root").alias("subroot"))
    runs = trees.runs_with_path(stored(above, "subroot-paths"))
    found = runs.mapInArrow(_proofs(BITS, rows.schema["id"].dataType), _proof_schema(runs))
    return found.select("id", "leaf", "subroot", F.lit(root).cast("binary").alias("root"), "proof", "folded_root")


def _proof_schema(runs: DataFrame) -> str:
    kind = runs.schema["ids"].dataType.elementType.simpleString()
    return f"id {kind}, leaf binary, subroot binary, path binary, proof binary, folded_root binary"


def _proofs(bits: int, id_type):
    """Rows of a run with their proofs, read from its log by position."""
    kind = to_arrow_type(id_type)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                size, log = _size(row["run"], row["leaves"], bits), row["log"]
                paths = siblings(log, size, _height(row["leaves"], bits), row["path"])
                at = [DIGEST * node_position(0, i, size) for i in range(size)]
                leaves = [log[a : a + DIGEST] for a in at]
                folded = [fold(new or old, path) for new, old, path in zip(row["altered"], leaves, paths)]
                binary = [leaves, [row["subroot"]] * size, paths, [proof_digest(p) for p in paths], folded]
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], kind), *[pa.array(x, pa.binary()) for x in binary]],
                                                 ["id", "leaf", "subroot", "path", "proof", "folded_root"])

    return run


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's leaf, proof and root by language, after one more character is claimed for every seventh."""
    docs = read_table(spark, sf_dir, "documents")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    longer = F.when(F.coalesce(chosen, F.lit(False)), F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = prove(docs, "doc_id", "lang", ["doc_id", "source", "lang", "n_chars", "text"], {"n_chars": longer})
    text = {c: F.lower(F.hex(c)) for c in ("leaf", "subroot", "root", "proof", "folded_root")}
    return found.select(
        F.col("id").alias("doc_id"), text["leaf"].alias("leaf"), text["subroot"].alias("subroot"), text["root"].alias("root"),
        text["proof"].alias("proof_sha256"), text["folded_root"].alias("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"))
