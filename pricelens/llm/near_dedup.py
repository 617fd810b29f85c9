"""Near-duplicate documents by an LSH forest over MinHash signatures.

Texts are sets of five-word shingles. Equal sets collapse into one class
first, so thousands of exact copies cost one row. Each class is then placed
in ``TREES`` sorted orders of its signature. Neighbours in an order share the
longest prefixes; the prefix that makes two classes candidates is short where
the order is sparse and grows where many classes crowd together. Candidates
whose signatures agree well enough form loose groups.

Links are decided on full shingle sets only. Every set of a loose group is
compared with up to about ``HUBS`` hub sets of that group. A group of no more
sets than that is then complete. In a larger one, the sets that did not join
the group's main component are compared with the whole group, in blocks, so
no pair of different components stays untested. Sets travel once for each
block, never once for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import read_table, stored
from .texts import with_text_columns
from .words import WordIds, lower_words, shingles

TREES, DEPTH, LEAST_DEPTH = 12, 8, 2
# Rows of one region that are compared with each other; a larger region is split by a longer prefix.
REGION = 200
# Rows on either side that a row is compared with in any case, however many share its prefix.
NEAREST = 4
# Share of equal signature values that makes two classes candidates: four standard errors under 0.75.
AGREEMENT = 0.57
HUBS, MEMBERS = 256, 2048
# Rows up to which the list of texts to read again is broadcast; a longer one is joined by shuffle.
BROADCAST_ROWS = 1_000_000

_FACTORS = np.random.default_rng(7).integers(1, 2**63, (TREES * DEPTH, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """16-bit MinHash values of a set, ``DEPTH`` for each tree."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(shingle_set), 1024):
        least = np.minimum(least, (shingle_set[at : at + 1024] * _FACTORS).min(axis=1))
    return (least >> np.uint64(16)).astype(np.uint16)


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int = 5) -> DataFrame:
    """(id, text_key, n_shingles, set_key, labels, marks) of each row; the last three are null without words."""
    def start():
        ids = WordIds()

        def compute(texts):
            out = []
            for text in texts:
                found = shingles(ids.of(lower_words(text)), width)
                if len(found):
                    values = signature(found)
                    out.append((len(found), xxhash.xxh3_128_digest(found.tobytes()),
                                values.astype(">u2").tobytes(), values.astype(np.uint8).tobytes()))
                else:
                    out.append((0, None, None, None))
            return list(zip(*out))

        return compute

    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return with_text_columns(keyed, "text", "n_shingles long, set_key binary, labels binary, marks binary", start,
                             carry=["id", "text_key"]).select("doc.*", "n_shingles", "set_key", "labels", "marks")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = 75) -> DataFrame:
    """(id, text_key, n_shingles, component_id, kept) for each row of ``docs``.

    Two texts are linked when their sets of lower-case five-word shingles
    share at least ``similarity`` percent of their union; a shorter text has
    one shingle, its whole sequence. ``component_id`` is the smallest id
    that links lead to, and ``kept`` marks the row of that id. Null texts and
    texts without words are linked with nothing and kept. ``text_key`` is the
    xxhash64 of the text and tells rows of a repeated id apart.
    """
    rows = stored(sketches(docs, id_col, text_col), "sketches")
    classes = rows.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.min(F.struct("id", "text_key")).alias("first"), F.first("labels").alias("labels"), F.first("marks").alias("marks"))
    classes = stored(classes, "classes")
    loose = connected_components(_candidates(classes), "a", "b").withColumnRenamed("label", "group")
    sets = _shingle_sets(docs, id_col, text_col, classes.join(loose, classes["set_key"] == loose["node"]))
    linked = connected_components(_confirmed(sets, similarity), "a", "b")
    of_class = classes.select("set_key", "id").join(linked, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "id", F.coalesce("label", "set_key").alias("label"))
    least = of_class.groupBy("label").agg(F.min("id").alias("component_id"))
    component = of_class.join(least, "label").select(F.col("set_key").alias("of"), "component_id")
    return rows.join(component, F.col("set_key") == F.col("of"), "left").select(
        "id", "text_key", "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id")))


def _candidates(classes: DataFrame) -> DataFrame:
    """Edges (a, b) that join the candidates of each region."""
    size = 2 * DEPTH
    placed = classes.select("set_key", "labels", "marks", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "tree", F.expr(f"substring(labels, tree * {size} + 1, {size})").alias("label"), "set_key", "marks")

    def run(batches):
        tail = None
        for batch in batches:
            now = [np.array(batch.column(0)), *(_matrix(batch.column(i), w) for i, w in ((1, size), (2, 16), (3, TREES * DEPTH)))]
            if tail:
                now = [np.concatenate(x) for x in zip(tail, now)]
            tree, label, key, marks = now
            child, parent = region_links(tree, label.view(">u2"), marks)
            if len(child):
                yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in key[x]], pa.binary()) for x in (child, parent)], ["a", "b"])
            tail = [x[-REGION:] for x in now]

    return placed.repartitionByRange("tree", "label").sortWithinPartitions("tree", "label").mapInArrow(run, "a binary, b binary")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def region_links(tree: np.ndarray, label: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between similar rows of one sorted order, as row numbers (child, root).

    A region is a run of rows of a tree that share a prefix. Where it holds
    more than ``REGION`` rows the prefix grows; rows that crowd together at
    full depth are compared with the ``REGION`` rows after them. A row that
    differs from a crowd before the region is small enough would be left
    alone, so each row is also compared with the ``NEAREST`` rows on either
    side that share at least ``LEAST_DEPTH`` values with it.
    """
    count = len(tree)
    same = (tree[1:] == tree[:-1])[:, None] & (label[1:] == label[:-1])
    shared = np.cumprod(same, axis=1, dtype=np.int8).sum(axis=1)
    row, end, is_open = np.arange(count), np.zeros(count, np.int64), np.ones(count, bool)
    for depth in range(LEAST_DEPTH, DEPTH + 1):
        edges = np.concatenate([[0], np.flatnonzero(shared < depth) + 1, [count]])
        sizes = np.diff(edges)
        settled = is_open & (np.repeat(sizes, sizes) <= (REGION if depth < DEPTH else count))
        end[settled] = np.repeat(edges[1:], sizes)[settled]
        is_open &= ~settled
        if depth == LEAST_DEPTH:
            nearest = np.minimum(row + NEAREST + 1, np.repeat(edges[1:], sizes))
    end = np.maximum(end, nearest)
    root = row.copy()

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for step in range(1, REGION + 1):
        left = np.flatnonzero(row + step < end)
        if not len(left):
            break
        left = left[root[left] != root[left + step]]
        for at in range(0, len(left), 4096):
            part = left[at : at + 4096]
            for x in part[(marks[part] == marks[part + step]).mean(axis=1) >= AGREEMENT].tolist():
                a, b = find(x), find(x + step)
                root[max(a, b)] = min(a, b)
        while (root != root[root]).any():
            root = root[root]
    child = np.flatnonzero(root != row)
    return child, root[child]


def _shingle_sets(docs: DataFrame, id_col: str, text_col: str, classes: DataFrame) -> DataFrame:
    """(group, size, set_key, shingles) of each class in a loose group, from one of its texts."""
    sizes = classes.groupBy(F.col("group").alias("of")).agg(F.count("*").alias("size"))
    wanted = stored(classes.join(sizes, F.col("group") == F.col("of")).select(
        "group", "size", "set_key", F.col("first.id").alias("first_id"), F.col("first.text_key").alias("first_key")), "near-texts")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")).join(
        wanted, (F.col("text_key") == F.col("first_key")) & F.col("id").eqNullSafe(F.col("first_id")))

    def start():
        ids = WordIds()
        return lambda texts: [[shingles(ids.of(lower_words(x)), 5).tobytes() for x in texts]]

    return stored(with_text_columns(texts, "text", "shingles binary", start, carry=["group", "size", "set_key"]).select(
        "doc.*", "shingles"), "shingle-sets")


def _confirmed(sets: DataFrame, similarity: int) -> DataFrame:
    """Edges (a, b) that connect the same sets as all links within the loose groups."""
    spot = F.pmod(F.xxhash64("set_key"), F.col("size"))
    chunks = F.ceil(F.col("size") / MEMBERS).cast("int")
    members = sets.withColumn("block", F.lit(0)).withColumn("chunk", F.pmod(F.xxhash64(F.lit(1), "set_key"), chunks).cast("int"))
    hubs = sets.filter(spot < HUBS).withColumn("block", F.lit(0)).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), chunks - 1)))
    links = stored(_compare(hubs, members, similarity), "links")
    large = sets.filter(F.col("size") > HUBS)
    if large.isEmpty():
        return links
    joined = connected_components(links, "a", "b")
    light = large.select("group", "set_key").join(joined, F.col("set_key") == F.col("node"), "left").select(
        "group", "set_key", F.coalesce("label", "set_key").alias("label"))
    main = light.groupBy("group", "label").count().groupBy("group").agg(F.max_by("label", "count").alias("main"))
    apart = stored(light.join(main, "group").filter("label != main").select("group", "set_key"), "apart")
    blocks = apart.groupBy("group").agg(F.ceil(F.count("*") / HUBS).cast("int").alias("blocks"))
    strays = large.join(apart, ["group", "set_key"], "left_semi").join(blocks, "group").withColumn(
        "block", F.pmod(F.xxhash64(F.lit(2), "set_key"), F.col("blocks")).cast("int")).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), chunks - 1)))
    others = large.join(blocks, "group").withColumn(
        "chunk", F.pmod(F.xxhash64(F.lit(1), "set_key"), chunks).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return links.unionByName(_compare(strays, others, similarity))


def _compare(hubs: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """Edges that connect hubs and members of each (group, chunk, block) as their links do."""
    columns = ["group", "chunk", "block"]
    rows = hubs.select(*columns, F.lit(0).alias("role"), "set_key", "shingles").unionByName(
        members.select(*columns, F.lit(1).alias("role"), "set_key", "shingles"))

    def run(batches):
        unit, hubs = None, None
        for batch in batches:
            edges = []
            for *now, role, key, data in zip(*(c.to_pylist() for c in batch.columns)):
                if now != unit:
                    unit, hubs = now, Hubs(similarity)
                if role:
                    edges += hubs.links(key, np.frombuffer(data, np.uint64))
                else:
                    hubs.add(key, np.frombuffer(data, np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.binary()) for i in (0, 1)], ["a", "b"])

    return rows.repartition(*columns).sortWithinPartitions(*columns, "role").mapInArrow(run, "a binary, b binary")


class Hubs:
    """An index of some sets that finds which of them another set is linked with."""

    def __init__(self, similarity: int):
        self.similarity, self.keys, self.sets, self.values, self.root = similarity, [], [], None, {}

    def add(self, key: bytes, values: np.ndarray) -> None:
        self.keys.append(key)
        self.sets.append(values)

    def _index(self) -> None:
        joined = np.concatenate(self.sets)
        order = np.argsort(joined, kind="stable")
        self.sizes = np.array([len(s) for s in self.sets])
        self.owners = np.repeat(np.arange(len(self.sets)), self.sizes)[order]
        self.values, first = np.unique(joined[order], return_index=True)
        self.first = np.append(first, len(joined))
        self.sets = []

    def _find(self, key: bytes) -> bytes:
        while (above := self.root.get(key, key)) != key:
            key = above
        return key

    def links(self, key: bytes, values: np.ndarray) -> list[tuple[bytes, bytes]]:
        """Edges from ``key``, fewest that connect it and the hubs it is linked with."""
        if not self.keys:
            return []
        if self.values is None:
            self._index()
        at = np.minimum(np.searchsorted(self.values, values), len(self.values) - 1)
        at = at[self.values[at] == values]
        counts = self.first[at + 1] - self.first[at]
        places = np.repeat(self.first[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(self.owners[places], minlength=len(self.keys))
        edges = []
        for hub in np.flatnonzero(100 * shared >= self.similarity * (self.sizes + len(values) - shared)).tolist():
            a, b = self._find(key), self._find(self.keys[hub])
            if a != b:
                self.root[max(a, b)] = min(a, b)
                edges.append((key, self.keys[hub]))
        return edges


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of near duplicates; repeated rows count as duplicates."""
    kept = near_duplicates(docs, id_col, text_col).filter("kept").groupBy("id", "text_key").agg(F.count("*").alias("times"))
    kept = stored(kept, "kept")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("of_id"), F.xxhash64(text_col).alias("of_key"))

    def of(part):
        return rows.join(part, (F.col("of_key") == F.col("text_key")) & F.col("of_id").eqNullSafe(F.col("id")), "left_semi")

    return of(kept.filter("times = 1")).unionByName(
        of(kept.filter("times > 1")).dropDuplicates(["of_id", "of_key"])).select("doc.*")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
