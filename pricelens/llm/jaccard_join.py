"""An exact join of texts whose sets of word sequences are alike, in Jaccard's metric space.

Sets within a distance share a whole part of themselves: if their values are
dealt over more parts than the two sets may differ in, one part must be equal.
Unlike sets share a part now and then, in more texts more often, so the sets of
a part are compared by sketches that never make two sets look less alike than
they are. Sets that share a part and have like sketches form a space, and no
link leads out of it.

Sets with too many values that no other set of their space has are left out,
and a task first tells apart the sets that share none of their rarest values.
Then pivots are compared with every set. Sets settle in the Voronoi
region of their nearest pivot, or outside where none is near. By the triangle
inequality a set can only have links into regions whose pivot is not much
farther away than its nearest one, so it is copied to those. Regions are joined
in the same way until all their sets are known to be connected. Links within a
component are not spelled out, so a group of copies costs no pairs.

A space that is too large for one task is split by Spark jobs that do the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import read_table, stored
from .texts import with_text_columns
from .words import WordIds, lower_words, shingles

# Pivots compared with a region at once, and the distance up to which a pivot's region reaches.
PIVOTS, RADIUS = 64, 0.4
# Values of the sets that one task may hold; larger spaces are split first.
SPACE_VALUES = 8_000_000
# Cells of the tables used to count what pivots and sets share.
CELLS = 16_000_000
# Sizes are classed by powers of this; every size may meet the next larger class.
SIZE_CLASS = 1.6
# Bits of a set's sketch. Linked sets of up to 3 times as many values still look more alike than chance makes them.
SKETCH_BITS = 1024
# Sets of one part whose sketches are compared; those of a part with more are all taken to be alike.
SKETCHES_COMPARED = 50_000
# Rows up to which the list of texts to read again is broadcast; a longer one is joined by shuffle.
BROADCAST_ROWS = 1_000_000
# Set keys a task remembers so as not to repeat the parts of copies; only speed depends on it.
REMEMBERED_KEYS = 1_000_000

_ODD = 0x9E3779B97F4A7C15


def part_hashes(values: np.ndarray, similarity: int) -> np.ndarray:
    """Hashes of the parts of a set; two sets at least as alike as ``similarity`` percent share one.

    Sets of one size class are dealt over more parts than they can differ in.
    Parts without values say nothing, so a set is dealt again, in another way,
    until enough of its parts have values; a set that is like it and needed
    fewer ways meets it in one of those. Of the last way, only as many parts as
    the sets can differ in and one more are kept, the largest ones: the largest
    part that two sets have in common is among them in both. Small parts are
    left out because unlike texts share them by chance.
    """
    largest = len(values) * 100 // similarity
    out = []
    for number in {int(np.log(size) / np.log(SIZE_CLASS) + 1e-9) for size in (len(values), largest)}:
        top = int(SIZE_CLASS ** (number + 1)) + 1
        differ = 2 * top * (100 - similarity) // (100 + similarity)
        used, way = (), 0
        while len(used) <= differ:
            mixed = values * np.uint64(_ODD * (2 * way + 1) % 2**64)
            part = (mixed >> np.uint64(33)) % np.uint64(differ + 1 + differ // 8)
            order = np.argsort(part, kind="stable")
            used, first = np.unique(part[order], return_index=True)
            sums = np.add.reduceat((mixed ^ (mixed >> np.uint64(29)))[order], first)
            if len(used) > differ + 1:
                held = np.lexsort((sums, used, -np.diff(first, append=len(part))))[: differ + 1]
                used, sums = used[held], sums[held]
            tag = (used + np.uint64((number << 40) + (way << 32) + 1)) * np.uint64(_ODD)
            out.append((sums ^ tag ^ (tag >> np.uint64(32))) * np.uint64(_ODD))
            way += 1
    return np.concatenate(out).view(np.int64)


def sketch(values: np.ndarray) -> bytes:
    """For each of ``SKETCH_BITS`` groups of values, whether the set has an odd number of them.

    Each value that only one of two sets has changes one bit, so sketches
    differ in at most as many bits as their sets do in values.
    """
    group = (values * np.uint64(_ODD)) >> np.uint64(32)
    return np.packbits(np.bincount((group % np.uint64(SKETCH_BITS)).view(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def _may_link(sizes: np.ndarray, sketches: np.ndarray, one, other, similarity: int) -> np.ndarray:
    apart = np.bitwise_count(sketches[one] ^ sketches[other]).sum(axis=-1, dtype=np.int64)
    return apart * (100 + similarity) <= (sizes[one] + sizes[other]) * (100 - similarity)


def like_sketches(sizes: np.ndarray, sketches: np.ndarray, similarity: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect all sets whose sketches allow a link, without spelling out every pair."""
    left = np.arange(len(sizes))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _may_link(sizes, sketches, left, one, similarity)
            found, left = left[near], left[~near]
            reached += found.tolist()
            yield from ((one, other) for other in found)


def shared_counts(pivots: list[np.ndarray], sets: list[np.ndarray]) -> np.ndarray:
    """How many values each pivot (row) shares with each set (column)."""
    out = np.zeros((len(pivots), len(sets)), np.int64)
    step = max(1, CELLS // max(1, len(pivots) * max(map(len, pivots))))
    for at in range(0, len(pivots), step):
        some = pivots[at : at + step]
        known, where = np.unique(np.concatenate(some), return_inverse=True)
        has = np.zeros((len(known) + 1, len(some)), np.int32)
        has[where, np.repeat(np.arange(len(some)), [len(p) for p in some])] = 1
        start = 0
        while start < len(sets):
            end, values = start, 0
            while end < len(sets) and (end == start or (values + len(sets[end])) * len(some) <= CELLS):
                values += len(sets[end])
                end += 1
            joined = np.concatenate(sets[start:end])
            place = np.minimum(np.searchsorted(known, joined), len(known) - 1)
            place[known[place] != joined] = len(known)
            starts = np.cumsum([0] + [len(s) for s in sets[start : end - 1]])
            out[at : at + step, start:end] = np.add.reduceat(has[place], starts, axis=0).T
            start = end
    return out


def regions(distance: np.ndarray, reach: float) -> Iterator[tuple[int, np.ndarray]]:
    """(pivot, sets) of each region, given the distances (pivot, set); pivot -1 is the region outside.

    If two sets are within ``reach``, some region holds both: the one where
    the first has its nearest pivot, or the outside if that is farther away
    than ``RADIUS``.
    """
    nearest = distance.min(axis=0)
    limit = np.minimum(RADIUS + reach, nearest + 2 * reach) + 1e-9
    for pivot, row in enumerate(distance):
        yield pivot, np.flatnonzero(row <= limit)
    yield -1, np.flatnonzero(nearest > RADIUS - reach - 1e-9)


class Links:
    """Components of numbered sets."""

    def __init__(self, count: int):
        self.root = list(range(count))

    def find(self, x: int) -> int:
        while self.root[x] != x:
            self.root[x] = self.root[self.root[x]]
            x = self.root[x]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.root[max(a, b)] = min(a, b)


def rare_groups(sets: list[np.ndarray], similarity: int) -> list[np.ndarray]:
    """Groups of sets that no link leads out of: linked sets share one of their rarest values.

    Sets that have only common values in common, such as a passage that many
    texts quote, are told apart by this.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((value, times[value], owner))
    rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = order[rank <= np.repeat(sizes * (100 - similarity) // 100, sizes)]
    rare = rare[np.argsort(value[rare], kind="stable")]
    same = value[rare[1:]] == value[rare[:-1]]
    groups = Links(len(sets))
    for a, b in np.unique(np.stack([owner[rare[:-1]][same], owner[rare[1:]][same]], axis=1), axis=0).tolist():
        groups.join(a, b)
    labels = np.array([groups.find(x) for x in range(len(sets))])
    order = np.argsort(labels, kind="stable")
    return [g for g in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1) if len(g) > 1]


def connect(sets: list[np.ndarray], similarity: int) -> list[int]:
    """The component of each set: the number of the first set that links lead to."""
    links, sizes, reach = Links(len(sets)), np.array([len(s) for s in sets]), 1 - similarity / 100
    waiting = rare_groups(sets, similarity)
    while waiting:
        region = waiting.pop()
        labels = [links.find(x) for x in region.tolist()]
        main = Counter(labels).most_common(1)[0][0] if labels else None
        pivots = region[np.array(labels) != main][:PIVOTS] if labels else region
        if not len(pivots):
            continue
        shared = shared_counts([sets[p] for p in pivots], [sets[x] for x in region])
        union = sizes[pivots][:, None] + sizes[region] - shared
        for pivot, other in zip(*np.nonzero(100 * shared >= similarity * union)):
            links.join(int(pivots[pivot]), int(region[other]))
        left = ~np.isin(region, pivots)
        region, distance = region[left], (1 - shared / union)[:, left]
        if len(region) > PIVOTS:
            parts = [part for _, part in regions(distance, reach) if len(part) > 1]
            if sum(map(len, parts)) <= 1.5 * len(region):
                waiting += [region[part] for part in parts]
                continue
        waiting.append(region)
    return [links.find(x) for x in range(len(sets))]


def _sketches(docs: DataFrame, width: int, similarity: int) -> DataFrame:
    """(id, text_key, n_shingles, set_key, parts, sketch) of rows (id, text_key, text).

    The last three are null without words. Parts and sketch may also be null
    where another row has the same set.
    """
    def start():
        ids, seen = WordIds(), set()

        def compute(texts):
            out = []
            for text in texts:
                found = shingles(ids.of(lower_words(text)), width)
                key = xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None
                new = key and key not in seen
                out.append((len(found), key, part_hashes(found, similarity) if new else None, sketch(found) if new else None))
                seen.add(key)
            if len(seen) > REMEMBERED_KEYS:
                seen.clear()
            return list(zip(*out))

        return compute

    return with_text_columns(docs, "text", "n_shingles long, set_key binary, parts array<long>, sketch binary", start,
                             carry=["id", "text_key"]).select("doc.*", "n_shingles", "set_key", "parts", "sketch")


def _spaces(rows: DataFrame, similarity: int) -> DataFrame:
    """(node, label): the space of each set that shares a part with a set of like sketch; nodes are hashes of set keys.

    ``rows`` are (set_key, n, parts, sketch). Parts travel once, sorted into
    ranges, so a part of very many sets is spread over several tasks. Parts
    with the same sets, as those of two copies with an edit, count once.
    """
    rows = rows.filter("parts is not null").withColumn("node", F.xxhash64("set_key"))

    def shared(batches):
        for batch in filter(len, batches):
            part, node = (c.to_numpy() for c in batch.columns)
            new = np.append(True, (part[1:] != part[:-1]) | (node[1:] != node[:-1]))
            part, node = part[new], node[new]
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            sizes = np.diff(starts, append=len(part))
            mixed = node.view(np.uint64) * np.uint64(_ODD)
            name = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), starts).view(np.int64)
            # The outermost parts may go on in another batch, so they keep their own name.
            name[[0, -1]] = part[[0, -1]]
            once = np.zeros(len(starts), bool)
            once[np.unique(name, return_index=True)[1]] = True
            once &= sizes > 1
            once[[0, -1]] = True
            held = np.repeat(once, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(name, sizes)[held]), pa.array(node[held])], ["part", "node"])

    def compared(batches):
        held = []
        for batch in filter(len, batches):
            part = batch.column(0).to_numpy()
            last = int(np.searchsorted(part, part[-1])) if part[0] != part[-1] else 0
            if held and (last or held[0].column(0)[0].as_py() != part[0]):
                yield edges([*held, batch.slice(0, last)])
                held = []
            elif last:
                yield edges([batch.slice(0, last)])
            held.append(batch.slice(last))
        if held:
            yield edges(held)

    def edges(batches):
        part, node, sizes, sketches = pa.Table.from_batches(batches).columns
        part, node, sizes = part.to_numpy(), node.to_numpy(), sizes.to_numpy()
        sketches = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(len(part), -1)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        ends = np.append(starts[1:], len(part))
        # Most parts have two sets; these are compared all at once.
        two = starts[ends - starts == 2]
        two = two[_may_link(sizes, sketches, two, two + 1, similarity)]
        more = ends - starts > 2
        pairs = [(a + at, b + at) for at, end in zip(starts[more].tolist(), ends[more].tolist())
                 for a, b in like_sketches(sizes[at:end], sketches[at:end], similarity)]
        a, b = node[np.concatenate([np.stack([two, two + 1], axis=1), np.array(pairs, np.int64).reshape(-1, 2)])].T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    parts = rows.select(F.explode("parts").alias("part"), "node").repartitionByRange("part", "node").sortWithinPartitions("part", "node")
    found = stored(parts.mapInArrow(shared, "part long, node long").distinct(), "shared-parts")
    sized = found.join(found.groupBy("part").agg(F.count("*").alias("sets"), F.min("node").alias("least")).filter("sets > 1"), "part")
    alike = sized.filter(F.col("sets") <= SKETCHES_COMPARED).select("part", "node").join(
        rows.select("node", "n", "sketch").dropDuplicates(["node"]), "node").select("part", "node", "n", "sketch").repartition(
        "part").sortWithinPartitions("part").mapInArrow(compared, "a long, b long")
    return connected_components(alike.unionByName(sized.filter(F.col("sets") > SKETCHES_COMPARED).select(
        F.col("least").alias("a"), F.col("node").alias("b"))), "a", "b")


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(set_key, shingles) of each class in ``wanted``, from one of its texts."""
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, (F.col("text_key") == F.col("first_key")) & F.col("id").eqNullSafe(F.col("first_id")))

    def start():
        ids = WordIds()
        return lambda texts: [[shingles(ids.of(lower_words(x)), width).tobytes() for x in texts]]

    return with_text_columns(texts, "text", "shingles binary", start, carry=["space", "set_key", "n"]).select("doc.*", "shingles")


def _joined(members: DataFrame, similarity: int) -> DataFrame:
    """Edges (a, b) that connect the sets of each space as their links do; a task holds one space at a time."""
    def edges(keys, sets):
        found = connect(sets, similarity)
        pairs = [(keys[i], keys[root]) for i, root in enumerate(found) if i != root]
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)], ["a", "b"])

    def run(batches):
        now, held = None, {}
        for batch in batches:
            for space, key, values in zip(*(c.to_pylist() for c in batch.columns)):
                if space != now:
                    if len(held) > 1:
                        yield edges(list(held), list(held.values()))
                    now, held = space, {}
                held[key] = np.frombuffer(values, np.uint64)
        if len(held) > 1:
            yield edges(list(held), list(held.values()))

    return members.select("space", "set_key", "shingles").repartition("space").sortWithinPartitions("space").mapInArrow(
        run, "a binary, b binary")


def _peeled(sets: DataFrame, similarity: int) -> DataFrame:
    """``sets`` without those that have too many values of their own to be linked in their space.

    What is left may have more values of its own than before, so peeling can
    be repeated. The sets left are dealt into new spaces.
    """
    def values(batches):
        for batch in batches:
            found = [np.frombuffer(v, np.uint64) * np.uint64(_ODD) + np.uint64(space % 2**64)
                     for space, v in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(v) for v in found]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), pa.array(np.concatenate(found).view(np.int64))], ["of", "value"])

    def parts(batches):
        for batch in batches:
            found = [np.frombuffer(v, np.uint64) for v in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([part_hashes(v, similarity) for v in found], pa.list_(pa.int64())),
                                              pa.array(map(sketch, found), pa.binary())], ["set_key", "n", "parts", "sketch"])

    of = F.xxhash64("set_key")
    own = sets.select(of.alias("of"), "space", "shingles").mapInArrow(values, "of long, value long").groupBy("value").agg(
        F.count("*").alias("times"), F.min("of").alias("of")).filter("times = 1").groupBy("of").agg(F.count("*").alias("own"))
    left = stored(sets.join(own, of == F.col("of"), "left").filter(
        F.coalesce("own", F.lit(0)) <= F.floor(F.col("n") * (100 - similarity) / 100)).select("set_key", "n", "shingles"), "peeled-sets")
    spaces = _spaces(left.select("set_key", "n", "shingles").mapInArrow(
        parts, "set_key binary, n long, parts array<long>, sketch binary"), similarity)
    return left.join(spaces, of == F.col("node")).select(F.col("label").alias("space"), "set_key", "n", "shingles")


def _split(members: DataFrame, links: DataFrame, similarity: int, turn: int) -> DataFrame:
    """Compare pivots with all sets of large spaces.

    Returns links (a, b), with a null region, and the sets left in each region,
    (space, region, b, n). Where regions would overlap too much, the space stays
    whole without its pivots, so each turn brings it nearer to its end. Pivots
    come from the sets outside a space's main component; a space without such
    sets is done.
    """
    known = members.select("space", "set_key", "n").join(
        connected_components(links, "a", "b"), F.col("set_key") == F.col("node"), "left").withColumn("label", F.coalesce("label", "set_key"))
    counts = known.groupBy("space", "label").agg(F.count("*").alias("sets"), F.sum("n").alias("values"))
    open_spaces = counts.groupBy("space").agg(
        F.max_by("label", "sets").alias("main"), (F.sum("sets") - F.max("sets")).alias("apart"),
        F.ceil(F.sum("values") / SPACE_VALUES).cast("int").alias("chunks")).filter("apart > 0")
    marked = stored(known.join(open_spaces, "space").select(
        "space", "set_key", "chunks", ((F.col("label") != F.col("main")) & (
            F.pmod(F.xxhash64("set_key", F.lit(turn)), F.ceil(F.col("apart") / PIVOTS)) == 0)).alias("is_pivot")), "pivots")
    rows = members.join(marked, ["space", "set_key"])
    columns = ["space", "chunk", "role", "is_pivot", "set_key", "n", "shingles"]
    pivots = rows.filter("is_pivot").withColumns({"role": F.lit(0), "chunk": F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))})
    others = rows.withColumns({"role": F.lit(1), "chunk": F.pmod(F.xxhash64("set_key"), F.col("chunks")).cast("int")})
    schema = pa.schema([("space", pa.int64()), ("region", pa.int64()), ("a", pa.binary()), ("b", pa.binary()), ("n", pa.int64())])

    def run(batches):
        now, pivots = None, []
        for batch in batches:
            out = []
            for unit, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[:2]):
                if unit != now:
                    now, pivots = unit, []
                rows = [(role, done, key, n, np.frombuffer(values, np.uint64)) for _, _, role, done, key, n, values in rows]
                pivots += [(key, values) for role, _, key, _, values in rows if not role]
                rows = [row[1:] for row in rows if row[0]]
                if rows and pivots:
                    out += _compared(unit[0], pivots, rows, similarity)
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], f.type) for i, f in enumerate(schema)], schema=schema)

    return pivots.select(*columns).unionByName(others.select(*columns)).repartition("space", "chunk").sortWithinPartitions(
        "space", "chunk", "role").mapInArrow(run, "space long, region long, a binary, b binary, n long")


def _compared(space: int, pivots: list[tuple], rows: list[tuple], similarity: int) -> Iterator[tuple]:
    """Links of pivots with some sets (is_pivot, key, n, values), and the regions those belong to."""
    shared = shared_counts([values for _, values in pivots], [row[3] for row in rows])
    union = np.array([len(values) for _, values in pivots])[:, None] + np.array([row[2] for row in rows]) - shared
    for pivot, other in zip(*np.nonzero(100 * shared >= similarity * union)):
        yield space, None, pivots[pivot][0], rows[other][1], 0
    left = np.flatnonzero([not row[0] for row in rows])
    if len(left):
        for other in left:
            yield space, space, None, rows[other][1], rows[other][2]
        for pivot, part in regions((1 - shared / union)[:, left], 1 - similarity / 100):
            name = xxhash.xxh3_64_intdigest(b"%d/" % space + (pivots[pivot][0] if pivot >= 0 else b"")) >> 1
            for other in left[part]:
                yield space, name, None, rows[other][1], rows[other][2]


def _links(sets: DataFrame, similarity: int) -> DataFrame:
    """Edges (a, b) that connect the sets (space, set_key, n, shingles) of every space as their links do."""
    links, members, before = None, sets, None
    for turn in count():
        large = stored(members.groupBy("space").agg(F.sum("n").alias("values")).filter(F.col("values") > SPACE_VALUES), "large-spaces")
        values = large.agg(F.sum("values")).first()[0]
        small = members.join(large, "space", "left_anti") if values else members
        found = stored(_joined(small, similarity), "links")
        links = found if links is None else links.unionByName(found)
        if not values:
            return links
        members = members.join(large, "space", "left_semi")
        if not turn:
            members = members.dropDuplicates(["set_key"])
        if before is None or values < 0.8 * before:
            before = values
            members = sets = stored(_peeled(members, similarity), "space-sets")
            continue
        before = 0
        compared = stored(_split(members, links, similarity, turn), "regions")
        links = links.unionByName(compared.filter("region is null and a != b").select("a", "b"))
        whole = F.col("region") == F.col("space")
        placed = compared.filter("region is not null")
        turns = placed.groupBy("space").agg(F.sum(F.when(whole, F.col("n"))).alias("left"), F.sum(F.when(~whole, F.col("n"))).alias("spread"))
        placed = placed.join(turns, "space").filter(whole != (F.col("spread") <= 1.5 * F.col("left")))
        members = stored(placed.select(F.col("region").alias("space"), F.col("b").alias("set_key"), "n").join(
            sets.select("set_key", "shingles"), "set_key").select("space", "set_key", "n", "shingles"), "space-sets")


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, similarity: int = 85) -> DataFrame:
    """(id, n_shingles, component_id) for each row of ``docs``.

    A text's set holds its distinct runs of ``width`` words, A-Z in lower case;
    a shorter text has one, its whole sequence. Two texts are linked when their
    sets share at least ``similarity`` percent of their union. ``component_id``
    is the smallest id that links lead to. Null texts and texts without words
    are linked with nothing. Repeated rows are rows of their own with equal
    sets; a null id is never the smallest unless a component has no other.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("text_key"), F.col(f"`{text_col}`").alias("text"))
    rows = stored(_sketches(texts, width, similarity), "set-parts")
    classes = stored(rows.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.min(F.struct("id", "text_key")).alias("first"), F.max("n_shingles").alias("n")), "set-classes")
    spaces = _spaces(rows.select("set_key", F.col("n_shingles").alias("n"), "parts", "sketch"), similarity)
    wanted = stored(classes.join(spaces, F.xxhash64("set_key") == F.col("node")).select(
        F.col("label").alias("space"), "set_key", "n", F.col("first.id").alias("first_id"), F.col("first.text_key").alias("first_key")), "spaces")
    sets = stored(_sets(texts, wanted, width), "sets")
    linked = connected_components(_links(sets, similarity), "a", "b")
    of_class = classes.select("set_key", "id").join(linked, F.col("set_key") == F.col("node"), "left").select(
        F.col("set_key").alias("of"), "id", F.coalesce("label", "set_key").alias("label"))
    least = of_class.groupBy("label").agg(F.min("id").alias("component_id"))
    found = of_class.join(least, "label").select("of", "component_id")
    return rows.join(found, F.col("set_key") == F.col("of"), "left").select(
        "id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The set size and component of every document."""
    return join_similar(read_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")
