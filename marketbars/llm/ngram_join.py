"""Links documents whose word n-grams overlap, with a tree over count vectors.

A document is the set of its distinct shingles. Hashing deals the shingles into
groups, and the numbers of shingles per group are the document's point. Two sets
overlap in no more than the sum, over all groups, of the smaller count, so points
whose summed minima are too low need no look at the texts.

The points are indexed in two levels. Sets as alike as the threshold demands
differ in a limited number of shingles; with one block of groups more than that,
their counts agree on a whole block. Sets that share a block's counts therefore
form the leaves, which Spark brings together by key. Within a leaf, a packed
R-tree holds the whole count vectors in nested boxes, and pairs of boxes are
followed only while their summed minima allow a link.

Pairs that survive are verified on the exact sets. Leaves first test each member
against its neighbours in the leaf and against the leaf's centre, the member that
meets the most others in all its leaves: the original in a family of near copies.
Only members that stay in different components are searched further, so a large
family costs a few tests per document instead of all pairs, and no link between
components is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.components import connected_components
from marketbars.llm.text_arrays import Hasher, TextBlock, mix, shingles, split_words, text_blocks
from marketbars.session import shared_root
from marketbars.shipping import ship_by_value

FEWEST_GROUPS = 64
CLASS_GROWTH = 1.3
DEALS = 4
BOX_POINTS = 32
LEAF_BLOCK = 2048
PLACES = 1 << 20


def distinct_shingles(block: TextBlock, hasher: Hasher, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, and their offsets by text."""
    spans = split_words(block)
    ids = hasher.spans(hasher.sums(block.data), spans.start, spans.end)
    found, of = shingles(ids, spans.of, words)
    row = np.repeat(np.arange(block.count), np.diff(of))
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.concatenate(([0], np.cumsum(np.bincount(row[new], minlength=block.count))))


def set_ids(found: np.ndarray, of: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, the same for equal sets."""
    total = np.zeros(len(found) + 1, np.uint64)
    np.cumsum(mix(found.copy()), out=total[1:])
    return mix(total[of[1:]] - total[of[:-1]] + np.diff(of).astype(np.uint64)).view(np.int64)


def group_counts(found: np.ndarray, of: np.ndarray) -> list[bytes]:
    """Each set's numbers of shingles per group, with more groups than shingles, so that
    few differences of two sets cancel out within a group."""
    out = []
    for begin, end in zip(of[:-1].tolist(), of[1:].tolist()):
        groups = max(FEWEST_GROUPS, 1 << (end - begin).bit_length())
        group = (found[begin:end] & np.uint64(groups - 1)).astype(np.int64)
        out.append(np.bincount(group, minlength=groups).astype("u1").tobytes())
    return out


def folded(counts: bytes, groups: int) -> np.ndarray:
    """The counts over fewer groups; both numbers are powers of two."""
    return np.frombuffer(counts, "u1").reshape(-1, groups).sum(axis=0, dtype=np.uint16)


class BlockKeys:
    """Keys such that two sets with Jaccard similarity of at least ``similarity``
    share one.

    Of two such sets, the larger with b shingles, at most 2 b (1 - s) / (1 + s)
    shingles belong to one set only. Sizes are divided into classes; for each class
    that the larger set can fall into, a set deals its shingles into more blocks than
    its largest members can differ in, so the blocks beyond that number are equal.

    An empty block says nothing and gives no key, and neither does one with a single
    shingle where blocks hold six or more on average. There are as many
    spare blocks as thin ones are expected; a set with more thin blocks than spare
    ones deals again in another way, as does its partner if they agree on thin blocks
    alone. The last deal uses all blocks.
    """

    def __init__(self, similarity: float) -> None:
        self.similarity = similarity
        tops = [1]
        while tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + 1, int(tops[-1] * CLASS_GROWTH)))
        self.tops = np.array(tops)
        self.differ = np.floor(self.tops * 2 * (1 - similarity) / (1 + similarity) + 1e-9).astype(np.int64)
        self.spare = np.zeros_like(self.differ)
        self.least = np.where(self.tops / CLASS_GROWTH >= 6 * (self.differ + 1), 2, 1)
        for _ in range(8):
            blocks = self.differ + 1 + self.spare
            # The smallest set that can be linked to one of the class has the emptiest blocks.
            filled = similarity * self.tops / CLASS_GROWTH / blocks
            thin = blocks * np.exp(-filled) * np.where(self.least == 2, 1 + filled, 1)
            self.spare = np.ceil(thin + np.sqrt(thin)).astype(np.int64)
        self.blocks = np.where(self.differ > 0, self.differ + 1 + self.spare, 1)

    def of(self, found: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, key) of all sets; sets that can only be linked to equal ones have none."""
        size = np.diff(of)
        first = np.searchsorted(self.tops, size)
        last = np.searchsorted(self.tops, np.floor(size / self.similarity + 1e-9))
        rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for ahead in range(int((last - first).max(initial=-1)) + 1):
            at = np.flatnonzero((first + ahead <= last) & (size > 0))
            at = at[self.blocks[first[at] + ahead] > 1]
            for deal in range(DEALS):
                at = self._deal(found, of, at, first[at] + ahead, deal, rows, keys)
        return np.concatenate(rows), np.concatenate(keys)

    def _deal(self, found, of, at, size_class, deal, rows, keys) -> np.ndarray:
        if not len(at):
            return at
        size = of[at + 1] - of[at]
        here = np.repeat(of[at] - np.cumsum(size) + size, size) + np.arange(size.sum())
        blocks = self.blocks[size_class]
        before = np.cumsum(blocks) - blocks
        member = np.repeat(np.arange(len(at)), size)
        shingle = mix(found[here] + np.uint64(deal + 1))
        block = before[member] + ((shingle >> np.uint64(32)) * blocks[member].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        total = np.zeros(blocks.sum(), np.uint64)
        np.add.at(total, block, mix(shingle))
        owner = np.repeat(np.arange(len(at)), blocks)
        number = np.arange(len(owner)) - before[owner]
        thin = np.bincount(block, minlength=len(owner)) < self.least[size_class][owner]
        again = np.bincount(owner[thin], minlength=len(at)) > self.spare[size_class]
        used = ~thin if deal < DEALS - 1 else np.ones(len(thin), bool)
        name = (size_class[owner] * DEALS + deal).astype(np.uint64) << np.uint64(40) | number.astype(np.uint64)
        rows.append(at[owner[used]])
        keys.append(mix(total + mix(name))[used])
        return at[again]


def needed_overlap(size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    return np.ceil((size_a + size_b) * similarity / (1 + similarity) - 1e-9)


class CountTree:
    """A packed R-tree over count vectors: boxes of neighbours in size order, then
    boxes of boxes."""

    def __init__(self, points: np.ndarray, component: np.ndarray) -> None:
        self.order = np.lexsort((component, points.sum(axis=1)))
        points, component = points[self.order], component[self.order]
        self.levels = [(points, points.sum(axis=1), points.sum(axis=1), component, component)]
        while len(self.levels[-1][0]) > 1:
            high, small, large, low_part, high_part = self.levels[-1]
            cut = np.arange(0, len(high), BOX_POINTS)
            self.levels.append((
                np.maximum.reduceat(high, cut), np.minimum.reduceat(small, cut), np.maximum.reduceat(large, cut),
                np.minimum.reduceat(low_part, cut), np.maximum.reduceat(high_part, cut),
            ))

    def pairs(self, other: CountTree, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions in both trees' inputs whose summed minima allow a link and whose
        components differ."""
        top = max(len(self.levels), len(other.levels)) - 1
        step = max(1, (1 << 21) // self.levels[0][0].shape[1])
        a = b = np.zeros(1, np.int64)
        for level in range(top, -1, -1):
            mine, theirs = self.levels[min(level, len(self.levels) - 1)], other.levels[min(level, len(other.levels) - 1)]
            kept_a, kept_b = [], []
            for at in range(0, len(a), step):
                x, y = a[at : at + step], b[at : at + step]
                overlap = np.minimum(mine[0][x], theirs[0][y]).sum(axis=1)
                alive = overlap >= needed_overlap(mine[1][x], theirs[1][y], similarity)
                one = (mine[3][x] == mine[4][x]) & (theirs[3][y] == theirs[4][y]) & (mine[3][x] == theirs[3][y])
                alive &= ~one
                kept_a.append(x[alive])
                kept_b.append(y[alive])
            a, b = np.concatenate(kept_a), np.concatenate(kept_b)
            if level:
                a, b = self._children(a, b, other, level)
        return self.order[a], other.order[b]

    def _children(self, a, b, other, level) -> tuple[np.ndarray, np.ndarray]:
        for tree, first in ((self, True), (other, False)):
            if level < len(tree.levels):
                node = a if first else b
                begin = node * BOX_POINTS
                count = np.minimum(len(tree.levels[level - 1][0]) - begin, BOX_POINTS)
                child = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                a, b = (child, np.repeat(b, count)) if first else (np.repeat(a, count), child)
        return a, b


def near_copies(
    docs: DataFrame, words: int, similarity: float, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, n_shingles and component_id.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text
    of fewer than ``words`` words is one shingle; a text without words, or null, has
    none and is linked with nothing. Documents with equal or similar enough sets are
    linked, and ``component_id`` is the smallest identifier reachable by links.
    Repeated rows are linked with one another. Identifiers are compared as they are;
    all other columns are ignored.
    """
    shared_root(docs.sparkSession)
    inputs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = inputs.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(lower=True)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found, of = distinct_shingles(block, hasher, words)
                checks = [zlib.crc32(block.data[a:b]) for a, b in zip(block.starts[:-1], block.starts[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(block.first, block.count), pa.array(checks, pa.int64()), pa.array(np.diff(of)),
                    pa.array(set_ids(found, of)), pa.array(group_counts(found, of), pa.binary()),
                ], ["id", "check", "size", "set_id", "counts"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, blocks, seen = Hasher(lower=True), BlockKeys(similarity), set()
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found, of = distinct_shingles(block, hasher, words)
                names = set_ids(found, of)
                row, key = blocks.of(found, of)
                # A task gives each set's keys once, so a large group of copies sends few rows to a leaf.
                new = np.array([name not in seen and not seen.add(name) for name in names.tolist()], bool)[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[new].view(np.int64)), pa.array(names[row[new]])], ["key", "set_id"]
                )

    described = inputs.mapInArrow(describe, f"id {id_type}, check long, size long, set_id long, counts binary").checkpoint()
    sets = (
        described.where("size > 0").groupBy("set_id")
        # The checksum tells rows apart whose identifiers repeat or are null.
        .agg(F.min(F.struct("id", "check")).alias("first"), F.first("size").alias("size"), F.first("counts").alias("counts"))
        .checkpoint()
    )
    leaf = Window.partitionBy("key").orderBy("set_id")
    leaves = (
        inputs.mapInArrow(index, "key long, set_id long")
        # Dealt by key alone, so that the windows need no second shuffle.
        .repartition("key").dropDuplicates(["key", "set_id"])
        .select("key", "set_id", F.lag("set_id").over(leaf).alias("before"), F.lead("set_id").over(leaf).alias("after"))
        .where("before is not null or after is not null")
        .select("key", "set_id", "before")
        .checkpoint()
    )
    neighbours = leaves.where("before is not null").select(F.col("before").alias("a"), F.col("set_id").alias("b"))
    shown = neighbours.unionAll(_to_centres(leaves)).distinct()
    links = _verified(_possible(shown, sets, similarity), sets, inputs, words, similarity).checkpoint()
    parts = connected_components(links)
    rest = _verified(_across(leaves, parts, sets, similarity), sets, inputs, words, similarity)
    # What the second search links are whole components.
    ends = [F.coalesce(f"root_{end}", end).alias(end) for end in ("a", "b")]
    for end in ("a", "b"):
        rest = rest.join(parts.withColumnsRenamed({"node": end, "root": f"root_{end}"}).hint("merge"), end, "left")
    joined = connected_components(rest.select(*ends)).select(F.col("node").alias("root"), F.col("root").alias("last_root"))
    rooted = (
        described.join(parts.withColumnRenamed("node", "set_id").hint("merge"), "set_id", "left")
        .select("id", "size", F.when(F.col("size") > 0, F.coalesce("root", "set_id")).alias("root"))
        .join(joined.hint("merge"), "root", "left")
        .select("id", "size", F.coalesce("last_root", "root").alias("root"))
    )
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return rooted.join(smallest.hint("merge"), "root", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def _to_centres(leaves: DataFrame) -> DataFrame:
    """Each leaf's members paired with its centre. Leaves of two are neighbours anyway."""
    full = leaves.groupBy("key").agg(F.count("*").alias("members")).where("members > 2")
    members = leaves.select("key", "set_id").join(full, "key")
    met = members.groupBy("set_id").agg(F.sum("members").alias("met"))
    centres = members.join(met, "set_id").groupBy("key").agg(F.max(F.struct("met", "set_id")).alias("centre"))
    pairs = members.join(centres.select("key", F.col("centre.set_id").alias("centre")), "key").where("set_id != centre")
    return pairs.select(F.least("set_id", "centre").alias("a"), F.greatest("set_id", "centre").alias("b"))


def _possible(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose summed minima allow a link."""

    @F.arrow_udf("boolean")
    def allowed(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            groups = min(len(x), len(y))
            x, y = folded(x, groups), folded(y, groups)
            out.append(bool(np.minimum(x, y).sum() >= needed_overlap(int(x.sum()), int(y.sum()), similarity)))
        return pa.array(out, pa.bool_())

    points = sets.select("set_id", "counts")
    return (
        pairs.join(points.withColumnsRenamed({"set_id": "a", "counts": "counts_a"}), "a")
        .join(points.withColumnsRenamed({"set_id": "b", "counts": "counts_b"}), "b")
        .where(allowed("counts_a", "counts_b"))
        .select("a", "b")
    )


def _verified(pairs: DataFrame, sets: DataFrame, inputs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Pairs whose exact sets are similar enough."""
    pairs = pairs.checkpoint()

    @F.arrow_udf("binary")
    def shingle_set(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = Hasher(lower=True)
        for batch in texts:
            out = []
            for block in text_blocks(batch):
                found, of = distinct_shingles(block, hasher, words)
                out += [found[a:b].tobytes() for a, b in zip(of[:-1], of[1:])]
            yield pa.array(out, pa.binary())

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(x) + len(y) - len(np.union1d(x, y))
            out.append(both >= similarity * (len(x) + len(y) - both) - 1e-9)
        return pa.array(out, pa.bool_())

    wanted = pairs.select(F.col("a").alias("set_id")).unionAll(pairs.select("b")).distinct()
    wanted = sets.join(wanted, "set_id").select("set_id", F.col("first.id").alias("named"), "first.check").checkpoint()
    # Leaves out most texts before the shuffle; never more than PLACES rows are broadcast.
    places = F.broadcast(wanted.select(F.pmod(F.xxhash64("named"), F.lit(PLACES)).alias("place")).distinct())
    texts = inputs.join(places, F.pmod(F.xxhash64("id"), F.lit(PLACES)) == places["place"], "left_semi").join(
        wanted.hint("merge"), F.col("id").eqNullSafe(F.col("named")) & (F.crc32(F.col("text").cast("binary")) == F.col("check"))
    )
    known = texts.dropDuplicates(["set_id"]).select("set_id", shingle_set("text").alias("shingles"))
    return (
        pairs.join(known.withColumnsRenamed({"set_id": "a", "shingles": "set_a"}), "a")
        .join(known.withColumnsRenamed({"set_id": "b", "shingles": "set_b"}), "b")
        .where(similar("set_a", "set_b"))
        .select("a", "b")
    )


def _across(leaves: DataFrame, parts: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs within a leaf, but in different components, whose summed minima allow a link."""
    known = leaves.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", "set_id", F.coalesce("root", "set_id").alias("root")
    )
    # Two members are neighbours and so already tested.
    mixed = known.groupBy("key").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("members")
    ).where("low != high and members > 2")
    blocks = F.ceil(F.col("members") / LEAF_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    # A leaf of many blocks is searched block by block, each pair of them in one group.
    members = (
        known.join(mixed.select("key", blocks.alias("blocks")), "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "set_id", "root", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
        .join(sets.select("set_id", "counts"), "set_id")
    )

    def search(table: pa.Table) -> pa.Table:
        own, x = table["own"].to_numpy(), table["x"].to_numpy()[0]
        y = table["y"].to_numpy()[0]
        ids, roots = table["set_id"].to_numpy(), table["root"].to_numpy()
        counts = table["counts"].to_pylist()
        groups = min(map(len, counts))
        points = np.array([folded(count, groups) for count in counts])
        sides = [np.flatnonzero(own == block) for block in (x, y)]
        if not len(sides[0]) or not len(sides[1]):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        trees = [CountTree(points[side], roots[side]) for side in sides]
        a, b = trees[0].pairs(trees[1], similarity)
        a, b = ids[sides[0][a]], ids[sides[1][b]]
        kept = a < b if x == y else np.ones(len(a), bool)
        return pa.table({"a": a[kept], "b": b[kept]})

    return members.groupBy("key", "x", "y").applyInArrow(search, "a long, b long").distinct()


ship_by_value(__name__)
