"""Near-duplicate vectors by a dual traversal of cover trees.

A cover tree nests points in balls whose radii halve from level to level. Two
trees are searched together from the top: a pair of balls is dropped once the
distance of their centres exceeds both covering radii plus the largest distance
that still links, so only pairs of neighbouring balls reach the exact comparison.

Vectors are compared within their label. Equal vectors are compared once, with
their number as weight. The top of a large label's tree is a table: Spark deals the
label's vectors to the nearest of a few centres, level by level, until a ball fits one
task, and drops pairs of balls by the same bound. Each pair left is one task, which
builds the lower levels of both balls.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.components import connected_components
from marketbars.session import shared_root
from marketbars.shipping import ship_by_value

#: Vectors of one side of a task.
BLOCK_VECTORS = 2048
#: Balls that one ball is split into at most, and how often that is repeated.
CHILDREN, SPLITS = 32, 8
#: Added to distances that are compared, since they are rounded.
SLACK = 1e-7
RADII = (1.0, 0.5, 0.25, 0.125)


class CoverTree:
    """``levels`` hold, for each ball, its centre, covering radius and parent; ``leaves``
    the points of the smallest balls."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.leaves = [np.arange(len(points))]
        self.levels = []
        for radius in RADII:
            balls, parents, reach = [], [], []
            for parent, members in enumerate(self.leaves):
                while len(members):
                    cosine = points[members] @ points[members[0]]
                    inside = cosine >= 1 - radius**2 / 2
                    inside[0] = True
                    balls.append(members[inside])
                    parents.append(parent)
                    reach.append(distance(cosine[inside].min()))
                    members = members[~inside]
            self.leaves = balls
            self.levels.append((np.array([b[0] for b in balls]), np.array(reach), np.array(parents)))

    def near_leaves(self, other: CoverTree, limit: float) -> tuple[np.ndarray, np.ndarray, int]:
        """Pairs of smallest balls that can hold points within ``limit``, and how many
        distances it took. Only children of pairs that are still near are measured."""
        near, measured = np.ones((1, 1), bool), 0
        for (a, reach_a, parent_a), (b, reach_b, parent_b) in zip(self.levels, other.levels):
            below = np.zeros((len(a), len(b)), bool)
            # An only child is its parent's ball, with distances known from the level above.
            only_b = np.bincount(parent_b)[parent_b] == 1
            edges = np.searchsorted(parent_a, np.arange(len(near) + 1))
            for parent, (begin, end) in enumerate(zip(edges, edges[1:])):
                others = near[parent, parent_b]
                if end - begin == 1:
                    below[begin] = others & only_b
                    others = others & ~only_b
                others = np.flatnonzero(others)
                if len(others):
                    apart = distance(self.points[a[begin:end]] @ other.points[b[others]].T)
                    measured += apart.size
                    below[begin:end, others] = apart <= reach_a[begin:end, None] + reach_b[others] + limit + SLACK
            near = below
        return *np.nonzero(near), measured


def distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def join_blocks(x: np.ndarray, y: np.ndarray, same: bool, cosine: float):
    """For each linked pair of leaves: members of both, and which of them link."""
    tree = CoverTree(x)
    other = tree if same else CoverTree(y)
    rows, columns, _ = tree.near_leaves(other, float(distance(cosine)))
    for i, j in zip(rows, columns):
        if same and i > j:
            continue
        a, b = tree.leaves[i], other.leaves[j]
        linked = x[a] @ y[b].T >= cosine
        if same and i == j:
            np.fill_diagonal(linked, False)
        if linked.any():
            yield a, b, linked, same and i == j


def spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of links that connect all that ``linked`` connects."""
    rows, columns = linked.shape
    part = np.arange(rows)
    while True:
        across = np.where(linked, part[:, None], rows).min(axis=0)
        better = np.minimum(part, np.where(linked, across[None, :], rows).min(axis=1))
        if (better == part).all():
            break
        part = better
    # Each component keeps its first row's links and, for every row, links to a column
    # that connects it to the rows before it.
    edges_row, edges_column = [], []
    for root in np.unique(part[linked.any(axis=1)]):
        reached = np.zeros(columns, bool)
        waiting = list(np.flatnonzero(part == root))
        while waiting:
            left = []
            for row in waiting:
                known = linked[row] & reached
                if reached.any() and not known.any():
                    left.append(row)
                    continue
                new = np.flatnonzero(linked[row] & ~reached)
                via = np.flatnonzero(known)[:1]
                edges_row.append(np.full(len(new) + len(via), row))
                edges_column.append(np.concatenate((new, via)))
                reached |= linked[row]
            waiting = left
    return np.concatenate(edges_row), np.concatenate(edges_column)


def unit_rows(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows of length 1."""
    flat = vectors.combine_chunks()
    points = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def deal_into_balls(points: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``points`` (label, first, copies, vector) with their ``ball``, and for each split the
    new balls with their parent, centre (of length 1) and covering radius.

    Every label starts as ball 0. A ball of more than BLOCK_VECTORS vectors is split
    around some of them, drawn by hash; each vector goes to the nearest.
    """
    kind = points.schema["label"].dataType.simpleString()
    dealt, splits = points.withColumn("ball", F.lit(0).cast("long")), []

    def to_nearest(table: pa.Table) -> pa.Table:
        unit, child = unit_rows(table["vector"]), table["child"].to_numpy()
        centres, members = np.flatnonzero(child >= 0), np.flatnonzero(child < 0)
        cosine = unit[members] @ unit[centres].T
        nearest = cosine.argmax(axis=1)
        held = table.take(pa.array(members))
        ball = held["ball"].to_numpy() * CHILDREN + 1 + child[centres][nearest]
        return pa.table({
            "label": held["label"], "first": held["first"], "copies": held["copies"], "vector": held["vector"],
            "ball": ball, "apart": distance(cosine[np.arange(len(members)), nearest]),
        })

    for level in range(SPLITS):
        sizes = dealt.groupBy("label", "ball").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK_VECTORS).checkpoint()
        if sizes.isEmpty():
            break
        large = dealt.join(sizes, ["label", "ball"]).withColumn("parts", F.ceil(F.col("size") / BLOCK_VECTORS).cast("int"))
        drawn = Window.partitionBy("label", "ball").orderBy(F.xxhash64("first", F.lit(level)), "first")
        centres = (
            large.withColumn("child", F.row_number().over(drawn) - 1).where(F.col("child") < CHILDREN)
            .where(F.col("child") < 2 * F.col("parts")).checkpoint()
        )
        # A ball is dealt in parts of bounded size; each part gets all centres.
        columns = ["label", "ball", "part", "first", "copies", "vector", "child"]
        members = large.withColumn("part", F.pmod(F.xxhash64("first"), "parts").cast("int")).withColumn("child", F.lit(-1))
        guides = centres.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        split = members.select(columns).unionAll(guides.select(columns)).groupBy("label", "ball", "part").applyInArrow(
            to_nearest, f"label {kind}, first long, copies long, vector array<double>, ball long, apart double"
        ).checkpoint()
        about = centres.select("label", F.col("ball").alias("parent"), (F.col("ball") * CHILDREN + 1 + F.col("child")).alias("ball"), unit("vector").alias("centre"))
        splits.append(about.join(split.groupBy("label", "ball").agg(F.max("apart").alias("reach")), ["label", "ball"]).checkpoint())
        dealt = dealt.join(sizes, ["label", "ball"], "left_anti").select(split.drop("apart").columns).unionAll(split.drop("apart"))
        dealt = dealt.checkpoint()
    return dealt, splits


def unit(vector: str) -> Column:
    """The vector at length 1."""
    largest = F.array_max(F.transform(vector, F.abs))
    scaled = F.transform(vector, lambda x: x / largest)
    length = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x))
    return F.transform(scaled, lambda x: x / length)


def near_balls(points: DataFrame, splits: list[DataFrame], limit: float) -> DataFrame:
    """(label, x, y): pairs of balls that can hold vectors within ``limit``, each ball with
    itself included. The traversal starts with each label's ball 0 and follows the splits;
    a ball that was not split stays as it is."""
    whole = F.struct(F.lit(0).cast("long").alias("ball"), F.lit(None).cast("array<double>").alias("centre"), F.lit(None).cast("double").alias("reach"))
    pairs = points.select("label").distinct().select("label", whole.alias("x"), whole.alias("y"))
    cosine = F.aggregate(F.zip_with("x.centre", "y.centre", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    apart = F.sqrt(F.greatest(2 - 2 * cosine, F.lit(0.0)))
    near = apart <= F.col("x.reach") + F.col("y.reach") + limit + SLACK
    for split in splits:
        balls = split.select("label", "parent", F.struct("ball", "centre", "reach").alias("child"))
        pairs = pairs.withColumns({"x_parent": F.col("x.ball"), "y_parent": F.col("y.ball")})
        for side in ("x", "y"):
            children = balls.withColumnRenamed("parent", f"{side}_parent")
            pairs = pairs.join(children, ["label", f"{side}_parent"], "left").withColumn(side, F.coalesce("child", side)).drop("child")
        once = (F.col("x_parent") != F.col("y_parent")) | (F.col("x.ball") <= F.col("y.ball"))
        pairs = pairs.where(once & F.coalesce(near, F.lit(True))).select("label", "x", "y").checkpoint()
    return pairs.select("label", F.col("x.ball").alias("x"), F.col("y.ball").alias("y"))


def deal_to_tasks(dealt: DataFrame, pairs: DataFrame) -> DataFrame:
    """The vectors of each task: those of ``side`` 0 are compared with those of side 1, or
    with one another if ``alone``. A ball that no split made small enough is dealt in
    blocks, and each pair of blocks is a task."""
    sizes = dealt.groupBy("label", "ball").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks")).checkpoint()
    tasks = pairs
    for side in ("x", "y"):
        blocks = sizes.select("label", F.col("ball").alias(side), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(f"{side}_block"))
        tasks = tasks.join(blocks, ["label", side])
    alone = (F.col("x") == F.col("y")) & (F.col("x_block") == F.col("y_block"))
    tasks = tasks.where((F.col("x") != F.col("y")) | (F.col("x_block") <= F.col("y_block"))).withColumn("alone", alone)
    sides = F.when(F.col("alone"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    wanted = tasks.withColumn("side", F.explode(sides)).select(
        "*", F.when(F.col("side") == 0, F.col("x")).otherwise(F.col("y")).alias("ball"),
        F.when(F.col("side") == 0, F.col("x_block")).otherwise(F.col("y_block")).alias("block"),
    )
    block = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    return dealt.join(sizes, ["label", "ball"]).withColumn("block", block).drop("blocks").join(wanted, ["label", "ball", "block"])


def near_vectors(
    vectors: DataFrame, cosine: float, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per vector: ``id_col``, n_links, component_id and kept.

    Two vectors link when their labels are equal and their cosine is at least
    ``cosine``. Vectors without label, null, empty or zero ones, and those with null or
    non-finite components link with nothing. Identifiers are integers; ``component_id``
    is the smallest one reachable by links, and ``kept`` marks the vectors that have
    it. Vectors of different lengths under one label raise an error.
    """
    shared_root(vectors.sparkSession)
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"),
        F.col(f"`{label_col}`").alias("label"),
    )
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    points = rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    dealt, splits = deal_into_balls(points)
    members = deal_to_tasks(dealt, near_balls(points, splits, float(distance(cosine))))

    def search(table: pa.Table) -> pa.Table:
        ids, copies, side = (table[name].to_numpy() for name in ("first", "copies", "side"))
        points, alone = unit_rows(table["vector"]), table["alone"][0].as_py()
        sides = [np.flatnonzero(side == 0), np.flatnonzero(side == (0 if alone else 1))]
        links = np.zeros(len(ids), np.int64)
        a_out, b_out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(sides[0]) and len(sides[1]):
            for a, b, linked, one_leaf in join_blocks(points[sides[0]], points[sides[1]], alone, cosine):
                a, b = sides[0][a], sides[1][b]
                links[a] += linked @ copies[b]
                if not one_leaf:
                    links[b] += copies[a] @ linked
                row, column = spanning(linked)
                a_out.append(ids[a[row]])
                b_out.append(ids[b[column]])
        found = np.flatnonzero(links)
        a_out, b_out = np.concatenate(a_out), np.concatenate(b_out)
        return pa.table({
            "a": np.concatenate((ids[found], a_out)),
            "b": pa.array(np.concatenate((np.zeros(len(found), np.int64), b_out)), mask=np.arange(len(found) + len(a_out)) < len(found)),
            "links": np.concatenate((links[found], np.zeros(len(a_out), np.int64))),
        })

    found = members.groupBy("label", "x", "y", "x_block", "y_block").applyInArrow(search, "a long, b long, links long").checkpoint()
    roots = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    links = found.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    known = (
        points.join(roots, "first", "left").join(links, "first", "left")
        .select("label", "vector", F.coalesce("root", "first").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    component = F.coalesce("root", "id")
    return rows.join(known, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


ship_by_value(__name__)
