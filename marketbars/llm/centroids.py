"""k-means on integer vectors, with centroids eliminated coefficient by coefficient.

The Walsh-Hadamard transform adds and subtracts components only, so it is exact
on integers, and it multiplies every squared distance by the number of
components. The squared differences of the first coefficients therefore never
exceed the whole distance: a centroid whose partial sum is above the whole
distance to another one is strictly worse and is dropped. Coefficients come
coarse to fine; centroids that stay to the end are compared on all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.session import shared_root
from marketbars.shipping import ship_by_value

COMPONENTS = 64
#: Coefficients compared before each elimination.
STEPS = (4, 8, 16, 32, 64)
#: Integer components stay below this, so that sums of 64 squares of 64-fold sums fit 64 bits.
LARGEST = 1 << 24


def walsh(vectors: np.ndarray) -> np.ndarray:
    """The transform of each row (integers; 64 columns), slowest sign changes first."""
    out = np.asarray(vectors, np.int64)
    signs = np.ones((1, 1), np.int64)
    while len(signs) < COMPONENTS:
        half = len(signs)
        pairs = out.reshape(len(out), COMPONENTS // half // 2, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), COMPONENTS)
        signs = np.block([[signs, signs], [signs, -signs]])
    changes = (signs[:, 1:] != signs[:, :-1]).sum(axis=1)
    return out[:, np.argsort(changes)]


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each transformed point the nearest transformed centre (the smallest number
    on ties), their squared distance before the transform, and how many coefficient
    differences were looked at in all."""
    row, centre = (at.ravel() for at in np.indices((len(points), len(centres))))
    partial = np.zeros(len(row), np.int64)
    begin = looked_at = 0
    for end in STEPS:
        partial += np.square(points[row, begin:end] - centres[centre, begin:end]).sum(axis=1)
        looked_at += len(row) * (end - begin)
        if not begin:
            likely = partial.reshape(len(points), len(centres)).argmin(axis=1)
            bound = np.square(points - centres[likely]).sum(axis=1)
            looked_at += points.size
        keep = partial <= bound[row]
        row, centre, partial = row[keep], centre[keep], partial[keep]
        begin = end
    # Rows keep their order, and every row keeps its nearest centre at least.
    order = np.lexsort((centre, partial, row))
    first = order[np.searchsorted(row[order], np.arange(len(points)))]
    return centre[first], partial[first] // COMPONENTS, looked_at


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(``scale`` * component) of lists of 64 finite numbers."""
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, COMPONENTS)
    if values.size and np.abs(values).max() >= LARGEST:
        raise ValueError(f"a component times {scale} is {LARGEST} or more")
    return values.astype(np.int64)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """One row per usable vector: ``id_col``, cluster, distance (squared), cluster_inertia,
    inertia and centroid_sha256 (of the components, as decimal integers joined by commas).

    Usable vectors have 64 components, none null or non-finite; the others are left
    out. Components count as floor(``scale`` * x); one of 2^24 or more is an error.
    The first centroids are the ``clusters`` vectors with the smallest SHA-256 of
    "<seed>:<id>" (a null id counts as an empty text), fewer if there are fewer
    vectors. A centroid moves to the floor of its vectors' mean, one without vectors
    stays. Only the centroids and their sums reach the driver.
    """
    shared_root(vectors.sparkSession)
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector")).where(
        (F.size("vector") == COMPONENTS) & ~odd
    )
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    start = usable.orderBy(place, "vector").limit(clusters).select("vector").toArrow()
    centres = whole_numbers(start["vector"].combine_chunks(), scale)
    if not len(centres):
        rounds = 0
    for _ in range(rounds):
        centres = _moved(usable, centres, scale)
    assigned = _assigned(usable, centres, scale).checkpoint()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    about = [(number, inertia.get(number, 0), sum(inertia.values()), digest) for number, digest in enumerate(digests)]
    table = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _moved(usable: DataFrame, centres: np.ndarray, scale: int) -> np.ndarray:
    """The centroids after one round: each partition adds up its vectors by cluster."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coarse = walsh(centres)
        count = np.zeros(len(centres), np.int64)
        total = np.zeros(centres.shape, np.int64)
        for batch in batches:
            points = whole_numbers(batch.column("vector"), scale)
            cluster, _, _ = nearest(walsh(points), coarse)
            count += np.bincount(cluster, minlength=len(centres))
            np.add.at(total, cluster, points)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(held, COMPONENTS)), pa.array(np.tile(np.arange(COMPONENTS), len(held))),
            pa.array(np.repeat(count[held], COMPONENTS)), pa.array(total[held].ravel()),
        ], ["cluster", "component", "count", "total"])

    parts = usable.select("vector").mapInArrow(add_up, "cluster long, component long, count long, total long")
    moved = centres.copy()
    for cluster, component, total, count in parts.groupBy("cluster", "component").agg(F.sum("total"), F.sum("count")).collect():
        moved[cluster, component] = total // count
    return moved


def _assigned(usable: DataFrame, centres: np.ndarray, scale: int) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coarse = walsh(centres)
        for batch in batches:
            cluster, distance, _ = nearest(walsh(whole_numbers(batch.column("vector"), scale)), coarse)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"]
            )

    kind = usable.schema["id"].dataType.simpleString()
    return usable.mapInArrow(assign, f"id {kind}, cluster int, distance long")


ship_by_value(__name__)
