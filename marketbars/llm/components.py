"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a and b) that has a neighbour;
    ``root`` is the smallest node it is connected to, possibly itself.

    Edges are rewired until each component is a star around its smallest node. A
    large-star step links the larger neighbours of a node to its smallest one, a
    small-star step the smaller ones and the node itself (Kiveris et al., 2014). All
    state stays in tables. An edge with a null end is left out.
    """
    shared_root(edges.sparkSession)
    stars = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).checkpoint()
    before = None
    while (state := _state(stars)) != before:
        before = state
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        # The node itself, once, beside its other smaller neighbours.
        small = _with_lowest(large).select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        stars = small.checkpoint()
    spokes = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return spokes.unionAll(stars.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest ``b`` of its ``a``. The minimum is combined before it is
    shuffled and joined back, so the edges of a node with very many of them are split over tasks."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def _state(edges: DataFrame) -> tuple:
    """The number of edges and a checksum of them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
