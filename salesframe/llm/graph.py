"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from salesframe.llm.text import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for nodes with a link to another.

    ``links`` has two columns of the same type, in any order and with repeats; links that lack an
    end are ignored.

    Each round ties the larger neighbours of every node to its smallest neighbour, then does
    the same for the smaller ones.  Paths get shorter each time until every node is
    tied to the smallest of its component.  A node's neighbours are only
    aggregated or joined, never gathered.
    """
    a, b = links.columns
    edges = cut_lineage(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct())
    state = _state(edges)
    while True:
        edges = cut_lineage(_tie_smaller(_tie_larger(edges)))
        before, state = state, _state(edges)
        if state == before:
            return edges.toDF("node", "component").union(edges.select("v", F.col("v").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(xxhash64(v, u, 1))")).first())


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Edges from every node's larger neighbours to the smallest of its neighbours and itself."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    # A node without smaller neighbours is itself the smallest.
    return (edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
            .join(smallest, "u", "left")
            .select(F.col("w").alias("u"), F.coalesce("m", "u").alias("v")).distinct())


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Edges from every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u > v").union(smallest).distinct())
