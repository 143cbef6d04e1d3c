"""Connected components over a table of links, computed by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import materialize


def _state(links: DataFrame) -> tuple:
    """A count and an order-free checksum of the links."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``(a, b)``; the root is the smallest
    node of the component.  Nodes without a link to another node are left out.

    Each pass links every node's larger neighbours to its smallest neighbour, then
    every node's smaller neighbours to the smallest of them, which keeps the components
    and at least halves long chains.  It ends when every node points at its root.  A
    node with very many links is one row of a partial aggregate, never a group held in
    memory; each pass is written to the shared folder, so lost executors cost one pass.
    """
    def tidy(rows: DataFrame) -> DataFrame:
        return rows.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links = materialize(tidy(links.select("a", "b")), "links")
    before = _state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        stars = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = materialize(tidy(stars), "links")
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        links = stars.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("e")).select("e.a", "e.b")
        links = materialize(tidy(links), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
