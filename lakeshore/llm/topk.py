"""Exact top-k by inner product: ball trees searched by branch and bound.

Vectors are dealt into shards.  Each shard's ball tree splits its vectors by their two
farthest members until a leaf is small; a node keeps its centre and radius, so no vector
in it can score more than ``query . centre + |query| * radius``.  A shard is searched for
many queries together: nodes are visited from the highest bound down, and a query leaves
a node whose bound is below its current k-th score.

That k-th score is shared between shards.  A first pass looks only at the best leaf of
each shard and query, which gives a floor for every query's final k-th score; the second
pass starts every shard from that floor and skips whatever cannot reach it.

Components are floored to integer steps, so scores are exact and ties go to the smaller
id.  Vectors that are null or hold null or non-finite components take no part; nor do
rows without an id.  Rows that share an id are rows of their own, each with its own partners.  Vectors of different lengths are compared only with their own kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import materialize

#: Vectors in a shard and queries in a block, on average; leaf size of a tree.
SHARD, BLOCK, LEAF = 16384, 2048, 256


class BallTree:
    """Nodes over integer vectors held as doubles, which multiply exactly below 2^53."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray):
        order, self.nodes = np.arange(len(ids)), []
        pending = [(0, len(ids))]
        while pending:
            start, end = pending.pop()
            own = vectors[order[start:end]]
            centre = own.mean(axis=0)
            away = np.linalg.norm(own - centre, axis=1)
            if end - start <= LEAF or away.max() == 0:
                # Equal vectors can fill a node of any size; it is one leaf in pieces.
                for a in range(start, end, LEAF):
                    self.nodes.append((centre, away.max(), a, min(a + LEAF, end)))
                continue
            one = own[away.argmax()]
            other = own[np.linalg.norm(own - one, axis=1).argmax()]
            side = own @ (other - one)
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(side, middle)]
            pending += [(start, start + middle), (start + middle, end)]
        self.ids, self.rows, self.vectors = ids[order], rows[order], vectors[order]
        self.centres = np.array([n[0] for n in self.nodes])
        self.radii = np.array([n[1] for n in self.nodes])

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray, leaves: int | None = None):
        """Per query, the best k ids and scores at or above ``floor``, the row ``own`` left out."""
        n = len(queries)
        # A hair above, so that rounding cannot put a bound below a true score.
        bounds = (queries @ self.centres.T + np.linalg.norm(queries, axis=1)[:, None] * self.radii) * (1 + 1e-12) + 1e-6
        scores, ids = np.full((n, k), -np.inf), np.full((n, k), np.iinfo(np.int64).max)
        kth = floor.astype(float).copy()
        order = np.argsort(-bounds, axis=1)
        for turn in range(min(leaves or len(self.nodes), len(self.nodes))):
            node = order[:, turn]
            live = np.flatnonzero(bounds[np.arange(n), node] >= kth)
            if not len(live):
                break
            live = live[np.argsort(node[live], kind="stable")]
            for group in np.split(live, np.flatnonzero(np.diff(node[live])) + 1):
                _, _, start, end = self.nodes[node[group[0]]]
                found = queries[group] @ self.vectors[start:end].T
                names = np.broadcast_to(self.ids[start:end], found.shape)
                found = np.where(self.rows[start:end] == own[group][:, None], -np.inf, found)
                found, names = np.hstack([scores[group], found]), np.hstack([ids[group], names])
                best = np.lexsort((names, -found), axis=1)[:, :k]
                scores[group], ids[group] = np.take_along_axis(found, best, 1), np.take_along_axis(names, best, 1)
                kth[group] = np.maximum(kth[group], scores[group][:, -1])
        return ids, scores


def _steps(steps: int):
    return F.transform("vector", lambda x: F.floor(F.lit(float(steps)) * x.cast("double")).cast("double"))


def _search(name: str, pairs: DataFrame, shards: DataFrame, k: int, leaves: int | None) -> DataFrame:
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"asker": [], "query_id": [], "hits": []})
        tree = BallTree(right["vec_id"].to_numpy(), right["row"].to_numpy(), np.stack(right["steps"]))
        own = left["row"].to_numpy()
        ids, scores = tree.search(own, np.stack(left["steps"]), k, left["floor"].to_numpy(), leaves)
        hits = [[{"score": int(s), "vec_id": int(i)} for i, s in zip(*row) if s > -np.inf] for row in zip(ids, scores)]
        return pd.DataFrame({"asker": own, "query_id": left["vec_id"].to_numpy(), "hits": hits})

    keys = ["size", "shard", "block"]
    found = pairs.groupBy(*keys).cogroup(shards.groupBy(*keys)).applyInPandas(
        search, "asker long, query_id long, hits array<struct<score:long,vec_id:long>>")
    return materialize(found, name)


def top_inner_products(vectors: DataFrame, is_query, k: int = 20, steps: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vectors`` (``vec_id``,
    ``vector``) where ``is_query`` holds, its k best partners among all other rows."""
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = materialize(vectors.where(usable).select("vec_id", _steps(steps).alias("steps"), is_query.alias("asks"))
                       .withColumn("size", F.size("steps")).withColumn("row", F.monotonically_increasing_id()), "vectors")
    count, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-count // SHARD)), max(1, -(-asked // BLOCK))
    dealt = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    blocked = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).cast("int")
    held = rows.select("size", "vec_id", "row", "steps", dealt.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asks = rows.where("asks").select("size", "vec_id", "row", "steps", blocked.alias("block"))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")

    def best(found: DataFrame) -> DataFrame:
        return found.select("asker", "query_id", F.explode("hits").alias("hit")).select("asker", "query_id", "hit.score", "hit.vec_id").withColumn(
            "rank", F.row_number().over(Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)

    asks = materialize(asks, "queries")
    first = _search("first-leaves", asks.select("*", every_shard, F.lit(float("-inf")).alias("floor")), held, k, 1)
    floors = best(first).where(F.col("rank") == k).select(F.col("asker").alias("row"), F.col("score").cast("double").alias("floor"))
    floored = materialize(asks.join(floors, "row", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf")))), "floors")
    return best(_search("top-k", floored.select("*", every_shard), held, k, None)).select("query_id", "rank", "vec_id", "score")
