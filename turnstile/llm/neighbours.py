"""Approximate nearest neighbours by inner product, from a pruned proximity graph in each shard.

Distinct vectors are dealt to shards of bounded size. Each shard builds a directed graph: a greedy search for every
vector proposes neighbours, and pruning keeps an edge only if no kept neighbour is much nearer to its end, so that
edges lead in diverse directions. The graphs are stored; queries then walk one after the other with a beam, and the
best of all shards remain.
One more coordinate turns the largest inner product into the smallest distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.shared import frozen, whole_groups

#: Vectors of a shard, and queries that walk the shards together.
SHARD, BLOCK = 2048, 4096
#: Parts into which the shards are dealt. Each part gives a query one list of results, however many shards it has.
PARTS = 4
#: Edges of a vector, beam of the searches, and how much nearer a kept neighbour must be to rule out another.
DEGREE, BEAM, RELAXED = 28, 64, 1.2
STEP, PASSES = 256, 2


def usable(vector: Column) -> Column:
    """Neither null nor zero, with finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` (n, d) to its own rows of ``b`` (n, m, d)."""
    apart = b - a[:, None]
    return np.einsum("nmd,nmd->nm", apart, apart)


def walk(edges: np.ndarray, entry: int, n: int, beam: int, distance: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Beam search for ``n`` queries at once: the nearest points found (-1 pads), nearest first, and their distances.

    ``distance(queries, points)`` measures each of the numbered queries to its own row of points.
    """
    rows = np.arange(n)
    found = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf)
    found[:, 0], far[:, 0] = entry, distance(rows, np.full((n, 1), entry))[:, 0]
    opened = far == np.inf
    seen = np.zeros((n, len(edges)), bool)
    seen[:, entry] = True
    while not opened.all():
        live = rows[~opened.all(axis=1)]
        best = np.argmin(np.where(opened[live], np.inf, far[live]), axis=1)
        opened[live, best] = True
        near = edges[found[live, best]]
        fresh = (near >= 0) & ~seen[live[:, None], near]
        seen[live[:, None], np.where(near >= 0, near, entry)] = True
        own = np.where(fresh, distance(live, near), np.inf)
        all_far = np.concatenate([far[live], own], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[live] = np.take_along_axis(all_far, order, 1)
        found[live] = np.take_along_axis(np.concatenate([found[live], np.where(fresh, near, -1)], axis=1), order, 1)
        opened[live] = np.take_along_axis(np.concatenate([opened[live], ~fresh], axis=1), order, 1) | (far[live] == np.inf)
    return found, far


def pruned(between: np.ndarray, nodes: np.ndarray, offers: np.ndarray) -> np.ndarray:
    """Diverse edges for each node out of the offered neighbours (-1 pads)."""
    offers = np.sort(offers, axis=1)
    valid = (offers >= 0) & (offers != nodes[:, None]) & np.c_[np.ones(len(offers), bool), offers[:, 1:] != offers[:, :-1]]
    far = np.where(valid, between[nodes[:, None], offers], np.inf)
    kept = np.full((len(nodes), DEGREE), -1)
    rows = np.arange(len(nodes))
    for slot in range(DEGREE):
        best = np.argmin(far, axis=1)
        alive = far[rows, best] < np.inf
        if not alive.any():
            break
        kept[alive, slot] = offers[rows, best][alive]
        ruled = RELAXED * between[offers[rows, best][:, None], offers] <= far
        far[ruled] = np.inf
        far[rows, best] = np.inf
    return kept


def graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of every point and the entry of all walks, the point nearest to the middle."""
    rng, n = np.random.default_rng(len(points)), len(points)
    entry = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    edges = rng.integers(0, n, (n, DEGREE))
    squares = (points ** 2).sum(axis=1)
    between = np.maximum(squares[:, None] + squares - 2 * points @ points.T, 0)  # a shard is small enough for all pairs
    for _ in range(PASSES):
        for block in np.array_split(rng.permutation(n), -(-n // STEP)):
            found, _ = walk(edges, entry, len(block), BEAM, lambda rows, near, own=block: between[own[rows][:, None], near])
            edges[block] = pruned(between, block, np.concatenate([found, edges[block]], axis=1))
        ends, starts = edges.ravel(), np.repeat(np.arange(n), DEGREE)
        starts, ends = starts[ends >= 0], ends[ends >= 0]
        order = np.argsort(ends, kind="stable")
        place = np.arange(len(order)) - np.searchsorted(ends[order], ends[order])
        back = np.full((n, 2 * DEGREE), -1)
        back[ends[order], place % (2 * DEGREE)] = starts[order]
        for block in np.array_split(np.arange(n), -(-n // STEP)):
            edges[block] = pruned(between, block, np.concatenate([edges[block], back[block]], axis=1))
    return edges, entry


def linked(shard: pd.DataFrame) -> pd.DataFrame:
    """A shard's vectors in order, with their edges and whether walks start there."""
    vectors = np.stack(shard.vector).astype(float)
    squares = (vectors ** 2).sum(axis=1)
    edges, entry = graph(np.c_[vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
    return shard.assign(place=np.arange(len(shard)), edges=list(edges), entry=np.arange(len(shard)) == entry)


def shard_best(shard: pd.DataFrame, wanted: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``depth`` best nodes of a linked shard for each query, by exact inner products (-1 pads)."""
    vectors, edges, entry = np.stack(shard.vector).astype(float), np.stack(shard.edges), int(np.argmax(shard.entry))
    squares = (vectors ** 2).sum(axis=1)
    points = np.c_[vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]
    nodes, best = np.full((len(wanted), depth), -1), np.full((len(wanted), depth), -np.inf)
    for at in range(0, len(wanted), STEP):
        own = wanted[at:at + STEP]
        # any scale of a query has the same order of inner products; this one lies among the points
        asked = np.c_[own * (np.sqrt(squares.max()) / np.linalg.norm(own, axis=1))[:, None], np.zeros(len(own))]
        found, _ = walk(edges, entry, len(own), max(BEAM, 2 * depth), lambda rows, near, a=asked: distances(a[rows], points[near]))
        scores = np.where(found >= 0, np.einsum("nd,nmd->nm", own, vectors[found]), -np.inf)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :depth]
        best[at:at + STEP] = np.take_along_axis(scores, order, 1)
        nodes[at:at + STEP] = np.where(best[at:at + STEP] > -np.inf, shard.node.to_numpy()[np.take_along_axis(found, order, 1)], -1)
    return nodes, best


def search(depth: int):
    """Queries of a block walk the shards of a part one after the other and keep their ``depth`` best of all."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = nodes = best = place = None

        def found() -> pd.DataFrame:
            rows, ranks = np.nonzero(best > -np.inf)
            return pd.DataFrame({"key": queries.node.to_numpy()[rows], "node": nodes[rows, ranks], "score": best[rows, ranks]})

        for rows in whole_groups(batches, ["block", "part", "shard"]):
            for (block, part, shard), own in rows.groupby(["block", "part", "shard"], sort=False):
                if queries is not None and place != (block, part):
                    yield found()
                    queries = None
                if shard < 0:
                    place = block, part
                    queries, wanted = own, np.stack(own.vector).astype(float)
                    nodes, best = np.full((len(own), depth), -1), np.full((len(own), depth), -np.inf)
                elif queries is not None:
                    more_nodes, more = shard_best(own, wanted, depth)
                    nodes, best = np.c_[nodes, more_nodes], np.c_[best, more]
                    order = np.lexsort((nodes, -best), axis=1)[:, :depth]
                    nodes, best = np.take_along_axis(nodes, order, 1), np.take_along_axis(best, order, 1)
        if queries is not None:
            yield found()

    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``queries`` selects, its ``k`` nearest other rows found.

    ``vectors`` has vec_id and embedding. Nearest means the largest inner product, in double precision; ties go to
    the smaller vec_id. Rows whose vector is null, zero or has null or non-finite components take no part, nor do
    rows without a vec_id. Equal vectors are searched once and share their result; of each, the ``k + 1`` smallest
    vec_ids are enough to fill any result.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = frozen(rows.withColumn("place", place).where(F.col("place") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
                     .withColumn("node", F.col("members")[0]))
    asked = rows.where(queries).groupBy("vector").agg(F.min("vec_id").alias("key"))
    shards = -(-members.count() // SHARD) or 1
    blocks = -(-asked.count() // BLOCK) or 1
    graphs = frozen(members.select("node", "vector", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard")).groupBy("shard").applyInPandas(
        linked, f"node long, vector {members.schema['vector'].dataType.simpleString()}, shard int, place int, edges array<int>, entry boolean"))
    keys = ["block", "part", "shard"]
    left = graphs.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), (F.col("shard") % PARTS).alias("part"),
                         "shard", "place", "node", "vector", "edges", "entry")
    # Queries come before the first shard of every part.
    right = asked.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"),
                         F.lit(-1).alias("shard"), F.lit(0).alias("place"), F.col("key").alias("node"), "vector",
                         F.lit(None).cast("array<int>").alias("edges"), F.lit(False).alias("entry"))
    found = (left.union(right).repartition("block", "part").sortWithinPartitions(*keys, "place")
             .mapInPandas(search(k + 1), "key long, node long, score double"))
    named = found.join(members.select("node", "members"), "node").select("key", "score", F.explode("members").alias("vec_id"))
    best = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    lists = named.withColumn("place", best).where(F.col("place") <= k + 1).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    wanted = rows.where(queries).join(asked, "vector").select(F.col("vec_id").alias("query_id"), "key")
    others = wanted.join(lists, "key").select("query_id", F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k).alias("found"))
    return others.select("query_id", F.posexplode("found").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
