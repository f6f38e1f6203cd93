"""Near-copies of documents by SimHash: fingerprints that differ in few bits, compared exactly in tiles.

Two 64-bit fingerprints within ``radius`` bits agree in at least one of ``radius + 1`` slices of their bits, so only
fingerprints that share a slice value meet. Each distinct fingerprint takes part once, however many documents carry
it. Within a slice value, numpy compares tiles of fingerprints sorted by their number of set bits, and skips tile
pairs whose counts lie further apart than the radius. A slice value with very many fingerprints is split into
sub-tiles, each pair of which is a group of its own. Every group reports a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.shared import connected_components, frozen, whole_groups

TILE = 512
#: Fingerprints of one slice value that are compared in one group; beyond, the value is split.
GROUP = 8192


def simhash(text: str | None, shingle: int) -> int:
    """Majority of the bits of the XXH64 hashes (seed 42) of all word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.r_[0, ends[: n - 1] + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[-n:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(shingle: int):
    """Column function: the SimHash of a text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of


def near_rows(prints: np.ndarray, counts: np.ndarray, radius: int) -> np.ndarray:
    """Which of the fingerprints, sorted by bit count, have another within the radius: tile by tile."""
    hit = np.zeros(len(prints), bool)
    for i in range(0, len(prints), TILE):
        a = prints[i:i + TILE]
        for j in range(i, len(prints), TILE):
            if counts[j] - counts[i + len(a) - 1] > radius:
                break
            near = np.bitwise_count(a[:, None] ^ prints[None, j:j + TILE]) <= radius
            if i == j:
                np.fill_diagonal(near, False)
            hit[i:i + TILE] |= near.any(axis=1)
            hit[j:j + TILE] |= near.any(axis=0)
    return hit


def forest(prints: np.ndarray, nodes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all nodes within reach of each other: each member with the root of its component."""
    counts = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(counts, kind="stable")
    order = order[near_rows(prints[order], counts[order], radius)]
    rest, left, right = order, [], []
    while len(rest):
        root, reached, rest = rest[0], rest[:1], rest[1:]
        while len(reached) and len(rest):
            found = np.zeros(len(rest), bool)
            for at in range(0, len(reached), TILE):
                found |= (np.bitwise_count(prints[reached[at:at + TILE], None] ^ prints[None, rest]) <= radius).any(axis=0)
            reached, rest = rest[found], rest[~found]
            left.append(nodes[reached])
            right.append(np.full(len(reached), nodes[root]))
    return (np.concatenate(left), np.concatenate(right)) if left else (nodes[:0], nodes[:0])


def links_in_groups(radius: int):
    keys = ["slice", "value", "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys):
            prints, nodes = rows.print.to_numpy().view(np.uint64), rows.node.to_numpy()
            change = np.logical_or.reduce([rows[k].to_numpy()[1:] != rows[k].to_numpy()[:-1] for k in keys])
            starts = np.r_[0, np.flatnonzero(change) + 1, len(rows)]
            found = [forest(prints[a:b], nodes[a:b], radius) for a, b in zip(starts[:-1], starts[1:]) if b - a > 1]
            if found:
                yield pd.DataFrame({"a": np.concatenate([x for x, _ in found]), "b": np.concatenate([y for _, y in found])})

    return run


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) whose components are those of all fingerprints within ``radius`` bits; ``prints``: (print, node)."""
    edges = np.linspace(0, 64, radius + 2).astype(int)
    slices = F.array(*[
        F.shiftrightunsigned("print", int(a)).bitwiseAND(F.lit((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])])
    keyed = prints.select("print", "node", F.posexplode(slices).alias("slice", "value"))
    sizes = keyed.groupBy("slice", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP)
    split = keyed.join(sizes, ["slice", "value"], "left").withColumn("parts", F.coalesce(F.ceil(F.col("n") / GROUP), F.lit(1)))
    own = F.pmod(F.xxhash64("print"), F.col("parts"))
    grouped = split.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    keys = ["slice", "value", "low", "high"]
    return (grouped.select("print", "node", "slice", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .repartition(*keys).sortWithinPartitions(*keys).mapInPandas(links_in_groups(radius), "a long, b long"))


def near_copy_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, print, component_id) for every row: documents linked through fingerprints ``radius`` bits apart or less.

    Words are runs of anything but ASCII white space, A-Z in lower case; a text with fewer than ``shingle`` words
    is one shingle, and one without words has fingerprint 0. A component is named by its smallest doc_id. Rows
    without a doc_id get the component of their fingerprint, or null if no other row shares it.
    """
    prints = frozen(docs.select("doc_id", fingerprint(shingle)("text").alias("print")))
    distinct = frozen(prints.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("node")))
    joined = connected_components(links(distinct, radius))
    named = distinct.join(joined, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print", "left").select("doc_id", "print", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near-copies: the one with the smallest doc_id."""
    gone = near_copy_groups(docs, shingle, radius).where("doc_id <> component_id").select(F.col("doc_id").alias("__doc")).distinct()
    return docs.join(gone, docs.doc_id == gone["__doc"], "left_anti")
