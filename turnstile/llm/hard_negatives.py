"""Hard negatives for contrastive training: vectors of another label that score almost as high as a positive.

Vectors are cut into whole numbers, so scores are exact. Every block of anchors meets all vectors in a fixed number of
parts, each read as a stream of buckets of similar length, longest first. A bucket holds one sorted list for each
coordinate. From the least score that still counts for an anchor follows how far a vector may lie from it in the
anchor's largest coordinates; only vectors in the allowed range of all of them are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.shared import frozen

#: Vectors in a bucket, anchors in a block and parts of all vectors.
BUCKET, BLOCK, PARTS = 4096, 1024, 16
#: Coordinates of an anchor whose sorted lists are looked up.
FOCUS = 4
FOUND = "anchor_id long, low long, high long, vec_id long, score long"


class Bucket:
    """Vectors of similar length with a sorted list for each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        floats = vectors.astype(float)
        lengths = np.sqrt((floats * floats).sum(1))
        self.longest = float(lengths.max())
        directions = floats / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.order, 0)
        self.floats = floats

    def candidates(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | None:
        """Positions of the vectors that can score ``least`` with the anchor; None stands for all of them."""
        if least <= 0:
            return None
        cosine = least / max(length * self.longest, 1e-300) - 1e-9
        if cosine > 1:
            return np.empty(0, np.int64)
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        angle, reach = np.arccos(np.clip(anchor[focus] / length, -1, 1)), np.arccos(max(cosine, -1.0))
        low, high = np.cos(np.minimum(angle + reach, np.pi)) - 1e-9, np.cos(np.maximum(angle - reach, 0)) + 1e-9
        seen = np.zeros(len(self.ids), np.int8)
        for f, least_value, most_value in zip(focus, low, high):
            column = self.sorted[:, f]
            seen[self.order[np.searchsorted(column, least_value):np.searchsorted(column, most_value, "right"), f]] += 1
        return np.flatnonzero(seen == len(focus))

    def scores(self, anchor: np.ndarray, length: float, chosen: np.ndarray | None) -> np.ndarray:
        """Exact inner products; sums that doubles can't hold exactly are taken in whole numbers."""
        if length * self.longest < 1 << 52:
            rows = self.floats if chosen is None else self.floats[chosen]
            return (rows @ anchor.astype(float)).astype(np.int64)
        return (self.vectors if chosen is None else self.vectors[chosen]) @ anchor


class Search:
    """The best ``most`` vectors of an anchor in each wanted range of scores, over the buckets seen so far."""

    def __init__(self, anchor_id: int, label: int, vector: np.ndarray, ranges: list[tuple[int, int]], same_label: bool, most: int):
        self.anchor_id, self.label, self.vector, self.same_label, self.most = anchor_id, label, vector, same_label, most
        self.length = float(np.sqrt((vector.astype(float) ** 2).sum()))
        self.best = {r: (np.empty(0, np.int64), np.empty(0, np.int64)) for r in ranges}

    def least(self) -> int:
        """The lowest score that can still enter one of the lists."""
        return min(int(scores[-1]) if len(scores) == self.most else low for (low, _), (scores, _) in self.best.items())

    def read(self, bucket: Bucket) -> None:
        chosen = bucket.candidates(self.vector, self.length, self.least())
        if chosen is not None and not len(chosen):
            return
        scores = bucket.scores(self.vector, self.length, chosen)
        ids, labels = (bucket.ids, bucket.labels) if chosen is None else (bucket.ids[chosen], bucket.labels[chosen])
        fit = (labels == self.label) == self.same_label
        fit &= (ids != self.anchor_id) & (scores >= self.least())
        scores, ids = scores[fit], ids[fit]
        for (low, high), (held, held_ids) in self.best.items():
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                held, held_ids = np.append(held, scores[inside]), np.append(held_ids, ids[inside])
                first = np.lexsort((held_ids, -held))[:self.most]
                self.best[low, high] = held[first], held_ids[first]

    def found(self) -> list[tuple]:
        return [(self.anchor_id, *r, int(i), int(s)) for r, (scores, ids) in self.best.items() for s, i in zip(scores, ids)]


def searched(vectors: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """(anchor_id, low, high, vec_id, score): the best ``most`` vectors of each anchor in each of its ranges.

    ``anchors`` has columns vec_id, label, vector and ranges (array of low and high). Anchors are dealt to blocks and
    vectors to parts; every pair of them is one stream with the anchors first, so memory holds a block and a bucket.
    """
    blocks = anchors.count() // BLOCK + 1
    size = F.size("vector")
    left = anchors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), size.alias("size"),
        F.lit(float("inf")).alias("length"), "vec_id", "label", "vector", "ranges")
    right = vectors.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(PARTS)).cast("int").alias("part"),
        size.alias("size"), "length", "vec_id", "label", "vector", F.lit(None).cast(anchors.schema["ranges"].dataType).alias("ranges"))
    keys = ["block", "part", "size"]
    dealt = left.union(right).repartition(*keys).sortWithinPartitions(*keys, F.desc("length"), "vec_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, searches, rows = None, [], []

        def read() -> None:
            held = pd.concat(rows, ignore_index=True)
            bucket = Bucket(held["vec_id"].to_numpy(np.int64), held["label"].to_numpy(np.int64), np.stack(held["vector"]).astype(np.int64))
            for search in searches:
                search.read(bucket)
            rows.clear()

        def done() -> Iterator[pd.DataFrame]:
            if rows:
                read()
            yield pd.DataFrame([f for s in searches for f in s.found()], columns=["anchor_id", "low", "high", "vec_id", "score"])

        for batch in batches:
            for key, own in batch.groupby(keys, sort=False):
                if key != group:
                    yield from done()
                    group, searches = key, []
                for a in own[own["ranges"].notna()].itertuples():
                    ranges = [(r["low"], r["high"]) for r in a.ranges]
                    searches.append(Search(a.vec_id, a.label, np.array(a.vector, np.int64), ranges, same_label, most))
                others = own[own["ranges"].isna()]
                if searches and len(others):
                    rows.append(others)
                    if sum(map(len, rows)) >= BUCKET:
                        read()
        yield from done()

    found = dealt.mapInPandas(run, FOUND)
    order = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, nearness: int = 80, steps: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    ``vectors`` has columns vec_id, embedding and label; others are left out. A component x counts as floor(steps * x),
    a score is the inner product of two vectors, and higher scores come first, ties by smaller vec_id. The positives of
    an anchor are its first other rows of the same label; their hard negatives the first rows of another label that
    score no higher than the positive and at least ``nearness`` percent of it. An anchor without positives, or a
    positive without negatives, has no rows. Rows without label or vector, or with a component that is null or not
    finite, take no part; vectors are compared with those of the same number of components only. Scores must fit a long.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), anchor.alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("long")).alias("vector"))
    rows = frozen(rows.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))))
    anchors = rows.where("is_anchor").select("vec_id", "label", "vector")
    widest = F.array(F.struct(F.lit(-(2**63 - 1)).alias("low"), F.lit(2**63 - 1).alias("high")))
    alike = frozen(searched(rows, anchors.withColumn("ranges", widest), True, positives)
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Least whole score with 100 * score >= nearness * positive_score.
    low = F.ceil(F.col("positive_score") * nearness / F.lit(100).cast("decimal(3,0)")).cast("long")
    wanted = alike.groupBy("anchor_id").agg(F.collect_set(F.struct(low.alias("low"), F.col("positive_score").alias("high"))).alias("ranges"))
    asking = anchors.join(wanted, anchors["vec_id"] == wanted["anchor_id"]).select("vec_id", "label", "vector", "ranges")
    found = searched(rows, asking, False, negatives).select(
        "anchor_id", F.col("high").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return alike.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
