"""Approximate aggregates for very large feeds: distinct buyers per game and the high-value spend threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.segments import non_member_buyer_spend


def approx_unique_buyers(sales: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct fan count per game from HyperLogLog++ sketches (relative standard error ``rsd``).

    Sketches merge map-side, so a game of any size costs one small register array per task. Games whose estimate is
    below ``exact_below`` are recounted exactly, restricted to those games, so small games are always exact.
    """
    est = sales.groupBy("game_id").agg(F.approx_count_distinct("fan_id", rsd).alias("estimate"))
    small = est.where(F.col("estimate") < exact_below).select("game_id")
    exact = sales.join(small, "game_id", "left_semi").groupBy("game_id").agg(
        F.count_distinct("fan_id").alias("exact")
    )
    return est.join(exact, "game_id", "left").select(
        "game_id", F.coalesce("exact", "estimate").cast("long").alias("buyers_estimate")
    )


def approx_high_value_threshold(summary: DataFrame, q: float = 0.8, accuracy: int = 10_000) -> DataFrame:
    """Exact buyer count and an approximate ``q`` quantile of non-member buyer spend (rank error ~ 1/accuracy)."""
    spend = non_member_buyer_spend(summary)
    return spend.agg(
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.percentile_approx("total_spend", q, accuracy).cast("double").alias("threshold_estimate"),
    )
