"""Distributed global ranking and exact quantiles.

A window without ``partitionBy`` sorts every row in one task. That is fine for dimension tables (games, campaigns,
sponsors) but not for fans or sales. :func:`global_rank` instead range-partitions on the full sort key (which must
end in a unique column, so the order is strict and the result deterministic), sorts each partition, freezes that
layout with a reliable checkpoint, and adds to each row's position inside its partition the number of rows in all
earlier partitions. Only one row per partition ever reaches a single task.

:func:`exact_quantile` works per group on a pre-aggregated histogram of values (a hot group shrinks to its distinct
values); :func:`ranked_quantile` picks the two neighbours of a quantile from globally ranked rows, for value sets
with too many distinct values for a histogram.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import checkpoint_dir

_PART = "__part"
_POS = "__pos"


def _as_columns(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "rank",
    total: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position ``name`` in the strict order ``order`` (and the row count as ``total``).

    ``order`` must identify rows uniquely (end it with the key); ties would otherwise be broken arbitrarily.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = _as_columns(order)
    frozen = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    tagged = frozen.withColumn(_PART, F.spark_partition_id()).withColumn(_POS, F.monotonically_increasing_id())
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"),
        F.sum("__size").over(Window.partitionBy()).alias("__total"),
    )
    # One row per partition: its size is bounded by the partition count, so the broadcast is safe.
    ranked = tagged.join(F.broadcast(offsets), _PART)
    within = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    ranked = ranked.withColumn(name, (F.col("__offset") + within + F.lit(1)).cast("long"))
    if total:
        ranked = ranked.withColumn(total, F.col("__total").cast("long"))
    return ranked.drop(_PART, _POS, "__offset", "__total")


def band_score(rank: Column, n: Column, bands: int = 5) -> Column:
    """Equal-width rank band: ``max(1, ceil(bands * (rank - 1) / (n - 1)))``; a single row scores 1."""
    num = F.lit(bands) * (rank - F.lit(1))
    den = n - F.lit(1)
    score = F.floor((num + den - F.lit(1)) / den)
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), score)).cast("long")


def ntile_from_rank(rank: Column, n: Column, k: int) -> Column:
    """NTILE(k) from a 1-based rank: bucket d holds ``n div k`` rows, plus one for ``d <= n mod k``."""
    base = F.floor(n / F.lit(k))
    extra = n - base * F.lit(k)
    big = base + F.lit(1)
    head = extra * big
    first = F.floor((rank - F.lit(1)) / big) + F.lit(1)
    rest = extra + F.floor((rank - F.lit(1) - head) / base) + F.lit(1)
    return F.when(rank <= head, first).otherwise(rest).cast("long")


def exact_quantile(df: DataFrame, value: str, q: float, by: Sequence[str] = (), name: str = "quantile") -> DataFrame:
    """Linearly interpolated quantile of ``value`` per group of ``by`` (one row per group with a value).

    The values are first reduced to a histogram of (group, value, count) with map-side partial aggregation, so a hot
    group shrinks to its distinct values; running counts over each group's histogram then locate the two neighbours
    of position ``q * (n - 1)`` (computed exactly as a fraction). A half-way point is the mean of the neighbours.
    Returns the ``by`` columns, ``n`` and ``name``.
    """
    num, den = _fraction(q)
    hist = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("__v")).agg(
        F.count(F.lit(1)).alias("__c")
    )
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    running = hist.select(
        *by, "__v",
        F.sum("__c").over(group.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__cum"),
        F.sum("__c").over(group).alias("n"),
    )
    scaled = (F.col("n") - F.lit(1)) * F.lit(num)
    lo = F.floor(scaled / F.lit(den))
    hi = F.ceil(scaled / F.lit(den))
    frac = (scaled - lo * F.lit(den)) / F.lit(float(den))
    picked = running.groupBy(*by, "n").agg(
        F.min(F.when(F.col("__cum") > lo, F.col("__v"))).alias("__vlo"),
        F.min(F.when(F.col("__cum") > hi, F.col("__v"))).alias("__vhi"),
        F.first(frac).alias("__frac"),
    )
    return picked.select(*by, F.col("n").cast("long").alias("n"), interpolate("__vlo", "__vhi", "__frac").alias(name))


def _fraction(q: float) -> tuple[int, int]:
    frac = Fraction(str(q)).limit_denominator(1_000_000)
    return frac.numerator, frac.denominator


def interpolate(lo: str, hi: str, frac: str) -> Column:
    """lo + (hi - lo) * frac, with the exact mean at one half and lo itself at zero."""
    f = F.col(frac)
    return (
        F.when(f == F.lit(0.0), F.col(lo))
        .when(f == F.lit(0.5), (F.col(lo) + F.col(hi)) / F.lit(2.0))
        .otherwise(F.col(lo) + (F.col(hi) - F.col(lo)) * f)
    )


def ranked_quantile(ranked: DataFrame, value: str, rank: str, n: str, q: float) -> DataFrame:
    """Interpolated quantile from rows already carrying a 1-based rank in ascending value order and the count.

    Used where values are too many distinct ones for a histogram (per-fan spend): only the two neighbour rows are
    selected, and the result is one row (null quantile for no rows).
    """
    num, den = _fraction(q)
    scaled = (F.col(n) - F.lit(1)) * F.lit(num)
    lo = F.floor(scaled / F.lit(den)) + F.lit(1)
    hi = F.ceil(scaled / F.lit(den)) + F.lit(1)
    frac = (scaled - (lo - F.lit(1)) * F.lit(den)) / F.lit(float(den))
    picks = ranked.where((F.col(rank) == lo) | (F.col(rank) == hi)).agg(
        F.max(F.when(F.col(rank) == lo, F.col(value).cast("double"))).alias("__vlo"),
        F.max(F.when(F.col(rank) == hi, F.col(value).cast("double"))).alias("__vhi"),
        F.max(frac).alias("__frac"),
    )
    return picks.select(interpolate("__vlo", "__vhi", "__frac").alias("quantile"))
