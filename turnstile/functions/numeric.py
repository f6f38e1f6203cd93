"""Numeric column helpers: safe division and rounding rules.

Results round half away from zero with one formula for doubles, ``sign(x) * floor(|x| * 10^k + 0.5) / 10^k``,
so the same value comes out whatever engine evaluates the SQL equivalent. Money is summed as decimal and rounded
exactly (decimal rounding is already half away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(numerator: Column | str, denominator: Column | str) -> Column:
    """Double division that yields null for a zero or null denominator (never raises, never infinity)."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def round_half_up(value: Column | str, digits: int = 0) -> Column:
    """Round a double half away from zero to ``digits`` places; null stays null, -0.0 becomes 0.0."""
    x = col(value).cast("double")
    scale = F.lit(10.0**digits)
    rounded = F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / scale
    return rounded + F.lit(0.0)


def round_money(value: Column | str, digits: int = 2) -> Column:
    """Round a decimal sum exactly (half away from zero) and return it as double."""
    return F.round(col(value), digits).cast("double")


def pct(numerator: Column | str, denominator: Column | str, digits: int) -> Column:
    """100 x numerator / denominator, rounded; null when the denominator is zero."""
    return round_half_up(F.lit(100.0) * div(numerator, denominator), digits)


def ceil_div(a: Column, b: Column) -> Column:
    """Integer ceiling of a / b for non-negative a and positive b."""
    return F.floor((a + b - F.lit(1)) / b).cast("long")


def exact_mean(value: Column | str, scale: int = 4) -> Column:
    """Mean of already-rounded values: summed exactly as decimals, divided once in double precision."""
    x = col(value)
    return F.try_divide(F.sum(x.cast(f"decimal(30,{scale})")).cast("double"), F.count(x).cast("double"))


def sql_round(expr: str, digits: int) -> str:
    """SQL text of the half-away-from-zero rounding used by :func:`round_half_up`, for reference queries."""
    scale = f"{10 ** digits}.0"
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale} + 0.0)"


def sql_div(numerator: str, denominator: str) -> str:
    """SQL text of a double division that is null for a zero denominator."""
    return f"(CAST({numerator} AS DOUBLE) / NULLIF(CAST({denominator} AS DOUBLE), 0))"


def scaled_units(value: Column | str, scale: int) -> Column:
    """A value with at most ``scale`` decimals as an exact integer count of 10^-scale units."""
    return F.round(col(value).cast("double") * F.lit(float(10**scale))).cast("long")


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """num / den (integers) rounded half away from zero to ``digits`` places, exactly, as double."""
    k = 10**digits
    scaled = F.abs(num) * F.lit(2 * k) + den
    q = F.floor(scaled / (den * F.lit(2))).cast("long")
    return (F.signum(num) * q / F.lit(float(k))) + F.lit(0.0)


def sql_round_ratio(num: str, den: str, digits: int) -> str:
    """SQL text of :func:`round_ratio` with integer arithmetic."""
    k = 10**digits
    return f"(sign({num}) * ((abs({num}) * {2 * k} + ({den})) // (2 * ({den}))) / {k}.0 + 0.0)"
