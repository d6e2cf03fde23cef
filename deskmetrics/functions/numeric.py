"""Rounding and percentages, matching half-to-even rounding of scaled doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """Round by scaling and taking the nearest integer, halves to even.

    ``rint(x * 10**d) / 10**d`` in double arithmetic; Spark's ``round`` and
    ``bround`` work on decimals and disagree with this on scaled ties.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def r1(c: Column) -> Column:
    """Round to one decimal (shares and daily volumes)."""
    return round_half_even(c, 1)


def r2(c: Column) -> Column:
    """Round to two decimals (hours)."""
    return round_half_even(c, 2)


def plain_text(c: Column) -> Column:
    """A double as the shortest decimal text that reads back as the same value, without an exponent."""
    text = c.cast("string")
    digits = F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", "")
    power = F.substring_index(text, "E", -1).try_cast("int")
    padded = F.rpad(digits, F.greatest(F.length(digits), power + 1), F.lit("0"))
    fraction = F.substr(padded, power + 2)
    large = F.concat(F.substr(padded, F.lit(1), power + 1), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), F.rtrim(digits, F.lit("0")))
    sign = F.when(c < 0, "-").otherwise("")
    return F.when(text.contains("E"), F.concat(sign, F.when(power >= 0, large).otherwise(small))).otherwise(text)


def share_pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in that order, rounded to one decimal; NULL when whole is 0."""
    return r1(F.try_divide(part, whole) * F.lit(100.0))
