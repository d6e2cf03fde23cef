"""Different customers over any range of days, from one small summary per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.calendar import day_label
from deskmetrics.operators.cleaning import normalize_labels

SKETCH_BITS = 14
"""A summary has 2**14 counters of a byte: counts are off by 0.8 % on average, hardly ever by 5 %."""


def customer_summaries(exports: DataFrame) -> DataFrame:
    """For each ``day`` with tickets a ``summary`` of the companies that reported them; summaries can be merged."""
    named = normalize_labels(exports, ("company_name",)).where("company_name != '' and created_date is not null")
    return named.groupBy(F.to_date("created_date").alias("day")).agg(F.hll_sketch_agg("company_name", F.lit(SKETCH_BITS)).alias("summary"))


def _merged(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def distinct_customers(summaries: DataFrame, lengths: tuple[int, ...] = (1, 7, 30, 365)) -> DataFrame:
    """About how many different customers the ``days`` days up to each date had.

    Summaries are merged over 1, 2, 4 and more days. Two of these cover any range, as it
    does no harm if they overlap. There is one row per date, never per ticket.
    """
    if min(lengths) < 1:
        raise ValueError("ranges have at least one day")
    bounds = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    dates = bounds.select(F.explode(F.sequence("first", "last")).alias("day")).join(summaries, "day", "left")
    in_order = Window.orderBy("day")
    merged = dates.withColumnRenamed("summary", "over1")
    span = 1
    while 2 * span <= max(lengths):
        merged = merged.withColumn(f"over{2 * span}", _merged(F.col(f"over{span}"), F.lag(f"over{span}", span).over(in_order)))
        span *= 2
    counts = []
    for n in lengths:
        part = f"over{1 << (n.bit_length() - 1)}"
        rest = n - (1 << (n.bit_length() - 1))
        whole = _merged(F.col(part), F.lag(part, rest).over(in_order)) if rest else F.col(part)
        counts.append(F.struct(F.lit(n).alias("days"), F.coalesce(F.hll_sketch_estimate(whole), F.lit(0).cast("long")).alias("customers")))
    rows = merged.select("day", F.array(*counts).alias("counts")).select("day", F.explode("counts").alias("c"))
    return rows.select("c.days", day_label(F.col("day")).alias("period_end"), "c.customers")
