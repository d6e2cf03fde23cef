"""SLA policy lookup and the within-SLA test."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.config import (
    DEFAULT_SLA_HOURS,
    UNKNOWN_PRIORITY_SLA_HOURS,
)

THRESHOLD = "sla_threshold_hours"


def policy_frame(spark: SparkSession, hours: Mapping[str, int] | None = None) -> DataFrame:
    """An SLA policy table ``(priority string, sla_hours int)`` from a mapping."""
    items = sorted((hours or DEFAULT_SLA_HOURS).items())
    return spark.createDataFrame(items, "priority string, sla_hours int")


def within_sla(hours: Column, threshold: Column) -> Column:
    """True when ``hours <= threshold``; 999 stands in for a NULL threshold.

    Never NULL: missing hours give false.
    """
    bound = F.coalesce(threshold, F.lit(UNKNOWN_PRIORITY_SLA_HOURS))
    return F.coalesce(hours <= bound, F.lit(False))


def with_sla_threshold(
    df: DataFrame,
    policy: DataFrame | Mapping[str, int] | None = None,
    priority_col: str = "priority",
    out_col: str = THRESHOLD,
) -> DataFrame:
    """Add the policy's hours for each row's priority (NULL for unknown priorities).

    A mapping becomes a literal map in the plan. A policy table is joined on
    priority, by the strategy that Spark picks from its size (one row per
    priority is assumed, as the policy table promises).
    """
    if policy is None or isinstance(policy, Mapping):
        return df.withColumn(out_col, threshold_expr(F.col(priority_col), dict(policy or DEFAULT_SLA_HOURS)))
    lookup = policy.select(F.col("priority").alias("_sla_priority"), F.col("sla_hours").cast("int").alias(out_col))
    return df.join(lookup, df[priority_col] == lookup["_sla_priority"], "left").drop("_sla_priority")


def threshold_expr(priority: Column, entries: Mapping[str, int]) -> Column:
    """Literal-map lookup of a priority's SLA hours as ``int``; NULL when absent."""
    if not entries:
        return F.lit(None).cast("int")
    kv = []
    for k, v in sorted(entries.items()):
        kv += [F.lit(k), F.lit(int(v))]
    return F.try_element_at(F.create_map(*kv), priority).cast("int")
