"""Technician metrics: performance, mix, SLA, daily volume and the drill-down row.

A technician can hold a few percent of all rows. Every aggregate here is
partial-aggregated on the map side, so a busy technician costs one partial
buffer per task, not a gathered group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskmetrics.config import DEFAULT_TOP_TECHNICIANS, STATUS_IN_PROGRESS, STATUS_OPEN
from deskmetrics.functions.numeric import r1, r2, share_pct
from deskmetrics.operators.metrics import (
    is_resolved,
    performance_counts,
    performance_columns,
    resolved_hours,
    sla_compliance,
)
from deskmetrics.operators.stats import EXACT, value_statistics

TECH = "assigned_technician"

PERFORMANCE_SCHEMA = T.StructType(
    [
        T.StructField(TECH, T.StringType()),
        T.StructField("assigned_team", T.StringType()),
        T.StructField("total_tickets", T.LongType()),
        T.StructField("resolved_count", T.LongType()),
        T.StructField("resolution_rate_pct", T.DoubleType()),
        T.StructField("avg_resolution_hours", T.DoubleType()),
        T.StructField("median_resolution_hours", T.DoubleType()),
    ]
)

SLA_SCHEMA = f"{TECH} string, priority string, total bigint, within_sla bigint, compliance_pct double"
DAILY_SCHEMA = f"{TECH} string, total_tickets bigint, active_days bigint, avg_daily_volume double"
DETAIL_SCHEMA = (
    "technician_name string, team string, total_tickets bigint, resolved bigint, in_progress bigint, "
    "open bigint, resolution_rate_pct double, avg_resolution_hours double, median_resolution_hours double, "
    "min_resolution_hours double, max_resolution_hours double, category_breakdown map<string,bigint>, "
    "priority_breakdown map<string,bigint>, "
    "sla_compliance map<string,struct<total:bigint,within_sla:bigint,compliance_pct:double>>, "
    "avg_daily_volume double"
)


def _empty(tickets: DataFrame, schema: T.StructType | str) -> DataFrame:
    return tickets.sparkSession.createDataFrame([], schema)


def newest_with_team():
    """What the current team is the greatest of: latest created_date, then ticket_id, then team; NULL without a team."""
    team = F.col("assigned_team")
    return F.when(team.isNotNull(), F.struct(F.col("created_date"), F.col("ticket_id"), team))


def technician_performance(tickets: DataFrame, median: str = EXACT) -> DataFrame:
    """Per technician: current team, tickets, resolved, rate, mean and median resolved hours.

    Independent of row order. An input without a technician column gives an
    empty frame with the full schema.
    """
    if TECH not in tickets.columns:
        return _empty(tickets, PERFORMANCE_SCHEMA)
    agg = value_statistics(tickets, [TECH], resolved_hours(), performance_counts(), median, highs={"_newest": newest_with_team()})
    return agg.select(TECH, "_newest.assigned_team", *performance_columns())


def technician_workload_speed(tickets: DataFrame, median: str = EXACT) -> DataFrame:
    """Volume against mean resolved hours, for technicians who have a mean."""
    perf = technician_performance(tickets, median)
    return perf.where(F.col("avg_resolution_hours").isNotNull()).select(
        TECH, "assigned_team", "total_tickets", "avg_resolution_hours"
    )


def top_technicians(tickets: DataFrame, k: int = DEFAULT_TOP_TECHNICIANS, median: str = EXACT) -> DataFrame:
    """The ``k`` named technicians with the most tickets, ties by name, with their rank.

    The limit is a top-k over the per-technician aggregate
    (``TakeOrderedAndProject``), not a sort of the input.
    """
    perf = technician_performance(tickets, median).where(F.col(TECH).isNotNull())
    top = perf.orderBy(F.col("total_tickets").desc(), F.col(TECH).asc()).limit(int(k))
    # The k rows are already in one partition after the top-k; number them there.
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("total_tickets").desc(), F.col(TECH).asc())),
    )
    return ranked.select("rank", *PERFORMANCE_SCHEMA.fieldNames())


def technician_mix(tickets: DataFrame) -> DataFrame:
    """Each technician's ticket counts by category and by priority, over all statuses."""
    if TECH not in tickets.columns:
        return _empty(
            tickets,
            T.StructType(
                [
                    T.StructField(TECH, T.StringType()),
                    T.StructField("dimension", T.StringType()),
                    T.StructField("value", T.StringType()),
                    T.StructField("ticket_count", T.LongType()),
                ]
            ),
        )
    stacked = tickets.select(TECH, "category", "priority").unpivot(
        [TECH], ["category", "priority"], "dimension", "value"
    )
    return stacked.groupBy(TECH, "dimension", "value").agg(F.count(F.lit(1)).alias("ticket_count"))


def technician_sla(tickets: DataFrame, policy=None) -> DataFrame:
    """Per technician and non-null priority: resolved rows, those within SLA, and the share.

    An input without a technician column gives an empty frame, here and in the daily volume.
    """
    if TECH not in tickets.columns:
        return _empty(tickets, SLA_SCHEMA)
    agg = sla_compliance(tickets.where(F.col("priority").isNotNull()), policy, keys=[TECH], counted="*")
    return agg.select(
        TECH,
        "priority",
        F.col("total_resolved").alias("total"),
        "within_sla",
        F.col("sla_compliance_pct").alias("compliance_pct"),
    )


def technician_daily_volume(tickets: DataFrame) -> DataFrame:
    """Tickets per active day: total rows over distinct creation dates (0.0 when none).

    Two plain aggregations (per technician and day, then per technician)
    instead of a distinct count, which would duplicate every row through an
    Expand before the shuffle.
    """
    if TECH not in tickets.columns:
        return _empty(tickets, DAILY_SCHEMA)
    per_day = tickets.groupBy(TECH, F.to_date("created_date").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_day.groupBy(TECH).agg(
        F.sum("_n").alias("total_tickets"),
        F.count("_day").alias("active_days"),
    )
    return agg.select(
        TECH,
        "total_tickets",
        "active_days",
        F.coalesce(r1(F.try_divide(F.col("total_tickets"), F.col("active_days"))), F.lit(0.0)).alias(
            "avg_daily_volume"
        ),
    )


def technician_detail(tickets: DataFrame, policy=None, name: str | None = None, median: str = EXACT) -> DataFrame:
    """One drill-down row per named technician.

    Status counts, rate (0.0 when nothing is resolved), hours statistics of
    resolved rows, category and priority mix as maps, SLA by priority as a map
    of structs, and tickets per active day. ``name`` restricts to one
    technician. Each part is an aggregate keyed by technician; the parts are
    joined on that key, one row per technician each.
    """
    if TECH not in tickets.columns:
        return _empty(tickets, DETAIL_SCHEMA)
    rows = tickets.where(F.col(TECH).isNotNull())
    if name is not None:
        rows = rows.where(F.col(TECH) == F.lit(name))
    status = F.col("status")
    counts = {"total_tickets": F.lit(True), "resolved": is_resolved(), "in_progress": status == F.lit(STATUS_IN_PROGRESS), "open": status == F.lit(STATUS_OPEN)}
    base = value_statistics(rows, [TECH], resolved_hours(), counts, median, highs={"_newest": newest_with_team()})

    mix = technician_mix(rows).where(F.col("value").isNotNull())

    def breakdown(dim: str):
        entry = F.when(F.col("dimension") == F.lit(dim), F.struct(F.col("value"), F.col("ticket_count")))
        return F.map_from_entries(F.collect_list(entry))

    maps = mix.groupBy(TECH).agg(
        breakdown("category").alias("category_breakdown"),
        breakdown("priority").alias("priority_breakdown"),
    )
    sla = technician_sla(rows, policy).groupBy(TECH).agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col("priority"),
                    F.struct(
                        F.col("total").alias("total"),
                        F.col("within_sla").alias("within_sla"),
                        F.col("compliance_pct").alias("compliance_pct"),
                    ),
                )
            )
        ).alias("sla_compliance")
    )
    days = technician_daily_volume(rows).select(TECH, F.col("avg_daily_volume"))
    joined = base.join(maps, TECH, "left").join(sla, TECH, "left").join(days, TECH, "left")
    empty_counts = F.create_map().cast("map<string,bigint>")
    empty_sla = F.create_map().cast("map<string,struct<total:bigint,within_sla:bigint,compliance_pct:double>>")
    return joined.select(
        F.col(TECH).alias("technician_name"),
        F.col("_newest.assigned_team").alias("team"),
        "total_tickets",
        "resolved",
        "in_progress",
        "open",
        F.coalesce(share_pct(F.col("resolved"), F.col("total_tickets")), F.lit(0.0)).alias("resolution_rate_pct"),
        r2(F.col("_avg")).alias("avg_resolution_hours"),
        r2(F.col("_median")).alias("median_resolution_hours"),
        r2(F.col("_min")).alias("min_resolution_hours"),
        r2(F.col("_max")).alias("max_resolution_hours"),
        F.coalesce(F.col("category_breakdown"), empty_counts).alias("category_breakdown"),
        F.coalesce(F.col("priority_breakdown"), empty_counts).alias("priority_breakdown"),
        F.coalesce(F.col("sla_compliance"), empty_sla).alias("sla_compliance"),
        "avg_daily_volume",
    )


__all__ = [
    "technician_daily_volume",
    "technician_detail",
    "technician_mix",
    "technician_performance",
    "technician_sla",
    "technician_workload_speed",
    "top_technicians",
]
