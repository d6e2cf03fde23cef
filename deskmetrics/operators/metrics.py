"""Ticket metrics: volumes, trends, team performance, SLA and resolution statistics.

Each function takes cleaned ticket rows and returns a small aggregate. Every
aggregate is a single ``groupBy().agg()`` with conditional aggregates, so the
input is scanned once and shuffled once, after map-side partial aggregation.
Results are unordered; sort them when presenting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.config import (
    DEFAULT_SLA_TARGET_PCT,
    FILTER_DIMENSIONS,
    UNKNOWN_PRIORITY_SLA_HOURS,
    STATUS_IN_PROGRESS,
    STATUS_OPEN,
    STATUS_RESOLVED,
)
from deskmetrics.functions.calendar import day_label, month_start, week_label, week_start
from deskmetrics.functions.numeric import plain_text, r2, share_pct
from deskmetrics.functions.sla import THRESHOLD, with_sla_threshold, within_sla
from deskmetrics.operators.cleaning import BASE_COLUMNS
from deskmetrics.operators.stats import EXACT, combine_one_row, most_frequent, value_statistics

HOURS = "resolution_time_hours"


def is_resolved() -> Column:
    return F.col("status") == F.lit(STATUS_RESOLVED)


def resolved_hours() -> Column:
    """Hours of resolved rows; NULL on other rows so aggregates ignore them."""
    return F.when(is_resolved(), F.col(HOURS))


# ---------------------------------------------------------------- volumes


def volume_by(tickets: DataFrame, dimension: str) -> DataFrame:
    """Rows and share of all rows per value of ``dimension``; NULL is its own group.

    The grand total is a window over the aggregated groups (one row per
    distinct value), never over the input rows.
    """
    counts = tickets.groupBy(dimension).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(dimension, "count", share_pct(F.col("count"), total).alias("percentage"))


def volume_by_category(tickets: DataFrame) -> DataFrame:
    return volume_by(tickets, "category")


def volume_by_priority(tickets: DataFrame) -> DataFrame:
    return volume_by(tickets, "priority")


def volume_by_status(tickets: DataFrame) -> DataFrame:
    return volume_by(tickets, "status")


# ---------------------------------------------------------------- trends

_PERIOD_START = {
    "D": lambda ts: F.to_date(ts),
    "W": week_start,
    "M": month_start,
}
_PERIOD_LABEL = {
    "D": day_label,
    "W": week_label,
    "M": lambda d: F.date_format(d, "yyyy-MM"),
}


def tickets_over_time(tickets: DataFrame, period: str = "D") -> DataFrame:
    """Tickets created per day (``D``), Monday-to-Sunday week (``W``) or month (``M``).

    Groups on the period's start date and formats the label after the
    aggregation. Rows without a creation time are left out; empty periods are
    absent.
    """
    if period not in _PERIOD_START:
        raise ValueError(f"period must be one of D, W, M, not {period!r}")
    start = _PERIOD_START[period](F.col("created_date"))
    counts = (
        tickets.where(F.col("created_date").isNotNull())
        .groupBy(start.alias("_start"))
        .agg(F.count(F.lit(1)).alias("ticket_count"))
    )
    return counts.select(_PERIOD_LABEL[period](F.col("_start")).alias("period"), "ticket_count")


def trend_daily(tickets: DataFrame) -> DataFrame:
    return tickets_over_time(tickets, "D")


def trend_weekly(tickets: DataFrame) -> DataFrame:
    return tickets_over_time(tickets, "W")


def trend_monthly(tickets: DataFrame) -> DataFrame:
    return tickets_over_time(tickets, "M")


# ---------------------------------------------------------------- performance


def performance_counts() -> dict[str, Column]:
    """What is counted of a group besides its hours."""
    return {"total_tickets": F.lit(True), "resolved_count": is_resolved()}


def performance_columns() -> list[Column]:
    """Final columns from ``performance_counts`` and the statistics of hours: rate NULL when nothing is resolved."""
    return [
        "total_tickets",
        "resolved_count",
        F.when(F.col("resolved_count") > 0, share_pct(F.col("resolved_count"), F.col("total_tickets"))).alias(
            "resolution_rate_pct"
        ),
        r2(F.col("_avg")).alias("avg_resolution_hours"),
        r2(F.col("_median")).alias("median_resolution_hours"),
    ]


def group_performance(tickets: DataFrame, keys: list[str], median: str = EXACT) -> DataFrame:
    """Tickets, resolved tickets, rate, and mean and median resolved hours per group."""
    agg = value_statistics(tickets, keys, resolved_hours(), performance_counts(), median)
    return agg.select(*keys, *performance_columns())


def team_performance(tickets: DataFrame, median: str = EXACT) -> DataFrame:
    return group_performance(tickets, ["assigned_team"], median)


def monthly_team_performance(tickets: DataFrame, median: str = EXACT) -> DataFrame:
    """Team performance per creation month (``yyyy-MM``; NULL month for undated rows)."""
    by_month = tickets.withColumn("period", F.date_format(F.col("created_date"), "yyyy-MM"))
    return group_performance(by_month, ["period", "assigned_team"], median)


# ---------------------------------------------------------------- SLA


def sla_compliance(tickets: DataFrame, policy=None, keys: list[str] | None = None, counted: str = "ticket_id") -> DataFrame:
    """Share of resolved rows within SLA per priority; resolved rows without hours breach.

    ``keys`` adds grouping columns in front of priority (technician, week);
    ``counted`` is what the total counts: the non-null values of a column, or all rows (``*``).
    """
    keys = list(keys or [])
    resolved = with_sla_threshold(tickets.where(is_resolved()), policy)
    agg = resolved.groupBy(*keys, "priority").agg(
        F.count(counted).alias("total_resolved"),
        F.count_if(within_sla(F.col(HOURS), F.col(THRESHOLD))).alias("within_sla"),
        F.max(THRESHOLD).alias(THRESHOLD),
    )
    return agg.select(
        *keys,
        "priority",
        "total_resolved",
        "within_sla",
        share_pct(F.col("within_sla"), F.col("total_resolved")).alias("sla_compliance_pct"),
        THRESHOLD,
    )


def weekly_sla_compliance(tickets: DataFrame, policy=None) -> DataFrame:
    """SLA compliance per priority and Monday-to-Sunday creation week."""
    weekly = tickets.withColumn("_week", week_start(F.col("created_date")))
    agg = sla_compliance(weekly, policy, keys=["_week"])
    return agg.select(week_label(F.col("_week")).alias("period"), *[c for c in agg.columns if c != "_week"])


def sla_vs_target(tickets: DataFrame, policy=None, target_pct: float = DEFAULT_SLA_TARGET_PCT) -> DataFrame:
    """SLA compliance per priority with the target share and whether it is met."""
    target = F.lit(float(target_pct))
    return sla_compliance(tickets, policy).select(
        "*",
        target.alias("target_pct"),
        (F.col("sla_compliance_pct") >= target).alias("meets_target"),
    )


def resolution_by_priority(tickets: DataFrame, policy=None, median: str = EXACT) -> DataFrame:
    """Hours statistics and share within SLA per priority, over resolved rows with hours."""
    rows = with_sla_threshold(tickets.where(is_resolved() & F.col(HOURS).isNotNull()), policy)
    within = within_sla(F.col(HOURS), F.col(THRESHOLD))
    agg = value_statistics(rows, ["priority"], F.col(HOURS), {"count": F.lit(True), "_within": within}, median, highs={"sla_threshold": F.col(THRESHOLD)})
    return agg.select(
        "priority",
        r2(F.col("_avg")).alias("avg_hours"),
        r2(F.col("_median")).alias("median_hours"),
        r2(F.col("_min")).alias("min_hours"),
        r2(F.col("_max")).alias("max_hours"),
        "count",
        "sla_threshold",
        share_pct(F.col("_within"), F.col("count")).alias("within_sla_pct"),
    )


# ---------------------------------------------------------------- summary

SUMMARY_COLUMNS = (
    "total_tickets",
    "resolved_tickets",
    "open_tickets",
    "in_progress_tickets",
    "resolution_rate_pct",
    "avg_resolution_hours",
    "median_resolution_hours",
    "date_range_start",
    "date_range_end",
    "top_category",
    "busiest_day",
)


def summary_stats(tickets: DataFrame, median: str = EXACT) -> DataFrame:
    """One row of headline metrics.

    Totals by status, resolution rate, mean and median resolved hours (0.0
    when nothing is resolved, NULL when resolved rows all lack hours), date
    range, most frequent category and weekday (ties to the alphabetically
    first, 'Unknown' when none), and 'N/A' texts for an empty input.
    """
    status = F.col("status")
    counts = {"_total": F.lit(True), "_resolved": is_resolved(), "_open": status == F.lit(STATUS_OPEN), "_in_progress": status == F.lit(STATUS_IN_PROGRESS)}
    created = F.col("created_date")
    main = value_statistics(tickets, [], resolved_hours(), counts, median, lows={"_first": created}, highs={"_last": created})
    modes = most_frequent(tickets, {"category": "_top_category", "created_weekday": "_busiest_day"})
    row = combine_one_row(main, modes)

    total, resolved = F.col("_total"), F.col("_resolved")

    def hours_stat(c: str) -> Column:
        return F.when(resolved == 0, F.lit(0.0)).when(F.col("_n") > 0, r2(F.col(c)))

    def mode(c: str) -> Column:
        return F.when(total == 0, F.lit("N/A")).otherwise(F.coalesce(F.col(c), F.lit("Unknown")))

    return row.select(
        total.alias("total_tickets"),
        resolved.alias("resolved_tickets"),
        F.col("_open").alias("open_tickets"),
        F.col("_in_progress").alias("in_progress_tickets"),
        F.coalesce(share_pct(resolved, total), F.lit(0.0)).alias("resolution_rate_pct"),
        hours_stat("_avg").alias("avg_resolution_hours"),
        hours_stat("_median").alias("median_resolution_hours"),
        F.coalesce(day_label(F.col("_first")), F.lit("N/A")).alias("date_range_start"),
        F.coalesce(day_label(F.col("_last")), F.lit("N/A")).alias("date_range_end"),
        mode("_top_category").alias("top_category"),
        mode("_busiest_day").alias("busiest_day"),
    )


def summary_long(summary: DataFrame) -> DataFrame:
    """The summary row as one labelled row per metric, in column order.

    Labels are field names with underscores as spaces and words capitalized;
    values are text (integers in digits, doubles in shortest round-trip form).
    """
    fields = summary.dtypes
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name.replace("_", " ").title()).alias("metric"),
            (plain_text(F.col(name)) if kind == "double" else F.col(name).cast("string")).alias("value"),
        )
        for i, (name, kind) in enumerate(fields)
    ]
    return summary.select(F.explode(F.array(*entries)).alias("m")).select("m.position", "m.metric", "m.value")


# ---------------------------------------------------------------- listings


def dimension_values(tickets: DataFrame, dimensions: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct non-null values of the filter dimensions, as (dimension, value) pairs."""
    dims = [d for d in (dimensions or FILTER_DIMENSIONS) if d in tickets.columns]
    stacked = tickets.select(*dims).unpivot([], dims, "dimension", "value")
    return stacked.where(F.col("value").isNotNull()).distinct()


def sla_breach_listing(tickets: DataFrame, policy=None) -> DataFrame:
    """Resolved rows outside their SLA (hours missing included), with hours over the threshold."""
    flagged = with_sla_threshold(tickets.where(is_resolved()), policy)
    breached = flagged.where(~within_sla(F.col(HOURS), F.col(THRESHOLD)))
    bound = F.coalesce(F.col(THRESHOLD), F.lit(UNKNOWN_PRIORITY_SLA_HOURS))
    return breached.select(
        *[c for c in BASE_COLUMNS if c in tickets.columns],
        THRESHOLD,
        (F.col(HOURS) - bound).alias("hours_over"),
    )


CUBE_COLUMNS = {"category": "by_category", "priority": "by_priority", "assigned_team": "by_team"}


def volume_cube(tickets: DataFrame, policy=None) -> DataFrame:
    """Tickets, resolved ones and those within SLA for every combination of category, priority and team.

    Every subset of the three columns gives its subtotals, down to the grand total. The
    ``by_`` columns tell a subtotal (false, the column is NULL) from tickets without a
    label. Rows are counted once per combination first, and only these counts are grouped
    by all eight subsets.
    """
    within = is_resolved() & within_sla(F.col(HOURS), F.col(THRESHOLD))
    counts = with_sla_threshold(tickets, policy).groupBy(*CUBE_COLUMNS).agg(
        F.count(F.lit(1)).alias("total_tickets"), F.count_if(is_resolved()).alias("resolved_count"), F.count_if(within).alias("within_sla")
    )
    totals = counts.cube(*CUBE_COLUMNS).agg(
        *((F.grouping(c) == 0).alias(by) for c, by in CUBE_COLUMNS.items()),
        *(F.sum(c).alias(c) for c in ("total_tickets", "resolved_count", "within_sla")),
    )
    return totals.where("total_tickets > 0").select(*CUBE_COLUMNS.values(), *CUBE_COLUMNS, "total_tickets", "resolved_count", "within_sla")
