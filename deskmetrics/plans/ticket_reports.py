"""Report jobs over the stored ticket table.

Each job takes a session and the folder holding the tables, reads
``desk_tickets`` (and ``sla_policy`` where SLA hours matter), cleans it and
returns the lazy result. Cleaning stored tickets means normalizing the labels
and recomputing the calendar columns: a projection with no shuffle of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.operators import backlog, cleaning, filters, metrics, quality, service_times, technicians
from deskmetrics.operators.stats import APPROX, EXACT
from deskmetrics.sources.tables import read_table

# Dashboard defaults used when a job is run without a date range: the first
# half of 2024.
DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2024, 6, 30)


def stored_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ticket table, raw."""
    return read_table(spark, tables_dir, "desk_tickets")


def cleaned_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ticket table, cleaned."""
    return cleaning.clean_tickets(stored_tickets(spark, tables_dir))


def sla_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sla_policy")


# ---------------------------------------------------------------- volumes and trends


def volume_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket count and share of all tickets per category."""
    return metrics.volume_by_category(cleaned_tickets(spark, tables_dir))


def volume_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket count and share of all tickets per priority."""
    return metrics.volume_by_priority(cleaned_tickets(spark, tables_dir))


def volume_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket count and share of all tickets per status."""
    return metrics.volume_by_status(cleaned_tickets(spark, tables_dir))


def trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets created per calendar day."""
    return metrics.trend_daily(stored_tickets(spark, tables_dir))


def trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets created per Monday-to-Sunday week."""
    return metrics.trend_weekly(stored_tickets(spark, tables_dir))


def trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets created per calendar month."""
    return metrics.trend_monthly(stored_tickets(spark, tables_dir))


# ---------------------------------------------------------------- performance and SLA


def team_performance(spark: SparkSession, tables_dir: str, median: str = EXACT) -> DataFrame:
    """Per team: tickets, resolved, rate, mean and median resolved hours."""
    return metrics.team_performance(cleaned_tickets(spark, tables_dir), median)


def team_performance_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``team_performance`` with a fixed-size quantile sketch for the median."""
    return team_performance(spark, tables_dir, APPROX)


def monthly_team_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team performance per creation month."""
    return metrics.monthly_team_performance(cleaned_tickets(spark, tables_dir))


def sla_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of resolved tickets within SLA per priority; missing hours breach."""
    return metrics.sla_compliance(cleaned_tickets(spark, tables_dir), sla_policy(spark, tables_dir))


def weekly_sla_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SLA compliance per priority and creation week."""
    return metrics.weekly_sla_compliance(cleaned_tickets(spark, tables_dir), sla_policy(spark, tables_dir))


def sla_vs_target(spark: SparkSession, tables_dir: str, target_pct: float = 85.0) -> DataFrame:
    """SLA compliance per priority against a target share."""
    return metrics.sla_vs_target(cleaned_tickets(spark, tables_dir), sla_policy(spark, tables_dir), target_pct)


def sla_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticket: threshold of its priority and whether its hours are within it."""
    return cleaning.sla_flag(cleaned_tickets(spark, tables_dir), sla_policy(spark, tables_dir))


def sla_breach_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved tickets that missed their SLA, with hours over the threshold."""
    return metrics.sla_breach_listing(cleaned_tickets(spark, tables_dir), sla_policy(spark, tables_dir))


def resolution_by_priority(spark: SparkSession, tables_dir: str, median: str = EXACT) -> DataFrame:
    """Resolution-hours statistics and share within SLA per priority."""
    return metrics.resolution_by_priority(cleaned_tickets(spark, tables_dir), sla_policy(spark, tables_dir), median)


def resolution_by_priority_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``resolution_by_priority`` with a fixed-size quantile sketch for the median."""
    return resolution_by_priority(spark, tables_dir, APPROX)


def summary_stats(spark: SparkSession, tables_dir: str, median: str = EXACT) -> DataFrame:
    """One row of headline metrics."""
    return metrics.summary_stats(cleaned_tickets(spark, tables_dir), median)


def summary_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``summary_stats`` with a fixed-size quantile sketch for the median."""
    return summary_stats(spark, tables_dir, APPROX)


def summary_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary metrics as one labelled row per metric."""
    return metrics.summary_long(summary_stats(spark, tables_dir))


# ---------------------------------------------------------------- technicians


def technician_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per technician: current team, tickets, resolved, rate, mean and median hours."""
    return technicians.technician_performance(cleaned_tickets(spark, tables_dir))


def technician_workload_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per technician with a mean: volume against mean resolved hours."""
    return technicians.technician_workload_speed(cleaned_tickets(spark, tables_dir))


def top_technicians(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The k technicians with the most tickets."""
    return technicians.top_technicians(cleaned_tickets(spark, tables_dir), k)


def technician_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each technician's ticket counts by category and by priority."""
    return technicians.technician_mix(cleaned_tickets(spark, tables_dir))


def technician_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per technician and priority: resolved, within SLA, share."""
    return technicians.technician_sla(cleaned_tickets(spark, tables_dir), sla_policy(spark, tables_dir))


def technician_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per technician: tickets per active day."""
    return technicians.technician_daily_volume(cleaned_tickets(spark, tables_dir))


def technician_detail(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Drill-down row per technician (or for one named technician)."""
    return technicians.technician_detail(cleaned_tickets(spark, tables_dir), sla_policy(spark, tables_dir), name)


# ---------------------------------------------------------------- cleaning views


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tickets' five labels, trimmed and title-cased."""
    out = cleaning.normalize_labels(stored_tickets(spark, tables_dir))
    return out.select("ticket_id", "category", "priority", "assigned_team", "assigned_technician", "status")


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tickets' calendar columns recomputed from the creation time."""
    out = cleaning.calendar_columns(stored_tickets(spark, tables_dir))
    return out.select("ticket_id", "created_date", "created_week", "created_month", "created_weekday")


def ticket_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tickets with the nine base columns."""
    return cleaning.ticket_listing(cleaned_tickets(spark, tables_dir))


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned values of the five filter dimensions."""
    return metrics.dimension_values(cleaned_tickets(spark, tables_dir))


# ---------------------------------------------------------------- filters


def filter_source(
    spark: SparkSession,
    tables_dir: str,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Stored rows by creation bounds cut to midnight and exact raw status, before cleaning."""
    return filters.filter_source(stored_tickets(spark, tables_dir), start_date, end_date, status)


def filter_date_range(
    spark: SparkSession,
    tables_dir: str,
    start_date: dt.date | str = DEFAULT_START,
    end_date: dt.date | str = DEFAULT_END,
) -> DataFrame:
    """Cleaned tickets created on or between two dates, both days whole."""
    return filters.filter_date_range(cleaned_tickets(spark, tables_dir), start_date, end_date)


def filter_dimensions(spark: SparkSession, tables_dir: str, **lists: Iterable[str] | None) -> DataFrame:
    """Cleaned tickets whose dimensions are in the given value lists; an absent list sets no condition."""
    return filters.filter_dimensions(cleaned_tickets(spark, tables_dir), lists)


def dashboard_rows(
    spark: SparkSession,
    tables_dir: str,
    start_date: dt.date | str = DEFAULT_START,
    end_date: dt.date | str = DEFAULT_END,
    **lists: Iterable[str] | None,
) -> DataFrame:
    """Cleaned tickets kept by the date range and then the dimension lists."""
    rows = filters.filter_date_range(cleaned_tickets(spark, tables_dir), start_date, end_date)
    return filters.filter_dimensions(rows, lists)


def dashboard_filtered_summary(
    spark: SparkSession,
    tables_dir: str,
    start_date: dt.date | str = DEFAULT_START,
    end_date: dt.date | str = DEFAULT_END,
    **lists: Iterable[str] | None,
) -> DataFrame:
    """Headline metrics of the tickets a dashboard view selects."""
    return metrics.summary_stats(dashboard_rows(spark, tables_dir, start_date, end_date, **lists))


def newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tickets newest first, with their position."""
    return filters.newest_first(stored_tickets(spark, tables_dir))


# ---------------------------------------------------------------- table facts


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest creation time of the stored tickets."""
    return quality.date_range(stored_tickets(spark, tables_dir))


def table_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, date range and column descriptions of the stored ticket table."""
    return quality.table_info(stored_tickets(spark, tables_dir))


# ---------------------------------------------------------------- open work


def ticket_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open tickets at the end of each calendar day."""
    return backlog.ticket_backlog_daily(cleaned_tickets(spark, tables_dir))


def overdue_open_tickets(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Tickets that are still open past their SLA."""
    return backlog.overdue_open_tickets(cleaned_tickets(spark, tables_dir), sla_policy(spark, tables_dir), as_of)


def business_hours_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SLA compliance per priority in working hours."""
    return service_times.business_hours_sla(cleaned_tickets(spark, tables_dir), sla_policy(spark, tables_dir))


def resolution_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tickets still open after each number of hours, per priority."""
    return service_times.resolution_curve(cleaned_tickets(spark, tables_dir))


def volume_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket counts for all combinations of category, priority and team, with subtotals."""
    return metrics.volume_cube(cleaned_tickets(spark, tables_dir), sla_policy(spark, tables_dir))
