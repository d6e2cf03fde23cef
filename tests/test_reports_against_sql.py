"""Every stored-ticket report job equals its reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from deskmetrics.plans import reference_sql as ref
from deskmetrics.plans import ticket_reports as jobs
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows

CASES = {
    "volume_by_category": (jobs.volume_by_category, ref.VOLUME_BY_CATEGORY),
    "volume_by_priority": (jobs.volume_by_priority, ref.VOLUME_BY_PRIORITY),
    "volume_by_status": (jobs.volume_by_status, ref.VOLUME_BY_STATUS),
    "trend_daily": (jobs.trend_daily, ref.TREND_DAILY),
    "trend_weekly": (jobs.trend_weekly, ref.TREND_WEEKLY),
    "trend_monthly": (jobs.trend_monthly, ref.TREND_MONTHLY),
    "team_performance": (jobs.team_performance, ref.TEAM_PERFORMANCE),
    "monthly_team_performance": (jobs.monthly_team_performance, ref.MONTHLY_TEAM_PERFORMANCE),
    "sla_compliance": (jobs.sla_compliance, ref.SLA_COMPLIANCE),
    "weekly_sla_compliance": (jobs.weekly_sla_compliance, ref.WEEKLY_SLA_COMPLIANCE),
    "sla_vs_target": (jobs.sla_vs_target, ref.SLA_VS_TARGET),
    "resolution_by_priority": (jobs.resolution_by_priority, ref.RESOLUTION_BY_PRIORITY),
    "summary_stats": (jobs.summary_stats, ref.SUMMARY_STATS),
    "summary_long": (jobs.summary_long, ref.SUMMARY_LONG),
    "technician_performance": (jobs.technician_performance, ref.TECHNICIAN_PERFORMANCE),
    "technician_workload_speed": (jobs.technician_workload_speed, ref.TECHNICIAN_WORKLOAD_SPEED),
    "top_technicians": (jobs.top_technicians, ref.TOP_TECHNICIANS),
    "technician_mix": (jobs.technician_mix, ref.TECHNICIAN_MIX),
    "technician_sla": (jobs.technician_sla, ref.TECHNICIAN_SLA),
    "technician_daily_volume": (jobs.technician_daily_volume, ref.TECHNICIAN_DAILY_VOLUME),
    "sla_flag": (jobs.sla_flag, ref.SLA_FLAG),
    "sla_breach_listing": (jobs.sla_breach_listing, ref.SLA_BREACH_LISTING),
    "normalize_labels": (jobs.normalize_labels, ref.NORMALIZE_LABELS),
    "calendar_columns": (jobs.calendar_columns, ref.CALENDAR_COLUMNS),
    "ticket_listing": (jobs.ticket_listing, ref.TICKET_LISTING),
    "dimension_values": (jobs.dimension_values, ref.DIMENSION_VALUES),
    "filter_source": (jobs.filter_source, ref.FILTER_SOURCE),
    "filter_date_range": (jobs.filter_date_range, ref.FILTER_DATE_RANGE),
    "filter_dimensions": (jobs.filter_dimensions, ref.FILTER_DIMENSIONS),
    "dashboard_filtered_summary": (jobs.dashboard_filtered_summary, ref.DASHBOARD_FILTERED_SUMMARY),
    "newest_first": (jobs.newest_first, ref.NEWEST_FIRST),
    "date_range": (jobs.date_range, ref.DATE_RANGE),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    expected = duck_rows(duck_connection(tables_dir), sql)
    actual = spark_rows(job(spark, tables_dir))
    assert_same_rows(actual, expected, name)
