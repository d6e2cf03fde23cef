"""Writers: write modes, round trips, rejects, report bundle, CSV export, incremental sync."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from deskmetrics.operators import metrics
from deskmetrics.operators.cleaning import STORED_COLUMNS
from deskmetrics.plans import export_reports, table_jobs, ticket_reports
from deskmetrics.plans import reference_sql as ref
from deskmetrics.plans.sql_jobs import sql_query
from deskmetrics.sources.sinks import read_table_target
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows


def test_write_tickets_modes(spark, sf001, scratch):
    target = f"{scratch}/tickets"
    cleaned = ticket_reports.cleaned_tickets(spark, sf001)
    n = cleaned.count()
    first = table_jobs.write_tickets(spark, sf001, target, "replace").first()
    assert (first.rows_written, first.target_rows) == (n, n)
    second = table_jobs.write_tickets(spark, sf001, target, "append").first()
    assert (second.rows_written, second.target_rows) == (n, 2 * n)
    with pytest.raises(AnalysisException):
        table_jobs.write_tickets(spark, sf001, target, "fail")
    back = read_table_target(spark, target)
    assert back.count() == 2 * n
    assert [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in cleaned.schema.fields]
    again = table_jobs.write_tickets(spark, sf001, target, "replace").first()
    assert again.target_rows == n
    assert_same_rows(spark_rows(read_table_target(spark, target)), spark_rows(cleaned), "round trip")


def test_fail_mode_acts_as_replace_on_new_target(spark, sf001, scratch):
    out = table_jobs.write_tickets(spark, sf001, f"{scratch}/new", "fail").first()
    assert out.rows_written == out.target_rows > 0


def test_import_ticket_exports_reports_table(spark, sf001, scratch):
    target = f"{scratch}/tickets"
    out = table_jobs.import_ticket_exports(spark, sf001, target, "replace").first()
    raw = export_reports.raw_exports(spark, sf001).count()
    assert out.rows_written == out.table_rows == raw
    con = duck_connection(sf001)
    lo, hi = con.sql(f"WITH {ref.CLEANED_EXPORTS} SELECT min(created_date), max(created_date) FROM cleaned").fetchall()[0]
    assert (out.date_range_start, out.date_range_end) == (lo, hi)
    assert_same_rows(spark_rows(read_table_target(spark, target)), duck_rows(con, ref.CLEAN_TICKETS), "import")


def test_reload_with_rejects_splits_rows_and_is_repeatable(spark, odd, scratch):
    target, rejects = f"{scratch}/tickets", f"{scratch}/rejects"
    rej = spark_rows(table_jobs.reload_tickets_with_rejects(spark, odd, target, rejects))
    kept = spark_rows(read_table_target(spark, target))
    assert len(kept) + len(rej) == export_reports.raw_exports(spark, odd).count()
    assert_same_rows(rej, duck_rows(duck_connection(odd), ref.VALIDATE_TICKETS), "rejects")
    rej2 = spark_rows(table_jobs.reload_tickets_with_rejects(spark, odd, target, rejects))
    assert rej2 == rej
    assert spark_rows(read_table_target(spark, target)) == kept


def test_report_bundle_tables_equal_reports(spark, sf001, scratch):
    out = f"{scratch}/bundle"
    manifest = {r.table_name: r.row_count for r in table_jobs.ticket_report_bundle(spark, sf001, out).collect()}
    assert list(manifest) == list(table_jobs.BUNDLE_TABLES)
    cleaned = export_reports.cleaned_exports(spark, sf001)
    policy = ticket_reports.sla_policy(spark, sf001)
    assert manifest["cleaned_rows"] == export_reports.raw_exports(spark, sf001).count()
    assert manifest["summary"] == 1
    expected = {
        "by_category": metrics.volume_by_category(cleaned),
        "by_status": metrics.volume_by_status(cleaned),
        "sla_compliance": metrics.sla_compliance(cleaned, policy),
        "trend_weekly": metrics.trend_weekly(cleaned),
        "summary": metrics.summary_stats(cleaned),
    }
    for name, df in expected.items():
        written = spark.read.parquet(f"{out}/{name}")
        assert written.count() == manifest[name]
        assert_same_rows(spark_rows(written), spark_rows(df), name)
    again = {r.table_name: r.row_count for r in table_jobs.ticket_report_bundle(spark, sf001, out).collect()}
    assert again == manifest


def test_export_filtered_csv_round_trips(spark, odd, scratch):
    out = f"{scratch}/csv"
    text = table_jobs.export_filtered_csv(spark, odd, out)
    kept = ticket_reports.dashboard_rows(spark, odd).select(*STORED_COLUMNS)
    assert text.columns == list(STORED_COLUMNS)
    assert all(t == "string" for _, t in text.dtypes)
    assert text.count() == kept.count()
    typed = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("nullValue", "\u0000").schema(kept.schema).csv(out)
    )
    assert_same_rows(spark_rows(typed), spark_rows(kept), "csv round trip")


def test_sql_query_binds_parameters(spark, sf001):
    out = sql_query(spark, sf001, "SELECT count(*) AS n FROM desk_tickets WHERE status = :s", {"s": "Resolved"})
    expected = ticket_reports.stored_tickets(spark, sf001).where(F.col("status") == "Resolved").count()
    assert out.first().n == expected


def test_create_tables_once(spark, sf001, scratch):
    from deskmetrics.sources.sinks import create_ticket_table, create_user_table

    tickets, users = f"{scratch}/tickets", f"{scratch}/users"
    assert create_ticket_table(spark, tickets) and create_user_table(spark, users)
    stored = ticket_reports.stored_tickets(spark, sf001)
    assert read_table_target(spark, tickets).schema.simpleString() == stored.schema.simpleString()
    assert read_table_target(spark, users).count() == 0
    table_jobs.write_tickets(spark, sf001, tickets, "append")
    assert not create_ticket_table(spark, tickets)
    assert read_table_target(spark, tickets).count() == stored.count()
