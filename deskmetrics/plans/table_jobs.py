"""Jobs that write tables: loads, reloads with rejects, report bundles and CSV exports.

Outputs go to the given folder or, when none is given, to a new folder under
the shared checkpoint folder of the session. Every job returns a small
DataFrame describing what it wrote, read back from what was written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators import cleaning, daily_metrics, metrics, quality, sync, versions
from deskmetrics.operators.cleaning import STORED_COLUMNS
from deskmetrics.plans.export_reports import cleaned_exports, raw_exports
from deskmetrics.plans.ticket_reports import DEFAULT_END, DEFAULT_START, cleaned_tickets, dashboard_rows, sla_policy
from deskmetrics.session import checkpoint_base, fresh_path
from deskmetrics.sources.sinks import read_csv_text, read_table_target, write_csv, write_table
from deskmetrics.sources.tables import read_header_map, read_table


def write_tickets_to(spark: SparkSession, tickets: DataFrame, target: str, mode: str = "append") -> DataFrame:
    """Write cleaned ticket rows; one row with rows written and the target's rows afterwards."""
    written = write_table(tickets, target, mode)
    after = read_table_target(spark, target)
    return after.agg(F.lit(written).cast("long").alias("rows_written"), F.count(F.lit(1)).alias("target_rows"))


def write_tickets(spark: SparkSession, tables_dir: str, target: str | None = None, mode: str = "replace") -> DataFrame:
    """Write the cleaned stored tickets to a table or folder in append, replace or fail mode."""
    return write_tickets_to(spark, cleaned_tickets(spark, tables_dir), target or fresh_path(spark, "tickets"), mode)


def import_tickets(spark: SparkSession, rows: DataFrame, target: str, mode: str = "append") -> DataFrame:
    """Write cleaned rows to the ticket table, then report its row count and date range."""
    written = write_table(rows, target, mode)
    after = read_table_target(spark, target)
    return after.agg(
        F.lit(written).cast("long").alias("rows_written"),
        F.count(F.lit(1)).alias("table_rows"),
        F.min("created_date").alias("date_range_start"),
        F.max("created_date").alias("date_range_end"),
    )


def import_ticket_exports(
    spark: SparkSession, tables_dir: str, target: str | None = None, mode: str = "replace"
) -> DataFrame:
    """Clean every export row and write it to the ticket table in the chosen mode."""
    return import_tickets(spark, cleaned_exports(spark, tables_dir), target or fresh_path(spark, "tickets"), mode)


def reload_with_rejects(spark: SparkSession, cleaned: DataFrame, target: str, rejects: str) -> DataFrame:
    """Overwrite the ticket table with rows that pass validation; write the others with reasons.

    The checked rows are cached (memory, spilling to disk) so that both outputs
    come from one validation pass. If ``cleaned`` was not tagged with ``quality.with_row_id``
    at its scan, the tagged rows are checkpointed first, as a shuffle can change their
    order. Returns the reject table.
    """
    checked = quality.with_reasons(quality.with_fixed_row_id(cleaned)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = checked.where(F.size("reasons") == 0).drop("reasons", quality.ROW_ID)
        bad = checked.where(F.size("reasons") > 0).select("ticket_id", "source_file", "loaded_at", "reasons")
        write_table(good, target, "replace")
        write_table(bad, rejects, "replace")
    finally:
        checked.unpersist()
    return read_table_target(spark, rejects)


def reload_tickets_with_rejects(
    spark: SparkSession, tables_dir: str, target: str | None = None, rejects: str | None = None
) -> DataFrame:
    """Replace the ticket table with the valid export rows; return the rejected rows."""
    return reload_with_rejects(
        spark,
        cleaned_exports(spark, tables_dir, row_ids=True),
        target or fresh_path(spark, "tickets"),
        rejects or fresh_path(spark, "ticket_rejects"),
    )


# Tables of a report bundle, in manifest order, with the report that fills each.
BUNDLE_TABLES = (
    "cleaned_rows",
    "by_category",
    "by_priority",
    "by_status",
    "resolution_by_priority",
    "trend_daily",
    "trend_weekly",
    "team_performance",
    "sla_compliance",
    "summary",
)


def report_bundle(spark: SparkSession, cleaned: DataFrame, policy, out_dir: str, parallelism: int = 4) -> DataFrame:
    """Write the cleaned rows and the nine standard reports as tables under ``out_dir``.

    The cleaned rows are written first and the reports read them back from
    there: the cleaning runs once, the lineage is cut at a durable table, and
    each report scans only the columns it needs. The nine report writes are
    independent jobs and run concurrently. Rerunning replaces every table.
    Returns the manifest: one row per table with the rows written.
    """
    base_path = f"{out_dir.rstrip('/')}/cleaned_rows"
    counts = {"cleaned_rows": write_table(cleaned, base_path, "replace")}
    base = spark.read.parquet(base_path)
    reports = {
        "by_category": metrics.volume_by_category(base),
        "by_priority": metrics.volume_by_priority(base),
        "by_status": metrics.volume_by_status(base),
        "resolution_by_priority": metrics.resolution_by_priority(base, policy),
        "trend_daily": metrics.trend_daily(base),
        "trend_weekly": metrics.trend_weekly(base),
        "team_performance": metrics.team_performance(base),
        "sla_compliance": metrics.sla_compliance(base, policy),
        "summary": metrics.summary_stats(base),
    }
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {
            name: pool.submit(write_table, df, f"{out_dir.rstrip('/')}/{name}", "replace")
            for name, df in reports.items()
        }
        counts.update({name: f.result() for name, f in futures.items()})
    rows = [(name, counts[name]) for name in BUNDLE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def ticket_report_bundle(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the vendor exports and write the report bundle; returns the manifest."""
    cleaned = cleaning.clean_tickets(raw_exports(spark, tables_dir), read_header_map(spark, tables_dir))
    return report_bundle(spark, cleaned, sla_policy(spark, tables_dir), out_dir or fresh_path(spark, "report_bundle"))


def export_csv(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Write ticket rows as CSV with a header and return the files read back as text."""
    write_csv(rows, out_dir, "replace")
    return read_csv_text(spark, out_dir, rows.columns)


def export_filtered_csv(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    start_date: dt.date | str = DEFAULT_START,
    end_date: dt.date | str = DEFAULT_END,
    **lists: Iterable[str] | None,
) -> DataFrame:
    """Export the dashboard's filtered, cleaned ticket rows as UTF-8 CSV."""
    rows = dashboard_rows(spark, tables_dir, start_date, end_date, **lists).select(*STORED_COLUMNS)
    return export_csv(spark, rows, out_dir or fresh_path(spark, "ticket_csv"))


def append_recent_tickets(
    spark: SparkSession, cleaned: DataFrame, target: str, as_of: dt.datetime, days: int = 7
) -> DataFrame:
    """Append to the stored ticket table the recent export tickets it lacks; return them.

    The batch is first written to its own folder under the shared checkpoint
    folder, then appended from there, so the target is never read while it is
    written and the returned rows stay fixed after the append. A rerun with
    the same inputs finds every id present and appends nothing.
    """
    batch = sync.recent_missing_tickets(cleaned, read_table_target(spark, target), as_of, days)
    staging = fresh_path(spark, "ticket_sync_batch")
    write_table(batch, staging, "fail")
    appended = spark.read.parquet(staging)
    write_table(appended, target, "append")
    return appended


def refresh_tickets(spark: SparkSession, cleaned: DataFrame, stored: DataFrame, target: str, rejects: str) -> DataFrame:
    """Write the stored table anew with each ticket in its newest exported state; return it.

    Newest rows that break a constraint, and rows without an id, go to the reject
    table with their reasons and change nothing. ``target`` must not be where
    ``stored`` is read from. A second run on the result gives the same table.
    """
    newest = versions.newest_versions(cleaned, STORED_COLUMNS[1:], keep_unnamed=True)
    checked_path = fresh_path(spark, "newest_tickets")
    write_table(newest.withColumn("reasons", quality.reasons_of(newest, F.lit(False))), checked_path, "fail")
    checked = spark.read.parquet(checked_path)
    faulty = checked.where(F.size("reasons") > 0).select("ticket_id", "source_file", "loaded_at", "reasons")
    write_table(faulty, rejects, "replace")
    accepted = checked.where(F.size("reasons") == 0).select(*STORED_COLUMNS)
    untouched = stored.select(*STORED_COLUMNS).join(accepted.select("ticket_id"), "ticket_id", "left_anti")
    write_table(accepted.unionByName(untouched), target, "replace")
    return read_table_target(spark, target)


def refresh_stored_tickets(
    spark: SparkSession, tables_dir: str, target: str | None = None, rejects: str | None = None
) -> DataFrame:
    """The stored ticket table brought up to date from the exports, as a new table."""
    return refresh_tickets(
        spark,
        cleaned_exports(spark, tables_dir),
        read_table(spark, tables_dir, "desk_tickets"),
        target or fresh_path(spark, "tickets"),
        rejects or fresh_path(spark, "ticket_rejects"),
    )


DAILY_SCHEMA = "total_tickets bigint, resolved_count bigint, within_sla bigint, period string"


def refresh_daily_table(
    spark: SparkSession, cleaned: DataFrame, policy: DataFrame, target: str, since: dt.datetime | None = None
) -> DataFrame:
    """Bring the stored daily figures in folder ``target`` up to date with the exports; return them.

    Of days touched by rows loaded at ``since`` or later every figure is computed anew
    and the day's partition replaced; all other days stay as they are. A rerun gives the
    same table. Without ``since`` the table is written from all rows. A day that has lost
    its last ticket is stored with zeros and not returned.
    """
    checkpoint_base(spark)
    rows = cleaned.select("ticket_id", *versions.LOADED, *daily_metrics.CONTENT).checkpoint()
    days = None if since is None else daily_metrics.touched_days(rows, since).checkpoint()
    figures = daily_metrics.daily_metrics(rows, policy, days)
    figures.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(target)
    stored = spark.read.schema(DAILY_SCHEMA).parquet(target).where("total_tickets > 0")
    return stored.select("period", "total_tickets", "resolved_count", "within_sla")
