"""Streaming jobs run over the table folder: the export and login tables are read
as file streams, processed to the end (available-now trigger) and the final
results read back. Outputs and progress go under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.plans.ticket_reports import sla_policy, stored_tickets
from deskmetrics.plans.user_jobs import app_users
from deskmetrics.session import fresh_path
from deskmetrics.sources.tables import read_header_map, read_table, table_path
from deskmetrics.streaming import jobs as streams


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table as a stream of its part files, or of its one file."""
    table, path = read_table(spark, tables_dir, name), table_path(tables_dir, name)
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return streams.file_stream(spark, tables_dir, table.schema, glob=f"{name}.parquet")
    return streams.file_stream(spark, path, table.schema)


def stream_daily_volume(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily ticket counts kept up to date from the export stream; the final table."""
    work = work_dir or fresh_path(spark, "stream_daily_volume")
    exports = _table_stream(spark, tables_dir, "ticket_exports")
    query = streams.start_daily_volume(exports, read_header_map(spark, tables_dir), f"{work}/result", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/result")


def stream_sla_compliance(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-priority SLA compliance kept up to date from the export stream; the final table."""
    work = work_dir or fresh_path(spark, "stream_sla_compliance")
    exports = _table_stream(spark, tables_dir, "ticket_exports")
    query = streams.start_sla_compliance(
        exports,
        read_header_map(spark, tables_dir),
        sla_policy(spark, tables_dir),
        f"{work}/result",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/result")


def stream_ticket_sync(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Tickets added to the stored table from the export stream; the final set."""
    work = work_dir or fresh_path(spark, "stream_ticket_sync")
    exports = _table_stream(spark, tables_dir, "ticket_exports")
    query = streams.start_ticket_sync(
        exports, read_header_map(spark, tables_dir), stored_tickets(spark, tables_dir), f"{work}/log", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return streams.added_tickets(spark, f"{work}/log")


def stream_login_sync(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The user table kept current from the login stream; the final table."""
    work = work_dir or fresh_path(spark, "stream_login_sync")
    logins = _table_stream(spark, tables_dir, "login_records")
    start_users = app_users(spark, tables_dir)
    query = streams.start_login_sync(logins, start_users, f"{work}/log", f"{work}/ids", f"{work}/checkpoint")
    query.awaitTermination()
    return streams.current_users(spark, start_users, f"{work}/log", f"{work}/ids")
