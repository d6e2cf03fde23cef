"""Jobs over the landed vendor exports: cleaning steps, profiles and validation.

The exports arrive as all-string rows under the vendor's headers; every job
here reads ``ticket_exports`` and, where it renames headers, ``header_map``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators import cleaning, customers, quality, search, versions
from deskmetrics.session import fresh_path
from deskmetrics.sources.files import load_tickets as load_tickets_from
from deskmetrics.sources.tables import read_header_map, read_table, table_path


def raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_exports")


def cleaned_exports(spark: SparkSession, tables_dir: str, row_ids: bool = False) -> DataFrame:
    """Export rows cleaned into canonical ticket rows, one per input row.

    With ``row_ids`` each row is tagged at the scan, so the tie-breaking ids do
    not depend on a shuffle.
    """
    raw = raw_exports(spark, tables_dir)
    if row_ids:
        raw = quality.with_row_id(raw)
    return cleaning.clean_tickets(raw, read_header_map(spark, tables_dir))


def map_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows with vendor headers renamed by the header map."""
    return cleaning.map_fields(raw_exports(spark, tables_dir), read_header_map(spark, tables_dir))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation and close texts of each export row next to their parsed timestamps."""
    raw = raw_exports(spark, tables_dir).select(
        F.col("dispatch_no").alias("ticket_id"),
        F.col("dispatch_date").alias("created_text"),
        F.col("dispatch_date").alias("created_date"),
        F.col("close_date").alias("resolved_text"),
        F.col("close_date").alias("resolved_date"),
    )
    return cleaning.parse_dates(raw)


def coerce_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours text of each export row next to the number it coerces to."""
    raw = raw_exports(spark, tables_dir).select(
        F.col("dispatch_no").alias("ticket_id"),
        F.col("responsetime").alias("hours_text"),
        F.col("responsetime").alias("resolution_time_hours"),
    )
    return cleaning.coerce_hours(raw)


def clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row as a canonical ticket row."""
    return cleaned_exports(spark, tables_dir)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the columns of cleaned export rows that have any."""
    return quality.null_profile(cleaned_exports(spark, tables_dir))


def import_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five raw export rows in a repeatable order, with the total row count."""
    return quality.import_preview(raw_exports(spark, tables_dir))


def mapping_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header renames an import would apply, with NULL counts of the renamed columns."""
    return quality.mapping_preview(raw_exports(spark, tables_dir), read_header_map(spark, tables_dir))


def validate_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned export rows that break the ticket table's constraints, with reasons."""
    return quality.validate_tickets(cleaned_exports(spark, tables_dir, row_ids=True))


def export_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed export file: rows, rejects, reasons, unparseable dates and hours."""
    raw = quality.with_row_id(raw_exports(spark, tables_dir))
    return quality.export_quality_report(raw, read_header_map(spark, tables_dir))


def load_tickets(
    spark: SparkSession,
    tables_dir: str,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    status: str | None = None,
) -> DataFrame:
    """The exports loaded as a Parquet file source, cleaned, within creation bounds."""
    return load_tickets_from(
        spark,
        table_path(tables_dir, "ticket_exports"),
        start_date=start_date,
        end_date=end_date,
        status=status,
        header_map=read_header_map(spark, tables_dir),
    )


def company_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, resolution rate, mean hours and SLA share per customer company."""
    return versions.company_volume(cleaned_exports(spark, tables_dir), read_table(spark, tables_dir, "sla_policy"))


def export_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's versions across the export files, with the fields that changed."""
    return versions.version_history(cleaned_exports(spark, tables_dir))


def reopened_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets that an export shows open again after they were resolved or closed."""
    return versions.reopened_tickets(cleaned_exports(spark, tables_dir))


def repeat_problems(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Customers who reported the same problem again within ``days``."""
    return versions.repeat_problems(cleaned_exports(spark, tables_dir), days)


def tickets_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's state at the end of every month, from its export versions."""
    return versions.tickets_as_of(cleaned_exports(spark, tables_dir))


def search_problem_texts(spark: SparkSession, tables_dir: str, words: str = "vpn drops home office", k: int = 20) -> DataFrame:
    """The ``k`` tickets whose description matches ``words`` best."""
    return search.search_problem_texts(cleaned_exports(spark, tables_dir), words, k)


def distinct_customers(
    spark: SparkSession, tables_dir: str, lengths: tuple[int, ...] = (1, 7, 30, 365), summaries: str | None = None
) -> DataFrame:
    """Different customers over ranges of days, answered from daily summaries stored in the folder ``summaries``."""
    stored = summaries or fresh_path(spark, "customer_summaries")
    customers.customer_summaries(cleaned_exports(spark, tables_dir)).write.mode("overwrite").parquet(stored)
    return customers.distinct_customers(spark.read.parquet(stored), lengths)
