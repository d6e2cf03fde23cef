"""Ad-hoc SQL with named parameters over the ticket tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.sources.tables import read_table

# Tables a statement can name.
TICKET_TABLES = ("desk_tickets", "ticket_exports", "sla_policy", "header_map")

# Resolved tickets and their mean hours per status and priority since a date.
DEFAULT_STATEMENT = """
SELECT status, priority, count(*) AS tickets, avg(resolution_time_hours) AS avg_hours
FROM desk_tickets
WHERE created_date >= :since
GROUP BY status, priority
"""


def run_sql(spark: SparkSession, statement: str, params: Mapping[str, object] | None = None) -> DataFrame:
    """Run a statement with ``:name`` parameters bound as values, never spliced into the text."""
    return spark.sql(statement, args=dict(params or {}))


def register_ticket_tables(spark: SparkSession, tables_dir: str) -> None:
    """Expose the ticket tables of ``tables_dir`` as temporary views under their names."""
    for name in TICKET_TABLES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def sql_query(
    spark: SparkSession,
    tables_dir: str,
    statement: str = DEFAULT_STATEMENT,
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run an ad-hoc statement over the ticket tables of ``tables_dir``."""
    register_ticket_tables(spark, tables_dir)
    return run_sql(spark, statement, params if params is not None else {"since": dt.datetime(2024, 1, 1)})
