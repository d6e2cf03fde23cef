"""Reading the stored ticket table from a relational database over JDBC."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.operators.filters import filter_source


def jdbc_read_options(
    options: Mapping[str, str],
    partitions: int | None = None,
    lower: dt.datetime | None = None,
    upper: dt.datetime | None = None,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Options of a JDBC read of the ticket table.

    ``options`` carries the connection (``url``, ``dbtable`` or ``query``,
    ``user``, ``password``, ``driver``). Date-time columns come back as
    ``timestamp_ntz`` so wall-clock values are never shifted by a zone. With
    ``partitions`` and both bounds, executors read ranges of ``created_date``
    in parallel instead of one connection reading the whole table.
    """
    out = {"preferTimestampNTZ": "true", "fetchsize": str(fetch_size), "pushDownPredicate": "true"}
    out.update({k: str(v) for k, v in options.items()})
    if partitions and lower is not None and upper is not None:
        out.update(
            {
                "partitionColumn": "created_date",
                "lowerBound": lower.isoformat(sep=" "),
                "upperBound": upper.isoformat(sep=" "),
                "numPartitions": str(int(partitions)),
            }
        )
    return out


def scan_jdbc(
    spark: SparkSession,
    options: Mapping[str, str],
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    status: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The stored tickets, raw, with optional creation bounds and exact status applied at the source.

    The bounds are cut to midnight (``created_date`` from ``start_date``
    00:00:00 to ``end_date`` 00:00:00) and the status compares the stored text
    exactly; Spark's JDBC source turns these filters into the database query's
    WHERE clause. With ``partitions`` and both dates, the read is split into
    that many creation-time ranges.
    """
    lower = upper = None
    if start_date is not None and end_date is not None:
        lower = dt.datetime.combine(dt.date.fromisoformat(str(start_date)), dt.time())
        upper = dt.datetime.combine(dt.date.fromisoformat(str(end_date)), dt.time())
    read = spark.read.format("jdbc").options(**jdbc_read_options(options, partitions, lower, upper)).load()
    return filter_source(read, start_date, end_date, status)
