"""Row selection: source bounds, dashboard date range and dimension lists, newest-first order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import FILTER_DIMENSIONS
from deskmetrics.operators.cleaning import STORED_COLUMNS
from deskmetrics.operators.ordering import with_global_position


def wall_clock(moment: dt.datetime):
    """A ``timestamp_ntz`` literal of ``moment``'s wall-clock time, untouched by any time zone."""
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def _as_date(d: dt.date | str | None) -> dt.date | None:
    if d is None or isinstance(d, dt.date) and not isinstance(d, dt.datetime):
        return d
    if isinstance(d, dt.datetime):
        return d.date()
    return dt.date.fromisoformat(d)


def source_bounds(
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    status: str | None = None,
):
    """The predicate of ``filter_source``, or None when no parameter is given."""
    cond = None
    start, end = _as_date(start_date), _as_date(end_date)
    tests = []
    if start is not None:
        tests.append(F.col("created_date") >= wall_clock(dt.datetime.combine(start, dt.time())))
    if end is not None:
        tests.append(F.col("created_date") <= wall_clock(dt.datetime.combine(end, dt.time())))
    if status is not None:
        tests.append(F.col("status") == F.lit(status))
    for t in tests:
        cond = t if cond is None else cond & t
    return cond


def filter_source(
    df: DataFrame,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Bounds on ``created_date`` cut to midnight, and exact equality on the raw status.

    ``created_date <= end_date 00:00:00``, so tickets later on the end day are
    left out. The predicates compare the column with literals, so a Parquet or
    JDBC scan receives them as pushed filters.
    """
    cond = source_bounds(start_date, end_date, status)
    return df if cond is None else df.where(cond)


def filter_date_range(df: DataFrame, start_date: dt.date | str, end_date: dt.date | str) -> DataFrame:
    """Rows created on a calendar date from ``start_date`` to ``end_date``, both days whole.

    Written as a half-open timestamp range so the Parquet reader can skip row
    groups; NULL creation times drop out.
    """
    start, end = _as_date(start_date), _as_date(end_date)
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    ts = F.col("created_date")
    return df.where((ts >= wall_clock(lo)) & (ts < wall_clock(hi)))


def filter_dimensions(df: DataFrame, allowed: Mapping[str, Iterable[str] | None] | None = None, **lists) -> DataFrame:
    """Keep rows whose value in each supplied dimension is in that dimension's list.

    An absent (None) list sets no condition; an empty list keeps nothing; NULL
    matches no list. Matching is exact.
    """
    chosen = dict(allowed or {})
    chosen.update(lists)
    out = df
    for dim, values in chosen.items():
        if dim not in FILTER_DIMENSIONS:
            raise ValueError(f"unknown filter dimension {dim!r}")
        if values is None:
            continue
        values = list(values)
        out = out.where(F.col(dim).isin(values) if values else F.lit(False))
    return out


def newest_first(df: DataFrame) -> DataFrame:
    """All rows with their position when ordered newest first.

    Order: created_date descending (NULLs last), ticket_id, then the remaining
    columns ascending (NULLs first). The position comes from a global sort and
    per-partition offsets, not from gathering the rows in one task.
    """
    order = [F.col("created_date").desc_nulls_last(), F.col("ticket_id").asc_nulls_first()] + [
        F.col(f"`{c}`").asc_nulls_first() for c in df.columns if c not in ("created_date", "ticket_id")
    ]
    return with_global_position(df, order, "position").select(
        "position", *[c for c in STORED_COLUMNS if c in df.columns], *[c for c in df.columns if c not in STORED_COLUMNS]
    )


def where_computed(df: DataFrame, condition) -> DataFrame:
    """Filter on columns that costly expressions compute, keeping the test above them.

    Pushing a filter through a projection copies the projected expression into
    the filter, where a parse of text is evaluated again (and, below a
    repartition, on fewer tasks). The filter here also reads a partition-id
    column, which is nondeterministic, so the optimizer leaves it where it is.
    """
    marked = df.withColumn("_partition", F.spark_partition_id())
    return marked.where(condition & (F.col("_partition") >= 0)).drop("_partition")
