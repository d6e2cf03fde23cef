"""Turning raw ticket rows into canonical ticket rows.

Every step is a narrow projection: cleaning never shuffles, drops or
deduplicates rows, so it pipelines into whatever scan or aggregate follows it
inside one whole-stage-codegen stage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskmetrics.config import DEFAULT_PRIORITY, LABEL_COLUMNS, VENDOR_HEADER_MAP
from deskmetrics.functions.calendar import iso_week, month_label, weekday_name
from deskmetrics.functions import sql_text as sql
from deskmetrics.functions.parsing import finite_or_null
from deskmetrics.functions.sla import THRESHOLD, with_sla_threshold, within_sla

# Columns of the stored ticket table, in table order.
STORED_COLUMNS = (
    "ticket_id",
    "created_date",
    "resolved_date",
    "category",
    "priority",
    "assigned_team",
    "assigned_technician",
    "status",
    "resolution_time_hours",
    "created_week",
    "created_month",
    "created_weekday",
)
# The nine base columns of a ticket listing.
BASE_COLUMNS = STORED_COLUMNS[:9]
CALENDAR_COLUMNS = ("created_week", "created_month", "created_weekday")
DATE_COLUMNS = ("created_date", "resolved_date")

# Columns that cleaning adds as typed NULL columns when an input lacks them.
REQUIRED_COLUMNS: dict[str, T.DataType] = {
    "assigned_team": T.StringType(),
    "resolution_time_hours": T.DoubleType(),
    "resolved_date": T.TimestampNTZType(),
}


def _type_of(df: DataFrame, name: str) -> T.DataType | None:
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    return None


def mapped_names(columns: list[str], header_map: Mapping[str, str]) -> list[str]:
    """Column names after an exact, case-sensitive rename; fails on a name clash."""
    names = [header_map.get(c, c) for c in columns]
    seen: dict[str, str] = {}
    for old, new in zip(columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} would both be named {new!r}")
        seen[new] = old
    return names


def map_fields(df: DataFrame, header_map: Mapping[str, str] | None = None) -> DataFrame:
    """Rename vendor headers to canonical names; other columns pass through.

    Matching is exact (case matters). Names are computed on the driver and
    applied with ``toDF``, which neither quotes dots nor ignores case.
    """
    mapping = VENDOR_HEADER_MAP if header_map is None else header_map
    return df.toDF(*mapped_names(df.columns, mapping))


def add_required_columns(df: DataFrame) -> DataFrame:
    """Add team, hours and resolved date as typed NULL columns when absent."""
    missing = {c: F.lit(None).cast(t) for c, t in REQUIRED_COLUMNS.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def parse_dates(df: DataFrame, columns: tuple[str, ...] = DATE_COLUMNS) -> DataFrame:
    """Parse text date columns into ``timestamp_ntz``; typed columns are left alone.

    The stripped text and its digit groups are staged as columns of their own
    so that each is computed once per row; the optimizer keeps such costly,
    repeatedly used columns in separate projections instead of inlining them.
    """
    targets = [c for c in columns if isinstance(_type_of(df, c), T.StringType)]
    if not targets:
        return df

    def stripped(c: str) -> str:
        return f"__{c}_stripped"

    def digits(c: str) -> str:
        return f"__{c}_digits"

    staged = df.withColumns({stripped(c): F.expr(sql.strip_sql(sql.ident(c))) for c in targets})
    staged = staged.withColumns({digits(c): F.expr(sql.digits_sql(sql.ident(stripped(c)))) for c in targets})
    parsed = staged.withColumns(
        {c: F.expr(sql.timestamp_sql(sql.ident(stripped(c)), sql.ident(digits(c)))) for c in targets}
    )
    return parsed.drop(*[f(c) for c in targets for f in (stripped, digits)])


def normalize_labels(df: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """Trim and title-case the label columns present in ``df``."""
    changes = {c: F.expr(sql.label_sql(c)) for c in columns if isinstance(_type_of(df, c), T.StringType)}
    return df.withColumns(changes) if changes else df


def coerce_hours(df: DataFrame, column: str = "resolution_time_hours") -> DataFrame:
    """Make the hours column a finite double; text that is not a plain number becomes NULL."""
    dtype = _type_of(df, column)
    if dtype is None:
        return df
    if isinstance(dtype, T.NumericType):
        return df.withColumn(column, finite_or_null(F.col(column).cast("double")))
    staged = df.withColumn("__hours_stripped", F.expr(sql.strip_sql(f"CAST({sql.ident(column)} AS STRING)")))
    return staged.withColumn(column, F.expr(sql.decimal_sql("__hours_stripped"))).drop("__hours_stripped")


def default_priority(df: DataFrame, priority: str = DEFAULT_PRIORITY) -> DataFrame:
    """Give every ticket ``priority`` when the column is missing and ``ticket_id`` exists.

    An existing priority column, NULLs included, is left untouched.
    """
    if "priority" in df.columns or "ticket_id" not in df.columns:
        return df
    return df.withColumn("priority", F.lit(priority))


def calendar_columns(df: DataFrame) -> DataFrame:
    """(Re)compute ISO week, ``yyyy-MM`` month and weekday name from ``created_date``."""
    if "created_date" not in df.columns:
        return df
    ts = F.col("created_date")
    return df.withColumns(
        {
            "created_week": iso_week(ts),
            "created_month": month_label(ts),
            "created_weekday": weekday_name(ts),
        }
    )


def clean_tickets(df: DataFrame, header_map: Mapping[str, str] | None = None) -> DataFrame:
    """Canonical ticket rows from raw rows: rename, parse, normalize, coerce, default, calendar.

    Row count is kept and cleaning is idempotent: cleaned rows come back
    unchanged. A missing technician column stays missing.
    """
    out = map_fields(df, header_map)
    out = add_required_columns(out)
    out = parse_dates(out)
    out = normalize_labels(out)
    out = coerce_hours(out)
    out = default_priority(out)
    return calendar_columns(out)


def ticket_listing(tickets: DataFrame) -> DataFrame:
    """The nine base columns, or eight when there is no technician column."""
    return tickets.select(*[c for c in BASE_COLUMNS if c in tickets.columns])


def sla_flag(tickets: DataFrame, policy=None) -> DataFrame:
    """Per ticket: priority, hours, the policy threshold and whether hours are within it."""
    flagged = with_sla_threshold(tickets, policy)
    return flagged.select(
        "ticket_id",
        "priority",
        "resolution_time_hours",
        THRESHOLD,
        within_sla(F.col("resolution_time_hours"), F.col(THRESHOLD)).alias("within_sla"),
    )
