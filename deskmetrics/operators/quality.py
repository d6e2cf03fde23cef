"""Profiling and validation of ticket rows.

Whole-table profiles are one aggregate pass that yields a single row; the
per-column or per-reason rows are unpacked from that row by a projection, so no
join and no second scan is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.config import COLUMN_MAX_LENGTHS, VENDOR_HEADER_MAP
from deskmetrics.functions.text import strip_ws
from deskmetrics.operators.cleaning import clean_tickets, mapped_names
from deskmetrics.session import checkpoint_base

# Validation reasons, in the order they are reported.
REASONS = (
    "missing_ticket_id",
    "duplicate_ticket_id",
    "missing_created_date",
    "missing_category",
    "missing_priority",
    "missing_team",
    "missing_status",
    "too_long",
)
ROW_ID = "_row_id"


def _ref(name: str) -> Column:
    """A column reference that takes ``name`` literally (dots, spaces and all)."""
    return F.col("`" + name.replace("`", "``") + "`")


def _unpack(one_row: DataFrame, entries: list[Column], alias: str = "e") -> DataFrame:
    return one_row.select(F.explode(F.array(*entries)).alias(alias)).select(f"{alias}.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Columns with at least one NULL and their NULL counts, from one aggregate pass."""
    counts = df.agg(*[F.count_if(_ref(c).isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_count")) for i, c in enumerate(df.columns)
    ]
    return _unpack(counts, entries).where(F.col("null_count") > 0)


def date_range(df: DataFrame) -> DataFrame:
    """Earliest and latest non-null ``created_date`` (both NULL when none)."""
    return df.agg(F.min("created_date").alias("date_range_start"), F.max("created_date").alias("date_range_end"))


def table_info(df: DataFrame) -> DataFrame:
    """One row per column (position, name, type, nullability) with the table's row count and date range."""
    stats = df.agg(
        F.count(F.lit(1)).alias("_total"),
        F.min("created_date").alias("_start"),
        F.max("created_date").alias("_end"),
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
            F.col("_total").alias("total_rows"),
            F.col("_start").alias("date_range_start"),
            F.col("_end").alias("date_range_end"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _unpack(stats, entries)


def import_preview(raw: DataFrame, leading: tuple[str, ...] = ("loaded_at", "source_file", "dispatch_no"), n: int = 5):
    """The first ``n`` raw rows in a repeatable order, numbered, with the total row count.

    The order is the ``leading`` columns, then the others in table order, all
    ascending with NULLs last. The first rows come from a top-n
    (``TakeOrderedAndProject``); the count is a separate aggregate. The two are
    stacked (at most n + 1 rows) and the count is spread across them there.
    """
    lead = [c for c in leading if c in raw.columns]
    order_cols = lead + [c for c in raw.columns if c not in lead]
    order = [_ref(c).asc_nulls_last() for c in order_cols]
    first = raw.orderBy(*order).limit(int(n)).withColumn("_total", F.lit(None).cast("long"))
    total = raw.agg(F.count(F.lit(1)).alias("_total"))
    stacked = first.unionByName(total, allowMissingColumns=True).withColumn("_is_total", F.col("_total").isNotNull())
    everything = Window.partitionBy()
    numbered = stacked.select(
        "*",
        F.max("_total").over(everything).alias("total_rows"),
        F.row_number().over(Window.orderBy(F.col("_is_total"), *order)).alias("row_number"),
    ).where(~F.col("_is_total"))
    return numbered.select("row_number", *raw.columns, "total_rows")


def mapping_preview(raw: DataFrame, header_map: Mapping[str, str] | None = None) -> DataFrame:
    """The renames an import would apply, with the NULL count of each renamed column."""
    mapping = VENDOR_HEADER_MAP if header_map is None else header_map
    mapped_names(raw.columns, mapping)
    renamed = [c for c in raw.columns if c in mapping]
    counts = raw.agg(*[F.count_if(_ref(c).isNull()).alias(f"_{i}") for i, c in enumerate(renamed)])
    entries = [
        F.struct(
            F.lit(c).alias("source_column"),
            F.lit(mapping[c]).alias("target_column"),
            F.col(f"_{i}").alias("null_count"),
        )
        for i, c in enumerate(renamed)
    ]
    if not entries:
        return raw.sparkSession.createDataFrame([], "source_column string, target_column string, null_count bigint")
    return _unpack(counts, entries)


# ---------------------------------------------------------------- validation


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def _too_long(df: DataFrame) -> Column:
    cond = F.lit(False)
    for c, limit in COLUMN_MAX_LENGTHS.items():
        if c in df.columns:
            cond = cond | F.coalesce(F.length(F.col(c)) > F.lit(limit), F.lit(False))
    return cond


def with_row_id(df: DataFrame) -> DataFrame:
    """Tag rows with an id that breaks ties between otherwise equal rows.

    Apply it right after the scan, before any shuffle: file splits are fixed,
    so a re-run task gives every row the same id again. Rows that already
    carry an id keep it.
    """
    if ROW_ID in df.columns:
        return df
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def with_fixed_row_id(df: DataFrame) -> DataFrame:
    """Rows tagged with an id wherever they come from; rows that already carry one keep it.

    After a shuffle rows can arrive in another order each time they are computed, so the
    tagged rows are written to the shared checkpoint folder and read from there.
    """
    if ROW_ID in df.columns:
        return df
    checkpoint_base(df.sparkSession)
    return with_row_id(df).checkpoint()


# What rows sharing a ticket id are compared by: load time, file, then the checked labels and
# dates, so that the reasons reported don't depend on row order. Long texts stay out of it.
KEPT_ORDER = ("loaded_at", "source_file", "assigned_team", "assigned_technician", "status", "created_date", "category", "priority")


def duplicate_flags(df: DataFrame) -> DataFrame:
    """Add ``_duplicate``: true on every row of a shared ticket_id except the kept one.

    The kept row has the greatest values of ``KEPT_ORDER``, then the greatest row id. Only the kept rows' ids are joined back. They are unique, so an
    id that many rows share makes no task larger than the others.
    """
    version = F.struct(*(c for c in KEPT_ORDER if c in df.columns), ROW_ID)
    keepers = df.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(F.max(version).alias("kept"))
    kept = keepers.select(F.col(f"kept.{ROW_ID}").alias("_kept"))
    flagged = df.join(kept, df[ROW_ID] == kept["_kept"], "left")
    return flagged.withColumn("_duplicate", F.col("ticket_id").isNotNull() & F.col("_kept").isNull()).drop("_kept")


def reasons_of(rows: DataFrame, duplicate: Column) -> Column:
    """The ticket-table constraints that a row breaks, in report order."""
    checks = {
        "missing_ticket_id": _blank("ticket_id"),
        "duplicate_ticket_id": duplicate,
        "missing_created_date": F.col("created_date").isNull(),
        "missing_category": _blank("category"),
        "missing_priority": _blank("priority"),
        "missing_team": _blank("assigned_team"),
        "missing_status": _blank("status"),
        "too_long": _too_long(rows),
    }
    return F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS]))


def with_reasons(cleaned: DataFrame) -> DataFrame:
    """Add ``reasons`` to cleaned rows that ``with_row_id`` has tagged."""
    flagged = duplicate_flags(cleaned)
    return flagged.withColumn("reasons", reasons_of(cleaned, F.col("_duplicate"))).drop("_duplicate")


def clean_with_texts(raw: DataFrame, header_map: Mapping[str, str] | None = None) -> DataFrame:
    """Clean export rows, keeping the raw date and hours texts for quality counts."""
    mapping = VENDOR_HEADER_MAP if header_map is None else header_map
    inverse = {v: k for k, v in mapping.items()}
    texts = {
        "_created_text": inverse.get("created_date"),
        "_resolved_text": inverse.get("resolved_date"),
        "_hours_text": inverse.get("resolution_time_hours"),
    }
    kept = {k: _ref(v).cast("string") if v in raw.columns else F.lit(None).cast("string") for k, v in texts.items()}
    return clean_tickets(raw.withColumns(kept), mapping)


def validate_tickets(cleaned: DataFrame) -> DataFrame:
    """Every cleaned row that breaks a constraint, with all of its reasons."""
    checked = with_reasons(with_fixed_row_id(cleaned))
    return checked.where(F.size("reasons") > 0).select("ticket_id", "source_file", "loaded_at", "reasons")


def _unparsed(text: str, value: Column) -> Column:
    return F.coalesce((strip_ws(F.col(text)) != F.lit("")) & value.isNull(), F.lit(False))


def export_quality_report(raw: DataFrame, header_map: Mapping[str, str] | None = None) -> DataFrame:
    """Per landed export file: rows, rejected rows, each reason, unparseable dates and hours."""
    cleaned = with_row_id(clean_with_texts(raw, header_map))
    checked = with_reasons(cleaned)
    bad_dates = _unparsed("_created_text", F.col("created_date")) | _unparsed(
        "_resolved_text", F.col("resolved_date")
    )
    bad_hours = _unparsed("_hours_text", F.col("resolution_time_hours"))
    return checked.groupBy("source_file").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.size("reasons") > 0).alias("rejected_rows"),
        *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in REASONS],
        F.count_if(bad_dates).alias("unparsed_dates"),
        F.count_if(bad_hours).alias("unparsed_hours"),
    )
