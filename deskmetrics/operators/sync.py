"""Incremental ticket sync: newest export version per id, appended only when missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.operators.cleaning import STORED_COLUMNS
from deskmetrics.operators.filters import wall_clock
from deskmetrics.operators.versions import VERSION_ORDER


def latest_versions(rows: DataFrame, columns: tuple[str, ...] = STORED_COLUMNS) -> DataFrame:
    """One row per ticket_id: the version with the latest loaded_at, then greater source_file.

    Remaining ties go to the greater content, so the choice never depends on
    row order. The choice is a ``max`` of a struct, combined on the map side:
    an id with many versions never gathers them in one task.
    """
    order = [c for c in VERSION_ORDER if c in rows.columns]
    payload = [c for c in columns if c not in order and c != "ticket_id"]
    newest = F.max(F.struct(*[F.col(c) for c in order + payload]))
    agg = rows.groupBy("ticket_id").agg(newest.alias("_v"))
    return agg.select("ticket_id", *[F.col("_v").getField(c).alias(c) for c in columns if c != "ticket_id"]).select(
        *columns
    )


def recent_missing_tickets(
    cleaned_exports: DataFrame, stored: DataFrame, as_of: dt.datetime, days: int = 7
) -> DataFrame:
    """Export tickets created since ``as_of - days`` whose id the stored table lacks.

    One row per id, the newest version, in the stored table's columns. Ids
    match exactly (case and spaces matter). The newest version is chosen
    before the anti-join, so a hot id is already one row when it is shuffled.
    """
    since = as_of - dt.timedelta(days=days)
    candidates = cleaned_exports.where(
        F.col("ticket_id").isNotNull() & (F.col("created_date") >= wall_clock(since))
    )
    newest = latest_versions(candidates)
    return newest.join(stored.select("ticket_id"), "ticket_id", "left_anti").select(*STORED_COLUMNS)
