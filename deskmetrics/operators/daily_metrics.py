"""Daily ticket figures that can be brought up to date day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.calendar import day_label
from deskmetrics.functions.sla import THRESHOLD, with_sla_threshold, within_sla
from deskmetrics.operators.filters import wall_clock
from deskmetrics.operators.metrics import HOURS, is_resolved
from deskmetrics.operators.versions import has_id, newest_versions

CONTENT = ("created_date", "status", "priority", HOURS)


def _newest(exports: DataFrame) -> DataFrame:
    """The newest version of every ticket, with its creation day (``period``)."""
    return newest_versions(exports, CONTENT, keep_unnamed=True).withColumn("period", day_label(F.col("created_date")))


def daily_metrics(exports: DataFrame, policy=None, days: DataFrame | None = None) -> DataFrame:
    """Tickets, resolved ones and those within SLA per creation day; each ticket counts in its newest version.

    With ``days`` (column ``period``) only these days are computed, all of them, with 0
    where no ticket is left. Then only tickets with some version created on them are read.
    """
    if days is not None:
        here = exports.join(days, day_label(F.col("created_date")) == days["period"], "left_semi")
        named = exports.join(here.where(has_id()).select("ticket_id").distinct(), "ticket_id", "left_semi")
        exports = named.select(*exports.columns).unionByName(here.where(~has_id()))
    timed = with_sla_threshold(_newest(exports).where("period is not null"), policy)
    within = is_resolved() & within_sla(F.col(HOURS), F.col(THRESHOLD))
    figures = timed.groupBy("period").agg(
        F.count(F.lit(1)).alias("total_tickets"), F.count_if(is_resolved()).alias("resolved_count"), F.count_if(within).alias("within_sla")
    )
    if days is None:
        return figures
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return days.join(figures, "period", "left").select("period", *map(count, ("total_tickets", "resolved_count", "within_sla")))


def touched_days(exports: DataFrame, since: dt.datetime) -> DataFrame:
    """Days (``period``) whose figures rows loaded at ``since`` or later can change.

    These are the days on which their tickets were created, as known before and as known now.
    """
    new = exports.where(F.col("loaded_at") >= wall_clock(since))
    ids = new.where(has_id()).select("ticket_id").distinct()
    versions = exports.join(ids, "ticket_id", "left_semi")
    before = _newest(versions.where(F.col("loaded_at") < wall_clock(since)))
    after = _newest(versions).unionByName(_newest(new.where(~has_id())))
    return before.unionByName(after).where("period is not null").select("period").distinct()
