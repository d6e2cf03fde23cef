"""Open work: the backlog per day, and open tickets that are past their SLA."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.config import STATUS_CLOSED, STATUS_IN_PROGRESS, STATUS_OPEN, STATUS_RESOLVED, UNKNOWN_PRIORITY_SLA_HOURS
from deskmetrics.functions.calendar import day_label
from deskmetrics.functions.sla import THRESHOLD, with_sla_threshold
from deskmetrics.operators.filters import wall_clock


def ticket_backlog_daily(tickets: DataFrame) -> DataFrame:
    """Tickets open at the end of each day, from the first to the last creation date.

    A ticket adds one on the day it is created and takes one away on the day it is
    resolved. Resolved or closed tickets without a resolution date are left out. The
    running total is built over one row per day, never over tickets.
    """
    start, end = F.to_date("created_date"), F.to_date("resolved_date")
    unknown_end = F.coalesce(F.col("status").isin(STATUS_RESOLVED, STATUS_CLOSED), F.lit(False)) & end.isNull()
    never_open = unknown_end | F.coalesce(end <= start, F.lit(False))
    opened = F.struct(start.alias("day"), F.when(never_open, 0).otherwise(1).alias("change"), F.lit(True).alias("created"))
    closed = F.when(~never_open & end.isNotNull(), F.struct(end.alias("day"), F.lit(-1).alias("change"), F.lit(False).alias("created")))
    changes = tickets.where(F.col("created_date").isNotNull()).select(F.explode(F.array_compact(F.array(opened, closed))).alias("c"))
    by_day = changes.groupBy("c.day").agg(F.sum("c.change").alias("change"), F.max("c.created").alias("created"))
    in_order = Window.orderBy("day")
    last = F.max(F.when(F.col("created"), F.col("day"))).over(Window.partitionBy())
    totals = by_day.select("day", F.sum("change").over(in_order).alias("open_tickets"), F.lead("day").over(in_order).alias("next"), last.alias("last"))
    until = F.least(F.date_sub("next", 1), F.col("last"))
    days = totals.where(F.col("day") <= F.col("last")).select(F.explode(F.sequence("day", until)).alias("day"), "open_tickets")
    return days.select(day_label(F.col("day")).alias("period"), "open_tickets")


def overdue_open_tickets(tickets: DataFrame, policy=None, as_of: dt.datetime | None = None) -> DataFrame:
    """Open tickets that at ``as_of`` (by default the latest creation time) are past their SLA."""
    moment = as_of or tickets.agg(F.max("created_date")).first()[0]
    now = wall_clock(moment) if moment else F.lit(None).cast("timestamp_ntz")
    waiting = tickets.where(F.col("status").isin(STATUS_OPEN, STATUS_IN_PROGRESS) & (F.col("created_date") <= now))
    seconds = (now - F.col("created_date")).cast("interval second").cast("decimal(18,6)").cast("double")
    timed = with_sla_threshold(waiting.withColumn("open_hours", seconds / 3600), policy)
    late = timed.where(F.col("open_hours") > F.coalesce(F.col(THRESHOLD), F.lit(UNKNOWN_PRIORITY_SLA_HOURS)))
    return late.select(
        "ticket_id", "created_date", "category", "priority", "assigned_team", "assigned_technician", "status",
        "open_hours", THRESHOLD,
    )
