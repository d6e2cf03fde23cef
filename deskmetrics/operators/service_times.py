"""How long tickets take: in working hours, and with those still open taken into account."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.config import STATUS_CLOSED, STATUS_RESOLVED
from deskmetrics.functions.numeric import share_pct
from deskmetrics.functions.sla import THRESHOLD, with_sla_threshold, within_sla
from deskmetrics.operators.filters import wall_clock
from deskmetrics.operators.metrics import is_resolved

HOUR = 3_600_000_000
"""Microseconds of an hour."""


@dataclass(frozen=True)
class WorkingWeek:
    """Working days (0: Monday) and the hours at which each of them begins and ends."""

    days: tuple[int, ...] = (0, 1, 2, 3, 4)
    start: float = 8
    end: float = 18

    def __post_init__(self) -> None:
        if not 0 <= self.start < self.end <= 24 or not set(self.days) <= set(range(7)):
            raise ValueError("working hours must lie in one day, and days from 0 to 6")


def _clock(ts: Column) -> Column:
    """Microseconds since midnight."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds.cast("long") * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def working_time(ts: Column, week: WorkingWeek) -> Column:
    """Microseconds of working time from a fixed Monday up to ``ts``; two of them differ by the working time between."""
    day = F.datediff(F.to_date(ts), F.lit("1970-01-05").cast("date"))
    weekday = F.pmod(day, F.lit(7))
    length = round((week.end - week.start) * HOUR)
    days_before = [sum(d < i for d in set(week.days)) for i in range(7)]
    whole = F.floor(day / 7) * len(set(week.days)) + F.element_at(F.array(*map(F.lit, days_before)), weekday + 1)
    today = F.least(F.greatest(_clock(ts) - round(week.start * HOUR), F.lit(0).cast("long")), F.lit(length))
    return whole * length + F.when(weekday.isin(*week.days), today).otherwise(0)


def business_hours_sla(tickets: DataFrame, policy=None, week: WorkingWeek = WorkingWeek()) -> DataFrame:
    """SLA compliance per priority, with the time from creation to resolution in working hours.

    Nothing but the two times counts; a resolution that does not follow the creation takes
    no time, a missing one breaks the SLA. Working time is a difference of two running
    totals of the calendar, so long tickets cost no more than short ones.
    """
    start, end = F.col("created_date"), F.col("resolved_date")
    spent = F.when(end > start, working_time(end, week) - working_time(start, week)).when(end <= start, 0)
    timed = with_sla_threshold(tickets.where(is_resolved()).withColumn("_spent", spent.cast("long")), policy)
    within = within_sla(F.col("_spent") / HOUR, F.col(THRESHOLD))
    totals = timed.groupBy("priority").agg(
        F.count(F.lit(1)).alias("total_resolved"),
        F.count_if(within).alias("within_sla"),
        (F.sum(F.col("_spent").cast("decimal(20,0)")).cast("double") / F.count("_spent") / HOUR).alias("avg_working_hours"),
    )
    share = share_pct(F.col("within_sla"), F.col("total_resolved"))
    return totals.select("priority", "total_resolved", "within_sla", share.alias("sla_compliance_pct"), "avg_working_hours")


def _micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")


def resolution_curve(tickets: DataFrame) -> DataFrame:
    """Share of tickets still open after each number of hours, per priority (the Kaplan-Meier estimate).

    Open tickets count for as long as they have been watched, up to the latest time in the
    table, so the newest tickets don't make work look faster than it is. Rows are counted
    per priority and hour first; the running figures are built over these counts.
    """
    start, end = F.col("created_date"), F.col("resolved_date")
    last = tickets.agg(F.greatest(F.max(start), F.max(end))).first()[0]
    now = wall_clock(last) if last else F.lit(None).cast("timestamp_ntz")
    unknown_end = F.coalesce(F.col("status").isin(STATUS_RESOLVED, STATUS_CLOSED), F.lit(False)) & end.isNull()
    took = F.greatest(_micros_between(start, end), F.lit(0).cast("long"))
    watched = tickets.where(start.isNotNull() & ~unknown_end).select(
        "priority",
        end.isNotNull().alias("resolved"),
        F.when(end.isNotNull(), F.ceil(took / HOUR)).otherwise(F.floor(_micros_between(start, now) / HOUR)).cast("long").alias("hour"),
    )
    by_hour = watched.groupBy("priority", "hour").agg(F.count(F.lit(1)).alias("n"), F.count_if("resolved").alias("resolved_count"))
    later = Window.partitionBy("priority").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("priority").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_hour.withColumn("at_risk", F.sum("n").over(later)).where("resolved_count > 0")
    stays = F.product(1 - F.col("resolved_count") / F.col("at_risk")).over(so_far)
    return at_risk.select("priority", "hour", "at_risk", "resolved_count", stays.alias("open_share"))
