"""Column expressions shared by the operators: text, parsing, rounding, calendar, SLA."""

from deskmetrics.functions.calendar import (
    day_label,
    iso_week,
    month_label,
    month_start,
    week_label,
    week_start,
    weekday_name,
)
from deskmetrics.functions.numeric import r1, r2, round_half_even, share_pct
from deskmetrics.functions.parsing import finite_or_null
from deskmetrics.functions.sla import policy_frame, threshold_expr, with_sla_threshold, within_sla
from deskmetrics.functions.text import blank_to_null, strip_ws

__all__ = [
    "blank_to_null",
    "day_label",
    "finite_or_null",
    "iso_week",
    "month_label",
    "month_start",
    "policy_frame",
    "r1",
    "r2",
    "round_half_even",
    "share_pct",
    "strip_ws",
    "threshold_expr",
    "week_label",
    "week_start",
    "weekday_name",
    "with_sla_threshold",
    "within_sla",
]
