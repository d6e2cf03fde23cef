"""Fixed vocabularies and defaults of the help-desk domain.

Everything here is a plain value that callers may override by passing their
own table or argument; the operators never hard-code these elsewhere.
"""

from __future__ import annotations

# SLA hours per priority: a resolved ticket is within SLA when its resolution
# hours are at most this many hours (bounds inclusive).
DEFAULT_SLA_HOURS: dict[str, int] = {
    "Critical": 4,
    "High": 8,
    "Medium": 24,
    "Low": 48,
}

# Threshold used in the comparison for a priority that has no SLA entry; the
# reported threshold of such a priority stays NULL.
UNKNOWN_PRIORITY_SLA_HOURS = 999

# Header renames of the vendor's original export files (exact, case-sensitive
# match). "Priority" is not in the vendor's own list but its import guide tells
# users to add such a column, so it is mapped as well.
VENDOR_HEADER_MAP: dict[str, str] = {
    "Dispatch No.": "ticket_id",
    "Call No.": "call_number",
    "CSR": "assigned_team",
    "Techassigned": "assigned_technician",
    "Status": "status",
    "Date": "created_date",
    "Close Date": "resolved_date",
    "Company Name": "company_name",
    "Problemcode": "category",
    "Problem": "problem_type",
    "Problem Description": "description",
    "RESPONSETIME": "resolution_time_hours",
    "Priority": "priority",
}

# Status labels that carry meaning. "Closed" is a valid status but does not
# count as resolved.
STATUS_RESOLVED = "Resolved"
STATUS_CLOSED = "Closed"
STATUS_IN_PROGRESS = "In Progress"
STATUS_OPEN = "Open"

# Priority given to every ticket when the input has no priority column.
DEFAULT_PRIORITY = "Medium"

# The five label columns that cleaning trims and title-cases.
LABEL_COLUMNS = ("category", "priority", "assigned_team", "assigned_technician", "status")

# The five dimensions a dashboard user can filter on, in display order.
FILTER_DIMENSIONS = ("category", "priority", "assigned_team", "status", "assigned_technician")

# Cell values that a CSV reader treats as missing, as the common dataframe
# CSV readers do by default.
CSV_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Maximum text lengths of the stored ticket table's columns.
COLUMN_MAX_LENGTHS: dict[str, int] = {
    "ticket_id": 50,
    "priority": 50,
    "status": 50,
    "category": 100,
    "assigned_team": 100,
    "assigned_technician": 100,
    "created_month": 20,
    "created_weekday": 20,
}

# Role hierarchy of the application's users: each role and the roles it grants.
# Any other role, NULL included, grants "user" only.
ROLE_GRANTS: dict[str, tuple[str, ...]] = {
    "admin": ("admin", "analyst", "user"),
    "analyst": ("analyst", "user"),
    "user": ("user",),
}
DEFAULT_ROLE = "user"

# Domain of the placeholder e-mail address given to a login without e-mail.
PLACEHOLDER_EMAIL_DOMAIN = "unknown.auth0"

# Dashboard SLA target, in percent.
DEFAULT_SLA_TARGET_PCT = 85.0

# Number of technicians in the "top technicians" chart.
DEFAULT_TOP_TECHNICIANS = 15
