"""Reference SQL of the report jobs, written for DuckDB.

Each constant states, in plain SQL over the tables registered as views under
their own names, what the job of the same name returns. The test suite runs
both and compares them. The SQL is assembled from a few shared fragments
(cleaning of labels and calendar columns, rounding) so that each statement is
standalone.
"""

from __future__ import annotations

# ---------------------------------------------------------------- fragments

_WS = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _label(c: str) -> str:
    runs = f"regexp_extract_all({_strip(c)}, '([{_CASED}]+|[^{_CASED}]+)', 1)"
    fix = f"lambda x: CASE WHEN regexp_matches(x, '^[{_CASED}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END"
    return f"array_to_string(list_transform({runs}, {fix}), '')"


def _r1(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10)"


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def _pct(part: str, whole: str) -> str:
    return _r1(f"CAST({part} AS DOUBLE) / NULLIF({whole}, 0) * 100")


def _calendar(ts: str) -> str:
    return (
        f"CAST(weekofyear({ts}) AS INTEGER) AS created_week, "
        f"strftime({ts}, '%Y-%m') AS created_month, dayname({ts}) AS created_weekday"
    )


_LABELS = ("category", "priority", "assigned_team", "assigned_technician", "status")

CLEANED_DESK = f"""cleaned AS (
  SELECT ticket_id, created_date, resolved_date,
    {", ".join(f"{_label(c)} AS {c}" for c in _LABELS[:2])},
    {", ".join(f"{_label(c)} AS {c}" for c in _LABELS[2:])},
    CASE WHEN isfinite(resolution_time_hours) THEN resolution_time_hours END AS resolution_time_hours,
    {_calendar("created_date")}
  FROM desk_tickets
)"""

_RESOLVED = "status = 'Resolved'"
_WITHIN = "resolution_time_hours <= coalesce(sla_hours, 999)"
_STORED = (
    "ticket_id, created_date, resolved_date, category, priority, assigned_team, assigned_technician, "
    "status, resolution_time_hours, created_week, created_month, created_weekday"
)
_BASE = (
    "ticket_id, created_date, resolved_date, category, priority, assigned_team, assigned_technician, "
    "status, resolution_time_hours"
)


def _week_label(ts: str) -> str:
    monday = f"date_trunc('week', {ts})"
    return f"strftime({monday}, '%Y-%m-%d') || '/' || strftime({monday} + INTERVAL 6 DAY, '%Y-%m-%d')"


def _volume(dim: str) -> str:
    return f"""WITH {CLEANED_DESK}
SELECT {dim}, count(*) AS count, {_pct("count(*)", "sum(count(*)) OVER ()")} AS percentage
FROM cleaned GROUP BY {dim}"""


def _trend(label: str) -> str:
    return f"""SELECT {label} AS period, count(*) AS ticket_count
FROM desk_tickets WHERE created_date IS NOT NULL GROUP BY 1"""


def _performance(keys: str, source: str = "cleaned") -> str:
    resolved = f"count(*) FILTER (WHERE {_RESOLVED})"
    return f"""SELECT {keys}, count(*) AS total_tickets, {resolved} AS resolved_count,
  CASE WHEN {resolved} > 0 THEN {_pct(resolved, "count(*)")} END AS resolution_rate_pct,
  {_r2(f"avg(CAST(resolution_time_hours AS DECIMAL(18,6))) FILTER (WHERE {_RESOLVED})")} AS avg_resolution_hours,
  {_r2(f"median(resolution_time_hours) FILTER (WHERE {_RESOLVED})")} AS median_resolution_hours
FROM {source} GROUP BY {keys}"""


def _sla(keys: str, source: str = "cleaned") -> str:
    within = f"count(*) FILTER (WHERE {_WITHIN})"
    return f"""SELECT {keys}, count(ticket_id) AS total_resolved, {within} AS within_sla,
  {_pct(within, "count(ticket_id)")} AS sla_compliance_pct,
  CAST(max(sla_hours) AS INTEGER) AS sla_threshold_hours
FROM {source} c LEFT JOIN sla_policy p USING (priority)
WHERE c.{_RESOLVED} GROUP BY {keys}"""


def _summary(source: str) -> str:
    """CTEs ending in ``s``, the one-row summary of ``source``."""
    resolved = f"count(*) FILTER (WHERE {_RESOLVED})"
    return f"""m AS (
  SELECT count(*) AS total, {resolved} AS resolved,
    count(*) FILTER (WHERE status = 'Open') AS open_n,
    count(*) FILTER (WHERE status = 'In Progress') AS in_progress_n,
    count(resolution_time_hours) FILTER (WHERE {_RESOLVED}) AS n_hours,
    avg(CAST(resolution_time_hours AS DECIMAL(18,6))) FILTER (WHERE {_RESOLVED}) AS avg_h,
    median(resolution_time_hours) FILTER (WHERE {_RESOLVED}) AS median_h,
    min(created_date) AS first_d, max(created_date) AS last_d
  FROM {source}
),
top_cat AS (
  SELECT category AS v FROM {source} WHERE category IS NOT NULL
  GROUP BY category ORDER BY count(*) DESC, category LIMIT 1
),
top_day AS (
  SELECT created_weekday AS v FROM {source} WHERE created_weekday IS NOT NULL
  GROUP BY created_weekday ORDER BY count(*) DESC, created_weekday LIMIT 1
),
s AS (
SELECT total AS total_tickets, resolved AS resolved_tickets, open_n AS open_tickets,
  in_progress_n AS in_progress_tickets,
  coalesce({_pct("resolved", "total")}, 0.0) AS resolution_rate_pct,
  CASE WHEN resolved = 0 THEN 0.0 WHEN n_hours > 0 THEN {_r2("avg_h")} END AS avg_resolution_hours,
  CASE WHEN resolved = 0 THEN 0.0 WHEN n_hours > 0 THEN {_r2("median_h")} END AS median_resolution_hours,
  coalesce(strftime(first_d, '%Y-%m-%d'), 'N/A') AS date_range_start,
  coalesce(strftime(last_d, '%Y-%m-%d'), 'N/A') AS date_range_end,
  CASE WHEN total = 0 THEN 'N/A' ELSE coalesce((SELECT v FROM top_cat), 'Unknown') END AS top_category,
  CASE WHEN total = 0 THEN 'N/A' ELSE coalesce((SELECT v FROM top_day), 'Unknown') END AS busiest_day
FROM m
)"""


_TECH_TEAM = """team AS (
  SELECT assigned_technician, assigned_team FROM (
    SELECT assigned_technician, assigned_team, row_number() OVER (
      PARTITION BY assigned_technician
      ORDER BY created_date DESC NULLS LAST, ticket_id DESC NULLS LAST, assigned_team DESC) AS rn
    FROM cleaned WHERE assigned_team IS NOT NULL) WHERE rn = 1
)"""

_TECH_PERF = f"""{_TECH_TEAM},
perf AS ({_performance("assigned_technician")}),
tp AS (
  SELECT perf.assigned_technician, team.assigned_team, total_tickets, resolved_count, resolution_rate_pct,
    avg_resolution_hours, median_resolution_hours
  FROM perf LEFT JOIN team ON perf.assigned_technician IS NOT DISTINCT FROM team.assigned_technician
)"""

# Dashboard defaults of the report jobs: first half of 2024.
_RANGE = "created_date >= TIMESTAMP '2024-01-01' AND created_date < TIMESTAMP '2024-07-01'"

# ---------------------------------------------------------------- stored-ticket reports

VOLUME_BY_CATEGORY = _volume("category")
VOLUME_BY_PRIORITY = _volume("priority")
VOLUME_BY_STATUS = _volume("status")

TREND_DAILY = _trend("strftime(created_date, '%Y-%m-%d')")
TREND_WEEKLY = _trend(_week_label("created_date"))
TREND_MONTHLY = _trend("strftime(created_date, '%Y-%m')")

TEAM_PERFORMANCE = f"WITH {CLEANED_DESK}\n{_performance('assigned_team')}"

MONTHLY_TEAM_PERFORMANCE = f"""WITH {CLEANED_DESK},
monthly AS (SELECT *, strftime(created_date, '%Y-%m') AS period FROM cleaned)
{_performance("period, assigned_team", "monthly")}"""

SLA_COMPLIANCE = f"WITH {CLEANED_DESK}\n{_sla('priority')}"

WEEKLY_SLA_COMPLIANCE = f"""WITH {CLEANED_DESK},
weekly AS (SELECT *, {_week_label("created_date")} AS period FROM cleaned)
{_sla("period, priority", "weekly")}"""

SLA_VS_TARGET = f"""WITH {CLEANED_DESK}, s AS ({_sla("priority")})
SELECT *, 85.0 AS target_pct, sla_compliance_pct >= 85.0 AS meets_target FROM s"""

RESOLUTION_BY_PRIORITY = f"""WITH {CLEANED_DESK}
SELECT priority,
  {_r2("avg(CAST(resolution_time_hours AS DECIMAL(18,6)))")} AS avg_hours,
  {_r2("median(resolution_time_hours)")} AS median_hours,
  {_r2("min(resolution_time_hours)")} AS min_hours,
  {_r2("max(resolution_time_hours)")} AS max_hours,
  count(*) AS count,
  CAST(max(sla_hours) AS INTEGER) AS sla_threshold,
  {_pct(f"count(*) FILTER (WHERE {_WITHIN})", "count(*)")} AS within_sla_pct
FROM cleaned c LEFT JOIN sla_policy p USING (priority)
WHERE c.{_RESOLVED} AND resolution_time_hours IS NOT NULL
GROUP BY priority"""

SUMMARY_STATS = f"WITH {CLEANED_DESK},\n{_summary('cleaned')}\nSELECT * FROM s"

_SUMMARY_FIELDS = (
    "total_tickets", "resolved_tickets", "open_tickets", "in_progress_tickets", "resolution_rate_pct",
    "avg_resolution_hours", "median_resolution_hours", "date_range_start", "date_range_end",
    "top_category", "busiest_day",
)

SUMMARY_LONG = f"""WITH {CLEANED_DESK},
{_summary("cleaned")}
""" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f.replace('_', ' ').title()}' AS metric, CAST({f} AS VARCHAR) AS value FROM s"
    for i, f in enumerate(_SUMMARY_FIELDS)
)

TECHNICIAN_PERFORMANCE = f"WITH {CLEANED_DESK},\n{_TECH_PERF}\nSELECT * FROM tp"

TECHNICIAN_WORKLOAD_SPEED = f"""WITH {CLEANED_DESK},
{_TECH_PERF}
SELECT assigned_technician, assigned_team, total_tickets, avg_resolution_hours
FROM tp WHERE avg_resolution_hours IS NOT NULL"""

TOP_TECHNICIANS = f"""WITH {CLEANED_DESK},
{_TECH_PERF},
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY total_tickets DESC, assigned_technician) AS INTEGER) AS rank, *
  FROM tp WHERE assigned_technician IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 15"""

TECHNICIAN_MIX = f"""WITH {CLEANED_DESK}
SELECT assigned_technician, 'category' AS dimension, category AS value, count(*) AS ticket_count
FROM cleaned GROUP BY assigned_technician, category
UNION ALL
SELECT assigned_technician, 'priority' AS dimension, priority AS value, count(*) AS ticket_count
FROM cleaned GROUP BY assigned_technician, priority"""

TECHNICIAN_SLA = f"""WITH {CLEANED_DESK}, s AS ({_sla("assigned_technician, priority")})
SELECT assigned_technician, priority, total_resolved AS total, within_sla, sla_compliance_pct AS compliance_pct
FROM s WHERE priority IS NOT NULL"""

TECHNICIAN_DAILY_VOLUME = f"""WITH {CLEANED_DESK}
SELECT assigned_technician, count(*) AS total_tickets,
  count(DISTINCT CAST(created_date AS DATE)) AS active_days,
  coalesce({_r1("CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT CAST(created_date AS DATE)), 0)")}, 0.0)
    AS avg_daily_volume
FROM cleaned GROUP BY assigned_technician"""

SLA_FLAG = f"""WITH {CLEANED_DESK}
SELECT ticket_id, priority, resolution_time_hours, CAST(sla_hours AS INTEGER) AS sla_threshold_hours,
  coalesce({_WITHIN}, false) AS within_sla
FROM cleaned LEFT JOIN sla_policy p USING (priority)"""

SLA_BREACH_LISTING = f"""WITH {CLEANED_DESK}
SELECT {_BASE.replace("priority", "c.priority", 1)}, CAST(sla_hours AS INTEGER) AS sla_threshold_hours,
  resolution_time_hours - coalesce(sla_hours, 999) AS hours_over
FROM cleaned c LEFT JOIN sla_policy p ON c.priority = p.priority
WHERE c.{_RESOLVED} AND NOT coalesce({_WITHIN}, false)"""

NORMALIZE_LABELS = f"""SELECT ticket_id, {", ".join(f"{_label(c)} AS {c}" for c in _LABELS)} FROM desk_tickets"""

CALENDAR_COLUMNS = f"""SELECT ticket_id, created_date, {_calendar("created_date")} FROM desk_tickets"""

TICKET_LISTING = f"WITH {CLEANED_DESK}\nSELECT {_BASE} FROM cleaned"

DIMENSION_VALUES = f"""WITH {CLEANED_DESK}
SELECT DISTINCT dimension, value FROM (
  UNPIVOT (SELECT category, priority, assigned_team, status, assigned_technician FROM cleaned)
  ON category, priority, assigned_team, status, assigned_technician INTO NAME dimension VALUE value
) WHERE value IS NOT NULL"""

FILTER_SOURCE = f"""SELECT {_STORED} FROM desk_tickets"""

FILTER_DATE_RANGE = f"WITH {CLEANED_DESK}\nSELECT {_STORED} FROM cleaned WHERE {_RANGE}"

FILTER_DIMENSIONS = f"""WITH {CLEANED_DESK}
SELECT {_STORED} FROM cleaned"""

DASHBOARD_FILTERED_SUMMARY = f"""WITH {CLEANED_DESK},
kept AS (SELECT * FROM cleaned WHERE {_RANGE}),
{_summary("kept")}
SELECT * FROM s"""

NEWEST_FIRST = f"""SELECT row_number() OVER (ORDER BY created_date DESC NULLS LAST, ticket_id ASC NULLS FIRST,
  resolved_date ASC NULLS FIRST, category ASC NULLS FIRST, priority ASC NULLS FIRST,
  assigned_team ASC NULLS FIRST, assigned_technician ASC NULLS FIRST, status ASC NULLS FIRST,
  resolution_time_hours ASC NULLS FIRST, created_week ASC NULLS FIRST, created_month ASC NULLS FIRST,
  created_weekday ASC NULLS FIRST) AS position, {_STORED}
FROM desk_tickets"""

DATE_RANGE = "SELECT min(created_date) AS date_range_start, max(created_date) AS date_range_end FROM desk_tickets"

# ---------------------------------------------------------------- export reports


def _parse_ts(c: str) -> str:
    s = _strip(c)
    time = r"( \d{1,2}:\d{2}(:\d{2})?)?"
    forms = [
        (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
        (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
        (r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d"),
    ]
    cases = " ".join(
        f"WHEN regexp_full_match({s}, '{pat}{time}') THEN "
        f"try_strptime({s}, ['{fmt} %H:%M:%S', '{fmt} %H:%M', '{fmt}'])"
        for pat, fmt in forms
    )
    return f"CAST(CASE {cases} END AS TIMESTAMP)"


def _hours(c: str) -> str:
    s = _strip(c)
    value = f"TRY_CAST({s} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"AND isfinite({value}) THEN {value} END"
    )


_EXPORT_COLUMNS = (
    "ticket_id, call_number, assigned_team, assigned_technician, status, created_date, resolved_date, "
    "company_name, category, problem_type, description, resolution_time_hours, priority, source_file, loaded_at"
)

CLEANED_EXPORTS = f"""parsed AS (
  SELECT dispatch_no AS ticket_id, call_no AS call_number, {_label("csr")} AS assigned_team,
    {_label("techassigned")} AS assigned_technician, {_label("status")} AS status,
    {_parse_ts("dispatch_date")} AS created_date, {_parse_ts("close_date")} AS resolved_date,
    company_name, {_label("problemcode")} AS category, problem AS problem_type,
    problem_description AS description, {_hours("responsetime")} AS resolution_time_hours,
    {_label("priority")} AS priority, source_file, loaded_at,
    dispatch_date AS created_text, close_date AS resolved_text, responsetime AS hours_text
  FROM ticket_exports
),
cleaned AS (
  SELECT *, {_calendar("created_date")} FROM parsed
)"""

_CLEANED_COLUMNS = _EXPORT_COLUMNS + ", created_week, created_month, created_weekday"

MAP_FIELDS = """SELECT dispatch_no AS ticket_id, call_no AS call_number, csr AS assigned_team,
  techassigned AS assigned_technician, status, dispatch_date AS created_date, close_date AS resolved_date,
  company_name, problemcode AS category, problem AS problem_type, problem_description AS description,
  responsetime AS resolution_time_hours, priority, source_file, loaded_at
FROM ticket_exports"""

PARSE_DATES = f"""SELECT dispatch_no AS ticket_id, dispatch_date AS created_text,
  {_parse_ts("dispatch_date")} AS created_date, close_date AS resolved_text,
  {_parse_ts("close_date")} AS resolved_date
FROM ticket_exports"""

COERCE_HOURS = f"""SELECT dispatch_no AS ticket_id, responsetime AS hours_text,
  {_hours("responsetime")} AS resolution_time_hours
FROM ticket_exports"""

CLEAN_TICKETS = f"WITH {CLEANED_EXPORTS}\nSELECT {_CLEANED_COLUMNS} FROM cleaned"

NULL_PROFILE = f"""WITH {CLEANED_EXPORTS},
counts AS (SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _CLEANED_COLUMNS.split(", "))}
  FROM cleaned)
SELECT column_name, null_count FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0"""

_RAW_COLUMNS = (
    "dispatch_no", "call_no", "csr", "techassigned", "status", "dispatch_date", "close_date", "company_name",
    "problemcode", "problem", "problem_description", "responsetime", "priority", "source_file", "loaded_at",
)

MAPPING_PREVIEW = f"""WITH counts AS (
  SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _RAW_COLUMNS)} FROM ticket_exports
),
long AS (SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME source_column VALUE null_count))
SELECT h.source_column, h.target_column, l.null_count
FROM long l JOIN header_map h ON h.source_column = l.source_column"""

_PREVIEW_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in ("loaded_at", "source_file", "dispatch_no")
    + tuple(c for c in _RAW_COLUMNS if c not in ("loaded_at", "source_file", "dispatch_no"))
)

IMPORT_PREVIEW = f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_PREVIEW_ORDER}) AS INTEGER) AS row_number,
    {", ".join(_RAW_COLUMNS)}, count(*) OVER () AS total_rows
  FROM ticket_exports
) WHERE row_number <= 5"""

_REASON_CHECKS = (
    ("missing_ticket_id", "ticket_id IS NULL OR ticket_id = ''"),
    ("duplicate_ticket_id", "dup"),
    ("missing_created_date", "created_date IS NULL"),
    ("missing_category", "category IS NULL OR category = ''"),
    ("missing_priority", "priority IS NULL OR priority = ''"),
    ("missing_team", "assigned_team IS NULL OR assigned_team = ''"),
    ("missing_status", "status IS NULL OR status = ''"),
    (
        "too_long",
        "coalesce(length(ticket_id) > 50 OR length(priority) > 50 OR length(status) > 50 "
        "OR length(category) > 100 OR length(assigned_team) > 100 OR length(assigned_technician) > 100 "
        "OR length(created_month) > 20 OR length(created_weekday) > 20, false)",
    ),
)

_KEPT_ORDER = (
    "loaded_at", "source_file", "assigned_team", "assigned_technician", "status", "created_date", "category", "priority",
)
_VERSION_ORDER = (
    "loaded_at", "source_file", "call_number", "assigned_team", "assigned_technician", "status",
    "created_date", "resolved_date", "company_name", "category", "problem_type", "description",
    "resolution_time_hours", "priority",
)

CHECKED_EXPORTS = f"""{CLEANED_EXPORTS},
ranked AS (
  SELECT *, ticket_id IS NOT NULL AND row_number() OVER (
    PARTITION BY ticket_id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _KEPT_ORDER)}) > 1 AS dup
  FROM cleaned
),
checked AS (
  SELECT *, list_filter([{", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _REASON_CHECKS)}],
    lambda r: r IS NOT NULL) AS reasons
  FROM ranked
)"""

VALIDATE_TICKETS = f"""WITH {CHECKED_EXPORTS}
SELECT ticket_id, source_file, loaded_at, reasons FROM checked WHERE len(reasons) > 0"""


def _unparsed(text: str, value: str) -> str:
    return f"coalesce({_strip(text)} <> '' AND {value} IS NULL, false)"


EXPORT_QUALITY_REPORT = f"""WITH {CHECKED_EXPORTS}
SELECT source_file, min(loaded_at) AS first_loaded_at, count(*) AS total_rows,
  count(*) FILTER (WHERE len(reasons) > 0) AS rejected_rows,
  {", ".join(f"count(*) FILTER (WHERE list_contains(reasons, '{n}')) AS {n}" for n, _ in _REASON_CHECKS)},
  count(*) FILTER (WHERE {_unparsed("created_text", "created_date")}
    OR {_unparsed("resolved_text", "resolved_date")}) AS unparsed_dates,
  count(*) FILTER (WHERE {_unparsed("hours_text", "resolution_time_hours")}) AS unparsed_hours
FROM checked GROUP BY source_file"""

LOAD_TICKETS = f"""WITH {CLEANED_EXPORTS}
SELECT {_CLEANED_COLUMNS} FROM cleaned"""

# ---------------------------------------------------------------- users


def _blank_null(c: str) -> str:
    return f"NULLIF({c}, '')"


_EMAIL = f"coalesce({_blank_null('email')}, {_blank_null('preferred_username')})"

PROFILES = f"""profiles AS (
  SELECT sub AS subject_id,
    coalesce({_EMAIL}, sub || '@unknown.auth0') AS email,
    coalesce({_blank_null('name')}, {_blank_null('nickname')}, {_blank_null('given_name')},
      CASE WHEN {_EMAIL} IS NOT NULL THEN split_part({_EMAIL}, '@', 1) END, 'Unknown User') AS name,
    coalesce({_blank_null('picture')}, '') AS picture,
    coalesce(email_verified, false) AS email_verified,
    login_at
  FROM login_records WHERE sub IS NOT NULL AND sub <> ''
)"""

NORMALIZE_PROFILES = f"WITH {PROFILES}\nSELECT * FROM profiles"

LOOKUP_USERS = """SELECT user_id, subject_id, email, name, picture, email_verified, created_at, last_login,
  role, is_active
FROM app_users WHERE subject_id IN (SELECT sub FROM login_records WHERE sub <> '')"""

USERS_WITH_ROLE = """SELECT user_id, subject_id, role FROM app_users
WHERE coalesce(is_active, false) AND role IN ('admin', 'analyst')"""

SYNC_USER_LOGINS = f"""WITH {PROFILES},
latest AS (
  SELECT subject_id, email, name, picture, email_verified, login_at AS last_login FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY login_at DESC, email DESC NULLS LAST,
      name DESC NULLS LAST, picture DESC NULLS LAST, email_verified DESC) AS rn
    FROM profiles) WHERE rn = 1
),
firsts AS (SELECT subject_id, min(login_at) AS first_login FROM profiles GROUP BY subject_id),
known AS (
  SELECT u.user_id, u.subject_id,
    CASE WHEN l.subject_id IS NULL THEN u.email ELSE l.email END AS email,
    CASE WHEN l.subject_id IS NULL THEN u.name ELSE l.name END AS name,
    CASE WHEN l.subject_id IS NULL THEN u.picture ELSE l.picture END AS picture,
    CASE WHEN l.subject_id IS NULL THEN u.email_verified ELSE l.email_verified END AS email_verified,
    u.created_at,
    CASE WHEN l.subject_id IS NULL THEN u.last_login ELSE l.last_login END AS last_login,
    u.role, u.is_active, u.metadata
  FROM app_users u LEFT JOIN latest l ON u.subject_id = l.subject_id
),
new AS (
  SELECT (SELECT coalesce(max(user_id), 0) FROM app_users)
      + row_number() OVER (ORDER BY f.first_login, l.subject_id) AS user_id,
    l.subject_id, l.email, l.name, l.picture, l.email_verified, f.first_login AS created_at, l.last_login,
    'user' AS role, true AS is_active, CAST(NULL AS VARCHAR) AS metadata
  FROM latest l JOIN firsts f USING (subject_id)
  WHERE l.subject_id NOT IN (SELECT subject_id FROM app_users)
)
SELECT * FROM known UNION ALL SELECT * FROM new"""

# ---------------------------------------------------------------- writers and streams

WRITE_TICKETS = "SELECT count(*) AS rows_written, count(*) AS target_rows FROM desk_tickets"

IMPORT_TICKET_EXPORTS = f"""WITH {CLEANED_EXPORTS}
SELECT count(*) AS rows_written, count(*) AS table_rows, min(created_date) AS date_range_start,
  max(created_date) AS date_range_end
FROM cleaned"""

RELOAD_TICKETS_WITH_REJECTS = VALIDATE_TICKETS

TICKET_REPORT_BUNDLE = f"""WITH {CLEANED_EXPORTS}
SELECT 'cleaned_rows' AS table_name, count(*) AS row_count FROM cleaned
UNION ALL SELECT 'by_category', count(DISTINCT coalesce(category, chr(0))) FROM cleaned
UNION ALL SELECT 'by_priority', count(DISTINCT coalesce(priority, chr(0))) FROM cleaned
UNION ALL SELECT 'by_status', count(DISTINCT coalesce(status, chr(0))) FROM cleaned
UNION ALL SELECT 'resolution_by_priority', count(DISTINCT coalesce(priority, chr(0))) FROM cleaned
  WHERE {_RESOLVED} AND resolution_time_hours IS NOT NULL
UNION ALL SELECT 'trend_daily', count(DISTINCT CAST(created_date AS DATE)) FROM cleaned
UNION ALL SELECT 'trend_weekly', count(DISTINCT date_trunc('week', created_date)) FROM cleaned
UNION ALL SELECT 'team_performance', count(DISTINCT coalesce(assigned_team, chr(0))) FROM cleaned
UNION ALL SELECT 'sla_compliance', count(DISTINCT coalesce(priority, chr(0))) FROM cleaned WHERE {_RESOLVED}
UNION ALL SELECT 'summary', 1"""

STREAM_DAILY_VOLUME = f"""WITH {CLEANED_EXPORTS}
SELECT strftime(created_date, '%Y-%m-%d') AS period, count(*) AS ticket_count
FROM cleaned WHERE created_date IS NOT NULL GROUP BY 1"""

STREAM_SLA_COMPLIANCE = f"WITH {CLEANED_EXPORTS}\n{_sla('priority')}"

STREAM_TICKET_SYNC = f"""WITH {CLEANED_EXPORTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY
    {", ".join(f"{c} DESC NULLS LAST" for c in _VERSION_ORDER)}) AS rn
  FROM cleaned
  WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM desk_tickets)
)
SELECT {_STORED} FROM ranked WHERE rn = 1"""

SQL_QUERY = """SELECT status, priority, count(*) AS tickets, avg(resolution_time_hours) AS avg_hours
FROM desk_tickets WHERE created_date >= TIMESTAMP '2024-01-01' GROUP BY status, priority"""

TABLE_INFO = """WITH cols AS (
  SELECT CAST(column_index AS INTEGER) AS position, column_name,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
      WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type,
    is_nullable AS nullable
  FROM duckdb_columns() WHERE table_name = 'desk_tickets'
),
stats AS (SELECT count(*) AS total_rows, min(created_date) AS date_range_start, max(created_date) AS date_range_end
  FROM desk_tickets)
SELECT cols.*, stats.* FROM cols, stats"""
