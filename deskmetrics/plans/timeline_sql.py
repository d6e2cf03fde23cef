"""Reference SQL of jobs that follow tickets and accounts over time, written for DuckDB."""

from __future__ import annotations

from deskmetrics.plans.reference_sql import CLEANED_DESK, CLEANED_EXPORTS

_NULL_LOW = "DESC NULLS LAST"
_WITHIN = "status = 'Resolved' AND resolution_time_hours <= coalesce(sla_hours, 999)"


def _newest(keys: str, *order: str) -> str:
    """Keeps the first row of each key, the greatest by ``order``."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {', '.join(f'{c} {_NULL_LOW}' for c in order)}) = 1"


TICKETS_AS_OF = f"""WITH {CLEANED_EXPORTS},
named AS (SELECT * FROM cleaned WHERE ticket_id <> ''),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(loaded_at)), (SELECT date_trunc('month', max(loaded_at)) FROM cleaned),
  INTERVAL 1 MONTH)) AS TIMESTAMP) AS month FROM named)
SELECT ticket_id, strftime(month, '%Y-%m') AS month, status, priority, category, assigned_team, assigned_technician, loaded_at
FROM months JOIN named ON loaded_at < month + INTERVAL 1 MONTH
{_newest("ticket_id, months.month", "loaded_at", "source_file", "status", "priority", "category", "assigned_team", "assigned_technician")}"""

# Every day from creation to resolution is looked at on its own.
BUSINESS_HOURS_SLA = f"""WITH {CLEANED_DESK},
resolved AS (SELECT *, row_number() OVER () AS id FROM cleaned WHERE status = 'Resolved'),
days AS (SELECT id, created_date, resolved_date,
  unnest(generate_series(date_trunc('day', created_date), date_trunc('day', resolved_date), INTERVAL 1 DAY)) AS day
  FROM resolved WHERE resolved_date > created_date),
spent AS (SELECT id, sum(greatest(0, epoch_us(least(resolved_date, day + INTERVAL 18 HOUR)) - epoch_us(greatest(created_date, day + INTERVAL 8 HOUR))))
  / 3600000000 AS hours FROM days WHERE isodow(day) <= 5 GROUP BY id),
timed AS (SELECT priority, CASE WHEN resolved_date IS NOT NULL THEN coalesce(hours, 0) END AS hours, sla_hours
  FROM resolved LEFT JOIN spent USING (id) LEFT JOIN sla_policy USING (priority)),
totals AS (SELECT priority, count(*) AS total_resolved, count(*) FILTER (WHERE hours <= coalesce(sla_hours, 999)) AS within_sla, avg(hours) AS mean
  FROM timed GROUP BY priority)
SELECT priority, total_resolved, within_sla, round_even(CAST(within_sla AS DOUBLE) / total_resolved * 100 * 10, 0) / 10 AS sla_compliance_pct,
  mean AS avg_working_hours FROM totals"""

RESOLUTION_CURVE = f"""WITH {CLEANED_DESK},
watched AS (SELECT priority, resolved_date IS NOT NULL AS done, CASE WHEN resolved_date IS NULL
    THEN (epoch_us((SELECT greatest(max(created_date), max(resolved_date)) FROM cleaned)) - epoch_us(created_date)) // 3600000000
    ELSE (greatest(epoch_us(resolved_date) - epoch_us(created_date), 0) + 3599999999) // 3600000000 END AS hour
  FROM cleaned WHERE resolved_date IS NOT NULL OR coalesce(status NOT IN ('Resolved', 'Closed'), true)),
ended AS (SELECT priority, hour, count(*) AS resolved_count FROM watched WHERE done GROUP BY ALL),
risk AS (SELECT e.priority, e.hour, e.resolved_count, count(*) AS at_risk
  FROM ended e JOIN watched w ON w.priority IS NOT DISTINCT FROM e.priority AND w.hour >= e.hour GROUP BY ALL)
SELECT priority, hour, at_risk, resolved_count, product(1 - resolved_count / at_risk) OVER (PARTITION BY priority ORDER BY hour) AS open_share
FROM risk"""

VOLUME_CUBE = f"""WITH {CLEANED_DESK}
SELECT grouping(category) = 0 AS by_category, grouping(priority) = 0 AS by_priority, grouping(assigned_team) = 0 AS by_team,
  category, priority, assigned_team, count(*) AS total_tickets, count(*) FILTER (WHERE status = 'Resolved') AS resolved_count,
  count(*) FILTER (WHERE {_WITHIN}) AS within_sla
FROM cleaned LEFT JOIN sla_policy USING (priority) GROUP BY CUBE (category, priority, assigned_team)"""

DAILY_METRICS = f"""WITH {CLEANED_EXPORTS},
numbered AS (SELECT *, row_number() OVER () AS row_id FROM cleaned),
newest AS (SELECT * FROM numbered
  {_newest("CASE WHEN ticket_id <> '' THEN ticket_id END, CASE WHEN ticket_id <> '' THEN 0 ELSE row_id END", "loaded_at", "source_file", "created_date", "status", "priority", "resolution_time_hours")})
SELECT strftime(created_date, '%Y-%m-%d') AS period, count(*) AS total_tickets, count(*) FILTER (WHERE status = 'Resolved') AS resolved_count,
  count(*) FILTER (WHERE {_WITHIN}) AS within_sla
FROM newest LEFT JOIN sla_policy USING (priority) WHERE created_date IS NOT NULL GROUP BY period"""

LOGIN_SESSIONS = """WITH times AS (SELECT DISTINCT sub AS subject_id, login_at FROM login_records WHERE sub <> ''),
marked AS (SELECT *, coalesce(login_at - lag(login_at) OVER w >= INTERVAL 1 HOUR, true) AS begins FROM times WINDOW w AS (PARTITION BY subject_id ORDER BY login_at)),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY subject_id ORDER BY login_at) AS session FROM marked)
SELECT subject_id, min(login_at) AS session_start, max(login_at) + INTERVAL 1 HOUR AS session_end,
  epoch_us(max(login_at) + INTERVAL 1 HOUR - min(login_at)) / 60000000 AS session_minutes, count(*) AS logins
FROM numbered GROUP BY subject_id, session"""

SEARCH_PROBLEM_TEXTS = f"""WITH {CLEANED_EXPORTS},
newest AS (SELECT * FROM cleaned WHERE ticket_id <> '' {_newest("ticket_id", "loaded_at", "source_file", "description", "assigned_technician")}),
split AS (SELECT *, list_transform(regexp_extract_all(description, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)) AS words FROM newest),
tickets AS (SELECT * FROM split WHERE len(words) > 0),
wanted AS (SELECT unnest(['vpn', 'drops', 'home', 'office']) AS word),
times AS (SELECT ticket_id, word, len(words) AS length, len(list_filter(words, lambda w: w = word)) AS f FROM tickets, wanted),
totals AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM tickets),
having_word AS (SELECT word, count(*) AS m FROM times WHERE f > 0 GROUP BY word),
scored AS (SELECT ticket_id, round(sum(ln(1 + (n - m + 0.5) / (m + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
  FROM times JOIN having_word USING (word), totals WHERE f > 0 GROUP BY ticket_id)
SELECT row_number() OVER (ORDER BY score DESC, ticket_id) AS rank, ticket_id, score, description, assigned_technician
FROM scored JOIN tickets USING (ticket_id) ORDER BY rank LIMIT 20"""

# Exact numbers; the job's may differ by 5 % or by 1.
DISTINCT_CUSTOMERS = f"""WITH {CLEANED_EXPORTS},
reported AS (SELECT DISTINCT CAST(created_date AS DATE) AS day, lower(trim(company_name, E' \\t\\n\\r\\u00a0')) AS customer FROM cleaned
  WHERE created_date IS NOT NULL),
known AS (SELECT * FROM reported WHERE customer <> ''),
dates AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS period_end FROM known)
SELECT CAST(days AS INTEGER) AS days, strftime(period_end, '%Y-%m-%d') AS period_end, count(DISTINCT customer) AS customers
FROM dates CROSS JOIN (SELECT unnest([1, 7, 30, 365]) AS days) LEFT JOIN known ON day <= period_end AND day > period_end - CAST(days AS INTEGER)
GROUP BY ALL"""
