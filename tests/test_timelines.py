"""Jobs that follow tickets and accounts over time: against their SQL, and on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from deskmetrics.operators import accounts, customers, service_times
from deskmetrics.plans import export_reports, table_jobs, ticket_reports, timeline_sql, user_jobs
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows

D = dt.datetime
CASES = {
    "tickets_as_of": (export_reports.tickets_as_of, timeline_sql.TICKETS_AS_OF),
    "business_hours_sla": (ticket_reports.business_hours_sla, timeline_sql.BUSINESS_HOURS_SLA),
    "resolution_curve": (ticket_reports.resolution_curve, timeline_sql.RESOLUTION_CURVE),
    "volume_cube": (ticket_reports.volume_cube, timeline_sql.VOLUME_CUBE),
    "login_sessions": (user_jobs.login_sessions, timeline_sql.LOGIN_SESSIONS),
    "search_problem_texts": (export_reports.search_problem_texts, timeline_sql.SEARCH_PROBLEM_TEXTS),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(duck_connection(tables_dir), sql), name)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customer_counts_are_close(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    found = {r[:2]: r[2] for r in map(tuple, export_reports.distinct_customers(spark, tables_dir).collect())}
    exact = {r[:2]: r[2] for r in duck_rows(duck_connection(tables_dir), timeline_sql.DISTINCT_CUSTOMERS)}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, n / 20) for k, n in exact.items())


def test_daily_refresh_rewrites_touched_days_only(spark, odd, tmp_path):
    tables_dir, target = odd, str(tmp_path / "daily")
    cleaned, policy = export_reports.cleaned_exports(spark, tables_dir), ticket_reports.sla_policy(spark, tables_dir)
    since = D(2024, 11, 15)
    table_jobs.refresh_daily_table(spark, cleaned.where(F.col("loaded_at") < F.lit(since).cast("timestamp_ntz")), policy, target)
    files = lambda: {str(p): p.stat().st_mtime_ns for p in (tmp_path / "daily").glob("period=*/*.parquet")}
    before = files()
    refreshed = table_jobs.refresh_daily_table(spark, cleaned, policy, target, since)
    expected = duck_rows(duck_connection(tables_dir), timeline_sql.DAILY_METRICS)
    assert_same_rows(spark_rows(refreshed), expected, "daily")
    kept = [f for f, t in files().items() if before.get(f) == t]
    assert kept and len(kept) < len(files())
    assert_same_rows(spark_rows(table_jobs.refresh_daily_table(spark, cleaned, policy, target, since)), expected, "rerun")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_linked_accounts_equal_a_walk_over_the_links(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = duck_connection(tables_dir)
    rows = con.sql("SELECT subject_id, email FROM app_users UNION ALL SELECT sub, unnest([email, preferred_username, NULL]) FROM login_records WHERE sub <> ''").fetchall()
    near = defaultdict(set)
    for subject, address in rows:
        near[subject, 0]
        if address and "@" in address:
            name, _, domain = address.strip().lower().partition("@")
            plain = f"{name.partition('+')[0]}@{domain}"
            near[subject, 0].add((plain, 1))
            near[plain, 1].add((subject, 0))
    expected, seen = [], set()
    for start in sorted(near, key=lambda n: (n[1], n[0])):
        group, todo = [], [start]
        while todo:
            if (node := todo.pop()) not in seen:
                seen.add(node)
                group += [node[0]] if node[1] == 0 else []
                todo += near[node]
        expected += [(subject, min(group), len(group)) for subject in group]
    assert_same_rows(spark_rows(user_jobs.linked_accounts(spark, tables_dir)), sorted(expected), "people")


def test_accounts_are_linked_through_others(spark):
    # The accounts are made up for this test.
    users = spark.createDataFrame([("c", "Ann+new@x.example"), ("b", "bo@x.example"), ("z", "zed")], "subject_id string, email string")
    logins = spark.createDataFrame([("a", " ann@x.example", "bo"), ("a", None, "BO@x.example "), ("", "zed@x.example", None), ("d", None, None)], "sub string, email string, preferred_username string")
    found = sorted(map(tuple, accounts.linked_accounts(users, logins).collect()))
    assert found == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("z", "z", 1)]


def test_working_time(spark):
    # Friday 17:00 to Monday 09:30 is one hour and one and a half.
    rows = [("High", D(2024, 3, 1, 17), D(2024, 3, 4, 9, 30)), ("High", D(2024, 3, 2, 9), D(2024, 3, 3, 20)), ("High", D(2024, 3, 5, 9), None), ("High", D(2024, 3, 5, 9), D(2024, 3, 5, 8)), ("Low", D(2024, 3, 4), D(2024, 3, 16))]
    tickets = spark.createDataFrame(rows, "priority string, created_date timestamp_ntz, resolved_date timestamp_ntz").withColumn("status", F.lit("Resolved"))
    found = {r["priority"]: tuple(r)[1:] for r in service_times.business_hours_sla(tickets).collect()}
    assert found == {"High": (4, 3, 75.0, 2.5 / 3), "Low": (1, 0, 0.0, 100.0)}
    nights = service_times.WorkingWeek(days=(5, 6), start=0, end=24)
    assert {r["priority"]: r["avg_working_hours"] for r in service_times.business_hours_sla(tickets, week=nights).collect()} == {"High": (48 + 35) / 3, "Low": 48.0}


def test_open_tickets_stay_at_risk_while_they_are_watched(spark):
    start = D(2024, 3, 1)
    after = lambda hours: start + dt.timedelta(hours=hours)
    rows = [("Resolved", start, after(1)), ("Resolved", start, after(2.5)), ("Open", start, None), ("Open", after(8), None), ("Closed", start, None), ("Closed", after(10), after(10))]
    tickets = spark.createDataFrame(rows, "status string, created_date timestamp_ntz, resolved_date timestamp_ntz").withColumn("priority", F.lit(None).cast("string"))
    found = [tuple(r)[1:] for r in service_times.resolution_curve(tickets).orderBy("hour").collect()]
    assert found == [(0, 5, 1, 0.8), (1, 4, 1, 0.8 * 0.75), (3, 2, 1, 0.8 * 0.75 * 0.5)]
    assert service_times.resolution_curve(tickets.limit(0)).count() == 0


def test_sessions_last_as_long_as_logins_follow(spark):
    at = lambda h, m: D(2024, 1, 1, h, m)
    rows = [("s", at(9, 0)), ("s", at(9, 40)), ("s", at(10, 40)), ("s", at(9, 40)), (None, at(9, 0)), ("", at(9, 0))]
    found = sorted(map(tuple, accounts.login_sessions(spark.createDataFrame(rows, "sub string, login_at timestamp_ntz")).collect()))
    assert found == [("s", at(9, 0), at(10, 40), 100.0, 2), ("s", at(10, 40), at(11, 40), 60.0, 1)]


def test_ranges_merge_daily_summaries(spark):
    draw = random.Random(8)
    rows = [(f"Company {draw.randrange(30)}", D(2024, 1, 1) + dt.timedelta(days=draw.choice([0, 1, 2, 5, 9, 20]))) for _ in range(60)]
    exports = spark.createDataFrame(rows, "company_name string, created_date timestamp_ntz")
    found = {(r["days"], r["period_end"]): r["customers"] for r in customers.distinct_customers(customers.customer_summaries(exports), (1, 3, 10)).collect()}
    for (days, end), n in found.items():
        last = D.fromisoformat(end)
        assert abs(n - len({c for c, t in rows if last - dt.timedelta(days=days) < t <= last})) <= 1
    assert len(found) == 3 * 21
