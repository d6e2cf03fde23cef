"""Operators on small hand-built frames: two weeks of tickets, a vendor export and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskmetrics.config import VENDOR_HEADER_MAP
from deskmetrics.operators import cleaning, filters, metrics, quality, technicians, users
from deskmetrics.sources.files import scan_csv
from deskmetrics.sources.jdbc import jdbc_read_options

D = dt.datetime

TICKET_SCHEMA = (
    "ticket_id string, created_date timestamp_ntz, resolved_date timestamp_ntz, category string, "
    "priority string, assigned_team string, status string, resolution_time_hours double"
)


@pytest.fixture()
def fortnight(spark):
    """Eight tickets of two weeks, made up for these tests; four are resolved, one of them without hours."""
    rows = [
        ("A-1", D(2023, 9, 5, 8), D(2023, 9, 5, 20), "Printing", "High", "Field Crew", "Resolved", 12.0),
        ("A-2", D(2023, 9, 6), D(2023, 9, 6, 3), "Printing", "Critical", "Field Crew", "Resolved", 3.0),
        ("A-3", D(2023, 9, 6), None, "Badges", "High", "Front Desk", "Open", None),
        ("A-4", D(2023, 9, 12, 21), D(2023, 9, 13, 3), "Printing", "High", "Front Desk", "Resolved", 6.0),
        ("A-5", D(2023, 9, 13), None, "Phones", "Low", "Field Crew", "In Progress", None),
        ("A-6", D(2023, 9, 13), D(2023, 9, 15, 2), "Badges", "Low", "Front Desk", "Closed", 50.0),
        ("A-7", D(2023, 9, 6), None, "Printing", "High", "Night Shift", "Open", None),
        ("A-8", D(2023, 9, 15), None, "Phones", "Low", "Field Crew", "Resolved", None),
    ]
    return cleaning.clean_tickets(spark.createDataFrame(rows, TICKET_SCHEMA))


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def tickets(spark, rows, schema=TICKET_SCHEMA):
    return cleaning.clean_tickets(spark.createDataFrame(rows, schema))


# ---------------------------------------------------------------- two weeks of tickets


def shares(df, key):
    return {r[key]: (r["count"], r["percentage"]) for r in df.collect()}


def test_volumes(fortnight):
    assert shares(metrics.volume_by_category(fortnight), "category") == {"Printing": (4, 50.0), "Badges": (2, 25.0), "Phones": (2, 25.0)}
    assert shares(metrics.volume_by_priority(fortnight), "priority") == {"High": (4, 50.0), "Low": (3, 37.5), "Critical": (1, 12.5)}
    assert shares(metrics.volume_by_status(fortnight), "status") == {
        "Resolved": (4, 50.0), "Open": (2, 25.0), "In Progress": (1, 12.5), "Closed": (1, 12.5),
    }


def test_resolution_by_priority(fortnight):
    got = {r.priority: (r.avg_hours, r.median_hours, r["count"], r.sla_threshold, r.within_sla_pct)
           for r in metrics.resolution_by_priority(fortnight).collect()}
    assert got == {"High": (9.0, 9.0, 2, 8, 50.0), "Critical": (3.0, 3.0, 1, 4, 100.0)}


def test_weekly_trend(fortnight):
    assert {tuple(r) for r in metrics.trend_weekly(fortnight).collect()} == {
        ("2023-09-04/2023-09-10", 4), ("2023-09-11/2023-09-17", 4),
    }


def test_team_performance(fortnight):
    assert {tuple(r) for r in metrics.team_performance(fortnight).collect()} == {
        ("Field Crew", 4, 3, 75.0, 7.5, 7.5),
        ("Front Desk", 3, 1, 33.3, 6.0, 6.0),
        ("Night Shift", 1, 0, None, None, None),
    }


def test_no_technician_column_gives_empty_typed_results(fortnight):
    for report in ("technician_performance", "technician_detail", "technician_mix", "technician_sla", "technician_daily_volume"):
        assert getattr(technicians, report)(fortnight).count() == 0
    assert cleaning.ticket_listing(fortnight).columns == [c for c in cleaning.BASE_COLUMNS if c != "assigned_technician"]


def test_summary_stats(fortnight):
    summary = metrics.summary_stats(fortnight)
    assert tuple(summary.first()) == (8, 4, 2, 1, 50.0, 7.0, 6.0, "2023-09-05", "2023-09-15", "Printing", "Wednesday")
    long = metrics.summary_long(summary).collect()
    assert [r.position for r in long] == list(range(1, 12))
    assert [(r.metric, r.value) for r in long[4:6]] == [("Resolution Rate Pct", "50.0"), ("Avg Resolution Hours", "7.0")]


# ---------------------------------------------------------------- a vendor export


@pytest.fixture()
def vendor(spark):
    # Made-up export rows: four date forms, a close date and hours that are no values, padded labels and hours.
    header = [
        "Dispatch No.", "Call No.", "CSR", "Techassigned", "Status", "Date", "Close Date", "Company Name",
        "Problemcode", "Problem", "Problem Description", "RESPONSETIME",
    ]
    rows = [
        ("W-71", "C-9", " network ops", "Ines Okafor", "Resolved", "03/04/2024 8:05", "2024-03-05 09:00:00",
         "Lakeside Foods", "Email", "Quota", "Mailbox, full", "30"),
        ("W-72", "C-8", "field crew", "Tomas Rey", "Closed", "2024-03-06", "TBD", "Northgate Zoo", "Hardware",
         "Scale", "Reads 0 kg", "N/A"),
        ("W-73", "C-7", "network ops", "Ines Okafor", "Resolved", "2024/03/07 14:30", "2024-03-07 16:30:00",
         "Lakeside Foods", "Email", "Rule", "Loops", " 2 "),
        ("W-74", "C-6", "Field Crew ", "Tomas Rey", "Open", "2024-03-08 23:59:59", "", "Northgate Zoo", "Network",
         "Cable", "Chewed by a goat", ""),
    ]
    return spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in header))


def test_vendor_export_cleaning(vendor):
    cleaned = cleaning.clean_tickets(vendor)
    assert len(cleaned.columns) == 16
    rows = cleaned.collect()
    assert {r.priority for r in rows} == {"Medium"}
    assert {r.assigned_team for r in rows} == {"Network Ops", "Field Crew"}
    assert {(r.created_week, r.created_month) for r in rows} == {(10, "2024-03")}
    nulls = as_dict(quality.null_profile(cleaned), "column_name")
    assert {k: v["null_count"] for k, v in nulls.items()} == {"resolved_date": 2, "resolution_time_hours": 2}


def test_vendor_export_metrics(vendor):
    cleaned = cleaning.clean_tickets(vendor)
    res = metrics.resolution_by_priority(cleaned).first().asDict()
    assert res == {
        "priority": "Medium", "avg_hours": 16.0, "median_hours": 16.0, "min_hours": 2.0, "max_hours": 30.0,
        "count": 2, "sla_threshold": 24, "within_sla_pct": 50.0,
    }
    sla = metrics.sla_compliance(cleaned).first()
    assert (sla.total_resolved, sla.within_sla, sla.sla_compliance_pct, sla.sla_threshold_hours) == (2, 1, 50.0, 24)
    ines = as_dict(technicians.technician_performance(cleaned), "assigned_technician")["Ines Okafor"]
    assert (ines["total_tickets"], ines["avg_resolution_hours"], ines["assigned_team"]) == (2, 16.0, "Network Ops")
    assert metrics.summary_stats(cleaned).first().top_category == "Email"


def test_mapping_preview_has_distinct_targets(vendor):
    preview = quality.mapping_preview(vendor).collect()
    assert len(preview) == 12 and len({r.target_column for r in preview}) == 12


def test_only_required_vendor_columns(spark):
    raw = spark.createDataFrame(
        [("D-1", "2024-01-15", "Hardware", "Open")], "`Dispatch No.` string, Date string, Problemcode string, Status string"
    )
    row = cleaning.clean_tickets(raw).first()
    assert row.assigned_team is None and row.resolution_time_hours is None and row.resolved_date is None
    assert row.priority == "Medium"
    assert "assigned_technician" not in cleaning.clean_tickets(raw).columns


# ---------------------------------------------------------------- edge cases


def test_rounding_halves_to_even(spark):
    rows = [(f"T{i}", D(2024, 1, 1), None, "Rare" if i == 0 else "Common", "Low", "A", "Open", None) for i in range(16)]
    got = as_dict(metrics.volume_by_category(tickets(spark, rows)), "category")
    assert got["Rare"]["percentage"] == 6.2


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("o'brien", "O'Brien"),
        ("wi-fi", "Wi-Fi"),
        ("2nd line", "2Nd Line"),
        ("IT Team", "It Team"),
        (" resolved", "Resolved"),
        ("\tservice  desk ", "Service  Desk"),
        ("   ", ""),
        ("ÉCOLE été", "École Été"),
        (None, None),
    ],
)
def test_label_normalization(spark, raw, expected):
    once = cleaning.normalize_labels(spark.createDataFrame([(raw,)], "category string"))
    assert once.first().category == expected
    assert cleaning.normalize_labels(once).first().category == expected


def test_null_category_is_its_own_group(spark):
    rows = [("T1", D(2024, 1, 1), None, None, "Low", "A", "Open", None),
            ("T2", D(2024, 1, 1), None, "Email", "Low", "A", "Open", None)]
    got = as_dict(metrics.volume_by_category(tickets(spark, rows)), "category")
    assert got[None]["count"] == 1 and sum(v["count"] for v in got.values()) == 2


def test_two_sla_definitions(spark):
    rows = [("T1", D(2024, 1, 1), None, "A", "High", "X", "Resolved", 8.0),
            ("T2", D(2024, 1, 1), None, "A", "High", "X", "Resolved", None),
            ("T3", D(2024, 1, 1), None, "A", "Someday", "X", "Resolved", 500.0),
            ("T4", D(2024, 1, 1), None, "A", "High", "X", "Closed", 1.0)]
    t = tickets(spark, rows)
    res = as_dict(metrics.resolution_by_priority(t), "priority")
    sla = as_dict(metrics.sla_compliance(t), "priority")
    assert res["High"]["within_sla_pct"] == 100.0 and res["High"]["count"] == 1
    assert sla["High"]["sla_compliance_pct"] == 50.0 and sla["High"]["total_resolved"] == 2
    assert (sla["Someday"]["within_sla"], sla["Someday"]["sla_threshold_hours"]) == (1, None)
    breaches = metrics.sla_breach_listing(t).collect()
    assert [(b.ticket_id, b.hours_over) for b in breaches] == [("T2", None)]


def test_median_interpolates(spark):
    rows = [("T1", D(2024, 1, 1), None, "A", "Low", "X", "Resolved", 1.0),
            ("T2", D(2024, 1, 1), None, "A", "Low", "X", "Resolved", 2.0)]
    assert metrics.team_performance(tickets(spark, rows)).first().median_resolution_hours == 1.5


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-15", D(2024, 1, 15)),
        ("01/15/2024", D(2024, 1, 15)),
        ("2024/01/15", D(2024, 1, 15)),
        (" 2024-1-5 7:05 ", D(2024, 1, 5, 7, 5)),
        ("1/5/2024 23:59:59", D(2024, 1, 5, 23, 59, 59)),
        ("2024-02-30", None),
        ("2024-01-15T10:00:00Z", None),
        ("15.01.2024", None),
        ("2024-01-15 24:00", None),
        ("TBD", None),
        ("", None),
        (None, None),
    ],
)
def test_date_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "created_date string")
    assert cleaning.parse_dates(df).first().created_date == expected


@pytest.mark.parametrize(
    "text, expected",
    [("abc", None), ("24d", None), ("NaN", None), ("1,000", None), ("4h", None), ("N/A", None), ("inf", None),
     (" 36 ", 36.0), ("-3.5", -3.5), ("1e3", 1000.0), (".5", 0.5), ("7.", 7.0), ("1e400", None), (None, None)],
)
def test_hours_coercion(spark, text, expected):
    df = spark.createDataFrame([(text,)], "resolution_time_hours string")
    assert cleaning.coerce_hours(df).first().resolution_time_hours == expected


def test_header_mapping_is_exact_and_checks_clashes(spark):
    df = spark.createDataFrame([("x", "High")], "date string, Priority string")
    assert cleaning.map_fields(df, VENDOR_HEADER_MAP).columns == ["date", "priority"]
    clash = spark.createDataFrame([("a", "b")], "Status string, status string")
    with pytest.raises(ValueError):
        cleaning.map_fields(clash, VENDOR_HEADER_MAP)


def test_end_day_rules(spark):
    rows = [("T1", D(2024, 1, 31, 10), None, "A", "Low", "X", "Open", None),
            ("T2", D(2024, 1, 31), None, "A", "Low", "X", "Open", None),
            ("T3", D(2024, 2, 1), None, "A", "Low", "X", "Open", None)]
    t = tickets(spark, rows)
    assert {r.ticket_id for r in filters.filter_source(t, "2024-01-01", "2024-01-31").collect()} == {"T2"}
    assert {r.ticket_id for r in filters.filter_date_range(t, "2024-01-01", "2024-01-31").collect()} == {"T1", "T2"}
    assert filters.filter_date_range(t, "2024-02-02", "2024-01-01").count() == 0


def test_year_boundary_calendar(spark):
    t = tickets(spark, [("T1", D(2024, 12, 30, 9), None, "A", "Low", "X", "Open", None)])
    row = t.first()
    assert (row.created_week, row.created_month, row.created_weekday) == (1, "2024-12", "Monday")
    assert metrics.trend_weekly(t).first().period == "2024-12-30/2025-01-05"
    assert metrics.trend_monthly(t).first().period == "2024-12"


def test_empty_and_unresolved_inputs(spark):
    empty = tickets(spark, [])
    s = metrics.summary_stats(empty).first().asDict()
    assert s["total_tickets"] == 0 and s["resolution_rate_pct"] == 0.0 and s["avg_resolution_hours"] == 0.0
    assert (s["date_range_start"], s["top_category"], s["busiest_day"]) == ("N/A", "N/A", "N/A")
    assert metrics.volume_by_category(empty).count() == 0
    assert metrics.resolution_by_priority(empty).count() == 0
    closed = tickets(spark, [("T1", D(2024, 1, 1), None, "A", "Low", "X", "Closed", 3.0)])
    c = metrics.summary_stats(closed).first()
    assert (c.resolved_tickets, c.resolution_rate_pct, c.avg_resolution_hours) == (0, 0.0, 0.0)
    assert metrics.team_performance(closed).first().resolution_rate_pct is None
    no_hours = tickets(spark, [("T1", D(2024, 1, 1), None, "A", "Low", "X", "Resolved", None)])
    assert metrics.summary_stats(no_hours).first().avg_resolution_hours is None


def test_csv_quotes_line_breaks_and_missing_tokens(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        b'Dispatch No.,Problem Description,RESPONSETIME\n'
        b'D-1,"said ""hi""\r\nthen left", N/A\n'
        b'0042,plain,N/A\n'
    )
    rows = scan_csv(spark, str(path)).collect()
    assert len(rows) == 2
    assert rows[0]["Problem Description"] == 'said "hi"\r\nthen left'
    assert rows[0]["RESPONSETIME"] == " N/A"
    assert rows[1]["RESPONSETIME"] is None and rows[1]["Dispatch No."] == "0042"


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from deskmetrics.plans import ticket_reports

    base = ticket_reports.stored_tickets(spark, sf001)
    a = cleaning.clean_tickets(base.coalesce(1))
    b = cleaning.clean_tickets(base.repartition(13, "ticket_id"))
    for f in (technicians.technician_performance, metrics.summary_stats, metrics.team_performance):
        assert sorted(map(tuple, f(a).collect()), key=repr) == sorted(map(tuple, f(b).collect()), key=repr)


def test_login_with_subject_only(spark):
    # Made-up login records; the subjects and addresses are invented for the test.
    logins = spark.createDataFrame(
        [("auth|1", None, "", None, None, None, None, None, D(2024, 1, 1)),
         ("", "x@y", None, "X", None, None, None, True, D(2024, 1, 1))],
        "sub string, email string, preferred_username string, name string, nickname string, "
        "given_name string, picture string, email_verified boolean, login_at timestamp_ntz",
    )
    rows = users.normalize_profiles(logins).collect()
    assert len(rows) == 1
    assert (rows[0].name, rows[0].email, rows[0].picture, rows[0].email_verified) == (
        "Unknown User", "auth|1@unknown.auth0", "", False,
    )


def test_duplicate_ticket_ids_are_flagged_once(spark):
    schema = TICKET_SCHEMA + ", source_file string, loaded_at timestamp_ntz"
    rows = [("T1", D(2024, 1, 1), None, "A", "Low", "X", "Open", None, "f1", D(2024, 1, 2)),
            ("T1", D(2024, 1, 1), None, "A", "Low", "X", "Resolved", 2.0, "f2", D(2024, 1, 3)),
            ("T1", D(2024, 1, 1), None, "A", "Low", "X", "Resolved", 2.0, "f2", D(2024, 1, 3)),
            ("T2", None, None, "", "Low", "X", "Open", None, "f1", D(2024, 1, 2))]
    reasons = {(r.source_file, r.ticket_id, tuple(r.reasons))
               for r in quality.validate_tickets(tickets(spark, rows, schema)).collect()}
    assert reasons == {
        ("f1", "T1", ("duplicate_ticket_id",)),
        ("f2", "T1", ("duplicate_ticket_id",)),
        ("f1", "T2", ("missing_created_date", "missing_category")),
    }


def test_role_hierarchy(spark):
    # Made-up users for the test.
    df = spark.createDataFrame(
        [(1, "a", "admin", True), (2, "b", "analyst", True), (3, "c", "user", True), (4, "d", "viewer", True),
         (5, "e", None, True), (6, "f", "admin", False), (7, "g", "admin", None)],
        "user_id long, subject_id string, role string, is_active boolean",
    )

    def ids(role):
        return {r.user_id for r in users.users_with_role(df, role).collect()}

    assert ids("admin") == {1}
    assert ids("analyst") == {1, 2}
    assert ids("user") == {1, 2, 3, 4, 5}
    assert ids("viewer") == set()


def test_user_upsert_is_idempotent(spark, sf001):
    from deskmetrics.plans import user_jobs

    start = user_jobs.app_users(spark, sf001)
    profiles = users.normalize_profiles(user_jobs.login_records(spark, sf001))
    once = users.upsert_users(start, profiles)
    first = sorted(map(tuple, once.collect()), key=repr)
    twice = users.upsert_users(spark.createDataFrame(first, once.schema), profiles)
    assert sorted(map(tuple, twice.collect()), key=repr) == first


def test_newest_first_positions(spark, sf001):
    from deskmetrics.plans import ticket_reports

    listed = filters.newest_first(ticket_reports.stored_tickets(spark, sf001).repartition(5)).collect()
    positions = sorted(r.position for r in listed)
    assert positions == list(range(1, len(listed) + 1))
    by_pos = sorted(listed, key=lambda r: r.position)
    dates = [r.created_date for r in by_pos]
    assert dates == sorted(dates, reverse=True)


def test_policy_table_is_joined(spark):
    policy = spark.createDataFrame([("High", 8), ("Low", 48)], "priority string, sla_hours int")
    rows = [("T1", D(2024, 1, 1), None, "A", "High", "X", "Resolved", 9.0),
            ("T2", D(2024, 1, 1), None, "A", "Low", "X", "Resolved", 9.0)]
    got = as_dict(metrics.sla_compliance(tickets(spark, rows), policy), "priority")
    assert (got["High"]["within_sla"], got["Low"]["within_sla"], got["Low"]["sla_threshold_hours"]) == (0, 1, 48)


def test_jdbc_options_push_bounds_and_split_reads():
    opts = jdbc_read_options({"url": "jdbc:x", "dbtable": "tickets"}, 4, D(2024, 1, 1), D(2024, 7, 1))
    assert opts["preferTimestampNTZ"] == "true" and opts["partitionColumn"] == "created_date"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "2024-01-01 00:00:00", "2024-07-01 00:00:00", "4",
    )
    assert "partitionColumn" not in jdbc_read_options({"url": "jdbc:x", "dbtable": "t"})


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_queries_differ_only_in_the_median(spark, request, folder):
    from deskmetrics.plans import ticket_reports as tr

    tables = request.getfixturevalue(folder)
    t = tr.cleaned_tickets(spark, tables)
    hours = {}
    for r in t.where(F.col("status") == "Resolved").select("assigned_team", "resolution_time_hours").collect():
        if r.resolution_time_hours is not None:
            hours.setdefault(r.assigned_team, []).append(r.resolution_time_hours)
    exact = as_dict(tr.team_performance(spark, tables), "assigned_team")
    approx = as_dict(tr.team_performance_approx(spark, tables), "assigned_team")
    assert exact.keys() == approx.keys()
    for team, e in exact.items():
        a = approx[team]
        assert {k: v for k, v in a.items() if k != "median_resolution_hours"} == {
            k: v for k, v in e.items() if k != "median_resolution_hours"
        }
        values = sorted(hours.get(team, []))
        if not values:
            assert a["median_resolution_hours"] is None
            continue
        n = len(values)
        slack = max(1, 0.01 * n)
        allowed = {round(v, 2) for i, v in enumerate(values, start=1) if abs(i - n / 2) <= slack}
        assert a["median_resolution_hours"] in allowed
    s_exact = tr.summary_stats(spark, tables).first().asDict()
    s_approx = tr.summary_stats_approx(spark, tables).first().asDict()
    assert {k: v for k, v in s_exact.items() if k != "median_resolution_hours"} == {
        k: v for k, v in s_approx.items() if k != "median_resolution_hours"
    }


def test_approximate_resolution_by_priority(spark, odd):
    from deskmetrics.plans import ticket_reports as tr

    t = tr.cleaned_tickets(spark, odd)
    hours = {}
    for r in t.where(F.col("status") == "Resolved").select("priority", "resolution_time_hours").collect():
        if r.resolution_time_hours is not None:
            hours.setdefault(r.priority, []).append(r.resolution_time_hours)
    exact = as_dict(tr.resolution_by_priority(spark, odd), "priority")
    approx = as_dict(tr.resolution_by_priority_approx(spark, odd), "priority")
    assert exact.keys() == approx.keys() == hours.keys()
    for p, e in exact.items():
        a = approx[p]
        assert {k: v for k, v in a.items() if k != "median_hours"} == {k: v for k, v in e.items() if k != "median_hours"}
        values = sorted(hours[p])
        n = len(values)
        allowed = {round(v, 2) for i, v in enumerate(values, start=1) if abs(i - n / 2) <= max(1, 0.01 * n)}
        assert a["median_hours"] in allowed


def test_technician_sla_counts_rows_without_an_id(spark):
    schema = TICKET_SCHEMA + ", assigned_technician string"
    rows = [(i, D(2024, 5, 2), None, "Email", "High", "A", "Resolved", 3.0, "Ines Okafor") for i in ("W-1", None)]
    row = technicians.technician_sla(tickets(spark, rows, schema)).first()
    assert (row.total, row.within_sla, row.compliance_pct) == (2, 2, 100.0)
