"""Reports on a handful of made-up tickets and users, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from deskmetrics.operators import cleaning, metrics, quality, technicians, users

D = dt.datetime


@pytest.fixture(scope="module")
def week(spark):
    """Seven tickets of one week; two have no technician, one no priority."""
    rows = [
        ("B-1", D(2024, 3, 4, 9), "Email", "High", "Mail Desk", "Resolved", 8.0, "Ines Okafor"),
        ("B-2", D(2024, 3, 4, 23, 59), "Email", "Critical", "Mail Desk", "Resolved", 5.0, "Ines Okafor"),
        ("B-3", D(2024, 3, 5), "Network", "High", "Field Crew", "Resolved", None, "Ines Okafor"),
        ("B-4", D(2024, 3, 5, 7), "Network", "High", "Field Crew", "Open", None, "Tomas Rey"),
        ("B-5", None, "Email", "Low", "Field Crew", "Closed", 3.0, "Tomas Rey"),
        ("B-6", D(2024, 3, 8), None, "Low", None, "Resolved", 48.5, None),
        ("B-7", D(2024, 3, 8), "Email", None, "Mail Desk", "Resolved", 900.0, None),
    ]
    schema = (
        "ticket_id string, created_date timestamp_ntz, category string, priority string, assigned_team string, "
        "status string, resolution_time_hours double, assigned_technician string"
    )
    return spark.createDataFrame(rows, schema)


def rows_of(df, *columns):
    found = df.select(*columns) if columns else df
    return sorted((tuple(r) for r in found.collect()), key=repr)


def in_order(*rows):
    return sorted(rows, key=repr)


def test_each_ticket_against_its_sla(week):
    assert rows_of(cleaning.sla_flag(week)) == in_order(
        ("B-1", "High", 8.0, 8, True),
        ("B-2", "Critical", 5.0, 4, False),
        ("B-3", "High", None, 8, False),
        ("B-4", "High", None, 8, False),
        ("B-5", "Low", 3.0, 48, True),
        ("B-6", "Low", 48.5, 48, False),
        ("B-7", None, 900.0, None, True),
    )


def test_sla_against_a_target(week):
    got = rows_of(metrics.sla_vs_target(week, target_pct=50.0), "priority", "total_resolved", "within_sla", "sla_compliance_pct", "target_pct", "meets_target")
    assert got == in_order(
        ("High", 2, 1, 50.0, 50.0, True), ("Critical", 1, 0, 0.0, 50.0, False), ("Low", 1, 0, 0.0, 50.0, False), (None, 1, 1, 100.0, 50.0, True)
    )


def test_daily_trend(week):
    assert rows_of(metrics.trend_daily(week)) == [("2024-03-04", 2), ("2024-03-05", 2), ("2024-03-08", 2)]


def test_filter_values(week):
    got = rows_of(metrics.dimension_values(week, ("category", "priority", "assigned_team")))
    assert got == in_order(
        ("category", "Email"), ("category", "Network"), ("priority", "High"), ("priority", "Critical"), ("priority", "Low"),
        ("assigned_team", "Mail Desk"), ("assigned_team", "Field Crew"),
    )


def test_technician_reports(week):
    assert rows_of(technicians.technician_mix(week)) == in_order(
        ("Ines Okafor", "category", "Email", 2), ("Ines Okafor", "category", "Network", 1),
        ("Ines Okafor", "priority", "High", 2), ("Ines Okafor", "priority", "Critical", 1),
        ("Tomas Rey", "category", "Email", 1), ("Tomas Rey", "category", "Network", 1),
        ("Tomas Rey", "priority", "High", 1), ("Tomas Rey", "priority", "Low", 1),
        (None, "category", "Email", 1), (None, "category", None, 1), (None, "priority", "Low", 1), (None, "priority", None, 1),
    )
    assert rows_of(technicians.technician_daily_volume(week)) == in_order(("Ines Okafor", 3, 2, 1.5), ("Tomas Rey", 2, 1, 2.0), (None, 2, 1, 2.0))
    # A closed ticket isn't a resolved one, so Tomas Rey has no mean.
    assert rows_of(technicians.technician_workload_speed(week), "assigned_technician", "total_tickets", "avg_resolution_hours") == in_order(
        ("Ines Okafor", 3, 6.5), (None, 2, 474.25)
    )
    top = technicians.top_technicians(week, 1).first()
    assert (top["rank"], top.assigned_technician, top.total_tickets, top.resolved_count, top.median_resolution_hours) == (1, "Ines Okafor", 3, 3, 6.5)


def test_table_descriptions(week):
    assert tuple(quality.date_range(week).first()) == (D(2024, 3, 4, 9), D(2024, 3, 8))
    info = rows_of(quality.table_info(week.select("ticket_id", "created_date")), "position", "column_name", "data_type", "total_rows", "date_range_end")
    assert info == [(1, "ticket_id", "string", 7, D(2024, 3, 8)), (2, "created_date", "timestamp_ntz", 7, D(2024, 3, 8))]


def test_first_rows_of_an_import(spark):
    raw = spark.createDataFrame([("b", "f2", "3"), ("c", "f1", None), ("a", "f1", "2"), (None, None, "1")], "note string, source_file string, dispatch_no string")
    got = quality.import_preview(raw, n=3).orderBy("row_number").collect()
    assert [tuple(r) for r in got] == [(1, "a", "f1", "2", 4), (2, "c", "f1", None, 4), (3, "b", "f2", "3", 4)]


def test_users_after_their_logins(spark):
    # The users, subjects and addresses are made up for this test.
    stored = spark.createDataFrame(
        [(4, "s|ann", "old@x.test", "Ann", "pic", True, D(2023, 1, 1), D(2023, 2, 1), "admin", False, "{}"),
         (7, "s|bob", "bob@x.test", "Bob", "", False, D(2023, 1, 2), None, "viewer", True, None)],
        "user_id long, subject_id string, email string, name string, picture string, email_verified boolean, created_at timestamp_ntz, "
        "last_login timestamp_ntz, role string, is_active boolean, metadata string",
    )
    profiles = spark.createDataFrame(
        [("s|ann", "ann@x.test", "Ann", "", True, D(2024, 1, 5)), ("s|ann", "mid@x.test", "Ann", "new", True, D(2024, 1, 4)),
         ("s|zoe", "zoe@x.test", "Zoe", "", False, D(2024, 1, 2)), ("s|cas", "cas@x.test", "Cas", "", False, D(2024, 1, 3)),
         ("s|zoe", "zoe@x.test", "Zoe B", "", True, D(2024, 1, 9))],
        "subject_id string, email string, name string, picture string, email_verified boolean, login_at timestamp_ntz",
    )
    after = users.upsert_users(stored, profiles)
    assert rows_of(after) == in_order(
        (4, "s|ann", "ann@x.test", "Ann", "", True, D(2023, 1, 1), D(2024, 1, 5), "admin", False, "{}"),
        (7, "s|bob", "bob@x.test", "Bob", "", False, D(2023, 1, 2), None, "viewer", True, None),
        (8, "s|zoe", "zoe@x.test", "Zoe B", "", True, D(2024, 1, 2), D(2024, 1, 9), "user", True, None),
        (9, "s|cas", "cas@x.test", "Cas", "", False, D(2024, 1, 3), D(2024, 1, 3), "user", True, None),
    )
    assert rows_of(users.lookup_users(after, ["s|cas", "s|cas", "s|ann", "s|nobody"]), "user_id", "name") == [(4, "Ann"), (9, "Cas")]
