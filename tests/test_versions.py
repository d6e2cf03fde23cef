"""Ticket versions, backlog and refresh, on small made-up exports with hand-worked results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskmetrics.functions.numeric import plain_text
from deskmetrics.operators import backlog, quality
from deskmetrics.operators.cleaning import STORED_COLUMNS, calendar_columns
from deskmetrics.plans.table_jobs import refresh_tickets

D = dt.datetime
SCHEMA = (
    "ticket_id string, status string, assigned_technician string, assigned_team string, company_name string, "
    "problem_type string, priority string, category string, resolution_time_hours double, created_date timestamp_ntz, "
    "resolved_date timestamp_ntz, source_file string, loaded_at timestamp_ntz"
)


def version(ticket, status, load, tech="Ana", team="Ops", company="acme ", problem="Jam", priority="High", hours=None, day=1, end=None):
    created = None if day is None else D(2024, 3, 1, 12) + dt.timedelta(days=day - 1)
    return ticket, status, tech, team, company, problem, priority, "Printing", hours, created, end, f"f{load}", D(2024, 5, load)


@pytest.fixture()
def exports(spark):
    rows = [
        version("T1", "Open", 1),
        version("T1", "Resolved", 2, hours=5.0),
        version("T1", "Resolved", 2, hours=5.0),
        version("T1", "In Progress", 3, tech="Bo"),
        version("T2", "Closed", 1, tech="Bo", team=None, day=40),
        version("T2", "Open", 2, tech="Bo", day=40),
        version("T3", "Resolved", 1, company="ACME", hours=9.0, day=60),
        version("T4", "Resolved", 1, company=None, hours=8.0, priority="Odd"),
        version("", "Resolved", 1, company="Acme", hours=2.0),
        version("", "Resolved", 1, company="Acme", hours=2.0),
        version(None, "Open", 1, company="", day=None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_backlog_fills_days_and_leaves_unknown_ends_out(spark):
    rows = [
        version("A", "Resolved", 1, end=D(2024, 3, 3, 0, 10)),
        version("B", "Open", 1, day=5),
        version("C", "Closed", 1, day=6),
        version("D", "Resolved", 1, day=2, end=D(2024, 3, 2, 13)),
        version("E", "Resolved", 1, day=5, end=D(2024, 4, 9)),
        version("F", "Open", 1, day=None),
    ]
    tickets = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in backlog.ticket_backlog_daily(tickets).collect())
    assert got == [(f"2024-03-0{d}", n) for d, n in zip(range(1, 7), (1, 1, 0, 0, 2, 2), strict=True)]
    assert backlog.ticket_backlog_daily(tickets.where("created_date is null")).count() == 0


def test_overdue_tickets_exceed_their_threshold(spark):
    rows = [version("A", "Open", 1), version("B", "In Progress", 1, priority="Odd"), version("C", "Resolved", 1), version("D", "Open", 1, day=2)]
    tickets = spark.createDataFrame(rows, SCHEMA)
    late = backlog.overdue_open_tickets(tickets, as_of=D(2024, 3, 1, 20, 0, 0, 1)).collect()
    assert [(r.ticket_id, r.sla_threshold_hours) for r in late] == [("A", 8)] and late[0].open_hours > 8
    assert backlog.overdue_open_tickets(tickets, as_of=D(2024, 3, 1, 20)).count() == 0
    assert [r.ticket_id for r in backlog.overdue_open_tickets(tickets).collect()] == ["A"]
    assert backlog.overdue_open_tickets(tickets.limit(0)).count() == 0


def test_refresh_replaces_adds_and_rejects(spark, exports, scratch):
    cleaned = calendar_columns(exports)
    stored = cleaned.where("ticket_id in ('T1', 'T4')").withColumn("category", F.lit(" old")).select(*STORED_COLUMNS)
    kept = stored.where("ticket_id = 'T4'").withColumn("ticket_id", F.lit("Z9"))
    stored = stored.unionByName(kept).unionByName(kept)
    new = refresh_tickets(spark, cleaned, stored, f"{scratch}/new", f"{scratch}/rejects")
    got = sorted((r.ticket_id, r.status, r.category) for r in new.collect())
    assert got == [
        ("T1", "In Progress", "Printing"), ("T2", "Open", "Printing"), ("T3", "Resolved", "Printing"),
        ("T4", "Resolved", "Printing"), ("Z9", "Resolved", " old"), ("Z9", "Resolved", " old"),
    ]
    assert sorted(len(r.reasons) for r in spark.read.parquet(f"{scratch}/rejects").collect()) == [1, 1, 2]
    again = refresh_tickets(spark, cleaned, new, f"{scratch}/again", f"{scratch}/rejects_again")
    assert sorted(map(str, again.collect())) == sorted(map(str, new.collect()))


def test_one_row_of_a_shared_id_is_kept(spark):
    rows = [version("HOT", "Open", 1 + i % 9) for i in range(500)] + [version(f"T{i}", "Open", 1) for i in range(500)]
    checked = quality.validate_tickets(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(checked) == 499 and {tuple(r.reasons) for r in checked} == {("duplicate_ticket_id",)}


def test_numbers_are_written_without_exponent(spark):
    values = [1e7, -1.25e-5, 123456789.25, 0.1, 0.0, -3.0, 1e22, 5e-324, None]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_text(F.col("v"))).collect()]
    assert texts[:6] == ["10000000.0", "-0.0000125", "123456789.25", "0.1", "0.0", "-3.0"] and texts[-1] is None
    assert [float(t) for t in texts[:-1]] == values[:-1] and not any("E" in t for t in texts[:-1])
