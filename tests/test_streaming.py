"""Streams equal the batch jobs over the same rows, whatever the batching, across a restart."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from deskmetrics.operators import metrics, sync, users
from deskmetrics.operators.cleaning import STORED_COLUMNS, clean_tickets
from deskmetrics.plans import export_reports, ticket_reports, user_jobs
from deskmetrics.sources.tables import read_header_map, read_table, table_path
from deskmetrics.streaming import jobs as streams
from tests.compare import assert_same_rows, spark_rows


def land_in_parts(tables_dir: str, name: str, landing: Path, parts: int, seed: int = 7) -> list[Path]:
    """Split a table into shuffled files, to be moved into the landing folder in turns."""
    table = pq.read_table(table_path(tables_dir, name))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    staged = landing.parent / f"{landing.name}-staged"
    staged.mkdir(parents=True)
    files = []
    for i in range(parts):
        chunk = table.take(order[i::parts])
        f = staged / f"part-{i:03d}.parquet"
        pq.write_table(chunk, f)
        files.append(f)
    landing.mkdir(parents=True)
    return files


def arrive(files: list[Path], landing: Path) -> None:
    for f in files:
        f.rename(landing / f.name)


def _run(query) -> None:
    query.awaitTermination()


def test_daily_volume_and_sla_streams_resume(spark, odd, tmp_path):
    landing = tmp_path / "landing"
    files = land_in_parts(odd, "ticket_exports", landing, parts=6)
    schema = read_table(spark, odd, "ticket_exports").schema
    hm = read_header_map(spark, odd)
    policy = ticket_reports.sla_policy(spark, odd)
    work = tmp_path / "work"

    def run_both():
        s1 = streams.file_stream(spark, str(landing), schema, max_files_per_trigger=2)
        _run(streams.start_daily_volume(s1, hm, f"{work}/daily", f"{work}/ck_daily"))
        s2 = streams.file_stream(spark, str(landing), schema, max_files_per_trigger=2)
        _run(streams.start_sla_compliance(s2, hm, policy, f"{work}/sla", f"{work}/ck_sla"))

    arrive(files[:3], landing)
    run_both()
    arrive(files[3:], landing)
    run_both()
    cleaned = export_reports.cleaned_exports(spark, odd)
    assert_same_rows(spark_rows(spark.read.parquet(f"{work}/daily")), spark_rows(metrics.trend_daily(cleaned)), "daily")
    assert_same_rows(
        spark_rows(spark.read.parquet(f"{work}/sla")), spark_rows(metrics.sla_compliance(cleaned, policy)), "sla"
    )


def test_ticket_sync_stream_resume(spark, odd, tmp_path):
    landing = tmp_path / "landing"
    files = land_in_parts(odd, "ticket_exports", landing, parts=5, seed=11)
    schema = read_table(spark, odd, "ticket_exports").schema
    hm = read_header_map(spark, odd)
    stored = ticket_reports.stored_tickets(spark, odd)
    work = tmp_path / "work"
    for batch in (files[:2], files[2:]):
        arrive(batch, landing)
        s = streams.file_stream(spark, str(landing), schema, max_files_per_trigger=1)
        _run(streams.start_ticket_sync(s, hm, stored, f"{work}/log", f"{work}/ck"))
    added = streams.added_tickets(spark, f"{work}/log")
    cleaned = clean_tickets(read_table(spark, odd, "ticket_exports"), hm)
    missing = cleaned.where(F.col("ticket_id").isNotNull()).join(stored.select("ticket_id"), "ticket_id", "left_anti")
    expected = sync.latest_versions(missing, STORED_COLUMNS)
    rows = spark_rows(added)
    assert len({r[0] for r in rows}) == len(rows)
    assert_same_rows(rows, spark_rows(expected), "added tickets")


def test_login_sync_stream_matches_batch_and_keeps_ids(spark, odd, tmp_path):
    landing = tmp_path / "landing"
    files = land_in_parts(odd, "login_records", landing, parts=4, seed=5)
    schema = read_table(spark, odd, "login_records").schema
    start_users = user_jobs.app_users(spark, odd)
    work = tmp_path / "work"
    arrive(files[:2], landing)
    s = streams.file_stream(spark, str(landing), schema, max_files_per_trigger=1)
    _run(streams.start_login_sync(s, start_users, f"{work}/log", f"{work}/ids", f"{work}/ck"))
    given_first = {r.subject_id: r.user_id for r in spark.read.parquet(f"{work}/ids").collect()}
    arrive(files[2:], landing)
    s = streams.file_stream(spark, str(landing), schema, max_files_per_trigger=1)
    _run(streams.start_login_sync(s, start_users, f"{work}/log", f"{work}/ids", f"{work}/ck"))
    final = streams.current_users(spark, start_users, f"{work}/log", f"{work}/ids")
    batch = users.upsert_users(start_users, users.normalize_profiles(read_table(spark, odd, "login_records")))

    start_ids = {r.subject_id: r.user_id for r in start_users.collect()}
    top = max(start_ids.values())
    got = {r.subject_id: r for r in final.collect()}
    want = {r.subject_id: r for r in batch.collect()}
    assert got.keys() == want.keys()
    new_ids = [got[s].user_id for s in got if s not in start_ids]
    assert len(set(new_ids)) == len(new_ids) and all(i is not None and i > top for i in new_ids)
    for s, uid in given_first.items():
        assert got[s].user_id == uid
    fields = [c for c in users.USER_COLUMNS if c != "user_id"]
    for s in want:
        assert [got[s][c] for c in fields] == [want[s][c] for c in fields], s
        if s in start_ids:
            assert got[s].user_id == want[s].user_id
