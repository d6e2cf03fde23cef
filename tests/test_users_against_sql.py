"""User-table jobs equal their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from deskmetrics.plans import reference_sql as ref
from deskmetrics.plans import user_jobs as jobs
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows

CASES = {
    "normalize_profiles": (jobs.normalize_profiles, ref.NORMALIZE_PROFILES),
    "lookup_users": (jobs.lookup_users, ref.LOOKUP_USERS),
    "users_with_role": (jobs.users_with_role, ref.USERS_WITH_ROLE),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    expected = duck_rows(duck_connection(tables_dir), sql)
    actual = spark_rows(job(spark, tables_dir))
    assert_same_rows(actual, expected, name)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sync_user_logins_matches_reference_sql(spark, request, folder, scratch):
    tables_dir = request.getfixturevalue(folder)
    expected = duck_rows(duck_connection(tables_dir), ref.SYNC_USER_LOGINS)
    actual = spark_rows(jobs.sync_user_logins(spark, tables_dir, out_dir=f"{scratch}/snapshot"))
    assert_same_rows(actual, expected, "sync_user_logins")
