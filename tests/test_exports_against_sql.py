"""Every export job equals its reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from deskmetrics.plans import export_reports as jobs
from deskmetrics.plans import reference_sql as ref
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows

CASES = {
    "map_fields": (jobs.map_fields, ref.MAP_FIELDS),
    "parse_dates": (jobs.parse_dates, ref.PARSE_DATES),
    "coerce_hours": (jobs.coerce_hours, ref.COERCE_HOURS),
    "clean_tickets": (jobs.clean_tickets, ref.CLEAN_TICKETS),
    "null_profile": (jobs.null_profile, ref.NULL_PROFILE),
    "mapping_preview": (jobs.mapping_preview, ref.MAPPING_PREVIEW),
    "import_preview": (jobs.import_preview, ref.IMPORT_PREVIEW),
    "validate_tickets": (jobs.validate_tickets, ref.VALIDATE_TICKETS),
    "export_quality_report": (jobs.export_quality_report, ref.EXPORT_QUALITY_REPORT),
    "load_tickets": (jobs.load_tickets, ref.LOAD_TICKETS),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    expected = duck_rows(duck_connection(tables_dir), sql)
    actual = spark_rows(job(spark, tables_dir))
    assert_same_rows(actual, expected, name)
