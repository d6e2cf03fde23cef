"""Physical plans: no Python workers in report jobs, filters and column pruning reach the scan."""

from __future__ import annotations

import inspect

import pytest

from deskmetrics.plans import export_reports, ticket_reports

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def report_jobs():
    for module in (ticket_reports, export_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


@pytest.mark.parametrize("name, job", list(report_jobs()), ids=[n for n, _ in report_jobs()])
def test_report_jobs_stay_in_the_jvm(spark, sf001, capsys, name, job):
    text = plan_text(job(spark, sf001), capsys)
    assert not [n for n in PYTHON_NODES if n in text], name


def test_date_range_filter_reaches_the_scan(spark, sf001, capsys):
    text = plan_text(ticket_reports.filter_date_range(spark, sf001), capsys)
    assert "GreaterThanOrEqual(created_date," in text and "LessThan(created_date," in text


def test_source_filter_reaches_the_scan(spark, sf001, capsys):
    text = plan_text(ticket_reports.filter_source(spark, sf001, "2024-01-01", "2024-06-30", "Resolved"), capsys)
    assert "EqualTo(status,Resolved)" in text and "LessThanOrEqual(created_date," in text


def test_trends_read_only_the_creation_time(spark, sf001, capsys):
    text = plan_text(ticket_reports.trend_weekly(spark, sf001), capsys)
    assert "ReadSchema: struct<created_date:timestamp_ntz>" in text


def test_volume_reads_only_its_dimension(spark, sf001, capsys):
    text = plan_text(ticket_reports.volume_by_status(spark, sf001), capsys)
    assert "ReadSchema: struct<status:string>" in text


def test_version_history_shuffles_each_column_once(spark, sf001, capsys):
    capsys.readouterr()
    export_reports.export_version_history(spark, sf001).explain()
    text = capsys.readouterr().out
    assert text.count("Exchange ") == 1
    assert "struct(" not in text
