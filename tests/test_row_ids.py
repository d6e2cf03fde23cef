"""Validation finds the same duplicates however its input was shuffled."""

from __future__ import annotations

import pytest

from deskmetrics.operators import quality
from deskmetrics.plans import export_reports as jobs
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("shuffled", [lambda df: df, lambda df: df.repartition(7), lambda df: df.orderBy("problem_type")], ids=["as read", "dealt out", "sorted"])
def test_duplicates_do_not_depend_on_a_shuffle(spark, odd, shuffled):
    found = quality.validate_tickets(shuffled(jobs.cleaned_exports(spark, odd)))
    assert_same_rows(spark_rows(found), spark_rows(jobs.validate_tickets(spark, odd)), "validation")
