"""Running totals and previous rows of keys that go over several partitions, against plain loops."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from deskmetrics.operators import ordering


@pytest.fixture()
def many_partitions(spark):
    """Keeps small partitions apart."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_totals_and_previous_rows_cross_partitions(spark, many_partitions):
    draw = random.Random(2)
    # One key holds most rows, so it fills several partitions.
    rows = [(draw.choice(["a", "b", "hot", "hot", "hot", "hot"]), i, draw.randrange(100)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, i long, v long").repartition(7)
    placed = ordering.in_order(df, ["k", "i"], "k", "i", "v")
    assert placed.where("k = 'hot'").select(F.shiftright(ordering.PLACE, 33)).distinct().count() > 2
    sums = ordering.running_totals(placed, "k", {"total": F.col("v"), "n": F.lit(1)})
    mixed = ordering.running_totals(placed, "k", {"mix": F.col("v")}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    before = ordering.previous_rows(placed, "k", ["i", "v"], "before")
    expected, state = {}, {}
    for k, i, v in sorted(rows):
        total, n, mix, last = state.get(k, (0, 0, 0, None))
        expected[i] = (total + v, n + 1, mix ^ v, last)
        state[k] = (total + v, n + 1, mix ^ v, (i, v))
    assert {r["i"]: (r["total"], r["n"]) for r in sums.collect()} == {i: e[:2] for i, e in expected.items()}
    assert {r["i"]: r["mix"] for r in mixed.collect()} == {i: e[2] for i, e in expected.items()}
    assert {r["i"]: r["before"] and tuple(r["before"]) for r in before.collect()} == {i: e[3] for i, e in expected.items()}


def test_no_rows(spark):
    placed = ordering.in_order(spark.createDataFrame([], "k string, v long"), ["k"], "k", "v")
    assert ordering.running_totals(placed, "k", {"n": F.lit(1)}).count() == 0
    assert ordering.previous_rows(placed, "k", ["v"], "before").count() == 0
