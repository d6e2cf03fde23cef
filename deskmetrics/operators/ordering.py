"""Global row positions without gathering rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskmetrics.session import checkpoint_base


def with_global_position(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add a gap-free 1-based position in ``order`` without a single-partition window.

    The rows are range-partitioned and sorted, tagged with their partition and
    a within-partition sequence number, and checkpointed to the shared folder
    so that a retried task cannot see different range bounds. A row's position
    is its sequence number plus the row count of all earlier partitions; only
    one count per partition meets on a single task.
    """
    checkpoint_base(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_off")
    )
    local = F.col("_seq") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + local + F.lit(1))
        .drop("_pid", "_off", "_seq")
    )


# The place of a row in a sorted frame: its partition in the bits from 33 on, its row in that partition below.
PLACE = "_place"


def in_order(df: DataFrame, order: list, *columns) -> DataFrame:
    """The ``columns`` of a frame sorted over range partitions, each row with its place.

    A key with very many rows spreads over several partitions. The result is
    checkpointed, so places stay fixed; ``running_totals`` and ``previous_rows`` read it.
    """
    checkpoint_base(df.sparkSession)
    return df.orderBy(*order).select(*columns, F.monotonically_increasing_id().alias(PLACE)).checkpoint()


def _run() -> Column:
    return F.shiftright(PLACE, 33)


def _split_keys(rows: DataFrame, key: str) -> list:
    """Keys whose rows go on from one partition into a later one; at most one per partition."""
    ends = rows.groupBy(_run().alias("run")).agg(F.min_by(key, PLACE).alias("first"), F.max_by(key, PLACE).alias("last")).orderBy("run").collect()
    return sorted({a["last"] for a, b in zip(ends, ends[1:], strict=False) if a["last"] == b["first"]})


def _parts(rows: DataFrame, key: str, *totals: Column) -> tuple[DataFrame, WindowSpec] | None:
    """``totals`` of each partition's rows of every key that goes over a border, and the order of these partitions."""
    split = _split_keys(rows, key)
    if not split:
        return None
    parts = rows.where(F.col(key).isin(split)).groupBy(key, "_run").agg(*totals)
    return parts, Window.partitionBy(key).orderBy("_run")


def running_totals(rows: DataFrame, key: str, values: dict[str, Column], add=F.sum, join=lambda a, b: a + b) -> DataFrame:
    """Add totals of ``values`` over the rows of the same ``key`` up to and including each row.

    ``rows`` come from ``in_order``, sorted by ``key`` first; neither it nor the values are
    ever NULL. ``add`` is the aggregate, ``join`` combines two of its results. Each
    partition is totalled on its own; only what a key has in earlier partitions is joined.
    """
    marked = rows.select("*", _run().alias("_run"), *(v.alias(name) for name, v in values.items()))
    here = Window.partitionBy("_run", key).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, 0)
    found = _parts(marked, key, *(add(name).alias(name) for name in values))
    if found is None:
        return marked.select(*rows.columns, *(add(name).over(here).alias(name) for name in values))
    parts, order = found
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(key, "_run", *(add(name).over(earlier).alias(f"_{name}") for name in values))
    total = lambda name: F.coalesce(join(add(name).over(here), F.col(f"_{name}")), add(name).over(here))
    return marked.join(carried, [key, "_run"], "left").select(*rows.columns, *(total(name).alias(name) for name in values))


def previous_rows(rows: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
    """Add ``columns`` of the row before, as a struct ``name``; NULL on the first row of each ``key``.

    ``rows`` come from ``in_order``, sorted by ``key`` (never NULL) first.
    """
    marked = rows.withColumn("_run", _run())
    here = F.lag(F.struct(*columns)).over(Window.partitionBy("_run", key).orderBy(PLACE))
    found = _parts(marked, key, F.max_by(F.struct(*columns), PLACE).alias("_last"))
    if found is None:
        return marked.select(*rows.columns, here.alias(name))
    parts, order = found
    carried = parts.select(key, "_run", F.lag("_last").over(order).alias("_carried"))
    return marked.join(carried, [key, "_run"], "left").select(*rows.columns, F.coalesce(here, "_carried").alias(name))
