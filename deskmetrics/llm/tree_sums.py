"""Sums over every subtree of a forest, in few join rounds however deep the trees are.

This is parallel tree contraction. Each round first rakes the leaves: they give their sums
to their parents. Then it compresses chains: of nodes with a single child, those that are
marked while their parent is not are taken out, and their child moves up. Both keep the
sums of all nodes that remain, so a tree of n nodes is gone after some log(n) rounds. At
last the nodes taken out are put back: each one's sum is what it had gathered by then and
the sum of the child below it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.session import stored


def _marked(node: str, depth: str, turn: int) -> Column:
    """Marks about half of all nodes. By turns it is a digit of the depth, which halves long chains, and a coin toss."""
    return F.shiftright(depth, turn // 2) % 2 == 1 if turn % 2 == 0 else F.xxhash64(node, F.lit(turn)) % 2 == 0


def _plus(rows: DataFrame, more: DataFrame, values: list[str]) -> DataFrame:
    """Add to the values of ``rows`` those of ``more`` with the same ``id``; ``more`` has an id several times."""
    added = more.groupBy("id").agg(*(F.sum(v).alias(f"_{v}") for v in values))
    total = {v: F.col(v) + F.coalesce(f"_{v}", F.lit(0).cast("long")) for v in values}
    return rows.join(added, "id", "left").select(*(total.get(c, F.col(c)).alias(c) for c in rows.columns))


def _unfold(taken: DataFrame, known: DataFrame, values: list[str]) -> DataFrame:
    """Sums of the nodes taken out. Following the nodes ``below`` two at a time resolves all chains of them."""
    below = lambda rows: rows.select(F.col("id").alias("below"), *(F.col(v).alias(f"_{v}") for v in values), *(F.col(c).alias("_next") for c in rows.columns if c == "below"))
    total = [(F.col(v) + F.coalesce(f"_{v}", F.lit(0).cast("long"))).alias(v) for v in values]
    while True:
        followed = taken.join(below(taken), "below", "left").select("id", F.coalesce("_next", "below").alias("below"), *total, F.col("_next").isNotNull().alias("moved"))
        taken = stored(followed, "tree_taken")
        if taken.where("moved").isEmpty():
            break
        taken = taken.drop("moved")
    return taken.drop("moved").join(below(known), "below").select("id", *total)


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and the sums of ``values`` (long, not null) over the subtree of every node, itself included.

    ``nodes`` has ``id`` (unique), ``parent`` (an id, null for roots), ``depth`` (0 for
    roots, else one more than the parent's) and ``values``. A parent with very many
    children gets their sums partly added up.
    """
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("children"))
    live = nodes.select("id", "parent", F.col("depth").cast("long").alias("depth"), (F.col("depth") - 1).cast("long").alias("up"), *values).join(children, "id", "left").withColumn("children", F.coalesce("children", F.lit(0).cast("long")))
    live = stored(live, "tree_live")
    summed, taken, moved, turn = [], [], None, 0
    sums = lambda name: [F.col(name).alias("id"), *values]
    while True:
        leaf = F.col("children") == 0
        summed.append(live.where(leaf).select("id", *values))
        given = live.where(leaf & F.col("parent").isNotNull()).select(*sums("parent"), F.lit(-1).cast("long").alias("children"))
        if moved is not None:
            given = given.unionByName(moved.withColumn("children", F.lit(0).cast("long")))
        rest = _plus(live.where(~leaf), given, [*values, "children"])
        out = (F.col("children") == 1) & F.col("parent").isNotNull() & _marked("id", "depth", turn) & ~_marked("parent", "up", turn)
        above = rest.where(out).select(F.col("id").alias("parent"), F.col("parent").alias("_parent"), F.col("up").alias("_up"), *(F.col(v).alias(f"_{v}") for v in values))
        joined = stored(rest.where(~out).join(above, "parent", "left"), "tree_live")
        if joined.isEmpty():  # roots are never taken out, so no tree is left
            break
        gone = joined.where("_parent is not null")
        taken.append(gone.select(F.col("parent").alias("id"), F.col("id").alias("below"), *(F.col(f"_{v}").alias(v) for v in values)))
        moved = gone.select(F.col("_parent").alias("id"), *(F.col(f"_{v}").alias(v) for v in values))
        live = joined.select("id", F.coalesce("_parent", "parent").alias("parent"), "depth", F.coalesce("_up", "up").alias("up"), *values, "children")
        turn += 1
    known = reduce(DataFrame.unionByName, summed)
    return known.unionByName(_unfold(reduce(DataFrame.unionByName, taken), known, values)) if taken else known
