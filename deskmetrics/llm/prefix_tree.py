"""The tree of beginnings that conversations share.

Each different sequence of first turns is a node; the conversations that begin with it are
its members. The tree shows what a model that keeps its state for a shared beginning need
not read again. A beginning is told by two 64-bit hashes that each turn is mixed into, so
texts are moved once, and very long conversations spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.shipping import ship_package
from deskmetrics.llm.tree_sums import subtree_sums
from deskmetrics.operators.ordering import in_order, running_totals

WORD = r"[^\x20\x09-\x0D]+"
KEY = ["depth", "left", "right"]


def conversation_beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, two hashes of all turns so far, two of this turn alone, and its ``words``."""
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    said = turns.where("conv_id is not null").select("conv_id", "turn", text("role"), text("text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    placed = in_order(said, order, "conv_id", F.xxhash64("role", "text").alias("one"), F.xxhash64("text", F.lit(7), "role").alias("two"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    numbered = running_totals(placed, "conv_id", {"depth": F.lit(1).cast("long")}).withColumns({"own_left": F.xxhash64("depth", "one"), "own_right": F.xxhash64("two", "depth")})
    return running_totals(numbered, "conv_id", {"left": F.col("own_left"), "right": F.col("own_right")}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` names
    more conversations by ``conv_id``, which may be without turns. Other columns are not
    read. Turns are in order of number (nulls first), then role and text; null roles and
    texts are empty, and repeated rows are turns of their own. Rows without a conversation
    are left out; without conversations there is no tree.

    A node is named by its ``depth`` in turns and its smallest member, ``conv_id``. It has
    ``parent_conv_id`` (null for the root), ``n_convs`` members, ``n_children``,
    ``n_leaves`` (nodes of its subtree without children) and ``saved_tokens``: over its
    subtree, the words of each node's last turn times its members but one. The other frame
    has ``conv_id`` and the node's ``node_conv_id`` and ``depth``.
    """
    begun = conversation_beginnings(turns).checkpoint()
    ids = begun.select("conv_id").distinct()
    ids = ids if conversations is None else ids.unionByName(conversations.where("conv_id is not null").select("conv_id")).distinct()
    count = F.count("*").alias("n_convs")
    zero = F.lit(0).cast("long")
    whole = ids.agg(F.min("conv_id").alias("conv_id"), count).where("n_convs > 0").select(*(zero.alias(k) for k in KEY), "conv_id", "n_convs", zero.alias("words"), zero.alias("own_left"), zero.alias("own_right"))
    nodes = begun.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), count, *(F.max(c).alias(c) for c in ("words", "own_left", "own_right"))).unionByName(whole)
    nodes = nodes.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("left").alias("up_left"), F.col("right").alias("up_right"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    up = nodes.withColumns({"up_left": F.expr("left ^ own_left"), "up_right": F.expr("right ^ own_right")})
    linked = up.join(above, ["depth", "up_left", "up_right"], "left").select("id", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "words").checkpoint()
    children = linked.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    linked = linked.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", zero)).checkpoint()
    sums = subtree_sums(linked.select("id", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    tree = linked.join(sums, "id").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    last = begun.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end"))
    last = ids.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"end.{k}", zero).alias(k) for k in KEY))
    return tree, last.join(nodes.select(*KEY, F.col("conv_id").alias("node_conv_id")), KEY).select("conv_id", "node_conv_id", "depth")


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids, joined by commas, of the conversations that end at each node.

    A node's sorted ids stream through one task, which keeps only the digest's state.
    """
    ship_package()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = ["node_conv_id", "depth", "ends_sha256"], [pa.int64(), pa.int64(), pa.string()]
        node, state = None, sha256()
        for batch in batches:
            owner, depth, ids = (batch.column(c).to_numpy() for c in ("node_conv_id", "depth", "conv_id"))
            cuts = [0, *(np.flatnonzero((owner[1:] != owner[:-1]) | (depth[1:] != depth[:-1])) + 1).tolist(), len(ids)]
            done = []
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b == a:
                    continue
                text = ",".join(map(str, ids[a:b].tolist()))
                if node == (owner[a], depth[a]):
                    text = f",{text}"
                else:
                    done += [] if node is None else [(*node, state.hexdigest())]
                    node, state = (owner[a], depth[a]), sha256()
                state.update(text.encode())
            yield pa.record_batch([pa.array([d[i] for d in done], kind) for i, kind in enumerate(kinds)], names)
        if node is not None:
            yield pa.record_batch([pa.array([x], kind) for x, kind in zip((*node, state.hexdigest()), kinds, strict=True)], names)

    grouped = ends.select(*(F.col(c).cast("long").alias(c) for c in ("node_conv_id", "depth", "conv_id"))).repartition("node_conv_id", "depth")
    return grouped.sortWithinPartitions("node_conv_id", "depth", "conv_id").mapInArrow(digests, "node_conv_id long, depth long, ends_sha256 string")


def described_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_tree``, each with a digest of the conversations that end there."""
    tree, ends = prefix_tree(turns, conversations)
    found = end_digests(ends).withColumnRenamed("node_conv_id", "conv_id")
    return tree.join(found, ["conv_id", "depth"], "left").select(*tree.columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
