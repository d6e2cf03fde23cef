"""Classes of documents that are copies or near copies of one another.

Documents are compared by their sets of five-word shingles. Documents with the same set
are one node from the start. In signatures, shingles of long words, which are the rare
ones, weigh up to twice as much as others. Nodes whose signatures agree in a band share a bucket; each
is compared with a few leaders and linked to those with which the exact similarity of
their sets reaches the threshold. This joins most copies at two comparisons for each node
of a bucket, not the square of their number. Where a bucket then still holds several
classes, an exact search goes over its nodes: two similar sets share one of their rarest
shingles, so texts that only have a common template in common do not meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from deskmetrics.llm.dart_minhash import signatures
from deskmetrics.llm.key_filter import key_filter, may_contain
from deskmetrics.llm.shipping import ship_package
from deskmetrics.llm.words import Words, mix, slices, split_words
from deskmetrics.operators.components import components
from deskmetrics.session import checkpoint_base, stored
from deskmetrics.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RANK_BITS = 20
BANDS, ROWS = 16, 4
"""Pairs with a weighted similarity of 0.8 share at least one of 16 bands of 4 coordinates in 9,998 of 10,000 cases."""
HEAVY_BYTES = 50
"""Shingles whose words have this many bytes or more weigh 2, those of shorter words less, down to 1."""


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different shingles of every text, in order of hash, where each text's begin, and their weights.

    A text of fewer words, but not none, has one shingle of all its words. A shingle has
    the same weight in every text, so texts with the same set have the same signature.
    """
    hashes, first = words.shingles(SHINGLE)
    lengths = words.lengths(SHINGLE, first)
    sizes, owners = np.diff(words.first), np.repeat(np.arange(len(first) - 1), np.diff(first))
    for width in range(1, SHINGLE):
        short = np.flatnonzero(sizes == width)
        if len(short):
            all_words, begin = words.shingles(width)
            hashes, owners = np.append(hashes, all_words[begin[short]]), np.append(owners, short)
            lengths = np.append(lengths, words.lengths(width, begin)[begin[short]])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[: len(hashes)]
    return hashes[new], np.searchsorted(owners[new], np.arange(len(sizes) + 1)), 1 + np.minimum(lengths[order][new] / HEAVY_BYTES, 1)


def _set_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
    return mix(np.diff(sums[first]) + np.diff(first).astype(np.uint64))


def fingerprints(text: Column) -> Column:
    """``node`` (hash of the shingle set, null without words), ``size`` of the set, and ``bands`` of a text column."""
    ship_package()
    kinds = [("node", pa.int64()), ("size", pa.int32()), ("bands", pa.list_(pa.int64()))]

    @F.arrow_udf("struct<node: long, size: int, bands: array<long>>")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.array([], pa.struct(kinds))]
            for part in slices(pa.record_batch([texts], ["text"])):
                hashes, first, weights = shingle_sets(split_words(part.column(0)))
                rows = signatures(hashes, weights, first, BANDS * ROWS).reshape(-1, ROWS)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), len(part))
                for k in range(ROWS):
                    bands = mix(bands * np.uint64(31) + rows[:, k])
                size = np.diff(first)
                node = pa.array(_set_hashes(hashes, first).view(np.int64), mask=size == 0)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64)))
                parts.append(pa.StructArray.from_arrays([node, pa.array(size, pa.int32()), lists], fields=[pa.field(*kind) for kind in kinds]))
            yield pa.concat_arrays(parts)

    return prints.asNondeterministic()(text)


def wanted_sets(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``node`` and ``shingles`` (the upper halves of their hashes, as bytes) of texts whose node passes the filter ``wanted``."""
    ship_package()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first, _ = shingle_sets(split_words(part.column("text")))
                nodes = _set_hashes(hashes, first)
                kept = np.flatnonzero(may_contain(wanted, nodes) & (np.diff(first) > 0))
                kept = kept[np.unique(nodes[kept], return_index=True)[1]]
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                found = [short[first[i] : first[i + 1]].tobytes() for i in kept]
                yield pa.record_batch([pa.array(nodes[kept].view(np.int64)), pa.array(found, pa.binary())], ["node", "shingles"])

    return docs.select("text").mapInArrow(sets, "node long, shingles binary")


@F.arrow_udf(BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two sets of sorted hashes have at least the least similarity."""
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
        both = np.concatenate((a, b))
        both.sort(kind="stable")
        common = np.count_nonzero(both[1:] == both[:-1])
        out.append(common >= SIMILARITY * (len(both) - common) - 1e-9)
    return pa.array(out, pa.bool_())


def _compared(buckets: DataFrame, turn: int) -> DataFrame:
    """Each bucket's nodes beside leaders (``a``, ``a_size``, ``a_label``) of other classes.

    ``buckets`` has ``band``, ``node``, ``size``, ``weight`` and ``label`` (the class so
    far). The weight says how many nodes share a node's buckets; the original of many
    near copies has the highest, as each copy is closer to it than to other copies. A
    bucket with several classes has two leaders: at first its heaviest node and a random
    one, later the heaviest of two random classes.
    """
    draw = F.xxhash64("label", "band", F.lit(turn))
    entry = lambda first, second: F.struct(first.alias("first"), second.alias("second"), "node", "size", "label")
    one = F.min(entry(draw, -F.col("weight")))
    other = F.max(entry(draw if turn else F.lit(0).cast("long"), F.col("weight")))
    leaders = buckets.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"), one.alias("one"), other.alias("other")).where("low != high")
    leaders = stored(leaders.select("band", F.array_distinct(F.array(*(F.struct(f"{x}.node", f"{x}.size", f"{x}.label") for x in ("one", "other")))).alias("leaders")), "bucket_leaders")
    pairs = buckets.join(leaders, "band").select("node", "size", "label", F.explode("leaders").alias("leader"))
    return pairs.where("label != leader.label").select(F.col("leader.node").alias("a"), F.col("leader.size").alias("a_size"), F.col("leader.label").alias("a_label"), "node", "size", "label")


def _linked(compared: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of classes (``a`` and ``b``) with nodes whose sets are similar enough, compared shingle by shingle."""
    close = F.least("size", "a_size") >= SIMILARITY * F.greatest("size", "a_size")
    pairs = compared.where(close).select("a", F.col("node").alias("b"), "a_label", "label").distinct()
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    similar = pairs.join(side("b"), "b").join(side("a"), "a").where(_similar("a_set", "b_set"))
    return similar.select(F.least("a_label", "label").alias("a"), F.greatest("a_label", "label").alias("b")).distinct().checkpoint()


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (``node``, ``label``) after those that ``links`` connect have become one."""
    merged = components(links)
    moved = labels.join(merged.select(F.col("node").alias("label"), F.col("label").alias("new")), "label", "left").select("node", F.coalesce("new", "label").alias("label"))
    return moved.unionByName(merged.join(labels, "node", "left_anti")).checkpoint()


def _shingle_ranks(sets: DataFrame) -> np.ndarray:
    """How often the shingles of each of 2**RANK_BITS slots occur in ``sets``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(s.as_buffer(), np.uint32) for s in batch.column("shingles")]
            slots, n = np.unique(np.concatenate([np.zeros(0, np.uint32), *found]) >> np.uint32(32 - RANK_BITS), return_counts=True)
            yield pa.record_batch([pa.array(slots.astype(np.int32)), pa.array(n)], ["slot", "n"])

    found = sets.select("shingles").mapInArrow(counted, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    ranks = np.zeros(1 << RANK_BITS, np.int64)
    ranks[found["slot"].to_numpy()] = found["n"].to_numpy()
    return ranks


def _rare_shingles(sets: DataFrame, ranks: np.ndarray) -> DataFrame:
    """The rarest shingles of each set, one a row, with their place ``at`` in the order from rare to frequent.

    A set of n shingles has at least SIMILARITY * n in common with a similar one, so the
    first they share is among the others and one more.
    """

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, found, places = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
            for i, shingles in enumerate(batch.column("shingles")):
                own = np.frombuffer(shingles.as_buffer(), np.uint32)
                kept = len(own) - int(np.ceil(SIMILARITY * len(own) - 1e-6)) + 1
                found.append(own[np.lexsort((own, ranks[own >> np.uint32(32 - RANK_BITS)]))[:kept]])
                owners.append(np.full(len(found[-1]), i))
                places.append(np.arange(len(found[-1])))
            rows = batch.select(["node", "size", "label"]).take(pa.array(np.concatenate(owners)))
            yield pa.record_batch([*rows.columns, pa.array(np.concatenate(found).view(np.int32)), pa.array(np.concatenate(places).astype(np.int32))], ["node", "size", "label", "shingle", "at"])

    return sets.select("node", "size", "label", "shingles").mapInArrow(rare, "node long, size int, label long, shingle int, at int")


def _all_compared(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of nodes that can be similar, of different classes, from buckets with several classes.

    Columns are those of ``_compared``. Of each pair the smaller set is ``node``. It has
    more than SIMILARITY of its shingles in common with the larger, so fewer of its rare
    ones are needed. Nodes of a shingle's largest class are only compared with the others.
    """
    mixed = stored(buckets.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high"), "mixed_buckets")
    nodes = buckets.join(mixed, "band", "left_semi").select("node", "size", "label").distinct()
    nodes = nodes.join(sets, "node").checkpoint()
    rare = _rare_shingles(nodes, _shingle_ranks(nodes)).checkpoint()
    largest = rare.groupBy("shingle", "label").agg(F.count("*").alias("n")).groupBy("shingle").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("classes")).where("classes > 1")
    rare = rare.join(stored(largest.select("shingle", "main"), "shared_shingles"), "shingle").withColumn("in_main", F.expr("label = main")).drop("main").checkpoint()
    share = 2 * SIMILARITY / (1 + SIMILARITY)
    small = rare.where(F.col("at") <= F.col("size") * (1 - share) + 1e-6)
    large = rare.select("shingle", F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("label").alias("a_label"), F.col("at").alias("a_at"), F.col("in_main").alias("a_in_main"))
    common = (F.col("size") + F.col("a_size")) * (share / 2) - 1e-6
    fits = (F.struct("size", "node") < F.struct("a_size", "a")) & (F.col("label") != F.col("a_label")) & (F.col("size") - F.col("at") >= common) & (F.col("a_size") - F.col("a_at") >= common)
    pairs = lambda left, right: left.join(right, "shingle").where(fits).select("a", "a_size", "a_label", "node", "size", "label")
    return pairs(small.where("not in_main"), large).unionByName(pairs(small.where("in_main"), large.where("not a_in_main")))


def duplicate_classes(docs: DataFrame, turns: int = 2) -> DataFrame:
    """``doc_id``, ``text_hash``, ``class_id`` and ``is_first`` of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. One row of each class
    is its first, the one with the smallest ``doc_id`` (nulls last), and gives the class
    its id. Repeated rows are of one class. A text without words is like no other. Up to
    ``turns`` turns with leaders, fewer if one links no more, come before the exact search;
    their number changes the time it takes, not the classes.
    """
    checkpoint_base(docs.sparkSession)
    printed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(F.col("text")).alias("found"))
    printed = printed.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", "found.*").checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "row")
    nodes = printed.where("node is not null").groupBy("node").agg(F.min(first).alias("first"), F.first("size").alias("size"), F.first("bands").alias("bands")).checkpoint()
    buckets = nodes.select("node", "size", F.explode("bands").alias("band"))
    # Totals that meet the rows of their own keys are stored first: Spark splits a hot key's rows only if neither side of a join is an aggregate.
    shared = stored(buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared_buckets")
    buckets = buckets.join(shared, "band").withColumn("weight", F.sum("n").over(Window.partitionBy("node"))).drop("n").checkpoint()
    sets = wanted_sets(docs, key_filter(buckets.select("node"))).dropDuplicates(["node"]).checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).limit(0)
    labelled = lambda rows: rows.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    for turn in range(turns):
        links = _linked(_compared(labelled(buckets), turn), sets)
        if links.isEmpty():
            break
        labels = _merged(labels, links)
    labels = _merged(labels, _linked(_all_compared(labelled(buckets).checkpoint(), sets), sets))
    labelled = labelled(nodes.select("node", "first")).checkpoint()
    firsts = stored(labelled.groupBy("label").agg(F.min("first").alias("class")), "class_firsts")
    classes = labelled.join(firsts, "label").select("node", "class").checkpoint()
    alone = F.col("class").isNull()
    return printed.join(classes, "node", "left").select(
        "doc_id",
        "text_hash",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class.doc_id")).alias("class_id"),
        (alone | (F.col("class.row") == F.col("row"))).alias("is_first"),
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their classes, with all columns."""
    classes = duplicate_classes(docs).checkpoint()
    keys = classes.groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(F.max("is_first").alias("kept"), F.count("*").alias("rows")).where("kept")
    same = lambda found: docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    single, repeated = keys.where("rows = 1"), keys.where("rows > 1")
    return docs.join(single, same(single), "left_semi").unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every document, and whether the document stands for its class."""
    return duplicate_classes(read_table(spark, tables_dir, "documents")).select("doc_id", "class_id", "is_first")
