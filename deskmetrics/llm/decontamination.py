"""Documents that contain passages of benchmark items.

An item's windows are its runs of ``WINDOW`` words. A document that contains a window
contains every shingle (run of ``SHINGLE`` words) of it, so one shingle is enough to join
on: the rarest in the corpus. Documents are first thinned out by a small filter of those
shingles. What joins is kept if the window fits into the document at that position
(length and positional bounds) and all its words are there, one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm.key_filter import key_filter, may_contain
from deskmetrics.llm.shipping import ship_package
from deskmetrics.llm.words import Words, slices, split_words
from deskmetrics.session import checkpoint_base
from deskmetrics.sources.tables import read_table

WINDOW = 13
SHINGLE = 3


def _windows_of(words: Words, i: int) -> Iterator[tuple[int, int]]:
    """First and last word of each window of text i. A shorter text is one window."""
    first, last = words.first[i], words.first[i + 1]
    if last > first:
        length = min(last - first, WINDOW)
        yield from ((at, at + length) for at in range(first, last - length + 1))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``words``, ``shingles`` (hashes, in order) and ``items`` (ids) of every different window."""
    ship_package()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                hashes = {width: words.shingles(width) for width in range(1, SHINGLE + 1)}
                rows = []
                for i, item in enumerate(part.column("item").to_pylist()):
                    for a, b in _windows_of(words, i):
                        width = min(SHINGLE, b - a)
                        found, first = hashes[width]
                        at = first[i] + a - words.first[i]
                        rows.append((item, words.text(a, b), found[at : at + b - a - width + 1].view(np.int64).tolist()))
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                types = (pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["item", "words", "shingles"])

    texts = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    found = texts.mapInArrow(windows, "item string, words array<string>, shingles array<long>")
    return found.groupBy("words", "shingles").agg(F.collect_set("item").alias("items"))


def shingle_counts(docs: DataFrame, needed: np.ndarray, widths: list[int]) -> DataFrame:
    """How often each ``shingle`` that the filter ``needed`` lets pass occurs in all texts (``n``)."""
    ship_package()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                found = np.concatenate([words.shingles(width)[0] for width in widths])
                values, counts = np.unique(found[may_contain(needed, found)], return_counts=True)
                yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    return docs.select("text").mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def candidate_places(text: Column, wanted: np.ndarray, widths: list[int]) -> Column:
    """Number of words of a text, and each place where a shingle passes the filter ``wanted``.

    A place has the shingle, its position, the words around it that a window could
    span, and how many of them come before it.
    """
    ship_package()
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("words", pa.list_(pa.string()))])

    @F.arrow_udf("struct<n_words: long, places: array<struct<shingle: long, at: long, before: int, words: array<string>>>>")
    def places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, found = [np.zeros(0, np.int64)], []
            for part in slices(pa.record_batch([texts], ["text"])):
                words = split_words(part.column(0))
                here: list[list[tuple]] = [[] for _ in range(len(part))]
                for width in widths:
                    hashes, first = words.shingles(width)
                    around = WINDOW - width if width == SHINGLE else 0
                    hits = np.flatnonzero(may_contain(wanted, hashes))
                    owners = np.searchsorted(first, hits, "right") - 1
                    for hit, i in zip(hits.tolist(), owners.tolist(), strict=True):
                        at = words.first[i] + hit - first[i]
                        low, high = max(at - around, words.first[i]), min(at + width + around, words.first[i + 1])
                        here[i].append({"shingle": int(hashes[hit].view(np.int64)), "at": at - words.first[i], "before": at - low, "words": words.text(low, high)})
                sizes.append(np.diff(words.first))
                found += here
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(sizes), pa.int64()), pa.array(found, pa.list_(place))], ["n_words", "places"])

    return places.asNondeterministic()(text)


def rarest_shingles(windows: DataFrame, docs: DataFrame) -> tuple[DataFrame, list[int]]:
    """Each window with its rarest ``shingle`` in ``docs`` and that one's ``offset``; and the widths of shingles.

    A window with a shingle that no text has can't occur and is left out.
    """
    width = F.least(F.size("words"), F.lit(SHINGLE))
    widths = sorted(r[0] for r in windows.select(width).distinct().collect())
    if not widths:
        return windows.select("words", "items", F.lit(0).cast("long").alias("shingle"), F.lit(0).alias("offset")), widths
    placed = windows.select(F.xxhash64("words").alias("window"), F.posexplode("shingles").alias("offset", "shingle"))
    counts = shingle_counts(docs, key_filter(placed.select("shingle")), widths)
    known = placed.join(counts, "shingle", "left").groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"))
    kept = known.where("rarest.n > 0").select("window", "rarest.shingle", "rarest.offset")
    return windows.withColumn("window", F.xxhash64("words")).join(kept, "window").select("words", "items", "shingle", "offset"), widths


def find_contamination(docs: DataFrame, benchmark: DataFrame, one_in: int = 20) -> DataFrame:
    """For each row of ``docs`` how much of it comes from ``benchmark`` items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are not read. Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words
    inside windows of items), ``items`` (their ids as strings, sorted) and ``contaminated``:
    at least one word in ``one_in`` is hit. Items without an id count as hits, but ``items``
    can't name them. Null texts have no words; repeated rows stay.
    """
    checkpoint_base(docs.sparkSession)
    windows, widths = rarest_shingles(benchmark_windows(benchmark).checkpoint(), docs)
    windows = windows.checkpoint()
    found = candidate_places(F.col("text"), key_filter(windows.select("shingle")), widths)
    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), found.alias("found")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", "found.*").checkpoint()
    places = scanned.select("row", F.explode("places").alias("place")).select("row", "place.*").withColumnRenamed("words", "around")
    begin = F.col("before") - F.col("offset")
    fits = (begin >= 0) & (begin + F.size("words") <= F.size("around"))
    same = F.slice("around", F.greatest(begin, F.lit(0)) + 1, F.size("words")) == F.col("words")
    matches = places.join(windows, "shingle").where(fits & same).select("row", F.struct((F.col("at") - F.col("offset")).alias("start"), (F.col("at") - F.col("offset") + F.size("words")).alias("end")).alias("span"), "items")
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("to"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(F.greatest(done["to"], s["end"]).alias("to"), (done["n"] + F.greatest(s["end"] - F.greatest(done["to"], s["start"]), F.lit(0))).alias("n")),
        lambda done: done["n"],
    )
    hits = matches.groupBy("row").agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
    hits = hits.select("row", covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    joined = scanned.select("row", "doc_id", "text_hash", "n_words").join(hits, "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return joined.select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found in it."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
