"""Documents that best match the words of each of many items.

Statistics of the items' terms are counted over all documents first. Then every task goes
over its documents in blocks. A block has a bitmap for each term; the bitmaps of an item's
terms, read across, give each document's presence mask. Documents with the same mask can
score no more than the mask's terms allow at their best. Masks are taken in order of that
bound, and the search ends as soon as no further one can reach the item's best documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from deskmetrics.llm.shipping import ship_package
from deskmetrics.llm.words import slices, split_words
from deskmetrics.session import checkpoint_base
from deskmetrics.sources.tables import read_table

BLOCK_DOCS = 8_192
BLOCK_POSTINGS = 2_000_000
PACK_TERMS = 32_768
"""Items are searched in packs with about this many terms; each pack is a pass over the documents."""


@dataclass
class Pack:
    """Items and their terms. Item i has the terms ``own[first[i]:first[i + 1]]``, as places in ``terms`` (sorted hashes)."""

    items: pa.Array
    first: np.ndarray
    own: np.ndarray
    terms: np.ndarray


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and the different ``terms`` (hashes) of every item that has any. Rows that share an id are one item."""
    ship_package()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                lists = pa.LargeListArray.from_arrays(pa.array(words.first, pa.int64()), pa.array(words.hashes.view(np.int64)))
                yield pa.record_batch([part.column("item_id"), lists.cast(pa.list_(pa.int64()))], ["item_id", "terms"])

    found = items.select("item_id", "text").mapInArrow(hashed, StructType([items.schema["item_id"]]).add("terms", ArrayType(LongType())))
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)


def _packed(items: DataFrame) -> Pack:
    table = items.toArrow().combine_chunks()
    lists = table.column("terms").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    ids = table.column("item_id").combine_chunks()
    hashes = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    terms, own = np.unique(hashes, return_inverse=True)
    return Pack(ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids, np.asarray(lists.offsets) - lists.offsets[0].as_py(), own, terms)


def _postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of words of each text; and text, term and count of every term in it, in order of text."""
    words = split_words(texts)
    place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = np.flatnonzero(terms[place] == words.hashes)
    owner = np.searchsorted(words.first, known, "right") - 1
    keys, counts = np.unique(owner * len(terms) + place[known], return_counts=True)
    return np.diff(words.first), keys // len(terms), keys % len(terms), counts


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Number of documents with words, of all their words, and of the documents that have each term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, documents, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch):
                sizes, _, found, _ = _postings(part.column(0), terms)
                having += np.bincount(found, minlength=len(terms))
                documents, total = documents + np.count_nonzero(sizes), total + int(sizes.sum())
        found = np.flatnonzero(having)
        yield pa.record_batch([pa.array(np.append(found, [-1, -2]), pa.int32()), pa.array(np.append(having[found], [documents, total]), pa.int64())], ["term", "n"])

    table = docs.select("text").mapInArrow(counted, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(table["term"].to_pylist(), table["n"].to_pylist(), strict=True))
    return counts.get(-1, 0), counts.get(-2, 0), np.array([counts.get(i, 0) for i in range(len(terms))], np.int64)


class Block:
    """Documents with a bitmap for each term, and the terms' counts in them."""

    def __init__(self, ids: np.ndarray, length: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray, n_terms: int):
        self.ids, self.length, self.width = ids, length, -(-len(ids) // 8) * 8
        order = np.argsort(term * self.width + doc)
        self.keys, self.count = (term * self.width + doc)[order], count[order]
        self.best = np.zeros(n_terms, np.int64)
        np.maximum.at(self.best, term, self.share(count, length[doc]))
        self.bitmaps = np.zeros((n_terms, self.width // 8), np.uint8)
        np.bitwise_or.at(self.bitmaps.reshape(-1), self.keys // 8, np.uint8(1) << (self.keys % 8).astype(np.uint8))

    @staticmethod
    def share(count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """A term's part in a document's score, before its weight."""
        return (1_000_000_000 * count) // (1_000 * count + 8 * length)

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different presence masks of ``terms`` (one row of 0 and 1 each), documents in order of mask, and where each mask's begin."""
        bits = np.unpackbits(self.bitmaps[terms], axis=1, bitorder="little")
        packed = np.packbits(np.pad(bits, ((0, -len(terms) % 64), (0, 0))), axis=0, bitorder="little")
        words = np.ascontiguousarray(packed.T).view(np.uint64)
        docs = np.flatnonzero(words.any(axis=1))
        docs = docs[np.lexsort(words[docs].T)]
        first = np.flatnonzero(np.append(True, (words[docs[1:]] != words[docs[:-1]]).any(axis=1))[: len(docs)])
        return bits[:, docs[first]].T, docs, np.append(first, len(docs))

    def scores(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents."""
        keys = terms[:, None] * self.width + docs
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        counts = np.where(self.keys[at] == keys, self.count[at], 0)
        return (weights[:, None] * self.share(counts, self.length[docs])).sum(axis=0)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best documents of this block and those that were ``best`` before it."""
        present, docs, first = self.masks(terms)
        bounds = present @ (weights * self.best[terms])
        order = np.argsort(-bounds, kind="stable")
        done, step = 0, 1
        while done < len(order):
            least = best[1][-1] if len(best[1]) == k else 1
            if bounds[order[done]] < least:
                break
            chosen = order[done : done + step]
            found = np.concatenate([docs[first[m] : first[m + 1]] for m in chosen])
            scores = self.scores(found, terms, weights)
            ids, scores = np.append(best[0], self.ids[found[scores > 0]]), np.append(best[1], scores[scores > 0])
            top = np.lexsort((ids, -scores))[:k]
            best, done, step = (ids[top], scores[top]), done + step, step * 2
        return best


def _blocks(batches: Iterator[pa.RecordBatch], terms: np.ndarray, documents: int, total: int) -> Iterator[Block]:
    """The documents with terms, in blocks of bounded size."""
    parts, n_docs, n_postings = [], 0, 0
    for batch in batches:
        for part in slices(batch):
            sizes, doc, term, count = _postings(part.column("text"), terms)
            kept, doc = np.unique(doc, return_inverse=True)
            length = 10 + (90 * sizes[kept] * documents) // max(total, 1)
            parts.append((part.column("doc_id").to_numpy(zero_copy_only=False)[kept], length, doc + n_docs, term, count))
            n_docs, n_postings = n_docs + len(kept), n_postings + len(doc)
            if n_docs >= BLOCK_DOCS or n_postings >= BLOCK_POSTINGS:
                yield Block(*map(np.concatenate, zip(*parts, strict=True)), len(terms))
                parts, n_docs, n_postings = [], 0, 0
    if n_postings:
        yield Block(*map(np.concatenate, zip(*parts, strict=True)), len(terms))


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents of each partition for one pack of items."""
    pack = _packed(items)
    documents, total, having = _statistics(docs, pack.terms)
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((pack, weights))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, weights = shared.value
        none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        found = [none] * len(pack.items)
        for block in _blocks(batches, pack.terms, documents, total):
            for i in range(len(found)):
                terms = pack.own[pack.first[i] : pack.first[i + 1]]
                found[i] = block.search(terms, weights[terms], k, found[i])
        owner = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
        ids, scores = (np.concatenate([none[0], *column]) for column in zip(*found, strict=True))
        yield pa.record_batch([pack.items.take(pa.array(owner)), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    schema = StructType([items.schema["item_id"]]).add("doc_id", "long").add("score", "long")
    return docs.select("doc_id", "text").mapInArrow(best, schema)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, pack_terms: int = PACK_TERMS) -> DataFrame:
    """For each item the ``k`` documents with the highest scores above 0: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` (long) and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are not read. A term is a run of letters, digits and characters beyond
    ASCII; case counts only beyond ASCII. Rare terms weigh more, and repeating one in a
    long document counts less. All arithmetic is in whole numbers, so results don't depend
    on how documents are dealt out. Equal scores go to the smaller id. Rows of ``items``
    that share an id are one item. Repeated documents are ranked one by one; those without
    an id take no part. Null and empty texts have no terms. Items without terms, and
    documents without any of an item's, give no rows.
    """
    checkpoint_base(docs.sparkSession)
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    terms = item_terms(items).checkpoint()
    packs = (terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // pack_terms + 1
    share = F.pmod(F.xxhash64(F.col("item_id").cast("string")), F.lit(packs))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    found = None
    for pack in range(packs):
        chosen = terms.where(share == pack)
        if not chosen.isEmpty():
            part = _search(docs, chosen, k)
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = terms.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
