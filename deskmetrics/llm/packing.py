"""Packs tokenized documents into as few training sequences of fixed length as it can.

Documents longer than a sequence are cut; all pieces stay whole. Groups of pieces are
first packed by best fit. Then a local search goes over sequences with room left: the
fuller ones take tokens from the emptier by moving a piece, or by exchanging one piece for
a longer one or for two. Every step raises the sum of squared fills, so some sequences
fill up while others become empty and go. What a group can't fill meets that of other
groups in a later turn.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from deskmetrics.llm.shipping import ship_package
from deskmetrics.llm.word_bpe import WordTokenizer
from deskmetrics.llm.words import slices
from deskmetrics.session import checkpoint_base
from deskmetrics.sources.tables import read_table

CAPACITY = 2_048
GROUP_PIECES = 8_192
OPEN_SHARE = 64
"""One piece in so many, at most, goes on from a group to the next turn."""


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Every document's tokens in pieces: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``token_ids``.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. A document's tokens
    are those of its text, then ``end_id``. If they are more than ``capacity``, they are
    cut into pieces of that many tokens and a last one of the rest. Null counts as empty;
    repeated rows are documents of their own. ``token_ids`` are little-endian unsigned
    32-bit integers.
    """
    ship_package()
    tokenizer = docs.sparkSession.sparkContext.broadcast(WordTokenizer(tokenizer_path))
    names = ["doc_id", "piece", "start", "length", "token_ids"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=8 << 20):
                ids, first = tokenizer.value.encode(part.column("text"))
                ids = np.insert(ids, first[1:], np.uint32(end_id)).astype("<u4")
                first = first + np.arange(len(first))
                sizes = np.diff(first)
                counts = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(sizes[owner] - start, capacity)
                at = first[owner] + start
                data = pa.array([ids[a:b].tobytes() for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)], pa.binary())
                yield pa.record_batch([part.column("doc_id").take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), data], names)

    schema = StructType([docs.schema["doc_id"]]).add("piece", "integer").add("start", "long").add("length", "long").add("token_ids", "binary")
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack lengths, longest first, each into the fullest bin that has room for it."""
    bins, free, rooms = [], defaultdict(list), 0  # bit r of rooms: some bin has room for exactly r
    for n in sorted(lengths, reverse=True):
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            chosen = free[room].pop()
            rooms ^= (not free[room]) << room
        else:
            room = capacity
            bins.append([])
            chosen = len(bins) - 1
        bins[chosen].append(n)
        free[room - n].append(chosen)
        rooms |= 1 << (room - n)
    return bins


class _Donors:
    """Pieces of the bins that can still give some away, found by length."""

    def __init__(self, bins: list[list[int]], capacity: int):
        self.bins, self.capacity, self.holders = bins, capacity, defaultdict(Counter)
        self.lengths = self.mirrored = 0  # bit n, or bit capacity - n: some bin holds a piece of n tokens

    def add(self, n: int, where: int) -> None:
        self.holders[n][where] += 1
        self.lengths |= 1 << n
        self.mirrored |= 1 << (self.capacity - n)

    def remove(self, n: int, where: int) -> None:
        self.holders[n][where] -= 1
        if not self.holders[n][where]:
            del self.holders[n][where]
        if not self.holders[n]:
            self.lengths ^= 1 << n
            self.mirrored ^= 1 << (self.capacity - n)

    def one(self, most: int) -> int:
        """The longest piece of at most ``most`` tokens, or 0."""
        return (self.lengths & ((1 << (most + 1)) - 1)).bit_length() - 1 if self.lengths and most > 0 else 0

    def two(self, most: int, above: int) -> tuple[int, int] | None:
        """Two pieces with the most tokens together, more than ``above`` and at most ``most``."""
        least = (self.lengths & -self.lengths).bit_length() - 1
        for total in range(most, max(above, 2 * least - 1), -1):
            both = self.lengths & (self.mirrored >> (self.capacity - total))
            while both:
                n = both.bit_length() - 1
                if 2 * n != total or self.holders[n].total() > 1:
                    return n, total - n
                both ^= 1 << n
        return None


def _best_exchange(own: list[int], room: int, donors: _Donors) -> tuple[int, int, tuple[int, ...]]:
    """Tokens gained, the piece given away (0: none) and those taken, for the exchange that fills a bin best."""
    best = (0, 0, ())
    for given in [0, *sorted(set(own))]:
        taken = donors.one(given + room)
        if taken - given > best[0]:
            best = (taken - given, given, (taken,))
        if best[0] < room and (pair := donors.two(given + room, given + best[0])):
            best = (sum(pair) - given, given, pair)
        if best[0] == room:
            break
    return best


def exchange(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Fill bins from emptier ones for as long as that raises the sum of squared fills; drop those left empty."""
    least = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > least:
        fills = [sum(b) for b in bins]
        donors, changed = _Donors(bins, capacity), False
        queue = [(-fill, i) for i, fill in enumerate(fills) if fill < capacity]
        heapq.heapify(queue)
        for _, i in queue:
            for n in bins[i]:
                donors.add(n, i)
        filled = set()
        while queue:
            fill, i = heapq.heappop(queue)
            if -fill != fills[i] or not fill or i in filled:
                continue  # it has given something away since, and stands further back
            filled.add(i)
            for n in bins[i]:
                donors.remove(n, i)
            while fills[i] < capacity and donors.lengths:
                gain, given, taken = _best_exchange(bins[i], capacity - fills[i], donors)
                if not gain:
                    break
                sources = []
                for n in taken:
                    sources.append(next(iter(donors.holders[n])))
                    donors.remove(n, sources[-1])
                after = Counter({i: fills[i] + gain})
                for source in set(sources):
                    after[source] = fills[source] - sum(n for n, s in zip(taken, sources, strict=True) if s == source)
                after[sources[0]] += given
                if after[sources[0]] > capacity or sum(x * x - fills[b] ** 2 for b, x in after.items()) <= 0:
                    for n, source in zip(taken, sources, strict=True):
                        donors.add(n, source)
                    break
                for n, source in zip(taken, sources, strict=True):
                    bins[source].remove(n)
                    bins[i].append(n)
                if given:
                    bins[i].remove(given)
                    bins[sources[0]].append(given)
                    donors.add(given, sources[0])
                for b, x in after.items():
                    fills[b] = x
                    if b != i:
                        heapq.heappush(queue, (-x, b))
                changed = True
        bins = [b for b in bins if b]
        if not changed:
            break
    return bins


def _places(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every piece and the piece's offset in it. Equal lengths are dealt out in order."""
    bins = exchange(best_fit(lengths.tolist(), capacity), capacity)
    flat = np.array([n for b in bins for n in b], np.int64)
    which = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    ends = np.cumsum(flat)
    offsets = ends - flat - np.repeat(ends[np.cumsum([len(b) for b in bins]) - 1] - [sum(b) for b in bins], [len(b) for b in bins])
    place, order = np.argsort(flat, kind="stable"), np.argsort(lengths, kind="stable")
    found = np.zeros((2, len(lengths)), np.int64)
    found[:, order] = which[place], offsets[place]
    return found[0], found[1]


def _filler(capacity: int, turn: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """A function that packs one group and marks its emptiest sequences as open, unless this is the last turn."""

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        which, offsets = _places(table.column("length").to_numpy(), capacity)
        fills, sizes = np.bincount(which, table.column("length").to_numpy()), np.bincount(which)
        emptiest = np.lexsort((np.arange(len(fills)), fills))
        onward = np.zeros(len(fills), np.int64)
        onward[emptiest] = (np.cumsum(sizes[emptiest]) * OPEN_SHARE <= len(which)) & (fills[emptiest] < capacity) & (not last)
        ids = pc.add(pc.multiply(table.column("group"), 1 << 20), pa.array(which + (turn << 57)))
        for name, column in (("sequence_id", ids), ("offset", pa.array(offsets)), ("open", pa.array(onward[which]))):
            table = table.append_column(name, column)
        return table

    return fill


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` from 1 to ``capacity``.

    The pieces of a sequence follow one another without gaps from offset 0 on. Other
    columns pass through; repeated rows are pieces of their own. Pieces are dealt out at
    random to groups of about ``group_pieces``, whatever document they come from. Of each
    group the emptiest sequences go on to a turn with fewer groups, until there is one.
    """
    checkpoint_base(pieces.sparkSession)
    ship_package()
    rows = pieces.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id"), F.col("length").cast("long").alias("length")).checkpoint()
    placed = rows.where(F.col("length") == capacity).select("row", (-1 - F.col("id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest, turn, groups = rows.where(F.col("length") < capacity), 0, 2
    schema = StructType([*rest.schema.fields, *(StructField(n, LongType()) for n in ("group", "sequence_id", "offset", "open"))])
    while groups > 1:
        groups = rest.count() // group_pieces + 1
        dealt = rest.withColumn("group", F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(groups)).cast("long"))
        filled = dealt.groupBy("group").applyInArrow(_filler(capacity, turn, groups == 1), schema).checkpoint()
        placed = placed.unionByName(filled.where("open = 0").select("row", "sequence_id", "offset"))
        rest, turn = filled.where("open = 1").select("row", "id", "length"), turn + 1
    return placed.select("row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id``, ``length`` and ``token_ids`` of packed pieces with ``token_ids``."""
    parts = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.array_sort(F.collect_list(F.struct("offset", "token_ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["token_ids"]))
    return parts.select("sequence_id", "length", joined.alias("token_ids"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every document's tokens go when all documents are packed, with a checksum of each piece."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), path)
    packed = pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
