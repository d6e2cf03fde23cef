"""Secrets in texts: known formats, and strings that look random.

Known formats are assignments to a name such as ``password``, access keys and long hex
strings. Random-looking strings are found by the Shannon entropy of a window that slides
over long runs of token characters; an allow-list suppresses what is random or long but
no secret. Positions are in code points, ends are exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from math import inf, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm.shipping import ship_package
from deskmetrics.llm.words import slices, text_bytes
from deskmetrics.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SEPARATORS = tuple("+/_=-")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

WINDOW = 20
# Least entropy in bits of a window, for each character class; a window counts for the narrowest class that holds the string.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"[A-Za-z0-9]+"), 3.8),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
ALLOWED = re.compile(
    r"[A-Za-z/_=+-]*|[0-9+/_=-]*"  # words, paths and numbers: no letters beside digits
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|(sha(1|256|384|512)|md5)[-_=].*"  # checksums that say so
    r"|([A-Za-z]+|[0-9]{1,8})([/_=+-]+([A-Za-z]+|[0-9]{1,8}))*"  # names made of words and short numbers
)

_BYTE = np.arange(256)
_TOKEN = np.isin(_BYTE, np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", np.uint8))
_WEIGHT = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_stretches(string: str, least: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Stretches of a string covered by windows with an entropy of at least ``least`` bits.

    The entropy of n characters is log2(n) less the mean of log2 of their counts. A step
    changes two counts, so it costs the same for any window.
    """
    counts, total, found = {}, 0.0, []
    for i, char in enumerate(string):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _WEIGHT[n + 1] - _WEIGHT[n]
        if i >= window:
            old = string[i - window]
            n = counts[old]
            counts[old] = n - 1
            total += _WEIGHT[n - 1] - _WEIGHT[n]
        if i >= window - 1 and log2(window) - total / window >= least:
            start = i - window + 1
            if found and start <= found[-1][1]:
                found[-1] = found[-1][0], i + 1
            else:
                found.append((start, i + 1))
    return found


def _random_strings(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Where the run of token characters from ``start`` to ``end`` looks random and is no allowed string."""
    run = text[start:end]
    if len(run) < WINDOW or ALLOWED.fullmatch(run):
        return []
    least = next(bits for kind, bits in CLASSES if kind.fullmatch(run))
    return [(start + a, start + b) for a, b in random_stretches(run, least)]


class _Known:
    """Known secrets in order, so that those near a place are found without looking at all of them."""

    def __init__(self, spans: list[tuple[int, int, str]]):
        self.spans = sorted(spans)
        self.starts = [start for start, _, _ in self.spans]
        self.reach = list(accumulate((end for _, end, _ in self.spans), max))

    def touching(self, start: int, end: int) -> list[tuple[int, int, str]]:
        """Those that share a character with the text from ``start`` to ``end``."""
        return [s for s in self.spans[bisect_right(self.reach, start) : bisect_left(self.starts, end)] if s[1] > start]


def _between(text: str, start: int, end: int, known: _Known) -> Iterator[tuple[int, int]]:
    """The parts of a run outside ``known`` secrets, less a separator at each joint."""
    at = start
    for a, b, _ in [*known.touching(start, end), (end, end, "")]:
        low = at + (at > start and text[at : at + 1] in SEPARATORS)
        high = a - (a < end and text[a - 1 : a] in SEPARATORS)
        if low < high:
            yield low, high
        at = max(at, b)


def _covered(part: tuple[int, int], apart: list[tuple[int, int]]) -> bool:
    """Whether one of the stretches, which are in order and apart, holds the whole part."""
    at = bisect_right(apart, (part[0], inf)) - 1
    return at >= 0 and part[1] <= apart[at][1]


def find_secrets(text: str, long_runs: bool = True) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret in a text, in order. ``long_runs``: it has 20 token characters on end."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if long_runs:
        found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
        found += [(*m.span(), "hex") for m in HEX.finditer(text)]
        known = _Known(found)
        for m in CANDIDATE.finditer(text):
            strings = _random_strings(text, *m.span())
            apart = [s for s in strings if not known.touching(*s)]
            if len(apart) < len(strings):  # windows across a joint say nothing about the string beside a known secret
                beside = [s for part in _between(text, *m.span(), known) for s in _random_strings(text, *part)]
                apart += [s for s in beside if not _covered(s, apart)]
            found += [(a, b, "entropy") for a, b in apart]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def has_long_run(texts: pa.Array, least: int = WINDOW) -> np.ndarray:
    """Which texts have at least ``least`` token characters on end (neighbouring texts may add some)."""
    data, offsets = text_bytes(texts)
    inside = np.concatenate(([False], _TOKEN[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    starts, ends = starts[ends - starts >= least], ends[ends - starts >= least]
    return np.searchsorted(starts, offsets[1:]) > np.searchsorted(ends, offsets[:-1], "right")


def secret_spans(text: Column) -> Column:
    """The secrets of a text column, as an array of (start, end, kind). Null counts as empty."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    ship_package()

    @F.arrow_udf("array<struct<start: int, end: int, kind: string>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for part in slices(pa.record_batch([texts], ["text"])):
                texts_here = part.column(0)
                found += [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_secrets(x.as_py() or "", long)] for x, long in zip(texts_here, has_long_run(texts_here).tolist(), strict=True)]
            yield pa.array(found, pa.list_(span))

    return spans.asNondeterministic()(text)


def redact(text: Column, spans: Column, mark: str = "[redacted]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    merged = F.aggregate(
        spans,
        start,
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(
            F.struct(
                F.when(s["start"] < done["at"], done["kept"]).otherwise(F.concat(done["kept"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))).alias("kept"),
                s["end"].alias("at"),
            )
        ),
        lambda done: F.concat(done["kept"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, merged).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of known secrets in every document, a digest of their places, and the places of all secrets."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(F.concat_ws(",", F.transform(F.filter("found", lambda s: s["kind"] != "entropy"), place)), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("found", place)).alias("spans"),
    )
