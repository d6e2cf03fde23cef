"""Token counts of whole texts by a tokenizer compiled into finite-state transducers.

Two deterministic transducers replace the tokenizer.

* The splitter reads one character class after another and marks where pieces
  begin. It has eight states, so a chunk of text is a map from entry state to exit
  state. The maps of all chunks are computed side by side and composed by a
  parallel prefix scan; that gives every chunk its real entry state.
* The counter reads the bytes of a piece. Each transition carries how many tokens
  more (or fewer, when bytes merge into a longer token) the piece has with that byte.
  Its states are built when a text first needs them and kept up to a fixed number.

The counter rests on a property of byte-pair encoding: a row of tokens is the encoding
of its bytes if each neighbouring pair is the encoding of the pair's bytes. So the
encoding of a longer prefix is that of a shorter one plus one last token.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from deskmetrics.llm.shipping import ship_package
from deskmetrics.llm.words import slices, text_bytes
from deskmetrics.sources.tables import read_table

CHUNK = 64
"""Characters of a chunk whose state map is computed in one go."""

KEPT_STATES = 100_000
KEPT_PIECES = 400_000

# Classes of characters, and symbols that the splitter reads: a character's class with what follows it.
LETTER, NUMBER, OTHER, SPACE, WHITE = range(5)
SHORT_ENDING, LONG_ENDING, SPACE_BEFORE_WORD, WHITE_BEFORE_WORD, WHITE_BEFORE_WHITE = range(3, 8)
NEW_TEXT, PADDING = 8, 16
# States: what the piece so far is.
FRESH, LETTERS, NUMBERS, OTHERS, JOINING_SPACE, WHITES, ONE_TO_END, TWO_TO_END = range(8)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether the character begins a piece, for each state and symbol."""
    then = np.zeros((8, 17), np.uint8)
    begins = np.zeros((8, 17), bool)
    run = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT_ENDING: OTHERS, LONG_ENDING: OTHERS}
    for state in range(8):
        for symbol in range(8):
            if state in (ONE_TO_END, TWO_TO_END):
                to, new = FRESH if state == ONE_TO_END else ONE_TO_END, False
            elif symbol in run and (state == JOINING_SPACE or state == run[symbol]):
                to, new = run[symbol], False
            elif symbol in (SHORT_ENDING, LONG_ENDING):
                to, new = ONE_TO_END if symbol == SHORT_ENDING else TWO_TO_END, True
            elif symbol in run:
                to, new = run[symbol], True
            elif symbol == WHITE_BEFORE_WHITE:
                to, new = WHITES, state != WHITES
            else:
                to, new = JOINING_SPACE if symbol == SPACE_BEFORE_WORD else FRESH, True
            then[state, symbol], begins[state, symbol] = to, new
    then[:, NEW_TEXT:PADDING], begins[:, NEW_TEXT:PADDING] = then[FRESH, :NEW_TEXT], begins[FRESH, :NEW_TEXT]
    then[:, PADDING] = np.arange(8)
    return then.ravel(), begins.ravel()


_THEN, _BEGINS = _splitter()


def entry_states(symbols: np.ndarray) -> np.ndarray:
    """The state in which the splitter enters each row (chunk) of symbols."""
    maps = np.tile(np.arange(8, dtype=np.uint8), (len(symbols), 1))
    for k in range(symbols.shape[1]):
        maps = _THEN[maps * np.uint8(17) + symbols[:, k, None]]
    reach = 1
    while reach < len(maps):  # after each step a map covers twice as many chunks
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.int64), axis=1)
        reach *= 2
    return np.concatenate(([FRESH], maps[:-1, FRESH])).astype(np.uint8)


def piece_starts(codes: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Positions where pieces begin in texts of the code points ``codes``; text i begins at ``first[i]``."""
    if not len(codes):
        return np.zeros(0, np.int64)
    kind = classes[codes]
    heads = first[:-1][np.diff(first) > 0]
    last = np.append(heads[1:], len(codes)) - 1
    white = kind >= SPACE
    before_white = np.append(white[1:], True)
    before_white[last] = True
    symbols = kind.copy()
    symbols[white] = np.where(before_white[white], WHITE_BEFORE_WHITE, np.where(kind[white] == SPACE, SPACE_BEFORE_WORD, WHITE_BEFORE_WORD))
    marks = np.flatnonzero(codes == ord("'"))
    if len(marks):
        room = last[np.searchsorted(heads, marks, "right") - 1] - marks
        one = np.where(room >= 1, codes[np.minimum(marks + 1, len(codes) - 1)], 0)
        two = np.where(room >= 2, codes[np.minimum(marks + 2, len(codes) - 1)], 0)
        symbols[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_ENDING
        for a, b in ("re", "ve", "ll"):
            symbols[marks[(one == ord(a)) & (two == ord(b))]] = LONG_ENDING
    symbols[heads] += NEW_TEXT
    rows = -(-len(symbols) // CHUNK)
    symbols = np.append(symbols, np.full(rows * CHUNK - len(symbols), PADDING, np.uint8)).reshape(rows, CHUNK)
    state, begins = entry_states(symbols), np.empty(symbols.shape, bool)
    for k in range(CHUNK):
        at = state * np.uint8(17) + symbols[:, k]
        begins[:, k], state = _BEGINS[at], _THEN[at]
    return np.flatnonzero(begins.ravel()[: len(codes)])


class PieceCounts(dict):
    """Number of tokens of each piece, found by the counting transducer when it is first asked for."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        super().__init__()
        self.tokens = [bytes([b]) for b in range(256)] + [a + b for a, b in merges]
        number_of = {token: number for number, token in enumerate(self.tokens)}
        self.parts = [(b, b) for b in range(256)] + [(number_of[a], number_of[b]) for a, b in merges]
        self.joined = {pair: number for number, pair in enumerate(self.parts) if number >= 256}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [-1]
        for number, token in enumerate(self.tokens):
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(-1)
                node = self.children[node][byte]
            self.token_at[node] = number
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first, in which no byte has been read."""
        start = ((0, -1, 0),)
        self.states, self.numbers, self.moves = [start], {start: 0}, [{}]

    def follows(self, last: int, token: int) -> bool:
        """Whether ``token`` can come after ``last`` (-1: at the start) in an encoding.

        It can't if bytes of both would have merged before the two were complete. So
        the merges that made them are undone, the latest first; after each one, the
        parts that then touch must not have a merge of their own that comes earlier.
        Of equal merges the one further left comes first.
        """
        if last < 0:
            return True
        undone = len(self.tokens)
        while True:
            if self.joined.get((last, token), undone) < undone:
                return False
            if last < 256 and token < 256:
                return True
            if last > token:
                undone, last = last, self.parts[last][1]
            else:
                undone, token = token + 1, self.parts[token][0]

    def move(self, number: int, byte: int) -> tuple[int, int]:
        """Build a transition: the next state, and the change in the number of tokens.

        A state holds the earlier positions from which a token could still reach
        beyond the bytes read: the node of the token's bytes so far, the last token
        before that position, and the number of tokens there less that of now.
        """
        reached, open_ends = None, []
        for node, last, tokens in self.states[number]:
            child = self.children[node].get(byte)
            if child is None:
                continue
            token = self.token_at[child]
            if reached is None and token >= 0 and self.follows(last, token):
                reached = token, tokens + 1
            if self.children[child]:
                open_ends.append((child, last, tokens))
        token, change = reached
        state = (*((node, last, tokens - change) for node, last, tokens in open_ends), (0, token, 0))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        self.moves[number][byte] = found = self.numbers[state], change
        return found

    def __missing__(self, piece: bytes) -> int:
        if len(self.states) > KEPT_STATES:
            self.reset()
        state = total = 0
        moves = self.moves
        for byte in piece:
            found = moves[state].get(byte)
            state, change = found if found else self.move(state, byte)
            total += change
        if len(self) >= KEPT_PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = total
        return total


class CompiledTokenizer:
    """The transducers of a byte-level BPE tokenizer file, usable in any task."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        kind = (spec["model"]["type"], (spec["pre_tokenizer"] or {}).get("type"), spec["normalizer"])
        if kind != ("BPE", "ByteLevel", None) or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # Byte-level files write each byte as a printable character: printable ones as themselves, the others from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        pairs = (x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"])
        self.merges = [tuple(bytes(shown[c] for c in part) for part in pair) for pair in pairs]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.classes = character_classes()

    @cached_property
    def counts(self) -> PieceCounts:
        return PieceCounts(self.merges)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "counts"}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; a special token's string counts as one token."""
        data, offsets = text_bytes(texts)
        special = np.zeros(len(texts), np.int64)
        raw = data.tobytes()
        if any(s.encode() in raw for s in self.special):
            splitter = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))).encode())
            parts = [splitter.split(raw[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
            special = np.array([len(p) - 1 for p in parts])
            raw = b"".join(b"".join(p) for p in parts)
            data = np.frombuffer(raw, np.uint8)
            offsets = np.concatenate(([0], np.cumsum([len(x) for p in parts for x in p])))
        first_part = np.concatenate(([0], np.cumsum(special + 1)))
        if not len(data):
            return special
        codes = np.frombuffer(raw.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        starts = places[piece_starts(codes, np.searchsorted(places, offsets), self.classes)]
        ends = [*starts[1:].tolist(), len(data)]
        numbers = self.counts
        each = np.fromiter((numbers[raw[a:b]] for a, b in zip(starts.tolist(), ends, strict=True)), np.int64, len(starts))
        sums = np.concatenate(([0], np.cumsum(each)))
        return special + np.diff(sums[np.searchsorted(starts, offsets[first_part])])


def character_classes() -> np.ndarray:
    """Class of every code point, as the tokenizer library's own pattern engine sees it."""
    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000], np.uint32)
    text = points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", WHITE)):
        changed = normalizers.Replace(Regex(pattern), "\x00").normalize_str(text)
        same = np.frombuffer(changed.encode("utf-32-le"), np.uint32) == points
        classes[points[~same]] = kind
    classes[ord(" ")] = SPACE
    return classes


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text column. Null counts as empty."""
    ship_package()
    tokenizer = spark.sparkContext.broadcast(CompiledTokenizer(tokenizer_path))

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compiled = tokenizer.value
        for texts in batches:
            parts = slices(pa.record_batch([texts], ["text"]))
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(compiled.count(p.column(0)) for p in parts)]), pa.int64())

    return counted.asNondeterministic()(text)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, tables_dir, "documents").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(spark, F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
