"""Token ids of whole Arrow columns, for BPE tokenizer files whose tokens never cross white space.

Texts are cut at white space, and every different string between is encoded once.
Common strings are split and lower-cased here and merged by a rank table made from the
file; what could be treated differently by another release of Unicode, and special
tokens, go through the tokenizers library. Both give the same ids.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
CACHE_BYTES = 64 << 20
"""Strings are remembered, with their ids, until they take this much memory."""

# ASCII without white space, Latin letters with accents, and common quotation marks and dashes.
_COMMON = r"^[\x21-\x7EÀ-ÿ–—‘’“”…]*$"
_PIECE = regex.compile(rf"{PIECES}|\r")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable bytes for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes columns of texts with a tokenizer file: lower case, byte-level, marked word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.spec = file.read()
        spec = json.loads(self.spec)
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if splits != [PIECES] or spec["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"{path} splits texts by other rules")
        self.ranks, self.ids = self._merge_ranks(spec)
        self._forget()

    @staticmethod
    def _merge_ranks(spec: dict) -> tuple[dict[bytes, int], np.ndarray]:
        """Bytes of every token in the order in which they merge, and the token ids in that order.

        A line feed, which no word has, marks the end of a word; merging it to the last
        byte comes before all else. Tokens that the file's own merges never lead to are left out.
        """
        vocabulary, letters = spec["model"]["vocab"], _byte_letters()
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        known, reached = [t for t in dict.fromkeys(merged) if t in vocabulary], set()
        for end in (WORD_END, None):
            plain = spec | {"normalizer": None, "pre_tokenizer": None, "added_tokens": [], "model": spec["model"] | {"end_of_word_suffix": end}}
            kind = [t for t in known if t.endswith(WORD_END) == bool(end)]
            found = Tokenizer.from_str(json.dumps(plain)).encode_batch([t.removesuffix(WORD_END) for t in kind], add_special_tokens=False)
            reached.update(t for t, e in zip(kind, found, strict=True) if e.ids == [vocabulary[t]])
        whole = [t for t in known if t in reached]
        single = [c + WORD_END for c in letters] + list(letters)
        ranks, ids = {}, []
        for token in [*single, *whole]:
            raw = bytes(letters[c] for c in token.removesuffix(WORD_END)) + b"\n" * token.endswith(WORD_END)
            if b"\n" not in raw[:-1] and raw not in ranks:
                ranks[raw] = len(ids)
                ids.append(vocabulary[token])
        return ranks, np.array(ids, np.uint32)

    def __getstate__(self) -> dict:
        return {"spec": self.spec, "ranks": self.ranks, "ids": self.ids}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    @cached_property
    def library(self) -> Tokenizer:
        found = Tokenizer.from_str(self.spec)
        found.no_truncation()
        found.no_padding()
        return found

    @cached_property
    def merges(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=self.ranks | {b"\r\n": len(self.ids)}, special_tokens={})

    def _common(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of common strings on end, and how many each has. ``\\r`` parts the strings."""
        pieces = _PIECE.findall("\r".join([*strings.to_pylist(), ""]).lower())
        found = self.merges.encode_to_numpy("\n".join([*pieces, ""])).astype(np.int64)
        gaps = found == len(self.ids)
        return self.ids[found[~gaps]], np.diff(np.flatnonzero(gaps), prepend=-1) - 1

    def _strings(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all strings on end, and how many each has."""
        common = pc.and_not(pc.match_substring_regex(strings, _COMMON), pc.match_substring(strings, "<|"))
        ids, counts = self._common(strings.filter(common))
        if len(counts) == len(strings):
            return ids, counts
        other = [e.ids for e in self.library.encode_batch_fast(strings.filter(pc.invert(common)).to_pylist(), add_special_tokens=False)]
        sizes, where = np.zeros(len(strings), np.int64), np.argsort(~common.to_numpy(zero_copy_only=False), kind="stable")
        sizes[where] = np.append(counts, [len(x) for x in other])
        flat, first = np.concatenate([ids, *(np.array(x, np.uint32) for x in other)]), np.zeros(len(strings), np.int64)
        first[where] = np.cumsum(sizes[where]) - sizes[where]
        return flat[_spread(first, sizes)], sizes

    def _cached(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and for each string where its begin and how many it has. Strings of earlier calls are looked up."""
        at = pc.index_in(strings, value_set=self.known)
        new = strings.filter(pc.is_null(at))
        ids, sizes = self._strings(new)
        first = len(self.known_ids) + np.cumsum(sizes) - sizes
        where = pc.fill_null(at, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        where[where < 0] = len(self.known) + np.arange(len(new))
        ids, first, sizes = (np.concatenate(x) for x in ((self.known_ids, ids), (self.known_first, first), (self.known_sizes, sizes)))
        self.known, self.known_ids, self.known_first, self.known_sizes = pa.concat_arrays([self.known, new]), ids, first, sizes
        if self.known.nbytes + ids.nbytes > CACHE_BYTES:
            self._forget()
        return ids, first[where], sizes[where]

    def _forget(self) -> None:
        self.known, self.known_ids = pa.array([], pa.large_string()), np.zeros(0, np.uint32)
        self.known_first = self.known_sizes = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and where each text's begin. Null counts as empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        strings = words.flatten().dictionary_encode()
        ids, first, sizes = self._cached(strings.dictionary)
        used = strings.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(sizes[used])))
        offsets = np.asarray(words.offsets) - words.offsets[0].as_py()
        return ids[_spread(first[used], sizes[used])], ends[offsets]


def _spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as ``sizes`` says, on end."""
    return np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
