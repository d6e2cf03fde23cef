"""Byte-level BPE encoding and decoding of whole texts.

A text is pre-tokenised in chunks that overlap. Each chunk but the first may begin
inside a piece, so its first boundaries can be wrong; a match of the split pattern
depends only on the text from its start on, so from the first boundary that two
neighbouring chunks share, both find the same pieces. The text is cut there and
every part is encoded on its own. Decoding joins the tokens' raw bytes.

Texts never leave their row: no shuffle, and a lost executor costs only its tasks.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm.shipping import ship_package
from deskmetrics.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Splits a text into the pieces that tokens never cross."""

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512

_PIECE = regex.compile(SPLIT_PATTERN)


class Ranks:
    """The token bytes of a rank file (lines of base64 token and rank), usable in any task."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}


def _boundaries(text: str, start: int, end: int) -> list[int]:
    """Where pieces begin when splitting starts at ``start`` and sees the text up to ``end``."""
    return [m.start() for m in _PIECE.finditer(text, start, end)]


def _sure(text: str, at: int) -> bool:
    """Whether a boundary holds for any release of the Unicode tables, and whatever follows it.

    Pieces have a space at most at their start, so one begins at every space after another
    character. Else only ASCII characters around it make a boundary sure.
    """
    return not text[at - 1].isspace() and (text[at] == " " or text[max(at - 4, 0) : at + 1].isascii())


def cut_points(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[int]:
    """Where the text can be cut without changing its pieces; the first is 0, the last its length.

    Each chunk is split from its own start on. It is right from the first boundary on that
    it shares with the chunk before, which is looked for where the two overlap. Chunks
    without one stay together, and the chunk before is split further from its last piece on.
    """
    cuts, begin = [0], 0
    for nominal in range(chunk, len(text) - overlap, chunk):
        before = _boundaries(text, begin, nominal + overlap)
        known = set(before)
        shared = (at for at in _boundaries(text, nominal, nominal + overlap)[1:] if at in known and _sure(text, at))
        begin = next(shared, 0)
        if begin:
            cuts.append(begin)
        else:
            begin = before[-1]
    return [*cuts, len(text)]


def encode_text(text: str, encoding: tiktoken.Encoding, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
    """Token ids of one text, as little-endian unsigned 32-bit integers."""
    cuts = cut_points(text, chunk, overlap)
    return np.concatenate([np.array(encoding.encode_ordinary(text[a:b]), dtype="<u4") for a, b in zip(cuts, cuts[1:], strict=False)])


def encode(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """Token ids of a text column, as binary little-endian unsigned 32-bit integers. Null counts as empty."""
    ship_package()
    ranks = spark.sparkContext.broadcast(Ranks(ranks_path))

    @F.arrow_udf("binary")
    def token_ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = ranks.value.encoding
        for batch in texts:
            yield pa.array([encode_text(x.as_py() or "", encoding).tobytes() for x in batch], pa.binary())

    return token_ids.asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The raw bytes of the texts that ``encode`` turned into ids. Null counts as no ids."""
    ship_package()
    ranks = spark.sparkContext.broadcast(Ranks(ranks_path))

    @F.arrow_udf("binary")
    def raw_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = ranks.value.tokens.__getitem__
        for batch in batches:
            yield pa.array([b"".join(map(token, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in batch], pa.binary())

    return raw_bytes.asNondeterministic()(ids)


def default_ranks() -> str:
    """The rank file that jobs use unless they are given another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Each document's id, number of tokens and token ids. Other columns are not read; repeated rows stay."""
    ids = encode(docs.sparkSession, F.col("text"), ranks_path or default_ranks())
    return docs.select("doc_id", ids.alias("token_ids")).select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


def round_trip_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; report token counts and digests of ids and decoded bytes."""
    path = ranks_path or default_ranks()
    encoded = encoded_documents(read_table(spark, tables_dir, "documents"), path)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode(spark, F.col("token_ids"), path), 256).alias("decoded_sha256"),
    )
