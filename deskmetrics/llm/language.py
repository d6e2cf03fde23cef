"""Language identification by compression.

Every known language has a zstandard dictionary made of sample text. A text is
compressed with each of them; the one that makes it smallest names the language. If
the runner-up is nearly as small, the answer is marked as not reliable.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.llm.shipping import ship_package
from deskmetrics.sources.tables import read_table

LEVEL = 6
SHORTEST_MATCH = 4
BLOCK_BYTES = 4_096
"""Texts are compressed in blocks of this size, so that the dictionary counts throughout a long text."""

UNKNOWN = "und"


def sample_texts(examples: DataFrame, texts: int = 128, chars: int = 1_024, total: int = 13_107_200) -> dict[str, bytes]:
    """A bounded sample of each language: up to ``texts`` texts, of each up to ``chars`` characters.

    ``examples`` has ``text`` and ``lang``; rows with a null in either teach nothing.
    The texts with the smallest hash in each of ``texts`` slots are taken, so copies
    count once and the choice does not depend on row order. Every language is learned: if
    they are so many that their samples could exceed ``total`` characters, each gets an
    equal share, of fewer texts and at last of shorter ones. The most frequent comes first.
    """
    hashed = examples.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", F.xxhash64("text").alias("h"), F.substring("text", 1, chars).alias("text"))
    slots = hashed.groupBy("lang", F.pmod("h", F.lit(texts)).alias("slot")).agg(F.min("h").alias("h"), F.count("*").alias("n"))
    frequent = slots.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").collect()
    share = max(total // max(len(frequent), 1), 1)
    chosen = slots.select("lang", "h")
    if share < texts * chars:
        chosen = chosen.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("place") <= max(share // chars, 1))
    rows = hashed.withColumn("text", F.substring("text", 1, min(chars, share))).join(chosen, ["lang", "h"], "left_semi").dropDuplicates(["lang", "h"]).collect()
    parts: dict[str, list[tuple[int, str]]] = {r["lang"]: [] for r in frequent}
    for r in rows:
        parts[r["lang"]].append((r["h"], r["text"]))
    return {lang: "\n".join(text for _, text in sorted(found)).lower().encode() for lang, found in parts.items()}


class Compressors:
    """One compressor for each language, built in the process that uses them."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages, self.each = list(samples), []
        for sample in samples.values():
            words = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, dict_size=len(sample), source_size=BLOCK_BYTES, min_match=SHORTEST_MATCH, write_content_size=False, write_dict_id=False)
            words.precompute_compress(compression_params=settings)
            self.each.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and the share by which its size is below the runner-up's."""
        if not text or not self.each or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = text.lower().encode()
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = [sum(len(c.compress(b)) for b in blocks) for c in self.each]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        second = min((s for i, s in enumerate(sizes) if i != best), default=0)
        return self.languages[best], (second - sizes[best]) / second if second else 1.0


def identify(samples: dict[str, bytes], text: Column) -> Column:
    """``language`` and ``margin`` (0 to 1) of a text column. Texts that are null or have no letter are ``und``."""
    ship_package()

    @F.arrow_udf("struct<language: string, margin: double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = Compressors(samples)
        for texts in batches:
            found = [compressors.classify(x.as_py()) for x in texts]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["language", "margin"])

    return identified.asNondeterministic()(text)


def document_languages(spark: SparkSession, tables_dir: str, least_margin: float = 0.01) -> DataFrame:
    """The language of every document, learned from the labelled documents of three folds of four.

    ``held_out`` marks the fourth fold, on which accuracy can be measured;
    ``reliable`` is false if the margin is below ``least_margin``.
    """
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2)
    samples = sample_texts(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", identify(samples, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.margin").alias("score"), (F.col("found.margin") >= least_margin).alias("reliable"))
