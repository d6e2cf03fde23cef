"""Prepares the documents of a folder for training, stage by stage.

Every stage takes the documents that the one before it kept. Each result is written to
the shared checkpoint folder and read again, so a lost executor never costs more than
the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm.bpe import encoded_documents
from deskmetrics.llm.decontamination import find_contamination
from deskmetrics.llm.near_duplicates import without_duplicates
from deskmetrics.llm.secrets import redact, secret_spans
from deskmetrics.llm.toxicity import learn_toxicity
from deskmetrics.session import fresh_path
from deskmetrics.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    scored = learn_toxicity(docs, read_table(spark, sf_dir, "labels")).score(docs)
    return scored.where("toxicity < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return without_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated").select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"]), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` brought up to date."""
    names = docs.columns
    found = docs.select(F.struct("*").alias("row"), secret_spans(F.col("text")).alias("spans"))
    found = found.withColumn("text", redact(F.col("row.text"), F.col("spans")))
    changed = {"text": F.col("text"), "n_chars": F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))}
    return found.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in names))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encoded_documents(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
