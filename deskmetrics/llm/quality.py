"""Quality of documents, from their text and from the sites they come from.

A classifier gives each document a probability of being good. Sites (hosts) and their
sections (paths) pool that evidence: a site's share of good documents is shrunk toward
the share of all, a section's toward its site's, the more the fewer documents it has.
How strongly is itself estimated from how much sites differ (empirical Bayes). A
document's odds are then moved by how its section differs from the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm.shipping import ship_package
from deskmetrics.llm.words import slices, split_words, text_bytes
from deskmetrics.session import checkpoint_base
from deskmetrics.sources.tables import read_table

FEATURES = ("capitals", "digits", "signs", "repeated_signs", "bars", "distinct_words", "repeated_words", "word_length", "words", "no_words")


def text_features(texts: pa.Array) -> np.ndarray:
    """The features of every text, one row each. Null and empty texts have no words and else zeros."""
    data, offsets = text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    rate = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets]) / size
    upper = (data >= 0x41) & (data <= 0x5A)
    digits = (data >= 0x30) & (data <= 0x39)
    signs = (data > 0x20) & (data < 0x7F) & ~upper & ~digits & ~((data >= 0x61) & (data <= 0x7A))
    repeated = signs.copy()
    repeated[1:] &= data[1:] == data[:-1]
    repeated[:1] = False
    words = split_words(texts)
    count = np.diff(words.first)
    n = np.maximum(count, 1)
    owner = np.repeat(np.arange(len(texts)), count)
    order = np.lexsort((words.hashes, owner))
    hashes, owners = words.hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[: len(hashes)]
    distinct = np.bincount(owners[new], minlength=len(texts))
    again = np.zeros(len(hashes), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    length = np.bincount(owner, weights=words.ends - words.starts, minlength=len(texts))
    return np.stack(
        [rate(upper), rate(digits), rate(signs), rate(repeated), rate(data == ord("|")), distinct / n, np.bincount(owner, weights=again, minlength=len(texts)) / n, length / n, np.log(n), count == 0],
        axis=1,
    )


def quality_features(text: Column) -> Column:
    """The features of a text column, as an array in the order of ``FEATURES``."""
    ship_package()

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.concatenate([np.zeros((0, len(FEATURES))), *(text_features(p.column(0)) for p in slices(pa.record_batch([texts], ["text"])))])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32()), pa.array(rows.ravel()))

    return features.asNondeterministic()(text)


def classify(featured: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``evidence``, the probability of being good, to rows with ``features`` (array).

    ``examples`` has ``features`` and ``label`` (1: good). If they lack one of the labels,
    every row gets the share of label 1, or 0.5 without examples.
    """
    known = examples.where(F.col("label").isin(0, 1))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return featured.withColumn("evidence", F.lit(float(next(iter(counts), 0.5))))
    training = known.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))
    model = LogisticRegression(maxIter=25, regParam=1e-3).fit(training)
    # A plain expression: the fitted model itself refers to the session, which can't always be sent to tasks.
    weights = model.coefficients.toArray().tolist()
    odds = sum((F.col("features")[i] * w for i, w in enumerate(weights)), F.lit(float(model.intercept)))
    return featured.withColumn("evidence", 1 / (1 + F.exp(-odds)))


def strength(groups: DataFrame) -> float:
    """How many documents the prior of a group counts for, by the method of moments.

    ``groups`` has ``total``, ``squares`` and ``n`` (sum of evidence, of its squares, and
    documents) and ``prior``. The less groups differ beyond chance, the stronger the prior.
    """
    r = groups.agg(
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
        F.sum(F.col("squares") - F.col("total") ** 2 / F.col("n")).alias("within"),
        F.sum(F.col("n") * (F.col("total") / F.col("n") - F.col("prior")) ** 2).alias("between"),
    ).first()
    if not r["n"] or r["n"] <= r["groups"]:
        return 1.0
    noise = max(r["within"], 0.0) / (r["n"] - r["groups"])
    spread = max(r["between"] - noise * r["groups"], 0.0) / r["n"]
    return min(max(noise / spread, 1.0), 1e6) if spread else 1e6


def site_posteriors(documents: DataFrame) -> tuple[DataFrame, float]:
    """Posterior share of good documents for each ``host`` and ``path``, and the share of all documents."""
    paths = documents.groupBy("host", "path").agg(F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares"), F.count("*").alias("n")).checkpoint()
    whole = paths.agg((F.sum("total") / F.sum("n")).alias("share")).first()["share"]
    whole = 0.5 if whole is None else min(max(whole, 1e-6), 1 - 1e-6)
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("total", "squares", "n"))).withColumn("prior", F.lit(whole))
    host_strength = strength(hosts)
    host_share = hosts.select("host", ((F.col("total") + host_strength * F.col("prior")) / (F.col("n") + host_strength)).alias("prior"))
    nested = paths.join(host_share, "host").checkpoint()
    path_strength = strength(nested)
    return nested.select("host", "path", ((F.col("total") + path_strength * F.col("prior")) / (F.col("n") + path_strength)).alias("posterior")), whole


def score_quality(documents: DataFrame) -> DataFrame:
    """Add ``posterior`` (of the section) and ``score`` to documents with ``host``, ``path`` and ``evidence``.

    Hosts and paths must not be null.
    """
    posteriors, whole = site_posteriors(documents)
    logit = lambda p: F.log(p / (1 - p))
    bounded = lambda p: F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    odds = logit(bounded(F.col("evidence"))) + logit(bounded(F.col("posterior"))) - log(whole / (1 - whole))
    return documents.join(posteriors, ["host", "path"]).withColumn("score", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: its text's evidence, its section's posterior, and both combined.

    A document's source is its host and the language in it the path; nulls are sites of
    their own. The classifier learns from labels outside the held-out fold.
    """
    checkpoint_base(spark)
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    site = lambda c: F.coalesce(F.col(c), F.lit(""))
    featured = docs.select("doc_id", held_out.alias("held_out"), site("source").alias("host"), site("lang").alias("path"), quality_features(F.col("text")).alias("features")).checkpoint()
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    evident = classify(featured, featured.where("not held_out").join(labels, "doc_id"))
    scored = score_quality(evident.select("doc_id", "held_out", "host", "path", "evidence").checkpoint())
    return scored.select("doc_id", "held_out", "host", "path", "evidence", "posterior", "score", (F.col("score") >= 0.5).alias("keep"))
