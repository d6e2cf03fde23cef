"""Toxicity of whole texts by boosted trees over a few dense features.

The features are densities of insults, how near they stand to words that address the
reader, and rates of capitals, punctuation and disguised insults ("1d10t"). Insults are
listed words, and words or beginnings of words that labelled texts show to be typical of
toxic ones. Trees learn from other labelled texts, and an isotonic curve, fitted on a
third part of them, turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm.shipping import ship_package
from deskmetrics.llm.words import Words, slices, split_words, text_bytes
from deskmetrics.session import checkpoint_base
from deskmetrics.sources.tables import read_table

# Insults in English, German, French and Spanish.
INSULTS = """
arsehole ass asshole bastard bitch clown coward creep cretin crap cunt degenerate despicable dimwit disgusting dumb dumbass
dunce fool freak fuck fucking garbage idiot idiotic idiots ignorant imbecile jerk lame liar loser losers lunatic maggot
moron moronic morons parasite pathetic pig psycho retard retarded rubbish scum scumbag shit shitty slut stupid sucker trash
twat ugly useless vermin vile whore wimp worthless
abschaum arschloch bescheuert blödmann depp dreckig dumm dummkopf ekelhaft hurensohn idioten lächerlich trottel versager
wertlos widerlich abruti bouffon connard conne crétin débile dégoûtant imbécile minable ordure pourri salaud salope
asqueroso basura cabrón estúpido gilipollas idiota imbécil inútil mierda patético payaso perdedor
""".split()
# Words that address somebody.
ADDRESS = "you your yours yourself u ur du dich dir dein deine ihr euch tu toi ton ta vous votre tú ti tus usted ustedes vosotros".split()
# Digits and signs that stand for letters.
DISGUISE = bytes.maketrans(b"013457$@", b"oieastsa")
NEAR = 5
"""Words between an insult and a word of address that still count as near."""

PREFIX_BYTES = range(4, 11)
"""Lengths of the beginnings of words that can count as insults."""

FEATURES = ("insults", "insult_density", "distinct_insults", "insults_near_address", "address_density", "capitals", "exclamation", "punctuation", "disguised", "length")


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(split_words(pa.array([" ".join(words)])).hashes)


_INSULTS, _ADDRESS = _hashes(INSULTS), _hashes(ADDRESS)


def _per_text(words: Words, hit: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(hit)))
    return np.diff(sums[words.first]).astype(float)


def _units(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of what a lexicon can hold, and the words they come from: whole words and their beginnings."""
    yield words.hashes, np.arange(len(words.hashes))
    for length in PREFIX_BYTES:
        yield words.prefixes(length)


def text_features(texts: pa.Array, learned: np.ndarray) -> np.ndarray:
    """The features of every text, one row each. ``learned`` has the hashes of learned insults. Null and empty texts have zeros."""
    data, offsets = text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    rate = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets]) / size
    words = split_words(texts)
    insult, address = np.isin(words.hashes, _INSULTS), np.isin(words.hashes, _ADDRESS)
    for units, which in _units(words) if len(learned) else ():
        insult[which[np.isin(units, learned)]] = True
    n = np.maximum(np.diff(words.first), 1)
    at, spoken = np.flatnonzero(insult), np.flatnonzero(address)
    near = np.zeros(len(insult), bool)
    if len(at) and len(spoken):
        owner = lambda x: np.searchsorted(words.first, x, "right")
        for side in (np.searchsorted(spoken, at) - 1, np.searchsorted(spoken, at)):
            other = spoken[np.clip(side, 0, len(spoken) - 1)]
            near[at[(np.abs(other - at) <= NEAR) & (owner(other) == owner(at))]] = True
    text_of = np.searchsorted(words.first, at, "right") - 1
    distinct = np.zeros(len(texts))
    if len(at):
        pairs = np.unique(np.stack([text_of.astype(np.uint64), words.hashes[at]]), axis=1)
        distinct = np.bincount(pairs[0].astype(np.int64), minlength=len(texts)).astype(float)
    plain = _per_text(words, insult)
    disguised = split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data.tobytes().translate(DISGUISE))))
    hidden = np.maximum(_per_text(disguised, np.isin(disguised.hashes, _INSULTS)) - plain, 0)
    upper = (data >= 0x41) & (data <= 0x5A)
    letters = upper | ((data >= 0x61) & (data <= 0x7A))
    signs = (data > 0x20) & (data < 0x7F) & ~letters & ~((data >= 0x30) & (data <= 0x39))
    return np.stack(
        [np.log1p(plain), plain / n, distinct, _per_text(words, near), _per_text(words, address) / n, rate(upper), rate(data == ord("!")), rate(signs), np.log1p(hidden), np.log(n)],
        axis=1,
    )


def toxicity_features(text: Column, learned: np.ndarray) -> Column:
    """The features of a text column, as an array in the order of ``FEATURES``."""
    ship_package()

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.concatenate([np.zeros((0, len(FEATURES))), *(text_features(p.column(0), learned) for p in slices(pa.record_batch([texts], ["text"])))])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32()), pa.array(rows.ravel()))

    return features.asNondeterministic()(text)


def _text_counts(texts: DataFrame) -> DataFrame:
    """In how many texts each unit occurs."""
    ship_package()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                found = list(_units(words))
                units = np.concatenate([units for units, _ in found])
                owners = np.concatenate([np.searchsorted(words.first, which, "right") for _, which in found])
                order = np.lexsort((owners, units))
                units, owners = units[order], owners[order]
                new = np.append(True, (units[1:] != units[:-1]) | (owners[1:] != owners[:-1]))[: len(units)]
                values, counts = np.unique(units[new], return_counts=True)
                yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], ["unit", "n"])

    return texts.select("text").mapInArrow(counted, "unit long, n long").groupBy("unit").agg(F.sum("n").alias("n"))


def learn_insults(examples: DataFrame, lift: float = 5.0, evidence: float = 12.0) -> np.ndarray:
    """Words and beginnings of words that are typical of toxic texts, as sorted hashes.

    ``examples`` has ``text`` and ``label`` (0 or 1). Of all that at least three toxic
    texts have, those are typical that are ``lift`` times as frequent there as in others,
    with a log-likelihood gain of at least ``evidence``.
    """
    totals = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return np.zeros(0, np.uint64)
    often = _text_counts(examples.where("label = 1")).where("n >= 3")
    both = often.join(_text_counts(examples.where("label = 0")).withColumnRenamed("n", "n_clean"), "unit", "left")
    ratio = (F.col("n") / toxic) / ((F.coalesce("n_clean", F.lit(0)) + 0.5) / clean)
    typical = both.where((ratio >= lift) & (F.col("n") * F.log(ratio) >= evidence)).select("unit").toArrow()
    return np.sort(typical["unit"].to_numpy().view(np.uint64))


class ToxicityModel:
    """Scores texts. Learned from ``examples`` with ``text``, ``label`` (0 or 1) and ``part``.

    Part 0 teaches the lexicon, part 1 the trees, part 2 the isotonic curve. Where the
    trees or the curve lack one of the labels, every score is the share of label 1.
    """

    def __init__(self, examples: DataFrame, trees: int = 12, depth: int = 3):
        self.insults = learn_insults(examples.where("part = 0"))
        featured = examples.where("part > 0").select("part", F.col("label").cast("double").alias("label"), array_to_vector(toxicity_features(F.col("text"), self.insults)).alias("features")).checkpoint()
        counts = {(r["part"], r["label"]): r["count"] for r in featured.groupBy("part", "label").count().collect()}
        self.share = sum(n for (_, label), n in counts.items() if label) / max(sum(counts.values()), 1)
        self.trees = self.curve = None
        if all(counts.get((part, label)) for part in (1, 2) for label in (0.0, 1.0)):
            self.trees = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(featured.where("part = 1"))
            self.curve = IsotonicRegression(featuresCol="raw", predictionCol="toxicity").fit(self._raw(featured.where("part = 2")))

    def _raw(self, featured: DataFrame) -> DataFrame:
        return self.trees.transform(featured).withColumn("raw", vector_to_array("probability")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """``row`` (all columns of a row of ``docs``) and ``toxicity``, its probability of label 1."""
        rows = docs.select(F.struct("*").alias("row"))
        if self.trees is None:
            return rows.select("row", F.lit(float(self.share)).alias("toxicity"))
        featured = rows.withColumn("features", array_to_vector(toxicity_features(F.col("row.text"), self.insults)))
        return self.curve.transform(self._raw(featured)).select("row", F.least(F.greatest("toxicity", F.lit(0.0)), F.lit(1.0)).alias("toxicity"))


def label_fold(doc_id: Column) -> Column:
    """The fold (0 to 4) of a document; the labels of fold 0 are held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents outside fold 0, chosen by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``. The
    sample's size is bounded, so it can be broadcast and the texts need no shuffle.
    """
    checkpoint_base(docs.sparkSession)
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (label_fold(F.col("doc_id")) != 0))
    sample = known.select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    part = F.when(label_fold(F.col("doc_id")) == 1, 2).when(label_fold(F.col("doc_id")) == 2, 1).otherwise(0)
    return ToxicityModel(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label", part.alias("part")).checkpoint())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = learn_toxicity(docs, read_table(spark, tables_dir, "labels")).score(docs)
    return scored.select("row.doc_id", (label_fold(F.col("row.doc_id")) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
