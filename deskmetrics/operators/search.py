"""Search of ticket descriptions by words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.operators.versions import newest_versions
from deskmetrics.session import checkpoint_base

RISE, LENGTH = 1.2, 0.75
"""How fast repeated words cease to add to a score, and how much the length of a text counts (BM25)."""


def words_of(text: Column) -> Column:
    """The words of a text in lower case: runs of letters and decimal digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), 1), F.lower)


def _times(words: str, word: str) -> Column:
    return F.size(F.filter(words, lambda w: w == word))


def search_problem_texts(exports: DataFrame, words: str, k: int = 20) -> DataFrame:
    """The ``k`` tickets whose newest description matches ``words`` best, best first.

    Words that few tickets have weigh more. Only texts with a word searched for are kept
    for scoring; the statistics of all tickets are one row.
    """
    checkpoint_base(exports.sparkSession)
    wanted = sorted(set(exports.sparkSession.range(1).select(words_of(F.lit(words))).first()[0]))
    newest = newest_versions(exports, ("description", "assigned_technician")).withColumn("words", words_of(F.col("description")))
    times = F.array(*(_times("words", word) for word in wanted)).cast("array<int>")
    counted = newest.where(F.size("words") > 0).select("ticket_id", "description", "assigned_technician", F.size("words").alias("length"), times.alias("times"))
    found = F.exists("times", lambda n: n > 0)
    texts = [F.when(found, F.col(c)).alias(c) for c in ("description", "assigned_technician")]
    counted = counted.select("ticket_id", *texts, "length", "times").checkpoint()
    having = [F.count_if(F.col("times")[i] > 0).alias(f"n{i}") for i in range(len(wanted))]
    totals = counted.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean"), *having).first()
    score = F.lit(0.0)
    for i in range(len(wanted)):
        n, f = totals[f"n{i}"], F.col("times")[i]
        score += F.log(F.lit(1 + (totals["n"] - n + 0.5) / (n + 0.5))) * (RISE + 1) * f / (f + RISE * (1 - LENGTH + LENGTH * F.col("length") / (totals["mean"] or 1)))
    best = counted.where(found).withColumn("score", F.round(score, 6)).orderBy(F.desc("score"), "ticket_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "ticket_id"))
    return best.select(rank.alias("rank"), "ticket_id", "score", "description", "assigned_technician")
