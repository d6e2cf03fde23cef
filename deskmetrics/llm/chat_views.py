"""Training views of a dialogue, one for each participant.

Every participant in turn is the assistant; the others appear as named users, and only
what the assistant says is trained on. Built from DataFrame functions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.sources.tables import read_table

TURNS = 1_024
"""Turns of a part, far more than ordinary chats have. Longer dialogues give several rows per view, so that no task gathers one that has no bound."""

END = "<|end|>\n"


def _quoted(said: Column) -> Column:
    """A text in which nothing reads as the start of a marker: a backslash goes into each, one more into those that have some."""
    return F.regexp_replace(said, r"<(\\*)\|", r"<\\$1|")


def _quoted_name(name: Column) -> Column:
    """A speaker's name that can't end the marker it stands in."""
    return F.regexp_replace(_quoted(name), r"(\\*)\|>", r"\\$1|>")


def _render(turns: Column, speaker: Column) -> Column:
    """Text of a part as ``speaker`` sees it, and the spans (start, end) of what the speaker says."""
    head = lambda t: (
        F.when(t["speaker"] == speaker, F.lit("<|assistant|>\n"))
        .when(t["speaker"] == "system", F.lit("<|system|>\n"))
        .otherwise(F.concat(F.lit("<|user name="), _quoted_name(t["speaker"]), F.lit("|>\n")))
    )
    pieces = F.transform(turns, lambda t: F.struct(head(t).alias("head"), F.concat(_quoted(t["text"]), F.lit(END)).alias("body"), (t["speaker"] == speaker).alias("own")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.aggregate(
        pieces,
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"])).alias("at"),
            F.when(p["own"], F.concat(done["spans"], F.array(F.struct((done["at"] + F.length(p["head"])).alias("start"), (done["at"] + F.length(p["head"]) + F.length(p["body"])).alias("end")))))
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    text = F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["body"])), "")
    return F.struct(text.alias("text"), spans.alias("trained"))


def chat_views(turns: DataFrame, part_turns: int = TURNS) -> DataFrame:
    """``conv_id``, ``assistant``, ``part``, ``text`` and ``trained`` for each participant of each part of a conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other columns
    are not read. ``trained`` has the spans of ``text``, in characters, that the assistant
    wrote, each with its end mark. The speaker ``system`` sets the scene and gets no view.
    Turns are in order of number, then speaker and text; repeated rows stay. Part n holds
    the turns numbered from n times ``part_turns`` on (part 0 also negative ones), after the system's turns of all
    earlier parts; who is silent in it gets no view of it. A null speaker is called
    ``unknown``, a null text is empty; ``<|`` in texts and names, and ``|>`` in names, get a
    backslash before the bar, so that nobody can write a marker; a null turn counts as 0, and turns without a
    conversation make up one of their own.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(0))
    known = turns.select("conv_id", F.floor(F.greatest(turn, F.lit(0)) / part_turns).alias("part"), F.struct(turn.alias("turn"), F.coalesce("role", F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    scenes = known.where("said.speaker = 'system'").select(F.col("conv_id").alias("talk"), F.col("part").alias("since"), "said")
    later = known.select("conv_id", "part").where("part > 0").distinct()
    repeated = later.join(scenes, F.col("conv_id").eqNullSafe(F.col("talk")) & (F.col("since") < F.col("part"))).select("conv_id", "part", "said")
    parts = known.unionByName(repeated).groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    people = known.where("said.speaker != 'system'").select(F.col("conv_id").alias("talk"), F.col("part").alias("talk_part"), F.col("said.speaker").alias("assistant")).distinct()
    views = parts.join(people, F.col("conv_id").eqNullSafe(F.col("talk")) & (F.col("part") == F.col("talk_part")))
    return views.select("conv_id", "assistant", "part", _render(F.col("turns"), F.col("assistant")).alias("view")).select("conv_id", "assistant", "part", "view.text", "view.trained")


def conversation_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training view of every conversation for each of its participants."""
    return chat_views(read_table(spark, tables_dir, "conversations"))
