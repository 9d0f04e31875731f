"""Render a conversation once from the view of every speaker.

In each rendering one speaker is the assistant, whose words are to be learned; the
others appear as users under their names, and system turns stay as they are.  The
learned stretches are given as character spans.  Only conversations of more than
``PART_TURNS`` turn numbers are cut, so that a huge one is rendered by many tasks;
each further part begins with the conversation's first system turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART_TURNS = 4096


def render_views(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Per conversation, speaker and part: ``text`` and the spans to learn, ``learned``.

    ``turns`` needs conv_id, turn, role (the speaker) and text; other columns are ignored.
    Turns without a speaker belong to "unknown".  Repeated rows count once; turns with
    the same number go by speaker and text; turns without a number form a part of their own
    (null), as do null conversations.  A null text is empty.  A conversation with system
    turns only gives nothing.  "<|" in a text is written "< |", and a speaker's name has no "<", "|" or ">",
    so neither can open a turn.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"),
                        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text")).distinct()
    views = (rows.where("speaker != 'system'").select(F.col("conv_id").alias("in_conv"), F.col("speaker").alias("view"))
             .distinct())
    head = (F.when(F.col("speaker") == F.col("view"), "<|assistant|>").when(F.col("speaker") == "system", "<|system|>")
            .otherwise(F.concat(F.lit("<|user "), F.translate("speaker", "<|>", "(/)"), F.lit("|>"))))
    part = F.floor(F.col("turn") / part_turns)
    opening = (rows.where("speaker = 'system' and turn is not null").groupBy(F.col("conv_id").alias("of_conv"))
               .agg(F.min(F.struct("turn", "speaker", "text", F.lit("<|system|>\n").alias("head"), F.lit(False).alias("own"))).alias("opening")))
    said = F.struct("turn", "speaker", "text", F.concat(head, F.lit("\n")).alias("head"),
                    (F.col("speaker") == F.col("view")).alias("own"))
    grouped = (rows.join(views, F.col("conv_id").eqNullSafe(F.col("in_conv")))
               .groupBy("conv_id", "view", part.alias("part")).agg(F.array_sort(F.collect_list(said)).alias("said"))
               .join(opening, F.col("conv_id").eqNullSafe(F.col("of_conv")), "left")
               .withColumn("said", F.when(F.col("part") > F.floor(F.col("opening.turn") / part_turns),
                                          F.concat(F.array("opening"), "said")).otherwise(F.col("said"))))
    whole = F.array_join(F.transform("said", lambda x: F.concat(x["head"], x["text"], F.lit("<|end|>\n"))), "")

    def size(x: Column) -> Column:
        return F.length(x["head"]) + F.length(x["text"]) + 8

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    spans = F.aggregate("said", start, lambda acc, x: F.struct(
        (acc["at"] + size(x)).alias("at"),
        F.when(x["own"], F.concat(acc["spans"], F.array(F.struct(
            (acc["at"] + F.length(x["head"])).alias("start"), (acc["at"] + size(x) - 1).alias("end")))))
        .otherwise(acc["spans"]).alias("spans")))
    return grouped.select("conv_id", F.col("view").alias("assistant"), "part", whole.alias("text"),
                          spans["spans"].alias("learned"))


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation in ``conversations`` from the view of each of its speakers."""
    return render_views(spark.read.parquet(f"{data_dir}/conversations.parquet"))
