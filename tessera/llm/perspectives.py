"""Dialogues of several speakers as training examples, one from each speaker's view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Speakers whose turns are instructions: shown in every view, never the one who learns.
INSTRUCTIONS = ("system", "tool")


def _plain(text: Column) -> Column:
    """Text that can't be taken for a turn's marks."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<\\|"))


def rotate_perspectives(turns: DataFrame, turns_each: int = 1_000) -> DataFrame:
    """Render each dialogue of `turns` (conv_id, turn, role, text) once for every speaker in it.

    The speaker becomes the assistant and the others become users with their
    names; `pieces` are the rendered turns in order, `trained` says for each
    whether a model learns from it (the speaker's own turns), and
    `text` joins the pieces.  A dialogue is cut at every `turns_each` turn
    numbers into examples of its own, numbered by `part`, so that no row grows
    without bound.  Every part is shown to all speakers of the dialogue, and
    later parts begin with the instructions that the dialogue begins with.

    Repeated rows count once; different rows with one turn number are ordered
    by speaker and text.  A turn without a speaker is a user's named unknown,
    a null text is empty, a null turn number comes first.  A dialogue in which
    only instructions are left gives no example.  Other columns are ignored.
    """
    speaker = F.coalesce("role", F.lit("unknown"))
    part = F.coalesce(F.floor(F.col("turn") / turns_each), F.lit(0)).cast("long")
    gathered = (turns.groupBy("conv_id", part.alias("part"))
                .agg(F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), speaker.alias("role"), _plain(F.col("text")).alias("text")))).alias("turns")))
    speakers = F.array_except(F.array_distinct(F.col("turns.role")), F.array(*map(F.lit, (*INSTRUCTIONS, "unknown"))))
    said = F.array_position(F.transform("turns", lambda t: t["role"].isin(*INSTRUCTIONS)), False)  # first turn that is no instruction
    opening = F.when(said == 0, F.col("turns")).otherwise(F.slice("turns", F.lit(1), F.greatest(said - 1, F.lit(0)).cast("int")))
    cut = (gathered.select("conv_id", "part", speakers.alias("speakers"), opening.alias("opening")).groupBy(F.col("conv_id").alias("whole"))
           .agg(F.array_distinct(F.flatten(F.collect_set("speakers"))).alias("all_speakers"), F.min_by("opening", "part").alias("opening"), F.min("part").alias("first"), F.max("part").alias("last"))
           .where("first < last"))
    parts = gathered.join(cut, F.col("conv_id").eqNullSafe(F.col("whole")), "left")
    views = parts.select("conv_id", "part", F.explode(F.coalesce("all_speakers", speakers)).alias("speaker"),
                         F.when(F.col("part") > F.col("first"), F.concat("opening", "turns")).otherwise(F.col("turns")).alias("turns"))

    def rendered(t: Column) -> Column:
        head = (F.when(t["role"] == F.col("speaker"), F.lit("assistant")).when(t["role"].isin(*INSTRUCTIONS), t["role"])
                .otherwise(F.concat(F.lit("user name="), _plain(t["role"]))))
        return F.concat(F.lit("<|start|>"), head, F.lit("\n"), t["text"], F.lit("<|end|>\n"))

    pieces = views.select("conv_id", "part", "speaker", F.transform("turns", rendered).alias("pieces"),
                          F.transform("turns", lambda t: t["role"] == F.col("speaker")).alias("trained"))
    return pieces.withColumn("text", F.array_join("pieces", ""))
