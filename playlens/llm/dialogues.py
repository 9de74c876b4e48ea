"""Render a dialogue once for every participant, to train on each in turn.

In each rendering one speaker is the assistant, whose words are trained on; all
others are users with a name. System turns stay what they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


START, END = "<|im_start|>", "<|im_end|>"


def header(role: Column, speaker: Column) -> Column:
    """What opens a turn: its role and, for users, a name without blanks or markers."""
    named = F.concat(F.lit("user name="), F.regexp_replace(role, r"[^\p{L}\p{N}_.-]", "_"))
    label = F.when(role == "system", "system").when(role == speaker, "assistant").otherwise(named)
    return F.concat(F.lit(START), label, F.lit("\n"))


def rotate_speakers(turns: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """(conv_id, part, speaker, offset, n_turns, text, mask): one row for each speaker of each dialogue.

    ``turns`` has conv_id, turn, role and text. ``mask`` lists the stretches of
    ``text`` to train on, in code points with the end exclusive: what the
    speaker says, with the end marker. The rendering of a very long dialogue is
    stored in parts of ``turns_per_part`` turn numbers, so that no task has to
    hold a dialogue of any length. Every speaker has every part; joined in order
    they are the whole rendering, in which a part begins at ``offset``.

    Turns are ordered by number, then role and text; repeated rows count once.
    A NULL role is the speaker ``unknown``, a NULL text is empty, and turns
    without a number come first. Dialogues of system turns alone have no
    speaker and give no row. Markers inside a text are broken up, so that no
    text can end its own turn.
    """
    said = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), said.alias("text"))
    part = F.floor(F.coalesce("turn", F.lit(0)) / turns_per_part).alias("part")
    parts = (turns.groupBy("conv_id", part).agg(F.array_sort(F.collect_set(turn)).alias("turns"))
             .withColumn("speakers", F.array_distinct(F.filter(
                 F.transform("turns", lambda t: t["role"]), lambda role: role != "system")))
             .withColumn("dialogue", F.struct("conv_id")))

    # A part is as long as if all were users, less what the speaker's own headers save.
    nobody = F.lit(None).cast("string")
    length = F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + F.length(header(t["role"], nobody))
                         + F.length(t["text"]) + len(END) + 1)
    saved = F.transform("speakers", lambda s: F.struct(s.alias("speaker"), (
        F.size(F.filter("turns", lambda t: t["role"] == s))
        * (F.length(header(s, nobody)) - F.length(header(s, s)))).alias("chars")))
    split = (parts.select("dialogue", F.struct("part", length.alias("length"), saved.alias("saved")).alias("piece"))
             .groupBy("dialogue").agg(F.collect_list("piece").alias("pieces")).where(F.size("pieces") > 1))
    everyone = F.array_distinct(F.flatten(F.transform("pieces", lambda piece: piece["saved"]["speaker"])))
    own = lambda piece: F.aggregate(F.filter(piece["saved"], lambda s: s["speaker"] == F.col("speaker")),
                                    F.lit(0).cast("long"), lambda n, s: n + s["chars"])
    offset = F.aggregate(F.filter("pieces", lambda piece: piece["part"] < F.col("part")), F.lit(0).cast("long"),
                         lambda n, piece: n + piece["length"] - own(piece))
    dialogues = (parts.join(split, "dialogue", "left")
                 .withColumn("speaker", F.explode(F.coalesce(everyone, "speakers")))
                 .withColumn("offset", F.coalesce(offset, F.lit(0).cast("long"))))

    def add(so_far: Column, turn: Column) -> Column:
        """Append one turn's trained stretch, if any, and move on by its length."""
        begin = so_far["at"] + F.length(header(turn["role"], F.col("speaker")))
        end = begin + F.length(turn["text"]) + len(END)
        stretch = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(
            turn["role"] == F.col("speaker"), F.concat(so_far["mask"], stretch)).otherwise(so_far["mask"]).alias("mask"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(
        header(t["role"], F.col("speaker")), t["text"], F.lit(END + "\n"))), "")
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("mask"))
    return dialogues.select("conv_id", "part", "speaker", "offset", F.size("turns").alias("n_turns"), text.alias("text"),
                            F.aggregate("turns", nothing, add)["mask"].alias("mask"))
