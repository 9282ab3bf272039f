"""Chat formatting with rotating perspectives.

A dialogue of several speakers gives one training text per speaker: that
speaker is the assistant, the others are users under their names, and only the
assistant's own turns count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelhouse.sources.tables import read_table

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: Roles that set the scene but don't speak.
SCENE = ("system",)
UNNAMED = "unnamed"


def head(speaker: Column, assistant: Column) -> Column:
    """The line that opens a turn, as seen by ``assistant``."""
    named = F.concat(F.lit("user name="), speaker)
    role = F.when(speaker.isin(*SCENE), speaker).when(speaker == assistant, "assistant").otherwise(named)
    return F.concat(F.lit(BEGIN), role, F.lit("\n"))


def harmless(text: Column) -> Column:
    """``text`` with every turn mark broken by a space, so that it can neither open nor close a turn."""
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def rotate(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """One row per conversation and speaker: conv_id, part, assistant, n_turns, text, spans.

    ``spans`` are the character ranges of ``text`` (end exclusive) that the
    loss counts: the assistant's words and the mark that ends its turn.  Turns
    stand in order of turn, role and text, those without a number last.  A null
    role speaks as UNNAMED, a null text is empty, and repeated rows are repeated
    turns.  Neither a text nor a speaker's name can hold a turn mark, and a name
    stays on its line.  Other columns are ignored.

    A dialogue is one text, and ``part`` is 0.  For dialogues too long for a
    model, ``part_turns`` gives a row per so many turn numbers instead.  Then
    every speaker sees every part, and one in which the assistant is silent has
    no spans; turns without a number form a part of their own, with a null
    ``part``.  The scene set in earlier parts is repeated at the head of each
    part, as is a scene without a number, and the part without numbers opens
    with every scene; ``n_turns`` leaves these repeats out.
    """
    name = F.regexp_replace(harmless(F.coalesce("role", F.lit(UNNAMED))), r"\R", " ")
    content = harmless(F.coalesce("text", F.lit("")))
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", name.alias("speaker"), content.alias("content"))
    part = lambda number: F.floor(number / part_turns) if part_turns else F.lit(0).cast("long")
    place = F.struct("conv_id", part(F.col("turn")).alias("part"))
    said = turns.select(place.alias("place"), turn.alias("said"))
    parts = said.groupBy("place").agg(F.sort_array(F.collect_list("said")).alias("said"))
    scene = F.col("said.speaker").isin(*SCENE)
    whole = said.groupBy("place.conv_id").agg(
        F.collect_set("place").alias("places"),
        F.collect_set(F.when(~scene, F.col("said.speaker"))).alias("speakers"),
        F.sort_array(F.collect_list(F.when(scene, F.col("said")))).alias("scenes"),
    )
    whole = whole.select(F.explode("places").alias("place"), "speakers", "scenes")
    earlier = lambda t: ~part(t["turn"]).eqNullSafe(F.col("place.part")) & F.coalesce(part(t["turn"]) < F.col("place.part"), F.lit(True))
    views = parts.join(whole, "place").select(
        "place.*", F.size("said").alias("n_turns"), F.concat(F.filter("scenes", earlier), "said").alias("said"),
        F.explode("speakers").alias("assistant"),
    )
    assistant = F.col("assistant")
    views = views.withColumn(
        "shown",
        F.transform(
            "said",
            lambda t: F.struct(
                head(t["speaker"], assistant).alias("head"),
                F.concat(t["content"], F.lit(END)).alias("body"),
                (t["speaker"] == assistant).alias("counts"),
            ),
        ),
    )
    text = F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"])), "\n")
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(t["counts"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate("shown", F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return views.select("conv_id", "part", "assistant", "n_turns", text.alias("text"), spans.alias("spans"))


def conversation_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored conversation from the side of each of its speakers."""
    return rotate(read_table(spark, folder, "conversations"))
