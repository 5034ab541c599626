"""Format chosen and rejected conversations as preference pairs for training.

Both conversations usually begin alike. Their longest common run of turns is
rendered once, as the prompt; what follows becomes two completions. Only what
the assistant says in a completion is trained on, given as character spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.llm.words import common_length

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def turns_in_order(turns: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns, sorted, as an array of (role, text).

    Turns without a number come first; turns equal in number are ordered by role
    and text. A missing role or text is empty. A conversation becomes one row of
    output in any case, so its turns are gathered in one place.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy("conv_id").agg(ordered.alias(name))


def _turn_text(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"), turn["text"], F.lit(TURN_END))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _turn_text), "")


def trained_spans(turns: Column) -> Column:
    """Start and end, in characters of the rendered turns, of each text to train on, its end mark included."""

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["role"]) + len(TURN_START) + 1
        end = start + F.length(turn["text"]) + len(TURN_END)
        span = F.array(F.struct(start.cast("int").alias("start"), (end - 1).cast("int").alias("end")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.cast("int").alias("at"), spans.alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation that both tables have: prompt, two completions and what to train on.

    Both tables have the columns conv_id, turn, role and text. ``prompt_turns``
    counts the turns in the prompt. Equal conversations give two empty
    completions, conversations that differ from the start an empty prompt. A
    conversation without an id or with only one side gives no row.
    """
    pairs = turns_in_order(chosen, "_chosen").join(turns_in_order(rejected, "_rejected"), "conv_id")
    shared = pairs.withColumn("prompt_turns", common_length(F.col("_chosen"), F.col("_rejected")))

    def rest(name: str) -> Column:
        return F.slice(F.col(name), F.col("prompt_turns") + 1, F.size(name))

    split = shared.select(
        "conv_id",
        "prompt_turns",
        F.slice("_chosen", F.lit(1), F.col("prompt_turns")).alias("_prompt"),
        rest("_chosen").alias("_chosen"),
        rest("_rejected").alias("_rejected"),
    )
    return split.select(
        "conv_id",
        "prompt_turns",
        rendered(F.col("_prompt")).alias("prompt"),
        rendered(F.col("_chosen")).alias("chosen"),
        rendered(F.col("_rejected")).alias("rejected"),
        trained_spans(F.col("_chosen")).alias("chosen_spans"),
        trained_spans(F.col("_rejected")).alias("rejected_spans"),
    )
