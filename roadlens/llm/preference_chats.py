"""Training examples for preference tuning, from pairs of a chosen and a rejected conversation.

The turns that both conversations share from their start become the prompt, which is rendered once. The rest of each
is a completion. A completion's mask holds what the model is trained on: the assistant's words and the end mark behind
them, but neither role headers nor the turns of others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, HEADER_END, END = "<|start|>", "\n", "<|end|>\n"
ASSISTANT = "assistant"

_RENDERED = "struct<text: string, mask: array<struct<start: int, end: int>>>"


def _turns(chosen: bool) -> Column:
    """The turns of one side in order, without repeated rows. Null roles and texts count as empty."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = F.array_sort(F.collect_set(F.when(F.col("chosen") == F.lit(chosen), turn)))
    return F.transform(rows, lambda x: F.struct(x.role.alias("role"), x.text.alias("text")))


def _completion(turns: Column) -> Column:
    """Rendered turns and the spans of their trained parts, in code points."""

    def add(done: Column, turn: Column) -> Column:
        head = F.concat(F.lit(START), turn.role, F.lit(HEADER_END))
        start = F.length(done.text) + F.length(head)
        span = F.struct(start.alias("start"), (start + F.length(turn.text) + len(END.rstrip("\n"))).alias("end"))
        mask = F.when(turn.role == ASSISTANT, F.array_append(done.mask, span)).otherwise(done.mask)
        return F.struct(F.concat(done.text, head, turn.text, F.lit(END)).alias("text"), mask.alias("mask")).cast(
            _RENDERED)

    nothing = F.struct(F.lit("").alias("text"), F.array().alias("mask")).cast(_RENDERED)
    return F.aggregate(turns, nothing, add)


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row for each pair: ``pair_id, shared_turns, prompt``, and text and mask of both completions.

    ``turns`` has ``pair_id, chosen`` (boolean), ``turn, role, text``. Turns are equal if role and text are. A side that
    has no turn beyond the shared ones, or none at all, gets an empty completion. Rows without ``chosen`` belong to
    neither side.
    """
    sides = turns.groupBy("pair_id").agg(_turns(True).alias("yes"), _turns(False).alias("no"))
    same = F.zip_with("yes", "no", lambda a, b: a.eqNullSafe(b))
    # The first place that differs; places that only one side has always do.
    differs = F.array_position(same, F.lit(False)).cast("int")
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("yes"))
    cut = sides.withColumn("shared_turns", shared)

    def rest(side: str) -> Column:
        return _completion(F.slice(side, F.col("shared_turns") + 1, F.greatest(F.lit(0), F.size(side))))

    return cut.select(
        "pair_id", "shared_turns", _completion(F.slice("yes", 1, F.col("shared_turns"))).text.alias("prompt"),
        rest("yes").alias("chosen"), rest("no").alias("rejected")).select(
        "pair_id", "shared_turns", "prompt", F.col("chosen.text").alias("chosen"),
        F.col("chosen.mask").alias("chosen_mask"), F.col("rejected.text").alias("rejected"),
        F.col("rejected.mask").alias("rejected_mask"))
