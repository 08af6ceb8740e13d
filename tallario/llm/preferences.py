"""Format chosen and rejected conversations as a prompt and two completions with loss masks, using Spark built-ins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallario.llm.arrays import let, running_sums
from tallario.llm.corpus import broadcast_if_few, stage

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1_024
UNKNOWN_ROLE = "unknown"

PART_KEY = ["pair_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``after_role``, text and ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of (``role``, ``text``) structs as a single string."""
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._header(turn), self._body(turn))
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: spans covering each ``trained_role`` text and its ``closing``.

        ``start`` and ``end`` are code point offsets into the rendered string.
        """

        def build_span(offset: Column, i: Column) -> Column:
            start = offset + F.length(self._header(turns[i]))
            span = F.struct(
                start.alias("start"),
                (start + F.length(self._body(turns[i]))).alias("end"),
            )
            return F.when(turns[i]["role"] == self.trained_role, span)

        lengths = F.transform(
            turns,
            lambda turn: F.length(self._header(turn)) + F.length(self._body(turn)),
        )
        return F.array_compact(F.transform(let(lengths, running_sums), build_span))

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.closing))


def format_preferences(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the turns (``pair_id``, ``side``, ``turn``, ``role``, ``text``) of each preference pair.

    ``side`` is 'chosen' or 'rejected', and both use the same turn numbering. They diverge at the first turn that
    differs in role or text, or is missing from one side. Earlier turns are rendered once as ``prompt`` and counted in
    ``prompt_turns``. The rest become ``chosen`` and ``rejected``, with loss masks in ``chosen_mask`` and
    ``rejected_mask``. Identical conversations thus have empty completions, and a one-sided pair has an empty prompt.

    A pair yields one row, with ``part`` 0, unless its turn numbers reach ``turns_per_part``. It is then split into
    parts, whose strings must be concatenated in order, so that no task has to hold an arbitrarily long conversation.

    Null text is treated as empty and a null role as 'unknown'. Rows with a null ``pair_id``, null ``turn`` or invalid
    ``side`` are dropped. Duplicate turns are resolved by keeping the greatest text. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    message = F.struct(F.coalesce("text", F.lit("")).alias("text"), role.alias("role"))
    messages_df = turns_df.select(
        "pair_id", "side", F.col("turn").cast("long"), message.alias("message")
    )
    messages_df = messages_df.filter(F.col("side").isin(*SIDES)).dropna(
        subset=["pair_id", "turn"]
    )
    # A non-nullable part gives both branches below the same filters, so they reuse a single shuffle of the text.
    messages_df = messages_df.withColumn(
        "part", F.expr(f"coalesce(turn div {turns_per_part}, 0)")
    )
    partitioned_df = _deduplicate_skewed_parts(
        messages_df, len(SIDES) * turns_per_part
    ).repartition(*PART_KEY)
    aligned_df = partitioned_df.groupBy(*PART_KEY, "turn").agg(
        *(
            F.max(F.when(F.col("side") == side, F.col("message"))).alias(side)
            for side in SIDES
        )
    )

    # Store a turn only once when it is identical on both sides.
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    turn_pair = F.struct(
        "turn",
        differs.alias("differs"),
        "chosen",
        F.when(differs, F.col("rejected")).alias("rejected"),
    )
    by_part = aligned_df.groupBy(*PART_KEY)
    parts_df = by_part.agg(F.sort_array(F.collect_list(turn_pair)).alias("steps"))
    divergence_df = by_part.agg(F.min(F.when(differs, F.col("turn"))).alias("fork"))
    divergence_df = divergence_df.withColumn(
        "fork", F.min("fork").over(Window.partitionBy("pair_id"))
    )

    prompt_turns = F.filter(
        "steps", lambda turn: F.col("fork").isNull() | (turn["turn"] < F.col("fork"))
    )
    completion_turns = F.filter("steps", lambda turn: turn["turn"] >= F.col("fork"))
    rejected = F.transform(
        completion_turns,
        lambda turn: F.when(turn["differs"], turn["rejected"]).otherwise(
            turn["chosen"]
        ),
    )
    sections = {
        "prompt": prompt_turns["chosen"],
        "chosen": completion_turns["chosen"],
        "rejected": rejected,
    }
    joined_df = parts_df.join(divergence_df, PART_KEY)
    return joined_df.withColumns(
        {f"in_{name}": F.array_compact(messages) for name, messages in sections.items()}
    ).select(
        "pair_id",
        "part",
        F.size("in_prompt").alias("prompt_turns"),
        *(template.render(F.col(f"in_{name}")).alias(name) for name in sections),
        *(template.mask(F.col(f"in_{side}")).alias(f"{side}_mask") for side in SIDES),
    )


def _deduplicate_skewed_parts(messages_df: DataFrame, max_rows: int) -> DataFrame:
    """Deduplicate turns in parts with more than ``max_rows`` rows, before each part is shuffled to a single task.

    Rows are counted without their text, so the text of all other parts is shuffled only once.
    """
    skewed_keys_df = stage(
        messages_df.groupBy(*PART_KEY)
        .count()
        .filter(F.col("count") > max_rows)
        .drop("count"),
        "crowded-parts",
    )
    if skewed_keys_df.isEmpty():
        return messages_df
    skewed_keys_df = broadcast_if_few(skewed_keys_df)
    skewed_by_turn = messages_df.join(skewed_keys_df, PART_KEY, "left_semi").groupBy(
        *PART_KEY, "turn", "side"
    )
    return messages_df.join(skewed_keys_df, PART_KEY, "left_anti").unionByName(
        skewed_by_turn.agg(F.max("message").alias("message"))
    )
