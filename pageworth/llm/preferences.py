"""Format chosen/rejected conversation pairs for preference training."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.llm.batches import chunks, task_step
from pageworth.llm.tokens import ENCODING_BYTES, Encoder, tokenizer_path
from pageworth.operators.lookups import look_up
from pageworth.operators.sequences import Sequences, agg_cumulative
from pageworth.runtime import materialize

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"

_NUMBERS_PER_TASK = 2**20


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: `before_role` + role + `after_role` + text + `end_of_turn`."""

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_of_turn: str = "\n<|end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: str | None = None,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Split each conversation pair into a shared prompt and two completions with loss masks.

    `turns` has one row per `pair_id`, `side` ("chosen" or "rejected") and `turn` number, with its
    `role` and `text`. Turn numbers only define the order within a side, so they may have gaps and
    differ between sides. The prompt is the longest common prefix of turns.

    Returns one row per `pair_id` and `part`, with the rendered `prompt`, `chosen` and `rejected`
    text, each with a turn count (`_turns`) and token ids (`_ids`). `chosen_mask` and
    `rejected_mask` are true for tokens to train on: the text and end-of-turn marker of each turn
    whose role is in `trained_roles`. The prompt is never trained on. Each part covers
    `turns_per_part` positions, so a typical pair fits in part 0 and longer pairs span consecutive
    parts. Individual turns are never split or truncated.

    `flaw` is null for a valid training pair. It is "equal" if the sides are identical (both
    completions are empty), and "no_chosen" or "no_rejected" if that completion is empty. Null text
    is treated as empty, a null role as `UNKNOWN_ROLE`, and special tokens in text as plain text.
    Rows missing a pair id, valid side or turn number are dropped. Duplicate keys are resolved by
    keeping the minimum (role, text). Other columns are ignored, and empty input returns no rows.
    """
    aligned = materialize(_pivot_sides(_renumber_turns(turns)), drop_shuffles=True)
    missing_side = (
        "if(chosen IS NULL, 'no_chosen', if(rejected IS NULL, 'no_rejected', NULL))"
    )
    divergences = aligned.filter("differs").groupBy("pair_id")
    divergences = divergences.agg(
        F.expr("min(turn) AS fork"), F.expr(f"min_by({missing_side}, turn) AS flaw")
    )
    sections = F.when(
        F.col("turn") >= F.col("fork"),
        F.create_map(
            *(column for side in SIDES for column in (F.lit(side), F.col(side)))
        ),
    ).otherwise(F.create_map(F.lit("prompt"), F.col("chosen")))
    role = F.col("message.role")
    rendered = (
        look_up(aligned, materialize(divergences), ["pair_id"], "left")
        .withColumn("flaw", F.expr("if(fork IS NULL, 'equal', flaw)"))
        .select(
            "pair_id", "flaw", "turn", F.explode(sections).alias("section", "message")
        )
        .filter("message IS NOT NULL")
        .select(
            "pair_id",
            "flaw",
            "turn",
            "section",
            role.isin(*template.trained_roles).alias("trained"),
            F.concat(
                F.lit(template.before_role), role, F.lit(template.after_role)
            ).alias("header"),
            F.concat("message.text", F.lit(template.end_of_turn)).alias("text"),
        )
    )
    schema = f"{rendered.schema.toDDL()}, ids array<int>, header_tokens int"
    encoded = rendered.mapInArrow(
        partial(_tokenize_turns, path=tokenizer_path(tokenizer)), schema
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*encoded.drop("pair_id", "flaw").columns))
    )
    grouped = encoded.groupBy("pair_id", part, "flaw").agg(sorted_turns.alias("turns"))
    columns = [
        column for section in ("prompt", *SIDES) for column in _section_columns(section)
    ]
    return grouped.select("pair_id", "part", *columns, "flaw").drop("prompt_mask")


def _renumber_turns(turns: DataFrame) -> DataFrame:
    """Drop turns with invalid keys and renumber the rest consecutively from 0 within each side.

    Ranking runs on the keys without the text, and only changed turn numbers are joined back.
    """
    key_cols = ["pair_id", "side", "turn"]
    turns = turns.select(*key_cols, "role", "text").dropna(subset=key_cols)
    turns = turns.filter(F.col("side").isin(*SIDES))
    turn_keys = turns.select(
        *key_cols, F.expr(f"turn DIV {_NUMBERS_PER_TASK} AS stretch")
    ).distinct()
    ranked = Sequences(key_cols[:2], ["turn"], slice="stretch").fold(
        turn_keys, rank=agg_cumulative(F.sum, "1L")
    )
    renumbered = materialize(ranked.filter("turn != rank - 1").drop("stretch"))
    position = F.coalesce(F.col("rank") - 1, "turn")
    return look_up(turns, renumbered, key_cols, "left").withColumn("turn", position)


def _pivot_sides(turns: DataFrame) -> DataFrame:
    message = F.struct(
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return (
        turns.groupBy("pair_id", "turn")
        .agg(
            *(
                F.min(F.when(F.col("side") == side, message)).alias(side)
                for side in SIDES
            )
        )
        .withColumn("differs", ~F.col("chosen").eqNullSafe(F.col("rejected")))
    )


@task_step
def _tokenize_turns(
    batches: Iterator[pa.RecordBatch], path: str
) -> Iterator[pa.RecordBatch]:
    """Tokenize each turn's header and text separately so no token crosses the mask boundary."""
    encoder = Encoder(path, plain_specials=True)
    for chunk in chunks(batches, ENCODING_BYTES):
        interleaved_idx = np.arange(2 * len(chunk)).reshape(2, -1).T.ravel()
        segments = pa.concat_arrays([chunk["header"], chunk["text"]]).take(
            interleaved_idx
        )
        ids, offsets = encoder.encode(segments)
        ids_per_turn = pa.ListArray.from_arrays(
            pa.array(offsets[::2], pa.int32()), ids.astype(np.int32)
        )
        header_tokens = pa.array(np.diff(offsets)[::2], pa.int32())
        yield chunk.append_column("ids", ids_per_turn).append_column(
            "header_tokens", header_tokens
        )


def _section_columns(section: str) -> list[Column]:
    def build_loss_mask(turn: Column) -> Column:
        header = F.array_repeat(F.lit(False), turn["header_tokens"])
        body = F.array_repeat(
            turn["trained"], F.size(turn["ids"]) - turn["header_tokens"]
        )
        return F.concat(header, body)

    section_turns = F.filter("turns", lambda turn: turn["section"] == section)
    texts = F.transform(
        section_turns, lambda turn: F.concat(turn["header"], turn["text"])
    )
    return [
        F.array_join(texts, "").alias(section),
        F.size(section_turns).alias(f"{section}_turns"),
        F.flatten(section_turns["ids"]).alias(f"{section}_ids"),
        F.flatten(F.transform(section_turns, build_loss_mask)).alias(f"{section}_mask"),
    ]
