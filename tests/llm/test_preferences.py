"""Tests for preference formatting against a reference implementation, using synthetic chats."""

import os
import random
from collections import defaultdict

import pytest

from pageworth.llm.preferences import ChatTemplate, format_preferences
from pageworth.sources.literals import literal_rows
from tests.compare import collect_sorted_rows
from tests.llm.made_up import encode_text, make_sentence, with_extra_columns

TURN_SCHEMA = "pair_id long, side string, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("", ":", ";")


def create_turns_df(spark, pairs, turn_number_fn=lambda side, position: position):
    rows = [
        (pair_id, side, turn_number_fn(side, position), *turn)
        for pair_id, pair in enumerate(pairs)
        for side, conversation in zip(("chosen", "rejected"), pair)
        for position, turn in enumerate(conversation)
    ]
    return literal_rows(spark, random.Random(0).sample(rows, len(rows)), TURN_SCHEMA)


def format_pair_reference(chosen, rejected) -> dict:
    prefix_len = len(os.path.commonprefix([chosen, rejected]))
    sections = {
        "prompt": chosen[:prefix_len],
        "chosen": chosen[prefix_len:],
        "rejected": rejected[prefix_len:],
    }
    result = {}
    for name, turns in sections.items():
        text, ids, mask = "", [], []
        for role, content in turns:
            header = f"<|{role}|>\n"
            body = f"{content}\n<|end|>\n"
            text += header + body
            ids += encode_text(header) + encode_text(body)
            mask += [False] * len(encode_text(header)) + [role == "assistant"] * len(
                encode_text(body)
            )
        result |= {name: text, f"{name}_turns": len(turns)}
        result |= {f"{name}_ids": ids, f"{name}_mask": mask}
    del result["prompt_mask"]
    return result


def test_splits_pair_into_prompt_and_masked_responses(spark):
    prompt = [("system", "be kind"), ("user", "hi")]
    pair = (
        prompt + [("assistant", "hello"), ("user", "ok")],
        prompt + [("assistant", "no")],
    )
    row = format_preferences(create_turns_df(spark, [pair]), MINIMAL_TEMPLATE).first()
    assert (row.part, row.prompt) == (0, "system:be kind;user:hi;")
    assert (row.chosen, row.rejected) == ("assistant:hello;user:ok;", "assistant:no;")
    assert row.chosen_ids == encode_text("assistant : hello ; user : ok ;")
    assert row.chosen_mask == [False, False, True, True, False, False, False, False]
    assert row.rejected_mask == [False, False, True, True]


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_random_pairs_match_reference(spark, large_tables, turns_per_part):
    rng = random.Random(6)

    def sample_turns(upper_bound: int):
        roles = ["user", "assistant"]
        texts = ["", "yes", "Yes", "ça va\nbien"]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randrange(upper_bound))
        ]

    prompts = [[("user", "go"), *sample_turns(5)] for _ in range(40)]
    prompts += [[("user", make_sentence(1, 50_000))], [("user", "again")] * 1500]
    pairs = [(prompt + sample_turns(4), prompt + sample_turns(4)) for prompt in prompts]
    pairs += [([("user", "a")], [("assistant", "a")]), ([("user", "alone")], [])]

    merged_pairs = defaultdict(dict)
    result = format_preferences(
        create_turns_df(spark, pairs), turns_per_part=turns_per_part
    )
    for row in result.orderBy("part").drop("part", "flaw").toArrow().to_pylist():
        assert row["prompt_turns"] + row["chosen_turns"] <= turns_per_part
        merged = merged_pairs[row.pop("pair_id")]
        merged |= {
            name: merged[name] + value if name in merged else value
            for name, value in row.items()
        }
    assert merged_pairs == {
        pair_id: format_pair_reference(*pair) for pair_id, pair in enumerate(pairs)
    }


def test_aligns_and_chunks_turns_by_position_and_flags_invalid_pairs(spark):
    hi = ("user", "hi")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    pairs = [
        ([hi, yes], [hi, no]),
        ([hi, yes], [hi, yes]),
        ([hi], [hi, no]),
        ([hi], []),
    ]

    def get_irregular_turn_number(side, position):
        return 1023 + position if side == "chosen" else position * 10**12 - 5

    result = format_preferences(
        create_turns_df(spark, pairs, get_irregular_turn_number), MINIMAL_TEMPLATE
    )
    assert collect_sorted_rows(
        result.select("pair_id", "part", "prompt", "chosen", "rejected", "flaw")
    ) == [
        (0, 0, "user:hi;", "assistant:yes;", "assistant:no;", None),
        (1, 0, "user:hi;assistant:yes;", "", "", "equal"),
        (2, 0, "user:hi;", "", "assistant:no;", "no_chosen"),
        (3, 0, "", "user:hi;", "", "no_rejected"),
    ]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        *[(1, "chosen", 5, None, None), (1, "rejected", 5, None, "")] * 2,
        *[(1, "chosen", 9, "assistant", "b"), (1, "chosen", 9, "assistant", "a")],
        *[(1, "chosen", None, "user", "x"), (1, None, 1, "user", "x")],
        *[(None, "chosen", 0, "user", "x"), (1, "other", 1, "user", "x")],
    ]
    turns = with_extra_columns(
        literal_rows(spark, rows, TURN_SCHEMA), "chosen", "fork", "part", "section"
    )
    result = format_preferences(turns, MINIMAL_TEMPLATE).select(
        "pair_id", "prompt", "chosen", "rejected"
    )
    assert collect_sorted_rows(result) == [(1, "unknown:;", "assistant:a;", "")]
    assert format_preferences(turns.limit(0)).collect() == []


def test_turn_text_cannot_inject_special_tokens(spark):
    pair = ([("assistant", "bye <|endoftext|>")], [])
    (special_token_id,) = encode_text("<|endoftext|>")
    assert (
        special_token_id
        not in format_preferences(create_turns_df(spark, [pair])).first().chosen_ids
    )
