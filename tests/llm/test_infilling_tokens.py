"""Tests for infilling token ids, checked against encoding each section with the tokenizer."""

import os

import pytest
from tokenizers import Tokenizer

from pageworth.llm.fill_in_middle import FORMS, InfillingConfig
from pageworth.llm.infilling_tokens import SentinelIds, with_infilling_ids
from pageworth.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents_from_rows,
    get_executed_plan,
    make_words,
    unpack_ids,
    with_extra_columns,
)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_tokenizes_each_section_separately_after_its_sentinel(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    sentinel_ids = {
        section: tokenizer.get_vocab_size() + i
        for i, section in enumerate(FORMS["psm"])
    }

    def encode(text):
        return tokenizer.encode(text, add_special_tokens=False).ids

    texts = [
        *EDGE_CASE_TEXTS,
        "has <M>\nalready",
        *("é\n".join(make_words(i, i)) for i in range(30)),
    ]
    rows = [
        *enumerate([*texts, "a long text\n" * 30_000]),
        (None, "no\nid"),
        (3, "one"),
    ]
    docs = with_extra_columns(
        documents_from_rows(spark, rows).repartition(2), "ids", "form", "middle_start"
    )
    result = with_infilling_ids(docs, InfillingConfig(percent=80), path)
    assert (
        get_executed_plan(result).count("Exchange") == 1
        and get_executed_plan(result).count("ArrowEvalPython") == 2
    )

    actual = result.collect()
    assert len(actual) == len(rows) and {row.form for row in actual} == {
        "plain",
        *FORMS,
    }
    for row in actual:
        text, ids = row.text or "", unpack_ids(row.ids)
        if row.form == "plain":
            assert (ids, row.middle_start) == ([*encode(text), 1], 0)
            continue
        start = row.prefix_chars
        end = row.prefix_chars + row.middle_chars
        sections = {
            "prefix": text[:start],
            "middle": text[start:end],
            "suffix": text[end:],
        }
        encoded_sections = (
            [sentinel_ids[section], *encode(sections[section])]
            for section in FORMS[row.form]
        )
        assert ids == [*sum(encoded_sections, []), 1]
        assert ids[row.middle_start : -1] == encode(sections["middle"])


def test_handles_custom_sentinel_ids_and_empty_input(spark):
    docs = documents_from_rows(spark, [(1, " \n")])
    sentinel_ids = SentinelIds(7, 8, 9)
    (row,) = with_infilling_ids(
        docs, InfillingConfig(spm_percent=0), None, sentinel_ids, end_id=0
    ).collect()
    assert (unpack_ids(row.ids), row.middle_start) == ([7, 8, 9, 0], 3)
    assert with_infilling_ids(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="must differ"):
        with_infilling_ids(docs, sentinel_ids=sentinel_ids, end_id=8)
