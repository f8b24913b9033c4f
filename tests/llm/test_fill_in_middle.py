"""Tests for infilling, checked against string slicing, and for content-defined chunking."""

import hashlib
import random
import re
import tracemalloc
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pageworth.llm import content_chunks, definitions, queries
from pageworth.llm.content_chunks import (
    MAX_CHUNK_BYTES,
    UnitIndexer,
    find_chunk_boundaries,
)
from pageworth.llm.fill_in_middle import (
    InfillingConfig,
    Sentinels,
    restore_text,
    with_infilling,
)
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents_from_rows,
    make_documents,
    get_executed_plan,
    make_words,
    with_extra_columns,
)


def brute_force(doc_id: int, text: str | None, config: InfillingConfig) -> tuple:
    text, delimiters, sentinels = (
        text or "",
        re.escape(config.unit_ends),
        config.sentinels,
    )
    units = re.findall(f"[^{delimiters}]*[{delimiters}]|[^{delimiters}]+", text)
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    has_sentinel = any(
        sentinel in text
        for sentinel in (sentinels.prefix, sentinels.suffix, sentinels.middle)
    )
    if not text or has_sentinel or draws[2] % 100 >= config.percent:
        return doc_id, len(units), "plain", None, None, text
    boundaries = [0, *sorted(draw % (len(units) + 1) for draw in draws[:2]), len(units)]
    prefix, middle, suffix = (
        "".join(units[start:end]) for start, end in pairwise(boundaries)
    )
    form = "psm"
    context = sentinels.prefix + prefix + sentinels.suffix + suffix
    if draws[3] % 100 < config.spm_percent:
        form = "spm"
        context = sentinels.suffix + suffix + sentinels.prefix + prefix
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        context + sentinels.middle + middle,
    )


def make_multiline_text(seed: int, length: int) -> str:
    rng = random.Random(seed)
    separators = [" "] * 6 + ["\n", "\r\n", "\n\n", ". ", "é", "\U0001f381 "]
    return "".join(word + rng.choice(separators) for word in make_words(seed, length))


def split_chunks(text: str) -> list[bytes]:
    raw = text.encode()
    boundaries = find_chunk_boundaries(
        np.frombuffer(raw, np.uint8), np.array([0, len(raw)])
    )
    return [raw[start:end] for start, end in pairwise(boundaries)]


@pytest.mark.parametrize(
    "how",
    [
        InfillingConfig(),
        InfillingConfig(1, 60, 20, ".] ", Sentinels("«pre»", "«suf»", "[mid]")),
    ],
)
def test_infilling_matches_brute_force_and_round_trips(spark, configure, how):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    edge_cases = [
        "\n",
        "\n\n\n",
        "a\n",
        "a\n<S>\nb",
        "P>\n<\nM>\n<",
        "«suf»",
        "漢" * 5000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edge_cases * 6,
        *(make_multiline_text(i % 9, i * 9) for i in range(60)),
    ]
    texts = dict(enumerate([*texts, make_multiline_text(1, 300_000)], start=-5))
    result = with_infilling(make_documents(spark, texts), how)
    expected = [brute_force(doc_id, text, how) for doc_id, text in texts.items()]
    assert collect_sorted_rows(result.drop("text")) == collect_sorted_rows(expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in expected)
    restored = result.select(
        "doc_id", restore_text(F.col("output"), F.col("form"), how.sentinels)
    )
    assert dict(restored.collect()) == {
        doc_id: text or "" for doc_id, text in texts.items()
    }


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.text("ab\né漢\U0001f381"), st.integers(0, 900)), max_size=5)
)
def test_indexer_finds_all_line_ends_with_small_cache(repeats):
    texts = [text * count for text, count in repeats]
    column = pa.array(["sliced\noff", *texts], pa.string())[1:]
    for text, unit_index in zip(
        texts, UnitIndexer(remembered=2).outlines(column), strict=True
    ):
        line_ends = [0, *accumulate(map(len, re.findall("[^\n]*\n|[^\n]+", text)))]
        assert list(map(unit_index.chars_of, range(unit_index.units + 1))) == line_ends


def test_shifted_passage_reuses_chunks_and_cached_summaries(monkeypatch):
    passage = make_multiline_text(1, 20_000)
    chunks = split_chunks(passage)
    assert b"".join(chunks) == passage.encode() and 200 < len(chunks) < 500
    assert len(set(chunks) - set(split_chunks("é shifted " + passage))) <= 2
    assert max(map(len, chunks + split_chunks("a" * 9999))) == MAX_CHUNK_BYTES

    indexer = UnitIndexer()
    for seed in range(2, 12):
        list(indexer.outlines(pa.array([make_multiline_text(seed, seed) + passage])))
    assert indexer.summary.cache_info().misses < len(chunks) + 30
    monkeypatch.setattr(content_chunks, "_HASHED_AT_ONCE", 101)
    assert split_chunks(passage) == chunks


def test_chunk_cache_resolves_hash_collisions_by_content():
    class CollidingBytes(bytes):
        def __hash__(self):
            return 0

    indexer = UnitIndexer()
    summaries = [
        indexer.summary(CollidingBytes(chunk)) for chunk in (b"a\nb", b"ab\n", b"a\nb")
    ]
    assert [list(summary.ends) for summary in summaries] == [[2], [3], [2]]
    assert indexer.summary.cache_info().hits == 1


def test_indexing_50mb_text_uses_less_memory_than_input():
    passage = make_multiline_text(1, 6000)
    texts = pa.array([passage * 1100 + "end"])
    tracemalloc.start()
    (unit_index,) = UnitIndexer().outlines(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert unit_index.units == passage.count("\n") * 1100 + 1
    assert peak < 50e6 < texts.nbytes


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, "a\nb"), (1, "a\nb\nc"), (1, "a\nb\nc")]
    docs = with_extra_columns(
        documents_from_rows(spark, rows), "form", "OUTPUT", "cuts", "record"
    )
    result = with_infilling(docs)
    output_columns = [
        "doc_id",
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
    ]
    duplicates = [brute_force(*rows[1], InfillingConfig())] * 2
    assert collect_sorted_rows(result.select(output_columns)) == collect_sorted_rows(
        [*duplicates, (None, 2, "plain", None, None, "a\nb")]
    )
    assert collect_sorted_rows(result.drop("text", *output_columns).distinct()) == [
        ("mine",) * 3
    ]
    assert with_infilling(docs.limit(0)).collect() == []


@pytest.mark.parametrize("prefix", ["<S>", "S", "##", "x<", ""])
def test_rejects_ambiguous_sentinels(prefix):
    with pytest.raises(ValueError):
        Sentinels(prefix)


def test_query_matches_reference_sql_without_shuffle(spark, site):
    result = queries.infilled_documents(spark, site)
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("ArrowEvalPython") == 1
    )
    assert_matches_sql(result, site, definitions.INFILLED_DOCUMENTS)
