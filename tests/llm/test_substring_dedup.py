"""Tests for substring deduplication against brute-force and SQL reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from pageworth.llm import definitions, queries, substring_dedup
from pageworth.llm.parcels import RecordShuffler
from pageworth.llm.substring_dedup import keep_first_passages, remove_repeated_passages
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents_from_rows,
    make_documents,
    make_words,
    with_extra_columns,
    split_words,
)


def find_duplicates_brute_force(
    texts: dict[int, str | None], width: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        words, removed[doc_id] = split_words(texts[doc_id]), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed[doc_id].update(range(start, start + width))
            seen.add(window)
    return removed


def assert_matches_brute_force(spark, texts, width, partitions=3):
    expected = find_duplicates_brute_force(texts, width)
    rows = remove_repeated_passages(
        make_documents(spark, texts, partitions), width
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words, removed = split_words(texts[row.doc_id]), expected[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert {i for start, end in row.removed for i in range(start, end)} == removed
        assert not any(
            start - 1 in removed or end in removed for start, end in row.removed
        )


@pytest.mark.parametrize(("width", "partitions"), [(1, 2), (4, 1), (4, 7), (7, 3)])
def test_repetitive_random_texts_match_brute_force(spark, width, partitions):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abcA", k=rng.randrange(60))) for _ in range(80)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts[:5]]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    assert_matches_brute_force(spark, dict(zip(ids, texts)), width, partitions)


def test_two_stage_shuffle_matches_brute_force(spark, two_hops):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcA", k=rng.randrange(60))) for _ in range(80)]
    assert_matches_brute_force(
        spark, dict(enumerate([*texts, *EDGE_CASE_TEXTS], start=-40)), 5
    )


def test_finds_duplicates_at_end_of_long_text(spark):
    words = make_words(1, 700_000)
    passage = make_words(2, 20)
    texts = {
        1: " ".join(passage),
        2: " ".join(words + passage + words[:25]),
        3: " ".join(words[-19:]),
    }
    assert_matches_brute_force(spark, texts, 20)


def test_keeps_first_occurrence_and_preserves_whitespace(spark):
    texts = {5: " x\ta b c\n", 9: "up\n\ntop a  b\nc down\tlow ", 7: "a b c", 8: None}
    docs = make_documents(spark, texts)
    assert collect_sorted_rows(
        remove_repeated_passages(docs, 3).select("doc_id", "text")
    ) == [
        (5, " x\ta b c\n"),
        (7, ""),
        (8, None),
        (9, "up\n\ntop down\tlow "),
    ]
    assert collect_sorted_rows(keep_first_passages(docs, 3).select("doc_id")) == [
        (5,),
        (8,),
        (9,),
    ]


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b c"), (2, "z"), (2, None)]
    docs = with_extra_columns(
        documents_from_rows(spark, rows),
        "removed",
        "n_words",
        "rank",
        "start",
        "record",
    )
    assert collect_sorted_rows(
        remove_repeated_passages(docs, 2).select("doc_id", "text", "n_words")
    ) == [
        (1, "a b", 2),
        (2, "c", 3),
    ]
    deduplicated_df = keep_first_passages(docs, 2)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "a b", *["mine"] * 6),
        (2, "c", *["mine"] * 6),
    ]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_duplicate_documents_emit_windows_once_without_bucket_skew():
    text = " ".join(make_words(3, 119))
    duplicate_docs = pa.record_batch({"doc_id": range(2000), "text": [text] * 2000})
    dtype = substring_dedup._WINDOW_DTYPE
    (payloads,) = substring_dedup._hash_windows(
        [duplicate_docs], width=20, courier=RecordShuffler(dtype, 10)
    )
    sizes = pc.binary_length(payloads["planes"]).to_numpy() // dtype.itemsize
    assert sizes.sum() == 100 + 1999 and sizes.max() < 1.2 * sizes.mean()


def test_retried_task_emits_same_payloads_regardless_of_row_order(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    rows = [(doc_id, " ".join(make_words(doc_id % 3, 8))) for doc_id in range(14)]
    shuffler = RecordShuffler(substring_dedup._WINDOW_DTYPE, 5)

    def collect_payloads(input_rows):
        docs = documents_from_rows(spark, input_rows).coalesce(1)
        return sorted(
            substring_dedup._build_window_payloads(docs, 4, shuffler).collect()
        )

    assert collect_payloads(rows) == collect_payloads(
        random.Random(0).sample(rows, len(rows))
    )


@pytest.mark.parametrize("portions", [1, 2, 5])
def test_keeps_earliest_window_regardless_of_chunking(portions):
    records = [(7, 9, 0, 0), (7, 2, 6, 0), (8, 9, 1, 0), (7, 1, 4, 3), (7, 2, 5, 0)]
    chunks = np.array_split(np.array(records, substring_dedup._WINDOW_DTYPE), portions)
    duplicates = pa.Table.from_batches(
        substring_dedup._find_bucket_duplicates(iter(chunks), width=20)
    )
    assert collect_sorted_rows(duplicates) == [(1, 4, 26), (2, 6, 26), (9, 0, 20)]


def test_query_matches_reference_sql(spark, site):
    assert_matches_sql(
        queries.repeated_passages(spark, site), site, definitions.REPEATED_PASSAGES
    )
