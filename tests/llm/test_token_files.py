"""Tests for tokenization and lossless round trips via directly addressable codes and token files."""

import os
import random
import string
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pageworth.llm import queries, token_files, tokens
from pageworth.llm.corpus import read_table
from pageworth.llm.dac import Segment, encode_segment
from pageworth.llm.token_files import read_token_files, lookup_tokens, write_token_files
from pageworth.sources.literals import literal_rows
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents_from_rows,
    make_documents,
    encode_text,
    make_sentence,
    unpack_ids,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.tokenizer_path())


def encode_texts(encoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text("aΣé'sS1.́ \n\v\x1c\xa0") | st.sampled_from(EDGE_CASE_TEXTS)
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    assert encode_texts(encoder, texts) == [encode_text(text) for text in texts]


def test_plain_word_fast_path_matches_tokenizer(encoder):
    rng = random.Random(7)
    stems = [
        "".join(rng.choices(tokens._LETTERS, k=rng.randrange(6))) for _ in range(20_000)
    ]
    texts = [
        stem + "".join(rng.choices(string.punctuation, k=rng.randrange(3)))
        for stem in stems
    ]
    assert encoder._plain.covers(pa.array(stems)).mean() > 0.8
    assert encode_texts(encoder, texts) == [encode_text(text) for text in texts]


def test_word_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 500)
    for seed in (1, 2, 1, 3):
        assert encode_texts(encoder, [make_sentence(seed, 400)]) == [
            encode_text(make_sentence(seed, 400))
        ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert encode_texts(tokens.Encoder(path), EDGE_CASE_TEXTS) == [
        encode_text(text, path) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    ("count", "vocabulary"),
    [(1, 1), (511, 300), (512, 9), (5001, 4200), (400_000, 200_000)],
)
def test_segment_supports_random_access(count, vocabulary):
    ids = np.random.default_rng(count).integers(vocabulary, size=count).astype("<u4")
    segment = Segment(encode_segment(np.array([5]), np.array([0, count]), ids))
    positions = np.random.default_rng(0).permutation(count)
    assert np.array_equal(segment.all_ids(), ids)
    assert np.array_equal(segment.ids_at(positions), ids[positions])
    with pytest.raises(IndexError):
        segment.ids_at([count])


def test_rejects_corrupt_segment():
    encoded = encode_segment(np.array([5]), np.array([0, 3]), np.array([4, 4, 9]))
    for corrupted in (encoded[:-20], b"x" + encoded[1:], b""):
        with pytest.raises(ValueError, match="token segment"):
            Segment(corrupted)


def test_token_files_store_documents_in_id_order(spark, tmp_path):
    rng = random.Random(4)
    output_dir = str(tmp_path / "my tökens")
    texts = [
        *EDGE_CASE_TEXTS,
        make_sentence(0, 60_000),
        *(make_sentence(seed, 30) for seed in range(60)),
    ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    write_token_files(make_documents(spark, texts), output_dir)
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "my tökens" / "data" / "abandoned.dac").write_bytes(b"half a segm")

    expected = [(doc_id, [*encode_text(texts[doc_id]), 1]) for doc_id in sorted(texts)]
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(row.doc_id, unpack_ids(row.ids)) for row in rows] == expected
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(ids) for _, ids in expected[:-1]),
    ]

    stream = [(doc_id, token) for doc_id, ids in expected for token in ids]
    valid_positions = [
        0,
        0,
        len(stream) - 1,
        *(row.start for row in rows),
        *range(7, len(stream), 997),
    ]
    positions_df = literal_rows(
        spark, list(zip([*valid_positions, None, -1, len(stream)])), "position long"
    )
    assert collect_sorted_rows(
        lookup_tokens(positions_df, output_dir)
    ) == collect_sorted_rows((pos, *stream[pos]) for pos in valid_positions)
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, texts), output_dir)


def test_token_files_round_trip_on_hadoop_only_filesystem(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.corpus.link./store", tmp_path.as_uri())
    output_dir = "viewfs://corpus/store/tokens"
    texts = [*EDGE_CASE_TEXTS, make_sentence(1, 3000)]
    write_token_files(make_documents(spark, texts), output_dir)
    stream = [
        (doc_id, token)
        for doc_id, text in enumerate(texts)
        for token in [*encode_text(text), 1]
    ]
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [
        (row.doc_id, token) for row in rows for token in unpack_ids(row.ids)
    ] == stream
    positions_df = spark.range(0, len(stream), 7).toDF("position")
    expected = [(pos, *stream[pos]) for pos in range(0, len(stream), 7)]
    assert collect_sorted_rows(
        lookup_tokens(positions_df, output_dir)
    ) == collect_sorted_rows(expected)


def test_task_count_scales_with_data_size_up_to_limit(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "tokens")
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(token_files, "MAX_TASKS", 2 * cores)
    docs = make_documents(spark, [make_sentence(seed, 30) for seed in range(8 * cores)])
    write_token_files(docs, output_dir, file_text_bytes=1)
    assert len(list(tmp_path.rglob("*.dac"))) == 2 * cores

    default_df = read_token_files(spark, output_dir)
    small_tasks_df = read_token_files(spark, output_dir, task_bytes=1)
    assert [df.rdd.getNumPartitions() for df in (default_df, small_tasks_df)] == [
        cores,
        2 * cores,
    ]
    assert default_df.count() == 8 * cores
    assert collect_sorted_rows(small_tasks_df) == collect_sorted_rows(default_df)


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark, tmp_path):
    rows = [(None, "a"), (2, "a"), (2, "a"), (1, None)]
    docs = with_extra_columns(documents_from_rows(spark, rows), "start", "ids", "file")
    for name, input_docs, expected in [
        ("odd", docs, [(1, 0), (2, 1)]),
        ("no", docs.limit(0), []),
    ]:
        write_token_files(input_docs, str(tmp_path / name))
        assert (
            collect_sorted_rows(
                read_token_files(spark, str(tmp_path / name)).drop("ids")
            )
            == expected
        )


def test_stored_tokens_match_reference_and_use_under_two_bytes_per_token(
    spark, site, tmp_path
):
    expected, start = [], 0
    for row in read_table(spark, site, "documents").orderBy("doc_id").collect():
        ids = np.array([*encode_text(row.text), 1], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(
        queries.stored_tokens(spark, site, str(tmp_path))
    ) == collect_sorted_rows(expected)
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.dac")) < 2 * start
