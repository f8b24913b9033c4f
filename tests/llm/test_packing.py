"""Tests for sequence packing: parity with best-fit decreasing and lossless token round trips."""

import random
import zlib
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pageworth.llm import queries
from pageworth.llm.corpus import read_table
from pageworth.llm.packing import BestFitPacker, pack_documents, build_padded_sequences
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


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(1, 40), st.lists(st.integers(1, 40), max_size=80))
def test_packer_selects_best_fit_bin(capacity, lengths):
    packer, bin_loads = BestFitPacker(capacity), {}
    for length in (min(length, capacity) for length in lengths):
        best_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        bin_id, offset = packer.place(length)
        assert offset == best_load == bin_loads.get(bin_id, 0)
        bin_loads[bin_id] = offset + length


def test_packs_documents_at_expected_offsets(spark):
    # Each "a" is one token, and every document gets a trailing end-of-document token.
    docs = make_documents(
        spark, ["a " * (num_tokens - 1) for num_tokens in (3, 6, 19, 2, 5)]
    )
    packed = pack_documents(docs, capacity=8)
    assert collect_sorted_rows(
        packed.select("sequence_id", "offset", "doc_id", "start", "length")
    ) == [
        (0, 0, 2, 0, 8),
        (1, 0, 2, 8, 8),
        (2, 0, 1, 0, 6),
        (2, 6, 3, 0, 2),
        (3, 0, 4, 0, 5),
        (3, 5, 0, 0, 3),
        (4, 0, 2, 16, 3),
    ]


@pytest.mark.parametrize("pool_documents", [9, 1000])
def test_sequences_contain_every_token_exactly_once(spark, pool_documents):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, "a " * 127, make_sentence(0, 40_000)]
    texts += [make_sentence(seed, rng.randrange(60)) for seed in range(150)]
    packed = pack_documents(
        make_documents(spark, texts), 64, pool_documents=pool_documents
    )
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed, 64, pad_id=7).collect()
    }
    for row in sequences.values():
        assert unpack_ids(row.ids)[sum(row.lengths) :] == [7] * (64 - sum(row.lengths))

    rebuilt = [[] for _ in texts]
    for chunk in packed.orderBy("start").collect():
        assert chunk.start == len(rebuilt[chunk.doc_id]) and chunk.start % 64 == 0
        ids = unpack_ids(sequences[chunk.sequence_id].ids)
        rebuilt[chunk.doc_id] += ids[chunk.offset : chunk.offset + chunk.length]
    assert rebuilt == [[*encode_text(text), 1] for text in texts]

    rerun = pack_documents(
        make_documents(spark, texts, 1), 64, pool_documents=pool_documents
    )
    assert collect_sorted_rows(rerun) == collect_sorted_rows(packed)


def test_pool_packing_matches_reference_best_fit_decreasing(spark):
    texts = [make_sentence(seed, seed * 7 % 60) for seed in range(150)]
    sizes = {doc_id: len(encode_text(text)) + 1 for doc_id, text in enumerate(texts)}
    chunk_starts = [
        (doc_id, start)
        for doc_id, size in sizes.items()
        for start in range(0, size, 100)
    ]
    chunks = sorted(
        (-min(sizes[doc_id] - start, 100), doc_id, start)
        for doc_id, start in chunk_starts
    )
    bin_loads, expected = [], []
    for neg_length, doc_id, start in chunks:
        best_load = max(
            (load for load in bin_loads if load - neg_length <= 100), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load - neg_length)
        expected.append((doc_id, start, best_load))
    packed = pack_documents(make_documents(spark, texts), capacity=100)
    assert collect_sorted_rows(
        packed.select("doc_id", "start", "offset")
    ) == collect_sorted_rows(expected)
    sequences = packed.groupBy("sequence_id").sum("length").collect()
    assert sorted(load for _, load in sequences) == sorted(bin_loads)


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, None)]
    docs = with_extra_columns(documents_from_rows(spark, rows), "pool", "length", "ids")
    assert collect_sorted_rows(
        pack_documents(docs).select("doc_id", "length", "offset")
    ) == [
        (1, 2, 0),
        (2, 1, 2),
    ]
    assert pack_documents(docs.limit(0)).collect() == []


def test_query_packs_sample_with_low_padding_overhead(spark, site):
    docs = read_table(spark, site, "documents").collect()
    ids = {row.doc_id: [*encode_text(row.text), 1] for row in docs}
    chunks = (
        queries.packed_pieces(spark, site).orderBy("sequence_id", "offset").collect()
    )
    for chunk in chunks:
        tokens = ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in tokens)
        )
        assert chunk.doc_tokens == len(ids[chunk.doc_id])

    bin_loads = []
    for _, sequence_chunks in groupby(chunks, lambda chunk: chunk.sequence_id):
        offsets, lengths = zip(
            *((chunk.offset, chunk.length) for chunk in sequence_chunks)
        )
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        bin_loads.append(sum(lengths))
    assert sum(bin_loads) == sum(map(len, ids.values()))
    assert max(bin_loads) <= 2048 and sum(bin_loads) >= 0.99 * 2048 * len(bin_loads)
