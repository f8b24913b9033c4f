"""Tests that hashing a chunk in slices reduces memory use without changing the shuffle output."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pageworth.llm import batches, parcels, shingle_sets, substring_dedup
from pageworth.llm.parcels import RecordShuffler
from tests.compare import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_words, make_sentence


@pytest.fixture(scope="module")
def chunk():
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_sentence(seed % 1500, 400) for seed in range(1600)),
        None,
    ]
    return pa.record_batch({"doc_id": range(len(texts)), "text": texts})


@pytest.mark.parametrize(
    ("step", "fields"),
    [
        (substring_dedup._hash_windows, substring_dedup._WINDOW_DTYPE),
        (shingle_sets._emit_shingles, shingle_sets._SHINGLE_DTYPE),
    ],
    ids=["windows", "shingles"],
)
def test_sliced_hashing_preserves_output_and_bounds_memory(
    chunk, monkeypatch, step, fields
):
    tracemalloc.start()
    sliced_output = list(step([chunk], width=5, courier=RecordShuffler(fields, 10)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 20 * chunk.nbytes

    monkeypatch.setattr(batches, "PIECE_BYTES", batches.CHUNK_BYTES)
    assert (
        list(step([chunk], width=5, courier=RecordShuffler(fields, 10)))
        == sliced_output
    )


@pytest.mark.parametrize("width", [1, 4, 20])
def test_slicing_text_preserves_windows_and_shingles(monkeypatch, width):
    texts = [
        *EDGE_CASE_TEXTS,
        make_sentence(1, 300),
        make_sentence(1, 200) * 2,
        "x" * 900,
        " " * 900 + "Ünï b",
    ]
    batch = pa.record_batch(
        {"doc_id": range(len(texts) + 1), "text": [*texts, "\n" * 900]}
    )

    def run_and_decode(step, fields):
        encoded_batches = filter(len, step([batch], width, RecordShuffler(fields, 1)))
        return [parcels._decode_records(encoded, fields) for encoded in encoded_batches]

    def compute_results():
        window_batches = run_and_decode(
            substring_dedup._hash_windows, substring_dedup._WINDOW_DTYPE
        )
        spans = pa.Table.from_batches(
            substring_dedup._find_bucket_duplicates(iter(window_batches), width)
        )
        removed = {
            (doc_id, pos)
            for doc_id, start, end in collect_sorted_rows(spans)
            for pos in range(start, end)
        }
        shingles = np.concatenate(
            run_and_decode(shingle_sets._emit_shingles, shingle_sets._SHINGLE_DTYPE)
        )
        candidates = shingle_sets._extract_candidate_shingles(
            [batch.append_column("n_private", [0] * len(batch))], width, 80
        )
        singletons = shingles[
            shingles["alone"]
            & batches.distinct_and_singleton_masks(shingles["shingle"])[1]
        ]
        return removed, sorted(singletons.tolist()), pa.Table.from_batches(candidates)

    unsliced_results = compute_results()
    for module in (batches, shingle_sets):
        monkeypatch.setattr(module, "PIECE_BYTES", 50)
    for module in (shingle_sets, substring_dedup):
        monkeypatch.setattr(module, "CHUNK_BYTES", 400)
    assert compute_results() == unsliced_results


def test_hashing_50mb_text_uses_bounded_memory():
    text = (" ".join(word * 2 for word in make_words(1, 4000)) + " ") * 962
    batch = pa.record_batch({"doc_id": [1], "text": [text]})
    for step, fields, memory_limit in (
        (substring_dedup._hash_windows, substring_dedup._WINDOW_DTYPE, 30e6),
        (shingle_sets._emit_shingles, shingle_sets._SHINGLE_DTYPE, 150e6),
    ):
        tracemalloc.start()
        assert sum(map(len, step([batch], 20, RecordShuffler(fields, 10)))) > 0
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < memory_limit and batch.nbytes > 50e6
