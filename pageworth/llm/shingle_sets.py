"""Build sets of hashed word shingles for documents that are near-duplicate candidates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pageworth.llm.batches import (
    CHUNK_BYTES,
    PIECE_BYTES,
    enumerate_runs,
    isolate_long_rows,
    distinct_and_singleton_masks,
    counts_to_offsets,
    overlapping_slices,
    map_slices,
    rolling_hashes,
    run_starts,
    mix_hash,
    split_words,
    task_step,
    vocabulary_hashes,
)
from pageworth.llm.corpus import Corpus
from pageworth.llm.parcels import RecordShuffler, bucket_count
from pageworth.operators.lookups import broadcast_if_small
from pageworth.runtime import materialize

_SHINGLE_DTYPE = np.dtype([("shingle", "<i8"), ("doc_id", "<i8"), ("alone", "?")])
_COUNT_DTYPE = np.dtype([("doc_id", "<i8"), ("count", "<i4")])


def build_candidate_shingle_sets(corpus: Corpus, width: int, percent: int) -> DataFrame:
    """Return `doc_id` and `n_shingles` for every document, plus `shingles` for candidates.

    A near-duplicate must share at least `percent`% of a document's shingles. One pass over the
    corpus counts each document's private shingles (those found in no other document), and documents
    with too many get null `shingles`. On typical text this prunes most documents.
    """
    num_buckets = bucket_count(corpus)
    shingle_shuffler = RecordShuffler(_SHINGLE_DTYPE, num_buckets)
    count_shuffler = RecordShuffler(_COUNT_DTYPE, num_buckets)
    shingles = shingle_shuffler.deliver(
        corpus.texts, partial(_emit_shingles, width=width, courier=shingle_shuffler)
    )
    partial_counts = count_shuffler.deliver(
        shingles,
        shingle_shuffler.per_bucket(
            partial(_count_private_shingles, courier=count_shuffler)
        ),
    )
    totals = partial_counts.mapInArrow(
        count_shuffler.per_bucket(_sum_private_counts), "doc_id long, n_private long"
    )
    private_counts = broadcast_if_small(materialize(totals, drop_shuffles=True))
    return corpus.texts.join(private_counts, "doc_id", "left").mapInArrow(
        partial(_extract_candidate_shingles, width=width, percent=percent),
        "doc_id long, n_shingles long, shingles array<long>",
    )


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of row indices and hashes."""
    tokenized = split_words(pc.ascii_lower(texts))
    widths = np.minimum(tokenized.counts, width)
    shingle_counts = np.where(tokenized.counts > 0, tokenized.counts - widths + 1, 0)
    row_indices, starts = enumerate_runs(shingle_counts)
    starts += counts_to_offsets(tokenized.counts)[row_indices]
    word_hashes = vocabulary_hashes(tokenized)[0][tokenized.codes]
    hashes = rolling_hashes(word_hashes, starts, starts + widths[row_indices])
    for start, end in pairwise(counts_to_offsets(shingle_counts).tolist()):
        hashes[start:end].sort()
    distinct_indices = run_starts(row_indices, hashes)
    return row_indices[distinct_indices], hashes[distinct_indices]


def _hash_long_text_shingles(text: pa.Scalar, width: int) -> np.ndarray:
    slices = overlapping_slices(text, width)
    hashes = np.concatenate([_shingles(texts, width)[1] for _, texts in slices])
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]]


@task_step
def _emit_shingles(
    batches: Iterator[pa.RecordBatch], width: int, courier: RecordShuffler
) -> Iterator[pa.RecordBatch]:
    """Emit each shingle once per chunk, so that frequent shingles do not cause bucket skew."""

    def hash_doc_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        row_indices, hashes = _shingles(batch["text"], width)
        return batch["doc_id"].to_numpy()[row_indices], hashes

    def iter_shingle_batches() -> Iterator[list[np.ndarray]]:
        for chunk, is_long in isolate_long_rows(batches, CHUNK_BYTES):
            if not is_long:
                yield map_slices(hash_doc_shingles, chunk)
                continue
            hashes = _hash_long_text_shingles(chunk["text"][0], width)
            # Split the sorted hashes round-robin so that each batch spans all buckets.
            num_batches = hashes.nbytes // CHUNK_BYTES + 1
            for offset in range(num_batches):
                yield np.broadcast_arrays(
                    chunk["doc_id"].to_numpy(), hashes[offset::num_batches]
                )

    for doc_ids, hashes in iter_shingle_batches():
        distinct_mask, singleton_mask = distinct_and_singleton_masks(hashes)
        yield courier.pack(
            hashes[distinct_mask],
            shingle=hashes[distinct_mask].view(np.int64),
            doc_id=doc_ids[distinct_mask],
            alone=singleton_mask[distinct_mask],
        )


def _count_private_shingles(
    portions: Iterator[np.ndarray], courier: RecordShuffler
) -> Iterator[pa.RecordBatch]:
    """Yield shuffle payloads with each document's count of private shingles in this bucket."""
    seen = np.empty(0, _SHINGLE_DTYPE)
    for batch in portions:
        seen = np.concatenate([seen, batch])
        distinct_mask, singleton_mask = distinct_and_singleton_masks(seen["shingle"])
        seen["alone"] &= singleton_mask
        seen = seen.compress(distinct_mask)
    doc_ids = np.sort(seen["doc_id"][seen["alone"]])
    run_offsets = run_starts(doc_ids)
    counts = np.diff(run_offsets, append=len(doc_ids))
    yield courier.pack(
        mix_hash(doc_ids[run_offsets]), doc_id=doc_ids[run_offsets], count=counts
    )


def _sum_private_counts(portions: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    counts = np.concatenate(list(portions))
    doc_ids = pa.array(np.ascontiguousarray(counts["doc_id"])).dictionary_encode()
    totals = np.bincount(doc_ids.indices.to_numpy(), counts["count"])
    yield pa.record_batch(
        {"doc_id": doc_ids.dictionary, "n_private": totals.astype(np.int64)}
    )


@task_step
def _extract_candidate_shingles(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    for chunk, is_long in isolate_long_rows(batches, PIECE_BYTES):
        if is_long:
            hashes = _hash_long_text_shingles(chunk["text"][0], width)
            sizes = np.array([len(hashes)])
        else:
            row_indices, hashes = _shingles(chunk["text"], width)
            sizes = np.bincount(row_indices, minlength=len(chunk))
        shared_counts = sizes - chunk["n_private"].fill_null(0).to_numpy()
        is_candidate = (sizes > 0) & (100 * shared_counts >= percent * sizes)
        shingle_sets = pa.ListArray.from_arrays(
            pa.array(counts_to_offsets(sizes * is_candidate), pa.int32()),
            hashes[np.repeat(is_candidate, sizes)].view(np.int64),
            mask=pa.array(~is_candidate),
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_shingles": sizes, "shingles": shingle_sets}
        )
