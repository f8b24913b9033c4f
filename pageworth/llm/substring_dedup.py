"""Deduplicate passages across a corpus using Rabin-Karp hashes of sliding word windows.

Each window has two independent hashes: one selects a bucket and the other identifies the window
within it. Because buckets have a fixed size, the collision probability per window is about 1e-13
regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageworth.llm.batches import (
    CHUNK_BYTES,
    enumerate_runs,
    first_occurrence_indices,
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
from pageworth.llm.columns import bind, unique_column_name, with_struct_fields, words
from pageworth.llm.corpus import Corpus
from pageworth.llm.parcels import RecordShuffler, bucket_count
from pageworth.operators.lookups import broadcast_if_small
from pageworth.runtime import materialize

_WINDOW_DTYPE = np.dtype(
    [("window", "<i8"), ("doc_id", "<i8"), ("start", "<i4"), ("known", "<i4")]
)
_INTERVALS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove from `text` every word covered by a `width`-word window that occurred earlier.

    Occurrences are ordered by `doc_id` and then by position, and the first is kept. Windows are
    matched against the original input using exact word equality. Retained words keep their trailing
    whitespace.

    Returns each document with its updated `text` and its other columns. Adds or overwrites
    `n_words` (the word count before removal), `n_removed`, and `removed` (the maximal half-open
    intervals of removed word indices).

    Texts with no duplicates are unchanged, including null, empty and short ones. Fully duplicated
    texts become empty. Long texts are never truncated. See `Corpus` for how null and duplicate ids
    are handled. Empty input produces empty output.
    """
    count_exprs = {
        "n_words": F.size(words()).cast("long"),
        "n_removed": F.expr(
            "aggregate(removed, 0L, (total, cut) -> total + cut.end - cut.start)"
        ),
    }
    annotated_df = _with_duplicate_intervals(
        docs.drop("removed"), width, "removed"
    ).withColumns(count_exprs)
    return annotated_df.withColumn(
        "text", _remove_intervals(F.col("text"), F.col("removed"))
    )


def keep_first_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Deduplicate as in `remove_repeated_passages` and drop documents with every word removed.

    All columns other than `text` are preserved regardless of name, and none are added.
    """
    intervals_col = unique_column_name(docs, "removed")
    text = _remove_intervals(F.col("text"), F.col(intervals_col)).alias("text")
    deduped_df = with_struct_fields(
        _with_duplicate_intervals(docs, width, intervals_col), F.struct(text)
    )
    return deduped_df.filter((F.size(intervals_col) == 0) | (F.col("text") != "")).drop(
        intervals_col
    )


def _with_duplicate_intervals(docs: DataFrame, width: int, name: str) -> DataFrame:
    if width < 1:
        raise ValueError("a window holds at least one word")
    corpus = Corpus(docs)
    intervals = materialize(
        _merge_windows(_find_duplicate_windows(corpus, width)), drop_shuffles=True
    )
    intervals = broadcast_if_small(intervals.toDF("doc_id", name))
    joined_df = corpus.docs.join(
        intervals, corpus.docs["doc_id"] == intervals["doc_id"], "left"
    )
    empty_intervals = F.array().cast(_INTERVALS_TYPE)
    return joined_df.drop(intervals["doc_id"]).withColumn(
        name, F.coalesce(name, empty_intervals)
    )


def _find_duplicate_windows(corpus: Corpus, width: int) -> DataFrame:
    """Return `doc_id`, `start` and `end` for windows that duplicate an earlier window."""
    shuffler = RecordShuffler(_WINDOW_DTYPE, bucket_count(corpus))
    find_duplicates = shuffler.per_bucket(partial(_find_bucket_duplicates, width=width))
    payloads = _build_window_payloads(corpus.texts, width, shuffler)
    return payloads.mapInArrow(find_duplicates, "doc_id long, start int, end int")


def _find_bucket_duplicates(
    portions: Iterator[np.ndarray], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's duplicate windows, retaining only first occurrences between batches."""
    windows = np.empty(0, _WINDOW_DTYPE)
    for batch in portions:
        windows = np.concatenate([windows, batch])
        is_duplicate, (_, singleton_mask) = windows[
            "known"
        ] > 0, distinct_and_singleton_masks(windows["window"])
        candidates = np.flatnonzero(~singleton_mask & ~is_duplicate)
        candidates = candidates[
            np.lexsort(
                [windows[field][candidates] for field in ("start", "doc_id", "window")]
            )
        ]
        is_duplicate[
            np.delete(candidates, run_starts(windows["window"][candidates]))
        ] = True
        doc_ids, starts, run_lengths = (
            windows[field][is_duplicate] for field in ("doc_id", "start", "known")
        )
        ends = starts + np.maximum(run_lengths, 1) + (width - 1)
        yield pa.record_batch({"doc_id": doc_ids, "start": starts, "end": ends})
        windows = windows.compress(~is_duplicate)


def _build_window_payloads(
    texts: DataFrame, width: int, courier: RecordShuffler
) -> DataFrame:
    """Hash the windows of each text and shuffle them into buckets.

    A window's bucket depends on its chunk, so chunking must be deterministic across task retries.
    Row order after a shuffle is not guaranteed, hence the sort.
    """
    sorted_df = texts.sortWithinPartitions("doc_id")
    return courier.deliver(
        sorted_df, partial(_hash_windows, width=width, courier=courier)
    )


@task_step
def _hash_windows(
    batches: Iterator[pa.RecordBatch], width: int, courier: RecordShuffler
) -> Iterator[pa.RecordBatch]:
    """Yield shuffle payloads for texts sorted by `doc_id`, emitting each window once per chunk.

    Repeats within a chunk are already known to be duplicates. Each run of them is encoded as one
    record, with the run length in `known`, and bucketed by document id. This prevents frequent
    passages from causing bucket skew.
    """
    for chunk, is_long in isolate_long_rows(batches, CHUNK_BYTES):
        slices = (
            overlapping_slices(chunk["text"][0], width)
            if is_long
            else [(0, chunk["text"])]
        )
        for word_offset, texts in slices:
            batch = pa.record_batch({"doc_id": chunk["doc_id"], "text": texts})
            yield courier.pack(**_build_window_records(batch, width, word_offset))


def _build_window_records(
    chunk: pa.RecordBatch, width: int, word_offset: int
) -> dict[str, np.ndarray]:
    """Return the fields of a chunk's shuffle records and the `hashes` used to bucket them."""
    doc_ids, starts, window_hashes, bucket_hashes = map_slices(
        partial(_compute_window_hashes, width=width), chunk
    )
    first_indices = first_occurrence_indices(window_hashes)
    is_duplicate = (first_indices != np.arange(len(first_indices))) & (
        bucket_hashes[first_indices] == bucket_hashes
    )
    run_offsets = run_starts(doc_ids, is_duplicate)
    run_lengths = np.zeros(len(starts), np.int32)
    run_lengths[run_offsets] = (
        np.diff(run_offsets, append=len(starts)) * is_duplicate[run_offsets]
    )
    duplicate_runs = run_offsets[is_duplicate[run_offsets]]
    window_hashes[duplicate_runs] = bucket_hashes[duplicate_runs] = mix_hash(
        doc_ids[duplicate_runs]
    )

    emit_mask = ~is_duplicate | (run_lengths > 0)
    return {
        "hashes": bucket_hashes[emit_mask],
        "window": window_hashes[emit_mask].view(np.int64),
        "doc_id": doc_ids[emit_mask],
        "start": word_offset + starts[emit_mask],
        "known": run_lengths[emit_mask],
    }


def _compute_window_hashes(texts: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Return each window's document id, starting word index, window hash and bucket hash."""
    tokenized = split_words(texts["text"])
    row_indices, starts = enumerate_runs(np.maximum(tokenized.counts - width + 1, 0))
    word_offsets = counts_to_offsets(tokenized.counts)[row_indices] + starts
    window_hashes, bucket_hashes = (
        rolling_hashes(hashes[tokenized.codes], word_offsets, word_offsets + width)
        for hashes in vocabulary_hashes(tokenized)
    )
    return (
        texts["doc_id"].to_numpy()[row_indices],
        starts.astype(np.int32),
        window_hashes,
        bucket_hashes,
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into maximal intervals."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    starts_interval = F.coalesce(
        F.lag("end").over(window_spec) < F.col("start"), F.lit(True)
    )
    ends_interval = F.coalesce(
        F.lead("start").over(window_spec) > F.col("end"), F.lit(True)
    )
    boundaries = windows.select(
        "doc_id",
        F.when(starts_interval, F.col("start")).alias("start"),
        F.when(ends_interval, F.col("end")).alias("end"),
    ).filter("start IS NOT NULL OR end IS NOT NULL")
    endpoints = [F.sort_array(F.collect_list(column)) for column in ("start", "end")]
    return boundaries.groupBy("doc_id").agg(
        F.arrays_zip(*endpoints).cast(_INTERVALS_TYPE).alias("removed")
    )


def _remove_intervals(text: Column, intervals: Column) -> Column:
    def join_retained_words(doc_words: Column) -> Column:
        retained_spans = F.zip_with(
            F.array_prepend(intervals["end"], 0),
            F.array_append(intervals["start"], F.size(doc_words)),
            lambda start, end: F.slice(doc_words, start + 1, end - start),
        )
        return F.array_join(F.flatten(retained_spans), "")

    deduped_text = bind(
        F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0), join_retained_words
    )
    return F.when(F.size(intervals) > 0, deduped_text).otherwise(text)
