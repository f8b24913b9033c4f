"""Vectorized word splitting and window hashing for steps that run on Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that a task processes at a time, which bounds its memory usage.
CHUNK_BYTES = 4 * 2**20
# Hashing every window takes about 50x the text size in memory, so it runs on smaller slices.
PIECE_BYTES = 2**19

_SPACE = re.compile(rb"\s")
_WORD_START = re.compile(rb"\S")
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded."""

    vocabulary: pa.Array  # distinct words
    codes: np.ndarray  # vocabulary index of each word
    counts: np.ndarray  # word count of each text


def task_step(step: Callable[..., Iterable[pa.RecordBatch]]) -> Callable[..., Iterator]:
    """Wrap a `mapInArrow` function to release memory that an idle worker would otherwise retain."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> Iterator[pa.RecordBatch]:
        yield from step(*args, **kwargs)
        pa.default_memory_pool().release_unused()
        # The system pool is the C heap, where NumPy allocates its arrays.
        pa.system_memory_pool().release_unused()

    return wrapper


def chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `target_bytes` of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            [*run_starts(counts_to_offsets(sizes)[:-1] // target_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def isolate_long_rows(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield `(chunk, is_long)` pairs, with each text over `target_bytes` in its own long chunk."""
    for chunk in chunks(batches, target_bytes):
        is_long = (pc.binary_length(chunk["text"][-1:])[0].as_py() or 0) > target_bytes
        if is_long and len(chunk) > 1:
            yield chunk[:-1], False
        yield chunk[-1:] if is_long else chunk, is_long


def split_at_word_boundaries(
    text: pa.Scalar, target_bytes: int
) -> Iterator[memoryview]:
    """Split a text at word boundaries into zero-copy slices of about `target_bytes` each."""
    buffer, start = memoryview(text.as_buffer()), 0
    while word_match := _WORD_START.search(buffer, start):
        space_match = _SPACE.search(buffer, word_match.start() + target_bytes)
        start = space_match.end() if space_match else len(buffer)
        yield buffer[word_match.start() : start]


def overlapping_slices(text: pa.Scalar, width: int) -> Iterator[tuple[int, pa.Array]]:
    """Split a long text into overlapping slices, yielding `(word_offset, slice)` pairs.

    Every window of `width` words falls in exactly one slice. A shorter text yields a single slice.
    """
    word_buffer, word_offset = [], 0
    for text_slice in split_at_word_boundaries(text, PIECE_BYTES):
        word_buffer += bytes(text_slice).split()
        if (num_windows := len(word_buffer) - width + 1) > 0:
            yield word_offset, pa.array([b" ".join(word_buffer)]).view(pa.string())
            word_buffer = word_buffer[num_windows:]
            word_offset = word_offset + num_windows
    if not word_offset:
        yield 0, pa.array([b" ".join(word_buffer)]).view(pa.string())


def map_slices(
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]], chunk: pa.RecordBatch
) -> list[np.ndarray]:
    """Apply `func` to small slices of a chunk and concatenate the corresponding output arrays."""
    results = map(func, chunks([chunk], PIECE_BYTES))
    return [np.concatenate(arrays) for arrays in zip(*results)]


def groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by the integer columns `keys` into one batch per key."""
    for slices in map(list, stream_groups(batches, keys)):
        yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)


def stream_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Like `groups`, but yield a lazy iterator of batch slices per key, to be consumed in order."""

    def iter_keyed_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise([*run_starts(*columns), len(batch)]):
                yield [column[start] for column in columns], batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_keyed_slices(), key=itemgetter(0)):
        yield map(itemgetter(1), group)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. Null texts produce no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def vocabulary_hashes(words: Words) -> np.ndarray:
    """Return two independent 64-bit hashes per distinct word, as an array with two rows."""
    word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, word_bytes)), "<u8")
    return digests.reshape(-1, 2).T.copy()


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the Rabin-Karp polynomial hash, modulo 2**64, of each range of `values`.

    Each hash uses the difference of two prefix sums, so it is O(1) regardless of range length.
    """
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        _INVERSE_BASE, len(prefix_sums)
    )[starts]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Spread integers evenly over 64 bits so that the high bits can be used for bucketing."""
    return values.astype(np.uint64) * np.uint64(_BASE)


def distinct_and_singleton_masks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct hash, and hashes that occur only once."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    boundaries = np.ones(len(hashes) + 1, bool)
    boundaries[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    distinct_mask, singleton_mask = np.empty((2, len(hashes)), bool)
    distinct_mask[order], singleton_mask[order] = (
        boundaries[:-1],
        boundaries[:-1] & boundaries[1:],
    )
    return distinct_mask, singleton_mask


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element's value."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(order))
    )
    return first_indices


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
